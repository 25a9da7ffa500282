"""Recent-traffic features for plain connection events.

Connection records carry counts and rates over the connections shortly before
them.  These jobs derive them from events that lack them, so that any traffic
log can be scored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.operators.sweeps import key_of, micros, recent_sums
from farpoint.session import stored
from farpoint.sources.tables import read_table

EVENT = ("conn_id", "ts", "dst_host", "service", "flag")
# Flags of connections that were opened but never answered, and of refused ones.
UNANSWERED = ("S0", "S1", "S2", "S3")
REFUSED = "REJ"


def traffic_features(events: DataFrame, window: dt.timedelta) -> DataFrame:
    """Window counts and rates of every distinct event; ``events`` has the columns of ``EVENT``.

    A connection sees those up to ``window`` before it, itself and ties
    included: of these, the ones to its host and the ones of its service.
    """
    events = stored(events.select(*EVENT).distinct().withColumn("_time", micros("ts")), "distinct-events")
    one = F.lit(1)
    unanswered = F.coalesce(F.col("flag").isin(*UNANSWERED), F.lit(False)).cast("int")
    refused = F.coalesce(F.col("flag") == REFUSED, F.lit(False)).cast("int")
    span = window // dt.timedelta(microseconds=1)
    told = events
    for name, columns, sums in (
        ("host", ["dst_host"], {"count": one, "_serror": unanswered, "_rerror": refused}),
        ("service", ["service"], {"srv_count": one, "_srv_serror": unanswered, "_srv_rerror": refused}),
        ("both", ["dst_host", "service"], {"_same": one}),
    ):
        seen = recent_sums(events, key_of(*columns), F.col("_time"), span, sums)
        key = f"_{name}"
        told = told.withColumn(key, key_of(*columns)).join(seen.withColumnsRenamed({"key": key, "time": "_time"}), [key, "_time"])
    count, srv_count = F.col("count"), F.col("srv_count")
    return told.select(
        *EVENT,
        "count",
        "srv_count",
        (F.col("_serror") / count).alias("serror_rate"),
        (F.col("_srv_serror") / srv_count).alias("srv_serror_rate"),
        (F.col("_rerror") / count).alias("rerror_rate"),
        (F.col("_srv_rerror") / srv_count).alias("srv_rerror_rate"),
        (F.col("_same") / count).alias("same_srv_rate"),
        ((count - F.col("_same")) / count).alias("diff_srv_rate"),
        ((srv_count - F.col("_same")) / srv_count).alias("srv_diff_host_rate"),
    )


def derive_traffic_features(spark: SparkSession, folder: str, window: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """Recent-traffic features of the connection log's events, repeated deliveries counting once."""
    return traffic_features(read_table(spark, folder, "conn_log"), window)
