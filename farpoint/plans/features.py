"""Jobs that prepare connection records for clustering.

They select, encode, assemble and scale the feature columns of the training
log, profile the scaling statistics, and find the rows an encoder cannot
place (null features, categories never seen in training).
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farpoint.operators.features import (
    category_counts,
    category_values,
    fit_encoding,
    index_categories,
    kept_rows,
)
from farpoint.operators.mllib_stages import fit_preprocessing, without_undefined
from farpoint.operators.scoring import complete
from farpoint.operators.sweeps import recent_sums
from farpoint.schema import CATEGORICAL_COLUMNS, FEATURE_INPUT_COLUMNS, LABEL, NUMERIC_COLUMNS
from farpoint.session import stored, work_folder
from farpoint.sources.tables import read_table


def drop_label(df: DataFrame, label: str = LABEL) -> DataFrame:
    """The table without its ground-truth label; a table without one is unchanged."""
    return df.drop(label)


def feature_columns(df: DataFrame, key: str = "conn_id") -> DataFrame:
    """Key, then the numeric record columns in file order, then the categorical ones."""
    return df.select(key, *NUMERIC_COLUMNS, *CATEGORICAL_COLUMNS)


def drop_label_job(spark: SparkSession, folder: str) -> DataFrame:
    """The training log without its label column."""
    return drop_label(read_table(spark, folder, "conn_log"))


def feature_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    """The training log's feature columns in a fixed order."""
    return feature_columns(read_table(spark, folder, "conn_log"))


def category_index(spark: SparkSession, folder: str) -> DataFrame:
    """Vocabulary of each categorical column over complete training rows."""
    kept = kept_rows(read_table(spark, folder, "conn_log"))
    return index_categories(category_counts(kept)).select("column_name", "value", "n", "idx")


def one_hot_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Indicator arrays of each categorical column over the training vocabulary."""
    train = read_table(spark, folder, "conn_log")
    encoding = fit_encoding(train)
    rows = encoding.indexed(kept_rows(train))
    return rows.select("conn_id", *[encoding.indicators(c).alias(f"{c}_vec") for c in encoding.categorical])


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Raw feature arrays: numeric columns then the indicator blocks."""
    train = read_table(spark, folder, "conn_log")
    encoding = fit_encoding(train)
    return encoding.indexed(kept_rows(train)).select("conn_id", encoding.raw_slots().alias("features_raw"))


def scale_features(spark: SparkSession, folder: str) -> DataFrame:
    """Feature arrays with every slot divided by its training standard deviation."""
    train = read_table(spark, folder, "conn_log")
    encoding = fit_encoding(train)
    return encoding.indexed(kept_rows(train)).select("conn_id", encoding.scaled_slots().alias("features"))


def densify_features(spark: SparkSession, folder: str) -> DataFrame:
    """Scaled MLlib feature vectors expanded to full-length double arrays.

    The vectors come from the MLlib preprocessing pipeline (indexers,
    encoders, assembler, scaler), whose output is often sparse.
    """
    train = without_undefined(kept_rows(read_table(spark, folder, "conn_log")))
    model = fit_preprocessing(train)
    return model.transform(train).select("conn_id", vector_to_array("features").alias("dense"))


def feature_deviation_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Each slot's sample standard deviation over the training rows."""
    profile = fit_encoding(read_table(spark, folder, "conn_log")).profile()
    return profile.withColumn("constant", F.col("stddev") == 0.0)


def unseen_category_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out (row, column) pairs whose category never occurs in training, or is null.

    Distinct held-out values are compared with the training ones first.  Few of
    them are left, and rows are then matched with those alone.
    """
    seen = category_counts(read_table(spark, folder, "conn_log")).select("column_name", "value")
    holdout = read_table(spark, folder, "conn_holdout")
    unseen = category_counts(holdout).select("column_name", "value").join(seen, ["column_name", "value"], "left_anti")
    unseen = stored(unseen.where(F.col("value").isNotNull()).withColumn("_unseen", F.lit(True)), "unseen-categories")
    held = holdout.select("conn_id", category_values().alias("_p")).select("conn_id", "_p.column_name", "_p.value")
    matched = held.join(unseen, ["column_name", "value"], "left")
    return matched.where(F.col("value").isNull() | F.col("_unseen")).select("conn_id", "column_name", "value")


def null_columns(columns=FEATURE_INPUT_COLUMNS):
    """Names of the null columns of a row, in the given order."""
    return F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]))


def incomplete_feature_rows(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Rows of either connection table lacking any feature value.

    The quarantined rows are written with all their columns to a side table
    (under ``out``) and the report is read back from it.
    """
    out = out or work_folder(spark, "incomplete")
    parts = []
    for name in ("conn_log", "conn_holdout"):
        table = read_table(spark, folder, name)
        parts.append(
            table.where(~complete(FEATURE_INPUT_COLUMNS))
            .select(F.lit(name).alias("table_name"), "*", null_columns().alias("null_columns"))
        )
    quarantined = parts[0].unionByName(parts[1])
    quarantined.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out).select("table_name", "conn_id", "null_columns")


def heldout_category_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Count and share of each category value in training and held-out rows."""
    train = read_table(spark, folder, "conn_log").withColumn("_train", F.lit(True))
    holdout = read_table(spark, folder, "conn_holdout").withColumn("_train", F.lit(False))
    columns = list(CATEGORICAL_COLUMNS)
    both = train.select("_train", *columns).unionByName(holdout.select("_train", *columns))
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
    )
    counts = (
        both.select("_train", pairs.alias("_p"))
        .groupBy("_p.column_name", "_p.value")
        .agg(
            F.count(F.when(F.col("_train"), 1)).alias("train_n"),
            F.count(F.when(~F.col("_train"), 1)).alias("heldout_n"),
        )
    )
    per_column = Window.partitionBy("column_name")
    train_total = F.sum("train_n").over(per_column)
    heldout_total = F.sum("heldout_n").over(per_column)
    return counts.select(
        "column_name", "value", "train_n", "heldout_n",
        F.when(train_total > 0, F.col("train_n") / train_total).alias("train_share"),
        F.when(heldout_total > 0, F.col("heldout_n") / heldout_total).alias("heldout_share"),
    )


def numeric_feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each numeric feature's distribution in held-out data has moved from training.

    ``gap`` is the largest difference between the shares of training and
    held-out values that are at most some number; ``outside`` counts held-out
    values beyond all training values.  Nulls and NaN are left out.
    """
    parts = []
    for name, is_train in (("conn_log", 1), ("conn_holdout", 0)):
        values = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in NUMERIC_COLUMNS])
        parts.append(read_table(spark, folder, name).select(F.explode(values).alias("_v"), F.lit(is_train).alias("train")))
    values = parts[0].unionByName(parts[1]).select("_v.*", "train").where("value IS NOT NULL AND NOT isnan(value)")
    sums = {"train": F.col("train"), "heldout": 1 - F.col("train")}
    below = recent_sums(values, F.col("feature"), F.col("value"), None, sums)
    totals = below.groupBy("key").agg(F.max("train").alias("train_n"), F.max("heldout").alias("heldout_n"))
    share = lambda part: F.try_divide(F.col(part), F.col(f"{part}_n"))
    # Held-out values up to a number below all training values, and up to the largest training value.
    under = F.max(F.when(F.col("train") == 0, F.col("heldout")))
    within = F.min(F.when(F.col("train") == F.col("train_n"), F.col("heldout")))
    found = below.join(totals, "key").groupBy("key").agg(
        F.max(F.abs(share("train") - share("heldout"))).alias("gap"),
        (F.coalesce(under, F.lit(0)) + F.max("heldout_n") - within).alias("outside"),
    )
    features = spark.createDataFrame([(c,) for c in NUMERIC_COLUMNS], "key string")
    both = (F.col("train_n") > 0) & (F.col("heldout_n") > 0)
    return features.join(totals, "key", "left").join(found, "key", "left").select(
        F.col("key").alias("feature"),
        F.coalesce("train_n", F.lit(0)).alias("train_n"),
        F.coalesce("heldout_n", F.lit(0)).alias("heldout_n"),
        F.when(both, F.col("gap")).alias("gap"),
        F.when(both, F.col("outside")).alias("outside"),
    )
