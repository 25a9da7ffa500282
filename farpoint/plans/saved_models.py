"""Jobs that score connection tables against the stored k-means models.

Each job reads the stored centres (``model_centers``), learns every model's
scaling and per-cluster thresholds from the training log (``conn_log``) and
scores a table with all models in one scan.  A row is scored by a model only
when it has every one of the model's features; repeated rows count each time.
"""

from __future__ import annotations

import datetime as dt
import time
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farpoint.functions.vectors import euclidean_distance, squared_distance_to_point
from farpoint.operators.scoring import (
    CentreModel,
    Detector,
    cluster_catalog,
    complete,
    fit_scaling,
    read_models,
    scaled_features,
    score,
    train_detector,
)
from farpoint.operators.components import connected_components
from farpoint.operators.detector_store import load_detector as load_saved_detector
from farpoint.operators.detector_store import save_detector
from farpoint.operators.silhouette import row_silhouettes
from farpoint.operators.sweeps import key_of, micros, quantiles, session_numbers
from farpoint.schema import NUMERIC_COLUMNS
from farpoint.sources import run_metrics
from farpoint.sources.files import read_delimited, write_delimited
from farpoint.sources.tables import read_table
from farpoint.session import shared_folder, stored, work_folder


def load_models(spark: SparkSession, folder: str) -> list[CentreModel]:
    return read_models(read_table(spark, folder, "model_centers"))


def load_detector(spark: SparkSession, folder: str) -> Detector:
    """Stored models with scaling and thresholds learnt from the training log."""
    return train_detector(spark, load_models(spark, folder), read_table(spark, folder, "conn_log"))


def _pick_model(models: list[CentreModel], model_id: int | None, largest: bool = False) -> CentreModel:
    if model_id is None:
        return models[-1] if largest else models[0]
    for model in models:
        if model.model_id == model_id:
            return model
    raise KeyError(f"no model {model_id}")


def _training_scores(spark: SparkSession, folder: str, keep=("conn_id",)) -> tuple[list[CentreModel], DataFrame]:
    models = load_models(spark, folder)
    train = read_table(spark, folder, "conn_log")
    return models, score(train, models, fit_scaling(train, models), keep)


def _per_cluster(spark: SparkSession, models: list[CentreModel], scored: DataFrame) -> DataFrame:
    """Rows, largest and summed dist per cluster, empty clusters included (0)."""
    grouped = scored.groupBy("model_id", F.col("prediction").alias("cluster_id")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("dist").alias("max_dist"),
        F.sum("dist").alias("sum_dist"),
    )
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    return (
        cluster_catalog(spark, models)
        .join(grouped, ["model_id", "cluster_id"], "left")
        .select(
            "model_id",
            "cluster_id",
            rows.alias("rows"),
            F.coalesce(F.col("max_dist"), F.lit(0.0)).alias("threshold"),
            F.when(rows > 0, F.col("sum_dist") / rows).otherwise(F.lit(0.0)).alias("mean_dist"),
            F.coalesce(F.col("sum_dist"), F.lit(0.0)).alias("sum_dist"),
        )
    )


def cluster_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest centre of every stored model for each held-out connection."""
    detector_models = load_models(spark, folder)
    train = read_table(spark, folder, "conn_log")
    scaling = fit_scaling(train, detector_models)
    holdout = read_table(spark, folder, "conn_holdout")
    return score(holdout, detector_models, scaling, ["conn_id"]).select("model_id", "conn_id", "prediction")


def distance_to_centroid(spark: SparkSession, folder: str) -> DataFrame:
    """Each training row's distance to its nearest centre, for every stored model."""
    _, scored = _training_scores(spark, folder)
    return scored.select("model_id", "conn_id", "prediction", "dist")


def cluster_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows attracted by each centre, empty centres included, with their share."""
    models, scored = _training_scores(spark, folder, keep=())
    stats = _per_cluster(spark, models, scored)
    total = F.sum("rows").over(Window.partitionBy("model_id"))
    return stats.select(
        "model_id",
        "cluster_id",
        "rows",
        F.when(total > 0, F.col("rows") / total).alias("share"),
    )


def cluster_thresholds(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Each cluster's threshold: its largest training distance, 0 when empty.

    The thresholds are stored as a Parquet table beside the models (under
    ``out``, by default a fresh folder in the shared checkpoint folder) and
    returned as read back from there.
    """
    models, scored = _training_scores(spark, folder, keep=())
    stats = _per_cluster(spark, models, scored).select("model_id", "cluster_id", "rows", "threshold")
    out = out or work_folder(spark, "thresholds")
    stats.coalesce(1).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def cluster_mean_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Mean training distance per cluster, 0 for an empty cluster."""
    models, scored = _training_scores(spark, folder, keep=())
    return _per_cluster(spark, models, scored).select("model_id", "cluster_id", "rows", "mean_dist")


def clustering_score(spark: SparkSession, folder: str) -> DataFrame:
    """Unweighted mean over a model's clusters of their mean distance (empty = 0)."""
    models, scored = _training_scores(spark, folder, keep=())
    return (
        _per_cluster(spark, models, scored)
        .groupBy("model_id")
        .agg(F.count(F.lit(1)).cast("int").alias("k"), F.sum("mean_dist").alias("_total"))
        .select("model_id", "k", (F.col("_total") / F.col("k")).alias("score"))
    )


def total_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of training distances to the nearest centre, per model."""
    models, scored = _training_scores(spark, folder, keep=())
    return (
        _per_cluster(spark, models, scored)
        .groupBy("model_id")
        .agg(F.sum("rows").cast("bigint").alias("rows"), F.sum("sum_dist").alias("total_distance"))
    )


def _flag_holdout(spark: SparkSession, folder: str, keep) -> DataFrame:
    detector = load_detector(spark, folder)
    return detector.flag(read_table(spark, folder, "conn_holdout"), keep)


def anomaly_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Every scored held-out row with its cluster, distance, threshold and 0/1 flag."""
    return _flag_holdout(spark, folder, ["conn_id"]).select(
        "model_id", "conn_id", "prediction", "dist", "threshold", "anomaly"
    )


def detect_heldout_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out rows farther from their nearest centre than the cluster's threshold."""
    return (
        _flag_holdout(spark, folder, ["conn_id"])
        .where(F.col("anomaly") == 1)
        .select("model_id", "conn_id", "prediction", "dist", "threshold")
    )


def find_anomalies(spark: SparkSession, folder: str, model_id: int | None = None) -> DataFrame:
    """One model's anomalous held-out rows with all their columns (default: largest id)."""
    model = _pick_model(load_models(spark, folder), model_id, largest=True)
    detector = train_detector(spark, [model], read_table(spark, folder, "conn_log"))
    holdout = read_table(spark, folder, "conn_holdout")
    return (
        detector.flag(holdout, holdout.columns)
        .where(F.col("anomaly") == 1)
        .select(*holdout.columns, "prediction", "dist", "threshold")
    )


def top_anomalies(spark: SparkSession, folder: str, top: int = 20) -> DataFrame:
    """Per model, the held-out connections exceeding their threshold by the most.

    The limit per model is pushed below the shuffle by Spark's window group
    limit, so each task sends at most ``top`` rows per model.
    """
    excess = (
        _flag_holdout(spark, folder, ["conn_id"])
        .where(F.col("anomaly") == 1)
        .groupBy("model_id", "conn_id")
        .agg(F.max(F.col("dist") - F.col("threshold")).alias("excess"))
    )
    order = Window.partitionBy("model_id").orderBy(F.col("excess").desc(), F.col("conn_id").asc())
    return (
        excess.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .select("model_id", F.col("rank").cast("int").alias("rank"), "conn_id", "excess")
    )


def cross_model_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """For each held-out connection id: how many models score it and how many flag it.

    One grouped aggregate over the scored rows plus every held-out id (so ids
    no model scores still appear): the per-id sets hold at most one entry per
    model, so they stay model-sized however often an id repeats, and they
    combine per task before the shuffle.
    """
    detector = load_detector(spark, folder)
    holdout = read_table(spark, folder, "conn_holdout")
    scored = detector.flag(holdout, ["conn_id"]).select("conn_id", "model_id", "anomaly")
    every_id = holdout.select("conn_id", F.lit(None).cast("bigint").alias("model_id"), F.lit(0).alias("anomaly"))
    return (
        scored.unionByName(every_id)
        .groupBy("conn_id")
        .agg(
            F.size(F.collect_set("model_id")).cast("int").alias("models_scored"),
            F.size(F.collect_set(F.when(F.col("anomaly") == 1, F.col("model_id")))).cast("int").alias("models_flagging"),
        )
    )


def anomalies_by_source_host(spark: SparkSession, folder: str) -> DataFrame:
    """Scored and flagged held-out rows per source host and model, hosts with a flag only."""
    return (
        _flag_holdout(spark, folder, ["src_host"])
        .groupBy("model_id", "src_host")
        .agg(F.count(F.lit(1)).alias("scored"), F.sum("anomaly").cast("bigint").alias("flagged"))
        .where(F.col("flagged") > 0)
    )


def anomaly_rate_by_service(spark: SparkSession, folder: str) -> DataFrame:
    """Share of held-out rows flagged per service and model."""
    return (
        _flag_holdout(spark, folder, ["service"])
        .groupBy("model_id", "service")
        .agg(F.count(F.lit(1)).alias("scored"), F.sum("anomaly").cast("bigint").alias("flagged"))
        .withColumn("rate", F.col("flagged") / F.col("scored"))
    )


def anomaly_counts_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Scored and flagged held-out rows per calendar day of the event time."""
    return (
        _flag_holdout(spark, folder, ["ts"])
        .groupBy("model_id", F.to_date("ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("scored"), F.sum("anomaly").cast("bigint").alias("flagged"))
    )


def _counts_by_class(spark: SparkSession, folder: str, flagged: DataFrame, counts: dict) -> DataFrame:
    """``counts`` of flagged rows per model and attack class of their label; null without a known label.

    Rows are counted per label first, so the join only sees one row for each
    model and label, however common a label is.
    """
    classes = read_table(spark, folder, "attack_classes").select("label", "attack_class")
    per_label = flagged.groupBy("model_id", "label").agg(*(c.alias(n) for n, c in counts.items()))
    return per_label.join(classes, "label", "left").groupBy("model_id", "attack_class").agg(*(F.sum(n).alias(n) for n in counts))


def detection_vs_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Scored and flagged held-out rows per model and attack class of their label."""
    counts = {"scored": F.count(F.lit(1)), "flagged": F.sum("anomaly")}
    counted = _counts_by_class(spark, folder, _flag_holdout(spark, folder, ["label"]), counts)
    return counted.withColumn("attack_class", F.coalesce("attack_class", F.lit("unlabelled")))


def detection_precision_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Precision and recall of each model's flags for attacks, on labelled held-out rows."""
    detector = load_detector(spark, folder)
    flagged = detector.flag(read_table(spark, folder, "conn_holdout"), ["label"])
    counts = {"flagged": F.sum("anomaly"), "passed": F.sum(1 - F.col("anomaly"))}
    attack = F.col("attack_class") != "benign"
    counts = _counts_by_class(spark, folder, flagged, counts).groupBy("model_id").agg(
        F.sum(F.when(attack, F.col("flagged"))).alias("tp"),
        F.sum(F.when(~attack, F.col("flagged"))).alias("fp"),
        F.sum(F.when(attack, F.col("passed"))).alias("fn"),
        F.sum(F.when(~attack, F.col("passed"))).alias("tn"),
    )
    models = cluster_catalog(spark, detector.models).select("model_id").distinct()
    zero = F.lit(0).cast("bigint")
    counts = models.join(counts, "model_id", "left").select(
        "model_id", *[F.coalesce(c, zero).alias(c) for c in ("tp", "fp", "fn", "tn")]
    )
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return counts.select(
        "model_id", "tp", "fp", "fn", "tn",
        F.when(tp + fp > 0, tp / (tp + fp)).alias("precision"),
        F.when(tp + fn > 0, tp / (tp + fn)).alias("recall"),
    )


def cluster_label_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Ground-truth labels making up each training cluster, with their share."""
    _, scored = _training_scores(spark, folder, keep=["label"])
    counts = scored.groupBy("model_id", "prediction", "label").agg(F.count(F.lit(1)).alias("rows"))
    cluster_rows = F.sum("rows").over(Window.partitionBy("model_id", "prediction"))
    return counts.withColumn("share", F.col("rows") / cluster_rows)


def threshold_drift_by_week(spark: SparkSession, folder: str) -> DataFrame:
    """Each cluster's threshold recomputed from each Monday-based week of training data."""
    models, scored = _training_scores(spark, folder, keep=["ts"])
    weekly = scored.groupBy(
        "model_id",
        F.col("prediction").alias("cluster_id"),
        F.to_date(F.date_trunc("week", "ts")).alias("week_start"),
    ).agg(F.count(F.lit(1)).alias("rows"), F.max("dist").alias("threshold"))
    weeks = weekly.select("model_id", "week_start").distinct()
    grid = weeks.join(cluster_catalog(spark, models), "model_id")
    return grid.join(weekly, ["model_id", "cluster_id", "week_start"], "left").select(
        "model_id",
        "cluster_id",
        "week_start",
        F.coalesce("rows", F.lit(0).cast("bigint")).alias("rows"),
        F.coalesce("threshold", F.lit(0.0)).alias("threshold"),
    )


QUANTILES = (0.5, 0.9, 0.99)


def approx_distance_quantiles(
    spark: SparkSession, folder: str, quantiles=QUANTILES, accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of training distance per cluster (rank error 1/accuracy)."""
    _, scored = _training_scores(spark, folder, keep=())
    grouped = scored.groupBy("model_id", F.col("prediction").alias("cluster_id")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("dist", list(quantiles), accuracy).alias("_values"),
    )
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return grouped.select(
        "model_id", "cluster_id", "rows",
        F.explode(F.arrays_zip(qs.alias("q"), F.col("_values").alias("value"))).alias("_z"),
    ).select("model_id", "cluster_id", F.col("_z.q").alias("q"), "rows", F.col("_z.value").alias("value"))


def centroid_table(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored centre per feature, in scaled units and back in raw units."""
    centres = read_table(spark, folder, "model_centers")
    models = read_models(centres)
    scaling = fit_scaling(read_table(spark, folder, "conn_log"), models)
    deviations = [
        (m.model_id, f, scaling.deviations(m.features).get(f)) for m in models for f in m.features
    ]
    deviation_table = spark.createDataFrame(deviations, "model_id bigint, feature string, deviation double")
    exploded = centres.dropDuplicates(["model_id", "cluster_id"]).select(
        "model_id", "cluster_id",
        F.posexplode(F.arrays_zip(F.col("feature_names").alias("feature"), F.col("center").alias("scaled"))),
    ).select("model_id", "cluster_id", F.col("col.feature").alias("feature"), F.col("col.scaled").alias("scaled"))
    s = F.col("deviation")
    return exploded.join(F.broadcast(deviation_table), ["model_id", "feature"], "left").select(
        "model_id", "cluster_id", "feature", "scaled",
        F.when(s.isNull() | (s == 0), F.lit(0.0)).otherwise(F.col("scaled") * s).alias("raw"),
    )


def cluster_members(
    spark: SparkSession, folder: str, model_id: int | None = None, cluster_id: int = 0
) -> DataFrame:
    """Scaled feature vectors of the training rows assigned to one cluster (default: smallest model, 0)."""
    model = _pick_model(load_models(spark, folder), model_id)
    train = read_table(spark, folder, "conn_log")
    scaling = fit_scaling(train, [model])
    assigned = score(train, [model], scaling, ["conn_id", *model.features])
    return assigned.where(F.col("prediction") == cluster_id).select(
        "conn_id", F.array(*scaled_features(model, scaling)).alias("features")
    )


def distances_to_point(
    spark: SparkSession, folder: str, model_id: int | None = None, cluster_id: int = 0
) -> DataFrame:
    """Each held-out row's distance to one stored centre (not necessarily its nearest)."""
    models = load_models(spark, folder)
    model = _pick_model(models, model_id)
    scaling = fit_scaling(read_table(spark, folder, "conn_log"), [model])
    holdout = read_table(spark, folder, "conn_holdout")
    values = scaled_features(model, scaling)
    return holdout.where(complete(model.features)).select(
        "conn_id", F.sqrt(squared_distance_to_point(values, model.centre(cluster_id))).alias("distance")
    )


def euclidean_distance_between_centres(spark: SparkSession, folder: str) -> DataFrame:
    """Distance between every pair of centres a < b of each stored model.

    The pairs come from the model table itself, whose size is checked when
    the models are read, so the pair count is bounded by k squared per model.
    """
    centres = read_table(spark, folder, "model_centers")
    read_models(centres)
    slim = centres.dropDuplicates(["model_id", "cluster_id"]).select("model_id", "cluster_id", "center")
    a = slim.select("model_id", F.col("cluster_id").alias("cluster_a"), F.col("center").alias("_ca"))
    b = slim.select("model_id", F.col("cluster_id").alias("cluster_b"), F.col("center").alias("_cb"))
    return (
        a.join(b, "model_id")
        .where(F.col("cluster_a") < F.col("cluster_b"))
        .select("model_id", "cluster_a", "cluster_b", euclidean_distance("_ca", "_cb").alias("distance"))
    )


def model_center_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Checks of each stored model: centre count, numbering, vector lengths, feature names."""
    centres = read_table(spark, folder, "model_centers")
    known = F.array(*[F.lit(c) for c in NUMERIC_COLUMNS])
    audit = centres.groupBy("model_id").agg(
        F.min("k").alias("k"),
        F.max("k").alias("_max_k"),
        F.count(F.lit(1)).cast("int").alias("center_rows"),
        F.countDistinct("cluster_id").alias("_ids"),
        F.min("cluster_id").alias("_min_id"),
        F.max("cluster_id").alias("_max_id"),
        F.bool_and(F.size("center") == F.size("feature_names")).alias("lengths_match"),
        F.bool_and(F.forall("feature_names", lambda f: F.array_contains(known, f))).alias("features_known"),
    )
    k_consistent = (F.col("k") == F.col("_max_k")) & (F.col("center_rows") == F.col("k"))
    contiguous = (
        (F.col("_ids") == F.col("center_rows"))
        & (F.col("_min_id") == 0)
        & (F.col("_max_id") == F.col("center_rows") - 1)
    )
    return audit.select(
        "model_id",
        "k",
        "center_rows",
        F.coalesce(k_consistent, F.lit(False)).alias("k_consistent"),
        F.coalesce(contiguous, F.lit(False)).alias("ids_contiguous"),
        F.coalesce("lengths_match", F.lit(False)).alias("lengths_match"),
        F.coalesce("features_known", F.lit(False)).alias("features_known"),
    ).withColumn(
        "valid",
        F.col("k_consistent") & F.col("ids_contiguous") & F.col("lengths_match") & F.col("features_known"),
    )


def export_anomalies_delimited(
    spark: SparkSession, folder: str, out: str | None = None, max_files: int = 200, mode: str = "overwrite"
) -> DataFrame:
    """Write each model's flagged held-out rows as headerless pipe-separated text; read it back.

    Data that this run did not make is never replaced (see ``session.save_mode``).
    """
    out = out or work_folder(spark, "anomalies-text")
    flagged = (
        _flag_holdout(spark, folder, ["conn_id", "src_host"])
        .where(F.col("anomaly") == 1)
        .select("model_id", "conn_id", "src_host", "prediction", "dist", "threshold")
    )
    write_delimited(flagged, out, mode=mode, max_files=max_files)
    return read_delimited(spark, out, flagged.schema)


def save_reload_detect(
    spark: SparkSession, folder: str, out: str | None = None, overwrite: bool = False
) -> DataFrame:
    """Save the trained detector, reload it in a fresh session and score the held-out rows.

    The reloaded detector carries its own scaling and thresholds, so scoring
    reads only the held-out table.
    """
    out = out or work_folder(spark, "detector")
    save_detector(spark, load_detector(spark, folder), out, overwrite=overwrite)
    fresh = spark.newSession()
    reloaded = load_saved_detector(fresh, out)
    holdout = read_table(fresh, folder, "conn_holdout")
    return reloaded.flag(holdout, ["conn_id"]).select(
        "model_id", "conn_id", "prediction", "dist", "threshold", "anomaly"
    )


def score_and_log_run(
    spark: SparkSession,
    folder: str,
    metrics_path: str | None = None,
    technique: str = "stored_model_scoring",
) -> DataFrame:
    """Score every stored model on the training log and append one metrics row per model.

    The metrics table is only ever appended to; each row carries its run's
    start time to the microsecond, so runs in the same minute stay apart.
    Returns this run's rows, read back from the table.
    """
    metrics_path = metrics_path or work_folder(spark, "run-metrics")
    started = time.monotonic()
    run_at = run_metrics.now()
    models, scored = _training_scores(spark, folder, keep=())
    stats = _per_cluster(spark, models, scored).collect()
    duration = time.monotonic() - started
    per_model: dict[int, list] = {}
    for row in stats:
        per_model.setdefault(int(row["model_id"]), []).append(row)
    rows = []
    for model in models:
        clusters = per_model.get(model.model_id, [])
        k = len(model.cluster_ids)
        rows.append((
            model.model_id,
            technique,
            k,
            sum(int(c["rows"]) for c in clusters),
            sum(float(c["mean_dist"]) for c in clusters) / k,
            sum(float(c["sum_dist"]) for c in clusters),
            sum(1 for c in clusters if int(c["rows"]) == 0),
            run_at,
            duration,
        ))
    return run_metrics.append_run(spark, metrics_path, run_at, rows)


def explain_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """How much each feature adds to a flagged held-out row's distance from its nearest centre.

    One row per flagged row and feature: its value, the centre's value in the
    same unit, and the feature's share of the squared distance.
    """
    detector = load_detector(spark, folder)
    features = list(dict.fromkeys(f for m in detector.models for f in m.features))
    flagged = detector.flag(read_table(spark, folder, "conn_holdout"), ["conn_id", *features]).where(F.col("anomaly") == 1)
    centres = [
        (m.model_id, c, f, detector.scaling.deviations(m.features).get(f) or 0.0, x)
        for m in detector.models for c in m.cluster_ids for f, x in zip(m.features, m.centre(c))
    ]
    centres = spark.createDataFrame(centres, "model_id bigint, prediction int, feature string, _s double, _centre double")
    per_cluster = centres.groupBy("model_id", "prediction").agg(F.collect_list(F.struct("feature", "_s", "_centre")).alias("_features"))
    values = F.create_map(*[x for f in features for x in (F.lit(f), F.col(f).cast("double"))])
    parts = flagged.select("model_id", "conn_id", "prediction", "dist", values.alias("_values")).join(per_cluster, ["model_id", "prediction"])
    value, s, centre = F.col("_values")[F.col("_f.feature")], F.col("_f._s"), F.col("_f._centre")
    usable = (s > 0) & (s < float("inf"))
    apart = F.when(usable, value / s).otherwise(0.0) - centre
    return parts.withColumn("_f", F.explode("_features")).select(
        "model_id", "conn_id", F.col("_f.feature").alias("feature"), value.alias("value"),
        F.when(usable, centre * s).otherwise(0.0).alias("center_value"),
        (apart * apart / (F.col("dist") * F.col("dist"))).alias("share"),
    )


INCIDENT_GAP = dt.timedelta(hours=24)


def alert_incidents(spark: SparkSession, folder: str, gap: dt.timedelta = INCIDENT_GAP) -> DataFrame:
    """Flagged held-out connections of a source host grouped into incidents.

    Connections belong together while each comes at most ``gap`` after the one
    before it, so analysts see one alert for a lasting attack.
    """
    columns = ["conn_id", "ts", "src_host", "dst_host"]
    flagged = _flag_holdout(spark, folder, columns).where(F.col("anomaly") == 1)
    flagged = stored(flagged.select("model_id", *columns, (F.col("dist") - F.col("threshold")).alias("excess")), "flagged")
    return incidents(flagged, gap)


def incidents(flagged: DataFrame, gap: dt.timedelta) -> DataFrame:
    """One row per incident of flagged connections with ``model_id``, ``src_host``, ``dst_host``, ``conn_id``, ``ts`` and ``excess``."""
    key = F.concat(F.col("model_id").cast("string"), F.lit("/"), key_of("src_host"))
    keyed = flagged.select("*", key.alias("key"), micros("ts").alias("time"))
    sessions = session_numbers(keyed, F.col("key"), F.col("time"), gap // dt.timedelta(microseconds=1))
    return keyed.join(sessions, ["key", "time"]).groupBy("model_id", "src_host", "session").agg(
        F.min("ts").alias("started_at"),
        F.max("ts").alias("ended_at"),
        F.countDistinct("conn_id").alias("connections"),
        F.countDistinct("dst_host").alias("dst_hosts"),
        F.max("excess").alias("max_excess"),
    ).drop("session")


def attack_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    """Hosts that flagged held-out connections link, directly or through others, as one campaign per group."""
    columns = ["conn_id", "ts", "src_host", "dst_host"]
    flagged = _flag_holdout(spark, folder, columns).where(F.col("anomaly") == 1)
    return campaigns(stored(flagged.select("model_id", *columns), "flagged"))


def campaigns(flagged: DataFrame) -> DataFrame:
    """One row per campaign of flagged connections with ``model_id``, ``conn_id``, ``ts``, ``src_host`` and ``dst_host``.

    A campaign is named after its first host.  Models are kept apart.
    """
    host = lambda c: F.struct("model_id", F.col(c).alias("host"))
    components = connected_components(flagged.select(host("src_host").alias("a"), host("dst_host").alias("b")))
    components = stored(components, "campaigns")

    def in_campaign(rows: DataFrame) -> DataFrame:
        return rows.join(components, "node", "left").withColumn("_campaign", F.coalesce("component", "node"))

    nodes = flagged.select(F.explode(F.array(host("src_host"), host("dst_host"))).alias("node")).distinct()
    sizes = in_campaign(nodes).groupBy("_campaign").agg(F.count(F.lit(1)).alias("hosts"))
    seen = in_campaign(flagged.withColumn("node", host("src_host"))).groupBy("_campaign").agg(
        F.countDistinct("conn_id").alias("connections"), F.min("ts").alias("started_at"), F.max("ts").alias("ended_at")
    )
    return sizes.join(seen, "_campaign").select(
        "_campaign.model_id", F.col("_campaign.host").alias("campaign"), "hosts", "connections", "started_at", "ended_at"
    )


def cluster_silhouette(spark: SparkSession, folder: str) -> DataFrame:
    """How well each stored model separates its clusters on the training log.

    A cluster's silhouette is the mean over its rows, null without rows;
    ``model_silhouette`` is the mean over all rows of the model.
    """
    models, train = load_models(spark, folder), read_table(spark, folder, "conn_log")
    rows = row_silhouettes(train, models, fit_scaling(train, models))
    per_cluster = rows.groupBy("model_id", F.col("prediction").alias("cluster_id")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("silhouette").alias("_sum")
    )
    of_model = Window.partitionBy("model_id")
    return cluster_catalog(spark, models).join(per_cluster, ["model_id", "cluster_id"], "left").select(
        "model_id", "cluster_id", F.coalesce("rows", F.lit(0)).alias("rows"),
        (F.col("_sum") / F.col("rows")).alias("silhouette"),
        (F.sum("_sum").over(of_model) / F.sum("rows").over(of_model)).alias("model_silhouette"),
    )


TRADEOFF_SHARES = (0.9, 0.99, 0.999, 1.0)


def threshold_tradeoff(spark: SparkSession, folder: str, shares=TRADEOFF_SHARES) -> DataFrame:
    """What each model would flag if thresholds were lower quantiles of training distance.

    One row per model and quantile: flagged held-out rows, attacks and benign
    rows among them, and the share of all scored attacks that is flagged.
    """
    models, train = load_models(spark, folder), read_table(spark, folder, "conn_log")
    scaling = fit_scaling(train, models)
    trained = score(train, models, scaling)
    key = F.concat_ws("/", "model_id", "prediction")
    exact = [Fraction(str(q)) for q in shares]
    limits = {r["key"]: r["values"] for r in quantiles(trained, key, F.col("dist"), exact).collect()}
    levels = [(m.model_id, c, limits.get(f"{m.model_id}/{c}", [0.0] * len(shares))) for m in models for c in m.cluster_ids]
    levels = spark.createDataFrame(levels, "model_id bigint, prediction int, _limits array<double>")
    scored = score(read_table(spark, folder, "conn_holdout"), models, scaling, ["label"])
    counts = {"scored": F.count(F.lit(1))}
    for i in range(len(shares)):
        above = (F.col("dist") > F.col("_limits")[i]) & ~F.isnan("dist")
        counts[f"flagged{i}"] = F.sum(above.cast("int"))
    counted = _counts_by_class(spark, folder, scored.join(levels, ["model_id", "prediction"]), counts)
    each = F.explode(F.array(*[F.struct(F.lit(float(q)).alias("q"), F.col(f"flagged{i}").alias("flagged")) for i, q in enumerate(shares)]))
    attack = F.col("attack_class") != "benign"
    totals = counted.select("model_id", "attack_class", "scored", each.alias("_e")).groupBy("model_id", "_e.q").agg(
        F.sum("_e.flagged").alias("flagged"),
        F.sum(F.when(attack, F.col("_e.flagged"))).alias("attacks_flagged"),
        F.sum(F.when(~attack, F.col("_e.flagged"))).alias("benign_flagged"),
        F.sum(F.when(attack, F.col("scored"))).alias("_attacks"),
    )
    every = spark.createDataFrame([(m.model_id, float(q)) for m in models for q in shares], "model_id bigint, q double")
    zero = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return every.join(totals, ["model_id", "q"], "left").select(
        "model_id", "q", zero("flagged"), zero("attacks_flagged"), zero("benign_flagged"),
        F.when(F.col("_attacks") > 0, F.col("attacks_flagged") / F.col("_attacks")).alias("recall"),
    )


def materialize_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every scored held-out row, checkpointed so later reports read it instead of rescoring.

    The checkpoint is written to the cluster's shared checkpoint folder
    (``spark.checkpoint.dir``) and cuts the lineage, so a lost executor costs
    a re-read of the checkpoint, not a rescoring.
    """
    shared_folder(spark)
    holdout = read_table(spark, folder, "conn_holdout")
    scored = load_detector(spark, folder).flag(holdout, holdout.columns)
    return scored.checkpoint(eager=True)
