"""Physical-plan checks: what the scoring jobs scan, shuffle and run."""

from farpoint.operators.scoring import CentreModel, read_models, train_detector
from farpoint.plans import saved_models, tables
from farpoint.sources.tables import read_table


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_the_columns_a_report_needs(spark, small):
    plan = physical(saved_models.detect_heldout_anomalies(spark, small))
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "label" not in read_schema and "src_host" not in read_schema and "conn_id" in read_schema


def test_top_anomalies_limit_each_model_before_the_shuffle(spark, small):
    plan = physical(saved_models.top_anomalies(spark, small))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_dedupe_aggregates_partially_before_the_shuffle(spark, small):
    plan = physical(tables.dedupe_connections(spark, small))
    assert "partial_max" in plan


def count_jobs(spark, action, group):
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup(group, group)
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(tracker.getJobIdsForGroup(group))


def test_threshold_jobs_do_not_grow_with_k(spark, small):
    train = read_table(spark, small, "conn_log")
    base = read_models(read_table(spark, small, "model_centers"))[0]
    counts = []
    for k in (2, 12):
        centres = tuple(tuple(float(i + j) for j in range(len(base.features))) for i in range(k))
        model = CentreModel(1, k, base.features, tuple(range(k)), centres)
        counts.append(count_jobs(spark, lambda m=model: train_detector(spark, [m], train), f"thresholds-{k}"))
    assert counts[0] == counts[1]
