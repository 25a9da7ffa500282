"""Reference SQL (DuckDB dialect) for queries whose result plain SQL can state.

Each query's SQL is a file in ``sql/`` named after the query and reading the
stored tables as views under their own names.  Queries over the stored
models share one prefix of common table expressions
(``stored_model_scores.sql``), which scores rows in long form: an
independent formulation of the scoring the DataFrame jobs do, used to check
them.
"""

from __future__ import annotations

from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")
SCORES_PREFIX = "stored_model_scores"

# Queries whose SQL runs after the stored-model scoring prefix.
SCORED_QUERIES = (
    "cluster_thresholds",
    "cluster_sizes",
    "cluster_mean_distance",
    "clustering_score",
    "total_distance",
    "anomaly_flag",
    "detect_heldout_anomalies",
    "cluster_assign",
    "distance_to_centroid",
    "anomaly_rate_by_service",
    "anomalies_by_source_host",
    "anomaly_counts_by_day",
    "cross_model_agreement",
    "detection_vs_labels",
    "detection_precision_recall",
    "cluster_label_mix",
    "top_anomalies",
    "threshold_drift_by_week",
    "find_anomalies",
    "distances_to_point",
    "cluster_members",
    "centroid_table",
)
# Queries whose SQL stands alone.
PLAIN_QUERIES = (
    "drop_label",
    "multi_path_scan",
    "single_path_scan",
    "table_sink",
    "dataset_counts",
    "run_history_compact",
    "latest_run_per_k",
    "late_arrival_profile",
    "heldout_category_drift",
    "unseen_category_rows",
    "euclidean_distance",
    "model_center_audit",
    "trailing_days_scan",
    "feature_columns",
    "category_index",
    "incomplete_feature_rows",
)


def _read(name: str) -> str:
    return (SQL_FOLDER / f"{name}.sql").read_text()


def oracle_queries() -> dict[str, str]:
    """Reference SQL by query name."""
    prefix = _read(SCORES_PREFIX)
    queries = {name: prefix + _read(name) for name in SCORED_QUERIES}
    queries.update({name: _read(name) for name in PLAIN_QUERIES})
    return queries
