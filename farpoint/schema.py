"""Connection-record schema: the 42 positional record columns and their roles.

A connection record carries 38 numeric measurements, three categorical
columns and a ground-truth label.  The label is never a feature.  Tables that
hold records add identifying columns in front of them (ids, times, hosts).
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 42 record columns in file order, with their types (the headerless CSV
# layout of the connection data set).
RECORD_FIELDS: tuple[tuple[str, str], ...] = (
    ("duration", "int"),
    ("protocol_type", "string"),
    ("service", "string"),
    ("flag", "string"),
    ("src_bytes", "int"),
    ("dst_bytes", "int"),
    ("land", "int"),
    ("wrong_fragment", "int"),
    ("urgent", "int"),
    ("hot", "int"),
    ("num_failed_logins", "int"),
    ("logged_in", "int"),
    ("num_compromised", "int"),
    ("root_shell", "int"),
    ("su_attempted", "int"),
    ("num_root", "int"),
    ("num_file_creations", "int"),
    ("num_shells", "int"),
    ("num_access_files", "int"),
    ("num_outbound_cmds", "int"),
    ("is_host_login", "int"),
    ("is_guest_login", "int"),
    ("count", "int"),
    ("srv_count", "int"),
    ("serror_rate", "double"),
    ("srv_serror_rate", "double"),
    ("rerror_rate", "double"),
    ("srv_rerror_rate", "double"),
    ("same_srv_rate", "double"),
    ("diff_srv_rate", "double"),
    ("srv_diff_host_rate", "double"),
    ("dst_host_count", "int"),
    ("dst_host_srv_count", "int"),
    ("dst_host_same_srv_rate", "double"),
    ("dst_host_diff_srv_rate", "double"),
    ("dst_host_same_src_port_rate", "double"),
    ("dst_host_srv_diff_host_rate", "double"),
    ("dst_host_serror_rate", "double"),
    ("dst_host_srv_serror_rate", "double"),
    ("dst_host_rerror_rate", "double"),
    ("dst_host_srv_rerror_rate", "double"),
    ("label", "string"),
)

RECORD_COLUMNS: tuple[str, ...] = tuple(name for name, _ in RECORD_FIELDS)
LABEL = "label"
CATEGORICAL_COLUMNS: tuple[str, ...] = ("protocol_type", "service", "flag")
NUMERIC_COLUMNS: tuple[str, ...] = tuple(
    name for name, kind in RECORD_FIELDS if kind != "string"
)
# Every record column except the label: the inputs a feature row needs.
FEATURE_INPUT_COLUMNS: tuple[str, ...] = tuple(c for c in RECORD_COLUMNS if c != LABEL)

# Columns that identify a logged connection, in front of the record columns.
CONNECTION_KEY_FIELDS: tuple[tuple[str, str], ...] = (
    ("conn_id", "bigint"),
    ("ts", "timestamp_ntz"),
    ("received_at", "timestamp_ntz"),
    ("src_host", "string"),
    ("dst_host", "string"),
)

_SPARK_TYPES = {
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def record_schema() -> T.StructType:
    """The 42-column record schema, every field nullable."""
    return T.StructType(
        [T.StructField(name, _SPARK_TYPES[kind], True) for name, kind in RECORD_FIELDS]
    )


def connection_schema() -> T.StructType:
    """Schema of a connection log: key columns followed by the record columns."""
    fields = [
        T.StructField(name, _SPARK_TYPES[kind], True) for name, kind in CONNECTION_KEY_FIELDS
    ]
    return T.StructType(fields + list(record_schema().fields))


def record_type(name: str) -> str:
    """The declared type name (int, double or string) of a record column."""
    for field, kind in RECORD_FIELDS:
        if field == name:
            return kind
    raise KeyError(name)
