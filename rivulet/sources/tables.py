"""Readers for stored tables, with explicit schemas for the project's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TOPIC_RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "topic_records": TOPIC_RECORD_SCHEMA,
    "group_offsets": T.StructType([
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("metadata", T.StringType()),
    ]),
    "stored_counts": T.StructType([
        T.StructField("_id", T.StringType()),
        T.StructField("word", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("updated_at", T.TimestampType()),
    ]),
    "points": T.StructType([
        T.StructField("point_id", T.LongType()),
        T.StructField("features", T.ArrayType(T.DoubleType())),
        T.StructField("weighCol", T.DoubleType()),
    ]),
    "probe_points": T.StructType([
        T.StructField("probe_id", T.LongType()),
        T.StructField("features", T.ArrayType(T.DoubleType())),
        T.StructField("received_at", T.TimestampType()),
    ]),
    "users": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
    ]),
    "edges": T.StructType([
        T.StructField("src", T.LongType()),
        T.StructField("dst", T.LongType()),
    ]),
    "node_vectors": T.StructType([
        T.StructField("node_id", T.LongType()),
        T.StructField("vector", T.ArrayType(T.DoubleType())),
    ]),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def stream_path(base_dir: str, name: str) -> str:
    """The table's path for a streaming reader, which takes a folder or a pattern but no single file.

    The pattern matches the table alone, stored as one file or as a folder of part files.
    """
    path = table_path(base_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``, with a declared schema when known.

    Declared schemas keep the column order and types stable; the parquet
    reader still prunes columns and pushes filters to the scan.
    """
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))
