"""Readers for the captured tables, always with an explicit schema.

Every table is scoped by ``tenant`` (one shop login account) and ``run_id`` (one capture of
it, epoch seconds of its start). Readers only select columns; callers filter, so Catalyst
pushes predicates and column pruning into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CAPTURED_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType(), False),
        T.StructField("tenant", T.StringType(), False),
        T.StructField("run_id", T.LongType(), False),
        T.StructField("kind", T.StringType(), False),
        T.StructField("page_no", T.IntegerType(), True),
        T.StructField("url", T.StringType(), False),
        T.StructField("params", T.MapType(T.StringType(), T.StringType()), False),
        T.StructField("captured_at", T.TimestampType(), False),
        T.StructField("html", T.StringType(), True),
    ]
)

MEMBER_EXPORT = T.StructType(
    [
        T.StructField("tenant", T.StringType(), False),
        T.StructField("run_id", T.LongType(), False),
        T.StructField("row_no", T.LongType(), False),
        T.StructField("record", T.MapType(T.StringType(), T.StringType()), False),
    ]
)

MEMBER_EXPORT_FILES = T.StructType(
    [
        T.StructField("file_id", T.LongType(), False),
        T.StructField("tenant", T.StringType(), False),
        T.StructField("run_id", T.LongType(), False),
        T.StructField("file_name", T.StringType(), False),
        T.StructField("delivered_at", T.TimestampType(), False),
        T.StructField("content", T.StringType(), True),
    ]
)

CAPTURE_MANIFEST = T.StructType(
    [T.StructField("line_no", T.LongType(), False), T.StructField("line", T.StringType(), False)]
)

RUN_NOTICES = T.StructType(
    [
        T.StructField("seq", T.LongType(), False),
        T.StructField("arrived_at", T.TimestampType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

MEMBER_CHANGES = T.StructType(
    [
        T.StructField("seq", T.LongType(), False),
        T.StructField("tenant", T.StringType(), False),
        T.StructField("run_id", T.LongType(), False),
        T.StructField("card_no", T.StringType(), False),
        T.StructField("deleted", T.BooleanType(), False),
        T.StructField("record_json", T.StringType(), True),
        T.StructField("changed_at", T.TimestampType(), False),
    ]
)

SCHEMAS = {
    "captured_pages": CAPTURED_PAGES,
    "member_export": MEMBER_EXPORT,
    "member_export_files": MEMBER_EXPORT_FILES,
    "capture_manifest": CAPTURE_MANIFEST,
    "run_notices": RUN_NOTICES,
    "member_changes": MEMBER_CHANGES,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a folder of tables (``<root>/<name>.parquet``)."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table under ``root`` with its declared schema (no inference)."""
    schema = SCHEMAS[name]
    df = spark.read.parquet(table_path(root, name))
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def captured_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "captured_pages")


def member_export(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "member_export")


def member_export_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "member_export_files")


def capture_manifest(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "capture_manifest")


def run_notices(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "run_notices")


def member_changes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "member_changes")
