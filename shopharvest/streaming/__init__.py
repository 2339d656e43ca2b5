"""Structured Streaming jobs: run notices, running tenants, member upserts and publishing.

Every job reads its input with ``readStream`` and an explicit schema, keeps its state in
Spark's checkpointed state store, and writes through ``foreachBatch`` sinks that are
idempotent per batch id, so a replayed micro-batch leaves the same output and a restart
from the checkpoint neither loses nor duplicates anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

def read_stream(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """A Parquet table as a streaming DataFrame.

    ``path`` is a folder of Parquet files (new files are picked up as they land), or a
    single file, which is read through its folder with a file-name filter.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())
    return reader.parquet(path)


def drain(query: StreamingQuery, seconds: int | None = None) -> None:
    """Wait until an ``availableNow`` query has worked off its input, for ``seconds`` at most if given."""
    finished = True
    if seconds is None:
        query.awaitTermination()
    else:
        finished = query.awaitTermination(seconds)
    if not finished:
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} did not drain within {seconds}s")
    if query.exception() is not None:
        raise query.exception()
