"""Readers and small helpers that the text jobs share."""

from __future__ import annotations

import ctypes
import os
import shutil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Text handled at once inside a task; bounds a worker's memory whatever the batch size.
SLICE_BYTES = 2 << 20


_sent_to: set[str] = set()


def send_package(spark: SparkSession) -> None:
    """Send this package to the executors once, so that they need no installed copy."""
    context = spark.sparkContext
    if context.applicationId not in _sent_to:
        _sent_to.add(context.applicationId)
        # Spark's own folder for files to send; it goes when the session ends.
        target = Path(SparkFiles.getRootDirectory(), "packages", "shopharvest")
        package = Path(__file__).parents[1]
        context.addPyFile(shutil.make_archive(str(target), "zip", package.parent, package.name))


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One of the text tables (``<folder>/<table>.parquet``)."""
    send_package(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def fold(key: Column, folds: int) -> Column:
    """Number of the fold that a key falls in: crc32 of its text modulo ``folds``."""
    return F.crc32(key.cast("string")) % folds


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def text_column(batch: pa.RecordBatch, name: str) -> pa.Array:
    """A string column as large strings, null as empty text."""
    return pc.fill_null(batch.column(name).cast(pa.large_string()), "")


def slices(batches, text: str, most_bytes: int = SLICE_BYTES):
    """Cut record batches so that each holds about ``most_bytes`` of text, one row at least.

    Workers live on between tasks, so spare memory is given back at the end.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(size.astype(np.int64)) // most_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)
        del batch
    release_memory()


def release_memory() -> None:
    """Return memory that this process holds for reuse to the system, where it can."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions start, start+1, ... of every piece, one piece after another."""
    ends = np.cumsum(lengths)
    if not len(ends):
        return np.empty(0, np.int64)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1])
