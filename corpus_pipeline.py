"""Cleaning of a document corpus for training: filters, near duplicates, benchmark overlaps, packing.

Each stage takes (spark, docs, folder of tables) and returns what it keeps; ``run`` writes the
result of every stage to shared storage and reads it back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopharvest.llm.decontamination import find_overlaps
from shopharvest.llm.packing import pack_documents, placement
from shopharvest.llm.quality import fit_quality, score_quality
from shopharvest.llm.shinglejoin import similar_classes
from shopharvest.llm.tables import read, tokenizer_path
from shopharvest.llm.toxicity import fit_toxicity, score_toxicity
from shopharvest.session import write_once

LEAST_SCORE = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose probability of being toxic is low."""
    machine = fit_toxicity(docs, read(spark, folder, "labels"), F.lit(True))
    scored = score_toxicity(docs, machine, score="_toxic")
    return scored.where(F.col("_toxic") < LEAST_SCORE).select(*docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that are likely enough of good quality."""
    model = fit_quality(docs, read(spark, folder, "labels"), F.lit(True))
    scored = score_quality(docs, model, score="_quality")
    return scored.where(F.col("_quality") >= LEAST_SCORE).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares four fifths of its wording.

    Ids may be null or repeat: one row stays of each group, and one with an id if there is any.
    """
    # Written first, as rows must keep their numbers whenever they are read.
    rows = write_once(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    groups = similar_classes(rows, percent=80, size=5, key="_row")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))
    kept = groups.join(rows.select("_row", "doc_id"), "_row").groupBy("component_id").agg(first.alias("first"))
    return rows.join(kept.select("first._row"), "_row", "left_semi").select(*docs.columns)


def drop_benchmark_overlaps(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that hold no passage of a benchmark."""
    found = find_overlaps(docs, read(spark, folder, "benchmark"), overlaps="_overlaps")
    return found.where(F.size("_overlaps") == 0).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the ids of all remaining documents in training sequences."""
    return placement(pack_documents(docs, tokenizer_path("word_bpe_49k.json"), end_id=1))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("benchmark overlaps", drop_benchmark_overlaps),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the whole documents table."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = write_once(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
