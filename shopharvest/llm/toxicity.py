"""Toxicity scores from a factorization machine over hashed terms.

A document is the set of its words and word beginnings, hashed into a fixed number of places.
Each place has a weight and a short vector; a pair of terms adds the product of their vectors, so
an insult next to the mention of a group can count for more than the two apart. Beginnings let a
word count whatever its ending. Only places that tell the labels apart take part.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopharvest.llm.labelled import training_documents
from shopharvest.llm.tables import fold, ragged, read, slices, text_column

PLACES = 1 << 20
BEGINNINGS = (4, 5, 6, 7)  # letters of a word's beginning that count as terms too
_CUT = r"[\s!-/:-@\[-`{-~]+"


def word_places(word: str) -> list[int]:
    """Places of a word and its beginnings; 0 stands for no term."""
    if not word:
        return [0] * (1 + len(BEGINNINGS))
    crc = zlib.crc32
    return [
        crc(word.encode()) % (PLACES - 1) + 1,
        *(crc(b"^" + word[:n].encode()) % (PLACES - 1) + 1 if len(word) > n else 0 for n in BEGINNINGS),
    ]


def document_terms(texts: pa.Array, kept: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct places of every text, one text after another, and how many each text has.

    ``kept`` maps each place to its number among the places in use, or to -1.
    """
    parts = pc.split_pattern_regex(pc.utf8_lower(texts), _CUT)
    counts = pc.list_value_length(parts).to_numpy(zero_copy_only=False)
    words = pc.list_flatten(parts).dictionary_encode()
    row = np.repeat(np.arange(len(texts)), counts)
    index = words.indices.to_numpy(zero_copy_only=False)
    places = np.array([word_places(w) for w in words.dictionary.to_pylist()], np.int64)
    places = places.reshape(-1, 1 + len(BEGINNINGS))
    if kept is None:
        places[places == 0] = -1
    else:
        places = kept[places]
        useful = (places >= 0).any(1)[index]
        row, index = row[useful], index[useful]
    code = row[:, None] * PLACES + places[index]
    code = np.unique(code[places[index] >= 0])
    return code % PLACES, np.bincount(code // PLACES, minlength=len(texts))


def telling_places(training: DataFrame, most: int) -> np.ndarray:
    """The places whose presence tells the labels apart best, by the G-test, ``most`` at most."""

    def count(batches):
        seen = np.zeros((2, PLACES), np.int64)
        for batch in slices(batches, "text"):
            label = batch.column("label").to_numpy(zero_copy_only=False) > 0.5
            terms, counts = document_terms(text_column(batch, "text"))
            positive = np.repeat(label, counts)
            seen[1] += np.bincount(terms[positive], minlength=PLACES)
            seen[0] += np.bincount(terms[~positive], minlength=PLACES)
        place = np.flatnonzero(seen.any(0))
        yield pa.RecordBatch.from_arrays(
            [pa.array(place), pa.array(seen[0, place]), pa.array(seen[1, place])], names=["place", "clean", "marked"]
        )

    totals = training.agg(F.sum("label").alias("marked"), F.count("label").alias("all")).first()
    marked, everything = float(totals["marked"] or 0), float(totals["all"])
    if not 0 < marked < everything:
        return np.zeros(0, np.int64)

    def part(seen: str, share: float) -> Column:
        expected = (F.col("clean") + F.col("marked")) * F.lit(share)
        return F.when(F.col(seen) > 0, F.col(seen) * F.log(F.col(seen) / expected)).otherwise(0.0)

    places = (
        training.mapInArrow(count, "place long, clean long, marked long")
        .groupBy("place")
        .agg(F.sum("clean").alias("clean"), F.sum("marked").alias("marked"))
        .where(F.col("clean") + F.col("marked") >= 3)
        .withColumn("gain", part("clean", 1 - marked / everything) + part("marked", marked / everything))
        .where("gain > 5")
        .orderBy(F.desc("gain"), "place")
        .limit(most)
    )
    return np.array([r["place"] for r in places.select("place").collect()], np.int64)


class FactorizationMachine:
    """A bias, and for every place in use a weight and a vector of ``factors`` numbers."""

    def __init__(self, places: np.ndarray, factors: int = 4):
        self.kept = np.full(PLACES, -1, np.int32)
        self.kept[places] = np.arange(len(places))
        self.table = np.zeros((len(places), 1 + factors))
        self.table[:, 1:] = np.random.default_rng(7).normal(0, 0.05, (len(places), factors))
        self.bias = 0.0

    def _raw(self, terms: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        values = self.table[terms]
        row = np.repeat(np.arange(len(counts)), counts)
        total = np.stack([np.bincount(row, values[:, k], len(counts)) for k in range(values.shape[1])], 1)
        square = np.bincount(row, (values[:, 1:] ** 2).sum(1), len(counts))
        return values, total, self.bias + total[:, 0] + 0.5 * ((total[:, 1:] ** 2).sum(1) - square)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of the positive label for every text."""
        return _probability(self._raw(*document_terms(texts, self.kept))[2])

    def fit(self, terms: np.ndarray, counts: np.ndarray, labels: np.ndarray, epochs: int = 30, rate: float = 0.1):
        """Minimize log loss by steps of adaptive size over small groups of documents."""
        rng = np.random.default_rng(7)
        share = (labels.sum() + 0.5) / (len(labels) + 1)
        self.bias = float(np.log(share / (1 - share)))
        slope = np.full(self.table.shape, 1e-4)
        starts = np.cumsum(counts) - counts
        for _ in range(epochs if len(self.table) else 0):
            order = rng.permutation(len(counts))
            for first in range(0, len(order), 256):
                rows = order[first : first + 256]
                term = terms[ragged(starts[rows], counts[rows])]
                values, total, raw = self._raw(term, counts[rows])
                error = (_probability(raw) - labels[rows]) / len(rows)
                own = np.repeat(np.arange(len(rows)), counts[rows])
                change = np.concatenate([error[own, None], error[own, None] * (total[own, 1:] - values[:, 1:])], 1)
                step = np.stack([np.bincount(term, c, len(self.table)) for c in change.T], 1) + 1e-5 * self.table
                slope += step**2
                self.table -= rate * step / np.sqrt(slope)


def _probability(raw: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, learn: Column, most_documents: int = 20_000, most_places: int = 4096
) -> FactorizationMachine:
    """Fit on at most about ``most_documents`` labelled documents that ``learn`` selects by key.

    Without labels, or with one label only, every text gets the share of positive labels.
    """
    training = training_documents(docs, labels, "toxic", learn, most_documents)
    machine = FactorizationMachine(telling_places(training, most_places))
    kept = machine.kept

    def terms(batches):
        for batch in slices(batches, "text"):
            found, counts = document_terms(text_column(batch, "text"), kept)
            ends = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(ends, pa.array(found, pa.int32())), batch.column("label")],
                names=["terms", "label"],
            )

    rows = training.mapInArrow(terms, "terms array<int>, label double").toArrow()
    found = rows["terms"].combine_chunks()
    counts = pc.list_value_length(found).to_numpy(zero_copy_only=False).astype(np.int64)
    machine.fit(pc.list_flatten(found).to_numpy(zero_copy_only=False), counts, rows["label"].to_numpy())
    return machine


def score_toxicity(docs: DataFrame, machine: FactorizationMachine, text: str = "text", score: str = "score") -> DataFrame:
    """Add the probability that a text is toxic; a null text counts as empty.

    Every input row gives one row. An input column named like the score is replaced.
    """
    docs = docs.drop(score)
    sent = docs.sparkSession.sparkContext.broadcast(machine)
    schema = T.StructType([*docs.schema.fields, T.StructField(score, T.DoubleType())])

    def add(batches):
        for batch in slices(batches, text):
            found = pa.array(sent.value.score(text_column(batch, text)), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, found], names=schema.names)

    return docs.mapInArrow(add, schema)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; every fourth of the labels is held out for measuring."""
    docs = read(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    machine = fit_toxicity(docs, read(spark, folder, "labels"), ~held_out)
    scored = score_toxicity(docs.select("doc_id", "text"), machine)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
