"""Quality scores: kernel ridge regression on statistics of a document, then calibration.

Random Fourier features stand in for a Gaussian kernel, so that fitting needs only sums over the
training documents: every partition adds up its own normal equations and one small system is
solved. Isotonic regression turns the ridge scores into probabilities.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopharvest.llm.labelled import training_documents
from shopharvest.llm.tables import fold, read, slices, text_column
from shopharvest.llm.words import split_words

_UPPER, _DIGIT, _MARK, _SPACE, _BAR, _OTHER = range(6)
_KINDS = np.full(256, -1, np.int8)
_KINDS[ord("A") : ord("Z") + 1] = _UPPER
_KINDS[ord("0") : ord("9") + 1] = _DIGIT
_KINDS[[ord(c) for c in "#$%&*!@^~=<>{}[]\\/_+"]] = _MARK
_KINDS[[ord(c) for c in " \t\r\n"]] = _SPACE
_KINDS[ord("|")] = _BAR
_KINDS[[ord(c) for c in ".,;:?'\"()-"]] = _OTHER


def document_statistics(texts: pa.Array) -> np.ndarray:
    """Fifteen numbers for every text: length, words, kinds of characters and repetition."""
    rows = len(texts)
    size = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    raw = np.frombuffer("".join(texts.to_pylist()).encode(), np.uint8)
    of_byte = np.repeat(np.arange(rows), size)
    kind = _KINDS[raw]
    kinds = np.bincount(of_byte * 7 + kind + 1, minlength=rows * 7).reshape(rows, 7)[:, 1:]
    parts = split_words(texts)
    of_word = np.repeat(np.arange(rows), pc.list_value_length(parts).to_numpy(zero_copy_only=False))
    words = pc.list_flatten(parts)
    kept = pc.binary_length(words).to_numpy(zero_copy_only=False) > 0
    of_word, words = of_word[kept], words.filter(pa.array(kept)).dictionary_encode()
    counts = np.bincount(of_word, minlength=rows)
    word = words.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    known = max(1, len(words.dictionary))
    length = pc.utf8_length(words.dictionary).to_numpy(zero_copy_only=False)[word].astype(float)
    pair, times = np.unique(of_word * known + word, return_counts=True)
    of_pair = pair // known
    most = np.zeros(rows)
    np.maximum.at(most, of_pair, times)
    same = (word[1:] == word[:-1]) & (of_word[1:] == of_word[:-1])
    n, total = np.maximum(counts, 1), np.maximum(size, 1)
    mean = np.bincount(of_word, length, rows) / n
    spread = np.sqrt(np.maximum(np.bincount(of_word, length**2, rows) / n - mean**2, 0))
    return np.column_stack(
        [
            np.log1p(size),
            np.log1p(counts),
            np.log1p(mean),
            np.log1p(spread),
            np.sqrt(kinds / total[:, None]),
            np.bincount(of_pair, minlength=rows) / n,
            most / n,
            np.bincount(of_word[1:][same], minlength=rows) / n,
            np.bincount(of_pair, times > 1, rows) / np.maximum(np.bincount(of_pair, minlength=rows), 1),
            (counts == 0).astype(float),
        ]
    )


class QualityModel:
    """Scaling, random features, ridge weights and calibration steps."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray, features: int):
        rng = np.random.default_rng(11)
        self.mean, self.spread = mean, np.where(spread > 1e-9, spread, 1.0)
        # A kernel width of about the mean distance between two documents.
        self.waves = rng.normal(0, 1 / np.sqrt(len(mean)), (len(mean), features))
        self.phase = rng.uniform(0, 2 * np.pi, features)
        self.weights = np.zeros(features + 1)
        self.steps = np.array([0.0, 1.0]), np.array([0.5, 0.5])

    def features(self, statistics: np.ndarray) -> np.ndarray:
        scaled = np.clip((statistics - self.mean) / self.spread, -8, 8)
        waves = np.cos(scaled @ self.waves + self.phase) * np.sqrt(2 / len(self.phase))
        return np.column_stack([waves, np.ones(len(waves))])

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of good quality for every text."""
        return np.interp(self.features(document_statistics(texts)) @ self.weights, *self.steps)


def isotonic(score: np.ndarray, positive: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising means of ``positive / count`` over ``score`` by pooling neighbours that fall.

    Returns the mean score and the share of each pool, for interpolation.
    """
    pools: list[list[float]] = []
    for k in np.argsort(score, kind="stable").tolist():
        pools.append([score[k] * count[k], positive[k], count[k]])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    at, good, n = np.array(pools).T
    return at / n, np.clip(good / n, 0.001, 0.999)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    learn: Column,
    most_documents: int = 20_000,
    features: int = 256,
    penalty: float = 1e-3,
    tasks: int = 16,
) -> QualityModel:
    """Fit on at most about ``most_documents`` labelled documents that ``learn`` selects by key.

    One in five of them is kept for calibration. Without labels every text scores 0.5; with one
    label only, all scores lie near that label.
    """
    training = training_documents(docs, labels, "quality", learn, most_documents).repartition(tasks)

    def moments(batches):
        total = np.zeros((3, 15))
        for batch in slices(batches, "text"):
            x = document_statistics(text_column(batch, "text"))
            total += np.stack([np.full(15, len(x)), x.sum(0), (x**2).sum(0)])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["part"])

    parts = training.mapInArrow(moments, "part binary").collect()
    count, total, square = sum((np.frombuffer(r["part"]).reshape(3, -1) for r in parts), np.zeros((3, 15)))
    mean = total / np.maximum(count, 1)
    model = QualityModel(mean, np.sqrt(np.maximum(square / np.maximum(count, 1) - mean**2, 0)), features)
    if not count[0]:
        return model
    width = features + 2  # features, constant and label

    def equations(batches):
        total, held = np.zeros((width, width)), []
        for batch in slices(batches, "text"):
            texts = text_column(batch, "text")
            x = np.column_stack([model.features(document_statistics(texts)), batch.column("label").to_numpy()])
            kept = pc.binary_length(texts).to_numpy(zero_copy_only=False) % 5 == 0
            total += x[~kept].T @ x[~kept]
            held.append(x[kept])
        held = np.concatenate(held) if held else np.zeros((0, width))
        yield pa.RecordBatch.from_arrays(
            [pa.array([total.tobytes()]), pa.array([held.tobytes()])], names=["total", "held"]
        )

    parts = training.mapInArrow(equations, "total binary, held binary").collect()
    total = sum(np.frombuffer(r["total"]).reshape(width, width) for r in parts)
    held = np.concatenate([np.frombuffer(r["held"]).reshape(-1, width) for r in parts])
    ridge = total[:-1, :-1] + np.eye(width - 1) * penalty * max(1.0, total[-2, -2])
    model.weights = np.linalg.solve(ridge, total[:-1, -1])
    if len(held):
        model.steps = isotonic(held[:, :-1] @ model.weights, held[:, -1], np.ones(len(held)))
    return model


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", score: str = "score") -> DataFrame:
    """Add the probability that a text is of good quality; a null text counts as empty.

    Every input row gives one row. An input column named like the score is replaced.
    """
    docs = docs.drop(score)
    sent = docs.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([*docs.schema.fields, T.StructField(score, T.DoubleType())])

    def add(batches):
        for batch in slices(batches, text):
            found = pa.array(sent.value.score(text_column(batch, text)), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, found], names=schema.names)

    return docs.mapInArrow(add, schema)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; every fifth of the labels is held out for measuring."""
    docs = read(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = fit_quality(docs, read(spark, folder, "labels"), ~held_out)
    scored = score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
