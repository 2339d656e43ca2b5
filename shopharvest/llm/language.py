"""Language identification by a string kernel.

Two texts are alike if they share many distinct character n-grams of one to three letters (a
blended spectrum). The kernel is taken against a few landmark texts only (Nyström's method), and
one ridge regression for each language turns these kernel values into scores.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopharvest.llm.tables import fold, read, slices, text_column
from shopharvest.session import write_once

PLACES = 1 << 15
ROWS = 128  # texts whose n-grams are marked at once
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """Lower-case code point of every letter; a space for all else."""
    folded = np.full(0x110000, 32, np.uint32)
    for code in range(0x32400):
        letter = chr(code)
        if letter.isalpha():
            lower = letter.lower()
            folded[code] = ord(lower) if len(lower) == 1 else code
    return folded


def presence(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Which hashed n-grams each text has (texts by places), and whether it has a letter."""
    size = np.fromiter(map(len, texts), np.int64, len(texts)) + 2
    raw = np.frombuffer((" " + "  ".join(texts) + " ").encode("utf-32-le", "surrogatepass"), np.uint32)
    code = _letters()[raw]
    row = np.repeat(np.arange(len(texts)), size)
    letter = code != 32
    has = np.bincount(row, letter, len(texts)) > 0
    found = np.zeros(len(texts) * PLACES, bool)
    base = row * PLACES
    one = code * np.uint32(2654435761)
    found[base[letter] + (one[letter] >> np.uint32(17))] = True
    two = (one[:-1] ^ (one[:-1] >> np.uint32(15))) * np.uint32(2246822519) + code[1:]
    for gram, last in ((two, 1), ((two[:-1] ^ (two[:-1] >> np.uint32(13))) * np.uint32(3266489917) + code[2:], 2)):
        inside = letter[last:] | letter[: len(gram)]
        if last == 2:
            inside = letter[1:-1] & inside
        mixed = gram * np.uint32(2654435761) >> np.uint32(17)
        found[base[: len(gram)][inside] + mixed[inside]] = True
    return found.reshape(len(texts), PLACES), has


def unit(found: np.ndarray) -> np.ndarray:
    """Presence rows of length one, so that a kernel value lies between 0 and 1."""
    return found / np.sqrt(np.maximum(found.sum(1, keepdims=True), 1)).astype(np.float32)


class LanguageModel:
    """Scores of each language, linear in the presence of n-grams."""

    def __init__(self, languages: list[str], places: np.ndarray, weights: np.ndarray):
        self.languages, self.places, self.weights = languages, places, weights

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language and score (0 to 1) of every text; ``und`` and 0 without a letter."""
        found, has = presence(texts)
        length = np.sqrt(np.maximum(found.sum(1), 1))[:, None]
        value = found[:, self.places].astype(np.float32) @ self.weights[:-1] / length + self.weights[-1]
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        best = value.argmax(1)
        share = np.exp(8 * (value - value.max(1, keepdims=True)))
        score = np.where(has, share.max(1) / share.sum(1), 0.0)
        return [self.languages[b] if h else UNKNOWN for b, h in zip(best.tolist(), has.tolist())], score


def fit_language(
    docs: DataFrame,
    learn: Column,
    landmarks: int = 48,
    training: int = 600,
    penalty: float = 1e-3,
    key: str = "doc_id",
    text: str = "text",
    language: str = "lang",
) -> LanguageModel:
    """Fit on ``training`` texts of each language, ``landmarks`` of them as landmarks.

    Texts are taken in the order of a hash of their key. Rows without text or language are left
    out; without any row left, every text is ``und``.
    """
    usable = docs.where(learn & F.col(text).isNotNull() & F.col(language).isNotNull())
    counts = {r[language]: r["count"] for r in usable.groupBy(language).count().collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.zeros(0, np.int64), np.zeros((1, 1), np.float32))
    parts = 1 << 30
    share = F.create_map(*(F.lit(x) for name in languages for x in (name, parts * 2 * training // counts[name])))
    order = F.pmod(F.xxhash64(F.col(key)), F.lit(parts))
    sample = usable.where(order < share[F.col(language)]).select(F.col(language).alias("lang"), order.alias("order"), text)

    def mark(batches):
        for batch in slices(batches, text, 1 << 20):
            texts = text_column(batch, text).to_pylist()
            packed = [
                row.tobytes()
                for first in range(0, len(texts), ROWS)
                for row in np.packbits(presence(texts[first : first + ROWS])[0], axis=1)
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang"), batch.column("order"), pa.array(packed, pa.binary())],
                names=["lang", "order", "found"],
            )

    marked = write_once(sample.mapInArrow(mark, "lang string, order long, found binary"), "languages")
    rows = marked.toPandas().sort_values(["lang", "order", "found"])
    rows["rank"] = rows.groupby("lang").cumcount()
    rows = rows[rows["rank"] < training]
    found = np.unpackbits(np.stack([np.frombuffer(x, np.uint8) for x in rows["found"]]), axis=1)
    chosen = found[(rows["rank"] < landmarks).to_numpy()]
    places = np.flatnonzero(chosen.any(0))
    length = np.sqrt(np.maximum(found.sum(1), 1))[:, None]
    marks = unit(chosen.astype(bool))[:, places].astype(np.float32)
    kernel = found[:, places].astype(np.float32) @ marks.T / length
    within = marks @ marks.T
    target = (rows["lang"].to_numpy()[:, None] == np.array(languages)).astype(float)
    weight = (1 / target.sum(0))[target.argmax(1)][:, None]  # each language counts the same
    mean, aim = (kernel * weight).sum(0) / weight.sum(), (target * weight).sum(0) / weight.sum()
    centred = kernel - mean
    system = centred.T @ (centred * weight) + penalty * (within + 1e-3 * np.eye(len(within)))
    solved = np.linalg.solve(system, centred.T @ ((target - aim) * weight))
    # A kernel value is a product of presences, so landmarks and weights are multiplied once here.
    return LanguageModel(languages, places, np.vstack([marks.T @ solved, aim - mean @ solved]).astype(np.float32))


def predict_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``; input columns with these names are replaced.

    Every input row gives one row; ``und`` if the text is null or has no letter.
    """
    docs = docs.drop("lang_pred", "score")
    sent = docs.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType(
        [*docs.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    )

    def add(batches):
        for batch in slices(batches, text, 1 << 20):
            texts = text_column(batch, text).to_pylist()
            names, scores = [], []
            for first in range(0, len(texts), ROWS):
                name, score = sent.value.predict(texts[first : first + ROWS])
                names += name
                scores.append(score)
            scores = pa.array(np.concatenate(scores), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), scores], names=schema.names)

    return docs.mapInArrow(add, schema)


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; every third document is held out for measuring."""
    docs = read(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = fit_language(docs, ~held_out)
    return predict_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
