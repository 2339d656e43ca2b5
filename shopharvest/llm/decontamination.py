"""Overlaps of documents with benchmark texts, found by spaced seeds.

A seed is a hash of some of the words in a short window; a fixed mask says which words it ignores.
A changed word therefore spoils only the seeds that look at it. Where a document and a benchmark
text share a seed, the two are laid side by side and the longest overlaps with few changed words are
measured.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopharvest.llm.tables import read, slices, text_column
from shopharvest.llm.words import mixed, word_hashes

# Looked-at words of each window. One of these masks fits between the changed words of any 13
# words of which two have changed.
MASKS = ((0, 1, 2, 3), (0, 1, 3, 4), (0, 2, 4, 5), (0, 1, 4, 6))

OVERLAP = T.ArrayType(
    T.StructType(
        [
            T.StructField("item_id", T.LongType()),
            T.StructField("first_word", T.LongType()),
            T.StructField("n_words", T.LongType()),
            T.StructField("n_equal", T.LongType()),
        ]
    )
)


def plain(word: str) -> str:
    """A word without punctuation, in lower case; empty if nothing is left."""
    return word.lower() if word.isalnum() else "".join(filter(str.isalnum, word)).lower()


def _seeds(words: np.ndarray, mask: tuple[int, ...]) -> np.ndarray:
    n = max(0, len(words) - mask[-1])
    seed = np.zeros(n, np.uint64)
    for at in mask:
        seed = seed * np.uint64(0x9E3779B97F4A7C15) + words[at : at + n]
    return mixed(seed)


class BenchmarkBlock:
    """Seeds of some benchmark texts, sorted for lookup."""

    def __init__(self, items: list[tuple[int, np.ndarray]], shortest: int, percent: int):
        self.items = [(item, words) for item, words in items if len(words)]
        self.shortest, self.percent = shortest, percent
        self.lookup = []
        for mask in MASKS:
            seeds = [_seeds(words, mask) for _, words in self.items]
            seed = np.concatenate(seeds) if seeds else np.zeros(0, np.uint64)
            item = np.repeat(np.arange(len(seeds)), [len(s) for s in seeds])
            at = np.concatenate([np.arange(len(s)) for s in seeds]) if seeds else np.zeros(0, np.int64)
            order = np.lexsort((at, item, seed))
            marked = np.zeros(1 << 20, bool)
            marked[seed & np.uint64((1 << 20) - 1)] = True
            self.lookup.append((mask, seed[order], item[order], at[order], marked))

    def overlaps(self, words: np.ndarray, counts: np.ndarray) -> list[list[dict]]:
        """All overlaps of each document with benchmark texts that are long enough.

        Of overlaps with one text that share words of the document, the longest is taken.
        """
        ends = np.cumsum(counts)
        hits = []
        for mask, seed, item, at, marked in self.lookup:
            own = _seeds(words, mask)
            place = np.flatnonzero(marked[own & np.uint64((1 << 20) - 1)])
            first, last = np.searchsorted(seed, own[place]), np.searchsorted(seed, own[place], "right")
            times = last - first
            place, first, times = place[times > 0], first[times > 0], times[times > 0]
            where = np.repeat(first - (np.cumsum(times) - times), times) + np.arange(times.sum())
            place = np.repeat(place, times)
            row = np.searchsorted(ends, place, "right")
            inside = place + mask[-1] < ends[row]
            hits.append(np.stack([row, item[where], place - at[where]], 1)[inside])
        found: list[list[dict]] = [[] for _ in counts]
        places = np.unique(np.concatenate(hits), axis=0).tolist()
        for (row, item), group in groupby(places, key=lambda hit: hit[:2]):
            name, passage = self.items[item]
            begin, end = int(ends[row] - counts[row]), int(ends[row])
            stretches = []
            for *_, start in group:
                low, high = max(start, begin), min(start + len(passage), end)
                equal = words[low:high] == passage[low - start : high - start]
                for first, n in self._stretches(equal, min(self.shortest, len(passage))):
                    stretches.append((-n, low + first - begin, int(equal[first : first + n].sum())))
            kept: list[dict] = []
            for n, first, same in sorted(stretches):
                if all(first - n <= x["first_word"] or x["first_word"] + x["n_words"] <= first for x in kept):
                    kept.append({"item_id": name, "first_word": first, "n_words": -n, "n_equal": same})
            found[row] += kept
        return found

    def _stretches(self, equal: np.ndarray, least: int) -> Iterator[tuple[int, int]]:
        """The longest stretch of at least ``least`` words, and then those before and after it."""
        parts = [(0, len(equal))]
        while parts:
            low, high = parts.pop()
            first, n = self._longest(equal[low:high]) if high - low >= least else (0, 0)
            if n >= least:
                yield low + first, n
                parts += [(low, low + first), (low + first + n, high)]

    def _longest(self, equal: np.ndarray) -> tuple[int, int]:
        """First word and length of the longest stretch with ``percent`` equal words."""
        height = np.concatenate([[0], np.cumsum(np.where(equal, 100 - self.percent, -self.percent))])
        lowest = np.minimum.accumulate(height)
        # The first point that lies no higher than each end.
        first = np.searchsorted(-lowest, -height, "left")
        length = np.arange(len(height)) - first
        end = int(length.argmax())
        return int(first[end]), int(length[end])


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    shortest: int = 13,
    percent: int = 80,
    text: str = "text",
    item: str = "item_id",
    overlaps: str = "overlaps",
    block_words: int = 1_000_000,
) -> DataFrame:
    """Add the overlaps of every document with benchmark texts as an array of structs.

    An overlap has at least ``shortest`` words, or all words of a shorter benchmark text, of which
    at least ``percent`` in a hundred are equal in place. Case and punctuation are ignored. A passage that
    a document holds several times is listed as often.

    Benchmark texts go to the tasks in blocks of about ``block_words`` words, so their size is
    bounded; documents are looked through once for each block. Null and empty texts on either side,
    and benchmark texts of fewer than four words,
    overlap with nothing, and benchmark rows with a null id are left out. Repeated documents get
    equal arrays. An input column named like the result is replaced.
    """
    docs = docs.drop(overlaps).withColumn(overlaps, F.array().cast(OVERLAP))
    context = docs.sparkSession.sparkContext

    def searched(docs: DataFrame, items: list) -> DataFrame:
        sent = context.broadcast(BenchmarkBlock(items, shortest, percent))

        def search(batches):
            for batch in slices(batches, text):
                found = sent.value.overlaps(*word_hashes(text_column(batch, text), plain))
                before = batch.column(overlaps).to_pylist()
                joined = pa.array([a + b for a, b in zip(before, found)], batch.column(overlaps).type)
                yield batch.set_column(batch.schema.get_field_index(overlaps), overlaps, joined)

        return docs.mapInArrow(search, docs.schema)

    items, size = [], 0
    for row in benchmark.where(F.col(item).isNotNull()).select(item, text).toLocalIterator():
        words = word_hashes(pa.array([row[1] or ""], pa.large_string()), plain)[0]
        items.append((row[0], words))
        size += len(words)
        if size >= block_words:
            docs, items, size = searched(docs, items), [], 0
    return searched(docs, items) if items else docs


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every overlap between a document and a benchmark text, one row each."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    found = find_overlaps(docs, read(spark, folder, "benchmark"))
    return found.select("doc_id", F.inline("overlaps"))
