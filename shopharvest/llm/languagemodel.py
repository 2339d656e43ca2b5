"""Text probabilities from a hierarchical Pitman-Yor language model.

Every word is a restaurant for the words that follow it. A new table there orders its word from one
parent restaurant that all contexts share, and a new table of the parent from equal chances for all
known words and one unknown word. Gibbs sampling decides which customers share tables, and the
predictive probabilities of several seatings are averaged.

All training texts are counted. Documents are cut into slices. Each slice sends its distinct pairs of
words, packed, to buckets chosen by a hash of the pair, so a frequent word is spread over all of them,
and learns how often each pair occurs. Seating then goes in sweeps: slices seat the pairs they own and
send each word's tables, as context and as order, to the bucket of the word. That seats the parent and
answers with sums over all texts, which the next sweep goes by.

The draws for a pair depend on its hash and the sweep alone. Every slice that holds the pair thus finds
the same seating by itself, also when a lost task runs again.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopharvest.llm.tables import fold, read, slices, text_column
from shopharvest.llm.words import mixed, split_words
from shopharvest.session import write_once

SLICE = 6 << 20
DISCOUNT, STRENGTH = 0.75, 1.0
ROOT_DISCOUNT = 0.5
# Dishes seated at once, and the tables of a dish that are drawn one by one.
BLOCK, SINGLE_TABLES = 1 << 13, 1024
_U = np.uint64


def _drawn(key: np.ndarray, step: int) -> np.ndarray:
    """Numbers from 0 to below 1 that depend on the key and the step alone."""
    return (mixed(mixed(key + _U(step)) + _U(step)) >> _U(11)) * 2.0**-53


def seat(customers: np.ndarray, fresh: np.ndarray, discount: float, key: np.ndarray) -> np.ndarray:
    """Sample how many tables the customers of each dish take when they come in one by one.

    ``fresh`` is the weight of a new table: strength plus discount for each table of the
    restaurant, times the chance of the dish in the parent. The first customers are drawn singly;
    after that the wait for the next new table is drawn at once, and for a dish of very many tables
    the wait for a group of them, so that the work grows with the logarithm of its customers.
    Equal keys draw equal numbers.
    """
    tables = np.minimum(customers, 1)
    # Dishes with like numbers of customers are handled together, in blocks that stay in fast memory.
    first = np.minimum(customers, 17).astype(np.int8)
    some = np.argsort(-first, kind="stable")[: np.count_nonzero(first > 1)]
    for start in range(0, len(some), BLOCK):
        at = some[start : start + BLOCK]
        count, weight, name, taken = first[at], fresh[at], key[at], tables[at]
        for seated in range(1, 17):
            n = np.count_nonzero(count > seated)
            chance = weight[:n] + seated - discount * taken[:n]
            taken[:n] += _drawn(name[:n], seated) * chance < weight[:n]
        tables[at] = taken
    some = np.flatnonzero(customers > 17)
    some = some[np.argsort(np.minimum(fresh[some], customers[some]))]
    for start in range(0, len(some), BLOCK):
        at = some[start : start + BLOCK]
        tables[at] = _seat_more(customers[at], fresh[at], discount, key[at], tables[at])
    return tables


def _seat_more(
    customers: np.ndarray, fresh: np.ndarray, discount: float, key: np.ndarray, tables: np.ndarray
) -> np.ndarray:
    """Tables after all customers, given those after the first 17."""
    open_ = np.arange(len(customers))
    seated = np.full(len(open_), 17.0)
    step, opened = 17, 0
    while len(open_):
        group = max(1, (opened - SINGLE_TABLES) // 32)
        weight = np.maximum(fresh[open_], 1e-300)
        spent = -np.log(1 - _drawn(key[open_], step))
        if group == 1:
            # The chance that no table opens up to a customer falls like a power of this shifted number.
            shift = discount * tables[open_] - (fresh[open_] - 1) / 2
            wait = np.exp(np.minimum(spent / weight, 50.0))
            reached = np.maximum(seated + 1, np.ceil(shift + (seated - shift) * wait))
        else:
            # Waits add up to a normal number, whose mean follows from the chance of each new table.
            ahead = seated - discount * tables[open_] + (1 - discount) * weight
            wait = discount * group + ahead * np.expm1(np.minimum(group / weight, 50.0))
            normal = np.sqrt(2 * spent) * np.cos(2 * np.pi * _drawn(~key[open_], step))
            spread = np.sqrt(wait * np.maximum(wait / group - 1, 0))
            reached = seated + np.maximum(group, np.rint(wait + spread * normal))
        left = customers[open_] - seated
        on = reached <= customers[open_]
        if group > 1:
            tables[open_] += np.where(on, group, group * left / (reached - seated)).astype(np.int64)
        else:
            tables[open_] += on
        open_, seated = open_[on], reached[on]
        step += 1
        opened += group
    return tables


def _packed(values: np.ndarray) -> bytes:
    """64-bit numbers by their lowest bytes, next bytes and so on, which compresses small and sorted ones well."""
    planes = np.ascontiguousarray(values.astype(np.int64, copy=False).view(np.uint8).reshape(-1, 8).T)
    return len(values).to_bytes(8, "little") + pa.Codec("zstd", 1).compress(planes, asbytes=True)


def _unpacked(packed: bytes) -> np.ndarray:
    n = int.from_bytes(packed[:8], "little")
    planes = np.frombuffer(pa.Codec("zstd").decompress(packed[8:], 8 * n), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view(np.int64).ravel()


def _list(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _word_slices(docs: DataFrame) -> DataFrame:
    """Slices of documents: keys, folds and words of each, and the distinct words with their counts."""

    def cut(batches):
        number = TaskContext.get().partitionId() << 32
        digest = xxhash.xxh3_64_intdigest
        for batch in slices(batches, "text", SLICE):
            texts = text_column(batch, "text")
            parts = split_words(texts)
            row = np.repeat(np.arange(len(texts)), pc.list_value_length(parts).to_numpy(zero_copy_only=False))
            words = pc.list_flatten(parts).dictionary_encode()
            # The empty word, which splitting leaves here and there, stands for the end of a text.
            distinct = words.dictionary.cast(pa.large_binary()).to_pylist()
            hashed = [digest(w.lower()) if w else 0 for w in distinct]
            names, code = np.unique(np.array([0, *hashed], np.uint64), return_inverse=True)
            word = code[1:][words.indices.to_numpy(zero_copy_only=False)]
            row, word = row[word > 0], word[word > 0]
            learn = batch.column("learn").to_numpy(zero_copy_only=False).astype(bool)
            seen = np.bincount(word[learn[row]], minlength=len(names))
            seen[0] = learn.sum()
            columns = [
                batch.column("key"),
                batch.column("learn"),
                pa.array(np.bincount(row, minlength=len(texts))),
            ]
            packed = [pa.array([_packed(x)], pa.binary()) for x in (word, names.view(np.int64), seen)]
            names = ["slice", "keys", "learn", "counts", "places", "words", "seen"]
            yield pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), *map(_list, columns), *packed], names=names)
            number += 1

    key = docs.schema["key"].dataType.simpleString()
    schema = (
        f"slice long, keys array<{key}>, learn array<boolean>, counts array<long>,"
        " places binary, words binary, seen binary"
    )
    return write_once(docs.mapInArrow(cut, schema), "word-slices")


def _edges(key: np.ndarray, buckets: int) -> list[int]:
    """Where the keys of each bucket begin among sorted keys."""
    return np.searchsorted((key >> _U(32)) * _U(buckets) >> _U(32), np.arange(buckets + 1)).tolist()


class _Pairs:
    """Words of a slice with ends, and its distinct pairs in the order in which they are sent."""

    def __init__(self, batch: pa.RecordBatch, k: int, buckets: int):
        n = batch.column("counts")[k].values.to_numpy()
        self.word = np.zeros(int(n.sum()) + len(n), np.int64)
        inside = np.ones(len(self.word), bool)
        inside[np.cumsum(n + 1) - 1] = False
        self.word[inside] = _unpacked(batch.column("places")[k].as_py())
        self.row = np.repeat(np.arange(len(n)), n + 1)
        self.name = _unpacked(batch.column("words")[k].as_py()).view(np.uint64)
        before = np.concatenate([[0], self.word[:-1]])  # a text begins after the end of another
        key = mixed(mixed(self.name)[before] + self.name[self.word])
        order = np.argsort(key)
        key = key[order]
        new = np.ones(len(key), bool)
        new[1:] = key[1:] != key[:-1]
        self.pair = np.empty(len(key), np.int64)
        self.pair[order] = np.cumsum(new) - 1
        first = order[new]
        self.context, self.after, self.key = before[first], self.word[first], key[new]
        self.edges = _edges(self.key, buckets)


def _messages(number: int, edges: list[int], names: np.ndarray, *counts: np.ndarray) -> pa.RecordBatch:
    """What a slice sends to each bucket: names and, packed, their counts."""
    used = [b for b in range(len(edges) - 1) if edges[b] < edges[b + 1]]
    columns = [pa.array([number] * len(used), pa.int64()), pa.array(used, pa.int64())]
    columns.append(pa.array([_packed(names[edges[b] : edges[b + 1]].view(np.int64)) for b in used], pa.binary()))
    for count in counts:
        columns.append(pa.array([_packed(count[edges[b] : edges[b + 1]]) for b in used], pa.binary()))
    return pa.RecordBatch.from_arrays(columns, names=["slice", "bucket", "names", "a", "b", "c"][: 3 + len(counts)])


def _gathered(table: pa.Table, *columns: str):
    """Of one bucket's messages: slices, ends of their parts, distinct names, first places, places and sums."""
    bucket = table["bucket"][0].as_py()
    # In an order of the bucket's own, so that no slice is the first to hold a pair in all buckets.
    table = table.take(np.argsort(mixed(table["slice"].to_numpy().view(np.uint64) + _U(bucket))))
    parts = [_unpacked(x) for x in table["names"].to_pylist()]
    names, first, place = np.unique(np.concatenate(parts).view(np.uint64), return_index=True, return_inverse=True)
    counts = (np.concatenate([_unpacked(x) for x in table[c].to_pylist()]) for c in columns)
    sums = [np.bincount(place, n, len(names)).astype(np.int64) for n in counts]
    return table["slice"].to_pylist(), np.cumsum([len(x) for x in parts]).tolist(), names, first, place, sums


_REPLY = "slice long, kind int, bucket long, answer array<binary>, tokens long, types long, orders long, tables long"


def _replies(slices: list, ends: list[int], kind: int, bucket: int, place: np.ndarray, values: list, sums: tuple) -> pa.Table:
    """The values of each slice's names in the order sent, and one row with sums over the bucket."""
    starts = [0, *ends[:-1]]
    answers = [[_packed(v[place[a:b]]) for v in values] for a, b in zip(starts, ends)]
    n = len(slices)
    columns = {
        "slice": pa.array([*slices, None], pa.int64()),
        "kind": pa.array([kind] * (n + 1), pa.int32()),
        "bucket": pa.array([bucket] * (n + 1), pa.int64()),
        "answer": pa.array([*answers, None], pa.list_(pa.binary())),
    }
    for name, total in zip(("tokens", "types", "orders", "tables"), sums):
        columns[name] = pa.array([None] * n + [int(total)], pa.int64())
    return pa.table(columns)


def _count_pairs(table: pa.Table) -> pa.Table:
    """How often each pair occurs in training texts, doubled, and one more for the slice that owns it."""
    slices, ends, _, first, place, (total,) = _gathered(table, "a")
    owned = np.zeros(len(place), np.int64)
    owned[first] = 1
    bucket = table["bucket"][0].as_py()
    return _replies(slices, ends, 0, bucket, np.arange(len(place)), [2 * total[place] + owned], (0, 0, 0, 0))


class _Heard:
    """Replies to a slice, put back in the order of its pairs and words."""

    def __init__(self, replies: list, pairs: _Pairs, buckets: int):
        edges = _edges(pairs.name, buckets)
        n = len(pairs.key)
        found = np.zeros(n, np.int64)
        self.words: dict[int, np.ndarray] = {}
        for reply in replies:
            kind, b = reply["kind"], reply["bucket"]
            start, end = (edges if kind else pairs.edges)[b : b + 2]
            if kind:
                known = self.words.setdefault(kind, np.zeros((4, len(pairs.name)), np.int64))
                for k, packed in enumerate(reply["answer"]):
                    known[k, start:end] = _unpacked(packed)
            else:
                found[start:end] = _unpacked(reply["answer"][0])
        self.count, self.owned = found >> 1, (found & 1).astype(bool)


def _parent(known: np.ndarray, total: dict) -> np.ndarray:
    """Chance of each word in the parent restaurant."""
    _, _, orders, tables = known
    fresh = STRENGTH + ROOT_DISCOUNT * total["tables"]
    return (orders - ROOT_DISCOUNT * tables + fresh / (total["types"] + 1)) / (STRENGTH + total["orders"])


def _seat_pairs(pairs: _Pairs, count: np.ndarray, known: np.ndarray, total: dict, sweep: int) -> np.ndarray:
    """Tables of each pair in a sweep that goes by the sums of the sweep before."""
    tables = np.minimum(count, 1)
    some = np.flatnonzero(count > 1)
    fresh = (STRENGTH + DISCOUNT * known[1])[pairs.context[some]] * _parent(known, total)[pairs.after[some]]
    tables[some] = seat(count[some], fresh, DISCOUNT, pairs.key[some] + _U(sweep << 32))
    return tables


def _parent_seating(sweep: int, before: dict | None) -> Callable[[pa.Table], pa.Table]:
    """Seating of one bucket's words in the parent, from the tables that slices report."""

    def seat_parent(table: pa.Table) -> pa.Table:
        slices, ends, names, _, place, (seen, rooms, orders) = _gathered(table, "a", "b", "c")
        tables = np.minimum(orders, 1)
        if before:
            fresh = (STRENGTH + ROOT_DISCOUNT * before["tables"]) / (before["types"] + 1)
            tables = seat(orders, np.full(len(orders), fresh), ROOT_DISCOUNT, names + _U(sweep << 32))
        sums = seen.sum(), (seen > 0).sum(), orders.sum(), tables.sum()
        bucket = table["bucket"][0].as_py()
        return _replies(slices, ends, sweep + 1, bucket, place, [seen, rooms, orders, tables], sums)

    return seat_parent


def score_texts(
    docs: DataFrame, learn: Column, sweeps: int = 2, kept: int = 2, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Log10 probability of every text, learned from the rows that ``learn`` selects.

    Tokens are words with A-Z in lower case and one end for each text; null and empty texts have
    the end alone. Columns: ``key``, ``learn``, ``n_tokens``, ``n_known`` (tokens that occur in
    training texts), ``train_tokens``, ``base_score`` (a smoothed word-frequency model) and
    ``score``; perplexity is ``10 ** (-score / n_tokens)``. Every row gives one row. In both scores
    all words that training texts lack count as one unknown word. ``sweeps`` seatings are sampled,
    the first from one table for each pair; the last ``kept`` are averaged.
    """
    if not 1 <= kept <= sweeps:
        raise ValueError("kept must lie between 1 and sweeps")
    named = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    parts = _word_slices(named)
    buckets = max(16, parts.count() // 2)  # what a bucket gathers stays the same for any input

    def send_pairs(batches):
        for batch in batches:
            for k in range(batch.num_rows):
                pairs = _Pairs(batch, k, buckets)
                learned = batch.column("learn")[k].values.to_numpy(zero_copy_only=False)[pairs.row]
                count = np.bincount(pairs.pair[learned], minlength=len(pairs.key))
                yield _messages(batch.column("slice")[k].as_py(), pairs.edges, pairs.key, count)

    sent = parts.drop("keys", "seen").mapInArrow(send_pairs, "slice long, bucket long, names binary, a binary")
    heard = [write_once(sent.groupBy("bucket").applyInArrow(_count_pairs, _REPLY), "pair-counts")]
    totals: list[dict] = []

    def with_replies(*columns: str, tables: list[DataFrame]) -> DataFrame:
        replies = tables[0]
        for table in tables[1:]:
            replies = replies.union(table)
        replies = replies.where("slice is not null").groupBy("slice")
        replies = replies.agg(F.collect_list(F.struct("kind", "bucket", "answer")).alias("replies"))
        return parts.select("slice", "learn", "counts", "places", "words", *columns).join(replies, "slice")

    for sweep in range(sweeps + 1):
        before = totals[-1] if totals else None

        def send_tables(batches, sweep=sweep, before=before):
            for batch in batches:
                for k in range(batch.num_rows):
                    pairs = _Pairs(batch, k, buckets)
                    found = _Heard(batch.column("replies")[k].as_py(), pairs, buckets)
                    own = np.where(found.owned, found.count, 0)
                    tables = _seat_pairs(pairs, own, found.words[sweep], before, sweep) if sweep else np.minimum(own, 1)
                    n = len(pairs.name)
                    rooms = np.bincount(pairs.context, tables, n).astype(np.int64)
                    orders = np.bincount(pairs.after, tables, n).astype(np.int64)
                    seen = _unpacked(batch.column("seen")[k].as_py())
                    number = batch.column("slice")[k].as_py()
                    yield _messages(number, _edges(pairs.name, buckets), pairs.name, seen, rooms, orders)

        sent = with_replies("seen", tables=[heard[0], *heard[1:][-1:]]).mapInArrow(
            send_tables, "slice long, bucket long, names binary, a binary, b binary, c binary"
        )
        heard.append(write_once(sent.groupBy("bucket").applyInArrow(_parent_seating(sweep, before), _REPLY), "word-tables"))
        sums = heard[-1].agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("tokens", "types", "orders", "tables")))
        totals.append(sums.first().asDict())

    tokens, types = totals[0]["tokens"], totals[0]["types"]
    floor = math.log10(tokens + 0.5 * (types + 1))

    def add_up(batches):
        for batch in batches:
            for k in range(batch.num_rows):
                pairs = _Pairs(batch, k, buckets)
                found = _Heard(batch.column("replies")[k].as_py(), pairs, buckets)
                chance = np.zeros(len(pairs.key))
                for sweep in range(sweeps - kept + 1, sweeps + 1):
                    tables = _seat_pairs(pairs, found.count, found.words[sweep], totals[sweep - 1], sweep)
                    known = found.words[sweep + 1]
                    left = (STRENGTH + DISCOUNT * known[1])[pairs.context] * _parent(known, totals[sweep])[pairs.after]
                    chance += (found.count - DISCOUNT * tables + left) / (STRENGTH + known[0])[pairs.context] / kept
                seen = found.words[sweeps + 1][0]
                n = np.bincount(pairs.row)
                columns = [
                    batch.column("keys")[k].values,
                    batch.column("learn")[k].values,
                    pa.array(n),
                    pa.array(np.bincount(pairs.row, seen[pairs.word] > 0).astype(np.int64)),
                    pa.array(np.full(len(n), tokens)),
                    pa.array(np.bincount(pairs.row, (np.log10(seen + 0.5) - floor)[pairs.word])),
                    pa.array(np.bincount(pairs.row, np.log10(chance)[pairs.pair])),
                ]
                names = [key, "learn", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    kind = docs.schema[key].dataType.simpleString()
    return with_replies("keys", tables=[heard[0], *heard[-kept - 1 :]]).mapInArrow(
        add_up,
        f"{key} {kind}, learn boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every document; every fifth is held out from learning."""
    held_out = fold(F.col("doc_id"), 5) == 1
    scored = score_texts(read(spark, folder, "documents"), ~held_out)
    return scored.withColumn("learn", ~F.col("learn")).withColumnRenamed("learn", "held_out")
