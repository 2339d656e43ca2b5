"""Exact similarity join of documents by the Jaccard similarity of their word shingles.

Two documents link when their shingle sets share at least ``percent`` in a hundred of their
union. The join never forms all pairs:

1. Equal sets are one class. Everything below works on classes.
2. Two linked classes share one of the first few shingles of their sets, whatever common order the
   shingles are taken in; the number follows from the size of a set. Frequent shingles come last.
3. Classes that share such a shingle are compared by short sketches that show the similarity of
   two sets roughly. Those that may link are gathered into groups.
4. Each group of classes that may link is one block of a sparse matrix of documents by shingles.
   Its product with its own columns counts the shared shingles, one column at a time, over the
   classes that are not reached yet. Large groups are cut into blocks that meet pairwise.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopharvest.llm.components import connected_components
from shopharvest.llm.tables import read, slices, text_column
from shopharvest.llm.words import mixed, shingle_sets
from shopharvest.session import write_once

HASHES = 64  # places of a sketch
BLOCK = 4096  # classes of a group that are compared in one task, at ...
SHINGLES_OF_CLASS = 256  # ... this many shingles each; with larger sets they are fewer
SLICE = 2 << 20  # bytes of text whose shingles are made at once

_ORDERS = np.random.default_rng(5).integers(0, 1 << 63, HASHES).astype(np.uint64)
_ODD = np.random.default_rng(6).integers(0, 1 << 63, HASHES).astype(np.uint64) | np.uint64(1)


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def set_hash(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One 64-bit hash for every set; 0 for an empty one."""
    ends = np.concatenate([[0], np.cumsum(counts)])
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(shingles))])
    total = mixed(total[ends[1:]] - total[ends[:-1]] + counts.astype(np.uint64))
    return np.where(counts > 0, total | np.uint64(1), np.uint64(0))


def frequent_shingles(docs: DataFrame, text: str, size: int, most: int = 500_000) -> np.ndarray:
    """The most frequent shingles, rarest first.

    They only set the order in which shingles are tried, so a shingle missed here costs time and
    no result. Tasks report shingles that they meet three times, which keeps the counts small.
    """

    def count(batches):
        for batch in slices(batches, text, SLICE):
            found, times = np.unique(shingle_sets(text_column(batch, text), size)[0], return_counts=True)
            often = times >= 3
            yield pa.RecordBatch.from_arrays([_signed(found[often]), pa.array(times[often])], names=["shingle", "n"])

    counts = docs.select(text).mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = counts.where("n >= 12").orderBy(F.desc("n"), "shingle").limit(most).select("shingle").toArrow()
    return top["shingle"].to_numpy()[::-1].copy().view(np.uint64)


def _first_shingles(shingles, counts, frequent, rank, percent):
    """The shingles of each set by which it must meet every set that it links with."""
    place = np.minimum(np.searchsorted(frequent, shingles), max(0, len(frequent) - 1))
    late = np.where(frequent[place] == shingles, rank[place] + 1, 0) if len(frequent) else np.zeros(len(shingles), int)
    row = np.repeat(np.arange(len(counts)), counts)
    order = np.lexsort((mixed(shingles), late, row))
    position = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    needed = counts - -(-counts * percent // 100) + 1
    first = position < needed[row]
    return row[first], shingles[order][first]


def _sketches(shingles: np.ndarray, counts: np.ndarray) -> list[bytes]:
    """For each of HASHES orders of all shingles, 16 bits of the first one that a set has."""
    filled = np.flatnonzero(counts)
    sketch = np.zeros((len(counts), HASHES), np.uint16)
    starts = (np.cumsum(counts) - counts)[filled]
    spread = mixed(shingles)
    for k in range(HASHES if len(filled) else 0):
        first = np.minimum.reduceat((spread ^ _ORDERS[k]) * _ODD[k], starts)
        sketch[filled, k] = mixed(first) & np.uint64(0xFFFF)
    return [x.tobytes() for x in sketch]


def _sketch_links(classes: np.ndarray, sizes: np.ndarray, sketches: np.ndarray, percent: int) -> list[tuple]:
    """Links that connect all classes of one bucket that may be similar, one fewer than classes.

    Sketches agree in each place with a chance equal to the similarity. Similar sets agree in
    fewer places than ``least``, seven standard deviations below the mean, with a chance of 1e-8.
    """
    share = percent / 100
    least = int(share * HASHES - 7 * (share * (1 - share) * HASHES) ** 0.5)
    left = np.arange(len(classes))
    links = []
    while len(left) > 1:
        reached, left = [int(left[0])], left[1:]
        while reached and len(left):
            one = reached.pop()
            near = (sketches[left] == sketches[one]).sum(1) >= least
            links += [(classes[one], c) for c in classes[left[near]].tolist()]
            reached += left[near].tolist()
            left = left[~near]
    return links


def _cells(rows: DataFrame, group: str, groups: DataFrame) -> DataFrame:
    """Add ``i`` and ``j``: rows of a group of up to BLOCK classes share one cell.

    A larger group is cut into parts that meet pairwise, so no task holds more than two parts.
    ``groups`` has the number of classes of every group in ``size``.
    """
    parts = F.greatest(F.ceil(F.col("size") / BLOCK), F.lit(1))
    own, other = F.pmod(F.xxhash64("class"), F.col("parts")), F.col("other")
    placed = rows.join(groups.select(group, parts.alias("parts")), group).withColumn("own", own)
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    return placed.withColumns({"i": F.least("own", other), "j": F.greatest("own", other)}).drop("own", "other", "parts")


def _product_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect the similar sets of a block, by columns of the product of set and shingle.

    """
    counts = np.fromiter(map(len, sets), np.int64, len(sets))
    _, column = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(counts)])
    left = np.arange(len(sets))
    links = []
    marked = np.zeros(int(column.max()) + 1, bool)
    while len(left):
        reached, left = [int(left[0])], left[1:]
        while reached and len(left):
            one = reached.pop()
            fits = (counts[left] * 100 >= counts[one] * percent) & (counts[one] * 100 >= counts[left] * percent)
            tried = left[fits]
            if not len(tried):
                continue
            marked[column[starts[one] : starts[one + 1]]] = True
            n = counts[tried]
            ends = np.cumsum(n)
            at = np.repeat(starts[tried] - (ends - n), n) + np.arange(ends[-1])
            shared = np.add.reduceat(marked[column[at]].astype(np.int64), ends - n)
            marked[column[starts[one] : starts[one + 1]]] = False
            linked = tried[100 * shared >= percent * (n + counts[one] - shared)]
            links += [(one, other) for other in linked.tolist()]
            reached += linked.tolist()
            left = np.setdiff1d(left, linked, assume_unique=True)
    return links


def _likely_members(docs: DataFrame, members: DataFrame, bits: int = 1 << 24) -> DataFrame:
    """Drop documents that are in no group before their text is moved.

    Members are marked in a bitmap of fixed size by a hash of their key; a few others pass as well.
    """
    place = F.pmod(F.xxhash64("key"), F.lit(bits))
    marks = members.select(place.alias("at")).select((F.col("at") / 64).cast("long").alias("word"), (F.col("at") % 64).cast("int").alias("bit"))
    marks = marks.groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).toArrow()
    bitmap = np.zeros(bits // 64, np.int64)
    bitmap[marks["word"].to_numpy()] = marks["bits"].to_numpy()
    sent = docs.sparkSession.sparkContext.broadcast(np.unpackbits(bitmap.view(np.uint8), bitorder="little").astype(bool))

    def marked(batches):
        for batch in batches:
            yield batch.filter(pa.array(sent.value[batch.column("at").to_numpy()])).drop_columns(["at"])

    return docs.withColumn("at", place).mapInArrow(marked, docs.schema)


def similar_classes(docs: DataFrame, percent: int = 90, size: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    ``component_id`` is the smallest key that links reach, the row's own included. Rows with an
    empty set (null, empty or blank text) link with nothing. Repeated rows are equal sets. A row
    with a null key keeps its number of shingles and gets the smallest other key that it reaches.
    """
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    frequent = frequent_shingles(docs, "text", size)
    by_value = np.argsort(frequent)
    order = docs.sparkSession.sparkContext.broadcast((frequent[by_value], by_value))

    def summarize(batches):
        for batch in slices(batches, "text", SLICE):
            shingles, counts = shingle_sets(text_column(batch, "text"), size)
            frequent, rank = order.value
            row, first = _first_shingles(shingles, counts, frequent, rank, percent)
            ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(counts)))])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("key"),
                    pa.array(counts),
                    _signed(set_hash(shingles, counts)),
                    pa.array(_sketches(shingles, counts), pa.binary()),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), _signed(first)),
                ],
                names=["key", "n", "class", "sketch", "first"],
            )

    kind = docs.schema["key"].dataType.simpleString()
    summary = write_once(
        docs.mapInArrow(summarize, f"key {kind}, n long, class long, sketch binary, first array<long>"), "shingle-sets"
    )
    classes = summary.where("n > 0").groupBy("class").agg(F.min("key").alias("key"))
    one_each = summary.join(classes.select("key", "class"), ["key", "class"])

    # Only shingles that two classes share lead on; the sketches follow for those alone.
    tried = one_each.select("class", F.explode("first").alias("shingle"))
    shared = tried.groupBy("shingle").agg(F.count("*").alias("size")).where("size > 1")
    met = _cells(tried, "shingle", shared).join(one_each.select("class", "n", "sketch"), "class")
    met = met.repartition("shingle", "i", "j").sortWithinPartitions("shingle", "i", "j")

    def gather(batches):
        held = None
        for batch in batches:
            if held is not None:
                batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
            cell = np.stack([batch.column(name).to_numpy() for name in ("shingle", "i", "j")])
            starts = np.flatnonzero(np.concatenate([[True], (cell[:, 1:] != cell[:, :-1]).any(0)]))
            held = batch.slice(int(starts[-1]))
            yield from joined(batch.slice(0, int(starts[-1])), starts)
        if held is not None:
            yield from joined(held, np.zeros(1, int))

    def joined(batch, starts):
        if batch.num_rows:
            sketch = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint16).reshape(batch.num_rows, -1)
            name, n = batch.column("class").to_numpy(), batch.column("n").to_numpy()
            found = set()
            for start, end in zip(starts.tolist(), [*starts[1:].tolist(), batch.num_rows]):
                if end - start > 1:
                    found.update(_sketch_links(name[start:end], n[start:end], sketch[start:end], percent))
            if found:
                a, b = zip(*found)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    near = met.select("shingle", "i", "j", "class", "n", "sketch").mapInArrow(gather, "a long, b long").distinct()
    groups = connected_components(near).withColumnRenamed("node", "class").withColumnRenamed("component", "group")

    groups = groups.join(one_each.select("class", "n"), "class")
    sizes = groups.groupBy("group").agg((F.sum("n") / SHINGLES_OF_CLASS).alias("size"))
    cells = _cells(groups.drop("n"), "group", sizes)
    members = write_once(classes.join(cells, "class").select("key", "class", "group", "i", "j"), "cells")
    texts = _likely_members(docs, members).join(members, "key").select("group", "i", "j", "class", "text")

    def sets(batches):
        for batch in slices(batches, "text", SLICE):
            shingles, counts = shingle_sets(text_column(batch, "text"), size)
            raw, ends = memoryview(shingles.tobytes()), np.cumsum(counts).tolist()
            packed = [bytes(raw[8 * (e - n) : 8 * e]) for e, n in zip(ends, counts.tolist())]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], pa.array(packed, pa.binary())], names=["group", "i", "j", "class", "found"]
            )

    cell = ["group", "i", "j"]
    blocks = texts.mapInArrow(sets, "group long, i long, j long, class long, found binary")
    blocks = blocks.repartition(*cell).sortWithinPartitions(*cell, "class")

    def multiply(batches):
        current, names, found = None, [], []

        def links():
            distinct = dict(zip(names, found))
            if len(distinct) > 1:
                name = list(distinct)
                for a, b in _product_links(list(distinct.values()), percent):
                    yield name[a], name[b]

        for batch in slices(batches, "found"):
            out = []
            for *here, name, packed in zip(*(c.to_pylist() for c in batch.columns)):
                if here != current:
                    out += links()
                    current, names, found = here, [], []
                names.append(name)
                found.append(np.frombuffer(packed, np.uint64))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*out)], names=["a", "b"])
        out = list(links())
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*out)], names=["a", "b"])

    linked = connected_components(blocks.mapInArrow(multiply, "a long, b long"))
    named = linked.join(classes, linked["node"] == classes["class"])
    least = named.groupBy("component").agg(F.min("key").alias("least"))
    of_class = (
        classes.join(linked, classes["class"] == linked["node"], "left")
        .join(least, "component", "left")
        .select("class", F.coalesce("least", "key").alias("component_id"))
    )
    whole = summary.select("key", "n", "class").join(of_class, "class", "left")
    return whole.select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "key").alias("component_id")
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_classes(read(spark, folder, "documents"))
