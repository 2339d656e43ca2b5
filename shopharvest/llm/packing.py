"""Packing of token ids into fixed-length training sequences by harmonic classes.

A piece whose length lies in (capacity/(k+1), capacity/k] belongs to class k, and a sequence of
class k takes exactly k such pieces. No search for room is needed, so every task packs its own
documents without talking to the others.

Harmonic classes waste little where lengths are just below capacity/k. Documents may be cut, so
each is cut to such lengths first: whole sequences, then halves, quarters and so on down to
``smallest_cut``, which fill their class exactly, and a short tail.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopharvest.llm.tables import read, slices, text_column, tokenizer_path
from shopharvest.llm.tokens import tokenizer as shared_tokenizer
from shopharvest.llm.tokens import with_end

# Words that a worker remembers between batches. Several workers share the memory of an executor
# with the JVM, so each keeps only what saves most of the work.
MOST_WORDS = 200_000


def cut_lengths(counts: np.ndarray, capacity: int, smallest_cut: int) -> tuple[np.ndarray, np.ndarray]:
    """Lengths of the pieces of documents with ``counts`` ids, and each piece's document."""
    sizes = [capacity]
    while sizes[-1] % 2 == 0 and sizes[-1] // 2 >= smallest_cut:
        sizes.append(sizes[-1] // 2)
    left, number = counts.copy(), []
    for size in sizes:
        number.append(left // size)
        left = left % size
    number = np.stack([*number, (left > 0).astype(np.int64)], axis=1)
    length = np.broadcast_to(np.array([*sizes, 0]), number.shape).copy()
    length[:, -1] = left
    document = np.repeat(np.arange(len(counts)), number.sum(1))
    return np.repeat(length.ravel(), number.ravel()), document


class HarmonicPacker:
    """Assigns pieces to sequences; keeps only the open sequences of each class."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity = capacity
        self.next = first_sequence
        self.open: dict[int, list[tuple[int, int]]] = {}

    def add(self, lengths: np.ndarray, pieces: np.ndarray):
        """Yield (pieces, sequence ids, offsets) of the sequences that are now complete."""
        for k in np.unique(self.capacity // lengths).tolist():
            mine = self.capacity // lengths == k
            held = self.open.pop(k, [])
            length = np.concatenate([np.array([x[0] for x in held], np.int64), lengths[mine]])
            piece = np.concatenate([np.array([x[1] for x in held], np.int64), pieces[mine]])
            full = len(piece) // k * k
            if full < len(piece):
                self.open[k] = list(zip(length[full:].tolist(), piece[full:].tolist()))
            if full:
                offset = np.cumsum(length[:full].reshape(-1, k), axis=1) - length[:full].reshape(-1, k)
                sequence = self.next + np.repeat(np.arange(full // k), k)
                self.next += full // k
                yield piece[:full], sequence, offset.ravel()

    def finish(self):
        """Place what never filled a sequence of its class: longest first, one sequence at a time."""
        rest = sorted((x for held in self.open.values() for x in held), reverse=True)
        self.open = {}
        while rest:
            used, left = 0, []
            for length, piece in rest:
                if used + length <= self.capacity:
                    yield np.array([piece]), np.array([self.next]), np.array([used])
                    used += length
                else:
                    left.append((length, piece))
            self.next += 1
            rest = left


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    capacity: int = 2048,
    smallest_cut: int = 128,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize whole texts and pack them into sequences of at most ``capacity`` ids.

    One row per piece: the document's key, ``start`` (ids of the document before the piece),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens`` (ids of the document with
    ``end_id``), ``sequence_id`` and ``offset`` in that sequence. Every id lies in one piece.

    A null or empty text is just ``end_id``. Repeated rows are packed as often as they occur.
    No rows give no rows. Other input columns are ignored. A task that runs again makes the
    same rows, as sequence ids count within its partition.
    """
    schema = T.StructType(
        [
            T.StructField(key, docs.schema[key].dataType),
            *(T.StructField(name, T.LongType()) for name in ("start", "length")),
            T.StructField("ids", T.BinaryType()),
            *(T.StructField(name, T.LongType()) for name in ("doc_tokens", "sequence_id", "offset")),
        ]
    )

    def pack(batches):
        encoder = shared_tokenizer(tokenizer, MOST_WORDS)
        packer = HarmonicPacker(capacity, TaskContext.get().partitionId() << 40)
        waiting: dict[int, tuple] = {}  # pieces whose sequence is not complete yet
        first = 0

        def rows(placed, table):
            piece, sequence, offset = (np.concatenate(x) for x in zip(*placed))
            fields = [[], [], [], [], []]
            for p in piece.tolist():
                values = table[p - first] if p >= first else waiting.pop(p)
                for field, value in zip(fields, values):
                    field.append(value)
            arrays = [pa.array(field) for field in fields] + [pa.array(sequence), pa.array(offset)]
            return pa.RecordBatch.from_arrays(
                [a.cast(pa_type) for a, pa_type in zip(arrays, types)], names=schema.names
            )

        types = [None]
        for batch in slices(batches, text, 4 << 20):
            types = [batch.column(key).type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            # Encoding takes many times the memory of its text, so it gets smaller slices.
            encoded = [encoder.encode(text_column(part, text)) for part in slices([batch], text, 1 << 20)]
            ids, counts = with_end(*map(np.concatenate, zip(*encoded)), end_id)
            del encoded
            lengths, document = cut_lengths(counts, capacity, smallest_cut)
            ends = np.cumsum(lengths)
            starts = ends - lengths
            doc_start = np.cumsum(counts) - counts
            raw = memoryview(ids.astype("<u4").tobytes())
            keys = batch.column(key).to_pylist()
            table = [
                (keys[d], s - doc_start[d], n, bytes(raw[4 * s : 4 * (s + n)]), counts[d])
                for d, s, n in zip(document.tolist(), starts.tolist(), lengths.tolist())
            ]
            placed = list(packer.add(lengths, first + np.arange(len(lengths))))
            if placed:
                yield rows(placed, table)
            for held in packer.open.values():
                for _, p in held:
                    if p >= first:
                        waiting[p] = table[p - first]
            first += len(lengths)
        placed = list(packer.finish())
        if placed:
            yield rows(placed, [])

    return docs.select(key, text).mapInArrow(pack, schema)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2048 ids."""
    packed = pack_documents(read(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"), end_id=1)
    return placement(packed)


def placement(packed: DataFrame) -> DataFrame:
    """Packed pieces with a checksum in place of their ids."""
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
