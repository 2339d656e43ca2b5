"""Compact files of token ids: context mixing and a range coder in checksummed blocks.

A block holds up to about a million ids and can be read without any other block. Its ids are cut
into equal stretches that are coded side by side, one id of each per step, so that every step is
a few array operations. The stretches share one model, which starts empty in each block:

* order 2 and order 1 predict one id each, the one that lately followed the last two ids and
  the last id;
* order 0 gives every id a probability from its count so far.

How far each prediction is to be trusted is learned as well, by how often it lately held. The
three are mixed into one probability for each id, and a range coder turns that into bits.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopharvest.llm.tables import read, slices, text_column, tokenizer_path
from shopharvest.llm.tokens import tokenizer as shared_tokenizer
from shopharvest.llm.tokens import with_end
from shopharvest.session import scratch_path

BLOCK_IDS = 1 << 20
# More stretches make longer and fewer array operations, at eight bytes each.
STRETCHES = 8192

_HEADER = struct.Struct("<4sIIIIII")  # mark, vocabulary, ids, stretches, steps, crc32, words
_MARK = b"TIDB"
_WEIGHT_BITS, _COUNT_BITS = 12, 20  # mixed probabilities are parts of 2**32
_TABLE_BITS = 17
_U = np.uint64
_TOP, _SETTLED, _NARROW = _U(48), _U(1 << 48), _U(1 << 40)
_MIX = np.int32(-1640531527)


class _Model:
    """Predictions shared by all stretches of a block; coder and decoder keep equal copies."""

    def __init__(self, vocabulary: int, stretches: int):
        self.vocabulary = vocabulary
        self.first = np.zeros(vocabulary, np.int32)  # by last id: predicted id * 4 + trust
        self.second = np.zeros(1 << _TABLE_BITS, np.int32)  # by hash of the last two ids
        self.seen = np.zeros(vocabulary, np.int64)
        self.held = np.tile(np.array([2, 1, 4], np.int64), (32, 1))
        self.total, self.next_refresh = 0, 0
        self.recent: list[np.ndarray] = []
        self.last = np.zeros(stretches, np.int32)
        self.before = np.zeros(stretches, np.int32)
        self.refresh()

    def refresh(self) -> None:
        """Turn counts into cumulative parts of 2**32."""
        if self.recent:
            self.seen += np.bincount(np.concatenate(self.recent), minlength=self.vocabulary)
            self.held += np.bincount(np.concatenate(self.outcomes), minlength=96).reshape(32, 3)
        self.recent, self.outcomes = [], []
        room = (1 << _COUNT_BITS) - self.vocabulary
        share = 1 + self.seen * room // max(1, self.total)
        share[np.argmax(share)] += (1 << _COUNT_BITS) - share.sum()
        self.share = share.astype(np.uint64)
        self.start = (np.cumsum(share) - share).astype(np.uint64)
        self.by_part = None
        parts = (1 << _WEIGHT_BITS) - 3
        weight = 1 + self.held * parts // self.held.sum(1, keepdims=True)
        weight[:, 2] = (1 << _WEIGHT_BITS) - weight[:, 0] - weight[:, 1]
        self.weight = weight.astype(np.uint64)
        self.upto_second = self.weight[:, 0] << _U(_COUNT_BITS)
        self.upto_first = (self.weight[:, 0] + self.weight[:, 1]) << _U(_COUNT_BITS)
        self.zero = self.weight[:, 2].copy()
        self.next_refresh = self.total + max(1 << 12, min(self.total // 4, 1 << 17))

    def id_at(self, part: np.ndarray) -> np.ndarray:
        if self.by_part is None:
            self.by_part = np.repeat(np.arange(self.vocabulary, dtype=np.int32), self.share.astype(np.int64))
        return self.by_part[part]

    def predict(self) -> None:
        self.place = (self.before * _MIX + self.last) * _MIX >> (32 - _TABLE_BITS) & ((1 << _TABLE_BITS) - 1)
        self.known2, self.known1 = self.second[self.place], self.first[self.last]
        self.id2, self.id1 = self.known2 >> 2, self.known1 >> 2
        self.state = (self.known2 & 3) * 8 + (self.known1 & 3) * 2 + (self.id1 == self.id2)

    def update(self, ids: np.ndarray, hit2: np.ndarray, hit1: np.ndarray) -> None:
        """Learn the ids that came, given which predictions held."""
        self.outcomes.append(self.state * 3 + 2 - hit2 * 2 - (hit1 & ~hit2))
        self.recent.append(ids)
        for table, place, known, hit in (
            (self.second, self.place, self.known2, hit2),
            (self.first, self.last, self.known1, hit1),
        ):
            trust = known & 3
            changed = known + np.where(hit, trust < 3, -1)
            table[place] = np.where(hit | (trust > 0), changed, ids * 4 + 1)
        self.total += len(ids)
        self.before, self.last = self.last, ids
        if self.total >= self.next_refresh:
            self.refresh()


def _shape(count: int) -> tuple[int, int]:
    stretches = max(1, min(STRETCHES, count // 64))
    return stretches, -(-count // stretches)


def encode_block(ids: np.ndarray, vocabulary: int) -> bytes:
    """Code ids below ``vocabulary`` (itself below 2**19); no ids give a header alone."""
    if vocabulary >= 1 << 19 or (len(ids) and int(ids.max()) >= vocabulary):
        raise ValueError("an id lies outside the vocabulary")
    count = len(ids)
    crc = zlib.crc32(ids.astype("<u4").tobytes())
    stretches, steps = _shape(count) if count else (0, 0)
    padded = np.zeros(stretches * steps, np.int32)
    padded[:count] = ids
    columns = np.ascontiguousarray(padded.reshape(stretches, steps).T)
    model = _Model(vocabulary, stretches) if count else None
    low = np.zeros(stretches, np.uint64)
    width = np.full(stretches, ~_U(0))
    out_at, out_word = [], []
    for column in columns:
        model.predict()
        state = model.state
        hit2, hit1 = column == model.id2, column == model.id1
        zero = model.zero[state]
        begin = model.upto_first[state] + zero * model.start[column]
        size = zero * model.share[column]
        at = np.flatnonzero(hit1 | hit2)
        if len(at):
            upto_second = model.upto_second[state[at]]
            begin[at] = np.where(hit2[at], _U(0), upto_second)
            size[at] = np.where(hit2[at], upto_second, model.upto_first[state[at]] - upto_second)
        unit = width >> _U(32)
        low += unit * begin
        width = unit * size
        for at in _settle(low, width):
            out_at.append(at)
            out_word.append((low[at] >> _TOP).astype(np.uint16))
            low[at] <<= _U(16)
            width[at] <<= _U(16)
        model.update(column, hit2, hit1)
    # Whatever words follow in the block, 32 bits are enough to stay within a width of 2**40 or more.
    low += _U((1 << 32) - 1)
    for shift in (48, 32):
        out_at.append(np.arange(stretches))
        out_word.append((low >> _U(shift)).astype(np.uint16))
    at, word = np.concatenate(out_at), np.concatenate(out_word)
    order = np.argsort(at.astype(np.uint16), kind="stable")
    sizes = np.bincount(at, minlength=stretches).astype("<u4") if count else np.zeros(0, "<u4")
    header = _HEADER.pack(_MARK, vocabulary, count, stretches, steps, crc, len(word))
    return header + sizes.tobytes() + word[order].astype("<u2").tobytes()


def _settle(low: np.ndarray, width: np.ndarray):
    """Yield the stretches whose leading 16 bits are settled, until none is left.

    Where the range has become too narrow without settling, it is cut off at the next boundary.
    """
    at = np.flatnonzero(((low ^ (low + width)) < _SETTLED) | (width < _NARROW))
    while len(at):
        low_at, width_at = low[at], width[at]
        cut = (low_at ^ (low_at + width_at)) >= _SETTLED
        if cut.any():
            width[at[cut]] = (~low_at[cut] + _U(1)) & (_NARROW - _U(1))
        yield at
        low_at, width_at = low[at], width[at]
        at = at[((low_at ^ (low_at + width_at)) < _SETTLED) | (width_at < _NARROW)]


def decode_block(data: bytes) -> np.ndarray:
    """The ids of a block; raises ValueError if it is damaged."""
    if len(data) < _HEADER.size:
        raise ValueError("damaged block: too short")
    mark, vocabulary, count, stretches, steps, crc, words = _HEADER.unpack_from(data)
    if mark != _MARK or len(data) != _HEADER.size + 4 * stretches + 2 * words:
        raise ValueError("damaged block: header and length disagree")
    if not count:
        return np.zeros(0, np.uint32)
    sizes = np.frombuffer(data, "<u4", stretches, _HEADER.size).astype(np.int64)
    word = np.frombuffer(data, "<u2", words, _HEADER.size + 4 * stretches).astype(np.uint64)
    if sizes.sum() != words or _shape(count) != (stretches, steps):
        raise ValueError("damaged block: header and length disagree")
    word = np.append(word, np.zeros(4, np.uint64))
    at_word = np.cumsum(sizes) - sizes
    code = np.zeros(stretches, np.uint64)
    for _ in range(4):
        code = (code << _U(16)) | word[at_word]
        at_word += 1
    model = _Model(vocabulary, stretches)
    low = np.zeros(stretches, np.uint64)
    width = np.full(stretches, ~_U(0))
    columns = np.empty((steps, stretches), np.int32)
    for column in columns:
        model.predict()
        state = model.state
        unit = width >> _U(32)
        part = np.minimum((code - low) // unit, _U((1 << 32) - 1))
        upto_second, upto_first = model.upto_second[state], model.upto_first[state]
        is2, is1 = part < upto_second, part < upto_first
        zero = model.zero[state]
        at = np.flatnonzero(is1)
        part -= upto_first
        part[at] = 0
        column[:] = model.id_at(part // zero)
        begin = upto_first + zero * model.start[column]
        size = zero * model.share[column]
        if len(at):
            is2_at, upto_second, upto_first = is2[at], upto_second[at], upto_first[at]
            column[at] = np.where(is2_at, model.id2[at], model.id1[at])
            begin[at] = np.where(is2_at, _U(0), upto_second)
            size[at] = np.where(is2_at, upto_second, upto_first - upto_second)
        low += unit * begin
        width = unit * size
        for at in _settle(low, width):
            code[at] = (code[at] << _U(16)) | word[np.minimum(at_word[at], words)]
            at_word[at] += 1
            low[at] <<= _U(16)
            width[at] <<= _U(16)
        model.update(column, column == model.id2, column == model.id1)
    ids = columns.T.reshape(-1)[:count].astype(np.uint32)
    if zlib.crc32(ids.astype("<u4").tobytes()) != crc:
        raise ValueError("damaged block: checksum differs")
    return ids


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text"
) -> None:
    """Tokenize whole texts and write their ids to coded files in ascending order of ``key``.

    ``path`` becomes a Parquet folder, so that tasks that run again replace their own files and
    any store that Spark writes to will do. Each file is a shard with one stretch of the order;
    each of its rows is one coded block of whole documents with their keys, their numbers of ids
    and the ids before the block in its shard.

    A null or empty text is just ``end_id``. Repeated rows are written as often as they occur;
    rows with equal keys lie next to each other. No rows give a folder without blocks.
    """
    schema = T.StructType(
        [
            T.StructField("shard", T.LongType()),
            T.StructField("first", T.LongType()),
            T.StructField("n_ids", T.LongType()),
            T.StructField("keys", T.ArrayType(docs.schema[key].dataType)),
            T.StructField("counts", T.ArrayType(T.LongType())),
            T.StructField("block", T.BinaryType()),
        ]
    )

    def code(batches):
        encoder = shared_tokenizer(tokenizer)
        vocabulary = max(encoder.tokenizer.get_vocab_size(), end_id + 1)
        shard, first = TaskContext.get().partitionId(), 0
        keys, counts, ids = [], [], []

        def one_list(values):
            return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)

        def row():
            joined = np.concatenate(ids)
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([shard], pa.int64()),
                    pa.array([first], pa.int64()),
                    pa.array([len(joined)], pa.int64()),
                    one_list(pa.concat_arrays(keys)),
                    one_list(pa.array(np.concatenate(counts))),
                    pa.array([encode_block(joined, vocabulary)], pa.binary()),
                ],
                names=schema.names,
            )

        held = 0
        for batch in slices(batches, text, 8 << 20):
            found, count = with_end(*encoder.encode(text_column(batch, text)), end_id)
            ends = np.cumsum(count)
            part = (ends - 1) // (BLOCK_IDS // 4)
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(count)]
            for start, end in zip(cuts, cuts[1:]):
                keys.append(batch.column(key).slice(start, end - start))
                counts.append(count[start:end])
                ids.append(found[ends[start] - count[start] : ends[end - 1]])
                held += len(ids[-1])
                if held >= BLOCK_IDS:
                    yield row()
                    first, held = first + held, 0
                    keys, counts, ids = [], [], []
        if held:
            yield row()

    ordered = docs.select(key, text).repartitionByRange(key).sortWithinPartitions(key)
    ordered.mapInArrow(code, schema).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """Documents of coded files: key, ``start`` (ids of all documents before), ``n_tokens``, ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers. A damaged block ends the job with an error.
    """
    blocks = spark.read.parquet(path)
    # One row for each shard, so its size is bounded by the number of written files.
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))

    before = F.sum("n_ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    shards = shards.select("shard", F.coalesce(before, F.lit(0)).alias("before"))
    schema = T.StructType(
        [
            T.StructField(key, blocks.schema["keys"].dataType.elementType),
            T.StructField("start", T.LongType()),
            T.StructField("n_tokens", T.LongType()),
            T.StructField("ids", T.BinaryType()),
        ]
    )

    def decode(batches):
        for batch in batches:
            for k in range(batch.num_rows):
                raw = memoryview(decode_block(batch.column("block")[k].as_py()).astype("<u4").tobytes())
                counts = batch.column("counts")[k].values.to_numpy(zero_copy_only=False)
                ends = np.cumsum(counts)
                starts = ends - counts
                ids = [bytes(raw[4 * s : 4 * e]) for s, e in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("keys")[k].values,
                        pa.array(starts + batch.column("start")[k].as_py()),
                        pa.array(counts),
                        pa.array(ids, pa.binary()),
                    ],
                    names=schema.names,
                )

    placed = blocks.join(F.broadcast(shards), "shard")
    return placed.select("keys", "counts", "block", (F.col("before") + F.col("first")).alias("start")).mapInArrow(
        decode, schema
    )


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's ids to coded files, read them back and summarize each document."""
    path = scratch_path(spark, "token-files")
    write_token_files(read(spark, folder, "documents"), path, tokenizer_path("byte_bpe_50k.json"), end_id=2)
    return summary(read_token_files(spark, path))


def summary(documents: DataFrame) -> DataFrame:
    """Read-back documents with a checksum in place of their ids."""
    return documents.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
