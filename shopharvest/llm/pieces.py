"""Piece ids of whole texts and back, as the sentencepiece library gives them.

White space becomes a marker that begins a piece or, repeated, is a piece of its own, but never
follows a letter inside one. No merge therefore crosses the beginning of a marked word, and each
distinct marked word has to be segmented only once: a table of distinct words is made of many
texts at a time, the library segments its entries, and the ids are joined back by position.

Null texts count as empty. An empty text has no ids of its own, only the begin and end id.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shopharvest.llm.tables import ragged, read, slices, text_column, tokenizer_path

MARK = "▁"
# A text with characters that most normalizing rules would change.
_PROBE = " a  Åﬁ①\tｱ "


class PieceEncoder:
    """Encodes many texts at once with the model of a file."""

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        pieces = map(self.model.id_to_piece, range(self.model.vocab_size()))
        self.lone_mark = self.model.piece_to_id(MARK)
        keeps_text = self.model.normalize(_PROBE) == (" " + _PROBE).replace(" ", MARK)
        inside = re.compile(f"[^{MARK}]{MARK}")
        # Otherwise words depend on each other, and texts are encoded whole.
        self.by_word = keeps_text and self.lone_mark != self.model.unk_id() and not any(map(inside.search, pieces))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and how many each text has."""
        if not self.by_word:
            return _joined(self.model.encode(texts.to_pylist(), num_threads=1))
        # The library treats the marker as a space and puts a space before every text but an empty one.
        texts = pc.replace_substring(texts, MARK, " ")
        none, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
        spaced = pc.if_else(pc.equal(texts, none), none, pc.binary_join_element_wise(none, texts, space))
        marked = pc.replace_substring_regex(spaced, " ( *)", MARK + r"\1")
        parts = pc.split_pattern(marked, MARK)
        counts = pc.list_value_length(parts).to_numpy(zero_copy_only=False).astype(np.int64)
        words = pc.list_flatten(parts).dictionary_encode()
        ids, sizes = _joined(self.model.encode(words.dictionary.to_pylist(), num_threads=1))
        starts = np.cumsum(sizes) - sizes
        code = words.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        # A word without letters is the marker at the end of a text; what precedes a text's first marker is nothing.
        lone = words.dictionary.index(none).as_py()
        ids, starts, sizes = np.append(ids, np.uint32(self.lone_mark)), np.append(starts, len(ids)), np.append(sizes, 1)
        if lone >= 0:
            code[code == lone] = len(sizes) - 1
        length = sizes[code]
        length[np.cumsum(counts) - counts] = 0
        ends = np.concatenate([[0], np.cumsum(length)])[np.concatenate([[0], np.cumsum(counts)])]
        return ids[ragged(starts[code], length)], np.diff(ends)


def _joined(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter((i for ids in lists for i in ids), np.uint32, int(sizes.sum())), sizes


def _binaries(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """One binary value of little-endian 32-bit integers for every text."""
    ends = np.concatenate([[0], np.cumsum(counts * 4)]).astype(np.int64)
    buffers = [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(values, "<u4"))]
    return pa.Array.from_buffers(pa.large_binary(), len(counts), buffers)


def encode_pieces(docs: DataFrame, path: str, text: str = "text", ids: str = "piece_ids") -> DataFrame:
    """Add the ids of each whole text, begin and end id included, as little-endian 32-bit integers.

    ``path`` names the model's file on every machine. A column that is already named ``ids`` is replaced.
    """

    def encode(batches):
        encoder = PieceEncoder(path)
        begin, end = encoder.model.bos_id(), encoder.model.eos_id()
        for batch in slices(batches, text):
            own, counts = encoder.encode(text_column(batch, text))
            ends = np.cumsum(counts + 2)
            framed = np.empty(len(own) + 2 * len(counts), np.uint32)
            inner = np.ones(len(framed), bool)
            inner[ends - 1] = inner[ends - counts - 2] = False
            framed[inner] = own
            framed[ends - counts - 2], framed[ends - 1] = begin, end
            kept = batch.drop_columns([ids]) if ids in batch.schema.names else batch
            yield kept.append_column(ids, _binaries(framed, counts + 2).cast(pa.binary()))

    schema = docs.drop(ids).withColumn(ids, F.lit(None).cast("binary")).schema
    return docs.mapInArrow(encode, schema)


def decode_pieces(docs: DataFrame, path: str, ids: str = "piece_ids", text: str = "decoded") -> DataFrame:
    """Add the text that the ids of each row stand for; null ids give an empty text."""

    def decode(batches):
        model = SentencePieceProcessor(model_file=path)
        for batch in slices(batches, ids):
            lists = [np.frombuffer(x or b"", "<u4").tolist() for x in batch.column(ids).to_pylist()]
            kept = batch.drop_columns([text]) if text in batch.schema.names else batch
            yield kept.append_column(text, pa.array(model.decode(lists, num_threads=1), pa.string()))

    schema = docs.drop(text).withColumn(text, F.lit(None).cast("string")).schema
    return docs.mapInArrow(decode, schema)


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many ids its text has, and digests of the ids and of the text decoded from them."""
    path = tokenizer_path("piece_bpe_32k.model")
    docs = read(spark, folder, "documents").select("doc_id", "text")
    encoded = encode_pieces(docs, path).select("doc_id", "piece_ids")
    return decode_pieces(encoded, path).select(
        "doc_id",
        (F.length("piece_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("piece_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
