"""Piece ids and decoded texts, compared with the library's own on whole texts made up here."""

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from shopharvest.llm import pieces
from shopharvest.llm.tables import tokenizer_path

ODD = [
    None, "", " ", "  ", "a", "a ", " a", "  a  b   c ", "▁", "▁▁a", "a▁b", "a ▁ b", "\t\n a\n  b", "<s>", "</s> x", "<0x41>", "\x00", "né́e İ ΑΣ 😀😀 ", "　a",
    "a" * 5000, " " * 40 + "x" + " " * 33, "word " * 20_000,
]


def made_up_texts():
    parts = [" ", " ", "▁", "a", "the", "\n", "é", "😀", "<s>", "▁▁", "ing"]
    rng = np.random.default_rng(0)
    return ODD + ["".join(rng.choice(parts, int(rng.integers(25)))) for _ in range(500)]


def test_ids_and_decoded_texts_are_the_librarys(spark):
    path, texts = tokenizer_path("piece_bpe_32k.model"), made_up_texts()
    docs = spark.createDataFrame([(k, t, "clash", "x") for k, t in enumerate(texts)], "doc_id long, text string, decoded string, piece_ids string")
    rows = pieces.decode_pieces(pieces.encode_pieces(docs, path), path).orderBy("doc_id").collect()
    model = SentencePieceProcessor(model_file=path)
    for text, row in zip(texts, rows, strict=True):
        ids = model.encode(text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row["piece_ids"], "<u4").tolist() == ids
        assert row["decoded"] == model.decode(ids)
    assert pieces.decode_pieces(pieces.encode_pieces(docs.where("false"), path), path).count() == 0


def test_models_whose_words_depend_on_each_other_see_whole_texts():
    encoder = pieces.PieceEncoder(tokenizer_path("piece_bpe_32k.model"))
    assert encoder.by_word
    texts = pa.array([t or "" for t in made_up_texts()], pa.large_string())
    by_word = encoder.encode(texts)
    encoder.by_word = False
    assert all((a == b).all() for a, b in zip(by_word, encoder.encode(texts)))
