"""The two-tree search, compared with scores of all pairs over small texts made up here."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from shopharvest.llm import lexical

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_ranking(docs, items, k):
    """(item, rank, document, score) with whole numbers throughout."""
    found = [(doc, Counter(TERM.findall((text or "").translate(LOWER)))) for doc, text in docs]
    filled, total = sum(bool(c) for _, c in found), sum(c.total() for _, c in found)
    rows = []
    for item, text in items:
        scores = []
        for doc, counts in found:
            score, size = 0, counts.total()
            for term in {*TERM.findall((text or "").translate(LOWER))}:
                if term in counts:
                    held = sum(term in c for _, c in found)
                    weight = math.floor(1000 * math.log((2 * filled + 2) / (2 * held + 1)))
                    long = 100 - 50 + 50 * size * filled // total
                    score += weight * (1_000_000_000 * counts[term] // (1000 * counts[term] + 20 * long))
            if score:
                scores.append((-score, doc is not None, doc or 0, doc))
        rows += [(item, rank, doc, -score) for rank, (score, _, _, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows, key=repr)


@pytest.fixture(scope="module")
def corpus():
    rng = np.random.default_rng(2)
    words = [f"w{k}" for k in range(80)] + ["É", "e", "ΑΣ", "A1", "x_y", "don't"]
    share = 1 / np.arange(1, len(words) + 1)

    def text(n):
        return " ".join(rng.choice(words, n, p=share / share.sum()))

    docs = [(k, text(int(rng.integers(1, 60)))) for k in range(600)]
    docs += [(1000 + k, docs[5][1]) for k in range(90)] + [(7, docs[7][1]), (2000, None), (2001, ""), (2002, " .,-"), (2003, text(30_000)), (None, docs[9][1])]
    items = [(k, text(12)) for k in range(40)] + [(90, None), (91, ""), (92, "unknown"), (93, docs[5][1]), (94, text(3000)), (None, "w3 É")]
    return docs, items


@pytest.mark.parametrize("queries_a_block", [7, 1000])
def test_best_documents_equal_all_pairs(spark, monkeypatch, corpus, queries_a_block):
    monkeypatch.setattr(lexical, "BLOCK_QUERIES", queries_a_block)
    monkeypatch.setattr(lexical, "CELLS", 1 << 13)
    docs, items = corpus
    frame = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, score string")
    asked = spark.createDataFrame([(*i, "clash") for i in items], "item_id long, text string, doc_id string")
    got = sorted(map(tuple, lexical.best_documents(frame, asked, k=10).collect()), key=repr)
    assert got == plain_ranking(docs, items, 10)


def test_empty_tables_find_nothing(spark, corpus):
    docs = spark.createDataFrame(corpus[0][:3], "doc_id long, text string")
    items = spark.createDataFrame(corpus[1][:3], "item_id long, text string")
    for some, asked in ((docs.where("false"), items), (docs, items.where("false")), (docs.where("doc_id is null"), items)):
        assert lexical.best_documents(some, asked).count() == 0


def test_groups_are_bounded_by_their_maxima():
    rows = np.random.default_rng(1).integers(0, 9, (77, 20)).astype(float)
    tree = lexical.Tree(rows, leaf=8)
    assert (tree.rows == rows[tree.order]).all() and sorted(tree.order) == list(range(77))
    for starts, maxima in tree.levels:
        ends = [*starts[1:], 77]
        assert all((tree.rows[a:b].max(0) == top).all() for a, b, top in zip(starts, ends, maxima))
