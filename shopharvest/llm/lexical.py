"""The best documents for each of many queries by shared terms, found with two trees.

A document scores the sum, over a query's distinct terms, of the term's weight times a share that
rises with its occurrences and falls with the document's length. Both factors are whole numbers,
so scores are exact. Queries and documents are vectors over the queries' terms and no factor is
negative: the coordinate maxima of a group of queries times those of a group of documents bound
every score between the two. Groups form two trees; a pair of groups whose bound stays below the
lowest k-th best score among its queries is dropped with all it holds, and the others are split
further until scores are computed.

Queries are taken in blocks of bounded size. For each block one job counts its terms in all
documents, a second one finds each term's document frequency, and the search follows: first over
the most promising group of every batch, which gives each query a k-th score to beat, then over all.

Terms are the longest runs of ASCII letters, ASCII digits and all characters from U+0080 on, with
A-Z in lower case. Null and empty texts have none: such documents are never found, and such queries
find nothing. Equal scores rank by ascending document id, null first; rows with equal ids are
ranked one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopharvest.llm.tables import read, send_package, slices, text_column
from shopharvest.session import scratch_path, write_once

# Bytes of a term stay, capital letters become small ones, all others separate terms.
_KEPT = np.array([b + 32 * (65 <= b <= 90) if chr(b).isalnum() or b > 127 else 32 for b in range(256)], np.uint8)

# A block of queries ends before it has more queries or distinct terms than this.
BLOCK_QUERIES, BLOCK_TERMS = 256, 20_000
# Cells of the matrix of documents by terms that a task holds at once.
CELLS = 1 << 22
DOCUMENT_LEAF, QUERY_LEAF = 32, 16
DIRECTIONS = 16

CANDIDATE = "query_row long, score long"


def split_terms(texts: pa.Array) -> pa.Array:
    """Terms of every text, with some empty strings between them."""
    texts = pa.concat_arrays([texts])
    _, offsets, data = texts.buffers()
    if data is None or not len(texts):
        return pc.split_pattern(texts, " ")
    clean = pa.py_buffer(_KEPT[np.frombuffer(data, np.uint8)])
    return pc.split_pattern(pa.Array.from_buffers(texts.type, len(texts), [None, offsets, clean]), " ")


def count_terms(docs: DataFrame, terms: pa.Array, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: the number of its terms, and which of ``terms`` it holds how often."""

    def count(batches):
        for batch in slices(batches, text):
            found = split_terms(text_column(batch, text))
            words = pc.list_flatten(found)
            row = np.repeat(np.arange(len(batch)), pc.list_value_length(found).to_numpy(zero_copy_only=False))
            size = np.bincount(row[pc.not_equal(words, pa.scalar("", words.type)).to_numpy(zero_copy_only=False)], minlength=len(batch))
            code = pc.fill_null(pc.index_in(words, terms), -1).to_numpy(zero_copy_only=False)
            known = code >= 0
            cells, times = np.unique(row[known] * len(terms) + code[known], return_counts=True)
            ends = np.searchsorted(cells, np.arange(len(batch) + 1) * len(terms)).astype(np.int32)
            columns = [
                batch.column(doc_id),
                pa.array(size.astype(np.int64)),
                pa.ListArray.from_arrays(ends, pa.array((cells % max(len(terms), 1)).astype(np.int32))),
                pa.ListArray.from_arrays(ends, pa.array(times.astype(np.int32))),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "size", "terms", "times"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(count, f"doc_id {kind}, size long, terms array<int>, times array<int>")


class Tree:
    """Rows of a matrix in an order that puts similar ones together, and the maxima of each group.

    ``levels`` holds, from the root down, where the groups begin and the greatest value of each column
    in each group. Every group is halved on the next level.
    """

    def __init__(self, rows: np.ndarray, leaf: int):
        self.order = np.arange(len(rows))
        # A few random directions tell similar rows apart well enough.
        directions = np.random.default_rng(0).normal(size=(rows.shape[1], DIRECTIONS))
        sketch = rows @ directions
        starts, cuts = np.array([0]), [np.array([0])]
        while len(rows) > leaf * len(starts):
            ends = np.append(starts[1:], len(rows))
            for a, b in zip(starts, ends):
                part = self.order[a:b]
                self.order[a:b] = part[np.argsort(_along_main_axis(sketch[part]), kind="stable")]
            starts = np.sort(np.concatenate([starts, (starts + ends) // 2]))
            cuts.append(starts)
        self.rows = rows[self.order]
        maxima = [np.maximum.reduceat(self.rows, starts)]
        for _ in cuts[1:]:
            maxima.append(np.maximum(maxima[-1][::2], maxima[-1][1::2]))
        self.levels = list(zip(cuts, reversed(maxima)))


def _along_main_axis(rows: np.ndarray) -> np.ndarray:
    """Where the rows lie along the axis in which they differ most."""
    centred = rows - rows.mean(0)
    return centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1]


class QueryBlock:
    """Vectors of some queries over their terms, and the tree made of them."""

    def __init__(self, numbers: list[int], places: list[np.ndarray], weights: np.ndarray, filled: int, total: int):
        rows = np.zeros((len(numbers), len(weights)))
        for row, place in zip(rows, places):
            row[place] = weights[place]
        self.tree = Tree(rows, QUERY_LEAF)
        self.numbers = np.array(numbers)[self.tree.order]
        self.filled, self.total = filled, total

    def shares(self, times: np.ndarray, size: np.ndarray) -> np.ndarray:
        """What each occurrence count is worth in a document of ``size`` terms."""
        long = 50 + (50 * size * self.filled) // self.total
        return (1_000_000_000 * times) // (1000 * times + 20 * long)


def search(counted: DataFrame, block: QueryBlock, k: int, least: np.ndarray | None = None) -> DataFrame:
    """Documents that may be among the ``k`` best of a query, with exact scores.

    ``least`` holds a score for each query that its k-th best document is known to reach. Without
    it, only the most promising group of every batch of documents is scored for each query.
    """
    shared = counted.sparkSession.sparkContext.broadcast((block, least))

    def find(batches):
        block, known = shared.value
        best = np.zeros((len(block.numbers), k))
        if known is not None:
            best[:] = known[:, None]
        for batch in batches:
            most = max(CELLS // block.tree.rows.shape[1], DOCUMENT_LEAF)
            for start in range(0, len(batch), most):
                part = batch.slice(start, most)
                query, row, score = _best_pairs(part, block, best, greedy=known is None)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(row)), pa.array(block.numbers[query]), pa.array(score.astype(np.int64))],
                    ["doc_id", "query_row", "score"],
                )

    kind = counted.schema["doc_id"].dataType.simpleString()
    return counted.mapInArrow(find, f"doc_id {kind}, {CANDIDATE}")


def _document_rows(batch: pa.RecordBatch, block: QueryBlock) -> np.ndarray:
    counts = pc.list_value_length(batch.column("terms")).to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(batch)), counts)
    term, times = (pc.list_flatten(batch.column(c)).to_numpy(zero_copy_only=False) for c in ("terms", "times"))
    rows = np.zeros((len(batch), block.tree.rows.shape[1]))
    rows[row, term] = block.shares(times.astype(np.int64), batch.column("size").to_numpy()[row])
    return rows


def _best_pairs(batch: pa.RecordBatch, block: QueryBlock, best: np.ndarray, greedy: bool):
    """(query, document, score) of all pairs that reach the query's k-th best score so far.

    ``best`` holds the highest scores of each query and is kept up to date.
    """
    queries, docs = block.tree, Tree(_document_rows(batch, block), DOCUMENT_LEAF)
    k = best.shape[1]
    depth = max(len(queries.levels), len(docs.levels))
    alive = np.ones((1, 1), bool)
    for level in range(depth):
        (q_cuts, q_max), (d_cuts, d_max) = (t.levels[min(level, len(t.levels) - 1)] for t in (queries, docs))
        alive = np.repeat(np.repeat(alive, len(q_cuts) // len(alive), 0), len(d_cuts) // alive.shape[1], 1)
        some_q, some_d = np.flatnonzero(alive.any(1)), np.flatnonzero(alive.any(0))
        bound = np.zeros(alive.shape)
        bound[np.ix_(some_q, some_d)] = q_max[some_q] @ d_max[some_d].T
        bound[~alive] = 0
        alive = (bound > 0) & (bound >= np.minimum.reduceat(best[:, 0], q_cuts)[:, None])
        if greedy:
            alive &= bound >= bound.max(1, keepdims=True)
    found = []
    q_ends, d_ends = np.append(q_cuts[1:], len(queries.rows)), np.append(d_cuts[1:], len(batch))
    for d in np.argsort(-bound.max(0), kind="stable"):
        weakest = np.minimum.reduceat(best[:, 0], q_cuts)
        chosen = [np.arange(q_cuts[q], q_ends[q]) for q in np.flatnonzero(alive[:, d] & (bound[:, d] >= weakest))]
        if not chosen:
            continue
        chosen = np.concatenate(chosen)
        scores = queries.rows[chosen] @ docs.rows[d_cuts[d] : d_ends[d]].T
        q, place = np.nonzero((scores > 0) & (scores >= best[chosen, :1]))
        found.append((chosen[q], docs.order[d_cuts[d] + place], scores[q, place]))
        best[chosen] = np.sort(np.concatenate([best[chosen], scores], 1), 1)[:, -k:]
    if not found:
        return np.zeros((3, 0), np.int64)
    query, row, score = map(np.concatenate, zip(*found))
    # Of equal scores, the lowest ids stay.
    rank = np.empty(len(batch), np.int64)
    rank[pc.sort_indices(batch.column("doc_id"), null_placement="at_start").to_numpy()] = np.arange(len(batch))
    order = np.lexsort((rank[row], -score, query))
    query, row, score = query[order], row[order], score[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    kept = (place < k) & (score >= best[query, 0])
    return query[kept], row[kept], score[kept]


def _blocks(queries: DataFrame) -> Iterator[list]:
    """Rows of queries in blocks of bounded size; the driver holds one partition of them at most."""
    block, terms = [], 0
    for row in queries.toLocalIterator():
        if block and (len(block) == BLOCK_QUERIES or terms + len(row["terms"]) > BLOCK_TERMS):
            yield block
            block, terms = [], 0
        block.append(row)
        terms += len(row["terms"])
    if block:
        yield block


def _query_terms(items: DataFrame, text: str) -> DataFrame:
    def split(batches):
        for batch in slices(batches, text):
            terms = [sorted({*found} - {""}) for found in split_terms(text_column(batch, text)).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("query_row"), pa.array(terms, pa.list_(pa.string()))], ["query_row", "terms"])

    return items.select("query_row", text).mapInArrow(split, "query_row long, terms array<string>")


def best_documents(docs: DataFrame, items: DataFrame, k: int = 50, item_id: str = "item_id", doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The ``k`` highest-scoring documents of every row of ``items``: its id, rank, document id and score."""
    spark = docs.sparkSession
    send_package(spark)
    # Written first, as rows must keep their numbers whenever they are read.
    numbered = write_once(items.select(F.monotonically_increasing_id().alias("query_row"), F.col(item_id).alias("item_id"), F.col(text).alias("text")), "queries")
    kind = docs.schema[doc_id].dataType.simpleString()
    found = scratch_path(spark, "ranked")
    spark.createDataFrame([], f"doc_id {kind}, {CANDIDATE}").write.parquet(found)
    for rows in _blocks(_query_terms(numbered, "text").where(F.size("terms") > 0)):
        terms = pa.array(sorted({t for row in rows for t in row["terms"]}), pa.large_string())
        counted = write_once(count_terms(docs, terms, doc_id, text), "terms")
        filled, total = counted.agg(F.count_if(F.col("size") > 0), F.sum("size")).first()
        if not filled:
            break
        holders = np.zeros(len(terms), np.int64)
        for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
            holders[term] = n
        weights = np.floor(1000 * np.log((2 * filled + 2) / (2 * holders + 1)))
        places = [pc.index_in(pa.array(row["terms"], pa.large_string()), terms).to_numpy() for row in rows]
        block = QueryBlock([row["query_row"] for row in rows], places, weights, filled, total)
        first = search(counted, block, k)
        best = Window.partitionBy("query_row").orderBy(F.desc("score"))
        reached = first.withColumn("rank", F.row_number().over(best)).where(F.col("rank") == k)
        scores = {row["query_row"]: row["score"] for row in reached.toLocalIterator()}
        least = np.array([scores.get(number, 0) for number in block.numbers.tolist()], float)
        search(counted, block, k, least).write.mode("append").parquet(found)
    best = Window.partitionBy("query_row").orderBy(F.desc("score"), F.asc_nulls_first("doc_id"))
    ranked = spark.read.parquet(found).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.join(numbered.drop("text"), "query_row").select("item_id", "rank", "doc_id", "score")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 best documents for each benchmark item."""
    return best_documents(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
