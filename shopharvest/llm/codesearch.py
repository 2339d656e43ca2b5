"""Exact nearest binary codes by multi-index hashing.

A code is cut into segments with an index each. If two codes differ in fewer than
``segments * (radius + 1)`` bits, at least one segment differs in ``radius`` bits at most. A search
therefore looks at segments within radius 0, then 1 and so on, measures the whole distance of all
codes it meets, and stops when the kth best lies within what the radius covers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopharvest.llm.tables import read

SEGMENT = 8  # bits of a segment: one byte
_APART = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))


class CodeIndex:
    """Index of distinct codes (rows of bytes) with a table for every segment."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order = np.argsort(codes, axis=0, kind="stable")
        self.starts = np.stack(
            [np.searchsorted(codes[self.order[:, s], s], np.arange(257)) for s in range(codes.shape[1])]
        )

    def search(self, code: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and distances of all codes that are as near as the kth nearest."""
        segments = len(code)
        met = np.zeros(len(self.codes), bool)
        rows, distances = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for radius in range(SEGMENT + 1):
            new = []
            for s in range(segments):
                for value in np.flatnonzero(_APART[code[s]] == radius).tolist():
                    new.append(self.order[self.starts[s, value] : self.starts[s, value + 1], s])
                # Segments up to s are now covered to this radius, the others to one less.
                found = np.concatenate(new)
                found = np.unique(found[~met[found]])
                met[found] = True
                new = []
                apart = np.bitwise_count(self.codes[found] ^ code).sum(1, dtype=np.int64)
                rows, distances = np.concatenate([rows, found]), np.concatenate([distances, apart])
                covered = segments * radius + s
                if len(rows) >= k and np.partition(distances, k - 1)[k - 1] <= covered:
                    near = distances <= np.partition(distances, k - 1)[k - 1]
                    return rows[near], distances[near]
        return rows, distances


def sign_codes(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``key`` and ``code``: one bit for every dimension, set if the value is positive.

    Rows without key or vector are left out. Nulls and NaN in a vector give 0. All codes are as
    long as the longest vector needs.
    """
    rows = vectors.where(F.col(key).isNotNull() & F.col(vector).isNotNull()).select(key, vector)
    length = rows.agg(F.max(F.size(vector))).first()[0] or 0
    width = max(1, -(-length // SEGMENT))

    def pack(batches):
        for batch in batches:
            bits = np.zeros((batch.num_rows, width * SEGMENT), np.uint8)
            column = batch.column(vector)
            size = column.value_lengths().to_numpy(zero_copy_only=False)
            row = np.repeat(np.arange(batch.num_rows), size)
            at = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
            bits[row, at] = column.flatten().to_numpy(zero_copy_only=False).astype(float) > 0
            codes = pa.array([x.tobytes() for x in np.packbits(bits, axis=1)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(key), codes], names=[key, "code"])

    schema = T.StructType([T.StructField(key, vectors.schema[key].dataType), T.StructField("code", T.BinaryType())])
    return rows.mapInArrow(pack, schema)


def nearest_codes(
    codes: DataFrame, queries: DataFrame, k: int = 10, key: str = "vec_id", index_block: int = 50_000, query_block: int = 5_000
) -> DataFrame:
    """The ``k`` nearest rows of ``codes`` for every row of ``queries``: query, rank, neighbour, distance.

    Both tables have ``key`` and ``code``. Ties go to the smaller key. Rows repeated with the same key and
    code count once, and rows with a query's own key are no neighbours of it. Equal codes are searched once, so repeated vectors cost no more than one. Blocks of
    distinct codes meet blocks of distinct queries, and the best of all blocks are merged. With
    fewer than ``k`` other rows, all of them are returned; without rows, none.
    """
    codes, queries = (rows.select(F.col(key).alias("id"), "code").distinct() for rows in (codes, queries))
    by_key = Window.partitionBy("code").orderBy("id")
    # So many places a query's own key can take, one for each of its codes, before k others follow.
    own = codes.groupBy("id").count().agg(F.max("count")).first()[0] or 0
    holders = codes.withColumn("place", F.row_number().over(by_key)).where(F.col("place") <= k + own)
    index, asked = holders.where("place = 1").select("code"), queries.select("code").distinct()
    index_blocks = index.count() // index_block + 1
    query_blocks = asked.count() // query_block + 1

    def spread(table: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        placed = table.withColumn(own, F.pmod(F.xxhash64("code"), F.lit(blocks)))
        return placed.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    left = spread(index, "i", index_blocks, "q", query_blocks).groupBy("i", "q")
    right = spread(asked, "q", query_blocks, "i", index_blocks).groupBy("i", "q")

    def search(codes: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if codes.num_rows and queries.num_rows:
            raw = codes["code"].to_pylist()
            index = CodeIndex(np.frombuffer(b"".join(raw), np.uint8).reshape(len(raw), -1))
            for query in queries["code"].to_pylist():
                rows, distances = index.search(np.frombuffer(query, np.uint8), k + own)
                found += [(query, raw[r], d) for r, d in zip(rows.tolist(), distances.tolist())]
        columns = list(zip(*found)) or [[], [], []]
        types = pa.binary(), pa.binary(), pa.int64()
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=["query", "code", "distance"])

    near = left.cogroup(right).applyInArrow(search, "query binary, code binary, distance long")
    nearest = Window.partitionBy("query").orderBy("distance", "id")
    rows = near.join(holders.select("id", "code"), "code").withColumn("place", F.row_number().over(nearest))
    best = rows.where(F.col("place") <= k + own).groupBy("query").agg(F.collect_list(F.struct("distance", "id")).alias("near"))
    joined = queries.join(best, queries["code"] == best["query"]).select(queries["id"].alias("query_id"), "near")
    other = F.filter(F.array_sort("near"), lambda x: x["id"] != F.col("query_id"))
    listed = joined.select("query_id", F.posexplode(F.slice(other, 1, k)).alias("rank", "near"))
    return listed.select(
        "query_id", (F.col("rank") + 1).alias("rank"), F.col("near.id").alias("neighbour_id"), F.col("near.distance").alias("distance")
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings by code for every vector whose id is divisible by 20."""
    codes = sign_codes(read(spark, folder, "embeddings"))
    return nearest_codes(codes, codes.where(F.col("vec_id") % 20 == 0))
