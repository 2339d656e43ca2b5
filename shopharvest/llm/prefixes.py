"""The trie of all conversation prefixes, with what sharing them saves.

Conversations are sorted by their turns, so that the members of every node of the trie lie side by
side, and neighbours share as many turns as their longest common prefix tells. Each partition of
the sorted conversations is treated alone: union-find joins neighbours in descending order of
that length, and every merge creates the branching node in which two groups meet. The nodes
between two branching nodes have the same members and follow from them.

A node that holds the first or last conversation of a partition may go on in the next one. Only
these open nodes are merged across partitions, by a digest of their turns. All figures of a node
are sums over its members and over its pairs of neighbours, so the parts are added up, together
with what the pair at each boundary contributes.

A null role or text counts as empty. Turns of one conversation with the same number follow each
other by role, then by the first characters of the text. Rows without a conversation id belong to no
conversation. An empty table gives no nodes, not even a root. One task holds the digests (20 bytes a
turn) of a whole conversation, and of a partition of about ``PARTITION_TURNS`` turns.
"""

from __future__ import annotations

import hashlib
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopharvest.llm.tables import ragged, read
from shopharvest.session import write_once

PARTITION_TURNS = 1_000_000
DIGEST = 16
NO_IDS = hashlib.sha256(b"").hexdigest()

SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
NODE = "partition int, key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, " + ", ".join(
    f"{c} long" for c in SUMS
) + ", ends_sha256 string, ends string"
# First and last conversation of a partition, with the running text length of the last one.
EDGE = "first binary, last binary, lengths array<long>"


def conversation_turns(rows: DataFrame) -> DataFrame:
    """Per conversation its turns in order, each as a digest of role and text and a text length."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    turn = F.struct(
        F.col("turn"), role.alias("role"), F.left(text, F.lit(32)).alias("begin"), digest.alias("digest"), F.length(text).alias("chars")
    )
    ordered = F.sort_array(F.collect_list(turn))
    return (
        rows.where(F.col("conv_id").isNotNull())
        .groupBy("conv_id")
        .agg(F.transform(ordered, lambda t: F.struct(t["digest"].alias("digest"), t["chars"].alias("chars"))).alias("turns"))
    )


def share_openings(conversations: DataFrame, group: int = 100, most: int = 6) -> DataFrame:
    """Conversations that begin with the first turns of the one that opens their group of ids.

    The crc32 of an id modulo ``most`` tells how many turns are taken over in place of its own.
    """
    taken = (F.crc32(F.col("conv_id").cast("string")) % most).cast("int")
    openings = conversations.where(F.col("conv_id") % group == 0).select(
        F.col("conv_id").alias("opening"), F.slice("turns", 1, most - 1).alias("opening_turns")
    )
    joined = conversations.withColumn("opening", F.col("conv_id") - F.col("conv_id") % group).join(openings, "opening", "left")
    own = F.slice("turns", taken + 1, F.greatest(F.size("turns"), F.lit(1)))
    shared = F.slice(F.coalesce("opening_turns", F.slice("turns", 1, 0)), F.lit(1), taken)
    return joined.select("conv_id", F.concat(shared, own).alias("turns"))


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row for each node of the trie of ``conversations`` (``conv_id`` and ``turns``)."""
    packed = write_once(
        conversations.select(
            "conv_id",
            F.unhex(F.array_join(F.transform("turns", lambda t: t["digest"]), "")).alias("key"),
            F.transform("turns", lambda t: t["chars"]).alias("chars"),
        ),
        "conversations",
    )
    turns = packed.agg(F.sum(F.size("chars") + 1)).first()[0] or 0
    ordered = packed.repartitionByRange(turns // PARTITION_TURNS + 1, "key", "conv_id").sortWithinPartitions("key", "conv_id")
    parts = write_once(ordered.mapInArrow(_partition_nodes, f"{NODE}, {EDGE}"), "trie-parts")
    nodes = parts.where(F.col("depth").isNotNull()).drop("first", "last", "lengths")
    edges = parts.where(F.col("depth").isNull())

    following = Window.orderBy("partition")
    across = edges.select(F.lead("first").over(following).alias("first"), "last", "lengths").where(F.col("first").isNotNull())
    pieces = nodes.where(F.col("key").isNotNull())
    added = pieces.unionByName(across.mapInArrow(_boundary_sums, NODE))
    merged = added.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent_key").alias("parent_key"),
        *[F.sum(c).alias(c) for c in SUMS],
    )
    merged = write_once(merged.join(_digests_of_ends(pieces), "key", "left"), "open-nodes")

    # Every partition looks up its own open nodes, so no parent's children gather in one place.
    tops = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("top"))
    local_tops = pieces.select("partition", F.col("key").alias("parent_key")).join(tops, "parent_key")
    closed = nodes.where(F.col("key").isNull())
    hanging = closed.where(F.col("parent_key").isNotNull()).join(local_tops, ["partition", "parent_key"])
    return (
        _result(closed.where(F.col("parent_key").isNull()), F.col("parent_conv_id"))
        .union(_result(hanging, F.col("top")))
        .union(_result(merged.join(tops, "parent_key", "left"), F.col("top")))
    )


def _result(nodes: DataFrame, parent: Column) -> DataFrame:
    return nodes.select("conv_id", "depth", parent.alias("parent_conv_id"), *SUMS, "ends_sha256")


def _digests_of_ends(pieces: DataFrame) -> DataFrame:
    """SHA-256 of the ids that end at each open node, streamed part by part."""

    def digests(batches):
        rows = (row for batch in batches for row in zip(batch.column("key").to_pylist(), batch.column("ends").to_pylist()))
        for key, group in groupby(rows, key=lambda row: row[0]):
            digest, between = hashlib.sha256(), b""
            for _, ids in group:
                if ids:
                    digest.update(between + ids.encode())
                    between = b","
            yield pa.RecordBatch.from_pydict({"key": [key], "ends_sha256": [digest.hexdigest()]})

    sorted_parts = pieces.select("key", "partition", "ends").repartition("key").sortWithinPartitions("key", "partition")
    return sorted_parts.mapInArrow(digests, "key binary, ends_sha256 string")


def _prefix_keys(digests: bytes, depth: int) -> list[bytes]:
    """A digest of the first 0, 1, ..., ``depth`` turns."""
    running, keys = hashlib.sha256(), [b""]
    for k in range(depth):
        running.update(digests[k * DIGEST : (k + 1) * DIGEST])
        keys.append(running.digest()[:DIGEST])
    return keys


def _boundary_sums(batches):
    """What the last conversation of a partition and the first of the next add to the nodes they share."""
    for batch in batches:
        for first, last, lengths in zip(*(batch.column(c).to_pylist() for c in ("first", "last", "lengths"))):
            most = min(len(first), len(last)) // DIGEST
            depth = next((d for d in range(most) if first[d * DIGEST : (d + 1) * DIGEST] != last[d * DIGEST : (d + 1) * DIGEST]), most)
            saved = [lengths[depth] - lengths[max(d - 1, 0)] for d in range(depth + 1)]
            # The child that both have was counted twice, and a leaf too if the last one goes on.
            children = [-1] * depth + [0]
            leaves = -int(depth * DIGEST == len(last))
            yield _node_batch(depth + 1, key=_prefix_keys(last, depth), n_convs=[0] * (depth + 1), n_children=children,
                              n_leaves=[leaves] * (depth + 1), saved_tokens=saved)


def _node_batch(rows: int, edge: bool = False, **columns) -> pa.RecordBatch:
    names = {
        "partition": pa.int32(), "key": pa.binary(), "parent_key": pa.binary(), "conv_id": pa.int64(), "depth": pa.int64(),
        "parent_conv_id": pa.int64(), **dict.fromkeys(SUMS, pa.int64()), "ends_sha256": pa.string(), "ends": pa.string(),
    }
    if edge:
        names |= {"first": pa.binary(), "last": pa.binary(), "lengths": pa.list_(pa.int64())}
    arrays = [pa.array(columns[c], kind) if c in columns else pa.nulls(rows, kind) for c, kind in names.items()]
    return pa.RecordBatch.from_arrays(arrays, list(names))


def _shared_turns(digests: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Length of the longest common prefix of each conversation and the next one."""
    most = np.minimum(sizes[:-1], sizes[1:])
    a, b = ragged(starts[:-1], most), ragged(starts[1:], most)
    within = ragged(np.zeros(len(most), np.int64), most)
    pair = np.repeat(np.arange(len(most)), most)
    differ = (digests[a] != digests[b]).any(1)
    shared = most.copy()
    np.minimum.at(shared, pair[differ], within[differ])
    return shared


def _merge_neighbours(shared: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> list[tuple]:
    """Chains of nodes with equal members: first and last member, least and greatest depth, smallest id, children.

    ``children`` is that of the deepest node of the chain; all others have one.
    """
    group = list(range(len(sizes)))

    def find(k: int) -> int:
        while group[k] != k:
            group[k] = group[group[k]]
            k = group[k]
        return k

    # Of each group: first and last member, depth of its top branching node, smallest id, children of that node.
    tops = [(k, k, depth, own, 0) for k, (depth, own) in enumerate(zip(sizes.tolist(), ids.tolist()))]
    chains = []
    for edge in np.argsort(-shared, kind="stable").tolist():
        depth, a, b = int(shared[edge]), find(edge), find(edge + 1)
        children = 0
        for first, last, top, least, below in (tops[a], tops[b]):
            if top > depth:
                chains.append((first, last, depth + 1, top, least, below))
                children += 1
            else:
                children += below
        group[b] = a
        tops[a] = (tops[a][0], tops[b][1], depth, min(tops[a][3], tops[b][3]), children)
    first, last, top, least, below = tops[find(0)]
    return [*chains, (first, last, 0, top, least, below)]


def _partition_nodes(batches):
    """All nodes of the sorted conversations of one partition, and its first and last conversation."""
    table = pa.Table.from_batches(list(batches)) if (batches := [b for b in batches if len(b)]) else None
    if table is None:
        return
    partition = TaskContext.get().partitionId()
    ids = table["conv_id"].to_numpy()
    keys = table["key"].combine_chunks()
    sizes = pc.list_value_length(table["chars"]).to_numpy().astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    digests = np.frombuffer(b"".join(keys.to_pylist()), np.uint64).reshape(-1, 2)
    # Running text length before each turn; that of the first d turns of conversation k is at starts[k] + d.
    running = np.concatenate([[0], np.cumsum(pc.list_flatten(table["chars"]).to_numpy().astype(np.int64))])
    shared = _shared_turns(digests, starts, sizes)
    chains = np.array(_merge_neighbours(shared, sizes, ids), np.int64).T
    first, last, low, high, least, below = chains

    pair_text = np.concatenate([[0], np.cumsum(running[starts[:-1] + shared] - running[starts[:-1]])])
    is_leaf = np.concatenate([[0], np.cumsum(np.append(shared < sizes[:-1], True))])
    # How many conversations from each one on are equal to it.
    differs = np.flatnonzero(np.append((shared < sizes[:-1]) | (shared < sizes[1:]), True))
    equal = differs[np.searchsorted(differs, np.arange(len(ids)))] - np.arange(len(ids)) + 1

    # One row a node: chains are spread over their depths.
    chain = np.repeat(np.arange(len(low)), high - low + 1)
    depth = ragged(low, high - low + 1)
    head, tail = first[chain], last[chain]
    members = tail - head + 1
    before = running[starts[head] + np.maximum(depth - 1, 0)] - running[starts[head]]
    saved = pair_text[tail] - pair_text[head] - before * (members - 1)
    children = np.where(depth == high[chain], below[chain], 1)
    ends = np.where((depth == high[chain]) & (sizes[head] == depth), equal[head], 0)
    # The parent of a chain's highest node is the smallest chain around it that ends just above.
    parent = _parents(first, last, low, high, least)
    above = np.where(depth == low[chain], parent[chain], least[chain])

    open_ = (head == 0) | (tail == len(ids) - 1)
    left, right = (_prefix_keys(keys[k].as_py(), int(sizes[k])) for k in (0, -1))
    texts = ids.astype(str)

    def key(k: int, d: int) -> bytes:
        return (left if head[k] == 0 else right)[d]

    done = np.flatnonzero(~open_)
    # A closed node hangs below an open one if the chain around it is open at that depth.
    shared_left = np.minimum.accumulate(np.append(sizes[0], shared))
    shared_right = np.minimum.accumulate(np.append(shared, sizes[-1])[::-1])[::-1]
    hangs = np.maximum(shared_left[head], shared_right[tail])[done] >= depth[done] - 1
    by_left = shared_left[head[done]] >= depth[done] - 1
    for at in range(0, len(done), 100_000):
        some = done[at : at + 100_000]
        hang, in_left = hangs[at : at + 100_000], by_left[at : at + 100_000]
        above_keys = [((left if l else right)[d - 1] if h else None) for h, l, d in zip(hang, in_left, depth[some].tolist())]
        yield _node_batch(
            len(some), edge=True, partition=np.full(len(some), partition), parent_key=above_keys, conv_id=least[chain[some]],
            depth=depth[some], parent_conv_id=pa.array(above[some], mask=hang), n_convs=members[some], n_children=children[some],
            n_leaves=(is_leaf[tail + 1] - is_leaf[head])[some], saved_tokens=saved[some],
            ends_sha256=[hashlib.sha256(",".join(texts[h : h + n]).encode()).hexdigest() if n else NO_IDS
                         for h, n in zip(head[some].tolist(), ends[some].tolist())],
        )
    some = np.flatnonzero(open_)
    yield _node_batch(
        len(some), edge=True, partition=np.full(len(some), partition), key=[key(k, d) for k, d in zip(some, depth[some].tolist())],
        parent_key=[key(k, d - 1) if d else None for k, d in zip(some, depth[some].tolist())], conv_id=least[chain[some]],
        depth=depth[some], n_convs=members[some], n_children=children[some], n_leaves=(is_leaf[tail + 1] - is_leaf[head])[some],
        saved_tokens=saved[some],
        ends=[",".join(texts[h : h + n]) for h, n in zip(head[some].tolist(), ends[some].tolist())],
    )
    text_of_last = running[starts[-1] : starts[-1] + sizes[-1] + 1] - running[starts[-1]]
    yield _node_batch(1, edge=True, partition=[partition], first=[keys[0].as_py()], last=[keys[-1].as_py()], lengths=[text_of_last.tolist()])


def _parents(first, last, low, high, least) -> np.ndarray:
    """Smallest id of the chain directly above each chain; the root has none and keeps its own."""
    # Sorted from outer to inner, a chain's parent is the innermost one still open when it begins.
    order = np.lexsort((high, -last, first))
    parent, around = least.copy(), []
    for k in order.tolist():
        while around and last[around[-1]] < first[k]:
            around.pop()
        if around:
            parent[k] = least[around[-1]]
        around.append(k)
    return parent


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct beginning of the conversations that share openings within a group of ids."""
    return prefix_trie(share_openings(conversation_turns(read(spark, folder, "conversations"))))
