"""The prefix trie of conversations: what a cache of shared beginnings would save.

Conversations are sorted by their sequences of turns and dealt in ranges, so
those that begin alike lie side by side, and one very common conversation
spreads over many tasks. Each task writes its conversations as a padded matrix of
turn ids, one row each. In sorted rows a node is a run: it starts where any of
the first d columns changes, and the accumulated changes mark the starts of all
depths at once. Sums over the runs give every node's figures, from the deepest
column up.

Only the runs that touch the first or last row of a matrix can go on in
another one. Those few nodes leave the tasks in parts, with what hangs below
them summed up, and are put together by a hash of their turns.

Defined cases: a conversation without turns belongs to the root alone; null
turns, roles and texts count as empty; a null id is no conversation; rows that
share an id are conversations of their own. An empty table has no root. Extra
columns are ignored; texts count whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvest_panel.llm.tables import stored

CELLS = 1 << 21
WORD = r"[^\x20\x09-\x0D]+"
FIGURES = ("n_convs", "n_children", "n_leaves", "saved_tokens")

#: ``key`` is set for nodes in parts, ``parent_key`` for them and their children.
PARTS = pa.schema(
    [
        *[(c, pa.int64()) for c in ("conv_id", "depth", "parent_conv_id", *FIGURES, "words")],
        ("ends_sha256", pa.string()),
        ("key", pa.string()),
        ("parent_key", pa.string()),
        ("path", pa.list_(pa.string())),
        ("ends", pa.list_(pa.int64())),
    ]
)
PARTS_DDL = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, words long, "
    "ends_sha256 string, key string, parent_key string, path array<string>, ends array<long>"
)


def ids_digest(ids: list[int]) -> str:
    return hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def padded(lists: pa.ListArray, sizes: np.ndarray) -> np.ndarray:
    """One row for each list, filled up with zeros."""
    out = np.zeros((len(sizes), int(sizes.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def path_keys(turns: np.ndarray) -> list[str]:
    """A key for each beginning of one conversation, the empty one first."""
    digest = hashlib.blake2b(digest_size=16)
    keys = [digest.hexdigest()]
    for turn in turns:
        digest.update(turn.tobytes())
        keys.append(digest.hexdigest())
    return keys


def matrix_nodes(ids: np.ndarray, turns: np.ndarray, words: np.ndarray, sizes: np.ndarray) -> list[dict]:
    """The nodes of some conversations, which are a range of the sorted ones; those at its edges are in parts."""
    n, deepest = turns.shape
    # Codes in order of the turn ids; 0 is the padding and comes before every turn.
    inside = np.arange(deepest) < sizes[:, None]
    codes = np.zeros((n, deepest), np.int32)
    codes[inside] = np.unique(turns[inside], return_inverse=True)[1] + 1
    order = np.lexsort((ids, *codes.T[::-1]))
    ids, turns, words, sizes, codes = ids[order], turns[order], words[order], sizes[order], codes[order]
    begins = np.ones((n, deepest + 1), bool)
    begins[1:, 0] = False
    begins[1:, 1:] = np.logical_or.accumulate(codes[1:] != codes[:-1], axis=1)
    edges = {0: path_keys(turns[0, : sizes[0]]), n: path_keys(turns[-1, : sizes[-1]])}

    nodes: list[dict] = []
    below: tuple[np.ndarray, ...] | None = None
    for depth in range(deepest, -1, -1):
        start = np.flatnonzero(begins[:, depth])
        end = np.append(start[1:], n)
        ended = np.add.reduceat((sizes == depth).astype(np.int64), start)
        first = np.minimum.reduceat(ids, start)
        real = sizes[start] >= depth
        start, end, ended, first = start[real], end[real], ended[real], first[real]
        size, own = end - start, words[start, depth - 1] if depth else np.zeros(1, np.int64)
        split = (start == 0) | (end == n)
        children, leaves, saved = np.zeros((3, len(start)), np.int64)
        if below is not None:
            at, below_split, below_leaves, below_saved, waiting = below
            parent = np.searchsorted(start, at, "right") - 1
            whole = ~below_split
            np.add.at(children, parent[whole], 1)
            np.add.at(leaves, parent[whole], below_leaves[whole])
            np.add.at(saved, parent[whole], below_saved[whole])
            for node, up in zip(waiting, parent.tolist(), strict=True):
                if split[up]:
                    node["parent_key"] = edges[0 if start[up] == 0 else n][depth]
                else:
                    node["parent_conv_id"] = int(first[up])
        leaves = np.where(split, leaves, np.maximum(leaves, 1))
        saved = np.where(split, saved, saved + (size - 1) * own)
        level = []
        for i, a in enumerate(start.tolist()):
            ends = ids[a : a + int(ended[i])].tolist()
            node = {"conv_id": int(first[i]), "depth": depth, "n_convs": int(size[i]), "n_children": int(children[i])}
            node |= {"n_leaves": int(leaves[i]), "saved_tokens": int(saved[i]), "words": int(own[i])}
            if split[i]:
                path = edges[0 if a == 0 else n][: depth + 1]
                node |= {"key": path[-1], "path": path, "ends": ends}
            else:
                node["ends_sha256"] = ids_digest(ends)
            level.append(node)
        nodes += level
        below = start, split, leaves, saved, level
    return nodes


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, at = batch.column("turns").value_lengths().to_numpy(zero_copy_only=False).astype(np.int64), 0
        while at < len(sizes):
            cells = np.maximum.accumulate(sizes[at:]) * np.arange(1, len(sizes) - at + 1)
            rows = max(1, int(np.searchsorted(cells, CELLS, "right")))
            part, own = batch.slice(at, rows), sizes[at : at + rows]
            turns, words = (padded(part.column(c), own) for c in ("turns", "words"))
            yield pa.RecordBatch.from_pylist(matrix_nodes(part.column("conv_id").to_numpy(), turns, words, own), schema=PARTS)
            at += rows


def _joined_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each key's ids, which come in order and in parts; only the digest's state is held."""
    key, digest = None, hashlib.sha256()
    for batch in batches:
        for own, ends in zip(batch.column("key").to_pylist(), batch.column("ends").to_pylist(), strict=True):
            if own != key:
                if key is not None:
                    yield pa.RecordBatch.from_pydict({"key": [key], "ends_sha256": [digest.hexdigest()]})
                key, digest = own, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(",".join(map(str, ends)).encode())
    if key is not None:
        yield pa.RecordBatch.from_pydict({"key": [key], "ends_sha256": [digest.hexdigest()]})


def _put_together(parts: DataFrame) -> DataFrame:
    """One row for each node that came in parts, with its figures and ``parent_key``."""
    sums = [F.sum(c).alias(c) for c in FIGURES]
    nodes = parts.groupBy("key").agg(F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("words").alias("words"), *sums, F.max("parent_key").alias("parent_key"), F.max("path").alias("path"))
    more = nodes.where("parent_key is not null").groupBy(F.col("parent_key").alias("key")).agg(F.count(F.lit(1)).alias("more"))
    nodes = nodes.join(more, "key", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0)))
    nodes = stored(nodes.drop("more"), "trie_edges")
    # Each of them counts for itself and all nodes above.
    leaf = F.when(F.col("n_children") == 0, 1).otherwise(0)
    own = nodes.select(
        F.explode("path").alias("key"), (F.col("n_leaves") + leaf).alias("n_leaves"), (F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")
    )
    totals = own.groupBy("key").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    ends = parts.where(F.size("ends") > 0).select("key", "ends").repartition("key").sortWithinPartitions("key", F.col("ends")[0])
    digests = ends.mapInArrow(_joined_ends, "key string, ends_sha256 string")
    return nodes.drop("n_leaves", "saved_tokens").join(totals, "key").join(digests, "key", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(ids_digest([]))))


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """Every node of the trie of ``conversations`` (conv_id, turns: array of role and text).

    A node is named by the smallest conversation that begins with it and by its
    depth. ``saved_tokens`` counts the words below and in it that need no
    second reading when shared beginnings are kept; ``ends_sha256`` is the
    digest of the conversations that end there.
    """
    none = F.array().cast("array<long>")
    ids = F.transform("turns", lambda t: F.xxhash64(F.coalesce(t["role"], F.lit("")), F.coalesce(t["text"], F.lit(""))))
    words = F.transform("turns", lambda t: F.coalesce(F.regexp_count(t["text"], F.lit(WORD)), F.lit(0)).cast("long"))
    rows = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.coalesce(ids, none).alias("turns"), F.coalesce(words, none).alias("words")
    )
    dealt = rows.repartitionByRange("turns", "conv_id").sortWithinPartitions("turns", "conv_id")
    found = stored(dealt.mapInArrow(_nodes, PARTS_DDL), "trie_nodes")
    edges = stored(_put_together(found.where("key is not null")), "trie_edges_joined")
    names = edges.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent"))
    columns = ["conv_id", "depth", "parent_conv_id", *FIGURES, "ends_sha256"]
    whole = found.where("key is null").select(*columns, "parent_key")
    nodes = whole.unionByName(edges.withColumn("parent_conv_id", F.lit(None).cast("long")).select(*columns, "parent_key"))
    return nodes.join(names, "parent_key", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "parent")).select(columns)
