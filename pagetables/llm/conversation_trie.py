"""Prefix trie of conversations: which ones start with the same turns, and what sharing them saves.

Conversations are sorted into ranges by their turns, one task each. A task lays its conversations
out as matrices of turn ids, sorts their rows, and marks where a column or one before it changes:
there a node of that depth starts. Only the nodes on a range's first and last path can go on in
other ranges. Those paths, with their sums so far, are the conversations of a next, much smaller
round, until one range holds all that is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetables.sources.storage import checkpointed

#: Conversations and turns of a range, beyond one range for each core.
RANGE_ROWS = 1 << 16
RANGE_TURNS = 1 << 20
#: Turns laid out at a time; longer conversations go on in further matrices.
WIDTH = 16
NONE = np.iinfo(np.int64).max

PATH = "array<struct<high: long, low: long, tokens: long, conv_id: long, n_convs: long, n_children: long, n_leaves: long, saved_tokens: long>>"
SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
NODE = "depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends array<long>"
OUTPUT = f"path {PATH}, {NODE}, key binary, parent_key binary, range long"


@dataclass(frozen=True)
class Trie:
    """nodes: conv_id (least member), depth, parent_conv_id and sums per node; ends are the members that have no
    further turn, ascending. Where ends is null, they are in parts: conv_id and depth of the node, and ends in blocks."""

    nodes: DataFrame
    parts: DataFrame


def _next_key(key: bytes, high: int, low: int) -> bytes:
    """Names a node by all turns that lead to it."""
    return hashlib.blake2b(key + high.to_bytes(8) + low.to_bytes(8), digest_size=16).digest()


class Range:
    """The nodes of the conversations in one range, by depth and then in order of their turns.

    flat holds the fields of PATH, the entries of path i at offsets[i]:offsets[i + 1]. The first
    entry of each is the root. conv_ids are the conversations, or None if these are edges of other ranges.
    """

    def __init__(self, offsets: np.ndarray, flat: dict[str, np.ndarray], conv_ids: np.ndarray | None):
        self.conv_ids = conv_ids
        length, at = np.diff(offsets), np.full(len(offsets) - 1, -1)
        found: dict[str, list[np.ndarray]] = {name: [] for name in ["parent", *flat]}
        self.starts = [0]
        for depth in range(0, int(length.max(initial=0)), WIDTH):
            alive = np.flatnonzero(length > depth)
            columns = depth + np.arange(min(WIDTH, int(length.max()) - depth))
            inside = columns < length[alive, None]
            cells = np.where(inside, offsets[alive, None] + columns, 0)
            high, low = (np.where(inside, flat[name][cells], -1) for name in ("high", "low"))
            order = np.lexsort([x for pair in zip(low.T[::-1], high.T[::-1]) for x in pair] + [at[alive]])
            alive, cells, high, low = alive[order], cells[order], high[order], low[order]
            changed = np.diff(at[alive], prepend=-2) != 0
            for column in range(len(columns)):
                changed[1:] |= (np.diff(high[:, column]) != 0) | (np.diff(low[:, column]) != 0)
                real = high[:, column] >= 0
                rows, cell, starts = alive[real], cells[real, column], np.flatnonzero(changed[real])
                found["parent"].append(at[rows[starts]])
                for name in ("high", "low", "tokens"):
                    found[name].append(flat[name][cell[starts]])
                found["conv_id"].append(np.minimum.reduceat(flat["conv_id"][cell], starts))
                for name in SUMS:
                    found[name].append(np.add.reduceat(flat[name][cell], starts))
                at[rows] = self.starts[-1] + np.cumsum(changed[real]) - 1
                self.starts.append(self.starts[-1] + len(starts))
        self.node = {name: np.concatenate(parts) for name, parts in found.items()}
        self.last = at  # each path's last node
        self.ended = np.bincount(at, minlength=self.starts[-1])

    def edge(self, side: str) -> list[int]:
        """Nodes of the first (left) or last (right) path. Of paths that start alike, the shortest is first."""
        parent, path = self.node["parent"], [0]
        while side == "right" or not self.ended[path[-1]]:
            child = int(np.searchsorted(parent, path[-1], side)) - (side == "right")
            if child >= len(parent) or parent[child] != path[-1]:
                break
            path.append(child)
        return path

    def add_up(self, open_nodes: np.ndarray) -> None:
        """Children, leaves and savings of whole nodes, from the deepest up; open nodes get those of their whole children."""
        node = self.node
        for first, last in zip(self.starts[-2::-1], self.starts[:0:-1]):
            own = np.arange(first, last)[~open_nodes[first:last]]
            node["n_leaves"][own] += node["n_children"][own] == 0
            node["saved_tokens"][own] += (node["n_convs"][own] - 1) * node["tokens"][own]
            own = own[node["parent"][own] >= 0]
            np.add.at(node["n_children"], node["parent"][own], 1)
            for name in ("n_leaves", "saved_tokens"):
                np.add.at(node[name], node["parent"][own], node[name][own])

    def ends(self) -> pa.ListArray:
        """Conversations that end at each node, ascending."""
        order = np.lexsort((self.conv_ids, self.last))
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(self.ended)]), pa.int32()), pa.array(self.conv_ids[order]))

    def rows(self, whole: bool, number: int) -> Iterator[pa.RecordBatch]:
        """Rows of OUTPUT: whole nodes, ends of open nodes, and the edges for the next round."""
        node, n = self.node, self.starts[-1]
        edges = [] if whole else [self.edge("left"), self.edge("right")]
        is_open = np.zeros(n, bool)
        is_open[sum(edges, [])] = True
        self.add_up(is_open)
        keys: dict[int, bytes] = {-1: b""}
        for i in range(n) if self.conv_ids is None else sorted(set(sum(edges, []))):
            keys[i] = _next_key(keys[int(node["parent"][i])], int(node["high"][i]), int(node["low"][i]))
        done, parent = np.flatnonzero(~is_open), node["parent"]
        known = (parent[done] >= 0) & ~is_open[parent[done]]
        ends = pa.nulls(n, pa.list_(pa.int64())) if self.conv_ids is None else self.ends()
        columns = {
            "depth": pa.array(np.searchsorted(self.starts, done, side="right") - 1),
            "conv_id": pa.array(node["conv_id"][done]),
            "parent_conv_id": pa.array(node["conv_id"][parent[done]], mask=~known),
            **{name: pa.array(node[name][done]) for name in SUMS},
            "ends": ends.take(pa.array(done)),
            "key": pa.array([keys.get(i) for i in done.tolist()], pa.binary()),
            "parent_key": pa.array([None if k or p < 0 else keys[p] for k, p in zip(known.tolist(), parent[done].tolist())], pa.binary()),
            "range": pa.array(np.full(len(done), number)),
        }
        yield from _batches(columns)
        some = [i for i in np.flatnonzero(is_open).tolist() if self.conv_ids is not None and self.ended[i]]
        yield from _batches({"ends": ends.take(pa.array(some, pa.int64())), "key": pa.array([keys[i] for i in some], pa.binary())})
        paths, counted = [], set()
        for edge in edges:
            fresh = [i not in counted for i in edge]
            if any(fresh):  # a node on both edges is counted once
                values = {name: node[name][edge] for name in ("high", "low", "tokens")}
                values["conv_id"] = np.where(fresh, node["conv_id"][edge], NONE)
                values |= {name: np.where(fresh, node[name][edge], 0) for name in SUMS}
                paths.append([dict(zip(values, entry)) for entry in zip(*(v.tolist() for v in values.values()))])
                counted |= set(edge)
        yield from _batches({"path": pa.array(paths, _arrow_schema().field("path").type)})


def _arrow_schema() -> pa.Schema:
    path = pa.list_(pa.struct([(name, pa.int64()) for name in ("high", "low", "tokens", "conv_id", *SUMS)]))
    longs = [(name, pa.int64()) for name in ("depth", "conv_id", "parent_conv_id", *SUMS)]
    return pa.schema([("path", path), *longs, ("ends", pa.list_(pa.int64())), ("key", pa.binary()), ("parent_key", pa.binary()), ("range", pa.int64())])


def _batches(columns: dict[str, pa.Array]) -> Iterator[pa.RecordBatch]:
    rows, schema = len(next(iter(columns.values()))), _arrow_schema()
    if rows:
        table = pa.table([columns.get(field.name, pa.nulls(rows, field.type)) for field in schema], schema=schema)
        yield from table.to_batches(max_chunksize=10_000)


def _round(paths: DataFrame, ranges: int, number: int) -> DataFrame:
    """Nodes and edges of all paths: conversations (conv_id, turns) in round 0, later edges (path) of the round before."""
    whole = number > 0 and ranges == 1

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := [batch for batch in batches if batch.num_rows]) else None
        if table is None:
            return
        lists = table.column(0).combine_chunks()
        offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        flat = {field.name: column.to_numpy(zero_copy_only=False) for field, column in zip(lists.type.value_type, lists.flatten().flatten())}
        conv_ids = None
        if number == 0:
            conv_ids, size = table.column(1).to_numpy(), np.diff(offsets)
            flat["conv_id"], flat["n_convs"] = np.repeat(conv_ids, size), np.ones(offsets[-1], np.int64)
            flat |= {name: np.zeros(offsets[-1], np.int64) for name in SUMS[1:]}
        yield from Range(offsets, flat, conv_ids).rows(whole, number << 40 | TaskContext.get().partitionId())

    order = F.transform(paths.columns[0], lambda x: F.struct(x.high, x.low))
    return checkpointed(paths.repartitionByRange(ranges, order, *paths.columns[1:]).mapInArrow(build, OUTPUT))


def _turn_ids(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """turns (high, low, tokens; the root first) and conv_id of every conversation."""
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    positive = lambda hashed: hashed.bitwiseAND(F.lit(NONE))
    entry = F.struct(
        "turn",
        positive(F.xxhash64(role, text)).alias("high"),
        positive(F.xxhash64(F.lit(1), text, role)).alias("low"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("tokens"),
    )
    rows = turns.select("conv_id", entry.alias("entry"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).cast(rows.schema["entry"].dataType).alias("entry")))
    zero = F.lit(0).cast("long")
    root = F.array(F.struct(zero.alias("high"), zero.alias("low"), zero.alias("tokens")))
    ids = F.transform(F.array_sort(F.collect_list("entry")), lambda x: F.struct(x.high, x.low, x.tokens))
    return rows.filter("conv_id is not null").groupBy("conv_id").agg(F.concat(root, ids).alias("turns")).select("turns", F.col("conv_id").cast("long").alias("conv_id"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of all distinct sequences of first turns (role, text) of conversations.

    turns has conv_id (an integer), turn, role and text; null role and text are empty, other columns
    are left out. Turns go in order of turn, nulls first, equal ones in a fixed order. conversations
    (conv_id) adds those without turns. Rows without conv_id are left out.

    A node stands for a sequence; the root is the empty one, at depth 0. Per node: n_convs starting
    with it, n_children, n_leaves (childless nodes below it, or itself), and saved_tokens: words of
    last turns at and below it that need not be read again if each node is read once. An empty
    table has no nodes. One conversation's turn ids (24 bytes each) must fit into memory.
    """
    paths = checkpointed(_turn_ids(turns, conversations))
    size = paths.agg(F.count("*"), F.coalesce(F.sum(F.size("turns")), F.lit(0))).first()
    ranges = turns.sparkSession.sparkContext.defaultParallelism + max(size[0] // RANGE_ROWS, size[1] // RANGE_TURNS)
    rounds = [_round(paths, ranges, 0)]
    while len(rounds) == 1 or ranges > 1:
        ranges = 2 * ranges // RANGE_ROWS + 1
        rounds.append(_round(rounds[-1].filter("path is not null").select("path"), ranges, len(rounds)))
    found = [made.filter("n_convs is not null") for made in rounds]
    shared = found[1]
    for made in found[2:]:
        shared = shared.union(made)
    named = shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("found_id"))
    # A range's nodes meet their parents within the range, so that no parent's children all meet in one task.
    nodes = found[0].union(shared)
    parents = nodes.filter("parent_key is not null").select("range", "parent_key").distinct().join(named, "parent_key")
    nodes = nodes.join(parents, ["range", "parent_key"], "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "found_id"))
    parts = rounds[0].filter("n_convs is null and ends is not null").select("key", "ends").join(shared.select("key", "conv_id", "depth"), "key")
    return Trie(nodes.select("conv_id", "depth", "parent_conv_id", *SUMS, "ends"), parts.select("conv_id", "depth", "ends"))


def with_end_digests(trie: Trie) -> DataFrame:
    """Nodes with ends_sha256 for ends: SHA-256 of the ids joined by commas, which tells sets of conversations apart.

    A digest is made of its bytes in order, so one task reads all parts of a node, but holds one at a time.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            for conv_id, depth, ends in zip(*(column.to_pylist() for column in batch.columns)):
                if node != (conv_id, depth):
                    if node:
                        yield pa.RecordBatch.from_pylist([{"conv_id": node[0], "depth": node[1], "digest": state.hexdigest()}])
                    node, state = (conv_id, depth), hashlib.sha256()
                else:
                    state.update(b",")
                state.update(",".join(map(str, ends)).encode())
        if node:
            yield pa.RecordBatch.from_pylist([{"conv_id": node[0], "depth": node[1], "digest": state.hexdigest()}])

    ordered = trie.parts.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", F.col("ends")[0]).select("conv_id", "depth", "ends")
    digests = ordered.mapInArrow(digest, "conv_id long, depth long, digest string")
    text = F.array_join(F.coalesce("ends", F.array().cast("array<long>")).cast("array<string>"), ",")
    return trie.nodes.join(digests, ["conv_id", "depth"], "left").withColumn("ends_sha256", F.coalesce("digest", F.sha2(text, 256))).drop("ends", "digest")
