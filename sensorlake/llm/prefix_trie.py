"""What conversations share: a trie of their common beginnings.

Each distinct sequence of first turns is a node.  The tree tells how far
conversations agree, how they branch, and how much text a cache of common
prefixes would save.

1. A turn becomes a 128-bit hash of its place, role and text, and a prefix the
   hashes of its turns combined by exclusive or.  Texts are read once.
   Conversations that are equal throughout count as one with a weight.
2. Sorted by their first turns, conversations are dealt into prefix shards.
   Each shard numbers its turns densely and packs its trie into the arrays BASE
   and CHECK: the child of state ``s`` by turn ``t`` is ``BASE[s] + t``, and
   ``CHECK`` of it is ``s``.  Walking the trie collects each node's members.
3. Nodes that shards have in common are merged by their hash.  Shards then sum
   up whole subtrees, where each node is counted in the shard of its smallest
   conversation only, and these sums are merged too.

Very long conversations are cut into segments; each starts with the hash of all
turns before it and is a path of its own.

``turns`` have a conversation, a position (1, 2, ... without gaps), a role and a
text.  A row without a position stands for a conversation, which may have no turns.
Null roles and texts count as empty.  Rows without a conversation are left out.
Without conversations there are no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import ROWS_PER_BLOCK
from ..operators.joins import written
from ..operators.scans import add_blocks, block_row_number, drop_blocks

SEGMENT = 100_000
TURNS_PER_SHARD = 1_000_000
# Conversation ids written into one string before they are hashed.
IDS_PER_CHUNK = 10_000
# From this size on, a node's children go behind all others: looking for gaps would take long.
LARGE_FAMILY = 256
KEY = ["depth", "a", "b"]


def numbered_turns(conversations: DataFrame, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """``conv_id``, ``position``, ``role`` and ``text`` of turns in their order:
    by ``turn``, null first, and by role and text where it repeats."""
    known = conversations.filter(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    d = add_blocks(known, ["conv_id"], F.col("turn"), rows_per_block)
    d = block_row_number(d, ["conv_id"], [F.col(c) for c in ("turn", "role", "text")], "position")
    return drop_blocks(d).select("conv_id", "position", "role", "text")


class PrefixTrie:
    """A double-array trie of paths that lie one after the other in ``a`` and
    ``b``, the two halves of their turns' hashes.

    ``states`` holds the state of every place, ``levels`` the states by depth."""

    def __init__(self, lengths: np.ndarray, a: np.ndarray, b: np.ndarray):
        self.base, self.check = np.zeros(1024, np.int64), np.full(1024, -1, np.int64)
        self.check[0] = 0
        self.low = self.end = 1
        self.states, self.levels = np.empty(len(a), np.int64), []
        places, left, at = np.cumsum(lengths) - lengths, lengths, np.zeros(len(lengths), np.int64)
        while len(places):
            turns = self.turn_ids(at, a[places], b[places])
            families = np.unique(at * len(turns) + turns)
            self.add(*np.divmod(families, len(turns)))
            at = self.base[at] + turns
            self.states[places] = at
            self.levels.append(np.unique(at))
            on = left > 1
            places, left, at = places[on] + 1, left[on] - 1, at[on]

    @staticmethod
    def turn_ids(at: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Dense numbers of one level's turns; those that follow the same state lie together."""
        order = np.lexsort((b, a))
        fresh = np.concatenate([[False], (a[order][1:] != a[order][:-1]) | (b[order][1:] != b[order][:-1])])
        turn = np.empty(len(at), np.int64)
        turn[order] = np.cumsum(fresh)
        parent = np.full(fresh.sum() + 1, len(turn) + at.max())
        np.minimum.at(parent, turn, at)
        return np.argsort(np.argsort(parent, kind="stable"))[turn]

    def add(self, parents: np.ndarray, turns: np.ndarray) -> None:
        """Makes the children of states, given in ascending order."""
        first = np.flatnonzero(np.concatenate([[True], parents[1:] != parents[:-1]]))
        sizes = np.diff(np.append(first, len(parents)))
        slots = np.empty(len(parents), np.int64)
        for i, n in zip(first[sizes > 1].tolist(), sizes[sizes > 1].tolist()):
            slots[i:i + n] = self.room(turns[i:i + n])
            self.take(slots[i:i + n], parents[i])
        single = first[sizes == 1]
        self.reserve(self.end + len(single))
        slots[single] = self.low + np.flatnonzero(self.check[self.low:self.end + len(single)] < 0)[:len(single)]
        self.take(slots[single], parents[single])
        self.base[parents[first]] = slots[first] - turns[first]

    def take(self, slots: np.ndarray, parents: np.ndarray | int) -> None:
        if len(slots):
            self.check[slots] = parents
            self.end = max(self.end, int(slots.max()) + 1)
            self.reserve(self.end + 1)
            self.low += int((self.check[self.low:self.end + 1] < 0).argmax())

    def room(self, turns: np.ndarray) -> np.ndarray:
        """The first free slots at the distances of ``turns``."""
        shift = turns - turns[0]
        at, tried = (self.low, 64) if len(turns) < LARGE_FAMILY else (self.end, 1)
        while True:
            self.reserve(at + tried + int(shift[-1]) + 1)
            starts = at + np.flatnonzero(self.check[at:at + tried] < 0)
            clear = (self.check[starts[:, None] + shift] < 0).all(axis=1)
            if clear.any():
                return starts[clear.argmax()] + shift
            at += tried

    def reserve(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
            self.check = np.concatenate([self.check, np.full(more, -1, np.int64)])


def shards(batches: Iterator[pd.DataFrame], turns_per_shard: int) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """The rows of a task in shards of bounded size, with the lengths of their paths."""
    held, n = [], 0
    for batch in batches:
        for at in range(0, len(batch), 1000):
            held.append(batch.iloc[at:at + 1000])
            n += held[-1]["a"].map(len).sum()
            if n >= turns_per_shard:
                rows = pd.concat(held)
                yield rows, rows["a"].map(len).to_numpy(np.int64)
                held, n = [], 0
    if n:
        rows = pd.concat(held)
        yield rows, rows["a"].map(len).to_numpy(np.int64)


def prefixes(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Every path's hashes combined from its start to each place."""
    running = np.bitwise_xor.accumulate(hashes)
    before = np.concatenate([[0], running])[np.cumsum(lengths) - lengths]
    return running ^ np.repeat(before, lengths)


def walked(rows: pd.DataFrame, lengths: np.ndarray, segment: int) -> tuple[PrefixTrie, np.ndarray, dict[str, np.ndarray]]:
    """A shard's trie, its states, and by state the nodes' keys."""
    a, b = np.concatenate(rows["a"].to_list()), np.concatenate(rows["b"].to_list())
    trie = PrefixTrie(lengths, a, b)
    depth = np.arange(len(a)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + np.repeat(rows["segment"].to_numpy() * segment, lengths)
    keys = {name: np.zeros(trie.end, np.int64) for name in KEY}
    for name, values in (("depth", depth), ("a", prefixes(a, lengths)), ("b", prefixes(b, lengths))):
        keys[name][trie.states] = values
    return trie, np.concatenate(trie.levels), keys


def shard_nodes(paths: DataFrame, segment: int, turns_per_shard: int) -> DataFrame:
    """Nodes of all shards, each with its members there."""

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, lengths in shards(batches, turns_per_shard):
            trie, states, keys = walked(rows, lengths, segment)
            n, size, least = np.zeros(trie.end, np.int64), np.zeros(trie.end, np.int64), np.full(trie.end, np.iinfo(np.int64).max)
            np.add.at(n, trie.states, np.repeat(rows["weight"].to_numpy(), lengths))
            np.minimum.at(least, trie.states, np.repeat(rows["conv_id"].to_numpy(), lengths))
            size[trie.states] = np.concatenate(rows["size"].to_list())
            # A later segment starts with the node that ends the one before it.
            states = states[~np.isin(states, trie.levels[0]) | (keys["depth"][states] == 0)]
            up = trie.check[states]
            yield pd.DataFrame({k: v[states] for k, v in keys.items()} | {"up_a": keys["a"][up], "up_b": keys["b"][up], "conv_id": least[states], "n_convs": n[states], "size": size[states]})

    rows = paths.mapInPandas(found, "depth long, a long, b long, up_a long, up_b long, conv_id long, n_convs long, size long")
    return rows.groupBy(*KEY).agg(F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), *[F.max(c).alias(c) for c in ("size", "up_a", "up_b")])


def shard_sums(paths: DataFrame, own: DataFrame, segment: int, turns_per_shard: int) -> DataFrame:
    """``leaves`` and ``saved`` summed over all nodes below each node and itself.
    ``own`` holds the values of single nodes.  The nodes whose smallest
    conversation is the same are the last ones of its path."""

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, lengths in shards(batches, turns_per_shard):
            trie, states, keys = walked(rows, lengths, segment)
            n = rows["leaves"].map(len).to_numpy()
            places = np.arange(n.sum()) + np.repeat(np.cumsum(lengths) - np.cumsum(n), n)
            sums = {}
            for name in ("leaves", "saved"):
                sums[name] = np.zeros(trie.end, np.int64)
                sums[name][trie.states[places]] = np.concatenate(rows[name].to_list())
                for level in trie.levels[:0:-1]:
                    np.add.at(sums[name], trie.check[level], sums[name][level])
            yield pd.DataFrame({k: v[states] for k, v in (keys | sums).items()})

    values = F.sort_array(F.collect_list(F.struct("depth", "leaves", "saved")))
    owned = own.groupBy("conv_id", "segment").agg(values.alias("v")).select("conv_id", "segment", "v.leaves", "v.saved")
    sums = paths.join(owned, ["conv_id", "segment"]).mapInPandas(found, "depth long, a long, b long, leaves long, saved long")
    return sums.groupBy(*KEY).agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))


def ends_digests(whole: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at a node.  Ids are
    joined in chunks and the chunks hashed one after the other, so no task holds
    all ids of a conversation that is repeated very often."""

    def digested(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, digest = None, None
        for batch in batches:
            done = []
            for *now, ids in batch[[*KEY, "ids"]].itertuples(index=False, name=None):
                if now == key:
                    digest.update(b"," + ids.encode())
                else:
                    if key:
                        done.append((*key, digest.hexdigest()))
                    key, digest = now, hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=[*KEY, "ends_sha256"])
        if key:
            yield pd.DataFrame([(*key, digest.hexdigest())], columns=[*KEY, "ends_sha256"])

    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    chunks = whole.groupBy(*KEY, F.floor(F.col("conv_id") / IDS_PER_CHUNK).alias("chunk")).agg(ids.alias("ids"))
    return chunks.repartition(*KEY).sortWithinPartitions(*KEY, "chunk").mapInPandas(digested, "depth long, a long, b long, ends_sha256 string")


def prefix_paths(turns: DataFrame, whole: DataFrame, segment: int) -> DataFrame:
    """One row for each segment of each distinct conversation, sorted into
    shards: its hashes and sizes, led by the prefix before it."""
    distinct = whole.groupBy(*KEY).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("weight")).drop(*KEY)
    number = F.floor((F.col("position") - 1) / segment).alias("segment")
    cut = turns.filter(F.col("position").isNotNull()).groupBy("conv_id", number).agg(
        F.sort_array(F.collect_list(F.struct("position", "a", "b", "size"))).alias("turns"), F.bit_xor("a").alias("all_a"), F.bit_xor("b").alias("all_b"))
    before = Window.partitionBy("conv_id").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    led = lambda first, c: F.concat(F.array(F.coalesce(first, F.lit(0))).cast("array<long>"), F.coalesce(F.col(f"turns.{c}"), F.array().cast("array<long>")))
    rows = distinct.join(cut.withColumn("to_a", F.bit_xor("all_a").over(before)).withColumn("to_b", F.bit_xor("all_b").over(before)), "conv_id", "left").select(
        "conv_id", "weight", F.coalesce("segment", F.lit(0)).cast("long").alias("segment"),
        led(F.col("to_a"), "a").alias("a"), led(F.col("to_b"), "b").alias("b"), led(F.lit(0), "size").alias("size"))
    beginning = [F.get("a", F.lit(i)) for i in range(4)]
    return written(rows.repartitionByRange("segment", *beginning, "conv_id").sortWithinPartitions("segment", *beginning, "conv_id"), "prefix-paths")


def _hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "position", "role", "text")


def prefix_nodes(turns: DataFrame, segment: int = SEGMENT, turns_per_shard: int = TURNS_PER_SHARD) -> DataFrame:
    """All nodes of the trie: the smallest ``conv_id`` among its members, its
    ``depth`` and its parent's smallest member ``parent_conv_id``, the number of
    members ``n_convs`` and of children, the childless nodes in its subtree
    (``n_leaves``), ``saved_bytes``, the UTF-8 bytes of text that its subtree's
    nodes would take again for each member but the first, and ``ends_sha256``,
    a digest of the members that end here."""
    filled = turns.filter(F.col("conv_id").isNotNull()).withColumns({c: F.coalesce(c, F.lit("")) for c in ("role", "text")})
    marked = F.col("position").isNotNull()
    hashed = written(filled.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("position").cast("long").alias("position"), F.when(marked, _hash(1)).alias("a"), F.when(marked, _hash(2)).alias("b"), F.octet_length("text").cast("long").alias("size")), "turn-hashes")
    whole = written(hashed.groupBy("conv_id").agg(*[F.coalesce(x, F.lit(0)).cast("long").alias(k) for k, x in (("depth", F.max("position")), ("a", F.bit_xor("a")), ("b", F.bit_xor("b")))]), "conversations")
    paths = prefix_paths(hashed, whole, segment)

    merged = written(shard_nodes(paths, segment, turns_per_shard), "merged-nodes")
    children = merged.filter(F.col("depth") > 0).groupBy((F.col("depth") - 1).alias("depth"), F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(F.count("*").alias("n_children"))
    nodes = written(merged.join(children, KEY, "left").fillna(0, ["n_children"]), "nodes")

    own = nodes.select(*KEY, "conv_id", F.greatest(F.floor((F.col("depth") - 1) / segment), F.lit(0)).alias("segment"),
                       (F.col("n_children") == 0).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("size")).alias("saved"))
    sums, below = None, None
    for at in range(own.agg(F.max("segment")).first()[0] or 0, -1, -1):
        values = own.filter(F.col("segment") == at)
        if below is not None:
            # A segment's last nodes take over what lies below them in the next one.
            values = values.join(below, KEY, "left").withColumns({c: F.col(c) + F.coalesce(f"below_{c}", F.lit(0)) for c in ("leaves", "saved")})
        part = written(shard_sums(paths.filter(F.col("segment") == at), values, segment, turns_per_shard), "subtree-sums")
        top = F.col("depth") == at * segment
        below = part.filter(top).withColumnsRenamed({c: f"below_{c}" for c in ("leaves", "saved")})
        part = part.filter(~top) if at else part
        sums = part if sums is None else sums.unionByName(part)

    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(sums, KEY).join(ends_digests(whole), KEY, "left").join(parents, ["depth", "up_a", "up_b"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_bytes"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
