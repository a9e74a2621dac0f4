"""The trie of all conversations: which openings they share, and what caching them would save.

Every distinct sequence of first turns is a node. Its name is a hash that each turn carries on
from the one before, so equal openings have equal names everywhere.

* Tasks insert conversations into z-fast tries. Nodes without a branch between them are one
  *compacted* node, filed under its handle: the name at the depth in its range that is divisible
  by the highest power of two. A fat binary search over depths finds where a conversation leaves
  the trie with a number of look-ups that grows with the logarithm of its length.
* When a trie is full, its edges are expanded to one row per node with the sums over all
  conversations below. The cluster adds these up by name, so an opening that a third of all
  conversations share gives one row per trie, not one per conversation.

This is done twice. The first time tells which conversation, the smallest, owns each node. From
the depth where a conversation starts to own its path follow, in the second, all figures of
whole subtrees as plain sums over conversations. No pairs of nodes are needed.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.llm.scratch import save
from parley.sessions import ship_modules

ROOT = bytes(16)
PIECE = 4096
"""Turns in one row; longer conversations take several."""
FULL = 200_000
"""Turns held by a trie before it is expanded."""


def fattest(low: int, high: int) -> int:
    """The number above ``low`` and up to ``high`` that the highest power of two divides."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class Node:
    """A compacted node: the depths above ``start`` and up to ``end`` on the path of some conversation."""

    __slots__ = ("names", "upto", "base", "start", "end", "parent", "convs", "ends", "shared", "leaves", "owner")

    def __init__(self, names: list[bytes], upto: list[int], base: int, start: int, end: int, parent: Node | None):
        self.names, self.upto, self.base, self.start, self.end, self.parent = names, upto, base, start, end, parent
        self.convs = self.ends = self.shared = self.leaves = 0
        self.owner: tuple | None = None

    def name(self, depth: int) -> bytes:
        return self.names[depth - self.base]

    def add(self, convs: int, shared: int, leaves: int, owner: tuple) -> None:
        self.convs += convs
        self.shared += shared
        self.leaves += leaves
        if self.owner is None or owner[0] < self.owner[0]:
            self.owner = owner


class ZFastTrie:
    """A trie of paths. A path is a list of names, the first that of the node at depth ``base`` where it starts."""

    def __init__(self):
        self.handles: dict[bytes, Node] = {}
        self.tops: dict[bytes, Node] = {}  # by the first name of each compacted node
        self.roots: dict[bytes, Node] = {}
        self.size = 0

    def file(self, node: Node) -> None:
        self.tops[node.name(node.start + 1)] = node
        self.handles[node.name(fattest(node.start, node.end))] = node

    def exit_node(self, names: list[bytes], base: int) -> tuple[Node, int]:
        """The deepest compacted node on the path, and the depth up to which they agree."""
        node, low, high = self.roots[names[0]], base, base + len(names) - 1
        end = high
        while low < high:
            f = fattest(low, high)
            found = self.handles.get(names[f - base])
            if found is None:
                high = f - 1
            else:
                node, low = found, found.end
        while node.end < end and names[node.end - base] == node.name(node.end) and (below := self.tops.get(names[node.end + 1 - base])):
            node = below
        last = min(node.end, end)
        unlike = bisect_left(range(node.start + 1, last + 1), True, key=lambda d: names[d - base] != node.name(d))
        return node, node.start + unlike if node.end > node.start else node.end

    def insert(self, names: list[bytes], upto: list[int], base: int, ends: int, weights: tuple) -> None:
        if names[0] not in self.roots:
            self.roots[names[0]] = Node(names, upto, base, base, base, None)
        node, depth = self.exit_node(names, base)
        if depth < node.end:  # split
            upper = Node(node.names, node.upto, node.base, node.start, depth, node.parent)
            node.start, node.parent = depth, upper
            self.file(upper)
            self.file(node)
            node = upper
        if depth < base + len(names) - 1:
            node = Node(names, upto, base, depth, base + len(names) - 1, node)
            self.file(node)
            self.size += node.end - depth
        node.add(1, *weights)
        node.ends += ends

    def expanded(self) -> Iterator[tuple]:
        """A row for every node: name, depth, name of its parent, words before it, and sums over the paths through it."""
        nodes = sorted({id(n): n for n in self.tops.values()}.values(), key=lambda n: -n.end)
        for n in nodes:
            n.parent.add(n.convs, n.shared, n.leaves, n.owner)
            for d in range(n.start + 1, n.end + 1):
                yield n.name(d), d, n.name(d - 1), n.upto[d - 1 - n.base], n.convs, n.ends if d == n.end else 0, n.shared, n.leaves, n.owner
        for name, n in self.roots.items():
            if name == ROOT:
                yield name, 0, None, 0, n.convs, n.ends, n.shared, n.leaves, n.owner


OWNER = pa.struct([("conv_id", pa.int64()), ("shared", pa.int64()), ("own_from", pa.int64()), ("parent", pa.int64()), ("turns", pa.int64())])
NODES = pa.schema(
    [("node", pa.binary()), ("depth", pa.int64()), ("parent_node", pa.binary()), ("before", pa.int64()), ("n_convs", pa.int64()), ("ends", pa.int64()), ("shared", pa.int64()), ("n_leaves", pa.int64()), ("owner", OWNER)]
)
_NODES = "node binary, depth long, parent_node binary, before long, n_convs long, ends long, shared long, n_leaves long, owner struct<conv_id:long,shared:long,own_from:long,parent:long,turns:long>"


def _grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of tries of all paths; a name comes once for each trie that has it."""

    def nodes(trie: ZFastTrie) -> Iterator[pa.RecordBatch]:
        rows = list(trie.expanded())
        for a in range(0, len(rows), 10_000):
            columns = list(zip(*rows[a : a + 10_000], strict=True))
            columns[-1] = [dict(zip((f.name for f in OWNER), o, strict=True)) for o in columns[-1]]
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, NODES, strict=True)], schema=NODES)

    trie = ZFastTrie()
    for batch in batches:
        for r in batch.to_pylist():
            weights = (r["shared"], r["leaf"], tuple(r[f.name] for f in OWNER))
            trie.insert(r["names"], r["upto"], r["base"], int(r["last"]), weights)
            if trie.size >= FULL:
                yield from nodes(trie)
                trie = ZFastTrie()
    yield from nodes(trie)


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of at most ``PIECE`` turns from turns in order. The row before a conversation's first turn has no ``turn``."""
    conv, base, names, upto = None, 0, [], []
    kind = pa.schema([("conv_id", pa.int64()), ("base", pa.int64()), ("names", pa.list_(pa.binary())), ("upto", pa.list_(pa.int64())), ("last", pa.bool_())])

    for batch in batches:
        out = []
        for c, turn, words in zip(*(batch[x].to_pylist() for x in ("conv_id", "turn", "words")), strict=True):
            if turn is None:
                if names:
                    out.append((conv, base, names, upto, True))
                conv, base, names, upto = c, 0, [ROOT], [0]
                continue
            if len(names) > PIECE:
                out.append((conv, base, names, upto, False))
                base, names, upto = base + PIECE, names[-1:], upto[-1:]
            names.append(hashlib.blake2b(names[-1] + turn, digest_size=16).digest())
            upto.append(upto[-1] + words)
        yield pa.record_batch([pa.array([r[i] for r in out], f.type) for i, f in enumerate(kind)], schema=kind)
    rest = [(conv, base, names, upto, True)] if names else []
    yield pa.record_batch([pa.array([r[i] for r in rest], f.type) for i, f in enumerate(kind)], schema=kind)


def _digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of the comma-joined ids of each node, from rows in order."""
    node, digest = None, None
    for batch in batches:
        done = []
        for n, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist(), strict=True):
            if n != node:
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = n, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield pa.record_batch([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())], ["node", "ends_sha256"])
    rest = [(node, digest.hexdigest())] if node is not None else []
    yield pa.record_batch([pa.array([d[0] for d in rest], pa.binary()), pa.array([d[1] for d in rest], pa.string())], ["node", "ends_sha256"])


def _nodes(paths: DataFrame) -> DataFrame:
    """Every node once, with the sums of all tries."""
    grown = paths.mapInArrow(_grow, _NODES).groupBy("node")
    same = [F.min(c).alias(c) for c in ("depth", "parent_node", "before", "owner")]
    return grown.agg(*same, *(F.sum(c).alias(c) for c in ("n_convs", "ends", "shared", "n_leaves")))


def opening_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row for every distinct opening (the first ``depth`` turns) of the conversations in ``turns``.

    ``conv_id`` is the smallest conversation that starts with it, ``parent_conv_id`` that of the opening one
    turn shorter (null for the root, the opening without turns). ``n_convs``, ``n_children`` and ``n_leaves`` count
    conversations, longer openings by one turn, and openings below or here that nothing continues. ``saved_tokens`` is
    how many words needn't be read again if all openings from here on are read once. ``ends_sha256`` is the
    digest of the ids, ascending and joined by commas, of the conversations that end here.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns aren't read. Turns go by ``turn``, null first;
    those with the same number by role, then by a hash. Null roles and texts are empty ones; rows without ``conv_id`` are left
    out. ``conversations`` may list further ids (``conv_id``) of conversations without turns. No conversations give no rows.
    """
    ship_modules(turns.sparkSession)
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    said = F.substring(F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256)), 1, 16)
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    told = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.col("turn").alias("at"), role.alias("role"), said.alias("turn"), words.alias("words"))
    known = told.select("conv_id")
    if conversations is not None:
        known = known.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")))
    rows = told.unionByName(known.distinct(), allowMissingColumns=True).repartition("conv_id")
    rows = rows.sortWithinPartitions("conv_id", F.col("turn").isNotNull(), F.col("at").asc_nulls_first(), "role", "turn")
    paths = save(rows.select("conv_id", "turn", "words").mapInArrow(_paths, "conv_id long, base long, names array<binary>, upto array<long>, last boolean"), "paths")

    plain = paths.withColumns({"shared": F.lit(0).cast("long"), "leaf": F.lit(0), "own_from": F.lit(None).cast("long"), "parent": F.lit(None).cast("long"), "turns": F.lit(None).cast("long")})
    first = save(_nodes(plain).select("node", "depth", "parent_node", "before", "owner.conv_id", (F.col("n_convs") == F.col("ends")).cast("int").alias("leaf")), "nodes")
    owners = first.groupBy("conv_id").agg(F.min(F.struct("depth", "before", "parent_node")).alias("top"), F.max("leaf").alias("leaf"))
    owners = owners.select("conv_id", "leaf", F.col("top.depth").alias("own_from"), F.col("top.before").alias("shared"), F.col("top.parent_node").alias("node"))
    root = first.where("depth = 0").select("conv_id").first()
    above = owners.where("own_from > 1").join(first.select("node", F.col("conv_id").alias("parent")), "node")
    near = owners.where("own_from <= 1").withColumn("parent", F.when(F.col("own_from") == 1, F.lit(root and root[0]).cast("long")))
    owners = save(above.unionByName(near), "owners")

    totals = paths.where("last").select("conv_id", F.element_at("upto", -1).alias("total"), (F.col("base") + F.size("upto") - 1).alias("turns"))
    weights = totals.join(owners.drop("node"), "conv_id", "left")
    weights = weights.select("conv_id", F.coalesce("shared", "total").alias("shared"), F.coalesce("leaf", F.lit(0)).alias("leaf"), "own_from", "parent", "turns")
    nodes = _nodes(paths.join(weights, "conv_id"))

    last = paths.where("last").select(F.element_at("names", -1).alias("node"), "conv_id").groupBy("node", F.shiftright("conv_id", 12).alias("block"))
    ids = last.agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    ends = ids.repartition("node").sortWithinPartitions("node", "block").select("node", "ids").mapInArrow(_digest_ids, "node binary, ends_sha256 string")
    goes_on = (F.col("owner.turns") > F.col("depth")).cast("long")
    children = owners.where("own_from > 0").groupBy("node").agg(F.count("*").alias("n_children"))
    parts = nodes.unionByName(children, allowMissingColumns=True).unionByName(ends, allowMissingColumns=True).groupBy("node")
    one = parts.agg(*(F.max(c).alias(c) for c in ("depth", "before", "owner", "n_convs", "shared", "n_leaves", "n_children", "ends_sha256")))
    saved = F.col("shared") - F.col("owner.shared") - (F.col("n_convs") - 1) * F.col("before")
    return one.select(
        "owner.conv_id",
        "depth",
        F.when(F.col("depth") == F.col("owner.own_from"), F.col("owner.parent")).otherwise(F.col("owner.conv_id")).alias("parent_conv_id"),
        "n_convs",
        (F.coalesce("n_children", F.lit(0)) + goes_on).alias("n_children"),
        "n_leaves",
        saved.alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
