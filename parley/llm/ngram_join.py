"""Exact Jaccard similarity join of documents on word shingles, for corpora with very frequent passages.

Documents link when the Jaccard similarity of their shingle sets reaches a
threshold. The join is size-aware:

* *Light* (small) sets meet on shared pairs of shingles: every two-element
  subset of a short prefix becomes a key. Such keys are selective although
  short texts are made of frequent words.
* *Heavy* (large) sets, for which subsets would be too many, are found by
  scanning inverted lists of single shingles.
* The boundary between them is the size at which the total cost is smallest,
  computed from the number of sets of each size.

Shingles are put in one global order, rare ones first, so that sets that are
similar enough must share a key within a short prefix (a fifth of the set at
0.8). How frequent a shingle is decides only its place in the order: results
are exact whatever the counts say.

Equal sets are treated as one. Within a list, the member with the fewest rare
shingles is compared with all others; what it doesn't connect is compared
pairwise, but only across the components found by then. So a group of n near
copies costs about n comparisons, and no link that matters is lost.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parley.llm.components import components
from parley.llm.rows import numbered, unused_name
from parley.llm.scratch import save
from parley.llm.words import mix, portions, shingle_sets
from parley.sessions import ship_modules

COUNTED_AT_ONCE = 1 << 21
"""Shingles counted together when looking for frequent ones: those that repeat among so few texts are."""
MOST_FREQUENT = 1 << 17
"""Frequent shingles ranked by frequency (1.3 MB sent to every task); the rest are ordered by hash."""
SCAN_COST = 3.0
"""Cost of an entry of an inverted list against that of a subset key: it is read by all larger sets with the shingle."""
LIGHT_AT_MOST = 64
FILTER_SIZE = 60_000_011
"""Bits of the map that tells which texts to read again (8 MB). Far from powers of two, as the row numbers of partitions lie 2 ** 33 apart."""
SALTS = 64
MAP = [f"map{i}" for i in range(8)]
"""The columns of a set's map of parities, 64 bits each."""


def _overlap(n, percent: int):
    """Fewest shingles that a set of ``n`` shares with any similar set."""
    return -(-n * percent // 100)


def _node(s: np.ndarray) -> int:
    """The identity of a set: equal for equal sets."""
    with np.errstate(over="ignore"):
        return int(mix(np.array([s.sum() ^ np.uint64(len(s))]) + np.bitwise_xor.reduce(mix(s))).view(np.int64)[0])


def _parities(s: np.ndarray) -> np.ndarray:
    """A map of 512 bits in which every shingle of a set flips one.

    Two maps differ in no more bits than their sets differ in shingles.
    """
    return np.packbits(np.bincount((s >> np.uint64(20) & np.uint64(511)).astype(np.int64), minlength=512).astype(np.uint8) & 1).view(np.int64)


def _describe(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """A row for each document, and one for each shingle that is frequent among the sets of this task."""
    held, size, seen = [], 0, set()

    def frequent() -> pa.RecordBatch:
        tokens, counts = np.unique(np.concatenate([*held, np.zeros(0, np.uint64)]), return_counts=True)
        often = counts > 1
        k = int(often.sum())
        return pa.record_batch([*(pa.nulls(k, pa.int64()) for _ in range(3 + len(MAP))), tokens[often].view(np.int64), counts[often]], ["row_id", "n_shingles", "node", *MAP, "token", "seen"])

    for batch in batches:
        n, node, maps = [], [], []
        for s in shingle_sets(batch["text"], words):
            n.append(len(s))
            node.append(_node(s) if len(s) else None)
            maps.append(_parities(s))
            if len(s) and node[-1] not in seen:
                seen.add(node[-1])
                held.append(s)
                size += len(s)
            if size >= COUNTED_AT_ONCE:
                yield frequent()
                held, size = [], 0
        k = len(n)
        bits = np.array(maps, np.int64).reshape(k, len(MAP)).T
        yield pa.record_batch([batch["row_id"], pa.array(n, pa.int64()), pa.array(node, pa.int64()), *bits, pa.nulls(k, pa.int64()), pa.nulls(k, pa.int64())], ["row_id", "n_shingles", "node", *MAP, "token", "seen"])
    yield frequent()


def light_boundary(sizes: dict[int, int], percent: int) -> int:
    """The largest size of a light set: where subsets and lists together cost least. ``sizes``: sets of each size."""

    def cost(b: int) -> float:
        total = 0.0
        for n, sets in sizes.items():
            free = n - _overlap(n, percent)
            if n <= b:
                total += sets * (free + 2) * (free + 1) / 2
            if n >= _overlap(b + 1, percent):
                total += sets * (free + 1) * SCAN_COST
        return total

    return min(range(1, LIGHT_AT_MOST + 1), key=cost)


def _keys(batches: Iterator[pa.RecordBatch], words: int, percent: int, boundary: int, tokens: np.ndarray, ranks: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The keys on which each different set can meet similar ones.

    ``skipped`` is how many shingles of the set come before the key in the global order and so
    aren't shared when this key is the first that two sets share.
    """
    done: set[int] = set()
    for part in (p for batch in batches for p in portions(batch["text"], batch["text"])):
        out: list[tuple] = []
        for s in shingle_sets(part, words):
            if not len(s) or (node := _node(s)) in done:
                continue
            done.add(node)
            n = len(s)
            free = n - _overlap(n, percent)
            at = np.searchsorted(tokens, s)
            often = tokens[np.minimum(at, len(tokens) - 1)] == s if len(tokens) else np.zeros(n, bool)
            rare = s[~often][: free + 2]
            hot = np.arange(free + 2) >= len(rare)
            if len(rare) < free + 2:
                known = at[often]
                rare = np.concatenate([rare, tokens[known[np.lexsort((tokens[known], ranks[known]))]]])[: free + 2]
            if n >= _overlap(boundary + 1, percent):
                one = rare[: free + 1]
                out.append((one, np.arange(len(one)), hot[: len(one)], node, n))
            if 1 < n <= boundary:
                i, j = np.triu_indices(len(rare), 1)
                out.append((mix(rare[i] * np.uint64(31) + rare[j]), j - 1, hot[i] & hot[j], node, n))
        if out:
            k = [len(x[0]) for x in out]
            node, n = (np.repeat(np.array([x[c] for x in out], np.int64), k) for c in (3, 4))
            yield pa.record_batch(
                [np.concatenate([x[0] for x in out]).view(np.int64), np.concatenate([x[2] for x in out]), node, n.astype(np.int32), np.concatenate([x[1] for x in out]).astype(np.int32)],
                ["key", "hot", "node", "n", "skipped"],
            )


def _sets_of(batches: Iterator[pa.RecordBatch], words: int, packed: bytes) -> Iterator[pa.RecordBatch]:
    """The shingle sets of the rows that the bit map ``packed`` has (and of a few others)."""
    wanted = np.frombuffer(zlib.decompress(packed), np.uint8)
    for batch in batches:
        bit = batch["row_id"].to_numpy() % FILTER_SIZE
        texts = batch["text"].filter(pa.array((wanted[bit >> 3] >> (bit & 7) & 1).astype(bool)))
        for part in portions(texts, texts):
            sets = [s for s in shingle_sets(part, words) if len(s)]
            yield pa.record_batch([pa.array([_node(s) for s in sets], pa.int64()), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["node", "shingles"])


def _possible(nodes: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """``pairs`` without those whose maps of parities differ in more bits than similar sets differ in shingles."""
    a, b = (nodes.select(F.col("node").alias(e), F.col("n").alias(f"n_{e}"), *(F.col(m).alias(f"{m}_{e}") for m in MAP)) for e in "ab")
    unlike = sum((F.bit_count(F.col(f"{m}_a").bitwiseXOR(F.col(f"{m}_b"))) for m in MAP), F.lit(0))
    return pairs.join(a, "a").join(b, "b").where((100 + percent) * unlike <= (100 - percent) * (F.col("n_a") + F.col("n_b"))).select("a", "b")


def _similar(texts: DataFrame, nodes: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose sets are similar, by their exact intersection. ``nodes``: a row for each set.

    Only one text of each set in a pair is read again: a bit map of fixed size, built by the cluster,
    tells the tasks which.
    """
    pairs = save(_possible(nodes, pairs, percent), "pairs")
    ends = pairs.select(F.explode(F.array("a", "b")).alias("node"))
    chosen = nodes.join(ends, "node", "left_semi").select((F.col("row_id") % FILTER_SIZE).alias("bit"))
    maps = chosen.groupBy(F.shiftright("bit", 15).alias("part")).agg(F.bitmap_construct_agg(F.col("bit").bitwiseAND(32767)).alias("bits")).collect()
    wanted = np.zeros((FILTER_SIZE // 32768 + 1) * 4096, np.uint8)
    for m in maps:
        wanted[m["part"] * 4096 : (m["part"] + 1) * 4096] = np.frombuffer(m["bits"], np.uint8)
    shared = texts.sparkSession.sparkContext.broadcast(zlib.compress(wanted.tobytes(), 1))
    sets = save(texts.select("row_id", "text").mapInArrow(lambda b: _sets_of(b, words, shared.value), "node long, shingles array<long>"), "sets")
    both = pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
    common = F.size(F.array_intersect("x", "y"))
    return both.where(100 * common >= percent * (F.size("x") + F.size("y") - common)).select("a", "b").distinct()


def _may_link(percent: int):
    """Whether rows ``l`` and ``r`` of one list can be similar if this key is the first they share."""
    need = percent * (F.col("l.n") + F.col("r.n"))
    most = F.least(F.col("l.n") - F.col("l.skipped"), F.col("r.n") - F.col("r.skipped"))
    return (F.col("l.node") != F.col("r.node")) & ((100 + percent) * most >= need)


def _pair():
    return F.least("l.node", "r.node").alias("a"), F.greatest("l.node", "r.node").alias("b")


def similarity_components(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without its text, with ``row_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` of its component.

    Two documents link when their sets of ``words``-word shingles have a Jaccard similarity of at
    least ``percent`` hundredths. A text with fewer words is one shingle; one without words (or
    null) links with nothing and is its own component. Repeated rows link like any equal texts;
    null ids never name a component unless all its ids are null. ``docs`` needs ``doc_id`` and ``text``.
    """
    return _components_of(numbered(docs.select("doc_id", F.col("text").cast("string").alias("text")), "row_id"), words, percent)


def _components_of(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """``similarity_components`` of numbered texts: ``row_id``, ``doc_id``, ``text``."""
    spark = texts.sparkSession
    ship_modules(spark)
    told = save(texts.select("row_id", "text").mapInArrow(lambda b: _describe(b, words), f"row_id long, n_shingles long, node long, {' long, '.join(MAP)} long, token long, seen long"), "sets")
    rows = told.where("row_id is not null").select("row_id", "n_shingles", "node")
    same = (F.first(c).alias(c) for c in MAP)
    nodes = told.where("node is not null").groupBy("node").agg(F.min("row_id").alias("row_id"), F.first("n_shingles").alias("n"), *same)
    nodes = save(nodes, "nodes")
    top = told.where("token is not null").groupBy("token").agg(F.sum("seen").alias("seen")).orderBy(F.desc("seen"), "token").limit(MOST_FREQUENT).toPandas()
    tokens = top["token"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(tokens)
    frequent = spark.sparkContext.broadcast((tokens[order], top["seen"].clip(upper=65535).to_numpy(np.uint16)[order]))
    sizes = rows.where(F.col("n_shingles").between(1, 2 * LIGHT_AT_MOST)).groupBy("n_shingles").agg(F.count_distinct("node")).collect()
    boundary = light_boundary({r[0]: r[1] for r in sizes}, percent)

    keys = texts.select("text").mapInArrow(lambda b: _keys(b, words, percent, boundary, *frequent.value), "key long, hot boolean, node long, n int, skipped int")
    spread = F.when(F.col("hot"), F.pmod("node", F.lit(SALTS))).otherwise(0)
    met = keys.withColumn("salt", spread).withColumn("members", F.count(F.lit(1)).over(Window.partitionBy("key", "salt")))
    lists = save(met.where("members > 1 or hot").select("key", "node", "n", "skipped").distinct(), "lists")

    heads = lists.groupBy("key").agg(F.min(F.struct("skipped", "n", "node")).alias("h")).select("key", "h.*")
    first = save(lists.alias("l").join(heads.alias("r"), "key").where(_may_link(percent)).select(*_pair()).distinct(), "pairs")
    links = save(_similar(texts, nodes, first, words, percent), "links")
    roots = save(components(links), "roots")

    placed = save(lists.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")), "lists")
    main = placed.groupBy("key", "root").count().groupBy("key").agg(F.max(F.struct("count", "root")).alias("m"), F.count("*").alias("roots"))
    others = placed.join(main.where("roots > 1").select("key", F.col("m.root").alias("main")), "key").where("root != main").drop("main")
    rest = others.alias("l").join(placed.alias("r"), "key").where(_may_link(percent) & (F.col("l.root") != F.col("r.root")))
    rest = save(rest.select(*_pair()).distinct().join(first, ["a", "b"], "left_anti"), "pairs")
    if not rest.isEmpty():
        links = save(links.unionByName(_similar(texts, nodes, rest, words, percent)), "links")
        roots = save(components(links), "roots")

    ids = texts.select("row_id", "doc_id").join(rows, "row_id")
    ids = save(ids, "ids")
    least = ids.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("least"))
    named = least.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = named.groupBy("root").agg(F.min("least").alias("component_id"))
    by_node = named.select("node", "root").join(smallest, "root").select("node", "component_id")
    return ids.join(by_node, "node", "left").select("row_id", "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_groups(spark, tables_dir: str) -> DataFrame:
    """Every document with the size of its set of five-word shingles and the group of near copies it belongs to."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return similarity_components(docs).drop("row_id")


def one_of_each_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near copies: that with the smallest id, the first of equal rows.

    Documents without words are no copies of each other and all stay.
    """
    row = unused_name(docs, "row_id")
    rows = numbered(docs, row)
    groups = _components_of(rows.select(F.col(row).alias("row_id"), "doc_id", F.col("text").cast("string").alias("text")), words, percent)
    keep = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_id"))
    alone = groups.where("n_shingles = 0").select("row_id")
    chosen = groups.where("n_shingles > 0").groupBy("component_id").agg(keep.alias("k")).select("k.row_id")
    return rows.join(alone.unionByName(chosen).withColumnRenamed("row_id", row), row, "left_semi").select(*docs.columns)
