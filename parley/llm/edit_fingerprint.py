"""Fingerprints of whole texts that stay alike under edits.

A text is cut into blocks of some 50 characters at places that its characters choose, so an edit
touches only its own blocks. Each block is read by a random walk: at every step the character under
the pointer is written down, and a random bit, shared by all blocks and drawn for this step and
character, decides whether the pointer moves on. Walks over blocks that differ by a few insertions,
deletions or changes soon fall in step again, so their edit distance becomes a Hamming distance
between what they wrote. A key made of a random sample of the steps is then often equal for similar
blocks. A block gives four such keys; the smallest hashes in 64 classes form the fingerprint.

The likeness of two fingerprints is the share of classes in which they agree. Fingerprints that are
alike agree in so many classes that, with the classes dealt to one group fewer, two of them lie in one
group. So they meet on pairs of classes, and none is missed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from parley.llm.components import components
from parley.llm.scratch import save
from parley.llm.words import mix, portions
from parley.sessions import ship_modules

CLASSES = 64
KEYS = 4
BLOCK = 48
LONGEST = 128
WALKED_AT_ONCE = 1 << 15
LEVELS = (1, 3, 5, 9, 17, 33, 49, 61, CLASSES + 1)
"""Fingerprints meet on keys made for the larger number of classes with a key; each level begins at one of these."""

_rng = np.random.default_rng(20)
MOVES = _rng.integers(0, 1 << 32, 3 * LONGEST, dtype=np.uint32) | np.uint32(1)
SAMPLED = _rng.integers(0, 2 * KEYS, 3 * LONGEST)


def _blocks(codes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of every block; each text begins a new one."""
    seen = codes.copy()
    for i in range(1, 4):
        seen[i:] = seen[i:] * np.uint32(0x01000193) ^ codes[:-i]
    cut = (seen * np.uint32(0x9E3779B1) >> np.uint32(8)) % np.uint32(BLOCK) == 0
    for i in range(3, -1, -1):  # what stands before a text has no say in it
        cut[(offsets[:-1] + i)[np.diff(offsets) > i]] = i == 0
    starts = np.flatnonzero(cut)
    place = np.arange(len(codes)) - np.repeat(starts, np.diff(starts, append=len(codes)))
    starts = np.flatnonzero(place % LONGEST == 0)
    return starts, np.diff(starts, append=len(codes))


def _walk(codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The sampled keys ``(KEYS, blocks)`` of blocks of similar length."""
    width = int(lengths.max()) + 1
    inside = np.arange(width) < lengths[:, None]
    padded = np.zeros((len(starts), width), np.uint32)
    padded[inside] = codes[(starts[:, None] + np.arange(width))[inside]]
    flat, at = padded.ravel(), np.arange(len(starts)) * width
    keys = np.zeros((KEYS, len(starts)), np.uint64)
    for j in range(3 * LONGEST):
        c = flat[at]
        if j % 16 == 0 and not c.any():
            break
        if SAMPLED[j] < KEYS:
            key = keys[SAMPLED[j]]
            keys[SAMPLED[j]] = np.where(c, key * np.uint64(0x9E3779B97F4A7C15) + c, key)
        at += c * MOVES[j] >> np.uint32(31)  # a block's end is 0 and holds the pointer
    return keys


def fingerprints(texts: list[str]) -> np.ndarray:
    """A row of ``CLASSES`` numbers for each text; 0 marks a class without a key."""
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
    out = np.full((len(texts), CLASSES), 0xFFFF, np.uint16)
    if len(points):
        codes = (points + np.uint32(1)) * np.uint32(0x85EBCA6B)
        codes ^= codes >> np.uint32(15)
        codes = codes * np.uint32(0xC2B2AE35) | np.uint32(1)
        starts, lengths = _blocks(codes, offsets)
        order = np.argsort(lengths, kind="stable")
        for a in range(0, len(order), WALKED_AT_ONCE):
            part = order[a : a + WALKED_AT_ONCE]
            h = mix(_walk(codes, starts[part], lengths[part]) + np.arange(1, KEYS + 1, dtype=np.uint64)[:, None])
            own = np.searchsorted(offsets, starts[part], "right") - 1
            value = ((h >> np.uint64(20)) % np.uint64(0xFFFE) + np.uint64(1)).astype(np.uint16)
            np.minimum.at(out, (np.broadcast_to(own, h.shape), (h % np.uint64(CLASSES)).astype(np.int64)), value)
    out[out == 0xFFFF] = 0
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The share of classes, of those that either has, in which rows agree; 1 for two empty texts."""
    used = ((a != 0) | (b != 0)).sum(-1)
    return np.where(used > 0, ((a == b) & (a != 0)).sum(-1) / np.maximum(used, 1), 1.0)


def _hex(prints: np.ndarray) -> list[str]:
    return [p.astype(">u2").tobytes().hex() for p in prints]


COLUMNS = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
SCHEMA = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def _compare(ids: list, texts: list[str], following: list[str]) -> list:
    """Columns for texts, each compared with an edited form (its last quarter taken from the next text) and with the next."""
    edited = [t[: len(t) - len(t) // 4] + f[: len(t) // 4] for t, f in zip(texts, following, strict=True)]
    own, changed = fingerprints(texts), fingerprints(edited)
    after = np.concatenate([own[1:], fingerprints(following[-1:])])
    if following[:-1] != texts[1:]:
        after = fingerprints(following)
    digests = [hashlib.sha256(e.encode()).hexdigest() for e in edited]
    return [pa.array(ids, pa.int64()), [len(t) for t in texts], digests, _hex(own), _hex(changed), likeness(own, changed), likeness(own, after)]


def _in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each text of a sorted partition with the next; the first and the last are also handed on as ``edge``."""
    part, last, names = TaskContext.get().partitionId(), None, [*COLUMNS, "part", "edge", "text"]

    def edge(kind: int, doc_id, text: str) -> pa.RecordBatch:
        return pa.record_batch([pa.array([doc_id], pa.int64()), *(pa.nulls(1, t) for t in (pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64())), pa.array([part], pa.int32()), pa.array([kind], pa.int32()), [text]], names)

    for batch in (p for b in batches for p in portions(b, b["text"])):
        ids, texts = batch["doc_id"].to_pylist(), [t or "" for t in batch["text"].to_pylist()]
        if last is None:
            yield edge(1, ids[0], texts[0])
        else:
            ids, texts = [last[0], *ids], [last[1], *texts]
        last = ids[-1], texts[-1]
        if n := len(ids) - 1:
            yield pa.record_batch([*_compare(ids[:-1], texts[:-1], texts[1:]), pa.array([part] * n, pa.int32()), pa.nulls(n, pa.int32()), pa.nulls(n, pa.string())], names)
    if last is not None:
        yield edge(2, *last)


def _at_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        yield pa.record_batch(_compare(*(b[c].to_pylist() for c in ("doc_id", "text", "next"))), COLUMNS)


def edit_stability(docs: DataFrame) -> DataFrame:
    """How fingerprints hold up: every text against an edited form and against the next one, by ascending ``doc_id``.

    The edit replaces the last quarter of a text by the beginning of the next; the last document is
    followed by the first. Null texts count as empty, null ids come first, rows with one id are
    ordered by their text. Partitions are compared inside; only their first and last texts meet again.
    """
    ship_modules(docs.sparkSession)
    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    inside = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    told = save(inside.mapInArrow(_in_order, SCHEMA + ", part int, edge int, text string"), "prints")
    edges = told.where("edge is not null").select("doc_id", "part", "edge", "text")
    first = edges.agg(F.min_by("text", F.struct("part", "edge")).alias("first"))
    follow = F.lead("text").over(Window.orderBy("part", "edge"))
    lasts = edges.withColumn("next", follow).where("edge = 2").join(F.broadcast(first)).select("doc_id", "text", F.coalesce("next", "first").alias("next"))
    return told.where("edge is null").select(*COLUMNS).unionByName(lasts.mapInArrow(_at_edges, SCHEMA))


@F.arrow_udf(StringType())
def _fingerprint(texts: pa.Array) -> pa.Array:
    parts = [_hex(fingerprints([t or "" for t in p.to_pylist()])) for p in portions(texts, texts)]
    return pa.array([h for p in parts for h in p], pa.string())


def _meeting_keys(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Keys of which any two fingerprints that are at least ``least`` alike share one."""
    levels = []
    for lo, end in zip(LEVELS[:-1], LEVELS[1:], strict=True):
        agree = max(1, int(np.ceil(least * lo - 1e-9)))
        i, j = np.triu_indices(CLASSES, 1)
        same = i % max(1, agree - 1) == j % max(1, agree - 1)
        i, j = (i[same], j[same]) if agree > 1 else (np.arange(CLASSES),) * 2
        levels.append((lo, end, i, j, mix((np.uint64(lo) << np.uint64(16)) + (i * CLASSES + j).astype(np.uint64))))
    for batch in (b.slice(a, 500) for b in batches for a in range(0, len(b), 500)):
        prints = np.frombuffer(bytes.fromhex("".join(batch["print"].to_pylist())), ">u2").reshape(-1, CLASSES).astype(np.uint64)
        node, used = batch["node"].to_numpy(), (prints != 0).sum(1)
        for lo, end, i, j, salt in levels:
            own = np.flatnonzero((used < end) & (used >= least * lo - 1e-9))
            a, b = prints[own][:, i], prints[own][:, j]
            row, col = np.nonzero((a != 0) & (b != 0))
            key = mix(salt[col] + (a[row, col] << np.uint64(16)) + b[row, col])
            yield pa.record_batch([key.view(np.int64), node[own[row]]], ["key", "node"])


def _likeness(a: str, b: str):
    """``likeness`` of two columns of fingerprints that have keys."""
    classes = F.sequence(F.lit(0), F.lit(CLASSES - 1))
    x, y = (lambda i, c=c: F.substring(c, i * 4 + 1, F.lit(4)) for c in (a, b))
    used = F.size(F.filter(classes, lambda i: (x(i) != "0000") | (y(i) != "0000")))
    return F.size(F.filter(classes, lambda i: (x(i) == y(i)) & (x(i) != "0000"))) / used


def near_copies(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """``doc_id``, ``copy_of``, ``likeness``: every document of a class but the first, which it is a copy of.

    Documents link when their fingerprints are at least ``least`` (over 0) alike; a class is what links
    connect, so a copy of a copy can be less like the first. The first has the smallest id. Null ids are
    copies like others, but never the first unless all ids of a class are null; such a class has no rows.
    Empty texts are no copies.

    Equal fingerprints count as one. Those that share a key are compared with the smallest of them, then
    with each other as far as they aren't connected by then.
    """
    ship_modules(docs.sparkSession)
    prints = docs.select("doc_id", _fingerprint(F.col("text").cast("string")).alias("print")).where(F.col("print") != "0000" * CLASSES)
    prints = save(prints.withColumn("node", F.xxhash64("print")), "prints")
    nodes = prints.select("node", "print").distinct()

    def alike(pairs: DataFrame) -> DataFrame:
        both = pairs.join(nodes.toDF("a", "x"), "a").join(nodes.toDF("b", "y"), "b")
        return both.where(_likeness("x", "y") >= least).select("a", "b")

    pair = F.least("l.node", "r.node").alias("a"), F.greatest("l.node", "r.node").alias("b")
    keys = save(nodes.mapInArrow(lambda b: _meeting_keys(b, least), "key long, node long"), "keys")
    heads = keys.groupBy("key").agg(F.min("node").alias("node"), F.count("*").alias("n")).where("n > 1").drop("n")
    first = save(keys.alias("l").join(heads.alias("r"), "key").where("l.node != r.node").select(*pair).distinct(), "pairs")
    links = save(alike(first), "links")
    roots = save(components(links), "roots")

    lists = keys.join(heads.select("key"), "key", "left_semi").join(roots, "node", "left")
    placed = save(lists.withColumn("root", F.coalesce("root", "node")), "lists")
    main = placed.groupBy("key", "root").count().groupBy("key").agg(F.max(F.struct("count", "root")).alias("m"), F.count("*").alias("roots"))
    others = placed.join(main.where("roots > 1").select("key", F.col("m.root").alias("main")), "key").where("root != main").drop("main")
    rest = others.alias("l").join(placed.alias("r"), "key").where("l.root != r.root").select(*pair).distinct()
    rest = save(rest.join(first, ["a", "b"], "left_anti"), "pairs")
    if not rest.isEmpty():
        roots = save(components(save(links.unionByName(alike(rest)), "links")), "roots")

    named = prints.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    head = named.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "print")).alias("h"))
    copies = named.join(head.select("root", F.col("h.doc_id").alias("copy_of"), F.col("h.print").alias("first")), "root")
    return copies.where("not (doc_id <=> copy_of)").select("doc_id", "copy_of", _likeness("print", "first").alias("likeness"))


def fingerprint_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint, that of its edited text, and how alike they and the next document's are."""
    return edit_stability(spark.read.parquet(f"{tables_dir}/documents.parquet"))
