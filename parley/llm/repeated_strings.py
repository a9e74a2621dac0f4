"""Removing every string of a given length that occurs earlier in the corpus, by suffix arrays.

Bytes go if they belong to a string of ``shortest`` bytes that also starts earlier: in a
document of smaller id, or before in the same one. The work has three steps:

* **Stretches.** Each start of a string belongs to the 24-byte gram of smallest hash in the
  string. Neighbouring starts that belong to the same gram form a stretch. Equal strings have
  equal grams, so only stretches that share a hash can repeat anything. A stretch that is a whole copy
  of an earlier one is settled here.
* **Suffix arrays.** The different stretches of one hash meet in a task, which builds their
  enhanced suffix array: starts in the order of what follows, and the length that neighbours
  have in common. A scan with a stack walks the tree of common prefixes and gives every group
  of repeats with the range of all its occurrences. Groups that all go on alike to the left are
  part of a longer one and are left out. In each group, all occurrences but the first go.
* **Cutting.** The spans of each document are united and cut out.

A hash that very many different stretches share, such as that of a stock phrase, would be too
much for one task. There each single string is compared by its own hash instead, which gives
the same bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parley.llm.rows import numbered
from parley.llm.scratch import save
from parley.llm.words import BASE, mix, portions, power_table, text_bytes
from parley.sessions import ship_modules

GRAM = 24
HASHED_AT_ONCE = 1 << 21
"""Starts hashed in one step; longer texts take several."""
PLACES = np.uint64((1 << 22) - 1)
"""The bits of a hash that give way to its place, so that the smallest one is found with its place."""
CROWDED = 1000
"""Stretches of one hash from which on each string is compared by its own hash."""

CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def _sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums from which the hash of any slice of ``data`` follows, and the factors for that."""
    up, down = power_table(max(len(data) + 1, 1 << 16))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(CODES[data] * up[: len(data)], out=sums[1:])
    return sums, down


def _hash_slices(sums: np.ndarray, down: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return mix((sums[b] - sums[a]) * down[a] + (b - a).astype(np.uint64))


def _least_of_each(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    n, step, least = len(values) - width + 1, 1, values
    while 2 * step <= width:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    return np.minimum(least[:n], least[width - step : width - step + n])


def stretches(data: np.ndarray, offsets: np.ndarray, shortest: int) -> tuple[np.ndarray, ...]:
    """Text number, hash, hash of the whole content, first byte and end of every stretch of the texts in ``data``."""
    gram, found = min(GRAM, shortest), []
    for a in range(0, max(0, len(data) - shortest + 1), HASHED_AT_ONCE):
        part = data[a : a + HASHED_AT_ONCE + shortest - 1]
        n = len(part) - shortest + 1
        sums, down = _sums(part)
        at = np.arange(len(part) - gram + 1, dtype=np.uint64)
        hashes = _hash_slices(sums, down, at, at + np.uint64(gram))
        least = _least_of_each(hashes & ~PLACES | at, shortest - gram + 1) & PLACES
        low, high = np.searchsorted(offsets, [a, a + n - 1], "right") - 1
        text = np.repeat(np.arange(low, high + 1), np.diff(np.clip(offsets[low : high + 2], a, a + n)))
        inside = np.arange(a, a + n) + shortest <= offsets[text + 1]
        new = np.ones(n, bool)
        new[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])
        begin = np.flatnonzero(new)
        end = np.append(begin[1:], n) - 1 + shortest
        begin, end = begin[inside[begin]], end[inside[begin]]
        own = text[begin]
        found.append((own, hashes[least[begin]], _hash_slices(sums, down, begin, end), begin + a - offsets[own], end + a - offsets[own]))
    if not found:
        return (np.zeros(0, np.int64), *(np.zeros(0, np.uint64),) * 2, *(np.zeros(0, np.int64),) * 2)
    return tuple(np.concatenate(c) for c in zip(*found, strict=True))


def _marks(batches: Iterator[pa.RecordBatch], shortest: int) -> Iterator[pa.RecordBatch]:
    """The stretches of each batch; a null ``content`` marks copies of another in the batch that comes first."""
    for batch in (p for b in batches for p in portions(b, b["text"])):
        data, offsets = text_bytes(batch["text"])
        own, key, content, begin, end = stretches(data, offsets, shortest)
        row, ids = batch["row"].to_numpy()[own], batch["doc_id"]
        unknown = ids.is_null().to_numpy(zero_copy_only=False)[own]
        ids = ids.fill_null(0).to_numpy()[own]
        order = np.lexsort((begin, row, ids, unknown, content, key))
        later = np.zeros(len(key), bool)
        later[order[1:]] = (key[order[1:]] == key[order[:-1]]) & (content[order[1:]] == content[order[:-1]])
        content = (content >> np.uint64(32)).astype(np.int32)
        yield pa.record_batch(
            [pa.array(np.where(later, row, key.view(np.int64))), pa.array(content, mask=later), row, pa.array(ids, mask=unknown), begin.astype(np.int32), end.astype(np.int32)],
            ["key", "content", "row", "doc_id", "start", "stop"],
        )


def suffix_array(data: np.ndarray, begins: np.ndarray, ends: np.ndarray, shortest: int) -> tuple[np.ndarray, ...]:
    """The enhanced suffix array of the slices of ``data`` that ``begins`` and ``ends`` give, without lone strings.

    Returns, in the order of what follows each start: the start, the number of its slice, and the
    length it has in common with the one before (0 if less than ``shortest``). Suffixes end with their slice.
    """
    count = np.maximum(ends - begins - shortest + 1, 0)
    part = np.repeat(np.arange(len(begins)), count)
    at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + begins[part]
    hashes = _hash_slices(*_sums(data), at, at + shortest)
    _, same, times = np.unique(hashes, return_inverse=True, return_counts=True)
    often = times[same] > 1
    part, at, hashes = part[often], at[often], hashes[often]
    if not len(at):
        return at, part, at
    rest = int((ends[part] - at).max()) - shortest
    keys = np.zeros((len(at), 8 + rest), np.uint8)
    keys[:, :8] = hashes.astype(">u8").view(np.uint8).reshape(-1, 8)
    room = ends[part] - at - shortest
    for i in range(rest):  # what follows the first bytes; 0 stands for the end of the slice, as UTF-8 has no byte 255
        goes_on = room > i
        keys[goes_on, 8 + i] = data[at[goes_on] + shortest + i] + np.uint8(1)
    order = np.argsort(keys.view(f"S{8 + rest}").ravel(), kind="stable")
    part, at, keys = part[order], at[order], keys[order]
    windows = np.lib.stride_tricks.sliding_window_view(data, shortest)
    unlike = np.ones((len(at) - 1, rest + 1), bool)
    unlike[:, :rest] = (keys[1:, 8:] != keys[:-1, 8:]) | (keys[1:, 8:] == 0)
    common = np.zeros(len(at), np.int64)
    common[1:] = shortest + unlike.argmax(1)
    for a in range(1, len(at), 1 << 16):
        b = min(len(at), a + (1 << 16))
        common[a:b][(windows[at[a:b]] != windows[at[a - 1 : b - 1]]).any(1)] = 0
    return at, part, common


def repeat_groups(common: np.ndarray, left: np.ndarray, place: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """Every maximal repeat in a suffix array, shorter ones before those inside them: length, first and last index of all its occurrences, index of the earliest.

    ``common`` is what each suffix shares with the one before, ``left`` the byte before it, ``place`` its
    rank in the corpus. A repeat whose occurrences all have the same byte before them isn't maximal.
    """
    changes = np.concatenate([[0], np.cumsum(left[1:] != left[:-1])]).tolist()
    place, found = place.tolist(), []
    open_: list[list[int]] = []  # length, first index, index of the earliest
    for i, n in enumerate([*common.tolist(), 0]):
        first, earliest = i - 1, i - 1
        while open_ and open_[-1][0] > n:
            length, first, best = open_.pop()
            if place[best] < place[earliest]:
                earliest = best
            if changes[i - 1] > changes[first]:
                found.append((length, first, i - 1, earliest))
        if n and (not open_ or open_[-1][0] < n):
            open_.append([n, first, earliest])
        elif open_ and place[earliest] < place[open_[-1][2]]:
            open_[-1][2] = earliest
    return reversed(found)


def later_occurrences(data: np.ndarray, begins: np.ndarray, ends: np.ndarray, place: np.ndarray, shortest: int) -> tuple[np.ndarray, ...]:
    """Slice number, start in the slice and length of the longest repeat at every start that some slice has earlier.

    ``place`` says where each slice stands in the corpus.
    """
    at, part, common = suffix_array(data, begins, ends, shortest)
    left = np.where(at > begins[part], data[at - 1].astype(np.int64), -1 - np.arange(len(at)))
    order = np.lexsort((at - begins[part], place[part]))
    rank = np.empty(len(at), np.int64)
    rank[order] = np.arange(len(at))
    gone = np.zeros(len(at), np.int64)
    for length, first, last, earliest in repeat_groups(common, left, rank):
        kept = gone[earliest]
        gone[first : last + 1] = length
        gone[earliest] = kept
    hit = gone > 0
    return part[hit], (at - begins[part])[hit], gone[hit]


def _cut_stretches(batches: Iterator[pa.RecordBatch], shortest: int) -> Iterator[pa.RecordBatch]:
    """The bytes of the stretches asked for in each text; of crowded ones, the hash of every single string."""
    for batch in (p for b in batches for p in portions(b, b["text"])):
        found: list[tuple[np.ndarray, np.ndarray, int, list]] = []  # hashes, starts, text number, bytes
        for i, asked in enumerate(batch["asked"]):
            data, _ = text_bytes(batch["text"].slice(i, 1))
            key, start, stop, crowded = (asked.values.field(c).to_numpy(zero_copy_only=False) for c in ("key", "start", "stop", "crowded"))
            for a, b in zip(start[crowded], stop[crowded], strict=True):
                at = np.arange(b - a - shortest + 1)
                found.append((_hash_slices(*_sums(data[a:b]), at, at + shortest).view(np.int64), at + a, i, [None] * len(at)))
            start, stop = start[~crowded], stop[~crowded]
            found.append((key[~crowded], start, i, [data[a:b].tobytes() for a, b in zip(start, stop, strict=True)]))
        hashes, starts, texts, parts = zip(*found, strict=True)
        own = pa.array(np.repeat(texts, [len(h) for h in hashes]))
        yield pa.record_batch(
            [np.concatenate(hashes), batch["doc_id"].take(own), batch["row"].take(own), np.concatenate(starts).astype(np.int32), pa.array([x for p in parts for x in p], pa.binary())],
            ["key", "doc_id", "row", "start", "bytes"],
        )


def _spans(rows: pa.RecordBatch, part: np.ndarray, begin: np.ndarray, length) -> pa.RecordBatch:
    start = rows["start"].to_numpy()[part] + begin
    return pa.record_batch([rows["row"].to_numpy()[part], start.astype(np.int32), (start + length).astype(np.int32)], ["row", "start", "stop"])


def _repeats_in(held: list[pa.RecordBatch], shortest: int) -> pa.RecordBatch:
    """The spans of stretches that others among them have earlier."""
    rows = pa.concat_batches(held)
    data = np.frombuffer(b"".join(rows["bytes"].to_pylist()), np.uint8)
    ends = np.cumsum(pc.binary_length(rows["bytes"]).to_numpy().astype(np.int64))
    place = np.empty(len(rows), np.int64)
    place[np.lexsort((rows["start"], rows["row"], rows["doc_id"].fill_null(0), rows["doc_id"].is_null()))] = np.arange(len(rows))
    return _spans(rows, *later_occurrences(data, np.r_[0, ends[:-1]], ends, place, shortest))


def _scan(batches: Iterator[pa.RecordBatch], shortest: int) -> Iterator[pa.RecordBatch]:
    """The spans that occur earlier, from stretches and single strings sorted by hash and place."""
    held: list[pa.RecordBatch] = []  # stretches whose hash may go on in the next batch
    last = None  # hash of the single string before
    for batch in batches:
        single = batch["bytes"].is_null()
        strings, batch = batch.filter(single), batch.filter(pc.invert(single))
        if len(strings):
            key = strings["key"].to_numpy()
            yield _spans(strings, np.flatnonzero(np.r_[key[0] == last, key[1:] == key[:-1]]), 0, shortest)
            last = key[-1]
        if len(batch):
            key = batch["key"].to_numpy()
            if held and key[-1] != held[-1]["key"][-1].as_py():
                cut = int(np.searchsorted(key, key[-1]))
                yield _repeats_in([*held, batch.slice(0, cut)], shortest)
                held, batch = [], batch.slice(cut)
            held.append(batch)
    if held:
        yield _repeats_in(held, shortest)


def _without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without the union of its spans, as bytes."""
    for batch in (p for b in batches for p in portions(b, b["text"])):
        sizes, removed, runs, kept = [], [], [], []
        for i, spans in enumerate(batch["spans"]):
            data, _ = text_bytes(batch["text"].slice(i, 1))
            sizes.append(len(data))
            if not spans.is_valid:
                removed.append(0)
                runs.append(0)
                kept.append(data.tobytes())
                continue
            a, b = (spans.values.field(c).to_numpy() for c in ("start", "stop"))
            order = np.argsort(a, kind="stable")
            a, b = a[order], np.maximum.accumulate(b[order])
            new = np.r_[True, a[1:] > b[:-1]]
            a, b = a[new], b[np.r_[new[1:], True]]
            removed.append(int((b - a).sum()))
            runs.append(len(a))
            kept.append(b"".join(data[x:y].tobytes() for x, y in zip(np.r_[0, b], np.r_[a, len(data)], strict=True)))
        yield pa.record_batch([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeated_strings(docs: DataFrame, shortest: int = 100) -> DataFrame:
    """Every row of ``docs`` as ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes that remain.

    A byte goes if a string of ``shortest`` bytes around it also starts earlier, by document id and
    place; what is removed still counts as an earlier occurrence. ``n_spans`` counts the runs of removed bytes. A null
    text is an empty one; texts of fewer than ``shortest`` bytes stay whole. Of rows with the same id the first
    in the table comes first, and null ids come last. ``docs`` needs ``doc_id`` and ``text``; other columns aren't read.
    """
    ship_modules(docs.sparkSession)
    texts = numbered(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")), "row")
    marks = texts.mapInArrow(lambda b: _marks(b, shortest), "key long, content int, row long, doc_id long, start int, stop int").repartition("key")
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "row", "start")
    here, alike = Window.partitionBy("key"), Window.partitionBy("key", "content")
    told = marks.withColumn("first", F.min(place).over(alike)).withColumn("low", F.min("content").over(here))
    told = told.withColumn("high", F.max("content").over(here)).withColumn("crowded", F.count("content").over(here) > CROWDED)
    copy = F.col("content").isNull() | (place != F.col("first"))
    found = told.withColumn("copy", copy).where("copy or low != high").select("row", "key", "start", "stop", "copy", "crowded")
    found = save(found, "stretches")

    asked = found.where("not copy").groupBy("row").agg(F.collect_list(F.struct("key", "start", "stop", "crowded")).alias("asked"))
    met = texts.join(asked, "row").mapInArrow(lambda b: _cut_stretches(b, shortest), "key long, doc_id long, row long, start int, bytes binary")
    met = met.repartition("key").sortWithinPartitions("key", F.col("doc_id").isNull(), "doc_id", "row", "start")
    spans = met.mapInArrow(lambda b: _scan(b, shortest), "row long, start int, stop int").unionByName(found.where("copy").select("row", "start", "stop"))
    spans = spans.groupBy("row").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    return texts.join(spans, "row", "left").mapInArrow(_without_spans, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_string_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the bytes that strings of 100 bytes from earlier places take, and a digest of what remains."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return without_repeated_strings(docs).withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
