"""Web archives (WARC 1.1) of captured pages, and their index in global order.

Captures are written as gzipped WARC files. A payload that was captured before isn't stored again:
a *revisit* record refers to the capture that has it. Within each file records are sorted by URL key
and time, so the index of a file is a sorted run. The runs are merged like an external sort does:
ranges of URL keys are dealt to tasks, and each task merges its piece of every run with a loser tree.
The result lists, in one global order, the capture history of every URL.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.llm.rows import numbered, unused_name
from parley.llm.scratch import new_folder, save
from parley.sessions import ship_modules

REVISIT_FROM = 100
"""Bytes from which a repeated payload is referred to instead of stored again."""
ARCHIVE_BYTES = 64 << 20
"""About how much an archive file holds before compression."""
END = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

ENTRY = "url_key string, captured timestamp_ntz, page_id long, url string, record_type string, payload_digest string, payload_bytes long, refers_to long, archive string, position long"


def url_key(url: Column) -> Column:
    """The key under which captures of one page meet: host from the top level down, then path and query, in lower case."""
    bare = F.regexp_replace(F.lower(url), r"^[a-z][a-z0-9+.\-]*://(www\d*\.)?|#.*$", "")
    host = F.regexp_extract(bare, r"^[^/?:]*", 0)
    rest = F.regexp_replace(F.regexp_extract(bare, r"^[^/?:]*(?::\d+)?(.*)$", 1), "/$", "")
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest)


def _first_captures(pages: DataFrame, row: str) -> DataFrame:
    """``row``, ``refers_to``, ``refers_row`` of every capture that repeats an earlier payload."""
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col(row).alias("row"), "page_id", F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("bytes"))
    rows = save(rows.where(F.col("bytes") >= REVISIT_FROM), "digests")
    first = F.min(F.struct(F.col("page_id").isNull(), "page_id", "row"))
    again = rows.groupBy("digest").agg(first.alias("f"), F.count("*").alias("n")).where("n > 1")
    return rows.join(again, "digest").where("row != f.row").select("row", F.col("f.page_id").alias("refers_to"), F.col("f.row").alias("refers_row"))


def _record(row: str, captured: Column) -> Column:
    """The text of a WARC record, but for the empty lines that end it."""
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    repeats = F.col("refers_row").isNotNull()
    digest = F.concat(F.lit("sha256:"), F.sha2(payload.cast("binary"), 256))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "), F.octet_length(payload), F.lit(END + END))
    block = F.when(repeats, http).otherwise(F.concat(http, payload))
    safe_url = F.regexp_replace("url", r"[\x00-\x20\x7F]", "")
    fields = [
        ("WARC-Type", F.when(repeats, F.lit("revisit")).otherwise(F.lit("response"))),
        ("WARC-Record-ID", F.concat(F.lit("<urn:capture:"), F.col(row), F.lit(">"))),
        ("WARC-Date", F.date_format(captured, "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Target-URI", safe_url),
        ("WARC-Payload-Digest", digest),
        ("WARC-Profile", F.when(repeats, F.lit(REVISIT_PROFILE))),
        ("WARC-Refers-To", F.when(repeats, F.concat(F.lit("<urn:capture:"), F.col("refers_row"), F.lit(">")))),
        ("Page-Id", F.col("page_id").cast("string")),
        ("Refers-To-Page-Id", F.col("refers_to").cast("string")),
        ("URL-Key", url_key(safe_url)),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", F.octet_length(block).cast("string")),
    ]
    head = F.concat_ws(END, F.lit("WARC/1.1"), *(F.concat(F.lit(f"{name}: "), value) for name, value in fields))
    return F.concat(head, F.lit(END + END), block)


def write_archives(pages: DataFrame, captured: Column, path: str) -> None:
    """Write a WARC record for every row of ``pages`` (``page_id``, ``url``, ``html``) to gzipped files under ``path``.

    ``captured`` is the time of a capture. Of equal payloads of at least 100 bytes the capture with the
    smallest page id (the first row, if it repeats) is stored, the others refer to it. A null html has
    an empty payload; a null URL or id leaves its field out. Spaces and control characters leave URLs.
    """
    row = unused_name(pages, "row")
    pages = numbered(pages, row)
    repeats = _first_captures(pages, row).withColumnRenamed("row", row)
    whole = pages.select(row, "page_id", "url", "html", captured.alias("captured")).join(repeats, row, "left")
    size = pages.agg(F.avg(F.octet_length("html"))).first()[0] or 0
    records = whole.sortWithinPartitions(F.coalesce(url_key(F.regexp_replace("url", r"[\x00-\x20\x7F]", "")), F.lit("")), F.date_trunc("second", "captured"), "page_id", row)
    per_file = max(1, int(ARCHIVE_BYTES / (size + 800)))
    records.select(_record(row, F.col("captured"))).write.option("lineSep", END + END).option("compression", "gzip").option("maxRecordsPerFile", per_file).text(path)


def read_records(packed: bytes) -> Iterator[tuple[dict[str, str], bytes, int]]:
    """Fields, block and position (in the unpacked file) of every record of a gzipped WARC file."""
    unpack, held, at = zlib.decompressobj(31), bytearray(), 0
    view, fed, step = memoryview(packed), 0, 1 << 18

    def feed(need: int) -> bool:
        nonlocal fed, unpack
        while len(held) < need and fed < len(view):
            piece = view[fed : fed + step]
            held.extend(unpack.decompress(piece))
            fed += len(piece)
            while unpack.eof and unpack.unused_data:  # the next member
                rest, unpack = unpack.unused_data, zlib.decompressobj(31)
                held.extend(unpack.decompress(rest))
        return len(held) >= need

    while feed(1):
        while (end := held.find(b"\r\n\r\n")) < 0:
            if not feed(len(held) + 1):
                raise ValueError(f"a record at {at} has no end of its fields")
        lines = held[:end].decode().split(END)
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no record at {at}")
        fields = dict(line.split(": ", 1) for line in lines[1:])
        size = int(fields["Content-Length"])
        if not feed(end + 8 + size):
            raise ValueError(f"the record at {at} is cut off")
        yield fields, bytes(held[end + 4 : end + 4 + size]), at
        del held[: end + 8 + size]
        at += end + 8 + size


def _entry(fields: dict[str, str], block: bytes, archive: str, at: int) -> tuple:
    """The index entry of a record; checks a stored payload against its digest."""
    head, _, payload = block.partition(b"\r\n\r\n")
    http = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if fields["WARC-Type"] == "response" and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"{archive}: the payload at {at} doesn't match its digest")
    number = {k: int(fields[k]) if k in fields else None for k in ("Page-Id", "Refers-To-Page-Id")}
    time = datetime.fromisoformat(fields["WARC-Date"].rstrip("Z")) if "WARC-Date" in fields else None
    return fields.get("URL-Key"), time, number["Page-Id"], fields.get("WARC-Target-URI"), fields["WARC-Type"], digest, int(http[b"Content-Length"]), number["Refers-To-Page-Id"], archive, at


NAMES = [c.split()[0] for c in ENTRY.split(", ")]
TYPES = [pa.string(), pa.timestamp("us"), pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.int64()]


def _table(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), TYPES, strict=True)], NAMES)


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"], strict=True):
            rows = []
            for fields, block, at in read_records(content.as_py()):
                rows.append(_entry(fields, block, path.as_py(), at))
                if len(rows) == 5000:
                    yield _table(rows)
                    rows = []
            if rows:
                yield _table(rows)


def merge_runs(runs: list[Iterable], key) -> Iterator:
    """Merge sorted runs with a loser tree: each step replays one path, a comparison per level."""
    sources = [iter(r) for r in runs]
    heads = [next(s, None) for s in sources]
    keys = [None if h is None else key(h) for h in heads]
    k = len(runs)

    def wins(a: int, b: int) -> bool:
        return keys[b] is None or (keys[a] is not None and (keys[a], a) < (keys[b], b))

    losers, winners = [0] * max(1, k), [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if wins(a, b) else (b, a)
    top = winners[1] if k > 1 else 0
    while k and keys[top] is not None:
        yield heads[top]
        heads[top] = next(sources[top], None)
        keys[top] = None if heads[top] is None else key(heads[top])
        node = (top + k) // 2
        while node:
            if wins(losers[node], top):
                losers[node], top = top, losers[node]
            node //= 2


def _order(entry: tuple) -> tuple:
    """URL key, time, page and place; missing values first."""
    return entry[0] or "", str(entry[1] or ""), entry[2] is not None, entry[2] or 0, entry[8], entry[9]


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pieces of all runs in this range, in one order. They arrive by archive and position."""
    held = list(batches)
    if not any(map(len, held)):
        return
    table = pa.Table.from_batches(held)
    archives = table["archive"].to_pylist()
    edges = [0, *(i for i in range(1, len(archives)) if archives[i] != archives[i - 1]), len(archives)]

    def run(a: int, b: int) -> Iterator[tuple]:
        for at in range(a, b, 1000):
            part = table.slice(at, min(1000, b - at))
            yield from zip(*(c.to_pylist() for c in part.columns), strict=True)

    rows: list[tuple] = []
    for entry in merge_runs([run(a, b) for a, b in zip(edges[:-1], edges[1:], strict=True)], _order):
        rows.append(entry)
        if len(rows) == 5000:
            yield _table(rows)
            rows = []
    if rows:
        yield _table(rows)


def capture_index(spark: SparkSession, path: str) -> DataFrame:
    """The capture histories in the archives under ``path``: rows in global order of URL key and time.

    Every stored payload is read and checked. Entries without URL come first.
    """
    ship_modules(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("path", "content")
    runs = save(files.mapInArrow(_index, ENTRY), "runs")
    dealt = runs.repartitionByRange("url_key", "captured", "page_id").sortWithinPartitions("archive", "position")
    return dealt.mapInArrow(_merged, ENTRY)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to web archives and read back, in order of their URLs.

    The pages have no capture time; their numbers, a second apart, stand in for it.
    """
    path = new_folder(spark, "archives")
    captured = F.timestamp_seconds(F.lit(1_735_689_600) + F.coalesce("page_id", F.lit(0)))
    write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), captured, path)
    return capture_index(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured")
