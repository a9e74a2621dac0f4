"""Fill-in-the-middle training texts: the middle of a text moved behind its end.

Each text is cut into prefix, middle and suffix between words. Two forms put a marker before
each part: ``psm`` (prefix, suffix, middle) and ``spm`` (suffix, prefix, middle); the rest of
the texts stay ``plain``. All draws come from a hash of the document id, so reruns agree.

No step needs a whole text in one piece. Texts are cut into chunks of whole words, keyed by
document and place in the output. A shuffle by document with a sort by place inside each
partition brings the chunks in order, and a task streams them into the digest of each output.
To restore the texts, the parts are told from the markers in that stream, the same partition is sorted
again by place in the original, and the chunks are streamed once more.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.llm.rows import numbered
from parley.llm.words import portions, text_bytes, word_bounds
from parley.sessions import ship_modules

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARKERS = (PREFIX, MIDDLE, SUFFIX)
"""In the order that their parts have in the original text."""
FORMS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
"""The parts in the order of the output: 0 prefix, 1 middle, 2 suffix."""
CHUNK = 1 << 13
"""Bytes after which a part goes on in another chunk, at the next end of a word."""

ABOUT = pa.struct([("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64())])
_ABOUT = "struct<doc_id:long,n:long,form:string,prefix_chars:long,middle_chars:long>"


def draws(seed: int, doc_id: Column) -> list[Column]:
    """Four numbers below 2 ** 32 for each document: the first groups of eight digits of a SHA-256 of seed and id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long").alias(f"h{i + 1}") for i in range(4)]


def word_ends(data: np.ndarray) -> np.ndarray:
    """Where each word of a text ends; white space belongs to the word after it, or is a last one at the end."""
    ends = word_bounds(data, np.array([0, len(data)]))[1]
    return np.append(ends, len(data)) if len(data) and (not len(ends) or ends[-1] < len(data)) else ends


def chunks(ends: np.ndarray, a: int, b: int, size: int) -> Iterator[tuple[int, int]]:
    """The bytes from ``a`` to ``b`` in chunks of about ``size``, each up to the end of a word."""
    while b - a > size:
        to = min(b, int(ends[np.searchsorted(ends, a + size)]))
        yield a, to
        a = to
    if b > a:
        yield a, b


def _cut(batches: Iterator[pa.RecordBatch], rate: int, spm_rate: int, size: int) -> Iterator[pa.RecordBatch]:
    """The chunks and markers of each output, numbered by ``place``; 0 is a row about the document."""
    for batch in (p for b in batches for p in portions(b, b["text"])):
        marked = pc.fill_null(pc.match_substring_regex(batch["text"], "<[PSM]>"), False).to_pylist()
        drawn = np.stack([batch[f"h{i}"].to_numpy() for i in range(1, 5)], 1).tolist()
        ids = batch["doc_id"].to_pylist()
        rows, places, pieces, about = [], [], [], []
        for i, (h1, h2, h3, h4) in enumerate(drawn):
            data, _ = text_bytes(batch["text"].slice(i, 1))
            ends = word_ends(data)
            n = len(ends)
            if not n or marked[i] or h3 % 100 >= rate:
                form, (x, y), out = "plain", (None, None), [data[a:b].tobytes() for a, b in chunks(ends, 0, len(data), size)]
            else:
                form = "spm" if h4 % 100 < spm_rate else "psm"
                first, last = sorted((h1 % (n + 1), h2 % (n + 1)))
                x, y = (int(ends[k - 1]) if k else 0 for k in (first, last))
                parts = [(0, x), (x, y), (y, len(data))]
                out = []
                for part in FORMS[form]:
                    out.append(MARKERS[part])
                    out += [data[a:b].tobytes() for a, b in chunks(ends, *parts[part], size)]
                x, y = (int(np.count_nonzero(data[a:b] & 0xC0 != 0x80)) for a, b in parts[:2])
            rows += [i] * (len(out) + 1)
            places += range(len(out) + 1)
            pieces += [None, *out]
            about += [(ids[i], n, form, x, y)] + [None] * len(out)
        names = [f.name for f in ABOUT]
        about = pa.array([t and dict(zip(names, t, strict=True)) for t in about], ABOUT)
        yield pa.record_batch([batch["row"].take(pa.array(rows)), pa.array(places, pa.int32()), pa.array(pieces, pa.binary()), about], ["row", "place", "piece", "about"])


def _digest_outputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The chunks of the originals, told by the markers before them, and after those of a text a row with its output's digest."""
    row, about, digest, part = None, None, None, 0

    def heads(done: list) -> pa.RecordBatch:
        rows, abouts, digests = zip(*done, strict=True) if done else ((), (), ())
        n = len(rows)
        return pa.record_batch(
            [pa.array(rows, pa.int64()), pa.repeat(pa.scalar(len(MARKERS), pa.int32()), n), pa.repeat(pa.scalar(0, pa.int32()), n), pa.nulls(n, pa.binary()), pa.array(abouts, ABOUT), pa.array(digests, pa.string())],
            ["row", "part", "place", "piece", "about", "output_sha256"],
        )

    for batch in batches:
        done, keep, parts = [], [], []
        about_at = batch["about"]
        for i, (r, piece) in enumerate(zip(batch["row"].to_pylist(), batch["piece"], strict=True)):
            if not piece.is_valid:  # a new document
                if row is not None:
                    done.append((row, about, digest.hexdigest()))
                row, about, digest, part = r, about_at[i].as_py(), hashlib.sha256(), 0
                continue
            data = piece.as_buffer()
            digest.update(data)
            if about["form"] != "plain" and data.size == len(PREFIX) and data.to_pybytes() in MARKERS:
                part = MARKERS.index(data.to_pybytes())
            else:
                keep.append(i)
                parts.append(part)
        kept = batch.take(pa.array(keep, pa.int64()))
        yield pa.record_batch([kept["row"], pa.array(parts, pa.int32()), kept["place"], kept["piece"], kept["about"], pa.nulls(len(keep), pa.string())], ["row", "part", "place", "piece", "about", "output_sha256"])
        yield heads(done)
    yield heads([(row, about, digest.hexdigest())] if row is not None else [])


def _digest_originals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each document with both digests."""
    digest = hashlib.sha256()
    for batch in batches:
        found, restored = [], []
        for i, piece in enumerate(batch["piece"]):
            if piece.is_valid:
                digest.update(piece.as_buffer())
            else:
                found.append(i)
                restored.append(digest.hexdigest())
                digest = hashlib.sha256()
        ended = batch.take(pa.array(found, pa.int64()))
        yield pa.record_batch([*ended["about"].flatten(), ended["output_sha256"], pa.array(restored, pa.string())], [*(f.name for f in ABOUT), "output_sha256", "restored_sha256"])


def _join_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each document with its output as text."""
    about, pieces = None, []

    def text() -> pa.RecordBatch:
        return pa.record_batch([*pa.array([about], ABOUT).flatten(), pa.array([b"".join(pieces).decode()])], [*(f.name for f in ABOUT), "text"])

    for batch in batches:
        for i, piece in enumerate(batch["piece"]):
            if piece.is_valid:
                pieces.append(piece.as_py())
                continue
            if about:
                yield text()
            about, pieces = batch["about"][i].as_py(), []
    if about:
        yield text()


def output_chunks(docs: DataFrame, seed: int = 42, rate: int = 50, spm_rate: int = 80, chunk: int = CHUNK) -> DataFrame:
    """The chunks of all outputs, each document's together and in order: ``row``, ``place``, ``piece``, ``about``.

    ``rate`` in a hundred texts are transformed, ``spm_rate`` in a hundred of those to ``spm``. Texts that are null,
    empty or hold a marker stay plain. Repeated rows are documents of their own with the same draws; a null id draws
    as an empty one. The row at place 0 has no piece but tells ``about`` the document. ``docs`` needs ``doc_id``
    and ``text``; other columns aren't read.
    """
    ship_modules(docs.sparkSession)
    rows = numbered(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")), "row")
    cut = rows.select("*", *draws(seed, F.col("doc_id"))).mapInArrow(lambda b: _cut(b, rate, spm_rate, chunk), f"row long, place int, piece binary, about {_ABOUT}")
    return cut.repartition("row").sortWithinPartitions("row", "place")


def transformed(docs: DataFrame, **how) -> DataFrame:
    """``docs`` as ``doc_id``, ``n`` (words), ``form``, ``prefix_chars``, ``middle_chars`` and the ``text`` to train on; see ``output_chunks``."""
    return output_chunks(docs, **how).mapInArrow(_join_chunks, "doc_id long, n long, form string, prefix_chars long, middle_chars long, text string")


def transformation_digests(docs: DataFrame, **how) -> DataFrame:
    """As ``transformed``, with digests of the output and of the text restored from it in place of the text."""
    chunks = output_chunks(docs, **how).mapInArrow(_digest_outputs, f"row long, part int, place int, piece binary, about {_ABOUT}, output_sha256 string")
    again = chunks.sortWithinPartitions("row", "part", "place")
    return again.mapInArrow(_digest_originals, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string")


def fill_in_middle_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its form, the length of its parts, and digests of the transformed and the restored text."""
    return transformation_digests(spark.read.parquet(f"{tables_dir}/documents.parquet"))
