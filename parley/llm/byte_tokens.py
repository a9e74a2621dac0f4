"""Byte-level BPE tokens of whole texts, and their way back to bytes.

A text is first split into pieces by a pattern, then each piece is encoded alone. The text is
split in overlapping chunks of about a thousand characters: a chunk may begin inside a piece, but
the pattern only looks ahead, so from the first place where the pieces of two chunks begin
together they agree for good. There the chunks are stitched, and the result equals that of
splitting the text in one go. Chunks of very long texts are split side by side.
"""

from __future__ import annotations

import base64
import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.llm.words import portions
from parley.sessions import ship_modules

# The split pattern that belongs to the rank files of the byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LOOKS_AHEAD = 3
"""Characters beyond a piece that can still change where it ends."""
CHUNK = 1 << 10
OVERLAP = 1 << 6
AT_ONCE = 1 << 10
"""Chunks of one text that are split side by side."""
KNOWN_PIECES = 50_000

_split = regex.compile(PATTERN)


def _meet(left: list[str], right: list[str], end: int, begin: int, sure: int) -> tuple[int, int] | None:
    """The first place where pieces of both chunks begin, as the number of pieces of ``left`` before it and of ``right`` to skip.

    ``left`` ends at ``end``, ``right`` begins at ``begin``; only places up to ``sure`` count.
    """
    begins, at = {}, end
    for i in range(len(left) - 1, -1, -1):
        at -= len(left[i])
        if at < begin:
            break
        if at <= sure:
            begins[at] = i
    at = begin
    for j, piece in enumerate(right):
        if at in begins:
            return begins[at], j
        at += len(piece)
        if at > sure:
            return None
    return None


def pieces(text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> list[str]:
    """The pieces of ``text``, in order; joined they give the text."""
    n = len(text)
    if n <= chunk + overlap:
        return _split.findall(text)

    def part(s: int) -> list[str]:
        return _split.findall(text, s, min(n, s + chunk + overlap), concurrent=n > AT_ONCE * chunk)

    starts = range(chunk, n, chunk)
    with ThreadPoolExecutor(2) if n > AT_ONCE * chunk else nullcontext() as pool:
        out, end = part(0), chunk + overlap
        for a in range(0, len(starts), AT_ONCE):
            some = starts[a : a + AT_ONCE]
            for s, right in zip(some, pool.map(part, some) if pool else map(part, some), strict=True):
                upto = min(n, s + chunk + overlap)
                if upto <= end:
                    continue
                sure = end - LOOKS_AHEAD
                if met := _meet(out, right, end, s, sure):
                    out[met[0] :] = right[met[1] :]
                    end = upto
                    continue
                while end > sure:  # a piece longer than the overlap: split on from the last sure place, twice as far
                    end -= len(out.pop())
                upto = min(n, 2 * upto - end)
                out += _split.findall(text, end, upto)
                end = upto
    return out


class Vocabulary:
    """A byte-level BPE vocabulary, from the lines of a rank file (token in base 64, rank)."""

    def __init__(self, lines: bytes):
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines.splitlines())}
        self.encoding = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.known: dict[str, list[int]] = {}
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all ``texts``, one after the other, and where those of each text end. Each different piece is looked up once."""
        split = [pieces(t or "") for t in texts.to_pylist()]
        found = pa.array([p for some in split for p in some], pa.string()).dictionary_encode()
        parts, known = [], self.known
        for p in found.dictionary.to_pylist():
            ids = known.get(p)
            if ids is None:
                if len(known) >= KNOWN_PIECES:
                    known.clear()
                ids = known[p] = self.encoding.encode_ordinary(p)
            parts.append(ids)
        lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        table = np.fromiter(chain.from_iterable(parts), np.int32, lengths.sum())
        which = found.indices.to_numpy()
        n, begins = lengths[which], (np.cumsum(lengths) - lengths)[which]
        upto = np.concatenate([[0], np.cumsum(n)])
        ids = table[np.arange(upto[-1]) + np.repeat(begins - upto[:-1], n)]
        return ids, upto[np.cumsum([len(some) for some in split], dtype=np.int64)]

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of all tokens, one after the other."""
        n = self.lengths[ids]
        return self.bytes[np.arange(n.sum()) + np.repeat(self.begins[ids] - (np.cumsum(n) - n), n)]


_loaded: dict[int, Vocabulary] = {}


def _vocabulary(lines: bytes) -> Vocabulary:
    """The vocabulary of a rank file, built once in each task."""
    if hash(lines) not in _loaded:
        _loaded[hash(lines)] = Vocabulary(lines)
    return _loaded[hash(lines)]


def token_functions(spark: SparkSession, rank_file: str):
    """Two column functions: text to ``array<int>`` token ids, and token ids to binary.

    A null text has no tokens, like an empty one; null ids give empty bytes. ``rank_file`` is read
    here and sent to the tasks (a vocabulary has about a megabyte).
    """
    ship_modules(spark)
    with open(rank_file, "rb") as f:
        lines = spark.sparkContext.broadcast(f.read())

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        ids, ends = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
        for part in portions(texts, texts):
            some, upto = _vocabulary(lines.value).encode(part)
            ids.append(some)
            ends.append(upto + ends[-1][-1])
        return pa.ListArray.from_arrays(pa.array(np.concatenate(ends), pa.int32()), np.concatenate(ids))

    @F.arrow_udf("binary")
    def decode(tokens: pa.Array) -> pa.Array:
        vocabulary = _vocabulary(lines.value)
        return pa.array([vocabulary.decode(np.asarray(t.values, np.int64)).tobytes() if t.is_valid else b"" for t in tokens], pa.binary())

    return encode, decode


def rank_file() -> str:
    """The multilingual vocabulary in the folder of public tokenizers."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def encoded(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id``, ``tokens`` and ``n_tokens`` of every row of ``docs``."""
    encode, _ = token_functions(docs.sparkSession, path or rank_file())
    return docs.select("doc_id", encode(F.col("text").cast("string")).alias("tokens")).withColumn("n_tokens", F.size("tokens").cast("long"))


def _sha256_of_ids(tokens: str) -> Column:
    return F.sha2(F.array_join(F.col(tokens).cast("array<string>"), ",").cast("binary"), 256)


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded again: number of tokens and digests of the ids and of the decoded bytes."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    _, decode = token_functions(spark, rank_file())
    both = encoded(docs).withColumn("decoded", decode("tokens"))
    return both.select("doc_id", "n_tokens", _sha256_of_ids("tokens").alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
