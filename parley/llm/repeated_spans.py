"""Removing passages that repeat across a corpus, by runs of consecutive sentences.

Each text is cut into sentences: at ``.``, ``!`` or ``?`` before white space and at line
ends. Sentences of more than 12 words are cut further after words that the words
themselves choose, so that a passage is cut alike wherever it stands. From every
sentence a run goes on until it has at least three sentences and 16 words; its hash
ignores spacing and the case of A-Z. All runs of the corpus are compared. The first
place of a run, by document id and position, keeps its text; sentences covered by any
later place go.

Runs repeated within one batch of rows are settled there, so a passage that a third of
all documents share sends one row per batch to the task that compares it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from parley.llm.rows import numbered, unused_name
from parley.llm.words import mix, portions, power_table, text_bytes, word_bounds, word_hashes
from parley.sessions import ship_modules

LONG_SENTENCE = 12
CUT_ONE_IN = 4
STOPS = np.isin(np.arange(256), list(b".!?"))


def sentence_runs(col: pa.Array, sentences: int, words: int) -> tuple[np.ndarray, ...]:
    """Text number, hash, first byte and end byte (up to the next word) of every run in a column of texts."""
    data, offsets = text_bytes(col)
    starts, ends, first = word_bounds(data, offsets)
    if not len(starts):
        return (np.zeros(0, np.int64),) * 4
    n = len(starts)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    hashes = word_hashes(data, starts, ends)
    lines = np.concatenate([[0], np.cumsum(data == 10, dtype=np.int32)])
    stop = STOPS[data[ends - 1]]
    stop[:-1] |= lines[starts[1:]] > lines[ends[:-1]]
    stop[first[1:][np.diff(first) > 0] - 1] = True

    last = np.flatnonzero(stop)
    length = np.diff(last, prepend=-1)
    chosen = mix(hashes * np.uint64(3) + np.roll(hashes, -1)) % np.uint64(CUT_ONE_IN) == 0
    stop |= chosen & (np.repeat(length, length) > LONG_SENTENCE)

    after = np.flatnonzero(stop) + 1
    begin = np.concatenate([[0], after[:-1]])
    unit = np.arange(len(begin))
    to = np.maximum(unit + sentences - 1, np.searchsorted(after, begin + words))
    inside = to < len(unit)
    inside[inside] = text[begin[to[inside]]] == text[begin[inside]]
    begin, end = begin[inside], after[to[inside]]

    place = np.arange(n) - first[text]
    up, down = power_table(int(place.max()) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * up[place], dtype=np.uint64)])
    run = mix((sums[end] - sums[begin]) * down[place[begin]] + (end - begin).astype(np.uint64))
    own = text[begin]
    upto = np.where(end < first[own + 1], starts[np.minimum(end, n - 1)], offsets[own + 1])
    return own, run.view(np.int64), starts[begin] - offsets[own], upto - offsets[own]


def _runs(batches: Iterator[pa.RecordBatch], sentences: int, words: int) -> Iterator[pa.RecordBatch]:
    """The runs of each batch: a null ``run`` marks those known to come later than another in the batch."""
    for batch in (p for b in batches for p in portions(b, b["text"])):
        own, run, begin, end = sentence_runs(batch["text"], sentences, words)
        row, ids = batch["row"].to_numpy(), batch["doc_id"]
        unknown = ids.is_null().to_numpy(zero_copy_only=False)
        ids = ids.fill_null(0).to_numpy()
        order = np.lexsort((begin, row[own], ids[own], unknown[own], run))
        later = np.zeros(len(run), bool)
        later[order[1:]] = run[order[1:]] == run[order[:-1]]
        yield pa.record_batch([row[own], pa.array(ids[own], mask=unknown[own]), pa.array(run, mask=later), begin.astype(np.int32), end.astype(np.int32)], ["row", "doc_id", "run", "start", "stop"])


@F.pandas_udf(StringType())
def _without(texts: pd.Series, spans: pd.Series) -> pd.Series:
    """The texts without the byte ranges given as alternating starts and ends."""

    def cut(text: str | None, ranges) -> str | None:
        if text is None:
            return None
        raw, out, at = text.encode(), [], 0
        for a, b in sorted(zip(ranges[::2], ranges[1::2], strict=True)):
            if a > at:
                out.append(raw[at:a])
            at = max(at, b)
        return b"".join([*out, raw[at:]]).decode().rstrip()

    return pd.Series([cut(t, r) for t, r in zip(texts, spans, strict=True)], dtype=object)


def remove_repeated_spans(docs: DataFrame, removed: str | None = None, sentences: int = 3, words: int = 16) -> DataFrame:
    """``docs`` with every row and column, ``text`` without passages that occur earlier in the corpus.

    ``removed`` names an additional column for the number of bytes taken out. Texts that repeat
    nothing stay as they are, as do null, empty and very short ones; a text that is a whole copy
    becomes empty. Of rows with the same id the first in the table comes first; null ids come last.
    ``docs`` needs ``doc_id`` and ``text``.
    """
    ship_modules(docs.sparkSession)
    row, cuts = unused_name(docs, "row"), unused_name(docs, "cuts")
    rows = numbered(docs, row)
    texts = rows.select(F.col(row).alias("row"), F.col("doc_id").cast("long"), F.col("text").cast("string"))
    runs = texts.mapInArrow(lambda b: _runs(b, sentences, words), "row long, doc_id long, run long, start int, stop int")
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "row", "start")
    same = Window.partitionBy("run", F.when(F.col("run").isNull(), F.col("row")))
    spans = runs.withColumn("first", F.min(place).over(same)).where(F.col("run").isNull() | (place != F.col("first")))
    spans = spans.groupBy(F.col("row").alias(row)).agg(F.flatten(F.collect_list(F.array("start", "stop"))).alias(cuts))
    both = rows.join(spans, row, "left")
    changed = F.col(cuts).isNotNull()
    text = F.when(changed, _without(F.when(changed, F.col("text")), F.when(changed, F.col(cuts)))).otherwise(F.col("text"))
    columns = [text.alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns]
    if removed:
        columns.append((F.octet_length("text") - F.octet_length(text)).cast("long").alias(removed))
    return both.select(*columns)


def documents_without_repeats(spark, tables_dir: str) -> DataFrame:
    """Every document, its text freed of passages that an earlier document or place has, and the bytes removed."""
    return remove_repeated_spans(spark.read.parquet(f"{tables_dir}/documents.parquet"), removed="removed_bytes")
