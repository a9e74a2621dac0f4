"""Labelled documents for learning and for measuring what was learned."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _sample(docs: DataFrame, labels: DataFrame, label: str, held_out: Column, sample: int) -> DataFrame:
    known = labels.where(F.col(label).isin(0, 1) & ~held_out).select("doc_id", F.col(label).cast("int").alias("y")).dropDuplicates(["doc_id"])
    drawn = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    return drawn.join(docs.select("doc_id", F.col("text").cast("string")), "doc_id").select("text", "y", F.xxhash64("doc_id").alias("place"))


def learned_from_sample(docs: DataFrame, labels: DataFrame, label: str, held_out: Column, sample: int, learn: Callable[[pa.Array, np.ndarray], bytes]) -> bytes:
    """What ``learn`` makes of at most ``sample`` labelled texts outside ``held_out``, drawn by a hash of the document id.

    It runs in a task; only its result comes to the driver.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(batches)
        texts = pa.concat_arrays([pa.array([], pa.string()), *(b["text"].cast(pa.string()) for b in parts)])
        y = np.concatenate([np.zeros(0, np.int64), *(b["y"].to_numpy() for b in parts)])
        parts.clear()
        yield pa.record_batch([pa.array([learn(texts, y)], pa.binary())], ["model"])

    rows = _sample(docs, labels, label, held_out, sample).repartition(1).sortWithinPartitions("place", "text")
    found = rows.mapInArrow(run, "model binary").first()
    return bytes(found["model"]) if found else learn(pa.array([], pa.string()), np.zeros(0, np.int64))


def held_out_part(parts: int, part: int) -> Column:
    """A fixed part of all documents, for measuring a model on labels it hasn't seen."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))
