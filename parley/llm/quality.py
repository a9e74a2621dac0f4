"""Quality of texts by pairwise ranking.

A Bradley-Terry model gives every text a strength, a weighted sum of its features, such that
the chance of a good text to win against a bad one is the logistic function of the difference
of their strengths. The weights are learned from all pairs of a good and a bad text, in time
that grows with the texts alone: what a text adds depends only on how the strengths of the other
label are spread, and that is counted first, in ``STEPS`` steps. The strength below which the
share of bad texts lies becomes the threshold, where the score is 0.5.

Features describe how a text is written, not what it says: shares of letters, capitals, digits
and every ASCII sign, word lengths, line lengths and how often words repeat.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.llm.attention_net import sigmoid
from parley.llm.labelled import held_out_part
from parley.llm.scratch import save
from parley.llm.words import portions, text_bytes, word_bounds, word_hashes
from parley.sessions import ship_modules

PAIRS = 60_000
"""The weight of all pairs together, against the penalty for large weights."""
STEPS, FINE_STEPS = 128, 20_000
"""Steps between the strengths -WIDEST and WIDEST: for the weights, and for the threshold."""
WIDEST = 16.0

CLASSES = np.zeros(256, np.int64)
CLASSES[ord("a") : ord("z") + 1] = 1
CLASSES[ord("A") : ord("Z") + 1] = 2
CLASSES[ord("0") : ord("9") + 1] = 3
CLASSES[128:] = 4
CLASSES[[32, 9, 10, 13]] = [5, 6, 7, 7]
SIGNS = [c for c in range(33, 127) if not chr(c).isalnum()]
CLASSES[SIGNS] = np.arange(8, 8 + len(SIGNS))
N_CLASSES = 8 + len(SIGNS)


def _features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    n = len(offsets) - 1
    size = np.diff(offsets)
    own = np.repeat(np.arange(n), size)
    shares = np.bincount(own * N_CLASSES + CLASSES[data], minlength=n * N_CLASSES).reshape(n, N_CLASSES) / np.maximum(size, 1)[:, None]
    starts, ends, first = word_bounds(data, offsets)
    words = np.diff(first)
    text = np.repeat(np.arange(n, dtype=np.uint64), words)
    order = np.sort((word_hashes(data, starts, ends) & np.uint64((1 << 40) - 1)) | (text << np.uint64(40)))
    new = np.ones(len(order), bool)
    new[1:] = order[1:] != order[:-1]
    distinct = np.bincount((order[new] >> np.uint64(40)).astype(np.int64), minlength=n)
    some = np.maximum(words, 1)
    length = np.bincount(text.astype(np.int64), ends - starts, n) / some
    more = np.stack([np.log1p(words), distinct / some, np.log1p(distinct) / np.log(words + 2), length / 10], 1)
    f = np.concatenate([np.sqrt(shares), more], 1)
    return np.concatenate([f, f * f], 1)


def features(texts: pa.Array) -> np.ndarray:
    """A row of features for each text; null counts as empty."""
    parts = [_features(*text_bytes(p)) for p in portions(texts, texts)]
    return np.concatenate([np.zeros((0, 2 * (N_CLASSES + 4))), *parts])


@dataclass
class Ranking:
    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float

    def inputs(self, f: np.ndarray) -> np.ndarray:
        return np.clip((f - self.center) / self.scale, -8, 8)

    def strength(self, f: np.ndarray) -> np.ndarray:
        return self.inputs(f) @ self.weights

    def score(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(self.strength(features(texts)) - self.threshold)


Part = Callable[[np.ndarray, np.ndarray], np.ndarray]
"""Numbers from the features and labels of some texts, to be added up over all texts."""


def _steps(strength: np.ndarray, steps: int) -> np.ndarray:
    return np.clip((strength + WIDEST) * (steps / (2 * WIDEST)), 0, steps - 1).astype(np.int64)


def fit(total: Callable[[Part], np.ndarray]) -> Ranking:
    """A ranking from labelled texts (1: good); ``total`` adds up a part over all of them.

    Without texts of both labels all strengths are equal.
    """
    width = 2 * (N_CLASSES + 4)
    sums = total(lambda f, y: np.concatenate([[np.sum(y == 0), np.sum(y == 1)], f.sum(0), (f * f).sum(0)]))
    bad, good = sums[:2]
    n = max(bad + good, 1)
    center = sums[2 : 2 + width] / n
    scale = np.sqrt(np.maximum(sums[2 + width :] / n - center**2, 0)) + 1e-3
    ranking = Ranking(center, scale, np.zeros(width), 0.0)
    if not (good and bad):
        ranking.threshold = float(bad > 0) - float(good > 0)
        return ranking

    def spread(f: np.ndarray, y: np.ndarray) -> np.ndarray:
        """By label and step: number of texts, sum of their strengths and of their features."""
        z = ranking.inputs(f)
        strength = z @ ranking.weights
        rows = np.concatenate([np.ones((len(z), 1)), strength[:, None], z], 1)
        out = np.zeros((2 * STEPS, width + 2))
        np.add.at(out, y * STEPS + _steps(strength, STEPS), rows)
        return out

    for _ in range(12):  # Newton's method; the penalty keeps separable texts finite
        both = total(spread).reshape(2, STEPS, width + 2)
        count, strength, z = both[..., 0], both[..., 1] / np.maximum(both[..., 0], 1), both[..., 2:]
        wins = sigmoid(strength[1][:, None] - strength[0])
        unsure = wins * (1 - wins)
        by_step = np.concatenate([unsure.T @ count[1], unsure @ count[0]])

        def squares(f: np.ndarray, y: np.ndarray) -> np.ndarray:
            z = ranking.inputs(f)
            return (z * by_step[y * STEPS + _steps(z @ ranking.weights, STEPS)][:, None]).T @ z

        across = z[1].T @ unsure @ z[0]
        curve = (total(squares) - across - across.T) * (PAIRS / (good * bad))
        slope = (z[1].T @ ((1 - wins) @ count[0]) - z[0].T @ ((1 - wins).T @ count[1])) * (PAIRS / (good * bad))
        step = np.linalg.solve(curve + 20 * np.eye(width), slope - 20 * ranking.weights)
        ranking.weights = ranking.weights + step
        if np.abs(step).max() < 1e-3:
            break
    below = np.cumsum(total(lambda f, y: np.bincount(_steps(ranking.strength(f), FINE_STEPS), minlength=FINE_STEPS).astype(float)))
    last_bad, first_good = np.searchsorted(below, [bad, bad + 1])
    ranking.threshold = float((last_bad + first_good + 1) * (WIDEST / FINE_STEPS) - WIDEST)
    return ranking


def learn(texts: pa.Array, labels: np.ndarray) -> Ranking:
    """A ranking from labelled texts (1: good) that fit in memory."""
    f, y = features(texts), np.asarray(labels, np.int64)
    return fit(lambda part: part(f, y))


def _matrix(column: pa.Array) -> np.ndarray:
    """The stored features of some texts, with their squares."""
    f = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), N_CLASSES + 4)
    return np.concatenate([f, f * f], 1)


def learn_from(rows: DataFrame) -> Ranking:
    """A ranking from all ``rows`` (``features``, ``y``). Tasks add up their rows; only sums come to the driver."""
    ship_modules(rows.sparkSession)

    def total(part: Part) -> np.ndarray:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = None
            for b in batches:
                more = part(_matrix(b["features"]), b["y"].to_numpy().astype(np.int64))
                found = more if found is None else found + more
            if found is not None:
                yield pa.record_batch([pa.array([found.tobytes()], pa.binary())], ["sums"])

        none = part(np.zeros((0, 2 * (N_CLASSES + 4))), np.zeros(0, np.int64))
        for r in rows.mapInArrow(run, "sums binary").collect():
            none = none + np.frombuffer(r.sums).reshape(none.shape)
        return none

    return fit(total)


def quality_function(spark: SparkSession, ranking: Ranking):
    """A column function from text to its quality (0 to 1)."""
    ship_modules(spark)
    sent = spark.sparkContext.broadcast((ranking.center, ranking.scale, ranking.weights, ranking.threshold))

    @F.arrow_udf("double")
    def quality(texts: pa.Array) -> pa.Array:
        return pa.array(Ranking(*sent.value).score(texts), pa.float64())

    return quality


def labelled_features(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``features`` and label ``y`` of every labelled document, stored, as learning reads them many times."""
    ship_modules(docs.sparkSession)

    @F.arrow_udf("array<float>")
    def described(texts: pa.Array) -> pa.Array:
        f = features(texts)[:, : N_CLASSES + 4].astype(np.float32)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(f) + 1) * f.shape[1], pa.int32()), pa.array(f.ravel()))

    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("int").alias("y")).dropDuplicates(["doc_id"])
    found = docs.select("doc_id", described(F.col("text").cast("string")).alias("features"))
    return save(found.join(known, "doc_id").select("features", "y"), "quality")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document by a ranking that has not seen the labels of a third of them."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "labels"))
    held_out = held_out_part(3, 1)
    quality = quality_function(spark, learn_from(labelled_features(docs.where(~held_out), labels)))
    scores = docs.select("doc_id", held_out.alias("held_out"), quality(F.col("text").cast("string")).alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
