"""Toxicity of whole texts, by a recurrent network that reads words and their characters.

Every word enters the network as three numbers: how strongly the word itself points to toxic
texts, and how strongly its character sequences do, at most and on average. A text is read in
windows of 64 words, each overlapping half of the next; all windows are scored and the worst
decides. A final step turns that into a probability that allows for the length of the text.

The model is learned in one task from at most ``SAMPLE`` labelled documents and is well under
ten megabytes. Strengths are counted on one half of them while the network learns on the other,
so it sees words as new texts show them.
"""

from __future__ import annotations

import pickle
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.llm.attention_net import forward, new_weights, sigmoid, train
from parley.llm.labelled import held_out_part, learned_from_sample
from parley.llm.words import BYTE_CODES, SPACE, portions, text_bytes, word_bounds, word_hashes
from parley.sessions import ship_modules

SAMPLE = 8_000
"""Most labelled documents that the model learns from."""
WINDOW, STRIDE = 64, 32
TABLE = 1 << 20
GRAM = 5
WINDOWS_AT_ONCE = 4096

Tables = tuple[np.ndarray, np.ndarray]
SMALL_CODES = (BYTE_CODES >> np.uint64(33)).astype(np.uint32)


def _grams(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Table slots of the ``GRAM`` bytes from each place on, and whether they lie in one word (or just before it)."""
    n = len(data)
    codes = np.concatenate([SMALL_CODES[data], np.zeros(GRAM, np.uint32)])
    codes[:n][SPACE[data]] = 0
    slot, whole = codes[:n].copy(), np.ones(n, bool)
    for i in range(1, GRAM):
        slot = slot * np.uint32(0x01000193) + codes[i : n + i]
        whole &= codes[i : n + i] != 0
    return (slot ^ (slot >> np.uint32(15))) & np.uint32(TABLE - 1), whole


def strengths(texts: pa.Array, labels: np.ndarray) -> Tables:
    """For each word and character sequence the log of how much more often toxic texts have it; 0 if rarely seen."""
    counts = np.zeros((2, 2, TABLE), np.float32)
    for i, text in enumerate(texts):
        data, offsets = text_bytes(pa.array([text.as_py()], pa.string()))
        starts, ends, _ = word_bounds(data, offsets)
        slot, whole = _grams(data)
        counts[0, labels[i], np.unique(word_hashes(data, starts, ends) & np.uint64(TABLE - 1)).astype(np.int64)] += 1
        counts[1, labels[i], np.unique(slot[whole])] += 1
    total = np.bincount(labels, minlength=2) + 2
    out = np.log((counts[:, 1] + 0.5) / total[1]) - np.log((counts[:, 0] + 0.5) / total[0])
    out[counts.sum(1) < 3] = 0
    return tuple(np.clip(out, -4, 4).astype(np.float32))


def word_inputs(data: np.ndarray, offsets: np.ndarray, tables: Tables) -> tuple[np.ndarray, np.ndarray]:
    """The three numbers of every word, and the number of each text's first word."""
    starts, ends, first = word_bounds(data, offsets)
    out = np.zeros((3, len(starts)), np.float32)
    if len(starts):
        slot, whole = _grams(data)
        points = np.where(whole, tables[1][slot], np.float32(0))
        begin = np.maximum(starts - 1, 0)
        begin[1:] = np.maximum(begin[1:], begin[:-1] + 1)
        out[0] = tables[0][(word_hashes(data, starts, ends) & np.uint64(TABLE - 1)).astype(np.int64)]
        out[1] = np.maximum.reduceat(points, begin)
        out[2] = np.add.reduceat(points, begin) / (ends - starts + 1)
    return out, first


def windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text and first word of every window, and the word after the text's last. An empty text has one empty window."""
    n = np.diff(first)
    count = np.maximum(1, -(-(n - (WINDOW - STRIDE)) // STRIDE))
    text = np.repeat(np.arange(len(n)), count)
    begin = first[text] + STRIDE * (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count))
    return text, begin, first[text + 1]


def window_values(inputs: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The input of the network for some windows, and which of its steps hold a word."""
    at = begin + np.arange(WINDOW)[:, None]
    there = at < end
    values = np.concatenate([inputs, np.zeros((3, 1), np.float32)], 1)[:, np.where(there, at, inputs.shape[1])]
    there[0] = True
    return np.ascontiguousarray(values.transpose(1, 0, 2)), there


@dataclass
class Model:
    tables: Tables
    weights: dict[str, np.ndarray]
    final: np.ndarray

    def worst(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The highest logit among all windows of each text, and how many windows it has."""
        worst, number = [np.zeros(0)], [np.zeros(0)]
        for part in portions(texts, texts):
            inputs, first = word_inputs(*text_bytes(part), self.tables)
            text, begin, end = windows(first)
            logit = np.concatenate([forward(self.weights, *window_values(inputs, begin[i : i + WINDOWS_AT_ONCE], end[i : i + WINDOWS_AT_ONCE])) for i in range(0, len(text), WINDOWS_AT_ONCE)])
            edges = np.searchsorted(text, np.arange(len(part)))
            worst.append(np.maximum.reduceat(logit, edges))
            number.append(np.diff(edges, append=len(text)))
        return np.concatenate(worst), np.concatenate(number)

    def score(self, texts: pa.Array) -> np.ndarray:
        worst, number = self.worst(texts)
        return sigmoid(self.final @ _final_inputs(worst, number))


def _final_inputs(worst: np.ndarray, number: np.ndarray) -> np.ndarray:
    return np.stack([worst / 4, np.log(np.maximum(number, 1)) / 4, np.ones(len(worst))])


def _logistic(x: np.ndarray, y: np.ndarray, steps: int = 30) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method with a slight penalty."""
    w = np.zeros(len(x))
    for _ in range(steps):
        p = sigmoid(w @ x)
        w -= np.linalg.solve((x * (p * (1 - p) + 1e-6)) @ x.T + 1e-1 * np.eye(len(x)), x @ (p - y) + 1e-1 * w)
    return w


def telling_windows(texts: pa.Array, labels: np.ndarray, tables: Tables) -> list[np.ndarray]:
    """Windows to learn from, as ``window_values`` gives them, with their labels: the strongest of each text and every seventh of the others."""
    found, seen, done = [], 0, 0
    for part in portions(texts, texts):
        y = labels[done : done + len(part)]
        inputs, first = word_inputs(*text_bytes(part), tables)
        text, begin, end = windows(first)
        sums = np.concatenate([[0], np.cumsum(np.maximum(inputs, 0).sum(0))])
        weight = sums[np.minimum(begin + WINDOW, end)] - sums[np.minimum(begin, end)]
        order = np.lexsort((-weight, text))
        top = np.ones(len(order), bool)
        top[1:] = text[order[1:]] != text[order[:-1]]
        pick = np.concatenate([order[top], np.flatnonzero((y[text] == 0) & ((seen + np.arange(len(text))) % 7 == 0))])
        found.append((*window_values(inputs, begin[pick], end[pick]), y[text[pick]]))
        done, seen = done + len(part), seen + len(text)
    return [np.concatenate(c, -1) for c in zip(*found, strict=True)]


def learn(texts: pa.Array, labels: np.ndarray) -> Model:
    """A model from labelled texts (1: toxic). With one label only, or none, it gives every text the same score, below one half."""
    labels = np.asarray(labels, np.int64)
    if len(np.unique(labels)) < 2:
        return Model((np.zeros(TABLE, np.float32),) * 2, new_weights(3), np.array([0.0, 0.0, -1.0]))
    half = np.arange(len(labels)) % 2
    for v in (0, 1):  # each half gets its part of either label
        half[labels == v] = np.arange((labels == v).sum()) % 2
    folds = []
    for side in (0, 1):
        tables = strengths(texts.filter(pa.array(half != side)), labels[half != side])
        own, y = texts.filter(pa.array(half == side)), labels[half == side]
        folds.append((*telling_windows(own, y, tables), tables, own, y))
    x, there, y = (np.concatenate([f[i] for f in folds], -1) for i in range(3))
    weights = train(x, there, y)
    tried = [Model(f[3], weights, np.zeros(3)).worst(f[4]) for f in folds]
    final = _logistic(_final_inputs(*(np.concatenate(t) for t in zip(*tried, strict=True))), np.concatenate([f[5] for f in folds]))
    return Model(strengths(texts, labels), weights, final)


def _pack(model: Model) -> bytes:
    return zlib.compress(pickle.dumps((model.tables, model.weights, model.final)), 1)


def toxicity_model(docs: DataFrame, labels: DataFrame, held_out: Column, sample: int = SAMPLE) -> bytes:
    """A packed model. Learns from ``labels`` (``doc_id``, ``toxic``; other values than 0 and 1 are left out) outside ``held_out``."""
    ship_modules(docs.sparkSession)
    return learned_from_sample(docs, labels, "toxic", held_out, sample, lambda texts, y: _pack(learn(texts, y)))


def toxicity_function(spark: SparkSession, model: bytes):
    """A column function from text to its toxicity (0 to 1) by a packed model; null and empty texts get the score of no words."""
    ship_modules(spark)
    sent = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(Model(*pickle.loads(zlib.decompress(sent.value))).score(texts), pa.float64())

    return toxicity


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document by a model that has not seen the labels of a fifth of them."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "labels"))
    held_out = held_out_part(5, 0)
    toxicity = toxicity_function(spark, toxicity_model(docs, labels, held_out))
    scores = docs.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text").cast("string")).alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text is more likely toxic than not. Without labels of both kinds all rows stay."""
    toxicity = toxicity_function(docs.sparkSession, toxicity_model(docs, labels, held_out_part(5, 0)))
    return docs.where(toxicity(F.col("text").cast("string")) < 0.5)
