"""Exact top-k search by inner product, in tiles.

Queries are taken in groups of bounded size and sent to all tasks. A task multiplies a group
with the vectors of its shard, tile by tile, keeps the best of each tile for every query and
merges them into its own list. The lists of all tasks are then merged along a tree, a few at a
time, so that no task gets the lists of a query from the whole cluster.

Vectors are turned into whole numbers first, so scores are exact and the same on any machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parley.llm.scratch import save
from parley.sessions import ship_modules

GROUP_BYTES = 16 << 20
"""Size of a group of queries that is sent to all tasks."""
TILE = 2048
MERGED_AT_ONCE = 16


def whole_vectors(vectors: DataFrame, factor: int = 256) -> DataFrame:
    """``row``, ``vec_id``, ``v``: every component times ``factor``, rounded down.

    Leaves out vectors that are null or empty or have a component that is null, infinite or not a number.
    """
    x = F.transform("embedding", lambda c: c.cast("double"))
    whole = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = vectors.select(F.monotonically_increasing_id().alias("row"), "vec_id", x.alias("x")).where(F.col("vec_id").isNotNull() & (F.size("x") > 0) & whole)
    return rows.select("row", "vec_id", F.transform("x", lambda c: F.floor(c * factor)).alias("v"))


def products(q: np.ndarray, v: np.ndarray) -> np.ndarray:
    """All inner products of the rows of two integer matrices, exact as long as they fit in 64 bits."""
    most = float(np.abs(q).max(initial=0)) * float(np.abs(v).max(initial=0)) * q.shape[1]
    if most < 2**53:
        return (q.astype(np.float64) @ v.astype(np.float64).T).astype(np.int64)
    return q @ v.T


def best(query: np.ndarray, score: np.ndarray, vec_id: np.ndarray, row: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` best entries of every query: higher scores first, then smaller ids."""
    order = np.lexsort((row, vec_id, -score, query))
    new = np.ones(len(order), bool)
    new[1:] = query[order[1:]] != query[order[:-1]]
    begin = np.flatnonzero(new)
    place = np.arange(len(order)) - np.repeat(begin, np.diff(begin, append=len(order)))
    kept = order[place < k]
    return query[kept], score[kept], vec_id[kept], row[kept]


def _search(batches: Iterator[pa.RecordBatch], groups: dict[int, tuple[np.ndarray, np.ndarray]], k: int) -> Iterator[pa.RecordBatch]:
    """The best vectors of this task for each query (by its row). ``groups``: rows and vectors of the queries, by length."""
    top = tuple(np.zeros(0, np.int64) for _ in range(4))
    for batch in batches:
        sizes = np.diff(batch["v"].offsets.to_numpy())
        for size in np.unique(sizes):
            if size not in groups:
                continue
            q_row, q = groups[size]
            part = batch.filter(pa.array(sizes == size))
            rows, ids = part["row"].to_numpy(), part["vec_id"].to_numpy()
            v = part["v"].flatten().to_numpy().reshape(-1, size)
            for at in range(0, len(rows), TILE):
                r, i = rows[at : at + TILE], ids[at : at + TILE]
                for a in range(0, len(q), TILE):
                    s = products(q[a : a + TILE], v[at : at + TILE])
                    s[q_row[a : a + TILE, None] == r] = np.iinfo(np.int64).min
                    edge = np.partition(s, -k, axis=1)[:, -k, None] if s.shape[1] > k else np.iinfo(np.int64).min
                    x, y = np.nonzero((s >= edge) & (s > np.iinfo(np.int64).min))
                    tile = best(q_row[a + x], s[x, y], i[y], r[y], k)
                    top = tuple(np.concatenate(c) for c in zip(top, tile, strict=True))
                top = best(*top, k)
    yield pa.record_batch([*top, np.full(len(top[0]), TaskContext.get().partitionId())], ["query", "score", "vec_id", "row", "list"])


def nearest(vectors: DataFrame, is_query, k: int = 5) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score``: for each vector where ``is_query`` holds the ``k`` best others.

    ``vectors`` has ``vec_id`` and ``embedding``; see ``whole_vectors`` for those left out. Ties go to
    the smaller id. A vector is never its own neighbour, but another row with its id can be. Only
    vectors of the same length are compared. A query without any other vector has no rows.
    """
    spark = vectors.sparkSession
    ship_modules(spark)
    rows = save(whole_vectors(vectors), "vectors")
    queries = rows.where(is_query)
    found = queries.agg(F.sum(F.size("v")).alias("numbers")).first()["numbers"] or 0
    groups = -(-found * 8 // GROUP_BYTES)
    schema = "query long, score long, vec_id long, row long, list int"
    lists = spark.createDataFrame([], schema)
    for g in range(groups):
        own = queries.where(F.pmod(F.xxhash64("row"), F.lit(groups)) == g).select("row", "v").toPandas()
        sizes = own["v"].map(len)
        sent = spark.sparkContext.broadcast({int(n): (own["row"][sizes == n].to_numpy(np.int64), np.array(own["v"][sizes == n].tolist(), np.int64)) for n in sizes.unique()})
        part = rows.mapInArrow(lambda b, sent=sent: _search(b, sent.value, k), "query long, score long, vec_id long, row long, list long").withColumn("list", F.col("list").cast("int"))
        lists = lists.unionByName(save(part, "lists"))
    width = rows.rdd.getNumPartitions()
    while True:
        width = -(-width // MERGED_AT_ONCE)
        lists = lists.withColumn("list", F.floor(F.col("list") / MERGED_AT_ONCE).cast("int"))
        order = Window.partitionBy("query", "list").orderBy(F.desc("score"), "vec_id", "row")
        lists = lists.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        if width <= 1:
            break
        lists = lists.drop("rank")
    names = queries.select(F.col("row").alias("query"), F.col("vec_id").alias("query_id"))
    return lists.join(names, "query").select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding, searched among all."""
    return nearest(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
