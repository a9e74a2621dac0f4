"""Mixing sources to target weights by Pareto order sampling.

Every source has a target number of words. Each of its documents is first taken as many
whole times as all of them fit in the target; these copies are certain. The rest is a
sample of fixed size, in words: documents are ranked by the odds of a random number
divided by the odds of their inclusion, and taken from the lowest rank on until the
target is met; a document that doesn't fit is passed over. The odds of a document grow with its words: one of average length has
the share of words that its source still has to give as its chance. The random number depends on the document id only, so reruns agree.

No source is ever sorted in one place: words are added up by 4,096 rank intervals per
source, and only the documents of the interval where the target lies are put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parley.llm.rows import numbered, unused_name
from parley.llm.scratch import save

WEIGHTS = (3, 1, 2)
INTERVALS = 4096


def fill_targets(sizes: list[int], weights: list[int], total: float, most: float) -> list[float]:
    """``total`` shared by weight, where no share exceeds ``most`` times its size and the excess is shared again."""
    targets, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    while open_:
        unit = max(0.0, total) / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] >= most * sizes[i]}
        for i in full or open_:
            targets[i] = most * sizes[i] if full else unit * weights[i]
            total -= targets[i]
        open_ -= full or open_
    return targets


def _go_on(chosen: DataFrame) -> DataFrame:
    """``chosen`` with the documents further down the ranking that still fit when larger ones are passed over.

    Each step goes down to the first document that no longer fits. A few rows per source pass through the driver.
    """
    spark, steps = chosen.sparkSession, []
    got = F.sum(F.when(F.col("chosen"), F.col("size")).otherwise(0))
    gaps = [(r[0], r[1], -1.0, 0) for r in chosen.groupBy("name", "part").agg(got.alias("got")).selectExpr("name", "part - got").collect() if r[1] >= 1]
    rest = chosen.where("not chosen and size > 0").withColumn("interval", F.floor(F.col("rank") / (1 + F.col("rank")) * INTERVALS))
    while gaps:
        now = spark.createDataFrame(gaps, "of string, gap double, rank0 double, row0 long")
        fits = rest.join(F.broadcast(now), F.col("name").eqNullSafe(F.col("of"))).where("size <= gap and (rank > rank0 or rank = rank0 and row > row0)")
        sums = fits.groupBy("of", "gap", "interval").agg(F.sum("size").alias("words"))
        sums = sums.withColumn("upto", F.sum("words").over(Window.partitionBy("of").orderBy("interval")))
        edges = sums.where("upto > gap and upto - words <= gap").selectExpr("of as at", "interval as edge", "gap - upto + words as left")
        inside = fits.join(F.broadcast(edges), F.col("of").eqNullSafe(F.col("at")) & (F.col("interval") == F.col("edge")))
        inside = inside.withColumn("upto", F.sum("size").over(Window.partitionBy("of").orderBy("rank", "row")))
        stops = inside.where("upto > left").groupBy("of").agg(F.min(F.struct("rank", "row")).alias("stop"), F.max(F.col("left")).alias("left"), F.min(F.col("upto") - F.col("size")).alias("before"))
        found = {r["of"]: (r["left"] - r["before"], *r["stop"]) for r in stops.collect()}
        steps += [(*g, *found.get(g[0], (0.0, float("inf"), 0))[1:]) for g in gaps]
        gaps = [(of, *f) for of, f in found.items() if f[0] >= 1]
    taken = spark.createDataFrame(steps, "of string, gap double, rank0 double, row0 long, rank1 double, row1 long").withColumn("more", F.lit(True))
    here = F.expr("size between 1 and gap and not chosen and (rank > rank0 or rank = rank0 and row > row0) and (rank < rank1 or rank = rank1 and row < row1)")
    both = chosen.join(F.broadcast(taken), F.col("name").eqNullSafe(F.col("of")) & here, "left")
    return both.withColumn("chosen", F.col("chosen") | F.coalesce("more", F.lit(False))).select(*chosen.columns)


def mix_plan(docs: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """How often each document goes into the mix.

    Returns ``row``, ``doc_id``, ``size`` (words), ``source_size``, ``target`` (words wanted of its source)
    and ``copies``. The mix holds ``share`` times the words of ``docs``; sources, in code point order
    with null last, weigh 3, 1, 2, repeating; none gives more than ``most`` times its words, so no
    document is taken more than ``ceil(most)`` times. A null text has no words. ``docs`` needs ``doc_id``,
    ``text`` and ``source``. One row per source passes through the driver.
    """
    return _plan(numbered(docs.select("doc_id", "text", "source"), "row"), share, most)


def _plan(docs: DataFrame, share: float, most: float = 2.0) -> DataFrame:
    """``mix_plan`` of numbered documents: ``row``, ``doc_id``, ``text``, ``source``."""
    spark = docs.sparkSession
    chance = (F.shiftrightunsigned(F.xxhash64("doc_id"), 11) + 0.5) / F.lit(float(1 << 53))
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    rows = save(docs.select("row", "doc_id", F.col("source").cast("string"), size.alias("size"), chance.alias("u")), "sizes")

    found = rows.groupBy("source").agg(F.sum("size"), F.avg("size")).collect()
    found.sort(key=lambda r: (r[0] is None, r[0] or ""))
    sizes = [r[1] for r in found]
    targets = fill_targets(sizes, [WEIGHTS[i % 3] for i in range(len(found))], share * sum(sizes), most)
    plan = []
    for r, target in zip(found, targets, strict=True):
        whole = int(target // r[1]) if r[1] else 0
        plan.append((r[0], r[1], float(target), whole, float(target - whole * r[1]), r[2]))
    sources = spark.createDataFrame(plan, "name string, source_size long, target double, whole int, part double, average double")

    included = F.col("part") / F.col("source_size")
    odds = included / (1 - included) * F.greatest("size", F.lit(1)) / F.col("average")
    rank = F.col("u") / (1 - F.col("u")) / odds
    ranked = (
        rows.join(sources, F.col("source").eqNullSafe(F.col("name")))
        .withColumn("rank", F.when(F.col("part") > 0, rank))
        .withColumn("interval", F.floor(F.col("rank") / (1 + F.col("rank")) * INTERVALS))
    )
    sums = ranked.where("interval is not null").groupBy("name", "interval", "part").agg(F.sum("size").alias("words"))
    upto = F.sum("words").over(Window.partitionBy("name").orderBy("interval"))
    edges = sums.withColumn("upto", upto).where("upto >= part and upto - words < part")
    edges = edges.select(F.col("name").alias("of"), F.col("interval").alias("edge"), (F.col("part") - F.col("upto") + F.col("words")).alias("left"))
    placed = ranked.join(edges, F.col("name").eqNullSafe(F.col("of")), "left")

    order = Window.partitionBy("name").orderBy("rank", "row").rowsBetween(Window.unboundedPreceding, 0)
    at_edge = placed.where("interval = edge").withColumn("chosen", F.sum("size").over(order) <= F.col("left"))
    clear = placed.where("not (interval <=> edge) or interval is null").withColumn("chosen", F.coalesce(F.col("interval") < F.col("edge"), F.lit(False)))
    chosen = save(clear.unionByName(at_edge).select("row", "doc_id", "name", "size", "source_size", "target", "whole", "part", "rank", "chosen"), "chosen")

    chosen = save(_go_on(chosen), "chosen")
    gaps = chosen.groupBy("name", "part").agg(F.sum(F.when(F.col("chosen"), F.col("size")).otherwise(0)).alias("got"))
    gaps = gaps.select(F.col("name").alias("of"), (F.col("part") - F.col("got")).alias("gap")).where("gap > 0")
    off = F.abs(F.col("size") - F.col("gap"))
    fits = chosen.where("not chosen").join(gaps, F.col("name").eqNullSafe(F.col("of"))).where(off < F.col("gap"))
    last = fits.groupBy("name").agg(F.min(F.struct(off.alias("off"), "rank", "row")).alias("m")).select(F.col("m.row").alias("row"), F.lit(1).alias("last"))
    copies = F.col("whole") + F.col("chosen").cast("int") + F.coalesce("last", F.lit(0))
    return chosen.join(last, "row", "left").select("row", "doc_id", "size", "source_size", "target", copies.alias("copies"))


def mixture_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its words, its source's words and target, and the words that the mix takes of it."""
    plan = mix_plan(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return plan.withColumn("taken", F.col("copies") * F.col("size")).drop("row")


def mixed(docs: DataFrame, share: float = 1.5) -> DataFrame:
    """The mix itself: each row of ``docs`` as many times as ``mix_plan`` takes it."""
    row, copies = unused_name(docs, "row"), unused_name(docs, "copies")
    rows = numbered(docs, row)
    plan = _plan(rows.select(F.col(row).alias("row"), "doc_id", "text", "source"), share).where("copies > 0").select(F.col("row").alias(row), F.col("copies").alias(copies))
    taken = rows.join(plan, row)
    return taken.withColumn(copies, F.explode(F.sequence(F.lit(1), copies))).drop(row, copies)
