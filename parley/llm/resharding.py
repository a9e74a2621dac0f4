"""Resharding a corpus by minimum-cost flow: new shard sizes with the fewest bytes moved.

Documents lie in *blocks* by a hash of their text, so equal texts stay together. The sizes of the
old shards and the capacities of the new ones form a flow network where staying costs nothing and
moving costs one per byte; its cheapest flow says how many bytes go from each old shard to each new
one. Whole blocks are then picked to match. Only the table of blocks, whose length doesn't depend
on the number of documents, is on the driver. Texts that repeat so often that their block would
unbalance the shards are split in several blocks.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parley.llm.rows import numbered, unused_name
from parley.llm.scratch import new_folder, save

BLOCKS = 4096
ROW_BYTES = 16
"""What a row takes beside its text."""


def cheapest_flow(supply: list[int], demand: list[int], cost) -> dict[tuple[int, int], int]:
    """Amounts ``{(i, j): n}`` that carry all of ``supply`` to ``demand`` at the lowest total ``cost(i, j)``.

    Sends along shortest paths of the residual network until nothing is left; ``demand`` must be enough.
    """
    n, m = len(supply), len(demand)
    flow: dict[tuple[int, int], int] = {}
    height = [0.0] * (n + m)
    supply, demand = list(supply), list(demand)
    while any(supply):
        far, came = [float("inf")] * (n + m), [-1] * (n + m)
        queue = [(0.0, i) for i in range(n) if supply[i]]
        for _, i in queue:
            far[i] = 0.0
        heapq.heapify(queue)
        while queue:
            d, a = heapq.heappop(queue)
            if d > far[a]:
                continue
            if a < n:
                steps = [(n + j, cost(a, j)) for j in range(m)]
            else:
                steps = [(i, -cost(i, a - n)) for i in range(n) if flow.get((i, a - n))]
            for b, c in steps:
                if (to := d + max(0.0, c + height[a] - height[b])) < far[b] - 1e-9:
                    far[b], came[b] = to, a
                    heapq.heappush(queue, (to, b))
        end = min((j for j in range(m) if demand[j]), key=lambda j: far[n + j] + height[n + j])
        path = [n + end]
        while came[path[-1]] >= 0:
            path.append(came[path[-1]])
        steps = list(zip(path[1:], path[:-1], strict=True))
        amount = min(supply[path[-1]], demand[end], *(flow[b, a - n] for a, b in steps if a >= n))
        for a, b in steps:
            key, sign = ((a, b - n), 1) if a < n else ((b, a - n), -1)
            flow[key] = flow.get(key, 0) + sign * amount
        supply[path[-1]] -= amount
        demand[end] -= amount
        height = [h + min(f, 1e18) for h, f in zip(height, far, strict=True)]
    return {k: v for k, v in flow.items() if v}


def place_blocks(blocks: list[tuple[int, int, int]], shards: int) -> dict[int, int]:
    """The new shard of every block. ``blocks``: (block, old shard, bytes), of old shards 0 and up."""
    total = sum(b[2] for b in blocks)
    capacity = [total // shards + (j < total % shards) for j in range(shards)]
    held: dict[int, list[tuple[int, int]]] = {}
    for block, old, size in blocks:
        held.setdefault(old, []).append((size, block))
    olds = sorted(held)
    flow = cheapest_flow([sum(s for s, _ in held[o]) for o in olds], capacity, lambda i, j: float(olds[i] != j))
    left = dict(flow)
    placed, load, sizes = {}, [0] * shards, {b[0]: b[2] for b in blocks}
    for i, old in enumerate(olds):
        ways = [j for j in range(shards) if (i, j) in flow]
        for size, block in sorted(held[old], reverse=True):  # the largest first, each where most is still to go
            j = max(ways, key=lambda j: left[i, j])
            left[i, j] -= size
            load[j] += size
            placed[block] = j
    inside: list[list[int]] = [[] for _ in range(shards)]
    for block, j in placed.items():
        inside[j].append(block)
    for _ in range(4 * len(blocks)):  # even out what whole blocks left uneven
        a, b = load.index(max(load)), load.index(min(load))
        gap = load[a] - load[b]
        block = min((x for x in inside[a] if 0 < sizes[x] < gap), key=lambda x: abs(2 * sizes[x] - gap), default=None)
        if block is None:
            break
        inside[a].remove(block)
        inside[b].append(block)
        load[a] -= sizes[block]
        load[b] += sizes[block]
        placed[block] = b
    return placed


def reshard(docs: DataFrame, old_shards: int, shards: int, path: str, old: Column | None = None) -> DataFrame:
    """Rewrite ``docs`` into ``shards`` shards of near equal size under ``path``; return the rows of the new files.

    Added columns: ``shard`` and ``slot``, the place in the shard (from 0, without gaps); a name that ``docs`` has gets an underscore. ``old`` says in which
    of ``old_shards`` a row lies now; by default they divide the hash range of the texts. A null text has no
    bytes. Equal texts share a shard unless they alone have over a quarter of a shard's bytes or rows.
    ``docs`` needs ``text``.
    """
    spark = docs.sparkSession
    row, key, before = (unused_name(docs, c) for c in ("row", "block", "before"))
    shard, slot = unused_name(docs, "shard"), unused_name(docs, "slot")
    docs = numbered(docs, row)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    size = F.octet_length(text) + ROW_BYTES
    hashed = F.xxhash64(text)
    bucket = F.pmod(hashed, F.lit(BLOCKS))
    old = (F.floor(bucket * old_shards / BLOCKS) if old is None else old).cast("int")
    rows = save(docs.select(F.col(row).alias("row"), hashed.alias("hash"), size.cast("long").alias("size"), old.alias("old")), "sizes")
    total = rows.agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).first()
    most_bytes, most_rows = (max(1, (total[c] or 0) // (4 * shards)) for c in ("bytes", "rows"))
    copies = rows.groupBy("hash").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).where((F.col("rows") > 1) & ((F.col("bytes") > most_bytes) | (F.col("rows") > most_rows)))
    pieces = {r["hash"]: int(max(r["bytes"] / most_bytes, r["rows"] / most_rows)) + 1 for r in copies.collect()}

    def block(hashed: Column, row: Column, old: Column) -> Column:
        piece = F.lit(0)
        if pieces:
            parts = F.create_map(*(F.lit(x) for kv in pieces.items() for x in kv))[hashed]
            piece = F.coalesce(F.pmod(F.xxhash64(row), parts) + 1, F.lit(0))
        return ((old.cast("long") * (1 << 20) + piece) * BLOCKS + F.pmod(hashed, F.lit(BLOCKS))).cast("long")

    told = rows.groupBy(block(F.col("hash"), F.col("row"), F.col("old")).alias("block")).agg(F.first("old").alias("old"), F.sum("size").alias("bytes"), F.count("*").alias("rows")).collect()
    told.sort(key=lambda r: r["block"])
    placed = place_blocks([(r["block"], r["old"], r["bytes"]) for r in told], shards)
    plan, upto = [], [0] * shards
    for r in told:
        j = placed[r["block"]]
        plan.append((r["block"], j, upto[j]))
        upto[j] += r["rows"]
    where = spark.createDataFrame(plan, f"{key} long, {shard} int, {before} long")
    moved = docs.withColumn(key, block(hashed, F.col(row), old)).join(F.broadcast(where), key)  # as many rows as there are blocks
    moved = moved.repartitionByRange(shard, key)
    order = Window.partitionBy(shard, key).orderBy(row)
    moved = moved.withColumn(slot, F.col(before) + F.row_number().over(order) - 1).drop(row, key, before)
    moved.write.partitionBy(shard).parquet(path)
    return spark.read.schema(moved.schema).parquet(path)


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents moved from 32 shards to 40 of equal size, as read from the new files."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    new = reshard(docs, 32, 40, new_folder(spark, "shards"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES
    crc = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    return new.select("doc_id", size.cast("long").alias("size"), crc.alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
