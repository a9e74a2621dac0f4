"""The lead flow as a restartable stream: every micro-batch goes from intake to campaigns.

A tool round regroups a record's calls, which a streaming query could only do
with unbounded state. The stages therefore run inside ``foreachBatch`` on the
micro-batch as a static DataFrame: intake, research, scoring, routing and
both campaign stages. Each stage's output is written once under the batch id,
so a replayed batch reuses what an earlier attempt finished and calls no
model again for it; progress is checkpointed, so a restart resumes after the
last finished batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.operators.intake import OK, parse_leads
from parley.plans import agents, catalog
from parley.sources import stage
from parley.streaming.intake import read_batches

def run_batch(batch: DataFrame, batch_id: int, out_dir: str, backend, tools: DataFrame) -> None:
    """Run every lead stage on one micro-batch, writing each stage's output once.

    A stage whose output for this batch is committed is read back, not rerun.
    """
    spark = batch.sparkSession
    part = f"batch={batch_id}"
    researched = stage.once(spark, f"{out_dir}/researched/{part}", lambda: agents.research(
        parse_leads(batch), backend, tools).select(
            "message_id", "raw_data", "doc", F.col("answer").alias("context"), "status"), ["status"])
    scored = stage.once(spark, f"{out_dir}/scored/{part}", lambda: agents.score(
        researched.where(F.col("status") == OK), backend).select(
            "message_id", "raw_data", F.when(F.col("status") == OK, F.try_parse_json("value")).alias("doc"),
            "score", "next_step", "talking_points", "status"), ["status"])
    stage.once(spark, f"{out_dir}/campaigns/{part}", lambda: agents.campaign(
        agents._campaign_inputs(scored, tuple(agents.CAMPAIGN_LABELS.values())), [catalog.OUTREACH, catalog.NURTURE],
        backend, tools, "message_id").select(*agents.CAMPAIGN_OUT), ["status"])


def start_lead_chain(spark: SparkSession, source: DataFrame, out_dir: str, backend, tools: DataFrame,
                     available_now: bool = True):
    """Start the chained lead stream over a streaming topic DataFrame; returns the query.

    Redelivered copies are dropped across batches by the stream's own state,
    so a lead reaches the model once however often it arrives.
    """
    unique = source.dropDuplicates(["message_id"])
    w = unique.writeStream.foreachBatch(lambda df, bid: run_batch(df, bid, out_dir, backend, tools)).option(
        "checkpointLocation", f"{out_dir}/_checkpoint"
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def read_stage(spark: SparkSession, out_dir: str, name: str, schema) -> DataFrame:
    """Every committed batch of one stage's output."""
    df = read_batches(spark, f"{out_dir}/{name}", schema)
    return df if df is not None else spark.createDataFrame([], schema)
