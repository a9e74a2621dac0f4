"""Shared stage tables: every topic is parsed once per tables directory.

Parsing JSON is the costliest step of the intake, so each raw table is
parsed once into a typed stage table, written once under the shared
checkpoint folder and read back by every job that needs it. Stage tables are
partitioned by ``status`` (topics) or ``agent`` (model replies), so a job
that wants only ok leads, or only one agent's answers, reads only those
files. A written table also survives the loss of the executors that made it,
and cuts the lineage of the jobs that read it.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession

from parley.operators import intake
from parley.operators import replies as R
from parley.sources import stage
from parley.sources.tables import read_table


def stage_table(spark: SparkSession, tables_dir: str, name: str, build: Callable[[], DataFrame],
                partition_by: list[str], reads: tuple[str, ...]) -> DataFrame:
    """The stage table ``name``, built on first use and again when one of the tables that it ``reads`` has changed."""
    target = f"{stage.job_dir(spark, 'stages')}/{name}/run={stage.run_key(name, stage.inputs(spark, tables_dir, *reads))}"
    df = build()
    path = stage.committed_attempt(spark, target) or stage.write_once(df, target, partition_by=partition_by)
    return stage.read_written(df, path)


def leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classified incoming leads, one row per message id (see ``intake.parse_leads``)."""
    return stage_table(
        spark, tables_dir, "lead_inbox",
        lambda: intake.parse_leads(read_table(spark, tables_dir, "lead_inbox")), ["status"], ("lead_inbox",),
    )


def scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classified scored leads, one row per message id (see ``intake.parse_scored_leads``)."""
    return stage_table(
        spark, tables_dir, "lead_scores",
        lambda: intake.parse_scored_leads(read_table(spark, tables_dir, "lead_scores")), ["status"], ("lead_scores",),
    )


def hotel_requests(spark: SparkSession, tables_dir: str, topic: str = "hotel_requests") -> DataFrame:
    """Classified hotel requests of a topic, one row per message id (see ``intake.parse_hotel_requests``)."""
    return stage_table(
        spark, tables_dir, topic,
        lambda: intake.parse_hotel_requests(read_table(spark, tables_dir, topic)), ["status"], (topic,),
    )


def answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model replies with their answer ``text``, ``n_choices`` and strict JSON object ``obj``."""
    return stage_table(
        spark, tables_dir, "model_answers",
        lambda: R.parsed_answers(read_table(spark, tables_dir, "model_replies")), ["agent"], ("model_replies",),
    )
