"""Intermediate tables in the folder that all machines of the cluster share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from parley.sources.stage import shared_root


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for a new folder under ``spark.checkpoint.dir``; nothing else uses it."""
    return f"{shared_root(spark)}/corpus/{name}-{uuid.uuid4().hex}"


def save(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and return the stored rows: later steps neither recompute it nor depend on an executor."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
