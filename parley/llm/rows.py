"""Numbering the rows of a table so that results can be joined back to them."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.llm.scratch import save


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def _reads_files(df: DataFrame) -> bool:
    """Whether each row of ``df`` is a row of a file, at most filtered and computed from its columns alone."""
    plan = df._jdf.queryExecution().analyzed()
    steps = plan.deterministic()
    while steps and plan.nodeName() in ("Project", "Filter", "SubqueryAlias"):
        plan = plan.children().head()
    return steps and plan.nodeName() == "LogicalRelation"


def numbered(df: DataFrame, name: str) -> DataFrame:
    """``df`` with a number of its own (not negative) for every row, also for equal ones.

    The result can be read any number of times: a row keeps its number however Spark divides the
    files among tasks, which changes with the cores that are there. In Parquet files the number is the
    row's place, counted from a start that the path of its file gives; anything else is written once
    with its numbers. Call this once and take all later steps from the result, as another call may
    number the rows anew.
    """
    if _reads_files(df):
        try:
            file = df.metadataColumn("_metadata")
            start = F.shiftrightunsigned(F.xxhash64(file["file_path"]), 2)
            return df.withColumn(name, start + file["row_index"])
        except AnalysisException:  # files of another kind don't tell the place of a row
            pass
    return save(df.withColumn(name, F.monotonically_increasing_id()), "numbered")
