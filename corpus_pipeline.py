"""From raw documents to token ids: the corpus preparation pipeline.

Each stage takes ``(spark, docs, tables_dir)`` and returns what it keeps of ``docs``; its
output is written and read again before the next stage. All stages but the last return the
columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.llm import byte_tokens, ngram_join, repeated_spans, source_mix, toxicity
from parley.llm.scratch import save


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity network doesn't reject."""
    return toxicity.without_toxic(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return ngram_join.one_of_each_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without passages that an earlier one has."""
    cut = repeated_spans.remove_repeated_spans(docs)
    return cut.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The training mix: documents taken none, one or two times, by the weights of their sources."""
    return source_mix.mixed(docs)


def to_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``doc_id``, token ids and their number."""
    return byte_tokens.encoded(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each on the stored output of the one before."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = save(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
