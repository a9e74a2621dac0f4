"""The corpus pipeline from documents to token ids, on a small corpus made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from parley.llm import byte_tokens


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(n))


def test_documents_become_tokens(spark, tmp_path):
    texts = {i: prose(i, 120) + (" vileword" * 3 if i % 4 == 3 else "") for i in range(240)}
    copies = {1000 + i: texts[4 * i] for i in range(20)} | {2000: texts[0] + " more"}
    rows = [(i, t, "en", "abc"[i % 3], len(t)) for i, t in (texts | copies).items()] + [(3000, None, None, None, None), (3001, "", "en", "a", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1, int(i % 4 == 3)) for i in texts if i % 8 < 6], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))

    tokens = corpus_pipeline.run(spark, str(tmp_path))
    _, decode = byte_tokens.token_functions(spark, byte_tokens.rank_file())
    got = {r.doc_id: r.text for r in tokens.select("doc_id", decode("tokens").cast("string").alias("text")).collect()}
    clean = {i for i in texts if i % 4 != 3}
    assert len(set(got) & clean) > 0.9 * len(clean)  # the mix takes 1.5 times all words, so few are left out
    assert len({i for i in got if i < 1000} - clean) < 5  # toxic ones are gone
    assert not set(got) & set(copies)
    assert all(got[i] == texts[i] for i in got if i in clean)


def test_stages_keep_the_columns_of_documents(spark, tmp_path):
    docs = spark.createDataFrame([(1, prose(1, 40), "en", "a", 9), (2, prose(2, 40), None, None, None)], "doc_id long, text string, lang string, source string, n_chars long")
    docs.select("doc_id", F.lit(0).alias("toxic")).write.parquet(str(tmp_path / "labels.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
