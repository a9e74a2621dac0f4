"""Corpus operators against brute force, exact round trips and held-out labels.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from parley.llm import attention_net, byte_tokens, edit_fingerprint, exact_search, ngram_join, quality, repeated_spans, resharding, source_mix, toxicity, warc
from parley.llm.rows import numbered
from parley.llm.scratch import new_folder, save

DOCS = "doc_id long, text string, lang string, source string, n_chars long, row int, block string"


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) + ("." if i % 9 == 8 else "") for i in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    passage = words(1000, 60)
    texts = [words(i, 80 + i) for i in range(12)]
    texts += [texts[0], texts[0], texts[1].replace(texts[1].split()[40], "changed"), None, "", " \n", "one two", "ONE two", "one two"]
    texts += [f"{words(50 + i, 30)}.\n{passage}.\n{words(80 + i, 30)}" for i in range(3)]
    rows = [(i, t, None if i % 5 == 0 else "en", [None, "a", "b", "c"][i % 4], None, i, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, words(3, 83), None, None, None, None, None)], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_similarity_groups_equal_brute_force(docs):
    got = ngram_join.similarity_components(docs).toPandas()
    texts = docs.toPandas()
    sets = []
    for t in texts["text"]:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: texts["doc_id"][[i for i, x in enumerate(group) if x == g]].min() for g in set(group)}
    want = sorted((str(d), len(s), least[g]) for d, s, g in zip(texts["doc_id"], sets, group))
    assert sorted((str(d), n, c) for d, n, c in zip(got["doc_id"], got["n_shingles"], got["component_id"])) == want


def test_one_document_of_each_group_stays(docs):
    kept = ngram_join.one_of_each_group(docs)
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.select("doc_id").collect()]
    assert 0 in ids and not {12, 13, 14, 19, 20} & set(ids) and {15, 16, 17, 18} <= set(ids)
    assert ids.count(3) == 1 and None not in ids


@pytest.fixture
def dealt_anew(spark, monkeypatch):
    """Files are divided among tasks in another way after each stored table, as when cores come or go."""
    size, sizes = "spark.sql.files.maxPartitionBytes", itertools.cycle(["2k", "128m", "9k"])

    def stored(df, name):
        out = save(df, name)
        spark.conf.set(size, next(sizes))
        return out

    for module in (ngram_join, resharding, source_mix, warc):
        monkeypatch.setattr(module, "save", stored)
    yield
    spark.conf.unset(size)


def test_rows_keep_their_numbers_when_files_are_dealt_anew(spark, docs, dealt_anew):
    files = save(docs.repartition(7, "doc_id"), "docs")
    for table in (files, docs, files.select("doc_id", F.explode(F.array(F.lit(1), F.lit(2))).alias("text"))):
        rows = numbered(table, "n").select("n", "doc_id", "text")
        told = []
        for size in ("2k", "128m"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            told.append(sorted(rows.select("*").collect(), key=lambda r: r["n"]))
        assert told[0] == told[1] and len({r["n"] for r in told[0]}) == table.count()


def test_results_hold_when_files_are_dealt_anew(spark, docs, dealt_anew):
    files = save(docs.repartition(7, "doc_id"), "docs")
    kept = [r["doc_id"] for r in ngram_join.one_of_each_group(files).collect()]
    assert sorted(kept) == sorted(r["doc_id"] for r in ngram_join.one_of_each_group(docs).collect())
    assert {0, 1, 2, 15, 16, 17, 18} <= set(kept) and not {12, 13, 14, 19, 20} & set(kept)
    pages = files.select(F.col("doc_id").alias("page_id"), F.lit("http://a.b/").alias("url"), F.col("text").alias("html")).where("page_id != 3")
    path = new_folder(spark, "archives")
    warc.write_archives(pages, F.timestamp_seconds("page_id"), path)
    assert {r["page_id"]: r["refers_to"] for r in warc.capture_index(spark, path).collect() if r["refers_to"] is not None} == {12: 0, 13: 0}


def test_repeated_passage_stays_once(docs):
    cut = repeated_spans.remove_repeated_spans(docs, removed="gone").toPandas()
    middle = " ".join(words(1000, 60).split()[15:45])
    assert [i for i, t in zip(cut["doc_id"], cut["text"]) if middle in (t or "")] == [21]
    assert len(cut) == docs.count()
    clean = cut[cut["doc_id"] == 4].iloc[0]
    assert (clean["gone"], clean["text"]) == (0, words(4, 84))


def test_pieces_of_chunks_equal_those_of_the_whole():
    rng = random.Random(3)
    for _ in range(500):
        text = "".join(rng.choice(["'re", "'", "r", " ", "  ", "\n", "é", "12", "!", "ab" * rng.randint(1, 9), " " * rng.randint(1, 30)]) for _ in range(50))
        assert byte_tokens.pieces(text, 16, 8) == byte_tokens._split.findall(text)


def test_tokens_decode_to_the_text(spark, docs):
    _, decode = byte_tokens.token_functions(spark, byte_tokens.rank_file())
    both = docs.withColumn("k", F.coalesce("text", F.lit(""))).select("doc_id", F.col("k").alias("text"))
    back = byte_tokens.encoded(both).withColumn("back", decode("tokens")).toPandas()
    assert sorted(bytes(b).decode() for b in back["back"]) == sorted(r["text"] for r in both.collect())


def test_mix_meets_its_targets(docs):
    plan = source_mix.mix_plan(docs).toPandas()
    assert len(plan) == docs.count() and plan["copies"].between(0, 2).all()
    total = (plan["copies"] * plan["size"]).sum()
    assert abs(total / (1.5 * plan["size"].sum()) - 1) < 0.1
    assert source_mix.fill_targets([10, 100], [3, 1], 60, 2) == [20, 40]


def test_mix_equals_pareto_sampling_in_one_list(spark):
    rng = random.Random(3)
    rows = [(i, "w " * rng.randint(1, 40), "abc"[i % 3]) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    u = {r[0]: ((r[1] % 2**64 >> 11) + 0.5) / 2**53 for r in docs.select("doc_id", F.xxhash64("doc_id")).collect()}
    plan = source_mix.mix_plan(docs, share=0.7).toPandas()
    for source in "abc":
        own = {i: len(t.split()) for i, t, s in rows if s == source}
        total, target = sum(own.values()), plan[plan["doc_id"].isin(own)]["target"].iloc[0]
        whole, share = int(target // total), target % total / total
        odds = {i: share / (1 - share) * n * len(own) / total for i, n in own.items()}
        left, taken = target % total, set()
        for i in sorted(own, key=lambda i: u[i] / (1 - u[i]) / odds[i]):
            if own[i] <= left:
                left -= own[i]
                taken.add(i)
        got = {r.doc_id for r in plan.itertuples() if r.doc_id in own and r.copies > whole}
        assert taken <= got and len(got - taken) <= 1  # one more may come closer to the target


def test_mix_passes_over_documents_that_do_not_fit(spark):
    rows = [(i, "w " * (900 if i % 40 == 0 else 10), "a") for i in range(200)]
    plan = source_mix.mix_plan(spark.createDataFrame(rows, "doc_id long, text string, source string"), share=0.5).toPandas()
    assert abs((plan["copies"] * plan["size"]).sum() - plan["target"][0]) <= 10


def test_gradients_of_the_network():
    rng = np.random.default_rng(0)
    w = {k: v.astype(float) + rng.normal(size=v.shape) * 0.1 for k, v in attention_net.new_weights(3, 4, 5).items()}
    x, there = rng.normal(size=(6, 3, 7)), np.ones((6, 7), bool)
    keep: list = []
    attention_net.forward(w, x, there, keep)
    g = attention_net.gradients(w, keep, np.ones(7))
    for name, v in w.items():
        at = tuple(rng.integers(0, s) for s in v.shape)
        sides = []
        for step in (1e-5, -2e-5):
            v[at] += step
            sides.append(attention_net.forward(w, x, there).sum())
        v[at] += 1e-5
        assert abs((sides[0] - sides[1]) / 2e-5 - g[name][at]) < 1e-5


def test_models_on_held_out_labels():
    bad = pa.array([words(i, 90) + (" vileword " if i % 2 else " ") + words(i + 999, 60) for i in range(600)])
    y = np.arange(600) % 2
    model = toxicity.learn(bad.slice(0, 400), y[:400])
    assert ((model.score(bad.slice(400)) >= 0.5) == y[400:]).mean() > 0.95
    assert len(model.score(pa.array([None, "", "a"], pa.string()))) == 3
    style = pa.array([words(i, 60) if i % 2 else words(i, 60).upper().replace(" ", " | ") for i in range(300)])
    ranking = quality.learn(style.slice(0, 200), np.arange(200) % 2)
    assert ((ranking.score(style.slice(200)) >= 0.5) == np.arange(200, 300) % 2).mean() > 0.95


def test_quality_is_learned_from_every_labelled_text(spark):
    texts = [words(i, 30) if i % 3 else words(i, 30).upper() for i in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(7)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)], "doc_id long, quality int")
    found = quality.labelled_features(docs, labels)
    assert found.count() == 300
    whole, parts = quality.learn(pa.array(texts), np.arange(300) % 3 > 0), quality.learn_from(found)
    assert np.allclose(whole.weights, parts.weights, atol=1e-3) and abs(whole.threshold - parts.threshold) < 0.01


def test_nothing_is_filtered_without_labels_of_both_kinds(spark, docs):
    for known in ([], [(i, 1) for i in range(9)], [(i, 0) for i in range(9)], [(0, None), (1, 5)]):
        labels = spark.createDataFrame(known, "doc_id long, toxic int")
        assert toxicity.without_toxic(docs, labels).count() == docs.count()


def test_toxic_documents_go(spark):
    rows = [(i, words(i, 90) + (" vileword " if i % 2 else " ") + words(i + 999, 60)) for i in range(300)]
    docs = spark.createDataFrame([*rows, (300, None), (301, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, toxic int")
    kept = {r.doc_id for r in toxicity.without_toxic(docs, labels).collect()}
    assert len(kept ^ {i for i in range(300) if i % 2 == 0} - {300, 301}) < 20


def test_token_ids_equal_those_of_the_library(docs, spark):
    vocabulary = byte_tokens.Vocabulary(open(byte_tokens.rank_file(), "rb").read())
    long = spark.createDataFrame([(900, "x" * 5000 + "  y's 12\n" * 900 + " " * 3000), (901, "é" * 9000)], "doc_id long, text string")
    texts = docs.select("doc_id", "text").unionByName(long)
    want = sorted((str(r.doc_id), vocabulary.encoding.encode_ordinary(r.text or "")) for r in texts.collect())
    assert sorted((str(r.doc_id), r.tokens) for r in byte_tokens.encoded(texts).collect()) == want


def test_shards_keep_columns_with_their_names(spark, docs):
    named = docs.withColumnsRenamed({"lang": "shard", "source": "before"})
    new = resharding.reshard(named, 4, 3, new_folder(spark, "shards"))
    assert {*named.columns, "shard_", "slot"} == set(new.columns) and new.count() == docs.count()


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.integers(-2, 3, 4)]) for i in range(120)] + [(500, None), (550, [1.0, None, 0.0, 0.0]), (600, [float("nan")] * 4)]
    got = exact_search.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0)
    v = np.array([r[1] for r in rows[:120]]) * 256
    want = []
    for q in (0, 50, 100):
        s = v @ v[q]
        best = [i for i in np.lexsort((np.arange(120), -s)) if i != q][:5]
        want += [(q, k + 1, i, int(s[i])) for k, i in enumerate(best)]
    assert sorted(map(tuple, got.collect())) == want


def test_shards_are_even_and_without_gaps(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    new = resharding.reshard(docs, 8, 10, new_folder(spark, "shards")).toPandas()
    sizes = new["text"].str.encode("utf-8").str.len().groupby(new["shard"]).sum() + 16 * new.groupby("shard").size()
    assert len(new) == docs.count() and sizes.max() / sizes.min() < 1.02
    assert all(sorted(s) == list(range(len(s))) for _, s in new.groupby("shard")["slot"])


def test_fewest_bytes_move():
    flow = resharding.cheapest_flow([30, 10, 0], [10, 15, 15], lambda i, j: float(i != j))
    assert sum(v for (i, j), v in flow.items() if i != j) == 20


def test_archives_round_trip(spark):
    html = ["x" * 150, "\r\n\r\nWARC/1.1" * 20, "é" * 60, "short", None, ""]
    rows = [(i, f"http://a.b/{i % 5}", html[i % 6]) for i in range(60)] + [(90, None, "q" * 200)]
    path = new_folder(spark, "archives")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), F.timestamp_seconds("page_id"), path)
    index = warc.capture_index(spark, path).collect()
    assert [(r["url_key"] or "", r["captured"]) for r in index] == sorted((r["url_key"] or "", r["captured"]) for r in index)
    for r in index:
        payload = next((h or "").encode() for i, _, h in rows if i == r["page_id"])
        first = r["page_id"] % 6 if r["page_id"] < 90 else 90
        repeats = len(payload) >= 100 and first != r["page_id"]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (r["record_type"], r["refers_to"]) == (("revisit", first) if repeats else ("response", None))
    assert list(warc.merge_runs([[1, 4], [], [2, 3, 9]], lambda x: x)) == [1, 2, 3, 4, 9]


def test_fingerprints(docs):
    a, b, c = edit_fingerprint.fingerprints([words(1, 900), words(1, 900) + " end", words(2, 900)])
    assert edit_fingerprint.likeness(a, b) > 0.8 > 0.2 > edit_fingerprint.likeness(a, c)
    told = edit_fingerprint.edit_stability(docs).toPandas()
    assert len(told) == docs.count() and told["fingerprint"][told["doc_id"].isin([0, 12, 13])].nunique() == 1
    pairs = {(r["doc_id"], r["copy_of"]) for r in edit_fingerprint.near_copies(docs).collect()}
    assert {(12, 0), (13, 0)} <= pairs


def test_near_copies_equal_brute_force(spark):
    texts = []
    for k in range(12):
        w = words(k, 40 + 40 * k).split()
        texts += [" ".join(words(500 + 9 * k + i, len(w)).split()[: len(w) * i // 12] + w[len(w) * i // 12 :]) for i in range(5)]
    texts += ["a", "a b", "b", "", None, texts[7]]
    ids = [*range(len(texts) - 1), None]
    prints = edit_fingerprint.fingerprints([t or "" for t in texts])
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if prints[i].any() and prints[j].any() and edit_fingerprint.likeness(prints[i], prints[j]) >= 0.5:
                group = [group[j] if g == group[i] else g for g in group]
    want = {(ids[i], group.index(g)) for i, g in enumerate(group) if group.index(g) != i}
    got = edit_fingerprint.near_copies(spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")).collect()
    assert len(got) == len(want) > 20 and {(r["doc_id"], r["copy_of"]) for r in got} == want


def test_empty_tables(spark, empty):
    assert ngram_join.similarity_components(empty).count() == 0
    assert repeated_spans.remove_repeated_spans(empty).count() == 0
    assert source_mix.mixed(empty).count() == 0
    assert byte_tokens.encoded(empty).count() == 0
    assert edit_fingerprint.edit_stability(empty).count() == 0
    assert resharding.reshard(empty, 2, 3, new_folder(spark, "shards")).count() == 0
