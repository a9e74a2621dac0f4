"""Edge cases of strict JSON parsing, sanitising and intake classification, on rows built here."""

from __future__ import annotations

from pyspark.sql import functions as F

from parley.functions import json as J
from parley.functions.text import domain_key, sanitize, url_host
from parley.operators import intake
from parley.operators.prompts import lead_json

TOPIC = "message_id bigint, topic_partition int, partition_offset bigint, produced_ts timestamp_ntz, raw_data string"


def topic(spark, texts):
    import datetime as dt

    ts = dt.datetime(2025, 1, 1)
    return spark.createDataFrame([(i, 0, i, ts, t) for i, t in enumerate(texts)], TOPIC)


def test_strict_json_rejects_what_a_strict_parser_rejects(spark):
    cases = {
        '{"a": 1}': True,
        ' {"a": 1} ': True,
        '{"a": 1}\n': True,
        "{'a': 1}": False,
        '{"a": 1} trailing': False,
        '{"a": 1}{"b": 2}': False,
        '{"a": 1} }': False,
        '{"a": [1, {"b": "}"}]}': True,
        '{"a": "x\\"}"}': True,
        '{"a": 1': False,
        '[1, 2]': False,
        '"text"': False,
        "": False,
        None: False,
        '{"a": NaN}': False,
        '{"a": 01}': False,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.ok for r in J.parse_strict(df, "t", "v", objects_only=True).select(
        "t", F.col("v").isNotNull().alias("ok")).collect()}
    assert got == cases


def test_strict_json_is_one_value_of_any_kind(spark):
    cases = {'"a"': True, "1 ": True, "[1]": True, "1 2": False, '"a" b': False, '"a", "b": 1': False, "[1]]": False, "[1]} ]": False,
             "null,": False, '{"a": 1}\f': False}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    assert {r.t: r.v is not None for r in J.parse_strict(df, "t", "v").select("t", F.to_json("v").alias("v")).collect()} == cases


def test_lead_json_is_written_once(spark, capsys):
    text = '{"a":"q\\"}","b":"{\\"v\\":\\"","c":"\\\\"}'
    df = spark.createDataFrame([(text,)], "t string").select(F.parse_json("t").alias("lead"))
    out = df.select(lead_json(F.col("lead")).alias("v"))
    assert out.first().v == text
    capsys.readouterr()
    out.explain()
    assert capsys.readouterr().out.count("StructsToJsonEvaluator") == 2  # as JSON, and that as a JSON string


def test_sanitize_deletes_non_printable_and_keeps_escapes(spark):
    raw = '\x00\x1f{"n": "José \\u00e9", "e": "a\tb’c\U0001F600"}'
    r = spark.createDataFrame([(raw,)], "t string").select(sanitize("t").alias("c")).first()
    assert r.c == '{"n": "Jos \\u00e9", "e": "abc"}'
    twice = spark.createDataFrame([(r.c,)], "t string").select(sanitize("t").alias("c")).first()
    assert twice.c == r.c


def test_lead_classification(spark):
    texts = [
        '{"lead_data": {"name": "Ann", "email": "a@x.example"}}',        # ok
        '{"lead": {"name": "Ann"}}',                                      # no lead_data key: skipped
        '{"lead_data": null}',                                            # null: error
        '{"lead_data": "Ann"}',                                           # a string: error
        '{"lead_data": {"name": "Ann"',                                   # truncated: error
        "{'lead_data': {'name': 'Ann'}}",                                 # single quotes: error
        '\x01\x02{"lead_data": {"name": "Ann"}}',                         # control bytes stripped: ok
        '{"lead_data": {"name": "Jörg", "job_title": "J\\u00f6rg"}}',  # literal accent deleted, escape kept
        '{"lead_data": {"name": "Ann"}, "context": "stale", "x": 1}',     # unknown fields ignored
        '{"lead_data": {"name": "Ann", "email": 5}}',                     # number read as text
    ]
    rows = {r.message_id: r for r in intake.parse_leads(topic(spark, texts)).collect()}
    assert [rows[i].status for i in range(len(texts))] == [
        "ok", "skipped", "error", "error", "error", "error", "ok", "ok", "ok", "ok"]
    assert rows[0].email == "a@x.example" and rows[0].company_name is None
    assert rows[7].name == "Jrg" and rows[7].job_title == "Jörg"
    assert rows[9].email == "5"
    assert rows[1].name is None and rows[2].name is None


def test_redelivered_copies_collapse_but_retries_stay(spark):
    df = topic(spark, ['{"lead_data": {}}', '{"lead_data": {}}'])
    copies = df.unionByName(df.where("message_id = 0"))
    out = intake.parse_leads(copies)
    assert sorted(r.message_id for r in out.collect()) == [0, 1]


def test_scored_evaluation_normalisation(spark):
    texts = [
        '{"lead_data": {"email": "a@x"}, "lead_evaluation": {"score": 70, "next_step": "Nurture", "talking_points": "one"}}',
        '{"lead_data": {}, "lead_evaluation": {"score": " 80 ", "next_step": 3, "talking_points": ["a", "b", "c"]}}',
        '{"lead_data": {}, "lead_evaluation": {"score": "80.5", "next_step": null}}',
        '{"lead_data": {}, "lead_evaluation": {"score": "-4", "next_step": " Nurture"}}',
        '{"lead_data": {}, "context": "research only"}',
        '{"lead_data": {}, "lead_evaluation": "high"}',
    ]
    rows = {r.message_id: r for r in intake.parse_scored_leads(topic(spark, texts)).collect()}
    assert [rows[i].status for i in range(6)] == ["ok", "ok", "ok", "ok", "skipped", "error"]
    assert (rows[0].score, rows[0].score_value, rows[0].talking_points) == ("70", 70, ["one"])
    assert (rows[1].score, rows[1].score_value, rows[1].next_step) == ("80", 80, None)
    assert (rows[2].score, rows[2].score_value, rows[2].talking_points) == ("80.5", None, None)
    assert (rows[3].score_value, rows[3].next_step) == (-4, " Nurture")


def test_hotel_context_parsing(spark):
    ctx = ("Customer Email: | g@mail.example | Hotel ID: | H1 | Activity Time: | 2025-01-05 09:30:00.123 | "
           "Hotel Name: | Quay ’Inn | City: | Porto | Similar Hotels: | A, , B | Reviews: | Quiet.||| Good pool.|||  ||| Good pool.")
    texts = [
        '{"context": ' + '"' + ctx + '"}',
        '{"context": "Customer Email: | g | Hotel ID: | H2 | Activity Time: | not a time | Similar Hotels: |  | Reviews: | "}',
        '{"ctx": "x"}',
        "Customer Email: | bare text",
    ]
    rows = {r.message_id: r for r in intake.parse_hotel_requests(topic(spark, texts)).collect()}
    assert [rows[i].status for i in range(4)] == ["ok", "ok", "skipped", "error"]
    r = rows[0]
    assert (r.guest_email, r.hotel_id, r.hotel_name, r.city) == ("g@mail.example", "H1", "Quay Inn", "Porto")
    assert r.activity_time.isoformat() == "2025-01-05T09:30:00.123000"
    assert r.similar_hotels == ["A", "B"] and r.reviews == ["Quiet.", "Good pool.", "Good pool."]
    r = rows[1]
    assert r.activity_time is None and r.similar_hotels == [] and r.reviews == [] and r.city is None


def test_hosts_and_domain_keys(spark):
    cases = [
        ("https://WWW.Example.com/about?x=1#top", "x@y.example", "example.com"),
        ("example.com:8080/path", None, "example.com"),
        ("not a url", " Ann@Corp.Example ", "corp.example"),
        (None, "ann at corp.example", None),
        ("http://localhost/", "a@b.example", "b.example"),
    ]
    df = spark.createDataFrame(cases, "w string, e string, want string")
    got = df.select(domain_key("w", "e").alias("k"), "want", url_host("w").alias("h")).collect()
    assert [r.k for r in got] == [r.want for r in got]
    assert got[4].h is None
