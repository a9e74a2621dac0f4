"""Streams equal their batch jobs, stage writes are idempotent, and the documented laws hold."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F
from parley.operators import intake as I
from parley.plans import agents, intake
from parley.sources import stage


def test_write_once_never_writes_twice(spark, tmp_path):
    df = spark.range(5)
    target = f"file://{tmp_path}/t/run=1"
    first = stage.write_once(df, target)
    second = stage.write_once(spark.range(50), target)
    assert first == second and spark.read.parquet(second).count() == 5


def test_research_prompt_laws(spark, odd):
    product = "A product line made up for the test."
    prompts = agents.render_research_prompt(spark, odd, product=product)
    leads = intake.ok_leads(spark, odd).join(prompts, "message_id").collect()
    by_lead = {}
    for r in leads:
        assert product in r.prompt
        assert all(c == "\n" or 0x20 <= ord(c) <= 0x7E for c in r.prompt)
        for f in I.LEAD_FIELDS:
            v = r[f]
            if v is not None and v.isascii() and '"' not in v and "\\" not in v:
                assert v in r.prompt, (f, v)
        key = tuple(r[f] for f in I.LEAD_FIELDS)
        by_lead.setdefault(key, set()).add(r.prompt)
    assert all(len(p) == 1 for k, p in by_lead.items() if all(x is None or x.isascii() for x in k))


def test_fan_out_sends_each_answer_to_each_topic_once(spark, odd):
    from parley.plans import replies

    out = replies.fan_out_handoffs(spark, odd, {"hotel_insights": ["a", "b", "a"], "unknown_agent": ["c"]})
    per = out.groupBy("reply_id").agg(F.sort_array(F.collect_list("topic")).alias("t")).collect()
    assert per and all(r.t == ["a", "b"] for r in per)


def test_dead_letter_policies_route_failures(spark, odd):
    for policy, sink, value in (("passthrough", "main", None), ("sentinel", "main", "failed")):
        rows = intake.dead_letter_policy(spark, odd, policy).where("status = 'error'").collect()
        assert rows and all(r.sink == sink for r in rows)
        if value:
            assert all(r.value == value for r in rows)


def test_attached_context_keeps_other_fields(spark):
    doc = json.dumps({"lead_data": {"name": "Ann"}, "context": "old", "extra": [1, 2]})
    df = spark.createDataFrame([(doc, "new report")], "t string, a string").select(F.parse_json("t").alias("doc"), "a")
    out = json.loads(df.select(agents.set_context(F.col("doc"), F.col("a")).alias("j")).first().j)
    assert out == {"lead_data": {"name": "Ann"}, "context": "new report", "extra": [1, 2]}


def test_replayed_research_attaches_the_recorded_report(spark, odd):
    from parley.operators import replies as R

    out = agents.lead_research_job(spark, odd).where("status = 'ok'").select(
        "message_id", F.get_json_object("value", "$.context").alias("context")).collect()
    answers = R.join_choices(spark.read.parquet(f"{odd}/model_replies.parquet").where(
        "agent = 'lead_research' AND call_no = 2 AND choices IS NOT NULL"))
    latest = {r.lead_message_id: r.text for r in answers.groupBy("lead_message_id").agg(
        F.max_by("text", "reply_id").alias("text")).collect()}
    assert out and all(r.context == latest[r.message_id] for r in out)


def test_replayed_outreach_matches_recordings_by_email(spark, odd):
    out = agents.active_outreach_job(spark, odd)
    ok = out.where("status = 'ok'").collect()
    assert ok and all(r.campaign_type == "Actively Engage" and len(r.emails) == 1 for r in ok)
    assert out.select("message_id").distinct().count() == out.count()
