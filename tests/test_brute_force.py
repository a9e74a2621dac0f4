"""Queries without an exact SQL statement of their result, checked against brute force in plain Python."""

from __future__ import annotations

import math
import re
from collections import defaultdict

from parley.plans import intake


def _norm_email(e):
    return None if e is None else e.strip().lower()


def test_tool_lookup_hit_rate_counts_hits(spark, odd):
    from parley.plans import agents, replies

    keys = {(r.tool, r.key) for r in agents.lead_tool_results(spark, odd).unionByName(
        agents.hotel_tool_results(spark, odd)).select("tool", "key").collect()}
    want = defaultdict(lambda: [0, 0])
    agent_of = {r.reply_id: r.agent for r in spark.read.parquet(f"{odd}/model_replies.parquet").collect()}
    for r in replies.resolve_tool_calls(spark, odd).where("status = 'ok'").collect():
        counts = want[(agent_of[r.reply_id], r.tool)]
        counts[0] += 1
        counts[1] += (r.tool, r.lookup_key) in keys
    got = {(r.agent, r.tool): [r.calls, r.hits] for r in agents.tool_lookup_hit_rate(spark, odd).collect()}
    assert got == dict(want)


def test_latency_percentiles_rank_bounds(spark, odd):
    from parley.plans import replies

    lat = defaultdict(list)
    for r in spark.read.parquet(f"{odd}/model_replies.parquet").where("latency_ms IS NOT NULL").collect():
        lat[(r.agent, r.call_no)].append(r.latency_ms)
    for r in replies.reply_latency_quantiles(spark, odd).collect():
        vals = sorted(lat[(r.agent, r.call_no)])
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert v in vals
            lo, hi = vals.index(v), n - 1 - vals[::-1].index(v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_recorded_chain_coverage(spark, odd):
    from parley.plans import agents

    replies = [r for r in spark.read.parquet(f"{odd}/model_replies.parquet").collect() if r.choices is not None]
    stages_of = defaultdict(set)
    for r in replies:
        if (r.agent, r.call_no) in {("lead_research", 2), ("lead_scoring", 1), ("active_outreach", 2),
                                    ("nurture_campaign", 2)} and r.lead_message_id is not None:
            stages_of[r.lead_message_id].add("campaign" if r.agent in ("active_outreach", "nurture_campaign")
                                             else r.agent)
    got = {r.message_id: (r.has_research, r.has_scoring, r.has_campaign, r.complete)
           for r in agents.recorded_chain_coverage(spark, odd).collect()}
    ok = {r.message_id for r in intake.ok_leads(spark, odd).collect()}
    assert set(got) == ok
    for m, (r_, s_, c_, all_) in got.items():
        have = stages_of.get(m, set())
        assert (r_, s_, c_) == ("lead_research" in have, "lead_scoring" in have, "campaign" in have)
        assert all_ == (r_ and s_ and c_)
