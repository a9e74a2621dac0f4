"""Model calls: call counts, the tool round, bounded concurrency and timeouts, with a fake model.

The fake model below is made up for the test: it answers in the
chat-completions format from the request alone, so results are exact.
"""

from __future__ import annotations

import hashlib
import json
import sys
import threading
import time
import urllib.error

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from parley.operators import inference as M
from parley.operators.runner import apply_failure_policy, register_agent_function, run_agents, tool_answer
from parley.operators.tools import ToolSpec, build_conversation

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LOOKUP = ToolSpec("lookup", "Find a value.", ("key",), "key", "as_is")
AGENT = M.Agent(name="tester", system_message="You test.", model=M.ModelSpec("fake"), prompt=lambda: F.col("prompt"),
                tools=(LOOKUP,), repeat_prompt=True)
PLAIN = M.Agent(name="plain", system_message="You echo.", model=M.ModelSpec("fake"), prompt=lambda: F.col("prompt"))


def fake_transport(counter):
    def transport(url, body, headers, timeout_s):
        counter.add(1)
        req = json.loads(body)
        msgs = req["messages"]
        user = next(m["content"] for m in msgs if m["role"] == "user")
        if req.get("tools") and not any(m["role"] == "assistant" for m in msgs):
            plan = json.loads(user)  # the prompt lists the calls to request
            calls = [{"id": f"c{i}", "type": "function", "function": {"name": n, "arguments": a}}
                     for i, (n, a) in enumerate(plan)]
            msg = {"role": "assistant", "content": None, "tool_calls": calls}
        else:
            tools = [m["content"] for m in msgs if m["role"] == "tool"]
            roles = ",".join(m["role"] for m in msgs)
            msg = {"role": "assistant", "content": json.dumps({"tools": tools, "roles": roles, "prompt": user})}
        return json.dumps({"choices": [{"index": 0, "message": msg}]}).encode()

    return transport


def rows(spark, prompts, statuses=None):
    statuses = statuses or ["ok"] * len(prompts)
    return spark.createDataFrame(
        [(i, s, p) for i, (p, s) in enumerate(zip(prompts, statuses))], "message_id bigint, status string, prompt string"
    )


def test_predict_calls_once_per_ok_row(spark):
    counter = spark.sparkContext.accumulator(0)
    backend = M.ChatCompletionsBackend("inprocess://fake", transport=fake_transport(counter))
    df = rows(spark, ["a", "b", "c", "d"], ["ok", "ok", "skipped", "error"])
    out = {r.message_id: r for r in M.predict(df, PLAIN, backend).collect()}
    assert counter.value == 2
    assert json.loads(out[0].answer)["prompt"] == "a" and out[0].status == "ok"
    assert out[2].answer is None and out[2].status == "skipped"
    assert out[3].status == "error"


def test_tool_round_costs_two_calls_and_answers_by_join(spark):
    counter = spark.sparkContext.accumulator(0)
    backend = M.ChatCompletionsBackend("inprocess://fake", transport=fake_transport(counter))
    plans = [
        [],                                                             # no tool requested
        [["lookup", '{"key": "k1"}']],                                  # one call
        [["lookup", '{"key": "k1"}'], ["lookup", '{"key": "k2"}']],     # repeated tool, in order
        [["lookup", '{"key": "missing"}']],                             # a lookup miss answers {}
        [["nope", '{"key": "k1"}']],                                    # undeclared tool fails the row
        [["lookup", '{"key": 1}']],                                     # bad arguments fail the row
        [["lookup", '{"key": "k1", "extra": "x"}']],                    # extra argument fails the row
    ]
    df = rows(spark, [json.dumps(p) for p in plans])
    results = spark.createDataFrame([("lookup", "k1", "one"), ("lookup", "k2", "two")], "tool string, key string, result string")
    out = {r.message_id: r for r in M.predict_with_tools(df, AGENT, backend, results).collect()}
    assert counter.value == 4 * 2 + 3  # four good rows twice, three bad rows once
    answers = {i: json.loads(out[i].answer) for i in range(4)}
    assert answers[0]["tools"] == [] and answers[0]["roles"] == "developer,user,assistant,user"
    assert answers[1]["tools"] == ["one"]
    assert answers[2]["tools"] == ["one", "two"] and answers[2]["roles"] == "developer,user,assistant,tool,tool,user"
    assert answers[3]["tools"] == ["{}"]
    for i in (4, 5, 6):
        assert out[i].status == "error" and out[i].answer is None


def _slow_call(row):
    # Shared by the threads of one task; created on the executor, atomically.
    lock = globals().setdefault("_calls_lock", threading.Lock())
    state = globals().setdefault("_calls_state", {"now": 0, "max": 0})
    with lock:
        state["now"] += 1
        state["max"] = max(state["max"], state["now"])
    try:
        time.sleep(2.5 if row["v"] == 7 else 0.05)
        return state["max"]
    finally:
        with lock:
            state["now"] -= 1


def test_enrich_async_bounds_in_flight_calls_and_times_out(spark):
    df = spark.range(40).select(F.col("id").alias("v")).coalesce(1)
    out = M.enrich_async(df, _slow_call, "int", input_cols=["v"], max_in_flight=10, timeout_s=1.0).collect()
    assert len(out) == 40
    late = [r for r in out if r.v == 7][0]
    assert late.result is None and "timed out" in late.call_error
    seen = [r.result for r in out if r.result is not None]
    assert max(seen) <= 10 and max(seen) > 1
    assert all(r.call_error is None for r in out if r.v != 7)


def test_request_body_follows_the_chat_format():
    row = {"model": "m", "max_tokens": 2048, "tools": json.dumps([LOOKUP.schema()]), "messages": [
        {"role": "developer", "content": "s", "tool_call_id": None, "tool_calls": None},
        {"role": "assistant", "content": None, "tool_call_id": None,
         "tool_calls": [{"id": "c0", "name": "lookup", "arguments": "{}"}]},
        {"role": "tool", "content": "r", "tool_call_id": "c0", "tool_calls": None},
    ]}
    body = M.request_body(row)
    assert body["max_completion_tokens"] == 2048 and body["tools"][0]["function"]["parameters"]["required"] == ["key"]
    assert body["messages"][1]["tool_calls"][0]["function"]["name"] == "lookup"
    assert body["messages"][2]["tool_call_id"] == "c0"


@pytest.mark.parametrize("policy,sink,value", [
    ("dead_letter", "dead_letter", "raw"), ("passthrough", "main", "raw"), ("sentinel", "main", "failed"),
])
def test_failure_policies(spark, policy, sink, value):
    df = spark.createDataFrame([(1, "error", None, "raw", "boom"), (2, "ok", "answer", "raw2", None),
                                (3, "skipped", None, "raw3", None)],
                               "message_id bigint, status string, answer string, raw_data string, call_error string")
    out = {r.message_id: r for r in apply_failure_policy(df, policy).collect()}
    assert (out[1].sink, out[1].value) == (sink, value)
    assert (out[2].sink, out[2].value) == ("main", "answer")
    assert (out[3].sink, out[3].value) == ("main", "raw3")


def test_run_agents_calls_once_per_record_and_fans_out(spark):
    counter = spark.sparkContext.accumulator(0)
    backend = M.ChatCompletionsBackend("inprocess://fake", transport=fake_transport(counter))
    first = M.Agent(name="a", system_message="A.", model=M.ModelSpec("fake"), prompt=lambda: F.col("input_text"),
                    input_topic="in_a", handoff_topics=("out_1", "out_2", "out_1"))
    second = M.Agent(name="b", system_message="B.", model=M.ModelSpec("fake"), prompt=lambda: F.col("input_text"),
                     input_topic="in_b", handoff_topics=("out_3",))
    a = spark.createDataFrame([(1, "ok", "x"), (2, "ok", "y"), (3, "error", "z")],
                              "message_id bigint, status string, raw_data string")
    b = spark.createDataFrame([(9, "ok", "w")], "message_id bigint, status string, raw_data string")
    out = run_agents([first, second], {"in_a": a, "in_b": b}, backend).collect()
    assert counter.value == 3
    got = sorted((r.agent, r.topic, r.message_id) for r in out)
    assert got == [("a", "a.dead_letters", 3), ("a", "out_1", 1), ("a", "out_1", 2), ("a", "out_2", 1), ("a", "out_2", 2), ("b", "out_3", 9)]


def test_agents_chain_through_topics_and_rerun_without_calls(spark, tmp_path):
    counter = spark.sparkContext.accumulator(0)
    backend = M.ChatCompletionsBackend("inprocess://fake", transport=fake_transport(counter))
    first, second = (M.Agent(name=n, system_message="A.", model=M.ModelSpec("fake"), prompt=lambda: F.col("input_text"),
                             input_topic=source, handoff_topics=(sink,)) for n, source, sink in (("a", "start", "middle"), ("b", "middle", "end")))
    start = spark.createDataFrame([(1, "ok", "x"), (2, "error", "lost")], "message_id bigint, status string, raw_data string")
    for _ in range(2):
        out = {(r.topic, r.message_id): r.value for r in run_agents([first, second], {"start": start}, backend, target=f"{tmp_path}/run").collect()}
        assert set(out) == {("middle", 1), ("a.dead_letters", 2), ("end", 1)}
        assert out["a.dead_letters", 2] == "lost"
        assert json.loads(out["end", 1])["prompt"] == out["middle", 1]
    assert counter.value == 2


def test_calls_are_timed_from_their_own_start():
    out = M._run_bounded(lambda s: time.sleep(s) or s, [0.5, 0.5, 0.5, 9.0, 0.5], 1, 1.0)
    assert [r for r, _ in out] == [0.5, 0.5, 0.5, None, 0.5] and "timed out" in out[3][1]


def test_busy_services_are_asked_again_and_refusals_are_not():
    asked = []

    def transport(url, body, headers, timeout_s):
        asked.append(url)
        if url == "refuses" or len(asked) < 2:
            raise urllib.error.HTTPError(url, 400 if url == "refuses" else 429, "no", {}, None)
        return b"{}"

    assert M.ChatCompletionsBackend("busy", transport=transport).post("{}") == "{}" and len(asked) == 2
    with pytest.raises(urllib.error.HTTPError):
        M.ChatCompletionsBackend("refuses", transport=transport).post("{}")
    assert len(asked) == 3


def test_tool_round_always_sends_a_valid_assistant_message(spark):
    calls = "array<struct<id:string,name:string,arguments:string>>"
    df = spark.sql(f"SELECT cast(array() AS {calls}) AS calls, cast(null AS string) AS text UNION ALL SELECT cast(array() AS {calls}), 'hm'")
    none = F.array().cast("array<struct<call_id:string,content:string>>")
    talk = build_conversation(F.lit("s"), F.lit("p"), F.col("calls"), none, F.lit(False), F.col("text"))
    assert sorted(r.said for r in df.select(talk[2].content.alias("said")).collect()) == ["", "hm"]


def test_sql_function_tools_answer_from_the_row(spark):
    backend = M.ChatCompletionsBackend("inprocess://fake", transport=fake_transport(spark.sparkContext.accumulator(0)))
    register_agent_function(spark, "tool_agent", AGENT, backend, render=lambda text: text)
    asked = [(i, json.dumps([c])) for i, c in enumerate([["lookup", '{"key": "k1"}'], ["lookup", '{"key": "k2"}'], ["nope", "{}"], ["lookup", "[]"]])]
    spark.createDataFrame(asked, "id int, t string").createOrReplaceTempView("tool_input")
    out = [r.a for r in spark.sql("SELECT tool_agent(t, array(struct('lookup' AS tool, 'k1' AS key, 'one' AS result))) AS a FROM tool_input ORDER BY id").collect()]
    assert [json.loads(a)["tools"] for a in out[:2]] == [["one"], ["{}"]]
    assert "unknown tool" in out[2] and "bad arguments" in out[3]


def test_website_answers_are_found_by_host():
    site = ToolSpec("site", "Text of a site.", ("url",), "url", "host")
    agent = M.Agent(name="a", system_message="", model=M.ModelSpec("fake"), prompt=lambda: F.col("prompt"), tools=(site,))
    known = [{"tool": "site", "key": "acme.com", "result": "We make everything."}]
    for url in ("https://www.acme.com/", "ACME.com", "http://acme.com:80/about?x=1"):
        assert tool_answer(agent, {"name": "site", "arguments": json.dumps({"url": url})}, known) == "We make everything."
    assert tool_answer(agent, {"name": "site", "arguments": '{"url": "not a url"}'}, known) == "{}"


def test_retries_end_with_the_time_limit():
    sent = []

    def busy(url, body, headers, timeout_s):
        sent.append(timeout_s)
        raise urllib.error.HTTPError(url, 503, "busy", {}, None)

    with pytest.raises(urllib.error.HTTPError):
        M.ChatCompletionsBackend("inprocess://busy", transport=busy, timeout_s=2.5, retries=9).post("{}")
    assert len(sent) == 2 and sent[1] < 1.6  # after one second; two more would be too late


def test_agent_as_sql_function(spark):
    counter = spark.sparkContext.accumulator(0)
    backend = M.ChatCompletionsBackend("inprocess://fake", transport=fake_transport(counter))
    register_agent_function(spark, "echo_agent", PLAIN, backend, render=lambda text: "Q: " + text)
    spark.createDataFrame([("héllo",), ("two",)], "raw_data string").createOrReplaceTempView("echo_input")
    rows = spark.sql("SELECT raw_data, echo_agent(raw_data, null) AS answer FROM echo_input").collect()
    answers = {r.raw_data: json.loads(r.answer)["prompt"] for r in rows}
    assert answers == {"héllo": "Q: hllo", "two": "Q: two"}
    assert counter.value == 2


def flaky_transport(counter, broken):
    """Answers every request without asking for tools; fails for one request in eight while ``broken``."""

    def transport(url, body, headers, timeout_s):
        counter.add(1)
        if broken and hashlib.sha1(body).digest()[0] < 32:
            raise ConnectionError("made-up failure")
        return json.dumps({"choices": [{"index": 0, "message": {"role": "assistant", "content": "{}"}}]}).encode()

    return transport


def test_rerunning_a_stage_job_asks_only_for_missing_answers(spark, odd, tmp_path):
    from parley.plans import agents

    for name in ("hotel_requests", "hotels", "hotel_reviews", "social_posts"):
        spark.read.parquet(f"{odd}/{name}.parquet").write.parquet(str(tmp_path / f"{name}.parquet"))
    counter = spark.sparkContext.accumulator(0)

    def run(broken: bool) -> tuple[int, int, int]:
        before = counter.value
        backend = M.ChatCompletionsBackend("inprocess://flaky", transport=flaky_transport(counter, broken))
        out = agents.hotel_insights_job(spark, str(tmp_path), backend).groupBy("status").count().collect()
        n = {r["status"]: r["count"] for r in out}
        return n["ok"], n.get("error", 0), counter.value - before

    ok, failed, calls = run(True)
    again_ok, unreadable, again_calls = run(False)  # only messages that are no requests still fail
    failed -= unreadable
    assert failed > 0 and ok + failed <= calls <= 2 * (ok + failed)
    assert again_ok == ok + failed
    assert failed <= again_calls <= 2 * failed  # the failed call of each failed record, and its second one
    assert run(False) == (again_ok, unreadable, 0)
    spark.read.parquet(f"{odd}/social_posts.parquet").write.mode("append").parquet(str(tmp_path / "social_posts.parquet"))
    assert run(False) == (again_ok, unreadable, 0)  # a table that the stage doesn't read
    more = spark.read.parquet(f"{odd}/hotel_requests.parquet").where("raw_data like '%context%'").limit(1)
    more.withColumn("message_id", F.lit(-5).cast("long")).write.mode("append").parquet(str(tmp_path / "hotel_requests.parquet"))
    assert run(False) == (again_ok + 1, unreadable, 2)


def test_tool_answers_are_joined_without_broadcast(spark, capsys):
    first = spark.createDataFrame(
        [(1, "tester", [(0, None, [("c1", "lookup", '{"key": "H1"}')])])],  # a tool call made up for the test
        f"record_key long, agent string, choices {M.CHOICES_TYPE}")
    found = spark.createDataFrame([("lookup", "H1", "pool")], "tool string, key string, result string")
    rounds = M.tool_round(first, AGENT, found.limit(1))
    assert [r.content for r in rounds.first().results] == ["pool"]
    capsys.readouterr()
    rounds.explain()
    assert "SortMergeJoin" in (plan := capsys.readouterr().out) and "Broadcast" not in plan


def test_answers_are_handed_on_in_portions(spark, monkeypatch):
    monkeypatch.setattr(M, "_run_bounded", lambda fn, items, most, seconds: [(len(items), None) for _ in items])
    sizes = M.enrich_async(spark.range(0, 600, 1, 1), lambda row: 0, "int", input_cols=["id"]).collect()
    assert [r.id for r in sizes] == list(range(600)) and {r.result for r in sizes} == {256, 88}


def test_call_threads_serve_many_items():
    names = M._run_bounded(lambda _: time.sleep(0.001) or threading.current_thread().name, list(range(200)), 5, 10.0)
    assert all(e is None for _, e in names) and len({n for n, _ in names}) <= 5


def test_enrich_async_leaves_numbers_as_they_are(spark):
    df = spark.createDataFrame([(2**53 + 1, None), (None, "x")], "n long, s string").coalesce(1)
    out = M.enrich_async(df, lambda row: str(row["n"]), "string", input_cols=["n"]).collect()
    assert [(r.n, r.s, r.result) for r in out] == [(2**53 + 1, None, str(2**53 + 1)), (None, "x", "None")]


def test_texts_that_only_the_call_needs_are_not_handed_on(spark):
    asked = spark.createDataFrame([(1, "long text")], "id long, body string")
    out = M.enrich_async(asked, lambda row: len(row["body"]), "int", input_cols=["body"], keep=["id"])
    assert [r.asDict() for r in out.collect()] == [{"id": 1, "result": 9, "call_error": None}]
