"""Model inference as DataFrame operators.

A *backend* answers chat requests. ``complete(requests, call_no)`` takes rows
with ``record_key``, ``agent``, ``model``, ``max_tokens``, ``messages`` and
``tools`` (a JSON array of declarations, or null) and returns them with
``choices``, ``call_error`` and ``latency_ms`` added. Two backends exist:

* ``ChatCompletionsBackend`` calls an HTTP endpoint speaking the
  chat-completions format from ``mapInArrow``: one client per task, at most
  ``max_in_flight`` calls in flight per task and a time limit per call
  (``enrich_async``). Total load is running tasks times ``max_in_flight``;
  ``repartition(n)`` before the call bounds it. Its results are not
  repeatable, so ``predict`` checkpoints them before any branch.
* ``RecordedReplies`` replays recorded calls from a replies table by joining
  on the record key, which makes a stage repeatable for backfills and tests.

Only rows with ``status == 'ok'`` reach a model; the others pass through.

Tables of texts (answers, lookups) are joined by sorting. Spark takes texts for much smaller than
they are and would send whole tables of them through the driver to every executor.
"""

from __future__ import annotations

import json
import os
import threading
import time
import urllib.error
import urllib.request
from dataclasses import dataclass, field
from typing import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from parley.functions.chat import answer_text
from parley.functions.chat import first_text, first_tool_calls
from parley.sessions import ship_modules
from parley.operators.tools import ToolSpec, build_conversation, check_tool_calls, message

CHOICES_TYPE = "array<struct<idx:int,content:string,tool_calls:array<struct<id:string,name:string,arguments:string>>>>"
MAX_COMPLETION_TOKENS = 2048
ROWS_AT_ONCE = 256
"""Answers that a task holds before it hands them on."""


@dataclass(frozen=True)
class ModelSpec:
    """A model to call: its id and the completion-token cap."""

    model: str
    max_tokens: int = MAX_COMPLETION_TOKENS


@dataclass(frozen=True)
class Agent:
    """A declared agent.

    ``prompt`` renders the user message from the input rows' columns
    (``input_column`` holds the agent's input text when it is applied to a
    column); ``tools`` are offered in a tool round; ``repeat_prompt`` repeats
    the user message after the tool results; ``handoff_topics`` receive its
    answers.
    """

    name: str
    system_message: str
    model: ModelSpec
    prompt: Callable[[], Column]
    input_column: str = "input_text"
    input_topic: str = ""
    handoff_topics: tuple[str, ...] = ()
    tools: tuple[ToolSpec, ...] = ()
    repeat_prompt: bool = False
    sanitize: bool = True

    def tool_declarations(self) -> str | None:
        return json.dumps([t.schema() for t in self.tools]) if self.tools else None


# ----------------------------------------------------------------------------- enrich_async


def _run_bounded(fn: Callable, items: list, max_in_flight: int, timeout_s: float) -> list:
    """Apply ``fn`` to every item with at most ``max_in_flight`` running; one result per item, in input order.

    A call's time starts when the call does. One that raises or exceeds
    ``timeout_s`` gives ``(None, message)`` and frees its slot at once; its
    thread is left behind, so a hanging service can't hold the task. Other
    threads go on to the next item.
    """
    out: list = [None] * len(items)
    todo, deadlines = iter(range(len(items))), {}
    lock, finished = threading.Lock(), threading.Event()

    def work() -> None:
        while True:
            with lock:
                i = next(todo, None)
                if i is None:
                    if not deadlines:
                        finished.set()
                    return
                deadlines[i] = time.monotonic() + timeout_s
            try:
                result = (fn(items[i]), None)
            except Exception as e:  # a failing call becomes a row error; other rows continue
                result = (None, f"{type(e).__name__}: {e}")
            with lock:
                if deadlines.pop(i, None) is None:
                    return  # too late: another thread has taken over
                out[i] = result

    def start(threads: int) -> None:
        for _ in range(threads):
            threading.Thread(target=work, daemon=True).start()

    start(min(len(items), max(1, max_in_flight)))
    wait = timeout_s
    while items and not finished.wait(wait):
        with lock:
            now = time.monotonic()
            late = [i for i, end in deadlines.items() if end <= now]
            for i in late:
                del deadlines[i]
                out[i] = (None, f"timed out after {timeout_s:g} s")
            wait = max(0.0, min(deadlines.values(), default=now + timeout_s) - now)
        start(len(late))
    return out


def enrich_async(df: DataFrame, call: Callable[[dict], object], result_type: str, *, input_cols: list[str],
                 max_in_flight: int = 10, timeout_s: float = 90.0, keep: list[str] | None = None) -> DataFrame:
    """Call an external service for every row, one output per input.

    ``call(row_dict)`` runs in executor threads, at most ``max_in_flight`` at
    a time per task, each limited to ``timeout_s`` seconds. Adds ``result``
    (of ``result_type``) and ``call_error`` (null on success). ``call`` must
    be picklable; build clients lazily inside it (one per task). ``keep``
    names the input columns to hand on, by default all: leave out long texts
    that only the call needs.
    """
    ship_modules(df.sparkSession)
    added = StructType.fromDDL(f"result {result_type}, call_error string")
    kept = [f for f in df.schema.fields if keep is None or f.name in keep]
    out_schema, kind = StructType(kept + added.fields), to_arrow_type(added["result"].dataType)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                res = _run_bounded(call, part.select(input_cols).to_pylist(), max_in_flight, timeout_s)
                new = [pa.array([r for r, _ in res], kind), pa.array([e for _, e in res], pa.string())]
                if keep is not None:
                    part = part.select([f.name for f in kept])
                yield pa.record_batch([*part.columns, *new], [*part.schema.names, "result", "call_error"])

    return df.mapInArrow(run, out_schema)


# ----------------------------------------------------------------------------- backends


def urllib_transport(url: str, body: bytes, headers: dict, timeout_s: float) -> bytes:
    """POST ``body`` to ``url`` and return the response body; the deadline covers the whole call."""
    req = urllib.request.Request(url, data=body, headers=headers, method="POST")
    with urllib.request.urlopen(req, timeout=timeout_s) as resp:
        return resp.read()


def request_body(row: dict) -> dict:
    """A chat-completions request from one request row."""
    msgs = []
    for m in row["messages"]:
        d = {"role": m["role"], "content": m["content"]}
        if m.get("tool_call_id"):
            d["tool_call_id"] = m["tool_call_id"]
        if m.get("tool_calls") is not None and len(m["tool_calls"]):
            d["tool_calls"] = [
                {"id": c["id"], "type": "function", "function": {"name": c["name"], "arguments": c["arguments"]}}
                for c in m["tool_calls"]
            ]
        msgs.append(d)
    body = {"model": row["model"], "messages": msgs, "max_completion_tokens": int(row["max_tokens"])}
    if row.get("tools"):
        body["tools"] = json.loads(row["tools"])
    return body


def parse_choices(payload: dict) -> list[dict]:
    """Choices of a chat-completions response in the replies' shape."""
    out = []
    for i, ch in enumerate(payload.get("choices") or []):
        msg = ch.get("message") or {}
        calls = [
            {"id": c.get("id"), "name": (c.get("function") or {}).get("name"),
             "arguments": (c.get("function") or {}).get("arguments")}
            for c in (msg.get("tool_calls") or [])
        ]
        out.append({"idx": ch.get("index", i), "content": msg.get("content"), "tool_calls": calls or None})
    return out


@dataclass
class ChatCompletionsBackend:
    """Live model over HTTP in the chat-completions format.

    The API key is read on the executors from the environment variable named
    by ``api_key_env``; it never enters a plan, a column or a log. Requests
    are spread over ``partitions`` tasks (default: the cluster's parallelism)
    by a hash of the record key, so the total load on the model is at most
    ``partitions * max_in_flight`` calls at a time. Rate limits and server
    errors are tried again up to ``retries`` times, after 1, 2, 4... seconds,
    within the call's time limit.
    """

    url: str
    api_key_env: str | None = None
    max_in_flight: int = 10
    timeout_s: float = 90.0
    partitions: int | None = None
    retries: int = 3
    transport: Callable[[str, bytes, dict, float], bytes] = field(default=urllib_transport)
    deterministic = True

    def _call(self, row: dict) -> list[dict]:
        return parse_choices(json.loads(self.post(json.dumps(request_body(row)))))

    def post(self, body: str) -> str:
        """Send one request body (JSON text) and return the response body; all tries together keep to the time limit."""
        end = time.monotonic() + self.timeout_s
        headers = {"Content-Type": "application/json"}
        if self.api_key_env:
            headers["Authorization"] = f"Bearer {os.environ[self.api_key_env]}"
        for attempt in range(self.retries + 1):
            try:
                return self.transport(self.url, body.encode(), headers, end - time.monotonic()).decode()
            except urllib.error.HTTPError as e:
                refused = e.code != 429 and e.code < 500
                if refused or attempt == self.retries or time.monotonic() + 2**attempt >= end:
                    raise
                time.sleep(2**attempt)
        raise AssertionError("unreachable")

    def answers(self, requests: DataFrame, *keep: str) -> DataFrame:
        """The answer to each request by its ``record_key`` and the columns ``keep``, without the request itself.

        A column ``request`` holds the requests' JSON if it was written before. Else they are written as JSON and responses parsed in the JVM; Python gets only the keys and the request.
        Every reading of the result calls the model, so store it first.
        """
        send = self.post

        def timed(row: dict):
            t0 = time.monotonic()
            text = send(row["_body"])
            return {"text": text, "latency_ms": int((time.monotonic() - t0) * 1000)}

        n = self.partitions or requests.sparkSession.sparkContext.defaultParallelism
        body = F.col("request") if "request" in requests.columns else request_json()
        req = requests.select("record_key", *keep, body.alias("_body")).repartition(n, "record_key")
        out = enrich_async(
            req, timed, "struct<text:string,latency_ms:int>", input_cols=["_body"],
            max_in_flight=self.max_in_flight, timeout_s=self.timeout_s, keep=["record_key", *keep],
        )
        return out.select("record_key", *keep, response_choices(F.col("result.text")).alias("choices"), "call_error",
                          F.col("result.latency_ms").alias("latency_ms"))

    def stored_answers(self, requests: DataFrame, call_no: int) -> DataFrame:
        """The answer to each request by ``record_key`` and ``agent``, stored so that reading it again calls nothing."""
        return self.answers(requests, "agent").checkpoint()

    def complete(self, requests: DataFrame, call_no: int) -> DataFrame:
        """``requests`` with their answers."""
        return with_answers(requests, self.stored_answers(requests, call_no))


def answers_only(backend, requests: DataFrame, call_no: int) -> DataFrame:
    """The answer to each request by ``record_key`` and ``agent``, without the request.

    A backend that stores its answers gives them as they are, so what reads them doesn't build the requests again.
    """
    if hasattr(backend, "stored_answers"):
        return backend.stored_answers(requests, call_no)
    done = _settle(backend.complete(requests, call_no), backend)
    return done.select("record_key", "agent", "choices", "call_error", *[c for c in ("reply_id",) if c in done.columns])


def with_answers(requests: DataFrame, answers: DataFrame) -> DataFrame:
    """``requests`` with the columns of ``answers``, which has one row per ``record_key``."""
    a = answers.drop("agent").withColumnRenamed("record_key", "_key")
    return requests.join(a.hint("merge"), requests["record_key"].eqNullSafe(a["_key"]), "left").drop("_key")


def request_json() -> Column:
    """The chat-completions request of a request row, as JSON text built in the JVM."""
    def tool_call(c):
        return F.struct(c.getField("id").alias("id"), F.lit("function").alias("type"),
                        F.struct(c.getField("name").alias("name"), c.getField("arguments").alias("arguments"))
                        .alias("function"))

    msgs = F.transform("messages", lambda m: F.struct(
        m.getField("role").alias("role"), m.getField("content").alias("content"),
        m.getField("tool_call_id").alias("tool_call_id"),
        F.when(F.size(m.getField("tool_calls")) > 0, F.transform(m.getField("tool_calls"), tool_call)).alias("tool_calls"),
    ))
    return F.to_json(F.struct(F.col("model"), msgs.alias("messages"), F.col("max_tokens").alias("max_completion_tokens"),
                              F.try_parse_json("tools").alias("tools")))


RESPONSE_TYPE = (
    "struct<choices:array<struct<index:int,message:struct<content:string,"
    "tool_calls:array<struct<id:string,function:struct<name:string,arguments:string>>>>>>>"
)


def response_choices(text: Column) -> Column:
    """Choices of a chat-completions response text, in the replies' shape; null when unreadable."""
    resp = F.from_json(text, RESPONSE_TYPE)
    def field(c: Column, *names: str) -> Column:
        for n in names:
            c = c.getField(n)
        return c

    return F.transform(resp.getField("choices"), lambda c, i: F.struct(
        F.coalesce(field(c, "index"), i).alias("idx"),
        field(c, "message", "content").alias("content"),
        F.transform(field(c, "message", "tool_calls"), lambda t: F.struct(
            field(t, "id").alias("id"), field(t, "function", "name").alias("name"),
            field(t, "function", "arguments").alias("arguments"),
        )).alias("tool_calls"),
    )).cast(CHOICES_TYPE)


@dataclass
class RecordedReplies:
    """Replays recorded model calls: ``replies`` has agent, call_no, ``key`` and choices.

    A request matches the recordings whose ``key`` equals its
    ``request_key`` column (by default the record key itself). When a key was
    called more than once, the greatest ``reply_id`` wins. A request without
    a recorded call gets null choices and an error.
    """

    replies: DataFrame
    key: str = "lead_message_id"
    request_key: str | None = None
    deterministic = True

    def complete(self, requests: DataFrame, call_no: int) -> DataFrame:
        r = self.replies.where(F.col("call_no") == call_no).where(F.col(self.key).isNotNull())
        best = r.groupBy(F.col("agent").alias("_agent"), F.col(self.key).alias("_key")).agg(
            F.max_by(F.struct("choices", "error", "latency_ms", "reply_id"), "reply_id").alias("_r")
        )
        match = requests[self.request_key or "record_key"]
        j = requests.join(best.hint("merge"), (requests["agent"] == best["_agent"]) & (match == best["_key"]), "left")
        return j.select(
            *[requests[c] for c in requests.columns],
            F.col("_r.choices").cast(CHOICES_TYPE).alias("choices"),
            F.when(F.col("_r").isNull(), F.lit("no recorded reply")).otherwise(F.col("_r.error")).alias("call_error"),
            F.col("_r.latency_ms").alias("latency_ms"),
            F.col("_r.reply_id").alias("reply_id"),
        )


# ----------------------------------------------------------------------------- predict


def _settle(df: DataFrame, backend) -> DataFrame:
    """Materialise a non-repeatable model pass before anything branches on it."""
    return df if getattr(backend, "deterministic", False) else df.checkpoint()


def _requests(df: DataFrame, agent: Agent, messages: Column, tools: str | None) -> DataFrame:
    return df.withColumn("agent", F.lit(agent.name)).withColumn("model", F.lit(agent.model.model)).withColumn(
        "max_tokens", F.lit(agent.model.max_tokens)
    ).withColumn("messages", messages).withColumn("tools", F.lit(tools).cast("string"))


def _per_agent(agents: dict[str, Agent], agent_col: str, attr) -> Column:
    """One attribute of the row's agent: a literal for one agent, a CASE over the agent column for several."""
    if len(agents) == 1:
        return F.lit(attr(next(iter(agents.values()))))
    expr = None
    for name, a in agents.items():
        cond, value = F.col(agent_col) == name, F.lit(attr(a))
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def _agent_requests(df: DataFrame, agents: dict[str, Agent], agent_col: str, messages: Column,
                    with_tools: bool) -> DataFrame:
    name = F.lit(next(iter(agents))) if len(agents) == 1 else F.col(agent_col)
    tools = _per_agent(agents, agent_col, lambda a: a.tool_declarations()) if with_tools else F.lit(None)
    return (
        df.withColumn("agent", name)
        .withColumn("model", _per_agent(agents, agent_col, lambda a: a.model.model))
        .withColumn("max_tokens", _per_agent(agents, agent_col, lambda a: a.model.max_tokens))
        .withColumn("messages", messages)
        .withColumn("tools", tools.cast("string"))
    )


def predict(df: DataFrame, agent: Agent, backend, *, key: str = "message_id", prompt: str = "prompt") -> DataFrame:
    """One completion per ok row from the agent's system message and the row's ``prompt``.

    ``key`` identifies the row (it spreads the calls over tasks and matches
    recorded replies).

    Adds ``choices``, ``call_error``, ``answer`` (choices joined by newlines)
    and sets ``status`` to 'error' when the call failed. Rows that are not ok
    pass through with null answers and cost no call.
    """
    ok = df.where(F.col("status") == "ok").withColumn("record_key", F.col(key))
    msgs = F.array(message("developer", F.lit(agent.system_message)), message("user", F.col(prompt)))
    done = backend.complete(_requests(ok, agent, msgs, None), 1)
    done = _settle(done, backend)
    done = done.withColumn("answer", answer_text("choices")).withColumn(
        "status", F.when(F.col("choices").isNull(), F.lit("error")).otherwise(F.col("status"))
    ).drop("record_key", "agent", "model", "max_tokens", "messages", "tools")
    rest = df.where(F.col("status") != "ok")
    return done.unionByName(rest, allowMissingColumns=True)


def tool_round(first: DataFrame, agent: Agent | dict[str, Agent], tool_results: DataFrame, misses: dict[str, str] | None = None) -> DataFrame:
    """Answer the tool calls of each first reply by joining ``(tool, lookup_key, result)``.

    Returns one row per record (``record_key``) with ``results`` (call id and
    content, in call order) and ``row_failed``. A lookup miss answers with an
    empty JSON object, or the tool's text in ``misses``; a bad call fails the record.
    """
    missed = F.lit("{}")
    for tool, text in (misses or {}).items():
        missed = F.when(F.col("tool") == tool, text).otherwise(missed)
    agents = agent if isinstance(agent, dict) else {agent.name: agent}
    calls = check_tool_calls(
        first.withColumn("reply_id", F.col("record_key")), {n: a.tools for n, a in agents.items()}
    ).drop("agent", "arguments")
    answered = calls.join(
        tool_results.withColumnRenamed("key", "lookup_key").hint("merge"), ["tool", "lookup_key"], "left"
    ).withColumn("content", F.coalesce(F.col("result"), missed))
    return answered.groupBy(F.col("reply_id").alias("record_key")).agg(
        F.array_sort(F.collect_list(F.struct("position", "call_id", "content"))).alias("_r"),
        F.max((F.col("status") != "ok").cast("int")).alias("_failed"),
    ).select(
        "record_key",
        F.transform("_r", lambda r: F.struct(r.call_id.alias("call_id"), r.content.alias("content"))).alias("results"),
        (F.col("_failed") == 1).alias("row_failed"),
    )


def predict_with_tools(df: DataFrame, agent: Agent | list[Agent], backend, tool_results: DataFrame, *,
                       key: str = "message_id", prompt: str = "prompt", agent_col: str = "agent_name") -> DataFrame:
    """Offer the agent's tools, answer the requested calls by lookups, ask again.

    Always two model calls per ok record, even when no tool was requested;
    tool requests in the second answer are ignored. A record whose first call
    failed, or that requested a bad tool call (undeclared tool, wrong
    arguments), becomes an error and gets no second call. Adds ``answer``,
    ``call_error`` and, when the backend reports them, ``first_reply_id`` and
    ``reply_id``. With a list of agents, ``agent_col`` names each row's agent,
    so several agents share one pass, one tool join and one second pass.
    ``key`` must identify one row: tool calls are regrouped by it.
    """
    agents = {a.name: a for a in (agent if isinstance(agent, (list, tuple)) else [agent])}
    ok = df.where(F.col("status") == "ok").withColumn("record_key", F.col(key))
    system, user = _per_agent(agents, agent_col, lambda a: a.system_message), F.col(prompt)
    first_msgs = F.array(message("developer", system), message("user", user))
    first = answers_only(backend, _agent_requests(ok, agents, agent_col, first_msgs, True), 1)
    replied = first.where(F.col("choices").isNotNull())
    told = with_answers(replied.select("record_key", "choices"), tool_round(replied, agents, tool_results))
    told = told.where(~F.coalesce(F.col("row_failed"), F.lit(False))).drop("row_failed")
    go = with_answers(ok, told).where(F.col("choices").isNotNull())
    calls = F.coalesce(first_tool_calls("choices"),
                       F.array().cast("array<struct<id:string,name:string,arguments:string>>"))
    repeat = _per_agent(agents, agent_col, lambda a: a.repeat_prompt)
    talk = build_conversation(system, user, calls, F.col("results"), repeat, first_text("choices"))
    second = answers_only(backend, _agent_requests(go, agents, agent_col, talk, False).drop("choices", "results"), 2)

    # Rows meet only the outcome of their calls. A record that got a first reply but no second call had a bad tool call.
    ids = ["reply_id"] if "reply_id" in first.columns else []
    outcome = with_answers(
        first.select("record_key", F.col("choices").isNotNull().alias("_replied"), F.col("call_error").alias("_first_error"),
                     *[F.col(c).alias(f"first_{c}") for c in ids]),
        second.select("record_key", F.lit(True).alias("_asked"), answer_text("choices").alias("answer"), "call_error", *ids),
    )
    replied, asked = F.coalesce("_replied", F.lit(False)), F.col("_asked").isNotNull()
    error = F.when(~replied, F.coalesce("_first_error", F.lit("no answer"))).when(~asked, "bad tool call").otherwise(F.col("call_error"))
    out = with_answers(ok, outcome.withColumn("call_error", error)).withColumn(
        "status", F.when(F.col("answer").isNull(), F.lit("error")).otherwise(F.col("status"))
    ).drop("record_key", "_replied", "_first_error", "_asked")
    return out.unionByName(df.where(F.col("status") != "ok"), allowMissingColumns=True)
