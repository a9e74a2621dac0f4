"""Running declared agents: on a column, over topics with hand-offs, or as a SQL function.

``apply_agent`` applies any agent to a text column: sanitise, render the
prompt, one plain model call (no tools) or a tool round (with tools), then a
failure policy. ``run_agents`` runs a list of agents, each over its input
topic, and sends every answer to each of the agent's hand-off topics: one
inference serves all of them. ``register_agent_function`` exposes an agent as
a string-to-string SQL function.
"""

from __future__ import annotations

import json
import re
from typing import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.functions.text import NON_PRINTABLE_ASCII, sanitize
from parley.operators import inference as M
from parley.sessions import ship_modules
from parley.sources.stage import once

DEAD_LETTER, PASSTHROUGH, SENTINEL, MESSAGE = "dead_letter", "passthrough", "sentinel", "message"
FAILED = "failed"


def apply_failure_policy(df: DataFrame, policy: str, original: str = "raw_data") -> DataFrame:
    """Sink and value of each row under a failure policy.

    ok rows go to 'main' with their answer. Failed rows go to 'dead_letter'
    with their original text (``dead_letter``), or to 'main' with the
    original text (``passthrough``), the text 'failed' (``sentinel``) or the
    error message (``message``). Skipped rows continue on 'main' unchanged.
    """
    if policy not in (DEAD_LETTER, PASSTHROUGH, SENTINEL, MESSAGE):
        raise ValueError(f"unknown failure policy {policy!r}")
    err = F.col("status") == "error"
    value = (
        F.when(F.col("status") == "ok", F.col("answer"))
        .when(err & F.lit(policy == SENTINEL), F.lit(FAILED))
        .when(err & F.lit(policy == MESSAGE), F.coalesce(F.col("call_error"), F.lit("error")))
        .otherwise(F.col(original))
    )
    sink = F.when(err & F.lit(policy == DEAD_LETTER), "dead_letter").otherwise("main")
    return df.withColumn("value", value).withColumn("sink", sink)


def apply_agent(df: DataFrame, agent: M.Agent, backend, text_col: str, *, key: str = "message_id",
                tool_results: DataFrame | None = None, policy: str = DEAD_LETTER) -> DataFrame:
    """Apply ``agent`` to ``text_col``: sanitise, render, one or two model calls, failure policy.

    The agent's prompt reads ``agent.input_column``, filled here from
    ``text_col`` (sanitised unless the agent turns it off). Rows need a
    ``status``; only 'ok' rows reach the model.
    """
    src = F.col(text_col)
    df = df.withColumn(agent.input_column, sanitize(src) if agent.sanitize else src)
    df = df.withColumn("prompt", agent.prompt())
    if agent.tools:
        if tool_results is None:
            raise ValueError(f"agent {agent.name} declares tools; pass their tool_results table")
        out = M.predict_with_tools(df, agent, backend, tool_results, key=key)
    else:
        out = M.predict(df, agent, backend, key=key)
    return apply_failure_policy(out, policy, text_col)


def run_agents(agents: list[M.Agent], inputs: dict[str, DataFrame], backend,
               tool_results: dict[str, DataFrame] | None = None, *, text_col: str = "raw_data",
               key: str = "message_id", target: str | None = None) -> DataFrame:
    """Run the agents in order, each over its input topic, and hand every answer to each hand-off topic.

    ``inputs`` maps topic names to topic DataFrames (``key``, ``text_col``,
    ``status``). An agent may also read a topic that earlier agents hand off
    to. Returns ``(agent, topic, message_id, value, status)``: one row per
    answer and hand-off topic, a topic listed twice counted once. Failed rows
    keep their text and go to the topic ``<agent>.dead_letters``; skipped rows
    without text go nowhere. The model is called once per record.

    With ``target``, each agent's rows are written there once, in a folder
    per topic, and a re-run reads them back instead of calling the model.
    """
    topics, outs = dict(inputs), []
    for agent in agents:
        if agent.input_topic not in topics:
            raise KeyError(f"no input for topic {agent.input_topic!r} of agent {agent.name}")

        def answers(agent: M.Agent = agent, rows: DataFrame = topics[agent.input_topic]) -> DataFrame:
            done = apply_agent(rows, agent, backend, text_col, key=key, tool_results=(tool_results or {}).get(agent.name))
            handoffs = F.array(*[F.lit(t) for t in dict.fromkeys(agent.handoff_topics)]).cast("array<string>")
            failed = F.array(F.lit(f"{agent.name}.dead_letters"))
            topic = F.explode(F.when(F.col("sink") == "main", handoffs).otherwise(failed))
            return done.where((F.col("status") != "skipped") | F.col("value").isNotNull()).select(
                F.lit(agent.name).alias("agent"), topic.alias("topic"), F.col(key).alias("message_id"), "value", "status")

        spark = topics[agent.input_topic].sparkSession
        out = once(spark, f"{target}/{agent.name}", answers, ["topic"]) if target else answers()
        outs.append(out.select("agent", "topic", "message_id", "value", "status"))
        for topic in dict.fromkeys(agent.handoff_topics):
            handed = out.where(F.col("topic") == topic).select(
                F.col("message_id").alias(key), F.col("value").alias(text_col), "status")
            topics[topic] = topics[topic].unionByName(handed, allowMissingColumns=True) if topic in topics else handed
    result = outs[0]
    for o in outs[1:]:
        result = result.unionByName(o)
    return result


def _host(url: str) -> str | None:
    """The host of a URL, by the rule of ``functions.text.url_host``."""
    host = re.sub(r"[/?#:].*$", "", re.sub(r"^www\.", "", re.sub(r"^.*?://", "", url.lower())))
    return host if "." in host else None


def tool_answer(agent: M.Agent, call: dict, answers: list[dict]) -> str:
    """The answer to one requested tool call from a row's ``answers``; '{}' when nothing is on file.

    Raises for an undeclared tool or arguments that aren't exactly the declared strings.
    """
    spec = next((t for t in agent.tools if t.name == call["name"]), None)
    if spec is None:
        raise ValueError(f"unknown tool {call['name']!r}")
    args = json.loads(call["arguments"])
    if not isinstance(args, dict) or set(args) != set(spec.parameters) or not all(isinstance(v, str) for v in args.values()):
        raise ValueError(f"bad arguments for tool {spec.name!r}")
    wanted = args[spec.key_param]
    if spec.key_kind == "email":
        wanted = wanted.strip().lower()
    elif spec.key_kind == "host":
        wanted = _host(wanted)
    return next((a["result"] for a in answers if a["tool"] == spec.name and a["key"] == wanted), "{}")


def register_agent_function(spark: SparkSession, name: str, agent: M.Agent, backend: M.ChatCompletionsBackend,
                            render: Callable[[str], str]) -> None:
    """Register ``agent`` as the SQL function ``name(text, answers) -> answer``.

    The function runs as an Arrow-batched iterator UDF, marked
    non-deterministic so the optimizer never calls it twice for one row. One
    backend client serves a task; at most ``backend.max_in_flight`` calls run
    at once. ``render`` turns the sanitised input into the user prompt.
    ``answers`` (``array<struct<tool, key, result>>``, may be null) is what
    the agent's tools can tell about this row: join it in SQL. A failing row,
    also one with a bad tool call, returns its error text.
    """
    ship_modules(spark)
    non_ascii = re.compile(NON_PRINTABLE_ASCII)
    declared, system = agent.tool_declarations(), agent.system_message
    model, max_tokens = agent.model.model, agent.model.max_tokens
    shown = M.Agent(agent.name, system, agent.model, prompt=None, tools=agent.tools)
    clean_input, repeat = agent.sanitize, agent.repeat_prompt
    call, in_flight, timeout_s = backend._call, backend.max_in_flight, backend.timeout_s

    def one(row: tuple) -> str | None:
        text, answers = row
        if text is None:
            return None
        msgs = [{"role": "developer", "content": system},
                {"role": "user", "content": render(non_ascii.sub("", text) if clean_input else text)}]
        request = {"model": model, "max_tokens": max_tokens, "messages": msgs, "tools": declared}
        choices = sorted(call(request), key=lambda c: c["idx"])
        if declared:
            first = choices[0] if choices else {}
            calls = first.get("tool_calls") or []
            msgs = [*msgs, {"role": "assistant", "content": first.get("content") or "", "tool_calls": calls}]
            found = [] if answers is None else list(answers)
            msgs += [{"role": "tool", "content": tool_answer(shown, c, found), "tool_call_id": c["id"]} for c in calls]
            if repeat:
                msgs.append(msgs[1])
            choices = sorted(call({**request, "messages": msgs, "tools": None}), key=lambda c: c["idx"])
        return "\n".join((c.get("content") or "") for c in choices)

    @F.pandas_udf("string")
    def agent_fn(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, answers in batches:
            # two calls for an agent with tools, each with its own time limit
            done = M._run_bounded(one, list(zip(texts, answers, strict=True)), in_flight, timeout_s * (2 if declared else 1))
            yield pd.Series([r if e is None else e for r, e in done], dtype=object)

    spark.udf.register(name, agent_fn.asNondeterministic())
