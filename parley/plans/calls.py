"""Jobs about single model calls: which records still need one, and the full request of a tool round."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.functions.chat import first_text, first_tool_calls
from parley.operators import inference as M
from parley.operators import replies as R
from parley.operators.tools import HOTEL_REVIEWS, build_conversation
from parley.plans import agents, catalog, stages
from parley.plans.replies import ANSWERS_CTE, TOOL_CALLS_CTE
from parley.sources.tables import read_table


def is_final_call() -> Column:
    """Whether a reply answers an agent's last request; scoring has one, the other agents two."""
    return F.col("call_no") == F.when(F.col("agent") == catalog.SCORING.name, 1).otherwise(2)


def model_call_retry_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records without a usable final answer after all their calls. Answers must be JSON objects, but for research reports."""
    columns = ["agent", "call_no", "lead_message_id", "request_message_id", "requested_ts", "choices"]
    both = [read_table(spark, tables_dir, t) for t in ("model_replies", "run_replies")]
    calls = both[0].unionByName(both[1], allowMissingColumns=True).select(*columns)
    record = F.when(F.col("agent") == catalog.HOTEL.name, F.col("request_message_id")).otherwise(F.col("lead_message_id"))
    calls = R.parsed_answers(calls.withColumn("record_id", record).where("record_id is not null"))
    answered, final = F.col("choices").isNotNull(), is_final_call()
    readable = F.col("obj").isNotNull() | (F.col("agent") == catalog.RESEARCH.name)
    return calls.groupBy("agent", "record_id").agg(
        F.count("*").alias("calls"),
        F.count_if(~answered).alias("unanswered"),
        F.count_if(final & answered & ~readable).alias("unreadable"),
        F.max("requested_ts").alias("last_requested_ts"),
        F.count_if(final & answered & readable).alias("usable"),
    ).where("usable = 0").drop("usable")


def _prompts(spark: SparkSession, tables_dir: str, first: DataFrame) -> DataFrame:
    """``first`` replies with the ``prompt`` that their agent renders for the record."""
    leads = agents.with_lead_json(stages.leads(spark, tables_dir).where("status = 'ok'")).select(F.col("message_id").alias("lead_message_id"), "lead_json")
    scores = stages.answers(spark, tables_dir).where((F.col("agent") == catalog.SCORING.name) & F.col("obj").isNotNull())
    scores = scores.groupBy("lead_message_id").agg(F.max_by(F.to_json("obj"), "reply_id").alias("evaluation_json"))
    hotels = stages.hotel_requests(spark, tables_dir).where("status = 'ok'").select(F.col("message_id").alias("request_message_id"), "request_text")
    told = first.join(leads.hint("merge"), "lead_message_id", "left").join(scores.hint("merge"), "lead_message_id", "left")
    told = told.join(hotels.hint("merge"), "request_message_id", "left")
    prompt = F.lit(None).cast("string")
    for agent in (catalog.RESEARCH, catalog.OUTREACH, catalog.NURTURE, catalog.HOTEL):
        prompt = F.when(F.col("agent") == agent.name, agent.prompt()).otherwise(prompt)
    return told.select(*first.columns, prompt.alias("prompt"))


def tool_round_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The second request of every tool round whose calls are all good, as a chat service takes it.

    It repeats the conversation so far with the reply's own text and tool calls and adds what the lookups find.
    """
    offering = {a.name: a for a in catalog.AGENTS.values() if a.tools}
    first = read_table(spark, tables_dir, "model_replies").where((F.col("call_no") == 1) & F.col("choices").isNotNull() & F.col("agent").isin(*offering))
    first = first.select("reply_id", "agent", "model", "choices", "lead_message_id", "request_message_id")
    found = agents.lead_tool_results(spark, tables_dir).unionByName(agents.hotel_tool_results(spark, tables_dir))
    rounds = M.tool_round(first.select(F.col("reply_id").alias("record_key"), "agent", "choices"), offering, found, {HOTEL_REVIEWS.name: agents.NO_REVIEWS})
    asked = _prompts(spark, tables_dir, first).join(rounds.withColumnRenamed("record_key", "reply_id").hint("merge"), "reply_id", "left").where("row_failed is null or not row_failed")

    def of_agent(attr) -> Column:
        return F.create_map(*(F.lit(x) for a in offering.values() for x in (a.name, attr(a))))[F.col("agent")]

    calls = F.coalesce(first_tool_calls("choices"), F.array().cast("array<struct<id:string,name:string,arguments:string>>"))
    text = first_text("choices")
    messages = build_conversation(of_agent(lambda a: a.system_message), F.col("prompt"), calls, F.col("results"), of_agent(lambda a: a.repeat_prompt), F.coalesce(text, F.lit("")))
    asked = asked.select("reply_id", "model", messages.alias("messages"), text.alias("assistant_text"), of_agent(lambda a: a.tool_declarations()).alias("tools"), of_agent(lambda a: a.model.max_tokens).alias("max_tokens"))
    return asked.select("reply_id", M.request_json().alias("request"), "assistant_text", F.size("messages").alias("n_messages"))


# ----------------------------------------------------------------------------- result statements (DuckDB SQL)

MODEL_CALL_RETRY_LIST_SQL = f"""WITH both_replies AS (
  SELECT agent, call_no, lead_message_id, request_message_id, requested_ts, choices FROM model_replies
  UNION ALL SELECT agent, call_no, lead_message_id, NULL, requested_ts, choices FROM run_replies),
{ANSWERS_CTE.replace("FROM model_replies", "FROM both_replies")},
c AS (
  SELECT *, CASE agent WHEN 'hotel_insights' THEN request_message_id ELSE lead_message_id END AS record_id,
         choices IS NOT NULL AND call_no = CASE agent WHEN 'lead_scoring' THEN 1 ELSE 2 END AS final,
         agent = 'lead_research' OR obj IS NOT NULL AS readable
  FROM parsed)
SELECT agent, record_id, count(*) AS calls, count(*) FILTER (WHERE choices IS NULL) AS unanswered,
       count(*) FILTER (WHERE final AND NOT readable) AS unreadable, max(requested_ts) AS last_requested_ts
FROM c WHERE record_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) FILTER (WHERE final AND readable) = 0"""

TOOL_ROUND_SHAPE_SQL = f"""WITH {TOOL_CALLS_CTE}
SELECT m.reply_id, list_sort(m.choices)[1].content AS assistant_text,
       CAST(3 + coalesce(len(list_sort(m.choices)[1].tool_calls), 0) + CASE m.agent WHEN 'hotel_insights' THEN 0 ELSE 1 END AS INTEGER) AS n_messages
FROM model_replies m
WHERE call_no = 1 AND choices IS NOT NULL AND agent <> 'lead_scoring' AND reply_id NOT IN (SELECT reply_id FROM resolved WHERE row_failed)"""
"""All of ``tool_round_request`` but the request itself."""
