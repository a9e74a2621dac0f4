"""The lead flow as four separate streams that only their topics join.

Research, scoring, outreach and nurture are checkpointed queries of their own. Each reads one
topic, looks up the model's answer for every lead and writes its result to the next topic; what
fails goes to the stage's dead letters with the reason. Stages can be stopped, restarted and
scaled one by one: progress is kept in the checkpoint and the topics are written by Spark's
exactly-once file sink, so each message stands once in its topic.

Answers come from a table of recorded model calls, joined to the stream. A lead takes its newest
final answer. To call a live model from a stream, see ``parley.streaming.chain``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parley.functions import json as J
from parley.operators import replies as R
from parley.operators.intake import OK, SKIPPED, parse_leads
from parley.operators.replies import EMAIL_STRUCT
from parley.plans.agents import CAMPAIGN_LABELS, set_context
from parley.sources.topics import read_topic, write_topic

INCOMING, RESEARCHED, SCORED, CAMPAIGNS = "incoming_leads", "lead_ingestion_output", "lead_scoring_output", "email_campaigns"
DEAD_LETTERS = "dead_letters"


def newest_answers(replies: DataFrame, agent: str) -> DataFrame:
    """The recorded reply of each lead's newest answered final call to ``agent``; ties go to the greater ``reply_id``."""
    final = (F.col("call_no") == (1 if agent == "lead_scoring" else 2)) & F.col("choices").isNotNull()
    r = replies.where(final & (F.col("agent") == agent) & F.col("lead_message_id").isNotNull())
    columns = ["reply_id", "agent", "call_no", "requested_ts", "choices"]
    newest = F.max_by(F.struct(*columns), F.struct("requested_ts", "reply_id"))
    return r.groupBy("lead_message_id").agg(newest.alias("r")).select("lead_message_id", "r.*")


def _sent(df: DataFrame, topic: str, value: Column, done: Column) -> DataFrame:
    """Rows of the stage's topic; failed leads keep their text and go to the dead letters."""
    done = F.coalesce(done, F.lit(False))
    return df.select("message_id", "produced_ts", F.when(done, value).otherwise(F.col("raw_data")).alias("raw_data"), F.when(done, topic).otherwise(DEAD_LETTERS).alias("topic"))


def research(messages: DataFrame, replies: DataFrame) -> DataFrame:
    """Lead messages to researched leads, the report set as the document's ``context``.

    Copies of a message count once. Messages without a lead are for other readers of the topic and go nowhere.
    """
    reports = R.join_choices(newest_answers(replies, "lead_research")).select(F.col("lead_message_id").alias("message_id"), "text")
    leads = parse_leads(messages).join(reports, "message_id", "left")
    return _sent(leads.where(F.col("status") != SKIPPED), RESEARCHED, set_context(F.col("doc"), F.col("text")), (F.col("status") == OK) & F.col("text").isNotNull())


def scoring(researched: DataFrame, replies: DataFrame) -> DataFrame:
    """Researched leads to scored leads: only the lead and its evaluation go on."""
    found = R.parse_evaluation(newest_answers(replies, "lead_scoring")).drop("reply_id").withColumnRenamed("lead_message_id", "message_id")
    leads = researched.withColumn("doc", F.try_parse_json("raw_data")).join(found, "message_id", "left")
    leads = J.extract(leads, "doc", [("lead", "$.lead_data", "variant")])
    evaluation = F.struct("score", "next_step", "talking_points").alias("lead_evaluation")
    return _sent(leads, SCORED, F.to_json(F.struct(F.col("lead").alias("lead_data"), evaluation)), F.col("status") == OK)


def campaign(scored: DataFrame, replies: DataFrame, agent: str) -> DataFrame:
    """Scored leads whose next step is the agent's label to campaigns; the others are left to other stages."""
    drafts = R.merge_campaigns(newest_answers(replies, agent)).select(F.col("lead_message_id").alias("message_id"), "campaign_type", "emails")
    leads = J.extract(scored.withColumn("doc", F.try_parse_json("raw_data")), "doc", [("next_step", "$.lead_evaluation.next_step", "string")])
    leads = leads.where(F.col("next_step") == CAMPAIGN_LABELS[agent]).join(drafts, "message_id", "left")
    return _sent(leads, CAMPAIGNS, F.to_json(F.struct("campaign_type", "emails")), F.col("campaign_type").isNotNull())


STAGES = {
    "research": (None, INCOMING, research),
    "scoring": ("research", RESEARCHED, scoring),
    "outreach": ("scoring", SCORED, lambda df, replies: campaign(df, replies, "active_outreach")),
    "nurture": ("scoring", SCORED, lambda df, replies: campaign(df, replies, "nurture_campaign")),
}
"""Each stage with the stage that writes its input topic, that topic, and its step."""


def start_stage(spark: SparkSession, name: str, root: str, replies: DataFrame, source: str | None = None, *, available_now: bool = True, max_per_trigger: int | None = None) -> StreamingQuery:
    """Start one stage, or go on where it stopped.

    Topics lie under ``root`` in the folder of the stage that writes them. ``source`` is the folder of the incoming leads, which
    only ``research`` reads. The stage before must have been started once. With ``available_now`` the query
    ends when it has read all that is there.
    """
    before, topic, step = STAGES[name]
    messages = read_topic(spark, topic, path=f"{root}/{before}" if before else source, stream=True, of_many=before is not None, max_per_trigger=max_per_trigger)
    return write_topic(step(messages, replies), f"{root}/{name}", checkpoint=f"{root}/_checkpoints/{name}", available_now=available_now)


def lead_states(spark: SparkSession, root: str, leads: DataFrame) -> DataFrame:
    """How far each of ``leads`` (``message_id``) has come, with what the topics say of it; null for topics it hasn't reached."""

    def topic(stage: str, name: str, fields: list[tuple[str, str, str]]) -> DataFrame:
        rows = read_topic(spark, name, path=f"{root}/{stage}", of_many=True).select("message_id", F.try_parse_json("raw_data").alias("doc"))
        return J.extract(rows, "doc", fields).drop("doc")

    researched = topic("research", RESEARCHED, [("context", "$.context", "string")]).withColumn("_researched", F.lit(True))
    scored = topic("scoring", SCORED, [("score", "$.lead_evaluation.score", "string"), ("next_step", "$.lead_evaluation.next_step", "string")]).withColumn("_scored", F.lit(True))
    drafts = [read_topic(spark, CAMPAIGNS, path=f"{root}/{s}", of_many=True) for s in ("outreach", "nurture")]
    emails = F.from_json("raw_data", f"emails array<{EMAIL_STRUCT}>").getField("emails").alias("emails")
    drafted = drafts[0].unionByName(drafts[1]).select("message_id", emails, F.lit(True).alias("_drafted"))
    all_ = leads.select("message_id").join(researched, "message_id", "left").join(scored, "message_id", "left").join(drafted, "message_id", "left")
    last = F.when(F.col("_drafted"), CAMPAIGNS).when(F.col("_scored"), SCORED).when(F.col("_researched"), RESEARCHED).otherwise(INCOMING)
    return all_.select("message_id", last.alias("last_topic"), "context", "score", "next_step", "emails")
