"""Jobs for the sales team: whom to contact now, what became of scores, and which drafts would mail a lead twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.functions.text import norm_email, norm_email_strict, strip_ws
from parley.operators import lookups as L
from parley.operators.intake import OK
from parley.operators.ranking import numbered_in_order
from parley.plans import stages
from parley.plans.intake import SANITIZED_LEADS_CTE, SCORED_CTE, scored_lead_status_upsert
from parley.plans.lookups import CRM_CURRENT_CTE
from parley.plans.replies import CAMPAIGNS_CTE, campaigns
from parley.sources.tables import read_table

ACTIVELY_ENGAGE = "Actively Engage"


def _scored_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current evaluation of each lead email, with the time and the talking points of its message."""
    told = stages.scored(spark, tables_dir).where(F.col("status") == OK).select("message_id", "produced_ts", "talking_points")
    return scored_lead_status_upsert(spark, tables_dir).join(told, "message_id")


def _interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current CRM interactions, with the email that they match leads by."""
    crm = L.crm_current(read_table(spark, tables_dir, "crm_interactions"))
    return crm.withColumn("email_norm", norm_email_strict("contact_email")).where("email_norm is not null")


def sales_contact_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leads to contact now, best score first: to engage, and not contacted since they were scored."""
    people = _scored_people(spark, tables_dir).where(F.col("next_step") == ACTIVELY_ENGAGE)
    last = _interactions(spark, tables_dir).groupBy("email_norm").agg(F.max("interaction_ts").alias("last"))
    waiting = people.join(last, "email_norm", "left").where("last is null or last <= produced_ts")
    valid = F.when(F.col("score_value").between(0, 100), F.col("score_value"))
    waiting = waiting.select("email_norm", "message_id", "score_value", "talking_points")
    return numbered_in_order(waiting, [valid.desc_nulls_last(), F.col("message_id").desc()], "position")


def score_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per score bucket: leads, and those contacted and won in the CRM after they were scored, with the value won.

    Every email has one evaluation, so each interaction meets one lead at most; outcomes are added up
    per email before anything else is joined.
    """
    people = _scored_people(spark, tables_dir).select("email_norm", "produced_ts", "score_value")
    later = _interactions(spark, tables_dir).join(people.select("email_norm", "produced_ts"), "email_norm").where("interaction_ts > produced_ts")
    won = F.lower("status") == "closed won"
    outcome = later.groupBy("email_norm").agg(F.lit(1).alias("contacted"), F.max(won.cast("int")).alias("won"), F.sum(F.when(won, F.col("deal_value"))).alias("value"))
    score = F.col("score_value")
    bucket = F.when(score == 100, 9).when(score.between(0, 99), F.floor(score / 10)).otherwise(-1).cast("int")
    return people.join(outcome, "email_norm", "left").groupBy(bucket.alias("bucket")).agg(
        F.count("*").alias("leads"),
        F.count("contacted").alias("contacted"),
        F.coalesce(F.sum("won"), F.lit(0)).alias("won"),
        F.sum("value").cast("decimal(22,2)").alias("won_value"),
    )


def duplicate_campaign_sends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sendable campaign of leads that have more than one, with the newest marked to keep.

    A person who wrote several messages is one lead, known by email; a message without one stands for itself.
    """
    sendable = F.exists("emails", lambda e: F.coalesce(strip_ws(e.to) != "", F.lit(False)))
    drafts = campaigns(spark, tables_dir).where(sendable & F.col("lead_message_id").isNotNull())
    leads = stages.leads(spark, tables_dir).where(F.col("status") == OK)
    known = leads.select(F.col("message_id").alias("lead_message_id"), norm_email("email").alias("email")).where("email != ''")
    drafts = drafts.join(known, "lead_message_id", "left").withColumn("lead_key", F.coalesce("email", F.col("lead_message_id").cast("string")))
    newest = F.max_by("reply_id", F.struct("requested_ts", "reply_id"))
    several = drafts.groupBy("lead_key").agg(F.count("*").alias("campaigns"), newest.alias("newest")).where("campaigns > 1")
    return drafts.join(several, "lead_key").select("reply_id", "lead_key", "campaign_type", "campaigns", (F.col("reply_id") == F.col("newest")).alias("keep"))


# ----------------------------------------------------------------------------- result statements (DuckDB SQL)

PEOPLE_CTE = f"""{SCORED_CTE}, {CRM_CURRENT_CTE},
people AS (
  SELECT lower(trim(email)) AS email_norm, message_id, produced_ts, score_value, next_step, talking_points FROM scored_rows
  WHERE status = 'ok' AND email IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY lower(trim(email)) ORDER BY message_id DESC) = 1),
touches AS (
  SELECT p.email_norm, c.* FROM people p JOIN crm_current c ON lower(trim(c.contact_email)) = p.email_norm
  WHERE NOT contains(p.email_norm, ' at ') AND c.interaction_ts > p.produced_ts)"""

SALES_CONTACT_LIST_SQL = f"""WITH {PEOPLE_CTE}
SELECT email_norm, message_id, score_value, talking_points,
       row_number() OVER (ORDER BY CASE WHEN score_value BETWEEN 0 AND 100 THEN score_value END DESC NULLS LAST, message_id DESC) AS position
FROM people WHERE next_step = 'Actively Engage' AND email_norm NOT IN (SELECT email_norm FROM touches)"""

SCORE_OUTCOMES_SQL = f"""WITH {PEOPLE_CTE}
SELECT CAST(CASE WHEN score_value = 100 THEN 9 WHEN score_value BETWEEN 0 AND 99 THEN score_value // 10 ELSE -1 END AS INTEGER) AS bucket,
       count(DISTINCT p.email_norm) AS leads, count(DISTINCT t.email_norm) AS contacted,
       count(DISTINCT t.email_norm) FILTER (WHERE lower(t.status) = 'closed won') AS won,
       sum(t.deal_value) FILTER (WHERE lower(t.status) = 'closed won') AS won_value
FROM people p LEFT JOIN touches t ON t.email_norm = p.email_norm GROUP BY 1"""

DUPLICATE_CAMPAIGN_SENDS_SQL = f"""WITH {SANITIZED_LEADS_CTE}, {CAMPAIGNS_CTE},
drafts AS (
  SELECT c.*, coalesce(nullif(lower(trim(l.email)), ''), CAST(lead_message_id AS VARCHAR)) AS lead_key
  FROM campaigns c LEFT JOIN lead_rows l ON l.message_id = c.lead_message_id AND l.status = 'ok'
  WHERE lead_message_id IS NOT NULL AND len(list_filter(emails, lambda e: coalesce(trim(e.to), '') <> '')) > 0)
SELECT reply_id, lead_key, campaign_type, count(*) OVER (PARTITION BY lead_key) AS campaigns,
       row_number() OVER (PARTITION BY lead_key ORDER BY requested_ts DESC, reply_id DESC) = 1 AS keep
FROM drafts QUALIFY campaigns > 1"""
