"""Topic contracts: the checks each topic's JSON schema declares.

Each check returns a ``violations`` list of codes in a fixed order and a
``valid`` flag, computed with column expressions only (``array_compact`` of
conditional codes), so validation adds no shuffle and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parley.functions import json as J
from parley.functions.text import EMAIL_PATTERN, URI_PATTERN, strip_ws

NEXT_STEPS = ("Actively Engage", "Nurture", "Disqualify")
EMAILS_PER_CAMPAIGN = {"Actively Engage": 1, "Nurture": 3}


def _blank(c: Column) -> Column:
    return c.isNull() | (strip_ws(c) == "")


def _codes(*pairs: tuple[Column, str]) -> Column:
    return F.array_compact(F.array(*[F.when(cond, F.lit(code)) for cond, code in pairs]))


def _finish(df: DataFrame, keys: list[str], violations: Column) -> DataFrame:
    return df.select(*keys, violations.alias("violations")).withColumn("valid", F.size("violations") == 0)


def _lead_rules() -> list[tuple[Column, str]]:
    email, site = F.col("email"), F.col("company_website")
    return [
        (_blank(F.col("name")), "missing_name"),
        (_blank(email), "missing_email"),
        (_blank(F.col("company_name")), "missing_company_name"),
        (_blank(F.col("lead_source")), "missing_lead_source"),
        (_blank(F.col("job_title")), "missing_job_title"),
        (~_blank(email) & ~email.rlike(EMAIL_PATTERN), "bad_email"),
        (~_blank(site) & ~site.rlike(URI_PATTERN), "bad_website"),
    ]


def validate_leads(leads: DataFrame) -> DataFrame:
    """Required lead fields, email and URI formats of parsed leads."""
    return _finish(leads, ["message_id"], _codes(*_lead_rules()))


def validate_research(researched: DataFrame) -> DataFrame:
    """The rules of leads, and a top-level ``context`` in ``doc`` that is text or null. A null counts as a context, a missing key doesn't."""
    leads = J.extract(researched, "doc", [("_context", "$.context", "kind")])
    kind = F.col("_context")
    return _finish(leads, ["message_id"], _codes(*_lead_rules(), (kind.isNull(), "missing_context"), (~kind.isin("string", "null"), "bad_context")))


def validate_scoring(scored: DataFrame) -> DataFrame:
    """Score an integer 0-100, a known next step, at least three talking points."""
    score, value, tp = F.col("score"), F.col("score_value"), F.col("talking_points")
    v = _codes(
        (score.isNull() | (score == ""), "missing_score"),
        (score.isNotNull() & (score != "") & value.isNull(), "score_not_integer"),
        ((value < 0) | (value > 100), "score_out_of_range"),
        (~F.coalesce(F.col("next_step").isin(*NEXT_STEPS), F.lit(False)), "bad_next_step"),
        (tp.isNull(), "missing_talking_points"),
        (tp.isNotNull() & (F.size(tp) < 3), "few_talking_points"),
    )
    return _finish(scored, ["message_id"], v)


def validate_campaigns(campaign: DataFrame) -> DataFrame:
    """Email count per campaign type, required email fields and recipient format."""
    emails, ctype = F.col("emails"), F.col("campaign_type")
    expected = F.when(ctype == "Actively Engage", 1).when(ctype == "Nurture", 3)
    wrong = emails.isNotNull() & (expected.isNull() | (F.size(emails) != expected))

    def some(pred) -> Column:
        return F.coalesce(F.exists(emails, pred), F.lit(False))

    v = _codes(
        (emails.isNull(), "missing_emails"),
        (wrong, "wrong_email_count"),
        (some(lambda e: _blank(e.to)), "missing_to"),
        (some(lambda e: _blank(e.subject)), "missing_subject"),
        (some(lambda e: _blank(e.body)), "missing_body"),
        (some(lambda e: ~_blank(e.to) & ~e.to.rlike(EMAIL_PATTERN)), "bad_to"),
    )
    return _finish(campaign, ["reply_id", "campaign_type"], v)
