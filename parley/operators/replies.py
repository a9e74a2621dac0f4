"""Turning model replies into typed records.

A reply is one chat-completion call: ``choices`` (null on a timeout), the
``agent`` that made it and its ``call_no`` (1 offers tools, 2 is the final
answer; scoring has only call 1). Answers are parsed strictly: a fenced or
prose answer is an error, never repaired.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parley.functions import json as J
from parley.functions.chat import answer_text, choice_count
from parley.operators.intake import ERROR, EVALUATION_COLUMNS, OK, add_evaluation

EMAIL_STRUCT = "struct<to:string,subject:string,body:string>"
ACTIVELY_ENGAGE, NURTURE, DISQUALIFY = "Actively Engage", "Nurture", "Disqualify"


def join_choices(replies: DataFrame) -> DataFrame:
    """Adds ``text`` (all choices by idx, joined by newlines) and ``n_choices``."""
    if "text" in replies.columns:
        return replies
    return replies.withColumn("text", answer_text("choices")).withColumn("n_choices", choice_count("choices"))


def parsed_answers(replies: DataFrame) -> DataFrame:
    """Replies with ``text``, ``n_choices`` and ``obj``: the text as a strict JSON object, else null."""
    if "obj" in replies.columns:
        return replies
    return J.parse_strict(join_choices(replies), "text", "obj", objects_only=True)


def drop_empty_results(replies: DataFrame) -> DataFrame:
    """Keeps replies whose answer text is neither null nor ''; the empty text marks 'not my route'."""
    return join_choices(replies).where(F.col("text").isNotNull() & (F.col("text") != ""))


def _answers(replies: DataFrame, agent: str, call_no: int) -> DataFrame:
    r = parsed_answers(replies.where((F.col("agent") == agent) & (F.col("call_no") == call_no)))
    r = r.withColumnRenamed("obj", "_obj")
    return r.withColumn("status", F.when(F.col("_obj").isNotNull(), OK).otherwise(ERROR))


def parse_evaluation(replies: DataFrame) -> DataFrame:
    """Scoring answers (call 1) as score, score_value, next_step, talking_points."""
    r = add_evaluation(_answers(replies, "lead_scoring", 1), "_obj")
    ok = F.col("status") == OK
    return r.select(
        "reply_id", "lead_message_id", "status", *[F.when(ok, F.col(c)).alias(c) for c in EVALUATION_COLUMNS]
    )


def elem_string(e: Column, key: str) -> Column:
    """Field ``key`` of a variant list item, only if it is a JSON string."""
    x = F.variant_get(e, f"$.{key}", "variant")
    return F.when(F.schema_of_variant(x) == "STRING", F.try_variant_get(x, "$", "string"))


def _email(e: Column) -> Column:
    return F.struct(elem_string(e, "to").alias("to"), elem_string(e, "subject").alias("subject"),
                    elem_string(e, "body").alias("body"))


def _is_object(e: Column) -> Column:
    return F.coalesce(F.schema_of_variant(e).startswith("OBJECT"), F.lit(False))


def wrap_outreach_email(replies: DataFrame) -> DataFrame:
    """Each outreach answer (call 2) as one email: recipient, subject, body."""
    r = J.extract(_answers(replies, "active_outreach", 2), "_obj",
                  [("_to", "$.to", "string"), ("_subject", "$.subject", "string"), ("_body", "$.body", "string")])
    ok = F.col("status") == OK
    return r.select(
        "reply_id", "lead_message_id", "status",
        F.when(ok, F.col("_to")).alias("recipient"),
        F.when(ok, F.col("_subject")).alias("subject"),
        F.when(ok, F.col("_body")).alias("body"),
        F.when(ok, 1).otherwise(0).alias("n_emails"),
    )


def lift_nurture_emails(replies: DataFrame) -> DataFrame:
    """Each nurture answer's ordered email list, unchecked in length."""
    r = J.extract(_answers(replies, "nurture_campaign", 2), "_obj", [("_items", "$.emails", "variant_array")])
    has_list = (F.col("status") == OK) & F.col("_items").isNotNull()
    return r.select(
        "reply_id", "lead_message_id", "status",
        F.when(has_list, F.size("_items")).cast("int").alias("n_emails"),
        F.when(has_list, F.transform("_items", lambda e: elem_string(e, "subject"))).alias("subjects"),
    )


def campaigns(replies: DataFrame) -> DataFrame:
    """Final outreach and nurture answers, each with its parsed ``_obj`` (null when not JSON)."""
    r = parsed_answers(
        replies.where(
            (F.col("call_no") == 2)
            & F.col("agent").isin("active_outreach", "nurture_campaign")
            & F.col("choices").isNotNull()
        )
    )
    return r.withColumnRenamed("obj", "_obj")


def merge_campaigns(replies: DataFrame) -> DataFrame:
    """Outreach and nurture answers as campaign records of one topic.

    Outreach answers become a one-email list of type 'Actively Engage';
    nurture answers keep their ``emails`` list in order (null without a list,
    null for items that are not objects) with type 'Nurture'. Answers that
    are not strict JSON objects give no row here; ``campaign_dead_letters``
    holds them.
    """
    c = campaigns(replies).where(F.col("_obj").isNotNull())
    c = J.extract(c, "_obj", [("_items", "$.emails", "variant_array")])
    outreach = F.col("agent") == "active_outreach"
    nurture_list = F.transform("_items", lambda e: F.when(_is_object(e), _email(e)))
    return c.select(
        "reply_id",
        "lead_message_id",
        F.when(outreach, ACTIVELY_ENGAGE).otherwise(NURTURE).alias("campaign_type"),
        F.when(outreach, F.array(_email(F.col("_obj")))).otherwise(nurture_list).cast(f"array<{EMAIL_STRUCT}>").alias("emails"),
        "requested_ts",
    )


def campaign_dead_letters(replies: DataFrame) -> DataFrame:
    """Final campaign answers that are not strict JSON objects, with their text."""
    return campaigns(replies).where(F.col("_obj").isNull()).select("reply_id", "lead_message_id", "agent", "text")


def campaign_emails(campaign: DataFrame) -> DataFrame:
    """One row per drafted email with its 1-based position; null items give no row."""
    e = campaign.select(
        "reply_id", "lead_message_id", "campaign_type", F.posexplode("emails").alias("pos", "email")
    ).where(F.col("email").isNotNull())
    return e.select(
        "reply_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        "lead_message_id",
        "campaign_type",
        F.col("email.to").alias("recipient"),
        F.col("email.subject").alias("subject"),
        F.col("email.body").alias("body"),
    )


REPORT = "$.hotel_and_guest_research_report."
REPORT_SPEC = [
    ("hotel_id", "$.hotel_id", "text"),
    ("room_match_score", REPORT + "guest_preference_alignment.room_match_score", "json_int"),
    ("amenities_match_score", REPORT + "guest_preference_alignment.amenities_match_score", "json_int"),
    ("overall_alignment", REPORT + "guest_preference_alignment.overall_alignment", "json_int"),
    ("reviews_match", REPORT + "guest_experience_insights.guest_sentiment_analysis.recent_reviews_match_guest_preferences",
     "json_bool"),
    ("recommended_room_type", REPORT + "room_and_view_recommendation.recommended_room_type", "text"),
    ("matching_amenities", REPORT + "amenities_and_services_match.matching_amenities", "string_array"),
    ("unavailable_amenities", REPORT + "amenities_and_services_match.unavailable_amenities", "string_array"),
    ("n_gaps", REPORT + "guest_experience_insights.potential_gaps", "list_size"),
    ("n_enhancements", REPORT + "personalized_stay_enhancements", "list_size"),
    ("_gaps", REPORT + "guest_experience_insights.potential_gaps", "variant_array"),
    ("_enhancements", REPORT + "personalized_stay_enhancements", "variant_array"),
]


def report_fields(reports: DataFrame, obj: str, *keep: str) -> DataFrame:
    """The flat typed columns of the hotel reports in the variant column ``obj``, after the columns ``keep``."""
    fields = [f for f in REPORT_SPEC if not f[0].startswith("_")]
    read = J.extract(reports.select(*keep, F.col(obj).alias("_obj")), "_obj", fields)
    return read.drop("_obj")


def parse_hotel_report(replies: DataFrame) -> DataFrame:
    """Hotel report answers (call 2) as typed columns.

    Alignment scores become int from a JSON integer or a digits-only string;
    review agreement becomes boolean from JSON booleans or 'true'/'false' in
    any case. Keeps the gap and enhancement lists for flattening.
    """
    r = J.extract(_answers(replies, "hotel_insights", 2), "_obj", REPORT_SPEC)
    ok = F.col("status") == OK
    cols = [n for n, _, _ in REPORT_SPEC]
    r = r.select("reply_id", "request_message_id", "status", *[F.when(ok, F.col(c)).alias(c) for c in cols])
    return r.withColumn("n_gaps", F.col("n_gaps").cast("int")).withColumn("n_enhancements", F.col("n_enhancements").cast("int"))


def _item_text(e: Column, key: str) -> Column:
    x = F.variant_get(e, f"$.{key}", "variant")
    s = F.schema_of_variant(x)
    return F.when(s.startswith("OBJECT") | s.startswith("ARRAY"), F.to_json(x)).when(
        s != "VOID", F.try_variant_get(x, "$", "string")
    )


def hotel_report_items(report: DataFrame) -> DataFrame:
    """One row per potential gap and per stay enhancement of ok reports."""
    ok = report.where(F.col("status") == OK)
    gaps = ok.select(
        "reply_id", "hotel_id", F.lit("gap").alias("kind"), F.posexplode("_gaps").alias("pos", "item")
    ).select(
        "reply_id", "kind", "pos", "hotel_id",
        _item_text(F.col("item"), "issue").alias("title"),
        _item_text(F.col("item"), "suggestion").alias("detail"),
        F.col("item"),
    )
    enh = ok.select(
        "reply_id", "hotel_id", F.lit("enhancement").alias("kind"), F.posexplode("_enhancements").alias("pos", "item")
    ).select(
        "reply_id", "kind", "pos", "hotel_id",
        _item_text(F.col("item"), "enhancement").alias("title"),
        _item_text(F.col("item"), "details").alias("detail"),
        F.col("item"),
    )
    items = gaps.unionByName(enh)
    return items.where(F.col("item").isNotNull() & (F.schema_of_variant("item") != "VOID")).select(
        "reply_id", "kind", (F.col("pos") + 1).cast("int").alias("position"), "hotel_id", "title", "detail"
    )
