"""Jobs over recorded model replies: answers, campaigns, hotel reports, tool use and model usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.functions.text import norm_email, strip_ws
from parley.functions.chat import first_tool_calls
from parley.operators import contracts, replies as R, tools as T
from parley.operators.intake import OK
from parley.plans.catalog import AGENTS
from parley.plans.intake import leads
from parley.plans.stages import answers
from parley.sources import stage


def _replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replies with their parsed answers, from the shared stage table."""
    return answers(spark, tables_dir)


def join_choices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The answer text of every reply: all choices by idx, joined by newlines."""
    return R.join_choices(_replies(spark, tables_dir)).select("reply_id", "text", "n_choices")


def drop_empty_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replies with a non-empty answer; an empty answer marks a record not meant for the route."""
    return R.drop_empty_results(_replies(spark, tables_dir)).select("reply_id", "agent", "call_no", "text")


def parse_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoring answers as score, score value, next step and talking points; fenced answers are errors."""
    return R.parse_evaluation(_replies(spark, tables_dir))


def wrap_outreach_email(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outreach answers as one-email campaigns."""
    return R.wrap_outreach_email(_replies(spark, tables_dir))


def lift_nurture_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ordered email list of each nurture answer, unchecked in length."""
    return R.lift_nurture_emails(_replies(spark, tables_dir))


def campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign records of all final outreach and nurture answers, without writing."""
    return R.merge_campaigns(_replies(spark, tables_dir))


CAMPAIGN_COLUMNS = ["reply_id", "lead_message_id", "campaign_type", "emails"]


def merge_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write outreach and nurture campaigns into one campaign table; unparsed answers to dead letters."""
    rep = _replies(spark, tables_dir)
    key = stage.run_key("merge_campaigns", stage.inputs(spark, tables_dir, "model_replies"))
    job = stage.job_dir(spark, "merge_campaigns")
    stage.write_once(R.campaign_dead_letters(rep), f"{job}/dead_letter/run={key}")
    path = stage.write_once(R.merge_campaigns(rep).select(*CAMPAIGN_COLUMNS, "requested_ts"), f"{job}/campaigns/run={key}")
    return spark.read.parquet(path).select(*CAMPAIGN_COLUMNS)


def campaign_email_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per drafted email with its position, ready for a sending tool."""
    return R.campaign_emails(campaigns(spark, tables_dir))


def campaign_recipient_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaigns whose emails are addressed to someone other than their lead."""
    lead = leads(spark, tables_dir).select(
        F.col("message_id").alias("lead_message_id"),
        F.when(F.col("status") == OK, norm_email("email")).alias("lead_email"),
    )
    c = campaigns(spark, tables_dir).join(lead, "lead_message_id", "left")
    emails = F.coalesce(F.col("emails"), F.array().cast(f"array<{R.EMAIL_STRUCT}>"))
    bad = F.filter(
        emails,
        lambda e: F.col("lead_email").isNull() | e.to.isNull() | (norm_email(e.to) != F.col("lead_email")),
    )
    return c.select(
        "reply_id", "lead_message_id", "lead_email",
        F.size(emails).cast("int").alias("n_emails"), F.size(bad).cast("int").alias("mismatched"),
    )


def validate_campaign_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contract violations of every campaign record."""
    return contracts.validate_campaigns(campaigns(spark, tables_dir))


REPORT_COLUMNS = ["reply_id", "request_message_id", "status", "hotel_id", "room_match_score",
                  "amenities_match_score", "overall_alignment", "reviews_match", "recommended_room_type",
                  "matching_amenities", "unavailable_amenities", "n_gaps", "n_enhancements"]


def parse_hotel_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hotel report answers as typed match scores, advice and amenity lists."""
    return R.parse_hotel_report(_replies(spark, tables_dir)).select(*REPORT_COLUMNS)


def _ok_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.parse_hotel_report(_replies(spark, tables_dir)).where(
        (F.col("status") == OK) & F.col("hotel_id").isNotNull()
    )


def hotel_report_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per potential gap and per stay enhancement of the parsed reports."""
    return R.hotel_report_items(R.parse_hotel_report(_replies(spark, tables_dir)))


def hotel_alignment_by_hotel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average guest-match scores and share of reports whose reviews match the guest, per hotel."""
    return _ok_reports(spark, tables_dir).groupBy("hotel_id").agg(
        F.count(F.lit(1)).alias("reports"),
        F.avg("room_match_score").alias("avg_room"),
        F.avg("amenities_match_score").alias("avg_amenities"),
        F.avg("overall_alignment").alias("avg_overall"),
        F.avg(F.col("reviews_match").cast("double")).alias("reviews_match_share"),
    )


def amenity_gap_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many reports list each amenity as unavailable, per hotel."""
    r = _ok_reports(spark, tables_dir).select("reply_id", "hotel_id", F.explode("unavailable_amenities").alias("a"))
    r = r.select("reply_id", "hotel_id", F.lower(strip_ws("a")).alias("amenity")).where(
        F.col("amenity").isNotNull() & (F.col("amenity") != "")
    )
    return r.groupBy("hotel_id", "amenity").agg(F.count_distinct("reply_id").alias("reports"))


def model_usage_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls, tokens, timeouts and mean latency per agent and day."""
    r = _replies(spark, tables_dir)
    return r.groupBy("agent", F.to_date("requested_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.coalesce(F.sum("prompt_tokens"), F.lit(0)).cast("bigint").alias("prompt_tokens"),
        F.coalesce(F.sum("completion_tokens"), F.lit(0)).cast("bigint").alias("completion_tokens"),
        F.count(F.when(F.col("choices").isNull(), 1)).alias("timeouts"),
        F.avg("latency_ms").alias("mean_latency_ms"),
    )


# Rank accuracy of approximate percentiles: relative rank error about 1/10000.
PERCENTILE_ACCURACY = 10000


def reply_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 95th and 99th latency percentiles per agent and call number."""
    r = _replies(spark, tables_dir).where(F.col("latency_ms").isNotNull())
    q = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], PERCENTILE_ACCURACY)
    out = r.groupBy("agent", "call_no").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select(
        "agent", "call_no", "n",
        F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p95"), F.col("q")[2].cast("int").alias("p99"),
    )


# Final answers that must be a JSON object: (agent, call number).
STRUCTURED_ANSWERS = (("lead_scoring", 1), ("active_outreach", 2), ("nurture_campaign", 2), ("hotel_insights", 2))


def reply_parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of final answers per agent that are not a plain JSON object."""
    r = _replies(spark, tables_dir)
    cond = None
    for agent, call in STRUCTURED_ANSWERS:
        c = (F.col("agent") == agent) & (F.col("call_no") == call)
        cond = c if cond is None else cond | c
    a = R.parsed_answers(r.where(cond & F.col("choices").isNotNull())).withColumn("_bad", F.col("obj").isNull())
    out = a.groupBy("agent").agg(
        F.count(F.lit(1)).alias("answers"),
        F.count(F.when(F.col("_bad"), 1)).alias("unparsed"),
        F.count(F.when(F.col("text").startswith("```"), 1)).alias("fenced"),
    )
    return out.withColumn("share", F.col("unparsed") / F.col("answers"))


def resolve_tool_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tool call requested in a first answer, checked against the agent's tools, with its lookup key."""
    r = _replies(spark, tables_dir).where(F.col("call_no") == 1)
    return T.resolve_tool_calls(r).select(
        "reply_id", "position", "call_id", "tool", "status", "lookup_key", "row_failed"
    )


def tool_call_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested tool calls per agent and tool, with the replies using them and the failures."""
    r = _replies(spark, tables_dir).where(F.col("call_no") == 1)
    calls = T.resolve_tool_calls(r)
    return calls.groupBy("agent", "tool").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_distinct("reply_id").alias("replies"),
        F.count(F.when(F.col("status") != "ok", 1)).alias("failed"),
    )


def build_conversation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message order of each recorded tool round: roles and the tool call ids answered."""
    r = _replies(spark, tables_dir).where(
        (F.col("call_no") == 1) & F.col("choices").isNotNull() & (F.col("agent") != "lead_scoring")
    )
    system = F.lit(None).cast("string")
    for name, agent in AGENTS.items():
        system = F.when(F.col("agent") == name, F.lit(agent.system_message)).otherwise(system)
    calls = F.coalesce(first_tool_calls("choices"), F.array().cast("array<struct<id:string,name:string,arguments:string>>"))
    results = F.transform(calls, lambda c: F.struct(c.id.alias("call_id"), F.lit(None).cast("string").alias("content")))
    conv = T.build_conversation(system, F.lit(None).cast("string"), calls, results,
                                F.col("agent").isin(*T.REPEATS_PROMPT))
    c = r.select("reply_id", "agent", conv.alias("messages"))
    return c.select(
        "reply_id",
        "agent",
        F.transform("messages", lambda m: m.role).alias("roles"),
        F.transform(F.filter("messages", lambda m: m.role == "tool"), lambda m: m.tool_call_id).alias("tool_call_ids"),
    )


DEFAULT_HANDOFFS = {"hotel_insights": ["hotel_insights_output"]}


def fan_out_handoffs(spark: SparkSession, tables_dir: str, handoffs: dict[str, list[str]] | None = None) -> DataFrame:
    """Send each final answer to every hand-off topic of its agent, one inference serving all.

    Each topic's rows are written to their own output folder (partitioned by
    topic); no model is called again per topic.
    """
    handoffs = DEFAULT_HANDOFFS if handoffs is None else handoffs
    pairs = [(a, t) for a, ts in handoffs.items() for t in dict.fromkeys(ts)]
    if not pairs:
        return spark.createDataFrame([], "reply_id bigint, topic string, value string")
    routes = F.create_map(*[x for a, ts in handoffs.items() for x in (F.lit(a), F.array_distinct(F.array(*[F.lit(t) for t in ts])))])
    r = R.join_choices(
        _replies(spark, tables_dir).where(
            (F.col("call_no") == 2) & F.col("agent").isin(*handoffs.keys()) & F.col("choices").isNotNull()
        )
    )
    out = r.select("reply_id", F.explode(routes[F.col("agent")]).alias("topic"), F.col("text").alias("value"))
    key = stage.run_key("fan_out", stage.inputs(spark, tables_dir, "model_replies"), sorted(pairs))
    path = stage.write_once(out, f"{stage.job_dir(spark, 'fan_out_handoffs')}/topics/run={key}", partition_by=["topic"])
    return spark.read.parquet(path).select("reply_id", "topic", "value")


# ----------------------------------------------------------------------------- result statements (DuckDB SQL)
# Independent statements of what the reply queries return, over a view named
# model_replies. Tests run them with DuckDB and compare.

ANSWERS_CTE = """
answers AS (
  SELECT *, CASE WHEN choices IS NULL THEN NULL
                 ELSE array_to_string(list_transform(list_sort(choices), lambda c: coalesce(c.content, '')), chr(10))
            END AS text,
         CAST(coalesce(len(choices), 0) AS INTEGER) AS n_choices
  FROM model_replies),
parsed AS (
  SELECT *, CASE WHEN json_valid(text) AND json_type(CASE WHEN json_valid(text) THEN text END) = 'OBJECT'
                 THEN text END AS obj
  FROM answers)"""


def _json_str(src: str, path: str) -> str:
    return f"CASE WHEN json_type({src}, '{path}') = 'VARCHAR' THEN json_extract_string({src}, '{path}') END"


JOIN_CHOICES_SQL = f"WITH {ANSWERS_CTE} SELECT reply_id, text, n_choices FROM answers"

DROP_EMPTY_RESULTS_SQL = f"""WITH {ANSWERS_CTE}
SELECT reply_id, agent, call_no, text FROM answers WHERE text IS NOT NULL AND text <> ''"""

PARSE_EVALUATION_SQL = f"""WITH {ANSWERS_CTE}, ev AS (
  SELECT reply_id, lead_message_id, CASE WHEN obj IS NULL THEN 'error' ELSE 'ok' END AS status, obj,
         trim(json_extract_string(obj, '$.score')) AS score
  FROM parsed WHERE agent = 'lead_scoring' AND call_no = 1)
SELECT reply_id, lead_message_id, status, score,
       CASE WHEN regexp_full_match(score, '-?[0-9]+') THEN TRY_CAST(score AS INTEGER) END AS score_value,
       {_json_str('obj', '$.next_step')} AS next_step,
       CASE WHEN json_type(obj, '$.talking_points') = 'ARRAY' THEN json_extract_string(obj, '$.talking_points[*]')
            WHEN json_type(obj, '$.talking_points') = 'VARCHAR' THEN [json_extract_string(obj, '$.talking_points')]
       END AS talking_points
FROM ev"""

WRAP_OUTREACH_EMAIL_SQL = f"""WITH {ANSWERS_CTE}
SELECT reply_id, lead_message_id, CASE WHEN obj IS NULL THEN 'error' ELSE 'ok' END AS status,
       {_json_str('obj', '$.to')} AS recipient, {_json_str('obj', '$.subject')} AS subject,
       {_json_str('obj', '$.body')} AS body, CASE WHEN obj IS NULL THEN 0 ELSE 1 END AS n_emails
FROM parsed WHERE agent = 'active_outreach' AND call_no = 2"""

LIFT_NURTURE_EMAILS_SQL = f"""WITH {ANSWERS_CTE}, n AS (
  SELECT reply_id, lead_message_id, obj,
         CASE WHEN json_type(obj, '$.emails') = 'ARRAY' THEN json_extract(obj, '$.emails[*]') END AS items
  FROM parsed WHERE agent = 'nurture_campaign' AND call_no = 2)
SELECT reply_id, lead_message_id, CASE WHEN obj IS NULL THEN 'error' ELSE 'ok' END AS status,
       CAST(len(items) AS INTEGER) AS n_emails,
       list_transform(items, lambda e: {_json_str('e', '$.subject')}) AS subjects
FROM n"""

CAMPAIGNS_CTE = f"""{ANSWERS_CTE},
campaigns AS (
  SELECT reply_id, lead_message_id, requested_ts,
         CASE WHEN agent = 'active_outreach' THEN 'Actively Engage' ELSE 'Nurture' END AS campaign_type,
         CASE WHEN agent = 'active_outreach'
              THEN [{{'to': {_json_str('obj', '$.to')}, 'subject': {_json_str('obj', '$.subject')},
                     'body': {_json_str('obj', '$.body')}}}]
              WHEN json_type(obj, '$.emails') = 'ARRAY'
              THEN list_transform(json_extract(obj, '$.emails[*]'), lambda e: CASE WHEN json_type(e) = 'OBJECT'
                   THEN {{'to': {_json_str('e', '$.to')}, 'subject': {_json_str('e', '$.subject')},
                         'body': {_json_str('e', '$.body')}}} END)
         END AS emails
  FROM parsed
  WHERE call_no = 2 AND agent IN ('active_outreach', 'nurture_campaign') AND choices IS NOT NULL
    AND obj IS NOT NULL)"""

MERGE_CAMPAIGNS_SQL = f"""WITH {CAMPAIGNS_CTE}
SELECT reply_id, lead_message_id, campaign_type, emails FROM campaigns"""

CAMPAIGN_EMAIL_EXPORT_SQL = f"""WITH {CAMPAIGNS_CTE}, e AS (
  SELECT reply_id, lead_message_id, campaign_type, unnest(generate_series(1, len(emails))) AS position, emails
  FROM campaigns WHERE len(emails) > 0)
SELECT reply_id, CAST(position AS INTEGER) AS position, lead_message_id, campaign_type,
       emails[position].to AS recipient, emails[position].subject AS subject, emails[position].body AS body
FROM e WHERE emails[position] IS NOT NULL"""

VALIDATE_CAMPAIGN_CONTRACT_SQL = f"""WITH {CAMPAIGNS_CTE}, v AS (
  SELECT reply_id, campaign_type, list_filter([
    CASE WHEN emails IS NULL THEN 'missing_emails' END,
    CASE WHEN emails IS NOT NULL AND len(emails) <> CASE campaign_type WHEN 'Actively Engage' THEN 1 ELSE 3 END
         THEN 'wrong_email_count' END,
    CASE WHEN list_bool_or(list_transform(emails, lambda e: coalesce(trim(e.to), '') = '')) THEN 'missing_to' END,
    CASE WHEN list_bool_or(list_transform(emails, lambda e: coalesce(trim(e.subject), '') = '')) THEN 'missing_subject' END,
    CASE WHEN list_bool_or(list_transform(emails, lambda e: coalesce(trim(e.body), '') = '')) THEN 'missing_body' END,
    CASE WHEN list_bool_or(list_transform(emails, lambda e: coalesce(trim(e.to), '') <> ''
                   AND NOT regexp_full_match(e.to, '[^@\\s]+@[^@\\s]+\\.[^@\\s]+'))) THEN 'bad_to' END
  ], lambda x: x IS NOT NULL) AS violations
  FROM campaigns)
SELECT reply_id, campaign_type, violations, len(violations) = 0 AS valid FROM v"""

MODEL_USAGE_DAILY_SQL = """
SELECT agent, CAST(requested_ts AS DATE) AS day, count(*) AS calls,
       CAST(coalesce(sum(prompt_tokens), 0) AS BIGINT) AS prompt_tokens,
       CAST(coalesce(sum(completion_tokens), 0) AS BIGINT) AS completion_tokens,
       count(*) FILTER (WHERE choices IS NULL) AS timeouts, avg(latency_ms) AS mean_latency_ms
FROM model_replies GROUP BY 1, 2"""

REPLY_PARSE_FAILURES_SQL = f"""WITH {ANSWERS_CTE}
SELECT agent, count(*) AS answers, count(*) FILTER (WHERE obj IS NULL) AS unparsed,
       count(*) FILTER (WHERE starts_with(text, '```')) AS fenced,
       count(*) FILTER (WHERE obj IS NULL) / count(*) AS share
FROM parsed
WHERE choices IS NOT NULL AND ((agent = 'lead_scoring' AND call_no = 1)
   OR (agent IN ('active_outreach', 'nurture_campaign', 'hotel_insights') AND call_no = 2))
GROUP BY agent"""

REPORT_SQL_CTE = f"""{ANSWERS_CTE},
hr AS (
  SELECT reply_id, request_message_id, obj, CASE WHEN obj IS NULL THEN 'error' ELSE 'ok' END AS status,
         json_extract(obj, '$.hotel_and_guest_research_report') AS rep
  FROM parsed WHERE agent = 'hotel_insights' AND call_no = 2),
report AS (
  SELECT reply_id, request_message_id, status,
         CASE WHEN json_type(obj, '$.hotel_id') = 'NULL' THEN NULL ELSE json_extract_string(obj, '$.hotel_id') END
           AS hotel_id,
         {{SCORES}}
         CASE WHEN json_type(rep, '$.guest_experience_insights.guest_sentiment_analysis.recent_reviews_match_guest_preferences') = 'BOOLEAN'
                THEN json_extract(rep, '$.guest_experience_insights.guest_sentiment_analysis.recent_reviews_match_guest_preferences')::BOOLEAN
              WHEN lower(json_extract_string(rep, '$.guest_experience_insights.guest_sentiment_analysis.recent_reviews_match_guest_preferences')) IN ('true', 'false')
               AND json_type(rep, '$.guest_experience_insights.guest_sentiment_analysis.recent_reviews_match_guest_preferences') = 'VARCHAR'
                THEN lower(json_extract_string(rep, '$.guest_experience_insights.guest_sentiment_analysis.recent_reviews_match_guest_preferences')) = 'true'
         END AS reviews_match,
         CASE WHEN json_type(rep, '$.room_and_view_recommendation.recommended_room_type') = 'NULL' THEN NULL
              ELSE json_extract_string(rep, '$.room_and_view_recommendation.recommended_room_type') END
           AS recommended_room_type,
         CASE WHEN json_type(rep, '$.amenities_and_services_match.matching_amenities') = 'ARRAY'
              THEN json_extract_string(rep, '$.amenities_and_services_match.matching_amenities[*]') END
           AS matching_amenities,
         CASE WHEN json_type(rep, '$.amenities_and_services_match.unavailable_amenities') = 'ARRAY'
              THEN json_extract_string(rep, '$.amenities_and_services_match.unavailable_amenities[*]') END
           AS unavailable_amenities,
         CASE WHEN json_type(rep, '$.guest_experience_insights.potential_gaps') = 'ARRAY'
              THEN json_extract(rep, '$.guest_experience_insights.potential_gaps[*]') END AS gaps,
         CASE WHEN json_type(rep, '$.personalized_stay_enhancements') = 'ARRAY'
              THEN json_extract(rep, '$.personalized_stay_enhancements[*]') END AS enhancements
  FROM hr)"""


def _score_sql(field: str) -> str:
    p = f"$.guest_preference_alignment.{field}"
    return (f"CASE WHEN json_type(rep, '{p}') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(rep, '{p}') AS INTEGER) "
            f"WHEN json_type(rep, '{p}') = 'VARCHAR' AND regexp_full_match(json_extract_string(rep, '{p}'), '[0-9]+') "
            f"THEN TRY_CAST(json_extract_string(rep, '{p}') AS INTEGER) END AS {field},")


REPORT_SQL_CTE = REPORT_SQL_CTE.replace(
    "{SCORES}", "\n         ".join(_score_sql(f) for f in ("room_match_score", "amenities_match_score", "overall_alignment"))
)

PARSE_HOTEL_REPORT_SQL = f"""WITH {REPORT_SQL_CTE}
SELECT reply_id, request_message_id, status,
       CASE WHEN status = 'ok' THEN hotel_id END AS hotel_id, room_match_score, amenities_match_score,
       overall_alignment, reviews_match, recommended_room_type, matching_amenities, unavailable_amenities,
       CASE WHEN status = 'ok' THEN CAST(coalesce(len(gaps), 0) AS INTEGER) END AS n_gaps,
       CASE WHEN status = 'ok' THEN CAST(coalesce(len(enhancements), 0) AS INTEGER) END AS n_enhancements
FROM report"""

HOTEL_ALIGNMENT_BY_HOTEL_SQL = f"""WITH {REPORT_SQL_CTE}
SELECT hotel_id, count(*) AS reports, avg(room_match_score) AS avg_room, avg(amenities_match_score) AS avg_amenities,
       avg(overall_alignment) AS avg_overall, avg(CAST(reviews_match AS DOUBLE)) AS reviews_match_share
FROM report WHERE status = 'ok' AND hotel_id IS NOT NULL GROUP BY hotel_id"""

AMENITY_GAP_COUNTS_SQL = f"""WITH {REPORT_SQL_CTE}, a AS (
  SELECT reply_id, hotel_id, lower(trim(unnest(unavailable_amenities))) AS amenity
  FROM report WHERE status = 'ok' AND hotel_id IS NOT NULL)
SELECT hotel_id, amenity, count(DISTINCT reply_id) AS reports FROM a
WHERE amenity IS NOT NULL AND amenity <> '' GROUP BY hotel_id, amenity"""


def _item_sql(item: str, key: str) -> str:
    return (f"CASE WHEN json_type({item}, '$.{key}') IS NULL OR json_type({item}, '$.{key}') = 'NULL' THEN NULL "
            f"ELSE json_extract_string({item}, '$.{key}') END")


HOTEL_REPORT_FLATTEN_SQL = f"""WITH {REPORT_SQL_CTE}, items AS (
  SELECT reply_id, hotel_id, 'gap' AS kind, unnest(generate_series(1, len(gaps))) AS position, gaps AS l
  FROM report WHERE status = 'ok' AND len(gaps) > 0
  UNION ALL
  SELECT reply_id, hotel_id, 'enhancement', unnest(generate_series(1, len(enhancements))), enhancements
  FROM report WHERE status = 'ok' AND len(enhancements) > 0)
SELECT reply_id, kind, CAST(position AS INTEGER) AS position, hotel_id,
       CASE WHEN kind = 'gap' THEN {_item_sql('l[position]', 'issue')} ELSE {_item_sql('l[position]', 'enhancement')} END
         AS title,
       CASE WHEN kind = 'gap' THEN {_item_sql('l[position]', 'suggestion')} ELSE {_item_sql('l[position]', 'details')} END
         AS detail
FROM items WHERE json_type(l[position]) <> 'NULL'"""

FAN_OUT_HANDOFFS_SQL = f"""WITH {ANSWERS_CTE}
SELECT reply_id, 'hotel_insights_output' AS topic, text AS value FROM answers
WHERE call_no = 2 AND agent = 'hotel_insights' AND choices IS NOT NULL"""

CAMPAIGN_RECIPIENT_CHECK_SQL = f"""WITH {CAMPAIGNS_CTE}, lead_emails AS (
  SELECT message_id, email FROM ({{LEADS}})),
c AS (
  SELECT c.reply_id, c.lead_message_id, lower(trim(l.email)) AS lead_email, coalesce(c.emails, []) AS emails
  FROM campaigns c LEFT JOIN lead_emails l ON l.message_id = c.lead_message_id)
SELECT reply_id, lead_message_id, lead_email, CAST(len(emails) AS INTEGER) AS n_emails,
       CAST(len(list_filter(emails, lambda e: lead_email IS NULL OR e.to IS NULL
                                     OR lower(trim(e.to)) <> lead_email)) AS INTEGER) AS mismatched
FROM c"""


def _leads_sql() -> str:
    from parley.plans.intake import SANITIZED_LEADS_CTE

    return f"WITH {SANITIZED_LEADS_CTE} SELECT message_id, email FROM lead_rows WHERE status = 'ok'"


CAMPAIGN_RECIPIENT_CHECK_SQL = CAMPAIGN_RECIPIENT_CHECK_SQL.replace("{LEADS}", _leads_sql())


def _tool_rules_sql() -> str:
    rows = []
    for agent, specs in T.AGENT_TOOLS.items():
        for spec in specs:
            keys = "[" + ", ".join(f"'{p}'" for p in sorted(spec.parameters)) + "]"
            rows.append(f"('{agent}', '{spec.name}', {keys}, '{spec.key_param}', '{spec.key_kind}')")
    return "SELECT * FROM (VALUES " + ", ".join(rows) + ") AS t(agent, tool, params, key_param, key_kind)"


def _host_sql(col: str) -> str:
    from parley.plans.lookups import host_sql

    return host_sql(col)


TOOL_CALLS_CTE = f"""{ANSWERS_CTE},
first AS (
  SELECT reply_id, agent, list_sort(choices)[1].tool_calls AS calls FROM model_replies
  WHERE call_no = 1 AND choices IS NOT NULL AND len(choices) > 0),
calls AS (
  SELECT reply_id, agent, unnest(generate_series(1, len(calls))) AS position, calls FROM first WHERE len(calls) > 0),
c AS (
  SELECT reply_id, agent, CAST(position AS INTEGER) AS position, calls[position].id AS call_id,
         calls[position].name AS tool, calls[position].arguments AS arguments FROM calls),
rules AS ({_tool_rules_sql()}),
checked AS (
  SELECT c.*, r.params, r.key_param, r.key_kind,
         CASE WHEN json_valid(arguments) AND json_type(CASE WHEN json_valid(arguments) THEN arguments END) = 'OBJECT'
              THEN arguments END AS args
  FROM c LEFT JOIN rules r ON r.agent = c.agent AND r.tool = c.tool),
st AS (
  SELECT *, CASE WHEN params IS NULL THEN 'unknown_tool'
                 WHEN args IS NOT NULL AND list_sort(json_keys(args)) = params
                  AND list_bool_and(list_transform(params, lambda p: json_type(args, '$.' || p) = 'VARCHAR'))
                 THEN 'ok' ELSE 'bad_arguments' END AS status
  FROM checked),
resolved AS (
  SELECT reply_id, agent, position, call_id, tool, status,
         CASE WHEN status <> 'ok' THEN NULL
              WHEN key_kind = 'email' THEN lower(trim(json_extract_string(args, '$.' || key_param)))
              WHEN key_kind = 'host' THEN {_host_sql("json_extract_string(args, '$.' || key_param)")}
              ELSE json_extract_string(args, '$.' || key_param) END AS lookup_key,
         bool_or(status <> 'ok') OVER (PARTITION BY reply_id) AS row_failed
  FROM st)"""

RESOLVE_TOOL_CALLS_SQL = f"""WITH {TOOL_CALLS_CTE}
SELECT reply_id, position, call_id, tool, status, lookup_key, row_failed FROM resolved"""

TOOL_CALL_USAGE_SQL = f"""WITH {TOOL_CALLS_CTE}
SELECT agent, tool, count(*) AS calls, count(DISTINCT reply_id) AS replies, count(*) FILTER (WHERE status <> 'ok') AS failed
FROM resolved GROUP BY agent, tool"""

BUILD_CONVERSATION_SQL = """
WITH f AS (
  SELECT reply_id, agent, coalesce(list_sort(choices)[1].tool_calls, []) AS calls FROM model_replies
  WHERE call_no = 1 AND choices IS NOT NULL AND agent <> 'lead_scoring')
SELECT reply_id, agent,
       ['developer', 'user', 'assistant'] || list_transform(calls, lambda c: 'tool')
         || CASE WHEN agent IN ('lead_research', 'active_outreach', 'nurture_campaign') THEN ['user'] ELSE [] END AS roles,
       list_transform(calls, lambda c: c.id) AS tool_call_ids
FROM f"""
