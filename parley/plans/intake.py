"""Intake jobs over the three topic dumps: lead_inbox, lead_scores and hotel_requests.

Each job reads a tables directory and returns a DataFrame. The intake jobs
write their result once to a stage table under the shared checkpoint folder
(see ``parley.plans.stages``), partitioned by ``status``: the ``status=ok``
partition is the typed stage table later stages read, the ``status=error``
partition (with ``raw_data``) is the dead-letter table and ``status=skipped``
holds messages not meant for the stage. One scan and one write serve all
sinks, and re-running a job writes nothing new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.functions.text import norm_email
from parley.operators import contracts, intake
from parley.operators.intake import ERROR, LEAD_FIELDS, OK, SKIPPED
from parley.plans import stages
from parley.sources import stage
from parley.sources.tables import read_table
from parley.sources.topics import tap

TOPICS = ("lead_inbox", "lead_scores", "hotel_requests")


def lead_inbox_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify every incoming lead message and write typed leads plus dead letters.

    Returns one row per distinct message id with its status and the seven
    lead fields (null unless ok).
    """
    return leads(spark, tables_dir).select("message_id", "status", *LEAD_FIELDS)


def leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classified incoming leads (all statuses) from the shared stage table."""
    return stages.leads(spark, tables_dir)


def ok_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return leads(spark, tables_dir).where(F.col("status") == OK)


def sanitize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lead messages with every character outside printable ASCII deleted, and the count removed."""
    return intake.sanitize_messages(read_table(spark, tables_dir, "lead_inbox"))


def require_lead_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which lead messages lack a lead_data key and so skip the model."""
    return intake.require_lead_field(read_table(spark, tables_dir, "lead_inbox"))


def parse_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelope fields of each scored-topic message, parsed once."""
    return intake.parse_envelope(read_table(spark, tables_dir, "lead_scores"))


def scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classified scored-lead messages (all statuses) from the shared stage table."""
    return stages.scored(spark, tables_dir)


SCORED_COLUMNS = ["message_id", "email", "score", "score_value", "next_step", "talking_points"]


def scored_lead_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalise every scored-lead message; write ok rows to the stage and the rest to dead letters."""
    return scored(spark, tables_dir).select("message_id", "status", *SCORED_COLUMNS[1:])


HOTEL_COLUMNS = ["message_id", "guest_email", "hotel_id", "activity_time", "hotel_name", "city",
                 "similar_hotels", "reviews"]


def hotel_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classified hotel requests (all statuses) from the shared stage table."""
    return stages.hotel_requests(spark, tables_dir)


def hotel_request_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type every hotel request; write ok rows to the request stage and errors to dead letters."""
    return hotel_requests(spark, tables_dir).select("message_id", "status", *HOTEL_COLUMNS[1:])


def route_by_next_step(spark: SparkSession, tables_dir: str, label: str = "Actively Engage") -> DataFrame:
    """Scored leads whose next step equals ``label`` exactly, before any campaign call."""
    s = scored(spark, tables_dir)
    return s.where((F.col("status") == OK) & (F.col("next_step") == F.lit(label))).select(
        "message_id", "email", "score_value", "next_step"
    )


def validate_lead_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contract violations of every parsed lead."""
    return contracts.validate_leads(ok_leads(spark, tables_dir))


def validate_scoring_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contract violations of every scored lead."""
    return contracts.validate_scoring(scored(spark, tables_dir).where(F.col("status") == OK))


def topic_redelivery_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per topic and message id with the number of copies that arrived."""
    parts = [
        read_table(spark, tables_dir, t).select(F.lit(t).alias("topic"), "message_id", "raw_data") for t in TOPICS
    ]
    u = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return u.groupBy("topic", "message_id").agg(
        F.count(F.lit(1)).alias("copies"), F.any_value("raw_data").alias("raw_data")
    )


def dead_letter_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily messages per topic and intake status; copies count once."""
    frames = [
        leads(spark, tables_dir).select(F.lit("lead_inbox").alias("topic"), "message_id", "produced_ts", "status"),
        scored(spark, tables_dir).select(F.lit("lead_scores").alias("topic"), "message_id", "produced_ts", "status"),
        hotel_requests(spark, tables_dir).select(
            F.lit("hotel_requests").alias("topic"), "message_id", "produced_ts", "status"
        ),
    ]
    u = frames[0].unionByName(frames[1]).unionByName(frames[2])
    return u.groupBy("topic", F.to_date("produced_ts").alias("day"), "status").agg(
        F.count_distinct("message_id").alias("messages")
    )


DEAD_LETTER, PASSTHROUGH, SENTINEL = "dead_letter", "passthrough", "sentinel"


def dead_letter_policy(spark: SparkSession, tables_dir: str, policy: str = DEAD_LETTER) -> DataFrame:
    """Sink and value of every skipped or failed lead message under a failure policy.

    Skipped messages always continue on the main sink with their original
    text. Failed ones go to the dead-letter sink (``dead_letter``), continue
    unchanged (``passthrough``) or continue as the text 'failed'
    (``sentinel``).
    """
    if policy not in (DEAD_LETTER, PASSTHROUGH, SENTINEL):
        raise ValueError(f"unknown failure policy {policy!r}")
    rows = leads(spark, tables_dir).where(F.col("status").isin(SKIPPED, ERROR))
    err = F.col("status") == ERROR
    sink = F.when(err & F.lit(policy == DEAD_LETTER), "dead_letter").otherwise("main")
    value = F.when(err & F.lit(policy == SENTINEL), F.lit("failed")).otherwise(F.col("raw_data"))
    return rows.select("message_id", "status", sink.alias("sink"), value.alias("value"))


def limit_records(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    """The n smallest distinct lead message ids with their text, for trial runs of a costly stage."""
    topic = read_table(spark, tables_dir, "lead_inbox").select("message_id", "raw_data")
    first = topic.select("message_id").distinct().orderBy("message_id").limit(n)
    return intake.distinct_messages(topic.join(F.broadcast(first), "message_id", "left_semi"))


def tap_raw_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the incoming lead topic unchanged to a debug sink; the intake reads the same source."""
    topic = read_table(spark, tables_dir, "lead_inbox")
    target = f"{stage.job_dir(spark, 'tap_raw_messages')}/debug/run={stage.run_key('tap', stage.inputs(spark, tables_dir, 'lead_inbox'))}"
    return tap(topic, target)


def scored_lead_status_upsert(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Merge scored messages into a lead status table keyed by normalised email.

    An applied-messages table keeps every applied ok message once (by
    message id); the status table written next to it holds one row per email:
    its greatest message id and ``updates``, the number of its distinct
    messages. Merging the same messages twice changes nothing. ``target`` names the table, so that feeds from
    several folders can meet in one; by default each folder has its own.
    """
    s = scored(spark, tables_dir).where((F.col("status") == OK) & F.col("email").isNotNull())
    updates = s.select(norm_email("email").alias("email_norm"), "message_id", "score_value", "next_step")

    def merge(state: DataFrame | None, new: DataFrame) -> DataFrame:
        fresh = new if state is None else new.join(state.select("message_id"), "message_id", "left_anti")
        return fresh if state is None else state.unionByName(fresh)

    table = f"{stage.job_dir(spark, 'scored_lead_status_upsert')}/{target or stage.run_key('target', tables_dir)}"
    key = stage.run_key("scored_lead_status", stage.inputs(spark, tables_dir, "lead_scores"))
    log = stage.merge_into(f"{table}/applied", updates.dropDuplicates(["message_id"]), key, merge)
    current = log.groupBy("email_norm").agg(
        F.max_by(F.struct("message_id", "score_value", "next_step"), "message_id").alias("_c"),
        F.count_distinct("message_id").alias("updates"),
    ).select("email_norm", "_c.message_id", "_c.score_value", "_c.next_step", "updates")
    return stage.read_written(current, stage.write_once(current, f"{table}/status/run={key}"))


# ----------------------------------------------------------------------------- result statements (DuckDB SQL)
# Independent statements of what the intake queries return, over views named
# like the tables. Tests run them with DuckDB and compare.

SANITIZED_LEADS_CTE = """
leads_raw AS (
  SELECT DISTINCT ON (message_id) message_id, produced_ts, raw_data,
         regexp_replace(raw_data, '[^\\x20-\\x7E]', '', 'g') AS t
  FROM lead_inbox),
leads_doc AS (
  SELECT *, CASE WHEN json_valid(t) AND json_type(CASE WHEN json_valid(t) THEN t END) = 'OBJECT' THEN t END AS doc
  FROM leads_raw),
leads AS (
  SELECT message_id, produced_ts, raw_data, doc,
         CASE WHEN doc IS NULL THEN 'error'
              WHEN json_type(doc, '$.lead_data') IS NULL THEN 'skipped'
              WHEN json_type(doc, '$.lead_data') <> 'OBJECT' THEN 'error'
              ELSE 'ok' END AS status
  FROM leads_doc),
lead_rows AS (
  SELECT message_id, produced_ts, raw_data, doc, status,
         CASE WHEN status = 'ok' THEN json_extract_string(doc, '$.lead_data.name') END AS name,
         CASE WHEN status = 'ok' THEN json_extract_string(doc, '$.lead_data.email') END AS email,
         CASE WHEN status = 'ok' THEN json_extract_string(doc, '$.lead_data.company_name') END AS company_name,
         CASE WHEN status = 'ok' THEN json_extract_string(doc, '$.lead_data.lead_source') END AS lead_source,
         CASE WHEN status = 'ok' THEN json_extract_string(doc, '$.lead_data.job_title') END AS job_title,
         CASE WHEN status = 'ok' THEN json_extract_string(doc, '$.lead_data.company_website') END AS company_website,
         CASE WHEN status = 'ok' THEN json_extract_string(doc, '$.lead_data.project_description') END
           AS project_description
  FROM leads)"""

LEAD_INBOX_INGEST_SQL = f"""WITH {SANITIZED_LEADS_CTE}
SELECT message_id, status, name, email, company_name, lead_source, job_title, company_website, project_description
FROM lead_rows"""

SANITIZE_TEXT_SQL = """
SELECT message_id, clean_text, CAST(length(raw_data) - length(clean_text) AS BIGINT) AS removed
FROM (SELECT DISTINCT ON (message_id) message_id, raw_data,
             regexp_replace(raw_data, '[^\\x20-\\x7E]', '', 'g') AS clean_text FROM lead_inbox)"""

REQUIRE_LEAD_FIELD_SQL = f"""WITH {SANITIZED_LEADS_CTE}
SELECT message_id,
       CASE WHEN doc IS NULL THEN NULL ELSE json_type(doc, '$.lead_data') IS NOT NULL END AS has_lead_data,
       coalesce(doc IS NOT NULL AND json_type(doc, '$.lead_data') IS NULL, false) AS skip
FROM leads"""

SCORED_CTE = """
scored_raw AS (
  SELECT DISTINCT ON (message_id) message_id, produced_ts, raw_data,
         regexp_replace(raw_data, '[^\\x20-\\x7E]', '', 'g') AS t
  FROM lead_scores),
scored_doc AS (
  SELECT *, CASE WHEN json_valid(t) AND json_type(CASE WHEN json_valid(t) THEN t END) = 'OBJECT' THEN t END AS doc
  FROM scored_raw),
scored_st AS (
  SELECT *, CASE WHEN doc IS NULL THEN 'error'
                 WHEN json_type(doc, '$.lead_evaluation') IS NULL THEN 'skipped'
                 WHEN json_type(doc, '$.lead_evaluation') <> 'OBJECT' THEN 'error'
                 ELSE 'ok' END AS status
  FROM scored_doc),
scored AS (
  SELECT message_id, produced_ts, status,
         CASE WHEN status = 'ok' THEN json_extract_string(doc, '$.lead_data.email') END AS email,
         CASE WHEN status = 'ok' THEN trim(json_extract_string(doc, '$.lead_evaluation.score')) END AS score,
         CASE WHEN status = 'ok' AND json_type(doc, '$.lead_evaluation.next_step') = 'VARCHAR'
              THEN json_extract_string(doc, '$.lead_evaluation.next_step') END AS next_step,
         CASE WHEN status <> 'ok' THEN NULL
              WHEN json_type(doc, '$.lead_evaluation.talking_points') = 'ARRAY'
                THEN json_extract_string(doc, '$.lead_evaluation.talking_points[*]')
              WHEN json_type(doc, '$.lead_evaluation.talking_points') = 'VARCHAR'
                THEN [json_extract_string(doc, '$.lead_evaluation.talking_points')] END AS talking_points,
         CASE WHEN status = 'ok' THEN json_extract_string(doc, '$.lead_data.lead_source') END AS lead_source,
         CASE WHEN status = 'ok' THEN json_extract_string(doc, '$.lead_data.company_website') END AS company_website
  FROM scored_st),
scored_rows AS (
  SELECT *, CASE WHEN regexp_full_match(score, '-?[0-9]+') THEN TRY_CAST(score AS INTEGER) END AS score_value
  FROM scored)"""

SCORED_LEAD_INGEST_SQL = f"""WITH {SCORED_CTE}
SELECT message_id, status, email, score, score_value, next_step, talking_points FROM scored_rows"""

PARSE_ENVELOPE_SQL = f"""WITH {SCORED_CTE}
SELECT message_id, doc IS NOT NULL AS is_object,
       CASE WHEN doc IS NULL THEN NULL
            WHEN json_type(doc, '$.lead_data') IS NULL THEN 'absent'
            ELSE CASE json_type(doc, '$.lead_data') WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
                 WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                 ELSE 'number' END END AS lead_data_kind,
       CASE WHEN doc IS NULL THEN NULL ELSE json_type(doc, '$.context') IS NOT NULL END AS has_context,
       CASE WHEN json_type(doc, '$.context') = 'VARCHAR' THEN json_extract_string(doc, '$.context') END AS context,
       CASE WHEN doc IS NULL THEN NULL ELSE coalesce(json_type(doc, '$.lead_evaluation') = 'OBJECT', false) END
         AS has_evaluation
FROM scored_doc"""

ROUTE_BY_NEXT_STEP_SQL = f"""WITH {SCORED_CTE}
SELECT message_id, email, score_value, next_step FROM scored_rows
WHERE status = 'ok' AND next_step = 'Actively Engage'"""

VALIDATE_LEAD_CONTRACT_SQL = f"""WITH {SANITIZED_LEADS_CTE}
SELECT message_id, v AS violations, len(v) = 0 AS valid FROM (
  SELECT message_id, list_filter([
    CASE WHEN coalesce(trim(name), '') = '' THEN 'missing_name' END,
    CASE WHEN coalesce(trim(email), '') = '' THEN 'missing_email' END,
    CASE WHEN coalesce(trim(company_name), '') = '' THEN 'missing_company_name' END,
    CASE WHEN coalesce(trim(lead_source), '') = '' THEN 'missing_lead_source' END,
    CASE WHEN coalesce(trim(job_title), '') = '' THEN 'missing_job_title' END,
    CASE WHEN coalesce(trim(email), '') <> '' AND NOT regexp_full_match(email, '[^@\\s]+@[^@\\s]+\\.[^@\\s]+')
         THEN 'bad_email' END,
    CASE WHEN coalesce(trim(company_website), '') <> ''
          AND NOT regexp_full_match(company_website, '[A-Za-z][A-Za-z0-9+.-]*://\\S+') THEN 'bad_website' END
  ], lambda x: x IS NOT NULL) AS v
  FROM lead_rows WHERE status = 'ok')"""

VALIDATE_SCORING_CONTRACT_SQL = f"""WITH {SCORED_CTE}
SELECT message_id, v AS violations, len(v) = 0 AS valid FROM (
  SELECT message_id, list_filter([
    CASE WHEN score IS NULL OR score = '' THEN 'missing_score' END,
    CASE WHEN score IS NOT NULL AND score <> '' AND score_value IS NULL THEN 'score_not_integer' END,
    CASE WHEN score_value < 0 OR score_value > 100 THEN 'score_out_of_range' END,
    CASE WHEN next_step IS NULL OR next_step NOT IN ('Actively Engage', 'Nurture', 'Disqualify')
         THEN 'bad_next_step' END,
    CASE WHEN talking_points IS NULL THEN 'missing_talking_points' END,
    CASE WHEN talking_points IS NOT NULL AND len(talking_points) < 3 THEN 'few_talking_points' END
  ], lambda x: x IS NOT NULL) AS v
  FROM scored_rows WHERE status = 'ok')"""

TOPIC_REDELIVERY_DEDUP_SQL = """
SELECT topic, message_id, count(*) AS copies, any_value(raw_data) AS raw_data FROM (
  SELECT 'lead_inbox' AS topic, message_id, raw_data FROM lead_inbox
  UNION ALL SELECT 'lead_scores', message_id, raw_data FROM lead_scores
  UNION ALL SELECT 'hotel_requests', message_id, raw_data FROM hotel_requests)
GROUP BY topic, message_id"""

DEAD_LETTER_POLICY_SQL = f"""WITH {SANITIZED_LEADS_CTE}
SELECT message_id, status, CASE WHEN status = 'error' THEN 'dead_letter' ELSE 'main' END AS sink, raw_data AS value
FROM leads WHERE status IN ('skipped', 'error')"""

LIMIT_RECORDS_SQL = """
SELECT message_id, raw_data FROM (SELECT DISTINCT ON (message_id) message_id, raw_data FROM lead_inbox)
ORDER BY message_id LIMIT 1000"""

TAP_RAW_MESSAGES_SQL = """
SELECT message_id, topic_partition, partition_offset, produced_ts, raw_data FROM lead_inbox"""

SCORED_LEAD_STATUS_UPSERT_SQL = f"""WITH {SCORED_CTE}
SELECT email_norm, message_id, cur.s AS score_value, cur.n AS next_step, updates FROM (
  SELECT lower(trim(email)) AS email_norm, max(message_id) AS message_id,
         arg_max({{'s': score_value, 'n': next_step}}, message_id) AS cur, count(DISTINCT message_id) AS updates
  FROM scored_rows WHERE status = 'ok' AND email IS NOT NULL GROUP BY 1)"""

HOTEL_REQUESTS_CTE = """
hr_raw AS (
  SELECT DISTINCT ON (message_id) message_id, produced_ts, raw_data,
         CASE WHEN json_valid(raw_data) AND json_type(CASE WHEN json_valid(raw_data) THEN raw_data END) = 'OBJECT'
              THEN raw_data END AS doc
  FROM hotel_requests),
hr_st AS (
  SELECT *, CASE WHEN json_type(doc, '$.context') = 'VARCHAR' THEN json_extract_string(doc, '$.context') END AS ctx
  FROM hr_raw),
hr_c AS (
  SELECT message_id, produced_ts,
         CASE WHEN doc IS NULL THEN 'error' WHEN ctx IS NULL THEN 'skipped' ELSE 'ok' END AS status,
         regexp_replace(ctx, '[^\\x20-\\x7E]', '', 'g') AS c
  FROM hr_st),
hr_p AS (
  SELECT *, instr(c, 'Reviews:') AS pos FROM hr_c),
hr_parts AS (
  SELECT *, CASE WHEN pos > 0 THEN c[1:pos - 1] ELSE c END AS head,
         CASE WHEN pos > 0 THEN c[pos + 8:] END AS tail
  FROM hr_p),
hr_tok AS (
  SELECT *, list_transform(string_split(head, '|'), lambda x: trim(x)) AS tokens,
         CASE WHEN pos > 0 THEN list_filter(list_transform(string_split(
              CASE WHEN instr(tail, '|') > 0 THEN tail[instr(tail, '|') + 1:] ELSE '' END, '|||'),
              lambda x: trim(x)), lambda x: x <> '') END AS reviews
  FROM hr_parts),
hr_fields AS (
  SELECT *,
    {VALUE:Customer Email:} AS guest_email, {VALUE:Hotel ID:} AS hotel_id, {VALUE:Activity Time:} AS time_text,
    {VALUE:Hotel Name:} AS hotel_name, {VALUE:City:} AS city, {VALUE:Similar Hotels:} AS sim
  FROM hr_tok),
hotel_rows AS (
  SELECT message_id, produced_ts, status,
         CASE WHEN status = 'ok' THEN guest_email END AS guest_email,
         CASE WHEN status = 'ok' THEN hotel_id END AS hotel_id,
         CASE WHEN status = 'ok' THEN try_strptime(time_text, '%Y-%m-%d %H:%M:%S.%g') END AS activity_time,
         CASE WHEN status = 'ok' THEN hotel_name END AS hotel_name,
         CASE WHEN status = 'ok' THEN city END AS city,
         CASE WHEN status = 'ok' THEN list_filter(list_transform(string_split(sim, ','), lambda x: trim(x)),
                                                  lambda x: x <> '') END AS similar_hotels,
         CASE WHEN status = 'ok' THEN reviews END AS reviews
  FROM hr_fields)"""


def _label_value_sql(label: str) -> str:
    first = f"list_filter(range(1, len(tokens), 2), lambda i: tokens[i] = '{label}')[1]"
    return f"tokens[{first} + 1]"


for _label in ("Customer Email:", "Hotel ID:", "Activity Time:", "Hotel Name:", "City:", "Similar Hotels:"):
    HOTEL_REQUESTS_CTE = HOTEL_REQUESTS_CTE.replace("{VALUE:" + _label + "}", _label_value_sql(_label))

HOTEL_REQUEST_INGEST_SQL = f"""WITH {HOTEL_REQUESTS_CTE}
SELECT message_id, status, guest_email, hotel_id, activity_time, hotel_name, city, similar_hotels, reviews
FROM hotel_rows"""

DEAD_LETTER_SUMMARY_SQL = f"""WITH {SANITIZED_LEADS_CTE}, {SCORED_CTE}, {HOTEL_REQUESTS_CTE}
SELECT topic, CAST(produced_ts AS DATE) AS day, status, count(DISTINCT message_id) AS messages FROM (
  SELECT 'lead_inbox' AS topic, message_id, produced_ts, status FROM leads
  UNION ALL SELECT 'lead_scores', message_id, produced_ts, status FROM scored_rows
  UNION ALL SELECT 'hotel_requests', message_id, produced_ts, status FROM hotel_rows)
GROUP BY 1, 2, 3"""
