"""Intake of topic messages: sanitise, parse strictly, classify, type.

Every topic row is one JSON text in ``raw_data``. A message is parsed once into
a Variant ``doc``; later stages read fields from it by path. Each row gets a
``status``:

* ``ok``      the message has the shape the stage needs,
* ``skipped`` the message is valid but not for this stage (no model call),
* ``error``   the message is broken; it goes to the dead-letter sink.

Redelivered copies share a ``message_id`` and are exact copies, so one row per
``message_id`` is kept; payload retries under a new id stay separate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parley.functions import json as J
from parley.functions.text import sanitize, strip_ws

# Fields of an incoming lead, in the order of the topic schema.
LEAD_FIELDS = (
    "name",
    "email",
    "company_name",
    "lead_source",
    "job_title",
    "company_website",
    "project_description",
)

OK, SKIPPED, ERROR = "ok", "skipped", "error"


def distinct_messages(topic: DataFrame) -> DataFrame:
    """One row per ``message_id``; redelivered copies are identical, so any one serves."""
    return topic.dropDuplicates(["message_id"])


def sanitize_messages(topic: DataFrame) -> DataFrame:
    """``clean_text`` and the number of code points ``removed``, per distinct message."""
    m = distinct_messages(topic).withColumn("clean_text", sanitize("raw_data"))
    return m.select(
        "message_id",
        "clean_text",
        (F.length("raw_data") - F.length("clean_text")).cast("bigint").alias("removed"),
    )


def parsed_messages(topic: DataFrame, sanitized: bool = True) -> DataFrame:
    """Distinct messages with ``doc``: the (sanitised) text as a strict JSON object, else null."""
    m = distinct_messages(topic)
    m = m.withColumn("_text", sanitize("raw_data") if sanitized else F.col("raw_data"))
    return J.parse_strict(m, "_text", "doc", objects_only=True).drop("_text")


def require_lead_field(topic: DataFrame) -> DataFrame:
    """Whether each message has a ``lead_data`` key; messages without it are skipped.

    An explicit null counts as present. ``has_lead_data`` is null when the text
    is not a JSON object, and ``skip`` is true exactly when the key is missing.
    """
    m = J.extract(parsed_messages(topic), "doc", [("_has", "$.lead_data", "present")])
    has = F.when(F.col("doc").isNotNull(), F.col("_has"))
    return m.select("message_id", has.alias("has_lead_data"), F.coalesce(~has, F.lit(False)).alias("skip"))


def parse_leads(topic: DataFrame) -> DataFrame:
    """Classify incoming-lead messages and type the lead fields.

    After sanitising, the text must be a strict JSON object, else ``error``.
    No ``lead_data`` key gives ``skipped``; a ``lead_data`` that is null or not
    an object gives ``error``. For ``ok`` rows the seven lead columns hold the
    fields' values as text, unchanged; missing required fields do not change
    the status (the contract check reports them). Keeps ``produced_ts``,
    ``raw_data`` and the parsed ``doc`` for later stages.
    """
    spec = [("_lead_kind", "$.lead_data", "kind")] + [(f"_{f}", f"$.lead_data.{f}", "text") for f in LEAD_FIELDS]
    m = J.extract(parsed_messages(topic), "doc", spec)
    kind = F.col("_lead_kind")
    status = (
        F.when(F.col("doc").isNull(), ERROR)
        .when(kind.isNull(), SKIPPED)
        .when(kind != "object", ERROR)
        .otherwise(OK)
    )
    m = m.withColumn("status", status)
    ok = F.col("status") == OK
    return m.select(
        "message_id", "produced_ts", "raw_data", "status",
        *[F.when(ok, F.col(f"_{f}")).alias(f) for f in LEAD_FIELDS],
        "doc",
    )


EVALUATION_SPEC = [
    ("_score_text", "score", "text"),
    ("next_step", "next_step", "string"),
    ("talking_points", "talking_points", "string_list"),
]


def add_evaluation(df: DataFrame, src: str, prefix: str = "$.") -> DataFrame:
    """Normalised lead evaluation read from the variant ``src`` at ``prefix``.

    ``score`` is the value as text (numbers in short form), trimmed;
    ``score_value`` is that text as an int only when it is an optional minus
    and digits (no range check); ``next_step`` is kept only if it is a
    string; ``talking_points`` keeps a list of strings and turns one string
    into a one-item list.
    """
    df = J.extract(df, src, [(n, prefix + p, m) for n, p, m in EVALUATION_SPEC])
    df = df.withColumn("score", strip_ws("_score_text")).drop("_score_text")
    return df.withColumn("score_value", J.integer_text(F.col("score")))


EVALUATION_COLUMNS = ["score", "score_value", "next_step", "talking_points"]


def parse_scored_leads(topic: DataFrame) -> DataFrame:
    """Classify scored-lead messages and normalise their evaluation.

    Not a strict JSON object after sanitising: ``error``. No
    ``lead_evaluation`` key: ``skipped`` (a forwarded research document).
    An evaluation that is not an object: ``error``. Keeps the lead's
    ``lead_source``, ``company_website``, ``name`` and ``doc`` for later
    stages.
    """
    lead_spec = [("_ev_kind", "$.lead_evaluation", "kind")] + [
        (f"_{f}", f"$.lead_data.{f}", "text") for f in ("email", "lead_source", "company_website", "name")
    ]
    m = J.extract(parsed_messages(topic), "doc", lead_spec)
    m = add_evaluation(m, "doc", "$.lead_evaluation.")
    kind = F.col("_ev_kind")
    m = m.withColumn(
        "status",
        F.when(F.col("doc").isNull(), ERROR).when(kind.isNull(), SKIPPED).when(kind != "object", ERROR).otherwise(OK),
    )
    ok = F.col("status") == OK
    return m.select(
        "message_id", "produced_ts", "raw_data", "status",
        F.when(ok, F.col("_email")).alias("email"),
        *[F.when(ok, F.col(c)).alias(c) for c in EVALUATION_COLUMNS],
        *[F.when(ok, F.col(f"_{c}")).alias(c) for c in ("lead_source", "company_website", "name")],
        "doc",
    )


def parse_envelope(topic: DataFrame) -> DataFrame:
    """Project the envelope every lead stage looks at, parsing each message once.

    ``is_object`` tells whether the sanitised text is a strict JSON object;
    when it is not, the other columns are null. ``lead_data_kind`` is the JSON
    kind of ``lead_data`` or 'absent'; ``context`` is kept only if it is a
    string; ``has_context`` counts an explicit null as present;
    ``has_evaluation`` requires an object.
    """
    spec = [
        ("_lead_kind", "$.lead_data", "kind"),
        ("_has_context", "$.context", "present"),
        ("_context", "$.context", "string"),
        ("_has_eval", "$.lead_evaluation", "object"),
    ]
    m = J.extract(parsed_messages(topic), "doc", spec)
    obj = F.col("doc").isNotNull()
    return m.select(
        "message_id",
        obj.alias("is_object"),
        F.when(obj, F.coalesce(F.col("_lead_kind"), F.lit("absent"))).alias("lead_data_kind"),
        F.when(obj, F.col("_has_context")).alias("has_context"),
        F.when(obj, F.col("_context")).alias("context"),
        F.when(obj, F.col("_has_eval")).alias("has_evaluation"),
    )


# Labels of the pipe-delimited hotel request text, in the order they appear.
HOTEL_LABELS = {
    "guest_email": "Customer Email:",
    "hotel_id": "Hotel ID:",
    "activity_time": "Activity Time:",
    "hotel_name": "Hotel Name:",
    "city": "City:",
    "similar_hotels": "Similar Hotels:",
}
REVIEWS_LABEL = "Reviews:"
REQUEST_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"


def add_hotel_fields(df: DataFrame, context: str) -> DataFrame:
    """Typed fields of the pipe-labelled hotel request text in column ``context``.

    Non-ASCII characters are deleted first; the cleaned text is kept as
    ``request_text``. The reviews are taken off next,
    as their separator ``|||`` is made of pipes too: the text after the first
    'Reviews:' label and its pipe splits on '|||' into trimmed reviews, empty
    ones dropped, order and repeats kept. The text before it splits on '|'
    into trimmed tokens read as label/value pairs; the first pair with a
    label gives its value, a missing label gives null.
    """
    df = df.withColumn("request_text", sanitize(context)).withColumn("_pos", F.instr(F.col("request_text"), REVIEWS_LABEL))
    c, pos = F.col("request_text"), F.col("_pos")
    df = df.withColumn("_head", F.when(pos > 0, F.substring(c, F.lit(1), pos - 1)).otherwise(c)).withColumn(
        "_tail", F.when(pos > 0, F.substring(c, pos + F.lit(len(REVIEWS_LABEL)), F.length(c)))
    )
    tail = F.col("_tail")
    after_pipe = F.when(F.instr(tail, "|") > 0, F.substring(tail, F.instr(tail, "|") + 1, F.length(tail))).otherwise(
        F.lit("")
    )
    df = df.withColumn(
        "reviews",
        F.when(pos > 0, F.filter(F.transform(F.split(after_pipe, r"\|\|\|"), lambda r: F.trim(r)), lambda r: r != "")),
    ).withColumn("_tokens", F.transform(F.split(F.col("_head"), r"\|"), lambda t: F.trim(t)))
    tokens = F.col("_tokens")
    n_pairs = F.floor(F.size(tokens) / 2).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.greatest(n_pairs - 1, F.lit(0))),
        lambda i: F.struct(F.get(tokens, i * 2).alias("l"), F.get(tokens, i * 2 + 1).alias("v")),
    )
    df = df.withColumn("_pairs", F.when(n_pairs > 0, pairs).otherwise(F.array().cast("array<struct<l:string,v:string>>")))

    def value(label: str) -> Column:
        return F.try_element_at(F.filter("_pairs", lambda p: p.l == label), F.lit(1)).v

    df = df.select(
        "*",
        *[value(HOTEL_LABELS[k]).alias(k) for k in ("guest_email", "hotel_id", "hotel_name", "city")],
        value(HOTEL_LABELS["activity_time"]).alias("_time"),
        value(HOTEL_LABELS["similar_hotels"]).alias("_sim"),
    )
    df = df.withColumn(
        "activity_time", F.try_to_timestamp(F.col("_time"), F.lit(REQUEST_TIME_FORMAT)).cast("timestamp_ntz")
    ).withColumn("similar_hotels", F.filter(F.transform(F.split("_sim", ","), lambda s: F.trim(s)), lambda s: s != ""))
    return df.drop("_pos", "_head", "_tail", "_tokens", "_pairs", "_time", "_sim")


HOTEL_FIELDS = ("guest_email", "hotel_id", "activity_time", "hotel_name", "city", "similar_hotels", "reviews",
                "request_text")


def parse_hotel_requests(topic: DataFrame) -> DataFrame:
    """Classify hotel requests and type the fields of their ``context``.

    ``error`` when ``raw_data`` is not a JSON object, ``skipped`` when it has
    no string ``context``, else ``ok``. Other rows carry null fields.
    """
    m = J.extract(parsed_messages(topic, sanitized=False), "doc", [("_ctx", "$.context", "string")])
    m = m.withColumn("status", F.when(F.col("doc").isNull(), ERROR).when(F.col("_ctx").isNull(), SKIPPED).otherwise(OK))
    m = add_hotel_fields(m, "_ctx")
    ok = F.col("status") == OK
    return m.select(
        "message_id", "produced_ts", "raw_data", "status", *[F.when(ok, F.col(f)).alias(f) for f in HOTEL_FIELDS]
    )
