"""Agent jobs: the research, scoring, outreach, nurture and hotel stages, and their chaining.

Every stage reads its input topic from the shared stage tables, renders its
prompt with column expressions, runs the model through a backend and writes
its output topic once. The registered jobs replay the recorded model calls of
``model_replies`` (``RecordedReplies``), so a stage can be re-run and checked
without a live model; pass a ``ChatCompletionsBackend`` to the same
functions to call a live one.

Tools are joins: the answers to every tool a model may call are one
``(tool, key, result)`` table built from the lookup tables, one row per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.functions import json as J
from parley.functions.text import domain_key, email_domain, norm_email, sanitize
from parley.operators import contracts
from parley.operators import inference as M
from parley.operators import lookups as L
from parley.operators import prompts as P
from parley.operators.intake import ERROR, OK, add_evaluation
from parley.operators.ledger import RememberedAnswers
from parley.operators.replies import EMAIL_STRUCT, elem_string, report_fields
from parley.operators.tools import resolve_tool_calls
from parley.plans import catalog, stages
from parley.sources import stage
from parley.sources.tables import read_table

NO_REVIEWS = "No reviews found"
LEAD_TOOL_TABLES = ("lead_inbox", "crm_interactions", "contacts", "companies", "crawled_pages", "social_posts")
HOTEL_TOOL_TABLES = ("hotel_reviews", "hotels")


# ----------------------------------------------------------------------------- tool answers


def lead_tool_results(spark: SparkSession, tables_dir: str, k_posts: int = 3) -> DataFrame:
    """Answers of the four lead tools, one JSON text per (tool, key), written once per tables folder."""
    return stages.stage_table(spark, tables_dir, f"lead_tools_k{k_posts}",
                              lambda: build_lead_tool_results(spark, tables_dir, k_posts), ["tool"], LEAD_TOOL_TABLES)


def hotel_tool_results(spark: SparkSession, tables_dir: str, k_reviews: int = 5) -> DataFrame:
    """Answers of the two hotel tools, one text per (tool, hotel id), written once per tables folder."""
    return stages.stage_table(spark, tables_dir, f"hotel_tools_k{k_reviews}",
                              lambda: build_hotel_tool_results(spark, tables_dir, k_reviews), ["tool"], HOTEL_TOOL_TABLES)


def build_lead_tool_results(spark: SparkSession, tables_dir: str, k_posts: int = 3) -> DataFrame:
    """Answers of the four lead tools, one JSON text per (tool, key).

    Profiles are kept per email of a lead or contact: the person by email, the company by the
    domain of the lead's newest message (its website, else its email), like ``lookup_company_profile``.
    """
    crm = L.crm_history_by_email(L.crm_current(read_table(spark, tables_dir, "crm_interactions")))
    crm = crm.select(
        F.lit("lookup_crm_history").alias("tool"),
        F.col("email_key").alias("key"),
        F.to_json(F.struct("interactions", "total_deal_value", "last_interaction_ts", "last_status")).alias("result"),
    )
    person = L.contact_latest(read_table(spark, tables_dir, "contacts"))
    company = L.company_latest(read_table(spark, tables_dir, "companies"))
    by_domain = company.select(
        F.col("domain_key").alias("domain"), F.struct("name", "industry", "sector", "employee_count", "annual_revenue", "company_type",
                               "headquarters", "technologies", "funding", "open_positions").alias("company")
    )
    leads = stages.leads(spark, tables_dir).where(F.col("status") == OK)
    asked = leads.select(norm_email("email").alias("email_norm"), domain_key("company_website", "email").alias("domain"),
                         "message_id")
    asked = asked.unionByName(person.select("email_norm", email_domain("email_norm").alias("domain")), allowMissingColumns=True)
    asked = asked.where(F.col("email_norm").isNotNull()).groupBy("email_norm").agg(
        F.max_by("domain", F.struct(F.col("domain").isNotNull(), "message_id")).alias("domain"))
    found = asked.join(person.hint("merge"), "email_norm", "left").join(by_domain.hint("merge"), "domain", "left")
    profile = found.where(F.col("contact_id").isNotNull() | F.col("company").isNotNull()).select(
        F.lit("lookup_company_profile").alias("tool"),
        F.col("email_norm").alias("key"),
        F.to_json(F.struct(
            F.when(F.col("contact_id").isNotNull(), F.struct("full_name", "job_title", "linkedin_url", "twitter_handle", "location", "work_phone",
                     "employment_history")).alias("person"),
            F.col("company"),
        )).alias("result"),
    )
    site = L.latest_page_per_host(read_table(spark, tables_dir, "crawled_pages")).select(
        F.lit("lookup_website").alias("tool"), F.col("host").alias("key"), F.col("text").alias("result")
    )
    posts = L.posts_by_email(read_table(spark, tables_dir, "social_posts"), k_posts).select(
        F.lit("lookup_recent_posts").alias("tool"),
        F.col("email_key").alias("key"),
        F.to_json(F.struct("post_count", "posts")).alias("result"),
    )
    return crm.unionByName(profile).unionByName(site).unionByName(posts)


def build_hotel_tool_results(spark: SparkSession, tables_dir: str, k_reviews: int = 5) -> DataFrame:
    """Answers of the two hotel tools, one text per (tool, hotel id)."""
    reviews = L.reviews_by_hotel(read_table(spark, tables_dir, "hotel_reviews"), k_reviews).select(
        F.lit("getHotelReviews").alias("tool"),
        F.col("hotel_id").alias("key"),
        F.coalesce(
            F.nullif(F.array_join(F.transform("top_reviews", lambda r: r.review_text), "\n"), F.lit("")),
            F.lit(NO_REVIEWS),
        ).alias("result"),
    )
    hotels = read_table(spark, tables_dir, "hotels")
    unreviewed = hotels.select(F.col("hotel_id").alias("key")).distinct().join(reviews, "key", "left_anti").select(
        F.lit("getHotelReviews").alias("tool"), "key", F.lit(NO_REVIEWS).alias("result"))
    amenities = L.hotel_amenities(hotels).select(
        F.lit("getHotelAmenities").alias("tool"),
        F.col("hotel_id").alias("key"),
        F.array_join("amenities", ", ").alias("result"),
    )
    return reviews.unionByName(unreviewed).unionByName(amenities)


def recorded(spark: SparkSession, tables_dir: str, key: str = "lead_message_id") -> M.RecordedReplies:
    return M.RecordedReplies(read_table(spark, tables_dir, "model_replies"), key)


# ----------------------------------------------------------------------------- shared steps


def with_lead_json(df: DataFrame) -> DataFrame:
    """Adds ``lead_json``: the message's lead_data as compact printable-ASCII JSON."""
    df = J.extract(df, "doc", [("_lead", "$.lead_data", "variant")])
    return df.withColumn("lead_json", P.lead_json(F.col("_lead"))).drop("_lead")


def set_context(doc: Column, context: Column) -> Column:
    """The document as JSON with top-level ``context`` set, every other field kept."""
    fields = F.try_variant_get(doc, "$", "map<string,variant>")
    ctx = F.try_variant_get(F.parse_json(F.to_json(F.struct(context.alias("context")))), "$", "map<string,variant>")
    return F.to_json(F.map_concat(F.map_filter(fields, lambda k, v: k != "context"), ctx))


def research_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest recorded research report (final answer) per lead message."""
    a = stages.answers(spark, tables_dir).where(
        (F.col("agent") == "lead_research") & (F.col("call_no") == 2) & F.col("choices").isNotNull()
    )
    return a.groupBy("lead_message_id").agg(F.max_by(F.struct("reply_id", "text"), "reply_id").alias("_r")).select(
        F.col("lead_message_id").alias("message_id"), F.col("_r.reply_id").alias("reply_id"),
        F.col("_r.text").alias("context"),
    )


def render_research_prompt(spark: SparkSession, tables_dir: str, template: str = P.RESEARCH_TEMPLATE,
                           product: str = P.DEFAULT_PRODUCT) -> DataFrame:
    """The research prompt of every ok lead: the template filled with its lead data and the product."""
    leads = with_lead_json(stages.leads(spark, tables_dir).where(F.col("status") == OK))
    return leads.select("message_id", P.render(template, lead=F.col("lead_json"), product=product).alias("prompt"))


def attach_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ok lead with a recorded research report, its report set as the document's context."""
    leads = stages.leads(spark, tables_dir).where(F.col("status") == OK)
    j = leads.join(research_reports(spark, tables_dir), "message_id")
    keys = F.array_sort(F.array_distinct(F.concat(F.json_object_keys(F.to_json("doc")), F.array(F.lit("context")))))
    return j.select("message_id", "reply_id", "context", keys.alias("top_keys"))


def validate_research_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contract violations of every researched lead: its document with the recorded report, if there is one, as context."""
    leads = stages.leads(spark, tables_dir).where(F.col("status") == OK)
    told = leads.join(research_reports(spark, tables_dir).drop("reply_id"), "message_id", "left")
    doc = F.when(F.col("context").isNotNull(), F.try_parse_json(set_context(F.col("doc"), F.col("context")))).otherwise(F.col("doc"))
    return contracts.validate_research(told.withColumn("doc", doc))


def _publish_topic(spark: SparkSession, build, job: str, tables_dir: str, reads: tuple[str, ...], params: str, backend) -> DataFrame:
    """A stage's output, written once and partitioned by status (ok, skipped, error).

    ``build(backend)`` runs the stage's model passes, so it is called only when one of the tables
    that the stage ``reads`` has changed, or when the last run left calls without an answer. Even then,
    a live model gets only requests that it hasn't answered yet.
    """
    live = isinstance(backend, M.ChatCompletionsBackend)
    memory = RememberedAnswers(backend, f"{stage.job_dir(spark, job)}/answers/{stage.run_key(params)}") if live else backend
    target = f"{stage.job_dir(spark, job)}/output/run={stage.run_key(job, stage.inputs(spark, tables_dir, *reads), params)}"
    tries = stage.committed_tries(spark, target)
    again = tries and live and memory.unanswered(spark)
    return stage.once(spark, f"{target}/try={tries + 1 if again or not tries else tries}", lambda: build(memory), partition_by=["status"])


def _caller(backend, *agents: M.Agent) -> str:
    """What answers depend on besides the input: backend, its address, and each agent's model and wording."""
    said = [(a.name, a.model, a.system_message, str(a.prompt())) for a in agents]
    return f"{type(backend).__name__}:{getattr(backend, 'url', '')}:{said}"


def _finish(df: DataFrame, value_ok: Column) -> DataFrame:
    """Topic value per row: the stage output when ok, the original message otherwise."""
    return df.withColumn("value", F.when(F.col("status") == OK, value_ok).otherwise(F.col("raw_data")))


# ----------------------------------------------------------------------------- stages


def research(leads: DataFrame, backend, tool_results: DataFrame, key: str = "message_id") -> DataFrame:
    """Research stage: prompt with tools, then the report as the document's ``context``."""
    ok = with_lead_json(leads.where(F.col("status") == OK)).withColumn("prompt", catalog.RESEARCH.prompt())
    out = M.predict_with_tools(ok, catalog.RESEARCH, backend, tool_results, key=key)
    out = _finish(out, set_context(F.col("doc"), F.col("answer")))
    rest = leads.where(F.col("status") != OK).withColumn("value", F.col("raw_data"))
    return out.unionByName(rest, allowMissingColumns=True)


def lead_research_job(spark: SparkSession, tables_dir: str, backend=None) -> DataFrame:
    """Whole research stage over the lead topic; writes the researched-lead topic.

    Skipped messages continue unchanged; failed ones keep their text and
    their error and land in the ``status=error`` partition. Without a
    ``backend`` the recorded calls are replayed.
    """
    live, backend = backend, backend or recorded(spark, tables_dir)
    cols = ["message_id", "value", "call_error", "status"]

    def build(model) -> DataFrame:
        return research(stages.leads(spark, tables_dir), model, lead_tool_results(spark, tables_dir)).select(*cols)

    reads = LEAD_TOOL_TABLES if live else (*LEAD_TOOL_TABLES, "model_replies")
    return _publish_topic(spark, build, "lead_research_job", tables_dir, reads, _caller(backend, catalog.RESEARCH), backend).select(*cols)


def _evaluation_json() -> Column:
    ev = F.struct(
        F.col("score"), F.col("next_step"), F.col("talking_points")
    )
    return F.to_json(F.struct(F.col("_lead").alias("lead_data"), ev.alias("lead_evaluation")))


def score(researched: DataFrame, backend, key: str = "message_id") -> DataFrame:
    """Scoring stage: one call per researched lead, answers parsed strictly into an evaluation.

    ``researched`` has ``doc`` (the lead document), ``context`` and
    ``status``. A missing context key is an error; an answer that is not a
    strict JSON object is an error. The output document holds lead_data and
    lead_evaluation only.
    """
    lacks = (F.col("status") == OK) & F.col("context").isNull()
    r = researched.withColumn("status", F.when(lacks, F.lit(ERROR)).otherwise(F.col("status")))
    r = J.extract(r, "doc", [("_lead", "$.lead_data", "variant")])
    r = r.withColumn("lead_json", P.lead_json(F.col("_lead"))).withColumn(
        "context_text", sanitize(F.col("context"))
    ).withColumn("prompt", catalog.SCORING.prompt())
    out = M.predict(r, catalog.SCORING, backend, key=key)
    unread = (F.col("status") == ERROR) & F.col("context").isNull()
    out = out.withColumn("call_error", F.when(unread, F.coalesce("call_error", F.lit("no context"))).otherwise(F.col("call_error")))
    out = J.parse_strict(out, "answer", "_eval", objects_only=True)
    out = add_evaluation(out, "_eval")
    out = out.withColumn(
        "status",
        F.when((F.col("status") == OK) & F.col("_eval").isNull(), F.lit(ERROR)).otherwise(F.col("status")),
    )
    return out.withColumn("value", F.when(F.col("status") == OK, _evaluation_json()).otherwise(F.col("raw_data")))


def researched_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ok leads with their recorded research report as ``context`` (research replayed); null without one."""
    leads = stages.leads(spark, tables_dir).where(F.col("status") == OK)
    return leads.join(research_reports(spark, tables_dir).drop("reply_id"), "message_id", "left")


SCORED_OUT = ["message_id", "score", "score_value", "next_step", "talking_points", "value", "call_error", "status"]


def lead_scoring_job(spark: SparkSession, tables_dir: str, backend=None) -> DataFrame:
    """Whole scoring stage over researched leads (recorded research reports); writes the scored-lead topic."""
    backend = backend or recorded(spark, tables_dir)

    def build(model) -> DataFrame:
        out = score(researched_leads(spark, tables_dir), model)
        return out.withColumn("score_value", J.integer_text(F.col("score"))).select(*SCORED_OUT)

    return _publish_topic(spark, build, "lead_scoring_job", tables_dir, ("lead_inbox", "model_replies"), _caller(backend, catalog.SCORING), backend).select(*SCORED_OUT)


CAMPAIGN_OUT = ["message_id", "campaign_type", "emails", "value", "call_error", "status"]


# Next step that routes a scored lead to each campaign agent.
CAMPAIGN_LABELS = {catalog.OUTREACH.name: "Actively Engage", catalog.NURTURE.name: "Nurture"}


def _campaign_inputs(scored: DataFrame, labels: str | tuple[str, ...]) -> DataFrame:
    """Scored leads routed to ``labels``, with lead and evaluation JSON for the prompt."""
    labels = (labels,) if isinstance(labels, str) else labels
    routed = scored.where((F.col("status") == OK) & F.col("next_step").isin(*labels))
    routed = J.extract(routed, "doc", [("_lead", "$.lead_data", "variant"), ("_ev", "$.lead_evaluation", "variant")])
    return routed.withColumn("lead_json", P.lead_json(F.col("_lead"))).withColumn(
        "evaluation_json", P.lead_json(F.col("_ev"))
    )


def _email(v: Column) -> Column:
    return F.struct(elem_string(v, "to").alias("to"), elem_string(v, "subject").alias("subject"),
                    elem_string(v, "body").alias("body"))


def campaign(routed: DataFrame, agents, backend, tool_results: DataFrame, key: str) -> DataFrame:
    """Outreach and/or nurture stage over routed leads: one tool round, then campaign records.

    Each lead goes to the agent of its next step; with both agents, one first
    call, one tool join and one second call serve all leads. Outreach answers
    become one email, nurture answers keep their ordered list.
    """
    agents = list(agents) if isinstance(agents, (list, tuple)) else [agents]
    agent_of = None
    prompt = None
    for a in agents:
        is_a = F.col("next_step") == F.lit(CAMPAIGN_LABELS[a.name])
        agent_of = F.when(is_a, F.lit(a.name)) if agent_of is None else agent_of.when(is_a, F.lit(a.name))
    r = routed.withColumn("agent_name", agent_of)
    for a in agents:
        is_a = F.col("agent_name") == a.name
        prompt = F.when(is_a, a.prompt()) if prompt is None else prompt.when(is_a, a.prompt())
    r = r.withColumn("prompt", prompt)
    out = M.predict_with_tools(r, agents, backend, tool_results, key=key, agent_col="agent_name")
    out = J.parse_strict(out, "answer", "_obj", objects_only=True)
    out = J.extract(out, "_obj", [("_items", "$.emails", "variant_array")])
    outreach = F.col("agent_name") == catalog.OUTREACH.name
    listed = F.transform("_items", lambda e: F.when(F.schema_of_variant(e).startswith("OBJECT"), _email(e)))
    emails = F.when(outreach, F.array(_email(F.col("_obj")))).otherwise(listed)
    out = out.withColumn("status", F.when((F.col("status") == OK) & F.col("_obj").isNull(), F.lit(ERROR)).otherwise(
        F.col("status")))
    ok = F.col("status") == OK
    out = out.withColumn("campaign_type", F.when(outreach, "Actively Engage").otherwise("Nurture")).withColumn(
        "emails", F.when(ok, emails).cast(f"array<{EMAIL_STRUCT}>")
    )
    return out.withColumn("value", F.when(ok, F.to_json(F.struct("campaign_type", "emails"))).otherwise(F.col("raw_data")))


def recorded_by_email(spark: SparkSession, tables_dir: str) -> M.RecordedReplies:
    """Recorded calls keyed by the lead's normalised email, for stages reading the scored topic."""
    replies = read_table(spark, tables_dir, "model_replies")
    emails = stages.leads(spark, tables_dir).where(F.col("status") == OK).select(
        F.col("message_id").alias("lead_message_id"), norm_email("email").alias("email_key")
    )
    return M.RecordedReplies(replies.join(emails, "lead_message_id"), "email_key", request_key="email_key")


def _campaign_job(spark: SparkSession, tables_dir: str, agent, label: str, job: str, backend=None) -> DataFrame:
    live, backend = backend, backend or recorded_by_email(spark, tables_dir)

    def build(model) -> DataFrame:
        routed = _campaign_inputs(stages.scored(spark, tables_dir), label).withColumn("email_key", norm_email("email"))
        return campaign(routed, agent, model, lead_tool_results(spark, tables_dir), "message_id").select(*CAMPAIGN_OUT)

    reads = ("lead_scores", *LEAD_TOOL_TABLES) if live else ("lead_scores", *LEAD_TOOL_TABLES, "model_replies")
    return _publish_topic(spark, build, job, tables_dir, reads, _caller(backend, agent), backend).select(*CAMPAIGN_OUT)


def active_outreach_job(spark: SparkSession, tables_dir: str, backend=None) -> DataFrame:
    """Whole outreach stage: 'Actively Engage' leads get one email, written to the campaign topic."""
    return _campaign_job(spark, tables_dir, catalog.OUTREACH, "Actively Engage", "active_outreach_job", backend)


def nurture_campaign_job(spark: SparkSession, tables_dir: str, backend=None) -> DataFrame:
    """Whole nurture stage: 'Nurture' leads get an ordered email sequence, written to the campaign topic."""
    return _campaign_job(spark, tables_dir, catalog.NURTURE, "Nurture", "nurture_campaign_job", backend)


def hotel_insights(requests: DataFrame, backend, tool_results: DataFrame, key: str = "message_id") -> DataFrame:
    """Hotel stage: the guest-hotel match report per ok request, answered with review and amenity tools."""
    ok = requests.where(F.col("status") == OK).withColumn("prompt", catalog.HOTEL.prompt())
    out = M.predict_with_tools(ok, catalog.HOTEL, backend, tool_results, key=key)
    out = _finish(out, F.col("answer"))
    rest = requests.where(F.col("status") != OK).withColumn("value", F.col("raw_data"))
    return out.unionByName(rest, allowMissingColumns=True)


HOTEL_OUT = ["message_id", "hotel_id", "value", "call_error", "status"]


def hotel_insights_job(spark: SparkSession, tables_dir: str, backend=None) -> DataFrame:
    """Whole hotel stage over the request topic; writes the report topic and a table of parsed reports.

    An answer that isn't a JSON object is an error.
    """
    live, backend = backend, backend or recorded(spark, tables_dir, "request_message_id")

    def build(model) -> DataFrame:
        requests = stages.hotel_requests(spark, tables_dir)
        out = hotel_insights(requests, model, hotel_tool_results(spark, tables_dir))
        out = J.parse_strict(out, "answer", "_report", objects_only=True)
        unread = (F.col("status") == OK) & F.col("_report").isNull()
        out = out.withColumn("call_error", F.when(unread, "unreadable report").otherwise(F.col("call_error")))
        return out.withColumn("status", F.when(unread, ERROR).otherwise(F.col("status"))).select(*HOTEL_OUT)

    reads = ("hotel_requests", *HOTEL_TOOL_TABLES) if live else ("hotel_requests", *HOTEL_TOOL_TABLES, "model_replies")
    out = _publish_topic(spark, build, "hotel_insights_job", tables_dir, reads, _caller(backend, catalog.HOTEL), backend).select(*HOTEL_OUT)
    reports = report_fields(out.where(F.col("status") == OK).withColumn("report", F.try_parse_json("value")), "report", "message_id")
    stage.write_once(reports, f"{stage.job_dir(spark, 'hotel_insights_job')}/reports/run={stage.run_key(sorted(out.inputFiles()))}")
    return out


def lead_to_campaign(spark: SparkSession, tables_dir: str, backend=None) -> DataFrame:
    """Research, scoring, routing and both campaign stages in one batch run; one row per drafted email.

    The lead message id is carried through every stage, so each lead is
    researched and scored once and every campaign names the lead it is for.
    Each stage's output is written once before the next reads it, so a lost
    executor or a re-run never calls the model again for a finished stage.
    Without a ``backend`` the recorded calls are replayed.
    """
    live, backend = backend, backend or recorded(spark, tables_dir)
    reads = LEAD_TOOL_TABLES if live else (*LEAD_TOOL_TABLES, "model_replies")
    tools = lead_tool_results(spark, tables_dir)
    run = _caller(backend, catalog.RESEARCH, catalog.SCORING, catalog.OUTREACH, catalog.NURTURE)
    researched = _publish_topic(
        spark,
        lambda model: research(stages.leads(spark, tables_dir), model, tools).select(
            "message_id", "raw_data", "doc", F.col("answer").alias("context"), "status"),
        "lead_to_campaign/researched", tables_dir, reads, run, backend,
    )
    scored = _publish_topic(
        spark,
        lambda model: score(researched.where(F.col("status") == OK), model).select(
            "message_id", "raw_data", F.when(F.col("status") == OK, F.try_parse_json("value")).alias("doc"),
            "score", "next_step", "talking_points", "status"),
        "lead_to_campaign/scored", tables_dir, reads, run, backend,
    )
    campaigns = _publish_topic(
        spark,
        lambda model: campaign(_campaign_inputs(scored, tuple(CAMPAIGN_LABELS.values())), [catalog.OUTREACH, catalog.NURTURE],
                         model, tools, "message_id").select(*CAMPAIGN_OUT),
        "lead_to_campaign/campaigns", tables_dir, reads, run, backend,
    )
    emails = campaigns.where(F.col("status") == OK).select(
        "message_id", "campaign_type", F.posexplode("emails").alias("pos", "email")
    ).where(F.col("email").isNotNull())
    return emails.select(
        F.col("message_id").alias("lead_message_id"), "campaign_type", (F.col("pos") + 1).cast("int").alias("position"),
        F.col("email.to").alias("recipient"), F.col("email.subject").alias("subject"), F.col("email.body").alias("body"),
    )


def tool_lookup_hit_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per agent and tool: accepted calls of recorded first replies and the share whose key finds a row.

    A low rate means the model asks for keys the lookup tables do not hold, so
    prompts receive empty tool answers; it shows which tables lack coverage.
    """
    calls = resolve_tool_calls(read_table(spark, tables_dir, "model_replies").where(F.col("call_no") == 1))
    ok = calls.where(F.col("status") == "ok").select("agent", "tool", F.col("lookup_key").alias("key"))
    answers = lead_tool_results(spark, tables_dir).unionByName(hotel_tool_results(spark, tables_dir))
    keys = answers.where(~F.col("result").eqNullSafe(NO_REVIEWS)).select(
        "tool", "key", F.lit(True).alias("hit"))
    j = ok.join(keys, ["tool", "key"], "left")
    return j.groupBy("agent", "tool").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count(F.col("hit")).alias("hits"),
        (F.count(F.col("hit")) / F.count(F.lit(1))).alias("hit_rate"),
    )


def recorded_chain_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per usable lead: which stages have a recorded final model answer, and whether all of them do.

    Research and campaigns count their final call (2), scoring its only call;
    timed-out calls do not count. ``complete`` leads can be replayed from
    intake to campaign without a live model.
    """
    replies = read_table(spark, tables_dir, "model_replies").where(F.col("choices").isNotNull())
    final = (
        ((F.col("agent") == "lead_research") & (F.col("call_no") == 2))
        | ((F.col("agent") == "lead_scoring") & (F.col("call_no") == 1))
        | (F.col("agent").isin("active_outreach", "nurture_campaign") & (F.col("call_no") == 2))
    )
    per_lead = replies.where(final & F.col("lead_message_id").isNotNull()).groupBy(
        F.col("lead_message_id").alias("message_id")
    ).agg(
        F.max((F.col("agent") == "lead_research").cast("int")).alias("_r"),
        F.max((F.col("agent") == "lead_scoring").cast("int")).alias("_s"),
        F.max(F.col("agent").isin("active_outreach", "nurture_campaign").cast("int")).alias("_c"),
    )
    leads = stages.leads(spark, tables_dir).where(F.col("status") == OK).select("message_id")
    j = leads.join(per_lead, "message_id", "left")
    has = {n: F.coalesce(F.col(c) == 1, F.lit(False)) for n, c in
           (("has_research", "_r"), ("has_scoring", "_s"), ("has_campaign", "_c"))}
    return j.select("message_id", *[c.alias(n) for n, c in has.items()],
                    (has["has_research"] & has["has_scoring"] & has["has_campaign"]).alias("complete"))


# ----------------------------------------------------------------------------- result statements (DuckDB SQL)


def _attach_context_sql() -> str:
    from parley.plans.intake import SANITIZED_LEADS_CTE
    from parley.plans.replies import ANSWERS_CTE

    return f"""WITH {SANITIZED_LEADS_CTE}, {ANSWERS_CTE},
reports AS (
  SELECT lead_message_id, arg_max(reply_id, reply_id) AS reply_id, arg_max(text, reply_id) AS context
  FROM answers WHERE agent = 'lead_research' AND call_no = 2 AND choices IS NOT NULL GROUP BY 1)
SELECT l.message_id, r.reply_id, r.context, list_sort(list_distinct(json_keys(l.doc) || ['context'])) AS top_keys
FROM leads l JOIN reports r ON r.lead_message_id = l.message_id WHERE l.status = 'ok'"""


ATTACH_CONTEXT_SQL = _attach_context_sql()


def _research_contract_sql() -> str:
    from parley.plans.intake import SANITIZED_LEADS_CTE, VALIDATE_LEAD_CONTRACT_SQL

    return f"""WITH lead_checks AS ({VALIDATE_LEAD_CONTRACT_SQL}), {SANITIZED_LEADS_CTE},
contexts AS (
  SELECT l.message_id, CASE WHEN r.lead_message_id IS NOT NULL THEN 'VARCHAR' ELSE json_type(l.doc, '$.context') END AS kind
  FROM leads l LEFT JOIN (
    SELECT DISTINCT lead_message_id FROM model_replies WHERE agent = 'lead_research' AND call_no = 2 AND choices IS NOT NULL) r
  ON r.lead_message_id = l.message_id)
SELECT message_id, v AS violations, len(v) = 0 AS valid FROM (
  SELECT message_id, violations || CASE WHEN kind IS NULL THEN ['missing_context'] WHEN kind IN ('VARCHAR', 'NULL') THEN [] ELSE ['bad_context'] END AS v
  FROM lead_checks JOIN contexts USING (message_id))"""


VALIDATE_RESEARCH_CONTRACT_SQL = _research_contract_sql()


def _coverage_sql() -> str:
    from parley.plans.intake import SANITIZED_LEADS_CTE

    return f"""WITH {SANITIZED_LEADS_CTE},
rec AS (
  SELECT lead_message_id,
         bool_or(agent = 'lead_research' AND call_no = 2) AS r,
         bool_or(agent = 'lead_scoring' AND call_no = 1) AS s,
         bool_or(agent IN ('active_outreach', 'nurture_campaign') AND call_no = 2) AS c
  FROM model_replies WHERE choices IS NOT NULL AND lead_message_id IS NOT NULL GROUP BY 1)
SELECT l.message_id, coalesce(r, false) AS has_research, coalesce(s, false) AS has_scoring,
       coalesce(c, false) AS has_campaign, coalesce(r AND s AND c, false) AS complete
FROM leads l LEFT JOIN rec ON rec.lead_message_id = l.message_id WHERE l.status = 'ok'"""


RECORDED_CHAIN_COVERAGE_SQL = _coverage_sql()


def _hit_rate_sql() -> str:
    from parley.plans.lookups import COMPANY_LATEST_CTE, CRM_CURRENT_CTE, PAGE_TEXT_CTE, _ok_leads_sql, domain_key_sql
    from parley.plans.replies import TOOL_CALLS_CTE

    return f"""WITH {TOOL_CALLS_CTE}, {CRM_CURRENT_CTE}, {PAGE_TEXT_CTE}, {_ok_leads_sql()}, {COMPANY_LATEST_CTE},
lead_domains AS (
  SELECT lower(trim(email)) AS k, arg_max({domain_key_sql('company_website', 'email')}, message_id) AS domain
  FROM ok_leads WHERE email IS NOT NULL GROUP BY 1),
tool_keys AS (
  SELECT DISTINCT 'lookup_crm_history' AS tool, lower(trim(contact_email)) AS k FROM crm_current
  WHERE contact_email IS NOT NULL AND NOT contains(lower(trim(contact_email)), ' at ')
  UNION SELECT DISTINCT 'lookup_company_profile', lower(trim(work_email)) FROM contacts WHERE work_email IS NOT NULL
  UNION SELECT 'lookup_company_profile', k FROM lead_domains JOIN company_latest ON domain_key = lead_domains.domain
  UNION SELECT DISTINCT 'lookup_website', host FROM page_text WHERE host IS NOT NULL
  UNION SELECT DISTINCT 'lookup_recent_posts', lower(trim(author_email)) FROM social_posts WHERE author_email IS NOT NULL
  UNION SELECT DISTINCT 'getHotelReviews', hotel_id FROM hotel_reviews WHERE review_text <> ''
  UNION SELECT DISTINCT 'getHotelAmenities', hotel_id FROM hotels)
SELECT r.agent, r.tool, count(*) AS calls, count(k.k) AS hits, count(k.k) / count(*) AS hit_rate
FROM resolved r LEFT JOIN tool_keys k ON k.tool = r.tool AND k.k = r.lookup_key
WHERE r.status = 'ok' GROUP BY r.agent, r.tool"""


TOOL_LOOKUP_HIT_RATE_SQL = _hit_rate_sql()
