"""The declared agents of the lead and hotel flows.

Each agent names its model, system message, prompt, tools and hand-off
topics. Prompts read columns the stage jobs prepare: ``lead_json``,
``context_text``, ``evaluation_json`` and ``request_text``.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from parley.operators import prompts as P
from parley.operators import tools as T
from parley.operators.inference import Agent, ModelSpec

LEAD_MODEL = ModelSpec("chat-large")
HOTEL_MODEL = ModelSpec("chat-large")

RESEARCH = Agent(
    name="lead_research",
    system_message="You research business leads for a sales team and report facts, not guesses.",
    model=LEAD_MODEL,
    prompt=lambda: P.render(P.RESEARCH_TEMPLATE, lead=F.col("lead_json"), product=P.DEFAULT_PRODUCT),
    input_topic="incoming_leads",
    handoff_topics=("lead_ingestion_output",),
    tools=T.AGENT_TOOLS["lead_research"],
    repeat_prompt=True,
)

SCORING = Agent(
    name="lead_scoring",
    system_message="You score researched sales leads and answer in JSON only.",
    model=LEAD_MODEL,
    prompt=lambda: P.render(P.SCORING_TEMPLATE, lead=F.col("lead_json"), context=F.col("context_text"),
                            product=P.DEFAULT_PRODUCT),
    input_topic="lead_ingestion_output",
    handoff_topics=("lead_scoring_output",),
)

OUTREACH = Agent(
    name="active_outreach",
    system_message="You write short, specific first-contact sales emails and answer in JSON only.",
    model=LEAD_MODEL,
    prompt=lambda: P.render(P.OUTREACH_TEMPLATE, lead=F.col("lead_json"), evaluation=F.col("evaluation_json"),
                            product=P.DEFAULT_PRODUCT),
    input_topic="lead_scoring_output",
    handoff_topics=("email_campaigns",),
    tools=T.AGENT_TOOLS["active_outreach"],
    repeat_prompt=True,
)

NURTURE = Agent(
    name="nurture_campaign",
    system_message="You write helpful nurture email sequences and answer in JSON only.",
    model=LEAD_MODEL,
    prompt=lambda: P.render(P.NURTURE_TEMPLATE, lead=F.col("lead_json"), evaluation=F.col("evaluation_json"),
                            product=P.DEFAULT_PRODUCT),
    input_topic="lead_scoring_output",
    handoff_topics=("email_campaigns",),
    tools=T.AGENT_TOOLS["nurture_campaign"],
    repeat_prompt=True,
)

HOTEL = Agent(
    name="hotel_insights",
    system_message="You match hotel guests to hotels from reviews and amenities and answer in JSON only.",
    model=HOTEL_MODEL,
    prompt=lambda: P.render(P.HOTEL_TEMPLATE, request=F.col("request_text")),
    input_column="request_text",
    input_topic="hotel_insights_input",
    handoff_topics=("hotel_insights_output",),
    tools=T.AGENT_TOOLS["hotel_insights"],
    repeat_prompt=False,
)

AGENTS = {a.name: a for a in (RESEARCH, SCORING, OUTREACH, NURTURE, HOTEL)}
