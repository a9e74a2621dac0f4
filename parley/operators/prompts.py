"""Prompt rendering as column expressions.

A template is plain text with ``{placeholders}``; ``render`` fills them with
columns (row values) or Python strings (constants, folded by Catalyst).
Objects go in as compact JSON. Rendering stays in the JVM: no UDF.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_SLOT = re.compile(r"\{([a-z_]+)\}")

# What the sales pipeline sells; prompts quote it verbatim.
DEFAULT_PRODUCT = (
    "A managed streaming analytics platform that turns operational events into live dashboards, "
    "alerts and forecasts without a separate batch warehouse."
)

RESEARCH_TEMPLATE = (
    "Research this inbound sales lead before anyone contacts it.\n"
    "Lead as JSON: {lead}\n"
    "What we sell: {product}\n"
    "Look up the lead's CRM history and the person and company profile with the tools offered. "
    "Then write a short report in five numbered parts: 1. industry, 2. company, "
    "3. how they could use what we sell, 4. lead quality, 5. anything else that matters."
)

SCORING_TEMPLATE = (
    "Score this researched sales lead.\n"
    "Lead as JSON: {lead}\n"
    "Research notes: {context}\n"
    "What we sell: {product}\n"
    "Answer with one JSON object and nothing else: "
    '{"score": "<integer 0-100>", "next_step": "Actively Engage" or "Nurture", '
    '"talking_points": ["<at least three points>"]}'
)

OUTREACH_TEMPLATE = (
    "Write one first-contact email to this lead.\n"
    "Lead as JSON: {lead}\n"
    "Evaluation as JSON: {evaluation}\n"
    "What we sell: {product}\n"
    "Use the tools for CRM history, profile, company website and recent posts. "
    'Answer with one JSON object: {"to": "<lead email>", "subject": "...", "body": "..."}'
)

NURTURE_TEMPLATE = (
    "Write a sequence of three nurture emails, sent weeks apart, to this lead.\n"
    "Lead as JSON: {lead}\n"
    "Evaluation as JSON: {evaluation}\n"
    "What we sell: {product}\n"
    "Use the tools for CRM history, profile, company website and recent posts. "
    'Answer with one JSON object: {"emails": [{"to": "...", "subject": "...", "body": "..."}, ...]} '
    "with the emails in sending order."
)

HOTEL_TEMPLATE = (
    "A guest looked at a hotel and did not book. Match the guest to the hotel.\n"
    "Request: {request}\n"
    "Use the tools for the hotel's reviews and amenities. Answer with one JSON object with "
    "guest_id, hotel_id, hotel_name, location and hotel_and_guest_research_report holding "
    "guest_preference_alignment, room_and_view_recommendation, amenities_and_services_match, "
    "guest_experience_insights and personalized_stay_enhancements."
)


def render(template: str, **values: Column | str) -> Column:
    """Fill ``template``'s ``{name}`` slots; a null value renders as 'null'."""
    parts: list[Column] = []
    pos = 0
    for m in _SLOT.finditer(template):
        name = m.group(1)
        if name not in values:
            continue
        parts.append(F.lit(template[pos:m.start()]))
        v = values[name]
        parts.append(F.coalesce(v, F.lit("null")) if isinstance(v, Column) else F.lit(v))
        pos = m.end()
    parts.append(F.lit(template[pos:]))
    return F.concat(*parts)


def lead_json(lead: Column) -> Column:
    """A lead object (variant or struct) as compact JSON in printable ASCII; other characters become JSON escapes.

    Spark escapes such characters in strings only, not inside a variant. So the JSON text is written
    as a JSON string ``{"v":"..."}``, and that frame and the second layer of quotes and backslashes are taken off again.
    """
    quoted = F.to_json(F.struct(F.to_json(lead).alias("v")), {"writeNonAsciiCharacterAsCodePoint": "true"})
    plain = F.regexp_replace(quoted, r'\\(["\\])|^\{"v":"|"\}\z', "$1")
    return F.when(lead.isNotNull(), F.replace(plain, F.lit("\x7f"), F.lit("\\u007f")))


def research_prompt(lead: Column, product: str = DEFAULT_PRODUCT, template: str = RESEARCH_TEMPLATE) -> Column:
    return render(template, lead=lead_json(lead), product=product)
