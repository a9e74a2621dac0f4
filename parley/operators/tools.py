"""Tool calls: declare, check and resolve them, and build the tool round's conversation.

A model may request tools in its first answer. Each request names a tool and
passes JSON arguments. A call is accepted only if the agent declares that
tool and the arguments are a JSON object with exactly the declared keys, all
strings; one bad call fails the whole record. Accepted calls are reduced to a
*lookup key* (an email, a host, a hotel id) and answered by a join against a
``(tool, key, result)`` table, never by code the model could steer.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parley.functions import json as J
from parley.functions.chat import first_tool_calls
from parley.functions.text import norm_email, url_host

PROFILE_ARGS = ("email", "company_website", "company_name", "job_title", "name")


@dataclass(frozen=True)
class ToolSpec:
    """A declared tool: its name, description, parameters and lookup-key rule.

    ``key_kind`` says how the lookup key is derived from the arguments:
    'email' (trimmed, lower-cased), 'host' (the URL's host) or 'as_is'.
    """

    name: str
    description: str
    parameters: tuple[str, ...]
    key_param: str
    key_kind: str = "as_is"

    def args_schema(self) -> str:
        """``schema_of_variant`` of valid arguments: exactly the parameters, all strings."""
        return "OBJECT<" + ", ".join(f"{p}: STRING" for p in sorted(self.parameters)) + ">"

    def key(self, args: Column) -> Column:
        raw = F.try_variant_get(args, f"$.{self.key_param}", "string")
        if self.key_kind == "email":
            return norm_email(raw)
        if self.key_kind == "host":
            return url_host(raw)
        return raw

    def schema(self) -> dict:
        """Function declaration in the chat-completions format; every parameter is required."""
        return {
            "type": "function",
            "function": {
                "name": self.name,
                "description": self.description,
                "parameters": {
                    "type": "object",
                    "properties": {p: {"type": "string"} for p in self.parameters},
                    "required": list(self.parameters),
                    "additionalProperties": False,
                },
            },
        }


CRM_HISTORY = ToolSpec(
    "lookup_crm_history", "Past CRM interactions and current status of a lead.", PROFILE_ARGS, "email", "email"
)
COMPANY_PROFILE = ToolSpec(
    "lookup_company_profile", "Person and company profile of a lead.", PROFILE_ARGS, "email", "email"
)
WEBSITE = ToolSpec("lookup_website", "Readable text of a company's home page.", ("url",), "url", "host")
RECENT_POSTS = ToolSpec(
    "lookup_recent_posts", "The lead's newest social posts.", ("email", "job_title", "name"), "email", "email"
)
HOTEL_REVIEWS = ToolSpec("getHotelReviews", "Newest guest reviews of a hotel.", ("hotelId",), "hotelId")
HOTEL_AMENITIES = ToolSpec("getHotelAmenities", "Amenities a hotel offers.", ("hotelId",), "hotelId")

# Tools each agent offers the model.
AGENT_TOOLS: dict[str, tuple[ToolSpec, ...]] = {
    "lead_research": (CRM_HISTORY, COMPANY_PROFILE),
    "lead_scoring": (),
    "active_outreach": (CRM_HISTORY, COMPANY_PROFILE, WEBSITE, RECENT_POSTS),
    "nurture_campaign": (CRM_HISTORY, COMPANY_PROFILE, WEBSITE, RECENT_POSTS),
    "hotel_insights": (HOTEL_REVIEWS, HOTEL_AMENITIES),
}

# Agents that repeat the user prompt after the tool results.
REPEATS_PROMPT = ("lead_research", "active_outreach", "nurture_campaign")


def explode_tool_calls(replies: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per tool call of the smallest-idx choice, with its 1-based ``position``."""
    keep = keep or []
    return replies.select(
        "reply_id", "agent", *keep, F.posexplode(first_tool_calls("choices")).alias("pos", "call")
    ).select(
        "reply_id",
        "agent",
        *keep,
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("call.id").alias("call_id"),
        F.col("call.name").alias("tool"),
        F.col("call.arguments").alias("arguments"),
    )


def check_tool_calls(replies: DataFrame, tools: dict[str, tuple[ToolSpec, ...]] | None = None,
                     keep: list[str] | None = None) -> DataFrame:
    """Check every requested tool call by itself and derive its lookup key.

    ``status`` is 'unknown_tool' when the agent does not declare the tool,
    'bad_arguments' unless the arguments are a JSON object with exactly the
    declared keys, all strings (one comparison of the arguments' variant
    schema), else 'ok'. Repeated calls stay separate.
    """
    tools = AGENT_TOOLS if tools is None else tools
    calls = J.parse_strict(explode_tool_calls(replies, keep), "arguments", "_args", objects_only=True)
    calls = calls.withColumn("_schema", F.schema_of_variant("_args"))
    agent, tool, args = F.col("agent"), F.col("tool"), F.col("_args")
    status = F.lit("unknown_tool")
    key = F.lit(None).cast("string")
    for agent_name, specs in tools.items():
        for spec in specs:
            match = (agent == agent_name) & (tool == spec.name)
            good = F.coalesce(F.col("_schema") == spec.args_schema(), F.lit(False))
            status = F.when(match, F.when(good, "ok").otherwise("bad_arguments")).otherwise(status)
            key = F.when(match & good, spec.key(args)).otherwise(key)
    return calls.withColumn("status", status).withColumn("lookup_key", key).drop("_args", "_schema")


def resolve_tool_calls(replies: DataFrame, tools: dict[str, tuple[ToolSpec, ...]] | None = None,
                       keep: list[str] | None = None) -> DataFrame:
    """The calls of ``check_tool_calls``; ``row_failed`` marks every call of a reply that has any bad call."""
    calls = check_tool_calls(replies, tools, keep)
    per_reply = Window.partitionBy("reply_id")
    return calls.withColumn("row_failed", F.max((F.col("status") != "ok").cast("int")).over(per_reply) == 1)


MESSAGE_STRUCT = (
    "struct<role:string,content:string,tool_call_id:string,"
    "tool_calls:array<struct<id:string,name:string,arguments:string>>>"
)
CALLS_TYPE = "array<struct<id:string,name:string,arguments:string>>"


def message(role: str, content: Column, tool_call_id: Column | None = None, tool_calls: Column | None = None) -> Column:
    return F.struct(
        F.lit(role).alias("role"),
        content.cast("string").alias("content"),
        (tool_call_id if tool_call_id is not None else F.lit(None)).cast("string").alias("tool_call_id"),
        (tool_calls if tool_calls is not None else F.lit(None).cast(CALLS_TYPE)).alias("tool_calls"),
    )


def build_conversation(system: Column, prompt: Column, calls: Column, results: Column, repeat_prompt: Column,
                       reply: Column | None = None) -> Column:
    """Messages of a tool round, in order.

    developer (the system message), user (the prompt), the assistant's ``reply``
    text with its tool requests (empty text when it has neither), one tool message per result in call order, then the user prompt
    again when ``repeat_prompt`` is true. ``calls`` is the assistant's list of
    calls; ``results`` is ``array<struct<call_id, content>>`` in call order.
    """
    text = (F.lit(None) if reply is None else reply).cast("string")
    head = F.array(
        message("developer", system),
        message("user", prompt),
        message("assistant", F.when(F.size(calls) > 0, text).otherwise(F.coalesce(text, F.lit(""))), None, calls),
    )
    tools = F.transform(F.coalesce(results, F.array().cast("array<struct<call_id:string,content:string>>")),
                        lambda r: message("tool", r.content, r.call_id))
    tail = F.when(repeat_prompt, F.array(message("user", prompt))).otherwise(F.array().cast(f"array<{MESSAGE_STRUCT}>"))
    return F.concat(head, tools, tail)
