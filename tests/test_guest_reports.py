"""The hotel flow from activity to reports, run again after new activity, and the requests of tool rounds.

The fake model is made up for the test.
"""

from __future__ import annotations

import json
import sys

from pyspark import cloudpickle
from pyspark.sql import functions as F

from parley.operators import inference as M
from parley.plans import calls

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def model(counter):
    """Asks for reviews first, then answers with what it was told; its answers about room 'H10000001' can't be read."""

    def transport(url, body, headers, timeout_s):
        counter.add(1)
        messages = json.loads(body)["messages"]
        if any(m["role"] == "tool" for m in messages):
            text = next(m["content"] for m in messages if m["role"] == "user")
            answer = {"content": "sorry" if "H10000001" in text else json.dumps({"hotel_id": text.split("Hotel ID: | ")[1].split(" ")[0]})}
        else:
            answer = {"tool_calls": [{"id": "1", "function": {"name": "getHotelReviews", "arguments": '{"hotelId": "x"}'}}]}
        return json.dumps({"choices": [{"index": 0, "message": answer}]}).encode()

    return transport


def accepted(request: str) -> bool:
    """What a strict chat service checks: known keys, text in every message, and an answer to each tool call right after it."""
    body = json.loads(request)
    assert set(body) == {"model", "messages", "max_completion_tokens", "tools"} and body["max_completion_tokens"] == 2048
    declared, open_calls = {t["function"]["name"] for t in body["tools"]}, []
    for m in body["messages"]:
        assert isinstance(m["content"], str) and m["role"] in ("developer", "user", "assistant", "tool")
        if m["role"] == "tool":
            assert m["tool_call_id"] == open_calls.pop(0)
            continue
        assert not open_calls and "tool_call_id" not in m
        if "tool_calls" in m:
            assert m["role"] == "assistant" and m["tool_calls"]
            assert all(c["type"] == "function" and c["function"]["name"] in declared for c in m["tool_calls"])
            open_calls = [c["id"] for c in m["tool_calls"]]
    return not open_calls


def test_a_strict_service_accepts_every_tool_round(spark, odd):
    rows = calls.tool_round_request(spark, odd).collect()
    assert rows and all(accepted(r.request) for r in rows)
    answers: dict[tuple, set] = {}
    for r in rows:
        messages = json.loads(r.request)["messages"]
        said = next(m for m in messages if m["role"] == "assistant")
        assert said["content"] == (r.assistant_text or "") and len(messages) == r.n_messages
        for call, m in zip(said.get("tool_calls", []), (m for m in messages if m["role"] == "tool")):
            answers.setdefault((call["function"]["name"], call["function"]["arguments"]), set()).add(m["content"])
    assert all(len(a) == 1 for a in answers.values())
    reviewed = {r.hotel_id for r in spark.read.parquet(f"{odd}/hotel_reviews.parquet").where(F.col("review_text") != "").collect()}
    asked = {json.loads(k[1])["hotelId"]: next(iter(a)) for k, a in answers.items() if k[0] == "getHotelReviews"}
    assert asked and all((a == "No reviews found") == (h not in reviewed) for h, a in asked.items())
