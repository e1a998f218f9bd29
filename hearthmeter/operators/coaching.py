"""Coaching payloads and stored replies, as table jobs.

The hosted language model that writes the coaching text is outside this
library; these jobs prepare what it is sent and clean what it returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthmeter import config as C
from hearthmeter.functions.exprs import collapse_ws, is_one_json_value, strip_ws


def chat_context(requests: DataFrame, limit: int = C.CHAT_HISTORY) -> DataFrame:
    """The last `limit` messages with roles normalised, persona default and context, as JSON.

    Only 'assistant' stays an assistant turn; every other role, NULL included,
    becomes 'user'. NULL content becomes ''.
    """
    msgs = F.col("messages")
    start = F.greatest(F.lit(1), F.size(msgs) - F.lit(limit) + 1)
    last = F.slice(msgs, start, limit)
    history = F.transform(last, lambda m: F.struct(
        F.when(m["role"] == "assistant", F.lit("assistant")).otherwise(F.lit("user")).alias("role"),
        F.coalesce(m["content"], F.lit("")).alias("content")))
    persona = F.coalesce("persona", F.lit("eco"))
    context = F.coalesce("context", F.create_map().cast("map<string,string>"))
    out = requests.select("request_id", "home_id", persona.alias("persona"), context.alias("context"),
                          history.alias("history"))
    payload = F.to_json(F.struct("persona", "context", "history"), {"ignoreNullFields": "false"})
    return out.select("request_id", "home_id", "persona", "context", "history",
                      F.size("history").alias("n_messages"), payload.alias("payload"))


def clean_replies(replies: DataFrame) -> DataFrame:
    """Trim replies; take `message` out of JSON nudges; collapse white space; flag bad ones.

    status is 'ok', 'empty' or 'invalid_json'; message is set only when ok.
    """
    s = strip_ws(F.coalesce("raw_text", F.lit("")))
    nudge_json = (F.lower("kind") == "nudge") & s.startswith("{")
    member = F.from_json(s, "message variant")["message"]
    member_kind = F.schema_of_variant(member)
    bad = nudge_json & (~is_one_json_value(s) | (member.isNotNull() & (member_kind != "STRING")))
    text = F.when(nudge_json, strip_ws(F.coalesce(F.try_variant_get(member, "$", "string"), F.lit("")))) \
        .otherwise(s)
    status = F.when(bad, "invalid_json").when(text == "", "empty").otherwise("ok")
    return replies.select("reply_id", "request_id", "kind", status.alias("status"),
                          F.when(status == "ok", collapse_ws(text)).alias("message"))
