"""Summaries inside raw text-model replies.

A reply is JSON; its summary is the string at ``candidates[0].content.parts[0].text``.  Later parts
and candidates are ignored.  A failed reply gives a NULL summary and a reason, and its row is kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kindred.functions.json_fields import parse_body

# Where the summary sits in a reply.
SUMMARY_PATH = "$.candidates[0].content.parts[0].text"


def extract_summary(response: Column | str) -> Column:
    """The summary text, decoded exactly; NULL when the reply is NULL or malformed, has no
    candidates, lacks the path, or holds something other than a JSON string there."""
    text = F.variant_get(parse_body(response), SUMMARY_PATH, "variant")
    return F.when(F.schema_of_variant(text) == "STRING", F.variant_get(text, "$", "string"))


def reply_failure(response: Column | str) -> Column:
    """Why a reply yields no summary: 'null', 'malformed', 'no_candidates', 'no_text' or
    'not_string' (the first that applies); NULL when it yields one, even an empty one."""
    r = F.col(response) if isinstance(response, str) else response
    v = parse_body(r)
    first = F.variant_get(v, "$.candidates[0]", "variant")
    text = F.variant_get(first, "$.content.parts[0].text", "variant")
    return (
        F.when(r.isNull(), F.lit("null"))
        .when(v.isNull(), F.lit("malformed"))
        .when(first.isNull(), F.lit("no_candidates"))
        .when(text.isNull(), F.lit("no_text"))
        .when(F.coalesce(F.schema_of_variant(text) != "STRING", F.lit(True)), F.lit("not_string"))
    )
