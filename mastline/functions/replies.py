"""Export-request replies: a JSON object whose boolean ``success`` says whether the
provider accepted the request. A repeated member counts by its last value; strings,
arrays, malformed or NULL bodies are not successes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def success_flag(body: Column | str = "body") -> Column:
    """True for success, false for refusal, NULL for anything malformed."""
    body = F.col(body) if isinstance(body, str) else body
    # Read as the only element of an array, so that text after the object is an error too; as a
    # variant, so that a string isn't taken for a boolean.
    parsed = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<struct<success variant>>", {"allowSingleQuotes": "false"})
    value = F.try_element_at(parsed, F.lit(1)).getField("success")
    is_flag = (F.size(parsed) == 1) & (F.schema_of_variant(value) == "BOOLEAN")
    return F.when(is_flag, F.try_variant_get(value, "$", "boolean"))


def is_success(body: Column | str = "body") -> Column:
    return F.coalesce(success_flag(body), F.lit(False))


def outcome(body: Column | str = "body") -> Column:
    flag = success_flag(body)
    return F.when(flag, "success").when(~flag, "refused").otherwise("malformed")
