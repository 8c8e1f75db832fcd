"""Decoding of quote-service answers and the acceptance rule, as Columns.

A body is parsed once as JSON of any shape, and the kept fields are read from it
one by one, so a field of an unexpected type is null and spoils nothing else.
Acceptance and the rejection reason are plain ``CASE`` expressions over the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Status text of a good answer; compared exactly, with case.
SUCCESS = "Success"

#: Rejection reasons, in the order they are tested.
FETCH_FAILED = "fetch_failed"
MALFORMED = "malformed"
BAD_STATUS = "bad_status"
NO_BARS = "no_bars"

#: JSON white space, which may surround a body.
JSON_BLANKS = " \t\n\r"

#: Fields kept of each element of the bar array.
BAR_FIELDS = {"time": "bigint", "high": "double", "low": "double", "open": "double"}


def payload_of(parsed: Column, body: Column) -> Column:
    """Struct ``valid, Response, Data.Data`` of a body, given in brackets as the variant ``parsed``.

    ``valid`` tells whether the body, but for white space around it, is one
    complete JSON object. ``Response`` is null unless it is text.
    """
    # In brackets, anything after the first value is a further element or an error.
    more = F.try_variant_get(parsed, "$[1]", "variant").isNotNull()
    valid = parsed.isNotNull() & ~more & F.btrim(body, F.lit(JSON_BLANKS)).startswith("{")
    answer = F.try_variant_get(parsed, "$[0].Response", "variant")
    text = F.when(F.schema_of_variant(answer) == "STRING", F.try_variant_get(answer, "$", "string"))
    found = F.transform(
        F.try_variant_get(parsed, "$[0].Data.Data", "array<variant>"),
        lambda bar: F.struct(*(F.try_variant_get(bar, f"$.{name}", kind).alias(name) for name, kind in BAR_FIELDS.items())),
    )
    return F.struct(
        F.coalesce(valid, F.lit(False)).alias("valid"), text.alias("Response"), F.struct(found.alias("Data")).alias("Data")
    )


def with_payload(responses: DataFrame, body: str = "body", alias: str = "p") -> DataFrame:
    """Add the parsed payload struct ``alias`` and the flag ``parsed``, true for one complete JSON object.

    A key may occur twice in an object, as JSON allows; the last one counts. The
    session is set to read JSON that way.
    """
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parsed value comes out of a one-element generator, past which the
    # optimizer moves no expression: whatever uses it, each body is parsed once.
    value = F.try_parse_json(F.concat(F.lit("["), F.col(body), F.lit("]")))
    once = responses.select("*", F.inline(F.array(F.struct(value.alias("_json")))))
    return once.withColumn(alias, payload_of(F.col("_json"), F.col(body))).drop("_json").withColumn("parsed", F.col(f"{alias}.valid"))


def status(alias: str = "p") -> Column:
    """The top-level ``Response`` text of a parsed body."""
    return F.when(F.col("parsed"), F.col(f"{alias}.Response"))


def bars(alias: str = "p") -> Column:
    """The bar array ``Data.Data`` of a parsed body."""
    return F.when(F.col("parsed"), F.col(f"{alias}.Data.Data"))


def reject_reason(body: str = "body", alias: str = "p") -> Column:
    """First rejection reason that applies, or null for an accepted response."""
    arr = bars(alias)
    return (
        F.when(F.col(body).isNull(), F.lit(FETCH_FAILED))
        .when(~F.col("parsed"), F.lit(MALFORMED))
        .when(~F.coalesce(status(alias) == F.lit(SUCCESS), F.lit(False)), F.lit(BAD_STATUS))
        .when(arr.isNull() | (F.size(arr) == 0), F.lit(NO_BARS))
    )


def gate(responses: DataFrame, body: str = "body", alias: str = "p") -> DataFrame:
    """Parse bodies and add ``reason`` (null when accepted) and ``accepted``."""
    parsed = with_payload(responses, body, alias)
    return parsed.withColumn("reason", reject_reason(body, alias)).withColumn(
        "accepted", F.col("reason").isNull()
    )
