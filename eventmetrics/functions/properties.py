"""Typed access to the JSON property bag of an event."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventmetrics.functions.columns import col, nullif_empty

# A decimal literal as text: optional sign, digits with an optional fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# An integer literal as text.
INTEGER_TEXT = r"^[+-]?[0-9]+$"


def properties_struct(keys) -> T.StructType:
    """All-text struct for ``from_json``: numbers arrive as their text."""
    return T.StructType([T.StructField(k, T.StringType()) for k in keys])


def strict_decimal(text: str | Column, dtype: T.DecimalType, what: str) -> Column:
    """Cast property text to a decimal; a present malformed value fails the job."""
    text = nullif_empty(text)
    parsed = text.try_cast(dtype)
    return (F.when(text.isNull(), F.lit(None).cast(dtype))
            .when(parsed.isNull(),
                  F.raise_error(F.concat(F.lit(f"malformed numeric property {what}: "), text)).cast(dtype))
            .otherwise(parsed))


def strict_int(text: str | Column, what: str) -> Column:
    """Cast property text to an int by value (2 and 2.0 both give 2); else fail."""
    text = nullif_empty(text)
    as_dec = text.try_cast(T.DecimalType(38, 10))
    integral = as_dec.isNotNull() & (as_dec == F.floor(as_dec)) & (F.abs(as_dec) <= 2147483647)
    return (F.when(text.isNull(), F.lit(None).cast("int"))
            .when(~integral,
                  F.raise_error(F.concat(F.lit(f"malformed integer property {what}: "), text)).cast("int"))
            .otherwise(as_dec.cast("int")))


def malformed_number(text: str | Column, whole: bool = False, dtype: str = "decimal(18,4)") -> Column:
    """Whether ``strict_decimal`` (or ``strict_int``, with ``whole``) fails on property text."""
    text = nullif_empty(text)
    if whole:
        number = text.try_cast(T.DecimalType(38, 10))
        return text.isNotNull() & ~F.coalesce((number == F.floor(number)) & (F.abs(number) <= 2147483647), F.lit(False))
    return text.isNotNull() & text.try_cast(dtype).isNull()


def parse_json_or_null(text: str | Column) -> Column:
    """The text as a VARIANT, NULL when it is not valid JSON."""
    return F.try_parse_json(col(text))


def property_map(text: str | Column) -> Column:
    """Top-level keys of a JSON object as map<string, variant>; NULL for non-objects."""
    return F.try_variant_get(parse_json_or_null(text), "$", "map<string,variant>")


#: Text, a number, or what stands between them in JSON.
_JSON_TOKEN = r'(?s)"(?:[^"\\]++|\\.)*+"|-?[0-9][0-9.eE+-]*+|[^"0-9-]++|.'


def exact_numbers(text: str | Column, by_value: bool = False) -> Column:
    """JSON text whose numbers are marked strings, so that parsing keeps all their digits.

    ``by_value`` writes equal numbers alike, such as 1e3 and 1000.0. ``plain_numbers`` takes the marks off.
    """
    def marked(token: Column) -> Column:
        kinds = ("decimal(38,0)", "decimal(38,19)")
        same = F.concat_ws("|", *[token.try_cast(k).cast("string") for k in kinds], (token.try_cast("double") + 0.0).cast("string"))
        return F.when(token.rlike("^-?[0-9]"), F.concat(F.lit('"\\u0001'), same if by_value else token, F.lit('"'))).otherwise(token)
    return F.array_join(F.transform(F.regexp_extract_all(col(text), F.lit(_JSON_TOKEN), F.lit(0)), marked), "")


def plain_numbers(json: Column) -> Column:
    """JSON text with the numbers that ``exact_numbers`` marked, as they were written."""
    return F.regexp_replace(json, r'"\\u0001([^"]*)"', "$1")


def variant_type(v: str | Column) -> Column:
    """Coarse JSON type of a variant value: string, number, null, object, array, boolean."""
    t = F.schema_of_variant(col(v))
    return (F.when(t == "STRING", "string")
            .when(t == "VOID", "null")
            .when(t.startswith("OBJECT"), "object")
            .when(t.startswith("ARRAY"), "array")
            .when(t == "BOOLEAN", "boolean")
            .otherwise("number"))


def variant_text(v: str | Column) -> Column:
    """Text of a variant string value (JSON text for other values)."""
    return F.try_variant_get(col(v), "$", "string")


def variant_compact_json(v: str | Column) -> Column:
    return F.to_json(col(v))
