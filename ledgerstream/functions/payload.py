"""Column expressions that read JSON message payloads without a Python UDF.

Payloads are parsed once into a VARIANT, which keeps each field's JSON type
(string, integer, exact decimal, double, null), so "a number or a numeric
string" can be told apart from "a string of letters" or "an object" while the
work stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number written as text: optional sign, digits with an optional
# fraction, no exponent and no padding.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# An epoch-seconds value written as text: digits only.
DIGITS_TEXT = r"^[0-9]+$"
# The first and last second of the years 1 to 9999.
TIMESTAMP_SECONDS = (-62_135_596_800, 253_402_300_799)
# VARIANT type names that hold a JSON number.
NUMBER_KINDS = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def utf8_text(raw: Column) -> Column:
    """The bytes as text; the caller checks validity with ``is_valid_utf8``."""
    return raw.cast("string")


def parse_object(text: Column) -> Column:
    """VARIANT of the text when it parses as JSON, else NULL."""
    return F.try_parse_json(text)


def is_object(text: Column, doc: Column) -> Column:
    """The text is one JSON object and nothing else, so that it makes an array of one element."""
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return doc.isNotNull() & F.coalesce(text.rlike(r"(?s)^\s*\{.*\}\s*$") & alone, F.lit(False))


def field(doc: Column, name: str) -> Column:
    """A top-level field as VARIANT; SQL NULL when absent, VARIANT null when JSON null."""
    return F.try_variant_get(doc, f"$.{name}", "variant")


def kind(value: Column) -> Column:
    """JSON type name of a VARIANT: STRING, BIGINT, DECIMAL(p,s), DOUBLE, VOID (null), ..."""
    return F.schema_of_variant(value)


def is_missing(value_kind: Column) -> Column:
    """Absent (SQL NULL) or JSON null (VOID)."""
    return value_kind.isNull() | (value_kind == F.lit("VOID"))


def as_text(value: Column) -> Column:
    return F.try_variant_get(value, "$", "string")


def string_field(doc: Column, name: str) -> Column:
    """The field when it is a JSON string, else NULL."""
    value = field(doc, name)
    return F.when(kind(value) == F.lit("STRING"), as_text(value))


def decimal_number(value: Column, value_kind: Column) -> Column:
    """DECIMAL(38,18) of a JSON number or a decimal-number string, else NULL."""
    text = as_text(value)
    ok = value_kind.rlike(NUMBER_KINDS) | ((value_kind == F.lit("STRING")) & text.rlike(DECIMAL_TEXT))
    return F.when(ok, text.try_cast("decimal(38,18)"))


def epoch_seconds(value: Column, value_kind: Column) -> Column:
    """Whole epoch seconds of a JSON number (fraction dropped) or a digit string.

    NULL for anything else, and for times outside the years 1 to 9999, such as nanoseconds.
    """
    text = as_text(value)
    number = F.when(value_kind.rlike(NUMBER_KINDS), text.try_cast("decimal(38,18)").try_cast("bigint"))
    digits = F.when((value_kind == F.lit("STRING")) & text.rlike(DIGITS_TEXT), text.try_cast("bigint"))
    seconds = F.coalesce(number, digits)
    return F.when(seconds.between(*TIMESTAMP_SECONDS), seconds)
