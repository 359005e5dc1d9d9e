"""Typed counters from the statistics service's loosely typed JSON.

A counter is a JSON number, or text holding a signed decimal after trimming; either is
truncated toward zero. Anything else (thousands commas, 'N/A', '', JSON null, other
types) is null. Values are read as VARIANT so numbers and strings stay distinguishable.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quillstream.functions.text import trim_text
from quillstream.schemas import COUNTER_FIELDS, REGION_FIELD

DECIMAL_TEXT = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"


def field(obj: Column, name: str) -> Column:
    """A member of a variant object, as a variant (null when absent)."""
    return F.try_variant_get(obj, f"$['{name}']", "variant")


def value_kind(v: Column) -> Column:
    """'missing', 'null', 'number', 'text' or 'other' for a variant member."""
    t = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit("missing"))
        .when(F.is_variant_null(v), F.lit("null"))
        .when(t.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE") | t.startswith("DECIMAL"),
              F.lit("number"))
        .when(t == "STRING", F.lit("text"))
        .otherwise(F.lit("other"))
    )


def counter_value(v: Column) -> Column:
    """Variant member → BIGINT by the counter rules (null when unusable)."""
    kind = value_kind(v)
    as_text = trim_text(F.try_variant_get(v, "$", "string"))
    # The digits before the point, so that no rounding can carry into them.
    whole = F.when(as_text.rlike(r"^[+-]?[.]"), F.lit("0")).otherwise(F.regexp_extract(as_text, r"^([+-]?[0-9]+)", 1))
    with_exponent = F.try_variant_get(v, "$", "double").try_cast("bigint")
    return F.when(kind.isin("number", "text") & as_text.rlike(DECIMAL_TEXT), whole.try_cast("bigint")) \
        .when(kind == "number", with_exponent)


def counters_of(obj: Column) -> list[Column]:
    """The eight counter columns of one region record, named as result columns."""
    return [counter_value(field(obj, src)).alias(dst) for src, dst in COUNTER_FIELDS]


def region_of(obj: Column) -> Column:
    return F.try_variant_get(obj, f"$['{REGION_FIELD}']", "string")
