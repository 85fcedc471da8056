"""JSON value kinds read from Variant values, so a number is never mistaken for a string."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO-8601 instant: date, 'T', time, optional fraction, and a zone designator.
ISO_INSTANT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)$"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_document(text: Column) -> Column:
    """Variant of the text, or null when it is not valid JSON."""
    return F.try_parse_json(text)


def kind_of(v: Column) -> Column:
    """Variant type name: OBJECT<...>, ARRAY<...>, STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, VOID."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return F.coalesce(kind_of(v).startswith("OBJECT"), F.lit(False))


def field(v: Column, name: str) -> Column:
    """A top-level field of an object as a Variant (null when absent)."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def is_string(v: Column) -> Column:
    return F.coalesce(kind_of(v) == "STRING", F.lit(False))


def as_string(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def kind_from_schema(k: Column) -> Column:
    """Coarse kind from a ``schema_of_variant`` string (null input means JSON null or absent).

    ``70.0`` reads as a decimal without places, as do integers beyond 64 bits; both are numbers, not integers.
    """
    return (F.when(k.isNull() | (k == "VOID"), F.lit("null"))
            .when(k.startswith("OBJECT"), F.lit("object"))
            .when(k.startswith("ARRAY"), F.lit("array"))
            .when(k == "STRING", F.lit("string"))
            .when(k == "BOOLEAN", F.lit("boolean"))
            .when(k.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.lit("integer"))
            .otherwise(F.lit("number")))


def is_calendar_date(s: Column) -> Column:
    """``YYYY-MM-DD`` naming a real calendar day."""
    return F.coalesce(s.rlike(ISO_DATE_PATTERN) & F.try_to_date(s, "yyyy-MM-dd").isNotNull(), F.lit(False))


def is_iso_instant(s: Column) -> Column:
    """An ISO-8601 instant that exists (30 February does not)."""
    return F.coalesce(s.rlike(ISO_INSTANT_PATTERN) & F.try_to_timestamp(s).isNotNull(), F.lit(False))
