"""Typed access to JSON text with exact JSON types, built on Spark's VARIANT.

``from_json`` coerces (a string "5" can become 5) and fails whole records on one bad field.
Parsing each line once into a VARIANT and asking for each field's JSON type keeps fields
independent: a field of the wrong JSON type is NULL on its own.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelhouse.schemas import EVENT_COLUMNS


def parse_object(text: Column) -> Column:
    """The line as a VARIANT when it is exactly one JSON object, else NULL.

    ``try_parse_json`` stops after the first value, so text could follow unseen.  The line must
    therefore be the only element of an array and also the value of a field, since what closes one
    early breaks the other, and it must end with '}' but for white space.
    """
    array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    v = F.try_variant_get(array, "$[0]", "variant")
    field = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    single = (field.isNotNull() & F.try_variant_get(array, "$[1]", "variant").isNull()
              & text.rlike(r"\}[ \t\r\n]*\z"))
    return F.when(single & F.schema_of_variant(v).startswith("OBJECT"), v)


def json_type(v: Column, field: str) -> Column:
    """The JSON type of ``v.field`` as Spark names it ('BIGINT', 'STRING', 'OBJECT<...>'…);
    NULL when the key is absent."""
    return F.schema_of_variant(F.variant_get(v, f"$.{field}", "variant"))


def has_key(v: Column, field: str) -> Column:
    return F.variant_get(v, f"$.{field}", "variant").isNotNull()


def json_long(v: Column, field: str) -> Column:
    """A JSON integer that fits in 64 bits; strings, floats, booleans and null give NULL."""
    return F.when(json_type(v, field) == "BIGINT", F.try_variant_get(v, f"$.{field}", "bigint"))


def json_string(v: Column, field: str) -> Column:
    return F.when(json_type(v, field) == "STRING", F.try_variant_get(v, f"$.{field}", "string"))


def json_string_array(v: Column, field: str) -> Column:
    """A JSON array of strings (nulls allowed inside, possibly empty); anything else NULL."""
    t = json_type(v, field)
    return F.when(t.isin("ARRAY<STRING>", "ARRAY<VOID>"),
                  F.try_variant_get(v, f"$.{field}", "array<string>"))


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def event_struct(v: Column) -> Column:
    """The six declared event fields of an object, each NULL unless of its JSON type."""
    return F.struct(
        json_long(v, "user_id").alias("user_id"),
        json_long(v, "video_id").alias("video_id"),
        json_string(v, "event").alias("event"),
        json_long(v, "timestamp").alias("timestamp"),
        json_string_array(v, "tags").alias("tags"),
        json_string(v, "comment").alias("comment"),
    )


def events_array(v: Column) -> Column:
    """The ``events`` key as an array of VARIANT children when it holds an array, else NULL."""
    return F.when(json_type(v, "events").startswith("ARRAY"),
                  F.try_variant_get(v, "$.events", "array<variant>"))


def declared_event(v: Column) -> Column:
    """An event object under the declared schema, ``events`` kept nested (children that are
    not objects become NULL elements)."""
    children = F.transform(events_array(v),
                           lambda e: F.when(is_object(e), event_struct(e)))
    base = event_struct(v)
    return F.struct(*[base[c].alias(c) for c in EVENT_COLUMNS], children.alias("events"))
