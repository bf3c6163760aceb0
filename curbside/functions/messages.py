"""JSON message codecs.

Lenient decoding reads a record's value as UTF-8 JSON, skips NULL, empty,
unparsable and non-object values, ignores extra fields, and gives NULL for a
field that is missing, null or of the wrong JSON type.

The value is parsed once with ``from_json`` (which keeps partial results).
Only values the parser flags as corrupt -- garbage, arrays, bare strings, or
objects with a mistyped field -- are parsed a second time, with
``json_object_keys``, to tell objects from non-objects; those are a small
fraction of a topic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbside.functions.text import parse_message_datetime

CORRUPT = "_corrupt_record"


def value_text(value: Column | str = "value") -> Column:
    v = F.col(value) if isinstance(value, str) else value
    return v.cast("string")


def _with_corrupt(fields: T.StructType) -> T.StructType:
    return T.StructType(list(fields.fields) + [T.StructField(CORRUPT, T.StringType())])


def parse_object(text: Column, fields: T.StructType) -> Column:
    """Struct of ``fields`` plus the corrupt-record marker."""
    return F.from_json(text, _with_corrupt(fields),
                       {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT,
                        "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})


def is_json_object(text: Column, parsed: Column) -> Column:
    """True when the text is one JSON object (well-formed, possibly mistyped).

    The parser stops after the first value.  Inside brackets, whatever follows
    it makes the text something other than an array of one.
    Nothing can follow an object whose first closing brace ends the text, as in
    most messages, so those are not parsed again.
    """
    in_brackets = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))).eqNullSafe(F.lit(1))
    ends_at_first_brace = (F.octet_length(F.substring_index(text, "}", 1))
                           == F.octet_length(text) - F.lit(1))
    alone = F.when(ends_at_first_brace, F.lit(True)).otherwise(in_brackets)
    return (F.when(parsed.isNull(), F.lit(False))
            .when(parsed.getField(CORRUPT).isNull(), alone)
            .otherwise(F.json_object_keys(text).isNotNull() & F.try_parse_json(text).isNotNull() & alone))


def decode_lenient(records: DataFrame, fields: T.StructType,
                   keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Decode the ``value`` column of topic records leniently.

    Returns ``keep`` columns followed by the message ``fields`` (date-time
    fields still as text), one row per record whose value is a JSON object.

    The parsed struct is passed through a generator (one element for an
    object, none otherwise) rather than a filter: Catalyst would push such a
    filter below the projection and parse every value twice.
    """
    staged = records.select(*keep, value_text().alias("_text"),
                            parse_object(value_text(), fields).alias("_p"))
    objects = F.when(is_json_object(F.col("_text"), F.col("_p")), F.array(F.col("_p")))
    decoded = staged.select(*keep, F.explode(objects).alias("_msg"))
    return decoded.select(*keep, *[_field(F.col("_msg").getField(f.name), f).alias(f.name)
                                   for f in fields.fields])


def _field(value: Column, field: T.StructField) -> Column:
    # Text fields are read as VARIANT so that only a JSON string counts; a
    # number or an object in their place gives NULL.
    if isinstance(field.dataType, T.VariantType):
        return F.when(F.schema_of_variant(value) == F.lit("STRING"),
                      F.variant_get(value, "$", "string"))
    return value


def with_message_datetimes(df: DataFrame, names: list[str]) -> DataFrame:
    """Replace date-time text fields by TIMESTAMP_NTZ (T or space layout)."""
    return df.withColumns({n: parse_message_datetime(F.col(n)) for n in names})


# Reasons a strict decoder gives for rejecting a message, in check order.
NOT_OBJECT = "not_object"
BAD_LOCATION = "bad_location"
BAD_PICKUP_DATETIME = "bad_pickup_datetime"


STRICT_FIELDS = T.StructType([
    T.StructField("pickup_location_id", T.IntegerType()),
    T.StructField("pickup_datetime", T.StringType()),
])


def strict_parts(text: Column) -> dict[str, Column]:
    """What strict decoding needs from a value: the text, the parse, the raw location.

    Stage these as columns once, then pass them to ``strict_reject_reason``.
    """
    return {"_text": text,
            "_p": parse_object(text, STRICT_FIELDS),
            # The location's raw text: NULL when the field is missing or null.
            "_raw_location": F.get_json_object(text, "$.pickup_location_id")}


def strict_reject_reason(text: Column, parsed: Column, raw_location: Column) -> Column:
    """Why strict trip decoding rejects a value, or NULL when it accepts it.

    NULL and empty values are skipped, not rejected.  A present, non-null
    location must be a JSON integer; a present, non-null pickup time must be a
    date-time with a ``T`` or a space.  Other fields are not checked.
    """
    pickup_text = parsed.getField("pickup_datetime")
    return (F.when(text.isNull() | (text == F.lit("")), F.lit(None).cast("string"))
            .when(~is_json_object(text, parsed), F.lit(NOT_OBJECT))
            .when(raw_location.isNotNull() & parsed.getField("pickup_location_id").isNull(),
                  F.lit(BAD_LOCATION))
            .when(pickup_text.isNotNull() & parse_message_datetime(pickup_text).isNull(),
                  F.lit(BAD_PICKUP_DATETIME)))


def encode_json(columns: list[str], datetime_layout: str = "yyyy-MM-dd'T'HH:mm:ss") -> Column:
    """One JSON object per row with ``columns`` in order; NULL fields kept."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]),
                     {"timestampNTZFormat": datetime_layout,
                      "timestampFormat": datetime_layout,
                      "ignoreNullFields": "false"})
