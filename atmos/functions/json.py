"""JSON codecs for topic payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Timestamps on the clean topic: ISO-8601 in UTC with milliseconds and a literal Z.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
_MARKER = "_end_of_payload"
_JSON_OPTIONS = {"timestampFormat": JSON_TIMESTAMP_FORMAT, "timeZone": "UTC"}


def _loose(kind: T.DataType) -> T.DataType:
    """``kind`` with text and time fields declared as VARIANT, which keeps the JSON type."""
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, _loose(f.dataType)) for f in kind.fields])
    return T.VariantType() if isinstance(kind, (T.StringType, T.TimestampType)) else kind


def _typed(value: Column, kind: T.DataType) -> Column:
    """A loosely parsed value as ``kind``: text and times only where the JSON held text."""
    if isinstance(kind, T.StructType):
        return F.struct(*[_typed(value[f.name], f.dataType).alias(f.name) for f in kind.fields])
    if not isinstance(kind, (T.StringType, T.TimestampType)):
        return value
    text = F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))
    return text if isinstance(kind, T.StringType) else text.try_cast(kind)


def _parse(value: Column, schema: T.StructType) -> Column:
    """Array of one struct, which is NULL unless the payload is one JSON object.

    The payload is read as an element of a list, before a marker that holds its hash.  One that is followed by
    more text or by a second object, or that closes the list itself, leaves the list
    malformed, or the marker in another place than the second and last."""
    options = {"timeZone": "UTC", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    marked = T.StructType([*_loose(schema).fields, T.StructField(_MARKER, T.LongType())])
    mark = F.xxhash64(value)
    text = F.concat(F.lit("["), value.cast("string"), F.lit(f',{{"{_MARKER}":'), mark, F.lit("}]"))
    listed = F.from_json(text, T.ArrayType(marked), options)
    return F.transform(F.array(listed), lambda found: F.when((F.size(found) == 2) & (found[1][_MARKER] == mark), found[0]))


def decoded_fields(df, value: Column, schema: T.StructType, keep=()):
    """``keep`` columns plus the fields of a JSON payload as top-level columns.

    A payload that is not one valid JSON object (malformed, cut off, followed by more
    text, an array or a scalar) gives NULL for every field; a field of the wrong JSON
    type is NULL on its own; a missing field is NULL.

    The payload is parsed once per row: the parsed struct passes through a generator
    (``inline``) so that filters on the fields stay above it."""
    parsed = df.select(*keep, F.inline(_parse(value, schema)))
    return parsed.select(*keep, *[_typed(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in schema.fields])


def encode_json(cols) -> Column:
    """Pack columns as a compact JSON object; NULL fields are omitted and timestamps
    are written in UTC with milliseconds and ``Z``."""
    return F.to_json(F.struct(*cols), _JSON_OPTIONS)
