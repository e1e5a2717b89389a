"""Column expressions over raw response bodies.

A provider response is stored as one text value. It may be a JSON array of
quote objects (on one line or pretty-printed), ``[]``, a single object (an
error envelope), a truncated array, or an HTML page. The expressions below
classify a body and split it into elements without leaving the JVM: Spark's
JSON parser accepts the ``NaN`` token as a number, keeps the text of each
array element, and nulls only the field that does not fit the schema.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotemill.schemas import RAW_SCHEMA

# Strict JSON apart from the NaN token the provider sends: no single-quoted
# strings (Spark's parser accepts them by default).
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}

ARRAY = "array"
OBJECT = "object"
INVALID = "invalid"
MISSING = "missing"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_json(text, schema) -> Column:
    """``from_json`` with the strict options above."""
    return F.from_json(_col(text), schema, JSON_OPTIONS)


def ends_with(text, closing: str) -> Column:
    """True when the text's last non-blank character is ``closing``. The check
    gates the parser's input (not its output), so the parse stays one expression
    that Spark evaluates once per row however often it is used."""
    t = _col(text)
    return t.endswith(closing) | F.regexp_replace(t, r"\s+$", "").endswith(closing)


def whole_value(text, closing: str, schema: str) -> Column:
    """The text parsed as one JSON value, else NULL. The parser stops behind the
    first value, so the text is parsed as the only field of an object: anything
    that follows the value then makes the object invalid."""
    t = _col(text)
    wrapped = F.concat(F.lit('{"value":'), F.when(ends_with(t, closing), t), F.lit("}"))
    return parse_json(wrapped, f"struct<value:{schema}>")["value"]


#: A measure given as quoted text that Spark would read as a number.
QUOTED_MEASURE = r'(?<!\\)"(current_price|market_cap|total_volume)"\s*:\s*"([+-]?(?:NaN|INF|Infinity))"'


def keep_quoted(text) -> Column:
    """JSON text in which a measure quoted as ``"NaN"`` or ``"Infinity"`` stays
    text. A blank is put before the word, as Spark takes the bare word for a
    number, and splitting an array quotes the NaN token of real numbers. Few
    bodies hold such a word in quotes, so only those are rewritten."""
    t = _col(text)
    suspect = t.contains('NaN"') | t.contains('INF"') | t.contains('Infinity"')
    return F.when(suspect, F.regexp_replace(t, QUOTED_MEASURE, '"$1":" $2"')).otherwise(t)


def body_elements(body) -> Column:
    """The body's array elements as JSON text; NULL unless the body is one
    JSON array (nothing after the closing bracket)."""
    return whole_value(keep_quoted(body), "]", "array<string>")


def body_object(body) -> Column:
    """The body as a map of field to text when it is one JSON object, else NULL."""
    return whole_value(body, "}", "map<string,string>")


def body_kind(body) -> Column:
    """'array', 'object', 'invalid' (not one JSON value) or 'missing' (NULL body)."""
    b = _col(body)
    return (
        F.when(b.isNull(), F.lit(MISSING))
        .when(body_elements(b).isNotNull(), F.lit(ARRAY))
        .when(body_object(b).isNotNull(), F.lit(OBJECT))
        .otherwise(F.lit(INVALID))
    )


def parse_element(element) -> Column:
    """Parse one element with the fixed six-field raw schema.

    Strings are kept as text and numbers give their text for the string
    fields; measures are doubles only when the JSON value is a number (NaN
    kept), otherwise NULL. Keys match case-sensitively.
    """
    return parse_json(element, RAW_SCHEMA)


def scalar_id(element, id_text) -> Column:
    """The id only when the JSON value is a string or a number; an object, an
    array or a boolean id counts as no id. Spark's string parsing turns those
    into text, so text that looks like one is checked with a typed parse (the
    check runs only for such text)."""
    e, t = _col(element), _col(id_text)
    looks = t.rlike(r"^(\{|\[|true$|false$)")
    typed = (
        parse_json(e, "struct<id:boolean>")["id"].isNotNull()
        | parse_json(e, "struct<id:map<string,string>>")["id"].isNotNull()
        | parse_json(e, "struct<id:array<string>>")["id"].isNotNull()
    )
    return F.when(looks & typed, F.lit(None).cast("string")).otherwise(t)


def text_id(element, id_text) -> Column:
    """The id only when the JSON value is a string."""
    t = scalar_id(element, id_text)
    number = t.rlike("^-?[0-9]") & parse_json(element, "struct<id:double>")["id"].isNotNull()
    return F.when(~number, t)


def element_fields(element) -> Column:
    """The element's fields as text when it is a JSON object, else NULL.

    A JSON null value maps to NULL, so ``element_at(fields, k)`` is NULL both
    for an absent key and for a null value.
    """
    return parse_json(element, "map<string,string>")

