"""Loose JSON scalars to typed columns.

Snapshot bodies are parsed into VARIANT so that a field keeps its JSON type.
The conversions follow the stored readings' column types: integer columns take
numbers or numeric strings with fractions truncated toward zero, the fuel
column takes numbers or numeric strings, text columns keep strings and render
other values as JSON text, and ``available`` follows Python truthiness.
Anything else becomes NULL.
"""

from pyspark.sql import Column, functions as F

# JSON value kinds as reported by schema_of_variant
_NUMBER_KIND = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE)"
# a numeric string: optional blanks, sign, digits with optional fraction, optional exponent
_NUMERIC_TEXT = r"^[ \t\n\r]*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\n\r]*\z"
# one without an exponent: its sign and the digits before the point
_WHOLE_PART = r"^[ \t\n\r]*([+-]?[0-9]*)(\.[0-9]*)?[ \t\n\r]*\z"
# JSON numbers with a fraction, even .0, or an exponent; integers beyond BIGINT are decimals of over 18 digits
_FRACTION_KIND = r"^(FLOAT|DOUBLE|DECIMAL\(([0-9]|1[0-8]),0\)|DECIMAL\([0-9]+,[1-9])"

# Spark's parser takes strings of up to 20 million characters
LONGEST_STRING = 10_000_000
_CHARACTER = r'(?s:[^"\\\x00-\x1F]|\\.)'


def field(obj: Column, key: str) -> Column:
    """The value under ``key`` of a JSON object, as VARIANT; NULL when the key
    is missing or ``obj`` is not an object.  Keys are case-sensitive and the
    last of repeated keys wins."""
    return F.try_variant_get(obj, f"$.{key}", "variant")


def kind(v: Column) -> Column:
    """One of ``null``, ``number``, ``string``, ``boolean``, ``object``,
    ``array``; NULL for a missing value."""
    s = F.schema_of_variant(v)
    return (F.when(v.isNull(), F.lit(None).cast("string"))
            .when(s == "VOID", "null")
            .when(s == "STRING", "string")
            .when(s == "BOOLEAN", "boolean")
            .when(s.rlike(_NUMBER_KIND), "number")
            .when(s.startswith("OBJECT"), "object")
            .when(s.startswith("ARRAY"), "array"))


def _string(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def as_integer(v: Column, k: Column) -> Column:
    """BIGINT from a JSON number or numeric string, truncated toward zero."""
    s = _string(v)
    whole = F.regexp_extract(s, _WHOLE_PART, 1)
    return (F.when(k == "number", F.try_variant_get(v, "$", "bigint"))
            .when((k == "string") & s.rlike(_NUMERIC_TEXT) & s.rlike(_WHOLE_PART),
                  F.when(whole.isin("", "+", "-"), F.lit(0).cast("bigint")).otherwise(whole.try_cast("bigint")))
            .when((k == "string") & s.rlike(_NUMERIC_TEXT),
                  F.regexp_extract(s, _NUMERIC_TEXT, 1).try_cast("double").try_cast("bigint")))


def as_double(v: Column, k: Column) -> Column:
    """DOUBLE from a JSON number or numeric string."""
    s = _string(v)
    return (F.when(k == "number", F.try_variant_get(v, "$", "double"))
            .when((k == "string") & s.rlike(_NUMERIC_TEXT),
                  F.regexp_extract(s, _NUMERIC_TEXT, 1).try_cast("double")))


def as_text(v: Column, k: Column) -> Column:
    """Strings unchanged, integers with all their digits, other values as
    compact JSON; NULL for a missing or null value and for the numbers of
    :func:`as_fraction`."""
    return (F.when(k.isin("string", "number") & as_fraction(v, k).isNull(), _string(v))
            .when(k.isin("boolean", "object", "array"), F.to_json(v)))


def as_fraction(v: Column, k: Column) -> Column:
    """DOUBLE from a JSON number with a fraction, even .0, or an exponent."""
    return F.when((k == "number") & F.schema_of_variant(v).rlike(_FRACTION_KIND), F.try_variant_get(v, "$", "double"))


def truthy(v: Column, k: Column) -> Column:
    """Python truthiness of a JSON value: missing, null, false, numeric zero,
    "", [] and {} are false; everything else, even "false" or "0", is true."""
    return (F.when(k.isNull() | (k == "null"), False)
            .when(k == "boolean", F.try_variant_get(v, "$", "boolean"))
            .when(k == "number", F.try_variant_get(v, "$", "double") != 0)
            .when(k == "string", F.length(_string(v)) > 0)
            .when(k == "array", F.array_size(F.try_variant_get(v, "$", "array<variant>")) > 0)
            .when(k == "object", F.to_json(v) != "{}")
            .otherwise(True))


def parse_complete(text: Column) -> Column:
    """Parse a text holding exactly one JSON value into VARIANT; NULL when the
    text is null, malformed, truncated or followed by anything but blanks.

    The JSON parser stops after the first complete value, so the text is
    parsed as the first element of a two-element array whose second element
    is the text's own digest: trailing content breaks the array or displaces
    the digest, which no text can hold.  Repeated keys keep their last value (the
    session must allow duplicate keys, see :func:`allow_repeated_keys`).
    """
    text = without_longest_strings(text)
    digest = F.md5(text)
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit('\n,"'), digest, F.lit('"]')))
    ends_right = ((F.try_variant_get(wrapped, "$[1]", "string") == digest)
                  & F.try_variant_get(wrapped, "$[2]", "variant").isNull())
    return F.when(ends_right, F.try_variant_get(wrapped, "$[0]", "variant"))


def without_longest_strings(text: Column) -> Column:
    """A JSON text in which strings longer than ``LONGEST_STRING`` are empty, so
    that the rest can be parsed.  The pattern matches every string in turn, so
    that quotes pair up, and only keeps what is in short ones."""
    strings = f'"({_CHARACTER}{{0,{LONGEST_STRING}}}+)"|"{_CHARACTER}*+"'
    return F.when(F.length(text) > LONGEST_STRING, F.regexp_replace(text, strings, '"$1"')).otherwise(text)


def allow_repeated_keys(spark) -> None:
    """JSON objects in snapshot bodies may repeat a key; the last value counts.
    Spark rejects such objects unless this session setting is on."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
