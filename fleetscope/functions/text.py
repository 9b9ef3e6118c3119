"""Text rendering and normalization of reading fields."""

import sys
import unicodedata
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, functions as F, types as T

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return
_ASCII_BLANK = "[ \\t\\n\\x0B\\f\\r]"
# a plain decimal: optional sign, digits, optional point followed by digits
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# every white-space character Python's str.isspace() accepts
_ANY_BLANK = "[\\s\\p{IsWhite_Space}\\x1C-\\x1F]"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def status_label(available) -> Column:
    """``available`` or ``unavailable``; NULL counts as unavailable."""
    return F.when(_c(available), "available").otherwise("unavailable")


def none_text(text) -> Column:
    """Python's rendering of a missing value inside report lines."""
    return F.coalesce(_c(text), F.lit("None"))


def one_decimal(x) -> Column:
    """A double rounded to one decimal from its exact binary value, ties to
    even, as Python's ``'%.1f'`` formats it (0.25 gives 0.2).  Exact for
    magnitudes below 1e15; beyond that the digits past the seventeenth
    print as zeros."""
    x = _c(x)
    return F.when(x.isNotNull(), F.call_function("format_number", x, F.lit("0.0")))


def grouped_integer(n) -> Column:
    """An integer with comma thousands separators (12,345)."""
    return F.format_number(_c(n), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once.  What is inside runs as one
    small function, so large expressions don't outgrow a compiled method."""
    return F.transform(F.array(value), body)[0]


def python_float_text(x) -> Column:
    """A double as Python's ``repr`` writes it: the shortest digits that read
    back as the same value, at least one fractional digit, and exponent form
    (1e-05, 1e+16) below 1e-4 or from 1e16 in magnitude."""
    def first_exact(v: Column, decimals) -> Column:
        texts = [F.format_string(f"%.{p}e", v) for p in decimals]
        return F.coalesce(*[F.when(t.cast("double") == v, t) for t in texts])

    def shortest(v: Column) -> Column:
        # normal doubles always read back from up to 15 digits, and zeros at the end are cut off;
        # the smallest ones have fewer digits to tell them apart
        return F.when((F.abs(v) < sys.float_info.min) & (v != 0), first_exact(v, range(17))).otherwise(first_exact(v, (14, 15, 16)))

    def written(digits: Column, exp: Column) -> Column:
        n, size = F.length(digits), F.abs(exp)
        plain = F.when(n <= exp + 1, F.concat(F.rpad(digits, exp + 1, "0"), F.lit(".0"))).otherwise(
            F.concat(F.substring(digits, F.lit(1), exp + 1), F.lit("."), F.substring(digits, exp + 2, n)))
        small = F.concat(F.lit("0."), F.repeat(F.lit("0"), size - 1), digits)
        mantissa = F.when(n > 1, F.concat(F.left(digits, F.lit(1)), F.lit("."), F.substring(digits, F.lit(2), n))).otherwise(digits)
        power = F.concat(F.when(exp < 0, "e-").otherwise("e+"), F.when(size < 10, "0").otherwise(""), size.cast("string"))
        return F.when((exp >= 0) & (exp < 16), plain).when((exp < 0) & (exp >= -4), small).otherwise(F.concat(mantissa, power))

    def text(v: Column) -> Column:
        def parts(t: Column) -> Column:
            digits = F.regexp_replace(F.regexp_replace(F.substring_index(t, "e", 1), "[-.]", ""), "(?<=.)0+$", "")
            exp = F.substring_index(t, "e", -1).cast("int")
            body = let(F.struct(digits.alias("digits"), exp.alias("exp")), lambda s: written(s["digits"], s["exp"]))
            return F.concat(F.when(t.startswith("-"), "-").otherwise(""), body)
        return (F.when(F.isnan(v), "nan").when(v == float("inf"), "inf").when(v == float("-inf"), "-inf")
                .otherwise(let(shortest(v), parts)))

    return F.when(_c(x).isNotNull(), let(_c(x), text))


def trim_ascii(text) -> Column:
    """Text without leading and trailing ASCII white space."""
    return F.regexp_replace(_c(text), f"^{_ASCII_BLANK}+|{_ASCII_BLANK}+$", "")


def plate_key(plate) -> Column:
    """A registration plate with all white space removed and letters
    upper-cased, so "xq 123bc" and "XQ123BC" are one plate."""
    return F.upper(F.regexp_replace(_c(plate), _ANY_BLANK, ""))


@F.pandas_udf(T.StringType())
def nfc(text: pd.Series) -> pd.Series:
    """Unicode NFC composition (Spark SQL has no normalization function)."""
    return text.map(lambda s: None if s is None else unicodedata.normalize("NFC", s))


def location_key(text) -> Column:
    """Normalized address of an already composed text: trimmed, inner
    white-space runs collapsed to one space, lower-cased; NULL when empty."""
    squeezed = F.lower(F.trim(F.regexp_replace(_c(text), f"{_ANY_BLANK}+", " ")))
    return F.when(squeezed != "", squeezed)
