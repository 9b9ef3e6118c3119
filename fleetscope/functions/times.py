"""Time helpers for TIMESTAMP_NTZ columns that never consult the session time
zone: stored times are local wall-clock readings and are compared as such."""

from pyspark.sql import Column, functions as F

def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def epoch_micros(ts) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock timestamp, read as
    if it were UTC, so the session time zone and its daylight-saving changes
    play no part."""
    ts = _c(ts)
    at_utc = F.make_timestamp(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts),
                              F.extract(F.lit("SECOND"), ts), F.lit("UTC"))
    return F.unix_micros(at_utc)


def micros_between(start, end) -> Column:
    """``end - start`` in microseconds of wall-clock time."""
    return epoch_micros(end) - epoch_micros(start)


def day_of(ts) -> Column:
    """Calendar date of a wall-clock timestamp."""
    return _c(ts).cast("date")


def hour_of(ts) -> Column:
    """The timestamp truncated to its hour, still TIMESTAMP_NTZ.  A repeated
    local hour (clocks going back) stays one hour."""
    ts = _c(ts)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))


def iso_text(ts) -> Column:
    """ISO 8601 text as Python's ``datetime.isoformat()`` writes it:
    ``YYYY-MM-DDTHH:MM:SS.ffffff``, without the fraction when it is zero."""
    ts = _c(ts)
    seconds = F.extract(F.lit("SECOND"), ts)
    whole = F.floor(seconds).cast("int")
    micros = ((seconds - whole) * 1000000).cast("int")
    base = F.format_string("%04d-%02d-%02dT%02d:%02d:%02d", F.year(ts), F.month(ts),
                           F.dayofmonth(ts), F.hour(ts), F.minute(ts), whole)
    return (F.when(ts.isNull(), F.lit(None).cast("string"))
            .when(micros == 0, base)
            .otherwise(F.concat(base, F.format_string(".%06d", micros))))
