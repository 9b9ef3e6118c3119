"""Order-dependent operators that stay parallel when one key is huge.

Change detection needs each car's readings in time order, but a single car can
hold a large share of the table, so a window partitioned by car alone would
sort that car in one task.  Keys with more than about ``rows_per_slice`` rows
are therefore cut into time slices of about equal row counts, however unevenly
their rows lie in time, and windows are partitioned by ``(key, slice)``.

The cuts are times of real rows, drawn from a small sample.  Each slice ends
with the rows at its cut, so these rows are all that the next slice needs to
know: they are copied into it on their way into the shuffle.

All of this is one lazy plan that reads the rows twice, the first time only the
columns for the sample, and shuffles them once.  Tables too small to hold a huge
key, by the optimizer's size estimate, are read once.

Running aggregates in global id order (row numbers, late-arrival detection)
use the same idea with fixed chunks of ``2**chunk_bits`` consecutive key
values: unique keys put at most that many rows in a chunk.
"""

from pyspark.sql import Column, DataFrame, Window, functions as F

from fleetscope.functions.times import epoch_micros
from fleetscope.sources.tables import estimated_bytes

# Rows of one key that a single window task sorts.
ROWS_PER_SLICE = 1 << 20
# A key is cut into this many slices at most; larger keys get larger slices.
MAX_SLICES = 4096
# The sample holds about so many rows of each slice, and of each key so many at
# most.  It only balances the slices; results never depend on it.
SAMPLED_PER_SLICE, SAMPLED_PER_KEY = 1 << 12, 1 << 16
# Bytes that the optimizer expects of a row at least.
BYTES_PER_ROW = 4
# log2 of the key range per chunk for running aggregates over unique keys.
CHUNK_BITS = 20

_SLICE = "_slice"


def order_key(ts: str = "timestamp", tie: str = "id") -> Column:
    """(``ts``, ``tie``) order as one DECIMAL(38,0): wall-clock microseconds
    times 10**20 plus the tie-breaker shifted to be non-negative.  Aggregates
    such as ``max_by(x, order_key())`` then keep fixed-width buffers and run as
    hash aggregates instead of sorting every row."""
    shifted = F.col(tie).cast("decimal(20,0)") + F.lit(str(2 ** 63)).cast("decimal(20,0)")
    return (epoch_micros(ts).cast("decimal(38,0)") * F.lit(str(10 ** 20)).cast("decimal(38,0)")
            + shifted).cast("decimal(38,0)")


def may_need_slices(df: DataFrame, rows_per_slice: int) -> bool:
    """Whether a key of ``df`` may have more than about ``rows_per_slice`` rows."""
    return estimated_bytes(df) > rows_per_slice * BYTES_PER_ROW


def slice_cuts(df: DataFrame, key: str, ts: str, tie: str, rows_per_slice: int = ROWS_PER_SLICE) -> DataFrame:
    """``_cuts`` for each key with more than about ``rows_per_slice`` rows: the
    times that end its slices, the last one left out.  There are fewer cuts than
    ``2 * rows / rows_per_slice`` over all keys, so the result may be broadcast:
    a trillion rows give about 16 MB."""
    every = max(1, rows_per_slice // SAMPLED_PER_SLICE)
    drawn = df.select(key, ts, F.xxhash64(tie).alias("_h")).where(F.pmod("_h", F.lit(every)) == 0)
    # one time for each slot bounds the list of a key; rows are counted all the same
    slots = (drawn.groupBy(key, F.pmod(F.xxhash64("_h"), F.lit(SAMPLED_PER_KEY)).alias("_slot"))
             .agg(F.count(F.lit(1)).alias("_n"), F.max_by(ts, "_h").alias("_t")))
    huge = (slots.groupBy(key).agg((F.sum("_n") * every).alias("_n"), F.sort_array(F.collect_list("_t")).alias("_times"))
            .where(F.col("_n") > rows_per_slice))
    slices = F.least(F.ceil(F.col("_n") / F.lit(rows_per_slice)), F.lit(MAX_SLICES), F.size("_times")).cast("int")
    return huge.where(slices > 1).select(key, F.array_distinct(F.transform(
        F.sequence(F.lit(1), slices - 1),
        lambda i: F.get("_times", (i.cast("long") * F.size("_times") / slices).cast("int") - 1))).alias("_cuts"))


def count_before(times: str, value: Column, bits: int) -> Column:
    """How many elements of the sorted array ``times``, which has less than
    ``2**bits``, lie before ``value``, found by binary search."""
    steps = F.array(*[F.lit(1 << b) for b in reversed(range(bits))])
    return F.aggregate(steps, F.lit(0), lambda found, step: F.when(
        F.get(times, found + step - 1) < value, found + step).otherwise(found))


def _with_cuts(df: DataFrame, key: str, ts: str, cuts: DataFrame, how: str) -> DataFrame:
    """Add ``_cuts`` and ``_slice``: how many of them lie before a row."""
    before = count_before("_cuts", F.col(ts), MAX_SLICES.bit_length() - 1)
    return df.join(F.broadcast(cuts), key, how).withColumn(_SLICE, F.when(F.col("_cuts").isNotNull(), before))


def time_slices(df: DataFrame, key: str, ts: str, cuts: DataFrame, how: str = "left") -> DataFrame:
    """Add ``_slice``, the number of a row's slice; NULL for keys that have no
    cuts.  Rows with the same key and time share a slice.  ``how="inner"``
    keeps only the keys with cuts."""
    return _with_cuts(df, key, ts, cuts, how).drop("_cuts")


def with_previous(df: DataFrame, key: str, ts: str, tie: str, cols,
                  rows_per_slice: int = ROWS_PER_SLICE, cuts: DataFrame = None) -> DataFrame:
    """Every row with ``prev_<c>`` columns holding the previous row of the same
    ``key`` in ``(ts, tie)`` order, for ``c`` in ``ts``, ``tie`` and ``cols``.
    The first row of a key has NULL ``prev_<tie>``.

    ``cuts`` may give the result of :func:`slice_cuts` for the same rows, where
    it can be had from a cheaper plan than ``df``."""
    carried = [ts, tie] + [c for c in cols if c not in (ts, tie)]
    if not may_need_slices(df, rows_per_slice):
        w = Window.partitionBy(key).orderBy(ts, tie)
        return df.select("*", *[F.lag(c).over(w).alias(f"prev_{c}") for c in carried])
    if cuts is None:
        cuts = slice_cuts(df, key, ts, tie, rows_per_slice)
    own = F.col(_SLICE)
    ends_slice = F.get("_cuts", own) == F.col(ts)
    rows = _with_cuts(df, key, ts, cuts, "left").select(
        "*", F.explode(F.when(ends_slice, F.array(own, own + 1)).otherwise(F.array(own))).alias("_in"))
    rows = rows.withColumn("_carry", F.coalesce(F.col("_in") > own, F.lit(False))).drop(_SLICE, "_cuts")
    w = Window.partitionBy(key, _SLICE).orderBy(ts, tie)
    return (rows.withColumnRenamed("_in", _SLICE).select("*", *[F.lag(c).over(w).alias(f"prev_{c}") for c in carried])
            .where(~F.col("_carry")).drop("_carry", _SLICE))


def with_sequence(df: DataFrame, key: str, ts: str, tie: str, out: str = "seq",
                  flag: Column = None, flag_out: str = None,
                  rows_per_slice: int = ROWS_PER_SLICE) -> DataFrame:
    """Number each key's rows from 1 in ``(ts, tie)`` order into ``out``.
    With ``flag``, also count in ``flag_out`` the flagged rows up to and
    including each row.  Slices continue from the counts of earlier slices;
    there is one such count per slice, so they may be broadcast like the cuts."""
    flagged = F.lit(0) if flag is None else F.coalesce(flag.cast("int"), F.lit(0))
    if not may_need_slices(df, rows_per_slice):
        w = Window.partitionBy(key).orderBy(ts, tie)
        seen = F.sum(flagged).over(w.rowsBetween(Window.unboundedPreceding, 0))
        return df.select("*", F.row_number().over(w).cast("long").alias(out), *([] if flag is None else [seen.alias(flag_out)]))
    df = df.withColumn("_flag", flagged)
    cuts = slice_cuts(df, key, ts, tie, rows_per_slice)
    before = Window.partitionBy(key).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (time_slices(df.select(key, ts, "_flag"), key, ts, cuts, "inner").groupBy(key, _SLICE)
               .agg(F.count(F.lit(1)).alias("_rows"), F.sum("_flag").alias("_flags"))
               .select(key, _SLICE, F.sum("_rows").over(before).alias("_rows"),
                       F.sum("_flags").over(before).alias("_flags")))
    w = Window.partitionBy(key, _SLICE).orderBy(ts, tie)
    running = F.sum("_flag").over(w.rowsBetween(Window.unboundedPreceding, 0))
    found = (time_slices(df, key, ts, cuts).join(F.broadcast(offsets), [key, _SLICE], "left")
             .withColumn(out, F.row_number().over(w) + F.coalesce("_rows", F.lit(0).cast("long"))))
    if flag is not None:
        found = found.withColumn(flag_out, running + F.coalesce("_flags", F.lit(0).cast("long")))
    return found.drop("_rows", "_flags", "_flag", _SLICE)


def running_before(df: DataFrame, key: str, value: str, fn, out: str,
                   chunk_bits: int = CHUNK_BITS) -> DataFrame:
    """Add ``out`` = ``fn`` (``F.sum`` or ``F.max``) of ``value`` over all rows
    with a smaller ``key``; ``key`` must be a unique integer.  NULL when no
    row comes before.  Work is split into chunks of ``2**chunk_bits`` keys:
    a window inside each chunk, plus one total per chunk scanned in order."""
    chunked = df.withColumn("_chunk", F.shiftright(F.col(key), chunk_bits))
    totals = chunked.groupBy("_chunk").agg(fn(value).alias("_total"))
    earlier = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    prefix = totals.select("_chunk", fn("_total").over(earlier).alias("_prefix"))
    inside = Window.partitionBy("_chunk").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    within = fn(value).over(inside)
    joined = chunked.join(prefix, "_chunk").withColumn("_within", within)
    if fn is F.sum:
        combined = F.when(F.col("_prefix").isNull() & F.col("_within").isNull(), F.lit(None)) \
            .otherwise(F.coalesce("_prefix", F.lit(0)) + F.coalesce("_within", F.lit(0)))
    else:
        combined = F.greatest("_prefix", "_within")
    return joined.withColumn(out, combined).drop("_chunk", "_prefix", "_within")
