"""Packing of documents into training sequences along a space-filling curve.

Token counts of a document are hashed to a vector, projected to four
dimensions and placed on a Hilbert curve.  Documents are sorted by their place
on the curve and laid end to end, so a sequence holds documents that resemble
each other.  Sequences are cut from that one line of tokens and are therefore
full; the tokens left at its end are cut at powers of two, which need no
padding either.
"""

from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, IntegerType, LongType, StructField, StructType

from fleetscope.llm.tables import staged
from fleetscope.llm.token_ids import word_tokenizer

DIMENSIONS = 4
#: Bits of each coordinate; four times fifteen bits fit a long.
CURVE_BITS = 15
#: Token ids are hashed to this many counts before projection.
BUCKETS = 4096


@lru_cache(maxsize=1)
def _directions() -> np.ndarray:
    return np.random.default_rng(17).standard_normal((BUCKETS, DIMENSIONS))


def project(ids: np.ndarray) -> np.ndarray:
    """The hashed count vector of ``ids``, scaled to length one, in
    ``DIMENSIONS`` random directions.  No ids give the origin."""
    hashed = (ids.astype(np.uint32) * np.uint32(2654435761)) >> np.uint32(20)
    counts = np.bincount(hashed, minlength=BUCKETS)
    return counts @ _directions() / max(1.0, np.sqrt(float(counts @ counts)))


def encoded(tokenizer_path: str, end_id: int):
    """Column function: a text's ids closed by ``end_id``, bytes for each id,
    number of ids, and its projection."""
    kind = StructType([StructField("ids", BinaryType()), StructField("width", IntegerType()),
                       StructField("n", LongType()), StructField("at", ArrayType(DoubleType()))])

    @F.pandas_udf(kind)
    def encode(texts: pd.Series) -> pd.DataFrame:
        tokenizer = word_tokenizer(tokenizer_path)
        ids = [run[a:b] for run, starts in tokenizer.encode(pa.array(texts, pa.string()), end_id)
               for a, b in zip(starts.tolist(), starts[1:].tolist())]
        return pd.DataFrame({"ids": [x.tobytes() for x in ids], "width": np.dtype(tokenizer.dtype).itemsize,
                             "n": [len(x) for x in ids], "at": [project(x) for x in ids]})

    return encode


def hilbert_key(cells: np.ndarray, bits: int) -> np.ndarray:
    """Distance along the Hilbert curve of each row of unsigned coordinates
    below 2 ** ``bits``, by Skilling's transposition."""
    x = cells.astype(np.int64).T.copy()
    n = len(x)
    q = 1 << (bits - 1)
    while q > 1:
        p = q - 1
        for i in range(n):
            high = (x[i] & q) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & p)
            x[0] ^= np.where(high, p, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    q = 1 << (bits - 1)
    while q > 1:
        flip ^= np.where((x[n - 1] & q) != 0, q - 1, 0)
        q >>= 1
    x ^= flip
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            key = (key << 1) | ((x[i] >> bit) & 1)
    return key


def curve_key(centre: list, spread: list):
    """Column function: the curve key of a projection, on a grid that spans
    four standard deviations to each side of the corpus mean."""

    @F.pandas_udf(LongType())
    def key(at: pd.Series) -> pd.Series:
        if not len(at):
            return pd.Series([], dtype="int64")
        places = (np.stack(at.to_numpy()) - centre) / spread
        cells = np.clip((places + 4) / 8 * (1 << CURVE_BITS), 0, (1 << CURVE_BITS) - 1)
        return pd.Series(hilbert_key(cells, CURVE_BITS))

    return key


def running_starts(rows: DataFrame, order: list, amount: str) -> tuple:
    """Adds ``position``, the sum of ``amount`` over all rows before each in
    ``order``, and returns the total too.  Rows are range-partitioned once;
    only one total for each partition is summed in one place."""
    parts = staged(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "curve-order")
    totals = parts.groupBy("part").agg(F.sum(amount).alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = staged(totals.withColumn("base", F.coalesce(F.sum("total").over(before), F.lit(0))), "curve-bases")
    within = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    placed = parts.withColumn("inside", F.coalesce(F.sum(amount).over(within), F.lit(0))).join(bases, "part")
    total = bases.agg(F.sum("total")).first()[0] or 0
    return placed.withColumn("position", F.col("base") + F.col("inside")).drop("part", "base", "inside", "total"), total


def sequence_starts(total: int, length: int) -> list:
    """Where the sequences after the last full one start: the rest of the line
    is cut at falling powers of two."""
    starts, at = [], total - total % length
    for bit in range((total - at).bit_length() - 1, -1, -1):
        if (total - at) >> bit & 1:
            starts.append(at)
            at += 1 << bit
    return starts


def pack(docs: DataFrame, tokenizer_path: str, end_id: int = 1, length: int = 2048) -> DataFrame:
    """Packs every text of ``docs`` (doc_id, text) into sequences of at most
    ``length`` tokens.

    Returns one row for each piece of a document: doc_id, start (tokens of its
    document before it), length, doc_tokens, sequence_id, offset (tokens of its
    sequence before it), width (bytes for each id) and ids (binary).  Every row
    of ``docs`` is packed, repeated rows and null ids too; a null or empty text
    is its end id alone.  An empty table gives no pieces.  A sequence shorter
    than ``length`` holds a power of two of tokens if ``length`` is one.
    """
    code = encoded(tokenizer_path, end_id)
    rows = docs.select("doc_id", code(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("code"))
    rows = staged(rows.select("doc_id", "code.*", F.monotonically_increasing_id().alias("row")), "curve-ids")
    stats = rows.agg(*[f(F.col("at")[d]) for f in (F.avg, F.stddev_pop) for d in range(DIMENSIONS)]).first()
    centre = [x or 0.0 for x in stats[:DIMENSIONS]]
    spread = [x or 1.0 for x in stats[DIMENSIONS:]]
    keys = rows.select("row", F.col("n").alias("tokens"), curve_key(centre, spread)("at").alias("key"))
    placed, total = running_starts(keys, ["key", "row"], "tokens")

    full = total - total % length
    rest = F.array(*[F.lit(x).cast("long") for x in sequence_starts(total, length)]).cast("array<long>")

    def sequence_of(position: Column) -> Column:
        return F.when(position < full, F.floor(position / length)).otherwise(
            full // length - 1 + F.size(F.filter(rest, lambda x: x <= position)))

    def start_of(sequence: Column) -> Column:
        return F.when(sequence < full // length, sequence * length).otherwise(
            F.try_element_at(rest, (sequence - full // length + 1).cast("int")))

    pieces = (placed.select("row", "position", (F.col("position") + F.col("tokens")).alias("end"))
              .withColumn("sequence_id", F.explode(F.sequence(sequence_of(F.col("position")).cast("long"),
                                                              sequence_of(F.col("end") - 1).cast("long"))))
              .withColumn("from", F.greatest("position", start_of(F.col("sequence_id"))))
              .withColumn("to", F.least("end", F.coalesce(start_of(F.col("sequence_id") + 1), F.lit(total)))))
    pieces = pieces.groupBy("row").agg(F.collect_list(F.struct(
        (F.col("from") - F.col("position")).alias("start"), (F.col("to") - F.col("from")).alias("length"), "sequence_id",
        (F.col("from") - start_of(F.col("sequence_id"))).alias("offset"))).alias("pieces"))
    joined = rows.select("row", "doc_id", "width", "ids", F.col("n").alias("doc_tokens")).join(
        pieces.hint("shuffle_hash"), "row")
    return (joined.withColumn("piece", F.explode("pieces"))
            .select("doc_id", "piece.start", "piece.length", "doc_tokens", "piece.sequence_id", "piece.offset", "width",
                    F.expr("substring(ids, int(piece.start * width + 1), int(piece.length * width))").alias("ids")))
