"""Near-duplicate documents by SimHash fingerprints.

Fingerprints are compared exactly, tile against tile.  The tile of a
fingerprint is the number of set bits in each of its four 16-bit quarters.
Fingerprints within r bits of each other lie in tiles whose counts differ by r
at most in total, so all other pairs of tiles are skipped.
"""

from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import LongType

from fleetscope.llm.components import components
from fleetscope.llm.tables import staged

#: Fingerprints that one task compares with its neighbours at once.
BLOCK = 2048


def fingerprint(shingle_words: int):
    """Column function: a text's 64-bit SimHash over shingles of words.

    A-Z are lower-cased and words end at ASCII white space.  A bit is set if it
    is set in more than half of the shingles' XXH64 hashes (seed 42); repeated
    shingles count each time.  A text with fewer words is one shingle; a text
    without words, or null, has fingerprint zero.
    """

    @F.pandas_udf(LongType())
    def simhash(texts: pd.Series) -> pd.Series:
        from xxhash import xxh64_intdigest

        out = np.zeros(len(texts), np.uint64)
        for k, text in enumerate(texts):
            words = text.encode().lower().split() if text else []
            if not words:
                continue
            line = b" ".join(words)
            ends = np.cumsum([len(w) + 1 for w in words]) - 1
            last = ends[min(shingle_words, len(words)) - 1:]
            first = np.concatenate([[0], ends[:len(last) - 1] + 1])
            hashes = np.fromiter((xxh64_intdigest(line[a:b], 42) for a, b in zip(first.tolist(), last.tolist())),
                                 np.uint64, len(last))
            counts = np.zeros(64, np.int64)
            for at in range(0, len(hashes), 1 << 16):
                bits = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                counts += bits.sum(axis=0, dtype=np.int64)
            out[k] = np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.uint64)[0]
        return pd.Series(out.view(np.int64))

    return simhash


def _quarter_counts(bits: Column) -> list:
    return [F.bit_count(F.shiftrightunsigned(bits, 16 * k).bitwiseAND(F.lit(0xFFFF))) for k in range(4)]


def _steps(radius: int) -> list:
    """Differences between the counts of tiles that can hold close pairs."""
    return [s for s in product(range(-radius, radius + 1), repeat=4) if sum(map(abs, s)) <= radius]


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple:
    """Links that join everything that the pairs ``a[i]``-``b[i]`` join, at
    most one for each value."""
    values, inverse = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = inverse[:len(a)], inverse[len(a):]
    label = np.arange(len(values))
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        for side in (left, right):
            np.minimum.at(new, label[side], low)
            np.minimum.at(new, side, low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    moved = label != np.arange(len(values))
    return values[moved], values[label[moved]]


def _compare(radius: int):
    """Compares the home fingerprints of each tile block with its visitors.
    Rows come sorted by block, home rows first; only the home rows of one block
    are held, and visitors pass in batches."""

    def links(batches):
        home, key = np.empty(0, np.uint64), None
        for batch in batches:
            if not batch.num_rows:
                continue
            blocks = batch.column("block").to_numpy()
            visits = batch.column("visits").to_numpy(zero_copy_only=False).astype(bool)
            bits = batch.column("bits").to_numpy().view(np.uint64)
            cuts = np.flatnonzero((blocks[1:] != blocks[:-1]) | (visits[1:] != visits[:-1])) + 1
            found = []
            for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(bits)]):
                if not visits[start]:
                    held = home if key == blocks[start] else home[:0]
                    home, key = np.concatenate([held, bits[start:end]]), blocks[start]
                elif key == blocks[start]:
                    for at in range(start, end, BLOCK):
                        guests = bits[at:min(end, at + BLOCK)]
                        near = np.bitwise_count(home[:, None] ^ guests[None, :]) <= radius
                        i, j = np.nonzero(near)
                        apart = home[i] != guests[j]
                        if apart.any():
                            found.append(spanning_links(home[i[apart]], guests[j[apart]]))
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([f[side] for f in found]).view(np.int64)) for side in (0, 1)],
                    names=["a", "b"])

    return links


def close_pairs(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints (column ``bits``) that differ
    in at most ``radius`` bits: not every pair, but enough to join each group
    of them."""
    tiled = prints.select("bits", F.array(*_quarter_counts(F.col("bits"))).alias("counts"))
    # at most 17 ** 4 tiles exist, whatever the number of fingerprints
    sizes = tiled.groupBy("counts").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    home = tiled.join(F.broadcast(sizes), "counts").select(
        F.xxhash64("counts", F.pmod(F.xxhash64("bits"), "blocks").cast("int")).alias("block"),
        F.lit(False).alias("visits"), "bits")
    # each pair of tiles is compared once, in the tile that sorts first
    steps = F.array(*[F.array(*map(F.lit, s)) for s in _steps(radius) if s <= (0, 0, 0, 0)])
    guests = (tiled.withColumn("step", F.explode(steps))
              .select("bits", F.zip_with("counts", "step", lambda c, s: c + s).alias("counts"))
              .join(F.broadcast(sizes), "counts")
              .withColumn("slot", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select(F.xxhash64("counts", "slot").alias("block"), F.lit(True).alias("visits"), "bits"))
    return (home.unionByName(guests).repartition("block").sortWithinPartitions("block", "visits")
            .mapInArrow(_compare(radius), "a long, b long"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text): doc_id, bits (its
    fingerprint) and component_id, the smallest doc_id that links of ``radius``
    or fewer differing bits reach from it, itself included.

    Null ids are kept and count as larger than any other; an empty table gives
    no rows.
    """
    hashed = staged(docs.select("doc_id", fingerprint(shingle_words)(F.col("text").cast("string")).alias("bits")),
                    "fingerprints")
    prints = staged(hashed.groupBy("bits").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    groups = components(close_pairs(prints, radius))
    named = (prints.join(groups, prints.bits == groups.node, "left")
             .select("bits", "first", F.coalesce("root", "bits").alias("root")))
    smallest = named.groupBy("root").agg(F.min("first").alias("component_id"))
    members = named.select("bits", "root").join(smallest, "root").select("bits", "component_id")
    return hashed.join(members, "bits").select("doc_id", "bits", "component_id")


def one_of_each_group(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` without near duplicates: of each group the row with the smallest
    doc_id stays, with all its columns.  Of rows that share that id one stays."""
    names = docs.columns
    row = "row" + "_" * max(map(len, names))
    rows = staged(docs.withColumn(row, F.monotonically_increasing_id()), "documents")
    ids = rows.select(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", F.col(row).alias("row")).alias("doc_id"),
                      "text")
    kept = near_duplicates(ids, shingle_words, radius).select(F.col("component_id.row").alias(row)).distinct()
    return rows.join(kept, row, "left_semi").select(*[F.col(f"`{n}`") for n in names])
