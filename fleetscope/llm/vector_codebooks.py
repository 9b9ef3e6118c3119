"""Vector codes from codebooks that Lloyd's rounds fit while members stay put.

Vectors are cut into parts, and each part position has a codebook.  A part is a
member of its nearest entry and lives with the owner of that entry: the files of
a table that is laid out by position, entry and salt.  The salt splits an entry
that most parts share.  In each round owners sum up their resident members to
update the entry, then look for the nearest entry of each member.  Members that
stay are written where they are; only those that change their entry go through
a shuffle to their new owner.

All arithmetic is on integers and exact, whatever the size of the components.
"""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from fleetscope.llm.tables import staged
from fleetscope.session import new_work_dir

#: Members of one salt, if all parts of a position share one entry.
MEMBERS = 4096
#: Components below this are handled as 64-bit integers, others as Python's.
SMALL = 1 << 28
#: Rows handled at once.
ROWS = 1 << 13
#: Sums travel in digits of this many bits.
_DIGIT = 48


def integers(x: np.ndarray, scale: int) -> np.ndarray:
    """floor(scale * x), exactly; ``scale`` is a power of two."""
    if np.abs(x).max(initial=0) * scale < SMALL:
        return np.floor(x * scale).astype(np.int64)
    exact = [math.floor(v * scale) if abs(v) < 2 ** 900 else int(v) * scale for v in x.ravel().tolist()]
    return np.array([*exact, None], object)[:-1].reshape(x.shape)


class Codebooks:
    """Entries of each part position: ``entries[position]`` is a list of tuples."""

    def __init__(self, entries: list):
        self.entries = entries

    def text(self) -> str:
        """All components by position, entry and place, joined by commas."""
        return ",".join(str(v) for book in self.entries for entry in book for v in entry)

    def nearest(self, position: int, members: np.ndarray) -> tuple:
        """The nearest entry of each member and its squared distance; of equal
        distances the first entry wins."""
        book = np.array(self.entries[position], object)
        if members.dtype != object and np.abs(book).max(initial=0) < SMALL:
            book = book.astype(np.int64)
            if members.shape[1] > 16:  # squares of larger sums might not fit
                members, book = members.astype(object), book.astype(object)
        best, entry = None, np.zeros(len(members), np.int32)
        for k, own in enumerate(book):
            apart = members - own
            distance = (apart * apart).sum(1)
            if best is None:
                best = distance
            else:
                closer = distance < best
                best, entry = np.where(closer, distance, best), np.where(closer, np.int32(k), entry)
        return entry, best


def _batches(batches, scale: int):
    """Runs of rows with their positions and parts as integers."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            rows = batch.slice(start, ROWS)
            values = rows.column("part").flatten().to_numpy(zero_copy_only=False).astype(float)
            yield rows, rows.column("position").to_numpy(), integers(values.reshape(rows.num_rows, -1), scale)


def _assign(parts: DataFrame, books: Codebooks, scale: int) -> DataFrame:
    """``parts`` with ``next``, the nearest entry, and ``error``, its squared
    distance as text, which has room for any integer."""
    def assign(batches):
        for rows, positions, members in _batches(batches, scale):
            entry, error = np.zeros(len(positions), np.int32), np.zeros(len(positions), object)
            for position in np.unique(positions):
                own = positions == position
                entry[own], error[own] = books.nearest(position, members[own])
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(entry), pa.array(list(map(str, error)))],
                                             names=[*rows.schema.names, "next", "error"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in parts.schema)
    return parts.mapInArrow(assign, f"{kinds}, next int, error string")


def _updated(members: DataFrame, books: Codebooks, scale: int) -> Codebooks:
    """Codebooks whose entries are the rounded-down means of their members.
    Owners send one sum for each component; entries without members stay."""
    def add(batches):
        sums, counts = {}, defaultdict(int)
        for rows, positions, parts in _batches(batches, scale):
            owners, where = np.unique(np.stack([positions, rows.column("entry").to_numpy()]), axis=1, return_inverse=True)
            for k, owner in enumerate(map(tuple, owners.T.tolist())):
                own = parts[where.ravel() == k]
                sums[owner] = [a + int(b) for a, b in zip(sums.get(owner, [0] * own.shape[1]), own.sum(0))]
                counts[owner] += len(own)
        out = []
        for (position, entry), totals in sums.items():
            out.append((position, entry, -1, 0, counts[position, entry]))
            for place, total in enumerate(totals):
                digit = 0
                while not -1 << 62 <= total < 1 << 62:
                    out.append((position, entry, place, digit, total & ((1 << _DIGIT) - 1)))
                    total, digit = total >> _DIGIT, digit + 1
                out.append((position, entry, place, digit, total))
        names = ["position", "entry", "place", "digit", "n"]
        kinds = [pa.int32()] * 4 + [pa.int64()]
        columns = list(zip(*out)) or [()] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=names)

    found = members.mapInArrow(add, "position int, entry int, place int, digit int, n long").groupBy(
        "position", "entry", "place", "digit").agg(F.sum(F.col("n").cast("decimal(38,0)")).alias("n")).collect()
    totals = defaultdict(int)
    for r in found:
        totals[r.position, r.entry, r.place] += int(r.n) << (_DIGIT * r.digit)
    return Codebooks([[tuple(totals[p, e, k] // totals[p, e, -1] for k in range(len(entry))) if (p, e, -1) in totals else entry
                       for e, entry in enumerate(book)] for p, book in enumerate(books.entries)])


class Homes:
    """Where members live: written tables whose files each hold the members of
    a few owners."""

    COLUMNS = "row long, position int, entry int, part array<double>"

    def __init__(self, vectors: DataFrame, salts: int):
        self.spark, self.folder, self.tables = vectors.sparkSession, new_work_dir(vectors.sparkSession, "members"), 0
        self.owner = ["position", "entry", F.pmod(F.xxhash64("row"), F.lit(salts))]

    def _written(self, writer, columns: str) -> DataFrame:
        self.tables += 1
        path = f"{self.folder}/{self.tables}"
        writer.parquet(path)
        return self.spark.read.schema(columns).parquet(path)

    def settle(self, members: DataFrame) -> DataFrame:
        """Sends members to their owners."""
        return self._written(members.select("row", "position", "entry", "part").repartition(*self.owner).write, self.COLUMNS)

    def move(self, assigned: DataFrame) -> DataFrame:
        """Members after a round: those whose ``next`` entry is their own stay
        in place, the others are sent to their new owners."""
        found = assigned.select("row", "position", F.col("next").alias("entry"), "part", (F.col("next") != F.col("entry")).alias("moves"))
        found = self._written(found.write.partitionBy("moves"), f"{self.COLUMNS}, moves boolean")
        return found.where("not moves").drop("moves").unionByName(self.settle(found.where("moves")))


def compress(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256) -> tuple:
    """Codes and codebooks of ``vectors`` (vec_id, embedding, label).

    The codes are vec_id, label, code (the entry of each part) and error (the
    squared distances of all parts, a decimal; null beyond 38 digits), one row
    for each row of ``vectors``.  Left out are vectors that are null or hold null
    or non-finite components.  Codebooks start as the parts of the vectors with
    the smallest ids (null ids last, equal ids by their components); there are
    fewer entries if there are fewer vectors.  Shorter vectors, and those that
    can't be cut evenly, are filled up with zeros.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = staged(vectors.where("embedding is not null").where(usable).select(
        "vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
        .withColumn("row", F.monotonically_increasing_id()), "vectors")
    n, longest = kept.agg(F.count("*"), F.max(F.size("embedding"))).first()
    width = max(1, -(-(longest or 0) // parts))
    filled = F.concat("embedding", F.array_repeat(F.lit(0.0), F.lit(width * parts) - F.size("embedding")))
    kept = kept.withColumn("embedding", filled)
    firsts = kept.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).select("embedding").collect()
    start = integers(np.array([r.embedding for r in firsts], float).reshape(len(firsts), parts, width), scale)
    books = Codebooks([[tuple(map(int, part)) for part in start[:, p]] for p in range(parts)])

    pieces = F.array(*[F.struct(F.lit(p).alias("position"), F.slice("embedding", p * width + 1, width).alias("part"))
                       for p in range(parts)])
    cut = kept.select("row", F.explode(pieces).alias("piece")).select("row", "piece.*")
    homes = Homes(vectors, salts=max(1, -(-n // MEMBERS)))
    members = homes.settle(_assign(cut, books, scale).withColumnRenamed("next", "entry"))
    for k in range(rounds):
        if k:
            members = homes.move(_assign(members, books, scale))
        books = _updated(members, books, scale)
    found = _assign(members, books, scale)
    codes = found.groupBy("row").agg(F.try_sum(F.col("error").cast("decimal(38,0)")).alias("error"),
                                     F.array_sort(F.collect_list(F.struct("position", "next")))["next"].alias("code"))
    return kept.join(codes, "row").select("vec_id", "label", "code", "error"), books
