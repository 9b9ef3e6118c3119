"""Text fingerprints that follow the edit distance, by Order MinHash.

A text is read as runs of neighbouring words.  Each run is numbered by how
often it has come up before, so that repeats count, and gets a random place on
a circle.  From each of many even marks on the circle the next few runs are
taken and put back into their order in the text; the hash of that sequence is
one slot of the fingerprint.  Two texts share a slot if they hold the same runs
in the same order, so moving text counts as an edit and not only changing it.

Each text is handled within its own row, by SQL functions over arrays.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

#: Words in a run, runs in the sequence of a slot, and slots of a fingerprint.
WORDS, RUNS, SLOTS = 3, 2, 64
#: Strings without a space that have more bytes are read character by character.
LONGEST_WORD = 48
#: A run's place on the circle and its position in the text share one number.
_IN_TEXT = (1 << 27) - 1
_PLACE = (1 << 63) - 1 - _IN_TEXT
_SLOT_VALUES = 1 << 16


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` read or computed once in each row."""
    return F.transform(F.array(value), body)[0]


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text.cast("string"), F.lit("")), " "), "")


def _short_words(words: Column) -> Column:
    """Scripts without spaces, and data, would else be a single word."""
    cut = F.flatten(F.transform(words, lambda w: F.when(F.octet_length(w) <= LONGEST_WORD, F.array(w))
                                .otherwise(F.array_remove(F.split(w, ""), ""))))
    return F.when(F.exists(words, lambda w: F.octet_length(w) > LONGEST_WORD), cut).otherwise(words)


def _runs(words: Column, length: int) -> Column:
    """The place of each run; a text with fewer words is one run."""
    last = F.greatest(F.size(words) - length, F.lit(0))
    found = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(
        *[F.get(words, i + k) for k in range(length)]).bitwiseAND(F.lit(_PLACE)).bitwiseOR(i))
    return F.when(F.size(words) > 0, found).otherwise(F.array().cast("array<bigint>"))


def _steps(places: Column) -> Column:
    """Falling powers of two, the highest within the number of places."""
    highest = F.floor(F.log2(F.greatest(F.size(places), F.lit(1)).cast("double"))).cast("int")
    return F.transform(F.sequence(highest, F.lit(0)), lambda b: F.call_function("shiftleft", F.lit(1), b))


def _below(places: Column, mark: Column, steps: Column) -> Column:
    """How many of the sorted ``places`` lie below ``mark``, by binary search."""
    return F.aggregate(steps, F.lit(0), lambda n, step: F.when(F.get(places, n + step - 1) < mark, n + step).otherwise(n))


def _numbered(places: Column, steps: Column) -> Column:
    """Sorted places, where each repeat of a run moves to one of its own."""
    def moved(x: Column, i: Column) -> Column:
        run = x.bitwiseAND(F.lit(_PLACE))
        number = i - _below(places, run, steps)
        return F.xxhash64(run, number).bitwiseAND(F.lit(_PLACE)).bitwiseOR(x.bitwiseAND(F.lit(_IN_TEXT)))

    return F.transform(places, lambda x, i: F.when(
        F.get(places, i - 1) >= x.bitwiseAND(F.lit(_PLACE)), moved(x, i)).otherwise(x))


def _slots(places: Column, steps: Column, runs: int, slots: int) -> Column:
    def slot(at: Column) -> Column:
        found = [F.get(places, (at + k) % F.size(places)) for k in range(runs)]
        in_text = F.array_sort(F.array(*[F.struct(x.bitwiseAND(F.lit(_IN_TEXT)).alias("at"),
                                                  x.bitwiseAND(F.lit(_PLACE)).alias("run")) for x in found]))
        return F.pmod(F.hash(in_text["run"]), F.lit(_SLOT_VALUES))

    marks = F.array(*[F.lit(k * ((1 << 63) // slots)) for k in range(slots)])
    return F.when(F.size(places) > 0, F.transform(F.transform(marks, lambda mark: _below(places, mark, steps)), slot)
                  ).otherwise(F.array_repeat(F.lit(0), slots))


def with_fingerprint(docs: DataFrame, text: str = "text", column: str = "fingerprint", words: int = WORDS,
                     runs: int = RUNS, slots: int = SLOTS) -> DataFrame:
    """``docs`` with the fingerprint of each whole ``text`` in ``column``: an
    array of ``slots`` numbers.

    All rows and other columns stay; repeated rows get the same fingerprint, an
    empty table none.  A text with fewer than ``words`` words is a single run.
    Texts without any word, null and blank ones, share the fingerprint of zeros.
    A column that is called ``column`` already is replaced.
    """
    w = "w" + "_" * max(map(len, docs.columns))
    kept = [F.col(f"`{n}`") for n in docs.columns if n != column]
    docs = docs.select(*kept, _words(F.col(f"`{text}`")).alias(w))
    docs = docs.select(*kept, _let(_short_words(F.col(w)), lambda x: _runs(x, words)).alias(w))
    docs = docs.select(*kept, F.sort_array(w).alias(w))
    docs = docs.select(*kept, _let(F.col(w), lambda p: _let(_steps(p), lambda s: _numbered(p, s))).alias(w))
    docs = docs.select(*kept, F.sort_array(w).alias(w))
    return docs.select(*kept, _let(F.col(w), lambda p: _let(_steps(p), lambda s: _slots(p, s, runs, slots))).alias(column))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal slots of two fingerprints, from 0 to 1."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / F.size(a)


def fingerprint_text(fingerprint: Column) -> Column:
    """A fingerprint as text: four hexadecimal digits for each slot."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.lower(F.hex(x)), 4, "0")), "")
