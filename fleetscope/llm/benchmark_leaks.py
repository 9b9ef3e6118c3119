"""Test items that leaked into a corpus, found by pigeonhole edit matching.

An item counts as leaked where a passage of a document turns into it by a
number of word edits within its error budget.  Cut into one piece more than
the budget, such an item has at least one piece that the passage holds
unchanged.  Exact hits of pieces therefore name every candidate, and Myers'
bit-parallel distance decides.  Short items have no budget and are one piece.
"""

import re
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

#: Share of an item's words that may be inserted, left out or replaced.
ERROR_SHARE = 0.15
#: Words of a piece that are looked up first; only whole items may be shorter.
PROBE = 3
#: Items of fewer words must occur unchanged.
EXACT_BELOW = 8
#: Characters of items that one pass over the corpus looks for.
BLOCK_CHARS = 16_000_000

LEAKS = ArrayType(StructType([StructField("item_id", LongType()), StructField("distance", IntegerType()),
                              StructField("end_word", IntegerType())]))
_GAP = re.compile(r"[\W_]+")
#: Letters of scripts without spaces: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u312f\u31a0-\u31ff\u3400-\u4dbf"
                       "\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]")


def words(text: str) -> list:
    """Lower-cased words without punctuation.  In scripts without spaces each
    letter is a word."""
    text = text.lower()
    if not text.isascii():
        text = _UNSPACED.sub(r" \g<0> ", text)
    return _GAP.sub(" ", text).split()


def myers(item: list, passage: list) -> tuple:
    """The least number of word edits between ``item`` and any part of
    ``passage``, and where the first such part ends.  One integer holds a bit
    for each word of the item."""
    masks = defaultdict(int)
    for k, word in enumerate(item):
        masks[word] |= 1 << k
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, distance = full, 0, len(item)
    best = (distance, 0)
    for k, word in enumerate(passage, 1):
        match = masks.get(word, 0)
        flat = (((match & up) + up) ^ up) | match | down
        rise, fall = down | (full & ~(flat | up)), up & flat
        distance += bool(rise & top) - bool(fall & top)
        rise, fall = (rise << 1) & full, (fall << 1) & full
        up, down = fall | (full & ~(flat | rise)), rise & flat
        best = min(best, (distance, k))
    return best


class LeakFinder:
    """Finds a bounded block of items, given as (item_id, text) pairs."""

    def __init__(self, items: list):
        self.items = [(i, w, int(len(w) * ERROR_SHARE) if len(w) >= EXACT_BELOW else 0)
                      for i, w in ((i, words(t or "")) for i, t in items) if w]
        self.pieces = defaultdict(list)  # first words of a piece -> item, place of the piece in it
        for k, (_, item, budget) in enumerate(self.items):
            cuts = np.linspace(0, len(item), budget + 2).astype(int).tolist()
            for a, b in zip(cuts, cuts[1:]):
                self.pieces[tuple(item[a:a + PROBE])].append((k, a, b))
        self.short = sorted({len(piece) for piece in self.pieces if len(piece) < PROBE})
        self.seen = None

    def _probes(self, hashes: np.ndarray) -> np.ndarray:
        mixed = hashes[:-2] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:-1]
        mixed = mixed * np.uint64(0xC2B2AE3D27D4EB4F) + hashes[2:]
        return (mixed * np.uint64(0x165667B19E3779F9)) >> np.uint64(40)

    def _hashes(self, text_words: list) -> np.ndarray:
        return np.fromiter(map(hash, text_words), np.int64, len(text_words)).view(np.uint64)

    def leaks(self, text: str) -> list:
        """Each leaked item once: its id, the fewest edits, and the number of
        words up to the end of that passage."""
        doc = words(text) if text else []
        if self.seen is None:  # hashes of words hold within one process only
            self.seen = np.zeros(1 << 24, bool)
            for piece in self.pieces:
                self.seen[self._probes(self._hashes(piece))] = True
        near = defaultdict(set)
        if len(doc) >= PROBE:
            for at in np.flatnonzero(self.seen[self._probes(self._hashes(doc))]).tolist():
                for k, a, b in self.pieces.get(tuple(doc[at:at + PROBE]), ()):
                    if doc[at:at + b - a] == self.items[k][1][a:b]:
                        near[k].add(at - a)
        for size in self.short:
            for at, piece in enumerate(zip(*(doc[j:] for j in range(size)))):
                for k, _, _ in self.pieces.get(piece, ()):
                    near[k].add(at)
        found = []
        for k, starts in near.items():
            item_id, item, budget = self.items[k]
            if not budget:  # the one piece is the whole item
                found.append({"item_id": item_id, "distance": 0, "end_word": min(starts) + len(item)})
                continue
            spans = []
            for start in sorted(starts):
                low, high = max(0, start - budget), start + len(item) + budget
                if spans and low <= spans[-1][1]:
                    spans[-1][1] = high
                else:
                    spans.append([low, high])
            distance, end = min((d, low + e) for low, high in spans for d, e in [myers(item, doc[low:high])])
            if distance <= budget:
                found.append({"item_id": item_id, "distance": distance, "end_word": end})
        return found


def _item_blocks(items: DataFrame, least_words: int):
    """Items of ``least_words`` or more as lists of (item_id, text) of bounded
    size, whatever their number."""
    block, size = [], 0
    for row in items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).toLocalIterator():
        if len(words(row[1] or "")) < least_words:
            continue
        block.append((row[0], row[1]))
        size += len(row[1] or "")
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def leak_search(finder: LeakFinder):
    """Column function: the leaked items of a whole text."""

    @F.pandas_udf(LEAKS)
    def search(texts: pd.Series) -> pd.Series:
        return pd.Series([finder.leaks(t) for t in texts], dtype=object)

    return search


def with_leaks(docs: DataFrame, items: DataFrame, column: str = "leaks", least_words: int = 1) -> DataFrame:
    """``docs`` with an array of leaked items: item_id, distance (word edits)
    and end_word.  All other columns and rows stay as they are.

    Items without words, null ones included, never match; null texts hold no
    items.  Large item tables are searched in blocks.
    """
    found = []
    for block in _item_blocks(items, least_words):
        found.append(leak_search(LeakFinder(block))(F.col("text").cast("string")))
    return docs.withColumn(column, F.concat(*found) if found else F.array().cast(LEAKS))


def leaked_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row for each document and item found in it: doc_id, item_id,
    distance, end_word."""
    return (with_leaks(docs.select("doc_id", "text"), items, "leaks")
            .select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*"))


def without_leaks(docs: DataFrame, items: DataFrame, least_words: int = 1) -> DataFrame:
    """The documents that hold no test item of ``least_words`` or more, with
    their own columns.  Items like "yes" occur in most documents and give no
    test away."""
    flag = "leaks" + "_" * max(map(len, docs.columns), default=0)
    return with_leaks(docs, items, flag, least_words).where(F.size(flag) == 0).drop(flag)
