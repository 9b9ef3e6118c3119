"""Language identification by prediction with partial matching.

For every language a tree of byte contexts up to three bytes long is counted
once and then frozen.  A byte costs the code length that the longest known
context gives it; a context that never saw the byte charges its escape
probability and passes on to the next shorter one.  A text belongs to the
language that codes it in the fewest bits.
"""

import re
import uuid

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from fleetscope.llm.tables import place

#: Longest context in bytes.
ORDER = 3
#: Documents of each language that the trees are counted on, about this many, drawn by their ids.
TRAINING_DOCS = 2000
#: Contexts of full length that are kept, by frequency; rarer ones use shorter contexts.
CONTEXTS = 16_000
#: Bytes scored at once.
CHUNK = 1 << 20

UNDETERMINED = "und"
_LETTERS = re.compile(r"[^\W\d_]+")


def has_letter(text: str) -> bool:
    """Whether a text has a Unicode letter.  The pattern also finds numerals
    like ``½``, which are none."""
    return any(c.isalpha() for found in _LETTERS.finditer(text) for c in found[0])


def context_counts(texts: DataFrame) -> DataFrame:
    """Times that each run of ``ORDER`` + 1 bytes occurs in each language:
    lang, gram, n.  Texts start after zero bytes.  ``texts`` has lang, text."""

    def count(batches):
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            texts = np.array([t.encode() for t in batch.column("text").to_pylist()], object)
            for lang in sorted(set(langs)):
                data = np.frombuffer(bytes(ORDER) + bytes(ORDER).join(texts[langs == lang]), np.uint8).astype(np.int64)
                grams, n = np.unique(_grams(data), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams)), pa.array(grams), pa.array(n)],
                                                 names=["lang", "gram", "n"])

    return (texts.mapInArrow(count, "lang string, gram long, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")))


def _grams(data: np.ndarray) -> np.ndarray:
    """Each byte with the ``ORDER`` bytes before it, as one number."""
    grams = data[ORDER:].copy()
    for back in range(1, ORDER + 1):
        grams |= data[ORDER - back:-back] << (8 * back)
    return grams


class ContextTrees:
    """Frozen trees of several languages.  ``nodes`` maps each three-byte
    context to its longest kept suffix; ``bits[node, byte]`` holds the code
    length of a byte there in every language."""

    def __init__(self, counts: dict):
        self.counts, self.key = counts, uuid.uuid4().hex
        self.langs = sorted(counts)
        contexts, n = self._frequent(counts)
        levels = [np.zeros(1, np.int64)] + [np.unique(contexts & ((1 << 8 * k) - 1)) for k in range(1, ORDER + 1)]
        starts = np.cumsum([0, *map(len, levels)])
        self.bits = np.empty((starts[-1], 256, len(self.langs)), np.float32)
        for column, lang in enumerate(self.langs):
            self._fill(column, *counts[lang], levels, starts)
        self.nodes = np.zeros(1 << 8 * ORDER, np.uint16 if starts[-1] < 1 << 16 else np.int32)
        for k in range(1, ORDER + 1):
            table = self.nodes.reshape(-1, 1 << 8 * k)
            table[:, levels[k]] = starts[k] + np.arange(len(levels[k]))

    def __reduce__(self):
        return rebuilt_trees, (self.key, self.counts)  # a few megabytes; the tables hold far more

    @staticmethod
    def _frequent(counts: dict) -> tuple:
        grams = np.concatenate([g for g, _ in counts.values()])
        contexts, where = np.unique(grams >> 8, return_inverse=True)
        n = np.bincount(where, np.concatenate([n for _, n in counts.values()]))
        kept = np.argsort(-n, kind="stable")[:CONTEXTS]
        return contexts[kept], n[kept]

    def _fill(self, column: int, grams: np.ndarray, n: np.ndarray, levels: list, starts: np.ndarray) -> None:
        shorter = np.full((1, 256), 8.0)  # below the empty context, all bytes are alike
        for k, contexts in enumerate(levels):
            seen = np.zeros((len(contexts), 256))
            own = (grams >> 8) & ((1 << 8 * k) - 1)
            at = np.minimum(np.searchsorted(contexts, own), len(contexts) - 1)
            known = contexts[at] == own
            np.add.at(seen, (at[known], grams[known] & 255), n[known])
            total, kinds = seen.sum(1, keepdims=True), (seen > 0).sum(1, keepdims=True)
            if k:
                parent = np.searchsorted(levels[k - 1], contexts & ((1 << 8 * (k - 1)) - 1))
                shorter = self.bits[starts[k - 1] + parent, :, column]
            whole = np.maximum(total + kinds, 1)
            escape = np.where(total > 0, -np.log2(np.maximum(kinds, 1) / whole), 0)
            with np.errstate(divide="ignore"):
                self.bits[starts[k]:starts[k + 1], :, column] = np.where(
                    seen > 0, -np.log2(seen / whole), escape + shorter)

    def code_lengths(self, texts: list) -> np.ndarray:
        """Bits of each whole text in each language."""
        out = np.zeros((len(texts), len(self.langs)))
        start = 0
        while start < len(texts):  # texts are coded in runs of about a chunk
            end, size = start, 0
            while end < len(texts) and (end == start or size + len(texts[end]) <= CHUNK):
                size += len(texts[end])
                end += 1
            run = texts[start:end]
            if size > CHUNK:
                tail = bytes(ORDER)
                for at in range(0, size, CHUNK):
                    part = tail + run[0][at:at + CHUNK]
                    out[start] += self._costs(part).sum(0, dtype=float)
                    tail = part[-ORDER:]
            elif size:
                costs = self._costs(bytes(ORDER) + bytes(ORDER).join(run))
                firsts = np.cumsum([0, *(len(t) + ORDER for t in run[:-1])])
                for k, (first, text) in enumerate(zip(firsts.tolist(), run)):
                    out[start + k] = costs[first:first + len(text)].sum(0, dtype=float)
            start = end
        return out

    def _costs(self, data: bytes) -> np.ndarray:
        b = np.frombuffer(data, np.uint8)
        context = b[:-ORDER].astype(np.int32) << 16 | b[1:-2].astype(np.int32) << 8 | b[2:-1]
        return self.bits.reshape(-1, len(self.langs))[self.nodes[context].astype(np.int32) << 8 | b[ORDER:]]


_last_trees = {}


def rebuilt_trees(key: str, counts: dict) -> ContextTrees:
    """Trees from their counts, built once in each Python worker."""
    if key not in _last_trees:
        _last_trees.clear()
        _last_trees[key] = ContextTrees(counts)
    return _last_trees[key]


def learn_trees(docs: DataFrame) -> ContextTrees:
    """Trees from labelled ``docs`` (doc_id, text, lang).  Rows without text or
    label teach nothing.  ``TRAINING_DOCS`` bounds what is read for each
    language, and so the counts that reach the driver."""
    rows = docs.where("lang is not null and length(text) > 0").select("doc_id", "lang", "text")
    sizes = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, TRAINING_DOCS / n)])
    sample = rows.where(place(F.coalesce("doc_id", F.lit(0))) < share[F.col("lang")])
    found = context_counts(sample.select("lang", "text")).toArrow().to_pandas()
    return ContextTrees({lang: (f["gram"].to_numpy(np.uint32).astype(np.int64), f["n"].to_numpy(float))
                         for lang, f in found.groupby("lang")}) if len(found) else None


def language(trees: ContextTrees):
    """Column function: lang_pred and score of a whole text.  The score is the
    share of its language in the probabilities that all give to the text.  A
    text without letters, and a null one, is ``und`` with score 0."""
    kind = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType())])

    @F.pandas_udf(kind)
    def identify(texts: pd.Series) -> pd.DataFrame:
        lettered = np.array([bool(t) and has_letter(t) for t in texts], bool)
        out = pd.DataFrame({"lang_pred": np.full(len(texts), UNDETERMINED, object), "score": np.zeros(len(texts))})
        if trees is not None and lettered.any():
            bits = trees.code_lengths([t.encode() for t in texts[lettered]])
            best = bits.argmin(1)
            more = np.minimum(bits - bits.min(1, keepdims=True), 1000)
            out.loc[lettered, "lang_pred"] = np.array(trees.langs, object)[best]
            out.loc[lettered, "score"] = 1 / np.exp2(-more).sum(1)
        return out

    return identify


def identify_languages(docs: DataFrame, training: Column) -> DataFrame:
    """``docs`` (doc_id, text, lang) with the language of each whole text:
    doc_id, lang_pred, score.  Only rows for which ``training`` holds are
    learned from.  Without any labelled text all are ``und``.  Repeated rows get
    the same result each, languages that code a text in equally few bits yield
    the first by name, and an empty table gives no rows."""
    trees = learn_trees(docs.where(training))
    return docs.select("doc_id", language(trees)(F.col("text").cast("string")).alias("found")).select("doc_id", "found.*")
