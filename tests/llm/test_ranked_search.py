"""Ranked search against a score of every document for every query."""

import math
import re
from collections import Counter

import pytest

from fleetscope.llm import queries, ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs, items, k):
    docs = [(i, Counter(plain_terms(t))) for i, t in docs]
    docs = [(i, c, sum(c.values())) for i, c in docs if c]
    n, length = len(docs), sum(size for _, _, size in docs)
    df = Counter(t for _, c, _ in docs for t in c)
    asked = {}
    for i, text in items:
        asked.setdefault(i, set()).update(plain_terms(text))
    out = []
    for i, own in asked.items():
        found = []
        for d, c, size in docs:
            m = 50 + 50 * size * n // length
            s = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 20 * m))
                    for t in own if t in c)
            if s > 0:
                found.append((-s, d is None, d or 0, d))
        out += [(i, rank, d, -s) for rank, (s, _, _, d) in enumerate(sorted(found, key=lambda x: x[:3])[:k], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("sizes", [{}, {"SHARD": 100, "STEP": 16, "BLOCK_TERMS": 300}, {"SHORT": 1}, {"SHORT": 0, "STEP": 50}])
def test_job_equals_brute_force(spark, data_dir, monkeypatch, sizes):
    for name, size in sizes.items():
        monkeypatch.setattr(ranked_search, name, size)
    tables = f"{data_dir}/sf0.001"
    docs, items = ([tuple(r) for r in spark.read.parquet(f"{tables}/{name}.parquet").select(key, "text").collect()]
                   for name, key in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert sorted(map(tuple, queries.ranked_documents(spark, tables).collect()), key=str) == plain_search(docs, items, 50)


def test_odd_rows(spark, odd_docs, no_docs):
    items = [(1, "the CAT 日本語の文章 x"), (1, "the CAT 日本語の文章 x"), (2, None), (3, "..."), (None, "word id"), (4, "long"), (5, "absent")]
    asked = spark.createDataFrame(items, "item_id long, text string")
    docs = [(r.doc_id, r.text) for r in odd_docs.collect()]
    assert sorted(map(tuple, ranked_search.search(odd_docs, asked, 3).collect()), key=str) == plain_search(docs, items, 3)
    assert ranked_search.search(no_docs, asked).count() == 0
    assert ranked_search.search(odd_docs, asked.where("false")).count() == 0
    assert ranked_search.search(odd_docs, asked).columns == ["item_id", "rank", "doc_id", "score"]


def test_long_lists_are_skipped():
    """Documents that only hold the common term can't reach the best scores."""
    import numpy as np

    common, rare = np.arange(10000), np.arange(0, 10000, 1000)
    read = []

    class Counting(ranked_search.Shard):
        def list(self, term):
            docs, scores = super().list(term)
            read.append(len(docs))
            return docs, scores

    shard = Counting(np.repeat([0, 1], [10000, 10]), np.concatenate([common, rare]),
                     np.repeat([1, 500], [10000, 10]), 10000, 2)
    docs, scores = shard.search(np.array([0, 1]), 5, least=501)
    assert sorted(docs.tolist()) == rare.tolist() and set(scores.tolist()) == {501}
    assert read == [10000, 10]
