"""Vector codes against plain Lloyd rounds on Python integers."""

import hashlib
import math
from fractions import Fraction

import pytest

from fleetscope.llm import queries, vector_codebooks


def plain_codes(rows, parts=16, entries=64, rounds=2):
    kept = [(i, [math.floor(Fraction(x) * 256) for x in v]) for i, v in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    width = max(1, -(-max((len(v) for _, v in kept), default=0) // parts))
    kept = [(i, v + [0] * (parts * width - len(v))) for i, v in kept]
    firsts = sorted(kept, key=lambda r: (r[0] is None, r[0] or 0, r[1]))[:entries]
    books = [[tuple(v[p * width:(p + 1) * width]) for _, v in firsts] for p in range(parts)]

    def assign():
        out = []
        for _, v in kept:
            out.append([min((sum((a - b) ** 2 for a, b in zip(v[p * width:(p + 1) * width], e)), k)
                            for k, e in enumerate(books[p])) for p in range(parts)])
        return out

    for _ in range(rounds):
        found = assign()
        for p in range(parts):
            for k in range(len(books[p])):
                own = [v[p * width:(p + 1) * width] for (_, v), f in zip(kept, found) if f[p][1] == k]
                if own:
                    books[p][k] = tuple(sum(c) // len(own) for c in zip(*own))
    text = ",".join(str(x) for book in books for e in book for x in e)
    return sorted(((i, [f[1] for f in fs], sum(f[0] for f in fs)) for (i, _), fs in zip(kept, assign())), key=str), text


@pytest.mark.parametrize("members", [4096, 20])
def test_job_equals_plain_rounds(spark, data_dir, monkeypatch, members):
    monkeypatch.setattr(vector_codebooks, "MEMBERS", members)
    table = spark.read.parquet(f"{data_dir}/sf0.001/embeddings.parquet")
    rows = [(r.vec_id, r.embedding, r.label) for r in table.collect()]
    expected, text = plain_codes([r[:2] for r in rows])
    label = {r[0]: r[2] for r in rows}
    whole = {}
    for i, _, error in expected:
        whole[label[i]] = whole.get(label[i], 0) + error
    digest = hashlib.sha256(text.encode()).hexdigest()
    expected = sorted((i, "".join(f"{k:02x}" for k in code), error, whole[label[i]], digest) for i, code, error in expected)
    assert sorted(map(tuple, queries.vector_codes(spark, f"{data_dir}/sf0.001").collect())) == expected


def test_odd_vectors(spark):
    rows = [(3, [0.5, -0.25, 3.0]), (1, None), (2, [1.0, None]), (4, [float("nan")]), (5, [float("-inf")]), (6, []),
            (7, [1e30, -3e38, 5.0]), (7, [1e30, -3e38, 5.0]), (8, [1e7, 1.0, 2.0]), (None, [0.1, 0.2, 0.3]), (9, [-0.001])]
    vectors = spark.createDataFrame([(*r, None) for r in rows], "vec_id long, embedding array<double>, label int")
    codes, books = vector_codebooks.compress(vectors, parts=2, entries=3)
    expected, text = plain_codes(rows, parts=2, entries=3)
    got = sorted(((r.vec_id, r.code, None if r.error is None else int(r.error)) for r in codes.collect()), key=str)
    assert got == sorted(((i, c, e if e < 10 ** 38 else None) for i, c, e in expected), key=str)
    assert books.text() == text
    none, books = vector_codebooks.compress(vectors.where("false"))
    assert none.count() == 0 and books.text() == ""
