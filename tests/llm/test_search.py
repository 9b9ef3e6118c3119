"""Pruned vector search against all inner products."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetscope.llm import queries, vector_search


def plain_nearest(rows, k):
    whole = {i: np.floor(256 * np.array(v, float)).astype(int) for i, v in rows
             if v is not None and None not in v and np.isfinite(np.array(v, float)).all()}
    out = []
    for q in (i for i in whole if i % 50 == 0):
        n = {i: len(v) for i, v in whole.items()}
        best = sorted((-int(whole[q][:n[i]] @ v[:n[q]]), i) for i, v in whole.items() if i != q)[:k]
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    return sorted(out)


@pytest.mark.parametrize("sizes", [(8192, 512, 24), (60, 16, 2)])
def test_job_equals_brute_force(spark, data_dir, monkeypatch, sizes):
    for name, size in zip(("RANGE", "BLOCK", "QUERY_RANGES"), sizes):
        monkeypatch.setattr(vector_search, name, size)
    tables = f"{data_dir}/sf0.01"
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{tables}/embeddings.parquet").collect()]
    assert sorted(map(tuple, queries.nearest_vectors(spark, tables).collect())) == plain_nearest(rows, 5)


def test_odd_vectors(spark):
    rows = [(0, [1.0, 2.0]), (1, None), (2, [1.0, None]), (3, [float("nan"), 1.0]), (4, [float("inf"), 1.0]),
            (50, [-1.0]), (51, []), (52, [1.0, 2.0]), (53, [1.0, 2.0]), (54, [1000.0, -1000.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = vector_search.nearest(vectors, F.col("vec_id") % 50 == 0, 5)
    assert sorted(map(tuple, found.collect())) == plain_nearest(rows, 5)
    assert vector_search.nearest(vectors.where("vec_id = 0"), F.lit(True), 5).count() == 0
    assert vector_search.nearest(vectors.where("false"), F.lit(True), 5).count() == 0
