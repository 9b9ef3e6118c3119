"""Fingerprints and groups against brute force."""

import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from fleetscope.llm.components import components
from fleetscope.llm.fingerprints import close_pairs, near_duplicates, one_of_each_group
from tests.llm.conftest import ODD_TEXTS


def plain_fingerprint(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_groups(bits, radius):
    """Smallest value that links reach from each value."""
    root = {b: b for b in bits}

    def top(b):
        while root[b] != b:
            b = root[b]
        return b
    for a in bits:
        for b in bits:
            if (a ^ b).bit_count() <= radius:
                low, high = sorted((top(a), top(b)))
                root[high] = low
    return {b: top(b) for b in bits}


def test_fingerprints_of_odd_texts(odd_docs):
    texts = dict(enumerate(ODD_TEXTS)) | {None: "no id here", -5: None}
    rows = near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    for r in rows:
        assert r.bits % 2 ** 64 == plain_fingerprint(texts[r.doc_id])
    groups = {r.doc_id: r.component_id for r in rows}
    assert groups[0] == groups[1] == groups[2] == groups[-5] == -5  # no words: fingerprint zero
    assert groups[5] == groups[6] == 5


def test_links_join_all_close_fingerprints(spark):
    random = np.random.default_rng(1)
    bits = {0, 2 ** 64 - 1}
    for centre in random.integers(0, 2 ** 63, 30).tolist():
        for _ in range(20):  # chains whose ends are far apart
            centre ^= 1 << int(random.integers(64)) | 1 << int(random.integers(64))
            bits.add(centre)
    centre = 12345
    bits |= {centre ^ 1 << a ^ 1 << b for a in range(64) for b in range(a)}
    signed = [b - 2 ** 64 if b >> 63 else b for b in bits]
    pairs = close_pairs(spark.createDataFrame([(b,) for b in signed], "bits long"), 2)
    assert all((r.a % 2 ** 64 ^ r.b % 2 ** 64).bit_count() <= 64 for r in pairs.collect())
    found = {r.node % 2 ** 64: r.root % 2 ** 64 for r in components(pairs).collect()}
    want = plain_groups(bits, 2)
    partition = {}
    for b in bits:
        assert partition.setdefault(found.get(b, b), want[b]) == want[b]
    assert len(partition) == len(set(want.values()))


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(100, 160)] + [(7, k) for k in range(500, 900)] + [(3, 3)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 100 for k in range(101, 161)} | {k: 7 for k in range(500, 900)}


def test_one_document_of_each_group_stays(odd_docs, no_docs):
    kept = one_of_each_group(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(x for x in ids if x is not None) == sorted({-5, *range(3, len(ODD_TEXTS))} - {6}) and None in ids
    assert one_of_each_group(no_docs).count() == near_duplicates(no_docs).count() == 0
    assert near_duplicates(odd_docs.withColumn("text", F.lit(None))).select("component_id").distinct().count() == 1
