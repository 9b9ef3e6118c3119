"""Fingerprints against a plain version, and how they follow edits."""

import random

from pyspark.sql import functions as F

from fleetscope.llm.order_minhash import fingerprint_text, likeness, with_fingerprint


def test_fingerprint_equals_plain_selection(spark):
    """The same runs, places and slots, chosen by sorting in plain Python."""
    text = "a b c a b c a b d e f g a b c"
    words, mask = text.split(), (1 << 27) - 1
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    sql = spark.createDataFrame([(i, *r) for i, r in enumerate(runs)], "i int, a string, b string, c string")
    high = (1 << 63) - 1 - mask
    places = {r.i: r.h & high for r in sql.select("i", F.xxhash64("a", "b", "c").alias("h")).collect()}
    seen, again = {}, []
    for i, run in enumerate(runs):
        number = seen[run] = seen.get(run, -1) + 1
        if number:
            again.append((i, places[i], number))
    moved = spark.createDataFrame(again, "i int, place long, number int")
    places.update({r.i: r.h & high for r in moved.select("i", F.xxhash64("place", "number").alias("h")).collect()})
    ordered = sorted((place | i, i) for i, place in places.items())
    pairs = []
    for k in range(64):
        at = sum(p < k * ((1 << 63) // 64) for p, _ in ordered)
        pairs.append([places[i] for i in sorted(ordered[(at + j) % len(ordered)][1] for j in range(2))])
    expected = [r.h for r in spark.createDataFrame(list(enumerate(pairs)), "k int, p array<long>")
                .select("k", F.pmod(F.hash("p"), F.lit(1 << 16)).alias("h")).orderBy("k").collect()]
    assert with_fingerprint(spark.createDataFrame([(text,)], "text string")).first().fingerprint == expected


def test_likeness_follows_edits(spark):
    rnd = random.Random(5)
    words = [f"w{rnd.randrange(3000)}" for _ in range(2000)]
    swapped = words[1000:] + words[:1000]
    shuffled = sorted(words)
    texts = [words, words[:1900] + words[:100], words[:1000] + [f"v{i}" for i in range(1000)], swapped, shuffled]
    rows = with_fingerprint(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "i int, text string"))
    first = rows.where("i = 0").select(F.col("fingerprint").alias("f"))
    near = {r.i: r.near for r in rows.crossJoin(first).select("i", likeness(F.col("fingerprint"), F.col("f")).alias("near")).collect()}
    assert near[0] == 1 and near[1] > 0.7 > near[2] > 0.05 and near[4] < 0.05
    assert near[3] < 0.85  # moved text keeps its runs but not their order


def test_odd_texts(spark, odd_docs, no_docs):
    rows = with_fingerprint(odd_docs.withColumn("fingerprint", F.lit("old"))).select(
        "*", fingerprint_text(F.col("fingerprint")).alias("digits")).collect()
    assert len(rows) == odd_docs.count() and all(len(r.digits) == 256 for r in rows)
    by_text = {}
    for r in rows:
        assert by_text.setdefault((r.text or "").strip(" "), r.digits) == r.digits
    assert by_text[""] == "0" * 256
    assert len(set(by_text.values())) == len(by_text)
    assert with_fingerprint(no_docs).count() == 0
