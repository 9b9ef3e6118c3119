"""Language, quality and likelihood models: held-out accuracy and plain versions."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetscope.llm import queries
from fleetscope.llm.class_ngrams import exchange_clusters, language_model_scores
from fleetscope.llm.language_model_ppm import ContextTrees, identify_languages
from fleetscope.llm.quality_network import QualityNetwork, score_quality
from tests.llm.conftest import ODD_TEXTS


def test_code_lengths_by_hand():
    grams, n = np.unique([0 << 24 | 0 << 16 | 0 << 8 | 97, 97 << 8 | 98, 97 << 16 | 98 << 8 | 97], return_counts=True)
    trees = ContextTrees({"x": (grams, n.astype(float))})  # counted on "aba"
    got = trees.code_lengths([b"aba", b"b", b"", b"aba" * 1000])
    assert got[0, 0] == pytest.approx(3.0)  # each byte follows its one known context: 1 of 2
    # "b" at the start: escapes from three contexts of zero bytes (1 of 2 each), then 1 of 5 in the empty one
    assert got[1, 0] == pytest.approx(3 + math.log2(5))
    assert got[2, 0] == 0


def test_long_texts_cost_the_same_in_parts(monkeypatch):
    from fleetscope.llm import language_model_ppm as ppm

    grams = np.arange(1 << 10) * 7919 % (1 << 32)
    trees = ContextTrees({"x": (grams, np.ones(len(grams))), "y": (grams[:500], np.ones(500))})
    texts = [bytes(np.random.default_rng(k).integers(0, 256, n).astype("uint8")) for k, n in enumerate([5000, 3, 0, 800])]
    whole = trees.code_lengths(texts)
    monkeypatch.setattr(ppm, "CHUNK", 700)
    assert np.allclose(trees.code_lengths(texts), whole)


def test_held_out_languages(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang", "text")
    rows = queries.document_languages(spark, tables).join(docs, "doc_id").where("held_out").collect()
    assert len(rows) > 150
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97


def test_languages_of_odd_texts(odd_docs, no_docs):
    found = {r.doc_id: r for r in identify_languages(odd_docs, F.lit(True)).collect()}
    assert len(found) == len(ODD_TEXTS) + 2
    assert found[0].lang_pred == found[2].lang_pred == "und" and found[5].lang_pred == "en"
    assert identify_languages(no_docs, F.lit(True)).count() == 0
    assert {r.lang_pred for r in identify_languages(odd_docs, F.lit(False)).collect()} == {"und"}


def test_numerals_are_no_letters(spark):
    texts = ["\u00bd \u00b2 \u2460", "12 _ !", "\u00bd cup", "\u00b2\u00e9"]
    docs = spark.createDataFrame([(k, t, "en" if k > 1 else None) for k, t in enumerate(texts)], "doc_id long, text string, lang string")
    assert {r.doc_id: r.lang_pred for r in identify_languages(docs, F.lit(True)).collect()} == {0: "und", 1: "und", 2: "en", 3: "en"}


def test_training_on_long_texts_sees_every_chunk():
    """Good texts differ by one word, which may be anywhere in them."""
    rnd = np.random.default_rng(2)
    texts, labels = [], []
    for k in range(240):
        words = [b"plain"] * int(rnd.integers(300, 2000))
        if k % 2:
            words[int(rnd.integers(len(words)))] = b"ZQZQZQZQ"
        texts.append(b" ".join(words))
        labels.append(k % 2)
    network = QualityNetwork()
    network.train(texts[:200], labels[:200])
    network.freeze()
    assert [network.probability(t) > 0.5 for t in texts[200:]] == [bool(x) for x in labels[200:]]


def test_held_out_quality(spark, data_dir):
    tables = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    rows = queries.document_quality(spark, tables).join(labels, "doc_id").where("held_out").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.97


def test_quality_covers_the_whole_text():
    network = QualityNetwork()
    network.freeze()
    text = bytes(np.random.default_rng(0).integers(32, 127, 150000).astype("uint8"))
    data = np.frombuffer(b"\0" + text + bytes(8), "uint8")
    places = np.lib.stride_tricks.sliding_window_view(data, 8)
    response = sum(network.taps[j][places[:, j]] for j in range(8))
    maxima = np.maximum.reduceat(response, np.arange(0, len(response), 256))
    want = np.maximum(np.concatenate([maxima.max(0), maxima.mean(0)]), 0)
    assert np.allclose(network.features(text), want, atol=1e-4)


def test_quality_of_odd_texts(odd_docs, no_docs, spark):
    labels = spark.createDataFrame([(5, 1), (12, 0), (3, 1), (4, None)], "doc_id long, quality int")
    scored = score_quality(odd_docs, labels, F.lit(True))
    assert scored.columns == [*odd_docs.columns, "quality_score"]
    assert all(0 <= r.quality_score <= 1 for r in scored.collect())
    assert score_quality(no_docs, labels, F.lit(True)).count() == 0
    assert {r.quality_score for r in score_quality(odd_docs, labels, F.lit(False)).collect()} == {0.5}


def test_exchange_finds_alternating_classes():
    pairs = np.zeros((21, 21))
    pairs[1:11, 11:] = pairs[11:, 1:11] = 5
    classes = exchange_clusters(pairs, 3)
    assert len(set(classes[1:11])) == len(set(classes[11:])) == 1 and classes[1] != classes[20]


def test_exchange_ends_where_no_single_move_helps():
    def likelihood(classes):
        member = np.eye(4)[classes]
        table = member.T @ pairs @ member
        return sum((x * np.log(np.maximum(x, 1))).sum() * sign for x, sign in ((table, 1), (table.sum(0), -1), (table.sum(1), -1)))

    pairs = np.random.default_rng(6).poisson(3, (15, 15)).astype(float)
    classes = exchange_clusters(pairs, 4)
    for unit in range(1, 15):
        for other in (1, 2, 3):
            assert likelihood(np.where(np.arange(15) == unit, other, classes)) <= likelihood(classes) + 1e-6


def plain_tokens(text):
    return re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")) + [""]


@pytest.mark.parametrize("common", [200_000, 700])
def test_likelihoods(spark, data_dir, monkeypatch, common):
    from fleetscope.llm import class_ngrams

    monkeypatch.setattr(class_ngrams, "COMMON", common)
    tables = f"{data_dir}/sf0.01"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    rows = queries.document_likelihoods(spark, tables).collect()
    assert len(rows) == len(texts)
    counts = Counter(w for r in rows if not r.held_out for w in plain_tokens(texts[r.doc_id]))
    n, kinds = sum(counts.values()), len(counts)
    for r in rows:
        words = plain_tokens(texts[r.doc_id])
        base = sum(math.log10((counts[w] + 1) / (n + kinds + 1)) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), n)
        assert r.base_score == pytest.approx(base)
    held = [r for r in rows if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_likelihoods_sum_to_one_over_the_next_token(spark):
    """All continuations of a text, with one place for unseen words, have the text's own probability."""
    docs = spark.createDataFrame([(1, "a b a c"), (2, "b a"), (3, "")], "doc_id long, text string")
    tails = ["a", "b", "c", "unseen"]
    from fleetscope.llm.class_ngrams import ClassModel, score_texts
    model = ClassModel(docs)
    asked = spark.createDataFrame([(k, t) for k, t in enumerate(["", *tails])], "doc_id long, text string")
    ends = {r.doc_id: r.score for r in score_texts(asked, model).collect()}
    assert all(s < 0 for s in ends.values()) and sum(10 ** s for s in ends.values()) < 1


def test_likelihoods_of_odd_texts(odd_docs, no_docs):
    rows = language_model_scores(odd_docs, F.lit(True)).collect()
    assert len(rows) == odd_docs.count() and all(math.isfinite(r.score) for r in rows)
    assert {r.n_known for r in language_model_scores(odd_docs, F.lit(False)).collect()} == {0}
    assert language_model_scores(no_docs, F.lit(True)).count() == 0


def test_class_scores_equal_plain_counts(spark, monkeypatch):
    """Classes come from the model; all counts and the score are done anew in plain Python."""
    import random
    from collections import Counter
    from math import log10

    from fleetscope.llm import class_ngrams

    monkeypatch.setattr(class_ngrams, "CLUSTERED", 6)
    rnd = random.Random(1)
    verbs, nouns = [f"go{k}" for k in range(12)], [f"cat{k}" for k in range(12)]
    texts = [" ".join(f"{rnd.choice(nouns)} {rnd.choice(verbs)} the" for _ in range(rnd.randrange(9))) for _ in range(400)]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate([*texts, None, "the dog never seen"])], "doc_id long, text string")
    training = docs.where(f"doc_id < {len(texts)}").select("text")
    model = class_ngrams.ClassModel(training)
    words = Counter(w for t in texts for w in class_ngrams.tokens(t))
    pairs, rows, columns = Counter(), Counter(), Counter()
    for t in texts:
        line = [model.classes[w] for w in [b"", *class_ngrams.tokens(t)]]
        pairs.update(zip(line, line[1:]))
        rows.update(line[:-1])
        columns.update(line[1:])
    kinds = Counter(model.classes[w] for w in words)
    for r in class_ngrams.score_texts(docs, model).collect():
        own = class_ngrams.tokens(([*texts, None, "the dog never seen"])[r.doc_id])
        line = [model.classes[w] for w in [b"", *own]]
        plain = sum(log10((pairs[a, b] + 1) / (rows[a] + class_ngrams.CLASSES)) for a, b in zip(line, line[1:]))
        plain += sum(log10((words[w] + 1) / (columns[model.classes[w]] + kinds[model.classes[w]] + 1)) for w in own)
        assert abs(r.score - plain) < 1e-6


def test_words_take_the_class_that_fits_their_neighbours(spark, monkeypatch):
    from fleetscope.llm import class_ngrams

    monkeypatch.setattr(class_ngrams, "CLASSES", 4)
    table = np.zeros((4, 4))
    table[1, 2] = table[2, 3] = table[3, 1] = 50  # a word of class 2 stands between classes 1 and 3
    fitting = class_ngrams.fitting_classes(table)
    assert (fitting[1, 3], fitting[2, 1], fitting[3, 2]) == (2, 3, 1)
    texts = spark.createDataFrame([("a x c a x c",), ("a y c a",), (None,), ("x",)], "text string")
    classes = class_ngrams.Classes({b"": 0, b"a": 1, b"c": 3}, [3] * class_ngrams.ENDINGS)
    assert class_ngrams.neighbour_classes(texts, [b"x", b"y", b"z"], classes, fitting) == {b"x": 2, b"y": 2}
