"""Language-model scores from a class-based bigram model.

Exchange clustering assigns words to classes so that the classes of
neighbouring words tell most about each other.  A text's probability is the
product of class transitions and of word emissions within classes.

The most frequent words are exchanged one by one, together with groups of all
other words that share their last two bytes.  Each further common word then
takes the class that fits its own neighbours, wherever it occurs.  Only words
beyond those, and unseen ones, keep the class of their ending.

Counts cover every training text.  Most tokens of a text are among the
``COMMON`` most frequent words, whose counts and classes travel to the tasks;
the counts of the rest are looked up by a join.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from fleetscope.llm.tables import staged

#: Words exchanged one by one, groups of rarer words by their endings, and classes.
CLUSTERED, ENDINGS, CLASSES = 600, 64, 40
#: Words whose counts and classes every task holds, and the longest such word in bytes.
COMMON, LONGEST = 100_000, 64
#: Passes of the exchange over all words, at most.
EXCHANGES = 8
#: Distinct words that a task gathers before it hands their counts on.
HELD = 500_000
#: The closing token of a text.  No word is empty.
END = b""


def tokens(text: str) -> list:
    """Words between ASCII white space, with A-Z lower-cased, then the end."""
    words = text.encode().lower().split() if text else []
    words.append(END)
    return words


def ending(word: bytes) -> int:
    """The group of words that share the last two bytes."""
    return (word[-1] * 31 + (word[-2] if len(word) > 1 else 0) * 7) % ENDINGS


def word_counts(texts: DataFrame) -> DataFrame:
    """Count of each distinct token: word, ending, n.  The end has ending -1."""

    def count(batches):
        def rows(found):
            words = list(found)
            return pa.RecordBatch.from_arrays(
                [pa.array(words, pa.binary()).cast(pa.string()),
                 pa.array([ending(w) if w else -1 for w in words], pa.int32()), pa.array(list(found.values()))],
                names=["word", "ending", "n"])

        found = Counter()
        for batch in batches:
            for text in batch.column("text"):
                found.update(tokens(text.as_py()))
                if len(found) >= HELD:
                    yield rows(found)
                    found = Counter()
        yield rows(found)

    return (texts.select("text").mapInArrow(count, "word string, ending int, n long")
            .groupBy("word", "ending").agg(F.sum("n").alias("n")))


def frequent_words(counts: DataFrame) -> dict:
    """At most ``COMMON`` words with their counts, most frequent first.  Words
    are counted by eighths of a power of two of their frequency, and as many of
    these steps are taken as fit, so no task sends more than it must."""
    short = counts.where(F.octet_length("word") <= LONGEST).withColumn("step", F.floor(8 * F.log2("n")).cast("int"))
    sizes = sorted(((r.step, r["count"]) for r in short.groupBy("step").count().collect()), reverse=True)
    least, total = np.iinfo("int32").max, 0
    for step, size in sizes:
        total += size
        if total > COMMON:
            break
        least = step
    found = short.where(F.col("step") >= least).select("word", "n").toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    return {w.encode(): n for w, n in zip(found["word"].to_pylist(), found["n"].to_pylist())}


class Units(dict):
    """Number of each clustered word; other words have that of their ending."""

    def __init__(self, words: list):
        super().__init__({w: k for k, w in enumerate([END, *words])})
        self.first = len(self)
        self.size = self.first + ENDINGS

    def __missing__(self, word: bytes) -> int:
        return self.first + ending(word)

    def __reduce__(self):
        return Units, ([w for w in self if w],)


def unit_pairs(texts: DataFrame, units: Units) -> np.ndarray:
    """How often each unit follows each other one; a text follows an end.  The
    table has a fixed size, whatever the size of the corpus."""
    size = units.size

    def count(batches):
        pairs = np.zeros(size * size, np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                line = [units[END]]
                for text in batch.column("text").slice(start, 512).to_pylist():
                    line.extend(map(units.__getitem__, tokens(text)))
                line = np.array(line, np.int64)
                pairs += np.bincount(line[:-1] * size + line[1:], minlength=size * size)
        seen = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype("int32")), pa.array(pairs[seen])], names=["pair", "n"])

    found = (texts.select("text").mapInArrow(count, "pair int, n long")
             .groupBy("pair").agg(F.sum("n").alias("n")).toArrow())
    out = np.zeros(size * size)
    out[found["pair"].to_numpy()] = found["n"].to_numpy()
    return out.reshape(size, size)


def exchange_clusters(pairs: np.ndarray, classes: int) -> np.ndarray:
    """Class of each unit.  Units move, one at a time, to the class that makes
    the class bigrams most likely, until none moves.  The end keeps a class of
    its own."""
    def gain(x):
        return x * np.log(np.maximum(x, 1))

    size = len(pairs)
    order = np.argsort(-pairs.sum(1), kind="stable")
    order = order[order != 0]
    of = np.zeros(size, int)
    of[order] = 1 + np.arange(len(order)) % (classes - 1)
    member = np.zeros((size, classes))
    member[np.arange(size), of] = 1
    table = member.T @ pairs @ member
    for _ in range(EXCHANGES):
        moved = 0
        for u in order:
            own = of[u]
            self_pair = pairs[u, u]
            member[u, own] = 0
            after, before = pairs[u] @ member, pairs[:, u] @ member  # without the unit itself
            table[own] -= after
            table[:, own] -= before
            table[own, own] -= self_pair
            # what the class bigrams and class totals gain if the unit joins class k
            value = ((gain(table + after) - gain(table)).sum(1) + (gain(table.T + before) - gain(table.T)).sum(1))
            corner = table.diagonal()
            value += (gain(corner + after + before + self_pair) - gain(corner + after) - gain(corner + before)
                      + gain(corner))
            rows, columns = table.sum(1) + before, table.sum(0) + after
            value -= gain(rows + after.sum() + self_pair) - gain(rows)
            value -= gain(columns + before.sum() + self_pair) - gain(columns)
            new = 1 + int(np.argmax(value[1:]))
            table[new] += after
            table[:, new] += before
            table[new, new] += self_pair
            member[u, new] = 1
            of[u] = new
            moved += new != own
        if not moved:
            break
    return of


class Classes(dict):
    """Class of each common word; other words have that of their ending."""

    size = CLASSES

    def __init__(self, words: dict, endings: list):
        super().__init__(words)
        self.endings = endings

    def __missing__(self, word: bytes) -> int:
        return self.endings[ending(word)]

    def __reduce__(self):
        return Classes, (dict(self), self.endings)


def fitting_classes(table: np.ndarray) -> np.ndarray:
    """The class that most likely stands between two classes.  The end's class
    takes no words."""
    joint = np.log(table + 1)
    alone = np.log(table.sum(0) + 1) + np.log(table.sum(1) + 1)
    between = joint[:, None, :] + joint.T[None, :, :] - alone
    return 1 + between[:, :, 1:].argmax(2)


def neighbour_classes(texts: DataFrame, words: list, classes: Classes, fitting: np.ndarray) -> dict:
    """The class of each of ``words`` that fits the most of its occurrences, by
    the classes on both sides."""
    number = {w: k for k, w in enumerate(words)}

    def count(batches):
        held, size = [], 0

        def votes():
            found, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array((found // CLASSES).astype("int32")),
                                               pa.array((found % CLASSES).astype("int32")), pa.array(n)], names=["word", "class", "n"])

        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                line = [END]
                for text in batch.column("text").slice(start, 512).to_pylist():
                    line.extend(tokens(text))
                own = np.fromiter((number.get(w, -1) for w in line), np.int64, len(line))[1:-1]
                of = np.fromiter(map(classes.__getitem__, line), np.int64, len(line))
                asked = own >= 0
                held.append((own * CLASSES + fitting[of[:-2], of[2:]])[asked])
                size += len(held[-1])
                if size > HELD * 8:
                    yield votes()
                    held, size = [], 0
        if size:
            yield votes()

    found = texts.select("text").mapInArrow(count, "word int, class int, n long").groupBy("word", "class").agg(F.sum("n").alias("n"))
    # of equal counts the first class wins; the order fits a whole number
    order = F.col("n") * CLASSES + (CLASSES - 1 - F.col("class"))
    best = found.groupBy("word").agg(F.max_by("class", order).alias("class")).toArrow()
    return {words[w]: c for w, c in zip(best["word"].to_pylist(), best["class"].to_pylist())}


class ClassModel:
    """Counts and frozen class probabilities of a training corpus."""

    def __init__(self, texts: DataFrame):
        self.counts = staged(word_counts(texts), "word-counts")
        totals = self.counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).collect()
        self.tokens = sum(r.n for r in totals)
        self.kinds = sum(r.kinds for r in totals)
        self.common = frequent_words(self.counts)
        common = [w for w in self.common if w]
        units = Units(common[:CLUSTERED])
        pairs = unit_pairs(texts, units)
        of = exchange_clusters(pairs, CLASSES)
        self.classes = Classes({w: int(of[k]) for w, k in units.items()}, of[units.first:].tolist())
        if len(common) > CLUSTERED:
            member = np.eye(CLASSES)[of]
            fitting = fitting_classes(member.T @ pairs @ member)
            self.classes.update(neighbour_classes(texts, common[CLUSTERED:], self.classes, fitting))
        table = unit_pairs(texts, self.classes)

        kinds = np.bincount(list(self.classes.values()), minlength=CLASSES)
        for r in totals:
            if r.ending >= 0:
                kinds[self.classes.endings[r.ending]] += r.kinds
        for word in self.classes:
            if word:  # common words don't count for their ending
                kinds[self.classes.endings[ending(word)]] -= 1
        self.steps = np.log10((table + 1) / (table.sum(1, keepdims=True) + CLASSES))
        # seen words share a class with one place for all unseen ones
        self.sizes = np.log10(table.sum(0) + kinds + 1)


def score_texts(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Scores of each row of ``docs`` (doc_id, text): doc_id, n_tokens, n_known
    (tokens seen in training), train_tokens, base_score (unigrams with one added
    to each count) and score (the class model); both are log10 probabilities of
    the whole text.  A null or empty text is the end token alone."""
    common = {w: np.log10(n + 1.0) for w, n in model.common.items()}
    classes, steps, sizes = model.classes, model.steps, model.sizes

    def score(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                sums, rare = [], []
                for text in part.column("text").to_pylist():
                    words = tokens(text)
                    logs = list(map(common.get, words))
                    unknown = [w for w, x in zip(words, logs) if x is None] if None in logs else []
                    line = np.fromiter(map(classes.__getitem__, words), np.int64, len(words))
                    before = np.concatenate([line[-1:], line[:-1]])  # a text follows an end
                    sums.append((len(words), len(words) - len(unknown), sum((x for x in logs if x is not None), 0.0),
                                 float(steps[before, line].sum() - sizes[line].sum())))
                    rare.append(unknown)
                columns = list(zip(*sums))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *map(pa.array, columns),
                     pa.array(rare, pa.list_(pa.binary())).cast(pa.list_(pa.string()))],
                    names=["doc_id", "n_tokens", "n_common", "logs", "classes", "rare"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    first = docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        score, f"doc_id {kind}, n_tokens long, n_common long, logs double, classes double, rare array<string>")
    first = staged(first.withColumn("row", F.monotonically_increasing_id()), "common-scores")
    rare = (first.select("row", F.explode("rare").alias("word")).join(model.counts, "word")
            .groupBy("row").agg(F.sum(F.log10(F.col("n") + 1.0)).alias("rare_logs"), F.count("*").alias("n_rare")))
    whole = float(np.log10(model.tokens + model.kinds + 1))
    logs = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0))
    return first.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"), (logs - F.col("n_tokens") * whole).alias("base_score"),
        (logs + F.col("classes")).alias("score"))


def language_model_scores(docs: DataFrame, training: Column) -> DataFrame:
    """``score_texts`` of all ``docs`` by a model of those for which
    ``training`` holds."""
    text = F.col("text").cast("string").alias("text")
    return score_texts(docs, ClassModel(docs.where(training).select(text)))
