"""Secrets in texts: known forms, and strings that pass for random.

Keys and tokens are drawn at random, words are not.  Each long string is
written in an inferred encoding and tested for what a random string of that
alphabet shows: even use of its characters (chi-squared) and of its letters,
capitals and digits, as many runs above and below the middle as chance gives,
and no correlation of neighbours.  The four probabilities are combined.  Strings are then sifted by length, since
long words fail more clearly than short ones: within each class of lengths
those whose randomness is rejected at a fixed false discovery rate are words;
the others are reported.
"""

from pyspark.sql import Column, DataFrame, Window, functions as F

#: Known forms: kind, pattern, group whose length counts, least length.
FORMS = [
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]
RANDOM = "random"
#: Strings that are tested, and the share of true random strings that may be lost as words.
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
FALSE_DISCOVERIES = 0.05
#: Encodings: name, pattern of the whole string, alphabet in order.  Small letters without a digit are
#: nearly always words, so they are tested as base62, where a missing digit or capital counts against them.
ENCODINGS = [
    ("hex", "^[0-9a-f]+$", "0123456789abcdef"),
    ("HEX", "^[0-9A-F]+$", "0123456789ABCDEF"),
    ("base32", "^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    ("base36", "^[A-Z0-9]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"),
    ("small base32", "^(?=.*[2-7])[a-z2-7]+$", "abcdefghijklmnopqrstuvwxyz234567"),
    ("small base36", "^(?=.*[0-9])[a-z0-9]+$", "abcdefghijklmnopqrstuvwxyz0123456789"),
    ("base62", "^[A-Za-z0-9]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"),
    ("base64url", "^[A-Za-z0-9_-]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_"),
    ("base64", "", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
]
#: Probabilities are told apart to a tenth of a power of e, down to e ** -200.
STEPS, LOWEST = 10, 200


def _log_tail(z: Column) -> Column:
    """Natural logarithm of the upper tail of the normal distribution, by its
    logistic approximation."""
    return -F.log1p(F.exp(F.least(1.5976 * z + 0.07056 * z * z * z, F.lit(500.0))))


def random_log_probability(string: Column) -> Column:
    """Natural logarithm of the chance that a random string of the same
    encoding and length looks as uneven as this one."""
    alphabet = F.lit(ENCODINGS[-1][2])
    for _, pattern, letters in reversed(ENCODINGS[:-1]):
        alphabet = F.when(string.rlike(pattern), letters).otherwise(alphabet)

    def tests(s: Column) -> Column:
        n, size = F.length(s.text).cast("double"), F.length(s.alphabet).cast("double")
        used = F.transform(F.split(s.alphabet, ""), lambda c: F.length(s.text) - F.length(F.replace(s.text, c, F.lit(""))))
        squares = F.aggregate(used, F.lit(0.0), lambda total, x: total + x.cast("double") * x)
        # Wilson and Hilferty's cube root makes chi-squared normal
        free = size - 1
        even = (F.cbrt((squares * size / n - n) / free) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free))
        places = F.transform(F.split(s.text, ""), lambda c: F.instr(s.alphabet, c) - (size + 1) / 2)
        pairs = F.zip_with(F.slice(places, 1, F.size(places) - 1), F.slice(places, 2, F.size(places) - 1),
                           lambda a, b: F.struct((a * b).alias("product"), ((a > 0) != (b > 0)).cast("int").alias("turn")))
        sums = F.aggregate(pairs, F.struct(F.lit(0.0).alias("product"), F.lit(0).alias("turns")),
                           lambda t, x: F.struct((t["product"] + x["product"]).alias("product"),
                                                 (t["turns"] + x["turn"]).alias("turns")))
        runs = F.abs(sums["turns"] - (n - 1) / 2) / F.sqrt((n - 1) / 4)
        serial = F.abs(sums["product"]) / ((size * size - 1) / 12 * F.sqrt(n - 1))
        # how likely all characters are of the classes that the string has
        within = sum(F.when(s.text.rlike(c), F.length(s.alphabet) - F.length(F.regexp_replace(s.alphabet, c, ""))).otherwise(0)
                     for c in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
        # Fisher's sum of four logarithms; two tests have two tails
        return -(_log_tail(even) + n * F.log(within / size) + F.least(_log_tail(runs) + 0.6931, F.lit(0.0))
                 + F.least(_log_tail(serial) + 0.6931, F.lit(0.0)))

    def combined(total: Column) -> Column:
        return -total + F.log(1 + total + total * total / 2 + total * total * total / 6)

    one = F.array(F.struct(string.alias("text"), alphabet.alias("alphabet")))
    return F.transform(F.transform(one, tests), combined)[0]


def length_class(string: Column) -> Column:
    """Two classes for each doubling of the length."""
    return F.floor(2 * F.log2(F.length(string).cast("double"))).cast("int")


def word_limits(docs: DataFrame) -> dict:
    """For each length class, the log probability up to which randomness is
    rejected, by Benjamini and Hochberg's rule over all strings of all texts.
    Probabilities are counted in steps, so the rule needs a few thousand counts
    at any size of corpus."""
    strings = docs.select(F.explode(F.regexp_extract_all(F.col("text"), F.lit(CANDIDATE), F.lit(0))).alias("s"))
    step = F.floor(F.greatest(random_log_probability(F.col("s")), F.lit(-float(LOWEST))) * STEPS).cast("int")
    counts = strings.select(length_class(F.col("s")).alias("class"), step.alias("step")).groupBy("class", "step").count()
    ranks = Window.partitionBy("class").orderBy("step")
    limits = (counts.withColumn("rank", F.sum("count").over(ranks))
              .withColumn("all", F.sum("count").over(Window.partitionBy("class")))
              .where(F.exp((F.col("step") + 1) / STEPS) <= FALSE_DISCOVERIES * F.col("rank") / F.col("all"))
              .groupBy("class").agg(F.max("step").alias("step")))
    return {r["class"]: (r["step"] + 1) / STEPS for r in limits.collect()}


def _spans(text: Column, pattern: str, kind: str, keep) -> Column:
    """Spans of a pattern's matches that ``keep`` accepts, in code points.  The
    lengths of matches and of the gaps between them add up to positions."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def walk(pieces: Column) -> Column:
        def add(state, pair):
            begin = state["at"] + F.length(pair["gap"])
            end = begin + F.length(pair["hit"])
            span = F.array(F.struct(begin.cast("int").alias("start"), end.cast("int").alias("end")))
            return F.struct(end.cast("int").alias("at"),
                            F.when(keep(pair["hit"]), F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))
        return F.aggregate(pieces, start, add)["spans"]

    def located(hits: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), 1, F.size(hits))
        return walk(F.zip_with(gaps, hits, lambda g, h: F.struct(g.alias("gap"), h.alias("hit"))))

    spans = F.transform(F.array(found), lambda hits: F.when(F.size(hits) > 0, located(hits)))[0]
    return F.transform(F.coalesce(spans, F.array().cast("array<struct<start:int,end:int>>")),
                       lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(kind).alias("kind")))


def with_secrets(docs: DataFrame, column: str = "secrets") -> DataFrame:
    """``docs`` with an array of found secrets (start, end, kind) in order of
    start.  Positions count code points; the end is exclusive.  Spans of
    different kinds may overlap.  A null or empty text has none.  All rows and
    other columns stay."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    limits = word_limits(docs.select(text.alias("text")))

    def long_enough(pattern, group, least):
        if group:
            return lambda hit: F.length(F.regexp_extract(hit, pattern, group)) >= least
        return lambda hit: F.length(hit) >= least

    def random(hit: Column) -> Column:
        limit = F.lit(-float(LOWEST))
        for name, value in sorted(limits.items()):
            limit = F.when(length_class(hit) == name, value).otherwise(limit)
        return random_log_probability(hit) > limit

    kinds = [_spans(text, p, kind, long_enough(p, group, least)) for kind, p, group, least in FORMS]
    kinds.append(_spans(text, CANDIDATE, RANDOM, random))
    order = F.create_map(*[F.lit(x) for k, kind in enumerate([f[0] for f in FORMS] + [RANDOM]) for x in (kind, k)])
    ranked = F.transform(F.concat(*kinds), lambda s: F.struct(s["start"].alias("start"), order[s["kind"]].alias("order"),
                                                              s["end"].alias("end"), s["kind"].alias("kind")))
    return docs.withColumn(column, F.transform(F.sort_array(ranked), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def without_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in their texts replaced by ``mask``.  Texts
    without secrets, and all other columns, stay as they are."""
    name = "secrets" + "_" * max(map(len, docs.columns), default=0)
    text = F.col("text")
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def cover(state, span):
        between = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(span["start"] >= state["at"], F.concat(state["text"], between, F.lit(mask)))
                        .otherwise(state["text"]).alias("text"))

    masked = F.aggregate(F.col(name), start, cover,
                         lambda s: F.concat(s["text"], F.substring(text, s["at"] + 1, F.length(text))))
    return with_secrets(docs, name).withColumn("text", F.when(F.size(name) > 0, masked).otherwise(text)).drop(name)
