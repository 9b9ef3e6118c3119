"""The corpus operators over a folder of tables, one job each.

Each job takes (spark, tables_dir) and returns small rows that describe the
operator's whole result: ids, positions, scores and digests in place of texts.
"""

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from fleetscope.llm import (benchmark_leaks, class_ngrams, curve_packing, fingerprints, language_model_ppm,
                            quality_network, ranked_search, secrets, token_files, vector_codebooks, vector_search)
from fleetscope.llm.tables import fold, read_table
from fleetscope.llm.token_ids import default_tokenizer, ids_crc32

#: A document is rejected if its probability of being good is lower.
LEAST_QUALITY = 0.3


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences."""
    pieces = curve_packing.pack(read_table(spark, tables_dir, "documents"), default_tokenizer(), end_id=1, length=2048)
    return pieces.select("doc_id", "start", "length", ids_crc32("ids", "width").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a quarter of them is held out from learning."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    trees = language_model_ppm.learn_trees(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"),
                       language_model_ppm.language(trees)(F.col("text").cast("string")).alias("found")).select(
        "doc_id", "held_out", "found.*")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = secrets.with_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", "secrets")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("secrets", lambda s: s["kind"] != secrets.RANDOM)
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(secrets.span_text(known), 256).alias("base_sha256"),
                        secrets.span_text(F.col("secrets")).alias("spans"))


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its word edits."""
    return benchmark_leaks.leaked_items(read_table(spark, tables_dir, "documents"),
                                        read_table(spark, tables_dir, "benchmark"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document; a fifth of them is held out from learning."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 5) == 0
    scored = quality_network.score_quality(docs, read_table(spark, tables_dir, "labels"), ~held_out)
    return (scored.select("doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"))
            .withColumn("predicted", (F.col("score") >= LEAST_QUALITY).cast("int")))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return vector_search.nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probabilities of every document; a seventh of them is held out from learning."""
    held_out = fold(F.col("doc_id"), 7) == 2
    scores = class_ngrams.language_model_scores(read_table(spark, tables_dir, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as read back from the token files."""
    manifest = token_files.write_token_files(read_table(spark, tables_dir, "documents"), default_tokenizer(), end_id=2)
    return token_files.read_token_files(manifest).select(
        "doc_id", "start", (F.octet_length("ids") / F.col("width")).cast("long").alias("n_tokens"),
        ids_crc32("ids", "width").alias("ids_crc32"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint and the near-duplicate group of every document."""
    found = fingerprints.near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=3, radius=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 best documents for each benchmark item, by the terms they share."""
    return ranked_search.search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), k=50)


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector as 16 entries of learned codebooks, with its error and that
    of all vectors with the same label."""
    codes, books = vector_codebooks.compress(read_table(spark, tables_dir, "embeddings"), parts=16, entries=64, rounds=2)
    errors = codes.groupBy(F.col("label").alias("of")).agg(F.when(
        F.count("error") == F.count("*"), F.try_sum("error")).try_cast("long").alias("label_error"))
    digits = F.transform("code", lambda entry: F.lpad(F.lower(F.hex(entry)), 2, "0"))
    return codes.join(errors, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.array_join(digits, "").alias("code"), F.col("error").try_cast("long").alias("error"), "label_error",
        F.sha2(F.lit(books.text()), 256).alias("codebooks_sha256"))
