"""The stages of the corpus pipeline, each on its own, and a whole run."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline


@pytest.fixture(scope="module")
def tables(spark, data_dir, tmp_path_factory):
    """The given tables with one more benchmark item, a word of many documents."""
    given, path = f"{data_dir}/sf0.001", tmp_path_factory.mktemp("corpus")
    for name in ("documents", "labels"):
        (path / f"{name}.parquet").symlink_to(f"{given}/{name}.parquet")
    items = spark.read.parquet(f"{given}/benchmark.parquet")
    short = items.limit(1).withColumn("item_id", F.lit(-1).cast(items.schema["item_id"].dataType)).withColumn("text", F.lit("the"))
    items.unionByName(short).write.parquet(str(path / "benchmark.parquet"))
    return str(path)


def ids(docs):
    return {r.doc_id for r in docs.select("doc_id").collect()}


def test_leaks_go_and_documents_with_a_common_word_stay(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    item = spark.read.parquet(f"{tables}/benchmark.parquet").where("item_id >= 0").first().text
    made_up = docs.limit(1).select("*", F.explode(F.array(F.lit(item), F.lit("the cat sat"))).alias("said"))
    made_up = made_up.withColumn("doc_id", F.when(F.col("said") == item, -1).otherwise(-2).cast("long"))
    made_up = made_up.withColumn("text", F.concat(F.lit("see "), "said", F.lit(" here"))).drop("said")
    kept = pipeline.drop_benchmark_leaks(spark, made_up, tables)
    assert ids(kept) == {-2} and kept.columns == docs.columns


def test_one_copy_stays(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").where("length(text) > 300").limit(20)
    copies = docs.unionByName(docs.withColumn("doc_id", F.col("doc_id") + 1_000_000))
    kept = ids(pipeline.keep_one_of_each_group(spark, copies, tables))
    assert kept and kept <= ids(docs)


def test_whole_run_packs_each_kept_document_once(spark, tables):
    pieces = pipeline.run(spark, tables).select("doc_id", "start", "length", "doc_tokens").collect()
    covered = {}
    for r in sorted(pieces, key=lambda r: (r.doc_id, r.start)):
        assert r.start == covered.get(r.doc_id, 0)
        covered[r.doc_id] = r.start + r.length
    assert covered == {r.doc_id: r.doc_tokens for r in pieces} and covered
    assert set(covered) <= ids(spark.read.parquet(f"{tables}/documents.parquet"))
