"""From raw documents to packed training sequences.

``run(spark, tables_dir)`` applies ``STAGES`` in order to the documents table.
Each stage takes (spark, docs, tables_dir) and works on all documents that the
stage before it kept; results are written between stages.  All but the last
stage return the columns of the documents table.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetscope.llm.benchmark_leaks import without_leaks
from fleetscope.llm.curve_packing import pack
from fleetscope.llm.fingerprints import one_of_each_group
from fleetscope.llm.quality_network import quality, train_network
from fleetscope.llm.queries import LEAST_QUALITY
from fleetscope.llm.secrets import without_secrets
from fleetscope.llm.tables import read_table, staged
from fleetscope.llm.token_ids import default_tokenizer

#: Benchmark items of fewer words don't cost a document its place.
LEAST_LEAKED_WORDS = 3


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Rejects documents that the quality network scores below ``LEAST_QUALITY``."""
    network = train_network(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(quality(network)(F.col("text").cast("string")) >= LEAST_QUALITY)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the first document of each group of near duplicates."""
    return one_of_each_group(docs, shingle_words=3, radius=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item of ``LEAST_LEAKED_WORDS`` or more."""
    return without_leaks(docs, read_table(spark, tables_dir, "benchmark"), LEAST_LEAKED_WORDS)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Masks secrets inside the texts; every document stays."""
    return without_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs all texts into sequences of 2048 tokens."""
    return pack(docs, default_tokenizer(), end_id=1, length=2048)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed pieces of all documents that pass every stage."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
