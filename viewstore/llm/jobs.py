"""The operators as jobs over a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import toxicity
from .chat_perspectives import perspectives
from .decontamination import find_benchmark_items
from .lexical_search import search
from .near_duplicates import near_duplicates
from .near_vectors import near_vectors
from .packing import pack
from .personal_data import KINDS, find_personal_data, in_order
from .quality_rules import quality
from .repeated_lines import drop_repeated_lines
from .url_templates import Rule, judge
from .whitening import whiten

# Hosts and paths that are known to be wanted or not.
URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
# Score from which a document counts as toxic.
TOXIC_SCORE = 0.3


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicates(table(spark, folder, "documents"), shingle_words=4)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to allow or block each crawled page by its URL."""
    return judge(table(spark, folder, "pages"), URL_RULES)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document; every fourth label is held out from learning."""
    docs = table(spark, folder, "documents")
    labels = table(spark, folder, "labels").filter(~_held_out(F.col("doc_id")))
    return toxicity.score(docs, toxicity.learn(docs, labels)).select(
        "doc_id", _held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"), "passages",
    )


def _held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold items of the benchmark."""
    return find_benchmark_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def chat_training_views(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation as seen by each of its speakers."""
    return perspectives(table(spark, folder, "conversations"))


def without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without passages that came earlier."""
    return drop_repeated_lines(table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    base = F.col("base")
    of_kind = lambda kind: F.size(F.filter(base, lambda span: span["kind"] == kind)).cast("long")
    return find_personal_data(table(spark, folder, "documents")).select(
        "doc_id",
        *(of_kind(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(in_order(base), 256).alias("base_sha256"), in_order(F.concat(base, "found")).alias("spans"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return with_checksums(pack(table(spark, folder, "documents"), tokenizer_path()))


def with_checksums(packed: DataFrame) -> DataFrame:
    """Packed pieces with a checksum in place of their ids."""
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "loss_tokens"
    )


def tokenizer_path() -> str:
    """The tokenizer used for packing, in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of each document's text and whether it is good enough."""
    return quality(table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The four leading whitened components of each embedding; a ``deviation`` beyond 64 bits is null."""
    return whiten(table(spark, folder, "embeddings")).withColumn("deviation", F.col("deviation").try_cast("long"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicate embeddings that each embedding belongs to."""
    return near_vectors(table(spark, folder, "embeddings"))


def documents_by_benchmark_item(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that share most with each item of the benchmark."""
    return search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
