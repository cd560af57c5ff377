"""Prepare a corpus for training: filter, clean, deduplicate, decontaminate, pack.

``run`` takes the folder that holds the ``documents`` and ``benchmark`` tables.
Each stage reads what the one before it has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewstore.llm.decontamination import find_benchmark_items
from viewstore.llm.jobs import table, tokenizer_path
from viewstore.llm.near_duplicates import near_duplicates
from viewstore.llm.packing import pack
from viewstore.llm.quality_rules import keep_good
from viewstore.llm.repeated_lines import drop_repeated_lines
from viewstore.llm.staging import stage
from viewstore.llm.text import unused


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good(docs)


def new_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that came earlier; those with nothing of their own go."""
    cleaned = drop_repeated_lines(docs)
    # The count of removed lines is the last column.
    cleaned = cleaned.filter(
        (F.col(cleaned.columns[-1]) == 0) | F.col("text").rlike("[^ \\t-\\r]")
    )
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a column that tells its rows apart, and its name.

    It repeats the ids if they do.  Where ids are missing or repeat, it is a row
    number, and the rows are written, so that it stays the same.
    """
    number = unused("row_number", docs.columns)
    if dict(docs.dtypes)["doc_id"] == "bigint":
        rows, ids = docs.agg(F.count("*"), F.count_distinct("doc_id")).first()
        if rows == ids:
            return docs.withColumn(number, F.col("doc_id")), number
    return stage(docs.withColumn(number, F.monotonically_increasing_id()), "numbered-rows"), number


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of near-duplicates: the smallest id, or any row if none has one."""
    rows, number = _numbered(docs)
    groups = near_duplicates(rows, id_column=number).select(F.col("doc_id").alias(number), "component_id")
    members = stage(rows.select(number, "doc_id").join(groups, number), "group-members")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", number))
    firsts = (
        members.groupBy("component_id").agg(first.alias("first"), F.count("*").alias("members")).filter("members > 1")
        .select("component_id", F.col(f"first.{number}").alias("kept"))
    )
    # Far fewer rows go than stay, so the texts seldom need a shuffle.
    surplus = stage(members.join(firsts, "component_id").filter(F.col(number) != F.col("kept")).select(number), "surplus-rows")
    return rows.join(surplus, number, "left_anti").select(*docs.columns)


def clean_of_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    rows, number = _numbered(docs)
    found = find_benchmark_items(rows, table(spark, folder, "benchmark"), id_column=number)
    leaks = stage(found.select(F.col("doc_id").alias(number)).distinct(), "leaks")
    return rows.join(leaks, number, "left_anti").select(*docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens, packed into sequences."""
    return pack(docs, tokenizer_path())


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", new_lines),
    ("near duplicates", one_of_each),
    ("benchmark decontamination", clean_of_benchmark),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = table(spark, folder, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, folder), name.replace(" ", "-"))
    return docs
