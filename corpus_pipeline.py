"""From raw documents to packed training sequences.

Each stage works on all documents that the stage before it kept.  Its result is
written to the shared folder and read again, so a lost executor never repeats a
finished stage.

Null and empty texts have no language and go in the first stage.  An empty table
passes through every stage, and further columns of the documents are kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.decontaminate import contaminated
from loanlens.llm.exact_duplicates import exact_duplicates
from loanlens.llm.language import identify_language
from loanlens.llm.near_duplicates import near_duplicates
from loanlens.llm.packing import pack_documents
from loanlens.llm.jobs import language_model
from loanlens.llm.texts import drop_listed, filter_texts, written
from loanlens.llm.tokens import tokenizer_json
from loanlens.session import share_package
from loanlens.sources.tables import table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those whose language cannot be told."""
    model = language_model(docs)
    return filter_texts(docs, "text", lambda rows: identify_language(rows, model, text="_text").where("accepted"))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of the documents whose texts differ in white space only.

    Rows that repeat an id stay together: they go when none of them is kept.
    """
    kept = exact_duplicates(docs).groupBy("doc_id").agg(F.max("kept").alias("kept"))
    return drop_listed(docs, written(kept.where(~F.col("kept")), "dropped"), "doc_id")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies; documents without an id stay."""
    groups = near_duplicates(docs, words=3, radius=2)
    return drop_listed(docs, written(groups.where("doc_id <> component_id"), "dropped"), "doc_id")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark.

    Of different texts with one id, or without an id, only those that hold one go.
    """
    row = F.struct("doc_id", F.xxhash64("text").alias("text"))
    found = contaminated(docs.select(row.alias("_row"), "text"), spark.read.parquet(table_path(sf_dir, "benchmark")), id_column="_row")
    leaks = written(found.select("_row").distinct(), "dropped")
    return drop_listed(docs.withColumn("_row", row), leaks, "_row").drop("_row")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, cut and placed in sequences of 1024."""
    return pack_documents(docs, tokenizer_json("byte_bpe_50k.json"), end_id=2, capacity=1024)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_known_languages),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; returns the packed pieces."""
    docs = share_package(spark).read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
