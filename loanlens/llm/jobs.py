"""Entry points of the text operators over the tables of one source folder.

Every function takes the session and the folder that holds the tables, and
returns one operator's whole result over its table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.session import run_folder, share_package
from loanlens.sources.tables import table_path

from . import decontaminate, html_text, language, packing, personal_data, phrases, quality, token_files, toxicity
from . import exact_duplicates as exact
from . import near_duplicates as near
from .concatenation import concatenate_and_cut
from .texts import id_remainder
from .tokens import tokenizer_json
from .training import labelled_texts

# What the classifiers learn from, at most: labelled documents, and characters of each.
TRAINING_TEXTS = 4_000
LANGUAGE_TEXTS = 2_000
LONGEST_TRAINING_TEXT = 100_000


def _read(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return share_package(spark).read.parquet(table_path(source_dir, name))


def group_exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents with equal text but for white space, and which of them stays."""
    return exact.exact_duplicates(_read(spark, source_dir, "documents"))


def group_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents linked by SimHash fingerprints at most 2 bits apart."""
    found = near.near_duplicates(_read(spark, source_dir, "documents"), words=3, radius=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def pack_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place of every document piece in sequences of 1024 tokens."""
    tokenizer = tokenizer_json("byte_bpe_50k.json")
    packed = packing.pack_documents(_read(spark, source_dir, "documents"), tokenizer, end_id=2, capacity=1024)
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def cut_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place of every document piece when all documents are joined and cut every 4096 tokens."""
    tokenizer = tokenizer_json("word_bpe_49k.json")
    pieces = concatenate_and_cut(_read(spark, source_dir, "documents"), tokenizer, end_id=2, length=4096)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def write_and_read_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token files of all documents, checked by reading them back."""
    tokenizer = tokenizer_json("word_bpe_49k.json")
    folder = run_folder(spark, "token-files")
    parts = token_files.write_token_files(_read(spark, source_dir, "documents"), folder, tokenizer, end_id=1)
    return token_files.read_token_files(parts).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def _labels(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The labels of four fifths of the documents; those of the rest are held out."""
    labels = _read(spark, source_dir, "labels").where(id_remainder("doc_id", 5) != 0)
    return labels.select("doc_id", F.col(name).alias("label"))


def score_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones that are not held out."""
    documents = _read(spark, source_dir, "documents").select("doc_id", "text")
    labels = _labels(spark, source_dir, "quality")
    model = quality.train(*labelled_texts(documents, labels, TRAINING_TEXTS, LONGEST_TRAINING_TEXT))
    return quality.score_quality(documents.withColumn("held_out", id_remainder("doc_id", 5) == 0), model)


def score_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones that are not held out."""
    documents = _read(spark, source_dir, "documents").select("doc_id", "text")
    labels = _labels(spark, source_dir, "toxic")
    model = toxicity.train(*labelled_texts(documents, labels, TRAINING_TEXTS, LONGEST_TRAINING_TEXT))
    return toxicity.score_toxicity(documents.withColumn("held_out", id_remainder("doc_id", 5) == 0), model)


def language_model(documents: DataFrame) -> language.LanguageModel:
    """A language model learned from the stated languages of two thirds of the documents."""
    stated = documents.where(id_remainder("doc_id", 3) != 1).select("doc_id", F.col("lang").alias("label"))
    return language.train(*labelled_texts(documents, stated, LANGUAGE_TEXTS, LONGEST_TRAINING_TEXT, evenly=True))


def predict_language(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document by its text alone."""
    documents = _read(spark, source_dir, "documents")
    texts = documents.select("doc_id", "text", (id_remainder("doc_id", 3) == 1).alias("held_out"))
    return language.identify_language(texts, language_model(documents))


def find_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spans of personal data in every document, counted by kind."""
    found = personal_data.find_personal_data(_read(spark, source_dir, "documents").select("doc_id", "text"))
    counts = {f"n_{kind}": F.regexp_count("exact_spans", F.lit(f"{kind}:")).cast("bigint") for kind in personal_data.EXACT}
    return found.withColumns(counts).withColumn("base_sha256", F.sha2("exact_spans", 256)).drop("exact_spans")


def find_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark items that documents hold."""
    return decontaminate.contaminated(_read(spark, source_dir, "documents"), _read(spark, source_dir, "benchmark"))


def extract_page_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visible text of every page."""
    return html_text.extract_text(_read(spark, source_dir, "pages"))


def mine_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2,000 most telling phrases of two or three words in each language."""
    return phrases.collocations(_read(spark, source_dir, "documents"), longest=3, least=10, top=2_000)
