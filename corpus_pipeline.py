"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents its predecessor kept. Its result is written as
Parquet in the shared folder and read again, so a lost executor costs at most
one stage, and any stage can be inspected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldhouse.llm.copies import without_copies
from fieldhouse.llm.credentials import without_secrets
from fieldhouse.llm.jobs import prepare_workers, read, tokenizer
from fieldhouse.llm.languages import UNDETERMINED, find_languages, learn_languages
from fieldhouse.llm.names import unused
from fieldhouse.llm.neardup import without_near_duplicates
from fieldhouse.llm.packing import pack_documents
from fieldhouse.workspace import new_run_dir


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents in which no language can be told; a missing ``lang`` is filled in.

    Null and empty texts and those without letters have none. Repeated rows are
    judged alike, and the whole of a long text counts.
    """
    prepare_workers(spark)
    name = unused(docs, "found")
    found = docs.withColumn(name, find_languages(F.col("text"), learn_languages(docs)))
    kept = found.where(F.col(f"{name}.lang") != UNDETERMINED)
    return kept.withColumn("lang", F.coalesce("lang", F.col(f"{name}.lang"))).drop(name)


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of equal texts, the one with the largest key.

    Null texts count as empty. Of rows that share key and text one stays.
    """
    prepare_workers(spark)
    return without_copies(docs)


def distinct_enough(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates; texts without words stay."""
    prepare_workers(spark)
    return without_near_duplicates(docs)


def secrets_masked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Masks secrets in the texts; every document stays, and null texts stay null."""
    return without_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents into sequences of up to 2048 tokens; long texts are cut, none of their tokens is lost."""
    prepare_workers(spark)
    return pack_documents(docs, tokenizer("word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("exact copies", distinct_texts),
    ("near duplicates", distinct_enough),
    ("secrets", secrets_masked),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training sequences of the documents table in ``sf_dir``."""
    folder = new_run_dir(spark, "corpus")
    docs = read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
