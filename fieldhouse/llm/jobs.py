"""The text, page and vector jobs over a folder of tables.

Each job applies one operator of this package to its whole table and reports
what it found, with digests where the full output would be as large as the
input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldhouse.llm.copies import copy_classes
from fieldhouse.llm.credentials import with_secrets
from fieldhouse.llm.fingerprints import similar_texts
from fieldhouse.llm.languages import find_languages, learn_languages
from fieldhouse.llm.neardup import near_duplicates
from fieldhouse.llm.neighbours import nearest
from fieldhouse.llm.packing import pack_documents
from fieldhouse.llm.pieces import decode_ids, with_pieces
from fieldhouse.llm.personal import with_personal
from fieldhouse.llm.webpages import main_texts
from fieldhouse.plans.tables import table_path


def prepare_workers(spark: SparkSession) -> None:
    """Readies the session for Python workers that handle long texts.

    Workers hold a batch of texts several times over, so batches are kept to a
    few megabytes. On one machine workers import the package from where it
    runs; on a cluster it comes with the job (``--py-files``).
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2000)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", 8 << 20)
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    own = {"PYTHONPATH": root, "ARROW_DEFAULT_MEMORY_POOL": "system", "MALLOC_ARENA_MAX": "1", "MALLOC_TRIM_THRESHOLD_": "1000000"}
    for name, value in own.items():
        spark.sparkContext.environment.setdefault(name, value)


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    prepare_workers(spark)
    return spark.read.parquet(table_path(folder, name))


def tokenizer(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SentencePiece ids and the text they decode to, as digests."""
    model = tokenizer("piece_bpe_32k.model")
    docs = with_pieces(read(spark, folder, "documents").select("doc_id", "text"), model)
    return docs.select(
        "doc_id",
        F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("piece_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(decode_ids(F.col("piece_ids"), model), 256).alias("decoded_sha256"),
    )


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut and packed into sequences of up to 2048 tokens."""
    pieces = pack_documents(read(spark, folder, "documents"), tokenizer("word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset", "sequence_length", "step_id",
    )


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its class of equal texts and whether it stays."""
    return copy_classes(read(spark, folder, "documents"))


def span_digests(docs: DataFrame, spans: str, kinds: tuple[str, ...]) -> DataFrame:
    """Counts and a digest of the spans of ``kinds``, and all spans as text, per document."""
    written = "transform({}, s -> concat_ws(':', s.kind, s.start, s.end))"
    chosen = f"filter({spans}, s -> s.kind in ({', '.join(map(repr, kinds))}))"
    return docs.select(
        "doc_id",
        *[F.expr(f"cast(size(filter({spans}, s -> s.kind = '{k}')) as bigint)").alias(f"n_{k}") for k in kinds],
        F.expr(f"sha2(concat_ws(',', {written.format(chosen)}), 256)").alias("base_sha256"),
        F.expr(f"concat_ws(',', {written.format(spans)})").alias("spans"),
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in every document."""
    docs = with_personal(read(spark, folder, "documents").select("doc_id", "text"))
    return span_digests(docs, "personal", ("email", "ip", "card", "phone"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones.

    The other quarter, marked ``held_out``, measures the accuracy.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read(spark, folder, "documents")
    model = learn_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), find_languages(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.languages")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its class of near duplicates and whether it stays."""
    return near_duplicates(read(spark, folder, "documents")).drop("words_digest")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets found in every document."""
    docs = with_secrets(read(spark, folder, "documents").select("doc_id", "text"))
    return span_digests(docs, "secrets", ("assign", "access", "hex"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    found = main_texts(read(spark, folder, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = read(spark, folder, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash and the group of documents with close ones."""
    return similar_texts(read(spark, folder, "documents"))
