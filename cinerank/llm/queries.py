"""Jobs over a folder of text tables: each applies one operator to its whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.language_model import score_texts
from cinerank.llm.mixing import mix_sources
from cinerank.llm.near_dedup import near_duplicates
from cinerank.llm.neighbours import nearest
from cinerank.llm.ngram_join import similar_documents
from cinerank.llm.packing import pack_documents
from cinerank.llm.phrases import collocations
from cinerank.llm.search import search
from cinerank.llm.substring_dedup import remove_repeats
from cinerank.llm.toxicity import score_toxicity, train
from cinerank.llm.warc import archive_pages


def _held_out(folds: int) -> Column:
    """Fold 2 of ``folds``, by a checksum of the document id, is never trained on."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == 2


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to web archives and read back: its record, digest and size."""
    records = archive_pages(spark.read.parquet(f"{folder}/pages.parquet"))
    return records.select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources by weight takes of each document."""
    return mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their word pairs."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), shingle=2)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 2048."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages that earlier ones have."""
    return remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of all documents under models of six sevenths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    scores = score_texts(docs, ~_held_out(7))
    return scores.select("doc_id", _held_out(7).alias("held_out"), *scores.columns[1:])


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, by a model of the labels outside the held-out quarter."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = train(docs, spark.read.parquet(f"{folder}/labels.parquet").filter(~_held_out(4)))
    return score_toxicity(docs, model).select("doc_id", _held_out(4).alias("held_out"), "score", "predicted")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return nearest(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 50 == 0)


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents connected by links between texts that share at least 85 % of their runs of four words."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet"))


def frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match the words of each benchmark item best."""
    documents, items = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    return search(documents, items)
