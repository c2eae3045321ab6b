"""Each job of this package over a data folder: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.byte_bpe import encode_and_decode
from stratus.llm.cap_join import similar_vectors
from stratus.llm.hard_negatives import hard_negatives
from stratus.llm.language_filters import identify_languages, learn_languages
from stratus.llm.license_scan import scan_licenses
from stratus.llm.near_duplicates import near_duplicates
from stratus.llm.personal_data import KINDS, find_personal_data, learn_field
from stratus.llm.quality_rules import apply_quality_rules
from stratus.llm.source_mix import document_sizes, mix_sources
from stratus.llm.token_alignment import align_tokenizers
from stratus.llm.token_store import read_documents, write_token_store
from stratus.llm.vector_search import nearest
from stratus.session import new_run_dir, table_path

#: Closes each document in the token store.
END_ID = 2


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of each document, and which document stands for it."""
    return near_duplicates(_table(spark, folder, "documents"))


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents' token ids to a store and lists its documents as read back."""
    path = new_run_dir(spark, "token-store")
    write_token_store(_table(spark, folder, "documents"), path, END_ID)
    return read_documents(spark, path)


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    return encode_and_decode(_table(spark, folder, "documents")).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256")
    )


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document a mix of all sources by weight takes."""
    return mix_sources(document_sizes(_table(spark, folder, "documents"))).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def _fold(folds: int) -> Column:
    """A document's fold, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from three quarters of the labelled ones."""
    docs = _table(spark, folder, "documents")
    filters = learn_languages(docs.where(F.coalesce(_fold(4) != 2, F.lit(False))))
    found = identify_languages(docs, filters)
    return found.select("doc_id", F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score")


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that documents name or quote."""
    return scan_licenses(_table(spark, folder, "documents")).drop("quotes")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    docs = _table(spark, folder, "documents")
    found = find_personal_data(docs, learn_field(docs))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["by_pattern"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}")

    base = F.filter("found", lambda s: s["by_pattern"])
    counts = [count(kind) for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The group of similar vectors of each embedding, and how many others it is similar to."""
    return similar_vectors(_table(spark, folder, "embeddings"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours, in the whole table, of every fiftieth embedding."""
    table = _table(spark, folder, "embeddings")
    return nearest(table, table.where("vec_id % 50 = 0"))


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth embedding; a seventh of the labels are moved on by one, as a test of mislabelled rows."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    table = _table(spark, folder, "embeddings").withColumn("label", label)
    return hard_negatives(table, table.where("vec_id % 100 = 0"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the byte-level and the piece tokenizer's tokens of each document fit together."""
    found = align_tokenizers(_table(spark, folder, "documents"))
    return found.withColumn("groups_sha256", F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))).drop("groups")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the fixed quality rules and those of their language and source."""
    return apply_quality_rules(_table(spark, folder, "documents"))
