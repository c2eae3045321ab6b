"""Stages of the corpus pipeline: ``(spark, docs, folder) -> DataFrame``.

``docs`` has the columns ``doc_id, text, lang, source, n_chars`` and maybe more.
A stage that keeps documents returns the columns it got.  None of them needs
``folder``, the input tables of the run; it is there for stages that compare the
corpus with another table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.byte_bpe import encoded_exactly
from stratus.llm.language_filters import UNDETERMINED, language, learn_languages
from stratus.llm.near_duplicates import near_duplicates
from stratus.llm.personal_data import learn_field, masked
from stratus.llm.source_mix import mix_sources, word_count
from stratus.llm.tables import bound_batches

# Working columns, named so that no column of the documents clashes with them.
_FOUND, _KEY, _COPIES = "__found", "__key", "__copies"


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without a letter, null texts among them, and sets ``lang`` to the language found.

    Without any labelled document there is nothing to learn, and labels and
    documents with a letter stay as they are.
    """
    bound_batches(spark)
    filters = learn_languages(docs)
    if not filters.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.withColumn(_FOUND, language(F.col("text"), filters)).where(F.col(_FOUND)["lang"] != UNDETERMINED)
    return found.withColumn("lang", F.col(_FOUND)["lang"]).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps of each group of near-duplicates the document with the least id.

    Of rows that repeat an id one stays, and of rows without an id one for each text.
    """
    dropped = near_duplicates(docs).where("doc_id != component_id").select(F.col("doc_id").alias(_KEY)).distinct()
    left = docs.join(dropped, docs.doc_id == dropped[_KEY], "left_anti")
    return left.withColumn(_KEY, F.when(F.col("doc_id").isNull(), F.xxhash64("text"))).dropDuplicates(["doc_id", _KEY]).select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces personal data in ``text`` by its kind, such as ``[email]``, and counts ``n_chars`` anew."""
    bound_batches(spark)
    text = docs.withColumn("text", masked(F.col("text"), learn_field(docs)))
    return (text.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else text).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats or leaves out documents so that the sources' words come near their targets.

    A document that is taken several times is that many equal rows.  Equal rows
    of the input are taken equally often.
    """
    key = F.xxhash64("text", "source")
    sizes = docs.select("doc_id", "source", key.alias(_KEY), word_count(F.col("text")).alias("size"))
    units = sizes.groupBy("doc_id", "source", _KEY).agg(F.sum("size").alias("size"))
    taken = mix_sources(units).where("copies > 0").select(F.col("doc_id").alias("__id"), F.col(_KEY), F.col("copies").alias(_COPIES))
    keyed = docs.withColumn("__row", key)
    rows = keyed.join(taken, keyed.doc_id.eqNullSafe(taken["__id"]) & (keyed["__row"] == taken[_KEY]))
    return rows.withColumn(_FOUND, F.explode(F.sequence(F.lit(1), F.col(_COPIES).cast("int")))).select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id, n_tokens, ids, exact`` of each document; ``exact`` says that the ids decode to its very text."""
    bound_batches(spark)
    found = docs.select("doc_id", encoded_exactly(F.col("text")).alias("found"))
    return found.select("doc_id", F.shiftright(F.octet_length("found.ids"), 2).cast("long").alias("n_tokens"), "found.ids", "found.exact")
