"""Preparation of a text corpus for training, from raw documents to token ids.

Each stage takes the documents that the one before it kept.  All but the last
return the columns that they got, so that stages can be left out or reordered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.llm import stages
from stratus.session import new_run_dir, table_path

STAGES = [
    ("language", stages.keep_known_languages),
    ("near_duplicates", stages.keep_one_of_each_group),
    ("personal_data", stages.mask_personal_data),
    ("mix", stages.mix_to_weights),
    ("token_ids", stages.encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents``; each result is written and read again."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
