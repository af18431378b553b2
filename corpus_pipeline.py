"""A training corpus from raw documents: known languages, no near copies, no secrets, even batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesloom.llm.batches import batch_texts
from salesloom.llm.common import saved
from salesloom.llm.language import keep_identified
from salesloom.llm.near_copies import drop_near_copies
from salesloom.llm.secrets import mask_secrets
from salesloom.session import read_table


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents whose language is clear, and write that language down."""
    return keep_identified(docs, read_table(spark, tables_dir, "documents"))


def remove_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep every document, with its secrets masked."""
    return mask_secrets(docs)


def form_batches(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Deal the documents into batches of like length."""
    return batch_texts(docs)


STAGES = [("language", identify_language), ("near copies", remove_near_copies),
          ("secrets", remove_secrets), ("batches", form_batches)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is stored before the next one reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), "corpus")
    return docs
