"""The steps that turn raw documents into packed training sequences.

Each step takes the session, the documents that the one before it kept and the
folder of tables. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pasarlytics.llm.common import read, saved
from pasarlytics.llm.decontamination import remove_contamination
from pasarlytics.llm.language import keep_known_languages
from pasarlytics.llm.packing import pack_documents
from pasarlytics.llm.quality import keep_good_documents
from pasarlytics.llm.simhash import drop_near_duplicates
from pasarlytics.llm.tokens import tokenizer_file

#: Fewer than by default, for workers still hold what the steps before packing loaded.
PACKING_WORDS = 300_000


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text scores as good."""
    return keep_good_documents(docs, read(spark, sf_dir, "labels"))


def language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told."""
    return keep_known_languages(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents free of benchmark passages."""
    return remove_contamination(docs, read(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents in sequences of one length, with their ids."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), known_words=PACKING_WORDS)


STAGES = [
    ("quality", quality),
    ("language", language),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All steps over the table of documents; each step's result is written before the next begins."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
