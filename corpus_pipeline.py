"""Turns raw documents into a training mix, in five stages.

Each stage takes all that the one before it kept. Its result is written as
Parquet to the shared work folder and read again, so a lost executor costs
one stage at most.

    from corpus_pipeline import run
    run(spark, "/folder/of/tables").write.parquet("/folder/for/the/mix")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from courtside.llm import decontamination, language, line_dedup, mixing, near_duplicates
from courtside.session import new_run_dir

#: A document stays if one language makes up so much of it.
LEAST_SHARE = 0.35


def _same_columns(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """`changed` with the columns of `docs`, n_chars counted anew."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(docs.columns)


def identify_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents without a language: no text, no letters, or a jumble of languages.

    Languages are learned from the documents' own labels. Without any label
    nothing can be told apart, and every document stays.
    """
    if docs.where("lang is not null and text is not null").isEmpty():
        return docs
    found = language.identify(docs.withColumn("lang_text", F.col("text")), language.learn(docs), text="lang_text")
    kept = found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_SHARE))
    return kept.select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Deletes later copies of repeated runs of lines, and documents that held nothing else."""
    changed = line_dedup.drop_repeated_lines(docs)
    return _same_columns(docs, changed.where((F.col("removed_lines") == 0) | F.col("text").rlike(r"\S")))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each class of near copies."""
    return near_duplicates.keep_one(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts benchmark passages out of the texts, and drops documents that held nothing else."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    found = decontamination.find_passages(docs, benchmark)
    text = decontamination.cut_spans(F.col("text"), F.col("found_spans"))
    changed = found.withColumn("text", text)
    return _same_columns(docs, changed.where((F.col("n_hit") == 0) | F.col("text").rlike(r"\S")))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes each document as often as the mix of sources asks for; copy_number tells copies apart."""
    return mixing.take_mix(docs)


STAGES = [
    ("language", identify_languages),
    ("repeated lines", drop_repeated_lines),
    ("near copies", keep_one_of_near_copies),
    ("benchmark passages", remove_benchmark_passages),
    ("mix", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training mix of the documents in `tables_dir`."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '_')}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
