"""The text operators over a folder of landed tables, one function each."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession, functions as F

from courtside.llm import (decontamination, html_text, language, line_dedup, mixing, neighbours,
                           pseudonyms, substrings, whitening)

#: Session setting with the secret key of pseudonyms. Without it, the session draws one, and other sessions'
#: pseudonyms won't match.
PSEUDONYM_KEY = "spark.courtside.pseudonymKey"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all documents takes from each, its sources weighing 1, 2, 3 in turn."""
    mixed = mixing.mix_sources(table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how much of it is benchmark text, and of which items."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontamination.find_passages(docs, table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("found_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found_items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), "found_spans")


def article_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_articles(table(spark, tables_dir, "pages")).select("page_id", "url", "text", "n_chars")


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines that repeat an earlier run of lines."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the passages that repeat earlier text."""
    return substrings.remove_repeats(table(spark, tables_dir, "documents").select("doc_id", "text"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, tables_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    model = language.learn(docs.where(~held_out))
    found = language.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score", "languages")


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with personal numbers, dates and addresses replaced by pseudonyms."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    if not spark.conf.get(PSEUDONYM_KEY, ""):
        spark.conf.set(PSEUDONYM_KEY, secrets.token_hex(32))
    return pseudonyms.pseudonymise(docs, spark.conf.get(PSEUDONYM_KEY))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along each of the sixteen strongest components, with how much these explain."""
    vectors = table(spark, tables_dir, "embeddings").select("vec_id", whitening.fixed_point(F.col("embedding")).alias("x"))
    vectors = vectors.where("x is not null")
    model = whitening.fit(vectors, "x")
    explained = F.array(*(F.lit(float(v / model.total_variance) if v else 0.0) for v in model.variances))
    return whitening.whiten(vectors, "x", model).select(
        "vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).cast("double").alias("explained"), F.lit(model.identity_error).alias("identity_error"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding, among all of them."""
    found = neighbours.nearest(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), F.col("distance").alias("score"))
