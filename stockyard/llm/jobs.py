"""Corpus jobs: each takes a session and a data folder and returns a DataFrame."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.llm import (
    decontamination,
    language_model,
    licenses,
    line_dedup,
    ngram_join,
    packing,
    quality_rules,
    sharding,
    token_counts,
    toxicity,
    url_filters,
)
from stockyard.session import share_package
from stockyard.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    share_package(spark)
    return read_table(spark, data_dir, "documents")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over 2048 tokens."""
    definition = token_counts.tokenizer_file(VOCABULARY)
    return token_counts.token_counts(read_documents(spark, data_dir), definition)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and number of links of every document, joined on five-word n-grams at 0.8."""
    return ngram_join.ngram_join(read_documents(spark, data_dir))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every piece of every document in sequences of 2048 tokens."""
    definition = token_counts.tokenizer_file(VOCABULARY)
    return packing.pack_documents(read_documents(spark, data_dir), definition)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and quality verdict of every document."""
    return quality_rules.judge_quality(
        read_documents(spark, data_dir), read_table(spark, data_dir, "labels")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document in a reproducible shuffle over 24 shards."""
    return sharding.shard_documents(read_documents(spark, data_dir))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block verdict of every page."""
    return url_filters.judge_pages(read_table(spark, data_dir, "pages"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that stand in benchmark passages, and the items concerned."""
    benchmark = read_table(spark, data_dir, "benchmark")
    found = F.col("found")
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    return (
        decontamination.with_matches(documents, benchmark, "found")
        .select(
            "doc_id",
            "found.n_words",
            "found.n_hit",
            F.size("found.items").cast("long").alias("n_items"),
            F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
            decontamination.is_contaminated(found).alias("contaminated"),
            "found.spans",
            "found.matches",
        )
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity.toxicity_report(
        read_documents(spark, data_dir), read_table(spark, data_dir, "labels")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence names and notices in every document."""
    return licenses.license_report(read_documents(spark, data_dir))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document under counts of the whole corpus."""
    return language_model.backoff_scores(read_documents(spark, data_dir))


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document, those it loses because other documents have them, and a digest
    of the rest."""
    return line_dedup.line_report(read_documents(spark, data_dir))
