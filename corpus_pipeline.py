"""Preparation of a training corpus: toxicity filter, quality filter, near-duplicate removal,
benchmark decontamination and packing into token sequences.

Each stage takes (spark, docs, data_dir) and works on all documents that the stage before it
kept.  All but the last return documents with their columns; the last returns the place of
each piece of each document.

Null and empty texts are clean but too short, so the quality filter drops them.  Equal rows are
judged alike until near-duplicate removal keeps one of each group.  Rows without an id are judged
by their text like all others.  Empty tables give empty results, and further columns stay as they
are, whatever their names.
"""

from pyspark.sql import DataFrame, SparkSession

from stockyard.llm import decontamination, ngram_join, packing, quality_rules, token_counts, toxicity
from stockyard.llm.jobs import VOCABULARY, read_documents
from stockyard.session import new_run_dir
from stockyard.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return toxicity.drop_toxic(docs, read_table(spark, data_dir, "labels"))


def drop_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return quality_rules.drop_poor(docs, read_table(spark, data_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return ngram_join.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return decontamination.remove_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return packing.pack_documents(docs, token_counts.tokenizer_file(VOCABULARY))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_poor),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder.  Each stage's result is written to
    the shared work folder as Parquet and read again, so a stage that fails or loses executors
    never repeats the stages before it."""
    folder = new_run_dir(spark, "corpus_pipeline")
    docs = read_documents(spark, data_dir)
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
