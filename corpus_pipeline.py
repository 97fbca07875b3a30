"""Cleaning a corpus for language-model training, stage by stage.

Each stage takes (spark, docs, data_dir) and returns the documents for the next
one. `run` applies all stages to a folder's documents; between stages the
documents are written as Parquet under the shared checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edulake.llm import contamination, near_duplicates, pieces, quality, site_lines
from edulake.llm.storage import read_corpus, written


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the weakly supervised scorer does not take for junk."""
    verdicts = quality.quality(docs, quality.train(docs)).where("quality < 0.5").select("doc_id").distinct()
    return docs.join(verdicts, "doc_id", "left_anti").select(docs.columns)


def without_site_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The same documents without the boilerplate lines of their source."""
    cleaned = site_lines.without_boilerplate(docs).drop("n_dropped_lines")
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def one_of_each_class(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of near-duplicate documents the one with the least id."""
    copies = near_duplicates.near_duplicate_classes(docs).where("class_id != doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    leaks = contamination.benchmark_passages(docs, read_corpus(spark, data_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def as_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The piece ids of every document, ready for training."""
    model = pieces.PieceModel(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL))
    return pieces.with_pieces(docs, model).select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality", good_documents),
    ("site lines", without_site_lines),
    ("near duplicates", one_of_each_class),
    ("benchmarks", without_benchmarks),
    ("pieces", as_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = read_corpus(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
