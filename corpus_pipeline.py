"""From raw documents to packed training sequences, one stored table after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchlens.llm import packing, stages
from matchlens.session import new_work_path
from matchlens.sources.tables import table_path


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return stages.drop_low_quality(docs, spark.read.parquet(table_path(sf_dir, "labels")))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return stages.drop_near_duplicates(docs)


def passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones hold."""
    return stages.cut_repeated_passages(docs)


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their credentials hidden."""
    return stages.hide_secrets(docs)


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 4,096 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", quality),
    ("near duplicates", near_duplicates),
    ("passages", passages),
    ("secrets", secrets),
    ("sequences", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is stored in the shared folder and read again."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = new_work_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
