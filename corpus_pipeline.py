"""The corpus pipeline: from raw documents to packed training sequences.

``STAGES`` lists the stages in order. Each takes the session, the documents that the stage before
kept, and the data folder. ``run`` writes every stage's result as Parquet before the next one reads
it, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotrack.llm.line_dedup import drop_repeated_lines
from velotrack.llm.mixing import mix_sources
from velotrack.llm.packing import pack_documents
from velotrack.llm.queries import tempered_weight
from velotrack.llm.repetition import drop_repetitive
from velotrack.llm.simhash import drop_near_duplicates
from velotrack.tables import load
from velotrack.workspace import new_work_dir


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too short or repeat themselves."""
    return drop_repetitive(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that exactly or nearly repeat an earlier line of the corpus."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints differ in at most two bits."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents to the target weights of their sources and shuffle them."""
    return mix_sources(docs, tempered_weight())


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("source mix", source_mix),
    ("sequences", sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; stage results are kept below the checkpoint folder."""
    docs = load(spark, data_dir, "documents")
    for name, stage in STAGES:
        folder = new_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
