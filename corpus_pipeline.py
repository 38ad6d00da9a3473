"""From raw documents to token ids: clean, deduplicate, decontaminate, encode.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the one before it kept.
Its result is written as Parquet and read back, so a lost executor or a failed stage never
costs the work of earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.byte_bpe import encode_and_decode
from hirelens.llm.chunk_dedup import cut_passages, repeated_passages
from hirelens.llm.decontamination import find_leaks, without_leaks
from hirelens.llm.line_quality import keep_good_text
from hirelens.llm.simhash import keep_one_per_component, near_duplicates
from hirelens.sources.storage import run_folder
from hirelens.sources.tables import table_path


def _with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and cut boilerplate lines from the rest."""
    return _with_length(keep_good_text(docs))


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return keep_one_per_component(docs, near_duplicates(docs, shingle_words=3, max_bits=2))


def passage_removal(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that earlier documents hold; documents with no word left go."""
    return _with_length(cut_passages(docs, repeated_passages(docs)).filter(F.col("text").rlike(r"\S")))


def benchmark_removal(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return without_leaks(docs, find_leaks(docs, spark.read.parquet(table_path(data_dir, "benchmark"))))


def encoding(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, with the text that they decode to."""
    return encode_and_decode(docs).select(
        "doc_id", F.size("ids").alias("n_tokens"), "ids", F.col("decoded").cast("string").alias("text")
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicate_removal", near_duplicate_removal),
    ("passage_removal", passage_removal),
    ("benchmark_removal", benchmark_removal),
    ("encoding", encoding),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables; returns the encoded documents."""
    folder = run_folder(spark, "corpus_pipeline")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
