"""Jobs over a folder of tables, each ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.byte_bpe import encoding_digests
from hirelens.llm.chunk_dedup import repeated_passages
from hirelens.llm.decontamination import find_leaks
from hirelens.llm.exact_dedup import equal_texts
from hirelens.llm.line_quality import judge_quality
from hirelens.llm.shuffled_shards import in_shards, write_shuffled
from hirelens.llm.simhash import near_duplicates
from hirelens.llm.suffix_dedup import remove_repeats
from hirelens.llm.token_counts import count_tokens
from hirelens.llm.token_files import stored_tokens, with_checksums, with_starts, write_token_files
from hirelens.llm.token_links import token_links
from hirelens.llm.url_rules import judge_urls
from hirelens.sources.storage import run_folder
from hirelens.sources.tables import table_path

# Hosts and paths whose pages are taken or left out; the longest rule that fits wins.
URL_RULES = [
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
]
SHARDS = 8
END_OF_DOCUMENT = 2


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 2,048."""
    return count_tokens(_read(spark, data_dir, "documents"), limit=2048)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints over 3-word shingles are within 2 bits."""
    return near_duplicates(_read(spark, data_dir, "documents"), shingle_words=3, max_bits=2)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each crawled page's URL is allowed, and by which rule."""
    return judge_urls(_read(spark, data_dir, "pages"), URL_RULES)


def shuffled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document stands in a full shuffle cut into 8 shards of even row counts."""
    folder = run_folder(spark, "shuffled_documents")
    write_shuffled(_read(spark, data_dir, "documents"), folder)
    text = F.coalesce("text", F.lit(""))
    measured = spark.read.parquet(folder).select(
        "bucket",
        "place",
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    return in_shards(measured, SHARDS).withColumn("grown_shard", F.lit(None).cast("int"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    return judge_quality(_read(spark, data_dir, "documents")).drop(
        "row", "text_hash", "host", "removed_lines"
    )


def byte_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's byte-level token ids and of what they decode to."""
    return encoding_digests(_read(spark, data_dir, "documents"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids to Parquet, and check them as read back."""
    folder = run_folder(spark, "token_files")
    write_token_files(_read(spark, data_dir, "documents"), folder, END_OF_DOCUMENT)
    return with_starts(with_checksums(stored_tokens(spark, folder)))


def repeated_document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of each document that an earlier document already holds."""
    return repeated_passages(_read(spark, data_dir, "documents")).drop("text_hash")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark passage, whole or with a few edits."""
    return find_leaks(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))


def repeated_document_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document keeps without the 50-byte strings of earlier documents."""
    return remove_repeats(_read(spark, data_dir, "documents"))


def equal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with equal texts, and which document of each stays."""
    return equal_texts(_read(spark, data_dir, "documents"))


def token_correspondence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers correspond in every document."""
    return token_links(_read(spark, data_dir, "documents"))
