"""Jobs over a folder of tables: each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.llm import bpe, licenses, mixing, near_duplicates, phrases, quality, repeats, secrets, token_files, vectors
from ratelens.session import work_dir
from ratelens.sources.tables import read_table


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses that each document names or quotes, and where the standard phrases stand."""
    return licenses.license_report(licenses.scan_licenses(read_table(spark, data_dir, "documents")))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and quality verdict of each document."""
    return quality.quality_verdicts(read_table(spark, data_dir, "documents"))


def packed_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents into packed token files and list what a reader finds in them."""
    folder = work_dir(spark, "token-files")
    files = token_files.write_token_files(read_table(spark, data_dir, "documents"), folder)
    found = token_files.read_token_files(spark, folder, files)
    return found.select("doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to, and whether it stays."""
    found = near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), "kept")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents in training order under temperature mixing, once for each pass that takes them."""
    mixed = mixing.mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select("doc.doc_id", "doc.source", "pass", "weight", "position")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat passages of earlier ones, and a digest of the rest."""
    left = repeats.remove_repeats(read_table(spark, data_dir, "documents"))
    return left.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in each document, by kind and place."""
    return secrets.secret_report(secrets.with_finds(read_table(spark, data_dir, "documents"), columns=["doc_id"]))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document by byte-level BPE, decode it again, and return digests of both."""
    return bpe.round_trip_report(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return vectors.top_matches(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which benchmark items each document quotes, and how many of its words stand in them."""
    index = phrases.build_index(read_table(spark, data_dir, "documents"))
    return phrases.contamination_report(phrases.find_items(index, read_table(spark, data_dir, "benchmark")))
