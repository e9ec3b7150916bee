"""Each operator applied to its whole table, with the parameters of regular use: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatcast.llm import (
    byte_bpe,
    decontamination,
    language_model,
    lexical_search,
    neighbours,
    passages,
    sharding,
    shingle_join,
    source_divergence,
    token_counts,
    toxicity,
    url_filter,
    warc_package,
)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def rank_file() -> str:
    """The rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page's HTML in packaged WARC files and list the records read back."""
    return warc_package.archive_round_trip(table(spark, tables_dir, "pages"))


def scored_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document by a language model of six sevenths of them."""
    docs = table(spark, tables_dir, "documents")
    remainder = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7
    return language_model.score_documents(docs, remainder == 2)


def scored_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's toxicity, as the labels mark it."""
    return toxicity.score_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the five nearest vectors of every fiftieth one."""
    return neighbours.nearest(table(spark, tables_dir, "embeddings"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the documents whose word shingles are similar."""
    return shingle_join.similar_groups(table(spark, tables_dir, "documents"))


def leaked_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the benchmark items that documents hold."""
    return decontamination.find_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the passages that documents share, with the first document that has each."""
    return passages.find_repeats(table(spark, tables_dir, "documents"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shuffle the documents into 24 shards and report each row's shard and slot."""
    return sharding.shard_report(table(spark, tables_dir, "documents"))


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_filter.filter_urls(table(spark, tables_dir, "pages"))


def token_digests(docs: DataFrame) -> DataFrame:
    """Number of tokens, and SHA-256 of the ids and of the text that they decode to."""
    coded = byte_bpe.decode(byte_bpe.encode(docs.select("doc_id", "text"), rank_file()).drop("text"), rank_file())
    return coded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def tokenised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document, decode it again and return digests of both."""
    return token_digests(table(spark, tables_dir, "documents"))


def divergent_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare every source's vocabulary with its language's and with every other source's."""
    return source_divergence.audit_sources(table(spark, tables_dir, "documents"))


def counted_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count every document's tokens and mark those with more than 512."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.DEFINITION)
    return token_counts.count_tokens(table(spark, tables_dir, "documents"), path)


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the ten documents that match each benchmark item best."""
    return lexical_search.rank_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
