"""Jobs over the tables ``documents``, ``embeddings`` and ``labels`` of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm import (byte_bpe, exact_dedup, jaccard_join, lexical_search, license_scan, line_dedup, merkle, personal_data,
                          quality, source_mix, substring_dedup, toxicity, vector_dedup)
from gridcast.sources.tables import read_table


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least three quarters of their five-word sequences."""
    return jaccard_join.similar_groups(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of each document without passages of 20 words that stand earlier."""
    return substring_dedup.kept_digests(read_table(spark, data_dir, "documents"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors of the same label with a cosine of 0.98 or more, as groups."""
    return vector_dedup.similar_vectors(read_table(spark, data_dir, "embeddings"))


def source_mix_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources by weight takes from each document."""
    return source_mix.mix_sources(read_table(spark, data_dir, "documents"))[0]


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's tokens and of the text that they decode to."""
    return byte_bpe.round_trip_digests(read_table(spark, data_dir, "documents"), byte_bpe.read_ranks())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learnt from the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    machine = toxicity.learn_from_tables(docs, read_table(spark, data_dir, "labels"))
    return toxicity.score(docs, machine).select(
        "doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers of every document: counts and a
    digest of those in standard form, and all spans as text."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents"))
    joined = {side: F.array_join(F.transform(side, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",") for side in ("base", "every")}
    order = F.array_sort(F.concat("base", "added"), lambda a, b: a["start"] - b["start"])
    counts = [F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.withColumn("every", order).select(
        "doc_id", *counts, F.sha2(joined["base"].cast("binary"), 256).alias("base_sha256"), joined["every"].alias("spans"))


def repeated_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the blocks of lines that it shares with an earlier one."""
    return line_dedup.without_repeated_lines(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learnt from the agreement of rough rules."""
    return quality.quality_scores(read_table(spark, data_dir, "documents"))


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in a Merkle manifest of the corpus, and whether its text still
    leads to the published root after line breaks were deleted from about half of the texts."""
    docs = read_table(spark, data_dir, "documents")
    columns = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    text = F.col("text")
    altered = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0) & text.contains("\n")
    leaves = docs.withColumn("leaf", merkle.row_digest([*columns, text])).withColumn(
        "leaf_now", F.when(altered, merkle.row_digest([*columns, F.replace(text, F.lit("\n"), F.lit(""))])).otherwise(F.col("leaf")))
    found = merkle.manifest(leaves, carry=["leaf_now"]).withColumn("folded_root", merkle.fold(F.col("leaf_now"), F.col("path")))
    return found.select("doc_id", "leaf", "subroot", "root", merkle.path_digest(F.col("path")).alias("proof_sha256"),
                        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that resemble each benchmark item most, to find leaked test data."""
    return lexical_search.search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document names or whose notices it holds."""
    found = license_scan.scan(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_base", "first_word", "last_word",
                        *[F.array_join(F.array_sort(F.array_distinct(c)), ",").alias(c) for c in ("base_labels", "labels")], "score")
