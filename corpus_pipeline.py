"""From raw documents to token ids, in stages.

Each stage takes all documents that the one before it kept, is written as
Parquet and read again, so a lost executor never costs more than one stage. All
stages but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm import byte_bpe, exact_dedup, jaccard_join, source_mix, storage, toxicity
from gridcast.sources.tables import read_table


def with_row_ids(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Adds ``row_id``, which tells all rows apart and has the order of doc_id, null last.

    It is doc_id itself unless an id is null or repeated; then the rows are sorted and numbered.
    """
    if docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        return docs.withColumn("row_id", F.col("doc_id"))
    # The second key deals out the rows of a frequent id.
    ordered = docs.withColumn("row_id", F.monotonically_increasing_id()).orderBy(F.col("doc_id").asc_nulls_last(), "row_id")
    return storage.written(ordered.withColumn("row_id", F.monotonically_increasing_id()), storage.run_folder(spark, "row-ids"), "documents")


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose row_id is not a doc_id in ``rejected``. Both sides are
    dealt out by id at any size, so the cost grows evenly with the input."""
    ids = rejected.select(F.col("doc_id").alias("rejected_id"))
    return docs.join(ids.hint("merge"), F.col("row_id") == F.col("rejected_id"), "left_anti").drop("row_id")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that score 0.5 or more; the scorer learns from the folder's labels."""
    machine = toxicity.learn_from_tables(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return toxicity.keep_clean(docs, machine)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of equal texts."""
    docs = with_row_ids(spark, docs)
    return without(docs, exact_dedup.exact_duplicates(docs, "row_id").where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group linked by shared word sequences."""
    docs = with_row_ids(spark, docs)
    return without(docs, jaccard_join.similar_groups(docs, "row_id").where("doc_id != component_id"))


def mix_by_weight(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that the sources reach their target shares.

    A document appears as often as the mix takes its words, rounded; one without
    words does not appear.
    """
    numbered = with_row_ids(spark, docs)
    taken, _ = source_mix.mix_sources(numbered, "row_id")
    times = F.round(F.try_divide("taken", "size")).cast("int")
    copies = taken.select(F.col("doc_id").alias("mixed_id"), times.alias("mixed_times")).where("mixed_times > 0")
    mixed = numbered.join(copies.hint("merge"), F.col("row_id") == F.col("mixed_id"))
    return mixed.withColumn("mixed_turn", F.explode(F.sequence(F.lit(1), F.col("mixed_times")))).select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document of the mix."""
    return byte_bpe.encode(docs, byte_bpe.read_ranks())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("source mixing", mix_by_weight),
    ("byte-level BPE", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    folder = storage.run_folder(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = storage.written(stage(spark, docs, sf_dir), folder, f"stage-{number}")
    return docs
