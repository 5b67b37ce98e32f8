"""Exact deduplication of documents through keyed streaming state on disk.

Documents arrive as fingerprints. A Structured Streaming aggregation without
watermark keeps one entry per digest for ever, in RocksDB: the identifier of the
document that stays, the file that holds its text, and the number of copies.
Wherever a digest was hit again, the full texts are compared before the copies
count as such. The state can outlive a run, so every new load is also compared
with all earlier ones. Everything is DataFrame operations.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.storage import prepare, run_folder, written
from gridcast.session import exists, file_system

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB,
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",  # no disk set aside for small stores
}
NO_ID = -(1 << 63)  # stands for a null id in joins
WHITE_SPACE = "\t\n\x0b\x0c\r "


def without_space(text: Column) -> Column:
    """The text without spaces, tabs, line breaks, vertical tabs and form feeds; null is empty."""
    text = F.coalesce(text, F.lit(""))
    for char in WHITE_SPACE:
        text = F.replace(text, F.lit(char), F.lit(""))
    return text


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def best() -> Column:
    """Of equal texts the longest original stays, then the smallest id (null last)."""
    return F.max(F.struct("n_chars", F.bitwise_not("doc_id").alias("low_id"), "file"))


@contextmanager
def state_settings(spark: SparkSession) -> Iterator[None]:
    before = {key: spark.conf.get(key, None) for key in STATE_CONF}
    for key, value in STATE_CONF.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def read_state(spark: SparkSession, store: str) -> DataFrame:
    """What the store knows of every digest: digest, keep_id, file and group_size."""
    with state_settings(spark):
        state = spark.read.format("statestore").load(f"{store}/state")
    best_field, count_field = [f"value.`{c}`" for c in state.schema["value"].dataType.names]
    return state.select("key.digest", F.bitwise_not(F.col(best_field)["low_id"]).alias("keep_id"),
                        F.col(best_field)["file"].alias("file"), F.col(count_field).alias("group_size"))


def update_state(spark: SparkSession, store: str, schema) -> None:
    """Run the fingerprints that arrived since the last update through the state."""
    with state_settings(spark):
        query = (spark.readStream.schema(schema).parquet(f"{store}/arrivals/*")
                 .groupBy("digest").agg(best().alias("best"), F.count(F.lit(1)).alias("group_size"))
                 .writeStream.outputMode("update").format("noop")
                 .option("checkpointLocation", f"{store}/state").trigger(availableNow=True).start())
        query.awaitTermination()


def arrive(found: DataFrame, run: str, store: str, load: str) -> DataFrame:
    """Put the fingerprints of a load into the store in one step. If it holds the load already, that one stays."""
    spark, path = found.sparkSession, f"{store}/arrivals/{load}"
    if not exists(spark, path):
        written(found, run, "found")
        fs, source = file_system(spark, f"{run}/found")
        _, target = file_system(spark, path)
        fs.mkdirs(target.getParent())
        if not fs.rename(source, target):
            raise OSError(f"could not move {source} to {target}")
    return spark.read.schema(found.schema).parquet(path)


def with_text(docs: DataFrame, id_col: str, text_col: str, digest) -> DataFrame:
    """key, doc_id, original, file, text (without white space) and digest of documents."""
    doc_id = F.col(id_col).cast("long")
    docs = docs.select(F.coalesce(doc_id, F.lit(NO_ID)).alias("key"), doc_id.alias("doc_id"), F.col(text_col).alias("original"),
                       F.input_file_name().alias("file"))
    return docs.withColumn("text", without_space(F.col("original"))).withColumn("digest", digest(F.col("text")))


def stored_texts(known: DataFrame, id_col: str, text_col: str, digest) -> DataFrame | None:
    """The texts that ``known`` (digest, keep_id, file) points to, read from their files."""
    files = [unquote(r.file) for r in known.select("file").distinct().collect()]
    if not files:
        return None
    wanted = known.select("digest", "file", F.coalesce("keep_id", F.lit(NO_ID)).alias("key"))
    return with_text(known.sparkSession.read.parquet(*files), id_col, text_col, digest).join(wanted, ["key", "file", "digest"], "left_semi")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest=sha256,
                     store: str | None = None, load: str | None = None) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256, keep_file.

    Texts are equal when they are identical after white space is deleted. Of
    equal texts, the longest original stays, then the smallest id. A null text
    counts as empty; empty texts equal each other. A null id loses against any
    other. Rows that repeat an id and its text are counted in group_size and
    share their decision. keep_file is the file that holds the text that stays,
    empty if the documents don't come from files. Other columns are not read. ``digest`` turns a text
    into its key; texts that differ under one key are told apart.

    ``store`` is a folder that keeps the state between runs. Then the documents are also compared
    with those of all earlier loads, and keep_id and group_size cover them. A load that is repeated
    under its name ``load`` counts once. One run at a time may use a store. The texts of
    earlier documents are fetched from their Parquet files, which must still be there; of earlier
    documents that did not come from files only the digests are compared.
    """
    spark = prepare(docs.sparkSession)
    run = run_folder(spark, "exact-dedup")
    store, load = store or run, load or uuid.uuid4().hex
    text = without_space(F.col(text_col))
    found = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.char_length(text_col), F.lit(0)).alias("n_chars"),
                        digest(text).alias("digest"), F.input_file_name().alias("file"))
    arrivals = arrive(found, run, store, load)
    earlier = None
    if exists(spark, f"{store}/state"):
        own = arrivals.select("digest", F.col("doc_id").alias("own_id"), F.col("file").alias("own_file"))
        met = read_state(spark, store).where("file != ''").join(own, "digest", "left_semi")
        is_own = (met["digest"] == own["digest"]) & met["keep_id"].eqNullSafe(own["own_id"]) & (met["file"] == own["own_file"])
        earlier = written(met.join(own, is_own, "left_anti"), run, "earlier")
    update_state(spark, store, found.schema)
    state = read_state(spark, store)
    state = written(state if earlier is None else state.join(arrivals, "digest", "left_semi"), run, "kept")

    # Every hit is checked on full texts: all texts of a digest are equal if the least equals the greatest.
    key = F.coalesce("doc_id", F.lit(NO_ID)).alias("key")
    hits = written(arrivals.join(state.where("group_size > 1"), "digest").select(key, "group_size"), run, "hits")
    texts = with_text(docs, id_col, text_col, digest).join(hits.select("key"), "key", "left_semi").withColumn("new", F.lit(True))
    old = None if earlier is None else stored_texts(earlier, id_col, text_col, digest)
    if old is not None:
        texts = texts.unionByName(old.withColumn("new", F.lit(False)))
    differing = written(texts.groupBy("digest").agg(F.min("text").alias("least"), F.max("text").alias("most"))
                        .where("least != most").select("digest"), run, "differing")
    result = arrivals.drop("file").join(state, "digest")
    if not differing.isEmpty():
        mixed = texts.join(differing, "digest").select(
            "digest", "text", "doc_id", F.coalesce(F.char_length("original"), F.lit(0)).alias("n_chars"), "file", "new")
        groups = mixed.groupBy("digest", "text").agg(best().alias("best"), F.count(F.lit(1)).alias("group_size"))
        told_apart = mixed.where("new").join(groups, ["digest", "text"]).select(
            "digest", "doc_id", "n_chars", F.bitwise_not("best.low_id").alias("keep_id"),
            F.col("best.file").alias("file"), "group_size")
        result = result.join(differing, "digest", "left_anti").unionByName(told_apart)
    return result.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                         F.col("digest").alias("text_sha256"), F.col("file").alias("keep_file"))
