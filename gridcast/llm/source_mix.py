"""Mixing documents of several sources to target weights.

Every source's documents are shuffled and cut into equal blocks of words. The mix
is a schedule of slots. Slot k stands at the k-th van der Corput point, and the
cumulative weights of the sources tell which source owns that point, so every
stretch of the schedule holds the sources close to their weights. The r-th slot
of a source takes its r-th block, starting over when the blocks run out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm.storage import prepare, run_folder, written

BITS = 17  # a slot takes at most about the 2 ** BITS-th part of all words
LEAST_BLOCKS = 16  # of a source, however small, if it has as many words
MAX_REPEATS = 3
CHUNKS = 1024  # parts in which a source is added up


def word_count(text: Column) -> Column:
    """Number of runs of characters other than white space; null has none."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """``sizes`` is (source, size). Gives for each source: number, source_size, target.

    Sources in code point order, null last, weigh 1, 2, 3 and so on repeating, and
    share all words by weight. A source's target stops at MAX_REPEATS times its
    size; what exceeds it is shared by the others in the same way.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    numbered = totals.withColumn("number", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())).cast("int"))
    weighted = numbered.withColumn("weight", (F.col("number") - 1) % 3 + 1).withColumn("limit", MAX_REPEATS * F.col("source_size"))
    # Sources reach their limit in the order of limit / weight. A source stays at its limit
    # if the words left for it and all later ones would give it more than that.
    by_ratio = Window.orderBy(F.col("limit") / F.col("weight"), "number")
    earlier, later = by_ratio.rowsBetween(Window.unboundedPreceding, -1), by_ratio.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = weighted.withColumn("level", (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(earlier), F.lit(0)))
                                / F.sum("weight").over(later))
    stopped = level.withColumn("stopped", F.col("limit") <= F.col("level") * F.col("weight"))
    final = F.max(F.when(~F.col("stopped"), F.col("level"))).over(everything)
    return stopped.select("source", "number", "source_size",
                          F.when(F.col("stopped"), F.col("limit")).otherwise(final * F.col("weight")).cast("double").alias("target"))


def schedule(targets: DataFrame, bits: int = BITS) -> DataFrame:
    """The slots of the mix: slot (its place in the training order), number of the source,
    its blocks, the block taken, and turn, which counts how often it was taken before.

    A source is cut into blocks of about the 2 ** ``bits``-th part of all words, a small
    one into smaller blocks, so the number of slots grows with the number of sources.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    share = F.sum("target").over(everything) / (1 << bits)
    blocks = F.greatest(F.lit(1), F.least(F.lit(LEAST_BLOCKS), "source_size"), F.coalesce(F.round(F.try_divide("source_size", share)), F.lit(1))).cast("long")
    cut = targets.withColumn("blocks", blocks)
    wanted = cut.withColumn("wanted", F.coalesce(F.try_divide("target", "source_size") * F.col("blocks"), F.lit(0.0)))
    upto = F.sum("wanted").over(Window.orderBy("number"))
    edges = wanted.withColumn("upto", F.round(upto).cast("long")).withColumn(
        "from", F.coalesce(F.lag("upto").over(Window.orderBy("number")), F.lit(0))).withColumn(
        "bits", F.length(F.bin(F.max("upto").over(everything))))
    # Cell c of the weights holds the van der Corput point whose number is c with its bits reversed.
    cells = edges.where("upto > from").select("number", "blocks", "bits", F.explode(F.sequence("from", F.col("upto") - 1)).alias("cell"))
    slot = F.conv(F.reverse(F.lpad(F.bin("cell"), F.col("bits"), F.lit("0"))), 2, 10).cast("long")
    ranked = cells.withColumn("slot", slot).withColumn("rank", F.row_number().over(Window.partitionBy("number").orderBy("slot")) - 1)
    return (ranked.select("slot", "number", "blocks", (F.col("rank") % F.col("blocks")).alias("block"), F.floor(F.col("rank") / F.col("blocks")).alias("turn"))
            .where(F.col("turn") < MAX_REPEATS))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                bits: int = BITS) -> tuple[DataFrame, DataFrame]:
    """Two tables: the documents (doc_id, source, size, source_size, target, taken),
    one row each, and the pieces of the mix (slot, doc_id, first_word, words): read in
    the order of slot and first_word they are the training order.

    size is the number of words; a null text has none. taken counts the words that
    the mix takes from a document, repeats included; no document is taken more
    than MAX_REPEATS times. A null source is a source of its own. Rows that
    repeat an id are documents of their own. The order within a source depends only on
    the ids, so runs agree. Other columns are not read.
    """
    spark = prepare(docs.sparkSession)
    run = run_folder(spark, "source-mix")
    sizes = written(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(source_col).cast("string").alias("source"),
                                word_count(F.col(text_col)).alias("size")), run, "sizes")
    targets = written(source_targets(sizes), run, "targets")
    slots = written(schedule(targets, bits), run, "slots")

    # Each document's first word within its shuffled source, added up in two levels.
    known = targets.select(F.col("source").alias("name"), "number", "source_size", "target")
    dealt = (sizes.join(known, F.col("source").eqNullSafe(F.col("name"))).drop("name")
             .withColumn("place", F.xxhash64("doc_id", F.lit("mix"))).withColumn("chunk", F.pmod("place", F.lit(CHUNKS))))
    chunks = dealt.groupBy("number", "chunk").agg(F.sum("size").alias("in_chunk"))
    chunks = chunks.select("number", "chunk", (F.sum("in_chunk").over(Window.partitionBy("number").orderBy("chunk"))
                                               - F.col("in_chunk")).alias("before"))
    within = Window.partitionBy("number", "chunk").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    first = F.col("before") + F.sum("size").over(within) - F.col("size")
    placed = written(dealt.join(chunks, ["number", "chunk"]).withColumn("start", first)
                     .select("doc_id", "source", "size", "number", "source_size", "target", "start"), run, "placed")

    blocks = slots.groupBy("number").agg(F.first("blocks").alias("blocks"))
    cut = placed.where("size > 0").join(blocks, "number").withColumn("block", F.explode(F.expr(
        "sequence(start * blocks div source_size, (start + size - 1) * blocks div source_size)")))
    # Block b starts at the first word w with w * blocks div source_size = b.
    begin, end = (F.expr(f"((block + {k}) * source_size + blocks - 1) div blocks") for k in (0, 1))
    cut = cut.withColumn("from", F.greatest("start", begin)).withColumn("words", F.least(F.col("start") + F.col("size"), end) - F.col("from"))
    pieces = written(cut.join(slots.drop("blocks"), ["number", "block"]).select(
        "slot", "doc_id", (F.col("from") - F.col("start")).alias("first_word"), "words", "number", "start"), run, "pieces")
    taken = pieces.groupBy("number", "start").agg(F.sum("words").alias("words"))
    result = placed.join(taken, ["number", "start"], "left").select(
        "doc_id", "source", "size", "source_size", "target",
        F.when(F.col("size") > 0, F.coalesce("words", F.lit(0))).otherwise(0).cast("long").alias("taken"))
    return result, pieces.drop("number", "start")
