"""Ingest of raw gateway telemetry into clean and quarantine tables.

A raw row is rejected, with the first reason that applies, when its reading
time cannot be parsed (``unparseable``), its site is not registered
(``unknown_site``), its time is later than its receipt (``after_receipt``) or
earlier than the site's commissioning (``before_commissioning``). Re-sent
copies repeat the whole row under the same ``row_id`` and count once; a
double-logged reading (new ``row_id``, same time) is kept. NaN signals become
null. Clean telemetry is written partitioned by UTC date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast import config
from gridcast.functions.timeparse import parse_reading_time
from gridcast.session import join_register

REQUIRED_COLUMNS = ("row_id", "site_id", "reading_time", "received_at", config.PV_COLUMN)

REASONS = ("unparseable", "unknown_site", "after_receipt", "before_commissioning")

QUARANTINE_COLUMNS = ("row_id", "site_id", "reading_time", "received_at", "reason")


def check_schema(raw: DataFrame) -> list[int]:
    """Fail on missing required columns; return the charger ids of the layout."""
    missing = [c for c in REQUIRED_COLUMNS if c not in raw.columns]
    if missing:
        raise ValueError(f"raw telemetry lacks required columns: {missing}")
    ids = config.discover_charger_ids(raw.columns)
    if not ids:
        raise ValueError("raw telemetry has no charger power or connected column")
    return ids


def clean_columns(charger_ids=config.DEFAULT_CHARGER_IDS) -> list[str]:
    return (["row_id", "site_id", "ts", "received_at", *config.SITE_SIGNALS]
            + config.charger_columns(charger_ids) + ["gateway_msg", "date"])


def _signal(columns, name: str) -> Column:
    """A signal as double with NaN mapped to null; absent columns are null."""
    if name not in columns:
        return F.lit(None).cast("double").alias(name)
    c = F.col(name).cast("double")
    return F.when(~F.isnan(c), c).alias(name)


def with_reason(rows: DataFrame, sites: DataFrame) -> DataFrame:
    """Attach the rejection reason (null when valid) from ts, site and receipt."""
    register = sites.select("site_id", F.col("commissioned_at").alias("_commissioned_at"),
                            F.lit(True).alias("_registered"))
    rows = join_register(rows, register, "site_id", "left")
    reason = (
        F.when(F.col("ts").isNull(), F.lit("unparseable"))
        .when(F.col("_registered").isNull(), F.lit("unknown_site"))
        .when(F.col("ts") > F.col("received_at"), F.lit("after_receipt"))
        .when(F.col("ts") < F.col("_commissioned_at"), F.lit("before_commissioning"))
    )
    return rows.withColumn("reason", reason).drop("_commissioned_at", "_registered")


def classify(raw: DataFrame, sites: DataFrame, charger_ids=None) -> DataFrame:
    """Every raw row with its parsed ``ts``, normalised signals and ``reason``.

    ``reason`` is null for a valid row. Rows are not deduplicated here.
    """
    layout_ids = check_schema(raw)
    ids = list(charger_ids) if charger_ids is not None else layout_ids
    columns = set(raw.columns)
    ts = parse_reading_time(F.col("reading_time"))
    rows = raw.select(
        F.col("row_id").cast("bigint").alias("row_id"), "site_id",
        ts.alias("ts"), F.col("received_at"), F.col("reading_time"),
        *[_signal(columns, c) for c in config.SITE_SIGNALS],
        *[_signal(columns, c) for c in config.charger_columns(ids)],
        (F.col("gateway_msg") if "gateway_msg" in columns
         else F.lit(None).cast("string")).alias("gateway_msg"),
    )
    return with_reason(rows, sites).withColumn("date", F.to_date("ts"))


def valid_rows(raw: DataFrame, sites: DataFrame, charger_ids=None) -> DataFrame:
    """Valid rows, re-sent copies included, in the clean telemetry layout (lazy)."""
    rows = classify(raw, sites, charger_ids)
    ids = charger_ids or config.discover_charger_ids(raw.columns)
    return rows.where(F.col("reason").isNull()).select(*clean_columns(ids))


def is_copy(*ids: str) -> Column:
    """True for all but one of the rows that are equal in ``ids``.

    Copies are rare, so tables of the rows seen so far would hold nearly every row, once
    before the exchange and once after it. Sorted rows need no such table, and a sort can spill.
    """
    return F.lag(F.lit(True), 1, False).over(Window.partitionBy(*ids).orderBy(ids[0]))


def clean_telemetry(raw: DataFrame, sites: DataFrame, charger_ids=None) -> DataFrame:
    """Valid rows, one per ``row_id``, in the clean telemetry layout (lazy)."""
    rows = valid_rows(raw, sites, charger_ids)
    return rows.withColumn("_copy", is_copy("row_id", "site_id")).where(~F.col("_copy")).drop("_copy")


def quarantine(raw: DataFrame, sites: DataFrame) -> DataFrame:
    """Rejected rows, one per ``row_id``, with the reason (lazy).

    Reads only the four columns it reports.
    """
    rows = raw.select(F.col("row_id").cast("bigint").alias("row_id"), "site_id",
                      "reading_time", "received_at",
                      parse_reading_time(F.col("reading_time")).alias("ts"))
    bad = with_reason(rows, sites).where(F.col("reason").isNotNull())
    return bad.select(*QUARANTINE_COLUMNS).dropDuplicates(["row_id"])


def normalize_timestamps(raw: DataFrame) -> DataFrame:
    """Each distinct ``row_id`` with its raw text, parsed UTC ``ts`` and ``parsed`` flag."""
    ts = parse_reading_time(F.col("reading_time"))
    out = raw.select("row_id", "reading_time", ts.alias("ts"))
    out = out.dropDuplicates(["row_id"])
    return out.withColumn("parsed", F.col("ts").isNotNull())


def shards_for(raw: DataFrame, shard_bytes: int = 512 << 20) -> int:
    """Shards per day so that each holds about ``shard_bytes`` of the input, 8 at least."""
    size = int(str(raw._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    days = raw.agg(F.date_diff(F.max("received_at"), F.min("received_at"))).first()[0] or 0
    return max(8, size // ((days + 1) * shard_bytes) + 1)


def write_clean(clean: DataFrame, path: str, shards_per_day: int = 8, mode: str = "overwrite") -> None:
    """Write clean telemetry partitioned by date in one shuffle.

    Rows are spread over ``shards_per_day`` hash shards of ``row_id`` within
    each date, so deduplication and the date-partitioned write share one
    exchange, a hot site is split over many tasks, and each task writes few
    files.
    """
    shard = F.pmod(F.xxhash64("row_id"), F.lit(shards_per_day))
    cols = clean.columns
    staged = clean.withColumn("_shard", shard).repartition("date", "_shard")
    (staged.withColumn("_copy", is_copy("date", "_shard", "row_id")).where(~F.col("_copy")).select(*cols)
     .write.mode(mode).partitionBy("date").parquet(path))


def ingest(raw: DataFrame, sites: DataFrame, clean_path: str, quarantine_path: str,
           charger_ids=None, shards_per_day: int | None = None) -> None:
    """Write the clean table (partitioned by date) and the quarantine table.

    Without ``shards_per_day`` the number follows from the size of the input.

    The quarantine pass reads only the four columns it reports, so its scan
    is a small fraction of the clean pass.
    """
    rows = classify(raw, sites, charger_ids)
    ids = charger_ids or config.discover_charger_ids(raw.columns)
    valid = rows.where(F.col("reason").isNull()).select(*clean_columns(ids))
    write_clean(valid, clean_path, shards_per_day or shards_for(raw))
    quarantine(raw, sites).write.mode("overwrite").parquet(quarantine_path)
