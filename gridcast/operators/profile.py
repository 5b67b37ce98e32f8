"""Descriptive analytics and data-quality reports of telemetry and registers.

Most reports are single aggregations with map-side partial aggregation, so a
hot site's rows are combined in every task before anything is shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast import config
from gridcast.functions.timeparse import bucket_start
from gridcast.operators import timeseries as tsops
from gridcast.sources.telemetry import is_copy

KEYS = ("site_id",)


def _ids(df: DataFrame, charger_ids):
    return list(charger_ids) if charger_ids is not None else config.discover_charger_ids(df.columns)


def _reporting_ids(ids, present) -> Column:
    """Sorted array of the ids whose ``present(id)`` flag column is true."""
    arr = F.array(*[F.when(present(i), F.lit(i)) for i in ids])
    return F.filter(arr, lambda x: x.isNotNull())


def _power_or_connected(i) -> Column:
    return F.max(F.col(f"charger_{i}_power").isNotNull() | F.col(f"charger_{i}_connected").isNotNull())


def discover_chargers(clean: DataFrame, charger_ids=None, keys=KEYS) -> DataFrame:
    """Per site, the charger ids whose power or connected signal is ever non-null."""
    ids = _ids(clean, charger_ids)
    flags = clean.groupBy(*keys).agg(*[_power_or_connected(i).alias(f"_r{i}") for i in ids])
    found = _reporting_ids(ids, lambda i: F.col(f"_r{i}"))
    return flags.select(*keys, found.cast("array<int>").alias("charger_ids"),
                        F.size(found).cast("int").alias("n_chargers"))


def telemetry_coverage(rows: DataFrame, charger_ids=None, keys=KEYS) -> DataFrame:
    """Reporting chargers, rows and first/last time per site, in one pass.

    ``rows`` are valid readings, of which re-sent copies count once. To find them, rows travel
    with one bit for each charger instead of its signals.
    """
    ids = _ids(rows, charger_ids)
    bits = {}
    for start in range(0, len(ids), 63):
        reports = [F.when(F.col(f"charger_{i}_power").isNotNull() | F.col(f"charger_{i}_connected").isNotNull(), F.lit(1 << k))
                   .otherwise(F.lit(0)).cast("bigint") for k, i in enumerate(ids[start:start + 63])]
        bits[f"_reports_{start}"] = reduce(Column.bitwiseOR, reports)
    slim = rows.select(*keys, "row_id", "ts", *[c.alias(name) for name, c in bits.items()])
    once = slim.withColumn("_copy", is_copy("row_id", *keys)).where(~F.col("_copy"))
    n_chargers = reduce(Column.__add__, [F.bit_count(F.bit_or(name)) for name in bits], F.lit(0))
    return once.groupBy(*keys).agg(
        n_chargers.cast("int").alias("n_chargers"), F.count(F.lit(1)).alias("n_rows"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


PROFILE_SIGNALS = (config.PV_COLUMN, config.DEMAND_COLUMN, config.CONNECTED_COLUMN)


def _long_signals(df: DataFrame, signals, keys) -> DataFrame:
    stacked = F.explode(F.array(*[
        F.struct(F.lit(s).alias("signal"), F.col(s).cast("double").alias("value")) for s in signals]))
    return df.select(*keys, stacked.alias("_s")).select(*keys, "_s.signal", "_s.value")


def signal_profile(features: DataFrame, signals=PROFILE_SIGNALS, keys=KEYS) -> DataFrame:
    """Count, mean, sample std, min, exact interpolated quartiles and max per
    site and signal. A site holds at most one row per interval of its span,
    so the exact percentile's per-group buffer is bounded."""
    long = _long_signals(features, signals, keys)
    q = F.percentile("value", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    agg = long.groupBy(*keys, "signal").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        q.alias("_q"), F.max("value").alias("max"))
    return agg.select(*keys, "signal", "count", "mean", "std", "min",
                      F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                      F.col("_q")[2].alias("p75"), "max")


APPROX_QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95)


def signal_profile_approx(clean: DataFrame, quantiles=APPROX_QUANTILES, accuracy: int = 10_000,
                          keys=KEYS, charger_ids=None) -> DataFrame:
    """Approximate quantiles of raw PV and per-row demand over all clean rows.

    Uses a mergeable quantile sketch with relative rank error 1/accuracy, so
    the aggregation is partial on the map side and suits any row count; the
    count stays exact.
    """
    rows = tsops.site_totals(clean, charger_ids)
    long = _long_signals(rows, (config.PV_COLUMN, config.DEMAND_COLUMN), keys)
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    agg = long.groupBy(*keys, "signal").agg(
        F.count("value").alias("n"), F.percentile_approx("value", qs, accuracy).alias("_v"))
    pairs = F.arrays_zip(qs.alias("q"), F.col("_v").alias("value"))
    out = agg.select(*keys, "signal", "n", F.explode(
        F.when(F.col("_v").isNotNull(), pairs).otherwise(
            F.arrays_zip(qs.alias("q"), F.array_repeat(F.lit(None).cast("double"), len(quantiles))
                         .alias("value")))).alias("_p"))
    return out.select(*keys, "signal", F.col("_p.q").alias("q"), "n", F.col("_p.value").alias("value"))


CORRELATION_VARIABLES = (config.PV_COLUMN, config.DEMAND_COLUMN, "solar_radiation",
                         "temperature", "hour_sin", "hour_cos")


def signal_correlation(features: DataFrame, variables=CORRELATION_VARIABLES, keys=KEYS,
                       decimals: int = 2) -> DataFrame:
    """Pearson correlation of every ordered pair, rounded half to even.

    Each unordered pair is computed once over the rows where both values are
    present and mirrored, so the matrix is exactly symmetric. A pair with
    fewer than two rows or a constant side is null.
    """
    aggs, pairs = [], []
    for i, x in enumerate(variables):
        for y in variables[i:]:
            both = F.col(x).isNotNull() & F.col(y).isNotNull()
            xv, yv = F.when(both, F.col(x)), F.when(both, F.col(y))
            name = f"_c_{i}_{variables.index(y)}"
            r = F.try_divide(F.covar_samp(xv, yv), F.stddev_samp(xv) * F.stddev_samp(yv))
            aggs.append(r.alias(name))
            pairs.append((x, y, name))
    agg = features.groupBy(*keys).agg(*aggs)
    entries = []
    for x, y, name in pairs:
        entries.append(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), F.col(name).alias("c")))
        if x != y:
            entries.append(F.struct(F.lit(y).alias("x"), F.lit(x).alias("y"), F.col(name).alias("c")))
    out = agg.select(*keys, F.explode(F.array(*entries)).alias("_e"))
    return out.select(*keys, "_e.x", "_e.y", F.bround("_e.c", decimals).alias("corr"))


def charger_meters(clean: DataFrame, charger_ids=None, keys=KEYS) -> DataFrame:
    """Long meter table: one row per clean row and charger with an energy or
    charging value. Values are copied unchanged, counter drops included."""
    ids = _ids(clean, charger_ids)
    entries = F.array(*[F.struct(
        F.lit(i).cast("int").alias("charger_id"),
        F.col(f"charger_{i}_energy").alias("energy_wh"),
        F.col(f"charger_{i}_charging").alias("charging")) for i in ids])
    long = clean.select(*keys, "ts", "row_id", F.inline(entries))
    long = long.where(F.col("energy_wh").isNotNull() | F.col("charging").isNotNull())
    return long.select(*keys, "charger_id", "ts", "row_id", "energy_wh", "charging")


def meter_usage(meters: DataFrame, keys=KEYS, segment_minutes: int = config.INTERVAL_MINUTES) -> DataFrame:
    """Delivered kWh and charging share per site and charger.

    Energy is the sum of positive steps between consecutive non-null counter
    readings (ordered by time, then row id), so a counter reset adds nothing.
    Steps are taken inside short time segments, then the step from each
    segment's last reading to the next non-empty segment's first reading is
    added; no ordered pass ever holds more than one segment of one charger.
    The charging share weights every non-null flag reading equally.
    """
    key = [*keys, "charger_id"]
    energy = meters.where(F.col("energy_wh").isNotNull()).select(
        *key, "ts", "row_id", "energy_wh",
        bucket_start(F.col("ts"), segment_minutes).alias("_seg"))
    inner = Window.partitionBy(*key, "_seg").orderBy("ts", "row_id")
    step = F.col("energy_wh") - F.lag("energy_wh").over(inner)
    order = F.struct("ts", "row_id")
    seg = (energy.withColumn("_step", step).groupBy(*key, "_seg").agg(
        F.sum(F.when(F.col("_step") > 0, F.col("_step"))).alias("_inside"),
        F.min_by("energy_wh", order).alias("_first"),
        F.max_by("energy_wh", order).alias("_last")))
    across = Window.partitionBy(*key).orderBy("_seg")
    jump = F.col("_first") - F.lag("_last").over(across)
    seg = seg.withColumn("_jump", F.when(jump > 0, jump))
    kwh = seg.groupBy(*key).agg(
        ((F.coalesce(F.sum("_inside"), F.lit(0.0)) + F.coalesce(F.sum("_jump"), F.lit(0.0)))
         / 1000.0).alias("total_energy_delivered_kwh"))
    share = meters.groupBy(*key).agg(
        F.coalesce(F.avg("charging") * 100.0, F.lit(0.0)).alias("pct_time_charging"))
    return share.join(kwh, key, "full").select(
        *key, F.coalesce("total_energy_delivered_kwh", F.lit(0.0)).alias("total_energy_delivered_kwh"),
        F.coalesce("pct_time_charging", F.lit(0.0)).alias("pct_time_charging"))


def charger_utilization(clean: DataFrame, charger_ids=None, keys=KEYS) -> DataFrame:
    """Usage of each charger in its site's discovered list; zeros without readings."""
    usage = meter_usage(charger_meters(clean, charger_ids, keys), keys)
    found = discover_chargers(clean, charger_ids, keys).select(
        *keys, F.explode("charger_ids").alias("charger_id"))
    out = found.join(usage, [*keys, "charger_id"], "left")
    return out.select(*keys, "charger_id",
                      F.coalesce("total_energy_delivered_kwh", F.lit(0.0)).alias("total_energy_delivered_kwh"),
                      F.coalesce("pct_time_charging", F.lit(0.0)).alias("pct_time_charging"))


def charger_utilization_by_register(clean: DataFrame, chargers: DataFrame, charger_ids=None) -> DataFrame:
    """Every registered charger with its usage, model and rating; chargers
    that never report get zeros and ``reporting`` false."""
    usage = meter_usage(charger_meters(clean, charger_ids)).withColumn("_rep", F.lit(True))
    reg = chargers.select("charger_serial", "site_id", F.col("charger_id").cast("int"),
                          "model_name", "rated_power_w")
    out = reg.join(usage, ["site_id", "charger_id"], "left")
    return out.select("charger_serial", "site_id", "charger_id", "model_name", "rated_power_w",
                      F.coalesce("_rep", F.lit(False)).alias("reporting"),
                      F.coalesce("total_energy_delivered_kwh", F.lit(0.0)).alias("total_energy_delivered_kwh"),
                      F.coalesce("pct_time_charging", F.lit(0.0)).alias("pct_time_charging"))


def data_quality_report(classified: DataFrame, keys=KEYS) -> DataFrame:
    """Raw, re-sent, rejected, clean and double-logged counts and null shares.

    ``classified`` is every raw row with its rejection ``reason``. Copies of a
    row id, and clean rows whose time another one has, are marked; then one
    per-site aggregate gives every figure.
    """
    rows = classified.withColumn("_first", ~is_copy("row_id", *keys))
    rows = rows.withColumn("_clean", F.col("_first") & F.col("reason").isNull())
    rows = rows.withColumn("_same_time", is_copy("ts", *keys, "_clean"))
    ok = F.col("_clean")
    agg = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_raw"), F.count_if("_first").alias("n_distinct"),
        F.count_if(F.col("_first") & ~ok).alias("n_quarantined"), F.count_if(ok).alias("n_clean"),
        F.count_if(ok & F.col("_same_time")).alias("n_double_logged"),
        F.count_if(ok & F.col(config.PV_COLUMN).isNull()).alias("_pv_null"),
        F.count_if(ok & F.col("solar_radiation").isNull()).alias("_rad_null"))

    def share(c):
        return F.when(F.col("n_clean") > 0, F.col(c) / F.col("n_clean"))

    return agg.select(
        *keys, F.col("n_raw").cast("bigint"), "n_distinct",
        (F.col("n_raw") - F.col("n_distinct")).cast("bigint").alias("n_resent"),
        "n_quarantined", "n_clean", "n_double_logged",
        share("_pv_null").alias("pv_null_share"), share("_rad_null").alias("radiation_null_share"))


# Delay classes of receipt after measurement: label and lower bound in seconds.
DELAY_CLASSES = (
    ("under_1m", 0), ("1m_15m", 60), ("15m_1h", 900), ("1h_6h", 3600),
    ("6h_1d", 21600), ("over_1d", 86400),
)


def _seconds_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / 1e6


def late_arrival_profile(clean: DataFrame, keys=KEYS) -> DataFrame:
    """Clean rows per site and delay class, with share and largest delay."""
    delay = _seconds_between(F.col("received_at"), F.col("ts"))
    cls = F.lit(None).cast("string")
    for label, lower in DELAY_CLASSES:
        cls = F.when(delay >= lower, F.lit(label)).otherwise(cls)
    agg = clean.select(*keys, delay.alias("_d"), cls.alias("delay_class")).groupBy(
        *keys, "delay_class").agg(F.count(F.lit(1)).alias("n_rows"), F.max("_d").alias("max_delay_s"))
    site = Window.partitionBy(*keys)
    return agg.select(*keys, "delay_class", "n_rows",
                      (F.col("n_rows") / F.sum("n_rows").over(site)).alias("share"), "max_delay_s")


def lateness_audit(clean: DataFrame, grace_minutes: int = 10,
                   bucket_minutes: int = config.INTERVAL_MINUTES, keys=KEYS) -> DataFrame:
    """Rows received after their bucket end plus a grace period, per site."""
    deadline = bucket_start(F.col("ts"), bucket_minutes) + F.expr(
        f"INTERVAL {bucket_minutes + grace_minutes} MINUTES")
    late = _seconds_between(F.col("received_at"), deadline)
    agg = clean.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(late > 0).alias("n_late"),
        F.coalesce(F.max(F.when(late > 0, late)), F.lit(0.0)).alias("max_lateness_s"))
    return agg.select(*keys, "n_rows", "n_late", (F.col("n_late") / F.col("n_rows")).alias("late_share"),
                      "max_lateness_s")


def register_reconciliation(clean: DataFrame, sites: DataFrame, chargers: DataFrame,
                            charger_ids=None) -> DataFrame:
    """Chargers in the register, in the site's list or reporting in telemetry,
    with which of the three holds and the reporting span against installation."""
    ids = _ids(clean, charger_ids)

    def any_value(i):
        return F.greatest(*[F.col(f"charger_{i}_{s}").isNotNull() for s in config.CHARGER_SIGNALS])

    entries = F.array(*[F.struct(F.lit(i).cast("int").alias("charger_id"), any_value(i).alias("v"))
                        for i in ids])
    rep = (clean.select("site_id", "ts", F.inline(entries)).where("v")
           .groupBy("site_id", "charger_id").agg(
               F.count(F.lit(1)).alias("n_rows"), F.min("ts").alias("first_report"),
               F.max("ts").alias("last_report")).withColumn("reporting", F.lit(True)))
    reg = chargers.groupBy("site_id", F.col("charger_id").cast("int").alias("charger_id")).agg(
        F.min("installed_at").alias("installed_at")).withColumn("in_register", F.lit(True))
    lst = sites.select("site_id", F.explode_outer("charger_ids").alias("charger_id")).where(
        F.col("charger_id").isNotNull()).select(
        "site_id", F.col("charger_id").cast("int"), F.lit(True).alias("in_site_list")).distinct()
    key = ["site_id", "charger_id"]
    out = rep.join(reg, key, "full").join(lst, key, "full")
    before = F.when(F.col("first_report").isNotNull() & F.col("installed_at").isNotNull(),
                    F.col("first_report") < F.col("installed_at"))
    return out.select(
        *key, F.coalesce("in_register", F.lit(False)).alias("in_register"),
        F.coalesce("in_site_list", F.lit(False)).alias("in_site_list"),
        F.coalesce("reporting", F.lit(False)).alias("reporting"),
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"), "first_report", "last_report",
        "installed_at", before.alias("reports_before_install"))


def latest_rows(clean: DataFrame, n: int, keys=KEYS) -> DataFrame:
    """The newest ``n`` rows of each site (ts, then row id, descending) with rank.

    The rank filter becomes a per-partition group limit before the shuffle,
    so at most ``n`` rows per site and task are exchanged.
    """
    w = Window.partitionBy(*keys).orderBy(F.col("ts").desc(), F.col("row_id").desc())
    ranked = clean.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= n)


def time_slice(clean: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Rows from the start of ``first_day`` to the end of ``last_day`` (UTC).

    The date bound prunes partitions of a date-partitioned clean table; the
    time bound is the exact ``[start, end)`` mask.
    """
    start = F.to_timestamp(F.lit(first_day))
    end = F.to_timestamp(F.lit(last_day)) + F.expr("INTERVAL 1 DAY")
    in_dates = (F.col("date") >= F.to_date(F.lit(first_day))) & (F.col("date") <= F.to_date(F.lit(last_day)))
    return clean.where(in_dates & (F.col("ts") >= start) & (F.col("ts") < end))
