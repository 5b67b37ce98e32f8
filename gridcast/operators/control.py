"""Throttling decisions and their analytics.

The decision rule (see ``gridcast.functions.decision``) is a projection, so
every limit of a sweep is a value of the ``grid_limit_w`` column and all
limits are aggregated in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast import config
from gridcast.functions import decision

KEYS = ("site_id",)


def with_limits(forecasts: DataFrame, limits) -> DataFrame:
    """One copy of each forecast row per grid limit."""
    arr = F.array(*[F.lit(float(x)) for x in limits])
    return forecasts.withColumn("grid_limit_w", F.explode(arr))


def decide(forecasts: DataFrame, limits=(config.DEFAULT_GRID_LIMIT_W, config.STRICT_GRID_LIMIT_W),
           keys=KEYS) -> DataFrame:
    """The decision of every forecast row at every limit.

    Extra forecast columns such as ``model`` and ``seed`` are carried.
    """
    extra = [c for c in ("model", "seed") if c in forecasts.columns]
    df = decision.decide(with_limits(forecasts, limits))
    return df.select(
        *keys, "ts", *extra, "grid_limit_w", "predicted_pv", "predicted_ev", "actual_pv",
        "actual_ev", F.col("vehicles").alias("evs_connected"), "status", "deficit_w",
        "reduction_per_ev_w",
    )


def control_decisions(forecasts: DataFrame, limits=(config.DEFAULT_GRID_LIMIT_W,
                                                     config.STRICT_GRID_LIMIT_W),
                      keys=KEYS) -> DataFrame:
    """Decision table: forecast key, limit, predictions, actuals, status, deficit, reduction."""
    d = decide(forecasts, limits, keys)
    return d.select(*keys, "ts", "grid_limit_w", "predicted_pv", "predicted_ev", "actual_pv",
                    "actual_ev", "evs_connected", "status", "deficit_w", "reduction_per_ev_w")


def _status_aggregates() -> list[Column]:
    st = F.col("status")
    n = F.count(st)
    n_throttle = F.count_if(st == "throttle")
    return [
        n.alias("n_intervals"),
        F.count_if(st == "stable").alias("n_stable"),
        n_throttle.alias("n_throttle"),
        F.count_if(st == "inspect").alias("n_inspect"),
        F.try_divide(n_throttle, n).cast("double").alias("throttle_rate"),
        F.coalesce(F.avg("reduction_per_ev_w"), F.lit(0.0)).alias("mean_reduction_per_ev_w"),
        F.coalesce(F.max("reduction_per_ev_w"), F.lit(0.0)).alias("max_reduction_per_ev_w"),
    ]


def summarize(decisions: DataFrame, group=KEYS) -> DataFrame:
    """Counts per status, throttle rate, and mean/max reduction over throttled rows."""
    return decisions.groupBy(*group, "grid_limit_w").agg(*_status_aggregates())


def control_summary(forecasts: DataFrame, grid_limit: float = config.DEFAULT_GRID_LIMIT_W,
                    keys=KEYS) -> DataFrame:
    return summarize(decide(forecasts, [grid_limit], keys), keys)


def grid_limit_sweep(forecasts: DataFrame, limits=config.SWEEP_GRID_LIMITS_W, keys=KEYS) -> DataFrame:
    """The control summary at every limit, aggregated in one pass."""
    return summarize(decide(forecasts, limits, keys), keys)


def event_log(decisions: DataFrame, keys=KEYS) -> DataFrame:
    """Throttled rows checked against what actually happened.

    ``actual_deficit_w`` applies the rule's deficit to the actuals;
    ``genuine_risk`` is true when it is above 0. Adjacent rows stay separate.
    """
    extra = [c for c in ("model", "seed") if c in decisions.columns]
    actual_def = decision.deficit(F.col("actual_pv"), F.col("actual_ev"), F.col("grid_limit_w"))
    ev = decisions.where(F.col("status") == "throttle").withColumn("actual_deficit_w", actual_def)
    return ev.select(
        *keys, *extra, "grid_limit_w", "ts", "evs_connected",
        F.col("predicted_pv").alias("predicted_pv_w"), F.col("predicted_ev").alias("predicted_ev_w"),
        F.col("actual_pv").alias("actual_pv_w"), F.col("actual_ev").alias("actual_ev_w"),
        "deficit_w", "reduction_per_ev_w", "actual_deficit_w",
        (F.col("actual_deficit_w") > 0).alias("genuine_risk"),
    )


def throttle_events(forecasts: DataFrame, limits=(config.DEFAULT_GRID_LIMIT_W,
                                                   config.STRICT_GRID_LIMIT_W),
                    keys=KEYS) -> DataFrame:
    return event_log(decide(forecasts, limits, keys), keys)


def event_summary(forecasts: DataFrame, limits=(config.DEFAULT_GRID_LIMIT_W,
                                                 config.STRICT_GRID_LIMIT_W),
                  keys=KEYS) -> DataFrame:
    """Events, genuine events and mean reduction per site and limit.

    Aggregated over all decisions with conditional counts, so a site without
    events still gets a row of zeros.
    """
    d = decide(forecasts, limits, keys)
    thr = F.col("status") == "throttle"
    actual = decision.deficit(F.col("actual_pv"), F.col("actual_ev"), F.col("grid_limit_w"))
    return d.groupBy(*keys, "grid_limit_w").agg(
        F.count_if(thr).alias("n_events"),
        F.count_if(thr & (actual > 0)).alias("n_genuine_risk"),
        F.coalesce(F.avg(F.when(thr, F.col("reduction_per_ev_w"))), F.lit(0.0))
        .alias("mean_reduction_per_ev_w"),
    )


def throttle_seed_spread(forecasts: DataFrame, grid_limit: float = config.DEFAULT_GRID_LIMIT_W,
                         keys=KEYS) -> DataFrame:
    """Throttle and genuine counts per seed, as seed-ordered lists, with min and max."""
    d = decide(forecasts, [grid_limit], keys)
    thr = F.col("status") == "throttle"
    actual = decision.deficit(F.col("actual_pv"), F.col("actual_ev"), F.col("grid_limit_w"))
    per_seed = d.groupBy(*keys, "grid_limit_w", "seed").agg(
        F.count_if(thr).alias("n_throttle"), F.count_if(thr & (actual > 0)).alias("n_genuine"))
    runs = F.sort_array(F.collect_list(F.struct(
        F.col("seed").cast("bigint").alias("seed"), "n_throttle", "n_genuine")))
    out = per_seed.groupBy(*keys, "grid_limit_w").agg(
        runs.alias("_runs"), F.min("n_throttle").alias("n_throttle_min"),
        F.max("n_throttle").alias("n_throttle_max"))
    return out.select(*keys, "grid_limit_w", F.col("_runs.seed").alias("seeds"),
                      F.col("_runs.n_throttle").alias("n_throttle_per_seed"),
                      F.col("_runs.n_genuine").alias("n_genuine_risk_per_seed"),
                      "n_throttle_min", "n_throttle_max")


def _throttles(predicted_pv: str, predicted_ev: str, grid_limit: float) -> Column:
    """Whether a row's forecast throttles at a limit; 'inspect' does not."""
    deficit = decision.deficit(F.col(predicted_pv), F.col(predicted_ev), F.lit(float(grid_limit)))
    return decision.status(deficit, decision.rounded_vehicles(F.col("evs_connected"))) == "throttle"


def hindsight_agreement(forecasts: DataFrame, grid_limit: float = config.DEFAULT_GRID_LIMIT_W, keys=KEYS) -> DataFrame:
    """Agreement of a forecaster's throttle flags (a) with perfect hindsight (b). Both
    decisions follow from the same row, so no rows are paired."""
    return _agreement(forecasts.select(*keys, _throttles("predicted_pv", "predicted_ev", grid_limit).alias("_a"),
                                       _throttles("actual_pv", "actual_ev", grid_limit).alias("_b")), keys)


def decision_agreement(forecasts_a: DataFrame, forecasts_b: DataFrame,
                       grid_limit: float = config.DEFAULT_GRID_LIMIT_W, keys=KEYS) -> DataFrame:
    """Agreement of two forecasters' throttle flags, their rows paired by site and time."""
    a, b = [f.select(*keys, "ts", _throttles("predicted_pv", "predicted_ev", grid_limit).alias(name))
            for f, name in ((forecasts_a, "_a"), (forecasts_b, "_b"))]
    return _agreement(a.join(b, [*keys, "ts"]), keys)


def _agreement(flags: DataFrame, keys) -> DataFrame:
    """2x2 agreement of the flags ``_a`` and ``_b`` per site, and Cohen's kappa."""
    a, b = F.col("_a"), F.col("_b")
    counts = flags.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_intervals"),
        F.count_if(a & b).alias("n_throttle_both"),
        F.count_if(a & ~b).alias("n_throttle_only_a"),
        F.count_if(~a & b).alias("n_throttle_only_b"),
    )
    n = F.col("n_intervals").cast("double")
    both, oa, ob = F.col("n_throttle_both"), F.col("n_throttle_only_a"), F.col("n_throttle_only_b")
    ra, rb = (both + oa) / n, (both + ob) / n
    expected = ra * rb + (1 - ra) * (1 - rb)
    agreement = (n - (oa + ob)) / n
    return counts.select(
        *keys, "n_intervals", (oa + ob).alias("n_disagreements"), "n_throttle_both",
        "n_throttle_only_a", "n_throttle_only_b",
        (both + oa + ob).alias("n_intervals_either_throttles"),
        agreement.alias("agreement_rate"),
        F.when(1 - expected != 0, (agreement - expected) / (1 - expected)).alias("cohens_kappa"),
        F.when(both + oa + ob > 0, both / (both + oa + ob)).alias("agreement_rate_when_either_throttles"),
    )


def incident_window(forecasts: DataFrame, grid_limit: float = config.STRICT_GRID_LIMIT_W,
                    length: int = config.INCIDENT_WINDOW_INTERVALS, keys=KEYS) -> DataFrame:
    """The ``length`` consecutive test intervals around each site's largest
    genuine event (earliest on ties), or around the middle when there is none.

    One aggregate finds each site's centre and bounds; a join of those bounds
    back to the positioned rows reads off the times, with no list collected.
    """
    w = Window.partitionBy(*keys).orderBy("ts")
    d = decide(forecasts, [grid_limit], keys)
    actual = decision.deficit(F.col("actual_pv"), F.col("actual_ev"), F.col("grid_limit_w"))
    d = d.select(*keys, "ts", (F.row_number().over(w) - 1).alias("_pos"),
                 ((F.col("status") == "throttle") & (actual > 0)).alias("_genuine"),
                 actual.alias("_actual_deficit"))
    event = F.when(F.col("_genuine"), F.struct(F.col("_actual_deficit").alias("deficit"),
                                               (-F.col("_pos")).alias("neg_pos")))
    per_site = d.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.max(event).alias("_best"))
    half = length // 2
    centre = F.coalesce(-F.col("_best.neg_pos"), F.floor(F.col("_n") / 2)).cast("bigint")
    start0 = F.greatest(F.lit(0).cast("bigint"), centre - half)
    end = F.least(F.col("_n"), start0 + length)
    start = F.greatest(F.lit(0).cast("bigint"), end - length)
    bounds = per_site.select(*keys, centre.alias("_centre"), start.alias("_start"),
                             end.alias("_end"), F.col("_best").isNotNull().alias("has_event"))
    j = d.select(*keys, "ts", "_pos").join(bounds, list(keys))
    pos = F.col("_pos")
    return j.groupBy(*keys).agg(
        F.max(F.when(pos == F.col("_start"), F.col("ts"))).alias("window_start"),
        F.max(F.when(pos == F.col("_end") - 1, F.col("ts"))).alias("window_last"),
        F.max(F.when(pos == F.col("_centre"), F.col("ts"))).alias("centre_ts"),
        F.first(F.col("_end") - F.col("_start")).cast("bigint").alias("n_intervals"),
        F.first("has_event").alias("has_event"),
    )
