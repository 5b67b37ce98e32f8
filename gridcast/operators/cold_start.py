"""Forecasts for newly connected sites: models trained on all other sites.

A site's model needs the sums of every site but its own. Taking its own sums off a grand total would
leave rounding errors behind, so sums are only ever added up: sites are dealt into a fixed number of
groups, each group gets the sum of the other groups, and each site adds those of its neighbours.
"""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast import config
from gridcast.operators.backtest import MOMENTS, Moments, linear_forecast, row_moments

FEATURES = tuple(c for c in config.ALL_FEATURES if c not in config.WEATHER_COLUMNS)

GROUPS = 256


NO_ROWS = dict.fromkeys(MOMENTS)


def _merged(parts: Iterable[Moments | None]) -> Moments | None:
    total = None
    for part in parts:
        if part is not None:
            total = part if total is None else total.merge(part)
    return total


def sums_of_others(parts: list[Moments | None], outside: Moments | None = None) -> list[Moments | None]:
    """For each part, the sum of all other parts and ``outside``; None where there are no rows."""
    before, after = [outside], [None]
    for part in parts[:-1]:
        before.append(_merged([before[-1], part]))
    for part in parts[:0:-1]:
        after.append(_merged([after[-1], part]))
    return [_merged(pair) for pair in zip(before, reversed(after))]


def site_models(features: DataFrame, alpha: float = config.RIDGE_ALPHA, columns=FEATURES, groups: int = GROUPS) -> DataFrame:
    """Intercepts and weights of both targets per site of ``features``, fitted on the 'train' rows of all other sites."""
    columns = list(columns)
    train = features.where("split = 'train'")
    group = F.pmod(F.xxhash64("site_id"), F.lit(groups)).alias("grp")
    sums = row_moments(train, ["site_id"], [*columns, *config.TARGETS.values()])
    sites = features.select("site_id").distinct().join(sums, "site_id", "left").select("site_id", group, *MOMENTS)

    def total(pdf: pd.DataFrame) -> pd.DataFrame:
        merged = _merged(Moments.of_record(r) for r in pdf.sort_values("site_id").itertuples())
        return pd.DataFrame([{"grp": pdf["grp"].iloc[0], **(merged.record() if merged else NO_ROWS)}])

    def others(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("grp")
        rest = sums_of_others([Moments.of_record(r) for r in pdf.itertuples()])
        return pd.DataFrame([{"grp": g, **(m.record() if m else NO_ROWS)} for g, m in zip(pdf["grp"], rest)])

    def fit(own: pd.DataFrame, outside: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("site_id")
        rest = sums_of_others([Moments.of_record(r) for r in own.itertuples()], _merged(Moments.of_record(r) for r in outside.itertuples()))
        out = []
        for site, m in zip(own["site_id"], rest):
            if m is not None:
                b, w = m.ridge(len(columns), alpha)
                out.append({"site_id": site, "b_pv": b[0], "w_pv": w[0], "b_ev": b[1], "w_ev": w[1]})
        return pd.DataFrame(out, columns=["site_id", "b_pv", "w_pv", "b_ev", "w_ev"])

    schema = "grp long, " + ", ".join(f"{name} {kind}" for name, kind in MOMENTS.items())
    # At most ``groups`` rows, whatever the number of sites.
    outside = sites.groupBy("grp").applyInPandas(total, schema).withColumn("all", F.lit(0)).groupBy("all").applyInPandas(others, schema)
    return sites.groupBy("grp").cogroup(outside.groupBy("grp")).applyInPandas(
        fit, "site_id string, b_pv double, w_pv array<double>, b_ev double, w_ev array<double>")


def cold_start_forecast(features: DataFrame, alpha: float = config.RIDGE_ALPHA, columns=FEATURES, groups: int = GROUPS) -> DataFrame:
    """Forecasts of every 'test' row by a model that has never seen its site.

    ``features`` is read several times; pass a stored table. All sites must be split at the same time, or
    models would know the weather of the days they forecast. Without training rows elsewhere a site has no forecasts.
    """
    rows = features.where("split = 'test'").join(site_models(features, alpha, columns, groups), "site_id")
    return rows.select("site_id", "ts", *[linear_forecast(columns, t).alias(f"predicted_{t}") for t in config.TARGETS],
                       *[F.col(c).alias(f"actual_{t}") for t, c in config.TARGETS.items()])
