"""Walk-forward backtest of the ridge forecaster: refit every week on all earlier rows.

A fit needs only the rows' number, means and products, and those of several weeks add up.
So each week's rows are summed up once, the sums are carried forward from week to week, and
every fold is solved from them without reading its training rows again.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast import config
from gridcast.operators.models import CURRENT

KEYS = ("site_id",)


class Moments:
    """Number, means, centred products and range of rows; sums of two parts merge exactly."""

    def __init__(self, n: int, mean: np.ndarray, products: np.ndarray, low: np.ndarray, high: np.ndarray):
        self.n, self.mean, self.products, self.low, self.high = n, mean, products, low, high

    @classmethod
    def of(cls, rows: np.ndarray) -> "Moments":
        mean = rows.mean(axis=0)
        return cls(len(rows), mean, (rows - mean).T @ (rows - mean), rows.min(axis=0), rows.max(axis=0))

    def record(self) -> dict:
        return {"n": self.n, "mean": self.mean, "products": self.products.ravel(), "low": self.low, "high": self.high}

    @classmethod
    def of_record(cls, row) -> "Moments | None":
        """The sums in a table row with the columns of ``MOMENTS``; None if it has none."""
        if row.mean is None:
            return None
        return cls(int(row.n), row.mean, np.reshape(row.products, (len(row.mean), -1)), row.low, row.high)

    def merge(self, other: "Moments") -> "Moments":
        n, shift = self.n + other.n, other.mean - self.mean
        products = self.products + other.products + np.outer(shift, shift) * (self.n * other.n / n)
        return Moments(n, self.mean + shift * (other.n / n), products, np.minimum(self.low, other.low), np.maximum(self.high, other.high))

    def ridge(self, n_features: int, alpha: float) -> tuple[np.ndarray, np.ndarray]:
        """Intercepts and weights of the raw features, by target. A feature without values or that is
        constant has weight 0."""
        p = n_features
        use = np.flatnonzero(self.high[:p] > self.low[:p])
        sd = np.sqrt(np.diag(self.products)[use] / self.n)
        lhs = self.products[np.ix_(use, use)] / np.outer(sd, sd) + alpha * np.eye(len(use))
        weights = np.zeros((len(self.mean) - p, p))
        if len(use):
            weights[:, use] = (np.linalg.solve(lhs, self.products[use, p:] / sd[:, None]) / sd[:, None]).T
        return self.mean[p:] - weights[:, use] @ self.mean[use], weights


MOMENTS = {"n": "long", "mean": "array<double>", "products": "array<double>", "low": "array<double>", "high": "array<double>"}


def row_moments(rows: DataFrame, by: list[str], columns: list[str]) -> DataFrame:
    """The moments of ``columns`` for each group of rows."""
    def sums(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([{**{k: pdf[k].iloc[0] for k in by}, **Moments.of(pdf[columns].to_numpy(dtype=float)).record()}])

    schema = [f"{k} {rows.schema[k].dataType.simpleString()}" for k in by] + [f"{name} {kind}" for name, kind in MOMENTS.items()]
    return rows.select(*by, *columns).groupBy(*by).applyInPandas(sums, ", ".join(schema))


def linear_forecast(columns, target: str) -> Column:
    """The forecast of a target from its intercept ``b_`` and weights ``w_``; missing features count as 0."""
    total = F.col(f"b_{target}")
    for i, c in enumerate(columns):
        total = total + F.coalesce(F.col(c) * F.get(f"w_{target}", F.lit(i)), F.lit(0.0))
    return total


def weekly_models(features: DataFrame, alpha: float = config.RIDGE_ALPHA, columns=config.ALL_FEATURES, keys=KEYS) -> DataFrame:
    """Per site and week with earlier rows: week_start, n_train, and intercept and weights of both targets."""
    columns, targets = list(columns), list(config.TARGETS.values())
    names = ", ".join(f"{k} string" for k in keys)

    def folds(pdf: pd.DataFrame) -> pd.DataFrame:
        past, out = None, []
        for week in pdf.sort_values("week_start").itertuples():
            if past is not None:
                b, w = past.ridge(len(columns), alpha)
                out.append({**{k: getattr(week, k) for k in keys}, "week_start": week.week_start, "n_train": past.n,
                            "b_pv": b[0], "w_pv": w[0], "b_ev": b[1], "w_ev": w[1]})
            now = Moments.of_record(week)
            past = now if past is None else past.merge(now)
        return pd.DataFrame(out, columns=[*keys, "week_start", "n_train", "b_pv", "w_pv", "b_ev", "w_ev"])

    weekly = row_moments(features.withColumn("week_start", week_start(F.col("ts"))), [*keys, "week_start"], [*columns, *targets])
    return weekly.groupBy(*keys).applyInPandas(
        folds, f"{names}, week_start date, n_train long, b_pv double, w_pv array<double>, b_ev double, w_ev array<double>")


def week_start(ts: Column) -> Column:
    """The Monday of a time's UTC week."""
    return F.to_date(F.date_trunc("week", ts))


def walk_forward_backtest(features: DataFrame, alpha: float = config.RIDGE_ALPHA, columns=config.ALL_FEATURES, keys=KEYS) -> DataFrame:
    """Errors of ridge and persistence forecasts per site, week and target, where the ridge model of a
    week is fitted on all rows before it. A site's first week has no earlier rows and no result.

    ``features`` is read twice (sums, then forecasts); pass a stored table.
    """
    rows = features.withColumn("week_start", week_start(F.col("ts"))).join(weekly_models(features, alpha, columns, keys), [*keys, "week_start"])

    errors = F.array(*[F.struct(F.lit(model).alias("model"), F.lit(t).alias("target"), (predicted - F.col(config.TARGETS[t])).alias("error"))
                       for t in config.TARGETS for model, predicted in (("ridge", linear_forecast(columns, t)), ("persistence", F.col(CURRENT[t])))])
    return rows.select(*keys, "week_start", "n_train", F.inline(errors)).groupBy(*keys, "week_start", "model", "target").agg(
        F.first("n_train").alias("n_train"), F.count(F.lit(1)).alias("n_test"), F.avg(F.abs("error")).alias("mae"),
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"))
