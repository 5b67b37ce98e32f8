"""How far the signals of a site have moved between its training and its test period."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast import config

KEYS = ("site_id",)

SAME = 1e-9  # relative difference up to which two values are one value with rounding error


def signal_drift(features: DataFrame, signals=config.INTERVAL_SIGNALS, keys=KEYS) -> DataFrame:
    """Means and two-sample Kolmogorov-Smirnov distance of each signal between the splits.

    Rows are counted per value first, so the ordered pass holds each distinct value of a site once.
    Neighbouring values that differ only by rounding error count as equal: the distance is taken only
    after the last of them. A signal without values, and a site with rows in one split only, has no row.
    """
    values = F.array(*[F.struct(F.lit(s).alias("signal"), F.col(s).cast("double").alias("value")) for s in signals])
    rows = features.select(*keys, "split", F.inline(values)).where("value is not null")
    by = [*keys, "signal"]
    counts = rows.groupBy(*by, "value").agg(F.count_if(F.col("split") == "train").alias("train"), F.count_if(F.col("split") == "test").alias("test"))
    whole, ordered = Window.partitionBy(*by), Window.partitionBy(*by).orderBy("value")
    following = F.lead("value").over(ordered)
    noise = SAME * F.greatest(F.abs("value"), F.abs(following)) + 1e-3 * SAME * F.max(F.abs("value")).over(whole)
    shares = counts.select(
        *by, "value", "train", "test", F.coalesce(following - F.col("value") > noise, F.lit(True)).alias("last"),
        *[F.try_divide(F.sum(c).over(ordered), F.sum(c).over(whole)).alias(f"below_{c}") for c in ("train", "test")])
    return shares.groupBy(*by).agg(
        F.sum("train").alias("n_train"), F.sum("test").alias("n_test"),
        *[F.try_divide(F.sum(F.col("value") * F.col(c)), F.sum(c)).alias(f"mean_{c}") for c in ("train", "test")],
        F.max(F.when(F.col("last"), F.abs(F.col("below_train") - F.col("below_test")))).alias("ks")
    ).where("n_train > 0 and n_test > 0")
