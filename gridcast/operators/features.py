"""The forecasting feature table and the ways it is split and scaled.

All steps are per-site windows over the filled 15-minute series, so they
share one exchange by site and one sort by time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast import config
from gridcast.operators import timeseries as tsops

KEYS = tsops.KEYS

FEATURE_TABLE_COLUMNS = ("ts", *config.ALL_FEATURES, config.TARGET_PV, config.TARGET_EV)


def _weather_present(keys) -> dict[str, Column]:
    site = Window.partitionBy(*keys)
    return {f"_has_{c}": F.max(F.col(c).isNotNull()).over(site) for c in config.WEATHER_COLUMNS}


def usable_features(features=config.ALL_FEATURES) -> Column:
    """Array of the feature names usable at a site: all, minus weather
    columns that are null in every row of the site."""
    names = []
    for f in features:
        if f in config.WEATHER_COLUMNS:
            names.append(F.when(F.col(f"_has_{f}"), F.lit(f)))
        else:
            names.append(F.lit(f))
    return F.filter(F.array(*names), lambda x: x.isNotNull())


def feature_rows(intervals: DataFrame, keys=KEYS) -> DataFrame:
    """Features and targets of every interval, before rows with nulls are dropped."""
    df = tsops.cyclical_time(intervals)
    df = df.withColumns({**tsops.lag_columns(keys), **tsops.rolling_columns(keys),
                         **tsops.target_columns(keys)})
    return df


def complete_rows(df: DataFrame, keys=KEYS) -> DataFrame:
    """Drop rows with a null feature or target; a weather column null in every
    row of its site is ignored (it stays null)."""
    df = df.withColumns(_weather_present(keys))
    cond = F.lit(True)
    for c in (*config.ALL_FEATURES, config.TARGET_PV, config.TARGET_EV):
        if c in config.WEATHER_COLUMNS:
            cond = cond & (F.col(c).isNotNull() | ~F.col(f"_has_{c}"))
        else:
            cond = cond & F.col(c).isNotNull()
    return df.where(cond).drop(*[f"_has_{c}" for c in config.WEATHER_COLUMNS])


def with_positions(df: DataFrame, keys=KEYS) -> DataFrame:
    """Add the 1-based ``position`` by time and the site's row count ``n``."""
    w = Window.partitionBy(*keys).orderBy("ts")
    return df.withColumns({"position": F.row_number().over(w).cast("bigint"),
                           "n": F.count(F.lit(1)).over(Window.partitionBy(*keys))})


def split_column(fraction: float = config.TRAIN_FRACTION) -> Column:
    return F.when(F.col("position") <= F.floor(F.col("n") * F.lit(fraction)), F.lit("train")) \
        .otherwise(F.lit("test"))


def build_feature_table(intervals: DataFrame, keys=KEYS,
                        train_fraction: float = config.TRAIN_FRACTION) -> DataFrame:
    """22 features, 2 next-interval targets and a chronological train/test split."""
    df = complete_rows(feature_rows(intervals, keys), keys)
    df = with_positions(df, keys).withColumn("split", split_column(train_fraction))
    return df.select(*keys, *FEATURE_TABLE_COLUMNS, "split")


def chronological_split(features: DataFrame, keys=KEYS,
                        train_fraction: float = config.TRAIN_FRACTION) -> DataFrame:
    """Position by time and the train/test label of each feature row."""
    df = with_positions(features.select(*keys, "ts"), keys)
    return df.select(*keys, "ts", "position", split_column(train_fraction).alias("split"))


def common_cutoff_split(features: DataFrame, cutoff: str, keys=KEYS) -> DataFrame:
    """Train before one shared UTC cutoff, test from it on, for every site."""
    cut = F.to_timestamp(F.lit(cutoff))
    return features.select(*keys, "ts", F.when(F.col("ts") < cut, "train")
                           .otherwise("test").alias("split"))


def validation_flags(features: DataFrame, keys=KEYS,
                     fraction: float = config.VALIDATION_FRACTION) -> DataFrame:
    """Training rows with ``is_validation`` on the last max(1, floor(f*m)) of each site."""
    train = features.where(F.col("split") == "train").select(*keys, "ts")
    back = Window.partitionBy(*keys).orderBy(F.col("ts").desc())
    m = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    k = F.greatest(F.lit(1), F.floor(m * F.lit(fraction)))
    return train.select(*keys, "ts", (F.row_number().over(back) <= k).alias("is_validation"))


def sequence_windows(features: DataFrame, keys=KEYS, length: int = config.SEQUENCE_LENGTH,
                     channels=config.BASE_FEATURES) -> DataFrame:
    """Sliding windows of ``length`` consecutive rows per site and split.

    ``seq`` holds one array of the channel values per row, oldest first; the
    window is labelled with its last row's targets. Windows are built with
    lags over the same per-site exchange as the feature table.
    """
    w = Window.partitionBy(*keys, "split").orderBy("ts")
    vec = F.array(*[F.col(c).cast("double") for c in channels])
    df = features.select(*keys, "split", "ts", vec.alias("_v"),
                         F.col(config.TARGET_PV).alias("target_pv"),
                         F.col(config.TARGET_EV).alias("target_ev"),
                         F.row_number().over(w).alias("_pos"))
    steps = [F.lag("_v", length - 1 - i).over(w) for i in range(length)]
    df = df.withColumn("seq", F.array(*steps)).where(F.col("_pos") >= length)
    return df.select(*keys, "split", "ts", "seq", "target_pv", "target_ev")


def fit_scaler(rows: DataFrame, columns, keys=KEYS) -> DataFrame:
    """Per-site mean and population std of each column; a std of 0 becomes 1."""
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"_mean_{c}"), F.stddev_pop(c).alias(f"_std_{c}")]
    stats = rows.groupBy(*keys).agg(*aggs)
    return stats.select(*keys, *[
        x for c in columns for x in (
            F.col(f"_mean_{c}"),
            F.when(F.col(f"_std_{c}") == 0, F.lit(1.0)).otherwise(F.col(f"_std_{c}")).alias(f"_std_{c}"))
    ])


def apply_scaler(df: DataFrame, stats: DataFrame, columns, keys=KEYS) -> DataFrame:
    """Replace each column by its z-score with the site's statistics.

    The statistics hold one row per site. Their size is only known at run
    time, so the join is left to adaptive execution, which broadcasts them
    when the measured size is small and shuffles otherwise.
    """
    joined = df.join(stats, list(keys), "left")
    scaled = {c: (F.col(c) - F.col(f"_mean_{c}")) / F.col(f"_std_{c}") for c in columns}
    return joined.withColumns(scaled).drop(*[x for c in columns for x in (f"_mean_{c}", f"_std_{c}")])


def standardize(features: DataFrame, validation: DataFrame, keys=KEYS,
                columns=config.ALL_FEATURES) -> DataFrame:
    """Z-score the features with statistics of the site's non-validation training rows."""
    fit = (features.where(F.col("split") == "train")
           .join(validation.where(~F.col("is_validation")).select(*keys, "ts"), [*keys, "ts"]))
    stats = fit_scaler(fit, columns, keys)
    out = apply_scaler(features, stats, columns, keys)
    return out.select(*keys, "ts", "split", *columns)
