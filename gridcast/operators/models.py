"""Per-site forecasting models: ridge regression and boosted trees.

Ridge: features are standardised with each site's training mean and
population std, and a grouped task per site solves its p-by-p system (p <= 22).

Boosted trees: one ensemble per site, target, seed and feature set, each fitted
inside a grouped Pandas task on that site's training rows (bounded by the
site's time span), so thousands of small fits run in parallel rather than one
after another. Fitted trees are rows of a node table; saving, reloading and
scoring a model are table operations.

A site without training rows has no model; its rows are forecast with their
current values, as persistence does.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast import config
from gridcast.functions import boosting
from gridcast.operators.forecast import forecast_frame

KEYS = ("site_id",)

CURRENT = {"pv": config.PV_COLUMN, "ev": config.DEMAND_COLUMN}  # what a target's next value is now

FEATURE_SETS = {"base": config.BASE_FEATURES, "full": config.ALL_FEATURES}


def site_feature_presence(features: DataFrame, keys=KEYS) -> DataFrame:
    """Per site, whether each weather column has any value."""
    return features.groupBy(*keys).agg(*[
        F.max(F.col(c).isNotNull()).alias(f"_has_{c}") for c in config.WEATHER_COLUMNS])


# ---------------------------------------------------------------- ridge


def ridge_fit(features: DataFrame, alpha: float = config.RIDGE_ALPHA,
              columns=config.ALL_FEATURES, keys=KEYS) -> DataFrame:
    """Per-site ridge coefficients for both targets on standardised features.

    Minimises the squared error over training rows plus ``alpha`` times the
    squared coefficients; the intercept is not penalised. Features are
    standardised with the site's training mean and population std (a std of
    0 becomes 1); columns null at a whole site are left out of that site's
    model (coefficient null). Each site's training rows (bounded by its time
    span) form one group; the group task computes the p-by-p normal
    equations and solves them. Returns one row per site with the scaling
    statistics, intercepts and coefficients, which ``ridge_predict`` applies
    as a Spark expression.
    """
    p = len(columns)
    targets = list(config.TARGETS.items())
    fields = [T.StructField(k, T.StringType()) for k in keys]
    fields += [T.StructField("_n", T.LongType())]
    fields += [T.StructField(f"_mean_{c}", T.DoubleType()) for c in columns]
    fields += [T.StructField(f"_sd_{c}", T.DoubleType()) for c in columns]
    fields += [T.StructField(f"_ymean_{n}", T.DoubleType()) for n, _ in targets]
    fields += [T.StructField(f"_w_{n}_{i}", T.DoubleType()) for n, _ in targets for i in range(p)]
    fields += [T.StructField("n_coefficients", T.IntegerType())]
    schema = T.StructType(fields)

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        x = pdf[list(columns)].to_numpy(dtype=float)
        use = [i for i in range(p) if not np.isnan(x[:, i]).all()]
        mean = np.full(p, np.nan)
        sd = np.full(p, np.nan)
        mean[use] = x[:, use].mean(axis=0)
        sd[use] = x[:, use].std(axis=0)
        sd[use] = np.where(x[:, use].max(axis=0) == x[:, use].min(axis=0), 1.0, sd[use])
        z = (x[:, use] - mean[use]) / sd[use]
        lhs = z.T @ z + alpha * np.eye(len(use))
        rec = {k: pdf[k].iloc[0] for k in keys}
        rec["_n"] = len(pdf)
        rec.update({f"_mean_{c}": mean[i] for i, c in enumerate(columns)})
        rec.update({f"_sd_{c}": sd[i] for i, c in enumerate(columns)})
        for n, t in targets:
            y = pdf[t].to_numpy(dtype=float)
            rec[f"_ymean_{n}"] = y.mean()
            w = np.full(p, np.nan)
            if use:
                w[use] = np.linalg.solve(lhs, z.T @ (y - y.mean()))
            rec.update({f"_w_{n}_{i}": w[i] for i in range(p)})
        rec["n_coefficients"] = len(use)
        return pd.DataFrame([rec], columns=[f.name for f in fields])

    train = features.where(F.col("split") == "train").select(
        *keys, *columns, *[t for _, t in targets])
    fitted = train.groupBy(*keys).applyInPandas(solve, schema)
    nan_to_null = [F.when(~F.isnan(f.name), F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.DoubleType)
                   else F.col(f.name) for f in fields]
    return fitted.select(*nan_to_null)


def ridge_predict(rows: DataFrame, model: DataFrame, columns=config.ALL_FEATURES, keys=KEYS) -> DataFrame:
    """Add ``predicted_pv`` and ``predicted_ev`` from a fitted ridge model. Rows of
    a site without a model get their current values."""
    j = rows.join(model, list(keys), "left")
    preds = {}
    for n in config.TARGETS:
        total = F.col(f"_ymean_{n}")
        for i, c in enumerate(columns):
            z = (F.col(c) - F.col(f"_mean_{c}")) / F.col(f"_sd_{c}")
            total = total + F.coalesce(z * F.col(f"_w_{n}_{i}"), F.lit(0.0))
        preds[f"predicted_{n}"] = F.when(F.col("_n").isNull(), F.col(CURRENT[n])).otherwise(total)
    return j.withColumns(preds).select(*rows.columns, "predicted_pv", "predicted_ev")


def ridge_forecast(features: DataFrame, alpha: float = config.RIDGE_ALPHA, keys=KEYS) -> DataFrame:
    """Ridge forecasts of the test rows as a forecast table (model 'ridge', seed 0)."""
    model = ridge_fit(features, alpha, keys=keys)
    test = ridge_predict(features.where(F.col("split") == "test"), model, keys=keys)
    return forecast_frame(test, "ridge", 0, F.col("predicted_pv"), F.col("predicted_ev"), keys)


def ridge_sizes(features: DataFrame, keys=KEYS) -> DataFrame:
    """Parameter count per site: coefficients + intercept."""
    pres = site_feature_presence(features, keys)
    n_weather = sum(F.col(f"_has_{c}").cast("int") for c in config.WEATHER_COLUMNS)
    n_coef = n_weather + (len(config.ALL_FEATURES) - len(config.WEATHER_COLUMNS))
    return pres.select(*keys, (n_coef + 1).cast("double").alias("n_parameters"))


# ---------------------------------------------------------------- boosted trees

TREE_SCHEMA = T.StructType([
    T.StructField("site_id", T.StringType()),
    T.StructField("target", T.StringType()),
    T.StructField("seed", T.IntegerType()),
    T.StructField("feature_set", T.StringType()),
    T.StructField("base_score", T.DoubleType()),
    T.StructField("tree", T.IntegerType()),
    T.StructField("node", T.IntegerType()),
    T.StructField("feature", T.StringType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("left", T.IntegerType()),
    T.StructField("right", T.IntegerType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("gain", T.DoubleType()),
])


def _fit_group(params: dict, features_by_set: dict):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        site = pdf["site_id"].iloc[0]
        target = pdf["_target"].iloc[0]
        seed = int(pdf["_seed"].iloc[0])
        fset = pdf["_set"].iloc[0]
        pdf = pdf.sort_values("ts")
        cols = [c for c in features_by_set[fset] if pdf[c].notna().any()]
        x = pdf[cols].to_numpy(dtype=float)
        y = pdf[config.TARGETS[target]].to_numpy(dtype=float)
        base, nodes = boosting.fit(x, y, seed, **params)
        out = pd.DataFrame(nodes, columns=["tree", "node", "fi", "threshold", "left", "right", "value", "gain"])
        out["feature"] = [cols[i] if i >= 0 else None for i in out["fi"]]
        out["site_id"], out["target"], out["seed"], out["feature_set"] = site, target, seed, fset
        out["base_score"] = base
        return out[[f.name for f in TREE_SCHEMA.fields]]
    return run


def gbt_fit(features: DataFrame, seeds=(config.REFERENCE_SEED,), feature_sets=("full",),
            targets=("pv", "ev"), params=None, keys=KEYS) -> DataFrame:
    """Fit one boosted ensemble per site, target, seed and feature set.

    Each site's training rows are repeated once per (target, seed, feature
    set) with ``explode``, so every fit is its own group and the fits spread
    over all executors. Columns null throughout a site are left out.
    """
    prm = dict(config.GBT_PARAMS, **(params or {}))
    needed = sorted({c for s in feature_sets for c in FEATURE_SETS[s]})
    train = features.where(F.col("split") == "train").select(
        *keys, "ts", *needed, config.TARGET_PV, config.TARGET_EV)
    combos = F.array(*[F.struct(F.lit(t).alias("t"), F.lit(int(s)).alias("s"), F.lit(fs).alias("fs"))
                       for t in targets for s in seeds for fs in feature_sets])
    rep = train.select("*", F.explode(combos).alias("_c")).select(
        "*", F.col("_c.t").alias("_target"), F.col("_c.s").alias("_seed"),
        F.col("_c.fs").alias("_set")).drop("_c")
    fn = _fit_group(prm, FEATURE_SETS)
    # Fits are compute-heavy but small in bytes; an explicit partition count
    # keeps adaptive execution from coalescing them into a few tasks.
    slots = max(1, features.sparkSession.sparkContext.defaultParallelism) * 4
    rep = rep.repartition(slots, *keys, "_target", "_seed", "_set")
    return rep.groupBy(*keys, "_target", "_seed", "_set").applyInPandas(fn, TREE_SCHEMA)


PRED_SCHEMA = T.StructType([
    T.StructField("site_id", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("seed", T.IntegerType()),
    T.StructField("feature_set", T.StringType()),
    T.StructField("predicted_pv", T.DoubleType()),
    T.StructField("predicted_ev", T.DoubleType()),
])


def _score_group(wanted: list[tuple[int, str]]):
    def run(rows: pd.DataFrame, trees: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame(columns=[f.name for f in PRED_SCHEMA.fields])]
        ensembles = dict(iter(trees.groupby(["seed", "feature_set", "target"]))) if len(rows) else {}
        x = rows[list(config.ALL_FEATURES)].to_numpy(dtype=float)
        for seed, fset in wanted if len(rows) else []:
            rec = pd.DataFrame({"site_id": rows["site_id"].to_numpy(), "ts": rows["ts"].to_numpy(),
                                "seed": seed, "feature_set": fset})
            for target, current in CURRENT.items():
                nodes = ensembles.get((seed, fset, target))
                rec[f"predicted_{target}"] = (rows[current].to_numpy() if nodes is None
                                              else boosting.predict(float(nodes["base_score"].iloc[0]), nodes, x))
            out.append(rec)
        return pd.concat(out[1:] or out)[[f.name for f in PRED_SCHEMA.fields]]
    return run


def gbt_predict(rows: DataFrame, trees: DataFrame, keys=KEYS, feature_set: str = "full") -> DataFrame:
    """Predictions of every stored ensemble for the given rows: one row per row,
    seed and feature set.

    Rows and trees are co-grouped by site, so each task holds one site's
    rows and that site's trees only; of the trees, only what scoring needs travels. Pass stored or persisted trees: their
    seeds and feature sets are listed first. Without any tree, all rows are forecast
    with their current values, as the reference seed's of ``feature_set``.
    """
    wanted = sorted((r.seed, r.feature_set) for r in trees.select("seed", "feature_set").distinct().collect())
    wanted = wanted or [(config.REFERENCE_SEED, feature_set)]
    slots = max(1, rows.sparkSession.sparkContext.defaultParallelism) * 2
    r = rows.select(*keys, "ts", *config.ALL_FEATURES).repartition(slots, *keys)
    place = F.coalesce(F.array_position(F.lit(list(config.ALL_FEATURES)), F.col("feature")).cast("int") - 1, F.lit(boosting.LEAF))
    t = trees.select(*keys, "seed", "feature_set", "target", "base_score", "tree", "node", place.alias("feature_index"),
                     "threshold", "left", "right", "value").repartition(slots, *keys)
    return r.groupBy(*keys).cogroup(t.groupBy(*keys)).applyInPandas(_score_group(wanted), PRED_SCHEMA)


def gbt_forecast(features: DataFrame, trees: DataFrame, feature_set: str = "full", keys=KEYS) -> DataFrame:
    """Forecast table of every seed of the stored ensembles on the test rows."""
    test = features.where(F.col("split") == "test")
    preds = gbt_predict(test, trees.where(F.col("feature_set") == feature_set), keys, feature_set)
    j = test.join(preds.drop("feature_set"), [*keys, "ts"])
    return j.select(*keys, "ts", F.lit("gbt").alias("model"), "seed", "predicted_pv", "predicted_ev",
                    F.col(config.TARGET_PV).alias("actual_pv"), F.col(config.TARGET_EV).alias("actual_ev"),
                    F.col(config.CONNECTED_COLUMN).alias("evs_connected"))


def feature_importance(trees: DataFrame, features: DataFrame, feature_set: str = "full",
                       keys=KEYS) -> DataFrame:
    """Seed-averaged gain importance per site, target and feature, ranked.

    A feature's importance in one model is its mean split gain, normalised
    to sum to 1 over the model's features; features never split on get 0. A
    model without any split gives all features equal shares.
    """
    t = trees.where((F.col("feature_set") == feature_set) & F.col("feature").isNotNull())
    per = t.groupBy(*keys, "target", "seed", "feature").agg(F.avg("gain").alias("_g"))
    models = trees.where(F.col("feature_set") == feature_set).select(*keys, "target", "seed").distinct()
    pres = site_feature_presence(features, keys)
    names = F.array(*[F.when(F.col(f"_has_{c}"), F.lit(c)) if c in config.WEATHER_COLUMNS else F.lit(c)
                      for c in FEATURE_SETS[feature_set]])
    grid = models.join(pres, list(keys)).select(*keys, "target", "seed", F.explode(
        F.filter(names, lambda x: x.isNotNull())).alias("feature"))
    full = grid.join(per, [*keys, "target", "seed", "feature"], "left").fillna(0.0, ["_g"])
    model_w = Window.partitionBy(*keys, "target", "seed")
    full = full.withColumn("_imp", F.coalesce(F.try_divide(F.col("_g"), F.sum("_g").over(model_w)),
                                              1 / F.count(F.lit(1)).over(model_w)))
    agg = full.groupBy(*keys, "target", "feature").agg(
        F.avg("_imp").alias("importance"),
        F.when(F.count(F.lit(1)) > 1, F.stddev_samp("_imp")).otherwise(F.lit(0.0)).alias("importance_std"))
    rank_w = Window.partitionBy(*keys, "target").orderBy(F.col("importance").desc(), F.col("feature"))
    return agg.withColumn("rank", F.row_number().over(rank_w))


def gbt_sizes(trees: DataFrame, feature_set: str = "full", keys=KEYS) -> DataFrame:
    """Mean and sample std over seeds of the total node count, per site and target."""
    per = trees.where(F.col("feature_set") == feature_set).groupBy(*keys, "target", "seed").agg(
        F.count(F.lit(1)).alias("_nodes"))
    return per.groupBy(*keys, "target").agg(
        F.avg("_nodes").alias("n_parameters"), F.stddev_samp("_nodes").alias("n_parameters_std"))
