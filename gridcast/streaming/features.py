"""Incremental forecasting features and throttling decisions on a stream of
closed buckets.

Per site the state holds the last processed bucket time, the last known
value of each of the seven signals (for forward filling) and the PV, demand
and connected values of the last four filled buckets (for lags 1, 2, 4 and
the one-hour rolling means). A bucket at or before the stored time is
ignored; a gap is filled when the next bucket arrives. There is no target,
so the newest bucket gets a row as soon as it closes.
"""

from __future__ import annotations

import math
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from gridcast import config
from gridcast.functions import decision

SIGNALS = config.INTERVAL_SIGNALS
HISTORY = 4

FEATURE_COLUMNS = ("site_id", "ts", *config.ALL_FEATURES)

OUTPUT_SCHEMA = T.StructType(
    [T.StructField("site_id", T.StringType()), T.StructField("ts", T.TimestampType())]
    + [T.StructField(c, T.DoubleType()) for c in config.ALL_FEATURES])

_HIST_NAMES = [f"h_{s}_{i}" for s in ("pv", "ev", "cn") for i in range(HISTORY)]

STATE_SCHEMA = T.StructType(
    [T.StructField("last_ts", T.TimestampType())]
    + [T.StructField(f"carry_{c}", T.DoubleType()) for c in SIGNALS]
    + [T.StructField(n, T.DoubleType()) for n in _HIST_NAMES])


def _none(v):
    if v is None:
        return None
    try:
        return None if math.isnan(v) else float(v)
    except TypeError:
        return None


def _time_features(ts: pd.Timestamp) -> list[float]:
    h, d = ts.hour, ts.weekday()
    return [math.sin(2 * math.pi * h / 24), math.cos(2 * math.pi * h / 24),
            math.sin(2 * math.pi * d / 7), math.cos(2 * math.pi * d / 7)]


def _roll(cur, hist):
    vals = [cur, *hist[:HISTORY - 1]]
    return None if any(v is None for v in vals) else sum(vals) / len(vals)


def _step(key, batches, state):
    """Fill, carry and featurise the new buckets of one site."""
    site = key[0]
    if state.exists:
        st = state.get
        last_ts = pd.Timestamp(st[0]) if st[0] is not None else None
        carry = dict(zip(SIGNALS, [_none(v) for v in st[1:1 + len(SIGNALS)]]))
        hist_flat = [_none(v) for v in st[1 + len(SIGNALS):]]
    else:
        last_ts, carry, hist_flat = None, dict.fromkeys(SIGNALS), [None] * (3 * HISTORY)
    hist = {"pv": hist_flat[:HISTORY], "ev": hist_flat[HISTORY:2 * HISTORY], "cn": hist_flat[2 * HISTORY:]}
    frames = [b for b in batches if len(b)]
    rows = pd.concat(frames).sort_values("ts") if frames else pd.DataFrame(columns=["ts", *SIGNALS])
    step = timedelta(minutes=config.INTERVAL_MINUTES)
    out = []

    def emit(ts):
        pv, ev, cn = carry[config.PV_COLUMN], carry[config.DEMAND_COLUMN], carry[config.CONNECTED_COLUMN]
        lags = [hist[name][k - 1] for name in ("pv", "ev", "cn") for k in config.LAGS]
        feats = [carry[c] for c in SIGNALS] + _time_features(ts) + lags + [
            _roll(pv, hist["pv"]), _roll(ev, hist["ev"])]
        required = [v for c, v in zip(config.ALL_FEATURES, feats) if c not in config.WEATHER_COLUMNS]
        # A weather column never seen at the site is ignored; once seen it is carried.
        if all(v is not None for v in required):
            out.append([site, ts, *feats])
        for name, v in (("pv", pv), ("ev", ev), ("cn", cn)):
            hist[name] = [v, *hist[name][:HISTORY - 1]]

    for rec in rows.itertuples(index=False):
        ts = pd.Timestamp(rec.ts)
        if last_ts is not None and ts <= last_ts:
            continue
        if last_ts is not None:
            t = last_ts + step
            while t < ts:
                emit(t)
                t += step
        for c in SIGNALS:
            v = _none(getattr(rec, c))
            if v is not None:
                carry[c] = v
        emit(ts)
        last_ts = ts
    if last_ts is not None:
        state.update((last_ts.to_pydatetime(), *[carry[c] for c in SIGNALS],
                      *hist["pv"], *hist["ev"], *hist["cn"]))
    yield pd.DataFrame(out, columns=[f.name for f in OUTPUT_SCHEMA.fields]).astype(
        {c: np.float64 for c in config.ALL_FEATURES})


def feature_stream(buckets: DataFrame) -> DataFrame:
    """The 22 features of every filled bucket, per site, as buckets arrive."""
    rows = buckets.select("site_id", "ts", *SIGNALS)
    return rows.groupBy("site_id").applyInPandasWithState(
        _step, OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def start_features(buckets: DataFrame, feature_path: str, checkpoint: str) -> StreamingQuery:
    """Append stream features to a Parquet table; state lives in the checkpoint."""
    return (feature_stream(buckets).writeStream.format("parquet")
            .option("checkpointLocation", checkpoint).outputMode("append").start(feature_path))


DECISION_COLUMNS = ("site_id", "ts", "grid_limit_w", "predicted_pv", "predicted_ev", "evs_connected",
                    "status", "deficit_w", "reduction_per_ev_w")


def decision_stream(features: DataFrame, grid_limit: float = config.STRICT_GRID_LIMIT_W) -> DataFrame:
    """Persistence forecasts of each new interval and its throttling decision."""
    fc = features.select(
        "site_id", "ts", F.lit(float(grid_limit)).alias("grid_limit_w"),
        F.col(config.PV_COLUMN).alias("predicted_pv"), F.col(config.DEMAND_COLUMN).alias("predicted_ev"),
        F.col(config.CONNECTED_COLUMN).alias("evs_connected"))
    d = decision.decide(fc)
    return d.select("site_id", "ts", "grid_limit_w", "predicted_pv", "predicted_ev",
                    F.col("vehicles").alias("evs_connected"), "status", "deficit_w", "reduction_per_ev_w")


def start_decisions(features: DataFrame, decision_path: str, checkpoint: str,
                    grid_limit: float = config.STRICT_GRID_LIMIT_W) -> StreamingQuery:
    """Append each decision exactly once to a Parquet table.

    The file sink records every committed micro-batch in its log, so a
    batch replayed after a restart is not written twice.
    """
    return (decision_stream(features, grid_limit).writeStream.format("parquet")
            .option("checkpointLocation", checkpoint).outputMode("append").start(decision_path))
