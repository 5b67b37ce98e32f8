"""Streaming jobs against their batch counterparts, including a restart."""

import math
import tempfile
from datetime import datetime, timedelta

import pandas as pd
from pyspark.sql import functions as F

from gridcast import config
from gridcast.operators import features as feat, timeseries as tsops
from gridcast.sources import tables, telemetry
from gridcast.streaming import features as sfeat
from gridcast.streaming import ingest as singest

N_BATCHES = 4


def _land_in_receipt_order(spark, raw, landing, k, n):
    """Write the k-th of n receipt-time ranges of ``raw`` into the landing folder."""
    m = F.unix_micros("received_at").cast("double")
    bounds = raw.select(m.alias("m")).approxQuantile("m", [i / n for i in range(1, n)], 0.0)
    edges = [None, *bounds, None]
    cond = F.lit(True)
    if edges[k] is not None:
        cond = cond & (m >= edges[k])
    if edges[k + 1] is not None:
        cond = cond & (m < edges[k + 1])
    part = raw.where(cond)
    part.write.parquet(f"{landing}/{k:04d}")
    return part


def _replay(spark, raw, start):
    base = tempfile.mkdtemp(prefix="gridcast-stream-")
    landing = f"{base}/landing"
    queries, parts = None, []
    for k in range(N_BATCHES):
        parts.append(_land_in_receipt_order(spark, raw, landing, k, N_BATCHES))
        if queries is None:
            queries = start(singest.read_arrivals(spark, f"{landing}/*", raw.schema), base)
        for q in queries:
            q.processAllAvailable()
        if k == 1:
            for q in queries:
                q.stop()
            queries = None
    for q in queries or []:
        q.processAllAvailable()
        q.stop()
    return base, parts


def test_stream_ingest_equals_batch(spark, small_dir):
    raw = tables.read_raw_telemetry(spark, small_dir)
    sites = tables.read_sites(spark, small_dir)

    def start(stream, base):
        return singest.start_ingest(stream, sites, f"{base}/clean", f"{base}/bad", f"{base}/ck")

    base, _ = _replay(spark, raw, start)
    batch = telemetry.clean_telemetry(raw, sites)
    streamed = spark.read.parquet(f"{base}/clean").select(*batch.columns)
    def hashes(df):
        return sorted(r[0] for r in df.select(F.xxhash64(*df.columns)).collect())

    assert hashes(streamed) == hashes(batch)
    bad = spark.read.parquet(f"{base}/bad")
    assert bad.count() == telemetry.quarantine(raw, sites).count()


def test_stream_buckets_equal_batch_where_nothing_was_late(spark, small_dir):
    raw = tables.read_raw_telemetry(spark, small_dir)
    sites = tables.read_sites(spark, small_dir)

    def start(stream, base):
        return [singest.start_buckets(stream, sites, f"{base}/buckets", f"{base}/ck")]

    base, parts = _replay(spark, raw, start)
    streamed = spark.read.parquet(f"{base}/buckets").toPandas()
    # Watermark before each batch: largest valid reading time of earlier batches minus 10 minutes.
    late_keys, wm = set(), None
    for part in parts:
        c = telemetry.clean_telemetry(part, sites).select("site_id", "ts").toPandas()
        if wm is not None and len(c):
            start_ = c.ts.dt.floor("15min")
            late = c[start_ + pd.Timedelta(minutes=15) <= wm]
            late_keys |= set(zip(late.site_id, late.ts.dt.floor("15min")))
        if len(c):
            top = c.ts.max() - pd.Timedelta(minutes=10)
            wm = top if wm is None else max(wm, top)
    batch = tsops.resample(telemetry.clean_telemetry(raw, sites)).toPandas()
    closed = batch[(batch.ts + pd.Timedelta(minutes=15) <= wm)]
    closed = closed[[(s, t) not in late_keys for s, t in zip(closed.site_id, closed.ts)]]
    got = streamed.set_index(["site_id", "ts"])
    assert len(closed) > 0
    for r in closed.itertuples(index=False):
        s = got.loc[(r.site_id, r.ts)]
        assert s.n_rows == r.n_rows
        for c in config.INTERVAL_SIGNALS:
            a, b = s[c], getattr(r, c)
            assert (pd.isna(a) and pd.isna(b)) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9), (r, c)
    assert (streamed.ts + pd.Timedelta(minutes=15) <= wm).all()


def test_stream_features_equal_batch_features_of_the_same_buckets(spark, small_dir):
    t0 = datetime(2024, 1, 1)
    # Made-up closed buckets of one site with a gap of two buckets: 11 filled
    # buckets, of which the first 4 lack a lag-4 value.
    times = [t0 + timedelta(minutes=15 * i) for i in (0, 1, 2, 3, 4, 5, 8, 9, 10)]
    rows = [("s1", t, 1.0, 2.0, 3.0, 4.0, float(i), float(10 * i), float(i % 2), 1)
            for i, t in enumerate(times)]
    schema = ("site_id string, ts timestamp, solar_radiation double, temperature double, humidity double, "
              "wind_speed double, pv_w double, total_ev_power_demand double, total_evs_connected double, n_rows long")
    buckets = spark.createDataFrame(rows, schema)
    base = tempfile.mkdtemp(prefix="gridcast-features-")
    buckets.where(F.col("ts") < t0 + timedelta(hours=1)).write.parquet(f"{base}/in/0")
    src = spark.readStream.schema(buckets.schema).parquet(f"{base}/in/*")
    q = sfeat.start_features(src, f"{base}/out", f"{base}/ck")
    q.processAllAvailable()
    q.stop()
    buckets.where(F.col("ts") >= t0 + timedelta(hours=1)).write.parquet(f"{base}/in/1")
    q = sfeat.start_features(spark.readStream.schema(buckets.schema).parquet(f"{base}/in/*"),
                             f"{base}/out", f"{base}/ck")
    q.processAllAvailable()
    q.stop()
    got = spark.read.parquet(f"{base}/out").orderBy("ts").toPandas()
    filled = tsops.gap_fill(buckets).drop("filled")
    expected = feat.feature_rows(filled).drop(config.TARGET_PV, config.TARGET_EV)
    expected = expected.dropna(subset=list(config.ALL_FEATURES)).orderBy("ts").toPandas()
    assert len(got) == len(expected) == 7, (got.ts.tolist(), expected.ts.tolist())
    for c in config.ALL_FEATURES:
        assert got[c].tolist() == expected[c].tolist(), c


def test_late_rows_are_kept_once_and_late_copies_dropped(spark, small_dir):
    sites = tables.read_sites(spark, small_dir)
    raw = tables.read_raw_telemetry(spark, small_dir)
    valid = telemetry.clean_telemetry(raw, sites).select("row_id")
    rows = raw.join(valid, "row_id", "left_semi").dropDuplicates(["row_id"]).orderBy("received_at", "row_id").limit(30).select(*raw.columns).toPandas()
    base = tempfile.mkdtemp(prefix="gridcast-late-")
    # The first ten rows arrive after all others, together with a copy of a stored row.
    for k, part in enumerate([rows[10:], pd.concat([rows[:10], rows[20:21]])]):
        spark.createDataFrame(part, raw.schema).write.parquet(f"{base}/landing/{k}")
        query, = singest.start_ingest(singest.read_arrivals(spark, f"{base}/landing/*", raw.schema), sites,
                                      f"{base}/clean", f"{base}/bad", f"{base}/ck")
        query.processAllAvailable()
        query.stop()
    stored = [r[0] for r in spark.read.parquet(f"{base}/clean").select("row_id").collect()]
    assert sorted(stored) == sorted(rows.row_id)


def test_first_micro_batch_without_valid_rows(spark, small_dir):
    """A feed may begin with rejected rows only (here: rows whose times were made unreadable)."""
    raw = tables.read_raw_telemetry(spark, small_dir).limit(300)
    base = tempfile.mkdtemp(prefix="gridcast-stream-")
    sites = tables.read_sites(spark, small_dir)

    def run_stream():
        stream = singest.read_arrivals(spark, f"{base}/landing/*", raw.schema, 1)
        q, = singest.start_ingest(stream, sites, f"{base}/clean", f"{base}/bad", f"{base}/ck")
        q.processAllAvailable()
        q.stop()

    raw.withColumn("reading_time", F.lit("N/A")).withColumn("row_id", -F.col("row_id") - 1).coalesce(1).write.parquet(f"{base}/landing/0")
    run_stream()
    for k in (1, 2):  # the same rows arrive twice
        raw.coalesce(1).write.parquet(f"{base}/landing/{k}")
        run_stream()
    assert spark.read.parquet(f"{base}/clean").count() == telemetry.clean_telemetry(raw, sites).count()
    assert spark.read.parquet(f"{base}/bad").count() == telemetry.quarantine(raw, sites).count() + raw.select("row_id").distinct().count()
