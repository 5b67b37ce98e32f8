"""Keeps the 15-minute interval table current while telemetry arrives in daily loads.

After every load the table equals one built from all rows so far, but only what a load
touches is read and written:

* ``sums`` has, for every load, the sums and counts of the intervals that its rows fall
  into. Sums of several loads add up, so telemetry is never read again, and a load that is
  repeated replaces its own sums.
* A site's intervals are recomputed from the first one that the load touches, with the
  values carried into it from the interval before.
* ``intervals`` gets the rows that are new or have changed. Late rows revise the interval
  they belong to and those that carried its values forward, no others.
* ``ends`` has each site's last interval, where a load continues after a silence.

A load is named by its date and holds nothing measured later, so loads before the first
touched interval need not be read. One load runs at a time; one that failed half-way must
be run again before the next.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast import config
from gridcast.functions.timeparse import bucket_start
from gridcast.operators import timeseries as tsops
from gridcast.session import exists, file_system

SIGNALS = config.INTERVAL_SIGNALS
MEANS = config.SITE_SIGNALS + (config.DEMAND_COLUMN,)
MAX = config.CONNECTED_COLUMN
MINUTES = config.INTERVAL_MINUTES
STEP = f"INTERVAL {MINUTES} MINUTES"

SUMS = "site_id string, ts timestamp, " + "".join(f"sum_{c} double, n_{c} long, " for c in MEANS) + f"max_{MAX} double"
INTERVALS = "site_id string, ts timestamp, " + "".join(f"{c} double, " for c in SIGNALS) + "first_load date, last_change date, version int"
ENDS = "site_id string, last_ts timestamp, start timestamp, load date"

# The expressions below are SQL text, as every load builds its plans anew.
NEWEST = f"max_by(struct({', '.join(SIGNALS)}, first_load, last_change), version)"
OWN_VALUES = [f"try_divide(sum(sum_{c}), sum(n_{c})) AS own_{c}" for c in MEANS] + [f"max(max_{MAX}) AS own_{MAX}"]
# A value in place of null is a change, a difference within rounding error is not.
CHANGED = "old.first_load IS NULL OR " + " OR ".join(
    f"({c} IS NULL) != (old.{c} IS NULL) OR coalesce(abs({c} - old.{c}) > 1e-9 * greatest(abs({c}), abs(old.{c})) + 1e-12, false)" for c in SIGNALS)


def _names(spark: SparkSession, path: str) -> list[str]:
    """What the folders ``name=value`` in a folder stand for; none if it doesn't exist yet."""
    if not exists(spark, path):
        return []
    fs, folder = file_system(spark, path)
    return sorted(s.getPath().getName().split("=")[1] for s in fs.listStatus(folder) if "=" in s.getPath().getName())


def _loads_since(spark: SparkSession, path: str, schema: str, first: date | str = "") -> DataFrame:
    """A table's rows from the loads of ``first`` and later; other folders are not listed or read."""
    names = [n for n in _names(spark, path) if n >= str(first)]
    if not names:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*[f"{path}/load={n}" for n in names]).drop("load")


def interval_sums(clean: DataFrame) -> DataFrame:
    """Sums and counts of every interval that has rows, from which means can be merged."""
    rows = tsops.site_totals(clean).withColumn("ts", bucket_start(F.col("ts"), MINUTES))
    return rows.groupBy("site_id", "ts").agg(*[F.expr(f"{f}({c}) AS {name}_{c}") for c in MEANS for f, name in (("sum", "sum"), ("count", "n"))],
                                             F.max(MAX).alias(f"max_{MAX}"))


def _extend_ends(clean: DataFrame, load: date, path: str) -> tuple[DataFrame, int]:
    """Write each site's last interval, and the first one that the load touches, as a new version;
    return the touched sites and the version's number."""
    spark = clean.sparkSession
    version = max(map(int, _names(spark, path)), default=0) + 1
    last = spark.read.schema(ENDS).parquet(f"{path}/version={version - 1}") if version > 1 else spark.createDataFrame([], ENDS)
    touched = clean.groupBy("site_id").agg(*[bucket_start(f("ts"), MINUTES).alias(n) for f, n in ((F.min, "low"), (F.max, "high"))])
    # After a silence, the intervals since the site's last one are missing too. A repeated load begins where it began.
    start = f"CASE WHEN low IS NOT NULL THEN least(low, CASE WHEN load = DATE '{load}' THEN start END, last_ts + {STEP}) END AS start"
    last.join(touched, "site_id", "full").selectExpr(
        "site_id", "greatest(high, last_ts) AS last_ts", start, f"DATE '{load}' AS load").write.parquet(f"{path}/version={version}")
    return spark.read.schema(ENDS).parquet(f"{path}/version={version}").where("start IS NOT NULL"), version


def apply_load(spark: SparkSession, clean: DataFrame, load: date, path: str) -> None:
    """Add the clean telemetry of one load, named by its date, to the interval table at ``path``."""
    interval_sums(clean).write.mode("overwrite").parquet(f"{path}/sums/load={load}")
    starts, version = _extend_ends(clean, load, f"{path}/ends")
    first = starts.agg(F.min("start")).first()[0]
    if first is None:
        return

    # One exchange by site brings the sums of all loads and the published rows together.
    since = (first - timedelta(minutes=MINUTES)).date()
    known = _loads_since(spark, f"{path}/sums", SUMS, since).unionByName(
        _loads_since(spark, f"{path}/intervals", INTERVALS, since), allowMissingColumns=True)
    known = known.join(starts.select("site_id", "start", "load"), "site_id").where(f"ts >= start - {STEP}").repartition("site_id")
    rows = known.groupBy("site_id", "ts", "start", "load").agg(*map(F.expr, OWN_VALUES), F.expr(NEWEST).alias("old"))
    # The interval before the first touched one only hands on its values.
    rows = rows.selectExpr("site_id", "ts", "load", "ts < start AS earlier", "old", *[f"if(ts < start, old.{c}, own_{c}) AS {c}" for c in SIGNALS])
    filled = tsops.gap_fill(rows, ("site_id", "load"), keep=["old", "earlier"])
    revised = filled.where(f"({CHANGED}) AND earlier IS NOT TRUE")
    revised.selectExpr("site_id", "ts", *SIGNALS, "coalesce(old.first_load, load) AS first_load", "load AS last_change").write.mode(
        "overwrite").parquet(f"{path}/intervals/load={load}/version={version}")


def read_intervals(spark: SparkSession, path: str) -> DataFrame:
    """The current interval table, with the dates of the loads that first published and last changed each row."""
    rows = _loads_since(spark, f"{path}/intervals", INTERVALS)
    return rows.groupBy("site_id", "ts").agg(F.expr(NEWEST).alias("row")).select("site_id", "ts", "row.*")
