"""Charging sessions: every vehicle's stay at a charger.

A session is a run of readings that show a vehicle as connected. Readings without a
connected value neither end nor start one, and neither does midnight or a silence.

A charger's readings are cut into time segments. Within a segment they are ordered and
reduced to a few pieces: a session's readings, the end of a session, and readings without
a connected value at the segment's borders. Then the pieces of a charger, a handful per
segment, are stitched: a session goes on where the next segment begins with a connected
vehicle. So no charger's readings ever meet in one task, however long it has been running.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast import config
from gridcast.functions.timeparse import bucket_start

KEYS = ("site_id",)

SEGMENT_MINUTES = 6 * 60

# Pieces of a segment, in the order in which they can follow a session's start.
OPEN, CONNECTED, ENDED, TRAILING = 0, 1, 2, 3


def charger_readings(clean: DataFrame, charger_ids=None, keys=KEYS) -> DataFrame:
    """One row per clean row and charger that has any value."""
    ids = list(charger_ids) if charger_ids is not None else config.discover_charger_ids(clean.columns)

    def signal(i: int, name: str) -> Column:
        column = f"charger_{i}_{name}"
        return (F.col(column) if column in clean.columns else F.lit(None).cast("double")).alias(name)

    entries = F.array(*[F.struct(F.lit(i).cast("int").alias("charger_id"), *[signal(i, s) for s in config.CHARGER_SIGNALS]) for i in ids])
    return clean.select(*keys, "ts", "row_id", F.inline(entries)).where(F.coalesce(*config.CHARGER_SIGNALS).isNotNull())


def _next_known(value: Column, by: list[str], order: list[str]) -> Column:
    """The first value after a row that is not null. Seen from the end it is the last one before the row, which
    is carried along; a frame of all following rows would be read anew for every row."""
    back = Window.partitionBy(*by).orderBy(*[F.col(c).desc() for c in order])
    return F.last(value, ignorenulls=True).over(back.rowsBetween(Window.unboundedPreceding, -1))


def _pieces(readings: DataFrame, by: list[str], minutes: int) -> DataFrame:
    """The pieces of every segment: ``turn`` counts the sessions that began in it."""
    rows = readings.withColumn("segment", bucket_start(F.col("ts"), minutes))
    inner = Window.partitionBy(*by, "segment").orderBy("ts", "row_id")
    before = inner.rowsBetween(Window.unboundedPreceding, -1)
    connected = F.col("connected") > 0  # null where the reading does not tell
    rows = rows.withColumns({"_was": F.last(connected, ignorenulls=True).over(before), "_will": _next_known(connected, [*by, "segment"], ["ts", "row_id"])})
    silent, was, will = F.col("connected").isNull(), F.col("_was"), F.col("_will")
    kind = (F.when(connected, CONNECTED).when(~silent, ENDED)
            .when(was.isNull() & F.coalesce(will, F.lit(True)), OPEN)  # inside a session if one goes on from earlier segments
            .when(was & will, CONNECTED).when(was & will.isNull(), TRAILING))
    begins = F.coalesce(connected & ~F.coalesce(was, F.lit(False)), F.lit(False))
    rows = rows.withColumns({"kind": kind, "turn": F.count_if(begins).over(inner)}).where("kind is not null")

    # The counter's last value before a row, if it belongs to the same piece.
    last = F.last(F.when(F.col("energy").isNotNull(), F.struct("turn", "kind", "energy")), ignorenulls=True).over(before)
    step = F.when((last["turn"] == F.col("turn")) & (last["kind"] == F.col("kind")), F.greatest(F.col("energy") - last["energy"], F.lit(0.0)))
    at, seen = F.struct("ts", "row_id"), F.col("connected") > 0
    return rows.withColumn("_step", step).groupBy(*by, "segment", "turn", "kind").agg(
        F.min(F.when(seen, at)).alias("first"), F.max(F.when(seen, F.col("ts"))).alias("last_ts"), F.count_if(seen).alias("n_readings"),
        F.min_by("energy", F.when(F.col("energy").isNotNull(), at)).alias("first_energy"),
        F.max_by("energy", F.when(F.col("energy").isNotNull(), at)).alias("last_energy"), F.sum("_step").alias("energy"),
        F.max("power").alias("power"), F.sum("charging").alias("charging"), F.count("charging").alias("n_charging"))


def charging_sessions(clean: DataFrame, charger_ids=None, keys=KEYS, segment_minutes: int = SEGMENT_MINUTES) -> DataFrame:
    """One row per session: its first reading, times of the first and last connected reading, number of
    connected readings, and whether a later reading shows that the vehicle left.

    Over all readings from the first to the last connected one: delivered energy (a drop of the counter
    adds nothing), largest power (null without any) and share of readings that show charging.
    """
    by = [*keys, "charger_id"]
    pieces = _pieces(charger_readings(clean, charger_ids, keys), by, segment_minutes)
    stitched = Window.partitionBy(*by).orderBy("segment", "turn", "kind")
    before = stitched.rowsBetween(Window.unboundedPreceding, -1)
    connected = F.when(F.col("kind") == CONNECTED, True).when(F.col("kind") == ENDED, False)
    pieces = pieces.withColumn("_is", connected).withColumns({"_was": F.last("_is", ignorenulls=True).over(before),
                                                              "_will": _next_known(F.col("_is"), by, ["segment", "turn", "kind"])})
    begins = F.coalesce(F.col("_is") & ~F.coalesce("_was", F.lit(False)), F.lit(False))
    pieces = pieces.withColumn("session", F.count_if(begins).over(stitched))
    inside = pieces.where(F.col("_is") | (F.col("_is").isNull() & F.col("_was") & F.col("_will")))
    earlier = Window.partitionBy(*by, "session").orderBy("segment", "turn", "kind").rowsBetween(Window.unboundedPreceding, -1)
    jump = F.greatest(F.col("first_energy") - F.last("last_energy", ignorenulls=True).over(earlier), F.lit(0.0))
    jump = F.when(F.last("last_energy", ignorenulls=True).over(earlier).isNotNull(), jump)
    found = inside.withColumn("_jump", jump).groupBy(*by, "session").agg(
        F.min("first").alias("first"), F.max("last_ts").alias("session_end"), F.sum("n_readings").alias("n_readings"),
        F.coalesce(F.bool_or(F.col("_is") & ~F.col("_will")), F.lit(False)).alias("ended"),
        ((F.coalesce(F.sum("energy"), F.lit(0.0)) + F.coalesce(F.sum("_jump"), F.lit(0.0))) / 1000).alias("energy_kwh"),
        F.max("power").alias("peak_power_w"), F.try_divide(F.sum("charging"), F.sum("n_charging")).alias("charging_share"))
    return found.select(*by, F.col("first.row_id").alias("first_row_id"), F.col("first.ts").alias("session_start"), "session_end",
                        "n_readings", "ended", "energy_kwh", "peak_power_w", "charging_share")
