"""Import of wide CSV exports: one file per site, each with a header of its own.

A file has a time column and a column for every signal that the site records, in any
order. Names are those of the telemetry tables (``pv_w``, ``charger_3_power``) or those
of the building platform behind them (``<site>_EVCharger-3_real_power_sum``); a site's
chargers are found from its header. Other columns are left out.

All files are read by one job, however many there are and however their headers
differ: every line is parsed into cells, meets its file's header by the file's path, and
each signal takes the cell at its place in that header. A file that cannot be used is
left out as a whole and listed with the reason:

* ``no_time``: no column with the time of a reading;
* ``no_pv``: no column with the PV output;
* ``no_charger``: no power or connected column of any charger;
* ``repeated_column``: two columns for the same signal.

Cells must not hold line breaks. Files without a single line have no header and are not
listed.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast import config
from gridcast.functions.timeparse import parse_reading_time
from gridcast.session import join_register
from gridcast.sources.sinks import write_table

TIME_COLUMN = "reading_time"
TIME_NAMES = ("_time", "reading_time")

# The building platform's names of the weather station and PV meter, and the names used here.
PLATFORM_SIGNALS = {
    "weatherStation_solarRadiation": "solar_radiation",
    "weatherStation_temperature": "temperature",
    "weatherStation_relativeHumidity": "humidity",
    "weatherStation_windSpeed": "wind_speed",
    "solarpanels_pvGeneration": "pv_w",
}

# Endings of the platform's charger columns, and the signals they hold.
PLATFORM_CHARGER_SIGNALS = {
    "real_power_sum": "power",
    "vehicle_connected": "connected",
    "real_energy_delivered_sum": "energy",
    "charging": "charging",
}

SITE_FROM_FILE_NAME = r"([^/]+)\.csv$"


class Exports(NamedTuple):
    """``files`` has a row per file: file, site_id, charger_ids and reason (null if accepted).
    ``rows`` has a row per line of the accepted files, in the telemetry layout."""

    files: DataFrame
    rows: DataFrame


def _lookup(names: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for pair in names.items() for x in pair])


def telemetry_name(name: Column) -> Column:
    """The telemetry name of an exported column, or null."""
    name = F.trim(F.replace(name, F.lit("\ufeff"), F.lit("")))  # files may begin with a byte order mark
    station = F.regexp_extract(name, rf"(?:^|_)({'|'.join(PLATFORM_SIGNALS)})$", 1)
    charger = rf"(?:^|_)EVCharger-(\d+)_({'|'.join(PLATFORM_CHARGER_SIGNALS)})$"
    signal = _lookup(PLATFORM_CHARGER_SIGNALS)[F.regexp_extract(name, charger, 2)]
    return (F.when(name.isin(*TIME_NAMES), F.lit(TIME_COLUMN))
            .when(name.isin(*config.SITE_SIGNALS) | name.rlike(config.CHARGER_COLUMN.pattern), name)
            .when(station != "", _lookup(PLATFORM_SIGNALS)[station])
            .otherwise(F.concat(F.lit("charger_"), F.regexp_extract(name, charger, 1), F.lit("_"), signal)))


def _cells(line: Column, width: int) -> Column:
    """The cells of a CSV line as an array, null where the line is too short."""
    schema = ", ".join(f"c{k} string" for k in range(width))
    cells = F.from_csv(line, F.lit(schema), {"maxColumns": str(width + 1), "nullValue": ""})
    return F.array(*[cells[f"c{k}"] for k in range(width)])


def _headers(lines: DataFrame, site_pattern: str) -> tuple[DataFrame, int]:
    """Each file's site, column names and fitness, and the number of columns of the widest file."""
    # Lines of a file's first block are numbered in order, so its smallest number is the header.
    first = lines.where("block = 0").groupBy("file").agg(F.min_by("value", "number").alias("header"), F.min("number").alias("header_number"))
    width = first.agg(F.max(F.length("header") - F.length(F.replace("header", F.lit(","), F.lit("")))) + 1).first()[0] or 1
    names = F.transform(_cells(F.col("header"), width), telemetry_name)
    known = F.filter("names", lambda x: x.isNotNull())
    charger = F.filter("names", lambda x: x.rlike(r"^charger_\d+_(power|connected)$"))
    ids = F.array_sort(F.array_distinct(F.transform(charger, lambda x: F.regexp_extract(x, r"_(\d+)_", 1).cast("int"))))
    reason = (F.when(~F.array_contains(known, TIME_COLUMN), "no_time").when(~F.array_contains(known, config.PV_COLUMN), "no_pv")
              .when(F.size(charger) == 0, "no_charger").when(F.size(known) > F.size(F.array_distinct(known)), "repeated_column"))
    site = F.url_decode(F.regexp_extract("file", site_pattern, 1))
    found = first.select("file", "header_number", site.alias("site_id"), names.alias("names"))
    return found.select("file", "header_number", "site_id", "names", ids.alias("charger_ids"), reason.alias("reason")), width


def _number(text: Column) -> Column:
    """A cell as a double; flags may be written as true and false, and NaN is no value."""
    low = F.lower(F.trim(text))
    value = F.when(low == "true", 1.0).when(low == "false", 0.0).otherwise(low.try_cast("double"))
    return F.when(~F.isnan(value), value)


def read_exports(spark: SparkSession, path: str, charger_ids=None, site_pattern: str = SITE_FROM_FILE_NAME) -> Exports:
    """All CSV files under ``path`` (a folder or a pattern of paths).

    ``site_pattern`` finds the site in a file's path, by default the file's name. Rows have site_id,
    reading_time as written, ts (null if it is no time), and the signals of ``charger_ids``, by default
    of all chargers that any accepted file has. Equal lines stay separate rows.
    """
    text = spark.read.option("recursiveFileLookup", True).text(path)
    lines = text.select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                        F.monotonically_increasing_id().alias("number")).where(F.trim("value") != "")
    headers, width = _headers(lines, site_pattern)
    accepted = headers.where("reason is null")
    if charger_ids is None:
        charger_ids = sorted(r[0] for r in accepted.select(F.explode("charger_ids")).distinct().collect())
    signals = [*config.SITE_SIGNALS, *config.charger_columns(charger_ids)]
    places = accepted.select("file", "site_id", "header_number", *[
        F.array_position("names", name).cast("int").alias(f"at_{name}") for name in (TIME_COLUMN, *signals)])
    rows = join_register(lines, places, "file").where("number != header_number")
    rows = rows.select("site_id", _cells(F.col("value"), width).alias("cells"), *[c for c in places.columns if c.startswith("at_")])
    cell = {name: F.get("cells", F.col(f"at_{name}") - 1) for name in (TIME_COLUMN, *signals)}
    rows = rows.select("site_id", cell[TIME_COLUMN].alias(TIME_COLUMN), parse_reading_time(cell[TIME_COLUMN]).alias("ts"),
                       *[_number(cell[s]).alias(s) for s in signals])
    return Exports(headers.select("file", "site_id", "charger_ids", "reason"), rows)


def import_exports(spark: SparkSession, path: str, out: str, charger_ids=None, site_pattern: str = SITE_FROM_FILE_NAME) -> DataFrame:
    """Write the telemetry of all accepted files to ``out``/telemetry and the rejected files, with the
    reason, to ``out``/rejected_files. Returns the telemetry."""
    exports = read_exports(spark, path, charger_ids, site_pattern)
    write_table(exports.files.where("reason is not null").select("file", "site_id", "reason"), f"{out}/rejected_files")
    return write_table(exports.rows.drop(TIME_COLUMN), f"{out}/telemetry")


def exports_to_data_folder(spark: SparkSession, path: str, data_dir: str, time_zone: str = "UTC",
                           site_pattern: str = SITE_FROM_FILE_NAME) -> None:
    """Write exports as the tables ``telemetry_raw`` and ``sites`` of a new data folder, so that every
    job runs on them. Each line gets a ``row_id`` of its own; when it was received is not known."""
    exports = read_exports(spark, path, None, site_pattern)
    unknown = {"received_at": F.lit(None).cast("timestamp"), "gateway_msg": F.lit(None).cast("string")}
    raw = exports.rows.drop("ts").withColumns({"row_id": F.monotonically_increasing_id(), **unknown})
    raw.write.parquet(f"{data_dir}/telemetry_raw.parquet")
    sites = exports.files.where("reason is null").groupBy("site_id").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("charger_ids")))).alias("charger_ids"))
    sites.select("site_id", F.lit(time_zone).alias("time_zone"), F.lit(None).cast("timestamp").alias("commissioned_at"),
                 "charger_ids").write.parquet(f"{data_dir}/sites.parquet")
