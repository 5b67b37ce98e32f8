"""Import of wide CSV exports (all files are made up for the test)."""

import os
import tempfile
from datetime import datetime

import pytest

from gridcast import config
from gridcast.plans import jobs
from gridcast.sources import wide_csv

PLATFORM = ("_time,site_a_solarpanels_pvGeneration,site_a_EVCharger-3_real_power_sum,site_a_EVCharger-3_vehicle_connected,"
            "site_a_EVCharger-10_real_power_sum,site_a_EVCharger-3_real_energy_delivered_sum,unused\n"
            "2024-01-01 00:00:00+00:00,100,1000,1,500,10,x\n"
            "2024-01-01 00:05:00+00:00,200,3000,True,,20,x\n"
            "2024-01-01 00:05:00+00:00,200,3000,True,,20,x\n"
            "2024-01-01 01:20:00+01:00,300,,False,0,30,x\n")
FILES = {
    "s1": PLATFORM,
    "s 2": PLATFORM,
    "own names": "charger_1_power,humidity,pv_w,reading_time\n1.5,NaN,-2.25,2024-01-01T00:00:00.123456Z\n7,,,2024-01-01T00:00:01Z\n",
    "quoted": '"_time","pv_w","charger_1_connected"\n"2024-01-01 00:00:00Z","1,5","1"\n\n"2024-01-01 00:00:01Z","3"\nno time,4,0\n',
    "no time": "pv_w,charger_1_power\n1,2\n",
    "no pv": "_time,charger_1_power\n2024-01-01 00:00:00Z,1\n",
    "no charger": "_time,pv_w,charger_1_energy\n2024-01-01 00:00:00Z,1,2\n",
    "twice": "_time,pv_w,x_solarpanels_pvGeneration,charger_1_power\n2024-01-01 00:00:00Z,1,2,3\n",
    "header only": "_time,pv_w,charger_1_power\n",
}


@pytest.fixture(scope="module")
def folder():
    path = tempfile.mkdtemp(prefix="gridcast-exports-")
    for site, text in FILES.items():
        with open(os.path.join(path, f"{site}.csv"), "w") as fh:
            fh.write(text)
    return path


def test_files_with_different_headers_become_one_table(spark, folder):
    rows = wide_csv.read_exports(spark, folder).rows
    assert rows.columns == ["site_id", "reading_time", "ts", *config.SITE_SIGNALS, *config.charger_columns([1, 3, 10])]
    got = sorted(((r.site_id, r.ts and r.ts.strftime("%H:%M:%S.%f"), r.pv_w, r.charger_1_power, r.charger_1_connected, r.charger_3_power,
                   r.charger_3_connected, r.charger_10_power, r.humidity) for r in rows.collect()), key=str)
    platform = [("00:00:00.000000", 100.0, None, None, 1000.0, 1.0, 500.0, None), ("00:05:00.000000", 200.0, None, None, 3000.0, 1.0, None, None),
                ("00:05:00.000000", 200.0, None, None, 3000.0, 1.0, None, None), ("00:20:00.000000", 300.0, None, None, None, 0.0, 0.0, None)]
    assert got == sorted([
        *[("s1", *r) for r in platform], *[("s 2", *r) for r in platform],
        ("own names", "00:00:00.123456", -2.25, 1.5, None, None, None, None, None), ("own names", "00:00:01.000000", None, 7.0, None, None, None, None, None),
        ("quoted", "00:00:00.000000", None, None, 1.0, None, None, None, None), ("quoted", "00:00:01.000000", 3.0, None, None, None, None, None, None),
        ("quoted", None, 4.0, None, 0.0, None, None, None, None)], key=str)


def test_rejected_files_are_listed_with_the_reason(spark, folder):
    out = tempfile.mkdtemp(prefix="gridcast-import-")
    table = wide_csv.import_exports(spark, folder, f"{out}/new", config.DEFAULT_CHARGER_IDS)
    assert table.columns == ["site_id", "ts", *config.SITE_SIGNALS, *config.charger_columns(config.DEFAULT_CHARGER_IDS)]
    assert table.count() == 13
    rejected = spark.read.parquet(f"{out}/new/rejected_files").select("site_id", "reason").collect()
    assert sorted(map(tuple, rejected)) == [("no charger", "no_charger"), ("no pv", "no_pv"), ("no time", "no_time"), ("twice", "repeated_column")]


def test_jobs_run_on_exports(spark, folder):
    data_dir = tempfile.mkdtemp(prefix="gridcast-data-")
    wide_csv.exports_to_data_folder(spark, os.path.join(folder, "s*.csv"), data_dir)
    rows = jobs.build_interval_table(spark, data_dir).where("site_id = 's1'").orderBy("ts").collect()
    assert [(r.ts, r.pv_w, r.total_ev_power_demand, r.total_evs_connected) for r in rows] == [
        (datetime(2024, 1, 1, 0, 0), 500 / 3, 7500 / 3, 1.0), (datetime(2024, 1, 1, 0, 15), 300.0, 0.0, 0.0)]
