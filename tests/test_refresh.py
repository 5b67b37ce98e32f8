"""The incrementally kept interval table against one built anew (readings are made up for the test)."""

import tempfile
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from gridcast.operators import refresh, timeseries as tsops

SCHEMA = "row_id long, site_id string, ts timestamp, " + "".join(f"{c} double, " for c in refresh.config.SITE_SIGNALS) + "charger_1_power double, charger_1_connected double"


def reading(i, site, ts, pv=None, power=None, weather=None):
    return (i, site, ts, weather, weather, None, weather, pv, power, None if power is None else 1.0)


def at(day, hour, minute=0):
    return datetime(2025, 1, day, hour, minute)


LOADS = {
    date(2025, 1, 1): [reading(1, "a", at(1, 10), 100.0, 1000.0, 5.0), reading(2, "a", at(1, 12, 5), None, 3000.0), reading(3, "b", at(1, 23, 50), 7.0)],
    # 'a' is silent; a late row of 'b' before its first interval
    date(2025, 1, 2): [reading(4, "b", at(1, 20), 1.0, 10.0), reading(5, "b", at(2, 0, 1), None)],
    # a late row of 'a' changes an interval and those that carried its values; 'a' goes on after two days
    date(2025, 1, 3): [reading(6, "a", at(1, 10, 10), 300.0), reading(7, "a", at(3, 1), 50.0), reading(8, "c", at(3, 5), None, 1.0)],
    # rows that leave all values as they are, and a first weather value long after the first interval
    date(2025, 1, 4): [reading(9, "a", at(3, 1, 2), 50.0), reading(10, "c", at(3, 6), 2.0, 1.0, 9.0)],
}


def rows(df):
    return {(r.site_id, r.ts): tuple(None if v is None else round(v, 6) for v in r[2:9]) for r in df.collect()}


def test_every_load_gives_the_table_of_all_rows_so_far(spark):
    path = f"{tempfile.mkdtemp(prefix='gridcast-refresh-')}/table"
    so_far, known = [], {}
    for load, new in LOADS.items():
        so_far += new
        refresh.apply_load(spark, spark.createDataFrame(new, SCHEMA), load, path)
        table = refresh.read_intervals(spark, path)
        now, want = rows(table), rows(tsops.interval_table(spark.createDataFrame(so_far, SCHEMA)))
        assert now == want
        dates = {(r.site_id, r.ts): (r.first_load, r.last_change) for r in table.collect()}
        for key, values in now.items():
            first, last = known.get(key, (load, None, None))[0], load
            if key in known and known[key][2] == values:
                last = known[key][1]
            assert dates[key] == (first, last), key
            known[key] = (first, last, values)

    again = list(LOADS)[1]
    before = sorted(table.collect())
    refresh.apply_load(spark, spark.createDataFrame(LOADS[again], SCHEMA), again, path)
    assert sorted(refresh.read_intervals(spark, path).collect()) == before


def test_empty_load_changes_nothing(spark):
    path = f"{tempfile.mkdtemp(prefix='gridcast-refresh-')}/table"
    refresh.apply_load(spark, spark.createDataFrame([], SCHEMA), date(2025, 1, 1), path)
    assert refresh.read_intervals(spark, path).count() == 0
