"""Set-based reports checked against straightforward replays in plain Python."""

import math
from collections import Counter

from feedsmith.operators import warehouse as W
from feedsmith.plans import loading


def _changed(old, new):
    if old is None or new is None:
        return False
    if math.isnan(old) or math.isnan(new):
        return math.isnan(old) != math.isnan(new)
    if old == new:
        return False
    return abs(old - new) > 0.001


def test_backfill_matches_month_by_month_replay(spark, sf0001):
    got = {r.month: (r.new_items, r.updated_items, r.new_measurements, r.updated_measurements)
           for r in loading.backfill_releases_in_order(spark, sf0001).collect()}
    b = loading.Batch(spark, sf0001)
    items = {r.item_id: r.item_desc for r in b.stored_items.collect()}
    index = {(r.date, r.item_id): r.item_index for r in b.stored_index.collect()}
    batch = sorted(b.clean.select("date", "item_id", "item_desc").collect(), key=lambda r: r.date)
    values = {(r.date, r.item_id): r.item_index for r in b.measurements.collect()}
    want = {}
    months = sorted({r.date for r in batch})
    for month in months:
        rows = [r for r in batch if r.date == month]
        new_i = upd_i = new_m = upd_m = 0
        for r in rows:
            if r.item_id not in items:
                new_i += 1
            elif items[r.item_id] is not None and r.item_desc is not None and items[r.item_id] != r.item_desc:
                upd_i += 1
            key = (r.date, r.item_id)
            if key not in index:
                new_m += 1
            elif _changed(index[key], values[key]):
                upd_m += 1
        for r in rows:
            items[r.item_id] = r.item_desc
            index[(r.date, r.item_id)] = values[(r.date, r.item_id)]
        want[month] = (new_i, upd_i, new_m, upd_m)
    assert got == want


def test_key_violations_report_repeats_and_nulls(spark):
    df = spark.createDataFrame([("2023-01-01", "a"), ("2023-01-01", "a"), (None, "b"), ("2023-02-01", None),
                                ("2023-02-01", "c")], "date string, item_id string").selectExpr(
        "cast(date as date) date", "item_id")
    got = Counter((r.table_name, str(r.date), r.item_id, r.rows)
                  for r in W.key_violations(df, ["date", "item_id"], "t").collect())
    assert got == Counter({("t", "2023-01-01", "a", 2): 1, ("t", "None", None, 2): 1})


def test_preview_takes_first_rows_in_key_order(spark):
    ents = spark.createDataFrame([("b", "B"), ("a", "A"), ("c", "C")], "item_id string, item_desc string")
    meas = spark.createDataFrame([("2023-02-01", "a", 1.0), ("2023-01-01", "b", 2.0), ("2023-01-01", "a", 3.0)],
                                 "date string, item_id string, item_index double").selectExpr(
        "cast(date as date) date", "item_id", "cast(item_index as float) item_index")
    rows = [(r.table_role, r.pos, r.item_id, str(r.date)) for r in
            W.preview_tables(ents, meas, 2).orderBy("table_role", "pos").collect()]
    assert rows == [("entity", 1, "a", "None"), ("entity", 2, "b", "None"),
                    ("measurement", 1, "a", "2023-01-01"), ("measurement", 2, "b", "2023-01-01")]


def test_refresh_loads_the_upserted_table_and_appends_the_ledger(spark, sf0001):
    from compare import spark_rows
    from feedsmith.plans.refresh import refresh_release_end_to_end

    assert spark_rows(refresh_release_end_to_end(spark, sf0001)) == spark_rows(
        loading.upsert_measurements(spark, sf0001))
