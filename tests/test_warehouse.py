"""Loads into the versioned table store, with a table model of the test's own."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedsmith.config import MappedColumn, Warehouse
from feedsmith.operators import warehouse as W
from feedsmith.plans.warehouse import IndexWarehouse, LoadRefused

# hourly readings would be another feed; here a station has a label and monthly levels
MODEL = Warehouse((
    MappedColumn("MONTH", "date", "bigint", role="month", stored_as="date"),
    MappedColumn("STATION", "item_id", "string", role="item"),
    MappedColumn("LABEL", "label", "string", role="attribute", stored_as="VARCHAR"),
    MappedColumn("OPERATOR", "operator", "string"),
    MappedColumn("LEVEL", "level", "double", role="measure", stored_as="float"),
    MappedColumn("SAMPLES", "samples", "int", role="measure"),
), items="stations", measurements="levels")
STATIONS = "item_id string, label string"
LEVELS = "date date, item_id string, level double, samples int"
MAY, JUNE = dt.date(2021, 5, 1), dt.date(2021, 6, 1)


@pytest.fixture()
def wh(spark, scratch):
    return IndexWarehouse(spark, scratch, MODEL)


def _load(spark, wh, stations, levels, **options):
    return wh.load(spark.createDataFrame(stations, STATIONS), spark.createDataFrame(levels, LEVELS), **options)


def _levels(wh):
    return {(r.date, r.item_id): round(r.level, 4) for r in wh.measurements().collect()}


def _counts(report):
    return {r.table_role: (r.new_rows, r.updated_rows, r.rows_after) for r in report.summary.collect()}


def test_upsert_adds_replaces_and_keeps(spark, wh):
    report = _load(spark, wh, [("n1", "North"), ("s1", "South")], [(MAY, "n1", 3.5, 9), (MAY, "s1", 4.0, 9)])
    assert _counts(report) == {"entity": (2, 0, 2), "measurement": (2, 0, 2)}
    report = _load(spark, wh, [("n1", "North pier")], [(MAY, "n1", 3.75, 9), (JUNE, "n1", 3.0, 8)])
    assert _counts(report) == {"entity": (0, 1, 2), "measurement": (1, 1, 3)}
    assert _levels(wh) == {(MAY, "n1"): 3.75, (MAY, "s1"): 4.0, (JUNE, "n1"): 3.0}
    again = _load(spark, wh, [("n1", "North pier")], [(MAY, "n1", 3.75, 9), (JUNE, "n1", 3.0, 8)])
    assert _counts(again) == {"entity": (0, 0, 2), "measurement": (0, 0, 3)}


def test_change_within_tolerance_is_written_but_not_counted(spark, wh):
    _load(spark, wh, [("n1", "North")], [(MAY, "n1", 3.5, 9)])
    assert _counts(_load(spark, wh, [("n1", "North")], [(MAY, "n1", 3.5004, 9)]))["measurement"] == (0, 0, 1)
    assert _levels(wh) == {(MAY, "n1"): 3.5004}


@pytest.mark.parametrize("levels", [
    [(MAY, "unknown", 1.0, 1)], [(MAY, "n1", 1.0, 1), (MAY, "n1", 2.0, 1)], [(None, "n1", 1.0, 1)]])
def test_refuses_orphans_and_bad_keys_before_writing(spark, wh, levels):
    _load(spark, wh, [("n1", "North")], [(JUNE, "n1", 3.5, 9)])
    with pytest.raises(LoadRefused):
        _load(spark, wh, [("n2", "New")], levels)
    assert _levels(wh) == {(JUNE, "n1"): 3.5} and wh.entities().count() == 1


def test_stored_orphan_stops_the_first_load(spark, wh):
    wh.adopt(spark.createDataFrame([("n1", "North")], STATIONS), spark.createDataFrame([(MAY, "lost", 1.0, 1)], LEVELS))
    with pytest.raises(LoadRefused):
        _load(spark, wh, [("n1", "North")], [(JUNE, "n1", 3.5, 9)])
    restarted = IndexWarehouse(spark, wh.root, MODEL)
    with pytest.raises(LoadRefused):
        _load(spark, restarted, [("n1", "North")], [(JUNE, "n1", 3.5, 9)])
    _load(spark, restarted, [("lost", "Found again")], [(JUNE, "n1", 3.5, 9)])
    assert not restarted.has_unchecked_rows()
    assert set(_levels(wh)) == {(MAY, "lost"), (JUNE, "n1")}


READINGS = "date date, item_id string, label string, level double, samples int, sent int"


def test_caller_states_which_repeated_row_counts(spark, wh):
    _load(spark, wh, [("s1", "South")], [(MAY, "s1", 4.0, 9)])
    rows = [(MAY, "n1", "North", 3.5, 9, 1), (MAY, "n1", "North pier", 3.75, 9, 3), (MAY, "n1", "Nord", 3.0, 9, 2),
            (JUNE, "n1", "North end", 2.0, 8, 1), (JUNE, "n1", "North end", 2.5, 8, None), (MAY, "n2", "Tie", 7.0, 1, 5),
            (MAY, "n2", "Tie", 6.0, 1, 5)]
    want = {(MAY, "s1"): 4.0, (MAY, "n1"): 3.75, (JUNE, "n1"): 2.0, (MAY, "n2"): 6.0}
    for arrived, counts in ((rows, (3, 0, 4)), (rows[::-1], (0, 0, 4))):
        report = wh.load_rows(spark.createDataFrame(arrived, READINGS), order=[F.desc("sent")])
        assert _counts(report)["measurement"] == counts
        assert _levels(wh) == want
        assert {tuple(r) for r in wh.entities().collect()} == {("s1", "South"), ("n1", "North end"), ("n2", "Tie")}


def test_repeated_keys_are_refused_without_an_order(spark, wh):
    _load(spark, wh, [("n1", "North")], [(MAY, "n1", 3.5, 9)])
    once = (JUNE, "n1", "North pier", 3.0, 9, 1)
    with pytest.raises(LoadRefused):
        wh.load_rows(spark.createDataFrame([once, once], READINGS))
    assert _levels(wh) == {(MAY, "n1"): 3.5} and wh.entities().first().label == "North"
    wh.load_rows(spark.createDataFrame([once], READINGS))
    assert _levels(wh) == {(MAY, "n1"): 3.5, (JUNE, "n1"): 3.0}


class Stopped(Exception):
    """Raised by the tests in the middle of a load."""


def _stop_at(stage):
    def hook(reached):
        if reached == stage:
            raise Stopped

    return hook


def test_stopped_load_is_finished_by_the_next(spark, wh):
    with pytest.raises(Stopped):
        _load(spark, wh, [("n1", "North")], [(MAY, "n1", 3.5, 9)], on_stage=_stop_at("staged"))
    assert _levels(wh) == {}
    _load(spark, wh, [("n1", "North")], [(JUNE, "n1", 3.0, 9)])
    assert _levels(wh) == {(MAY, "n1"): 3.5, (JUNE, "n1"): 3.0}


def test_rows_dropped_by_a_recreate_stay_dropped(spark, wh):
    with pytest.raises(Stopped):
        _load(spark, wh, [("n1", "North")], [(MAY, "n1", 3.5, 9)], on_stage=_stop_at("staged"))
    report = wh.ensure_tables(force_recreate=True).collect()
    assert {(r.table_role, r.created, r.rows) for r in report} == {("entity", True, 0), ("measurement", True, 0)}
    _load(spark, wh, [("s1", "South")], [(JUNE, "s1", 4.0, 9)])
    assert _levels(wh) == {(JUNE, "s1"): 4.0}


def test_versions_sort_by_number(spark, wh, monkeypatch):
    monkeypatch.setattr(wh.fs, "children", lambda path: ["v1000000-b", "v999999-a", "v000002-c"])
    monkeypatch.setattr(wh.fs, "exists", lambda path: True)
    assert wh._current("t") == "t/v1000000-b" and wh._next_version("t", "d") == "t/v1000001-d"


def test_material_change_of_special_values(spark):
    nan, inf = float("nan"), float("inf")
    pairs = {(2.0, 2.002): True, (2.0, 2.0005): False, (nan, nan): False, (2.0, nan): True, (-inf, -inf): False,
             (-inf, inf): True, (2.0, None): False}
    df = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "k int, old_item_index float, new_item_index float")
    found = [r.c for r in df.select("k", W.measurement_changed().alias("c")).orderBy("k").collect()]
    assert found == list(pairs.values())
