"""Sketch estimates against exact counts from DuckDB over the same lines."""

import pytest

from compare import duck_connection
from feedsmith.plans import processing
from feedsmith.plans.reference_sql import _DIR, _PREFIX


def _exact(con, select: str) -> dict:
    prefix = (_DIR / _PREFIX).read_text()
    return {tuple(r[:-1]): r[-1] for r in con.execute(f"WITH\n{prefix}\n{select}").fetchall()}


def _within(estimate: int, exact: int) -> bool:
    return estimate == exact if exact < 100 else abs(estimate - exact) <= 0.05 * exact


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_items_per_month_estimates(spark, request, which):
    tables = request.getfixturevalue(which)
    exact = _exact(duck_connection(tables), "SELECT date, count(DISTINCT item_id) FROM staged "
                                            "WHERE date IS NOT NULL AND item_id IS NOT NULL GROUP BY date")
    got = {(r.date,): r.approx_items for r in processing.approx_distinct_items_per_month(spark, tables).collect()}
    assert got.keys() == exact.keys()
    assert all(_within(got[k], exact[k]) for k in exact)


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_keys_per_file_estimates(spark, request, which):
    tables = request.getfixturevalue(which)
    exact = _exact(duck_connection(tables), "SELECT source_file, count(*), count(DISTINCT (date, item_id)) FROM staged "
                                            "WHERE date IS NOT NULL AND item_id IS NOT NULL GROUP BY source_file")
    got = {(r.source_file, r.rows): r.approx_keys
           for r in processing.approx_distinct_keys_per_file(spark, tables).collect()}
    assert got.keys() == exact.keys()
    assert all(_within(got[k], exact[k]) for k in exact)
