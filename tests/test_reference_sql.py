"""Every query with reference SQL gives the same rows as DuckDB over the same tables."""

import pytest

from compare import diff, duck_connection, duck_rows, spark_rows
from feedsmith.plans import cataloging, loading, processing
from feedsmith.plans.reference_sql import reference_sql

SQL = reference_sql()
# Queries that write a warehouse run on one table set only, to keep the suite short.
WRITING = {"upsert_items", "upsert_measurements", "load_newest_revisions", "load_index_tables", "process_landed_files"}


def _query(name):
    for module in (processing, loading, cataloging):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, sf0001, name):
    con = duck_connection(sf0001)
    got, want = spark_rows(_query(name)(spark, sf0001)), duck_rows(con, SQL[name])
    assert got == want, diff(got, want)


@pytest.mark.parametrize("name", sorted(set(SQL) - WRITING))
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    con = duck_connection(odd)
    got, want = spark_rows(_query(name)(spark, odd)), duck_rows(con, SQL[name])
    assert got == want, diff(got, want)
