"""Period keys and archive/member classes of file names, with the expected keys written out."""

import pytest

from feedsmith.functions.periods import archive_class, member_class, period_key

CASES = [
    # a quarter wins over a month, wherever it stands
    ("release 202403 for 2024 Q2.xlsx", "2024q2", "quarterly", "quarterly"),
    ("2011q4-final.csv", "2011q4", "quarterly", "quarterly"),
    # separators between the digits do not count
    ("prices_2017.08_.csv", "201708", "monthly", "monthly"),
    ("a1b2014-12c.csv", "201412", "monthly", "monthly"),
    # a year needs the series' name before it
    ("ItemIndices-2012-all.zip", "2012", "yearly", "other"),
    ("archive2012.zip", "archive2012", "unknown", "other"),
    # a year out of range passes on to the next step, not to a later match
    ("2150q1 itemindices2016.zip", "2016", "yearly", "other"),
    ("2150q1 2016q2.zip", "2150q12016q2", "quarterly", "quarterly"),
    # no period at all; letters outside ASCII stay
    ("Übersicht (neu).csv", "übersichtneu", "unknown", "other"),
]


@pytest.fixture(scope="module")
def keyed(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "file_name string")
    key = period_key("file_name")
    rows = df.select("file_name", key.alias("k"), archive_class(key).alias("a"), member_class(key).alias("m"))
    return {r.file_name: (r.k, r.a, r.m) for r in rows.collect()}


@pytest.mark.parametrize("name,key,as_archive,as_member", CASES)
def test_period_key_and_classes(keyed, name, key, as_archive, as_member):
    assert keyed[name] == (key, as_archive, as_member)
