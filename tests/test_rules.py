"""Each line's first failing rule, and which of several lines with one key is kept."""

import pytest
from pyspark.sql import functions as F

from feedsmith.config import DEFAULT_PROCESSOR, Rule
from feedsmith.operators import quality

SCHEMA = "source_file string, row_num long, date long, item_id string, item_desc string, item_index double, malformed boolean"
GOOD = {"date": 201911, "item_id": "510220", "item_desc": "Rye bread, sliced", "item_index": 97.25}


def _lines(spark, *changes, file="march.csv"):
    """Lines that are valid but for the given changes, numbered from 10."""
    rows = [(file, 10 + i, *(GOOD | change).values(), False) for i, change in enumerate(changes)]
    return spark.createDataFrame(rows, SCHEMA)


def _outcome(staged, cfg=DEFAULT_PROCESSOR):
    tagged = quality.tag_rows(staged, cfg)
    first = quality.first_occurrences(tagged, cfg)
    duplicates = quality.duplicate_rows(tagged, first, cfg)
    return tagged, first, duplicates, quality.quarantine_rows(tagged, duplicates, cfg)


BOUNDS = [
    ("date", 99999, "Invalid date format"), ("date", 100000, "Invalid month"), ("date", 1000000, "Invalid date format"),
    ("date", 201900, "Invalid month"), ("date", 201912, None), ("date", None, "Missing date"),
    ("item_id", None, "Missing item ID"), ("item_id", "", None),
    ("item_desc", None, "Missing or Empty description"), ("item_desc", " \n", "Empty description after trimming"),
    ("item_desc", " .", None),
    ("item_index", -0.0, "Invalid index value"), ("item_index", 5e-324, None), ("item_index", float("nan"), None),
    ("item_index", float("-inf"), "Invalid index value"),
]


def test_bounds_of_every_rule(spark):
    tagged = quality.tag_rows(_lines(spark, *[{column: value} for column, value, _ in BOUNDS]))
    assert [r.reason for r in tagged.orderBy("row_num").collect()] == [reason for _, _, reason in BOUNDS]


def test_earlier_rule_names_the_reason(spark):
    staged = _lines(spark, {"item_index": None, "item_id": None}, {"item_index": 0.0, "date": 201913})
    assert [r.reason for r in quality.tag_rows(staged).orderBy("row_num").collect()] == ["Missing item ID", "Invalid month"]


def test_first_valid_line_is_kept_across_files(spark):
    later = _lines(spark, {"item_index": 1.5}, {}, file="april.csv")  # sorts before march.csv
    staged = _lines(spark, {}, {"item_id": "0510220"}).unionByName(later.withColumn(
        "item_desc", F.when(F.col("row_num") == 10, F.lit(" ")).otherwise(F.col("item_desc"))))
    _, first, duplicates, _ = _outcome(staged)
    assert {(r.item_id, r.kept_file, r.kept_row_num) for r in first.collect()} == {
        ("510220", "april.csv", 11), ("0510220", "march.csv", 10 + 1)}
    assert [(r.source_file, r.row_num, r.kept_file, r.same_values) for r in duplicates.collect()] == [
        ("march.csv", 10, "april.csv", True)]


def test_every_line_is_kept_or_quarantined_also_with_null_keys(spark):
    rules = tuple(r for r in DEFAULT_PROCESSOR.rules if r.message != "Missing item ID")
    cfg = DEFAULT_PROCESSOR.with_rules()
    cfg = type(cfg)(**{**cfg.__dict__, "rules": rules})
    staged = _lines(spark, {"item_id": None}, {"item_id": None}, {"item_id": None, "date": 202001}, {}, {"date": None})
    _, first, _, quarantine = _outcome(staged, cfg)
    assert first.count() == 3
    assert sorted((r.row_num, r.reason) for r in quarantine.collect()) == [(11, "Duplicate entries"), (14, "Missing date")]


@pytest.mark.parametrize("answer", [None, False])
def test_rule_that_is_undecided_or_false_fails(spark, answer):
    cfg = DEFAULT_PROCESSOR.with_rules(Rule("item_id", lambda c: F.lit(answer).cast("boolean"), "House rule"))
    assert [r.reason for r in quality.tag_rows(_lines(spark, {}), cfg).collect()] == ["House rule"]


def test_failure_matrix_counts_rules_on_their_own(spark):
    staged = _lines(spark, {"date": 5, "item_desc": None}, {"item_desc": "\t"}, {})
    found = {r.reason: (r.failing_rows, r.also_failing_earlier) for r in quality.rule_failure_matrix(staged).collect()}
    assert found["Invalid date format"] == (1, 0)
    assert found["Missing or Empty description"] == (1, 1)
    assert found["Empty description after trimming"] == (2, 1)
    assert found["Invalid index value"] == (0, 0)
