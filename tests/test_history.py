"""Value periods and removable copies of small made-up tables."""

from feedsmith.plans.history import removable_copies, value_periods


def test_periods_join_repeats_and_count_returns_anew(spark):
    nan = float("nan")
    rows = [(1, 1, 0, 5.0), (2, 1, 0, 6.0), (3, 9, 1, 5.0), (4, 2, 2, nan), (5, 1, 3, nan), (6, 1, 4, 5.0)]
    frame = spark.createDataFrame([(202001, "a", *r) for r in rows],
                                  "date long, item_id string, file_id long, row_num long, modified_at int, item_index double")
    found = value_periods(frame).orderBy("revision").collect()
    assert [(r.revision, str(r.item_index), r.valid_from, r.valid_to) for r in found] == [
        (1, "5.0", 0, 2), (2, "nan", 2, 4), (3, "5.0", 4, None)]


def test_only_replaced_and_applied_copies_may_go(spark):
    rows = [
        (1, "t", "entity", "version", 9, None, True), (2, "t", "entity", "version", 10, None, True),
        (3, "t", "entity", "version", 11, None, False), (4, "t", "entity", "version", 8, None, None),
        (5, "t", "entity", "load", None, 10, None), (6, "t", "entity", "load", None, 11, None),
        (7, "t", "entity", "load", None, None, None), (8, "m", "measurement", "version", 1, None, True),
        (9, "m", "measurement", "version", 2, None, True), (10, "m", "measurement", "load", None, 2, None),
        (11, "u", "entity", "version", 1, None, None), (12, "u", "entity", "load", None, 1, None),
    ]
    copies = spark.createDataFrame(
        [(*r, f"/{r[0]}", 1) for r in rows], "copy_id long, table_path string, table_role string, kind string, "
        "version_num long, applied_version long, complete boolean, path string, size_bytes long")
    found = {r.copy_id: r.reason for r in removable_copies(copies).collect()}
    assert found == {1: "superseded version", 4: "superseded version", 5: "applied load", 10: "applied load"}
