"""Properties: count laws and independence from partitioning, on generated lines."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from compare import spark_rows
from feedsmith.operators import profiling, quality
from feedsmith.plans import processing

SCHEMA = ("source_file string, row_num long, date long, item_id string, item_desc string, "
          "item_index double, malformed boolean")

line = st.tuples(
    st.sampled_from(["a.csv", "b.csv", "c.xlsx"]),
    st.sampled_from([202301, 202302, 202313, 20230, None]),
    st.sampled_from(["1", "01", "2", None]),
    st.sampled_from(["Item", " ", "", None, "Item "]),
    st.sampled_from([1.0, 0.0, -1.0, float("nan"), None, 2.5]),
    st.booleans(),
)


def _staged(spark, lines, parts):
    rows = [(f, i, d, k, s, v, m) for i, (f, d, k, s, v, m) in enumerate(lines)]
    rows = [(f, i, None, None, None, None, True) if m else (f, i, d, k, s, v, False)
            for f, i, d, k, s, v, m in rows]
    return spark.createDataFrame(rows, SCHEMA).repartition(parts)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(line, min_size=1, max_size=40))
def test_laws_and_partition_independence(spark, lines):
    results = []
    for parts in (1, 5):
        tagged = quality.tag_rows(_staged(spark, lines, parts))
        first = quality.first_occurrences(tagged)
        clean = quality.clean_rows(first)
        q = quality.quarantine_rows(tagged, quality.duplicate_rows(tagged, first))
        assert clean.count() + q.count() == len(lines)
        keys = clean.select("date", "item_id")
        assert keys.distinct().count() == keys.count()
        results.append((spark_rows(clean), spark_rows(q)))
    assert results[0] == results[1]


def test_sketch_exact_for_small_groups_and_close_for_large(spark):
    small = [("s", i % 50) for i in range(500)]
    large = [("l", i) for i in range(20000)]
    df = spark.createDataFrame(small + large, "g string, v long")
    got = {r.g: r.n for r in profiling.approx_distinct(df, ["g"], df.v.cast("string"), "n").collect()}
    assert got["s"] == 50
    assert abs(got["l"] - 20000) <= 0.05 * 20000


def test_rejected_lines_are_found_once_for_report_and_result(spark, sf0001):
    plan = processing.quarantine_rows(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "Aggregate" not in plan
