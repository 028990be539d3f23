"""Each stage of the corpus pipeline on documents made up for the test, and all of them in a row."""

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _prose(seed, n=80):
    rng = random.Random(seed)
    return " ".join(f"{rng.choice('bdfgklmnprst')}{rng.choice('aeiou')}{rng.randrange(10_000)}" for _ in range(n))


@pytest.fixture()
def docs(spark):
    def build(rows):
        return spark.createDataFrame([(i, text, "en", "web", len(text or "")) for i, text in rows], SCHEMA)

    return build


@pytest.fixture()
def tables(spark, scratch):
    spark.createDataFrame([(1, 1, 0), (2, 0, 1), (3, None, None)], "doc_id long, quality int, toxic int").write.parquet(
        f"{scratch}/labels.parquet")
    spark.createDataFrame([("q1", _prose("question", 20)), ("q2", None)], "item_id string, text string").write.parquet(
        f"{scratch}/benchmark.parquet")
    return scratch


def _ids(frame):
    return sorted((r.doc_id for r in frame.select("doc_id").collect()), key=str)


def test_short_repetitive_and_missing_texts_go(spark, docs, tables):
    rows = [(1, _prose(1)), (1, _prose(1)), (2, "too short"), (3, None), (4, "again and again " * 40), (None, _prose(5))]
    kept = pipeline.keep_good_documents(spark, docs(rows), tables)
    assert _ids(kept) == [1, 1, None] and kept.columns == docs([]).columns


def test_repeated_lines_go_and_lengths_follow(spark, docs, tables):
    footer = "This line stands at the foot of every page."
    rows = [(1, f"{_prose(1)}\n{footer}"), (2, f"{_prose(2)}\n{footer}"), (3, footer), (4, None), (None, footer)]
    kept = pipeline.remove_repeated_lines(spark, docs(rows), tables)
    assert {(r.doc_id, r.text, r.n_chars) for r in kept.collect()} == {
        (1, rows[0][1], len(rows[0][1])), (2, _prose(2), len(_prose(2))), (4, None, 0), (None, footer, len(footer))}


def test_one_of_near_duplicates_stays(spark, docs, tables):
    words = _prose(1, 200).split()
    near = " ".join(["changed", *words[1:]])
    rows = [(7, " ".join(words)), (5, near), (9, near), (5, near), (6, _prose(6)), (8, None), (None, near)]
    assert _ids(pipeline.keep_one_of_near_duplicates(spark, docs(rows), tables)) == [5, 5, 6, 8, None]


def test_documents_with_benchmark_passages_go(spark, docs, tables):
    passage = _prose("question", 20)
    rows = [(1, f"{_prose(1)} {passage}"), (2, _prose(2)), (3, f"{_prose(3, 900)} {passage}"), (4, None)]
    assert _ids(pipeline.remove_contaminated(spark, docs(rows), tables)) == [2, 3, 4]


def test_all_stages(spark, docs, tables):
    text = _prose(1, 200)
    rows = [(1, text), (2, f"new {text}"), (3, "short"), (4, f"{_prose(4)}\n{_prose('question', 20)}"), (5, _prose(5))]
    docs(rows).write.parquet(f"{tables}/documents.parquet")
    result = pipeline.run(spark, tables).collect()
    assert sorted(r.doc_id for r in result) == [1, 5]
    assert all(r.round_trip and r.n_tokens == len(r.ids) > 0 for r in result)


@pytest.mark.parametrize("stage", [stage for _, stage in pipeline.STAGES], ids=[name for name, _ in pipeline.STAGES])
def test_empty_table(spark, docs, tables, stage):
    assert stage(spark, docs([]), tables).count() == 0
