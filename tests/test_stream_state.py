"""The state of a stream: kept lines are written once a batch, and a repeated batch changes nothing."""

import glob

import pyarrow.parquet as pq

from compare import spark_rows
from feedsmith.streaming.ingest import FILE_ROWS_SCHEMA, StreamingIngest

HEADER = ["INDEX_DATE", "ITEM_ID", "ITEM_DESC", "ALL_GM_INDEX"]


def test_batches_write_kept_lines_once(spark, scratch):
    landed = spark.createDataFrame([(1, "/a.csv", "a.csv", HEADER), (2, "/b.csv", "b.csv", HEADER)],
                                   "file_id bigint, path string, file_name string, header array<string>")
    ingest = StreamingIngest(spark, landed, scratch)

    def batch(*lines):
        return spark.createDataFrame([(f, n, [month, item, "TEA", index]) for f, n, month, item, index in lines],
                                     FILE_ROWS_SCHEMA)

    ingest.process_batch(batch((2, 1, "202401", "1", "5"), (2, 2, "202402", "1", "6")), 0)
    later = batch((1, 1, "202401", "1", "7"), (2, 3, "202401", "2", "8"), (2, 4, "202401", "2", "9"))
    for _ in range(2):
        ingest.process_batch(later, 1)
        assert sorted((str(r.date), r.item_id, r.item_index) for r in ingest.clean_rows().collect()) == [
            ("2024-01-01", "1", 7.0), ("2024-01-01", "2", 8.0), ("2024-02-01", "1", 6.0)]
        assert spark_rows(ingest.counts()) == spark_rows(
            spark.createDataFrame([("Duplicate entries", 2)], "reason string, rows bigint"))

    files = [f for f in glob.glob(f"{scratch}/**/*.parquet", recursive=True) if "/lines/" not in f]
    kept = sum(pq.ParquetFile(f).metadata.num_rows for f in files if "item_id" in pq.read_schema(f).names)
    assert kept == 2 + 2  # two months in the first batch, one month with two items in the second
