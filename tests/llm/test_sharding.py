"""Every row lands in one shard; sizes are near equal; slots have no gaps."""

import random
import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from feedsmith.llm.sharding import ROW_OVERHEAD, assign_shards


def test_shards_are_whole_and_near_equal(spark):
    rng = random.Random(6)
    texts = ["é" * rng.randrange(1, 400) for _ in range(2500)] + ["copy of one text"] * 1500 + [None, "", "z" * 5000]
    rows = [(i if i % 500 else None, t, rng.choice(["en", "de", None])) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("part", F.lit("clash"))
    got = assign_shards(docs, shards=7).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == Counter(
        (i, len((t or "").encode()) + ROW_OVERHEAD, zlib.crc32((t or "").encode())) for i, t, _ in rows)
    sizes, slots = Counter(), defaultdict(list)
    for r in got:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert set(sizes) == set(range(7))
    mean = sum(sizes.values()) / 7
    assert max(abs(s - mean) for s in sizes.values()) <= max(r.size for r in got)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_equal_texts_stay_together_whatever_their_languages(spark):
    rng = random.Random(7)
    texts = [" ".join(rng.choice("abcdefgh") for _ in range(rng.randrange(100, 300))) for _ in range(3000)]
    docs = spark.createDataFrame([(i, texts[i // 2], ["en", "de", None][i % 3]) for i in range(6000)], "doc_id long, text string, lang string")
    places = defaultdict(set)
    for r in assign_shards(docs, shards=4).collect():
        places[r.text_crc32].add(r.shard)
    assert sum(len(s) > 1 for s in places.values()) == 0


def test_few_or_no_rows(spark):
    docs = spark.createDataFrame([(1, "a", "en"), (2, "b", "en")], "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in assign_shards(docs, shards=5).collect()) == [1, 2]
    assert assign_shards(docs.limit(0)).count() == 0
