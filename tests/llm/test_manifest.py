"""Manifests against a tree built in plain Python; changed rows do not verify."""

import hashlib
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from feedsmith.llm import manifest

SCHEMA = "id long, lang string, text string, leaf string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))


def climb(nodes):
    """The root of a list of nodes, and each node's siblings (before, after) on the way."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(places):
            run = nodes[at - at % manifest.RUN:][:manifest.RUN]
            paths[i].append(("".join(run[:at % manifest.RUN]), "".join(run[at % manifest.RUN + 1:])))
            places[i] = at // manifest.RUN
        nodes = [digest("".join(nodes[i:i + manifest.RUN])) for i in range(0, len(nodes), manifest.RUN)]
    return nodes[0], paths


def expected(rows):
    """{id: (leaf, subroot, root, path)}"""
    order = sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0]))
    groups = [(lang, list(members)) for lang, members in groupby(order, key=lambda r: r[1])]
    climbed = [climb([leaf_of(r) for r in members]) for _, members in groups]
    root, tops = climb([subroot for subroot, _ in climbed])
    return {r[0]: (leaf_of(r), subroot, root, path + top)
            for (_, members), (subroot, paths), top in zip(groups, climbed, tops, strict=True)
            for r, path in zip(members, paths, strict=True)}


@pytest.mark.parametrize("sizes", [{"en": 700, "de": 65, None: 8, "é": 1, "": 9}, {"en": 513}, {"en": 1}, {c: 1 for c in "abcdefghijk"}])
def test_equals_a_tree_built_in_python(spark, monkeypatch, sizes):
    monkeypatch.setattr(manifest, "BLOCK", manifest.RUN**2)  # several windows in a tree
    rng = random.Random(3)
    langs = [lang for lang, n in sizes.items() for _ in range(n)]
    ids = rng.sample(range(-1000, 10000), len(langs))
    rows = [(i, lang, rng.choice([None, "", "Text", "é" * rng.randrange(9)]), "clash") for i, lang in zip(ids, langs, strict=True)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = manifest.build_manifest(docs, ["id", "lang", "text"], "lang", "id").withColumn(
        "folded", manifest.folded_root(F.col("leaf"), F.col("path"))).collect()
    assert {r.row.id: (r.leaf, r.subroot, r.root, [tuple(s) for s in r.path]) for r in got} == expected(rows)
    assert all(r.folded == r.root for r in got) and len(got) == len(rows)


def test_a_changed_row_does_not_verify(spark):
    docs = spark.createDataFrame([(i, "en", f"Text {i}", None) for i in range(20)], SCHEMA)
    changed = manifest.record_digest(F.col("id"), F.col("lang"), F.lower("text"))
    got = manifest.build_manifest(docs, ["id", "lang", "text"], "lang", "id", carry=[changed.alias("changed")])
    roots = got.select("root", manifest.folded_root(F.col("row.changed"), F.col("path")).alias("folded")).collect()
    assert len(roots) == 20 and all(r.root != r.folded for r in roots)


def test_repeated_null_and_missing_rows(spark):
    docs = spark.createDataFrame([(None, None, None, None)] * 30 + [(1, "en", "a", None)] * 30, SCHEMA)
    got = manifest.build_manifest(docs, ["id", "lang", "text"], "lang", "id").withColumn(
        "folded", manifest.folded_root(F.col("leaf"), F.col("path"))).collect()
    assert len(got) == 60 and len({r.root for r in got} | {r.folded for r in got}) == 1
    assert manifest.build_manifest(docs.limit(0), ["id", "lang", "text"], "lang", "id").count() == 0
