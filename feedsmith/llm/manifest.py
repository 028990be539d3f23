"""A Merkle manifest of a dataset: one digest vouches for every row, and a short proof for each of them.

Rows are the leaves of one tree for each group, in order of their id.  On each level every
RUN consecutive nodes become their parent, until one node, the group's root, is left; the
groups' roots form a tree of their own in the same way.

Nodes are numbered without gaps in their tree.  Windows over blocks of consecutive numbers,
each a whole number of runs, give a node its siblings by fixed offsets before and after it,
so a group of any size is spread over many tasks.  The first node of a run then has all it
needs to hash the parent.  Proofs are put together from the top down: a node's path is its
siblings, then the path of its parent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedsmith.llm.storage import stored

RUN = 8  # nodes hashed into one parent
BLOCK = RUN**4  # nodes of one window
PATH = "array<struct<before: string, after: string>>"


def record_digest(*fields: Column) -> Column:
    """SHA-256, as hex text, of the fields: `-` for null, else UTF-8 byte count, colon and value."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[
        F.when(text.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))
        for text in texts]), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its path; equals the manifest's root if the row is unchanged."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 of all sibling digests of a path, level by level, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def build_manifest(rows: DataFrame, fields: Sequence[str], group: str, id_col: str,
                   carry: Sequence[Column] = ()) -> DataFrame:
    """(row, leaf, subroot, root, path) for every row.

    `leaf` is the digest of the row's `fields`, `subroot` the root of its group's tree, `root`
    that of the dataset.  `path` lists, from the leaf to the root, the digests of a node's
    siblings before and after it, each as one string.  `row` is a struct of the `carry`
    columns, by default the id.

    - Groups are ordered by the bytes of their name, the null group first.
    - Rows of a group are ordered by id, null ids first; rows that share an id by their digest.
    - A group with one row has its leaf as `subroot`; a dataset with one group has that group's root as `root`.
    - An empty table gives an empty result.
    """
    name = F.col(group).cast("string")
    leaves = rows.select(
        F.when(name.isNull(), F.lit("")).otherwise(F.concat(F.lit("="), name)).alias("tree"),
        F.col(id_col).alias("key"), record_digest(*[F.col(f) for f in fields]).alias("hash"),
        F.struct(*(carry or [F.col(id_col)])).alias("row"), F.monotonically_increasing_id().alias("tie"))
    levels, roots = _grow(stored(leaves, "manifest-leaves"), ["key", "hash", "tie"], "row")
    top_levels, top = _grow(roots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "hash"), ["name"], "name")

    top = top.select("tree", "slot", F.lit("").alias("subroot"), F.col("hash").alias("root"), F.array().cast(PATH).alias("path"))
    groups = _descend(top_levels, top, "name")
    groups = groups.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("slot"),
                           F.col("hash").alias("subroot"), "root", "path")
    return _descend(levels, groups, "row").select("row", F.col("hash").alias("leaf"), "subroot", "root", "path")


def _grow(nodes: DataFrame, order: list[str], keep: str) -> tuple[list[DataFrame], DataFrame]:
    """Every level of each tree, the lowest with the column `keep`, and the root of each tree."""
    nodes = _numbered(nodes, order).select("tree", "slot", "size", "hash", keep)
    largest = nodes.agg(F.max("size")).first()[0] or 0
    levels = []
    while not levels or largest > 1:
        levels.append(stored(_with_siblings(nodes), "manifest-level"))
        parent = F.when(F.col("size") == 1, F.col("hash")).otherwise(F.sha2(F.concat("hash", "after"), 256))
        nodes = levels[-1].where(F.col("slot") % RUN == 0).select(
            "tree", _up("slot").alias("slot"), F.ceil(F.col("size") / RUN).alias("size"), parent.alias("hash"))
        largest = -(-largest // RUN)
    return levels, nodes


def _up(slot: str) -> Column:
    return F.floor(F.col(slot) / RUN)


def _numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add `slot`, the gapless number of a node in its tree from 0, and `size`, the number of nodes in the tree.

    Nodes are sorted in range partitions; the counts of each tree in each partition, a row
    for each, turn the places within partitions into numbers.
    """
    placed = stored(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                    .withColumn("place", F.monotonically_increasing_id()), "manifest-order")
    placed = placed.withColumn("part", F.shiftright("place", 33))
    tree = Window.partitionBy("tree")
    earlier = F.sum("rows").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    shifts = (placed.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("rows"), F.min("place").alias("first"))
              .select("tree", "part", (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("shift"),
                      F.sum("rows").over(tree).alias("size")))
    return placed.join(shifts, ["tree", "part"]).withColumn("slot", F.col("place") + F.col("shift"))


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Add the digests `before` and `after` a node in its run."""
    block = Window.partitionBy("tree", F.floor(F.col("slot") / BLOCK)).orderBy("slot")
    at = F.col("slot") % RUN
    before = [F.when(at >= k, F.lag("hash", k).over(block)) for k in range(RUN - 1, 0, -1)]
    after = [F.when(at < RUN - k, F.lead("hash", k).over(block)) for k in range(1, RUN)]
    return nodes.select("*", F.concat_ws("", *before).alias("before"), F.concat_ws("", *after).alias("after"))


def _descend(levels: list[DataFrame], above: DataFrame, keep: str) -> DataFrame:
    """Pass roots and paths (tree, slot, subroot, root, path) down to the lowest of `levels`."""
    for level in reversed(levels):
        step = F.when(F.col("size") == 1, F.array().cast(PATH)).otherwise(F.array(F.struct("before", "after")).cast(PATH))
        kept = [keep] if level is levels[0] else []
        above = (level.select("tree", "slot", "hash", *kept, step.alias("step"), _up("slot").alias("up"))
                 .join(above.withColumnRenamed("slot", "up"), ["tree", "up"])
                 .select("tree", "slot", "hash", *kept, "subroot", "root", F.concat("step", "path").alias("path")))
        above = above if kept else above.drop("hash")
    return above
