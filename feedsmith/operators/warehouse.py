"""Warehouse operators on DataFrames: batch derivation, change detection,
upsert frames, key and orphan checks, statistics and previews.

They take the current tables and a batch as DataFrames and stay lazy; the
table store in `feedsmith.plans.warehouse` decides what is written where.
Every join is an equi-join on the table keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedsmith.config import DEFAULT_WAREHOUSE, Warehouse
from feedsmith.functions.values import strip_white_space, value_changed


def conform_entities(df: DataFrame, model: Warehouse = DEFAULT_WAREHOUSE) -> DataFrame:
    """Explicit casts to the item table's types; missing columns fail."""
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in model.stored("item", "attribute").items()])


def conform_measurements(df: DataFrame, model: Warehouse = DEFAULT_WAREHOUSE) -> DataFrame:
    """Explicit casts to the measurement table's types; missing columns fail."""
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in model.stored("month", "item", "measure").items()])


def first_of_each_key(rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per key: the first in `order`, ties settled by the smallest values of the other columns.

    Each task keeps only its own first row of a key before the shuffle, so a key with very
    many rows stays spread.
    """
    ties = [c for c in rows.columns if c not in keys]
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order, *ties))
    return rows.select("*", place.alias("place_of_key")).where("place_of_key = 1").drop("place_of_key")


def batch_entities(clean: DataFrame, model: Warehouse = DEFAULT_WAREHOUSE) -> DataFrame:
    """One row per id: the entity columns of its row with the latest date.

    `max_by` is combined map-side, so an id with very many rows stays spread.
    """
    attributes = list(model.stored("attribute"))
    latest = F.max_by(F.struct(*attributes), F.col(model.month)).alias("latest")
    out = clean.groupBy(model.item).agg(latest)
    return conform_entities(out.select(model.item, *[F.col(f"latest.{n}").alias(n) for n in attributes]), model)


def batch_measurements(clean: DataFrame, model: Warehouse = DEFAULT_WAREHOUSE) -> DataFrame:
    """The measurement rows of a batch, in the table's types."""
    return conform_measurements(clean, model)


def entity_changed(model: Warehouse = DEFAULT_WAREHOUSE, old: str = "old_", new: str = "new_") -> Column:
    out = F.lit(False)
    for n, t in model.stored("attribute").items():
        out = out | value_changed(F.col(old + n), F.col(new + n), t, model.tolerance)
    return out


def measurement_changed(model: Warehouse = DEFAULT_WAREHOUSE, old: str = "old_", new: str = "new_") -> Column:
    out = F.lit(False)
    for n, t in model.stored("measure").items():
        out = out | value_changed(F.col(old + n), F.col(new + n), t, model.tolerance)
    return out


def _pair(stored: DataFrame, batch: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Inner join of stored and batch rows on the keys, values prefixed old_/new_."""
    s = stored.select(*keys, *[F.col(v).alias("old_" + v) for v in values])
    b = batch.select(*keys, *[F.col(v).alias("new_" + v) for v in values])
    return s.join(b, keys)


def entity_pairs(stored: DataFrame, batch: DataFrame, model: Warehouse = DEFAULT_WAREHOUSE) -> DataFrame:
    return _pair(stored, batch, model.item_key, list(model.stored("attribute")))


def measurement_pairs(stored: DataFrame, batch: DataFrame, model: Warehouse = DEFAULT_WAREHOUSE) -> DataFrame:
    return _pair(stored, batch, model.measurement_key, list(model.stored("measure")))


def count_changed_entities(stored: DataFrame, batch: DataFrame, model: Warehouse = DEFAULT_WAREHOUSE) -> DataFrame:
    """Existing ids whose attributes the batch changes (null on a side never counts)."""
    return entity_pairs(stored, batch, model).agg(F.count_if(entity_changed(model)).alias("changed_items"))


def count_changed_measurements(stored: DataFrame, batch: DataFrame,
                               model: Warehouse = DEFAULT_WAREHOUSE) -> DataFrame:
    """Existing keys whose values the batch changes beyond the tolerance."""
    return measurement_pairs(stored, batch, model).agg(
        F.count_if(measurement_changed(model)).alias("changed_measurements"))


def upsert_frame(current: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of `current` whose key is not in the batch, plus every batch row."""
    return current.join(batch.select(*keys), keys, "left_anti").unionByName(batch)


def key_violations(df: DataFrame, keys: list[str], table_name: str, date_column: str = "date",
                   id_column: str = "item_id") -> DataFrame:
    """Keys that repeat, and one row counting rows with any null key part.

    Output: table_name, date (null for entity tables), item_id, rows.
    """
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    date_col = F.col(date_column) if date_column in keys else F.lit(None).cast("date")
    repeats = (
        df.filter(~any_null).groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
        .filter(F.col("rows") > 1)
        .select(F.lit(table_name).alias("table_name"), date_col.cast("date").alias("date"),
                F.col(id_column).cast("string").alias("item_id"), "rows")
    )
    nulls = (
        df.filter(any_null).agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 0)
        .select(F.lit(table_name).alias("table_name"), F.lit(None).cast("date").alias("date"),
                F.lit(None).cast("string").alias("item_id"), "rows")
    )
    return repeats.unionByName(nulls)


def orphan_measurements(measurements: DataFrame, entities: DataFrame,
                        model: Warehouse = DEFAULT_WAREHOUSE) -> DataFrame:
    """Measurements whose id has no entity row (exact comparison)."""
    ids = entities.select(model.item)
    return measurements.join(ids, model.item, "left_anti").select(model.month, model.item)


def load_counts(stored: DataFrame, batch: DataFrame, keys: list[str], changed: Column) -> DataFrame:
    """One row: new_rows (batch rows whose key is new) and updated_rows.

    Batch rows and their inner-join pairs with the stored rows are labelled and
    counted in one aggregation: new = batch rows - matched stored rows.  Batch
    keys are unique, stored keys are unique.
    """
    values = [c for c in batch.columns if c not in keys]
    pairs = _pair(stored, batch, keys, values).select(F.lit(1).alias("p"), changed.alias("c"))
    rows = batch.select(F.lit(0).alias("p"), F.lit(False).alias("c")).unionByName(pairs)
    return rows.agg((F.count_if(F.col("p") == 0) - F.count_if(F.col("p") == 1)).alias("new_rows"),
                    F.count_if("c").alias("updated_rows"))


def table_stats(entities: DataFrame, measurements: DataFrame, model: Warehouse = DEFAULT_WAREHOUSE) -> DataFrame:
    """Both row counts and the measurement date range (null when empty), in one pass."""
    e = entities.select(F.lit(True).alias("is_entity"), F.lit(None).cast("date").alias("d"))
    m = measurements.select(F.lit(False).alias("is_entity"), F.col(model.month).alias("d"))
    return e.unionByName(m).agg(
        F.count_if("is_entity").alias("entity_rows"),
        F.count_if(~F.col("is_entity")).alias("measurement_rows"),
        F.min("d").alias("first_date"),
        F.max("d").alias("last_date"),
    )


def preview_tables(entities: DataFrame, measurements: DataFrame, limit: int = 5,
                   model: Warehouse = DEFAULT_WAREHOUSE) -> DataFrame:
    """The first `limit` rows of each table in key order (a top-k per table)."""
    idc, dc = model.item, model.month
    first_name = next(iter(model.stored("attribute")), None)
    first_value = next(iter(model.stored("measure")), None)
    e = entities.orderBy(idc).limit(limit)
    e = e.select(
        F.lit("entity").alias("table_role"),
        F.row_number().over(Window.orderBy(idc)).cast("int").alias("pos"),
        F.col(idc).alias("item_id"),
        (F.col(first_name) if first_name else F.lit(None)).cast("string").alias("item_desc"),
        F.lit(None).cast("date").alias("date"),
        F.lit(None).cast("float").alias("item_index"),
    )
    m = measurements.orderBy(dc, idc).limit(limit)
    m = m.select(
        F.lit("measurement").alias("table_role"),
        F.row_number().over(Window.orderBy(dc, idc)).cast("int").alias("pos"),
        F.col(idc).alias("item_id"),
        F.lit(None).cast("string").alias("item_desc"),
        F.col(dc).alias("date"),
        (F.col(first_value) if first_value else F.lit(None)).cast("float").alias("item_index"),
    )
    return e.unionByName(m)


def revision_report(stored: DataFrame, batch: DataFrame, model: Warehouse = DEFAULT_WAREHOUSE) -> DataFrame:
    """Stored measurements the batch revises: old and new value, and whether counted."""
    value = next(iter(model.stored("measure")))
    pairs = measurement_pairs(stored, batch, model)
    old, new = F.col("old_" + value), F.col("new_" + value)
    return pairs.filter(~old.eqNullSafe(new)).select(
        model.month, model.item,
        old.alias("old_index"), new.alias("new_index"),
        (new.cast("double") - old.cast("double")).alias("delta"),
        measurement_changed(model).alias("counted"),
    )


def item_desc_changes(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Items whose description changes, telling case-only and space-only edits apart."""
    pairs = entity_pairs(stored, batch)
    old, new = F.col("old_item_desc"), F.col("new_item_desc")
    both = old.isNotNull() & new.isNotNull()
    return pairs.filter(~old.eqNullSafe(new)).select(
        "item_id",
        old.alias("old_desc"),
        new.alias("new_desc"),
        (both & (F.lower(old) == F.lower(new))).alias("case_only"),
        (both & (strip_white_space(old) == strip_white_space(new))).alias("space_only"),
    )


def items_missing_from_batch(stored_items: DataFrame, stored_index: DataFrame,
                             batch_items: DataFrame) -> DataFrame:
    """Stored items the batch no longer carries, with their last stored date."""
    missing = stored_items.join(batch_items.select("item_id"), "item_id", "left_anti")
    # Only the missing items' measurements are aggregated.
    rows = stored_index.select("item_id", "date").join(missing.select("item_id"), "item_id", "left_semi")
    last = rows.groupBy("item_id").agg(F.max("date").alias("last_date"))
    return missing.join(last, "item_id", "left").select("item_id", "item_desc", "last_date")


def month_coverage_gaps(measurements: DataFrame, model: Warehouse = DEFAULT_WAREHOUSE) -> DataFrame:
    """Months strictly between an item's first and last measurement with no row.

    Each item's span is expanded to its months (bounded by the calendar span of
    the table, not by the row count) and anti-joined with the rows present.
    """
    idc, dc = model.item, model.month
    spans = measurements.groupBy(idc).agg(F.min(dc).alias("lo"), F.max(dc).alias("hi"))
    start = F.add_months(F.trunc("lo", "month"), 1)
    months = spans.filter(F.add_months(F.trunc("lo", "month"), 1) < F.col("hi")).select(
        idc, "hi",
        F.explode(F.sequence(start, F.col("hi"), F.expr("INTERVAL 1 MONTH"))).alias("missing_month"))
    months = months.filter(F.col("missing_month") < F.col("hi")).select(idc, "missing_month")
    present = measurements.select(F.col(idc), F.col(dc).alias("missing_month"))
    return months.join(present, [idc, "missing_month"], "left_anti")
