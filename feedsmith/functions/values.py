"""Parsing and comparison of cell values, as Column expressions.

Cells arrive as text.  Numbers are parsed with `try_cast` behind a shape test,
so a malformed cell becomes null instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedsmith.config import WHITE_SPACE

_WHOLE = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$|^[+-]?(NaN|Infinity)$"


def parse_whole(cell: Column, dtype: str = "bigint") -> Column:
    """A whole number, or null: '2023-1', '202301.0' and '' give null."""
    return F.when(cell.rlike(_WHOLE), cell.try_cast(dtype))


def parse_decimal(cell: Column) -> Column:
    """A double, or null; 'NaN' and 'Infinity' give those values, '1,204.5' null."""
    return F.when(cell.rlike(_DECIMAL), cell.try_cast("double"))


def parse_cell(cell: Column, dtype: str) -> Column:
    t = dtype.lower()
    if t in ("bigint", "long", "int", "integer", "smallint", "tinyint"):
        return parse_whole(cell, t)
    if t in ("double", "float"):
        return parse_decimal(cell).cast(t)
    if t == "string":
        return cell
    return cell.try_cast(t)


def yyyymm_to_date(c: Column) -> Column:
    """202301 -> 2023-01-01; null for anything that is not a valid month."""
    return F.try_to_date(c.cast("string"), "yyyyMM")


def strip_white_space(c: Column) -> Column:
    return F.regexp_replace(c, WHITE_SPACE, "")


def has_edge_white_space(c: Column) -> Column:
    return c.rlike("^" + WHITE_SPACE) | c.rlike(WHITE_SPACE + "$")


def is_float_type(type_name: str) -> bool:
    t = type_name.strip().lower()
    return t.startswith("float") or t.startswith("double") or t in ("real",)


def value_changed(old: Column, new: Column, type_name: str, tolerance: float) -> Column:
    """True when a stored value is materially changed by a new one.

    Floating values are compared as doubles of the stored type: a change is a
    difference above the tolerance, exactly one side NaN, or unequal
    infinities.  Other types must be equal.  A null on either side is never a
    change.
    """
    if is_float_type(type_name):
        a = old.cast("double")
        b = new.cast("double")
        return (
            F.when(a.isNull() | b.isNull(), F.lit(False))
            .when(F.isnan(a) | F.isnan(b), F.isnan(a) != F.isnan(b))
            .when(a == b, F.lit(False))
            .otherwise(F.abs(a - b) > F.lit(tolerance))
        )
    return F.coalesce(old != new, F.lit(False))
