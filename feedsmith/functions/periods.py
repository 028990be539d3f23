"""Period keys of file names, and the classes derived from them.

A period key lets the catalog match the same release period across formats:
`upload-itemindices202301.csv`, `...202301.xlsx` and a member of a yearly ZIP
all map to `202301`.  Everything is a native Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedsmith.config import DEFAULT_LINKS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cleaned_name(file_name: Column | str) -> Column:
    """Drop the last extension, keep only letters and digits, lower-case."""
    stem = F.regexp_replace(_col(file_name), r"\.[^.]*$", "")
    return F.lower(F.regexp_replace(stem, r"[^\p{L}\p{N}]", ""))


def _year_ok(year_text: Column) -> Column:
    return year_text.try_cast("int").between(1900, 2100)


def period_key(file_name: Column | str, year_prefix: str = DEFAULT_LINKS.year_prefix) -> Column:
    """Canonical period of a file name: YYYYqN, YYYYMM, YYYY or the cleaned name.

    Each step tries only the leftmost match of its pattern; when that match's
    year is outside 1900-2100 the next step is tried, never a later match.
    """
    clean = cleaned_name(file_name)
    quarter = F.regexp_extract(clean, r"([0-9]{4})q([1-4])", 0)
    month = F.regexp_extract(clean, r"([0-9]{4})(0[1-9]|1[0-2])", 0)
    prefix = year_prefix.lower()
    year = F.regexp_extract(clean, prefix + r"([0-9]{4})", 1)
    return (
        F.when((quarter != "") & _year_ok(F.substring(quarter, 1, 4)), quarter)
        .when((month != "") & _year_ok(F.substring(month, 1, 4)), month)
        .when((year != "") & _year_ok(year), year)
        .otherwise(clean)
    )


def archive_class(key: Column | str) -> Column:
    """Class of an archive by its period key, first true test wins."""
    k = _col(key)
    return (
        F.when(k.rlike(r"^[0-9]{4}$"), F.lit("yearly"))
        .when(k.contains("q") & k.rlike(r"^[0-9]{4}"), F.lit("quarterly"))
        .when(k.rlike(r"^[0-9]{6}$"), F.lit("monthly"))
        .otherwise(F.lit("unknown"))
    )


def member_class(key: Column | str) -> Column:
    """Class of an archive member by its period key; any 'q' means quarterly."""
    k = _col(key)
    return (
        F.when(k.contains("q"), F.lit("quarterly"))
        .when(k.rlike(r"^[0-9]{6}$"), F.lit("monthly"))
        .otherwise(F.lit("other"))
    )


def is_monthly_key(key: Column | str) -> Column:
    return _col(key).rlike(r"^[0-9]{6}$")


def is_period_link_key(key: Column | str) -> Column:
    """Keys a yearly archive can cover: months and anything with a 'q'."""
    k = _col(key)
    return k.rlike(r"^[0-9]{6}$") | k.contains("q")
