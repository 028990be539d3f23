"""Scalar parts of a link: absolute url, base file name, archive or loose."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedsmith.config import DEFAULT_LINKS, LinkConfig


def absolute_url(href: Column, cfg: LinkConfig = DEFAULT_LINKS) -> Column:
    """Plain concatenation of the base url and the href."""
    return F.concat(F.lit(cfg.base_url), href)


def base_name(href: Column) -> Column:
    """Text after the last '/', query text included."""
    return F.substring_index(href, "/", -1)


def is_zip_name(file_name: Column) -> Column:
    return file_name.endswith(".zip")


def has_any(c: Column, terms: tuple[str, ...]) -> Column:
    out = F.lit(False)
    for t in terms:
        out = out | c.contains(t)
    return out


def ends_with_any(c: Column, suffixes: tuple[str, ...]) -> Column:
    out = F.lit(False)
    for s in suffixes:
        out = out | c.endswith(s)
    return out
