"""Configuration of a release feed: which links to take, how to map and validate
columns, and what the warehouse tables look like.

Everything here is plain data.  Rules are functions from a Column to a Column,
so validation stays inside Catalyst and whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

Predicate = Callable[[Column], Column]

# Unicode White_Space as a Java regex class: tab, no-break and ideographic
# spaces count, unlike Spark's trim().
WHITE_SPACE = r"\p{IsWhite_Space}"


@dataclass(frozen=True)
class LinkConfig:
    """Which anchors of a stored release page point at data files and editions."""

    base_url: str = "https://stats.example.org"
    # Data links carry one of these search terms and end with one of these
    # suffixes; both tests are case-sensitive.
    search_terms: tuple[str, ...] = ("upload-itemindices", "/itemindices")
    file_types: tuple[str, ...] = (".csv", ".xlsx", ".zip")
    # Anchor text (any case) that marks a link to a previous edition page.
    edition_terms: tuple[str, ...] = ("previous versions",)
    # Suffix of a landing page url.
    landing_suffix: str = "/current"
    # Prefix that introduces a year in archive names, e.g. itemindices2019.zip.
    year_prefix: str = "itemindices"


@dataclass(frozen=True)
class MappedColumn:
    """One column taken from the files' headers.

    `source` is matched against header names ignoring case; when several
    header positions match, the last one wins.  `dtype` is the staged type:
    'bigint' or 'int' read a whole number, 'double' a decimal, 'string' keeps
    the cell text unchanged.  Optional columns are null when a file lacks them.

    `role` says what the warehouse keeps it as: the 'month' or 'item' that a
    measurement belongs to, an 'attribute' of the item, or a 'measure' of the
    month; columns without a role are validated but not stored.  `stored_as` is
    the type there, where it differs from `dtype`.
    """

    source: str
    target: str
    dtype: str
    required: bool = True
    role: str | None = None
    stored_as: str | None = None


@dataclass(frozen=True)
class Rule:
    """A validation rule: `check` is true when the value passes."""

    column: str
    check: Predicate
    message: str


def _desc_not_blank(c: Column) -> Column:
    return c.rlike("[^" + WHITE_SPACE + "]")


# The default rules in evaluation order, with their reason texts; a row is
# quarantined with the text of the first rule it fails.
DEFAULT_RULES: tuple[Rule, ...] = (
    Rule("date", lambda c: c.isNotNull(), "Missing date"),
    Rule("date", lambda c: c.between(100000, 999999), "Invalid date format"),
    Rule("date", lambda c: (c % 100).between(1, 12), "Invalid month"),
    Rule("item_id", lambda c: c.isNotNull(), "Missing item ID"),
    Rule("item_desc", lambda c: c.isNotNull(), "Missing or Empty description"),
    Rule("item_desc", _desc_not_blank, "Empty description after trimming"),
    Rule("item_index", lambda c: c.isNotNull() & (c > F.lit(0.0)), "Invalid index value"),
)

# The default header mapping, in output order.
DEFAULT_MAPPING: tuple[MappedColumn, ...] = (
    MappedColumn("INDEX_DATE", "date", "bigint", role="month", stored_as="date"),
    MappedColumn("ITEM_ID", "item_id", "string", role="item"),
    MappedColumn("ITEM_DESC", "item_desc", "string", role="attribute"),
    MappedColumn("ALL_GM_INDEX", "item_index", "double", role="measure", stored_as="float"),
)

DUPLICATE_REASON = "Duplicate entries"
MALFORMED_REASON = "Malformed row"


@dataclass(frozen=True)
class ProcessorConfig:
    """How landed files become validated rows."""

    mapping: tuple[MappedColumn, ...] = DEFAULT_MAPPING
    rules: tuple[Rule, ...] = DEFAULT_RULES
    # Key of the keep-first deduplication; empty turns deduplication off.
    duplicate_keys: tuple[str, ...] = ("date", "item_id")
    extensions: tuple[str, ...] = (".csv", ".xlsx")
    # Column holding a YYYYMM number that becomes a date in the clean rows.
    date_column: str = "date"

    @property
    def required(self) -> tuple[MappedColumn, ...]:
        return tuple(m for m in self.mapping if m.required)

    @property
    def value_columns(self) -> tuple[str, ...]:
        return tuple(m.target for m in self.mapping)

    def with_rules(self, *extra: Rule) -> "ProcessorConfig":
        return ProcessorConfig(self.mapping, self.rules + tuple(extra), self.duplicate_keys,
                               self.extensions, self.date_column)

    def with_columns(self, *extra: MappedColumn) -> "ProcessorConfig":
        return ProcessorConfig(self.mapping + tuple(extra), self.rules, self.duplicate_keys,
                               self.extensions, self.date_column)


@dataclass(frozen=True)
class Warehouse:
    """The two tables a feed is loaded into, read off the columns mapped from its files.

    Items have one row each, with their attributes; measurements one row for each
    month and item.  A measure of a floating type counts as changed when it moves by
    more than `tolerance`, every other column when it differs at all.
    """

    columns: tuple[MappedColumn, ...] = DEFAULT_MAPPING
    items: str = "items"
    measurements: str = "cpi_data"
    tolerance: float = 0.001

    def stored(self, *roles: str) -> dict[str, str]:
        """Name and stored type of the columns with these roles, role by role; VARCHAR without a length is a string."""
        found = {c.target: c.stored_as or c.dtype for role in roles for c in self.columns if c.role == role}
        return {name: "string" if kind.upper() == "VARCHAR" else kind for name, kind in found.items()}

    @property
    def item_key(self) -> list[str]:
        return list(self.stored("item"))

    @property
    def measurement_key(self) -> list[str]:
        return list(self.stored("month", "item"))

    @property
    def month(self) -> str:
        return self.measurement_key[0]

    @property
    def item(self) -> str:
        return self.item_key[0]


DEFAULT_LINKS = LinkConfig()
DEFAULT_PROCESSOR = ProcessorConfig()
DEFAULT_WAREHOUSE = Warehouse()
