"""Ordered validation rules folded into one expression.

All rules are evaluated in a single pass: one CASE chain gives each row the
text of its first failing rule, so however many rules there are, the data is
scanned once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedsmith.config import Rule


def fails(rule: Rule) -> Column:
    """True when the row fails the rule; a rule that gives null fails."""
    return ~F.coalesce(rule.check(F.col(rule.column)), F.lit(False))


def first_failure(rules: tuple[Rule, ...]) -> Column:
    """Reason text of the first failing rule, null when every rule passes."""
    if not rules:
        return F.lit(None).cast("string")
    expr = None
    for rule in rules:
        expr = (F.when(fails(rule), F.lit(rule.message)) if expr is None
                else expr.when(fails(rule), F.lit(rule.message)))
    return expr.otherwise(F.lit(None).cast("string"))
