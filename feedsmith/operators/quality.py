"""Quality: ordered rules, keep-first deduplication, clean rows and quarantine.

Each staged line gets at most one reason: 'Malformed row', the text of its
first failing rule, or 'Duplicate entries' when a valid line repeats the key
of an earlier valid line ("earlier" = smaller (source_file, row_num)).

The first occurrence of each key is found with a grouped `min` over a struct
whose leading fields are the order columns.  It sorts the lines of each task,
so they are dealt into PARTS tasks, however long the files are that they come
from.  This is done twice: first the lines of a key are spread over several
tasks, and then only the first line of each of these meets the others.  So a
key holding a large share of all rows never lands in a single task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsmith.config import (DEFAULT_PROCESSOR, DUPLICATE_REASON, MALFORMED_REASON,
                              ProcessorConfig)
from feedsmith.functions.rules import fails, first_failure
from feedsmith.functions.values import yyyymm_to_date

ORDER = ("source_file", "row_num")
# Tasks that the lines are dealt to, whatever the session's number of shuffle partitions.
PARTS = 64


def tag_rows(staged: DataFrame, cfg: ProcessorConfig = DEFAULT_PROCESSOR) -> DataFrame:
    """Add `reason`: 'Malformed row', the first failing rule's text, or null."""
    reason = F.when(F.col("malformed"), F.lit(MALFORMED_REASON)).otherwise(first_failure(cfg.rules))
    return staged.withColumn("reason", reason)


def validate_rows(staged: DataFrame, cfg: ProcessorConfig = DEFAULT_PROCESSOR) -> DataFrame:
    """Reason of the first failing rule for every well-formed line."""
    return staged.filter(~F.col("malformed")).select(*ORDER, first_failure(cfg.rules).alias("reason"))


def valid_rows(tagged: DataFrame) -> DataFrame:
    return tagged.filter(F.col("reason").isNull())


def first_occurrences(tagged: DataFrame, cfg: ProcessorConfig = DEFAULT_PROCESSOR) -> DataFrame:
    """One row per key of the valid lines: the earliest line's order and values.

    Output columns: the key columns, then `kept_file`, `kept_row_num` and the
    other value columns of the kept line.
    """
    keys = list(cfg.duplicate_keys)
    values = [c for c in cfg.value_columns if c not in keys]
    valid = valid_rows(tagged).select(*ORDER, *cfg.value_columns)
    if not keys:
        return valid.select(*cfg.value_columns, F.col("source_file").alias("kept_file"),
                            F.col("row_num").alias("kept_row_num"))
    spread = F.pmod(F.xxhash64(*ORDER), F.lit(PARTS)).alias("spread")
    lines = valid.select(*keys, spread, F.struct(*ORDER, *values).alias("first"))
    for group in ([*keys, "spread"], keys):
        lines = lines.repartition(PARTS, *group).groupBy(*group).agg(F.min("first").alias("first"))
    return lines.select(
        *keys,
        F.col("first.source_file").alias("kept_file"),
        F.col("first.row_num").alias("kept_row_num"),
        *[F.col(f"first.{c}").alias(c) for c in values],
    )


def clean_rows(first: DataFrame, cfg: ProcessorConfig = DEFAULT_PROCESSOR) -> DataFrame:
    """Clean rows from the first occurrences, the month number turned into a date."""
    cols = []
    for c in cfg.value_columns:
        if c == cfg.date_column:
            cols.append(yyyymm_to_date(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return first.select(*cols, F.col("kept_file").alias("source_file"), F.col("kept_row_num").alias("row_num"))


def duplicate_rows(tagged: DataFrame, first: DataFrame,
                   cfg: ProcessorConfig = DEFAULT_PROCESSOR) -> DataFrame:
    """Valid lines that repeat the key of an earlier valid line.

    Joined to the one-row-per-key first occurrences; a key with very many
    lines is a skewed partition on the left side only, which adaptive
    execution splits.  Null keys equal each other.  `same_values` compares the other value columns
    null-safely, NaN equal to NaN.
    """
    keys = list(cfg.duplicate_keys)
    if not keys:
        return tagged.limit(0).select(*ORDER, *cfg.value_columns)
    values = [c for c in cfg.value_columns if c not in keys]
    kept = first.select(*[F.col(c).alias(f"kept_{c}") for c in keys + values], "kept_file", "kept_row_num")
    same_key = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"kept_{c}")) for c in keys])
    same = F.lit(True)
    for c in values:
        same = same & F.col(c).eqNullSafe(F.col(f"kept_{c}"))
    return (
        valid_rows(tagged)
        .join(kept, same_key)
        .filter((F.col("source_file") != F.col("kept_file")) | (F.col("row_num") != F.col("kept_row_num")))
        .select(*ORDER, *keys, "kept_file", "kept_row_num", same.alias("same_values"),
                *[c for c in values])
    )


def quarantine_rows(tagged: DataFrame, duplicates: DataFrame,
                    cfg: ProcessorConfig = DEFAULT_PROCESSOR) -> DataFrame:
    """Every rejected line once, with its reason and raw staged values."""
    cols = list(cfg.value_columns)
    rejected = tagged.filter(F.col("reason").isNotNull()).select(*ORDER, "reason", *cols)
    dups = duplicates.select(*ORDER, F.lit(DUPLICATE_REASON).alias("reason"), *cols)
    return rejected.unionByName(dups)


def problem_counts(quarantine: DataFrame) -> DataFrame:
    return quarantine.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


def processing_summary(files: DataFrame, errors: DataFrame, tagged: DataFrame, first: DataFrame) -> DataFrame:
    """Files seen, succeeded and failed; lines read, retained and quarantined.

    Every valid line that is not the first of its key is a duplicate, so the
    clean rows are the distinct valid keys and the quarantine is the rejected
    lines plus (valid lines - distinct valid keys).  The inputs are reduced to
    labels and counted in one aggregation over one reading of the lines.
    """
    parts = (
        files.select(F.lit("seen").alias("k"))
        .unionByName(errors.select(F.lit("failed").alias("k")))
        .unionByName(tagged.select(F.when(F.col("reason").isNull(), F.lit("valid"))
                                   .otherwise(F.lit("rejected")).alias("k")))
        .unionByName(first.select(F.lit("kept").alias("k")))
    )

    def n(label: str):
        return F.count_if(F.col("k") == label)

    return parts.agg(
        n("seen").alias("files_seen"),
        (n("seen") - n("failed")).alias("files_succeeded"),
        n("failed").alias("files_failed"),
        (n("valid") + n("rejected")).alias("rows_read"),
        n("kept").alias("rows_retained"),
        (n("rejected") + n("valid") - n("kept")).alias("rows_quarantined"),
    )


def rule_failure_matrix(staged: DataFrame, cfg: ProcessorConfig = DEFAULT_PROCESSOR) -> DataFrame:
    """How many well-formed lines fail each rule on its own, in one pass.

    `also_failing_earlier` counts those that also fail a rule listed before it.
    """
    rows = staged.filter(~F.col("malformed"))
    aggs = []
    earlier = F.lit(False)
    for i, rule in enumerate(cfg.rules, start=1):
        f = fails(rule)
        aggs.append(F.count_if(f).alias(f"fail_{i}"))
        aggs.append(F.count_if(f & earlier).alias(f"both_{i}"))
        earlier = earlier | f
    wide = rows.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(i).cast("int").alias("rule_pos"), F.lit(r.message).alias("reason"),
                 F.col(f"fail_{i}").alias("failing_rows"), F.col(f"both_{i}").alias("also_failing_earlier"))
        for i, r in enumerate(cfg.rules, start=1)
    ])
    return wide.select(F.inline(entries))
