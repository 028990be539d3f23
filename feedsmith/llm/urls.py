"""Which urls to fetch: a list of rules, and character models for the urls that no rule covers.

The urls that a rule allows or blocks are the examples.  From them two Markov models of
variable order are learned, one of allowed and one of blocked urls: the chance of a
character depends on as many characters before it as have been seen often enough.  The
score of a url is how much better, for each character, the allowed model explains it.
Examples kept out of training calibrate the threshold: it lies halfway between the lowest
allowed and the highest blocked ones, apart from a few of each, and never above the former.

Everything is joins and aggregations.  A model's log ratio for a context is stored as its
difference from the next shorter context, so the score of a url is a plain sum over all
contexts found in it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsmith.llm.storage import stored

CHARACTERS = "abcdefghijklmnopqrstuvwxyz0123456789/.-_~%+=:,@*"  # `*` stands for any other
LONGEST_CONTEXT = 5
# A context is used if it holds at least one in CONTEXT_SHARE of all characters: at most
# CONTEXT_SHARE contexts of each length, so the model has a fixed largest size.
CONTEXT_SHARE = 2000
PRIOR = 4.0  # characters that the next shorter context counts for
UNIT = 1_000_000  # scores are summed as whole millionths: the same in any order
HELD_OUT = 5  # one in so many examples calibrates the threshold
TAIL = 0.01  # share of allowed examples that may fall below the threshold, and of blocked ones left out alike


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty for null or without `://`."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def matching_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule that fits, or null.

    A rule is a host and the start of a path, such as `example.org/news/`; it fits that host
    and its subdomains.  Of equally long rules, the first by name wins.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda rule: (-len(rule), rule), reverse=True):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def judge_urls(pages: DataFrame, rules: Mapping[str, str], url_col: str = "url") -> DataFrame:
    """(row, host, path, rule, verdict, score) for every row; `rules` maps rules to `allow` or `block`.

    `score` is the log10 likelihood ratio of the allowed to the blocked model per character,
    null where a rule decides.  Copies of a url count once as an example.

    - Null, or no `://`: host and path are empty, no rule fits, and nothing speaks against it: `allow`.
    - No allowed or no blocked examples: urls without a rule are allowed.
    - The struct `row` keeps the input's columns apart, whatever their names; an empty table gives an empty result.
    """
    host, path = host_and_path(F.col(url_col))
    judged = pages.select(F.struct("*").alias("row"), host.alias("host"), path.alias("path"))
    judged = judged.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]) if rules else F.create_map().cast("map<string,string>")
    judged = judged.withColumn("decided", F.when(F.col("rule").isNotNull(), verdicts[F.col("rule")]))
    judged = judged.withColumn("characters", _characters(F.col("host"), F.col("path")))

    texts = stored(judged.select("characters", "decided").distinct(), "url-texts")
    held_out = F.crc32(F.col("characters").cast("binary")) % HELD_OUT == 0
    model = character_model(texts.where(F.col("decided").isNotNull() & ~held_out).select("characters", (F.col("decided") == "allow").alias("allowed")))
    scores = stored(_scores(texts.where(F.col("decided").isNull() | held_out), model), "url-scores")
    low, high = (F.percentile(F.when(F.col("decided") == side, F.col("score")), F.lit(share))
                 for side, share in (("allow", TAIL), ("block", 1 - TAIL)))
    lowest = scores.agg(F.when(low.isNotNull() & high.isNotNull(), F.least(low, (low + high) / 2))).first()[0]

    scores = scores.where("decided is null").select("characters", "score")
    verdict = F.coalesce("decided", F.when(F.col("score") < F.lit(lowest), F.lit("block")), F.lit("allow"))
    undecided = F.when(F.col("decided").isNull(), F.col("characters"))
    return (judged.withColumn("characters", undecided).join(scores, "characters", "left")
            .select("row", "host", "path", "rule", verdict.alias("verdict"), "score"))


def _characters(host: Column, path: Column) -> Column:
    """Host and path in the characters of the model."""
    text = F.translate(F.concat(host, path), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_replace(text, r"[^a-z0-9/._~%+=:,@\-]", "*")


def _runs(texts: DataFrame) -> DataFrame:
    """Every character of the texts with each context before it, as one string `run`."""
    size = F.char_length("characters")
    at = texts.where(size > 0).select("*", F.explode(F.sequence(F.lit(1), size)).alias("at"))
    before = F.sequence(F.lit(0), F.least(F.col("at") - 1, F.lit(LONGEST_CONTEXT)))
    return (at.select("*", F.explode(before).alias("before"))
            .withColumn("run", F.substring(F.col("characters"), F.col("at") - F.col("before"), F.col("before") + 1)))


def character_model(examples: DataFrame) -> DataFrame:
    """(run, gain) from the examples (characters, allowed).

    A run is a context and a character; `gain` is by how many millionths the context changes
    the log10 ratio of the character's chances from that of the next shorter context.  The
    sum over all known contexts is thus the ratio for the longest.  Chances are smoothed: the
    shorter context counts for PRIOR characters, below the empty one all are alike.
    Without allowed or without blocked examples the model is empty.
    """
    counts = stored(_runs(examples).groupBy("run").agg(
        F.count_if("allowed").alias("allow"), F.count_if(~F.col("allowed")).alias("block")), "url-runs")
    context = F.expr("left(run, char_length(run) - 1)")
    contexts = counts.groupBy(context.alias("context")).agg(F.sum("allow").alias("all_allow"), F.sum("block").alias("all_block"))
    total = contexts.where("context = ''").first()
    both = total is not None and min(total["all_allow"], total["all_block"]) > 0
    least = (total["all_allow"] + total["all_block"]) / CONTEXT_SHARE if both else 0
    runs = (contexts.where((F.col("all_allow") + F.col("all_block") >= least) & F.lit(both))
            .select("*", F.explode(F.split(F.lit(CHARACTERS), "")).alias("last")).withColumn("run", F.concat("context", "last"))
            .join(counts, "run", "left").fillna(0, ["allow", "block"]))
    runs = stored(runs, "url-contexts")

    alike = F.lit(1 / len(CHARACTERS))
    model, shorter = None, None
    for length in range(LONGEST_CONTEXT + 1):
        here = runs.where(F.char_length("context") == length)
        if shorter is None:
            here = here.select("*", alike.alias("p_allow"), alike.alias("p_block"))
        else:
            here = here.withColumn("shorter", F.expr("substring(run, 2)")).join(
                shorter.select(F.col("run").alias("shorter"), "p_allow", "p_block"), "shorter")
        chance = {side: (F.col(side) + PRIOR * F.col(f"p_{side}")) / (F.col(f"all_{side}") + PRIOR) for side in ("allow", "block")}
        gain = F.log10(chance["allow"] / chance["block"]) - F.log10(F.col("p_allow") / F.col("p_block"))
        shorter = stored(here.select("run", *[p.alias(f"p_{side}") for side, p in chance.items()],
                                     F.round(gain * UNIT).cast("long").alias("gain")), "url-model")
        model = shorter if model is None else model.unionByName(shorter)
    return model.select("run", "gain")


def _scores(texts: DataFrame, model: DataFrame) -> DataFrame:
    """Add to each text its log10 likelihood ratio per character."""
    ratio = F.sum("gain") / F.first(F.char_length("characters")) / UNIT
    # the model has at most CONTEXT_SHARE contexts of each length, with a row for each character
    return _runs(texts).join(F.broadcast(model), "run").groupBy(*texts.columns).agg(ratio.alias("score"))
