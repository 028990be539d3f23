"""Host, path and rule against plain Python; the model against one written out; verdicts on urls built here."""

import math
import random
import re
from collections import Counter

from feedsmith.llm import urls

RULES = {"org/": "allow", "shop.org/sale": "block", "com/x/": "block", "net/": "block"}


def expected_rule(url):
    """(host, path, rule) by string operations."""
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    host = re.split("[/?#]", rest)[0]
    path = re.split("[?#]", rest[len(host):])[0]
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host)
    fits = []
    for rule in RULES:
        domain, start = rule.split("/", 1)
        if (host == domain or host.endswith("." + domain)) and path.startswith("/" + start):
            fits.append(rule)
    return host, path, max(fits, key=len, default=None)


def test_rules_decide_by_host_and_path(spark):
    texts = [None, "", "no scheme.org/", "http://A.Shop.ORG/sale?x#y", "http://shop.org/news", "http://shop.org", "x://workshop.org/sale",
             "http://org/", "https://a.com/x", "https://a.com/x/1", "http://É.net/a://b", "http://a.net\n/b", "http://b.net/a\n?c", "://"]
    pages = spark.createDataFrame([(i, t) for i, t in enumerate(texts * 2)], "host long, url string")
    got = urls.judge_urls(pages, RULES).collect()
    assert len(got) == len(texts) * 2
    for row in got:
        assert (row.host, row.path, row.rule) == expected_rule(row.row.url), row.row.url
        assert row.verdict == RULES.get(row.rule, row.verdict)
    assert {r.verdict for r in got if r.row.url in (None, "", "no scheme.org/")} == {"allow"}


def test_model_gives_the_ratio_for_the_longest_known_context(spark):
    rng = random.Random(4)
    examples = [("".join(rng.choice("ab/" if i % 2 else "abc") for _ in range(30)), bool(i % 2)) for i in range(40)]
    model = urls.character_model(spark.createDataFrame(examples, "characters string, allowed boolean"))
    gains = {r.run: r.gain for r in model.collect()}

    counts = Counter()
    for text, allowed in examples:
        for i in range(len(text)):
            for k in range(min(i, urls.LONGEST_CONTEXT) + 1):
                counts[text[i - k:i], text[i], allowed] += 1
    sizes = Counter()
    for (context, _, allowed), n in counts.items():
        sizes[context, allowed] += n
    known = {c for c, _ in sizes if sizes[c, True] + sizes[c, False] >= 40 * 30 / urls.CONTEXT_SHARE}

    def chance(context, character, allowed):
        shorter = chance(context[1:], character, allowed) if context else 1 / len(urls.CHARACTERS)
        return (counts[context, character, allowed] + urls.PRIOR * shorter) / (sizes[context, allowed] + urls.PRIOR)

    assert set(gains) == {c + last for c in known for last in urls.CHARACTERS}
    for run in rng.sample(sorted(gains), 200):
        total = sum(gains[run[k:]] for k in range(len(run)))
        ratio = math.log10(chance(run[:-1], run[-1], True) / chance(run[:-1], run[-1], False))
        assert abs(total / urls.UNIT - ratio) < 1e-5


def test_urls_like_blocked_ones_are_blocked(spark):
    """Made-up words stand for what allowed and blocked pages are about."""
    rng = random.Random(5)
    good, bad = ["library", "weather", "history", "science"], ["casinobonus", "cheappills", "freespins", "jackpot"]

    def page(domain, words):
        return f"http://{rng.choice('abcdef')}.example.{domain}/{rng.choice(words)}/{rng.choice(words)}-{rng.randrange(1000)}"

    rows = [(page("org", good),) for _ in range(600)] + [(page("net", bad),) for _ in range(600)]
    rows += [(page("info", good),) for _ in range(100)] + [(page("info", bad),) for _ in range(100)]
    rows += rows[-1:] * 500  # one very common url
    got = urls.judge_urls(spark.createDataFrame(rows, "url string"), RULES).where("rule is null").collect()
    wrong = {r.row.url for r in got if (r.verdict == "block") != any(word in r.path for word in bad)}
    assert len(got) == 700 and len(wrong) <= 5


def test_without_examples_or_rows(spark):
    pages = spark.createDataFrame([("http://a.info/",), ("http://b.org/",)], "url string")
    assert {r.verdict for r in urls.judge_urls(pages, RULES).collect()} == {"allow"}
    assert {r.verdict for r in urls.judge_urls(pages, {}).collect()} == {"allow"}
    assert urls.judge_urls(pages.limit(0), RULES).count() == 0
