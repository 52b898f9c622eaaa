"""The URLs below are made up for the tests."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarry.llm.url_filter import Rule, character_windows, filter_urls, fitting_rule, log_ratios, url_parts

RULES = (Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "com", "/de/"))


def test_parts_and_longest_rule(spark):
    want = {
        "http://A.Example.ORG/es/1?x": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en": ("example.org", "/en", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://org?es": ("org", "", None, None),
        "a://x.com/de/b://y.org/": ("x.com", "/de/b://y.org/", "com/de/", "block"),
        "http://com:80/de/#/": ("com:80", "/de/", None, None),
        "example.org/es/": ("", "", None, None),
        "a\nb://Ä.com/de\n/": ("Ä.com", "/de\n/", None, None),
        None: ("", "", None, None),
    }
    host, path = url_parts("url")
    df = spark.createDataFrame([(u,) for u in want], "url string").select("url", host.alias("host"), path.alias("path"))
    got = df.withColumn("found", fitting_rule(RULES)).select("url", "host", "path", "found.*").collect()
    assert {r.url: tuple(r)[1:] for r in got} == want


def counted(examples, order):
    """Counts of all grams of up to ``order + 1`` characters, by kind."""
    counts = {"allow": Counter(), "block": Counter()}
    for url, kind in examples:
        text = "\x02" * order + url + "\x03"
        for i in range(order, len(text)):
            for n in range(order + 1):
                counts[kind][text[i - n:i + 1]] += 1
    return counts


def test_ratios_equal_plain_counting(spark):
    rng, order = random.Random(4), 3
    examples = [("".join(rng.choices("abc/", k=rng.randrange(9))), rng.choice(["allow", "block"])) for _ in range(60)]
    df = spark.createDataFrame(examples, "url string, kind string")
    windows = df.select("kind", F.explode(character_windows("url", order)).alias("window")).groupBy("window").agg(
        F.count_if(F.col("kind") == "allow").alias("accepted"), F.count_if(F.col("kind") == "block").alias("rejected"))
    counts = counted(examples, order)
    letters = {g for c in counts.values() for g in c if len(g) == 1}

    def chance(count, gram):
        if not gram:
            return 1 / len(letters)
        after = [count[gram[:-1] + c] for c in letters if count[gram[:-1] + c]]
        less = chance(count, gram[1:])
        return (count[gram] + len(after) * less) / (sum(after) + len(after)) if after else less

    got = log_ratios(windows, order).collect()
    assert len(got) == windows.count()
    for r in got:
        assert r.ratio == pytest.approx(math.log(chance(counts["allow"], r.window) / chance(counts["block"], r.window)), abs=1e-9)


def test_odd_rows_keep_a_row(spark):
    rows = [(1, None), (1, None), (None, "http://x.org/a"), (2, ""), (3, "x" * 300_000), (4, "http://😀.net/"), (5, "http://y.com/de/"), (5, "http://y.com/de/")]
    df = spark.createDataFrame([(*r, "x", "y") for r in rows], "page_id long, url string, host string, verdict string")
    got = filter_urls(df, RULES).collect()
    assert sorted(str(r.page_id) for r in got) == sorted(str(i) for i, _ in rows)
    assert all(r.verdict in ("allow", "block") and (r.score is None) == (r.rule is not None) for r in got)
    assert filter_urls(df.limit(0), RULES).count() == 0
    unknown = filter_urls(df.where("page_id = 2 or page_id = 4"), RULES).collect()
    assert [r.verdict for r in unknown] == ["allow", "allow"]


def test_unseen_hosts_are_judged_by_how_they_read(spark):
    rng = random.Random(5)
    words = {"org": ["news", "wiki", "library", "science"], "bad": ["casino", "pills", "bets", "win"]}

    def url(kind, top):
        return f"https://{'-'.join(rng.sample(words[kind], 2))}.{top}/{rng.choice(words[kind])}/{rng.randrange(1000)}"

    rows = [url(*rng.choice([("org", "org"), ("bad", "bad"), ("org", "net"), ("bad", "net")])) for _ in range(3000)]
    df = spark.createDataFrame(list(enumerate(rows)), "page_id long, url string")
    got = filter_urls(df, (Rule("allow", "org", "/"), Rule("block", "bad", "/"))).where("rule is null").collect()
    right = sum((r.verdict == "block") == any(w in r.host for w in words["bad"]) for r in got)
    assert len(got) > 1000 and right >= 0.99 * len(got)
