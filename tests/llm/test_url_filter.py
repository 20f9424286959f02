"""URL filters against a walk through the list for every capture."""

import datetime as dt
import random

from pyspark.sql import functions as F

from orderstar.llm.url_filter import covering_entries, judge

DAY = lambda n: dt.datetime(2020, 1, 1) + dt.timedelta(days=n)


def test_covering_entries(spark):
    urls = {
        "https://u:p@A.b.com:80/x/Y/?q=/z#f": {"a.b.com", "b.com", "com", "a.b.com/x", "a.b.com/x/y"},
        "//b.com": {"b.com", "com"}, "http://[::1]/a": {"[::1]", "[::1]/a"}, "mailto:x": set(), "": set(), None: set(), "http://": set(),
    }
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    got = {r.url: set(r.e) for r in df.select("url", covering_entries(F.col("url")).alias("e")).collect()}
    assert got == urls


def test_every_capture_against_the_list_of_its_day(spark):
    rng = random.Random(9)
    hosts = ["a.com", "x.a.com", "b.org", "com"]
    entries = hosts + ["a.com/p", "x.a.com/p/q"]
    changes = sorted({(rng.choice(entries), DAY(rng.randrange(60))): rng.choice(["block", "allow", "remove"]) for _ in range(80)}.items())
    rows = [(e, a, t) for (e, t), a in changes]
    captures = [(i, f"http://{rng.choice(hosts)}/{rng.choice(['', 'p', 'p/q/r', 'z'])}", DAY(rng.randrange(-3, 70)), "x") for i in range(300)]
    captures += [(1, captures[1][1], captures[1][2], "x"), (900, None, DAY(3), "x"), (901, "http://a.com/", None, "x"), (None, "http://a.com/", DAY(9), "x")]

    def verdict(url, at):
        host, _, path = (url or "").removeprefix("http://").partition("/")
        best = (0, None, None)
        for e in entries if at else []:
            h, _, p = e.partition("/")
            if (host == h or not p and host.endswith("." + h)) and (not p or (path + "/").startswith(p + "/")):
                past = [(t, a) for f, a, t in rows if f == e and t <= at]
                if past and max(past)[1] != "remove":
                    best = max(best, (len(e), e, max(past)[1]))
        return best[2] == "block", best[1]

    noise = [(None, "block", DAY(1)), ("a.com", None, DAY(1)), ("a.com", "block", None)] + rows[:3]
    df = spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp, entry string")
    got = judge(df, spark.createDataFrame(rows + noise, "entry string, action string, listed_at timestamp")).collect()
    assert sorted(str((r.page_id, r.url, r.blocked, r.entry)) for r in got) == sorted(str((i, u, *verdict(u, t))) for i, u, t, _ in captures)


def test_nothing_to_judge(spark):
    captures = spark.createDataFrame([], "page_id long, url string, fetched_at timestamp")
    changes = spark.createDataFrame([], "entry string, action string, listed_at timestamp")
    assert judge(captures, changes).collect() == []
