import random
import re
from collections import Counter

from adrank.llm.url_filters import Rule, judge_urls, page_links

RULES = [Rule("allow", "good.org"), Rule("block", "bad.org"), Rule("allow", "ok.bad.org", "/fine/"), Rule("block", "good.org", "/ads/")]


def pages(spark, urls):
    rows = [(i, url, f"<a href='//x{i}.org/'>", "h", "r") for i, url in enumerate(urls)]
    return spark.createDataFrame(rows, "page_id bigint, url string, html string, host string, rule string")


def split(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    return (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")


def ruled(host, path):
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return max(fits, key=lambda r: len(r.host + r.path), default=None)


def rank(links, seeds, damping=0.85, iterations=200):
    out, total = Counter(a for a, _ in links), sum(seeds.values()) or 1
    start = {h: n / total for h, n in seeds.items()}
    now = dict(start)
    for _ in range(iterations):
        after = Counter({h: (1 - damping) * v for h, v in start.items()})
        for a, b in links:
            after[b] += damping * now.get(a, 0) / out[a]
        now = after
    return now


def test_verdicts_equal_brute_force(spark):
    rng = random.Random(7)
    hosts = ["good.org", "www.good.org", "bad.org", "ok.bad.org", "notbad.org", *(f"h{i}.net" for i in range(15))]
    urls = [f"https://{rng.choice(hosts)}{rng.choice(['', '/', '/fine/1', '/ads/x?q=/fine/', '?a', '#b'])}" for _ in range(200)]
    urls += [None, "", "nothing", "http://", "HTTP://GOOD.org/A", "x://É.Good.org/", "a://b.org/?u=http://bad.org/", "http://h1.net/" + "x" * 100_000, urls[0]]
    links = [(rng.choice(urls[:200]), rng.choice(urls)) for _ in range(300)]
    got = judge_urls(pages(spark, urls), spark.createDataFrame(links, "source string, target string"), RULES).collect()
    between = [(a, b) for a, b in ((split(x)[0], split(y)[0]) for x, y in links) if a and b and a != b]
    judged = [(split(u)[0], ruled(*split(u))) for u in urls]
    trust = rank(between, Counter(h for h, r in judged if r and r.verdict == "allow"))
    distrust = rank([(b, a) for a, b in between], Counter(h for h, r in judged if r and r.verdict == "block"))
    assert len(got) == len(urls)
    for r in got:
        host, path = split(urls[r.page_id])
        rule = ruled(host, path)
        assert (r.host, r.path, r.rule) == (host, path, rule and rule.host + rule.path)
        assert abs(r.trust - trust.get(host, 0)) < 1e-5 and abs(r.distrust - distrust.get(host, 0)) < 1e-5
        assert r.verdict == (rule.verdict if rule else "block" if r.distrust > r.trust else "allow")


def test_distrust_follows_long_chains(spark):
    urls = [f"http://h{i}.net/" for i in range(30)] + ["http://bad.org/", "http://apart.net/"]
    links = spark.createDataFrame(list(zip(urls[:30], urls[1:31])), "source string, target string")
    got = {r.host: r.verdict for r in judge_urls(pages(spark, urls), links, RULES).collect()}
    assert got.pop("apart.net") == "allow" and set(got.values()) == {"block"}


def test_links_in_html_and_empty_tables(spark):
    rows = [("http://a.org/", '<A class="x" HREF="https://b.org/1">b</a> <a href=//c.org>c</a> <a href="/own"> <link href="http://d.org">'), ("http://e.org", None)]
    df = spark.createDataFrame(rows, "url string, html string")
    assert [tuple(r) for r in page_links(df).collect()] == [("http://a.org/", "https://b.org/1"), ("http://a.org/", "http://c.org")]
    none = pages(spark, ["http://a.org"]).limit(0)
    assert judge_urls(none, page_links(none), RULES).collect() == []
    assert [r.verdict for r in judge_urls(pages(spark, ["http://a.org"]), page_links(none), []).collect()] == ["allow"]


def test_everything_stays_in_the_jvm(spark):
    some = pages(spark, ["http://good.org/a"])
    assert "Python" not in judge_urls(some, page_links(some), RULES)._jdf.queryExecution().optimizedPlan().toString()
