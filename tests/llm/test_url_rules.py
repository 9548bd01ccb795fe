from tripframe.llm.url_rules import RULES, judge_urls

URLS = [
    "http://example.com/en/1", "https://WWW.Example.com/en/?q", "https://m.www.example.com/en/", "http://example.com/de/", "http://com/x",
    "http://xcom/x", "http://a.net/es/1", "http://net/fr/", "http://a.net/fr", "http://example.org/en/", None, "", "no scheme", "://", "x://y?z://w",
    "http://example.com", "http://example.com.", "http://.com/", "http://example.com:80/en/", "http://a.example.com/en/#f", "http://é.com/en/",
    "http://example.com/en/" + "a" * 5000, "http://examplf.com/en/", "http://wwx.example.com/en/", "http://com/", "http://com0/",
]


def slow(url, rules, default="allow"):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:cut])
    path = rest[cut:].split("?")[0].split("#")[0]
    fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, default)))


def test_verdicts_equal_brute_force(spark):
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(URLS * 20)], "page_id long, url string").repartition(7)
    more = RULES + [("b.a.net", "/es/x", "allow"), ("a.net", "/", "block"), ("org", "/en/", "block")]
    for rules in (RULES, more):
        got = judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
        assert len(got) == len(URLS) * 20
        for row in got:
            assert tuple(row)[1:] == slow(URLS[row["page_id"] % len(URLS)], rules)


def test_no_rules_and_no_pages(spark):
    none = spark.createDataFrame([], "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, "http://a.b/c")], "page_id long, url string")
    assert [tuple(r) for r in judge_urls(pages, none, "block").collect()] == [(1, "a.b", "/c", None, "block")]
    assert judge_urls(pages.where("false"), none).count() == 0
