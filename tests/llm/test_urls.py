from cauce.llm import urls
from cauce.llm.queries import URL_RULES

#: Made-up urls: host, path, rule and verdict of each.
CASES = {
    "https://Shop.COM/x": ("shop.com", "/x", "com/", "allow"),
    "https://casino.com": ("casino.com", "", None, "block"),
    "http://example.com/en/a?b=/c": ("example.com", "/en/a", "example.com/en/", "block"),
    "http://m.www.example.com/en/": ("m.www.example.com", "/en/", "www.example.com/en/", "allow"),
    "http://notexample.com/en/a": ("notexample.com", "/en/a", "com/", "allow"),
    "http://a.net/es/x#y": ("a.net", "/es/x", "net/es/", "block"),
    "http://a.net/de/free-bets": ("a.net", "/de/free-bets", None, "block"),
    "http://a.net/de/free-free": ("a.net", "/de/free-free", None, "allow"),
    "http://a.net/de/freedom-window": ("a.net", "/de/freedom-window", None, "allow"),
    "http://CASINO-win.org#x": ("casino-win.org", "", None, "block"),
    "http://casinos.org": ("casinos.org", "", None, "allow"),
    "no scheme": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
    "a://b\n.org/\n?": ("b\n.org", "/\n", None, "allow"),
    "http://x.org/?u=http://y.com/": ("x.org", "/", None, "allow"),
}


def test_rules_and_terms(spark):
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(CASES)] * 2, "page_id long, url string, host string")
    rows = urls.judge_urls(pages, URL_RULES).collect()
    assert len(rows) == 2 * len(CASES)
    want = list(CASES.values())
    for r in rows:
        assert (r.host, r.path, r.rule, r.verdict) == want[r.page_id]


def test_empty_table(spark):
    assert urls.judge_urls(spark.createDataFrame([], "page_id long, url string")).collect() == []
