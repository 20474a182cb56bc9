"""URL filter: rules, odd URLs and the learned part."""

from taste_engine.llm import url_filter

RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/")]


def judged(spark, urls, rules=RULES):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    return {r.page_id: r for r in url_filter.judge(pages, rules).collect()}


def test_the_longest_rule_that_fits_decides(spark):
    urls = [
        "https://www.example.com/en/1", "http://m.EXAMPLE.com/en/1?x=/y", "https://other.com/en/", "https://notexample.com/en/1",
        "https://a.net/es/1", "https://a.net/esp", "https://example.com", "x://example.com/en/#/es/", "https://net/es/",
    ]
    found = judged(spark, urls)
    assert [found[n].rule for n in range(len(urls))] == [
        "www.example.com/en/", "example.com/en/", "com/", "com/", "net/es/", None, None, "example.com/en/", "net/es/",
    ]
    assert found[1].host == "m.example.com" and found[1].path == "/en/1" and found[7].path == "/en/"
    assert all(r.verdict == dict((rule, v) for v, rule in RULES)[r.rule] for r in found.values() if r.rule)


def test_urls_without_host_and_repeated_rows(spark):
    found = judged(spark, [None, "", "no scheme", "://", "http://É.Com/Ä\n?q", "http://É.Com/Ä\n?q"])
    assert [(found[n].host, found[n].path) for n in range(6)] == [("", "")] * 4 + [("É.com", "/Ä\n")] * 2
    assert all(r.verdict in ("allow", "block") for r in found.values())


def test_other_urls_are_judged_by_what_the_rules_teach(spark):
    urls = [f"http://good{n}.com/news/{n}" for n in range(60)] + [f"http://bad{n}.net/es/{n}" for n in range(60)]
    found = judged(spark, [*urls, "http://bad7.org/es/7", "http://good7.org/news/7"])
    assert (found[120].verdict, found[121].verdict) == ("block", "allow")
    assert found[120].p_block > 0.5 > found[121].p_block and found[0].p_block is None


def test_one_verdict_or_no_page_at_all(spark):
    assert judged(spark, ["http://a.com/", "http://a.org/"])[1].verdict == "allow"
    assert judged(spark, []) == {}
