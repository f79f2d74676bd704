"""URL parts and rules against plain Python, and verdicts of the trees on held-out URLs."""

from rivulet.llm.queries import URL_RULES, judged_urls
from rivulet.llm.url_filter import Rule, judge_urls
from rivulet.sources.tables import read_table
from support import odd_dir


def parts(url):
    rest = (url or "").partition("://")[2].split("?")[0].split("#")[0]
    host, slash, path = rest.partition("/")
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in host), slash + path


def rule_of(host, path):
    fitting = [r for r in URL_RULES if ("." + host).endswith("." + r.host) and path.startswith(r.path)]
    return max(fitting, key=lambda r: len(r.host + r.path), default=None)


def test_hosts_paths_and_rules(spark):
    urls = {r.page_id: r.url for r in read_table(spark, odd_dir(), "pages").collect()}
    rows = judged_urls(spark, odd_dir()).collect()
    assert len(rows) == len(urls)
    for r in rows:
        assert (r.host, r.path) == parts(urls[r.page_id])
        rule = rule_of(r.host, r.path)
        assert r.rule == (rule and rule.host + rule.path)
        assert r.verdict == rule.verdict if rule else r.verdict in ("block", "allow")


def test_trees_learn_how_blocked_urls_look(spark):
    # URLs made up for the test: blocked ones are long, with many digits and parameters.
    bad = [f"http://a{i}.bad.test/{i * 7919}/{i * 104729}?a={i}&b={i}&c={i}" for i in range(200)]
    good = [f"http://good.test/page/{'about' if i % 2 else 'news'}{i % 9}" for i in range(200)]
    new = ["http://new.test/8151623/42108?x=1&y=2&z=3", "http://new.test/page/contact", None, "", "no scheme",
           "HTTP://New.Test", "http://new.test?x://y/"]
    pages = spark.createDataFrame([(u, 1, "x") for u in bad + good + new], "url string, length int, verdict string")
    rules = [Rule("block", "bad.test", "/"), Rule("allow", "good.test", "/")]
    rows = {r.url: r for r in judge_urls(pages, rules).collect()}
    assert rows[new[0]].verdict == "block" and rows[new[1]].verdict == "allow"
    assert (rows[None].host, rows[None].path, rows["no scheme"].host) == ("", "", "")
    assert rows["HTTP://New.Test"].host == rows["http://new.test?x://y/"].host == "new.test"
    assert {r.verdict for r in judge_urls(pages, rules[1:]).where("rule is null").collect()} == {"allow"}
    assert judge_urls(pages.limit(0), rules).count() == 0
