import re

from fleetlens.llm.url_trust import RULES, judge_urls, spread


def plain(url):
    rest = url.partition("://")[2] if url and "://" in url else ""
    host = re.split("[/?#]", rest)[0]
    path = re.split("[?#]", rest[len(host):])[0]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [(len(r), r, v) for r, v in RULES if (host == (h := r.split("/")[0]) or host.endswith("." + h)) and path.startswith(r[len(h):])]
    return (host, path, *(max(fits)[1:] if fits else (None, None)))


URLS = ["http://a.example.com/en/1", "https://WWW.Example.com/en/x?y=/en/", "http://x.net/es/", "http://x.net/ES/", "http://com/", "http://com",
        "http://badcom/", "http://x.org/en/?a://b.com/", "http://b.x.net/fr/9#z", "x.com/en/", None, "", "://", "a://b\n.com/en/\n?", "http://É.com/en/", "//x.com/",
        "http://z.org#http://q.com/"]


def test_rules_equal_a_plain_reading(spark):
    rows = [(i, u, "<p>", 1.0, "h") for i, u in enumerate(URLS)] + [(None, URLS[0], None, 1.0, "h")]
    got = judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string, trust double, host string")).collect()
    assert len(got) == len(rows)
    for r in got:
        host, path, rule, verdict = plain(URLS[r.page_id or 0])
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict or verdict is None and r.verdict in ("allow", "block")


def test_distrust_flows_back_and_trust_forward(spark):
    link = lambda *hosts: "".join(f'<a href="https://{h}/x">' for h in hosts)
    rows = [(1, "http://farm.org/", link("bad.net", "Bad.net")), (2, "http://bad.net/es/1", link("victim.org")),
            (3, "http://good.com/a", link("fine.org", "victim.org")), (4, "http://fine.org/", ""), (5, "http://victim.org/", None), (6, "http://alone.org/", "")]
    got = {r.page_id: r.verdict for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: "block", 2: "block", 3: "allow", 4: "allow", 5: "allow", 6: "allow"}


def test_hosts_below_a_public_suffix_do_not_affect_each_other(spark):
    rows = [(1, "http://spam.co.uk/", '<a href="http://bad.net/">'), (2, "http://bad.net/es/1", ""), (3, "http://bakery.co.uk/", ""), (4, "http://shop.spam.co.uk/", "")]
    got = {r.page_id: (r.verdict, r.distrust > 0) for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: ("block", True), 2: ("block", True), 3: ("allow", False), 4: ("block", True)}


def test_scores_equal_plain_iteration(spark):
    """Two made-up graphs at once, with a host that links nowhere."""
    links = [("g", "a", "b", 2), ("g", "a", "c", 1), ("g", "b", "c", 1), ("g", "c", "a", 3), ("g", "c", "d", 1), ("h", "a", "b", 1)]
    seeds = [("g", "a", 0.75), ("g", "b", 0.25), ("h", "a", 1.0)]
    got = {(r.graph, r.host): r.score for r in spread(spark.createDataFrame(links, "graph string, source string, target string, weight long"),
                                                      spark.createDataFrame(seeds, "graph string, host string, seed double"), error=1e-4).collect()}
    start = {(g, h): s for g, h, s in seeds}
    score = dict(start)
    for _ in range(200):
        after = {k: 0.15 * s for k, s in start.items()}
        for g, a, b, w in links:
            whole = sum(x[3] for x in links if x[:2] == (g, a))
            after[g, b] = after.get((g, b), 0) + 0.85 * w / whole * score.get((g, a), 0)
        score = after
    assert got.keys() == score.keys() and all(abs(got[k] - score[k]) < 1e-3 for k in got)


def test_empty_table(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
