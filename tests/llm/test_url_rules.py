"""Url rules against a plain reading of each rule, and the automaton against regular expressions."""

import random
import re

from tomeflow.llm.url_rules import Automaton, Rule, judge_urls

RULES = [Rule("allow", "com", "/"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"),
         Rule("block", "net", "/es/")]


def plainly(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best.verdict if best else "allow"


def test_equals_a_plain_reading(spark):
    urls = [None, "", "example.com/en/", "://", "http://", "http://com/", "HTTP://WWW.Example.COM/en/x?y=/es/#z", "ftp://a.net/es/",
            "http://example.com/en", "http://example.com?x=/en/", "http://anexample.com/en/", "http://x.org/a.example.com/en/",
            "http://x.net/com/", "http://a://b.com/", "http://exámple.com/en/é", "http://x.com/" + "en/" * 5000, "http://a.com\n/b",
            "http://example.com/en/", "http://example.com/en/"]
    found = judge_urls(spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string"), RULES)
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == {i: plainly(u) for i, u in enumerate(urls)}
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), RULES).count() == 0


def test_automaton_equals_regular_expressions():
    draw = random.Random(4)
    globs = ["".join(draw.choice(["a", "b", "/", "*", "**"]) for _ in range(draw.randrange(1, 9))) for _ in range(60)]
    globs = [re.sub(r"\*{2,}", "**", g) for g in globs]
    texts = ["".join(draw.choice("ab/") for _ in range(draw.randrange(12))) for _ in range(300)]
    got = Automaton(globs).match([t.encode() for t in texts])
    for k, glob in enumerate(globs):
        rule = re.compile(re.sub(r"\*\*|\*", lambda m: ".*" if m[0] == "**" else "[^/]*", glob))
        assert [bool(rule.fullmatch(t)) for t in texts] == got[:, k].tolist(), glob
