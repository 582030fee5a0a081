"""Source mixing and url rules against brute force, on rows made up for the test."""

from __future__ import annotations

import random
from collections import defaultdict

from contrail.llm import mixing, urls


def test_mix_meets_targets(spark):
    draw = random.Random(4)
    rows = [(i, draw.choice(["a", "a", "a", "b", "c", "d", None]), " ".join("w" * draw.randint(0, 60))) for i in range(1500)]
    rows += [(2000, "empty", None), (2001, "b", "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = mixing.mix(docs).collect()
    assert sorted(r.doc_id for r in got) == sorted(r[0] for r in rows)
    assert sorted(map(str, mixing.mix(docs.repartition(7)).collect())) == sorted(map(str, got))

    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in got:
        assert r.taken == r.size * r.copies and r.copies in (0, 1, 2)
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights, wanted, capped = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}, {}, set()
    while len(capped) < len(order):  # give out the budget, fix what is over its limit, and start again with the rest
        left = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in capped)
        free = sum(weights[s] for s in order if s not in capped)
        wanted |= {s: 2 * sizes[s] if s in capped else left * weights[s] / free for s in order}
        over = {s for s in order if s not in capped and wanted[s] > 2 * sizes[s]}
        if not over:
            break
        capped |= over
    for source in order:
        assert abs(target[source] - min(wanted[source], 2 * sizes[source])) < 1e-6 * (1 + wanted[source])
        assert abs(taken[source] - target[source]) <= 60
    assert mixing.mix(docs.limit(0)).count() == 0


def test_url_rules(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("COM", "", "allow"), ("b.com", "/x", "block"), ("b.com", "/x", "allow")]
    pages = ["http://A.example.NET/en/1?q", "https://example.net/de", "http://net?x", "http://xb.com/x", "http://b.com/xy#z", "b.com/x", None, "://", "a://b.org/ c://d.net/"]
    table = spark.createDataFrame([(i, url, "old") for i, url in enumerate(pages)], "page_id long, url string, rule string")
    got = urls.judge(table, spark.createDataFrame(rules, "host string, path string, verdict string")).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in got] == [
        ("a.example.net", "/en/1", "example.net/en/", "allow"), ("example.net", "/de", "net/", "block"), ("net", "", None, "allow"),
        ("xb.com", "/x", "com", "allow"), ("b.com", "/xy", "b.com/x", "block"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("", "", None, "allow"), ("b.org", "/ c://d.net/", None, "allow"),
    ]


def test_long_url_list(spark):
    """A made-up list of 200,000 entries on 20,000 hosts, against a plain search of its prefixes."""
    listed = spark.range(200_000).selectExpr(
        "concat('h', id % 20000, '.org') as host", "concat('/', repeat('p', int(id % 90)), id) as path", "if(id % 3 = 0, 'allow', 'block') as verdict"
    )
    rules = {f"h{i % 20000}.org/{'p' * (i % 90)}{i}": "block" if i % 3 else "allow" for i in range(200_000)}
    draw = random.Random(3)
    found = [draw.choice(["www.", ""]) + draw.choice(list(rules)) + draw.choice(["", "/x", "0"]) for _ in range(300)]
    urls_ = [f"http://{url}" for url in found] + [f"http://h{n}.org/none" for n in range(100)]
    got = {r.page_id: (r.rule, r.verdict) for r in urls.judge(spark.createDataFrame(list(enumerate(urls_)), "page_id long, url string"), listed).collect()}
    for n, url in enumerate(urls_):
        bare = url.removeprefix("http://").removeprefix("www.")
        fits = [bare[:k] for k in range(len(bare), 0, -1) if bare[:k] in rules]
        assert got[n] == ((fits[0], rules[fits[0]]) if fits else (None, "allow")), url
