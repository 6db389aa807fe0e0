"""Kinds of pages and frequent paths against plain versions. All requests are made up."""

import collections
import itertools
import random

from quarry.plans import access_log, pages
from tests.compare import data_dir


def test_varying_parts_become_a_star(spark):
    urls = [f"https://shop.example:443/p/{i}" for i in range(21)] + [f"/p/{i}?q=/{i}" for i in range(21)] + [f"/c/{i}/x#/{i}" for i in range(20)]
    urls += ["/c/1/x/", "/", "https://shop.example", "", "/p", "*", "//a", "/p/3/b", "/p/4/b", "/d" * 500, "/p/1"]
    found = pages.requests_by_page_kind_of(spark.createDataFrame([(u,) for u in urls], "url string")).collect()
    assert {r.kind: (r.hits, r.urls) for r in found} == {
        "/p/*": (43, 43), **{f"/c/{i}/x": (1, 1) for i in range(20)}, "/c/1/x/": (1, 1), "/": (1, 1), "": (2, 2), "/p": (1, 1), "*": (1, 1),
        "//a": (1, 1), "/p/*/b": (2, 2), "/d" * 500: (1, 1),
    }


def plain_kinds(hits, most):
    paths = collections.Counter()
    urls = collections.defaultdict(set)
    for url in hits:
        path = url.partition("#")[0].partition("?")[0]
        if "://" in path:
            path = "/" * ("/" in path.split("://", 1)[1]) + path.split("://", 1)[1].partition("/")[2]
        paths[path] += 1
        urls[path].add(url)
    kinds = {p: ((), tuple(p.split("/"))) for p in paths}
    for _ in range(max(len(p.split("/")) for p in paths)):
        texts = collections.defaultdict(set)
        for kind, rest in kinds.values():
            if rest:
                texts[kind].add(rest[0])
        kinds = {p: (k + ("*" if len(texts[k]) > most else r[0],), r[1:]) if r else (k, r) for p, (k, r) in kinds.items()}
    out = collections.defaultdict(lambda: [0, 0])
    for p, (kind, _) in kinds.items():
        out["/".join(kind)][0] += paths[p]
        out["/".join(kind)][1] += len(urls[p])
    return {k: tuple(v) for k, v in out.items()}


def test_kinds_of_the_log_equal_a_plain_version(spark):
    hits = [r.url for r in access_log.access_log_ingest(spark, data_dir("sf0.01")).select("url").collect()]
    found = pages.requests_by_page_kind(spark, data_dir("sf0.01")).collect()
    assert {r.kind: (r.hits, r.urls) for r in found} == plain_kinds(hits, pages.KIND_TEXTS)


def contained(visits, length):
    return {p for n in range(1, length + 1) for p in itertools.combinations(visits, n)}


def test_shortened_visits_contain_the_same_paths():
    rnd = random.Random(1)
    for _ in range(400):
        kinds, length = rnd.randint(1, 4), rnd.randint(1, 4)
        visits = [rnd.randrange(kinds) for _ in range(rnd.randint(0, 16))]
        assert contained(pages.shortened(visits, length, kinds), length) == contained(visits, length)
    assert len(pages.shortened([rnd.randrange(5) for _ in range(20_000)], 6, 5)) < 200


def test_paths_equal_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr(pages, "FIRST_LENGTH", 2)
    rnd = random.Random(2)
    rows, paths = [], collections.Counter()
    for client in range(60):
        visits = [rnd.choice("aabcdxyz") for _ in range(rnd.randint(1, 7))]
        rows += [(f"c{client}", 60 * i, "f", 100 * client + i, f"/{page}?{i}") for i, page in enumerate(visits)]
        once = ["/" + p for p, _ in itertools.groupby(visits)]
        paths.update(p for p in contained(once, 7) if len(p) >= 3)
    requests = spark.createDataFrame(rows, "client_ip string, s int, log_file string, line_no int, url string").selectExpr("* except (s)", "timestamp_seconds(s) as ts")
    found = pages.frequent_page_paths_of(requests, share=0.05, sessions=2)
    assert {tuple(r.path): r.sessions for r in found.collect()} == {p: n for p, n in paths.items() if n >= 3}
    assert pages.frequent_page_paths_of(requests.limit(0)).count() == 0
