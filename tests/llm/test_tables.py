"""Vector searches, URL filter, source mix and graph components against plain versions."""

import os
import random
from collections import Counter

import numpy as np
import pytest

from wardlens.llm import exact_search, mixing, neighbours, urls
from wardlens.llm.components import components


def vectors(spark, n=700):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(rng.normal(size=(n, 8)).astype(np.float32))]
    rows[60] = (60, rows[61][1])
    odd = [(n, None), (n + 1, []), (n + 2, [None] * 8), (n + 3, [float("nan")] * 8), (n + 4, [float("inf")] * 8)]
    return spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"), rows


def test_exact_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(exact_search, "SHARD_ROWS", 200)
    monkeypatch.setattr(exact_search, "LEAF_ROWS", 16)
    table, rows = vectors(spark)
    whole = np.floor(256 * np.array([v for _, v in rows], np.float64))
    expected = set()
    for q in range(0, len(rows), 50):
        score = whole @ whole[q]
        score[q] = -np.inf
        expected |= {(q, k + 1, int(i), int(score[i])) for k, i in enumerate(np.lexsort((np.arange(len(rows)), -score))[:5])}
    assert {tuple(r) for r in exact_search.scaled_top_scores(table).collect()} == expected


def test_near_vectors_reach_the_recall(spark):
    table, rows = vectors(spark)
    whole = np.array([v for _, v in rows], np.float64)
    found = {}
    for r in neighbours.nearest_report(table).collect():
        found.setdefault(r.query_id, {})[r.vec_id] = r.score
    assert set(found) == set(range(0, len(rows), 20)) and all(len(f) == 20 for f in found.values())
    hits = 0
    for q, f in found.items():
        score = whole @ whole[q]
        score[q] = -np.inf
        hits += len(set(np.argsort(-score)[:20].tolist()) & set(f))
        assert q not in f and all(abs(score[i] - s) < 1e-9 for i, s in f.items())
    assert hits >= 0.9 * 20 * len(found)


@pytest.mark.parametrize("n", [15, 90])
def test_small_tables_fill_the_lists(spark, n):
    rng = np.random.default_rng(8)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(rng.normal(size=(n, 8)))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = Counter(r.query_id for r in neighbours.nearest_report(table, every=5).collect())
    assert found == {q: min(20, n - 1) for q in range(0, n, 5)}


def test_searches_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert exact_search.scaled_top_scores(empty).count() == 0
    assert neighbours.nearest_report(empty).count() == 0


def test_longest_rule_decides(spark):
    pages = [
        "http://example.com/en/1", "http://www.EXAMPLE.com/en/1", "https://shop.net/es/2?x", "https://shop.net/en/2",
        "http://x.com/fr/3#top", "http://x.com", "no scheme", None, "http://badexample.com/en/1", "ftp://h.org?q=/en/",
    ]
    rows = urls.judge_urls(spark.createDataFrame(list(enumerate(pages)), "page_id long, url string")).collect()
    got = {r.page_id: (r.host, r.path, r.rule) for r in rows}
    assert got == {
        0: ("example.com", "/en/1", "example.com/en/"), 1: ("www.example.com", "/en/1", "www.example.com/en/"),
        2: ("shop.net", "/es/2", "net/es/"), 3: ("shop.net", "/en/2", None), 4: ("x.com", "/fr/3", "com/"),
        5: ("x.com", "", None), 6: ("", "", None), 7: ("", "", None), 8: ("badexample.com", "/en/1", "com/"), 9: ("h.org", "", None),
    }
    assert {r.page_id for r in rows if r.verdict == "block"} >= {0, 2}


def test_templates_speak_for_urls_without_a_rule(spark):
    rules = [urls.Rule("a.org/spam/1", "block"), urls.Rule("a.org/news/1", "allow")]
    pages = [(n, f"http://a.org/{kind}/{n}") for n in range(100, 300) for kind in ("spam", "news")]
    rows = urls.judge_urls(spark.createDataFrame(pages, "page_id long, url string"), rules).collect()
    assert all((r.verdict == "block") == r.path.startswith("/spam/") for r in rows)


def test_blocked_templates_do_not_speak_for_other_hosts(spark):
    pages = [(n, f"http://{('a', 'b')[n % 2]}.org/en/{n}") for n in range(100, 300)]
    table = spark.createDataFrame(pages, "page_id long, url string")
    rows = urls.judge_urls(table, [urls.Rule("a.org/en/", "block")]).collect()
    assert len(rows) == len(pages) and all((r.verdict == "block") == (r.host == "a.org") for r in rows)


def test_small_hosts_and_folders_without_labels(spark):
    slug = lambda n: "".join(chr(97 + int(d)) for d in str(n))
    rules = [urls.Rule("a.org/spam/b", "block"), urls.Rule("a.org/bad/", "block"), urls.Rule("b.org/spam/", "block"), urls.Rule("c.org/x/ok", "allow")]
    paths = [f"a.org/spam/{slug(n)}" for n in range(100, 130)] + [f"a.org/spam/zz{c}" for c in "fgh"]  # word slugs, most of them blocked
    paths += [f"a.org/bad/{n}" for n in range(40)] + ["a.org/good/one"]  # a folder without labels on a mostly blocked host
    paths += [f"b.org/spam/{n}" for n in range(40)] + ["c.org/spam/one", "c.org/x/ok"]  # the same folder on another host
    table = spark.createDataFrame([(i, f"http://{p}") for i, p in enumerate(paths)], "page_id long, url string")
    rows = {r.host + r.path: r for r in urls.judge_urls(table, rules).collect()}
    assert len(rows) == len(paths) and rows["a.org/spam/zzf"].template == "/spam/*"
    assert {p for p, r in rows.items() if r.rule is None and r.verdict == "block"} == {f"a.org/spam/zz{c}" for c in "fgh"}


def test_mix_meets_its_targets(spark):
    rng = random.Random(6)
    sources = ["a"] * 300 + ["b"] * 40 + ["c"] * 60 + [None] * 30
    rows = [(i, None if i % 50 == 7 else "w " * rng.randrange(0, 300), s) for i, s in enumerate(sources)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    result = mixing.mix_report(docs).collect()
    assert len(result) == len(rows) and all(r.taken <= 2 * r["size"] for r in result)
    taken = {}
    for r in result:
        key = sources[r.doc_id]
        taken[key] = (taken.get(key, (0, 0))[0] + r.taken, r.target)
    assert all(abs(got - target) <= 0.02 * target + mixing.BLOCK_WORDS for got, target in taken.values())
    assert sorted(map(tuple, result)) == sorted(map(tuple, mixing.mix_report(docs).collect()))
    assert mixing.mix_report(docs.limit(0)).count() == 0


def test_mixed_documents_are_whole(spark):
    rng = random.Random(7)
    rows = [(i, " ".join(["w"] * rng.randrange(1, 900)), "abc"[i % 3]) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = {}
    for r in mixing.mixed_documents(docs).collect():
        assert r.text == rows[r.doc_id][1]
        taken[r.source] = taken.get(r.source, 0) + len(r.text.split())
    targets = {r["source"]: r.target for r in mixing.mix_report(docs).join(docs, "doc_id").collect()}
    assert taken.keys() == targets.keys()
    assert all(abs(taken[s] - targets[s]) <= 450 + mixing.BLOCK_WORDS for s in targets)


def test_full_sources_pass_on_what_is_left():
    assert mixing.target_words([10, 100, 100], [3, 1, 2], 1.5, 2) == [20.0, 295 / 3, 590 / 3]


def test_points_are_ranked_in_closed_form():
    slot = np.arange(64)
    point = mixing.reversed_bits(slot, 6)
    assert sorted(point) == list(range(64))
    for below in (0, 1, 17, 64):
        plain = np.concatenate([[0], np.cumsum(point < below)[:-1]])
        assert (mixing.points_before(slot, np.full(64, below), 6) == plain).all()


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 30)] + [(3, 3), (None, 4), (50, 49)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 141)}, **{i: 7 for i in range(7, 30)}, 49: 49, 50: 49}


def test_stars_need_no_round(spark):
    """Links that already lead to the smallest node of each component are written once."""
    folder = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    before = set(os.listdir(folder))
    got = {r.node: r.component for r in components(spark.createDataFrame([(2, 1), (3, 1), (5, 4)], "a long, b long")).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4}
    assert len(set(os.listdir(folder)) - before) == 1
