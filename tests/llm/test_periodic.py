"""Periodic runs and the grammar behind them against plain scans, on made-up word sequences."""

import random

import numpy as np

from wardlens.llm.periodic import RunFinder, collapse_runs, run_report
from wardlens.llm.recompression import Grammar


def plain_runs(words, least_words=24, least_periods=3):
    """(start, length, period) of all runs, by trying every period at every place."""
    found = {}
    for q in range(1, len(words) // least_periods + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(least_words, least_periods * q):
                found.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def made_up_texts(rng, count):
    texts = []
    for _ in range(count):
        words, size = [], rng.randrange(250)
        while len(words) < size:
            unit = [rng.choice("abcdefg") for _ in range(rng.randrange(1, 30))]
            words += rng.choice([unit, (unit * 9)[: rng.randrange(9 * len(unit))]])
        texts.append(words)
    return texts


def test_extensions_equal_plain_comparison():
    rng = np.random.default_rng(3)
    for kinds in (1, 2, 5):
        codes = np.resize(rng.integers(0, kinds, 37), 200)
        codes[150] = 9
        pairs = np.sort(rng.integers(0, 201, (80, 2)), axis=1)
        a, b = pairs[pairs[:, 0] < pairs[:, 1]].T
        grammar = Grammar(codes)
        for x, y, ahead, back in zip(a, b, grammar.extension(a, b), grammar.extension(a, b, back=True)):
            assert ahead == next((k for k in range(200 - y) if codes[x + k] != codes[y + k]), 200 - y)
            assert back == next((k for k in range(x) if codes[x - 1 - k] != codes[y - 1 - k]), x)


def test_runs_equal_a_plain_search():
    rng = random.Random(5)
    for limits in ((24, 3), (10, 4), (6, 2)):
        texts = made_up_texts(rng, 60)
        finder = RunFinder(*limits)
        for words, runs in zip(texts, finder.runs([[w.encode() for w in t] for t in texts])):
            expected = sorted(plain_runs(words, *limits), key=lambda r: (r[0], r[2]))
            assert [tuple(r) for r in runs.tolist()] == expected
            assert not expected or finder.repeats([w.encode() for w in words])


def test_collapsed_texts_keep_one_period(spark):
    menu = "Open Daily Café bar "
    rows = [(1, None), (2, ""), (3, " \n"), (4, "x " * 30 + "end"), (5, "start " + menu * 12), (5, "start " + menu * 12), (None, "a b"), (7, "y " * 23), (8, "ha " * 40_000)]
    docs = spark.createDataFrame([(i, t, "other") for i, t in rows], "doc_id long, text string, runs string")
    got = {r.doc_id: ([tuple(s) for s in r.runs], r.collapsed) for r in collapse_runs(docs).collect()}
    assert got == {
        1: ([], ""), 2: ([], ""), 3: ([], ""), None: ([], "a b"), 7: ([], " ".join("y" * 23)), 8: ([(0, 40_000, 1)], "ha"),
        4: ([(0, 30, 1)], "x end"), 5: ([(1, 36, 3)], "start Open Daily Café bar"),
    }
    assert collapse_runs(docs).count() == len(rows)
    assert collapse_runs(docs.limit(0)).count() == 0


def test_report_names_the_most_repetitive_run(spark):
    # Made up: periods 2 (15 times), 1 (30 times) and 1 again.
    text = "a b " * 15 + "stop " + "c " * 30 + "stop " + "d " * 30
    docs = spark.createDataFrame([(1, text), (2, "a b c")], "doc_id long, text string")
    one, two = run_report(docs).orderBy("doc_id").collect()
    assert (one.n_runs, one.start, one.length, one.period, one.exponent_milli) == (3, 31, 30, 1, 30_000)
    assert (two.n_runs, two.start, two.length, two.period, two.exponent_milli) == (0, None, None, None, None)
