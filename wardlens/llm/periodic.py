"""Periodic runs in texts: stretches of words that repeat themselves with a fixed period.

Menus, tickers and stuck generators repeat a few words again and again. A run
of period q is a longest stretch in which words q places apart are equal. Runs
are found per document, within its task:

1. A run equals itself one period later for many places on end. So it is enough
   to compare some words from a few places on with those one period later; the
   places lie on a grid that gets wider as the period grows, which makes the
   work per document almost proportional to its length.
2. Common extensions in both directions on a run-length grammar give the exact
   bounds of each hit (see ``recompression``).

Texts without any repeated stretch of words, which are most, need no grammar.
The memory of a task follows its longest document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.recompression import Grammar

#: A run has at least this many words and this many periods.
LEAST_WORDS = 24
LEAST_PERIODS = 3
#: Texts are compressed together until they hold this many words.
GROUP_WORDS = 200_000

_BASE = 0x9E3779B97F4A7C15


def _stretch_hashes(codes: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` codes (a power of two) from each place on; equal stretches have equal ones."""
    h, done = codes.astype(np.uint64), 1
    while done < width:
        h = h[:-done] * np.uint64(pow(_BASE, done, 1 << 64)) + h[done:]
        done *= 2
    return h


class RunFinder:
    """Finds the runs of word sequences, with limits on their length."""

    def __init__(self, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS):
        if least_words < 2 or least_periods < 2:
            raise ValueError("a run needs two words and two periods at least")
        self.least_words, self.least_periods = least_words, least_periods
        least = min(self._matches(q) for q in range(1, least_words + 1))
        self.width = 1 << ((least + 1) // 2).bit_length() - 1

    def _matches(self, period: int) -> int:
        """Places on end that equal the place one period later, in the shortest run of a period."""
        return max(self.least_words - period, (self.least_periods - 1) * period)

    def repeats(self, words: list[bytes]) -> bool:
        """Whether some stretch occurs twice, without which there is no run."""
        if len(words) < self.least_words:
            return False
        h = np.sort(_stretch_hashes(np.fromiter(map(hash, words), np.int64, len(words)), self.width))
        return bool((h[1:] == h[:-1]).any())

    def _hits(self, codes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Period and place of the grid places that equal those one period later; ``ends`` of the texts, longest first."""
        h = _stretch_hashes(codes, self.width)
        sizes = np.diff(ends, prepend=0)
        found = []
        for q in range(1, int(sizes[0]) // self.least_periods + 1):
            end = ends[np.searchsorted(-sizes, -self.least_periods * q, "right") - 1]
            step = self._matches(q) - self.width + 1
            first, later = h[: max(0, end - q) : step], h[q : max(q, end) : step]
            at = np.flatnonzero(first[: len(later)] == later)
            if len(at):
                found.append((np.full(len(at), q), at * step))
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return np.concatenate([q for q, _ in found]), np.concatenate([at for _, at in found])

    def runs(self, texts: list[list[bytes]]) -> list[np.ndarray]:
        """Start, length and period of each text's runs, by start and period."""
        if not texts:
            return []
        order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
        known: dict = {}
        # A number of its own ends each text, so that nothing extends into the next one.
        codes = np.array([known.setdefault(w, len(known)) for i in order for w in (*texts[i], i)], np.int64)
        ends = np.cumsum([len(texts[i]) + 1 for i in order])
        period, place = self._hits(codes, ends)
        spans = []
        grammar = Grammar(codes) if len(place) else None
        while len(place):
            # One hit of each period and text at a time; those inside its run tell nothing new.
            text = np.searchsorted(ends, place, "right")
            lead = np.flatnonzero((np.diff(period, prepend=0) != 0) | (np.diff(text, prepend=-1) != 0))
            q, at = period[lead], place[lead]
            start = at - grammar.extension(at, at + q, back=True)
            end = at + q + grammar.extension(at, at + q)
            spans.append(np.column_stack([start, end, q]))
            covered = np.repeat(end - q, np.diff(lead, append=len(place)))
            rest = place >= np.maximum(covered, np.repeat(at + 1, np.diff(lead, append=len(place))))
            period, place = period[rest], place[rest]
        found: list[np.ndarray] = [np.zeros((0, 3), np.int64)] * len(texts)
        if spans:
            rows = np.concatenate(spans)
            size = rows[:, 1] - rows[:, 0]
            rows = rows[(size >= self.least_words) & (size >= self.least_periods * rows[:, 2])]
            rows = rows[np.lexsort(rows.T[[2, 1, 0]])]
            # A stretch is found with its smallest period and with multiples of it.
            rows = rows[(np.diff(rows[:, :2], axis=0, prepend=-1) != 0).any(axis=1)]
            text = np.searchsorted(ends, rows[:, 0], "right")
            firsts = np.concatenate([[0], ends[:-1]])
            rows = np.column_stack([rows[:, 0] - firsts[text], rows[:, 1] - rows[:, 0], rows[:, 2]])
            for i, part in zip(np.unique(text), np.split(rows, np.flatnonzero(np.diff(text)) + 1)):
                found[order[i]] = part[np.lexsort((part[:, 2], part[:, 0]))]
        return found


def _collapsed(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words without those that lie in a run after its first period."""
    if not len(runs):
        return words
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return [w for w, inside in zip(words, np.cumsum(change)) if not inside]


def collapse_runs(
    docs: DataFrame,
    least_words: int = LEAST_WORDS,
    least_periods: int = LEAST_PERIODS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Runs of every text, and the text with one period left of each.

    Returns the id, ``runs`` (start, length and period in words, by start) and
    ``collapsed``, the words left over, joined by one space. Words are separated
    by ASCII white space. Null, empty and blank texts have no runs and an empty
    result; repeated rows count each for itself; other columns are not read.
    """
    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    finder = RunFinder(least_words, least_periods)
    run_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def done(ids: pa.Array, texts: list[list[bytes]], repeating: list[int]) -> pa.RecordBatch:
            runs = dict(zip(repeating, finder.runs([texts[i] for i in repeating])))
            spans = np.concatenate([np.zeros((0, 3), np.int64), *runs.values()])
            ends = np.zeros(len(texts) + 1, np.int32)
            ends[[i + 1 for i in runs]] = [len(r) for r in runs.values()]
            fields = pa.StructArray.from_arrays([pa.array(c) for c in spans.T], fields=list(run_type.value_type))
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum(ends), pa.int32()), fields)
            left = [b" ".join(_collapsed(t, runs[i]) if i in runs else t) for i, t in enumerate(texts)]
            return pa.record_batch([ids, lists, pa.array(left, pa.binary())], names=["id", "runs", "collapsed"])

        for b in batches:
            first, texts, repeating, size = 0, [], [], 0
            for row, text in enumerate(b.column(1)):
                words = (text.as_py() or b"").split()
                if finder.repeats(words):
                    repeating.append(len(texts))
                texts.append(words)
                size += len(words)
                if size >= GROUP_WORDS or row + 1 == b.num_rows:
                    yield done(b.column(0).slice(first, len(texts)), texts, repeating)
                    first, texts, repeating, size = row + 1, [], [], 0

    id_type = slim.schema["id"].dataType.simpleString()
    found = slim.mapInArrow(search, f"id {id_type}, runs array<struct<start:long,length:long,period:long>>, collapsed binary")
    return found.select(F.col("id").alias(id_col), "runs", F.col("collapsed").cast("string").alias("collapsed"))


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, the most repetitive one, and digests of all runs and of the collapsed text.

    The most repetitive run has the greatest length per period; of equal ones
    it is the first, then the one with the smallest period. Without runs its
    columns are null. ``exponent_milli`` is its number of periods in thousandths.
    """
    more = lambda a, b: F.when(b["length"] * a["period"] > a["length"] * b["period"], b).otherwise(a)
    best = F.when(F.size("runs") > 0, F.reduce("runs", F.get("runs", F.lit(0)), more))
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    found = collapse_runs(docs).withColumn("best", best)
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
