"""Removal of passages that a corpus repeats: windows of words are counted exactly.

A window is ``WINDOW_WORDS`` consecutive words of a document. To count equal
windows, they must meet. Each window belongs to the bucket of its minimiser,
the word n-gram in it with the least hash. Windows next to each other mostly
share the minimiser, so they travel together: a stretch of about fifty words
stands for about sixteen windows. In the bucket, the windows are sorted and
those that occur at least twice mark the words that they cover.

A stretch that a task meets several times, as in copies of a document, travels
once; its other places are known to be repeated there and then. So a bucket
gets a passage at most once from each block of documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.packing import gather, pack, starts, unpack
from wardlens.llm.words import WORD_PATTERN, word_hashes

WINDOW_WORDS = 35
#: Words of the n-grams among which the minimiser is chosen.
GRAM_WORDS = 3
#: Words of the documents that a task deals out together.
BLOCK_WORDS = 500_000

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_OTHER_FACTOR = np.uint64(0xC2B2AE3D27D4EB4F)
_SPLIT = re.compile(WORD_PATTERN).findall


def run_hashes(words: np.ndarray, n: int, factor: np.uint64 = _FACTOR) -> np.ndarray:
    """Hash of each run of n words, built from runs of half the length."""
    if n == 1:
        return words.copy()
    half = run_hashes(words, n // 2, factor)
    power = np.uint64(pow(int(factor), n // 2 + 1, 1 << 64))
    size = len(words) - n + 1
    out = half[:size] * power + half[n // 2 : n // 2 + size]
    if n % 2:
        out = out * factor + words[n - 1 : n - 1 + size]
    return out ^ (out >> np.uint64(32))


def stretches(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows that share a minimiser: first window, number of windows, and the minimiser's hash.

    ``words`` has the hashes of one document's words, at least one window.
    """
    grams = run_hashes(words, GRAM_WORDS)
    grams = (grams ^ (grams >> np.uint64(29))) * _FACTOR
    view = np.lib.stride_tricks.sliding_window_view(grams, WINDOW_WORDS - GRAM_WORDS + 1)
    place = view.argmin(axis=1) + np.arange(len(view))
    first = np.flatnonzero(np.diff(place, prepend=-1))
    return first, np.diff(np.append(first, len(place))), grams[place[first]]


def merged(ids: np.ndarray, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranges of words per document, with those that touch or overlap joined."""
    if not len(ids):
        return ids, first, end
    order = np.lexsort((first, ids))
    ids, first, end = ids[order], first[order], end[order]
    _, number = np.unique(ids, return_inverse=True)
    step = int(end.max()) + 2  # lays the documents end to end, with a gap
    reach = np.maximum.accumulate(end + number * step)
    new = np.append(True, first[1:] + number[1:] * step > reach[:-1])
    last = np.append(np.flatnonzero(new)[1:] - 1, len(ids) - 1)
    return ids[new], first[new], reach[last] - number[last] * step


def _deal_stretches(docs: DataFrame, deals: int) -> DataFrame:
    """Rows of places (low + ids, first, windows), with the words there, or without if known to be repeated."""
    fields = [("deal", pa.int32()), ("low", pa.int64())] + [(c, pa.binary()) for c in ("ids", "first", "windows", "twice", "words")]
    kinds = pa.schema(fields)

    def row(deal: int, ids: np.ndarray, first: np.ndarray, windows: np.ndarray, twice=None, words=None) -> pa.RecordBatch:
        low = int(ids.min())
        values = {"deal": deal, "low": low, "ids": pack(ids - low, 8), "first": pack(first), "windows": pack(windows)}
        if words is not None:
            text = "\n".join(words).encode()
            packed = len(text).to_bytes(8, "little") + pa.compress(text, codec="zstd", asbytes=True)
            values |= {"twice": pack(twice), "words": packed}
        return pa.RecordBatch.from_pylist([values], schema=kinds)

    def deal_out(found: list[tuple]) -> Iterator[pa.RecordBatch]:
        ids, first, windows, code = (np.concatenate([f[k] for f in found]) for k in range(4))
        texts = [t for f in found for t in f[4]]
        seen: dict[str, int] = {}
        of = np.fromiter((seen.setdefault(t, i) for i, t in enumerate(texts)), np.int64, len(texts))
        count, own = np.bincount(of, minlength=len(texts)), of == np.arange(len(texts))
        if not own.all():
            places = merged(ids[~own], first[~own], (first + windows)[~own])
            yield row(int(code[0] % np.uint64(deals)), places[0], places[1], places[2] - places[1])
        deal = (code % np.uint64(deals)).astype(np.int64)
        order = np.flatnonzero(own)
        order = order[np.argsort(deal[order], kind="stable")]
        for part in np.split(order, np.flatnonzero(np.diff(deal[order])) + 1):
            yield row(int(deal[part[0]]), ids[part], first[part], windows[part], count[part] > 1, [texts[i] for i in part])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, room = [], BLOCK_WORDS
        for b in batches:
            for doc_id, text in zip(b.column(0).to_pylist(), b.column(1)):
                words = _SPLIT(text.as_py() or "")
                if len(words) < WINDOW_WORDS:
                    continue
                first, windows, code = stretches(word_hashes(words))
                texts = [" ".join(words[a : a + n + WINDOW_WORDS - 1]) for a, n in zip(first.tolist(), windows.tolist())]
                found.append((np.full(len(first), doc_id), first, windows, code, texts))
                room -= len(words)
                if room <= 0:
                    yield from deal_out(found)
                    found, room = [], BLOCK_WORDS
        if found:
            yield from deal_out(found)

    schema = "deal int, low long, ids binary, first binary, windows binary, twice binary, words binary"
    return docs.mapInArrow(run, schema).repartition(deals, "deal")


def _window_hashes(data: bytes, windows: np.ndarray) -> list[np.ndarray]:
    """Two independent hashes of each window of a row's stretches."""
    text = pa.decompress(data[8:], decompressed_size=int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)
    words = text.decode().replace("\n", " ").split(" ")
    at = starts(windows + WINDOW_WORDS - 1)[:-1]
    code = word_hashes(words)
    return [gather(run_hashes(code, WINDOW_WORDS, factor), at, windows) for factor in (_FACTOR, _OTHER_FACTOR)]


def _count_windows(dealt: DataFrame) -> DataFrame:
    """Ranges of words covered by windows that occur more than once: id, first, end."""

    def ranges(ids: np.ndarray, first: np.ndarray, end: np.ndarray) -> Iterator[pa.RecordBatch]:
        ids, first, end = merged(ids, first, end + WINDOW_WORDS - 1)
        if len(ids):
            yield pa.record_batch([pa.array(ids), pa.array(first), pa.array(end)], names=["id", "first", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = []
        for b in batches:
            for r in (b.slice(i, 1).to_pylist()[0] for i in range(b.num_rows)):
                ids, first, windows = unpack(r["ids"]) + r["low"], unpack(r["first"]), unpack(r["windows"])
                if r["words"] is None:
                    yield from ranges(ids, first, first + windows)
                    continue
                place = gather(np.arange(windows.max() + 1), np.zeros_like(windows), windows)
                where = np.repeat(ids, windows), (np.repeat(first, windows) + place).astype(np.int32), np.repeat(unpack(r["twice"]) > 0, windows)
                kept.append((*_window_hashes(r["words"], windows), *where))
        if not kept:
            return
        columns = list(zip(*kept))
        kept.clear()
        one, two, ids, first, twice = (np.concatenate(columns.pop(0)) for _ in range(5))
        order = np.argsort(one, kind="stable")
        near = np.diff(one[order]) == 0
        again = order[np.append(near, False) | np.append(False, near)]  # the second hash tells chance hits apart
        again = again[np.lexsort((two[again], one[again]))]
        near = (np.diff(one[again]) == 0) & (np.diff(two[again]) == 0)
        twice[again[np.append(near, False) | np.append(False, near)]] = True
        first = first[twice].astype(np.int64)
        yield from ranges(ids[twice], first, first + 1)

    return dealt.mapInArrow(run, "id long, first long, end long")


def repeated_ranges(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document with repeated windows: id and ``ranges`` of words (first, end exclusive).

    Ranges may overlap. Ids are whole numbers, not null, and tell documents apart.
    """
    deals = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slim = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = _count_windows(_deal_stretches(slim, deals))
    return found.groupBy("id").agg(F.collect_list(F.struct("first", "end")).alias("ranges"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed and ``kept``, the words left joined by single spaces.

    Every copy of a repeated passage goes, the first one too. Null texts have no
    words. Rows are told apart by their place in the table, so ids may be null or
    repeated; ``docs`` should come from files or a checkpoint.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            words, removed, kept = [], [], []
            for text, ranges in zip(b.column(1), b.column(2).to_pylist()):
                left = all_words = _SPLIT(text.as_py() or "")
                if ranges:
                    keep = np.ones(len(all_words), bool)
                    for r in ranges:
                        keep[r["first"] : r["end"]] = False
                    left = [all_words[i] for i in np.flatnonzero(keep)]
                words.append(len(all_words))
                removed.append(len(all_words) - len(left))
                kept.append(" ".join(left))
            columns = [b.column(0), pa.array(words, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())]
            yield pa.record_batch(columns, names=["doc_id", "n_words", "n_removed", "kept"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    ranges = repeated_ranges(rows, "row").withColumnRenamed("id", "row")
    joined = rows.join(ranges, "row", "left").select("doc_id", "text", "ranges")
    kind = joined.schema["doc_id"].dataType.simpleString()
    return joined.mapInArrow(run, f"doc_id {kind}, n_words long, n_removed long, kept string")


def passage_report(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_words, n_removed, and kept_sha256, a digest of the text that is left."""
    return without_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
