"""Subword-bag text classifier in numpy: averaged n-gram vectors under a linear softmax.

A word is the mean of the vectors of its character n-grams, whole word
included, so a misspelt or unseen word lies near the words that it resembles.
A text is the weighted mean of its words, to which a softmax layer is fitted
together with the vectors. N-grams are hashed into a fixed number of rows, so
the model's size does not depend on the corpus.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd

_WORD = re.compile(r"[^\W\d_]+")
#: Blanks for all ASCII characters but letters.
_ASCII_BLANKS = {c: " " for c in range(128) if not chr(c).isalpha()}
_MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Settings:
    """Shape and training of a model.

    ``telling`` is for two classes where a few words decide, wherever they stand
    in a text of any length: a text is then the mean of the so many distinct
    words that speak most for class 1. Without it, all words count by the root
    of their frequency. ``rest`` is the weight of a neutral word added to every
    text, which keeps a single odd word from deciding a very short one.
    """

    classes: int
    grams: tuple[int, ...] = (3, 4, 5)
    rows: int = 1 << 18
    width: int = 8
    telling: int = 0
    rest: float = 4.0
    epochs: int = 6
    rate: float = 0.5
    seed: int = 7


def text_words(text: str | None) -> Counter:
    """Lower-cased runs of letters and how often each occurs."""
    if not text:
        return Counter()
    text = text.lower()
    # Splitting at blanks is several times faster than the pattern, but Python replaces characters quickly in ASCII only.
    return Counter(text.translate(_ASCII_BLANKS).split() if text.isascii() else _WORD.findall(text))


def gram_rows(words: Sequence[str], grams: Sequence[int], rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of the words: the table row of each, and the number of its word.

    The words are hashed side by side as one array of code points. Each word
    also has itself, with both ends marked, as an n-gram.
    """
    if not words:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    text = np.frombuffer("".join(f"<{w}>" for w in words).encode("utf-32-le", "surrogatepass"), np.uint32)
    text = text.astype(np.uint64)
    length = np.fromiter((len(w) + 2 for w in words), np.int64, len(words))
    word = np.repeat(np.arange(len(words)), length)
    found, of = [], []
    for n in grams:
        if len(text) < n:
            continue
        code = np.full(len(text) - n + 1, n, np.uint64)
        for k in range(n):
            code = (code ^ text[k : len(text) - n + 1 + k]) * _MIX
            code ^= code >> np.uint64(29)
        inside = word[: len(code)] == word[n - 1 :]
        found.append(code[inside])
        of.append(word[: len(code)][inside])
    start = np.concatenate([[0], np.cumsum(length)[:-1]])
    place = (np.arange(len(text)) - np.repeat(start, length)).astype(np.uint64) + np.uint64(1)
    mixed = (text ^ (place << np.uint64(32))) * _MIX
    mixed ^= mixed >> np.uint64(31)
    found.append(np.add.reduceat(mixed * _MIX, start))
    of.append(np.arange(len(words)))
    code = np.concatenate(found)
    code ^= code >> np.uint64(32)
    return (code % np.uint64(rows)).astype(np.int64), np.concatenate(of)


class _Words:
    """The distinct words of the training texts, with the table rows of their n-grams side by side."""

    def __init__(self, names: Sequence[str], s: Settings):
        rows, count = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for at in range(0, len(names), 20_000):
            part = names[at : at + 20_000]
            found, word = gram_rows(part, s.grams, s.rows)
            rows.append(found[np.argsort(word, kind="stable")].astype(np.int32))
            count.append(np.bincount(word, minlength=len(part)))
        self.rows, self.count = np.concatenate(rows), np.concatenate(count)
        self.start = np.concatenate([[0], np.cumsum(self.count)])

    def bag(self, ids: np.ndarray, weight: np.ndarray, rest: float) -> tuple[np.ndarray, np.ndarray]:
        """Words with weights as distinct table rows with weights."""
        if not len(ids):
            return ids, np.zeros(0, np.float32)
        rows = np.concatenate([self.rows[self.start[i] : self.start[i + 1]] for i in ids])
        share = np.repeat(weight / self.count[ids] / (weight.sum() + rest), self.count[ids])
        rows, at = np.unique(rows, return_inverse=True)
        return rows, np.bincount(at, share).astype(np.float32)

    def scores(self, table: np.ndarray) -> np.ndarray:
        """Per word, how much more it speaks for class 1 than for class 0."""
        if not len(self.count):
            return np.zeros(0)
        return np.add.reduceat((table[:, 1] - table[:, 0])[self.rows], self.start[:-1]) / self.count


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


class SubwordModel:
    """A fitted classifier: per table row, what an n-gram adds to each class."""

    #: Words whose scores a task keeps; the others are scored anew when they come up again.
    KEPT_WORDS = 200_000

    def __init__(self, settings: Settings, table: np.ndarray, bias: np.ndarray):
        self.settings, self.table, self.bias = settings, table, bias
        self.scale, self.shift = 1.0, 0.0
        self._number: dict[str, int] = {}
        self._score = np.zeros((0, settings.classes))

    @classmethod
    def fit(cls, texts: Iterable[Counter], labels: Sequence[int], settings: Settings) -> SubwordModel:
        """Fit vectors and softmax together by stochastic gradient descent (Adagrad steps).

        The texts are read once, one at a time. Without texts the model gives
        every class the same probability.
        """
        s, rng = settings, np.random.default_rng(settings.seed)
        vectors = rng.normal(0, 0.1, (s.rows, s.width)).astype(np.float32)
        layer = rng.normal(0, 0.1, (s.width, s.classes)).astype(np.float32)
        bias = np.zeros(s.classes, np.float32)
        seen, seen_layer = np.full(s.rows, 1e-8, np.float32), np.full(layer.shape, 1e-8, np.float32)
        names: dict[str, int] = {}
        ids, weights = [], []
        for t in texts:
            ids.append(np.fromiter((names.setdefault(w, len(names)) for w in t), np.int64, len(t)))
            weights.append(np.sqrt(np.fromiter(t.values(), float, len(t))))
        words = _Words(list(names), s)
        for epoch in range(s.epochs):
            # The first rounds find the telling words, the others tell them apart.
            score = words.scores(vectors @ layer) if s.telling and epoch > 1 else None
            for i in rng.permutation(len(ids)):
                part, weight = ids[i], weights[i]
                if score is not None and len(part) > s.telling:
                    part = part[np.argpartition(score[part], -s.telling)[-s.telling :]]
                rows, weight = words.bag(part, np.ones(len(part)) if s.telling else weight, s.rest)
                mean = weight @ vectors[rows]
                error = _softmax(mean @ layer + bias)
                error[labels[i]] -= 1
                back = layer @ error
                seen[rows] += weight**2 * (back @ back) / s.width
                vectors[rows] -= np.outer(s.rate * weight / np.sqrt(seen[rows]), back)
                step = np.outer(mean, error)
                seen_layer += step**2
                layer -= 0.1 * step / np.sqrt(seen_layer)
                bias -= 0.05 * error
        return cls(s, vectors @ layer, bias)

    def _learn(self, words: Sequence[str]) -> None:
        """Add the scores of words not met before."""
        rows, word = gram_rows(words, self.settings.grams, self.settings.rows)
        count = np.bincount(word, minlength=len(words))
        found = [np.bincount(word, self.table[rows, k], minlength=len(words)) / count for k in range(self.settings.classes)]
        self._number.update(zip(words, range(len(self._number), len(self._number) + len(words))))
        self._score = np.concatenate([self._score, np.column_stack(found)])

    def _sums(self, texts: Sequence[Counter]) -> np.ndarray:
        """One row per text with the score of each class."""
        if len(self._number) > self.KEPT_WORDS:
            self._number, self._score = {}, self._score[:0]
        # Texts share most of their words, so each distinct word is looked up once for all of them.
        place, distinct = pd.factorize(np.fromiter(chain.from_iterable(texts), object))
        new = [w for w in distinct if w not in self._number]
        for at in range(0, len(new), 10_000):  # in parts, as the n-grams take far more memory than the words
            self._learn(new[at : at + 10_000])
        number = np.fromiter(map(self._number.__getitem__, distinct), np.int64, len(distinct))
        out, end = np.zeros((len(texts), self.settings.classes)), 0
        for i, t in enumerate(texts):
            if not t:
                continue
            score = self._score[number[place[end : end + len(t)]]]
            end += len(t)
            weight = np.ones(len(t)) if self.settings.telling else np.sqrt(np.fromiter(t.values(), float, len(t)))
            if 0 < self.settings.telling < len(t):
                part = np.argpartition(score[:, 1] - score[:, 0], -self.settings.telling)[-self.settings.telling :]
                score, weight = score[part], weight[part]
            out[i] = weight @ score / (weight.sum() + self.settings.rest)
        return out + self.bias

    def probabilities(self, texts: Sequence[Counter]) -> np.ndarray:
        """One row per text with the probability of each class."""
        return _softmax(self._sums(texts) * self.scale + self.shift * np.arange(self.settings.classes))

    def calibrate(self, texts: Sequence[Counter], labels: Sequence[int]) -> None:
        """Scale and shift a model of two classes so that its probabilities fit texts kept back from training.

        Logistic regression of the labels on the score. A few made-up labels of
        either class on both sides keep it finite; without both classes nothing changes.
        """
        y = np.asarray(labels, float)
        if not 0 < y.sum() < len(y):
            return
        sums = self._sums(texts)
        x = np.column_stack([sums[:, 1] - sums[:, 0], np.ones(len(y))])
        target = np.where(y == 1, (y.sum() + 1) / (y.sum() + 2), 1 / (len(y) - y.sum() + 2))
        at = np.array([1.0, 0.0])
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
            slope = x.T @ (p - target) + 1e-3 * (at - [1, 0])
            at -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), slope)
        if np.isfinite(at).all() and at[0] > 0:
            self.scale, self.shift = at
