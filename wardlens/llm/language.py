"""Language of documents by averaged subword vectors with calibrated rejection.

Vectors of character n-grams and a softmax layer are trained together on a
bounded sample of documents of known language. A fifth of that sample is kept
back to calibrate the model: a temperature makes its probabilities match how
often it is right, and a threshold marks predictions that are too unsure.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm.samples import crc_fold, sample_words
from wardlens.llm.subwords import Settings, SubwordModel, text_words

#: Documents of each language that the model is trained on.
SAMPLE_PER_LANGUAGE = 600
#: The language given to texts without letters.
UNDETERMINED = "und"
#: Predictions are accepted from the least probability on at which so many of them are right.
ACCEPTED_RIGHT = 0.99
BATCH = 512


@dataclass
class LanguageModel:
    """A classifier over ``languages`` with its temperature and rejection threshold."""

    languages: list[str]
    model: SubwordModel | None
    temperature: float = 1.0
    threshold: float = 0.0

    def probabilities(self, texts: Sequence[Counter]) -> np.ndarray:
        """Calibrated probability of each language, one row per text."""
        return _tempered(self.model.probabilities(texts), self.temperature)

    def predict(self, texts: Sequence[str | None]) -> tuple[list[str], list[float], list[bool]]:
        """Language, probability and rejection of each text; texts without letters are undetermined."""
        words = [text_words(t) for t in texts]
        letters = [any(c.isalpha() for w in t for c in w) for t in words]
        if not self.languages:
            return [UNDETERMINED] * len(texts), [0.0] * len(texts), [True] * len(texts)
        p = self.probabilities(words)
        best, top = p.argmax(axis=1), p.max(axis=1)
        names = [self.languages[k] if ok else UNDETERMINED for k, ok in zip(best, letters)]
        scores = [float(x) if ok else 0.0 for x, ok in zip(top, letters)]
        return names, scores, [not ok or s < self.threshold for s, ok in zip(scores, letters)]


def _tempered(p: np.ndarray, temperature: float) -> np.ndarray:
    z = np.log(np.maximum(p, 1e-12)) / temperature
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _calibrate(model: LanguageModel, texts: Sequence[Counter], labels: Sequence[int]) -> None:
    """Choose the temperature by likelihood, then the threshold by the share of right predictions."""
    if not texts:
        return
    raw, y = model.model.probabilities(texts), np.array(labels)
    grid = np.geomspace(0.25, 8, 26)
    loss = [-np.log(np.maximum(_tempered(raw, t)[np.arange(len(y)), y], 1e-12)).mean() for t in grid]
    model.temperature = float(grid[int(np.argmin(loss))])
    p = _tempered(raw, model.temperature)
    top, right = p.max(axis=1), p.argmax(axis=1) == y
    order = np.argsort(-top)
    share = np.cumsum(right[order]) / np.arange(1, len(y) + 1)
    good = np.flatnonzero(share >= ACCEPTED_RIGHT)
    model.threshold = float(top[order][good[-1]]) if len(good) else 1.0


def train(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """A model from the text and the non-null lang of ``docs`` (doc_id, text, lang)."""
    rows = docs.select(F.col("doc_id").alias("id"), "text", F.col("lang").alias("label"))
    sample = sample_words(rows, rows.select("id", "label"), per_language)
    languages = sorted(set(sample.labels))
    if not languages:
        return LanguageModel([], None)
    number = {label: k for k, label in enumerate(languages)}
    labels = [number[label] for label in sample.labels]
    kept = range(0, len(sample), 5)
    learned = [i for i in range(len(sample)) if i not in kept]
    settings = Settings(classes=len(languages), grams=(1, 2, 3), rest=1.0, epochs=4)
    out = LanguageModel(languages, SubwordModel.fit((sample[i][1] for i in learned), [labels[i] for i in learned], settings))
    _calibrate(out, [sample[i][1] for i in kept], [labels[i] for i in kept])
    return out


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred, score and rejected of every row.

    Null texts and texts without a letter are ``und`` with score 0. A rejected
    prediction still names the likeliest language.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, BATCH):
                b = whole.slice(at, BATCH)
                found = model.predict([t.as_py() for t in b.column(1)])
                yield pa.record_batch([b.column(0), *map(pa.array, found)], names=["doc_id", "lang_pred", "score", "rejected"])

    slim = docs.select("doc_id", "text")
    kind = slim.schema["doc_id"].dataType.simpleString()
    return slim.mapInArrow(run, f"doc_id {kind}, lang_pred string, score double, rejected boolean")


def language_report(docs: DataFrame, held_out: Column | None = None) -> DataFrame:
    """Predict the language of every document; learn only from those that are not held out.

    A fifth of the documents, by a checksum of the id, is held out by default
    for measuring. Columns: doc_id, held_out, lang_pred, score, rejected.
    """
    held = crc_fold("doc_id", 5) == 0 if held_out is None else held_out
    found = identify(docs, train(docs.filter(~held)))
    return found.select("doc_id", held.alias("held_out"), "lang_pred", "score", "rejected")
