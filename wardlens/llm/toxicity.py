"""Toxicity of documents by a subword-bag classifier.

Vectors of character n-grams and a softmax layer are trained together on a
bounded sample of labelled documents. A few words make a text toxic, wherever
they stand, so a text is judged by the mean of its most telling words; their
n-grams also recognise misspelt and inflected forms that the sample lacks.
Only the words of the text enter the score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm.samples import crc_fold, sample_words
from wardlens.llm.subwords import Settings, SubwordModel, text_words

#: Labelled documents of each class that the model is trained on.
SAMPLE_PER_CLASS = 2500
#: Documents from this score on are called toxic.
THRESHOLD = 0.7
MODEL = Settings(classes=2, telling=4, rest=1.0)
#: One in so many labelled documents is kept back to calibrate the score.
CALIBRATION_SHARE = 5
#: Documents scored together; bounds the memory of a task.
BATCH = 512


def train(docs: DataFrame, labels: DataFrame, settings: Settings = MODEL, per_class: int = SAMPLE_PER_CLASS) -> SubwordModel:
    """A model from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1).

    Without labelled documents the model scores every text 0.5.
    """
    texts = docs.select(F.col("doc_id").alias("id"), "text")
    known = labels.filter(F.col("toxic").isin(0, 1)).select(F.col("doc_id").alias("id"), F.col("toxic").alias("label"))
    sample = sample_words(texts, known, per_class)
    kept = range(0, len(sample), CALIBRATION_SHARE)
    learned = [i for i in range(len(sample)) if i not in kept]
    model = SubwordModel.fit((sample[i][1] for i in learned), [sample.labels[i] for i in learned], settings)
    model.calibrate([sample[i][1] for i in kept], [sample.labels[i] for i in kept])
    return model


def score(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """doc_id and score (0 to 1) of every row; null and empty texts get the score of no words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, BATCH):
                b = whole.slice(at, BATCH)
                p = model.probabilities([text_words(t.as_py()) for t in b.column(1)])[:, 1]
                yield pa.record_batch([b.column(0), pa.array(p)], names=["doc_id", "score"])

    slim = docs.select("doc_id", "text")
    return slim.mapInArrow(run, f"doc_id {slim.schema['doc_id'].dataType.simpleString()}, score double")


def toxicity_report(docs: DataFrame, labels: DataFrame, held_out: Column | None = None) -> DataFrame:
    """Score every document; learn only from labels of documents that are not held out.

    A third of the documents, by a checksum of the id, is held out by default
    for measuring. Columns: doc_id, held_out, score, predicted (1 from
    ``THRESHOLD`` on).
    """
    held = crc_fold("doc_id", 3) == 1 if held_out is None else held_out
    model = train(docs, labels.filter(~held))
    return score(docs, model).select(
        "doc_id", held.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier does not call toxic, with all their columns.

    The decision is taken row by row, in the same pass that reads the text.
    """
    model = train(docs, labels)

    @F.pandas_udf("boolean")
    def clean(texts: pd.Series) -> pd.Series:
        parts = [texts.iloc[at : at + BATCH] for at in range(0, len(texts), BATCH)]
        scores = [model.probabilities([text_words(t) for t in part])[:, 1] for part in parts]
        return pd.Series(np.concatenate([*scores, np.zeros(0)]) < THRESHOLD)

    return docs.filter(clean("text"))
