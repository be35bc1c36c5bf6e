"""Bounded samples of labelled texts, for classifiers that are trained on the driver."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens.llm.subwords import text_words

#: Leading bits of the hash by which a label's rows are cut into parts.
PART_BITS = 12


def crc_fold(id_col: str, folds: int):
    """Fold of a row: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def chosen_rows(labels: DataFrame, per_class: int) -> DataFrame:
    """id and label of the first ``per_class`` rows of each label, in the order of a hash of the id.

    The order is cut into parts. Their sizes tell how many rows precede each
    part, so only the parts needed are sorted, and no task sorts a whole label.
    """
    key = F.xxhash64("id", F.lit(3))
    rows = labels.dropna(subset=["id", "label"]).select("id", "label", key.alias("key"), F.shiftright(key, 64 - PART_BITS).alias("part"))
    earlier = Window.partitionBy("label").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("label", "part").count().withColumn("before", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
    needed = F.broadcast(parts.filter(F.col("before") < per_class).select("label", "part", "before"))
    within = Window.partitionBy("label", "part").orderBy("key", "id")
    ranked = rows.join(needed, ["label", "part"]).withColumn("n", F.col("before") + F.row_number().over(within))
    return ranked.filter(F.col("n") <= per_class).select("id", "label")


class WordSample(Sequence):
    """Labels with the counts of all words of their texts, in the order of the ids.

    The counts stay in Arrow arrays, a fraction of the size of as many dicts; an
    entry becomes a Counter when it is asked for.
    """

    def __init__(self, rows: pa.Table):
        """``rows`` has id, label, words and n, a row for each text."""
        rows = rows.sort_by("id").combine_chunks()
        self.labels = rows["label"].to_pylist()
        self._words, self._n = rows["words"], rows["n"]

    def __len__(self) -> int:
        return len(self.labels)

    def __getitem__(self, i: int) -> tuple[object, Counter]:
        return self.labels[i], Counter(dict(zip(self._words[i].as_py(), self._n[i].as_py())))

    def __eq__(self, other: object) -> bool:
        return isinstance(other, Sequence) and list(self) == list(other)


def sample_words(docs: DataFrame, labels: DataFrame, per_class: int) -> WordSample:
    """Labels with the counts of all words of their texts, at most ``per_class`` texts of each label.

    ``docs`` has id and text, ``labels`` has id and label. The rows are chosen
    by a hash of the id, so reruns agree; null labels and ids take no part. Only
    the chosen ids are broadcast. The sample arrives in one job, however many
    partitions it lies in.
    """
    chosen = chosen_rows(labels, per_class)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            bags = [text_words(t) for t in b["text"]]
            yield pd.DataFrame(
                {"id": b["id"], "label": b["label"], "words": [list(x) for x in bags], "n": [list(x.values()) for x in bags]}
            )

    kinds = {f.name: f.dataType.simpleString() for f in labels.schema}
    schema = f"id {kinds['id']}, label {kinds['label']}, words array<string>, n array<int>"
    rows = docs.select("id", "text").join(F.broadcast(chosen), "id").mapInPandas(count, schema)
    return WordSample(rows.dropDuplicates(["id"]).toArrow())
