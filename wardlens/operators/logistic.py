"""Logistic regressions that are saved together with the steps that compute their features."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame


def train(rows: DataFrame, label: str, features: dict[str, str], path: str) -> None:
    """Fit ``label`` (0 or 1) on SQL expressions that are never null, and save the model to ``path``."""
    columns = ", ".join(f"double({e}) AS f_{name}" for name, e in features.items())
    steps = [
        SQLTransformer(statement=f"SELECT *, {columns} FROM __THIS__"),
        VectorAssembler(inputCols=[f"f_{name}" for name in features], outputCol="features"),
        LogisticRegression(labelCol=label, regParam=1e-4, maxIter=50),
    ]
    Pipeline(stages=steps).fit(rows).write().overwrite().save(path)


def score(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` with ``probability``, the chance that the label is 1, by the model saved in ``path``."""
    scored = PipelineModel.load(path).transform(rows)
    return scored.select(*rows.columns, vector_to_array("probability")[1].alias("probability"))
