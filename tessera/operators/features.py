"""Feature encoding: category dictionaries, presence vectors and assembled
feature columns, built on ``pyspark.ml`` transformers."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame


def fit_category_codes(df: DataFrame, columns: list[str], suffix: str = "_code") -> PipelineModel:
    """Per-column dictionaries: distinct values sorted ascending, a value's
    code is its 0-based position and an unseen value gets the dictionary
    size.  The output columns carry nominal metadata with arity size + 1, so
    tree learners treat them as categorical."""
    indexer = StringIndexer(inputCols=columns, outputCols=[c + suffix for c in columns],
                            stringOrderType="alphabetAsc", handleInvalid="keep")
    return PipelineModel(stages=[indexer.fit(df)])
