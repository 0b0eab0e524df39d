"""Fitted linear models stored as columns, so predictions run as native Spark expressions."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model with coefficients in feature order, on the original feature scale."""

    coefficients: Sequence[float]
    intercept: float


def with_model(df: DataFrame, model: LinearModel | None) -> DataFrame:
    """Add ``coefficients`` and ``intercept`` columns. Return no rows if ``model`` is ``None``."""
    if model is None:
        return with_model(df.limit(0), LinearModel([0.0], 0.0))
    return df.withColumns(
        {
            "coefficients": F.lit(list(model.coefficients)),
            "intercept": F.lit(model.intercept),
        }
    )


def predict_linear(features: Sequence[Column]) -> Column:
    """Compute the linear prediction using each row's ``coefficients`` and ``intercept``."""
    terms = (F.get("coefficients", i) * feature for i, feature in enumerate(features))
    return reduce(operator.add, terms, F.col("intercept"))
