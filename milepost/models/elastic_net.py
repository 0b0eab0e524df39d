"""Elastic-net regression (Zou and Hastie, 2005): a single MLlib model, or one model per group."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.models.features import Scaling, assemble_features
from milepost.models.linear import LinearModel

_TOLERANCE = 1e-12


@dataclass(frozen=True)
class ElasticNet:
    """Least squares on standardised features, with combined L1 and L2 regularisation."""

    strength: float = 0.1
    l1_ratio: float = 0.5
    max_iter: int = 100

    def fit(
        self, train: DataFrame, features: Sequence[str], label: str
    ) -> LinearModel | None:
        """Fit one model, or return ``None`` for empty input. Constant features get coefficient 0."""
        scaling = Scaling.of(train, [*features, label])
        if not scaling.rows:
            return None
        nonconstant = [name for name in features if scaling.deviation[name]]
        coefs = dict.fromkeys(features, 0.0)
        if nonconstant and scaling.deviation[label]:
            regression = LinearRegression(
                labelCol="centred",
                regParam=self.strength,
                elasticNetParam=self.l1_ratio,
                maxIter=self.max_iter,
                tol=_TOLERANCE,
            )
            # Centre first: MLlib derives variances from raw squares, losing precision on large values.
            centred = train.withColumn("centred", F.col(label) - scaling.mean[label])
            standardised = scaling.standardise(centred)
            warm_start = regression.fit(
                assemble_features(standardised, nonconstant)
            ).coefficients
            cov = _compute_gram_matrix(standardised, [*nonconstant, "centred"])
            for name, weight in zip(
                nonconstant, self._solver()(cov, warm_start.toArray())
            ):
                coefs[name] = float(weight) / scaling.deviation[name]
        mean_offset = sum(coef * scaling.mean[name] for name, coef in coefs.items())
        return LinearModel(list(coefs.values()), scaling.mean[label] - mean_offset)

    def fit_per_group(
        self, train: DataFrame, by: str, features: Sequence[str], label: str
    ) -> DataFrame:
        """Fit a model per ``by`` value, returning ``train_rows``, ``coefficients`` and ``intercept``.

        MLlib would need a job per group. This fits all groups in parallel using MLlib's objective.
        Each group is fitted in a single task, so it must be small, such as a monthly series.
        """
        features, solve = list(features), self._solver()

        def fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
            x = pdf[features].to_numpy(float)
            y = pdf[label].to_numpy(float)
            scale = np.where(np.ptp(x, axis=0) > 0, x.std(axis=0), np.inf)
            z = (x - x.mean(axis=0)) / scale
            weights = np.zeros(len(features))
            if np.ptp(y) > 0:
                weights = solve(np.cov(z.T, y, bias=True), weights)
            coefs = weights / scale
            model_row = (
                pdf[by].iloc[0],
                len(pdf),
                coefs,
                y.mean() - coefs @ x.mean(axis=0),
            )
            return pd.DataFrame([model_row])

        key_field = f"{by} {train.schema[by].dataType.simpleString()}"
        schema = f"{key_field}, train_rows bigint, coefficients array<double>, intercept double"
        return (
            train.select(by, *features, label)
            .groupBy(by)
            .applyInPandas(fit_group, schema)
        )

    def _solver(self) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Return an active-set solver that takes a covariance matrix (label last) and initial weights.

        MLlib does not reach the optimum for nearly collinear features. This solves for the nonzero
        weights exactly, adding or removing one at a time until the optimality conditions hold.
        """
        l1 = self.strength * self.l1_ratio
        l2 = self.strength * (1 - self.l1_ratio)

        def solve(cov: np.ndarray, weights: np.ndarray) -> np.ndarray:
            label_std = np.sqrt(cov[-1, -1])
            cov_xy = cov[-1, :-1]
            signs = np.sign(weights)
            gram = cov[:-1, :-1] + l2 / label_std * np.eye(len(cov_xy))
            for _ in range(100 * len(cov_xy)):
                active = signs != 0
                candidate = np.zeros(len(cov_xy))
                candidate[active] = np.linalg.solve(
                    gram[active][:, active], (cov_xy - l1 * signs)[active]
                )
                if (sign_flips := np.flatnonzero(candidate * signs < 0)).size:
                    steps = weights[sign_flips] / (weights - candidate)[sign_flips]
                    weights = weights + steps.min() * (candidate - weights)
                    signs[sign_flips[steps.argmin()]] = 0
                    continue
                weights = candidate
                neg_grad = (cov_xy - gram @ candidate) * ~active
                if (
                    abs(neg_grad[max_idx := np.abs(neg_grad).argmax()])
                    <= l1 + _TOLERANCE * label_std
                ):
                    return weights
                signs[max_idx] = np.sign(neg_grad[max_idx])
            raise ArithmeticError("the elastic net did not converge")

        return solve


def _compute_gram_matrix(df: DataFrame, columns: Sequence[str]) -> np.ndarray:
    factors = df.select(
        *columns, F.posexplode(F.array(*columns)).alias("row", "factor")
    )
    means = factors.groupBy("row").agg(
        *(F.avg(F.col("factor") * F.col(name)) for name in columns)
    )
    return np.array(sorted(means.collect()))[:, 1:]
