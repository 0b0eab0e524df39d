"""Feature scaling and vector assembly for MLlib."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Scaling:
    """Per-column means and population standard deviations, with the row count they are based on."""

    rows: int
    mean: dict[str, float]
    deviation: dict[str, float]

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> "Scaling":
        """Compute scaling statistics for the given columns."""
        moments = (
            F.array(*map(agg_func, columns)) for agg_func in (F.avg, F.stddev_pop)
        )
        [(row_count, means, stddevs)] = df.agg(F.count("*"), *moments).collect()
        return cls(row_count, dict(zip(columns, means)), dict(zip(columns, stddevs)))

    def standardise(self, df: DataFrame, prefix: str = "") -> DataFrame:
        """Add each column's z-score as ``prefix + name``. Constant columns get a z-score of 0."""
        z_scores = {
            prefix
            + name: (F.col(name) - self.mean[name]) / stddev if stddev else F.lit(0.0)
            for name, stddev in self.deviation.items()
        }
        return df.withColumns(z_scores)


def assemble_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assemble the given columns into a ``features`` vector column."""
    return VectorAssembler(inputCols=list(columns), outputCol="features").transform(df)
