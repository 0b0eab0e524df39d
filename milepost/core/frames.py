"""General-purpose DataFrame helpers."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

IS_TOTAL = "is_total"


def with_known(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, allows predicate pushdown."""
    return df.filter(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimiser recognises as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column whose expensive expression is evaluated only once per row.

    Spark inlines a regular column's expression into every filter that references it. Wrapping
    the expression in a generator prevents this.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that is not already in ``df`` (case-insensitive)."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    """Replace a struct column with its fields, overwriting columns of the same name."""
    fields = df.schema[struct_col].dataType.names
    return df.withColumns({field: F.col(struct_col)[field] for field in fields}).drop(
        struct_col
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All inputs must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def aggregate_with_grand_total(
    df: DataFrame, key: str, *agg_exprs: Column
) -> DataFrame:
    """Aggregate by ``key`` and add a grand total row, even if the input is empty.

    The total row has ``is_total`` set to true and a null key. ``rollup`` omits it for empty input,
    so an aggregate over zero rows is the fallback. Each aggregate must be 0 or null on zero rows.
    """
    rollup_df = df.rollup(key).agg((F.grouping(key) == 1).alias(IS_TOTAL), *agg_exprs)
    empty_agg_df = df.limit(0).agg(*agg_exprs)
    fallback_total_df = empty_agg_df.withColumn(IS_TOTAL, F.lit(True))
    return (
        rollup_df.unionByName(fallback_total_df, allowMissingColumns=True)
        .groupBy(IS_TOTAL, key)
        .agg(*(F.max(column).alias(column) for column in empty_agg_df.columns))
    )


def aggregate_with_all_row(df: DataFrame, key: str, *agg_exprs: Column) -> DataFrame:
    """Aggregate by ``key`` and add a grand total row labelled ``ALL``, even for empty input."""
    label = F.when(F.col(IS_TOTAL), "ALL").otherwise(F.col(key))
    return (
        aggregate_with_grand_total(df, key, *agg_exprs)
        .withColumn(key, label)
        .drop(IS_TOTAL)
    )
