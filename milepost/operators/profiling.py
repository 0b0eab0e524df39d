"""Data profiling: table sizes, event labels and referential integrity of driver IDs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.core.frames import union_all, with_known
from milepost.functions.aggregates import total
from milepost.functions.pings import is_risky
from milepost.functions.status import first_matching_label


def _compute_table_metrics(
    name: str, df: DataFrame, *extra_metrics: Column
) -> DataFrame:
    return df.agg(
        F.lit(name).alias("table_name"),
        F.count("*").alias("row_count"),
        F.lit(len(df.columns)).alias("column_count"),
        *extra_metrics,
    )


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row and column counts of each table."""
    return union_all(_compute_table_metrics(name, df) for name, df in tables.items())


def table_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count each table's rows, columns, distinct drivers and rows per driver (rounded down)."""
    driver_count = F.countDistinct("driverid")
    rows_per_driver = F.when(
        driver_count > 0, F.call_function("div", F.count("*"), driver_count)
    )
    metrics = driver_count.alias("distinct_drivers"), rows_per_driver.alias(
        "rows_per_driver"
    )
    return union_all(
        _compute_table_metrics(name, df, *metrics) for name, df in tables.items()
    )


def table_contents(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, columns, null or empty cells and text characters to reconcile table copies."""
    return union_all(_compute_content_metrics(name, df) for name, df in tables.items())


def _compute_content_metrics(name: str, df: DataFrame) -> DataFrame:
    string_cols = [
        f"`{column}`" for column, data_type in df.dtypes if data_type == "string"
    ]
    missing_exprs = [f"int(`{column}` IS NULL)" for column in df.columns]
    missing_exprs += [f"int({column} <=> '')" for column in string_cols]
    length_exprs = [f"coalesce(length({column}), 0)" for column in string_cols]
    return _compute_table_metrics(
        name,
        df,
        total(F.expr(_build_balanced_sum_sql(missing_exprs))).alias("missing_cells"),
        total(F.expr(_build_balanced_sum_sql(length_exprs))).alias("text_chars"),
    )


def _build_balanced_sum_sql(terms: Sequence[str]) -> str:
    """Build a SQL sum as a balanced tree, since a chain is slow to analyze on wide tables."""
    if len(terms) <= 2:
        return " + ".join(terms) or "0"
    mid = len(terms) // 2
    return f"({_build_balanced_sum_sql(terms[:mid])}) + ({_build_balanced_sum_sql(terms[mid:])})"


def table_preview(df: DataFrame, n: int = 3, order_by: Sequence[str] = ()) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, or ``n`` arbitrary rows if it is empty."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def preview_cells(tables: Mapping[str, DataFrame], n: int = 3) -> DataFrame:
    """Return one row per cell of each table's preview, with the value as an untruncated string."""
    return union_all(
        _explode_cells(name, table_preview(df, n)) for name, df in tables.items()
    )


def _explode_cells(name: str, preview: DataFrame) -> DataFrame:
    utc_template = (
        "TIMESTAMP_NTZ '1970-01-01' + INTERVAL 1 MICROSECOND * unix_micros(`{}`)"
    )
    value_exprs = (
        (utc_template if dtype == "timestamp" else "`{}`").format(c)
        for c, dtype in preview.dtypes
    )
    string_array = F.expr(
        f"array({', '.join(f'string({expr})' for expr in value_exprs)})"
    )
    return (
        preview.agg(F.collect_list(string_array).alias("rows"))
        .select(F.posexplode("rows").alias("row", "cells"))
        .select("row", F.posexplode("cells").alias("column", "cell_value"))
        .select(
            F.lit(name).alias("table_name"),
            (F.col("row") + 1).alias("row_no"),
            (F.col("column") + 1).alias("column_no"),
            F.get(F.lit(preview.columns), "column").alias("column_name"),
            "cell_value",
        )
    )


def event_types(pings: DataFrame) -> DataFrame:
    """Count pings per event label, split by ``event_ind`` into risky, safe and unclear."""
    total_count = F.count("*")
    risky_count = F.count_if(is_risky())
    safe_count = F.count_if(F.col("event_ind") == 0)
    return pings.groupBy("event").agg(
        total_count.alias("pings"),
        risky_count.alias("risky_pings"),
        safe_count.alias("safe_pings"),
        (total_count - risky_count - safe_count).alias("unclear_pings"),
    )


def driver_key_audit(
    trucks: DataFrame, readings: DataFrame, pings: DataFrame
) -> DataFrame:
    """Count each driver's rows in the three raw tables and flag join key and model problems."""
    sources = {
        "roster_rows": trucks,
        "reading_rows": readings,
        "ping_rows": pings.withColumn("model", F.lit(None).cast("string")),
    }
    unioned = union_all(
        df.select("driverid", "model", F.lit(name).alias("source"))
        for name, df in sources.items()
    )
    counts = (F.count_if(F.col("source") == name).alias(name) for name in sources)
    status = first_matching_label(
        not_on_roster=F.col("roster_rows") == 0,
        repeated=F.col("roster_rows") > 1,
        no_readings=F.col("reading_rows") == 0,
        no_pings=F.col("ping_rows") == 0,
        model_conflict=F.col("models") > 1,
    )
    return (
        with_known(unioned, "driverid")
        .groupBy("driverid")
        .agg(*counts, F.countDistinct("model").alias("models"))
        .withColumn("status", status)
    )
