"""Tests for ML models with no exact expected output: holdout accuracy, leakage and determinism."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from milepost import Fleet
from milepost.models import driver_mpg, event_forecast, segments
from milepost.operators import usage
from milepost.plans import predictions
from milepost.plans.definitions import list_sql_queries, load_query_sql
from milepost.plans.index import QUERIES
from tests.compare import assert_matches_sql, assert_same_rows, rows

PINGS_SUBQUERY = f"({load_query_sql('utc_pings')})"

# Reference SQL for each result, excluding the last column, which holds the model output.
FEATURE_QUERIES = {
    "driver_mpg_prediction": f"""
        SELECT driverid, year_month, mpg, lag(mpg) OVER earlier AS previous_mpg
        FROM ({load_query_sql("driver_months")})
        WINDOW earlier AS (PARTITION BY driverid ORDER BY elapsed)
        QUALIFY year_month LIKE '2013%' AND row_number() OVER earlier > 3
    """,
    "risky_event_forecast": f"""
        WITH days AS (
          SELECT state, DATE '2014-06-16' + unnest(range(14))::INT AS event_date,
                 count(*) FILTER (event_ind = 1) / 42 AS baseline_events
          FROM {PINGS_SUBQUERY} WHERE ts::DATE BETWEEN '2014-05-05' AND '2014-06-15' AND state NOT NULL
          GROUP BY state)
        SELECT days.state, event_date, count(seq) AS actual_events, baseline_events
        FROM days LEFT JOIN {PINGS_SUBQUERY} p
          ON p.state = days.state AND ts::DATE = event_date AND event_ind = 1
        GROUP BY ALL
    """,
    "driver_risk_prediction": f"""
        SELECT driverid, count(*) FILTER (event_ind = 1 AND ts < '2014-06-16') AS past_risky_events,
               count(*) FILTER (event_ind = 1 AND ts >= '2014-06-16' AND ts < '2014-06-30') > 0
                 AS had_event
        FROM {PINGS_SUBQUERY} WHERE driverid NOT NULL GROUP BY driverid HAVING min(ts) < '2014-06-16'
    """,
    "driver_segments": f"""
        SELECT driverid, count(*) FILTER (event_ind = 1) / count(*) AS risk_rate,
               count(*) FILTER (idling_ind = 1) / count(*) AS idling_rate,
               avg(velocity) AS avg_velocity, avg_mpg
        FROM geolocation JOIN ({load_query_sql("driver_mpg")}) USING (driverid)
        WHERE avg_mpg NOT NULL GROUP BY driverid, avg_mpg HAVING count(velocity) > 0
    """,
}


@pytest.mark.parametrize("name", FEATURE_QUERIES)
def test_features_and_predictions_on_edge_case_data(
    strained_spark, awkward_fleet, name
):
    result = QUERIES[name](strained_spark, awkward_fleet)
    *feature_columns, prediction_column = result.columns
    assert_matches_sql(
        result.select(*feature_columns), FEATURE_QUERIES[name], awkward_fleet
    )
    values = result.toPandas()[prediction_column]
    assert len(values) and np.isfinite(values).all() and (values >= 0).all()


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in list_sql_queries()]
)
def test_queries_handle_empty_tables(spark, empty_fleet, name):
    expected_rows = {
        "regression_metrics": [(0, None, None, None, "Needs Improvement")],
        "forecast_outlook": [(None, None, None)],
        "active_drivers_approx": [("fleet", None, None, 0, 0)],
    }
    assert rows(QUERIES[name](spark, empty_fleet)) == expected_rows.get(name, [])


def test_driver_mpg_beats_previous_month_baseline(spark, medium_fleet):
    result = predictions.driver_mpg_prediction(spark, medium_fleet).toPandas()
    error = result.predicted_mpg - result.mpg
    baseline_error = result.previous_mpg - result.mpg
    assert error.abs().mean() < 0.85 * baseline_error.abs().mean()


def test_driver_mpg_has_no_data_leakage_and_ignores_row_order(spark, small_fleet):
    def predict_through_march(trucks):
        predicted = driver_mpg.driver_mpg_prediction(usage.driver_histories(trucks))
        return rows(predicted.where("year_month <= '2013-03'").drop("mpg"))

    trucks = Fleet.from_folder(spark, small_fleet).trucks
    modified = trucks.withColumns(
        {name: F.col(name) * 2 for name in ("mar13_miles", "may13_gas")}
    )
    assert sorted(predict_through_march(modified.repartition(5))) == sorted(
        predict_through_march(trucks)
    )


def test_event_forecast_beats_constant_baseline(spark, large_fleet):
    result = predictions.risky_event_forecast(spark, large_fleet).toPandas()
    error = np.linalg.norm(result.forecast_events - result.actual_events)
    assert error < 0.8 * np.linalg.norm(result.baseline_events - result.actual_events)


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].mean() - (positives + 1) / 2) / (
        len(labels) - positives
    )


def test_event_probabilities_are_calibrated_and_rank_drivers_well(spark, large_fleet):
    result = predictions.driver_risk_prediction(spark, large_fleet).toPandas()
    assert result.probability.between(0, 1).all()
    assert result.probability.mean() == pytest.approx(result.had_event.mean(), abs=0.06)
    baseline_auc = area_under_curve(result.past_risky_events, result.had_event)
    assert area_under_curve(result.probability, result.had_event) > baseline_auc - 0.01


def test_event_probabilities_use_full_ping_history(spark):
    rng = np.random.default_rng(1)
    num_drivers = 4000
    days = np.arange(-24 * 7, 14)
    is_risky = rng.random((num_drivers, len(days))) < rng.gamma(
        1.5, 0.02, (num_drivers, 1)
    )
    pings = pd.DataFrame(
        {
            "driverid": np.repeat(np.arange(num_drivers), len(days)),
            "ts": pd.Timestamp("2014-06-16", tz="UTC")
            + pd.to_timedelta(np.tile(days, num_drivers), "D"),
            "event_ind": is_risky.ravel().astype(int),
        }
    )
    pings.loc[0, "ts"] = pd.Timestamp(0, tz="UTC")
    result = event_forecast.driver_risk_prediction(
        spark.createDataFrame(pa.table(pings))
    ).toPandas()
    assert result.probability.mean() == pytest.approx(result.had_event.mean(), abs=0.03)
    baseline_auc = area_under_curve(result.past_risky_events, result.had_event)
    assert area_under_curve(result.probability, result.had_event) > baseline_auc - 0.01


@pytest.mark.parametrize(
    ("model", "outcome"),
    [
        (event_forecast.risky_event_forecast, "actual_events"),
        (event_forecast.driver_risk_prediction, "had_event"),
    ],
)
def test_event_models_ignore_pings_at_or_after_cutoff(
    spark, medium_fleet, model, outcome
):
    pings = Fleet.from_folder(spark, medium_fleet).pings
    training_pings = pings.where(F.col("ts") < event_forecast.CUTOFF).repartition(5)
    assert_same_rows(
        rows(model(training_pings).drop(outcome)), rows(model(pings).drop(outcome))
    )


@pytest.mark.parametrize("folder", ["medium_fleet", "large_fleet"])
def test_segments_are_compact(spark, request, folder):
    result = predictions.driver_segments(
        spark, request.getfixturevalue(folder)
    ).toPandas()
    features = result[list(segments.STYLE_FEATURES)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(result.segment).mean()
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (distances.argmin(axis=1) == result.segment).mean() >= 0.95
    assert (
        distances[result.index, result.segment].sum()
        <= 0.7 * (scaled**2).to_numpy().sum()
    )


def test_segments_do_not_depend_on_partitioning(spark, strained_spark, medium_fleet):
    first, second = (
        sorted(
            rows(
                predictions.driver_segments(session, medium_fleet),
                "driverid",
                "segment",
            )
        )
        for session in (spark, strained_spark)
    )
    assert first == second
