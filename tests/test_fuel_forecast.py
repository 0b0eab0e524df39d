"""Test MPG forecasts against a NumPy reference implementation that uses a different solver."""

from itertools import product

import numpy as np
import pandas as pd
import pytest

from milepost.models import fuel_forecast
from milepost.models.elastic_net import ElasticNet
from milepost.models.fuel_forecast import FEATURES, FleetForecast
from milepost.models.linear import LinearModel, with_model
from milepost.operators import usage
from milepost.plans import predictions
from milepost.plans.definitions import load_query_sql
from tests.compare import column, rows, run_sql
from tests.made_up_fleet import create_dataset_df, create_df, make_roster_row

FORECAST_MONTHS = [f"2013-{month:02}" for month in range(7, 13)]


def close_to(expected):
    return pytest.approx(list(expected), abs=1e-5)


class ReferenceElasticNet:
    """Elastic net regression fitted by proximal gradient descent."""

    def __init__(self, train_pdf: pd.DataFrame):
        x = train_pdf[list(FEATURES)].to_numpy(float)
        y = train_pdf.fleet_mpg.to_numpy()
        self.level, self.centre = y.mean(), x.mean(axis=0)
        self.scale = np.where(np.ptp(x, axis=0) > 0, x.std(axis=0), np.inf)
        z = (x - self.centre) / self.scale
        l2_penalty = 0.05 / y.std()
        step_size = 1 / (len(FEATURES) + l2_penalty)
        self.weights = np.zeros(len(FEATURES))
        for _ in range(5000):
            gradient = (
                z.T @ (z @ self.weights - (y - self.level)) / len(y)
                + l2_penalty * self.weights
            )
            updated_weights = self.weights - step_size * gradient
            self.weights = np.sign(updated_weights) * np.maximum(
                np.abs(updated_weights) - step_size * 0.05, 0
            )

    def predict(self, inputs) -> np.ndarray:
        return (
            self.level
            + (np.asarray(inputs, float) - self.centre) / self.scale @ self.weights
        )

    def forecast(self, features: pd.DataFrame) -> list[float]:
        origin = features.set_index("year_month").loc["2013-06"]
        mpg = [origin.fleet_mpg, origin.mpg_lag1, origin.mpg_lag2]
        for month in range(7, 13):
            covariates = origin.total_miles, origin.total_gas, month, (month + 2) // 3
            mpg.insert(0, self.predict([*mpg[:3], *covariates, origin.active_drivers]))
        return mpg[:6][::-1]


def lag_features(folder: str, trucks_sql: str = "FROM main.trucks") -> pd.DataFrame:
    sql = f"WITH trucks AS ({trucks_sql}) FROM ({load_query_sql('lag_features')}) ORDER BY year_month"
    return run_sql(sql, folder).to_pandas()


@pytest.fixture(scope="module", params=["medium_fleet", "awkward_fleet"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def features(folder) -> pd.DataFrame:
    return lag_features(folder)


@pytest.fixture(scope="module")
def model(features) -> ReferenceElasticNet:
    return ReferenceElasticNet(features[features.split == "train"])


def compute_residuals(
    model: ReferenceElasticNet, monthly_pdf: pd.DataFrame
) -> np.ndarray:
    return monthly_pdf.fleet_mpg.to_numpy() - model.predict(monthly_pdf[list(FEATURES)])


def test_fit_matches_reference(spark, folder, features, model):
    fit_pdf = predictions.mpg_model_fit(spark, folder).toPandas()
    train_pdf = features[features.split == "train"]
    mse = np.mean(compute_residuals(model, train_pdf) ** 2)
    assert model.weights.any()
    assert tuple(fit_pdf.feature) == FEATURES
    assert list(fit_pdf.weight) == close_to(model.weights)
    assert list(fit_pdf.coefficient) == close_to(model.weights / model.scale)
    assert list(fit_pdf.loc[0, ["intercept", "train_rmse", "train_r2"]]) == close_to(
        [
            model.predict(np.zeros(len(FEATURES))),
            np.sqrt(mse),
            1 - mse / np.var(train_pdf.fleet_mpg),
        ]
    )


def test_holdout_predictions_and_metrics_match_reference(
    spark, folder, features, model
):
    test_pdf = features[features.split == "test"]
    residuals = compute_residuals(model, test_pdf)
    holdout_pdf = predictions.predict_holdout(spark, folder).toPandas()
    assert list(holdout_pdf.year_month) == list(test_pdf.year_month)
    assert list(holdout_pdf.error) == close_to(residuals)
    assert list(holdout_pdf.error) == list(
        holdout_pdf.fleet_mpg - holdout_pdf.predicted_mpg
    )

    *metrics, rating = predictions.regression_metrics(spark, folder).first()
    r2 = 1 - np.mean(residuals**2) / np.var(test_pdf.fleet_mpg)
    assert metrics == close_to(
        [6, np.sqrt(np.mean(residuals**2)), r2, np.mean(np.abs(residuals))]
    )
    assert rating == ("Good" if r2 > 0.7 else "Needs Improvement")


def test_forecast_and_outlook_match_reference(spark, folder, features, model):
    forecast_pdf = predictions.fuel_forecast(spark, folder).toPandas()
    assert list(forecast_pdf.year_month) == FORECAST_MONTHS
    assert list(forecast_pdf.forecasted_mpg) == close_to(model.forecast(features))

    *averages, outlook = predictions.forecast_outlook(spark, folder).first()
    avg_forecast_mpg = forecast_pdf.forecasted_mpg.mean()
    avg_recent_mpg = features.fleet_mpg[-6:].mean()
    assert averages == close_to([avg_forecast_mpg, avg_recent_mpg])
    assert outlook == (
        "Improving" if avg_forecast_mpg > avg_recent_mpg else "Declining"
    )


def test_forecast_vs_actual_uses_valid_readings(spark, folder):
    sql = f"""
        SELECT strftime(read_on, '%Y-%m') AS year_month, count(*) AS n, sum(miles) / sum(gas) AS mpg
        FROM ({load_query_sql("validate_readings")}) WHERE status = 'ok' GROUP BY ALL
    """
    observed_pdf = (
        run_sql(sql, folder)
        .to_pandas()
        .set_index("year_month")
        .reindex(FORECAST_MONTHS)
    )
    result_pdf = (
        predictions.forecast_vs_actual(spark, folder).orderBy("year_month").toPandas()
    )
    assert list(result_pdf.readings) == list(observed_pdf.n.fillna(0))
    np.testing.assert_allclose(result_pdf.actual_mpg, observed_pdf.mpg)
    np.testing.assert_allclose(
        result_pdf.error, result_pdf.actual_mpg - result_pdf.forecasted_mpg
    )


def test_backtest_fits_each_quarter_on_earlier_months_only(spark, folder, features):
    quarters = pd.PeriodIndex(features.year_month, freq="Q")
    expected = []
    for quarter in quarters.unique():
        train_pdf = features[quarters < quarter]
        test_pdf = features[quarters == quarter]
        if len(train_pdf) >= 12:
            predicted = ReferenceElasticNet(train_pdf).predict(test_pdf[list(FEATURES)])
            expected.append(
                test_pdf.assign(train_months=len(train_pdf), predicted_mpg=predicted)
            )
    result_pdf = (
        predictions.quarterly_retrain_backtest(spark, folder)
        .orderBy("year_month")
        .toPandas()
    )
    expected = pd.concat(expected, ignore_index=True).rename(
        columns={"mpg_lag1": "naive_mpg"}
    )
    pd.testing.assert_frame_equal(
        result_pdf, expected[result_pdf.columns], atol=1e-6, rtol=0
    )


def test_each_truck_model_is_forecast_independently(spark, folder):
    expected = []
    truck_models = run_sql(
        "SELECT DISTINCT model FROM trucks WHERE model NOT NULL ORDER BY 1", folder
    )
    for truck_model in truck_models["model"].to_pylist():
        group_pdf = lag_features(
            folder, f"FROM main.trucks WHERE model = '{truck_model}'"
        )
        train_pdf = group_pdf[group_pdf.split == "train"]
        if len(train_pdf) >= 12 and "2013-06" in set(group_pdf.year_month):
            forecasts = zip(
                FORECAST_MONTHS, ReferenceElasticNet(train_pdf).forecast(group_pdf)
            )
            expected += [
                (truck_model, month, mpg, group_pdf.total_miles.iloc[-1] / mpg)
                for month, mpg in forecasts
            ]
    result_pdf = (
        predictions.model_fuel_budget(spark, folder)
        .orderBy("model", "year_month")
        .toPandas()
    )
    pd.testing.assert_frame_equal(
        result_pdf, pd.DataFrame(expected, columns=result_pdf.columns), rtol=1e-6
    )


@pytest.mark.parametrize(
    ("weights", "intercept", "expected"),
    [
        ({"mpg_lag1": 0.5}, 1.0, [3.0, 2.5, 2.25]),
        ({"mpg_lag3": 1.0}, 0.0, [6.0, 5.0, 4.0]),
        ({"month_num": 1.0, "quarter_num": 10.0}, 0.0, [52.0, 11.0, 12.0]),
    ],
)
def test_recursive_forecast_updates_lag_and_calendar_features(
    spark, weights, intercept, expected
):
    origin_df = create_df(
        spark,
        "year_month string, fleet_mpg double, mpg_lag1 double, mpg_lag2 double,"
        " total_miles bigint, total_gas bigint, active_drivers bigint",
        ("2020-11", 4.0, 5.0, 6.0, 400, 100, 2),
    )
    model = LinearModel([weights.get(name, 0.0) for name in FEATURES], intercept)
    forecast_df = fuel_forecast.recursive_forecast(
        with_model(origin_df, model), horizon=3
    )
    assert rows(forecast_df) == list(zip(["2020-12", "2021-01", "2021-02"], expected))


@pytest.mark.parametrize(
    "label", [lambda n: 6.1, lambda n: 5 + n / 7], ids=["flat", "rising"]
)
def test_fit_matches_fit_per_group_on_constant_and_large_features(spark, label):
    train_rows = [("g", 0.1, 1e15 + n * n, float(n % 4), label(n)) for n in range(20)]
    train_df = create_df(
        spark,
        "key string, flat double, huge double, cycle double, y double",
        *train_rows,
    )
    feature_cols = ["flat", "huge", "cycle"]
    global_model = ElasticNet().fit(train_df, feature_cols, "y")
    [group_coefficients] = column(
        ElasticNet().fit_per_group(train_df, "key", feature_cols, "y"), "coefficients"
    )
    assert global_model.coefficients == pytest.approx(group_coefficients, abs=1e-7)
    assert global_model.coefficients[0] == group_coefficients[0] == 0


@pytest.mark.parametrize("miles", [99_999_999, 2_000_000_000])
def test_weights_are_optimal_with_extreme_outlier(spark, small_fleet, miles):
    roster_rows = run_sql("FROM trucks", small_fleet).to_pylist()
    next(row for row in roster_rows if (row["mar11_gas"] or 0) > 0)[
        "mar11_miles"
    ] = miles
    result = FleetForecast.fit(
        usage.trucks_time_series(create_dataset_df(spark, "trucks", roster_rows))
    )
    train_pdf = (
        fuel_forecast.lag_features(result.monthly)
        .where("year_month < '2013'")
        .toPandas()
    )
    x = train_pdf[list(FEATURES)].to_numpy(float)
    y = train_pdf.fleet_mpg.to_numpy()
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    gram = z.T @ z / len(y) + 0.05 / y.std() * np.eye(8)
    target_cov = z.T @ (y - y.mean()) / len(y)

    def solve_stationary_point(signs: np.ndarray) -> np.ndarray:
        active, weights = signs != 0, np.zeros(8)
        weights[active] = np.linalg.solve(
            gram[active][:, active], (target_cov - 0.05 * signs)[active]
        )
        return weights

    candidates = map(
        solve_stationary_point, np.array(list(product([-1, 0, 1], repeat=8)))
    )
    optimal_weights = min(
        candidates,
        key=lambda w: w @ gram @ w / 2 - target_cov @ w + 0.05 * np.abs(w).sum(),
    )
    assert column(result.fit_report(), "weight") == pytest.approx(
        list(optimal_weights), abs=1e-4
    )


@pytest.mark.parametrize(
    "months", [range(53), range(45, 54)], ids=["no origin", "no training"]
)
def test_insufficient_history_returns_empty_forecast(spark, months):
    monthly_usage = [
        (500 + month, 100) if month in months else (0, 0) for month in range(54)
    ]
    trucks_df = create_dataset_df(
        spark,
        "trucks",
        [make_roster_row(driverid, *monthly_usage) for driverid in "AB"],
    )
    result = FleetForecast.fit(usage.trucks_time_series(trucks_df))
    assert result.forecast().dtypes == [
        ("year_month", "string"),
        ("forecasted_mpg", "double"),
    ]
    assert result.forecast().isEmpty()
    assert rows(result.outlook(), "avg_forecast_mpg", "outlook") == [(None, None)]
