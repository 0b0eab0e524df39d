"""Risky event forecasts from the ping log: daily counts per state and probabilities per driver."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.core.frames import with_known
from milepost.core.joins import attach_global_stats
from milepost.core.scratch import checkpoint_df
from milepost.functions.dates import utc_date, utc_midnight
from milepost.functions.numeric import safe_divide
from milepost.functions.pings import is_risky
from milepost.models.features import assemble_features
from milepost.models.linear import LinearModel, predict_linear, with_model

CUTOFF = date(2014, 6, 16)
HISTORY_DAYS = 42
HORIZON_DAYS = 14

_WEEK = 7


def _days_since_cutoff(cutoff: date) -> Column:
    """Return the offset in days from the cutoff to a ping's UTC date (-1 is the day before)."""
    return F.datediff(utc_date(F.col("ts")), F.lit(cutoff))


def risky_event_forecast(
    pings: DataFrame,
    cutoff: date = CUTOFF,
    history_days: int = HISTORY_DAYS,
    horizon_days: int = HORIZON_DAYS,
    weekly_decay: float = 0.75,
) -> DataFrame:
    """Forecast daily risky events per state from the cutoff, with a flat baseline and actuals.

    The forecast is the state's weekly event rate times the fleet-wide share of events on that
    weekday, equivalent to a Poisson model with state and weekday effects. Each week of history gets
    ``weekly_decay`` times the weight of the following week, so the level tracks recent trends.
    """
    day, events = F.col("day"), F.col("events")
    daily_events = _count_daily_events(pings, cutoff, history_days, horizon_days)
    weighted_events = F.when(
        day < 0, events * F.pow(weekly_decay, F.floor((-1 - day) / _WEEK))
    )
    effective_weeks = (
        sum(weekly_decay ** (offset // _WEEK) for offset in range(history_days)) / _WEEK
    )
    weekday_totals = (
        F.sum(F.when(F.pmod(day, _WEEK) == i, weighted_events)) for i in range(_WEEK)
    )
    shares = daily_events.agg(
        F.array(
            *(safe_divide(n, F.sum(weighted_events)) for n in weekday_totals)
        ).alias("shares")
    )

    actual_counts = (
        F.sum(F.when(day == offset, events)) for offset in range(horizon_days)
    )
    state_stats = daily_events.groupBy("state").agg(
        (F.sum(weighted_events) / effective_weeks).alias("per_week"),
        (F.sum(F.when(day < 0, events)) / history_days).alias("baseline_events"),
        F.array(*actual_counts).alias("actual"),
    )
    return (
        attach_global_stats(with_known(state_stats, "per_week"), shares)
        .select("*", F.posexplode("actual").alias("day", "actual_events"))
        .select(
            "state",
            F.date_add(F.lit(cutoff), day).alias("event_date"),
            "actual_events",
            "baseline_events",
            (F.col("per_week") * F.col("shares")[day % _WEEK]).alias("forecast_events"),
        )
        .fillna(0, ["actual_events", "forecast_events"])
    )


def _count_daily_events(
    pings: DataFrame, cutoff: date, history_days: int, horizon_days: int
) -> DataFrame:
    """Count risky ``events`` per state and ``day`` with pings. The time filter is pushed down."""
    start, end = (
        utc_midnight(cutoff + timedelta(days)) for days in (-history_days, horizon_days)
    )
    return (
        with_known(pings, "state")
        .filter((F.col("ts") >= start) & (F.col("ts") < end))
        .groupBy("state", _days_since_cutoff(cutoff).alias("day"))
        .agg(F.count_if(is_risky()).alias("events"))
    )


def driver_risk_prediction(
    pings: DataFrame, cutoff: date = CUTOFF, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return each driver's probability of a risky event within the horizon, and the actual outcome.

    Uses logistic regression on risky event and ping rates over the full history before the cutoff.
    The model is trained on the same target one horizon earlier, so post-cutoff pings cannot leak in.
    """
    drivers = checkpoint_df(
        _aggregate_driver_activity(pings, cutoff, horizon_days).filter(
            F.col("first_day") < 0
        )
    )
    # Start the history at the 10th percentile of first-seen days, so one bad clock cannot skew it.
    [(history_days,)] = drivers.agg(
        F.zeroifnull(-F.percentile("first_day", 0.1))
    ).collect()

    def build_rate_features(period: str, period_days: float) -> list[Column]:
        horizon_scale = horizon_days / max(period_days, 1)
        return [
            F.log1p(F.col(f"{period}_{metric}") * horizon_scale)
            for metric in ("events", "pings")
        ]

    model = _fit_logistic(
        drivers.filter(F.col("first_day") < -horizon_days),
        build_rate_features("early", history_days - horizon_days),
        F.col("history_events") > F.col("early_events"),
    )
    log_odds = predict_linear(build_rate_features("history", history_days))
    return with_model(drivers, model).select(
        "driverid",
        F.col("history_events").alias("past_risky_events"),
        (F.col("future_events") > 0).alias("had_event"),
        (1 / (1 + F.exp(-log_odds))).alias("probability"),
    )


def _aggregate_driver_activity(
    pings: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Return each driver's first-seen day and their ping and event counts for each period."""
    day = F.col("day")
    periods = {
        "early": day < -horizon_days,
        "history": day < 0,
        "future": day.between(0, horizon_days - 1),
    }
    counts = (
        F.count_if(in_period & condition).alias(f"{period}_{metric}")
        for period, in_period in periods.items()
        for metric, condition in (("pings", F.lit(True)), ("events", is_risky()))
    )
    return (
        with_known(pings, "driverid", "ts")
        .withColumn("day", _days_since_cutoff(cutoff))
        .groupBy("driverid")
        .agg(F.min(day).alias("first_day"), *counts)
    )


def _fit_logistic(
    train: DataFrame, features: list[Column], label: Column
) -> LinearModel:
    """Fit a logistic regression on finely binned features, weighted by drivers per bin and label.

    The features are log counts, so the number of bins stays small regardless of the driver count.
    This keeps iterations cheap and the result independent of row order. A pseudocount of 0.5 per
    class at the origin keeps the fit well defined when a class is absent.
    """
    feature_names = [f"x{i}" for i in range(len(features))]
    binned_features = (
        F.round(feature, 1).alias(name)
        for feature, name in zip(features, feature_names)
    )
    bin_counts = train.groupBy(
        label.cast("double").alias("label"), *binned_features
    ).count()
    prior = train.sparkSession.range(2, numPartitions=1).select(
        F.col("id").cast("double"), *(F.lit(0.0) for _ in feature_names), F.lit(0.5)
    )
    weighted_bins = checkpoint_df(
        bin_counts.union(prior).repartition(1).sortWithinPartitions(*bin_counts.columns)
    )
    regression = LogisticRegression(weightCol="count", regParam=1e-3, family="binomial")
    model = regression.fit(assemble_features(weighted_bins, feature_names))
    return LinearModel(model.coefficients.toArray().tolist(), model.intercept)
