"""Forecast daily order counts per region over a horizon of several months."""

import math
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.measures import sum_columns
from starmart.operators.cleaning import fill_missing_values
from starmart.operators.orders import with_order_day
from starmart.runtime.workspace import materialize

DAYS_PER_YEAR = 365.25
# Sample weights in the regression decay by a factor of e over this many years.
DECAY_YEARS = 3


def _explode_date_range(start: date, end: date) -> Column:
    return F.expr(f"explode(sequence(DATE '{start}', DATE '{end}')) AS Day")


def _years_since(origin: date) -> Column:
    return F.expr(f"datediff(Day, DATE '{origin}')") / DAYS_PER_YEAR


def _regression_features(origin: date) -> list[Column]:
    """Build day-of-week indicators, two annual Fourier harmonics and a saturating trend.

    The trend levels off over decades. Weekday effects need only a few weeks of data, so their
    indicators are scaled up to reduce their regularization.
    """
    years = _years_since(origin)
    weekdays = [
        F.expr(f"5 * double(dayofweek(Day) = {weekday})") for weekday in range(1, 8)
    ]
    fourier_terms = [
        trig_fn(math.tau * k * years) for k in (1, 2) for trig_fn in (F.sin, F.cos)
    ]
    return [*weekdays, *fourier_terms, 10 * F.tanh(years / 10)]


def _forecast_daily_totals(
    history: DataFrame, history_start: date, start: date, end: date
) -> DataFrame:
    """Forecast total daily orders with a Poisson regression on weekday, seasonality and trend.

    Trains on every day since the first order. Older days are down-weighted, as are days with very
    few cumulative orders, so a placeholder date is not treated as a century of zero sales. Shorter
    histories get stronger regularization of seasonality and trend.
    """
    totals = history.groupBy("Day").agg(*sum_columns("Orders"))
    # The calendar has 73,414 days, so the timeline fits in a single partition.
    timeline = history.sparkSession.range(1, numPartitions=1).select(
        _explode_date_range(history_start, end)
    )
    cumulative, total = (
        F.sum("Orders").over(w) for w in (Window.orderBy("Day"), Window.orderBy())
    )
    weight = (
        F.exp(_years_since(start) / DECAY_YEARS) * F.tanh(20 * cumulative / total) ** 2
    )
    timeline = materialize(
        timeline.join(totals, "Day", "left").fillna(0).withColumn("Weight", weight),
        "daily-totals",
    )
    features = {
        f"Term{i}": feature for i, feature in enumerate(_regression_features(start))
    }
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    features_df = assembler.transform(timeline.withColumns(features))
    train_df = features_df.filter(f"Day < DATE '{start}'")
    effective_days, max_orders = train_df.agg(F.sum("Weight"), F.max("Orders")).first()
    # Scale labels: the solver starts near 0.1 on zero-order days and overshoots much larger labels.
    train_df = train_df.withColumn("label", F.col("Orders") / max_orders)
    estimator = GeneralizedLinearRegression(
        family="poisson",
        weightCol="Weight",
        regParam=(10 / effective_days) ** 2,
        tol=1e-3,
    )
    predictions = estimator.fit(train_df).transform(
        features_df.filter(f"Day >= DATE '{start}'")
    )
    return predictions.select("Day", (max_orders * F.col("prediction")).alias("Total"))


def forecast_orders(orders: DataFrame, start: date, end: date) -> DataFrame:
    """Forecast each region's orders from ``start`` to ``end``, alongside the actual ``Orders``.

    Trains only on orders before ``start``. The forecast is top-down, because seasonality shared by
    the regions is much easier to estimate from their total than from one small region. The total
    is then allocated by each region's recency-weighted share of orders.
    """
    daily = materialize(
        fill_missing_values(with_order_day(orders), "ShipRegion")
        .groupBy("ShipRegion", "Day")
        .agg(F.count("*").alias("Orders")),
        "daily-orders",
    )
    history = daily.filter(f"Day < DATE '{start}'")
    history = history.withColumn("Weight", F.col("Orders") * F.exp(_years_since(start)))
    history_start, total_weight = history.agg(F.min("Day"), F.sum("Weight")).first()

    grid = (
        history.groupBy("ShipRegion")
        .agg(*sum_columns("Weight"))
        .select("*", _explode_date_range(start, end))
    )
    if history_start is None:
        return grid.selectExpr("ShipRegion", "Day", "0L AS Orders", "0D AS Forecast")
    # Small enough to broadcast: one row per forecast day.
    totals = F.broadcast(_forecast_daily_totals(history, history_start, start, end))
    grid = grid.join(totals, "Day").withColumn(
        "Forecast", F.expr("Total * Weight") / total_weight
    )
    return (
        grid.join(daily, ["ShipRegion", "Day"], "left")
        .fillna(0, ["Orders"])
        .select("ShipRegion", "Day", "Orders", "Forecast")
    )
