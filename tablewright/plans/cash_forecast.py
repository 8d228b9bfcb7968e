"""How much cash each machine will pay out on each of the next days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.text import digits_text, parse_timestamp_text
from tablewright.plans.atm import WITHDRAWAL_TYPE, load_valid_transactions
from tablewright.plans.calendar import DEFAULT_END, DEFAULT_START
from tablewright.sources.store import TableStore

#: Days to forecast, and as many before them to test the forecast on.
AHEAD = 30
#: Days that a forecast learns from: two years in whole weeks, as the mean of a month follows chance too much.
HISTORY = 728


def daily_payouts(valid: DataFrame, first: dt.date = DEFAULT_START, last: dt.date = DEFAULT_END) -> DataFrame:
    """Cash paid out per machine and date from ``first`` to ``last``: atm_id, date, amount."""
    paid = valid.filter((F.col("type_id") == WITHDRAWAL_TYPE) & F.col("atm_id").isNotNull())
    paid = paid.select("atm_id", F.to_date(parse_timestamp_text("start_time")).alias("date"), digits_text("amount").alias("amount"))
    return paid.filter(F.col("date").between(first, last)).groupBy("atm_id", "date").agg(F.sum("amount").alias("amount"))


def expected_payouts(daily: DataFrame, start: dt.date, days: int = AHEAD, history: int = HISTORY) -> DataFrame:
    """(atm_id, date, forecast_amount) for each machine of ``daily`` and ``days`` dates from ``start`` on.

    Learned from dates before ``start`` alone: the machine's mean daily amount, days without payouts included, times how
    much its weekday stands out among all machines. Half of what stands out is taken for chance. A machine that
    never paid out before ``start`` is expected to pay nothing.
    """
    past = daily.filter((F.col("date") < F.lit(start)) & (F.col("date") >= F.lit(start - dt.timedelta(days=history))))
    # The mean of a machine that is new covers a month at least, so that its first busy day is not taken for the rule.
    since = F.greatest(F.datediff(F.lit(start), F.min("date")), F.lit(AHEAD))
    means = past.groupBy("atm_id").agg((F.sum("amount") / since).alias("mean"))
    on_weekday = [F.sum(F.when(F.dayofweek("date") == n, F.col("amount")).otherwise(0)) for n in range(1, 8)]
    shares = past.agg(F.array(*(F.try_divide(7 * n, F.sum("amount")) for n in on_weekday))).scalar()
    dates = F.explode(F.sequence(F.lit(start), F.lit(start + dt.timedelta(days=days - 1)))).alias("date")
    machines = daily.select("atm_id").distinct().select("atm_id", dates)
    weekday = F.coalesce((F.element_at(shares, F.dayofweek("date")) + 1) / 2, F.lit(1.0))
    return machines.join(means, "atm_id", "left").select("atm_id", "date", F.coalesce(F.col("mean") * weekday, F.lit(0.0)).alias("forecast_amount"))


def cash_forecast(daily: DataFrame) -> DataFrame:
    """Forecasts beside the actual amounts for the last dates of ``daily``, and forecasts for as many dates after them."""
    last = daily.agg(F.max("date")).first()[0]
    if last is None:
        return daily.select("atm_id", "date", F.col("amount").alias("actual_amount"), F.lit(0.0).alias("forecast_amount"))
    tested = expected_payouts(daily, last - dt.timedelta(days=AHEAD - 1)).join(daily, ["atm_id", "date"], "left")
    tested = tested.select("atm_id", "date", F.coalesce("amount", F.lit(0)).cast("bigint").alias("actual_amount"), "forecast_amount")
    ahead = expected_payouts(daily, last + dt.timedelta(days=1))
    return tested.unionByName(ahead.select("atm_id", "date", F.lit(None).cast("bigint").alias("actual_amount"), "forecast_amount"))


def forecast_error(daily: DataFrame, forecast: DataFrame) -> DataFrame:
    """One row: the sum of squared errors over the test dates, and that of each machine's mean of the dates before them."""
    tested = forecast.filter("actual_amount is not null")
    first = tested.agg(F.min("date")).scalar()
    month = daily.filter((F.col("date") < first) & (F.col("date") >= F.date_sub(first, AHEAD)))
    means = month.groupBy("atm_id").agg((F.sum("amount") / AHEAD).alias("mean"))
    off = lambda guess: F.sum(F.pow(guess - F.col("actual_amount"), F.lit(2)))
    return tested.join(means, "atm_id", "left").agg(
        off(F.col("forecast_amount")).alias("squared_error"), off(F.coalesce("mean", F.lit(0.0))).alias("squared_error_of_month_mean")
    )


def atm_cash_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """The forecast of every machine; its measured error is published as the ``atm_cash_forecast_error`` table."""
    store = TableStore(spark)
    daily = store.staged("daily_payouts", daily_payouts(load_valid_transactions(spark, base_dir)))
    forecast = store.staged("cash_forecast", cash_forecast(daily))
    store.replace("atm_cash_forecast_error", forecast_error(daily, forecast))
    return forecast
