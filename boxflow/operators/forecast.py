"""Expected loading and discharge volumes of the coming months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Weights that the latest month may have against all before it; 1 repeats the latest month.
WEIGHTS = (0.05, 0.1, 0.2, 0.3, 0.5, 0.7, 1.0)
MODES = ("Muat", "Bongkar")
AHEAD = 3


def _month(number: int) -> str:
    return f"{number // 12:04d}-{number % 12 + 1:02d}"


def _smoothed(values: Column, weight: float) -> Column:
    """The smoothed level after all values, and how far it was off each next value in total."""
    start = F.struct(F.coalesce(F.get(values, F.lit(0)), F.lit(0.0)).alias("level"), F.lit(0.0).alias("error"))

    def step(state: Column, value: Column) -> Column:
        missed = value - state["level"]
        return F.struct((state["level"] + weight * missed).alias("level"), (state["error"] + F.abs(missed)).alias("error"))

    return F.aggregate(values, start, step)


def teu_forecast(events: DataFrame) -> DataFrame:
    """TEU per port, direction and month: the last three known months and the next three, each with its forecast.

    A series is smoothed exponentially. The weight is the one that would have erred least, over all
    series, in forecasting each known month from those before it. The last three known months are forecast as if
    they were not known, weight included, which shows how far the other forecasts can be trusted.
    Months without events count as zero; no events give no rows. A series has one number per month.
    """
    bounds = events.agg(F.min("activity_month"), F.max("activity_month")).first()
    if bounds[0] is None:
        return events.selectExpr("port", "'' AS mode", "activity_month", "CAST(0 AS BIGINT) AS teu", "0D AS forecast_teu").limit(0)
    first, last = (12 * int(month[:4]) + int(month[5:]) - 1 for month in bounds)
    months = [_month(n) for n in range(first, last + 1)]
    sums = [F.coalesce(F.sum(F.when(F.col("activity_group") == mode, F.col("teu"))), F.lit(0)).cast("double").alias(mode) for mode in MODES]
    by_month = events.groupBy("port", "activity_month").agg(*sums)
    by_port = by_month.groupBy("port").agg(*(F.map_from_entries(F.collect_list(F.struct("activity_month", mode))).alias(mode) for mode in MODES))
    modes = F.array(*(F.struct(F.lit(mode).alias("mode"), F.col(mode).alias("found")) for mode in MODES))
    values = F.transform(F.lit(months), lambda m: F.coalesce(F.get(F.map_values(F.map_filter("found", lambda k, _: k == m)), F.lit(0)), F.lit(0.0)))
    series = by_port.select("port", F.inline(modes)).select("port", "mode", values.alias("values"))

    past = max(0, len(months) - AHEAD)
    known = {"checked": F.slice("values", 1, past), "coming": F.col("values")}
    errors = series.agg(*(F.sum(_smoothed(of, w)["error"]).alias(f"{name}{i}") for name, of in known.items() for i, w in enumerate(WEIGHTS))).first()
    best = {name: max(WEIGHTS, key=lambda w: (-errors[f"{name}{WEIGHTS.index(w)}"], w)) for name in known}
    level = {name: _smoothed(of, best[name])["level"] for name, of in known.items()}
    rows = [F.struct(F.lit(months[i]).alias("activity_month"), F.get("values", F.lit(i)).cast("long").alias("teu"), level["checked"].alias("forecast_teu")) for i in range(past, len(months))]
    rows += [F.struct(F.lit(_month(last + i)).alias("activity_month"), F.lit(None).cast("long").alias("teu"), level["coming"].alias("forecast_teu")) for i in range(1, AHEAD + 1)]
    return series.select("port", "mode", F.inline(F.array(*rows)))
