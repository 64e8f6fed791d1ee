"""Forecast monthly means for the areas of a market.

Each area's mean is modelled as its own level times a market index with trend and yearly seasonality. The
index is fitted on all areas pooled, so even areas with too little data of their own get a seasonal pattern.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, cos, exp, explode, lit, log, sin

# Monthly exponential decay of an observation's weight when estimating its area's level.
_DECAY_FACTOR = 0.75
# Ridge penalty, in pseudo-observations, that shrinks the trend and seasonal coefficients towards zero.
_PRIOR_WEIGHT = 200.0


def forecast_means(
    history: DataFrame, area_col: str, months: Sequence[int]
) -> DataFrame:
    """Return a ``forecast`` for each area and each of the ``months``.

    ``history`` has one row per area and ``month`` (a sequential month number), with ``total`` and
    ``rows`` columns. It is read twice, so pass a materialised table.
    """
    origin = min(months)
    area_window = Window.partitionBy(area_col)
    area_mean = F.sum("total").over(area_window) / F.sum("rows").over(area_window)
    with_expected = history.withColumns(
        {
            "expected": area_mean * col("rows"),
            "latest": F.max("month").over(area_window),
        }
    )
    terms = _trend_and_seasonal_terms(col("month") - origin)
    market_index = exp(
        sum(
            term * coef
            for term, coef in zip(
                terms, _fit_market_index(with_expected, terms), strict=True
            )
        )
    )

    recency_weight = F.pow(lit(_DECAY_FACTOR), col("latest") - col("month"))
    level = F.sum(recency_weight * col("total")) / F.sum(
        recency_weight * col("rows") * market_index
    )
    levels = with_expected.groupBy(area_col).agg(level.alias("level"))
    forecast_grid = levels.withColumn("month", explode(lit(list(months))))
    return forecast_grid.select(
        area_col, "month", (col("level") * market_index).alias("forecast")
    )


def _trend_and_seasonal_terms(months_ahead: Column) -> list[Column]:
    years = months_ahead / 12
    return [lit(1.0), years, sin(2 * math.pi * years), cos(2 * math.pi * years)]


def _fit_market_index(history: DataFrame, terms: list[Column]) -> list[float]:
    """Fit the log market index by regularised weighted least squares, collecting only one row per month."""
    log_index = history.groupBy("month").agg(
        log(F.sum("total") / F.sum("expected")).alias("index"),
        F.sum("rows").alias("rows"),
    )
    monthly_data = np.array(
        log_index.select("index", "rows", *terms).collect(), dtype=float
    ).reshape(-1, 2 + len(terms))
    observed = monthly_data[:, 0]
    weights = monthly_data[:, 1]
    design = monthly_data[:, 2:]
    prior = np.diag([1e-9] + [_PRIOR_WEIGHT] * (len(terms) - 1))
    return np.linalg.solve(
        design.T @ (design * weights[:, None]) + prior, design.T @ (observed * weights)
    ).tolist()
