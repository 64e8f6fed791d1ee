"""Log-linear price model with hierarchical location premiums.

Log price is a linear function of the home's features plus a location premium. Location levels are
nested (e.g. sector, then postcode). Each location's premium is the mean residual of its training
rows, shrunk towards the parent location's premium when the sample is small.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, exp, greatest, least, lit, log

from yieldmap.operators.joins import attach
from yieldmap.workspace import materialise

# Weight of the parent location's premium, as an equivalent number of training rows.
_PRIOR_WEIGHT = 1.0
# Minimal regularisation to keep the fit solvable with constant or collinear features.
_RIDGE_PENALTY = 1e-4


@dataclass(frozen=True)
class LocalPriceModel:
    """Fitted price model. ``premiums`` holds one lookup table per location column, coarsest first."""

    intercept: float
    weights: Sequence[float]
    premiums: dict[str, DataFrame]
    lowest: float
    highest: float

    @classmethod
    def fit(
        cls, training_df: DataFrame, location_cols: Sequence[str]
    ) -> "LocalPriceModel":
        """Fit on a positive ``price``, ``features`` (an array without nulls) and the nested ``location_cols``."""
        min_price, max_price = training_df.agg(F.min("price"), F.max("price")).first()
        if min_price is None:
            raise ValueError("There are no training rows.")
        labelled_df = training_df.withColumns(
            {"label": log("price"), "vector": array_to_vector("features")}
        )
        lr_model = LinearRegression(
            featuresCol="vector", solver="normal", regParam=_RIDGE_PENALTY
        ).fit(labelled_df)
        weights = lr_model.coefficients.toArray().tolist()

        residual = col("label") - _linear_predictor(lr_model.intercept, weights)
        residuals_df = materialise(
            labelled_df.groupBy(*location_cols).agg(
                F.sum(residual).alias("total"), count("*").alias("rows")
            )
        )
        return cls(
            lr_model.intercept,
            weights,
            _fit_hierarchical_premiums(residuals_df, location_cols),
            min_price,
            max_price,
        )

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted price, clamped to the training range. Unseen locations use their parent's premium."""
        for location_col, premiums_df in self.premiums.items():
            df = attach(
                df,
                premiums_df.select(
                    location_col, col("premium").alias(f"_{location_col}_premium")
                ),
                [location_col],
            )
        premium_cols = [
            f"_{location_col}_premium" for location_col in reversed(self.premiums)
        ]
        prediction = exp(
            _linear_predictor(self.intercept, self.weights)
            + coalesce(*premium_cols, lit(0.0))
        )
        clamped = least(greatest(prediction, lit(self.lowest)), lit(self.highest))
        return df.withColumn(output_col, clamped).drop(*premium_cols)


def _linear_predictor(intercept: float, weights: Sequence[float]) -> Column:
    return sum(
        (col("features")[i] * weight for i, weight in enumerate(weights)),
        lit(intercept),
    )


def _fit_hierarchical_premiums(
    residuals_df: DataFrame, location_cols: Sequence[str]
) -> dict[str, DataFrame]:
    premiums: dict[str, DataFrame] = {}
    for depth, location_col in enumerate(location_cols):
        parent_cols = list(location_cols[max(depth - 1, 0) : depth])
        totals_df = (
            residuals_df.filter(col(location_col).isNotNull())
            .groupBy(*parent_cols, location_col)
            .agg(F.sum("total").alias("total"), F.sum("rows").alias("rows"))
        )
        with_prior_df = (
            attach(totals_df, premiums[parent_cols[0]], parent_cols)
            if parent_cols
            else totals_df.withColumn("premium", lit(0.0))
        )
        shrunk_premium = (col("total") + _PRIOR_WEIGHT * col("premium")) / (
            col("rows") + _PRIOR_WEIGHT
        )
        premiums[location_col] = with_prior_df.select(
            location_col, shrunk_premium.alias("premium")
        )
    return premiums
