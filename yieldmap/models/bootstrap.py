"""Bootstrap the probability that each postcode has the highest mean income in its sector."""

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, avg, floor, var_pop, when

# Keeps the standard error of each estimated probability at or below 0.025.
_NUM_RESAMPLES = 400
_MEAN_DECIMALS = 8
_LEAD_PROBABILITY_SCHEMA = "postal_code string, income_count bigint, lead_chance double"


def estimate_lead_probabilities(incomes: DataFrame) -> DataFrame:
    """Return ``income_count`` and ``lead_chance`` per postcode, given ``sector``, ``postal_code`` and ``income``.

    Incomes are pre-aggregated per postcode into bands a fraction of a percent wide, and each resample
    draws a count for every band. The cost per postcode therefore does not grow with its number of
    listings, and a task holds only the aggregates for one sector's postcodes.
    """
    band = floor(asinh("income") * 512)
    is_constant = F.min("income") == F.max("income")
    bands = incomes.groupBy("sector", "postal_code", band.alias("band")).agg(
        F.count("*").alias("incomes"),
        when(is_constant, F.min("income")).otherwise(avg("income")).alias("mean"),
        when(is_constant, 0.0).otherwise(var_pop("income")).alias("variance"),
    )
    return bands.groupBy("sector").applyInPandas(
        _bootstrap_sector, _LEAD_PROBABILITY_SCHEMA
    )


def _bootstrap_sector(bands: pd.DataFrame) -> pd.DataFrame:
    bands = bands.sort_values(["postal_code", "band"])
    postcodes, starts = np.unique(bands["postal_code"].to_numpy(), return_index=True)
    counts, means, variances = (
        np.split(bands[name].to_numpy(), starts[1:])
        for name in ("incomes", "mean", "variance")
    )
    resampled_means = np.array(
        [
            _resample_means(*postcode_stats)
            for postcode_stats in zip(postcodes, counts, means, variances, strict=True)
        ]
    )
    # Round so that equal means tie despite floating-point error; argmax then picks the lowest postcode.
    lead_counts = np.bincount(
        resampled_means.round(_MEAN_DECIMALS).argmax(axis=0), minlength=len(postcodes)
    )
    return pd.DataFrame(
        {
            "postal_code": postcodes,
            "income_count": [count.sum() for count in counts],
            "lead_chance": lead_counts / _NUM_RESAMPLES,
        }
    )


def _resample_means(
    postcode: str, counts: np.ndarray, means: np.ndarray, variances: np.ndarray
) -> np.ndarray:
    rng = np.random.default_rng(zlib.crc32(postcode.encode()))
    sample_size = counts.sum()
    draws = rng.multinomial(sample_size, counts / sample_size, _NUM_RESAMPLES)
    return (
        draws @ means + rng.standard_normal(_NUM_RESAMPLES) * np.sqrt(draws @ variances)
    ) / sample_size
