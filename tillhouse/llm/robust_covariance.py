"""Minimum covariance determinant (MCD) estimation for many groups at once, without sampling.

The estimate is the mean and covariance of the fraction of a group with the smallest covariance
determinant. It is approximated by concentration steps (Rousseeuw and Van Driessen, 1999): select
the rows closest to the current estimate and refit on them. Each step aggregates moments per
distance bucket (``ring``), which reduces a group of any size to a few hundred rows.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.steps import prepare_workers, materialise
from tillhouse.operators.joins import lookup

# Round coordinates to a power-of-two grid so that floating-point sums are order-independent.
_GRID = 32
_RINGS_PER_E_FOLD = 16
# A fit has converged when a step reduces its log-determinant by less than this.
_TOLERANCE = 0.01

_FIT_SCHEMA = "struct<center: array<double>, whitening: array<double>, log_det: double>"


def fit_mcd(vectors_df: DataFrame, dimensions: int, support: float = 0.75) -> DataFrame:
    """Compute the MCD ``fit`` for each ``group`` from rows with a ``vector`` of finite doubles.

    Variances are floored at 1 in every direction so that constant coordinates cannot make the
    covariance singular. Scale each coordinate so that 1 is the smallest meaningful spread.
    Concentration steps run to convergence from two fixed starting points, the median and the mean,
    and the fit with the smaller determinant is returned. Up to ``1 - support`` of a group may be
    outliers.
    """
    if not 0.5 <= support < 1:
        raise ValueError("support must be at least 0.5 and less than 1")
    prepare_workers(vectors_df.sparkSession)
    quantised = F.array(
        *(F.rint(F.col("vector")[i] * _GRID) / _GRID for i in range(dimensions))
    )
    vectors_df = materialise(vectors_df.select("group", quantised.alias("vector")))
    fits_df = materialise(_starts(vectors_df, dimensions))
    while not (unconverged_df := fits_df.filter(~F.col("settled"))).isEmpty():
        updated_df = _concentration_step(
            vectors_df, unconverged_df, dimensions, support
        )
        fits_df = materialise(updated_df.unionByName(fits_df.filter("settled")))
    return fits_df.groupBy("group").agg(
        F.min_by("fit", F.struct("fit.log_det", "start")).alias("fit")
    )


def squared_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of a row's ``vector`` under its ``fit``."""
    whitened = [
        " + ".join(
            f"fit.whitening[{i * dimensions + j}] * (vector[{j}] - fit.center[{j}])"
            for j in range(i + 1)
        )
        for i in range(dimensions)
    ]
    return F.expr(" + ".join(f"pow({coordinate}, 2)" for coordinate in whitened))


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    shape, half = dof / 2, value / 2
    powers = (shape + n for n in range(int(value) + 100))
    return math.fsum(
        math.exp(p * math.log(half) - half - math.lgamma(p + 1)) for p in powers
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the chi-square quantile (inverse CDF) by bisection."""
    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-9:
        mid = (low + high) / 2
        is_below = chi_square_cdf(mid, dof) < probability
        low, high = (mid, high) if is_below else (low, mid)
    return high


def _starts(vectors_df: DataFrame, dimensions: int) -> DataFrame:
    """Build initial identity-covariance fits at each group's median and mean.

    Rounding to the grid limits the number of distinct values the exact median has to count.
    """
    centers = [
        F.array(*(agg_func(F.col("vector")[i]) for i in range(dimensions)))
        for agg_func in (F.median, F.avg)
    ]
    centers_df = vectors_df.groupBy("group").agg(F.array(*centers).alias("centers"))
    fit = F.struct(
        "center",
        F.lit(np.eye(dimensions).ravel()).alias("whitening"),
        F.lit(math.inf).alias("log_det"),
    )
    return centers_df.select(
        "group", F.posexplode_outer("centers").alias("start", "center")
    ).select("group", "start", fit.alias("fit"), F.lit(False).alias("settled"))


def _concentration_step(
    vectors_df: DataFrame, fits_df: DataFrame, dimensions: int, support: float
) -> DataFrame:
    # Prepend a 1 so that the pairwise products also yield the row count and the coordinate sums.
    terms = ["1D", *(f"vector[{i}]" for i in range(dimensions))]
    pairs = zip(*np.tril_indices(len(terms)), strict=True)
    moments = F.expr(
        f"array({', '.join(f'sum({terms[i]} * {terms[j]})' for i, j in pairs)})"
    )
    ring = F.floor(F.log1p(squared_distance(dimensions)) * _RINGS_PER_E_FOLD)
    # Group by a struct: grouping by the join key itself would keep each group in a single task.
    fit_key = F.struct("group", "start", F.col("fit.log_det").alias("before")).alias(
        "attempt"
    )
    ring_moments_df = (
        lookup(vectors_df, fits_df, "group", "inner")
        .groupBy(fit_key, ring.alias("ring"))
        .agg(moments.alias("moments"))
        .groupBy("attempt")
        .agg(F.sort_array(F.collect_list(F.struct("ring", "moments"))).alias("rings"))
        .select("attempt.*", "rings")
    )
    # Consistency correction: truncating a normal sample shrinks its covariance by a known factor.
    cutoff = chi_square_quantile(support, dimensions)
    consistency = support / chi_square_cdf(cutoff, dimensions + 2)
    estimate = partial(
        _estimate_fit, dimensions=dimensions, support=support, consistency=consistency
    )

    def refit(groups: pa.Array) -> pa.Array:
        return pa.array(
            [estimate(np.array(ring_moments)) for ring_moments in groups.to_pylist()]
        )

    refitted_df = ring_moments_df.withColumn(
        "fit", F.arrow_udf(refit, _FIT_SCHEMA)("rings.moments")
    )
    has_converged = F.col("fit.log_det") > F.col("before") - _TOLERANCE
    return refitted_df.select("group", "start", "fit", has_converged.alias("settled"))


def _estimate_fit(
    rings: np.ndarray, dimensions: int, support: float, consistency: float
) -> dict:
    """Estimate a fit from the moments of the nearest distance buckets.

    The last bucket included gets a fractional weight, so exactly ``support`` of the rows count.
    """
    counts = rings[:, 0]
    weights = np.clip(
        (support * counts.sum() - (np.cumsum(counts) - counts)) / counts, 0, 1
    )
    moments = np.zeros((dimensions + 1, dimensions + 1))
    moments[np.tril_indices(dimensions + 1)] = weights @ rings
    moments = (moments + np.tril(moments, -1).T) / moments[0, 0]
    center = moments[0, 1:]
    variances, eigenvectors = np.linalg.eigh(
        consistency * (moments[1:, 1:] - np.outer(center, center))
    )
    variances = np.maximum(variances, 1)
    whitening = np.linalg.inv(
        np.linalg.cholesky(eigenvectors * variances @ eigenvectors.T)
    )
    return {
        "center": center.tolist(),
        "whitening": whitening.ravel().tolist(),
        "log_det": float(np.log(variances).sum()),
    }
