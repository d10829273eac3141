"""Per-group Mahalanobis distances based on minimum covariance determinant (MCD) estimates.

Estimates are initialised at the medians and refined with the concentration steps (C-steps) of
Rousseeuw and Van Driessen (1999). Everything, including the Cholesky decomposition, is a column
expression, so no rows or estimates leave Spark and large groups are aggregated across many tasks.
"""

import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    median,
    rint,
    sqrt,
)

from stagewright.operators.skew import splittable_join
from stagewright.sources.scratch import Workspace

# Resolution of the distance ranking in each C-step, in bins per natural log unit.
_BINS_PER_LOG_UNIT = 16
# A group has converged once a step reduces its log determinant by less than this.
_TOLERANCE = 0.01
# Keeps the covariance matrix non-singular when most rows share the same value.
RIDGE_PENALTY = 0.001


def chi_square_cdf(value: float, degrees_of_freedom: int) -> float:
    """Return the probability that a chi-square variable is at most `value`."""
    shape = degrees_of_freedom / 2
    half_value = value / 2
    log_terms = (
        (shape + n) * math.log(half_value) - half_value - math.lgamma(shape + n + 1)
        for n in range(1000)
    )
    return sum(map(math.exp, log_terms))


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Compute the inverse chi-square CDF at `probability` by bisection."""
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        is_below = chi_square_cdf(middle, degrees_of_freedom) < probability
        low, high = (middle, high) if is_below else (low, middle)
    return high


class RobustEstimator:
    """Fits and applies MCD estimates for rows of `group` and `vector`, an array of `size` numbers.

    Vectors should be scaled to a spread of about 1 or slightly less. The scale only affects
    initialisation and regularisation: `RIDGE_PENALTY` + 1 / n is added to each variance in a group
    of n rows. `support` is the fraction of a group's rows used for its estimate, so the remaining
    rows may be arbitrary outliers.
    """

    def __init__(self, size: int, support: float, max_steps: int = 100):
        self._size = size
        self._support = support
        self._max_steps = max_steps
        # The most central rows of a normal sample underestimate its covariance by this factor.
        self._consistency = support / chi_square_cdf(
            chi_square_quantile(support, size), size + 2
        )

    def fit(self, df: DataFrame, workspace: Workspace) -> DataFrame:
        """Return each `group` with its row count `n`, `centre` and row-major Cholesky `factor`.

        Raises ArithmeticError if any estimate has not converged after `max_steps`.
        """
        is_improving = col("gain") > _TOLERANCE
        estimates = workspace.store(self._start(df))
        for _ in range(self._max_steps):
            updated = self._concentrate(df, estimates.filter(is_improving))
            estimates, counts = workspace.store_counting(
                updated.unionByName(estimates.filter(~is_improving)),
                moving=is_improving,
            )
            if not counts["moving"]:
                return estimates.select("group", "n", "centre", "factor")
        raise ArithmeticError(
            f"the estimates did not settle in {self._max_steps} steps"
        )

    def with_distance(self, df: DataFrame, estimates: DataFrame) -> DataFrame:
        """Add `squared_distance` from the group centre, dropping rows that have no estimate."""
        df = splittable_join(df, estimates, ["group"], "inner")
        factor = {cell: col("factor")[n] for n, cell in enumerate(self._triangle())}
        for i in range(self._size):
            explained = sum(factor[i, j] * col(f"z{j}") for j in range(i))
            df = df.withColumn(
                f"z{i}", (_centred_component(i) - explained) / factor[i, i]
            )
        whitened_cols = [f"z{i}" for i in range(self._size)]
        distance = sum(col(name) * col(name) for name in whitened_cols)
        return df.withColumn("squared_distance", distance).drop(*whitened_cols)

    def _triangle(self) -> Iterator[tuple[int, int]]:
        return ((i, j) for i in range(self._size) for j in range(i + 1))

    def _start(self, df: DataFrame) -> DataFrame:
        # Rounding lowers cardinality, so each task shuffles a small histogram for the exact median.
        medians = [median(rint(8 * col("vector")[i])) / 8 for i in range(self._size)]
        return df.groupBy("group").agg(
            count("*").alias("n"),
            array(medians).alias("centre"),
            lit([float(i == j) for i, j in self._triangle()]).alias("factor"),
            lit(math.inf).alias("log_determinant"),
            lit(math.inf).alias("gain"),
        )

    def _concentrate(self, df: DataFrame, estimates: DataFrame) -> DataFrame:
        """Run one C-step: re-estimate each group's mean and covariance from its nearest rows.

        Moments are aggregated by distance bin, so a single pass finds both the nearest rows and
        their moments. The bin containing the support cutoff is partially weighted.
        """
        moments = {f"m{i}": _centred_component(i) for i in range(self._size)}
        moments |= {
            f"m{i}_{j}": _centred_component(i) * _centred_component(j)
            for i, j in self._triangle()
        }
        group_cols = ["group", "n", "centre", "log_determinant"]
        distance_bin = floor(log1p("squared_distance") * _BINS_PER_LOG_UNIT).alias(
            "bin"
        )
        bins = (
            self.with_distance(df, estimates)
            .groupBy(*group_cols, distance_bin)
            .agg(
                count("*").alias("rows"),
                *[avg(x).alias(name) for name, x in moments.items()],
            )
        )
        preceding_count = F.sum("rows").over(
            Window.partitionBy("group").orderBy("bin")
        ) - col("rows")
        support_size = greatest(floor(col("n") * self._support), lit(1))
        weight = least("rows", support_size - preceding_count)
        means = [
            (F.sum(col(m) * col("weight")) / F.sum("weight")).alias(m) for m in moments
        ]
        support_bins = bins.withColumn("weight", weight).filter("weight > 0")
        return self._factorise(support_bins.groupBy(*group_cols).agg(*means))

    def _factorise(self, moments: DataFrame) -> DataFrame:
        """Compute the new centre and Cholesky factor from the moments about the previous centre."""

        def factor_col(i: int, j: int) -> Column:
            return col(f"l{i}_{j}")

        for i, j in self._triangle():
            covariance = col(f"m{i}_{j}") - col(f"m{i}") * col(f"m{j}")
            residual = self._consistency * covariance - sum(
                factor_col(i, k) * factor_col(j, k) for k in range(j)
            )
            value = (
                sqrt(residual + RIDGE_PENALTY + 1 / col("n"))
                if i == j
                else residual / factor_col(j, j)
            )
            moments = moments.withColumn(f"l{i}_{j}", value)
        centre = array([col("centre")[i] + col(f"m{i}") for i in range(self._size)])
        log_determinant = 2 * sum(log(factor_col(i, i)) for i in range(self._size))
        return moments.select(
            "group",
            "n",
            centre.alias("centre"),
            array([factor_col(i, j) for i, j in self._triangle()]).alias("factor"),
            log_determinant.alias("log_determinant"),
            (col("log_determinant") - log_determinant).alias("gain"),
        )


def _centred_component(i: int) -> Column:
    return col("vector")[i] - col("centre")[i]
