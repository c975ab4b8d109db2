"""P-values for drift tests, computed as series expansions with native Spark expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    exp,
    greatest,
    lit,
    log,
    sequence,
    sqrt,
    struct,
    when,
)


def ks_p_value(statistic: Column, n_first: Column, n_second: Column) -> Column:
    """Compute the asymptotic two-sided p-value of a two-sample Kolmogorov-Smirnov statistic."""
    scaled = statistic * sqrt(n_first.cast("double") * n_second / (n_first + n_second))
    series = aggregate(
        sequence(lit(1), lit(100)),
        lit(0.0),
        lambda acc, j: acc + (j % 2 * 2 - 1) * exp(-2.0 * j * j * scaled * scaled),
    )
    # Below 0.2 the series converges too slowly, and the p-value is 1 to twelve decimal places.
    return when(scaled < 0.2, 1.0).otherwise(2 * series)


def chi_square_p_value(statistic: Column, dof: Column) -> Column:
    """Compute the chi-square upper-tail probability, with an absolute error of about 1e-14.

    Sums the power series of the incomplete gamma function (Abramowitz and Stegun, 26.4.6).
    """
    dof = dof.cast("int")
    shape, x = dof / 2, statistic / 2
    log_gamma = aggregate(
        sequence(dof, lit(1), lit(-2)),
        when(dof % 2 == 1, math.log(math.pi) / 2).otherwise(0.0),
        lambda acc, k: acc + log(k / 2),
    )

    def add_term(state: Column, n: Column) -> Column:
        term = state["term"] * x / (shape + n)
        return struct(term.alias("term"), (state["sum"] + term).alias("sum"))

    series = aggregate(
        sequence(lit(1), statistic.cast("int") + 60),
        struct(lit(1.0).alias("term"), lit(1.0).alias("sum")),
        add_term,
        lambda state: state["sum"],
    )
    cdf = exp(shape * log(x) - x - log_gamma) * series
    return (
        when(statistic <= 0, 1.0)
        .when(statistic > 3 * dof + 70, 0.0)
        .when(statistic.isNotNull(), greatest(1 - cdf, lit(0.0)))
    )


def normal_two_sided_p_value(z: Column) -> Column:
    """Compute the two-sided p-value of a z-score under the standard normal distribution."""
    return chi_square_p_value(z * z, lit(1))
