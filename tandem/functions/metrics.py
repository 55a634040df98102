"""Association-rule metrics computed from basket counts.

Input columns: ``n_xy`` (baskets holding the whole rule), ``n_x`` (baskets holding
the antecedent), ``n_y`` (baskets holding the consequent) and ``n_baskets`` (all
baskets, N). Every metric is a plain arithmetic expression, so it runs inside
whole-stage code generation. Divisions that can meet a zero divisor use
``try_divide`` and give NULL instead of failing under ANSI mode.

* ``confidence = n_xy / n_x``
* ``interest = confidence - n_y / N``
* ``lift = confidence * N / n_y``
* ``std_lift``: the standardised lift of McNicholas, Murphy and O'Regan (2008),
  lift rescaled into [0, 1] between its smallest and largest possible values
  given the marginal counts. In counts: ``(n_xy - lo) / (min(n_x, n_y) - lo)``
  with ``lo = max(n_x + n_y - N, 1)``.
* ``std_lift_compat``: a variant that feeds the antecedent's count
  where a probability belongs: ``(m - n_xy) / (m - 1)`` with
  ``m = max(n_x + n_y / N - 1, 1 / N)``. It tracks ``1 - confidence``, so a
  cut-off on it keeps the weaker rules; it is offered for comparison with
  results computed with that formula.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RULE_COLUMNS = [
    "antecedent",
    "consequent",
    "n_xy",
    "n_x",
    "n_y",
    "n_baskets",
    "confidence",
    "interest",
    "lift",
    "std_lift",
    "std_lift_compat",
]


def std_lift_col() -> Column:
    """Standardised lift from the count columns; NULL when its bounds meet."""
    n_xy, n_x, n_y, n = (F.col(c) for c in ("n_xy", "n_x", "n_y", "n_baskets"))
    lo = F.greatest(n_x + n_y - n, F.lit(1))
    return F.try_divide(n_xy - lo, F.least(n_x, n_y) - lo).cast("double")


def std_lift_compat_col() -> Column:
    """The variant standardised lift from the count columns."""
    n_xy, n_x, n_y, n = (F.col(c) for c in ("n_xy", "n_x", "n_y", "n_baskets"))
    m = F.greatest(n_x + n_y / n - F.lit(1), F.lit(1) / n)
    return F.try_divide(m - n_xy, m - F.lit(1)).cast("double")


def with_rule_metrics(df: DataFrame) -> DataFrame:
    """Add confidence, interest, lift, std_lift and std_lift_compat columns."""
    n_xy, n_x, n_y, n = (F.col(c) for c in ("n_xy", "n_x", "n_y", "n_baskets"))
    confidence = n_xy / n_x
    return (
        df.withColumn("confidence", confidence)
        .withColumn("interest", F.col("confidence") - n_y / n)
        .withColumn("lift", F.col("confidence") * n / n_y)
        .withColumn("std_lift", std_lift_col())
        .withColumn("std_lift_compat", std_lift_compat_col())
    )


def with_standardized_lift(df: DataFrame) -> DataFrame:
    """Add only ``std_lift`` and ``std_lift_compat`` to a table of rule counts."""
    return df.withColumn("std_lift", std_lift_col()).withColumn("std_lift_compat", std_lift_compat_col())
