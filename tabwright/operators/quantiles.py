"""Binning of a numeric column into low, middle and high bands at two percentile thresholds."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.columns import all_finite
from tabwright.operators.ranking import running_totals

PERCENTILES = (33, 66)

# Bounds the relative rank error of an approximate threshold to about 1/10,000.
SKETCH_ACCURACY = 10_000


@dataclass(frozen=True)
class BandThresholds:
    """A column's lower and upper band thresholds. Both are None if it has no finite values."""

    column: str
    lower: float | None
    upper: float | None

    def band(self) -> Column:
        """Return 'high' if value >= ``upper``, else 'low' if value <= ``lower``, else 'middle'; null if not finite."""
        value = F.col(self.column)
        band = (
            F.when(value >= F.lit(self.upper), "high")
            .when(value <= F.lit(self.lower), "low")
            .otherwise("middle")
        )
        return F.when(all_finite([self.column]), band)


def exact_thresholds(
    df: DataFrame, column: str, percentiles: tuple[int, int] = PERCENTILES
) -> BandThresholds:
    """Compute exact, linearly interpolated percentiles of the column's finite values."""
    return BandThresholds(
        column,
        *band_summary(df, [], column, percentiles).select("lower", "upper").first(),
    )


def approximate_thresholds(
    df: DataFrame, column: str, percentiles: tuple[int, int] = PERCENTILES
) -> BandThresholds:
    """Estimate percentiles in a single scan using a mergeable sketch. Only sketches are shuffled."""
    sketch = F.percentile_approx(
        column, [percent / 100 for percent in percentiles], SKETCH_ACCURACY
    )
    thresholds = df.filter(all_finite([column])).agg(sketch).first()[0]
    return BandThresholds(column, *(thresholds or (None, None)))


def band_summary(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    percentiles: tuple[int, int] = PERCENTILES,
) -> DataFrame:
    """Compute per group: ``n_rows``, exact thresholds ``lower`` and ``upper``, ``n_low``, ``n_middle`` and ``n_high``.

    Spark's exact percentile collects a group's values in one task. This instead counts rows per distinct value
    and ranks the values with a distributed running total. Each threshold then depends on at most two values,
    and the band sizes are derived from their ranks without rescanning the input.
    """
    finite = df.filter(all_finite([column]))
    counts = finite.groupBy(*keys, F.col(column).cast("double").alias("value")).agg(
        F.count("*").alias("n")
    )
    ranked = running_totals(counts, keys, ["value"], {"rows": F.col("n")})
    lower, upper = map(_Percentile, percentiles)
    n_rows = F.max("rows_total")
    return (
        ranked.filter(lower.is_neighbour | upper.is_neighbour)
        .groupBy(*keys)
        .agg(
            n_rows.alias("n_rows"),
            lower.value.alias("lower"),
            upper.value.alias("upper"),
            F.least(lower.n_at_most, upper.n_below).alias("n_low"),
            F.greatest(upper.n_below - lower.n_at_most, F.lit(0)).alias("n_middle"),
            (n_rows - upper.n_below).alias("n_high"),
        )
    )


class _Percentile:
    """Aggregate expressions that interpolate a percentile from the one or two ranked values around its position."""

    def __init__(self, percent: int) -> None:
        # Positions are integers scaled by 100, so whole-number positions are detected without rounding error.
        position = percent * (F.col("rows_total") - 1)
        start = F.col("rows_before")
        end = F.col("rows_before") + F.col("n")
        self.is_neighbour = (position > 100 * (start - 1)) & (position < 100 * end)

        def min_over_neighbours(value: Column) -> Column:
            return F.min(F.when(self.is_neighbour, value))

        def max_over_neighbours(value: Column) -> Column:
            return F.max(F.when(self.is_neighbour, value))

        lower = min_over_neighbours(F.col("value"))
        upper = max_over_neighbours(F.col("value"))
        self.value = lower + (upper - lower) * (F.max(position % 100) / 100)
        self.n_below = F.when(self.value > lower, min_over_neighbours(end)).otherwise(
            min_over_neighbours(start)
        )
        self.n_at_most = F.when(
            self.value < upper, max_over_neighbours(start)
        ).otherwise(max_over_neighbours(end))
