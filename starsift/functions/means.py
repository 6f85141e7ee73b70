"""Means stored as partial aggregates, so they can be computed per product and merged later."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

# Values that cannot be summed exactly as doubles use fixed point with 15 decimal places.
_FIXED_POINT_SCALE = 10**15


@dataclass(frozen=True)
class Mean:
    """A mean that ignores null and NaN. Partial aggregate columns are prefixed with ``name``."""

    name: str

    @property
    def columns(self) -> list[str]:
        return [f"{self.name}_count", f"{self.name}_sum"]

    def totals(self, value: str) -> list[Column]:
        """Return the partial aggregate expressions for the double column ``value``."""
        return self._sums(
            f"IF(NOT isnan({value}) AND {value} IS NOT NULL, 1, 0)", _nan_to_null(value)
        )

    def merged(
        self, window: WindowSpec | None = None, into: Mean | None = None
    ) -> list[Column]:
        """Merge partial aggregates, optionally over a window and aliased to ``into``'s columns."""
        sums = [
            F.sum(c) if window is None else F.sum(c).over(window) for c in self.columns
        ]
        return [total.alias(name) for total, name in zip(sums, (into or self).columns)]

    def count(self) -> Column:
        return F.col(f"{self.name}_count")

    def value(self) -> Column:
        """Return the unrounded mean, or null if there are no values."""
        return F.expr(self._quotient())

    def _quotient(self) -> str:
        return f"try_divide({self.name}_sum, {self.name}_count)"

    def _sums(self, *exprs: str) -> list[Column]:
        return [
            F.expr(f"sum({expr}) AS {name}") for expr, name in zip(exprs, self.columns)
        ]


@dataclass(frozen=True)
class ExactMean(Mean):
    """A mean that is rounded and compared in decimal arithmetic, independent of summation order.

    The mean of 4.1 and 4.35 is 4.225 and must round to 4.23, but as a double it is slightly lower.
    Multiples of 0.5, which cover nearly all ratings, sum exactly as doubles. They use that fast
    path, as do values too large for a decimal. Only the remaining values are summed as decimals.
    """

    @property
    def columns(self) -> list[str]:
        return [*super().columns, f"{self.name}_units"]

    def totals(self, value: str, weight: str = "1") -> list[Column]:
        """Return the partial aggregate expressions, weighting each row by ``weight``."""
        use_double = f"(rint({value} * 2) = {value} * 2 OR abs({value}) >= 1e9)"
        scaled_value = f"CAST(try_cast({value} AS DECIMAL(24, 15)) * {_FIXED_POINT_SCALE}BD AS DECIMAL(25, 0))"
        return self._sums(
            f"IF(NOT isnan({value}) AND {value} IS NOT NULL, {weight}, 0)",
            f"IF({use_double}, {_nan_to_null(value)} * {weight}, 0)",
            f"IF({use_double}, NULL, {scaled_value} * {weight})",
        )

    def rounded(self, decimals: int) -> Column:
        """Round the mean to ``decimals`` places, with ties away from zero (HALF_UP)."""
        scaled_sum = self._all_units()
        half_units = f"abs({scaled_sum}) div ({self.name}_count * {_FIXED_POINT_SCALE // 10**decimals // 2}BD)"
        rounded_units = f"CAST(sign({scaled_sum}) AS INT) * (({half_units} + 1) div 2)"
        return F.expr(
            f"IF({self.name}_units IS NOT NULL AND abs({self._quotient()}) < 1e9, "
            f"{rounded_units} / {10**decimals}D, round({self._quotient()}, {decimals}))"
        )

    def exceeds(self, other: ExactMean, by: int) -> Column:
        """Check whether this mean exceeds ``other`` by at least ``by``."""
        self_count = f"{self.name}_count"
        other_count = f"{other.name}_count"
        adjusted_sum = f"try_subtract({self._all_units()}, {self_count} * {by * _FIXED_POINT_SCALE}BD)"
        exact_comparison = f"try_multiply({adjusted_sum}, {other_count}) >= try_multiply({other._all_units()}, {self_count})"
        mean_diff = f"nanvl({self._quotient()} - {other._quotient()}, NULL)"
        return F.expr(f"coalesce({exact_comparison}, {mean_diff} >= {by})")

    def _quotient(self) -> str:
        decimal_sum = (
            f"coalesce(CAST({self.name}_units AS DOUBLE), 0) / {_FIXED_POINT_SCALE}D"
        )
        return f"try_divide({self.name}_sum + {decimal_sum}, {self.name}_count)"

    def _all_units(self) -> str:
        doubled_sum = f"try_cast({self.name}_sum * 2 AS DECIMAL(22, 0))"
        return f"({doubled_sum} * {_FIXED_POINT_SCALE // 2}BD + coalesce({self.name}_units, 0))"


def _nan_to_null(value: str) -> str:
    return f"nanvl({value}, NULL)"
