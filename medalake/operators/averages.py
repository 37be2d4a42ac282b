"""Grouped averages over the join of a fact table and a dimension table.

Averages are stored as partial aggregates (*totals*): per group, the joined row count ``pairs`` and
a ``sum_`` and ``count_`` for each measure. Totals are additive, so the batch job, the daily refresh
and the streaming jobs all share this code.
"""

from dataclasses import dataclass, replace
from datetime import datetime
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from medalake.functions.names import column
from medalake.functions.parsing import finite_or_null, to_double, to_finite_double
from medalake.operators.skew import can_broadcast

JOIN_KEY = "_join_key"


@dataclass(frozen=True)
class AveragesSpec:
    """Specification of the grouped averages to compute over a fact-dimension join.

    Grouping columns and measures may come from either table; the fact table takes precedence on a
    name conflict. Values that cannot be parsed as doubles are ignored. NaN and infinities propagate
    to the mean unless ``finite_only`` is set. ``times`` names a row multiplicity column in either
    table; negative values retract rows.
    """

    fact_key: str
    dimension_key: str
    group_by: tuple[str, ...]
    measures: tuple[str, ...]
    finite_only: bool = False
    times: str | None = None

    @property
    def total_columns(self) -> list[str]:
        """The names of the additive partial aggregate columns."""
        return [
            "pairs",
            *(f"{agg}_{name}" for name in self.measures for agg in ("sum", "count")),
        ]

    def per(self, *columns: str) -> Self:
        """Return a copy of this spec with ``columns`` prepended to the grouping columns."""
        return replace(self, group_by=(*columns, *self.group_by))

    def summarize(self, facts: DataFrame, dimension: DataFrame) -> DataFrame:
        """Compute the averages for each group."""
        return self.totals(facts, dimension).select(*self._labels(), *self.means())

    def totals(self, facts: DataFrame, dimension: DataFrame) -> DataFrame:
        """Compute the totals for each group."""
        return self.add_up(self.totals_by_key(facts, dimension))

    def totals_by_key(
        self, facts: DataFrame, dimension: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Return totals with their `JOIN_KEY`. In a left join, unmatched facts have null ``pairs``.

        To avoid join fan-out, the dimension is pre-aggregated by join key and grouping columns, and
        totals are scaled by row counts. If it is still too large to broadcast, the facts are also
        pre-aggregated, so a hot key contributes at most one row per group to the join.
        """
        fact_cols = set(facts.columns)
        dim_cols = set(dimension.columns) - fact_cols
        left = self._as_totals(facts, self.fact_key, fact_cols, row_count="_facts")
        right = self._as_totals(
            dimension, self.dimension_key, dim_cols, row_count="_partners"
        )
        right = self._reduce(right)
        if not can_broadcast(right):
            left = self._reduce(left)
        scaled = [
            (
                column(total) * F.col("_partners" if name in fact_cols else "_facts")
            ).alias(total)
            for name in self.measures
            for total in (f"sum_{name}", f"count_{name}")
        ]
        num_pairs = (F.col("_facts") * F.col("_partners")).alias("pairs")
        return left.join(right, JOIN_KEY, how).select(
            JOIN_KEY, *self._labels(), num_pairs, *scaled
        )

    def sums(self) -> list[Column]:
        """Return a sum expression for each totals column."""
        return [F.sum(column(name)).alias(name) for name in self.total_columns]

    def add_up(self, totals: DataFrame) -> DataFrame:
        """Merge partial totals into one row per group."""
        return totals.groupBy(*self._labels()).agg(*self.sums())

    def means(self) -> list[Column]:
        """Derive the ``avg_`` columns from totals. A measure with no values averages to null."""
        return [
            F.try_divide(column(f"sum_{name}"), column(f"count_{name}")).alias(
                f"avg_{name}"
            )
            for name in self.measures
        ]

    def report(self, totals: DataFrame) -> DataFrame:
        """Select the grouping columns, ``pairs`` and averages from totals."""
        return totals.select(*self._labels(), "pairs", *self.means())

    def number(self, df: DataFrame, measure: str) -> Column:
        """Cast a measure to double, returning null for values excluded from the mean."""
        if isinstance(df.schema[measure].dataType, NumericType):
            value = column(measure).cast("double")
            return finite_or_null(value) if self.finite_only else value
        return to_finite_double(measure) if self.finite_only else to_double(measure)

    def _labels(self) -> list[Column]:
        return [column(name) for name in self.group_by]

    def _as_totals(
        self, df: DataFrame, key: str, columns: set[str], row_count: str
    ) -> DataFrame:
        """Convert each row to totals, using only grouping columns and measures in ``columns``."""
        group_cols = [column(name) for name in self.group_by if name in columns]
        measures = [name for name in self.measures if name in columns]
        weight = (column(self.times) if self.times in columns else F.lit(1)).cast(
            "bigint"
        )
        total_cols = [weight.alias(row_count)]
        for name in measures:
            value = column(f"_{name}")
            total_cols.append((value * weight).alias(f"sum_{name}"))
            total_cols.append(F.nvl2(value, weight, F.lit(0)).alias(f"count_{name}"))
        parsed_df = df.withColumns(
            {f"_{name}": self.number(df, name) for name in measures}
        )
        return parsed_df.select(column(key).alias(JOIN_KEY), *group_cols, *total_cols)

    def _reduce(self, totals: DataFrame) -> DataFrame:
        """Pre-aggregate one table's totals by join key and grouping columns."""
        keys = [name for name in totals.columns if name in (JOIN_KEY, *self.group_by)]
        sums = (
            F.sum(column(name)).alias(name)
            for name in totals.columns
            if name not in keys
        )
        return totals.groupBy(*map(column, keys)).agg(*sums)


def with_timestamp(df: DataFrame, computed_at: datetime | None = None) -> DataFrame:
    """Add the computation time as ``timestamp``, truncated to milliseconds to match JSON output."""
    timestamp = F.current_timestamp() if computed_at is None else F.lit(computed_at)
    return df.withColumn("timestamp", F.timestamp_millis(F.unix_millis(timestamp)))
