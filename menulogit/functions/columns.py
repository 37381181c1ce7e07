"""Column expressions shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def round2_even(c: Column) -> Column:
    """Round to 2 places with ties to even on the scaled value: rint(x * 100) / 100."""
    return F.rint(c * F.lit(100.0)) / F.lit(100.0)


def round9(c: Column) -> Column:
    """Slack comparisons are made after rounding to 9 places to absorb float noise."""
    return F.round(c, 9)


def search_rounding(price: Column, tick: float | None = None) -> Column:
    """Price rounding of the search: two-place rounding of price / 0.05, times 0.05,
    rounded to two places again; with a tick, a true grid of that tick."""
    if tick is not None:
        return F.rint(price / F.lit(float(tick))) * F.lit(float(tick))
    return round2_even(round2_even(price / F.lit(0.05)) * F.lit(0.05))


def safe_div(num: Column, den: Column) -> Column:
    """Division that gives NULL instead of failing on a zero divisor."""
    return F.try_divide(num, den)


def explode_values(df: DataFrame, name: str, values, max_values: int = 100_000) -> DataFrame:
    """Repeat every row once per value of a small, bounded list (a dimension fan-out).

    Used where the output is defined as one row per (row, dimension value), e.g.
    every scenario times every product of the menu. The list is checked for size
    because it is built on the driver and travels inside the plan.
    """
    values = list(values)
    if len(values) > max_values:
        raise ValueError(f"{name}: {len(values)} values exceed the bound {max_values}")
    if not values:
        return df.withColumn(name, F.lit(None)).filter(F.lit(False))
    return df.withColumn(name, F.explode(F.array(*[F.lit(v) for v in values])))


def bounded_values(df: DataFrame, column: str, max_values: int = 100_000) -> list:
    """Distinct values of one column of a small dimension table, with a size check."""
    rows = df.select(column).distinct().limit(max_values + 1).collect()
    if len(rows) > max_values:
        raise ValueError(f"{column}: more than {max_values} distinct values")
    return sorted(r[0] for r in rows if r[0] is not None)


def bounded_table(df: DataFrame, name: str, max_rows: int = 1_000_000) -> DataFrame:
    """Materialise a small dimension table (menu-sized, never respondent-sized) as a
    local relation, after checking its size.

    The result carries no lineage, so every later plan that reads it stays small and
    Spark broadcasts it freely; the size check guards the broadcast.
    """
    rows = df.limit(max_rows + 1).toArrow()
    if rows.num_rows > max_rows:
        raise ValueError(f"{name}: more than {max_rows} rows; it is not a dimension table")
    return df.sparkSession.createDataFrame(rows, df.schema)
