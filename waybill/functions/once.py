"""Compute expensive columns exactly once per row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, columns: dict) -> DataFrame:
    """Add ``columns`` so later filters and projections reuse them instead of recomputing.

    The optimiser may substitute a column's defining expression into every
    later filter that uses it (predicate pushdown through projections). For
    a JSON parse or a regular expression that means evaluating it again per
    use. Emitting the row through ``inline(array(struct(...)))`` makes
    the new columns generator output, which nothing can be pushed beneath.
    The generator is whole-stage compiled and yields exactly one row per row.
    """
    packed = F.struct(*[F.col(c) for c in df.columns], *[e.alias(n) for n, e in columns.items()])
    return df.select(F.inline(F.array(packed)))
