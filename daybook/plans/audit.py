"""Comparison of a stored daily table with what its sources give now."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _agree(stored: Column, expected: Column, tolerance: float) -> Column:
    """Both NULL, or no further apart than ``tolerance`` of the expected value."""
    near = F.abs(stored - expected) <= tolerance * F.abs(expected)
    return stored.eqNullSafe(expected) | F.coalesce(near, F.lit(False))


def compare_days(
    stored: DataFrame, expected: DataFrame, keys: Sequence[str], metrics: Sequence[str], tolerance: float = 1e-9
) -> DataFrame:
    """One row per key of either table, with its ``state`` and the ``differing`` metrics.

    ``missing``: only expected; ``unsupported``: only stored; ``equal``: all metrics agree;
    ``differs``: some do not, and ``differing`` names them in the order of ``metrics``.
    """
    keys = list(keys)
    s = stored.select(*keys, F.struct(*metrics).alias("_stored"))
    e = expected.select(*keys, F.struct(*metrics).alias("_expected"))
    both = s.join(e, keys, "full")
    differing = F.array_compact(
        F.array(*[F.when(~_agree(F.col(f"_stored.{m}"), F.col(f"_expected.{m}"), tolerance), F.lit(m)) for m in metrics])
    )
    one_sided = F.col("_stored").isNull() | F.col("_expected").isNull()
    both = both.withColumn("differing", F.when(one_sided, F.array().cast("array<string>")).otherwise(differing))
    state = (
        F.when(F.col("_stored").isNull(), "missing")
        .when(F.col("_expected").isNull(), "unsupported")
        .when(F.size("differing") == 0, "equal")
        .otherwise("differs")
    )
    return both.select(*keys, state.alias("state"), "differing")
