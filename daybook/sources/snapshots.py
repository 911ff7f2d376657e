"""Routing of nested per-date payloads to the stored tables.

A payload row carries its keys and ``date`` plus one nullable struct per domain
(``btc`` for bars, ``onchain`` for the rollup). For each domain present in a
payload, one row goes to that domain's table with exactly the table's columns:
absent metrics become NULL, names the table does not know are ignored, and an
absent domain writes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def route_domain(
    payloads: DataFrame, domain: str, schema: StructType, keys: Sequence[str]
) -> DataFrame:
    """The rows a domain's table receives from the payloads."""
    if domain not in payloads.columns:
        return payloads.sparkSession.createDataFrame([], schema)
    present = payloads.schema[domain].dataType
    names = set(present.fieldNames()) if isinstance(present, StructType) else set()
    cols = []
    for f in schema.fields:
        if f.name in keys or f.name == "date":
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name in names:
            cols.append(F.col(f"{domain}.{f.name}").cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return payloads.where(F.col(domain).isNotNull()).select(*cols)
