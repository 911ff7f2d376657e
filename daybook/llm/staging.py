"""Tables that an operator writes once and reads several times."""

from __future__ import annotations

from pyspark.sql import DataFrame

from daybook.sources.tables import work_dir


def stage(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` as Parquet under the session's shared checkpoint folder and return it as read back.

    This cuts the lineage: what follows survives lost executors without computing
    ``frame`` again, and passes over it read only the columns they need.
    """
    path = work_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
