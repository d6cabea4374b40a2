"""Caller-supplied transformations of streams."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def map_text(df: DataFrame, column: str, fn: Callable[[pd.Series], pd.Series], output: str | None = None) -> DataFrame:
    """Applies ``fn`` to a text column in Arrow batches (a pandas UDF), on batches and streams alike.

    For logic that Spark's built-in functions cannot express; built-ins stay
    faster and should be preferred.
    """
    udf = F.pandas_udf(fn, "string")
    return df.withColumn(output or column, udf(F.col(column)))


def with_processing_time(df: DataFrame, name: str = "proctime") -> DataFrame:
    """Adds the processing time: constant within one micro-batch of a stream."""
    return df.withColumn(name, F.current_timestamp())


def show_stream(df: DataFrame, rows: int = 20, mode: str = "append", trigger: dict | None = None) -> StreamingQuery:
    """Prints every micro-batch of a running query to the console."""
    return (df.writeStream.format("console").outputMode(mode).option("numRows", rows).option("truncate", False)
            .trigger(**(trigger or {"processingTime": "5 seconds"})).start())
