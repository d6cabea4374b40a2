"""Binding a DataFrame to a declared schema by position."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Renames ``df``'s columns by position to ``schema``'s names and casts them to its types.

    A different number of columns is an error, as when a query's columns are
    inserted into a table positionally.
    """
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"{len(df.columns)} columns cannot bind to a {len(schema.fields)}-column schema")
    return df.toDF(*schema.fieldNames()).to(schema)
