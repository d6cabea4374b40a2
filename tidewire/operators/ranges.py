"""Work over one long order, shared among tasks by ranges of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewire.session import shared_root


def in_ranges(rows: DataFrame, *order: str, ranges: int | None = None) -> DataFrame:
    """``rows`` with ``range_no``: all rows of a range come, in ``order``, before those of the next one.

    Spark samples the order to make ranges of about equal size, as many as
    there are shuffle partitions unless ``ranges`` is given; only rows that are
    equal in the whole order must share one.  The result is checkpointed, since
    another sample could draw other borders.  ``rows`` are read twice, so
    checkpoint them before if they are costly.
    """
    shared_root(rows.sparkSession)
    ranges = ranges or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartitionByRange(ranges, *order).withColumn("range_no", F.spark_partition_id()).checkpoint()


def numbered_within(rows: DataFrame, group: str, order: str, name: str, ranges: int | None = None) -> DataFrame:
    """``rows`` with ``name``: their number, from 0, among the rows of the same ``group`` in ``order``.

    Rows are numbered inside each range of the order, and the group's rows of
    the ranges before are added, so that many tasks can number one large
    group.  Rows with a NULL group form a group of their own.
    """
    dealt = in_ranges(rows, order, ranges=ranges)
    inside = Window.partitionBy(group, "range_no").orderBy(order)
    ranges_before = Window.partitionBy("of_group").orderBy("of_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (dealt.groupBy(F.col(group).alias("of_group"), F.col("range_no").alias("of_range")).agg(F.count("*").alias("size"))
             .select("of_group", "of_range", F.coalesce(F.sum("size").over(ranges_before), F.lit(0)).alias("earlier")))
    same = F.col(group).eqNullSafe(F.col("of_group")) & (F.col("range_no") == F.col("of_range"))
    return (dealt.withColumn(name, F.row_number().over(inside) - 1).join(sizes, same)
            .withColumn(name, F.col(name) + F.col("earlier")).drop("range_no", "of_group", "of_range", "earlier"))
