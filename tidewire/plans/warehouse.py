"""Jobs over the warehouse names table: cleaning, profiling and export as messages.

``warehouse_names(name_id, full_name, simple_name)`` holds registered and
short names of organisations; ``name_id`` is unique.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewire.functions.text import (
    ends_with_any, is_blank, is_empty, render_template, starts_with_any)
from tidewire.operators.ranges import numbered_within
from tidewire.sources.topics import read_table

WAREHOUSE_TABLE = "warehouse_names"
TEXT_COLUMNS = ("full_name", "simple_name")

# Suffixes of registered company names that the default tagging looks for.
DEFAULT_SUFFIXES = ("co., ltd.", "group", "有限公司")
DEFAULT_PREFIXES = ("the",)


def completeness_profile_frame(names: DataFrame, columns: tuple[str, ...] = TEXT_COLUMNS) -> DataFrame:
    """Empty and blank cell counts per column, plus rows where any or all cells are so.

    One aggregate pass of conditional counts; the per-column rows are spread
    out from its single result row.
    """
    empties = [is_empty(c) for c in columns]
    blanks = [is_blank(c) for c in columns]

    def any_of(cs: list[Column]) -> Column:
        out = cs[0]
        for c in cs[1:]:
            out = out | c
        return out

    def all_of(cs: list[Column]) -> Column:
        out = cs[0]
        for c in cs[1:]:
            out = out & c
        return out

    measures = []
    labels = list(columns) + ["*any*", "*all*"]
    for i, (e, b) in enumerate(zip(empties + [any_of(empties), all_of(empties)],
                                   blanks + [any_of(blanks), all_of(blanks)])):
        measures += [F.count_if(e).alias(f"e{i}"), F.count_if(b).alias(f"b{i}")]
    totals = names.agg(*measures)
    rows = F.array(*[F.struct(F.lit(name).alias("column_name"), F.col(f"e{i}").alias("empty_cells"),
                              F.col(f"b{i}").alias("blank_cells")) for i, name in enumerate(labels)])
    return totals.select(F.inline(rows))


def normalize_missing_frame(names: DataFrame, default_text: str = "-") -> DataFrame:
    """Empty ``full_name`` becomes NULL; NULL ``simple_name`` becomes ``default_text``."""
    return names.select("name_id",
                        F.nullif(F.col("full_name"), F.lit("")).alias("full_name"),
                        F.coalesce(F.col("simple_name"), F.lit(default_text)).alias("simple_name"))


def match_affixes_frame(names: DataFrame, prefixes: tuple[str, ...] = DEFAULT_PREFIXES,
                        suffixes: tuple[str, ...] = DEFAULT_SUFFIXES) -> DataFrame:
    """Tags names starting with any prefix or ending with any suffix, ignoring case."""
    return names.select("name_id",
                        starts_with_any("full_name", list(prefixes)).alias("starts_match"),
                        ends_with_any("full_name", list(suffixes)).alias("ends_match"))


def render_template_frame(names: DataFrame, template: str = "{} ({})",
                          columns: tuple[str, ...] = TEXT_COLUMNS) -> DataFrame:
    """A display label per row from ``template`` filled with ``columns``."""
    return names.select("name_id", render_template(template, list(columns)).alias("label"))


def sparse_json(columns: tuple[str, ...] = TEXT_COLUMNS) -> Column:
    """JSON object of the named text columns, leaving out NULL and empty values."""
    pairs = []
    for c in columns:
        pairs += [F.lit(c), F.col(c)]
    return F.to_json(F.map_filter(F.create_map(*pairs),
                                  lambda k, v: v.isNotNull() & (F.length(v) > 0)))


def numbered_head(names: DataFrame, limit: int) -> DataFrame:
    """The ``limit`` rows with the smallest ``name_id``, numbered ``r1`` from 1.

    A per-task top-k followed by one merge of at most ``limit`` rows per
    task; only the ``limit`` survivors are numbered, in a single small task.
    """
    head = names.orderBy("name_id").limit(limit)
    return head.withColumn("r1", F.row_number().over(Window.orderBy("name_id")))


def _by_r1(a: Column, b: Column) -> Column:
    return F.when(a["r1"] < b["r1"], -1).when(a["r1"] > b["r1"], 1).otherwise(0)


def bucket_collect_frame(names: DataFrame, limit: int = 10000, buckets: int = 1000) -> DataFrame:
    """Per bucket ``g = r1 mod buckets``: the bucket's rows as name maps, in ``r1`` order."""
    head = numbered_head(names, limit).withColumn("g", F.pmod(F.col("r1"), F.lit(buckets)).cast("int"))
    row_map = F.create_map(F.lit("full_name"), F.col("full_name"), F.lit("simple_name"), F.col("simple_name"))
    return (head.groupBy("g")
            .agg(F.array_sort(F.collect_list(F.struct(F.col("r1"), row_map.alias("m"))), _by_r1).alias("rows"))
            .select("g", F.transform("rows", lambda r: r["m"]).alias("rows")))


def _messages(numbered: DataFrame, partitions: int) -> DataFrame:
    """Adds key, partition and value of each row's message; ``i`` is its number within its bucket."""
    return numbered.select(
        "*", F.col("i").cast("string").alias("msg_key"), F.pmod("i", F.lit(partitions)).cast("int").alias("msg_partition"),
        sparse_json().alias("value"))


def table_export_frame(names: DataFrame, limit: int = 10000, buckets: int = 1000,
                       partitions: int = 2) -> DataFrame:
    """Keyed messages of the first ``limit`` rows, numbered within ``r1 mod buckets``."""
    head = numbered_head(names, limit).withColumn("g", F.pmod(F.col("r1"), F.lit(buckets)).cast("int"))
    numbered = head.withColumn("i", F.row_number().over(Window.partitionBy("g").orderBy("r1")) - 1)
    return _messages(numbered, partitions).select("g", "msg_key", "msg_partition", "value")


def rows_to_messages_frame(names: DataFrame, buckets: int = 1000, partitions: int = 2,
                           ranges: int | None = None) -> DataFrame:
    """Keyed messages of every row, numbered within ``name_id mod buckets``.

    Several tasks number each bucket, one for each range of ``name_id``, so
    few buckets or very many rows do not make a task large.
    """
    bucketed = names.select("name_id", *TEXT_COLUMNS, F.pmod("name_id", F.lit(buckets)).cast("int").alias("g"))
    numbered = numbered_within(bucketed, "g", "name_id", "i", ranges)
    return _messages(numbered, partitions).select("name_id", "g", "msg_key", "msg_partition", "value")


def _names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, WAREHOUSE_TABLE)


def completeness_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Empty and blank cell counts of the warehouse names."""
    return completeness_profile_frame(_names(spark, tables_dir))


def normalize_missing(spark: SparkSession, tables_dir: str, default_text: str = "-") -> DataFrame:
    """Warehouse names with the missing-value policy applied."""
    return normalize_missing_frame(_names(spark, tables_dir), default_text)


def match_affixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prefix and suffix tags of the warehouse full names."""
    return match_affixes_frame(_names(spark, tables_dir))


def render_template_labels(spark: SparkSession, tables_dir: str, template: str = "{} ({})") -> DataFrame:
    """A display label per warehouse row from a template."""
    return render_template_frame(_names(spark, tables_dir), template)


def bucket_collect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first warehouse rows gathered per bucket as ordered name maps."""
    return bucket_collect_frame(_names(spark, tables_dir))


def rows_to_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed messages of every warehouse row, numbered within buckets."""
    return rows_to_messages_frame(_names(spark, tables_dir))
