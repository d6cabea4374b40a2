"""Stream jobs whose late records change results that are already stored.

Each keeps what it needs to work out a result again: visits as pieces that can be
merged, story records and item counts in the shared storage.  A micro-batch that
comes again after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewire.plans import behavior, clicks, news
from tidewire.sinks import catalog, jdbc
from tidewire.sinks.files import batch_name
from tidewire.sources.topics import TopicSource


def _start(spark: SparkSession, source: TopicSource, write, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    """Runs ``write(records, name)`` for each micro-batch; ``name`` is the same when a batch comes again."""
    def named(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write(batch, batch_name(spark, checkpoint, batch_id))
        finally:
            batch.unpersist()

    return (source.read_stream(spark).writeStream.foreachBatch(named).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "5 seconds"})).start())


# --------------------------------------------------------------------------
# Visits

_CLICK_FIELDS = ("arrived", "partition", "offset", "action")


def _stored_visits(visits: DataFrame) -> DataFrame:
    """Visits as rows of a database table: the reported columns, and the clicks at both ends."""
    shown = [F.timestamp_seconds("start_s").alias("visit_start"), F.timestamp_seconds("end_s").alias("visit_end")]
    ends = [F.col(f"{end}.{f}").alias(f"{end}_{f}") for end in ("entry", "exit") for f in _CLICK_FIELDS]
    return jdbc.with_row_key(visits.select("client_ip", *shown, "clicks", "start_s", "end_s", *ends), ["client_ip"])


def _read_visits(rows: DataFrame) -> DataFrame:
    ends = [F.struct(*[F.col(f"{end}_{f}").alias(f) for f in _CLICK_FIELDS]).alias(end) for end in ("entry", "exit")]
    return rows.select("client_ip", "start_s", "end_s", "clicks", *ends)


def update_visits(records: DataFrame, batch: str, target: jdbc.JdbcTarget, runner: jdbc.StatementRunner,
                  gap_s: int = clicks.VISIT_GAP_S, horizon_s: int | None = None) -> None:
    """Merges the clicks of a micro-batch into the stored visits.

    Only visitors with new clicks are read again; their visits are replaced in
    one transaction, which also notes the batch's name, so that no click counts
    twice.  With ``horizon_s``, clicks that much older than the latest stored
    one are left out, and visits from before then are neither read nor changed.
    """
    spark, key = records.sparkSession, target.quoted(jdbc.ROW_KEY)
    noted = target.with_table(f"{target.table}_BATCHES")
    name = spark.createDataFrame([(batch,)], "batch_id string")
    jdbc.create_if_missing(name, noted)
    literal, batch_id = jdbc.text_literal(batch), target.quoted("batch_id")
    if not jdbc.read_query(spark, noted, f"SELECT {batch_id} FROM {noted.table} WHERE {batch_id} = {literal}").isEmpty():
        return
    pieces = clicks.visit_pieces(records)
    jdbc.create_if_missing(_stored_visits(pieces), target)
    recent = ""
    if horizon_s is not None:
        end_s = target.quoted("end_s")
        latest = jdbc.read_query(spark, target, f"SELECT MAX({end_s}) AS latest FROM {target.table}").first()[0]
        if latest is not None:
            # A click at the horizon may still join a visit that ended just before it.
            recent = f" AND {end_s} > {int(latest) - horizon_s - gap_s}"
            pieces = pieces.where(F.col("start_s") >= int(latest) - horizon_s)
    touched = jdbc.stage(jdbc.with_row_key(pieces.select("client_ip").distinct(), ["client_ip"]).select(jdbc.ROW_KEY), target)
    of_touched = f"{key} IN (SELECT {key} FROM {touched}){recent}"
    stored = _read_visits(jdbc.read_query(spark, target, f"SELECT * FROM {target.table} WHERE {of_touched}"))
    merged = _stored_visits(clicks.merge_visits(stored.unionByName(pieces), gap_s))
    staged, columns = jdbc.stage(merged, target), ", ".join(map(target.quoted, merged.columns))
    jdbc.run_staged(runner, [f"DELETE FROM {target.table} WHERE {of_touched}",
                             f"INSERT INTO {target.table} ({columns}) SELECT {columns} FROM {staged}",
                             f"INSERT INTO {noted.table} ({batch_id}) VALUES ({literal})"], staged, touched)


def start_visitor_sessions(spark: SparkSession, source: TopicSource, target: jdbc.JdbcTarget, checkpoint: str,
                           runner: jdbc.StatementRunner | None = None, gap_s: int = clicks.VISIT_GAP_S,
                           horizon_s: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Keeps the visits of the click log current in a database table; see :func:`update_visits`.

    A late click may extend a visit or join two, of which one row then goes.
    """
    run = runner or jdbc.jvm_statement_runner(spark, target)
    return _start(spark, source, lambda batch, name: update_visits(batch, name, target, run, gap_s, horizon_s), checkpoint, trigger)


# --------------------------------------------------------------------------
# Story versions

RECORD_DDL = ("uuid string, timestamp timestamp, partition int, offset bigint, title string, content string, "
              "repeat_count int, bucket int, batch string")
HISTORY_DDL = ("uuid string, version int, valid_from timestamp, valid_to timestamp, partition int, offset bigint, "
               "title string, content string, repeat_count int, bucket int")


def _keep(rows: DataFrame, path: str, by: str) -> list[int]:
    """Stores a batch's rows in folders by ``by`` and batch, in place of an earlier attempt's; returns the values of ``by``."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by, "batch").parquet(path)
    return [r[0] for r in rows.select(by).distinct().collect()]


def update_versions(records: DataFrame, batch: str, table: str, records_path: str, buckets: int = 64) -> None:
    """Works out the histories again for the buckets of stories that a micro-batch touches.

    A late record may split an old version, and what follows it may be a repeat
    that no version shows; so all records are kept under ``records_path``.
    """
    rows = news.story_records(records).withColumn("bucket", F.pmod(F.xxhash64("uuid"), F.lit(buckets)).cast("int")).withColumn(
        "batch", F.lit(batch))
    touched = _keep(rows, records_path, "bucket")
    if touched:
        stored = records.sparkSession.read.schema(RECORD_DDL).parquet(records_path).where(F.col("bucket").isin(touched))
        history = news.story_versions(stored).withColumn("bucket", F.pmod(F.xxhash64("uuid"), F.lit(buckets)).cast("int"))
        catalog.overwrite_partitions(history, table)


def start_story_history(spark: SparkSession, source: TopicSource, database: str, table: str, records_path: str, checkpoint: str,
                        buckets: int = 64, trigger: dict | None = None) -> StreamingQuery:
    """Keeps every version of each story in a catalog table, which is created when missing.

    The table is partitioned by a hash of the story (``bucket``).  A new version
    closes the one before it.
    """
    catalog.ensure_database(spark, database)
    name = catalog.ensure_table(spark, database, table, HISTORY_DDL, partitioned_by="bucket")
    return _start(spark, source, lambda batch, number: update_versions(batch, number, name, records_path, buckets), checkpoint, trigger)


# --------------------------------------------------------------------------
# Hot items

SLICE_DDL = "slice_s bigint, item_id bigint, views bigint, day int, batch string"


def update_hot_items(records: DataFrame, batch: str, target: jdbc.JdbcTarget, runner: jdbc.StatementRunner, slices_path: str) -> None:
    """Ranks the windows again that a micro-batch's page views fall into.

    The batch's counts per slice are kept under ``slices_path`` by day; only the
    days around them are read back.
    """
    day = F.floor(F.col("slice_s") / 86_400).cast("int")
    slices = behavior.item_views(records).withColumn("day", day).withColumn("batch", F.lit(batch))
    days = _keep(slices, slices_path, "day")
    if not days:
        return
    near = sorted({d + k for d in days for k in (-1, 0, 1)})
    stored = records.sparkSession.read.schema(SLICE_DDL).parquet(slices_path).where(F.col("day").isin(near))
    touched = behavior.rank_items(slices.select("slice_s", "item_id", "views"), top=1).select("window_end")
    # The window's end as text is compared exactly in every database.
    ranked = (behavior.rank_items(stored).join(touched, "window_end", "left_semi")
              .withColumn("window_key", F.unix_seconds("window_end").cast("string")))
    jdbc.create_if_missing(ranked, target)
    staged = jdbc.stage(ranked, target)
    jdbc.run_staged(runner, jdbc.replace_statements(target, staged, ranked.columns, "window_key",
                                                    f"SELECT {target.quoted('window_key')} FROM {staged}"), staged)


def start_hot_items(spark: SparkSession, source: TopicSource, target: jdbc.JdbcTarget, slices_path: str, checkpoint: str,
                    runner: jdbc.StatementRunner | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Keeps the most viewed items of each past hour current in a database table."""
    run = runner or jdbc.jvm_statement_runner(spark, target)
    return _start(spark, source, lambda batch, name: update_hot_items(batch, name, target, run, slices_path), checkpoint, trigger)
