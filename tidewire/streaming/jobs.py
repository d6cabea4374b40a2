"""Long-running stream jobs.

Every job reads a topic as a stream, applies the same transformation as its
batch form, and writes through a sink that tolerates a replayed micro-batch:
appends of closed windows, keyed merges, or transactional loads.  Each job
takes a checkpoint folder; restarting with the same folder resumes without
losing or recounting records.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewire.functions.times import FEED_OFFSET, epoch_to_instant, epoch_to_wall, hh_mm, local_date, offset_seconds
from tidewire.operators.schema import conform
from tidewire.plans import batches, behavior, clicks, documents, news
from tidewire.plans.topics import quarantine_frame
from tidewire.sinks import jdbc
from tidewire.sinks.files import batch_name
from tidewire.sources.topics import TopicSource

BatchWriter = Callable[[DataFrame, int], None]


def _start(df: DataFrame, write: BatchWriter, checkpoint: str, mode: str,
           trigger: dict | None) -> StreamingQuery:
    return (df.writeStream.outputMode(mode).foreachBatch(write)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "5 seconds"})).start())


def event_time_stories(stream: DataFrame, clock: int | None = None, offset: str = FEED_OFFSET,
                       delay: str = "1 minute") -> DataFrame:
    """Decoded stories with ``event_time`` (the push time) under a watermark of ``delay``.

    The delay-to-now is projected before any aggregate; stories without a push
    time never enter the stateful part.
    """
    stories = news.with_delays(news.decode_latency_fields(stream, offset), clock)
    return (stories.withColumn("event_time", epoch_to_instant("push_s")).where("event_time is not null")
            .withWatermark("event_time", delay))


def windowed_latency(stories: DataFrame, width_s: int = 60, offset: str = FEED_OFFSET) -> DataFrame:
    """Feed latency per tumbling event-time window, vendor and site; each window emitted once.

    Windows are aligned to wall-clock time at ``offset`` so that one-day
    windows start at local midnight.
    """
    shift = (-offset_seconds(offset)) % width_s
    window = F.window("event_time", f"{width_s} seconds", startTime=f"{shift} seconds")
    agg = stories.groupBy(window.alias("w"), "vendor", "site_name").agg(*news.latency_measures())
    start_s = F.unix_seconds(F.col("w.start"))
    first = (epoch_to_wall(start_s, offset).alias("start_push_time") if width_s < 86400
             else local_date(start_s, offset).alias("start_day"))
    return agg.select(first, "vendor", "site_name", "count", "gather_delay", "report_delay", "push_delay")


def start_feed_latency(spark: SparkSession, source: TopicSource, target: jdbc.JdbcTarget, checkpoint: str,
                       width_s: int = 60, clock: int | None = None, runner: jdbc.StatementRunner | None = None,
                       trigger: dict | None = None) -> StreamingQuery:
    """Appends each closed feed-latency window to a database table, exactly once.

    Append mode emits a window once the watermark passes its end; rows later
    than that are dropped by the watermark and reported by the late-rows job.
    Each micro-batch's windows are written with its batch id, replacing any
    rows an interrupted attempt of the same batch left, so a restart from the
    checkpoint neither loses nor double-counts a window.  ``clock`` fixes the
    "now" of the push delay; by default it is the processing time.
    """
    agg = windowed_latency(event_time_stories(source.read_stream(spark), clock), width_s)
    run = runner or jdbc.jvm_statement_runner(spark, target)

    def write(batch: DataFrame, batch_id: int) -> None:
        jdbc.replace_batch(batch, target, batch_name(spark, checkpoint, batch_id), run)
    return _start(agg, write, checkpoint, "append", trigger)


def _load_with_quarantine(spark: SparkSession, source: TopicSource, to_rows: Callable[[DataFrame], DataFrame],
                          target: jdbc.JdbcTarget, quarantine_path: str, checkpoint: str,
                          runner: jdbc.StatementRunner | None, trigger: dict | None) -> StreamingQuery:
    run = runner or jdbc.jvm_statement_runner(spark, target)

    def write(batch: DataFrame, batch_id: int) -> None:
        name = batch_name(spark, checkpoint, batch_id)
        batch.persist()
        try:
            jdbc.replace_batch(to_rows(batch), target, name, run)
            quarantine_frame(batch, "object").write.mode("overwrite").parquet(f"{quarantine_path}/batch={name}")
        finally:
            batch.unpersist()
    return _start(source.read_stream(spark), write, checkpoint, "append", trigger)


def start_news_flatten(spark: SparkSession, source: TopicSource, target: jdbc.JdbcTarget, quarantine_path: str,
                       checkpoint: str, runner: jdbc.StatementRunner | None = None,
                       trigger: dict | None = None) -> StreamingQuery:
    """Appends news header rows to a database table; undecodable records go to quarantine.

    Quarantined records keep topic, partition, offset, the reason and the raw
    value.  Both outputs are replaced per micro-batch id, so a replay writes
    nothing twice.
    """
    return _load_with_quarantine(spark, source, news.news_flatten_frame, target, quarantine_path, checkpoint,
                                 runner, trigger)


def start_nested_flatten(spark: SparkSession, source: TopicSource, target: jdbc.JdbcTarget,
                         target_schema, quarantine_path: str, checkpoint: str,
                         runner: jdbc.StatementRunner | None = None,
                         trigger: dict | None = None) -> StreamingQuery:
    """Appends flattened documents to a table whose columns are bound by position.

    ``target_schema`` names and types the table's columns in order; a query
    with another number of columns is rejected before anything is written.
    """
    return _load_with_quarantine(
        spark, source, lambda b: conform(documents.nested_flatten_frame(b), target_schema), target,
        quarantine_path, checkpoint, runner, trigger)


def pv_uv_updates(envelope: DataFrame, offset: str = FEED_OFFSET, visitor_lifetime: str | None = None) -> DataFrame:
    """Running per-day PV, exact UV and latest click time of a click topic read as a stream.

    Views and first sightings of an address are stacked and summed: a
    deduplicated (day, address) stream contributes 1 to UV once, so the state
    holds one row per day plus one per (day, address) ever seen.

    With ``visitor_lifetime``, such as "3 days", the state of an address ends
    once clicks arrive that much later than its first of that day, which
    bounds the state.  UV stays exact for days whose clicks all arrive within
    that time; an address that comes back to the same day later may count
    again, also among the clicks without a day.  Arrival, not the day a client
    claims, decides, so a wrong date cannot end the state early.  An address
    first seen in clicks that arrive out of order by more than the lifetime is
    not counted.  A running stream keeps the setting it was started with:
    changing it needs a new checkpoint.
    """
    clock = ("timestamp",) if visitor_lifetime else ()
    visits = clicks.decode_clicks(envelope, keep=clock, columns=clicks.VISIT_COLUMNS).select(
        *clock, F.col("p_dt").alias("summary_date"), "client_ip", "c_time")
    visitor, seen = ["summary_date", "client_ip"], visits.where(F.col("client_ip").isNotNull())
    seen = (seen.withWatermark("timestamp", visitor_lifetime).dropDuplicatesWithinWatermark(visitor) if visitor_lifetime
            else seen.dropDuplicates(visitor))
    views = visits.select("summary_date", F.col("client_ip").isNotNull().cast("long").alias("pv"),
                          F.lit(0).cast("long").alias("uv"), "c_time")
    firsts = seen.select("summary_date", F.lit(0).cast("long").alias("pv"), F.lit(1).cast("long").alias("uv"),
                         F.lit(None).cast("bigint").alias("c_time"))
    return (views.unionByName(firsts).groupBy("summary_date")
            .agg(F.sum("pv").alias("pv"), F.sum("uv").alias("uv"), F.max("c_time").alias("last_c"))
            .select("summary_date", hh_mm("last_c", offset).alias("summary_min"), "pv", "uv",
                    F.date_format(F.current_timestamp(), "yyyy-MM-dd HH:mm:ss").alias("current_times")))


def start_daily_pv_uv(spark: SparkSession, source: TopicSource, target: jdbc.JdbcTarget, checkpoint: str,
                      runner: jdbc.StatementRunner, trigger: dict | None = None,
                      visitor_lifetime: str | None = None) -> StreamingQuery:
    """Upserts one row per partition day into a database table as clicks arrive.

    The merge key is ``summary_date``, matched null-safely so that clicks
    without a day keep a row of their own.  ``visitor_lifetime`` bounds the
    state (see :func:`pv_uv_updates`); by default visitors are never forgotten.
    """
    updates = pv_uv_updates(source.read_stream(spark), visitor_lifetime=visitor_lifetime)

    def write(batch: DataFrame, _id: int) -> None:
        jdbc.upsert(batch, target, ["summary_date"], runner)
    return _start(updates, write, checkpoint, "update", trigger)


# Stored (day, address, minute) rows; partition values are read back as text.
CURVE_HISTORY_DDL = ("summary_date string, client_ip string, summary_min string, views bigint, last_c bigint, "
                     "day_bucket int, batch string")
# Days are stored in so many folders by a hash, which bounds the folders a batch writes and the filter it reads by.
DAY_BUCKETS = 64


def curve_history(spark: SparkSession, path: str, buckets: Sequence[int]) -> DataFrame:
    """The stored rows of the days in ``buckets``; other folders are not read."""
    return spark.read.schema(CURVE_HISTORY_DDL).parquet(path).where(F.col("day_bucket").isin(list(buckets)))


def start_pv_uv_curve(spark: SparkSession, source: TopicSource, target: jdbc.JdbcTarget, history_path: str,
                      checkpoint: str, runner: jdbc.StatementRunner | None = None,
                      trigger: dict | None = None) -> StreamingQuery:
    """Keeps the cumulative per-minute PV/UV curve of every day current in a database table.

    Each micro-batch reduces its clicks to one row per (day, address, minute)
    and stores them under ``history_path``, partitioned by a hash of the day and
    by batch (a replayed batch overwrites its own partitions).  The curve is then
    recomputed for the days the batch touched only, from their stored rows,
    and merged by (day, minute), a NULL day matching a NULL day.  A late
    click that moves a visitor's first minute earlier is so reflected in
    every later minute of its day.
    """
    run = runner or jdbc.jvm_statement_runner(spark, target)
    stream = clicks.decode_clicks(source.read_stream(spark), columns=clicks.VISIT_COLUMNS)

    def write(batch: DataFrame, batch_id: int) -> None:
        bucket = F.pmod(F.hash("summary_date"), F.lit(DAY_BUCKETS))
        reduced = (clicks.reduce_visits(clicks.minute_clicks(batch, decoded=True), "summary_min")
                   .withColumn("day_bucket", bucket)
                   .withColumn("batch", F.lit(batch_name(spark, checkpoint, batch_id)))).persist()
        try:
            (reduced.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("day_bucket", "batch").parquet(history_path))
            touched = reduced.select(F.col("summary_date").alias("day")).distinct()
            buckets = [r["day_bucket"] for r in reduced.select("day_bucket").distinct().collect()]
            stored = curve_history(spark, history_path, buckets)
            history = stored.join(touched, stored["summary_date"].eqNullSafe(touched["day"]), "left_semi")
            curve = clicks.curve_from_steps(clicks.steps_from_reduced(history, "summary_min"))
            jdbc.upsert(curve.drop("current_times"), target, ["summary_date", "summary_min"], run)
        finally:
            reduced.unpersist()
    return _start(stream, write, checkpoint, "append", trigger)


def changelog_rows(new_rows: DataFrame, stored: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Withdraw/add pairs for the rows of ``new_rows`` that differ from ``stored``.

    ``is_add`` false carries the stored row, true the new one; a key not stored
    before only gets the add.  Unchanged rows give nothing, so replaying a batch
    whose result was already stored emits no change.
    """
    new = new_rows.select(F.col(key).alias("__key"), F.struct(*columns).alias("new"))
    old = stored.select(F.col(key).alias("__stored_key"), F.struct(*columns).alias("old"))
    changed = (new.join(old, F.col("__key").eqNullSafe(F.col("__stored_key")), "left")
               .where(F.col("old").isNull() | ~F.col("old").eqNullSafe(F.col("new"))))
    events = F.array(F.struct(F.lit(0).alias("seq"), F.lit(False).alias("is_add"), F.col("old").alias("r")),
                     F.struct(F.lit(1).alias("seq"), F.lit(True).alias("is_add"), F.col("new").alias("r")))
    return (changed.select(F.inline(events)).where(F.col("r").isNotNull())
            .select("seq", "is_add", *[F.col(f"r.{c}").alias(c) for c in columns]))


def start_pv_uv_changelog(spark: SparkSession, source: TopicSource, snapshot: jdbc.JdbcTarget,
                          runner: jdbc.StatementRunner, emit: BatchWriter, checkpoint: str,
                          trigger: dict | None = None, visitor_lifetime: str | None = None) -> StreamingQuery:
    """Emits the daily PV/UV aggregate as a retract/add changelog while clicks arrive.

    The stream keeps the running aggregate; each micro-batch's changed days are
    compared with a stored snapshot (one row per day, a NULL day matching a
    NULL day), the differences go to ``emit`` and the snapshot is merged.
    ``visitor_lifetime`` bounds the state (see :func:`pv_uv_updates`).
    """
    updates = pv_uv_updates(source.read_stream(spark), visitor_lifetime=visitor_lifetime)
    columns = ["summary_date", "summary_min", "pv", "uv"]

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*columns)
        rows.persist()
        try:
            jdbc.create_if_missing(jdbc.with_row_key(rows, ["summary_date"]), snapshot)
            stored = jdbc.read_ranges(spark, snapshot)
            emit(changelog_rows(rows, stored, "summary_date", columns), batch_id)
            jdbc.upsert(rows, snapshot, ["summary_date"], runner)
        finally:
            rows.unpersist()
    return _start(updates, write, checkpoint, "update", trigger)


def start_user_counts(spark: SparkSession, source: TopicSource, targets: Sequence[jdbc.JdbcTarget],
                      checkpoint: str, runner_for: Callable[[jdbc.JdbcTarget], jdbc.StatementRunner],
                      trigger: dict | None = None) -> StreamingQuery:
    """Keeps per-user record counts current in every target table.

    The micro-batch of changed counts is computed once, persisted and merged
    into each table; merging the same batch again leaves the tables unchanged.
    """
    counts = behavior.user_activity_counts_frame(source.read_stream(spark))

    def write(batch: DataFrame, _id: int) -> None:
        batch.persist()
        try:
            for target in targets:
                jdbc.upsert(batch, target, ["user_id"], runner_for(target))
        finally:
            batch.unpersist()
    return _start(counts, write, checkpoint, "update", trigger)


def start_latest_by_uuid(spark: SparkSession, source: TopicSource, target: jdbc.JdbcTarget, checkpoint: str,
                         runner: jdbc.StatementRunner, trigger: dict | None = None) -> StreamingQuery:
    """Upserts the latest received version of every story by uuid.

    Each micro-batch is reduced to its latest arrival per uuid, then merged
    under the condition that it arrived later than the stored row, so an older
    arrival never overwrites a newer one and a replayed batch changes nothing.
    """
    def write(batch: DataFrame, _id: int) -> None:
        latest = news.news_latest_by_uuid_frame(batch, with_arrival=True)
        jdbc.upsert(latest, target, ["uuid"], runner, order=news.ARRIVAL_ORDER)
    stream = source.read_stream(spark)
    return _start(stream, write, checkpoint, "append", trigger)


def start_vendor_counts(spark: SparkSession, source: TopicSource, plain: BatchWriter, tagged: BatchWriter,
                        checkpoint: str, tag: tuple[str, str] = ("uio", "aaa"),
                        trigger: dict | None = None) -> StreamingQuery:
    """Feeds per-vendor push-time counts to two outputs from one read.

    ``plain`` receives ``vendor, counts``; ``tagged`` the same rows with the
    constant column.  The two writes are not atomic together.
    """
    counts = news.vendor_counts_frame(source.read_stream(spark))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            plain(batch, batch_id)
            tagged(news.tag_constant(batch, *tag), batch_id)
        finally:
            batch.unpersist()
    return _start(counts, write, checkpoint, "update", trigger)


def load_batches_once(spark: SparkSession, envelope: DataFrame, rows_target: jdbc.JdbcTarget,
                      ledger_target: jdbc.JdbcTarget, runner: jdbc.StatementRunner,
                      group: str = batches.DEFAULT_GROUP) -> None:
    """Loads the messages past the ledger's offsets and advances the ledger, atomically.

    Executors stage the message rows and the new offsets; one transaction then
    inserts the rows still past the ledger's current offsets and moves the
    ledger.  A failure before commit leaves both tables as they were; a rerun
    after success finds nothing past the new offsets.
    """
    ledger = jdbc.read_ranges(spark, ledger_target)
    rows = batches.exactly_once_rows(envelope, ledger, group)
    moved = batches.ledger_moves(batches.from_stored_offsets(envelope, ledger, group), group)
    jdbc.create_if_missing(rows, rows_target)
    rows_stage, ledger_stage = jdbc.stage(rows, rows_target), jdbc.stage(moved, ledger_target)
    q = rows_target.quoted
    cols = ", ".join(map(q, rows.columns))
    # Insert only rows still at or past the ledger's offset at commit time, so
    # a concurrent or repeated load cannot insert a row twice.
    insert = (f"INSERT INTO {rows_target.table} ({cols}) SELECT {', '.join('s.' + q(c) for c in rows.columns)} "
              f"FROM {rows_stage} s WHERE NOT EXISTS (SELECT 1 FROM {ledger_target.table} l "
              f"WHERE l.{q('topic_group')} = {jdbc.text_literal(group)} AND l.{q('partition_num')} = s.{q('partition')} "
              f"AND l.{q('offsets')} > s.{q('offset')})")
    merge = jdbc.merge_statement(ledger_target, ledger_stage, "topic_group_partition", moved.columns)
    jdbc.run_staged(runner, [insert, merge], rows_stage, ledger_stage)
