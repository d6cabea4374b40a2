"""Jobs over the news feed: feed latency and the decoded-news tables.

The news topic carries one JSON object per story push: vendor, platform,
``push_time`` (epoch seconds, as a number or digit string), ``uuid``,
``table_type`` and a nested ``data`` object with site, gather and publish times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewire.functions.json import decode_objects
from tidewire.functions.text import strip_prefix, strip_suffix
from tidewire.functions.times import (
    FEED_OFFSET, ISO_T_FORMAT, ISO_T_PATTERN, LOCAL_TEXT_FORMAT, LOCAL_TEXT_PATTERN, duration_hms,
    epoch_to_instant, epoch_to_wall, floor_to, integer_mean, local_date, local_text_to_epoch)
from tidewire.operators.ranges import in_ranges
from tidewire.session import shared_root
from tidewire.sources.topics import read_topic

NEWS_TOPIC = "news_topic"

# Default "now" of the push-delay measure: 2026-03-16 00:00 UTC.
DEFAULT_CLOCK = 1773619200

# The fields of a news record, and those of its nested ``data`` object.
HEADER_FIELDS = {"vendor": T.StringType(), "platform": T.StringType(), "push_time": T.LongType(),
                 "uuid": T.StringType(), "table_type": T.StringType()}
DATA_FIELDS = {"site_name": T.StringType(), "gather_time": T.StringType(), "publish_time": T.StringType(),
               "post_id": T.StringType(), "news_url": T.StringType(), "title": T.StringType(),
               "repeat_count": T.IntegerType(), "comment_count": T.IntegerType(), "like_count": T.IntegerType()}
# Further fields of ``data`` that only some jobs read.
MORE_DATA_FIELDS = {"keywords": T.StringType(), "content": T.StringType()}
LATENCY_FIELDS = ("vendor", "site_name", "push_time", "gather_time", "publish_time")


def decode_news(envelope: DataFrame, *fields: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """News records that decode as JSON objects: ``keep`` columns and the named fields, typed.

    Only the named fields are parsed.
    """
    header = [T.StructField(f, HEADER_FIELDS[f]) for f in fields if f in HEADER_FIELDS]
    data = [T.StructField(f, {**DATA_FIELDS, **MORE_DATA_FIELDS}[f]) for f in fields if f not in HEADER_FIELDS]
    nested = [T.StructField("data", T.StructType(data))] if data else []
    return decode_objects(envelope, T.StructType(header + nested), keep=keep).select(
        *keep, *[f if f in HEADER_FIELDS else f"data.{f}" for f in fields])


def decode_latency_fields(envelope: DataFrame, offset: str = FEED_OFFSET) -> DataFrame:
    """Decoded stories with a push time: vendor, site and the three epochs.

    Columns: ``timestamp, vendor, site_name, push_s, gather_s, publish_s``.
    Bodies that are not JSON objects and stories without a push time drop out.
    """
    return latency_fields(decode_news(envelope, *LATENCY_FIELDS, keep=("timestamp",)), offset)


def latency_fields(stories: DataFrame, offset: str = FEED_OFFSET,
                   keep: tuple[str, ...] = ("timestamp",)) -> DataFrame:
    """The three epochs of stories that carry ``vendor, site_name, push_time`` (BIGINT) and text times."""
    return (stories
            .select(*keep, "vendor", "site_name", F.col("push_time").alias("push_s"),
                    local_text_to_epoch("gather_time", offset).alias("gather_s"),
                    local_text_to_epoch("publish_time", offset).alias("publish_s"))
            .where(F.col("push_s").isNotNull()))


def with_delays(stories: DataFrame, clock: int | None = DEFAULT_CLOCK) -> DataFrame:
    """Adds the three delays in seconds; ``clock`` NULL means the current time."""
    now = F.lit(clock).cast("bigint") if clock is not None else F.unix_timestamp()
    return stories.select(
        "*",
        (F.col("gather_s") - F.col("publish_s")).alias("gather_d"),
        (F.col("push_s") - F.col("gather_s")).alias("report_d"),
        (now - F.col("push_s")).alias("push_d"))


def latency_measures() -> list:
    """Story count and the three integer mean delays."""
    return [
        F.count(F.lit(1)).alias("count"),
        integer_mean("gather_d").alias("gather_delay"),
        integer_mean("report_d").alias("report_delay"),
        integer_mean("push_d").alias("push_delay"),
    ]


def latency_by_window(stories: DataFrame, width: int, offset: str = FEED_OFFSET) -> DataFrame:
    """Aggregates delayed stories per ``width``-second window, vendor and site.

    The window key is the window start in epoch seconds (``window_s``).  The
    aggregate is partial-then-final, so a hot site costs one partial row per
    map task before the shuffle.
    """
    return (stories
            .withColumn("window_s", floor_to("push_s", width, offset))
            .groupBy("window_s", "vendor", "site_name")
            .agg(*latency_measures()))


def feed_latency_frame(envelope: DataFrame, clock: int | None = DEFAULT_CLOCK,
                       offset: str = FEED_OFFSET) -> DataFrame:
    """Per minute of push time, vendor and site: count and integer mean delays."""
    return latency_per_minute(decode_latency_fields(envelope, offset), clock, offset)


def feed_latency_from_landed(landed: DataFrame, clock: int | None = DEFAULT_CLOCK,
                             offset: str = FEED_OFFSET) -> DataFrame:
    """Feed latency from news already decoded and landed by :func:`decoded_news_frame`."""
    return latency_per_minute(latency_fields(landed, offset), clock, offset)


def latency_per_minute(stories: DataFrame, clock: int | None, offset: str) -> DataFrame:
    """Count and integer mean delays per push minute, vendor and site."""
    agg = latency_by_window(with_delays(stories, clock), 60, offset)
    return agg.select(epoch_to_wall("window_s", offset).alias("start_push_time"),
                      "vendor", "site_name", "count", "gather_delay", "report_delay", "push_delay")


def feed_latency_daily_frame(envelope: DataFrame, clock: int | None = DEFAULT_CLOCK,
                             offset: str = FEED_OFFSET) -> DataFrame:
    """Per local day of push time, vendor and site: count and integer mean delays."""
    agg = latency_by_window(with_delays(decode_latency_fields(envelope, offset), clock), 86400, offset)
    return agg.select(local_date("window_s", offset).alias("start_day"),
                      "vendor", "site_name", "count", "gather_delay", "report_delay", "push_delay")


def feed_latency(spark: SparkSession, tables_dir: str, clock: int = DEFAULT_CLOCK) -> DataFrame:
    """Feed latency over the whole news topic, every window final."""
    return feed_latency_frame(read_topic(spark, tables_dir, NEWS_TOPIC), clock)


def feed_latency_daily(spark: SparkSession, tables_dir: str, clock: int = DEFAULT_CLOCK) -> DataFrame:
    """Daily feed latency over the whole news topic."""
    return feed_latency_daily_frame(read_topic(spark, tables_dir, NEWS_TOPIC), clock)


# --------------------------------------------------------------------------
# Decoded news tables

def decoded_news_frame(envelope: DataFrame) -> DataFrame:
    """Every decodable news record with all header and data fields typed, plus its UTC arrival day.

    Landing this once, partitioned by ``arrival_date``, lets later jobs read
    typed columns instead of parsing the bodies again; arrival-day folders
    prune reads of recent data.
    """
    return decode_news(
        envelope, "vendor", "platform", "push_time", "uuid", "table_type", "site_name", "post_id", "news_url", "title",
        "gather_time", "publish_time", "repeat_count", "comment_count", "like_count",
        keep=("partition", "offset", "timestamp")).withColumn(
        "arrival_date", local_date(F.unix_seconds("timestamp"), "+00:00"))


def json_decode_lenient_frame(envelope: DataFrame) -> DataFrame:
    """Typed news table; fields that are not integers where integers are due become NULL."""
    return decode_news(
        envelope, "vendor", "platform", "push_time", "uuid", "table_type", "site_name", "gather_time", "publish_time",
        "repeat_count", "comment_count", "like_count", keep=("partition", "offset"))


def news_flatten_frame(envelope: DataFrame) -> DataFrame:
    """Header fields and the nested post id of every decodable news record."""
    return decode_news(envelope, "vendor", "platform", "push_time", "uuid", "table_type", "post_id")


def news_headers_frame(envelope: DataFrame) -> DataFrame:
    """``vendor, uuid, site_name, push_time`` of every decodable news record."""
    return decode_news(envelope, "vendor", "uuid", "site_name", "push_time")


def vendor_counts_frame(envelope: DataFrame) -> DataFrame:
    """Per vendor text: records carrying a push time (vendors without any get 0)."""
    return (decode_news(envelope, "vendor", "push_time")
            .groupBy("vendor")
            .agg(F.count("push_time").alias("counts")))


def tag_constant(df: DataFrame, name: str = "uio", value: str = "aaa") -> DataFrame:
    """Adds a constant text column."""
    return df.withColumn(name, F.lit(value))


ARRIVAL_ORDER = ("timestamp", "partition", "offset")


def _arrival_key() -> Column:
    return F.struct(*[F.col(c) for c in ARRIVAL_ORDER])


def news_latest_by_uuid_frame(envelope: DataFrame, with_arrival: bool = False) -> DataFrame:
    """One row per story uuid: the fields of its latest arrival.

    ``max_by`` over the arrival key is a partial aggregate: each task keeps one
    candidate per uuid, so a story re-sent many times costs no more shuffle
    than one sent once.
    """
    fields = ("vendor", "site_name", "title", "repeat_count", "push_time")
    decoded = decode_news(envelope, "uuid", *fields, keep=ARRIVAL_ORDER).where(F.col("uuid").isNotNull())
    record = F.struct(*(["timestamp"] if with_arrival else []), "partition", "offset", *fields)
    return (decoded.groupBy("uuid")
            .agg(F.max_by(record, _arrival_key()).alias("r"))
            .select("uuid", "r.*"))


def first_arrival_by_uuid_frame(envelope: DataFrame) -> DataFrame:
    """One row per story uuid: its earliest arrival, with the body as text.

    This is what readers of a topic keyed by a stable record id see once
    they drop repeated ids.
    """
    decoded = decode_news(envelope, "uuid", keep=(*ARRIVAL_ORDER, "value")).where(F.col("uuid").isNotNull())
    record = F.struct("partition", "offset", F.col("value").cast("string").alias("value"))
    return (decoded.groupBy("uuid")
            .agg(F.min_by(record, _arrival_key()).alias("r"))
            .select("uuid", "r.*"))


def keyed_story_messages(envelope: DataFrame) -> DataFrame:
    """News bodies keyed by their story uuid, ready to publish with a stable record id.

    Records without a uuid text are not published.
    """
    decoded = decode_news(envelope, "uuid", keep=("value",)).where(F.col("uuid").isNotNull())
    return decoded.select(F.col("uuid").cast("binary").alias("key"), "value")


def read_once_by_key(stream: DataFrame, delay: str = "1 hour") -> DataFrame:
    """A reader's view of a keyed topic stream: each record id once.

    Repeats arriving within ``delay`` of the first are dropped; state for a
    key is released once the watermark passes, so it stays bounded.
    """
    return stream.withWatermark("timestamp", delay).dropDuplicatesWithinWatermark(["key"])


def strip_affixes_frame(envelope: DataFrame, prefix: str = "https://", suffix: str = ".shtml") -> DataFrame:
    """News URL with one literal prefix and then one literal suffix removed."""
    return decode_news(envelope, "news_url", keep=("partition", "offset")).select(
        "partition", "offset", strip_suffix(strip_prefix("news_url", prefix), suffix).alias("url_path"))


def normalize_timestamps_frame(envelope: DataFrame, offset: str = FEED_OFFSET) -> DataFrame:
    """Text and epoch times as instants and canonical UTC text, stamped with the load date."""
    both = ((LOCAL_TEXT_FORMAT, LOCAL_TEXT_PATTERN), (ISO_T_FORMAT, ISO_T_PATTERN))
    gather_s = local_text_to_epoch("gather_time", offset, both)
    publish_s = local_text_to_epoch("publish_time", offset, both)
    return decode_news(envelope, "gather_time", "publish_time", "push_time", keep=("partition", "offset")).select(
        "partition", "offset",
        epoch_to_instant(gather_s).alias("gather_ts"),
        epoch_to_instant(publish_s).alias("publish_ts"),
        epoch_to_instant("push_time").alias("push_ts"),
        F.date_format(epoch_to_wall(gather_s), "yyyy-MM-dd HH:mm:ss").alias("gather_text"),
        F.current_date().alias("load_date"))


def calendar_enrich_frame(envelope: DataFrame, shift_days: int = 7, offset: str = FEED_OFFSET) -> DataFrame:
    """Year-quarter, shifted date, arrival millisecond and story age of news with a push time."""
    decoded = (decode_news(envelope, "push_time", "publish_time", keep=("partition", "offset", "timestamp"))
               .withColumnRenamed("push_time", "push_s").where(F.col("push_s").isNotNull()))
    push_date = local_date("push_s", "+00:00")
    age = F.col("push_s") - local_text_to_epoch("publish_time", offset)
    return decoded.select(
        "partition", "offset",
        F.concat(F.year(push_date).cast("string"), F.quarter(push_date).cast("string")).alias("year_quarter"),
        F.date_add(push_date, shift_days).alias("shifted_date"),
        F.pmod(F.unix_millis("timestamp"), F.lit(1000)).cast("int").alias("millisecond"),
        duration_hms(age).alias("age_hms"))


def with_prior_watermark(stories: DataFrame, ranges: int | None = None) -> DataFrame:
    """Adds ``prior_max``: the largest ``push_s`` of all stories that arrived strictly before.

    ``stories`` carries the arrival key (timestamp, partition, offset) and
    ``push_s``.  That is a running maximum over the whole arrival order;
    instead of one global sort, the order is cut into ranges of about equal
    size, so that a burst of stories in one second is shared among tasks too.
    Each range has a running maximum of its own, and the maxima of the ranges,
    one row each, get one over the whole span.  The stories are checkpointed
    first, so the raw bodies are read and parsed once.
    """
    shared_root(stories.sparkSession)
    dealt = in_ranges(stories.checkpoint(), *ARRIVAL_ORDER, ranges=ranges)
    inside = Window.partitionBy("range_no").orderBy(*ARRIVAL_ORDER).rowsBetween(Window.unboundedPreceding, -1)
    before = Window.orderBy("range_no").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (dealt.groupBy("range_no").agg(F.max("push_s").alias("range_max"))
               .select("range_no", F.max("range_max").over(before).alias("earlier_max")))
    return (dealt.withColumn("inside_max", F.max("push_s").over(inside)).join(earlier, "range_no")
            .withColumn("prior_max", F.greatest("earlier_max", "inside_max"))
            .drop("range_no", "inside_max", "earlier_max"))


def _is_late(delay_s: int, window_s: int) -> Column:
    start = floor_to("push_s", window_s)
    return F.col("prior_max").isNotNull() & (start + F.lit(window_s) <= F.col("prior_max") - F.lit(delay_s))


def late_rows_frame(envelope: DataFrame, delay_s: int = 60, window_s: int = 60,
                    ranges: int | None = None) -> DataFrame:
    """News records that arrive after the watermark has closed their window.

    A record's watermark is the largest push time of all records that arrived
    strictly before it, less ``delay_s`` (see :func:`with_prior_watermark`).
    """
    stories = (decode_news(envelope, "push_time", keep=ARRIVAL_ORDER)
               .withColumnRenamed("push_time", "push_s")
               .where(F.col("push_s").isNotNull()))
    start = floor_to("push_s", window_s)
    return (with_prior_watermark(stories, ranges)
            .where(_is_late(delay_s, window_s))
            .select("partition", "offset",
                    epoch_to_instant("push_s").alias("push_ts"),
                    epoch_to_instant(start).alias("window_start"),
                    epoch_to_instant(F.col("prior_max") - F.lit(delay_s)).alias("watermark")))


def late_latency_frame(envelope: DataFrame, clock: int | None = DEFAULT_CLOCK, delay_s: int = 60,
                       offset: str = FEED_OFFSET) -> DataFrame:
    """Feed latency per minute, vendor and site over only the stories a one-minute watermark drops.

    Adding these rows to the streaming table's windows gives the batch
    result, so this sizes what the stream misses.
    """
    stories = latency_fields(decode_news(envelope, *LATENCY_FIELDS, keep=ARRIVAL_ORDER), offset, keep=ARRIVAL_ORDER)
    late = with_prior_watermark(stories).where(_is_late(delay_s, 60)).drop("prior_max")
    return latency_per_minute(late, clock, offset)


def site_vendor_mix_frame(envelope: DataFrame) -> DataFrame:
    """Per site: stories, distinct vendors, the main vendor and its share of the site's stories.

    Sites are normally fed by one vendor; a low share or several vendors flags
    a site whose feed moved or is duplicated.  Counting per (site, vendor) is
    a partial aggregate, so a hot site costs one row per vendor and task; the
    ranking then sees at most one row per vendor of a site.  Ties for the main
    vendor go to the smallest vendor text.
    """
    pairs = (decode_news(envelope, "site_name", "vendor")
             .groupBy("site_name", "vendor")
             .agg(F.count(F.lit(1)).alias("n")))
    ranked = pairs.withColumn("rank", F.row_number().over(
        Window.partitionBy("site_name").orderBy(F.desc("n"), F.asc_nulls_last("vendor"))))
    return (ranked.groupBy("site_name")
            .agg(F.sum("n").alias("stories"), F.count("vendor").alias("vendors"),
                 F.max_by("vendor", F.col("rank") == 1).alias("main_vendor"),
                 F.max(F.when(F.col("rank") == 1, F.col("n"))).alias("main_n"))
            .select("site_name", F.col("stories").cast("bigint").alias("stories"), "vendors", "main_vendor",
                    (F.col("main_n") / F.col("stories")).alias("main_share")))


def vendor_delay_outliers_frame(envelope: DataFrame, quantile: float = 0.99, accuracy: int = 10000,
                                offset: str = FEED_OFFSET) -> DataFrame:
    """Stories whose report delay exceeds their vendor's ``quantile`` delay of the same local push day.

    The quantile per (vendor, day) is a fixed-size sketch (``percentile_approx``),
    combined map-side like any partial aggregate; the resulting table has one
    row per vendor and day and is joined back with a size-checked broadcast.
    NULL vendors form their own group.  The decoded rows are checkpointed once
    and read by both branches.
    """
    stories = (latency_fields(decode_news(envelope, *LATENCY_FIELDS, keep=ARRIVAL_ORDER), offset, keep=ARRIVAL_ORDER)
        .withColumn("report_d", F.col("push_s") - F.col("gather_s"))
        .where(F.col("report_d").isNotNull())
        .withColumn("push_day", local_date("push_s", offset))
        .select(*ARRIVAL_ORDER, "vendor", "site_name", "push_day", "report_d"))
    # Two branches read the decoded rows; checkpointing them (a few columns per
    # story) to the shared folder keeps the bodies from being parsed twice.
    shared_root(envelope.sparkSession)
    stories = stories.checkpoint()
    limits = (stories.groupBy("vendor", "push_day")
              .agg(F.percentile_approx("report_d", quantile, accuracy).alias("limit_delay"))
              .withColumnRenamed("vendor", "l_vendor").withColumnRenamed("push_day", "l_day"))
    joined = stories.join(limits,
                          F.col("vendor").eqNullSafe(F.col("l_vendor")) & (F.col("push_day") == F.col("l_day")))
    return (joined.where(F.col("report_d") > F.col("limit_delay"))
            .select("partition", "offset", "vendor", "site_name", "push_day",
                    F.col("report_d").alias("report_delay"), "limit_delay"))


def vendor_delay_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stories slower to report than their vendor-day's 99th percentile."""
    return vendor_delay_outliers_frame(read_topic(spark, tables_dir, NEWS_TOPIC))


def site_vendor_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site: stories, vendors, the main vendor and its share."""
    return site_vendor_mix_frame(read_topic(spark, tables_dir, NEWS_TOPIC))


def _news(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_topic(spark, tables_dir, NEWS_TOPIC)


def json_decode_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The news topic as a typed table, unparseable records skipped."""
    return json_decode_lenient_frame(_news(spark, tables_dir))


def news_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header fields and nested post id of every decodable news record."""
    return news_flatten_frame(_news(spark, tables_dir))


def vendor_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-vendor push-time counts, in the tagged form of the second output."""
    return tag_constant(vendor_counts_frame(_news(spark, tables_dir)))


def news_latest_by_uuid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest received version of every story."""
    return news_latest_by_uuid_frame(_news(spark, tables_dir))


def topic_replay_safe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What readers of the uuid-keyed relay see: each story's first arrival once."""
    return first_arrival_by_uuid_frame(_news(spark, tables_dir))


def strip_affixes(spark: SparkSession, tables_dir: str, prefix: str = "https://",
                  suffix: str = ".shtml") -> DataFrame:
    """News URLs without one literal prefix and suffix."""
    return strip_affixes_frame(_news(spark, tables_dir), prefix, suffix)


def normalize_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """News times as UTC instants and canonical UTC text."""
    return normalize_timestamps_frame(_news(spark, tables_dir))


def calendar_enrich(spark: SparkSession, tables_dir: str, shift_days: int = 7) -> DataFrame:
    """Year-quarter, shifted date, arrival millisecond and story age of news records."""
    return calendar_enrich_frame(_news(spark, tables_dir), shift_days)


def late_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """News records that arrive after the watermark closed their window."""
    return late_rows_frame(_news(spark, tables_dir))


def feed_latency_late_rows(spark: SparkSession, tables_dir: str, clock: int = DEFAULT_CLOCK) -> DataFrame:
    """Feed latency over only the stories a one-minute watermark drops."""
    return late_latency_frame(_news(spark, tables_dir), clock)


# --------------------------------------------------------------------------
# Story versions and keywords.

VERSION_COLUMNS = ("title", "content", "repeat_count")


def story_records(envelope: DataFrame) -> DataFrame:
    """Records with a uuid, their arrival key and what a version consists of."""
    return decode_news(envelope, "uuid", *VERSION_COLUMNS, keep=ARRIVAL_ORDER).where("uuid is not null")


def _changes(records: DataFrame, *keys: str) -> DataFrame:
    """Records that differ from the one before them among those of the same ``keys``, and the first of each."""
    order = Window.partitionBy(*keys).orderBy(*ARRIVAL_ORDER)
    version = F.struct(*VERSION_COLUMNS)
    before = records.withColumn("before", F.lag(version).over(order))
    return before.where(F.col("before").isNull() | ~F.col("before").eqNullSafe(version)).drop("before")


def story_versions(records: DataFrame) -> DataFrame:
    """Every version of each story with the period in which it was current, from :func:`story_records`.

    Repeats are first dropped within each hour of arrival, so a story sent
    again and again brings one row an hour, and its changes, to one task.
    """
    hourly = _changes(records.withColumn("hour", F.date_trunc("hour", "timestamp")), "uuid", "hour").drop("hour")
    order = Window.partitionBy("uuid").orderBy(*ARRIVAL_ORDER)
    return _changes(hourly, "uuid").select(
        "uuid", F.row_number().over(order).alias("version"), F.col("timestamp").alias("valid_from"),
        F.lead("timestamp").over(order).alias("valid_to"), "partition", "offset", *VERSION_COLUMNS)


def story_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All versions of all stories with their periods."""
    return story_versions(story_records(read_topic(spark, tables_dir, NEWS_TOPIC)))


def folded(text: Column | str) -> Column:
    """Text in lower case without spaces and tabs at its ends, as keywords and names are compared."""
    return F.lower(F.btrim(text, F.lit(" \t")))


def story_keywords(envelope: DataFrame, *fields: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per keyword of each record with a uuid: ``keep``, uuid, the named fields and the folded ``keyword``."""
    stories = decode_news(envelope, "uuid", "keywords", *fields, keep=keep).where("uuid is not null")
    return (stories.select(*keep, "uuid", *fields, F.explode(F.split("keywords", ",")).alias("keyword"))
            .withColumn("keyword", folded("keyword")).where("keyword <> ''"))


def trending_keywords_frame(envelope: DataFrame, top: int = 20, offset: str = FEED_OFFSET) -> DataFrame:
    """Per day of push time the ``top`` keywords whose number of stories rose most over the calendar day before.

    Each day's count goes to its own day and to the next, where it is the
    previous one; so a missing day counts as zero, and no join is needed.
    """
    carried = (story_keywords(envelope, "push_time").select("uuid", "keyword", local_date("push_time", offset).alias("day"))
               .where("day is not null"))
    counts = carried.distinct().groupBy("day", "keyword").agg(F.count("*").alias("stories"))
    both = counts.select("keyword", F.inline(F.array(
        F.struct("day", "stories", F.lit(0).cast("long").alias("previous_stories")),
        F.struct(F.date_add("day", 1).alias("day"), F.lit(0).cast("long").alias("stories"),
                 F.col("stories").alias("previous_stories")))))
    changes = both.groupBy("day", "keyword").agg(F.sum("stories").alias("stories"), F.sum("previous_stories").alias("previous_stories"))
    rise = F.col("stories") - F.col("previous_stories")
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.desc(rise), F.desc("stories"), "keyword"))
    return (changes.where(rise > 0).withColumn("rank", rank).where(F.col("rank") <= top)
            .select("day", "rank", "keyword", "stories", "previous_stories"))


def trending_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keywords that rose most each day."""
    return trending_keywords_frame(read_topic(spark, tables_dir, NEWS_TOPIC))


def organisation_coverage_frame(envelope: DataFrame, names: DataFrame) -> DataFrame:
    """Per organisation in ``names`` (simple_name): its rows, and the stories, sites and latest arrival that mention it.

    Mentions are counted per keyword before the join, so each side has one row
    per key however often a keyword is used.
    """
    organisations = (names.select(folded("simple_name").alias("organisation")).where("organisation <> ''")
                     .groupBy("organisation").agg(F.count("*").alias("name_rows")))
    mentions = story_keywords(envelope, "site_name", keep=("timestamp",)).groupBy("keyword").agg(
        F.count_distinct("uuid").alias("stories"), F.count_distinct("site_name").alias("sites"), F.max("timestamp").alias("last_mention"))
    return organisations.join(mentions, F.col("organisation") == F.col("keyword"), "left").select(
        "organisation", "name_rows", F.coalesce("stories", F.lit(0)).alias("stories"),
        F.coalesce("sites", F.lit(0)).alias("sites"), "last_mention")
