"""Chat streaming jobs: counting consumers over the message topic and the producer.

Offline, the topic is the ``chat_log`` table replayed in log order as a folder of
files (see :mod:`vantage.streaming.topic`); every job reads it as a stream,
checkpoints its progress and state below the session's work folder, and keeps
its result in a keyed table merged from each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from vantage.operators import chat as ops
from vantage.operators.ranking import spread_row_number
from vantage.session import path_exists, work_dir
from vantage.sources import chat as src
from vantage.sources.tables_io import write_table
from vantage.streaming import monitor
from vantage.streaming.arrivals import ArrivalMonitor
from vantage.streaming.topic import TOPIC_SCHEMA, files_per_batch, publish_to_files, read_file_topic, stage_in_order
from vantage.streaming.upsert import KeyedTable
from vantage.streaming.windows import (activity_counts_stream, activity_of_slots, changed_windows, sliding_counts_stream,
                                       slot_counts_stream, windows_of_slots, word_counts_stream)
from vantage.tables import SCHEMAS, read_table

WINDOW_KEYS = ["window_start", "username"]
REPORT_KEYS = ["report_time", "username"]
CHUNKS = 2
RETENTION_BATCHES = 12
WORD_SCHEMA = "window_start timestamp, word string, message_count bigint"
SLOT_SCHEMA = "slot timestamp, username string, message_count bigint"
SLIDING_SCHEMA = "window_start timestamp, window_end timestamp, username string, message_count bigint"
REPORT_SCHEMA = "report_time timestamp, username string, count_1m bigint, count_10m bigint"


def _staged_log(spark: SparkSession, folder: str, out: str, chunks: int = CHUNKS) -> str:
    topic = f"{out}/topic"
    stage_in_order(read_table(spark, folder, "chat_log"), topic, "log_offset", chunks)
    return topic


def _messages(spark: SparkSession, topic: str, batches: int = CHUNKS) -> DataFrame:
    """The messages of a staged topic as a stream that takes so many micro-batches for the whole topic."""
    return src.read_messages(read_file_topic(spark, topic, files_per_batch(spark, topic, batches)))


class WindowCounts:
    """The keyed table of (window, sender) counts, merged from each micro-batch's changed slots.

    The stream's state and the slots hold a sender's messages of 30 seconds once, not in each of twenty windows.
    """

    def __init__(self, path: str):
        self.slots = KeyedTable(f"{path}/slots", ["slot", "username"])
        self.table = KeyedTable(f"{path}/counts", WINDOW_KEYS)

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        self.slots.merge(batch, batch_id)
        self.table.merge(changed_windows(self.slots.latest(spark), self.slots.changed(spark, batch_id)), batch_id)


def _slot_counts(spark: SparkSession, folder: str, job: str) -> DataFrame:
    """Each sender's messages between two window starts, counted over the topic stream."""
    out = work_dir(spark, job)
    table = KeyedTable(f"{out}/slots", ["slot", "username"])
    messages = _messages(spark, _staged_log(spark, folder, out))
    monitor.run_available(slot_counts_stream(messages), table.merge, f"{out}/checkpoint")
    return table.read(spark, SLOT_SCHEMA)


def sliding_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per-sender counts in ten-minute windows sliding by 30 s, from the topic stream."""
    return windows_of_slots(_slot_counts(spark, folder, "sliding_counts"))


def sender_window_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed (window, sender) table after merging every micro-batch."""
    out = work_dir(spark, "sender_window_upsert")
    counts = WindowCounts(out)
    monitor.run_available(slot_counts_stream(_messages(spark, _staged_log(spark, folder, out))), counts.merge, f"{out}/checkpoint")
    return counts.table.read(spark, SLIDING_SCHEMA)


def trending_words(spark: SparkSession, folder: str) -> DataFrame:
    """What the chat starts to talk about: the words that rise most from one ten-minute window to the next."""
    out = work_dir(spark, "trending_words")
    table = KeyedTable(f"{out}/counts", ["window_start", "word"])
    messages = _messages(spark, _staged_log(spark, folder, out))
    monitor.run_available(word_counts_stream(messages), table.merge, f"{out}/checkpoint")
    return ops.trending_words(table.read(spark, WORD_SCHEMA))


def with_retention(spark: SparkSession, folder: str, lateness: str = "10 minutes",
                   max_ahead_s: int | None = None, batches: int = RETENTION_BATCHES) -> DataFrame:
    """Sliding counts with a lateness limit: state behind the watermark is evicted
    and records arriving behind it are ignored.

    The watermark moves between micro-batches, so the log is replayed in many, each
    a range of offsets, in however many files it is staged. The watermark follows the largest event time seen: one record stamped far in the future
    would expire good state. Where that can happen, ``max_ahead_s`` sets aside the
    records stamped more than so many seconds after their append time; they are
    written to the job's ``early`` table and counted in its metrics.
    """
    out = work_dir(spark, "with_retention")
    log = read_table(spark, folder, "chat_log")
    topic, table = f"{out}/topic", KeyedTable(f"{out}/counts", WINDOW_KEYS)
    ahead = F.col("epoch_s") > F.unix_seconds("log_time") + F.lit(max_ahead_s or 0)
    if max_ahead_s is not None:
        early = write_table(src.read_messages(log, keep=("log_time",)).where(ahead), f"{out}/early")
        write_table(early.agg(F.count("*").alias("early_records")), f"{out}/metrics")
    bounds = log.agg(F.min("log_offset"), F.max("log_offset")).first()
    if bounds[0] is None:
        return table.read(spark, SLIDING_SCHEMA)
    start, end = bounds[0], bounds[1] + 1
    cuts = sorted({start + (end - start) * i // batches for i in range(batches + 1)})
    for lo, hi in zip(cuts, cuts[1:]):
        # All files of a range make one micro-batch, so the watermark never runs ahead within it.
        stage_in_order(log, topic, "log_offset", 1, lo, hi)
        messages = src.read_messages(read_file_topic(spark, topic, None), keep=("log_time",))
        if max_ahead_s is not None:
            messages = messages.where(~ahead)
        counts = sliding_counts_stream(messages.drop("log_time"), watermark=lateness)
        monitor.run_available(counts, table.merge, f"{out}/checkpoint")
    return table.read(spark, SLIDING_SCHEMA)


def chat_monitor_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Stop the counting stream after the first half of the log, then resume it.

    The second run uses the same checkpoint and keyed table, so each record is
    counted once across both runs.
    """
    out = work_dir(spark, "chat_monitor_restart")
    log = read_table(spark, folder, "chat_log")
    topic = f"{out}/topic"
    bounds = log.agg(F.min("log_offset"), F.max("log_offset")).first()
    counts = WindowCounts(out)
    if bounds[0] is None:
        return counts.table.read(spark, SLIDING_SCHEMA)
    middle = (bounds[0] + bounds[1] + 1) // 2
    checkpoint = f"{out}/checkpoint"
    for lo, hi, batches in ((bounds[0], middle, 2), (middle, bounds[1] + 1, 4)):
        stage_in_order(log, topic, "log_offset", 2, lo, hi)
        monitor.run_available(slot_counts_stream(_messages(spark, topic, batches)), counts.merge, checkpoint)
    return counts.table.read(spark, SLIDING_SCHEMA)


def _report_table(spark: SparkSession, table: KeyedTable) -> DataFrame:
    return ops.rank_report(table.read(spark, REPORT_SCHEMA))


class LiveReport:
    """The activity report as it is shown: merged at each trigger, emitted as ranked lines.

    An emission holds the report times that the trigger changed; the last one, on
    shutdown, holds the newest report time. Each is a folder below ``path``, named
    by its batch, so a trigger that is replayed emits its lines once.
    """

    def __init__(self, table: KeyedTable, path: str):
        self.table = table
        self.path = path

    def emit(self, spark: SparkSession, times: DataFrame, name: str) -> None:
        # The range of the changed times keeps the rest of the table from being read.
        ends = times.agg(*(F.unix_micros(f("report_time")) for f in (F.min, F.max))).first()
        first, last = (F.timestamp_micros(F.lit(end).cast("long")) for end in ends)
        current = self.table.read(spark, REPORT_SCHEMA).where(F.col("report_time").between(first, last)) \
            .join(times, "report_time", "left_semi")
        ops.report_lines(current).write.mode("overwrite").parquet(f"{self.path}/{name}")

    def merge_and_emit(self, batch: DataFrame, batch_id: int) -> None:
        self.table.merge(batch, batch_id)
        self.emit(batch.sparkSession, batch.select("report_time").distinct(), f"emission={batch_id:012d}")

    def emit_last(self, spark: SparkSession) -> None:
        newest = self.table.read(spark, REPORT_SCHEMA).agg(F.max("report_time").alias("report_time"))
        self.emit(spark, newest, "emission=last")


def monitor_topic(topic: DataFrame, out: str, every: str = "30 seconds",
                  lateness: str | None = None) -> tuple[StreamingQuery, LiveReport]:
    """Start the live activity report on any topic stream, a Kafka topic or a folder of files.

    The keyed table, the emissions and the checkpoint lie below ``out``; started
    again with the same folder, the report goes on where it stopped. A monitor that
    runs for long needs a ``lateness``: it then forgets report times that are older than
    the newest message by more, and ignores messages for them.
    """
    live = LiveReport(KeyedTable(f"{out}/report", REPORT_KEYS), f"{out}/emissions")
    counts = activity_counts_stream(src.read_messages(topic), lateness)
    return monitor.start_report(counts, live.merge_and_emit, f"{out}/checkpoint", every), live


def stop_monitor(query: StreamingQuery, live: LiveReport, topic: DataFrame, out: str,
                 lateness: str | None = None) -> None:
    """Stop a live report: merge what has arrived since and emit the report a last time."""
    monitor.stop_report(query, activity_counts_stream(src.read_messages(topic), lateness), live.table.merge,
                        f"{out}/checkpoint", lambda: live.emit_last(topic.sparkSession))


def message_records(updates: DataFrame, channels: DataFrame) -> DataFrame:
    """The topic records of a stream (or table) of raw updates from subscribed channels, for any sink."""
    return src.publish_records(src.filter_channels(src.normalize_messages(updates), channels))


def start_report(spark: SparkSession, folder: str, every: str = "30 seconds") -> DataFrame:
    """Run the activity report as a live query, then stop it with a final emission.

    The live query emits ranked lines on a fixed 30-second grid. After its first
    emission it is stopped, and the report is emitted once more, whether or not
    records have arrived since.
    """
    out = work_dir(spark, "start_report")
    topic = read_file_topic(spark, _staged_log(spark, folder, out), None)
    query, live = monitor_topic(topic, out, every)
    monitor.wait_for_batches(query, 1)
    stop_monitor(query, live, topic, out)
    return _report_table(spark, live.table)


def sender_bursts(spark: SparkSession, folder: str, multiple: float = 3.0) -> DataFrame:
    """Flood signal: senders whose last minute is far above their ten-minute average.

    Judged on the counts that the topic stream keeps current.
    """
    return ops.sender_bursts(activity_of_slots(_slot_counts(spark, folder, "sender_bursts")), multiple)


def chat_activity_monitor(spark: SparkSession, folder: str, every: str = "30 seconds") -> DataFrame:
    """Consumer job: quarantine malformed records, keep per-sender activity, report it.

    Two streams read the topic: one appends malformed records to a quarantine
    table, the other merges one- and ten-minute counts into a keyed table. The
    counting stream runs as a live report on a ``every`` processing-time
    trigger over the first half of the log; it is then stopped, and the shutdown
    emission resumes from its checkpoint over the rest. The numbers of malformed
    records, and of messages whose time no timestamp can hold, are written as metrics.
    """
    out = work_dir(spark, "chat_activity_monitor")
    log = read_table(spark, folder, "chat_log")
    topic = f"{out}/topic"
    bounds = log.agg(F.min("log_offset"), F.max("log_offset")).first()
    table = KeyedTable(f"{out}/report", REPORT_KEYS)
    malformed = unstamped = 0
    if bounds[0] is not None:
        middle = (bounds[0] + bounds[1] + 1) // 2

        def quarantine():
            q = (src.malformed_messages(read_file_topic(spark, topic, None)).writeStream.format("parquet")
                 .option("path", f"{out}/quarantine")
                 .option("checkpointLocation", f"{out}/quarantine_checkpoint")
                 .trigger(availableNow=True).start())
            q.awaitTermination()

        stage_in_order(log, topic, "log_offset", 2, bounds[0], middle)
        query, live = monitor_topic(read_file_topic(spark, topic, None), out, every)
        monitor.wait_for_batches(query, 1)
        quarantine()
        stage_in_order(log, topic, "log_offset", 2, middle, bounds[1] + 1)
        stop_monitor(query, live, read_file_topic(spark, topic, None), out)
        quarantine()
        malformed = spark.read.parquet(f"{out}/quarantine").count()
        messages = src.read_messages(spark.read.schema(TOPIC_SCHEMA).parquet(topic))
        unstamped = messages.where(~ops.stampable(F.col("epoch_s"))).count()
    metrics = spark.createDataFrame([(malformed, unstamped)], "malformed_records bigint, unstamped_records bigint")
    write_table(metrics, f"{out}/metrics")
    report = write_table(_report_table(spark, table), f"{out}/report_ranked")
    write_table(ops.report_lines(report), f"{out}/report_lines")
    return report


def chat_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Producer job: subscribed-channel updates, in arrival order, published as JSON.

    Raw updates are replayed as a stream ordered by ``received_at``; each is
    normalised, kept if its channel is subscribed (a stream-static semi-join
    with the broadcast channel list) and appended to the record folder by an
    exactly-once file sink. The job stops half way and resumes from its
    checkpoint. Returns the published records decoded.
    """
    out = work_dir(spark, "chat_ingest")
    updates = read_table(spark, folder, "chat_updates")
    channels = read_table(spark, folder, "channels")
    staged = f"{out}/updates"
    sink = f"{out}/records"
    bounds = updates.agg(F.min(F.unix_micros("received_at")), F.max(F.unix_micros("received_at"))).first()
    if bounds[0] is not None:
        middle = (bounds[0] + bounds[1] + 1) // 2
        for lo, hi, batches in ((bounds[0], middle, 2), (middle, bounds[1] + 1, 4)):
            stage_in_order(updates, staged, "received_at", 2, lo, hi)
            stream = read_file_topic(spark, staged, files_per_batch(spark, staged, batches), SCHEMAS["chat_updates"])
            q = (message_records(stream, channels).writeStream.format("parquet").option("path", sink)
                 .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start())
            q.awaitTermination()
    schema = "username string, channel_id bigint, message_id bigint, text string, timestamp bigint"
    published = spark.read.schema("update_id bigint, value string").parquet(sink) \
        if bounds[0] is not None else spark.createDataFrame([], "update_id bigint, value string")
    decoded = published.select("update_id", F.from_json("value", schema).alias("m"))
    return decoded.select("update_id", "m.username", "m.channel_id", "m.message_id", "m.text",
                          F.col("m.timestamp").alias("epoch_s"))


def relay_activity_monitor(spark: SparkSession, folder: str, every: str = "30 seconds") -> DataFrame:
    """Producer and monitor on one topic: publish subscribed updates, and report who is active from the topic alone.

    The producer stops half way and resumes while the monitor runs; the monitor then stops and resumes as well.
    Both go on from their checkpoints, so each update counts once.
    """
    out = work_dir(spark, "relay_activity_monitor")
    updates, channels = read_table(spark, folder, "chat_updates"), read_table(spark, folder, "channels")
    topic, staged = f"{out}/topic", f"{out}/updates"
    bounds = updates.agg(F.min(F.unix_micros("received_at")), F.max(F.unix_micros("received_at"))).first()
    if bounds[0] is None:
        return ops.rank_report(spark.createDataFrame([], REPORT_SCHEMA))
    middle = (bounds[0] + bounds[1] + 1) // 2

    def publish(lo: int, hi: int) -> None:
        stage_in_order(updates, staged, "received_at", 1, lo, hi)
        records = message_records(read_file_topic(spark, staged, None, SCHEMAS["chat_updates"]), channels)
        publish_to_files(records, topic, f"{out}/producer_checkpoint").awaitTermination()

    publish(bounds[0], middle)
    query, live = monitor_topic(read_file_topic(spark, topic, None), out, every)
    publish(middle, bounds[1] + 1)
    stop_monitor(query, live, read_file_topic(spark, topic, None), out)
    return write_table(_report_table(spark, live.table), f"{out}/report_ranked")


def live_activity_log(spark: SparkSession, folder: str, chunks: int = CHUNKS) -> DataFrame:
    """The ranked sender report as a live monitor shows it every 30 seconds, and once more on shutdown.

    A report counts the messages of the last one and ten minutes that have been appended to the log by
    its time. So late messages are missing from earlier reports, and those stamped ahead count on arrival.
    The log is replayed by append time, which its offsets need not follow.
    """
    out = work_dir(spark, "live_activity_log")
    log = read_table(spark, folder, "chat_log")
    live = ArrivalMonitor(out, lambda batch: src.read_messages(batch, keep=("log_time",)))
    bounds = log.agg(F.min(F.unix_micros("log_time")), F.max(F.unix_micros("log_time"))).first()
    start, end = (bounds[0], bounds[1] + 1) if bounds[0] is not None else (0, 0)
    cuts = sorted({start + (end - start) * i // chunks for i in range(chunks + 1)})
    for lo, hi in zip(cuts, cuts[1:]):
        stage_in_order(log, f"{out}/topic", "log_time", 1, lo, hi)
        monitor.run_available(read_file_topic(spark, f"{out}/topic", None), live.update, f"{out}/checkpoint", "append")
    live.finish(spark)
    ranked = spread_row_number(live.reports(spark), ["report_s", "window_minutes"], [F.desc("message_count"), F.asc("username")])
    return ranked.select(F.timestamp_seconds("report_s").alias("report_time"), "window_minutes", "rank", "username",
                         "message_count", F.concat_ws(", ", "username", F.col("message_count").cast("string")).alias("line"))
