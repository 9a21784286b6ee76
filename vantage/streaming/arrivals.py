"""Trailing counts per sender as a live monitor shows them: only of what has arrived by then.

The clock is the log's append time, not the messages' own. A message counts in every report
between its arrival and its leaving the trailing window, so it is kept as two changes of its
sender's count: up at the first of these reports and down after the last. A report adds up the
changes due by its time; what is due later waits.

The waiting changes and the current counts are the job's whole state. It is as large as what was
sent within the longest window, however long the monitor runs, and an emission reads nothing else.
Each micro-batch writes a new version of the state, numbered like the batch, so a batch that is
repeated after a failure starts from the same state and writes the same reports again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

STATE = "window_minutes int, username string, at bigint, change bigint"
REPORT = "report_s bigint, window_minutes int, username string, message_count bigint"
WINDOWS = (1, 10)
EVERY = 30               # seconds between reports


def _grid(seconds: Column) -> Column:
    """The last report time at or before a time."""
    return seconds - F.pmod(seconds, F.lit(EVERY))


def count_changes(messages: DataFrame) -> DataFrame:
    """The changes of each sender's counts that (log_time, username, epoch_s) cause, added up."""
    first = _grid(F.unix_seconds("log_time")) + EVERY
    spans = F.explode(F.array(*(F.struct(F.lit(w).alias("window_minutes"), first.alias("up"),
                                         (_grid(F.col("epoch_s") + 60 * w) + EVERY).alias("down")) for w in WINDOWS)))
    steps = F.explode(F.array(F.struct(F.col("s.up").alias("at"), F.lit(1).alias("by")),
                              F.struct(F.col("s.down").alias("at"), F.lit(-1).alias("by"))))
    return messages.select("username", spans.alias("s")).where("s.up < s.down") \
        .select("s.window_minutes", "username", steps.alias("c")) \
        .groupBy("window_minutes", "username", F.col("c.at").alias("at")).agg(F.sum("c.by").alias("change"))


def counts_between(changes: DataFrame, after: int, until: int) -> DataFrame:
    """Every count above 0 at the report times after ``after``, up to ``until``; none if no report has become due."""
    due = changes.where((F.col("at") <= until) & F.lit(after < until)) \
        .groupBy("window_minutes", "username", F.greatest("at", F.lit(after + EVERY)).alias("at")).agg(F.sum("change").alias("change"))
    order = Window.partitionBy("window_minutes", "username").orderBy("at")
    held = due.select("window_minutes", "username", "at", F.sum("change").over(order).alias("message_count"),
                      F.lead("at", 1, until + EVERY).over(order).alias("next"))
    return held.where("message_count > 0") \
        .select(F.explode(F.sequence("at", F.col("next") - EVERY, F.lit(EVERY).cast("bigint"))).alias("report_s"),
                "window_minutes", "username", "message_count")


class ArrivalMonitor:
    """Counts a topic stream's batches and writes the reports that have become due.

    ``decode`` turns topic records into messages with their ``log_time``. Appending to the topic must follow
    ``log_time``. Use :meth:`update` for ``foreachBatch`` and call :meth:`finish` on shutdown.
    """

    def __init__(self, path: str, decode: Callable[[DataFrame], DataFrame]):
        self.path, self.decode = path, decode

    def _versions(self, spark: SparkSession) -> DataFrame:
        """(version, emitted, clock): how far each batch's reports go, and the last append time seen."""
        return spark.read.schema("emitted bigint, clock bigint, version bigint").parquet(f"{self.path}/progress")

    def _before(self, spark: SparkSession, version: int):
        try:
            return self._versions(spark).where(F.col("version") < version).orderBy(F.desc("version")).first()
        except Exception as e:
            if "PATH_NOT_FOUND" in str(e):
                return None
            raise

    def _write(self, spark: SparkSession, version: int, changes: DataFrame, after: int, until: int, clock: int) -> None:
        counts_between(changes, after, until).write.mode("overwrite").parquet(f"{self.path}/reports/version={version}")
        left = changes.groupBy("window_minutes", "username", F.greatest("at", F.lit(until)).alias("at")) \
            .agg(F.sum("change").alias("change")).where("change <> 0")
        left.write.mode("overwrite").parquet(f"{self.path}/state/{version}")
        spark.range(1).select(F.lit(until).cast("bigint").alias("emitted"), F.lit(clock).cast("bigint").alias("clock")) \
            .write.mode("overwrite").parquet(f"{self.path}/progress/version={version}")

    def update(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = batch.agg(F.min(F.unix_seconds("log_time")), F.max(F.unix_seconds("log_time"))).first()
        if seen[0] is None:
            return
        before = self._before(spark, batch_id)
        changes, after = count_changes(self.decode(batch)), seen[0] - seen[0] % EVERY
        if before is not None:
            state = spark.read.schema(STATE).parquet(f"{self.path}/state/{before.version}")
            changes, after = changes.unionByName(state), before.emitted
        clock = max(seen[1], before.clock if before else seen[1])
        self._write(spark, batch_id, changes, after, clock - clock % EVERY, clock)

    def finish(self, spark: SparkSession) -> None:
        """Emit the report on shutdown: the first one after the last record."""
        last = self._before(spark, 1 << 62)
        if last is not None:
            state = spark.read.schema(STATE).parquet(f"{self.path}/state/{last.version}")
            counts_between(state, last.emitted, last.emitted + EVERY).write.mode("overwrite") \
                .parquet(f"{self.path}/reports/version=last")

    def reports(self, spark: SparkSession) -> DataFrame:
        """All reports so far; the one of an earlier shutdown gives way to what came after it."""
        last = self._before(spark, 1 << 62)
        if last is None:
            return spark.createDataFrame([], REPORT)
        found = spark.read.schema(f"{REPORT}, version string").parquet(f"{self.path}/reports")
        return found.where((F.col("version") != "last") | (F.col("report_s") > last.emitted)).drop("version")
