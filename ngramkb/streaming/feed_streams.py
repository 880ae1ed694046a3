"""Structured Streaming jobs over the feed of corpus lines and the request stream.

Every job reads its source with ``readStream``, keeps its progress in a
checkpoint folder and writes through an exactly-once sink: Spark's file sink,
or a table with one partition for each batch (:mod:`ngramkb.sources.batches`)
written from ``foreachBatch``, where a replayed batch replaces itself. Restarting a job on the same
folders resumes after the last committed batch.

A feed record (source, row_id) counts once, from its earliest delivery: a
streaming aggregation keeps each record's earliest delivery in the state
store, and every batch passes on the records it saw for the first time. Files
of a batch need not be in arrival order. A redelivery that arrives in a later
batch changes nothing; the feed is read in arrival order across batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ngramkb.functions.times import utc_hour_start
from ngramkb.functions.words import WHITESPACE_RUN, trimmed
from ngramkb.operators.estimation import class_probabilities, frequency_class_stats
from ngramkb.operators.feed import validate_feed_lines
from ngramkb.operators.halves import split_by_parity
from ngramkb.operators.ordering import exclusive_running_max
from ngramkb.operators.prediction import best_continuations, request_contexts
from ngramkb.sources import storage
from ngramkb.sources.batches import read_batches, read_counts, write_batch, write_counts

FEED_SCHEMA = "ingest_time timestamp, event_time timestamp, source string, row_id bigint, line string"
REQUEST_SCHEMA = "request_id bigint, request_time timestamp, context string, typed_word string"
# The tables that the file sinks append to.
RECORD_SCHEMA = ("ingest_time timestamp, source string, row_id bigint, ngram string, year int, occurrences bigint, "
                 "pages bigint, books bigint")
QUARANTINE_SCHEMA = "ingest_time timestamp, source string, row_id bigint, reason string"
SUGGESTION_SCHEMA = "request_id bigint, rank int, word string, ngram string, p double"
# Records whose event time is more than this before the running maximum are late.
LATENESS_ALLOWANCE_MICROS = 2 * 3_600_000_000
_HOUR_MICROS = 3_600_000_000


def parquet_stream(spark: SparkSession, folder: str, schema: str, glob: str | None = None,
                   files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` as a stream (optionally only names matching ``glob``)."""
    reader = spark.readStream.format("parquet").schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.load(folder)


def table_stream(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, a single file or a folder of part files, as a stream."""
    # A stream takes a plain path for a folder; as a pattern it matches a file too.
    return parquet_stream(spark, f"{path[:-1]}[{path[-1]}]", schema)


def appended(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What a stream has appended to the table at ``path``; no rows if nothing arrived."""
    return spark.read.schema(schema).parquet(path) if storage.exists(spark, path) else spark.createDataFrame([], schema)


def run_available(writer, checkpoint: str) -> None:
    """Process everything available now, in micro-batches, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def record_updates(feed: DataFrame) -> DataFrame:
    """Per record touched by a micro-batch: its earliest delivery so far and whether it is new.

    A streaming aggregation on ``(source, row_id)`` keeps, in the state store,
    the earliest delivery (arrival time, then line and event time) and the
    number of deliveries. Each batch emits the records it touched (update
    mode); ``_new`` marks records first seen in that batch, recognized by the
    batch timestamp at which they entered the state.
    """
    first = F.struct(F.col("ingest_time"), F.col("line"), F.col("event_time"))
    return (feed.withColumn("_batch_ts", F.current_timestamp())
            .groupBy("source", "row_id")
            .agg(F.min(first).alias("_first"), F.count(F.lit(1)).alias("deliveries"),
                 F.min("_batch_ts").alias("_born"), F.max("_batch_ts").alias("_seen"))
            .select("source", "row_id",
                    F.col("_first.ingest_time").alias("ingest_time"),
                    F.col("_first.line").alias("line"),
                    F.col("_first.event_time").alias("event_time"),
                    "deliveries", (F.col("_born") == F.col("_seen")).alias("_new")))


def _for_each_new_record(feed: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Run ``fn`` on each batch's newly seen records, from their earliest delivery."""
    def step(batch: DataFrame, batch_id: int) -> None:
        fn(batch.where(F.col("_new")).drop("_new", "deliveries"), batch_id)

    run_available(record_updates(feed).writeStream.outputMode("update").foreachBatch(step), checkpoint)


def _valid_half_deltas(batch: DataFrame) -> DataFrame:
    """Half counts ``(ngram, r1, r2)`` of a batch of first deliveries, valid lines only."""
    typed = validate_feed_lines(batch).where(F.col("reason").isNull())
    return (split_by_parity(typed.select("row_id", "ngram", "occurrences"))
            .groupBy("ngram").agg(F.sum("r1").alias("r1"), F.sum("r2").alias("r2")))


# ---------------------------------------------------------------- quarantine

def quarantine_feed(feed: DataFrame, out_dir: str) -> tuple[str, str]:
    """Append typed valid records and quarantined bad lines to two Parquet tables.

    Returns the two table paths. Spark's file sink commits each batch once.
    """
    checked = validate_feed_lines(feed)
    records, quarantine = f"{out_dir}/records", f"{out_dir}/quarantine"
    run_available(checked.where(F.col("reason").isNull()).drop("reason")
                  .writeStream.format("parquet").option("path", records), f"{out_dir}/_checkpoints/records")
    run_available(checked.where(F.col("reason").isNotNull()).select("ingest_time", "source", "row_id", "reason")
                  .writeStream.format("parquet").option("path", quarantine), f"{out_dir}/_checkpoints/quarantine")
    return records, quarantine


def _latest_updates(rows: DataFrame, keys: list[str], path: str, checkpoint: str) -> DataFrame:
    """Store each batch's updates of a streaming aggregation; returns every key's row from the last batch that has it."""
    run_available(rows.writeStream.outputMode("update").foreachBatch(lambda df, batch_id: write_batch(df, path, batch_id)), checkpoint)
    values = [c for c in rows.columns if c not in keys]
    schema = ", ".join(f"{c.name} {c.dataType.simpleString()}" for c in rows.schema)
    return (read_batches(rows.sparkSession, path, schema).groupBy(*keys)
            .agg(F.max_by(F.struct(*values), "batch").alias("_last")).select(*keys, "_last.*"))


# ---------------------------------------------------------------- dedup

def dedup_feed(feed: DataFrame, out_dir: str) -> DataFrame:
    """Keep one row per record: first delivery, its line and event time, and deliveries so far."""
    rows = record_updates(feed).select("source", "row_id", "line", "event_time",
                                       F.col("ingest_time").alias("first_ingest"), "deliveries")
    return _latest_updates(rows, ["source", "row_id"], f"{out_dir}/records", f"{out_dir}/_checkpoints/dedup")


# ---------------------------------------------------------------- half counts

def upsert_counts_stream(feed: DataFrame, counts: str, out_dir: str, name: str = "feed",
                         after_batch: Callable[[int], None] | None = None) -> DataFrame:
    """Add each batch's half counts to the counts table at ``counts`` once; returns the table's current rows.

    Streams that share a table need different names, which tell their batches apart.
    """
    def step(batch: DataFrame, batch_id: int) -> None:
        write_counts(_valid_half_deltas(batch), counts, f"{name}-{batch_id}")
        if after_batch is not None:
            after_batch(batch_id)

    _for_each_new_record(feed, step, f"{out_dir}/_checkpoints/{name}")
    return read_counts(feed.sparkSession, counts).select("ngram", "r1", "r2")


def half_counts_stream(feed: DataFrame, out_dir: str) -> DataFrame:
    """Running half counts ``(ngram, r1, r2)`` of the feed."""
    return upsert_counts_stream(feed, f"{out_dir}/counts", out_dir)


def class_probability_stream(feed: DataFrame, out_dir: str) -> DataFrame:
    """The class table ``(r, t_r, n_r, p)``, restated from the running counts after each batch."""
    spark, counts, classes = feed.sparkSession, f"{out_dir}/counts", f"{out_dir}/classes"

    def restate(batch_id: int) -> None:
        table = class_probabilities(frequency_class_stats(read_counts(spark, counts)))
        write_batch(table.select("r", "t_r", "n_r", "p"), classes, batch_id)

    upsert_counts_stream(feed, counts, out_dir, after_batch=restate)
    tables = read_batches(spark, classes, "r bigint, t_r bigint, n_r bigint, p double")
    last = tables.agg(F.max("batch")).first()[0]
    return tables.where(F.col("batch") == F.lit(last)).drop("batch")


# ---------------------------------------------------------------- windows

_WINDOWS = "window_start timestamp, ngram string, occurrences bigint, records bigint"
_PROGRESS = "last_arrival timestamp, before_last bigint, largest bigint"


def windowed_counts_stream(feed: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Hourly totals per n-gram by event time, as ``(closed, open)`` windows; late records are left out.

    A record is late when its event time is more than two hours before the
    largest event time of earlier-arriving records (first deliveries of valid
    lines with an event time). That running maximum is carried from batch to
    batch, with the last arrival time and the maximum before it, by which
    records of a later batch with the same arrival time are judged. Within a
    batch it is a distributed prefix maximum over the distinct arrival times.
    A window closes once no record can reach it; open windows are carried on.
    """
    spark = feed.sparkSession
    closed, still_open, progress = (f"{out_dir}/{name}" for name in ("windows", "open_windows", "progress"))

    def carried(before: int | None) -> tuple:
        """The last batch (before the given one), its progress and its open windows."""
        steps, windows = read_batches(spark, progress, _PROGRESS), read_batches(spark, still_open, _WINDOWS)
        if before is not None:
            steps = steps.where(F.col("batch") < before)
        last = steps.orderBy(F.desc("batch")).first()
        return last, windows.where(F.col("batch") == F.lit(last.batch if last else None).cast("bigint")).drop("batch")

    def step(batch: DataFrame, batch_id: int) -> None:
        last, pending = carried(batch_id)
        arrival, before, largest = last[:3] if last else (None, None, None)
        typed = validate_feed_lines(batch, keep=("event_time",)).where(F.col("reason").isNull())
        rows = (typed.where(F.col("event_time").isNotNull())
                .select("ingest_time", F.unix_micros("event_time").alias("ev"), "event_time", "ngram", "occurrences")
                .persist())
        try:
            per_arrival = rows.groupBy("ingest_time").agg(F.max("ev").alias("_mx"))
            with exclusive_running_max(per_arrival, "ingest_time", "_mx", F.lit(largest).cast("bigint"), "_mark") as marked:
                same = F.col("ingest_time") == F.lit(arrival).cast("timestamp")
                marks = marked.select("ingest_time", F.when(same, F.lit(before).cast("bigint")).otherwise(F.col("_mark")).alias("_mark"))
                newest, its_mark = marks.agg(F.max("ingest_time"), F.max_by("_mark", "ingest_time")).first()
                if newest is not None and (arrival is None or newest >= arrival):
                    arrival, before = newest, its_mark
                largest = max((v for v in (largest, rows.agg(F.max("ev")).first()[0]) if v is not None), default=None)
                fresh = (rows.join(marks, "ingest_time")
                         .where(F.col("_mark").isNull() | (F.col("ev") >= F.col("_mark") - LATENESS_ALLOWANCE_MICROS))
                         .groupBy(utc_hour_start("event_time").alias("window_start"), "ngram")
                         .agg(F.sum("occurrences").alias("occurrences"), F.count(F.lit(1)).alias("records")))
                ends = F.unix_micros("window_start") + F.lit(_HOUR_MICROS + LATENESS_ALLOWANCE_MICROS)
                windows = (pending.unionByName(fresh).groupBy("window_start", "ngram")
                           .agg(F.sum("occurrences").alias("occurrences"), F.sum("records").alias("records"))
                           .withColumn("_closes", F.coalesce(ends <= F.lit(before).cast("bigint"), F.lit(False))).persist())
                write_batch(windows.where("_closes").drop("_closes"), closed, batch_id)
                write_batch(windows.where("not _closes").drop("_closes"), still_open, batch_id)
                write_batch(spark.createDataFrame([(arrival, before, largest)], _PROGRESS), progress, batch_id)
                windows.unpersist()
        finally:
            rows.unpersist()

    _for_each_new_record(feed, step, f"{out_dir}/_checkpoints/windows")
    return read_batches(spark, closed, _WINDOWS).drop("batch"), carried(None)[1]


# ---------------------------------------------------------------- requests

def suggestions_stream(requests: DataFrame, best: DataFrame, out_dir: str) -> str:
    """Append up to three suggestions per arriving request; returns the output table path."""
    reqs = request_contexts(requests).select("request_id", "c1", "c2")
    rows = (reqs.join(best, (reqs.c1 == best.w1) & (reqs.c2 == best.w2))
            .select("request_id", "rank", "word", "ngram", "p"))
    path = f"{out_dir}/suggestions"
    run_available(rows.writeStream.format("parquet").option("path", path), f"{out_dir}/_checkpoints/suggestions")
    return path


def hourly_hit_rate_stream(requests: DataFrame, best: DataFrame, out_dir: str) -> DataFrame:
    """Requests, answered requests and hits per UTC hour of request time; nothing is dropped as late."""
    words = best.groupBy("w1", "w2").agg(F.collect_list("word").alias("words"))
    reqs = (requests.where(F.col("typed_word").isNotNull())
            .withColumn("_typed", trimmed("typed_word"))
            .withColumn("_pieces", F.split(trimmed("context"), WHITESPACE_RUN, -1)))
    reqs = (reqs.withColumn("c1", F.when(F.size("_pieces") == 2, F.col("_pieces")[0]))
            .withColumn("c2", F.when(F.size("_pieces") == 2, F.col("_pieces")[1])))
    joined = reqs.join(words, (reqs.c1 == words.w1) & (reqs.c2 == words.w2), "left")
    answered = F.coalesce(F.size("words") > 0, F.lit(False))
    hit = F.coalesce(F.array_contains("words", F.col("_typed")), F.lit(False))
    hourly = (joined.groupBy(utc_hour_start("request_time").alias("window_start"))
              .agg(F.count(F.lit(1)).alias("requests"),
                   F.count(F.when(answered, True)).alias("answered"),
                   F.count(F.when(hit, True)).alias("hits")))
    return _latest_updates(hourly, ["window_start"], f"{out_dir}/hourly", f"{out_dir}/_checkpoints/hourly")


def best_for_serving(scored: DataFrame) -> DataFrame:
    """The published top three continuations per context, the static side of the request streams."""
    return best_continuations(scored, 3)
