"""Streaming jobs: exactly-once across restarts, arrival in several files, and lateness."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ngramkb.functions.fields import strict_long
from ngramkb.jobs import stream_jobs
from ngramkb.runtime import new_run_dir
from ngramkb.streaming import feed_streams as fs

T0 = dt.datetime(2026, 2, 1, 0, 0, tzinfo=dt.timezone.utc)


def _t(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


# Feed rows made up for the test: (ingest min, event min, source, row_id, line).
FEED = [
    (0, 0, "s1", 0, "a b c\t2000\t2"),
    (1, 1, "s1", 1, "a b c\t2000\t3"),
    (2, 2, "s2", 0, "x y z\t2000\t5"),
    (3, 1, "s1", 1, "a b c\t2000\t3"),          # redelivery of (s1, 1)
    (4, None, "s2", 1, "a b d\t2000\t1"),        # no event time
    (5, 5, "s2", 2, "a b d\t2000\t5.0"),         # bad count
    (6, 6, "s2", 3, None),                       # null line
    (300, 300, "s1", 2, "a b c\t2000\t7"),       # moves the running maximum
    (301, 100, "s1", 3, "x y z\t2000\t4"),       # more than two hours behind: late
    (302, 200, "s1", 4, "x y z\t2000\t1"),       # within two hours: counted
    (303, 300, "s1", 2, "a b c\t2000\t7"),       # redelivery in a later file
]


def _write_feed(spark, folder, rows, name):
    data = [(_t(i), None if e is None else _t(e), s, r, line) for i, e, s, r, line in rows]
    spark.createDataFrame(data, fs.FEED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/{name}")


def _stream(spark, folder):
    return fs.parquet_stream(spark, folder, fs.FEED_SCHEMA, files_per_trigger=1)


def test_half_counts_exactly_once_across_files_and_restarts(spark):
    src = new_run_dir(spark, "feed_src")
    _write_feed(spark, src, FEED[:5], "part1")
    out = new_run_dir(spark, "feed_out")
    first = {r.ngram: (r.r1, r.r2) for r in fs.half_counts_stream(_stream(spark, f"{src}/*"), out).collect()}
    assert first == {"a b c": (2, 3), "x y z": (5, 0), "a b d": (0, 1)}
    _write_feed(spark, src, FEED[5:], "part2")
    fs.half_counts_stream(_stream(spark, f"{src}/*"), out)      # restart on the same folders
    same = fs.half_counts_stream(_stream(spark, f"{src}/*"), out)      # nothing new: nothing changes
    final = {r.ngram: (r.r1, r.r2) for r in same.collect()}
    assert final == {"a b c": (9, 3), "x y z": (6, 4), "a b d": (0, 1)}


def test_windowed_counts_drop_late_records(spark):
    src = new_run_dir(spark, "win_src")
    _write_feed(spark, src, FEED[:8], "part1")
    _write_feed(spark, src, FEED[8:], "part2")
    out = new_run_dir(spark, "win_out")
    emitted, pending = fs.windowed_counts_stream(_stream(spark, f"{src}/*"), out)
    rows = {(r.window_start.replace(tzinfo=None), r.ngram): (r.occurrences, r.records)
            for r in emitted.unionByName(pending).collect()}

    def h(k):
        return (T0 + dt.timedelta(hours=k)).replace(tzinfo=None)
    assert rows == {(h(0), "a b c"): (5, 2), (h(0), "x y z"): (5, 1),
                    (h(5), "a b c"): (7, 1), (h(3), "x y z"): (1, 1)}
    closed = {(r.window_start.replace(tzinfo=None), r.ngram) for r in emitted.collect()}
    assert (h(0), "a b c") in closed and (h(5), "a b c") not in closed


def test_windows_judge_equal_arrivals_in_two_files_alike(spark):
    src = new_run_dir(spark, "tie_src")
    # Feed rows made up for the test; the last record arrives with the one before it, so that one does not make it late.
    _write_feed(spark, src, [(0, 0, "s", 0, "a b c\t2000\t1"), (1, 600, "s", 1, "a b c\t2000\t2")], "part1")
    out = new_run_dir(spark, "tie_out")
    fs.windowed_counts_stream(_stream(spark, f"{src}/*"), out)
    _write_feed(spark, src, [(1, 10, "s", 2, "a b c\t2000\t4"), (2, 20, "s", 3, "a b c\t2000\t8")], "part2")
    closed, pending = fs.windowed_counts_stream(_stream(spark, f"{src}/*"), out)
    assert sorted((r.occurrences, r.records) for r in closed.unionByName(pending).collect()) == [(2, 1), (5, 2)]


def test_dedup_keeps_first_delivery(spark):
    src = new_run_dir(spark, "dedup_src")
    _write_feed(spark, src, FEED, "all")
    log = fs.dedup_feed(_stream(spark, f"{src}/*"), new_run_dir(spark, "dedup_out"))
    rows = {(r.source, r.row_id): (r.deliveries, r.first_ingest) for r in
            log.collect()}
    assert len(rows) == 9
    assert rows[("s1", 1)][0] == 2 and rows[("s1", 2)][0] == 2
    assert rows[("s1", 1)][1].replace(tzinfo=None) == _t(1).replace(tzinfo=None)


def test_quarantine_keeps_every_row_once(spark):
    src = new_run_dir(spark, "q_src")
    _write_feed(spark, src, FEED, "all")
    records, quarantine = fs.quarantine_feed(_stream(spark, f"{src}/*"), new_run_dir(spark, "q_out"))
    good, bad = spark.read.parquet(records), spark.read.parquet(quarantine)
    assert good.count() + bad.count() == len(FEED)
    assert sorted(r.reason for r in bad.collect()) == ["bad_count", "null_line"]
    assert good.where(F.col("ngram").isNull()).count() == 0


def test_feed_table_in_part_files_is_read_whole(spark):
    folder = new_run_dir(spark, "feed_table")
    # The part that arrived last is written first.
    for rows in (FEED[7:], FEED[:7]):
        _write_feed(spark, folder, rows, "line_feed.parquet")
    rows = stream_jobs.stream_quarantine_feed(spark, folder).collect()
    assert len(rows) == len(FEED) and sorted(r.reason for r in rows if r.reason) == ["bad_count", "null_line"]
    counts = {r.ngram: (r.r1, r.r2) for r in stream_jobs.stream_half_counts(spark, folder).collect()}
    assert counts == {"a b c": (9, 3), "x y z": (6, 4), "a b d": (0, 1)}
    windows = stream_jobs.stream_windowed_counts(spark, folder).collect()
    assert sorted((r.ngram, r.occurrences) for r in windows) == [("a b c", 5), ("a b c", 7), ("x y z", 1), ("x y z", 5)]


def test_request_table_in_part_files_is_read_whole(spark):
    folder = new_run_dir(spark, "request_table")
    # Requests and corpus lines made up for the test.
    for i in range(2):
        (spark.createDataFrame([(i, _t(i), " a  b", "c")], fs.REQUEST_SCHEMA).coalesce(1)
         .write.mode("append").parquet(f"{folder}/prediction_requests.parquet"))
    spark.createDataFrame([(0, "a b c\t2000\t2\t1\t1"), (1, "a b c\t2000\t3\t1\t1")], "row_id bigint, line string").write.parquet(
        f"{folder}/ngram_lines.parquet")
    found = stream_jobs.stream_suggestions(spark, folder).collect()
    assert sorted((r.request_id, r.rank, r.word) for r in found) == [(0, 1, "c"), (1, 1, "c")]
    assert [(r.requests, r.hits) for r in stream_jobs.stream_hourly_hit_rate(spark, folder).collect()] == [(2, 2)]


def test_stream_without_arrivals_gives_no_rows(spark):
    assert fs.appended(spark, new_run_dir(spark, "nothing"), fs.RECORD_SCHEMA).count() == 0


def test_stream_resumes_after_a_crash_before_the_batch_was_recorded(spark, tmp_path):
    """The last batch's output is stored but not its commit record: a restart replays it and counts it once."""
    schema = "ingest_time timestamp, event_time timestamp, source string, row_id bigint, line string"

    def deliver(row_id: int) -> None:  # made-up feed lines
        spark.sql(f"SELECT timestamp'2026-02-01 00:00:0{row_id}' AS ingest_time, timestamp'2026-02-01' AS event_time, "
                  f"'s' AS source, CAST({row_id} AS BIGINT) AS row_id, 'a b c\t2000\t5' AS line"
                  ).coalesce(1).write.mode("append").parquet(str(tmp_path / "feed"))

    def run():
        feed = spark.readStream.schema(schema).parquet(str(tmp_path / "feed"))
        return fs.half_counts_stream(feed, str(tmp_path / "out")).collect()

    deliver(0)
    assert [tuple(r) for r in run()] == [("a b c", 5, 0)]
    commits = tmp_path / "out" / "_checkpoints" / "feed" / "commits"
    last = max((p for p in commits.iterdir() if p.name.isdigit()), key=lambda p: int(p.name))
    last.unlink()
    (commits / f".{last.name}.crc").unlink(missing_ok=True)
    deliver(1)
    assert [tuple(r) for r in run()] == [("a b c", 5, 5)]


def test_line_breaks_are_not_part_of_a_number(spark):
    rows = spark.createDataFrame([("5\r",), ("5\n",), ("5",), ("+05",)], "t string")
    assert [r[0] for r in rows.select(strict_long("t")).collect()] == [None, None, 5, 5]
