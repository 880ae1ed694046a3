"""The live feed of corpus lines: validation, first deliveries and lateness.

A feed line is valid when it is not null, has at least three tab-separated
fields and field 3 is an optional sign and ASCII digits within 64 bits. Valid
lines become typed records; the others are quarantined with the first reason
that applies: 'null_line', 'too_few_fields', 'bad_count'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ngramkb.functions.fields import field, strict_int, strict_long, tab_fields
from ngramkb.functions.times import seconds_between, utc_day
from ngramkb.runtime import bounded_broadcast, reliable_checkpoint

FEED_OUTPUT = ("ingest_time", "source", "row_id", "ngram", "year", "occurrences", "pages", "books", "reason")


def validate_feed_lines(feed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per feed row: typed columns for valid lines, a reason for the rest.

    Columns named in ``keep`` are passed through after the output columns.
    """
    f = tab_fields("line")
    count = strict_long(field(f, 3))
    reason = (F.when(F.col("line").isNull(), "null_line")
              .when(F.size(f) < 3, "too_few_fields")
              .when(count.isNull(), "bad_count"))
    ok = reason.isNull()
    return feed.select(
        "ingest_time", "source", "row_id",
        F.when(ok, field(f, 1)).alias("ngram"),
        F.when(ok, strict_int(field(f, 2))).alias("year"),
        F.when(ok, count).alias("occurrences"),
        F.when(ok, strict_long(field(f, 4))).alias("pages"),
        F.when(ok, strict_long(field(f, 5))).alias("books"),
        reason.alias("reason"),
        *keep,
    )


def first_deliveries(feed: DataFrame) -> DataFrame:
    """``(source, row_id, line, event_time, first_ingest, deliveries)`` per record.

    A record is identified by ``(source, row_id)``; redeliveries repeat its
    line and event time, so they are taken from the earliest delivery.
    """
    first = F.struct(F.col("ingest_time"), F.col("line"), F.col("event_time"))
    return (feed.groupBy("source", "row_id")
            .agg(F.min(first).alias("_first"), F.count(F.lit(1)).alias("deliveries"))
            .select("source", "row_id", F.col("_first.line").alias("line"),
                    F.col("_first.event_time").alias("event_time"),
                    F.col("_first.ingest_time").alias("first_ingest"), "deliveries"))


def exact_group_quantile(values: DataFrame, keys: list[str], value: str, q: float,
                         accuracy: int = 10_000) -> DataFrame:
    """``(*keys, quantile)``: per group the smallest v with at least ``q`` of values <= v.

    Exact without sorting a group in one task: an approximate pass brackets the
    answer between two values whose ranks straddle ``ceil(q n)``; only values
    inside the bracket (about ``4 n / accuracy`` per group) are ranked. A group
    whose bracket misses (the sketch's bound makes this not happen) is ranked
    in full.
    """
    width = 2.0 / accuracy
    lo_q, hi_q = max(q - width, 0.0), min(q + width, 1.0)
    v = F.col(value)
    bounds = (values.groupBy(*keys)
              .agg(F.count(F.lit(1)).alias("_n"),
                   F.percentile_approx(v, [lo_q, hi_q], accuracy).alias("_b"))
              .select(*keys, "_n", F.ceil(F.col("_n") * F.lit(q)).cast("bigint").alias("_k"),
                      F.col("_b")[0].alias("_lo"), F.col("_b")[1].alias("_hi")))
    bounds = reliable_checkpoint(bounds)
    side = bounded_broadcast(bounds)
    tagged = values.join(side if side is not None else bounds, keys)
    counts = (tagged.groupBy(*keys)
              .agg(F.count(F.when(v < F.col("_lo"), True)).alias("_below"),
                   F.count(F.when((v >= F.col("_lo")) & (v <= F.col("_hi")), True)).alias("_inside")))
    plan = reliable_checkpoint(
        bounds.join(counts, keys)
        .withColumn("_ok", (F.col("_below") < F.col("_k")) & (F.col("_k") <= F.col("_below") + F.col("_inside"))))
    plan_side = bounded_broadcast(plan)
    plan_side = plan_side if plan_side is not None else plan
    cand = (tagged.drop("_n", "_k", "_lo", "_hi").join(plan_side, keys)
            .where(~F.col("_ok") | ((v >= F.col("_lo")) & (v <= F.col("_hi")))))
    # Equal values are counted before the ranking, so a common value is one row of it.
    target = F.when(F.col("_ok"), F.col("_k") - F.col("_below")).otherwise(F.col("_k"))
    tied = cand.groupBy(*keys, value, target.alias("_target")).agg(F.count(F.lit(1)).alias("_ties"))
    ranked = tied.withColumn("_upto", F.sum("_ties").over(Window.partitionBy(*keys).orderBy(v)))
    return (ranked.where((F.col("_upto") >= F.col("_target")) & (F.col("_upto") - F.col("_ties") < F.col("_target")))
            .select(*keys, v.alias("quantile")))


def lateness_by_source(feed: DataFrame) -> DataFrame:
    """``(source, day, records, late_1h, max_lag_s, p99_lag_s)`` per source and UTC day."""
    first = first_deliveries(feed).where(F.col("event_time").isNotNull())
    # Kept, as the statistics and each step of the quantile read them.
    lags = reliable_checkpoint(first.select("source", utc_day("first_ingest").alias("day"),
                                            seconds_between("first_ingest", "event_time").alias("lag")))
    stats = lags.groupBy("source", "day").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("lag") > 3600, True)).alias("late_1h"),
        F.max("lag").alias("max_lag_s"))
    p99 = exact_group_quantile(lags, ["source", "day"], "lag", 0.99).withColumnRenamed("quantile", "p99_lag_s")
    return stats.join(p99, ["source", "day"]).select("source", "day", "records", "late_1h", "max_lag_s", "p99_lag_s")
