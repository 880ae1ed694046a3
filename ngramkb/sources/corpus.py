"""Corpus lines: scanning them with their stored key and parsing them into records.

A corpus line is ``ngram TAB year TAB occurrences TAB pages TAB books``. Only
the count (field 3) is required; a line without an integer count fails the
job, as the counting stage cannot give it a half. Other fields are parsed
leniently and are null when malformed or absent.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.serializers import NoOpSerializer
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ngramkb.functions.fields import field, required_long, strict_int, strict_long, tab_fields

RAW_LINE_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType(), False),
    T.StructField("line", T.StringType(), False),
])

NGRAM_RECORD_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType(), False),
    T.StructField("ngram", T.StringType(), True),
    T.StructField("year", T.IntegerType(), True),
    T.StructField("occurrences", T.LongType(), True),
    T.StructField("pages", T.LongType(), True),
    T.StructField("books", T.LongType(), True),
])


def read_corpus_lines(spark: SparkSession, path: str) -> DataFrame:
    """Scan a Parquet corpus of ``(row_id, line)`` with its declared schema."""
    return spark.read.schema(RAW_LINE_SCHEMA).parquet(path)


def read_sequencefile_lines(spark: SparkSession, path: str) -> DataFrame:
    """Scan a SequenceFile corpus of ``(LongWritable key, Text line)`` records.

    The stored key is kept as ``row_id``: it decides the record's half. The
    records pass through Python workers once, so convert a large corpus to
    Parquet once and read that afterwards.
    """
    rdd = spark.sparkContext.sequenceFile(
        path, keyClass="org.apache.hadoop.io.LongWritable", valueClass="org.apache.hadoop.io.Text")
    return spark.createDataFrame(rdd, RAW_LINE_SCHEMA)


def _pickled_records(rows: Iterator[Row], batch: int = 1000) -> Iterator[bytes]:
    """Lists of (key, line) as pickles that write every key as a 64-bit integer.

    Python's own pickles give small integers fewer bits, and Spark then stores them as 32-bit keys.
    """
    records: list[bytes] = []
    for row_id, line in rows:
        text = line.encode()
        records.append(b"\x8a\x08" + row_id.to_bytes(8, "little", signed=True)
                       + b"X" + len(text).to_bytes(4, "little") + text + b"\x86")
        if len(records) == batch:
            yield b"\x80\x02](" + b"".join(records) + b"e."
            records = []
    yield b"\x80\x02](" + b"".join(records) + b"e."


def write_sequencefile_lines(lines: DataFrame, path: str) -> None:
    """Store ``(row_id, line)`` as a SequenceFile corpus of ``(LongWritable key, Text line)`` records.

    ``path`` must not exist. Keys are stored as they are; null keys or lines
    fail. DataFrames have no SequenceFile writer, so the rows pass through
    Python workers once.
    """
    context = lines.sparkSession.sparkContext
    # The records are pickles already and are handed over as they are.
    records = lines.select("row_id", "line").rdd.mapPartitions(_pickled_records)._reserialize(NoOpSerializer())
    context._jvm.PythonRDD.saveAsHadoopFile(
        records._jrdd, True, path, "org.apache.hadoop.mapred.SequenceFileOutputFormat", "org.apache.hadoop.io.LongWritable",
        "org.apache.hadoop.io.Text", None, None, context._jvm.java.util.HashMap(), None)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files line by line without quoting, escaping or trimming."""
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")


def parse_ngram_records(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Typed n-gram records, one per line: ``row_id, ngram, year, occurrences, pages, books``.

    The n-gram is field 1 byte for byte, with no check of its words. A line
    whose field 3 is not an integer fails the job.
    """
    f = tab_fields(line_col)
    return lines.select(
        F.col("row_id"),
        field(f, 1).alias("ngram"),
        strict_int(field(f, 2)).alias("year"),
        required_long(field(f, 3), "count in field 3").alias("occurrences"),
        strict_long(field(f, 4)).alias("pages"),
        strict_long(field(f, 5)).alias("books"),
    )


def ngram_counts(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """The two fields the estimation needs: ``row_id, ngram, occurrences``.

    Same validation as :func:`parse_ngram_records`, without parsing the
    fields no later step reads.
    """
    f = tab_fields(line_col)
    return lines.select(
        F.col("row_id"),
        field(f, 1).alias("ngram"),
        required_long(field(f, 3), "count in field 3").alias("occurrences"),
    )
