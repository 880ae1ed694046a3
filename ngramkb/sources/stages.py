"""Stage files: headerless, unquoted, tab-separated text between pipeline stages.

Three kinds are read and written:

- half counts      ``ngram TAB r1 TAB r2``
- class table      ``r TAB p`` (p as Java prints a double)
- scored n-grams   ``ngram TAB p``

Text is read and written with ``\\n`` as the only line separator, so carriage
returns, quotes, backslashes and leading spaces inside an n-gram survive a
round trip. CSV readers would unquote or trim them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ngramkb.functions.fields import field, required_double, required_long, tab_fields
from ngramkb.functions.numbers import shortest_double_text
from ngramkb.sources.corpus import read_text_lines

STAGE_KINDS = ("counts", "classes", "scored")


def _fail_unless(ok: Column, message: str, line: Column) -> Column:
    return F.when(~ok, F.raise_error(F.concat(F.lit(message), F.to_json(F.struct(line.alias("line"))))))


def parse_count_lines(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """``ngram TAB r1 TAB r2`` lines to ``(*keep, ngram, r1, r2)``.

    The n-gram is the text before the first tab, kept byte for byte. A line
    with other than three fields, or counts that are not integers, fails the
    job.
    """
    line = F.col(line_col)
    f = tab_fields(line)
    guard = _fail_unless(F.size(f) == 3, "count stage line without exactly three fields: ", line)
    return lines.select(
        *keep,
        F.coalesce(guard, field(f, 1)).alias("ngram"),
        required_long(field(f, 2), "r1 in count stage").alias("r1"),
        required_long(field(f, 3), "r2 in count stage").alias("r2"),
    )


def parse_class_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``r TAB p`` lines to ``(r, p)``; ``p`` is the double nearest to its text."""
    line = F.col(line_col)
    f = tab_fields(line)
    guard = _fail_unless(F.size(f) == 2, "class stage line without exactly two fields: ", line)
    return lines.select(
        F.coalesce(guard.cast("bigint"), required_long(field(f, 1), "class in class stage")).alias("r"),
        required_double(field(f, 2), "probability in class stage").alias("p"),
    )


def parse_scored_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``ngram TAB p`` lines to ``(ngram, p)``."""
    line = F.col(line_col)
    f = tab_fields(line)
    guard = _fail_unless(F.size(f) == 2, "scored stage line without exactly two fields: ", line)
    return lines.select(
        F.coalesce(guard, field(f, 1)).alias("ngram"),
        required_double(field(f, 2), "probability in scored stage").alias("p"),
    )


_PARSERS = {"counts": parse_count_lines, "classes": parse_class_lines, "scored": parse_scored_lines}


def read_stage_table(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read a stage folder of text files as typed rows of the given kind."""
    if kind not in _PARSERS:
        raise ValueError(f"unknown stage kind {kind!r}; expected one of {STAGE_KINDS}")
    return _PARSERS[kind](read_text_lines(spark, path))


def stage_line(df: DataFrame, kind: str) -> Column:
    """The text line of one stage row."""
    if kind == "counts":
        return F.concat_ws("\t", F.col("ngram"), F.col("r1").cast("string"), F.col("r2").cast("string"))
    if kind == "classes":
        return F.concat_ws("\t", F.col("r").cast("string"), shortest_double_text("p"))
    if kind == "scored":
        return F.concat_ws("\t", F.col("ngram"), shortest_double_text("p"))
    raise ValueError(f"unknown stage kind {kind!r}; expected one of {STAGE_KINDS}")


def write_lines(lines: DataFrame, path: str, partition_by: tuple[str, ...] = (), compression: str = "none") -> None:
    """Write a one-column DataFrame of text lines; fails if ``path`` exists."""
    writer = lines.write.mode("errorifexists").option("lineSep", "\n").option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)


def write_stage_table(df: DataFrame, path: str, kind: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write stage rows as unquoted tab-separated text; fails if ``path`` exists."""
    write_lines(df.select(stage_line(df, kind).alias("value"), *partition_by), path, partition_by)
