"""ARPA files: the text format in which language-model tools exchange backoff models.

A line has an n-gram's log10 probability, its words and, if longer n-grams
start with it, the log10 of its backoff weight, separated by tabs. A header
states how many n-grams of each order follow. A probability of 0 is -99.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ngramkb.functions.fields import tab_fields
from ngramkb.sources.corpus import read_text_lines

_NEVER = "-99"


def write_arpa(entries: DataFrame, path: str) -> None:
    """Write ``(ngram_order, ngram, p, backoff)`` as the only file of the new folder ``path``.

    The words of an n-gram are joined by single spaces. As it is one file, one
    task writes it; the lines are sorted before and pass through it one by one.
    """
    spark = entries.sparkSession
    sizes = sorted((row[0], row[1]) for row in entries.groupBy("ngram_order").count().collect())
    frame = [(0, 0, n, line) for n, line in enumerate(["\\data\\", *(f"ngram {order}={size}" for order, size in sizes)])]
    for order, _ in sizes:
        frame += [(order, 0, 0, ""), (order, 0, 1, f"\\{order}-grams:")]
    frame += [(len(sizes) + 1, 0, 0, ""), (len(sizes) + 1, 0, 1, "\\end\\")]
    outline = spark.createDataFrame(frame, "section int, part int, place int, line string").withColumn("ngram", F.lit(""))
    line = F.concat_ws("\t", F.when(F.col("p") > 0, F.log10("p").cast("string")).otherwise(_NEVER), "ngram",
                       F.log10("backoff").cast("string"))
    rows = entries.select(F.col("ngram_order").alias("section"), F.lit(1).alias("part"), F.lit(0).alias("place"),
                          line.alias("line"), "ngram")
    (rows.unionByName(outline).repartition(1).sortWithinPartitions("section", "part", "place", "ngram")
     .select("line").write.mode("errorifexists").text(path))


def read_arpa(spark: SparkSession, path: str) -> DataFrame:
    """``(ngram_order, ngram, p, backoff)`` of an ARPA file, with plain numbers; no backoff weight is null."""
    f = tab_fields("line")
    p, backoff = F.get(f, 0), F.get(f, 2)
    return (read_text_lines(spark, path).where(F.contains("line", F.lit("\t")))
            .select(F.size(F.split(F.get(f, 1), " ")).alias("ngram_order"), F.get(f, 1).alias("ngram"),
                    F.when(p == _NEVER, 0.0).otherwise(F.pow(F.lit(10.0), p.cast("double"))).alias("p"),
                    F.pow(F.lit(10.0), backoff.cast("double")).alias("backoff")))
