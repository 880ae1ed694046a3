"""Find secrets (passwords, keys, tokens) in texts with patterns and character Markov models.

Fixed patterns find secrets that announce themselves. Two character Markov
models find the rest: one of random strings, learnt from what the patterns
found, and one of ordinary identifiers, learnt from the other words of the
same texts. A long unbroken string whose log-likelihood ratio favours the
random model is reported too.

Everything runs as column expressions, in one pass over the texts for
training and one for scanning.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kinds in order of precedence, with their pattern, the group that holds the secret and its least length.
# Where a match is always a whole run of characters, the pattern itself asks for that length: a text has few
# long runs of hexadecimal digits, but a short one in nearly every word.
PATTERNS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
MARKOV = "markov"
_STRING = r"[A-Za-z0-9+/_=-]"
_CODES = 128  # the models cover ASCII characters; candidate strings have no others
_MATCHES = "array<struct<start:bigint,end:bigint,value:string>>"
_SPANS = "array<struct<start:bigint,kind:int,end:bigint,name:string>>"


def _text() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def _with_long(docs: DataFrame, least: int) -> DataFrame:
    """Adds ``_long``: whether the text has an unbroken string this long. Most texts need no further test."""
    # Single characters in a class are looked up in a table, ranges are tried one by one. The pattern starts
    # with the character before the string, which rules out most positions at once.
    members = "".join(c for c in map(chr, range(48, 123)) if c.isalnum()) + "+/_=\\-"
    return docs.withColumn("_long", F.concat(F.lit(" "), _text()).rlike(f"[^{members}][{members}]{{{least}}}"))


def _may_have(kind: str) -> Column:
    """True for every text with a match of this kind; cheap tests come first."""
    text = _text()
    if kind == "assign":
        return (text.contains("=") | text.contains(":")) & text.rlike(PATTERNS[kind][0])
    if kind == "access":
        return text.contains("AKIA") & text.rlike("AKIA[A-Z0-9]{12}")
    return F.col("_long") & text.rlike("[0-9a-f]{32}")


def _matches(pattern: str, group: int) -> Column:
    """Array of ``(start, end, value)`` of all matches in the text, in code points.

    The pieces between the matches and the matches themselves give the positions.
    """
    whole = F.regexp_extract_all(_text(), F.lit(pattern), F.lit(0))
    value = whole if group == 0 else F.regexp_extract_all(_text(), F.lit(pattern), F.lit(group))
    pairs = F.filter(F.arrays_zip(F.split(_text(), pattern, -1).alias("gap"), whole.alias("whole"), value.alias("value")),
                     lambda p: p["whole"].isNotNull())
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(_MATCHES).alias("found"))

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.char_length(pair["gap"])
        end = begin + F.char_length(pair["whole"])
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(F.struct(
            begin.alias("start"), end.alias("end"), pair["value"].alias("value")))).alias("found"))

    return F.aggregate(pairs, start, step, lambda state: state["found"])


def _base_matches(kind: str) -> Column:
    pattern, group, least = PATTERNS[kind]
    none = F.array().cast(_MATCHES)
    return F.when(_may_have(kind),
                  F.filter(_matches(pattern, group), lambda m: F.char_length(m["value"]) >= least)).otherwise(none)


def _named(matches: Column, kind: int, name: str) -> Column:
    return F.transform(matches, lambda m: F.struct(m["start"].alias("start"), F.lit(kind).alias("kind"),
                                                   m["end"].alias("end"), F.lit(name).alias("name")))


def train_markov(docs: DataFrame) -> list[float]:
    """Log-likelihood ratio (random over ordinary) of each pair of consecutive characters, as a flat table.

    The labelled samples are the strings the patterns find and, from the same
    texts, the words that are left. Counts cover all such documents; each pair
    starts from a count of one. Without any sample all ratios are zero.
    """
    random = F.concat(*(F.transform(_base_matches(k), lambda m: m["value"]) for k in PATTERNS))
    rest = _text()
    for kind in PATTERNS:
        rest = F.regexp_replace(rest, PATTERNS[kind][0], " ")
    sampled = _with_long(docs, PATTERNS["hex"][2]).where(_may_have("assign") | _may_have("access") | _may_have("hex"))
    strings = sampled.select(F.explode(F.array(
        F.struct(F.lit(1).alias("random"), random.alias("strings")),
        F.struct(F.lit(0).alias("random"), F.regexp_extract_all(rest, F.lit(_STRING + "{4,}"), F.lit(0)).alias("strings"))
    )).alias("s")).select("s.random", F.explode("s.strings").alias("string"))
    letters = strings.select("random", F.split("string", "").alias("c"))
    pairs = letters.select("random", F.explode(F.arrays_zip(
        F.col("c").alias("a"), F.slice("c", 2, F.greatest(F.size("c") - 1, F.lit(0))).alias("b"))).alias("p"))
    counts = (pairs.where("p.b is not null").groupBy("random", F.ascii("p.a").alias("a"), F.ascii("p.b").alias("b"))
              .agg(F.count(F.lit(1)).alias("n")).where(f"a < {_CODES} and b < {_CODES}").collect())
    table = [[[1.0] * _CODES for _ in range(_CODES)] for _ in range(2)]
    for row in counts:
        table[row["random"]][row["a"]][row["b"]] += row["n"]
    ordinary, secret = table
    return [math.log(secret[a][b] / sum(secret[a])) - math.log(ordinary[a][b] / sum(ordinary[a]))
            for a in range(_CODES) for b in range(_CODES)]


def find_secrets(docs: DataFrame, ratios: list[float] | None = None, least_length: int = 20,
                 least_ratio: float = 12.0) -> DataFrame:
    """``docs`` with ``secrets``: the spans ``(start, kind, end, name)`` of each text, in order.

    Positions count code points from 0, the end is exclusive. Pattern spans are
    named by their pattern. An unbroken string of at least ``least_length``
    letters, digits and ``+/_=-`` that no pattern covers is a ``markov`` span if
    its log-likelihood ratio reaches ``least_ratio``. ``ratios`` is the table of
    :func:`train_markov`, learnt from ``docs`` when absent. Null and empty
    texts have no spans.
    """
    ratios = train_markov(docs) if ratios is None else ratios
    table = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")
    none = F.array().cast(_SPANS)

    def ratio(string: Column) -> Column:
        first = F.struct(F.lit(None).cast("int").alias("last"), F.lit(0.0).alias("sum"))
        return F.aggregate(F.split(string, ""), first, lambda state, c: F.struct(
            F.ascii(c).alias("last"),
            (state["sum"] + F.coalesce(F.get(table, state["last"] * _CODES + F.ascii(c)), F.lit(0.0))).alias("sum")),
            lambda state: state["sum"])

    base = F.array_sort(F.concat(*(_named(_base_matches(k), n, k) for n, k in enumerate(PATTERNS))))
    candidate = _STRING + "{" + str(least_length) + ",}"
    more = F.when(F.col("_long"), _named(F.filter(
        _matches(candidate, 0),
        lambda m: ~F.exists(F.col("_base"), lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"]))
        & (ratio(m["value"]) >= least_ratio)), len(PATTERNS), MARKOV)).otherwise(none)
    return (_with_long(docs, min(least_length, PATTERNS["hex"][2])).withColumn("_base", base)
            .withColumn("secrets", F.array_sort(F.concat("_base", more))).drop("_base", "_long"))


def masked(docs: DataFrame, mask: str = "[secret]", **settings) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; ``n_chars``, if present, is counted anew.

    Overlapping spans are masked as one. All rows and columns stay.
    """
    # Only the text goes beside the whole row, so columns of the documents cannot clash with the ones in between.
    found = find_secrets(docs.select(F.struct("*").alias("row"), "text"), **settings)
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("out"))

    def step(state: Column, span: Column) -> Column:
        gap = F.col("text").substr((state["at"] + 1).cast("int"),
                                   F.greatest(span["start"] - state["at"], F.lit(0)).cast("int"))
        inside = F.struct(F.greatest(state["at"], span["end"]).alias("at"), state["out"].alias("out"))
        return F.when((span["start"] < state["at"]) & (state["at"] > 0), inside).otherwise(F.struct(span["end"].alias("at"), F.concat(state["out"], gap, F.lit(mask)).alias("out")))

    text = F.when(F.size("secrets") == 0, F.col("text")).otherwise(F.aggregate(
        "secrets", start, step,
        lambda state: F.concat(state["out"], F.col("text").substr((state["at"] + 1).cast("int"), F.char_length("text")))))
    changed = found.withColumn("text", text)
    new = {c: F.col("row")[c].alias(c) for c in docs.columns} | {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = (F.when(F.size("secrets") == 0, F.col("row.n_chars")).otherwise(F.char_length("text"))
                          .cast(docs.schema["n_chars"].dataType).alias("n_chars"))
    return changed.select(*new.values())


def written(spans: Column) -> Column:
    """Spans as ``name:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["name"], s["start"].cast("string"), s["end"].cast("string"))), ",")
