"""Document fingerprints from spot signatures.

A spot signature is the chain of content words that follows a very common word
(an anchor). Natural text is full of anchors, navigation and lists are not, so
the set of a text's chains says what it is about and survives edits elsewhere
in the text. Two fingerprints are compared by the Jaccard similarity of their
sets, and only if their lengths allow a similarity worth reporting.

All of it is column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ngramkb.llm.rows import text_key
from ngramkb.operators.ordering import numbered
from ngramkb.runtime import bounded_broadcast, new_run_dir, stored

# Articles and forms of "to be" in English, German, French and Spanish.
ANCHORS = ("a", "an", "the", "is", "was", "der", "die", "das", "ist", "ein", "le", "la", "les", "est", "un", "une",
           "el", "los", "las", "es", "una")
# Other common words of these languages, which are not content either.
COMMON_WORDS = ("of", "and", "to", "in", "that", "it", "for", "on", "with", "as", "by", "this", "be", "are", "from",
                "und", "den", "dem", "von", "zu", "mit", "auf", "im", "nicht", "de", "et", "des", "du", "que", "qui",
                "en", "dans", "pour", "y", "del", "con", "por", "para", "se", "su", "al")
CHAIN = 2
# Where this many content words have no anchor among them, one word in SPARE is an anchor itself.
GAP, SPARE = 8, 3
# Scripts written without spaces; each character is a word.
_UNSPACED = "[\u0E00-\u0E7F\u2E80-\u9FFF\uF900-\uFAFF]"
_PUNCTUATION = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum())
_MARK = "\u0001"


def spot_signatures(text: Column, anchors: tuple[str, ...] = ANCHORS, common: tuple[str, ...] = COMMON_WORDS,
                    chain: int = CHAIN) -> Column:
    """The sorted set of hashes of the content-word chains after each anchor, as ``array<bigint>``.

    The start of the text counts as an anchor, so every text with a word has a
    signature; a text of common words only has one, of the whole text. Stretches
    without anchors get some by a hash of the word, which depends on no words
    but the few before it, so edits elsewhere leave them as they are. Null and
    blank texts have none. Case and ASCII punctuation make no difference.
    """
    blank = F.translate(F.coalesce(text, F.lit("")), _PUNCTUATION + "\t\n\x0b\f\r" + _MARK, " " * (len(_PUNCTUATION) + 6))
    blank = F.when(blank.rlike(_UNSPACED), F.regexp_replace(blank, f"({_UNSPACED})", " $1 ")).otherwise(blank)
    plain = F.concat(F.lit(" "), F.lower(blank), F.lit(" "))
    # An anchor becomes a mark on the word after it, other common words go.
    marked = F.regexp_replace(plain, f"(?<= )(?:{'|'.join(anchors)}) +", _MARK)
    marked = F.regexp_replace(marked, f"(?<=[ {_MARK}])(?:{'|'.join(common)})(?: +|$)", "")
    words = F.filter(F.split(F.concat(F.lit(_MARK), F.ltrim(marked)), " +"), lambda w: w != "")

    def spot(word: Column, at: Column, all_words: Column) -> Column:
        chained = [F.translate(word, _MARK, "")] + [
            F.translate(F.coalesce(F.get(all_words, at + k), F.lit("")), _MARK, "") for k in range(1, chain)]
        spare = ((at >= GAP) & (F.pmod(F.xxhash64(word), F.lit(SPARE)) == 0)
                 & ~F.exists(F.slice(all_words, F.greatest(at - GAP + 2, F.lit(1)), GAP), lambda w: w.startswith(_MARK)))
        return F.when(word.startswith(_MARK) | spare, F.xxhash64(*chained).bitwiseAND(F.lit(0xFFFFFFFF)))

    def signatures(all_words: Column) -> Column:
        spots = F.filter(F.transform(all_words, lambda w, i: spot(w, i, all_words)), lambda s: s.isNotNull())
        whole = F.array(F.xxhash64(plain).bitwiseAND(F.lit(0xFFFFFFFF)))
        has_content = F.exists(all_words, lambda w: F.translate(w, _MARK, "") != "")
        return (F.when(has_content, F.array_sort(F.array_distinct(spots)))
                .when(F.trim(plain) == "", F.array().cast("array<bigint>")).otherwise(whole))

    # As the element of an array, the words are worked out once for all their uses.
    return F.get(F.transform(F.array(words), signatures), 0)


def likeness(a: Column, b: Column, least: float = 0.2) -> Column:
    """Jaccard similarity of two signature sets; 0 without comparing them if their lengths keep it below ``least``.

    Two empty sets are alike (1).
    """
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b))
    return (F.when(large == 0, 1.0).when(small < large * least, 0.0)
            .otherwise(shared / (small + large - shared)))


def fingerprint(signatures: Column) -> Column:
    """The signature set as text: its hashes in hexadecimal, in order."""
    return F.array_join(F.transform(signatures, lambda s: F.lower(F.hex(s))), " ")


def edit_robustness(docs: DataFrame, part: int = 4) -> DataFrame:
    """How fingerprints change when the end of a text is replaced, and how they differ between neighbours.

    Each text's last ``1/part`` (in code points, rounded down) is replaced by
    the start of the next document in order of id; the last one takes the
    first. Rows that repeat an id and text count once in that order, ids that
    repeat follow by a hash of the text, and missing ids come last.

    Returns ``(doc_id, n_chars, edited, signatures, edited_signatures,
    near_edited, near_next)``, one row per document. Texts are shuffled once.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "edit-robustness")
    last_id = (1 << 63) - 1
    keyed = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("bigint"), F.lit(last_id)).alias("id"),
                        text_key().alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    own = stored(keyed.select("id", "key", F.char_length("text").alias("n"), spot_signatures(F.col("text")).alias("spots")),
                 f"{folder}/signatures")
    with numbered(own.select("id", "key", "n").distinct(), [F.col("id"), F.col("key")]) as ordered:
        order = stored(ordered, f"{folder}/order")
    total = order.count()
    following = order.select((F.pmod(F.col("position") - 2, F.lit(max(total, 1))) + 1).alias("position"),
                             F.col("id").alias("next_id"), F.col("key").alias("next_key"))
    pairs = stored(order.join(following, "position").select("id", "key", F.floor(F.col("n") / part).cast("int").alias("m"),
                                                            "next_id", "next_key"), f"{folder}/pairs")
    sets = own.dropDuplicates(["id", "key"]).select("id", "key", "spots")
    next_sets = pairs.join(sets.select(F.col("id").alias("next_id"), F.col("key").alias("next_key"),
                                       F.col("spots").alias("next_spots")), ["next_id", "next_key"])
    compared = sets.join(next_sets.select("id", "key", "next_spots"), ["id", "key"]).select(
        "id", "key", "spots", likeness(F.col("spots"), F.col("next_spots")).alias("near_next"))

    wanted = pairs.select(F.col("id").alias("to_id"), F.col("key").alias("to_key"), "m", F.col("next_id").alias("id"),
                          F.col("next_key").alias("key"))
    near = bounded_broadcast(wanted, total)
    heads = (keyed.join(wanted if near is None else near, ["id", "key"])
             .select(F.col("to_id").alias("id"), F.col("to_key").alias("key"), "m", F.left("text", F.col("m")).alias("head"))
             .dropDuplicates(["id", "key"]))
    edited = (keyed.join(heads, ["id", "key"]).join(compared, ["id", "key"])
              .withColumn("n_chars", F.char_length("text").cast("bigint"))
              .withColumn("edited", F.concat(F.left("text", (F.col("n_chars") - F.col("m")).cast("int")), "head"))
              .select("doc_id", "n_chars", "edited", F.col("spots").alias("signatures"),
                      spot_signatures(F.col("edited")).alias("edited_signatures"), "near_next"))
    return edited.withColumn("near_edited", likeness(F.col("signatures"), F.col("edited_signatures")))
