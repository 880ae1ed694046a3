"""Uses of a smoothed three-word model: as a table for export, pruned, and to complete typed words.

``model`` is the table of :func:`ngramkb.operators.kneser_ney.kneser_ney`. A
word's probability after two others is that of the three-word n-gram or, where
there is none, the backoff weight of the two words times the probability after
the second alone, and so on. A missing backoff weight counts as 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ngramkb.functions.words import trimmed
from ngramkb.operators.kneser_ney import DISCOUNT
from ngramkb.operators.prediction import SUGGESTIONS, request_contexts
from ngramkb.runtime import stored


def _one_each(model: DataFrame, keys: list[str], *values: str) -> DataFrame:
    return model.groupBy(*keys).agg(*(F.first(v).alias(v) for v in values))


def model_entries(model: DataFrame) -> DataFrame:
    """``(ngram_order, ngram, p, backoff)``: all n-grams of one to three words, with what longer ones back off to.

    Words that never come third have probability 0. Pairs that only begin a
    three-word n-gram have the probability to which the model backs off.
    """
    third = _one_each(model, ["w3"], "p1").withColumnRenamed("w3", "word")
    middle = _one_each(model, ["w2"], "backoff2").withColumnRenamed("w2", "word")
    words = (model.select(F.col("w1").alias("word")).distinct().join(middle, "word", "full").join(third, "word", "full")
             .select("word", F.coalesce("p1", F.lit(0.0)).alias("p1"), "backoff2"))
    ends = _one_each(model, ["w2", "w3"], "p2").select(F.col("w2").alias("a"), F.col("w3").alias("b"), "p2")
    begins = _one_each(model, ["w1", "w2"], "backoff3").select(F.col("w1").alias("a"), F.col("w2").alias("b"), "backoff3")
    pairs = (ends.join(begins, ["a", "b"], "full")
             .join(words.select(F.col("word").alias("a"), "backoff2"), "a").join(words.select(F.col("word").alias("b"), "p1"), "b")
             .select("a", "b", F.coalesce("p2", F.coalesce("backoff2", F.lit(1.0)) * F.col("p1")).alias("p"), "backoff3"))

    def entries(table: DataFrame, order: int, ngram: Column, p: str, backoff: Column) -> DataFrame:
        return table.select(F.lit(order).alias("ngram_order"), ngram.alias("ngram"), F.col(p).alias("p"), backoff.alias("backoff"))

    return (entries(words, 1, F.col("word"), "p1", F.col("backoff2"))
            .union(entries(pairs, 2, F.concat_ws(" ", "a", "b"), "p", F.col("backoff3")))
            .union(entries(model, 3, F.concat_ws(" ", "w1", "w2", "w3"), "p3", F.lit(None).cast("double"))))


def pruned(model: DataFrame, least_loss: float = 1.0, discount: float = DISCOUNT) -> DataFrame:
    """``(w1, w2, w3, p3, loss, backoff)``: the n-grams that the model would miss.

    ``loss`` is what the log-likelihood of the corpus loses if this n-gram alone
    goes and its context backs off instead. N-grams with a smaller loss than
    ``least_loss`` go together, and ``backoff`` is the new weight with which the
    probabilities of all words after a context add up to one again.
    """
    context = ["w1", "w2"]
    # The discount of a context is shared out in proportion to its occurrences, which so follow from its weight.
    sums = model.groupBy(*context).agg(F.sum("p2").alias("q"), (discount * F.count(F.lit(1)) / F.first("backoff3")).alias("uses"))
    left = F.col("backoff3") * (1 - F.col("q"))
    new = (F.col("left") + F.col("p3")) / (1 - F.col("q") + F.col("p2"))
    loss = F.col("uses") * (F.col("p3") * F.ln(F.col("p3") / (new * F.col("p2"))) + F.col("left") * F.ln(F.col("backoff3") / new))
    judged = model.join(sums, context).withColumn("left", left).withColumn("loss", loss)
    stays = F.col("loss") >= least_loss
    weights = judged.groupBy(*context).agg(
        ((F.first("left") + F.sum(F.when(stays, 0.0).otherwise(F.col("p3")))) /
         (1 - F.sum(F.when(stays, F.col("p2")).otherwise(0.0)))).alias("backoff"))
    return judged.where(stays).join(weights, context).select("w1", "w2", "w3", "p3", "loss", "backoff")


def complete_typed_words(requests: DataFrame, model: DataFrame, run_dir: str, k: int = SUGGESTIONS) -> DataFrame:
    """``(request_id, letters, rank, word, p)``: the k likeliest words after each letter that a request types.

    Requests have a ``context`` of two words and the ``typed_word``; others are
    left out. Typing ends once the whole word is suggested.

    An n-gram is always likelier than what the model would back off to. So the
    k best words are among the k best three-word n-grams, the k best pairs and
    the k best single words that start with the letters, and only these are
    looked up, for the contexts and letters that occur.
    """
    typed = trimmed("typed_word")
    asked = request_contexts(requests).select("request_id", "c1", "c2", typed.alias("typed")).where("typed <> ''")
    wanted = stored(asked.select("c1", "c2", "typed").distinct(), f"{run_dir}/wanted")
    longest = wanted.agg(F.coalesce(F.max(F.char_length("typed")), F.lit(0))).first()[0]

    def beginnings(word: str) -> Column:
        last = F.least(F.char_length(word), F.lit(longest))
        return F.explode(F.when(last > 0, F.transform(F.sequence(F.lit(1), last), lambda n: F.left(F.col(word), n))))

    asks = stored(wanted.select("c1", "c2", beginnings("typed").alias("start")).distinct(), f"{run_dir}/asks")

    def best(table: DataFrame, keys: list[str], p: str) -> DataFrame:
        """The k likeliest ``w3`` for the contexts and letters asked for."""
        names = dict(zip(("w1", "w2"), ("c1", "c2")))
        own = table.select(*(F.col(c).alias(names[c]) for c in keys), F.col("w3").alias("word"), F.col(p).alias("known"),
                           beginnings("w3").alias("start"))
        keys = [*(names[c] for c in keys), "start"]
        order = Window.partitionBy(*keys).orderBy(F.desc("known"), "word")
        return (own.join(asks.select(*keys).distinct(), keys, "left_semi").withColumn("_place", F.row_number().over(order))
                .where(F.col("_place") <= k).drop("_place"))

    weights = (asks.join(_one_each(model, ["w1", "w2"], "backoff3").toDF("c1", "c2", "backoff3"), ["c1", "c2"], "left")
               .join(_one_each(model, ["w2"], "backoff2").toDF("c2", "backoff2"), "c2", "left").fillna(1.0, ["backoff2", "backoff3"]))
    levels = ((3, model, ["w1", "w2"], "p3", F.col("known")),
              (2, _one_each(model, ["w2", "w3"], "p2"), ["w2"], "p2", F.col("backoff3") * F.col("known")),
              (1, _one_each(model, ["w3"], "p1"), [], "p1", F.col("backoff3") * (F.col("backoff2") * F.col("known"))))
    found = None
    for level, table, keys, p, chance in levels:
        on = [*(("c1", "c2")[2 - len(keys):]), "start"]
        part = weights.join(best(table, keys, p), on).select("c1", "c2", "start", "word", F.lit(level).alias("level"), chance.alias("p"))
        found = part if found is None else found.union(part)
    order = Window.partitionBy("c1", "c2", "start").orderBy(F.desc("p"), "word")
    suggested = (found.groupBy("c1", "c2", "start", "word").agg(F.max_by("p", "level").alias("p"))
                 .withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k))
    letters = wanted.select("c1", "c2", "typed", beginnings("typed").alias("start")).withColumn("letters", F.char_length("start"))
    shown = letters.join(suggested, ["c1", "c2", "start"]).drop("start")
    done = F.min(F.when(F.col("word") == F.col("typed"), F.col("letters"))).over(Window.partitionBy("c1", "c2", "typed"))
    shown = stored(shown.withColumn("done", done).where("done is null or letters <= done"), f"{run_dir}/shown")
    return asked.join(shown, ["c1", "c2", "typed"]).select("request_id", "letters", "rank", "word", "p")
