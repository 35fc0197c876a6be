"""Grouping spelling variants with rotated words.

Each word gets an end mark and is turned to start at every place.  Turned so that
an edited character comes last, two words that differ only in that character
agree in all before it; and a word that lacks the character is equal to what
comes before it.  So all words one edit apart meet in the range of one prefix of
the sorted rotations.  A range is scanned once: every word in it is told how many
others are there and which of them is used most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.llm.scratch import saved

END = "\0"


def word_uses(words: DataFrame, least_chars: int = 7, least_uses: int = 2) -> DataFrame:
    """(word, n) of the words with enough characters and uses; ``words`` has one row a use.  Null words don't count."""
    long = words.filter(F.length("word") >= least_chars)
    return long.groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= least_uses)


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, best) for each word with others one inserted, deleted or replaced character away.

    ``best`` is the one of them with the largest n, then the smallest in
    code-point order, as a struct (less, word) with ``less`` = -n.  Words are
    distinct; one that holds the end mark is near none.
    """
    marked = words.filter(~F.contains("word", F.lit(END))).select(
        F.struct((-F.col("n")).alias("less"), "word").alias("me"), F.concat("word", F.lit(END)).alias("marked"))
    turned = marked.select("me", F.expr("explode(sequence(1, length(marked)))").alias("i"), "marked").select(
        "me", "i", F.expr("concat(substring(marked, i), left(marked, i - 1))").alias("turned"))
    # the whole rotation, and the rotation without its last character unless that is the end mark
    whole = F.struct(F.col("turned").alias("prefix"), F.lit("").alias("edited"))
    without = F.struct(F.expr("left(turned, length(turned) - 1)").alias("prefix"), F.expr("right(turned, 1)").alias("edited"))
    rows = turned.select("me", F.inline(F.when(F.col("i") == 1, F.array(whole)).otherwise(F.array(whole, without))))

    by_use = Window.partitionBy("prefix").orderBy("me")
    all_ = by_use.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    edited = F.col("edited") != ""
    # "aab" becomes "ab" without either a: only the first of equal neighbours counts as the one taken out
    taken_out = edited & (F.col("edited") != F.expr("right(prefix, 1)"))
    n_edited, n_taken_out, n_whole = (F.count_if(x).over(all_) for x in (edited, taken_out, ~edited))
    others = F.when(~edited, n_taken_out).otherwise(n_edited - 1 + F.when(taken_out, n_whole).otherwise(0))
    first, second = F.min("me").over(all_), F.lead("me").over(by_use)
    scanned = rows.select("me", others.alias("others"), F.when(first == F.col("me"), second).otherwise(first).alias("best"))
    return scanned.filter("best is not null").groupBy("me.word").agg(F.sum("others").alias("n_near"), F.min("best").alias("best"))


def roots(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): where following the forms ends.  Each round doubles the steps taken."""
    found = saved(forms.select("word", F.col("form").alias("root")))
    while True:
        further = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = saved(found.join(further, "root").select("word", "next"))
        if further.isEmpty():
            return found
        found = saved(found.join(further, "word", "left").select("word", F.coalesce("next", "root").alias("root")))


def spelling_variants(words: DataFrame, ratio: int = 10, **least) -> DataFrame:
    """Which words are variants of a more common one.

    ``words`` has a row with ``word`` for each use; options as for ``word_uses``.
    For each word: its uses ``n``; ``n_near``, how many words are one edit away;
    ``form``, the most used of these if it has at least ``ratio`` times as many
    uses, with ``form_n``; and ``root``, where following the forms ends.  Uses
    grow with every step, so that no path is longer than their logarithm.
    """
    uses = saved(word_uses(words, **least))
    near = saved(uses.join(near_words(uses), "word", "left"))
    form_n = -F.col("best.less")
    common = form_n >= ratio * F.col("n")
    forms = near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("best.word")).alias("form"),
                        F.when(common, form_n).alias("form_n"))
    return forms.join(roots(forms.filter("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
