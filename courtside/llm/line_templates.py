"""Dropping boilerplate lines by the templates that they follow.

Lines descend a tree of fixed depth: by their number of words, then by their
first words, where a word with a digit is a variable field.  In each leaf the
most frequent line is the template; lines that agree with it in most words follow
it and their other words are variable fields too.  Among the lines that don't, a
word is a variable field if few of them have it at that place; lines that agree in
all others, which must be most of their words, follow one template.  Templates
that recur in many documents go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.scratch import saved

DEPTH = 3
SPACE = r"[\x20\x09-\x0D]+"


def agreement(a: Column, b: Column) -> Column:
    """The share of places at which two lines of equally many words have the same word."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / F.size(a)


def other_templates(lines: DataFrame, least_uses: int, alike: float) -> DataFrame:
    """(leaf, line, kind) of lines with ``n`` uses that don't follow the template of their leaf."""
    words = lines.select("leaf", "line", "n", F.posexplode(F.split("line", " ")).alias("place", "word"))
    fixed = words.groupBy("leaf", "place", "word").agg(F.sum("n").alias("uses")).filter(F.col("uses") >= least_uses).drop("uses")
    words = words.join(fixed.withColumn("fixed", F.col("word")), ["leaf", "place", "word"], "left")
    found = words.groupBy("leaf", "line").agg(F.array_sort(F.collect_list(F.struct("place", "fixed"))).alias("words"), F.avg(
        F.col("fixed").isNotNull().cast("double")).alias("share"))
    template = F.when(F.col("share") >= alike, F.xxhash64("leaf", "words")).otherwise(F.xxhash64("leaf", "line"))
    return found.select("leaf", "line", template.alias("kind"))


def without_recurring_lines(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", least_documents: int = 5,
                            alike: float = 0.7) -> DataFrame:
    """Every document as ``row`` (a struct of its columns) with ``n_lines``, ``n_dropped`` and the ``kept`` text.

    A line goes, wherever it stands, if its template is found in at least
    ``least_documents`` documents with different ids.  Blank lines have no
    template and stay.  A null text counts as empty; rows without an id keep all
    their lines and speak for no template.  Repeated rows count once.
    """
    rows = documents.select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("version"), F.struct("*").alias("row"))
    line = F.when(F.col("line").rlike("[0-9]"), F.regexp_replace("line", r"[^\x20\x09-\x0D]*[0-9][^\x20\x09-\x0D]*", "<*>")).otherwise(F.col("line"))
    lines = rows.filter("id is not null").select("id", "version", F.posexplode(F.split(F.col("row")[text], "\n")).alias("at", "line"))
    spaced = F.when(line.rlike(r"[\x09-\x0D]|^ |  | $"), F.trim(F.regexp_replace(line, SPACE, " "))).otherwise(line)
    lines = lines.withColumn("line", spaced).filter("line != ''")
    first = F.substring_index("line", " ", DEPTH)
    lines = lines.withColumn("leaf", F.xxhash64(F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit(""))), first))

    # A template lies in one leaf, so only leaves that enough documents share can hold a recurring one.  They are few:
    # written first, their size is known, and Spark need not move all lines to pick theirs.
    lines = saved(lines)
    shared = saved(lines.select("leaf", "id").distinct().groupBy("leaf").agg(F.count("*").alias("n")).filter(F.col("n") >= least_documents).select("leaf"))
    lines = saved(lines.join(shared, "leaf", "left_semi"))
    counts = lines.groupBy("leaf", "line").agg(F.count("*").alias("n"))
    templates = counts.groupBy("leaf").agg(F.max(F.struct("n", "line")).alias("top")).select("leaf", F.col("top.line").alias("template"))
    follows = (F.col("line") == F.col("template")) | (agreement(F.split("line", " "), F.split("template", " ")) >= alike)
    kinds = saved(counts.join(templates, "leaf").select("leaf", "line", "n", F.when(follows, F.xxhash64("leaf", "template")).alias("kind")))
    kinds = kinds.filter("kind is not null").drop("n").unionByName(other_templates(kinds.filter("kind is null"), least_documents, alike))
    lines = saved(lines.join(kinds, ["leaf", "line"]).select("id", "version", "at", "kind"))
    recurring = saved(lines.select("kind", "id").distinct().groupBy("kind").agg(F.count("*").alias("n")).filter(F.col("n") >= least_documents))
    gone = lines.join(recurring, "kind").groupBy("id", "version").agg(F.collect_set("at").alias("gone"))

    of = F.split(F.coalesce(F.col("row")[text], F.lit("")), "\n")
    gone_here = F.coalesce("gone", F.array().cast("array<int>"))
    return rows.join(gone, ["id", "version"], "left").select(
        "row", F.size(of).cast("bigint").alias("n_lines"), F.size(gone_here).cast("bigint").alias("n_dropped"),
        F.array_join(F.filter(of, lambda x, i: ~F.array_contains(gone_here, i)), "\n").alias("kept"))
