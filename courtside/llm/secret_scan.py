"""Finding secrets in texts, with a random forest that removes false findings.

Long words with digits are candidates, and so are words of any kind that a key
word such as "password" is set to, or that begin like a known sort of key.  The forest judges each by its length and
make-up, by how often it changes between letters, digits and cases, by how much
of it is made of words known from the corpus, by where the document comes from,
and by the words before it.  It learns from findings that people have labelled.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.scratch import saved

LEAST_CHARS = 16
#: Words that often stand before a secret.
KEY_WORDS = "key|token|secret|password|passwd|pwd|credential|auth|bearer|api"
#: How keys of well-known services begin.
KEY_STARTS = "AKIA|ASIA|AIza|gho_|ghp_|ghs_|ghu_|github_pat_|glpat-|xoxa-|xoxb-|xoxp-|xoxr-|xoxs-|sk-|sk_live_|eyJ"
FEATURES = ["length", "digits", "capitals", "marks", "changes", "known", "from_code", "after_key", "after_sign"]


def is_set(word: Column, last: Column, earlier: Column) -> Column:
    """Whether a key word is set to ``word``, which follows ``earlier`` and ``last``, by = or :, as in ``password=x``, ``password: x`` and ``password = x``."""
    names_key = lambda x: x.rlike(f"(?i)({KEY_WORDS})")
    return word.rlike(r"[\p{L}\p{N}]") & ((word.rlike("[=:].") & names_key(word)) | (word.rlike("^[=:]") & names_key(last)) | (
        last.rlike("[=:]$") & (names_key(last) | (~last.rlike(r"[\p{L}\p{N}]") & names_key(earlier)))))


def candidates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """(id, source, at, word, before) for every word that can be a secret; ``at`` counts words from 0.

    These are words of at least 16 characters with a digit and, at any length and
    without a digit too, words that a key word is set to and those with a known start.
    """
    words = F.split(F.col("text"), r"[\x20\x09-\x0D]+")
    rows = documents.select(F.col(doc_id).alias("id"), F.col(source).cast("string").alias("source"), F.col(text).alias("text"))
    has = lambda text, parts: reduce(or_, [F.contains(text, F.lit(part)) for part in parts.split("|")])
    marked = (has(F.col("text"), "=|:") & has(F.lower("text"), KEY_WORDS)) | has(F.col("text"), KEY_STARTS)
    rows = rows.filter(F.col("text").rlike("[0-9]") | marked).select("id", "source", "text", words.alias("words"))
    long = lambda x: (F.length(x["word"]) >= LEAST_CHARS) & x["word"].rlike("[0-9]")
    placed = F.transform("words", lambda word, i: F.struct(i.alias("at"), word.alias("word")))
    none = F.lit("")
    # Each word beside the two before it: looking them up by place could split the text again for every word.
    beside = F.transform(F.arrays_zip("words", F.concat(F.array(none), "words"), F.concat(F.array(none, none), "words")),
                         lambda x, i: F.struct(i.alias("at"), x["words"].alias("word"), x["1"].alias("last"), x["2"].alias("earlier")))
    wanted = F.filter(beside, lambda x: long(x) | x["word"].rlike(f"(^|[^0-9A-Za-z])({KEY_STARTS})[0-9A-Za-z]") | is_set(x["word"], x["last"], x["earlier"]))
    # Most texts have neither key words nor known starts; their words are spared the dearer tests.
    found = F.when(marked, F.transform(wanted, lambda x: F.struct(x["at"].alias("at"), x["word"].alias("word")))).otherwise(F.filter(placed, long))
    before = F.array_join(F.slice("words", F.greatest(F.col("found.at") - 1, F.lit(1)), F.least(F.col("found.at"), F.lit(2))), " ")
    return rows.select("id", "source", "words", F.explode(found).alias("found")).select("id", "source", "found.at", "found.word", before.alias("before"))


def known_words(documents: DataFrame, text: str = "text", least: int = 3) -> DataFrame:
    """Lower-case words of letters that the corpus has at least ``least`` times."""
    words = F.explode(F.split(F.lower(text), r"[^a-z]+")).alias("part")
    return documents.select(words).filter(F.length("part") >= 3).groupBy("part").agg(F.count("*").alias("n")).filter(F.col("n") >= least).select("part")


def described(found: DataFrame, dictionary: DataFrame) -> DataFrame:
    """The candidates with the columns of ``FEATURES``."""
    word = F.col("word")

    def share(of: str) -> Column:
        return F.length(F.regexp_replace(word, f"[^{of}]", "")) / F.length(word)

    parts = found.select("word", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("word"), F.lit("([a-z]{3,})"), F.lit(1)))).alias("part")).distinct()
    known = parts.join(dictionary, "part").groupBy("word").agg(F.sum(F.length("part")).alias("letters"))
    return found.join(known, "word", "left").select(
        "*", F.length(word).cast("double").alias("length"), share("0-9").alias("digits"), share("A-Z").alias("capitals"), (1 - share("0-9A-Za-z")).alias("marks"),
        (F.size(F.regexp_extract_all(word, F.lit("([0-9]+|[a-z]+|[A-Z]+|[^0-9a-zA-Z]+)"), F.lit(1))) / F.length(word)).alias("changes"),
        (F.coalesce("letters", F.lit(0)) / F.length(word)).alias("known"),
        F.coalesce("source", F.lit("")).rlike("(?i)(code|git|conf|env|log)").cast("double").alias("from_code"),
        F.concat_ws(" ", "before", "word").rlike(f"(?i)({KEY_WORDS})").cast("double").alias("after_key"),
        (F.col("before").rlike("[=:]$") | word.rlike("[=:]")).cast("double").alias("after_sign"))


def train(findings: DataFrame, trees: int = 20, seed: int = 1) -> RandomForestClassificationModel:
    """A forest from described findings with a ``label`` of 0 or 1; rows without one are left out."""
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(findings.filter("label is not null"))
    return RandomForestClassifier(numTrees=trees, maxDepth=6, seed=seed).fit(rows.select("features", F.col("label").cast("double").alias("label")))


def find_secrets(documents: DataFrame, labelled: DataFrame, found: DataFrame | None = None, text: str = "text",
                 least_score: float = 0.5, **columns: str) -> DataFrame:
    """(id, at, word, score) for each candidate that the forest takes for a secret.

    ``labelled`` has earlier findings by ``word`` with a ``label``: 1 for a
    secret, 0 for a false finding.  ``found`` are the candidates of the documents if
    they are known already; ``columns`` as for ``candidates``.  Texts that are null,
    empty or without candidates have no findings; repeated rows repeat theirs.
    Without labelled findings of secrets among the candidates there is nothing to
    learn from, and nothing is found.
    """
    found = saved(candidates(documents, text=text, **columns)) if found is None else found
    found = saved(described(found, known_words(documents, text)))
    known = labelled.filter("label is not null").groupBy("word").agg(F.max("label").alias("label"))
    findings = found.join(known, "word")
    if findings.filter("label = 1").isEmpty():
        return found.select("id", "at", "word", F.lit(0.0).alias("score")).limit(0)
    model = train(findings)
    scored = model.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(found))
    score = F.get(vector_to_array("probability"), F.lit(1))
    return scored.select("id", "at", "word", score.alias("score")).filter(F.col("score") >= least_score)
