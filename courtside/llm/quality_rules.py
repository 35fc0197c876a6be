"""Rules on text signals with cutoffs that rarely reject a good document.

Every signal is a share between 0 and 1 that is high in poor text.  The cutoffs
of all signals are tightened together, in one order that is fixed beforehand.
In each stratum the labelled documents are tried from the loosest cutoffs to
stricter ones; they stand if an exact binomial test shows that all rules
together reject at most the allowed share of good documents, and the first that
fail end the search.  That order needs no correction for the number of cutoffs
or signals; only the error level is divided, among the strata.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.scratch import saved
from courtside.llm.words import mix, running_hash, sliced, span_hash, split

#: The signals, each with a limit that ordinary prose stays below.  All cutoffs are 1 at the last
#: step, at their limits halfway, and 0 at step 0.
LIMITS = {"symbols": 0.05, "repeats": 0.8, "duplicate_lines": 0.5, "capitals": 0.5}
STEPS = 200
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_letters")
MEASURES = f"struct<{', '.join(f'{c}: bigint' for c in COUNTS)}>"
_MEASURES = pa.struct([(c, pa.int64()) for c in COUNTS])
_BYTES = np.arange(256)
_SYMBOL = np.isin(_BYTES, np.frombuffer(b"#*$%&|<>", np.uint8))
_CAPITAL = (_BYTES >= 65) & (_BYTES <= 90)
_LETTER = _CAPITAL | ((_BYTES >= 97) & (_BYTES <= 122))
_BYTE_VALUES = mix(_BYTES.astype(np.uint64) + np.uint64(11))


def repeated(text: np.ndarray, name: np.ndarray) -> np.ndarray:
    """How often each name stands in its own text."""
    _, same, count = np.unique(mix(name + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_inverse=True, return_counts=True)
    return count[same] if len(same) else same


def measure(texts: pa.Array) -> pa.Array:
    words = split(texts)
    data, rows, n = words.data, words.rows, len(words.starts)

    def per_text(marked: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(marked)])
        return total[rows[1:]] - total[rows[:-1]]

    inside = np.zeros(len(data) + 1, np.int8)
    inside[words.starts] += 1
    np.subtract.at(inside, words.ends, 1)
    in_word = np.cumsum(inside[:-1], dtype=np.int8) > 0

    text, hashes = words.text_of_word(), words.hashes()
    three = np.flatnonzero(text[2:] == text[:-2])
    again = three[repeated(text[three], mix(hashes[three] * np.uint64(3) + mix(hashes[three + 1] * np.uint64(5) + hashes[three + 2]))) > 1]
    covered = np.zeros(n, np.int64)
    for k in range(3):
        covered[again + k] = 1
    covered = np.concatenate([[0], np.cumsum(covered)])

    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([rows[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([rows[1:], breaks]))
    worded = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[worded], ends[worded]
    line_text = np.searchsorted(rows, starts, "right") - 1
    names = np.unique(np.stack([line_text.astype(np.uint64), span_hash(running_hash(_BYTE_VALUES[data]), starts, ends)], 1), axis=0).reshape(-1, 2)
    n_lines = np.bincount(line_text, minlength=len(texts))
    distinct = np.bincount(names[:, 0].astype(np.int64), minlength=len(texts))
    columns = (words.counts, per_text(in_word & ((data & 0xC0) != 0x80)), per_text(_SYMBOL[data]), n_lines - distinct,
               covered[words.first[1:]] - covered[words.first[:-1]], n_lines, per_text(_CAPITAL[data]), per_text(_LETTER[data]))
    return pa.StructArray.from_arrays([pa.array(c.astype(np.int64)) for c in columns], fields=list(_MEASURES))


def measured(text: Column) -> Column:
    """Counts of a whole text; a null or empty text has zeros.

    ``word_chars`` are the characters in words, ``n_dup_lines`` the lines with a
    word that equal an earlier line, ``n_repeat_words`` the words in three-word
    windows that stand in the text twice or more.
    """
    return F.arrow_udf(lambda t: sliced(measure, t, like=_MEASURES), MEASURES).asNondeterministic()(text)


def signals(m: str) -> dict[str, Column]:
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(f"{m}.{part}"), F.col(f"{m}.{whole}")), F.lit(0.0))
    return dict(zip(LIMITS, (F.least(share("n_symbols", "word_chars"), F.lit(1.0)), share("n_repeat_words", "n_words"),
                             share("n_dup_lines", "n_lines"), share("n_capitals", "n_letters"))))


def strictness(m: str) -> Column:
    """The least step, from 0 to ``STEPS``, whose cutoffs spare a text; those of every lower step reject it."""
    place = [F.when(value > LIMITS[s], 0.5 + 0.5 * (value - LIMITS[s]) / (1 - LIMITS[s])).otherwise(0.5 * value / LIMITS[s]) for s, value in signals(m).items()]
    return F.ceil(F.greatest(*place) * STEPS).cast("int")


def tail(rejected: int, n: int, share: float) -> float:
    """The chance of at most ``rejected`` of n if each is rejected with probability ``share``."""
    log = lambda k: math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(share) + (n - k) * math.log1p(-share)
    return math.fsum(math.exp(log(k)) for k in range(rejected + 1))


def cutoff(steps: np.ndarray, good: np.ndarray, share: float, error: float) -> float:
    """The strictest cutoff that stands; 1 rejects nothing."""
    n, above, found = int(good.sum()), 0, STEPS
    by_step = np.bincount(steps, good, minlength=STEPS + 1).astype(np.int64)
    for step in range(STEPS - 1, -1, -1):
        above += int(by_step[step + 1])
        if above > n * share or tail(above, n, share) > error:
            break
        found = step
    return found / STEPS


def risk_controlled_cutoffs(rows: DataFrame, good: Column, share: float, error: float) -> DataFrame:
    """(stratum, cutoff) from labelled rows that have a ``stratum`` and a ``step``."""
    counts = saved(rows.filter(good).groupBy("stratum", "step").agg(F.count("*").alias("n")))
    enough = math.log(error) / math.log1p(-share)  # with fewer good documents no cutoff can stand
    n_tests = max(1, counts.groupBy("stratum").agg(F.sum("n").alias("n")).filter(F.col("n") >= enough).count())

    def choose(table: pa.Table) -> pa.Table:
        return pa.table({"stratum": table["stratum"][:1], "cutoff": [cutoff(table["step"].to_numpy(), table["n"].to_numpy(), share, error / n_tests)]})

    return counts.groupBy("stratum").applyInArrow(choose, "stratum string, cutoff double")


def quality_verdicts(documents: DataFrame, labels: DataFrame, stratum: str = "lang", doc_id: str = "doc_id", text: str = "text",
                     label: str = "quality", share: float = 0.02, error: float = 0.05) -> DataFrame:
    """Every document as ``row`` (a struct of its columns) with its ``measures`` and whether the rules keep it (``passes``).

    At most ``share`` of the good documents of any stratum are rejected, with
    confidence 1 - ``error``.  Documents with a null or empty stratum form one of
    their own.  Nothing can be shown from few documents: a stratum with fewer than
    about 150 labelled good ones (220 if there are four strata) rejects nothing.
    Null labels and labels of unknown documents are left out; a document with
    several labels is good if any says so.
    """
    rows = documents.select(F.struct("*").alias("row"), F.col(doc_id).alias("id"), F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"),
                            measured(F.col(text)).alias("measures"))
    rows = rows.withColumn("step", strictness("measures"))
    good = labels.groupBy(F.col(doc_id).alias("id")).agg(F.max(label).alias("good"))
    cutoffs = risk_controlled_cutoffs(rows.join(good, "id"), F.col("good") == 1, share, error)
    fails = F.coalesce(F.col("step") / STEPS > F.col("cutoff"), F.lit(False))
    return rows.join(F.broadcast(cutoffs), "stratum", "left").select("row", "measures", (~fails).alias("passes"))
