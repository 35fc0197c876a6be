"""Removing long passages that repeat across documents, found by recompression.

Recompression shortens a sequence in rounds.  A round gives every run of equal
symbols, or every pair of neighbours picked by their names, one new name that
depends on nothing but its content, so all tasks name equal stretches alike and
equal substrings get equal symbols inside, whatever stands around them.  For
each symbol the words that decided it are known (its context).

A window of ``window`` words is filed under a symbol of the highest round that has
one whose context it holds (of several, the one least by a hash of its name), together with the words beside
it that half of the window's rest covers.  Equal windows are filed under equal symbols, so only symbols seen in
several documents matter.  Neighbouring windows under one symbol travel as one
region: equal regions settle all their windows at once, and only where regions
differ, at the edges of a repeat, are single windows compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.scratch import saved
from courtside.llm.words import Words, lists, mix, running_hash, sliced, span_hash, split

RUNS = "array<struct<start: bigint, end: bigint>>"
FILED = "array<struct<symbol: bigint, region: bigint, start: bigint, end: bigint>>"
WINDOWS = "array<struct<name: bigint, start: bigint>>"
KEPT = "struct<n_words: bigint, n_removed: bigint, text: string>"
#: More rounds make longer symbols; a window must hold one with its context.
ROUNDS = 4
#: Last place of documents without an id.
NO_ID = (1 << 63) - 1


def _struct(**kinds: pa.DataType) -> pa.StructType:
    return pa.struct(list(kinds.items()))


def _structs(**columns: np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays([pa.array(c) for c in columns.values()], names=list(columns))


class Symbols:
    """The sequence after some rounds: names, and the span of words that decided each."""

    def __init__(self, name: np.ndarray, low: np.ndarray, high: np.ndarray, wall: np.ndarray):
        self.name, self.low, self.high, self.wall = name, low, high, wall

    def gather(self, first: np.ndarray, last: np.ndarray, name: np.ndarray, before: np.ndarray, after: np.ndarray) -> "Symbols":
        """New symbols from ``first`` to ``last``, decided also by the neighbour ``before`` or ``after``."""
        top = len(self.name) - 1
        return Symbols(name, self.low[np.maximum(first - before, 0)], self.high[np.minimum(last + after, top)], self.wall[first])

    def runs(self) -> "Symbols":
        first = np.flatnonzero(np.concatenate([[True], self.name[1:] != self.name[:-1]]))
        last = np.append(first[1:], len(self.name)) - 1
        size = (last - first + 1).astype(np.uint64)
        name = np.where(size > 1, mix(self.name[first] + size * np.uint64(0xD6E8FEB86659FD93)), self.name[first])
        return self.gather(first, last, name, np.ones(len(first), np.int64), np.ones(len(first), np.int64))

    def pairs(self, turn: int) -> "Symbols":
        side = (mix(self.name + np.uint64(turn)) & np.uint64(1)).astype(bool)
        joins = np.zeros(len(side), bool)
        joins[:-1] = ~side[:-1] & side[1:] & ~self.wall[:-1] & ~self.wall[1:]
        second = np.zeros(len(side), bool)
        second[1:] = joins[:-1]
        first = np.flatnonzero(~second)
        pair = joins[first]
        name = self.name[first]
        name[pair] = mix(name[pair] * np.uint64(3) + self.name[first[pair] + 1])
        return self.gather(first, first + pair, name, (side[first] & ~pair).astype(np.int64), (~side[first] & ~pair).astype(np.int64))


def rounds(hashes: np.ndarray, words: Words) -> list[Symbols]:
    """The sequence after each round; a wall stands before each text and after the last."""
    place = np.arange(len(hashes)) + words.text_of_word() + 1
    n = len(hashes) + len(words.first)
    name = mix(np.arange(n, dtype=np.uint64))
    name[place] = hashes
    wall = np.ones(n, bool)
    wall[place] = False
    levels = [Symbols(name, np.arange(n), np.arange(1, n + 1), wall)]
    for turn in range(ROUNDS):
        levels.append(levels[-1].runs() if turn % 4 == 0 else levels[-1].pairs(turn))
    return levels


def window_starts(words: Words, window: int) -> np.ndarray:
    left = words.first[1:][words.text_of_word()] - np.arange(len(words.starts))
    return np.flatnonzero(left >= window)


def least(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Index of the smallest of ``values[first..last]``, the first such on a tie, for many ranges at once."""
    reach = np.frexp((last - first + 1).astype(np.float64))[1] - 1
    out = np.zeros(len(first), np.int64)
    best = np.arange(len(values), dtype=np.int64)
    for power in range(int(reach.max(initial=-1)) + 1):
        of = np.flatnonzero(reach == power)
        x, y = best[first[of]], best[last[of] - (1 << power) + 1]
        out[of] = np.where(values[y] < values[x], y, x)
        later = np.append(best[1 << power :], best[len(best) - (1 << power) :])
        best = np.where(values[later] < values[best], later, best)
    return out


def filed(texts: pa.Array, window: int) -> pa.Array:
    """The windows of each text in runs under one symbol, with the hash of all words that a run's windows hold."""
    words = split(texts)
    hashes = words.hashes()
    starts = window_starts(words, window)
    text = words.text_of_word()[starts]
    low, high = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
    open_ = np.arange(len(starts))
    n = len(hashes) + len(words.first)
    for level in reversed(rounds(hashes, words)) if len(starts) else ():
        usable = np.flatnonzero(~level.wall & (level.high - level.low <= window))
        begun = np.cumsum(np.bincount(level.low[usable] + 1, minlength=n + 2))  # contexts that start before a place
        ended = np.cumsum(np.bincount(level.high[usable], minlength=n + 2))  # contexts that end up to a place
        at = starts[open_] + text[open_] + 1
        first, last = begun[at], ended[at + window] - 1
        fits = first <= last
        done = open_[fits]
        symbol = usable[least(mix(level.name[usable]), first[fits], last[fits])]
        low[done], high[done] = level.low[symbol] - text[done] - 1, level.high[symbol] - text[done] - 1
        open_ = open_[~fits]
    half = (window - (high - low)) // 2  # a window holds as many more words on one side of the symbol at least
    before = low - starts >= half
    low, high = np.where(before, low - half, low), np.where(before, high, high + half)
    new = np.ones(len(starts), bool)
    new[1:] = (low[1:] != low[:-1]) | (high[1:] != high[:-1]) | (starts[1:] != starts[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts))[: len(first)] - 1
    sums = running_hash(hashes)
    symbol, region = span_hash(sums, low[first], high[first]), span_hash(sums, starts[first], starts[last] + window)
    base = words.first[text[first]]
    return lists(_structs(symbol=symbol.view(np.int64), region=region.view(np.int64), start=starts[first] - base,
                          end=starts[last] + 1 - base), text[first], len(texts))


def _covered(words: Words, runs: pa.Array, reach: int) -> np.ndarray:
    """Words of the runs, each prolonged by ``reach``."""
    flat, change = runs.flatten(), np.zeros(len(words.starts) + 1, np.int64)
    base = np.repeat(words.first[:-1], runs.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    np.add.at(change, base + flat.field("start").to_numpy(zero_copy_only=False), 1)
    np.add.at(change, base + flat.field("end").to_numpy(zero_copy_only=False) + reach, -1)
    return np.cumsum(change[:-1]) > 0


def named_windows(texts: pa.Array, runs: pa.Array, window: int) -> pa.Array:
    words = split(texts)
    starts = np.flatnonzero(_covered(words, runs, 0))
    text = words.text_of_word()[starts]
    name = span_hash(running_hash(words.hashes()), starts, starts + window)
    return lists(_structs(name=name.view(np.int64), start=starts - words.first[text]), text, len(texts))


def kept_words(texts: pa.Array, runs: pa.Array, window: int) -> pa.Array:
    words = split(texts)
    gone = _covered(words, runs, window - 1)
    total = np.concatenate([[0], np.cumsum(gone)])
    removed = total[words.first[1:]] - total[words.first[:-1]]
    data, rows, first = words.data.tobytes(), words.rows.tolist(), words.first.tolist()
    kept = []
    for i, n in enumerate(removed.tolist()):
        of = data[rows[i] : rows[i + 1]].split()
        kept.append(b" ".join([w for w, g in zip(of, gone[first[i] : first[i + 1]].tolist()) if not g] if n else of))
    return pa.StructArray.from_arrays([pa.array(words.counts), pa.array(removed), pa.array(kept, pa.binary()).cast(pa.string())],
                                      names=["n_words", "n_removed", "text"])


def _runs(rows: DataFrame) -> DataFrame:
    return rows.groupBy("id", "version").agg(F.collect_list(F.struct("start", "end")).alias("runs"))


def without_repeats(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = 50) -> DataFrame:
    """Every document as ``row`` (a struct of its columns) with ``kept``: what is new in it.

    A word goes if some ``window`` consecutive words around it also stand,
    unchanged, in a document with a smaller id.  ``kept`` has ``n_words``,
    ``n_removed`` and ``text``, the words left joined by single spaces.

    Texts that are null, empty or shorter than a window keep all they have.
    Repeated rows share an id, so neither removes anything from the other.  A
    null id counts as larger than any other.
    """
    file = F.arrow_udf(lambda t: sliced(lambda x: filed(x, window), t, like=pa.list_(
        _struct(symbol=pa.int64(), region=pa.int64(), start=pa.int64(), end=pa.int64()))), FILED)
    name = F.arrow_udf(lambda t, r: sliced(lambda x, y: named_windows(x, y, window), t, r, like=pa.list_(
        _struct(name=pa.int64(), start=pa.int64()))), WINDOWS)
    keep = F.arrow_udf(lambda t, r: sliced(lambda x, y: kept_words(x, y, window), t, r, like=_struct(
        n_words=pa.int64(), n_removed=pa.int64(), text=pa.string())), KEPT).asNondeterministic()

    texts = documents.select(F.coalesce(F.col(doc_id).cast("bigint"), F.lit(NO_ID)).alias("id"),
                             F.xxhash64(text).alias("version"), F.struct("*").alias("row"))
    regions = saved(texts.select("id", "version", F.inline(file(F.col("row")[text]))))
    shared = regions.groupBy("symbol").agg(F.min("id").alias("low"), F.max("id").alias("high")).filter("low < high")
    regions = saved(regions.join(shared.select("symbol"), "symbol"))

    earliest = regions.groupBy("symbol", "region").agg(F.min("id").alias("first"))
    several = earliest.groupBy("symbol").agg(F.count("*").alias("n_regions"))
    regions = saved(regions.join(earliest, ["symbol", "region"]).join(several, "symbol"))
    copied = regions.filter("first < id").select("id", "version", "start", "end")
    edges = _runs(regions.filter("first = id and n_regions > 1"))

    windows = saved(texts.select("id", "version", F.col("row")[text].alias("text")).join(edges, ["id", "version"])
                    .dropDuplicates(["id", "version"]).select("id", "version", F.inline(name("text", "runs"))))
    seen = windows.groupBy("name").agg(F.min("id").alias("first"))
    copied = copied.unionByName(windows.join(seen, "name").filter("first < id")
                                .select("id", "version", "start", (F.col("start") + 1).alias("end")))
    return (texts.join(_runs(copied), ["id", "version"], "left")
            .select("row", keep(F.col("row")[text], F.coalesce("runs", F.array().cast(RUNS))).alias("kept")))
