"""Finding benchmark passages in training documents with suffix arrays.

Every slice of the corpus gets a suffix array over those stretches of words that
can hold a benchmark passage at all: runs of words from the benchmark that are
at least as long as its shortest window.  Every benchmark suffix is looked up in
it by binary search, which yields all places where its window occurs; from each
place the match is followed to its full length.

The benchmark is taken in blocks of at most ``block_bytes`` of text (one item at
least).  Each block is sent to the executors and searched in one pass over the
documents, so neither the driver nor a task holds more than one block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.scratch import saved
from courtside.llm.words import LETTER_OR_DIGIT, lists, running_hash, sliced, span_hash, split

FOUND = """struct<n_words: bigint, n_hit: bigint, spans: array<struct<start: bigint, end: bigint>>,
    items: array<string>, longest: struct<n_words: bigint, word: bigint, item_id: string, item_word: bigint>>"""
_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_LONGEST = pa.struct([("n_words", pa.int64()), ("word", pa.int64()), ("item_id", pa.string()), ("item_word", pa.int64())])
_FOUND = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("spans", pa.list_(_SPAN)),
                    ("items", pa.list_(pa.string())), ("longest", _LONGEST)])


def suffix_order(codes: np.ndarray, depth: int) -> np.ndarray:
    """Positions in the order of what follows them, told apart over ``depth`` codes at least."""
    rank, seen = np.unique(codes, return_inverse=True)[1].astype(np.int64), 1
    while seen < depth and len(codes):
        later = np.zeros_like(rank)
        later[: max(0, len(rank) - seen)] = rank[seen:] + 1
        distinct, rank = np.unique(rank * (len(rank) + 1) + later, return_inverse=True)
        seen = depth if len(distinct) == len(codes) else 2 * seen
    return np.argsort(rank, kind="stable")


def compare(text: np.ndarray, at: np.ndarray, other: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sign of ``text`` from ``at`` against ``length`` codes of ``other``, and how many codes agree first."""
    sign, same = np.zeros(len(at), np.int8), np.zeros(len(at), np.int64)
    live = np.flatnonzero(length > 0)
    while len(live):
        p = at[live] + same[live]
        here = np.where(p < len(text), text[np.minimum(p, len(text) - 1)], -1)
        there = other[start[live] + same[live]]
        sign[live] = np.sign(here - there)
        live = live[here == there]
        same[live] += 1
        live = live[same[live] < length[live]]
    return sign, same


def place(text: np.ndarray, order: np.ndarray, other: np.ndarray, start: np.ndarray, length: np.ndarray, after: bool) -> np.ndarray:
    """Binary search: how many suffixes of ``text`` come before each query, those that begin with it included if ``after``."""
    low, high = np.zeros(len(start), np.int64), np.full(len(start), len(order))
    while len(live := np.flatnonzero(low < high)):
        middle = (low[live] + high[live]) // 2
        sign, _ = compare(text, order[middle], other, start[live], length[live])
        up = sign <= 0 if after else sign < 0
        low[live], high[live] = np.where(up, middle + 1, low[live]), np.where(up, high[live], middle)
    return low


@dataclass
class Block:
    """Benchmark items as codes of their words; 0 stands between items and for any other word."""

    vocabulary: np.ndarray
    codes: np.ndarray
    order: np.ndarray
    left: np.ndarray  # words up to the end of the item, at each code
    item_at: np.ndarray
    word_at: np.ndarray
    item_ids: list[str]
    start: np.ndarray  # of each distinct window
    length: np.ndarray
    window_items: np.ndarray  # items by window, window w from first_item[w]
    first_item: np.ndarray

    @classmethod
    def of(cls, ids: list[str], texts: list[str], window: int) -> "Block":
        words = split(pa.array(texts, pa.string()), LETTER_OR_DIGIT)
        hashes, counts = words.hashes(lower=True), words.counts
        vocabulary = np.unique(hashes)
        codes = np.zeros(len(hashes) + len(ids), np.int64)
        item = words.text_of_word()
        at = np.arange(len(hashes)) + item
        codes[at] = np.searchsorted(vocabulary, hashes) + 1
        word = np.arange(len(hashes)) - words.first[item]
        left, item_at, word_at = (np.zeros(len(codes), np.int64) for _ in range(3))
        left[at], item_at[at], word_at[at] = counts[item] - word, item, word
        size = np.minimum(window, counts[item])
        starts = at[left[at] >= size]
        sizes = size[left[at] >= size]
        names = span_hash(running_hash(codes.astype(np.uint64)), starts, starts + sizes)
        _, one, same = np.unique(names, return_index=True, return_inverse=True)
        pairs = np.unique(np.stack([same, item_at[starts]], 1), axis=0).reshape(-1, 2)
        return cls(vocabulary, codes, suffix_order(codes, int(counts.max(initial=0)) + 1), left, item_at, word_at, ids,
                   starts[one], sizes[one], pairs[:, 1], np.searchsorted(pairs[:, 0], np.arange(len(one) + 1)))

    def search(self, texts: pa.Array, earlier: pa.Array) -> pa.Array:
        words = split(texts, LETTER_OR_DIGIT)
        n, n_texts = len(words.starts), len(texts)
        hit = np.zeros(n + 1, np.int64)
        past = earlier.field("spans")
        spans = past.flatten()
        base = np.repeat(words.first[:-1], past.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        np.add.at(hit, base + spans.field("start").to_numpy(zero_copy_only=False), 1)
        np.add.at(hit, base + spans.field("end").to_numpy(zero_copy_only=False), -1)

        at, window, best = self.occurrences(words)
        text_at = np.searchsorted(words.first, at, "right") - 1
        np.add.at(hit, at, 1)
        np.add.at(hit, at + self.length[window], -1)
        covered = np.cumsum(hit[:-1]) > 0
        total = np.concatenate([[0], np.cumsum(covered)])
        text_of = words.text_of_word()
        same_text = np.zeros(n, bool)
        same_text[1:] = text_of[1:] == text_of[:-1]
        opens = np.flatnonzero(covered & ~(same_text & np.roll(covered, 1)))
        closes = np.flatnonzero(covered & ~(np.roll(same_text, -1) & np.roll(covered, -1))) + 1
        span_text = text_of[opens]

        found = np.unique(np.stack([text_at, window], 1), axis=0).reshape(-1, 2)
        sizes = self.first_item[found[:, 1] + 1] - self.first_item[found[:, 1]]
        within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        items = np.stack([np.repeat(found[:, 0], sizes), self.window_items[np.repeat(self.first_item[found[:, 1]], sizes) + within]], 1)
        items = np.unique(items, axis=0).reshape(-1, 2)
        names = [set(x or ()) for x in earlier.field("items").to_pylist()] if len(earlier) - earlier.null_count else [set() for _ in range(n_texts)]
        for text, item in items.tolist():
            names[text].add(self.item_ids[item])

        longest = earlier.field("longest").to_pylist() if len(earlier) - earlier.null_count else [None] * n_texts
        for k in np.lexsort((at, -best[0], text_at)).tolist():
            text, size = int(text_at[k]), int(best[0][k])
            if longest[text] is None or longest[text]["n_words"] < size:
                longest[text] = {"n_words": size, "word": int(at[k] - words.first[text]),
                                 "item_id": self.item_ids[self.item_at[best[1][k]]], "item_word": int(self.word_at[best[1][k]])}
        spans = pa.StructArray.from_arrays([pa.array(opens - words.first[span_text]), pa.array(closes - words.first[span_text])], fields=list(_SPAN))
        return pa.StructArray.from_arrays(
            [pa.array(words.counts), pa.array(total[words.first[1:]] - total[words.first[:-1]]), lists(spans, span_text, n_texts),
             pa.array([sorted(x) for x in names], pa.list_(pa.string())), pa.array(longest, _LONGEST)], fields=list(_FOUND))

    def occurrences(self, words) -> tuple[np.ndarray, np.ndarray, tuple[np.ndarray, np.ndarray]]:
        """Word positions where a window starts, the window, and the longest match from there with its benchmark position."""
        none = np.zeros(0, np.int64)
        if not len(self.start) or not len(words.starts):
            return none, none, (none, none)
        hashes = words.hashes(lower=True)
        near = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[near] == hashes
        # runs of known words within a text, long enough for the shortest window
        opens = known.copy()
        opens[1:] &= ~known[:-1]
        inner = words.first[1:-1][words.first[1:-1] < len(known)]
        opens[inner] = known[inner]
        run_start = np.flatnonzero(opens)
        run = np.cumsum(opens) - 1
        kept = np.flatnonzero(known)
        run_size = np.bincount(run[kept], minlength=len(run_start))
        kept = kept[run_size[run[kept]] >= self.length.min()]
        if not len(kept):
            return none, none, (none, none)
        spot = np.arange(len(kept)) + np.cumsum(np.concatenate([[0], run[kept][1:] != run[kept][:-1]]))
        codes = np.zeros(spot[-1] + 2, np.int64)
        codes[spot] = near[kept] + 1
        back = np.full(len(codes), -1)
        back[spot] = kept
        order = suffix_order(codes, int(self.length.max()))

        present = np.zeros(len(self.vocabulary) + 1, np.int64)
        present[codes] = 1
        seen = np.concatenate([[0], np.cumsum(present[self.codes])])
        windows = np.flatnonzero(seen[self.start + self.length] - seen[self.start] == self.length)
        low, high = (place(codes, order, self.codes, self.start[windows], self.length[windows], after) for after in (False, True))
        sizes = high - low
        spots = order[np.repeat(low, sizes) + np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)]

        # the benchmark suffixes next to a text's suffix agree with it the longest
        ends = np.flatnonzero(codes == 0)
        ends = np.append(ends, len(codes))
        room = ends[np.searchsorted(ends, spots)] - spots
        put = place(self.codes, self.order, codes, spots, room, False)
        best, where = np.zeros(len(spots), np.int64), np.zeros(len(spots), np.int64)
        for beside in (np.maximum(put - 1, 0), np.minimum(put, len(self.order) - 1)):
            at = self.order[beside]
            _, same = compare(self.codes, at, codes, spots, room)
            where = np.where(same > best, at, where)
            best = np.maximum(same, best)
        return back[spots], np.repeat(windows, sizes), (best, where)


def blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[tuple[list[str], list[str]]]:
    ids, texts, size = [], [], 0
    for row in benchmark.select(F.col("item_id").cast("string").alias("id"), F.coalesce("text", F.lit("")).alias("text")).toLocalIterator():
        if texts and size + len(row.text) > block_bytes:
            yield ids, texts
            ids, texts, size = [], [], 0
        ids.append("" if row.id is None else row.id)
        texts.append(row.text)
        size += len(row.text)
    yield ids, texts


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, text: str = "text", window: int = 10,
                      block_bytes: int = 32 << 20) -> DataFrame:
    """Every document as ``row`` (a struct of its columns) with ``found``: its benchmark passages.

    ``found`` has ``n_words``; ``n_hit``, the words inside any occurrence of a
    window of ``window`` consecutive words of an item (a shorter item is one
    window); their ``spans``; the ids of the ``items`` found; and the ``longest``
    verbatim match with its place in the text and in the item.  Words are runs
    of letters and digits, with A-Z lower-cased.

    A null or empty text has no words and no hits, and so has every text if the
    benchmark is empty.  Repeated rows each get their own answer; an item id
    found in several items counts once, and a null id is an empty string.
    """
    out = documents.select(F.struct("*").alias("row"), F.lit(None).cast(FOUND).alias("found"))
    first = True
    for ids, texts in blocks(benchmark, block_bytes):
        out = out if first else saved(out)  # a stage of its own: a worker holds one block at a time
        first = False
        out = out.select("row", search(documents.sparkSession, Block.of(ids, texts, window))(F.col("row")[text], F.col("found")).alias("found"))
    return out


def search(spark, block: Block):
    sent = spark.sparkContext.broadcast(block)

    def find(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        return sliced(lambda t, e: sent.value.search(t, e), texts, earlier, like=_FOUND)

    return F.arrow_udf(find, FOUND).asNondeterministic()


def contaminated() -> Column:
    return F.col("found.n_hit") > 0


def without_benchmark_passages(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents without any benchmark passage, with their columns; options as for ``benchmark_matches``."""
    return benchmark_matches(documents, benchmark, **options).filter(~contaminated()).select("row.*")
