"""Mixing the sources of a corpus to target weights, in blocks of words.

The documents of a source are packed end to end and cut into blocks of equal
length.  For every output shard the number of blocks of each source is drawn
from a multinomial over what its quota has left.  The k-th block drawn of a
source is found through a pseudorandom permutation of its blocks, a new one for
each pass, so a source repeats no block before it has given all.  Inside a shard
the blocks of all sources are permuted once more; that gives each its slot.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.llm.scratch import saved
from courtside.llm.words import mix, sliced, slices, split

BLOCK_WORDS = 128
SHARD_BLOCKS = 1 << 16
STRETCH_ROWS = 50_000


def target_words(sizes: list[int], weights: list[float], most: float) -> list[float]:
    """Shares of all words by weight; no source beyond ``most`` times its size, the excess reshared by weight."""
    target, open_ = [0.0] * len(sizes), [i for i, size in enumerate(sizes) if size]
    left = float(sum(sizes))
    while open_:
        total = sum(weights[i] for i in open_)
        full = [i for i in open_ if left * weights[i] / total > most * sizes[i]]
        for i in full or open_:
            target[i] = most * sizes[i] if full else left * weights[i] / total
        if not full:
            break
        left -= sum(target[i] for i in full)
        open_ = [i for i in open_ if i not in set(full)]
    return target


def draw_counts(quotas: list[int], seed: int) -> list[tuple[int, int, int, int, int, int]]:
    """(shard, source, first, n, before, room): which of a source's draws fill which shard, how many blocks of other
    sources come before them there, and how many the shard holds."""
    draw, left, taken, out = np.random.default_rng(seed), np.array(quotas, np.int64), np.zeros(len(quotas), np.int64), []
    for shard in range(-(-int(left.sum()) // SHARD_BLOCKS)):
        counts, room = np.zeros_like(left), min(SHARD_BLOCKS, int(left.sum()))
        while room:  # what exceeds a quota is drawn again among the others
            rest = left - counts
            counts = np.minimum(counts + draw.multinomial(room, rest / rest.sum()), left)
            room = min(SHARD_BLOCKS, int(left.sum())) - int(counts.sum())
        before = np.cumsum(counts) - counts
        out += [(shard, s, int(taken[s]), int(n), int(before[s]), int(counts.sum())) for s, n in enumerate(counts) if n]
        left, taken = left - counts, taken + counts
    return out


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Each index under the pseudorandom permutation of range(size) that key names (a Feistel network, walked until inside)."""
    half = ((np.frexp(np.maximum(size - 1, 1).astype(np.float64))[1] + 1) // 2).astype(np.uint64)
    low = (np.uint64(1) << half) - np.uint64(1)
    out, open_ = index.astype(np.uint64), np.arange(len(index))
    while len(open_):
        x, h, m, k = out[open_], half[open_], low[open_], key[open_].astype(np.uint64)
        a, b = x >> h, x & m
        for turn in range(4):
            a, b = b, a ^ (mix(b + k * np.uint64(8) + np.uint64(turn)) & m)
        out[open_] = (a << h) | b
        open_ = open_[out[open_] >= size[open_].astype(np.uint64)]
    return out.astype(np.int64)


class Mixture:
    """``sized``: the documents with their words and targets; ``pieces``: the parts of documents in the mix."""

    def __init__(self, sized: DataFrame, pieces: DataFrame):
        self.sized, self.pieces = sized, pieces


def mix_sources(documents: DataFrame, weights: tuple[float, ...], most: float = 3.0, seed: int = 1, doc_id: str = "doc_id",
                text: str = "text", source: str = "source") -> Mixture:
    """Draw a mix as large as the corpus in which sources have words by weight.

    Sources take the ``weights`` in turn, in the order of their names by code
    point, null last.  No source is wanted more than ``most`` times its size.

    ``sized`` has a row per document: ``id``, ``version`` (a hash of the text),
    ``source`` (a number), ``size`` in words, ``begin`` in its source,
    ``source_size`` and ``target``.  ``pieces`` has ``source`` and ``begin`` of the
    document, ``shard`` and ``slot`` of the block, ``round`` (the pass over the source), and the
    ``start`` and ``n_words`` of the piece.  Texts without words are never drawn;
    repeated rows are documents of their own.
    """
    spark = documents.sparkSession
    count = F.arrow_udf(lambda t: pa.concat_arrays([pa.array(split(t[a:b]).counts) for a, b in slices(t)]) if len(t) else pa.array([], pa.int64()), "bigint")
    rows = saved(documents.select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("version"), F.col(source).cast("string").alias("name"), count(text).alias("size")))

    known = sorted(rows.groupBy("name").agg(F.sum("size"), F.count("*")).collect(), key=lambda r: (r[0] is None, r[0] or ""))  # one row per source
    sizes = [int(r[1]) for r in known]
    targets = target_words(sizes, [weights[i % len(weights)] for i in range(len(known))], most)
    blocks = [-(-size // BLOCK_WORDS) for size in sizes]
    quotas = [round(t * b / size) if size else 0 for t, b, size in zip(targets, blocks, sizes)]
    sources = spark.createDataFrame([(r[0], i, sizes[i], float(targets[i]), blocks[i], -(-r[2] // STRETCH_ROWS)) for i, r in enumerate(known)],
                                    "of string, source int, source_size bigint, target double, n_blocks bigint, n_stretches bigint")

    # where each document begins in its source: stretches first, then inside each stretch
    rows = rows.join(sources, F.col("name").eqNullSafe(F.col("of"))).withColumn("stretch", F.pmod(F.xxhash64("id", "version"), "n_stretches"))
    stretches = rows.groupBy("source", "stretch").agg(F.sum("size").alias("words"))
    before = F.sum("words").over(Window.partitionBy("source").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1))
    stretches = stretches.select("source", "stretch", F.coalesce(before, F.lit(0)).alias("before"))
    inside = F.sum("size").over(Window.partitionBy("source", "stretch").orderBy("id", "version").rowsBetween(Window.unboundedPreceding, 0))
    sized = saved(rows.withColumn("inside", inside - F.col("size")).join(stretches, ["source", "stretch"]).select(
        "id", "version", "source", "size", (F.col("before") + F.col("inside")).alias("begin"), "source_size", "target"))

    order = F.arrow_udf(lambda i, n, k: pa.array(permuted(i.to_numpy(), n.to_numpy(), k.to_numpy())), "bigint")
    counts = spark.createDataFrame(draw_counts(quotas, seed), "shard int, source int, first bigint, n bigint, before bigint, room bigint")
    draws = counts.select("*", F.explode(F.sequence("first", F.col("first") + F.col("n") - 1)).alias("draw"))
    slot = order(F.col("before") + F.col("draw") - F.col("first"), "room", F.pmod(F.xxhash64(F.lit(seed), "shard"), F.lit(1 << 40)))
    draws = draws.join(sources.select("source", "n_blocks"), "source").withColumn("round", F.expr("draw div n_blocks")).select(
        "shard", "source", slot.alias("slot"), "round", order(F.col("draw") % F.col("n_blocks"), "n_blocks", F.pmod(
            F.xxhash64(F.lit(seed), "source", "round"), F.lit(1 << 40))).alias("block"))
    last = F.col("begin") + F.col("size") - 1
    held = sized.filter("size > 0").select("source", "begin", "size", F.explode(F.sequence(
        F.expr(f"begin div {BLOCK_WORDS}"), F.floor(last / BLOCK_WORDS))).alias("block"))
    start, end = F.greatest(F.col("block") * BLOCK_WORDS - F.col("begin"), F.lit(0)), F.least((F.col("block") + 1) * BLOCK_WORDS - F.col("begin"), F.col("size"))
    held = held.select("source", "begin", "block", start.alias("start"), (end - start).alias("n_words"))
    pieces = draws.join(held, ["source", "block"])
    return Mixture(sized, pieces.select("source", "begin", "shard", "slot", "round", "start", "n_words"))


def _cut(texts: pa.Array, pieces: pa.Array) -> pa.Array:
    """The words of the pieces, joined by spaces; a text that is taken whole stays as it is."""
    out = []
    for text, of in zip(texts.to_pylist(), pieces.to_pylist()):
        words = text.encode().split()
        taken = [w for p in sorted(of, key=lambda p: p["start"]) for w in words[p["start"] : p["start"] + p["n_words"]]]
        out.append(text if len(taken) == len(words) else b" ".join(taken).decode())
    return pa.array(out, pa.string())


def mixed_documents(documents: DataFrame, weights: tuple[float, ...], doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The mix as documents: a row, with all columns, for each pass that takes words of a document; its text is what the pass takes."""
    mixture = mix_sources(documents, weights, doc_id=doc_id, text=text, **options)
    taken = mixture.pieces.groupBy("source", "begin", "round").agg(F.collect_list(F.struct("start", "n_words")).alias("pieces"))
    taken = taken.join(mixture.sized.filter("size > 0").select("id", "version", "source", "begin"), ["source", "begin"])
    cut = F.arrow_udf(lambda t, p: sliced(_cut, t, p, like=pa.string()), "string")
    rows = documents.select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("version"), F.struct("*").alias("row")).dropDuplicates(["id", "version"])
    mixed = rows.alias("r").join(taken.alias("t"), F.col("r.id").eqNullSafe(F.col("t.id")) & (F.col("r.version") == F.col("t.version")))
    return mixed.select("row", cut(F.col("row")[text], "pieces").alias("cut")).select(
        *[F.col("cut").alias(c) if c == text else F.col("row")[c].alias(c) for c in documents.columns])
