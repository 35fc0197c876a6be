"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its word shingles, sketched by minwise tokens.  Each of
several independent trees files documents under one token; a node with more than
``NODE`` documents branches on two further tokens, chosen by the node's own
name, so similar documents keep meeting while others part.  A node that keeps
most of its parent's documents holds similar ones and branches no further.  Final
nodes are compared exhaustively by their sketches, large ones in blocks.  That
leaves families of documents among which every link lies; inside each family
links are confirmed on the full shingle sets, and only enough of them to connect
what belongs together are passed on.

Texts with equal sets travel as one, so groups of copies cost one document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.components import components
from courtside.llm.scratch import saved
from courtside.llm.words import lists, mix, sliced, split

SKETCH = 128  # minwise hashes of which a byte each is kept
BRANCH_TOKENS = 16
NODE = 256  # documents up to which a node is compared at once
BLOCK = 1024  # documents of a larger node in one block
DEPTH = 3
FAMILY_SHINGLES = 1 << 20
#: Last place of documents without an id.
NO_ID = (1 << 63) - 1
MARKS = "struct<n_shingles: bigint, name: bigint, sketch: binary, tokens: array<int>>"
_MARKS = pa.struct([("n_shingles", pa.int64()), ("name", pa.int64()), ("sketch", pa.binary()), ("tokens", pa.list_(pa.int32()))])
_FACTORS = np.random.default_rng(7).integers(0, 1 << 31, SKETCH, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of all texts, text by text, and where each text's begin."""
    words = split(texts)
    hashes = words.hashes(lower=True)
    counts = words.counts
    text = words.text_of_word()
    left = words.first[1:][text] - np.arange(len(hashes))
    starts = np.flatnonzero((left >= size) | ((counts[text] < size) & (left == counts[text])))
    name = np.full(len(starts), size, np.uint64)
    for k in range(size):
        inside = left[starts] > k
        name = np.where(inside, mix(name * np.uint64(0x9E3779B97F4A7C15) + hashes[np.minimum(starts + k, max(0, len(hashes) - 1))]), name)
    text = text[starts].astype(np.uint64)
    order = np.argsort((text << np.uint64(44)) | (name >> np.uint64(20)))
    name, text = name[order], text[order]
    new = np.ones(len(name), bool)
    new[1:] = (name[1:] != name[:-1]) | (text[1:] != text[:-1])
    return name[new], np.searchsorted(text[new], np.arange(len(texts) + 1, dtype=np.uint64))


def marks(texts: pa.Array, size: int, n_tokens: int) -> pa.Array:
    name, first = shingles(texts, size)
    n = np.diff(first)
    some = np.flatnonzero(n)
    total, least = np.zeros(len(n), np.uint64), np.zeros((len(n), SKETCH), np.uint32)
    if len(some):
        total[some] = np.add.reduceat(mix(name + np.uint64(1)), first[some])
        short = (name >> np.uint64(32)).astype(np.uint32)
        for k, factor in enumerate(_FACTORS):
            least[some, k] = np.minimum.reduceat(short * factor, first[some])
    sketch = (mix(least.astype(np.uint64)) & np.uint64(255)).astype(np.uint8)
    ends = pa.array(np.arange(len(n) + 1) * SKETCH, pa.int32())
    tokens = pa.array(np.ascontiguousarray(least[:, :n_tokens]).view(np.int32).ravel())
    return pa.StructArray.from_arrays(
        [pa.array(n), pa.array(mix(total).view(np.int64)), pa.Array.from_buffers(pa.binary(), len(n), [None, ends.buffers()[1], pa.py_buffer(sketch.tobytes())]),
         pa.ListArray.from_arrays(pa.array(np.arange(len(n) + 1) * n_tokens, pa.int32()), tokens)], fields=list(_MARKS))


def shingle_sets(texts: pa.Array, size: int) -> pa.Array:
    name, first = shingles(texts, size)
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(name.view(np.int64)))


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by ``meeting`` in tables that end where a group ends."""
    rest = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if rest is None else pa.concat_tables([rest, rows])
        key = rows["meeting"].to_numpy()
        cut = int(np.searchsorted(key, key[-1])) if len(key) else 0
        if cut:
            yield rows.slice(0, cut).combine_chunks()
        rest = rows.slice(cut)
    if rest is not None and len(rest):
        yield rest.combine_chunks()


def connected(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n rows the first row that the links a-b connect it with."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def _links(node: np.ndarray, label: np.ndarray) -> pa.RecordBatch:
    tied = np.flatnonzero((label != np.arange(len(label))) & (node != node[label]))
    return pa.record_batch([pa.array(node[tied]), pa.array(node[label[tied]])], names=["a", "b"])


def meet(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Connect the documents of each node whose sketches agree in ``least`` places."""
    for rows in whole_groups(batches):
        key, node = rows["meeting"].to_numpy(), rows["node"].to_numpy()
        sketch = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint64).reshape(-1, SKETCH // 8).view(np.uint8).reshape(-1, SKETCH)
        found = [np.zeros((2, 0), np.int64)]
        for apart in range(1, len(key)):
            one = np.flatnonzero(key[apart:] == key[:-apart])
            if not len(one):
                break
            for part in np.array_split(one, len(one) // 20_000 + 1):
                alike = part[np.count_nonzero(sketch[part] == sketch[part + apart], axis=1) >= least]
                found.append(np.stack([alike, alike + apart]))
        yield _links(node, connected(len(key), *np.concatenate(found, 1)))


def shared_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """The size of the intersection of every two sets."""
    _, name, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    common = count[name] > 1
    column, row = np.unique(name[common], return_inverse=True)[1], row[common]
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column.max(initial=-1)) + 1, 4096):
        a, b = np.searchsorted(column, (start, start + 4096))
        has = np.zeros((len(sets), 4096), np.float32)
        has[row[a:b], column[a:b] - start] = 1
        shared += has @ has.T
    return shared


def confirm(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Connect the documents of each family whose full sets are similar."""
    for rows in whole_groups(batches):
        key, node, sets = rows["meeting"].to_numpy(), rows["node"].to_numpy(), rows["shingles"]
        ends = np.append(np.flatnonzero(key[1:] != key[:-1]) + 1, len(key))
        for start, end in zip([0, *ends[:-1]], ends):
            if end - start < 2:
                continue
            own = [x.values.to_numpy().view(np.uint64) for x in sets[start:end]]
            size = np.array([len(x) for x in own])
            shared = shared_shingles(own).astype(np.int64)
            a, b = np.nonzero(np.triu(100 * shared >= percent * (size[:, None] + size - shared), 1))
            yield _links(node[start:end], connected(len(own), a, b))


def _in_blocks(rows: DataFrame, group: str, n_blocks: str) -> DataFrame:
    """Deal each group's rows to meetings of two of its blocks, so that every two rows meet."""
    own, n = F.pmod(F.xxhash64("node", F.lit(3)), F.col(n_blocks)), F.col(n_blocks)
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), n - 1))
    rows = rows.select("*", own.alias("own"), other.alias("other"))
    return rows.select(F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other")).alias("meeting"), "node")


def _agreement(similarity: float, miss: float = 1e-7) -> int:
    """The number of agreeing places of a sketch that a pair this similar falls short of with probability ``miss``."""
    below = 0.0
    for k in range(SKETCH):
        below += math.comb(SKETCH, k) * similarity**k * (1 - similarity) ** (SKETCH - k)
        if below > miss:
            return k
    return SKETCH


def candidate_links(sets: DataFrame, trees: int, least: int) -> DataFrame:
    """Links that connect all documents whose sketches are close, from every tree."""
    level = sets.select("node", F.posexplode(F.slice("tokens", 1, trees))).select(
        "node", F.xxhash64("pos", "col").alias("place"), F.lit(None).cast("bigint").alias("above"))
    leaves = None
    for depth in range(DEPTH + 1):
        level = saved(level.join(level.groupBy("place").agg(F.count("*").alias("n")).filter("n > 1"), "place"))
        final = F.lit(depth == DEPTH) | (F.col("n") <= NODE) | F.coalesce(2 * F.col("n") > F.col("above"), F.lit(False))
        done = level.filter(final).select("node", "place", F.ceil(F.col("n") / BLOCK).alias("n_blocks"))
        leaves = done if leaves is None else leaves.unionByName(done)
        if depth == DEPTH:
            break
        large = level.filter(~final)
        one = F.pmod(F.xxhash64("place", F.lit(1)), F.lit(BRANCH_TOKENS))
        two = F.pmod(one + 1 + F.pmod(F.xxhash64("place", F.lit(2)), F.lit(BRANCH_TOKENS - 1)), F.lit(BRANCH_TOKENS))
        level = large.join(sets.select("node", "tokens"), "node").select(
            "node", "place", "tokens", F.col("n").alias("above"), F.explode(F.array(one, two)).alias("choice")).select(
            "node", F.xxhash64("place", "choice", F.get("tokens", (F.col("choice") + trees).cast("int"))).alias("place"), "above")
    meetings = _in_blocks(leaves, "place", "n_blocks").join(sets.select("node", "sketch"), "node")
    return meetings.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(lambda b: meet(b, least), "a bigint, b bigint")


def near_duplicates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80,
                    recall: float = 0.999999) -> DataFrame:
    """One row per document with the group of near duplicates it belongs to.

    Returns ``id``, ``version`` (a hash of the text), ``n_shingles``,
    ``component_id`` (the smallest id that links lead to) and ``keeper`` (the id
    and version of the one document to keep).  Documents are linked if the sets
    of their distinct ``words``-word shingles, A-Z lower-cased, have ``percent``
    of their union in common.  ``recall`` is the share of links that some tree
    is expected to find.

    A text with fewer words is one shingle.  A null, empty or blank text has no
    shingles and no links.  Repeated rows are linked like any copies.  A null id
    counts as larger than any other.
    """
    similarity = percent / 100
    trees = math.ceil(math.log(1 - recall) / math.log(1 - similarity))
    mark = F.arrow_udf(lambda t: sliced(lambda x: marks(x, words, trees + BRANCH_TOKENS), t, like=_MARKS), MARKS)
    full = F.arrow_udf(lambda t: sliced(lambda x: shingle_sets(x, words), t, like=pa.list_(pa.int64())), "array<bigint>")
    texts = documents.select(F.coalesce(F.col(doc_id).cast("bigint"), F.lit(NO_ID)).alias("id"), F.col(text).alias("text"))
    marked = saved(texts.select("id", F.xxhash64("text").alias("version"), mark("text").alias("marks")).select("id", "version", "marks.*"))
    sets = saved(marked.filter("n_shingles > 0").groupBy(F.col("name").alias("node"), "n_shingles", "sketch", "tokens")
                 .agg(F.min(F.struct("id", "version")).alias("first")))

    family = components(candidate_links(sets, trees, _agreement(similarity)))
    members = saved(family.join(sets.select("node", "n_shingles", "first"), "node"))
    sizes = members.groupBy("component").agg(F.greatest(F.ceil(F.count("*") / (BLOCK // 2)), F.ceil(F.sum("n_shingles") / FAMILY_SHINGLES)).alias("n_blocks"))
    chosen = members.select("node", "first.id", "first.version")
    # a merge join at every size: the share of documents in families, and so this side, grows with the corpus
    own = (texts.withColumn("version", F.xxhash64("text")).join(chosen.hint("merge"), ["id", "version"]).dropDuplicates(["node"])
           .select("node", full("text").alias("shingles")))
    meetings = _in_blocks(members.join(sizes, "component"), "component", "n_blocks").join(own, "node")
    links = meetings.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(lambda b: confirm(b, percent), "a bigint, b bigint")

    grouped = components(links).join(sets.select("node", "first"), "node")
    keepers = grouped.groupBy("component").agg(F.min("first").alias("keeper"))
    grouped = grouped.join(keepers, "component").select("node", "keeper")
    keeper = sets.select("node", "first").join(grouped, "node", "left").select(F.col("node").alias("name"), F.coalesce("keeper", "first").alias("keeper"))
    alone = F.struct("id", "version")
    return marked.select("id", "version", "n_shingles", "name").join(keeper, "name", "left").select(
        "id", "version", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("keeper.id")).otherwise(F.col("id")).alias("component_id"),
        F.when(F.col("n_shingles") > 0, F.col("keeper")).otherwise(alone).alias("keeper"))


def without_near_duplicates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One document of each group, with its columns; documents without words all stay.  Options as for ``near_duplicates``."""
    found = near_duplicates(documents, doc_id, text, **options)
    kept = found.filter("n_shingles > 0").select("keeper.*").distinct()
    rows = documents.select(F.coalesce(F.col(doc_id).cast("bigint"), F.lit(NO_ID)).alias("id"), F.xxhash64(text).alias("version"),
                            F.struct("*").alias("row"))
    worded = F.coalesce(F.col("row")[text], F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    one = rows.filter(worded).join(kept, ["id", "version"], "left_semi").dropDuplicates(["id", "version"])
    return one.unionByName(rows.filter(~worded)).select("row.*")
