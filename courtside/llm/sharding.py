"""A uniform shuffle of documents into shards of exact size.

Documents lie in partitions by a hash of their content.  How many of each
partition go to each shard is drawn first, exactly as a uniform shuffle would
give it (a multivariate hypergeometric matrix whose columns are the shard
sizes).  Each partition then permutes its documents and deals them out by its row
of the matrix, and each shard permutes what it received.  Shard sizes differ by
one document at most, and no task sees more than a partition or a part of a shard.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PARTITION_ROWS = 50_000


def hypergeometric(draw: np.random.Generator, good: int, bad: int, n: int) -> int:
    """How many of n items drawn without replacement are good, by inversion from the mode."""
    low, high = max(0, n - bad), min(n, good)
    if low == high:
        return low
    mode = min(max((n + 1) * (good + 1) // (good + bad + 2), low), high)
    reach = int(14 * (n * (good / (good + bad)) * (bad / (good + bad))) ** 0.5) + 40  # what lies beyond has no weight
    up = np.arange(mode, min(high, mode + reach), dtype=np.float64)
    down = np.arange(mode, max(low, mode - reach), -1, dtype=np.float64)
    above = np.cumprod((good - up) * (n - up) / ((up + 1) * (bad - n + up + 1)))
    below = np.cumprod(down * (bad - n + down) / ((good - down + 1) * (n - down + 1)))
    weight = np.concatenate([below[::-1], [1.0], above])
    return mode - len(below) + int(np.searchsorted(np.cumsum(weight), draw.random() * weight.sum(), "right"))


def communication_matrix(partitions: list[int], shards: int, seed: int) -> list[list[int]]:
    """Documents from each partition to each shard; shard sizes are equal up to one."""
    draw = np.random.default_rng(seed)
    total = sum(partitions)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = []
    for size in partitions:
        row, left, rest = [], size, sum(room)
        for s in range(shards):
            rest -= room[s]
            row.append(hypergeometric(draw, room[s], rest, left))
            left -= row[-1]
        room = [r - x for r, x in zip(room, row)]
        matrix.append(row)
    return matrix


def shuffled_shards(documents: DataFrame, shards: int = 16, seed: int = 1) -> DataFrame:
    """Every document as ``row`` (a struct of its columns) with its ``shard`` and its ``slot`` there, from 0 without gaps.

    The same rows and seed give the same shards.  Rows that agree in all columns
    are told apart only by their places.  Nulls are values like any other, and an
    empty table gives no rows.
    """
    spark = documents.sparkSession
    n_parts = max(1, -(-documents.count() // PARTITION_ROWS))
    rows = documents.select(F.struct("*").alias("row")).withColumn("key", F.xxhash64(F.lit(seed), "row"))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("key", F.lit(1)), F.lit(n_parts)))
    sizes = dict(rows.groupBy("part").count().collect())  # one number for each partition
    parts = sorted(sizes)
    bounds = np.cumsum(np.array(communication_matrix([sizes[p] for p in parts], shards, seed), np.int64).reshape(-1, shards), axis=1)
    matrix = spark.createDataFrame([(p, b) for p, b in zip(parts, bounds.tolist())], "part bigint, bounds array<bigint>")

    place = F.row_number().over(Window.partitionBy("part").orderBy(F.xxhash64("key", F.lit(2)), "key")) - 1
    dealt = rows.withColumn("place", place).join(matrix, "part").select(
        "row", "key", F.size(F.filter("bounds", lambda bound: bound <= F.col("place"))).alias("shard"),
        F.pmod(F.xxhash64("key", F.lit(3)), F.lit(-(-n_parts // shards))).alias("section"))
    sections = dealt.groupBy("shard", "section").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("section").rowsBetween(Window.unboundedPreceding, -1))
    sections = sections.select("shard", "section", F.coalesce(before, F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("shard", "section").orderBy(F.xxhash64("key", F.lit(4)), "key")) - 1
    return dealt.withColumn("place", place).join(sections, ["shard", "section"]).select(
        "row", "shard", (F.col("before") + F.col("place")).alias("slot"))
