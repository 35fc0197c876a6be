"""The mix as a query returns it."""

from collections import Counter

from courtside.llm import mixing, queries


def test_blocks_are_packed_with_words_of_one_source(spark, data_dir):
    rows = queries.source_mix(spark, f"{data_dir}/sf0.001").collect()
    assert len(rows) == queries.table(spark, f"{data_dir}/sf0.001", "documents").count()
    held = [(place, r) for r in rows for place in r.blocks.split(",") if place]
    assert all((r.taken > 0) == bool(r.blocks) for r in rows)
    assert all(r.taken <= 3 * r.size for r in rows)
    source = {}
    for place, r in held:  # size and target tell sources apart
        assert source.setdefault(place, (r.source_size, r.target)) == (r.source_size, r.target)
    slots = [tuple(map(int, place.split(":"))) for place in source]
    for shard in {s for s, _ in slots}:  # no gaps
        assert sorted(slot for s, slot in slots if s == shard) == list(range(sum(s == shard for s, _ in slots)))
    for (size, target), n in Counter(source.values()).items():
        taken = sum(r.taken for r in rows if (r.source_size, r.target) == (size, target))
        assert (n - 3) * mixing.BLOCK_WORDS <= taken <= n * mixing.BLOCK_WORDS  # the last block of a pass may be short
        assert abs(taken - target) <= 3 * mixing.BLOCK_WORDS
