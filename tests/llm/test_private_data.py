"""What the random field finds beyond the patterns.  All numbers and addresses are invented."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtside.llm import private_data as p


@pytest.fixture(scope="module")
def spellings(spark):
    draw = random.Random(4)
    number = lambda n: "".join(draw.choice("0123456789") for _ in range(n))
    rows = [f"call +1 ({number(3)}) 555-{number(4)} or write to ann.{i}@mail.example.com from 10.{i}.0.1" for i in range(60)]
    rows += ["ring 0033 6 12 34 56 78 now", '{"phone":"0033612345678","zip":12345}', "x" * 100 + " 0033-612-345-678", "0044 20 7946 0958 0033 612345678",
             "scores 12 15 18 20 33 41 77", "from 2020-10-12 to 2021-11-13", "a1234567890b", "1 2 3 " * 1000 + "0033 6 12 34 56 78", None, "", "@"]
    docs = spark.createDataFrame(list(enumerate(rows)), "spans int, text string")
    return [[r.text[s.start : s.end] for s in r.found if not s.by_pattern] for r in
            p.private_spans(docs).select("row.*", F.col("spans").alias("found")).orderBy("row.spans").collect()]


def test_numbers_without_a_plus_sign_are_found_whole(spellings):
    assert spellings[60:64] == [["0033 6 12 34 56 78"], ["0033612345678"], ["0033-612-345-678"], ["0044 20 7946 0958", "0033 612345678"]]


def test_other_numbers_are_left_alone(spellings):
    assert spellings[:60] == [[]] * 60
    assert spellings[64:67] == [[]] * 3 and spellings[68:] == [[]] * 3


def test_long_stretches_are_looked_through_to_the_end(spellings):
    assert len(spellings[67]) == 1 and spellings[67][0].endswith("0033 6 12 34 56 78")


def test_the_best_split_is_that_of_all_splits():
    draw = np.random.default_rng(2)
    text = "12 345 6789 01 2345"
    segments = p.Segments(text, next(p.stretches(text)))
    for _ in range(20):
        weights = draw.normal(size=(p.N_KINDS, p.N_FEATURES + p.N_KINDS))
        scores = dict(zip(segments.at, segments.scores(weights)))

        def splits(i, last):
            if i == segments.n:
                yield 0.0, []
            for (a, b), of in scores.items():
                for kind in range(p.N_KINDS) if a == i else ():
                    step = of[kind] + (weights[kind, p.N_FEATURES + last] if i else 0)
                    yield from ((step + rest, [(a, b, kind), *tail]) for rest, tail in splits(b, kind))

        assert p.decode(segments, weights) == max(splits(0, 0))[1]
