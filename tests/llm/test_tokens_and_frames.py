"""Token counts and fill-in-the-middle examples against the plain way to make them."""

import hashlib
import os
import random
import re

import pytest
from sentencepiece import SentencePieceProcessor

from courtside.llm import queries, text_frames, token_counts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def scrambled(seed, n):
    draw = random.Random(seed)
    return "".join(draw.choices(["word", " ", "  ", "é", "é", "▁", "漢字", "ʼ", "1,200", ".", "…»", "\n", "\t", "²", "🙂", "Ab", "\0"], k=n))


TEXTS = [None, "", " ", "   ", "\n\n x", "a▁b", "<s>in</s> <unk>", "don't", "a<P>b", "<", "é", *[scrambled(i, 40) for i in range(60)],
         scrambled(99, 60_000), "z" * 200_000, "🙂" * 40_000]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A documents table with odd texts, a repeated row, columns named like the operators' own and a row without id."""
    path = str(tmp_path_factory.mktemp("texts"))
    rows = [(i, t, "r", 1) for i, t in enumerate(TEXTS)]
    rows += [rows[12], (None, "no id", None, None)]
    spark.createDataFrame(rows, "doc_id bigint, text string, row string, n int").repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, text string").write.parquet(f"{path}/none/documents.parquet")
    return path


def by_id(rows):
    return sorted(rows, key=lambda r: (r[0] is None, r[0] or 0))


def all_texts():
    return [*enumerate(TEXTS), (12, TEXTS[12]), (None, "no id")]


def test_token_sizes(spark, folder, monkeypatch):
    tokenizer = SentencePieceProcessor(model_file=MODEL)
    expected = [(i, len((t or "").encode()), n := len(tokenizer.encode(t or "")), n > 4096) for i, t in all_texts()]
    for common in (token_counts.COMMON, 5):  # with few common pre-tokens most are joined
        monkeypatch.setattr(token_counts, "COMMON", common)
        assert by_id(map(tuple, queries.token_sizes(spark, folder, MODEL).collect())) == by_id(expected)
    assert queries.token_sizes(spark, f"{folder}/none", MODEL).count() == 0


def rearranged(doc_id, text):
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    h = [int(hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_infilling_examples(spark, folder):
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = [(i, *(made := rearranged(i, t or ""))[:4], sha(made[4]), sha(t or "")) for i, t in all_texts()]
    assert {x[2] for x in expected} == {"plain", "psm", "spm"}
    assert by_id(map(tuple, queries.infilling_examples(spark, folder).collect())) == by_id(expected)
    assert queries.infilling_examples(spark, f"{folder}/none").count() == 0


@pytest.mark.parametrize("frame_bytes", [1, 2, 5, 1000])
def test_every_cut_of_small_frames(frame_bytes):
    text = "ab é🙂cd<P efg  h"
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    stored = text_frames.framed(text.encode(), frame_bytes)
    assert (stored["n_units"], stored["n_chars"]) == (len(units), len(text))
    read = lambda frames: b"".join(map(text_frames.unpack, frames)).decode()
    for a in range(len(units) + 1):
        for b in range(a, len(units) + 1):
            for form in text_frames.FORMS:
                made = text_frames.example(stored, a, b, form)
                assert (made["prefix_chars"], made["middle_chars"]) == (len("".join(units[:a])), len("".join(units[a:b])))
                assert read(made["output"]).endswith("<M>" + "".join(units[a:b]))
                assert read(text_frames.restored(made["output"], form)) == text
    marked = text_frames.framed(b"a<S>b", frame_bytes)  # the mark lies across frames
    assert text_frames.example(marked, 0, 1, "psm")["form"] == "plain"
