"""Counting the tokens of texts without tokenizing each text.

A subword tokenizer never merges across certain places: before white space that
follows a word, and between letters and other characters.  The stretches between
them (pre-tokens) repeat all over a corpus, so the pieces of each distinct one
are counted once, and a text has as many tokens as its pre-tokens have pieces.

The most frequent pre-tokens make up most of every text.  Their piece counts, a
list of bounded size, go to all tasks; only the others are joined.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from courtside.llm.scratch import saved

#: Letters, or other characters, with the spaces before them; spaces at the end.
PRETOKEN = regex.compile(r" *\p{L}+| *[^\p{L} ]+| +")
LETTER = regex.compile(r"\p{L}")
#: How the models write a space.
SPACE = "▁"
#: At most this many pre-tokens, each of at most so many characters, are sent to every task.
COMMON, COMMON_CHARS = 100_000, 100

_RARE = pa.list_(pa.struct([("pretoken", pa.string()), ("n", pa.int64())]))
_COUNTED = pa.struct([("common", pa.int64()), ("rare", _RARE)])


def pretokens(text: str | None) -> list[str]:
    """The pre-tokens of a text, which the models read with one more space before it."""
    return PRETOKEN.findall(" " + text.replace(SPACE, " ")) if text else []


def load(model: bytes) -> SentencePieceProcessor:
    """The tokenizer, if none of its pieces reaches across a place where texts are cut."""
    tokenizer = SentencePieceProcessor(model_proto=model)
    for i in range(tokenizer.get_piece_size()):
        special = tokenizer.is_byte(i) or tokenizer.is_control(i) or tokenizer.is_unknown(i)
        if not special and not PRETOKEN.fullmatch(tokenizer.id_to_piece(i).replace(SPACE, " ")):
            raise ValueError(f"piece {tokenizer.id_to_piece(i)!r} reaches across pre-tokens")
    return tokenizer


def piece_counts(tokenizer: SentencePieceProcessor, found: list[str]) -> list[int]:
    """How many pieces each pre-token has.  The tokenizer puts a space before what it is given: it stands for the first
    space of a pre-token; one without any is read behind a character that it can't merge with."""
    before = ["" if x[0] == " " else "." if LETTER.match(x) else "a" for x in found]
    extra = {x: len(tokenizer.encode(x)) for x in ("", ".", "a")}
    encoded = tokenizer.encode([b + x if b else x[1:] for b, x in zip(before, found)], num_threads=1)
    return [len(ids) - extra[b] if b else max(len(ids), 1) for b, ids in zip(before, encoded)]


def pretoken_table(documents: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """(pretoken, uses, pieces) of every distinct pre-token of the texts."""
    def uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter()
            for value in batch.column(0):
                found.update(pretokens(value.as_py()))
            yield pa.RecordBatch.from_pydict({"pretoken": pa.array(found, pa.string()), "uses": pa.array(found.values(), pa.int64())})

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = SentencePieceProcessor(model_proto=model)
        for batch in batches:
            counts = piece_counts(tokenizer, batch.column("pretoken").to_pylist())
            yield batch.append_column("pieces", pa.array(counts, pa.int64()))

    found = documents.select(text).mapInArrow(uses, "pretoken string, uses bigint").groupBy("pretoken").agg(F.sum("uses").alias("uses"))
    return found.mapInArrow(pieces, "pretoken string, uses bigint, pieces bigint")


def token_counts(documents: DataFrame, model_path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(``doc_id``, ``n_bytes``, ``n_tokens``) of every row: the size of its whole text in UTF-8 and in tokens.

    ``model_path`` is a sentencepiece BPE model on this machine; its pieces are
    counted as the library gives them for plain text, without tokens for begin
    and end.  A null text counts as empty and has no tokens.  Ids are only passed
    on, so they may be null or repeated.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    load(model)
    table = saved(pretoken_table(documents, model, text))
    common = table.filter(F.length("pretoken") <= COMMON_CHARS).orderBy(F.desc("uses"), "pretoken").limit(COMMON)
    sent = documents.sparkSession.sparkContext.broadcast({r.pretoken: r.pieces for r in common.select("pretoken", "pieces").toLocalIterator()})

    def count(texts: pa.Array) -> pa.Array:
        known, out = sent.value, []
        for value in texts:
            found = Counter(pretokens(value.as_py()))
            rare = [{"pretoken": x, "n": n} for x, n in found.items() if x not in known]
            out.append({"common": sum(known.get(x, 0) * n for x, n in found.items()), "rare": rare})
        return pa.array(out, _COUNTED)

    counted = F.arrow_udf(count, "struct<common: bigint, rare: array<struct<pretoken: string, n: bigint>>>").asNondeterministic()
    rows = saved(documents.select(
        F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("id"),
        F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint").alias("n_bytes"), counted(F.col(text)).alias("counted"),
    ).select("row", "id", "n_bytes", "counted.*"))
    rare = rows.select("row", F.inline("rare")).join(table, "pretoken").groupBy("row").agg(F.sum(F.col("n") * F.col("pieces")).alias("more"))
    return rows.select("row", "id", "n_bytes", "common").join(rare, "row", "left").select(
        F.col("id").alias(doc_id), "n_bytes", (F.col("common") + F.coalesce("more", F.lit(0))).alias("n_tokens"))
