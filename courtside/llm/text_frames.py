"""Texts as compressed frames that can be opened one by one, and fill-in-the-middle examples cut from them.

A text is stored as independent zstandard frames, each with the number of units
and characters before it.  A unit is a run of ASCII letters or any other single
character.  To cut a text at a unit, only the frame that holds the unit is
opened.  A rearranged text takes over all frames between its cuts as they are,
and is read frame by frame, so no step needs more than one opened frame.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.scratch import saved

FRAME_BYTES = 1 << 16
#: What stands before each part of a rearranged text.
MARKS = {"prefix": b"<P>", "suffix": b"<S>", "middle": b"<M>"}
#: The order of the parts.
FORMS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}

FRAMES = "struct<n_units: bigint, n_chars: bigint, frames: array<struct<unit: bigint, char: bigint, inside: boolean, data: binary>>>"
_FRAMES = pa.struct([("n_units", pa.int64()), ("n_chars", pa.int64()), ("frames", pa.list_(pa.struct([
    ("unit", pa.int64()), ("char", pa.int64()), ("inside", pa.bool_()), ("data", pa.binary())])))])
EXAMPLE = "struct<form: string, prefix_chars: bigint, middle_chars: bigint, output: array<binary>>"
_EXAMPLE = pa.struct([("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.list_(pa.binary()))])

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True


def pack(data: bytes) -> bytes:
    return zstandard.ZstdCompressor().compress(data)


def unpack(frame: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(frame)


def unit_starts(data: bytes, inside: bool) -> np.ndarray:
    """The bytes at which units begin; ``inside`` tells whether a letter stands before the first byte."""
    of = np.frombuffer(data, np.uint8)
    letter = _LETTER[of]
    return np.flatnonzero((of & 0xC0 != 0x80) & ~(letter & np.append(inside, letter[:-1])))


def framed(text: bytes, frame_bytes: int = FRAME_BYTES) -> dict:
    """The frames of a text in order, none of which ends within a character."""
    frames, unit, char, inside, at = [], 0, 0, False, 0
    while at < len(text):
        end = at + frame_bytes
        while end < len(text) and text[end] & 0xC0 == 0x80:
            end += 1
        part = text[at:end]
        frames.append({"unit": unit, "char": char, "inside": inside, "data": pack(part)})
        unit, char = unit + len(unit_starts(part, inside)), char + len(part.decode())
        inside, at = bool(_LETTER[part[-1]]), end
    return {"n_units": unit, "n_chars": char, "frames": frames}


def size(frames: Iterable[bytes]) -> int:
    return sum(map(zstandard.frame_content_size, frames))


def cut(frames: Iterable[bytes], start: int, end: int) -> Iterator[bytes]:
    """Frames of the bytes from ``start`` to ``end``; only those that hold a cut are opened."""
    at = 0
    for frame in frames:
        n = zstandard.frame_content_size(frame)
        low, high = max(start - at, 0), min(end - at, n)
        if low < high:
            yield frame if high - low == n else pack(unpack(frame)[low:high])
        at += n


def places(frames: Iterable[bytes]) -> dict[str, int]:
    """The first byte of each mark that the text holds."""
    found, at, last = {}, 0, b""
    for frame in frames:
        data = last + unpack(frame)
        for part, mark in MARKS.items():
            if part not in found and (place := data.find(mark)) >= 0:
                found[part] = at - len(last) + place
        at += len(data) - len(last)
        last = data[-2:]  # a mark has three bytes
    return found


def example(text: dict, first: int, second: int, form: str) -> dict:
    """The text with its middle, from unit ``first`` to unit ``second``, moved to the end.  An empty text, or one with
    marks of its own, stays plain."""
    stored = text["frames"]
    frames = [f["data"] for f in stored]
    if form == "plain" or not frames or places(frames):
        return {"form": "plain", "output": frames}

    def place(unit: int) -> tuple[int, int]:
        """Bytes and characters before a unit."""
        if unit == text["n_units"]:
            return size(frames), text["n_chars"]
        of = bisect_right(stored, unit, key=lambda f: f["unit"]) - 1
        data = unpack(frames[of])
        at = int(unit_starts(data, stored[of]["inside"])[unit - stored[of]["unit"]])
        return size(frames[:of]) + at, stored[of]["char"] + len(data[:at].decode())

    (a, chars_a), (b, chars_b) = place(first), place(second)
    spans = {"prefix": (0, a), "middle": (a, b), "suffix": (b, size(frames))}
    output = [frame for part in FORMS[form] for frame in (pack(MARKS[part]), *cut(frames, *spans[part]))]
    return {"form": form, "prefix_chars": chars_a, "middle_chars": chars_b - chars_a, "output": output}


def restored(output: list[bytes], form: str) -> Iterator[bytes]:
    """The frames of the text that an example was made from."""
    if form == "plain":
        return iter(output)
    at = places(output)
    ends = dict(zip(FORMS[form], [*(at[part] for part in FORMS[form][1:]), size(output)]))
    return (frame for part in ("prefix", "middle", "suffix") for frame in cut(output, at[part] + len(MARKS[part]), ends[part]))


def digest(frames: Iterable[bytes]) -> str:
    """The SHA-256 of a text, read frame by frame."""
    of = hashlib.sha256()
    for frame in frames:
        of.update(unpack(frame))
    return of.hexdigest()


def frame_texts(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(``doc_id``, ``framed``): every whole text as frames, written once, from which any number of examples can be cut.

    A null text counts as empty and has no frames.
    """
    frame = F.arrow_udf(lambda t: pa.array((framed(x.as_py() or b"") for x in t.cast(pa.binary())), _FRAMES), FRAMES)
    return saved(documents.select(F.col(doc_id).alias("doc_id"), frame(F.col(text)).alias("framed")))


def draws(doc_id: Column, seed: int, n: int) -> list[Column]:
    """``n`` (up to 8) numbers below 2**32 that depend on the seed and the id alone; a null id counts as empty."""
    of = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(of, 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(n)]


def fill_in_middle(texts: DataFrame, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20) -> DataFrame:
    """(``doc_id``, ``n_units``, ``example``) for each row of ``frame_texts``.

    Both cuts of a text are drawn uniformly over its units by ``seed`` and id.
    ``example`` has the ``form``, the characters of prefix and middle (null if
    plain) and the ``output`` as frames.  Of all texts, ``plain_percent`` stay as
    they are; of the others, ``spm_percent`` put the suffix first.
    """
    h = draws(F.col("doc_id"), seed, 4)
    units = F.col("framed.n_units")
    form = F.when(h[2] % 100 >= 100 - plain_percent, "plain").when(h[3] % 100 < spm_percent, "spm").otherwise("psm")
    make = F.arrow_udf(lambda *columns: pa.array((example(*(x.as_py() for x in row)) for row in zip(*columns)), _EXAMPLE), EXAMPLE)
    first, second = h[0] % (units + 1), h[1] % (units + 1)
    return texts.select("doc_id", units.alias("n_units"), make.asNondeterministic()(
        "framed", F.least(first, second), F.greatest(first, second), form).alias("example"))


def digests(output: Column, form: Column) -> Column:
    """``output`` and ``restored``: the SHA-256 of an example and of the text rebuilt from it."""
    kind = pa.struct([("output", pa.string()), ("restored", pa.string())])

    def read(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        pairs = zip((x.as_py() for x in outputs), forms.to_pylist())
        return pa.array(({"output": digest(x), "restored": digest(restored(x, f))} for x, f in pairs), kind)

    return F.arrow_udf(read, "struct<output: string, restored: string>").asNondeterministic()(output, form)
