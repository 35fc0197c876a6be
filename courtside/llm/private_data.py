"""Finding personal data with patterns and a semi-Markov conditional random field.

Fixed patterns find well-formed e-mail addresses, IP addresses, card and phone
numbers.  The random field looks at stretches of neighbouring groups of digits, and
at what surrounds an at sign, and splits each into segments.  A segment is scored as
a whole (how many digits and groups, which separators, a valid checksum) and by the
kind before it, so boundaries and kinds are chosen together by dynamic programming.
It is trained on what the patterns find, on the same phone numbers spelt otherwise
and on dates and plain numbers, and so also finds spellings that the patterns miss.
"""

from __future__ import annotations

import bisect
import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
MOST_DIGITS = 19  # of a card number, the longest of all
LEAST_CHARS = 5  # of a@b.c, the shortest of all
BLOCK = 1000
SPANS = "array<struct<kind: string, start: bigint, end: bigint, by_pattern: boolean>>"
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_pattern", pa.bool_())]))

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
HINT = re.compile(r"[0-9@]")
NOT_DIGIT = re.compile(r"[^0-9]+")
DIGITS = re.compile(r"[0-9]+")
BETWEEN = re.compile(r"[ ).\-/]{1,3}")  # what can stand between groups of one number
AROUND = frozenset(",;:=\"'<>()[]{}|\\")
AT_END = frozenset(".!?#$%&*")


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(2 * d - 9 * (d > 4) for d in map(int, digits[-2::-2]))
    return total % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of EMAIL; only places around an at sign are tried."""
    free = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        found = EMAIL.match(text, start) if start < at else None
        free = found.end() if found else at + 1
        if found:
            yield start, free
        at = text.find("@", free)


def by_pattern(text: str) -> list[tuple[str, int, int]]:
    found = [("email", a, b) for a, b in emails(text)]
    if HINT.search(text):
        found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m.group().split("."))]
        for m in CARD.finditer(text):
            if m.end() - m.start() >= 13 and 13 <= len(digits := NOT_DIGIT.sub("", m.group())) <= 19 and luhn(digits):
                found.append(("card", *m.span()))
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(NOT_DIGIT.sub("", m.group())) <= 15]
    return found


def digit_groups(text: str) -> Iterator[tuple[int, int]]:
    """Runs of digits that touch no letter, with an opening parenthesis or plus sign before them."""
    last = 0
    for m in DIGITS.finditer(text):
        start, end = m.span()
        outside = text[max(start - 1, 0) : start] + text[end : end + 1]
        if not any(c.isalnum() or c == "_" for c in outside):
            for mark in "(+":
                if start > last and text[start - 1] == mark:
                    start -= 1
            yield start, end
            last = end


def addresses(text: str) -> Iterator[tuple[int, int]]:
    """What stands around each at sign, up to a space, bracket or quote."""
    free, at = 0, text.find("@")
    while at >= 0:
        start, end = at, at + 1
        while start > free and not (text[start - 1].isspace() or text[start - 1] in AROUND):
            start -= 1
        while end < len(text) and not (text[end].isspace() or text[end] in AROUND):
            end += 1
        free, at = end, text.find("@", end)
        while text[end - 1] in AT_END:
            end -= 1
        yield start, end


def stretches(text: str) -> Iterator[list[tuple[int, int]]]:
    """What may be personal data: the (start, end) of neighbouring digit groups, or of what is around an at sign."""
    mails = list(addresses(text))
    yield from ([m] for m in mails)
    groups: list[tuple[int, int]] = []
    k = 0
    for start, end in digit_groups(text):
        while k < len(mails) and mails[k][1] <= start:
            k += 1
        if k < len(mails) and mails[k][0] < end:
            continue
        if groups and not BETWEEN.fullmatch(text, groups[-1][1], start):
            yield groups
            groups = []
        groups.append((start, end))
    if groups:
        yield groups


def span_features(span: str, digits: str, groups: int) -> list[float]:
    """What a segment with these digits in so many groups is as a whole."""
    mail, n = "@" in span, len(digits)
    dotted = not mail and groups == 4 and span.count(".") == 3 and len(span) == n + 3
    return [
        1, mail, mail and EMAIL.fullmatch(span) is not None, mail and "." in span[span.find("@") :], dotted,
        dotted and all(len(p) < 4 and int(p) < 256 for p in span.split(".")), not mail and 13 <= n <= 19, not mail and 13 <= n <= 19 and luhn(digits),
        not mail and 9 <= n <= 15, span[:1] == "+", span[:2] == "00", "(" in span and ")" in span, groups >= 3, groups == 1, n < 2 * groups, "/" in span]


N_FEATURES = len(span_features("0", "0", 1))
NOTHING = [1.0] + [0.0] * (N_FEATURES - 1)
N_KINDS = len(KINDS) + 1  # the last is none


def possible(mail: bool, groups: int, digits: int) -> tuple[bool, ...]:
    """Whether each kind can have so many groups and digits at all."""
    return mail, not mail and groups == 4 and digits <= 12, not mail and 13 <= digits <= MOST_DIGITS, not mail and 9 <= digits <= 15


class Segments:
    """The segments of a stretch: groups ``i`` to ``j`` with their features and the kinds that each can have.

    Only single groups can be none, so that several numbers that are none aren't one segment.
    """

    def __init__(self, text: str, groups: list[tuple[int, int]]):
        self.n, self.at, features, kinds = len(groups), [], [], []
        digits_of = [text[a:b].lstrip("+(") for a, b in groups]
        mail = "@" in text[slice(*groups[0])]
        for i, (start, _) in enumerate(groups):
            digits = ""
            for j in range(i, len(groups)):
                digits += digits_of[j]
                can = possible(mail, j - i + 1, len(digits))
                if j == i or any(can):
                    self.at.append((i, j + 1))
                    features.append(span_features(text[start : groups[j][1]], digits, j - i + 1) if any(can) else NOTHING)
                    kinds.append([0.0 if c else -np.inf for c in (*can, j == i)])
                if len(digits) >= MOST_DIGITS:
                    break
        self.features, self.kinds = np.array(features, np.float64), np.array(kinds)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return self.features @ weights[:, :N_FEATURES].T + self.kinds


def decode(segments: Segments, weights: np.ndarray) -> list[tuple[int, int, int]]:
    """The best split of a stretch into (from, to, kind)."""
    follows, kinds, scores = weights[:, N_FEATURES:], np.arange(N_KINDS), segments.scores(weights)
    best = np.full((segments.n + 1, N_KINDS), -np.inf)
    before, begin = np.zeros((segments.n + 1, N_KINDS), np.int64), np.zeros((segments.n + 1, N_KINDS), np.int64)
    first, ends = np.array(segments.at).T
    bounds = np.searchsorted(first, np.arange(segments.n + 1)).tolist()
    for i in range(segments.n):
        of, entry = slice(bounds[i], bounds[i + 1]), 0.0
        if i:
            ways = best[i] + follows
            before[i] = ways.argmax(1)
            entry = ways[kinds, before[i]]
        score, j = scores[of] + entry, ends[of]
        better = score > best[j]
        best[j], begin[j] = np.where(better, score, best[j]), np.where(better, i, begin[j])
    out, j, kind = [], segments.n, int(best[segments.n].argmax())
    while j:
        i = int(begin[j][kind])
        out.append((i, j, kind))
        j, kind = i, int(before[i][kind])
    return out[::-1]


def gradient(segments: Segments, gold: list[tuple[int, int, int]], weights: np.ndarray) -> np.ndarray:
    """How the likelihood of the split ``gold`` falls with each weight, from forward and backward sums."""
    follows, scores, n = weights[:, N_FEATURES:], segments.scores(weights), segments.n
    ends, entry = np.full((n + 1, N_KINDS), -np.inf), np.zeros((n + 1, N_KINDS))
    starts, leave = np.full((n + 1, N_KINDS), -np.inf), np.zeros((n + 1, N_KINDS))
    for s, (i, j) in enumerate(segments.at):
        if i and segments.at[s - 1][0] < i:
            entry[i] = np.logaddexp.reduce(ends[i] + follows, axis=1)
        ends[j] = np.logaddexp(ends[j], entry[i] + scores[s])
    for s in range(len(segments.at) - 1, -1, -1):
        i, j = segments.at[s]
        starts[i] = np.logaddexp(starts[i], scores[s] + leave[j])
        if i and segments.at[s - 1][0] < i:
            leave[i] = np.logaddexp.reduce(starts[i][:, None] + follows, axis=0)
    total = np.logaddexp.reduce(ends[n])
    first, last = np.array(segments.at).T
    share, wanted = np.exp(entry[first] + scores + leave[last] - total), {(i, j): kind for i, j, kind in gold}
    for s, key in enumerate(segments.at):
        if key in wanted:
            share[s, wanted[key]] -= 1
    step = np.zeros_like(weights)
    step[:, :N_FEATURES] = share.T @ segments.features
    for i in range(1, n):
        step[:, N_FEATURES:] += np.exp(ends[i] + follows + starts[i][:, None] - total)
    for (_, _, kind), (_, _, next_kind) in zip(gold, gold[1:]):
        step[next_kind, N_FEATURES + kind] -= 1
    return step


def learn(examples: list[tuple[Segments, list[tuple[int, int, int]]]], passes: int = 20, rate: float = 0.2) -> np.ndarray:
    """Weights of features by kind, then of each kind after each other, that raise the likelihood of the given splits."""
    weights = np.zeros((N_KINDS, N_FEATURES + N_KINDS))
    for turn in range(passes):
        for segments, gold in examples:
            weights -= rate / (1 + turn / 3) * gradient(segments, gold, weights)
    return weights


def labelled(text: str) -> Iterator[tuple[Segments, list[tuple[int, int, int]]]]:
    """Stretches with the split that the patterns give."""
    known = {a: (b, KINDS.index(kind)) for kind, a, b in by_pattern(text)}
    for groups in stretches(text):
        gold, i, ends = [], 0, {end: j + 1 for j, (_, end) in enumerate(groups)}
        while i < len(groups):
            end, kind = known.get(groups[i][0], (None, 0))
            gold.append((i, ends[end], kind) if end in ends else (i, i + 1, N_KINDS - 1))
            i = gold[-1][1]
        yield Segments(text, groups), gold


def respelt(number: str, draw: random.Random) -> Iterator[tuple[Segments, list[tuple[int, int, int]]]]:
    """A phone number without its plus sign, and with 00 for it and its digits undivided or in groups of other lengths."""
    digits, mark, parts = "00" + NOT_DIGIT.sub("", number), draw.choice(" .-"), []
    while digits:
        size = draw.randint(1, 4) if parts else draw.randint(3, 5)
        parts, digits = [*parts, digits[:size]], digits[size:]
    for spelling in (number[1:], "".join(parts), mark.join(parts)):
        for other in ("", f"{draw.randint(1, 99)} "):  # alone, and after a number that is none
            groups = next(stretches(other + spelling))
            alone = [(0, 1, N_KINDS - 1)] if other else []
            yield Segments(other + spelling, groups), [*alone, (len(alone), len(groups), KINDS.index("phone"))]


def ordinary(draw: random.Random) -> tuple[Segments, list[tuple[int, int, int]]]:
    """Numbers that are no personal data: a list of small numbers, two dates, or a large number in groups of three."""
    some = lambda low, high, n: [str(draw.randint(low, high)) for _ in range(n)]
    date = lambda: draw.choice(".-/").join(some(1950, 2049, 1) + [x.zfill(2) for x in some(1, 12, 2)])
    text = draw.choice([" ".join(some(1, draw.choice([9, 99]), draw.randint(5, 20))), f"{date()} {date()}", ".".join(some(100, 999, draw.randint(3, 5)))])
    groups = next(stretches(text))
    return Segments(text, groups), [(i, i + 1, N_KINDS - 1) for i in range(len(groups))]


def segmented(text: str, groups: list[tuple[int, int]], weights: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """The best split of a stretch into (start, end, kind).

    A long stretch is split ``BLOCK`` groups at a time, so that memory stays small; where a block ends, its last
    segments, which what follows could change, are looked at again with the next.
    """
    at = 0
    while at < len(groups):
        block = groups[at : at + BLOCK]
        settled = len(block) if at + BLOCK >= len(groups) else BLOCK - 2 * MOST_DIGITS
        for i, j, kind in decode(Segments(text, block), weights):
            if i < settled:
                yield block[i][0], block[j - 1][1], kind
                done = j
        at += done


def find(text: str, weights: np.ndarray) -> list[dict]:
    """Spans by kind and start: all pattern matches, and segments of the random field that overlap none."""
    known = by_pattern(text)
    found = [(KINDS.index(kind), a, b, True) for kind, a, b in known]
    starts, reach = sorted((a, b) for _, a, b in known), [0]
    for _, b in starts:
        reach.append(max(reach[-1], b))
    for groups in stretches(text):
        if groups[-1][1] - groups[0][0] < LEAST_CHARS:
            continue
        for a, b, kind in segmented(text, groups, weights):
            if kind < len(KINDS) and reach[bisect.bisect_left(starts, (b, 0))] <= a:
                found.append((kind, a, b, False))
    return [{"kind": KINDS[kind], "start": a, "end": b, "by_pattern": p} for kind, a, b, p in sorted(found)]


def train(documents: DataFrame, text: str = "text", examples: int = 3000, most_groups: int = 20) -> np.ndarray:
    """Weights learnt on the driver from at most ``examples`` stretches of the corpus, drawn by a hash among those of up
    to ``most_groups`` groups of digits and 320 characters."""
    cut = F.arrow_udf(lambda t: pa.array([[t[w[0][0] : w[-1][1]] for w in stretches(t) if len(w) <= most_groups and LEAST_CHARS <= w[-1][1] - w[0][0] <= 320]
                                          if t else [] for t in t.to_pylist()], pa.list_(pa.string())), "array<string>")
    drawn = documents.select(F.explode(cut(F.col(text))).alias("stretch")).distinct().orderBy(F.xxhash64("stretch"), "stretch").limit(examples)
    known, draw = [row.stretch for row in drawn.collect()], random.Random(1)
    found = [x for stretch in known for x in labelled(stretch)]
    found += [x for stretch in known if PHONE.fullmatch(stretch) and by_pattern(stretch) for x in respelt(stretch, draw)]
    if found:
        found += [ordinary(draw) for _ in range(len(found) // 4 + 1)]
        draw.shuffle(found)
        return learn(found)
    weights = np.zeros((N_KINDS, N_FEATURES + N_KINDS))
    weights[-1, 0] = 1  # everything is none
    return weights


def private_spans(documents: DataFrame, text: str = "text", **options) -> DataFrame:
    """Every document as ``row`` (a struct of its columns) with the ``spans`` of personal data in its whole text.

    A span has ``kind``, ``start`` and ``end`` in characters, and whether a
    pattern found it.  A null or empty text has no spans; without any example to
    learn from, only the patterns find spans.  Options as for ``train``.
    """
    sent = documents.sparkSession.sparkContext.broadcast(train(documents, text, **options))
    look = F.arrow_udf(lambda t: pa.array([find(x, sent.value) if x else [] for x in t.to_pylist()], _SPANS), SPANS).asNondeterministic()
    return documents.select(F.struct("*").alias("row"), look(F.col(text)).alias("spans"))
