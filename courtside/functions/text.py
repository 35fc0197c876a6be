"""Text comparison that ignores case and accents.

Equality of emails, court numbers and payment methods uses Spark's
``UNICODE_CI_AI_RTRIM`` collation (case, accents and trailing spaces ignored).
Free-text search needs ``LIKE`` wildcards, which collated strings reject, so it
compares folded text instead: lower case without accents, whether a letter
carries them itself or is followed by combining marks.
"""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

EQUALITY_COLLATION = "UNICODE_CI_AI_RTRIM"


def _accent_map() -> tuple[str, str]:
    """Latin letters with diacritics and their base letters, derived by decomposition."""
    src, dst = [], []
    for cp in (*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)):
        ch = chr(cp)
        base = unicodedata.normalize("NFD", ch)
        if len(base) > 1 and base[0].isascii() and base[0].isalpha() and all(
            unicodedata.combining(x) for x in base[1:]
        ):
            src.append(ch)
            dst.append(base[0].lower())
    return "".join(src), "".join(dst)


ACCENTED, UNACCENTED = _accent_map()
_PY_MAP = str.maketrans(ACCENTED, UNACCENTED)
#: Combining diacritical marks.
MARKS = "[\u0300-\u036f]+"


def collated(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.collate(c, EQUALITY_COLLATION)


def fold(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.translate(F.regexp_replace(F.lower(c), MARKS, ""), ACCENTED, UNACCENTED)


def fold_text(s: str) -> str:
    return re.sub(MARKS, "", s.lower()).translate(_PY_MAP)


def term_matches(term: str | None, *columns) -> Column | None:
    """Whether ``term`` occurs in any of ``columns``, ignoring case and accents.

    ``%`` in the term matches any run of characters and ``_`` any one character.
    Returns None for a null or empty term, meaning "no filter".
    """
    if term is None or term == "":
        return None
    pattern = "%" + fold_text(term).replace("\\", "\\\\") + "%"
    cond = None
    for c in columns:
        m = fold(c).like(pattern)
        cond = m if cond is None else (cond | m)
    return F.coalesce(cond, F.lit(False))
