"""Spelling variants against a comparison of all words with each other."""

import random

from courtside.llm.spelling import spelling_variants


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same + 1 :] == b[same + 1 :] if len(a) == len(b) else len(b) - len(a) == 1 and a[same:] == b[same + 1 :])


def brute_force(uses, ratio=10):
    out, forms = {}, {}
    for word, n in uses.items():
        near = [(-m, other) for other, m in uses.items() if one_edit_apart(word, other)]
        best = min(near, default=(0, None))
        if near and -best[0] >= ratio * n:
            forms[word] = best[1]
        out[word] = (n, len(near), -best[0] if word in forms else None)
    def root(word):
        return root(forms[word]) if word in forms else word
    return {(word, forms.get(word), root(word), *found) for word, found in out.items()}


def test_spelling_variants(spark):
    draw = random.Random(4)
    uses = {"".join(draw.choices("aabß", k=draw.randint(3, 6))): draw.choice([2, 3, 20, 21, 200, 2001]) for _ in range(250)}
    uses |= {"aaaaaaaa": 2, "aaaaaaa": 20, "\U0001F642aaa": 2, "zzzzzz": 2}
    words = spark.createDataFrame([(w, 1) for w, n in uses.items() for _ in range(n)] + [("onceonly", 1), (None, 1), (None, 1), ("", 1), ("ab", 1), ("ab", 1)],
                                  "word string, n int")
    got = spelling_variants(words, least_chars=3).select("word", "form", "root", "n", "n_near", "form_n").collect()
    assert len(got) == len(uses) and {tuple(r) for r in got} == brute_force(uses)
    assert spelling_variants(words.limit(0)).count() == 0
