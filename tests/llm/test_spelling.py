"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter

from clicktrail.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(words, shortest, least):
    counts = {w: n for w, n in Counter(words).items() if len(w) >= shortest and n >= least}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    forms = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best and counts[best] >= 2 * counts[w] else None

    def root(w):
        return root(forms[w]) if forms[w] else w

    return {(w, forms[w], root(w), n, len(near[w]), counts.get(forms[w])) for w, n in counts.items()}


def test_variants_equal_all_pairs(spark):
    # Invented words over few letters, so that repeated letters, chains and ties are common.
    pick = random.Random(5)
    words = ["".join(pick.choices("abé", k=pick.randint(1, 6))) for _ in range(250)]
    rows = [w for w in words for _ in range(pick.choice([1, 2, 3, 6, 12, 30, 70]))]
    got = spelling.group_variants(spark.createDataFrame([(w,) for w in rows], "word string"), shortest=2, least=2)
    found = [tuple(r) for r in got.collect()]
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert len(found) == len(set(found)) and set(found) == expected(rows, 2, 2)


def test_words_of_odd_texts(spark):
    # Invented texts: capitals with and without accents, digits, a long text and texts without words.
    texts = [(1, "Été COLOR2color-Ångström"), (2, None), (3, ""), (4, "12 34"), (None, "x" * 300_000)]
    docs = spark.createDataFrame([(*row, "clash") for row in texts], "doc_id long, text string, word string")
    found = [tuple(r) for r in spelling.words_in(docs).collect()]
    words = ["Été", "color", "color", "Ångström", "x" * 300_000]
    assert sorted(w for _, w in found) == sorted(words)
    assert spelling.group_variants(spelling.words_in(docs.limit(0))).isEmpty()
