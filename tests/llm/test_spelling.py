"""Spelling groups: against plain edit distances between all pairs of words."""

import random
from collections import Counter

from cohortlens.llm.spelling import near_words, spelling_groups


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_near_words_are_all_pairs_one_edit_apart(spark):
    chance = random.Random(2)
    words = {"".join(chance.choice("abé") for _ in range(chance.randrange(2, 9))) for _ in range(700)}
    df = spark.createDataFrame([(w, 1) for w in words], "word string, n long")
    got = [(r["word"], r["other"]) for r in near_words(df).collect()]
    want = [(a, b) for a in words for b in words if one_edit(a, b)]
    assert sorted(got) == sorted(want)


def test_forms_and_roots(spark):
    counts = Counter({"colours": 200, "colour": 30, "colourz": 5, "colors": 40, "honour": 4, "señora": 50, "senora": 10,
                      "seÑora": 5, "abcdefg": 5, "abcdefh": 25, "abcdefi": 25})
    # Made-up texts: every word as often as its count, one text with words run together by signs, and odd rows.
    texts = [f"{w.upper() if i % 2 and w.isascii() else w}" for w, n in counts.items() for i in range(n)]
    rows = [(t, None) for t in texts] + [(None, 1), ("", 2), ("short,short-short 12 short_short", 3), ("colou", 4), ("r", 5)]
    got = {r["word"]: tuple(r)[1:] for r in spelling_groups(
        spark.createDataFrame(rows, "text string, word int").repartition(4)).collect()}
    assert got == {
        "colours": (None, "colours", 200, 3, None), "colour": ("colours", "colours", 30, 2, 200),
        "colourz": ("colours", "colours", 5, 2, 200), "colors": ("colours", "colours", 40, 1, 200),
        "señora": (None, "señora", 50, 2, None),
        "senora": ("señora", "señora", 10, 2, 50), "seÑora": ("señora", "señora", 5, 2, 50),
        "abcdefg": ("abcdefh", "abcdefh", 5, 2, 25), "abcdefh": (None, "abcdefh", 25, 2, None),
        "abcdefi": (None, "abcdefi", 25, 2, None)}


def test_a_chain_of_forms_leads_to_one_root(spark):
    chain = ["aaaaaa", "aaaaab", "aaaabb", "aaabbb", "aabbbb", "abbbbb"]
    rows = [(" ".join([w] * 2 ** i),) for i, w in enumerate(chain)]
    got = {r["word"]: r["root"] for r in spelling_groups(
        spark.createDataFrame(rows, "text string"), fewest=1, times=2).collect()}
    assert set(got) == set(chain) and set(got.values()) == {chain[-1]}


def test_no_words(spark):
    assert spelling_groups(spark.createDataFrame([(None,), ("1 2",)], "text string")).collect() == []
