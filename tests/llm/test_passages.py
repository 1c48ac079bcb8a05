"""Passages of words that occur earlier: against a plain scan of all texts."""

import random
import re

from cohortlens.llm.passages import without_earlier_passages

SCHEMA = "doc_id long, text string, n_words string, kept string"


def plain(rows, length):
    seen, out = set(), []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = [False] * len(words)
        for s in range(len(words) - length + 1):
            passage = tuple(words[s:s + length])
            if passage in seen:
                gone[s:s + length] = [True] * length
            seen.add(passage)
        out.append((doc_id, len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g)))
    return out


def found(df):
    return [(r["doc_id"], r["n_words"], sum(e - s for s, e in r["removed"]), r["kept"]) for r in df.collect()]


def made_up_texts():
    """Made-up texts from few words, with shared passages, copies, overlaps with themselves and odd white space."""
    chance = random.Random(3)
    words = ["a", "b", "É", "A", " ", "o o", "x,y", "7"]
    line = lambda n: " ".join(chance.choice(words) for _ in range(n))
    shared, long = line(9), line(40)
    texts = [f"{line(chance.randrange(12))} {shared}\t\n{line(chance.randrange(12))}" for _ in range(40)]
    texts += [None, "", " \v\f\r\n", "a " * 50, "a b " * 20, long, long, long + " end", "start " + long, shared, "one",
              line(30_000), line(5000) + long]
    order = list(range(-3, len(texts) - 3))
    chance.shuffle(order)
    return list(zip(order, texts))


def test_equals_a_plain_scan_for_any_partitioning(spark):
    rows = made_up_texts()
    for length, parts in ((6, 1), (6, 7), (20, 3)):
        df = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(parts)
        assert sorted(found(without_earlier_passages(df, length))) == sorted(plain(rows, length))


def test_repeated_rows_and_rows_without_an_id(spark):
    text = " ".join(map(str, range(30)))
    rows = [(1, text), (1, text), (None, text), (None, text + " 30"), (2, "other")]
    got = found(without_earlier_passages(spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA).repartition(3)))
    assert sorted(got, key=str) == sorted([(1, 30, 0, text), (1, 30, 30, ""), (None, 30, 30, ""),
                                           (None, 31, 30, "30"), (2, 1, 0, "other")], key=str)


def test_no_documents(spark):
    assert without_earlier_passages(spark.createDataFrame([], SCHEMA)).collect() == []
