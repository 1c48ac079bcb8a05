"""Each operator against a plain computation on small rows, odd ones among them.

All texts here are made up for the tests.
"""

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortlens.llm import (byte_bpe, embeddings, katz, language, packing, quality, repeats,
                            shingle_join, training_order)
from cohortlens.llm.word_bpe import WordTokenizer, load_word_tokenizer, vocabulary_path

WORDS = "the of and stone river Haus über niño 漢字 a.b x".split()
SCHEMA = "doc_id long, text string, score string, node string, lang string"


def some_text(rng, words):
    return " ".join(rng.choice(WORDS) + str(rng.randint(0, 60)) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    found = [some_text(rng, rng.randint(1, 120)) for _ in range(60)]
    found += [found[3], found[3], found[7] + " more", found[9].replace("the", "THE"), "\n\t ", "", None,
              "a b", "A  b", "!!! 12 " * 9, found[5] * 3, found[11][:500] + some_text(rng, 50), "é" * 900]
    return dict(enumerate(found))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "own", "own", "en" if i % 2 else None) for i, t in texts.items()]
    return spark.createDataFrame([*rows, (None, "no id", None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text):
    lowered = re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode())
    return re.findall(rb"[^\x20\x09-\x0D]+", lowered)


def classes(pairs, nodes):
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            m = min(low[a], low[b])
            changed |= low[a] != m or low[b] != m
            low[a] = low[b] = m
    return low


def test_byte_bpe_agrees_with_tiktoken_and_round_trips(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    own = byte_bpe.load_byte_bpe(path)
    theirs = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=own.ranks,
                               special_tokens={})
    got = {r["doc_id"]: r["ids"] for r in byte_bpe.encode_texts(docs, path, ["doc_id"]).collect()}
    for i, text in texts.items():
        assert got[i] == theirs.encode_ordinary(text or "")
        assert own.decode(np.array(got[i], np.int64)) == (text or "").encode()
    for row in byte_bpe.round_trip_digests(docs, path, ["doc_id"]).where("doc_id is not null").collect():
        assert row["decoded_sha256"] == hashlib.sha256((texts[row["doc_id"]] or "").encode()).hexdigest()


def test_packing_places_every_token_once(docs, texts, none):
    tokenizer = load_word_tokenizer(vocabulary_path(None))
    rows = packing.pack(docs.where("doc_id is not null"), vocabulary_path(None), length=64).collect()
    filled, length = defaultdict(list), Counter()
    for r in rows:
        filled[r["sequence_id"]].append((r["offset"], r["length"]))
        length[r["doc_id"]] += r["length"]
    for pieces in filled.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 64
    for i, text in texts.items():
        ids = tokenizer.tokenizer.encode(text or "", add_special_tokens=False).ids
        assert length[i] == len(ids) + 1
    assert packing.pack(none, vocabulary_path(None)).isEmpty()


def test_training_order_is_a_permutation_that_can_be_resumed(docs, none):
    for count in (1, 2, 5, 64, 1000):
        slots = training_order.feistel_slots(np.arange(count), count, 9)
        assert sorted(slots.tolist()) == list(range(count))
    sequences = training_order.token_sequences(docs, vocabulary_path(None), 16).cache()
    shards = training_order.in_training_order(sequences, 16, key=5, per_shard=8)
    rows = training_order.sequences_from(shards, 0, 8).collect()
    assert [r["slot"] for r in rows] == list(range(sequences.count()))
    assert Counter(bytes(r["ids"]) for r in rows) == Counter(bytes(r["ids"]) for r in sequences.collect())
    assert training_order.sequences_from(shards, 21, 8).collect() == rows[21:]
    empty = training_order.token_sequences(none, vocabulary_path(None), 16)
    assert training_order.in_training_order(empty, 16, key=5).isEmpty()


def test_shingle_components(docs, texts, none):
    sets = {}
    for i, text in texts.items():
        w = words_of(text)
        sets[i] = {tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    assert len(links) > 4
    low = classes(links, sets)
    got = shingle_join.shingle_components(docs, words=4, percent=85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {
        i: (len(s), low[i]) for i, s in sets.items()}
    assert shingle_join.shingle_components(none).isEmpty()


def test_shingle_components_over_many_small_groups(spark, monkeypatch):
    """A chain of texts, each like the next but not like those further on, split over parts, chunks and tasks."""
    for name in ("GROUP_MEMBERS", "GROUP_VISITORS", "BUCKET_VISITORS"):
        monkeypatch.setattr(shingle_join, name, 2)
    words = [f"w{i}" for i in range(150)]
    chain = {i: " ".join(words[3 * i:3 * i + 60]) for i in range(30)}
    sets = {i: {tuple(t.split()[k:k + 4]) for k in range(len(t.split()) - 3)} for i, t in chain.items()}
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    low = classes(links, sets)
    assert len(set(low.values())) < len(low)
    rows = spark.createDataFrame(list(chain.items()), "doc_id long, text string")
    got = shingle_join.shingle_components(rows, words=4, percent=85).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == low



def test_shingle_sets_are_fetched_for_wanted_documents_only(spark):
    """Two copies of one text and 400 other texts: the copies' set comes once, and hardly any other."""
    texts = [(0, "same words here again"), (1, "same words here again")] + [(i, f"text number {i} alone") for i in range(2, 402)]
    rows = spark.createDataFrame(texts, "doc_id long, text string")
    data = np.frombuffer(texts[0][1].encode(), np.uint8)
    keys = shingle_join.shingle_sets(data, np.array([0, len(data)]), 2)[0]
    node = shingle_join.set_id(keys)
    wanted = spark.createDataFrame([(node, 0), (node, 1)], "node long, doc_id long")
    found = shingle_join.wanted_sets(rows, wanted, 2, "keys").collect()
    got = {r["node"]: r for r in found}
    assert len(got) == len(found) < 20
    assert (got[node]["size"], got[node]["keys"]) == (3, keys.tobytes())


def test_repeats(docs, texts, none):
    raw = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(t[k:k + 100] for t in raw.values() for k in range(len(t) - 99))
    spans = {r["doc_id"]: np.frombuffer(r["spans"], repeats.SPAN).tolist()
             for r in repeats.repeated_spans(docs, 100).collect()}
    for i, t in raw.items():
        cut = {j for k in range(len(t) - 99) if seen[t[k:k + 100]] > 1 for j in range(k, k + 100)}
        assert cut == {j for a, b in spans.get(i, []) for j in range(a, b)}
    assert any(spans.values())
    cleaned = repeats.without_repeats(docs, 100)
    assert cleaned.columns == docs.columns and cleaned.count() == docs.count()
    assert repeats.without_repeats(none, 100).isEmpty()


def test_repeats_around_a_crowded_passage(spark, monkeypatch):
    rng = random.Random(6)
    passage = some_text(rng, 40)
    texts = [some_text(rng, 20) + passage + some_text(rng, 20) for _ in range(40)]
    texts += [texts[0][30:] + "x", texts[1][:-30], passage[20:] * 2]
    raw = [t.encode() for t in texts]
    seen = Counter(t[k:k + 100] for t in raw for k in range(len(t) - 99))
    gathered = spark.sparkContext.accumulator(0)
    compare = repeats._compare

    def counted(rows, length):
        gathered.add(len(rows))
        return compare(rows, length)

    monkeypatch.setattr(repeats, "_compare", counted)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    pieces = []
    for most in (10, 1000):
        spans = {r["doc_id"]: np.frombuffer(r["spans"], repeats.SPAN).tolist()
                 for r in repeats.repeated_spans(docs, 100, most_surroundings=most).collect()}
        for i, t in enumerate(raw):
            cut = {j for k in range(len(t) - 99) if seen[t[k:k + 100]] > 1 for j in range(k, k + 100)}
            assert cut == {j for a, b in spans.get(i, []) for j in range(a, b)}
        pieces.append(gathered.value - sum(pieces))
    assert pieces[0] < 40 <= pieces[1]


def test_near_duplicate_vectors(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(40, 16))
    rows = [*base, *(base[:10] + 0.05 * rng.normal(size=(10, 16))), base[3], base[3]]
    rows = [(i, [float(np.float32(x)) for x in v]) for i, v in enumerate(rows)]
    odd = [(100, None), (101, []), (102, [0.0] * 16), (103, [math.nan] * 16), (104, [1.0, None]), (105, [1.0])]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>")
    unit = np.array([v for _, v in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    close = (unit @ unit.T >= 0.9) & ~np.eye(len(unit), dtype=bool)
    low = classes(np.argwhere(close).tolist(), range(len(unit)))
    got = {r["vec_id"]: r for r in embeddings.near_duplicate_vectors(table).collect()}
    for i in range(len(unit)):
        assert (got[i]["n_links"], got[i]["component_id"]) == (close[i].sum(), low[i])
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i, _ in odd)
    assert embeddings.near_duplicate_vectors(table.limit(0)).isEmpty()


def test_links_of_a_class_larger_than_the_window(spark):
    rng = np.random.default_rng(5)
    center = rng.normal(size=32)
    rows = np.concatenate([center + 0.32 * rng.normal(size=(900, 32)), rng.normal(size=(300, 32))])
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    assert 100 < links[:900].mean() < 890
    low = classes(np.argwhere(unit @ unit.T >= 0.9).tolist(), range(len(unit)))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    got = embeddings.near_duplicate_vectors(table, window=32, block_values=8000).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in got} == {
        i: (links[i], low[i]) for i in range(len(unit))}


def test_lone_pairs_are_found_in_a_table_much_larger_than_the_window(spark):
    rng = np.random.default_rng(6)
    rows = rng.normal(size=(16000, 48))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    away = rows[8000:] - (rows[8000:] * rows[:8000]).sum(axis=1, keepdims=True) * rows[:8000]
    away /= np.linalg.norm(away, axis=1, keepdims=True)
    rows[8000:] = 0.91 * rows[:8000] + math.sqrt(1 - 0.91 ** 2) * away
    frame = list(enumerate(rows.tolist()))
    table = spark.createDataFrame(frame, "vec_id long, embedding array<double>")
    found = embeddings.near_duplicate_vectors(table, window=4).where("n_links = 1 and component_id < 8000").count()
    assert found >= 0.97 * 16000


def test_katz_scores(docs, texts, none):
    marked = docs.selectExpr("doc_id", "text", "doc_id % 5 != 0 as train")
    tokens = {i: [*words_of(t), None] for i, t in texts.items()}
    words, pairs, starts = Counter(), Counter(), 0
    for i, w in tokens.items():
        if i % 5:
            words.update(w)
            pairs.update(zip([0, *w[:-1]], w))
            starts += 1
    factors = [katz.discounts(np.bincount([c for c in table.values() if c <= 6], minlength=7))
               for table in (words, pairs)]
    lessened = lambda count, factor: count * (factor[count] if count <= 5 else 1.0)
    total = sum(words.values())
    left = 1 + sum(c - lessened(c, factors[0]) for c in words.values())
    single = lambda w: (lessened(words[w], factors[0]) if words[w] else left) / (total + 1)
    assert sum(map(single, words)) + left / (total + 1) == pytest.approx(1)

    def probability(context, word):
        count = starts if context == 0 else words[context]
        if pairs[context, word]:
            return lessened(pairs[context, word], factors[1]) / (count + 1)
        after = [(w, c) for (h, w), c in pairs.items() if h == context]
        free = 1 + sum(c - lessened(c, factors[1]) for _, c in after)
        return free / (count + 1) / (1 - sum(single(w) for w, _ in after)) * single(word)

    for row in katz.katz_scores(marked).collect():
        w = tokens[row["doc_id"]]
        assert row["score"] == pytest.approx(sum(math.log10(probability(h, x)) for h, x in zip([0, *w[:-1]], w)))
        assert row["n_tokens"] == len(w) and row["train_tokens"] == total
    assert katz.katz_scores(none.selectExpr("doc_id", "text", "true as train")).isEmpty()


def test_language_of_held_out_texts(spark, none):
    rng = random.Random(1)
    sounds = {"aa": "tion ing the of sh", "bb": "keit ung sch der zu", "cc": "eaux ère oui le qu"}
    rows = [(i, " ".join("".join(rng.choices(sounds[k].split(), k=2)) for _ in range(30)), k)
            for i, k in enumerate(sorted(sounds) * 80)]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 !?", None)], "doc_id long, text string, lang string")
    network = language.fit_language_network(docs.where("doc_id < 180"))
    got = {r["doc_id"]: r["lang_pred"] for r in language.predict_language(docs, network, ["doc_id"]).collect()}
    held = [got[i] == k for i, _, k in rows if i >= 180]
    assert sum(held) >= 0.95 * len(held) and got[900] == got[901] == language.UNDETERMINED
    untaught = language.predict_language(docs, language.fit_language_network(none), ["doc_id"])
    assert untaught.where("lang_pred != 'und'").isEmpty()


def test_quality_of_held_out_texts(spark, none):
    rng = random.Random(1)
    rows = [(i, some_text(rng, 40) + (" ### $$$ %%%" if i % 3 == 0 else ""), int(i % 3 > 0)) for i in range(300)]
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "", 1)], "doc_id long, text string, quality int")
    model = quality.fit_quality_model(docs.where("doc_id < 200"))
    got = {r["doc_id"]: r for r in quality.predict_quality(docs, model, ["doc_id"]).collect()}
    held = [got[i]["predicted"] == q for i, _, q in rows if i >= 200]
    assert sum(held) >= 0.95 * len(held) and all(0 <= r["score"] <= 1 for r in got.values())
    untaught = quality.fit_quality_model(none.selectExpr("text", "cast(null as int) quality"))
    assert quality.predict_quality(docs, untaught, ["doc_id"]).first()["score"] == pytest.approx(0.5)


def test_copies_do_not_fill_the_quality_sample(spark):
    rng = random.Random(3)
    rows = [(some_text(rng, 40) + (" ### $$$ %%%" if i % 2 == 0 else ""), i % 2) for i in range(200)]
    table = spark.createDataFrame(rows, "text string, quality int")
    first = table.orderBy(F.xxhash64("text")).limit(1)
    model = quality.fit_quality_model(table.union(first.crossJoin(spark.range(150)).drop("id")), max_texts=150)
    got = quality.predict_quality(table, model, ["quality"]).where("predicted = quality").count()
    assert got >= 0.95 * len(rows)


def test_word_tokenizer_equals_the_library_on_odd_texts():
    path = vocabulary_path(None)
    plain = Tokenizer.from_file(path)
    # Texts made up for the test: names of special tokens, control characters, unusual spaces and capitals.
    texts = ["", " ", "a<|endoftext|>b", "A <|ENDOFTEXT|> b", "<|startoftext|>É", "x\x01y \x01 z", "İ́ ß　Σ",
             "it's\r\n'S 12\x85​", "\x00 \x02"]
    for text, ids in zip(texts, WordTokenizer(path).encode_all(texts), strict=True):
        assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids


def test_remembered_words_go_with_their_task():
    """The next task in the same process finds the vocabulary read, but no words of the task before."""
    first = load_word_tokenizer(vocabulary_path(None))
    first.encode_all(["some words to remember"])
    second = load_word_tokenizer(vocabulary_path(None))
    assert first.known and not second.known
    assert second.tokenizer is first.tokenizer


def test_new_words_are_merged_once_whatever_their_case_and_marks(monkeypatch):
    tokenizer, merged = WordTokenizer(vocabulary_path(None)), []
    merge = tokenizer.vocabulary.merged
    monkeypatch.setattr(tokenizer.vocabulary, "merged", lambda parts: merged.append(set(parts)) or merge(parts))
    texts = ["Zorvalt zorvalt, ZORVALT!! it's", "Çédzorv çédzorv. Zorvalt жук7"]
    for text, ids in zip(texts, tokenizer.encode_all(texts), strict=True):
        assert ids.tolist() == tokenizer.tokenizer.encode(text, add_special_tokens=False).ids
    assert merged == [{"zorvalt", ",", "!!", "it", "'s", "çédzorv", ".", "жук", "7"}]


def test_parts_of_words_are_remembered_beside_other_marks(monkeypatch):
    tokenizer, merged = WordTokenizer(vocabulary_path(None)), []
    tokenizer.encode_all(["Zorvalt, quemly's 7"])
    merge = tokenizer.vocabulary.merged
    monkeypatch.setattr(tokenizer.vocabulary, "merged", lambda parts: merged.extend(parts) or merge(parts))
    text = "ZORVALT's, quemly7zorvalt! 77"
    assert tokenizer.encode_all([text])[0].tolist() == tokenizer.tokenizer.encode(text, add_special_tokens=False).ids
    assert merged == ["!"]


def test_word_tokenizer_equals_the_library_on_short_forms_and_mixed_words():
    rng = random.Random(8)
    tokenizer = WordTokenizer(vocabulary_path(None))
    texts = ["".join(rng.choice("''''stmdrevlLE b12,é\n\t漢Ж²") for _ in range(rng.randint(0, 40))) for _ in range(2000)]
    for text, ids in zip(texts, tokenizer.encode_all(texts), strict=True):
        assert ids.tolist() == tokenizer.tokenizer.encode(text, add_special_tokens=False).ids


def test_word_tokenizer_equals_the_library_on_every_plain_character():
    tokenizer = WordTokenizer(vocabulary_path(None))
    texts = [f"{c} a{c}b {c}{c} '{c} B{c}s 1{c} {c}." for c in map(chr, range(1, 0x530))]
    for text, ids in zip(texts, tokenizer.encode_all(texts), strict=True):
        assert ids.tolist() == tokenizer.tokenizer.encode(text, add_special_tokens=False).ids
