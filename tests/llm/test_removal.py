"""Operators that take out repeated text, against brute force on small rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from edgewise.llm import exact_copies, repeated_bytes, repeated_lines, repeated_runs, sharing, similar_sets

LETTERS = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
ODD = [None, "", " ", "a", "A", "b c", "B  C\n", "x\n\n\n\ny", "\n\n\n", "é" * 500, "ab" * 900, "word " * 60]


def words(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode())


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(200)]
    passages = [" ".join(rng.choices(vocabulary, k=rng.choice([6, 13, 14, 40, 150, 400]))) for _ in range(12)]
    texts = list(ODD)
    for _ in range(150):
        parts = [rng.choice(passages) if rng.random() < 0.6 else " ".join(rng.choices(vocabulary, k=rng.randint(0, 60))) for _ in range(rng.randint(1, 4))]
        text = rng.choice([" ", "\n"]).join(parts).split(" ")
        for _ in range(rng.choice([0, 0, 1, 2])):
            text[rng.randrange(len(text))] = rng.choice(vocabulary)
        texts.append(" ".join(text))
    texts += texts[-5:]
    rng.shuffle(texts)
    return [(7 * i, t) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string").withColumns({c: F.lit("x") for c in ("slice", "key", "hashes", "n")}).repartition(4)


@pytest.fixture(autouse=True)
def small_slices(monkeypatch):
    cut = sharing.in_slices
    monkeypatch.setattr(sharing, "in_slices", lambda *a: cut(*a, slice_bytes=20_000))


def test_word_runs(docs, rows, size=13):
    first, expected = {}, {}
    for key, text in rows:
        for i in range(len(words(text)) - size + 1):
            first.setdefault(tuple(words(text)[i:i + size]), key)
    for key, text in rows:
        own, gone = words(text), set()
        for i in range(len(own) - size + 1):
            if first[tuple(own[i:i + size])] < key:
                gone |= set(range(i, i + size))
        expected[key] = b" ".join(w for i, w in enumerate(own) if i not in gone).decode(), len(own), len(gone)
    got = repeated_runs.drop_repeated_runs(docs, size).collect()
    assert {r["doc_id"]: (r["kept"], r["n_words"], r["n_removed"]) for r in got} == expected


@pytest.mark.parametrize("keep_first", [True, False])
def test_byte_strings(docs, rows, keep_first, size=400):
    places = defaultdict(list)
    for key, text in rows:
        raw = (text or "").encode()
        for i in range(len(raw) - size + 1):
            places[raw[i:i + size]].append((key, i))
    expected = {}
    for key, text in rows:
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - size + 1):
            same = places[raw[i:i + size]]
            if same[0] != (key, i) if keep_first else len(same) > 1:
                gone[i:i + size] = b"\1" * size
        expected[key] = bytes(b for b, g in zip(raw, gone) if not g), sum(gone), len(re.findall(b"\1+", gone))
    got = repeated_bytes.drop_repeated_bytes(docs, size, keep_first).collect()
    assert {r["doc_id"]: (bytes(r["kept"]), r["n_removed"], r["n_spans"]) for r in got} == expected


@pytest.mark.parametrize("percent, width", [(90, 3), (80, 5)])
def test_similar_sets(docs, rows, percent, width):
    sets = {}
    for key, text in rows:
        w = words((text or "").encode().translate(LETTERS).decode())
        sets[key] = {tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()
    label = {key: key for key in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in range(len(sets)):
        before = dict(label)
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
        if label == before:
            break
    got = similar_sets.similar_sets(docs, percent, width).collect()
    assert links and {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {k: (len(s), label[k]) for k, s in sets.items()}


def test_exact_copies(docs, rows):
    groups = defaultdict(list)
    for key, text in rows:
        groups[(text or "").encode().translate(LETTERS)].append(key)
    expected = {k: (max(keys), len(keys), k == max(keys), hashlib.sha256(t).hexdigest()) for t, keys in groups.items() for k in keys}
    assert {r[0]: tuple(r)[1:] for r in exact_copies.exact_copies(docs).collect()} == expected


@pytest.mark.parametrize("least", [2, 3])
def test_line_runs(docs, rows, least):
    texts = {key: text.split("\n") for key, text in rows if text is not None}
    first = {}
    for key, own in texts.items():
        for i in range(len(own) - least + 1):
            first.setdefault(tuple(own[i:i + least]), (key, i))
    expected = {key: None for key, _ in rows}
    for key, own in texts.items():
        gone = {j for i in range(len(own) - least + 1) if first[tuple(own[i:i + least])] != (key, i) for j in range(i, i + least)}
        expected[key] = "\n".join(x for i, x in enumerate(own) if i not in gone)
    got = repeated_lines.drop_repeated_lines(docs, least)
    assert got.columns == [*docs.columns, "n_lines_removed"]
    assert {r["doc_id"]: r["text"] for r in got.collect()} == expected


@pytest.mark.parametrize("least", [1, 10, 25])
def test_line_runs_by_words(spark, least):
    rng = random.Random(6)
    pool = [" ".join(rng.choices("abcdefgh", k=k)) for k in (1, 2, 3, 4, 4, 5, 6, 9, 12, 60)]
    rows = [(key, "\n".join(rng.choice([*pool, "", " ", f"own {key} {i}"]) for i in range(rng.randint(1, 9)))) for key in range(120)]
    first, expected = {}, {}

    def runs(text):
        """Lines with a word, and every run of them that has enough words."""
        own = [(i, x) for i, x in enumerate(text.split("\n")) if x.split()]
        return own, [(a, b) for a in range(len(own)) for b in range(a + 1, len(own) + 1) if sum(len(x.split()) for _, x in own[a:b]) >= least]

    for key, text in rows:
        own, found = runs(text)
        for a, b in found:
            first.setdefault(tuple(x for _, x in own[a:b]), (key, a))
    for key, text in rows:
        (own, found), lines = runs(text), text.split("\n")
        ends = [i for i, _ in own[1:]] + [len(lines)]
        gone = {j for a, b in found if first[tuple(x for _, x in own[a:b])] != (key, a) for j in range(own[a][0], ends[b - 1])}
        expected[key] = "\n".join(x for i, x in enumerate(lines) if i not in gone)
    got = repeated_lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), min_words=least)
    assert {r["doc_id"]: r["text"] for r in got.collect()} == expected


def test_no_documents(docs):
    none = docs.where("false")
    for out in (repeated_runs.drop_repeated_runs(none), repeated_bytes.drop_repeated_bytes(none), similar_sets.similar_sets(none),
                exact_copies.exact_copies(none), repeated_lines.drop_repeated_lines(none)):
        assert Counter(out.collect()) == Counter()


def test_long_words_of_two_letters_are_not_taken_for_each_other(spark):
    # invented words whose polynomials are equal modulo any power of two that fits in 64 bits
    word = "".join("ab"[bin(i).count("1") % 2] for i in range(1024))
    other = word.translate(str.maketrans("ab", "ba"))
    texts = [" ".join([w, *(f"w{i}" for i in range(1, 13))]) for w in (word, other)]
    two = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["component_id"] for r in similar_sets.similar_sets(two).collect()} == {0, 1}
    assert {r["n_removed"] for r in repeated_runs.drop_repeated_runs(two).collect()} == {0}
