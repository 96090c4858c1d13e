"""Operators that lay texts out for training: fill-in-the-middle, packing, conversation tries."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from edgewise.llm import conversation_trie, fill_middle, packing

#: Made-up texts with odd white space, marks, other scripts and one very long word.
ODD_TEXTS = [None, "", " ", "\t\n", "one", " one", "one ", "a  b c\x0bd", "holds <S> inside", "é 中文 😀\n", "x" * 3000 + " y", " " * 900 + "z"]


def _filled(key, text: str) -> tuple:
    """What the transformation gives for one text, worked out with a pattern over characters."""
    words = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest, n = hashlib.sha256(f"42:{key}".encode()).hexdigest(), len(words)
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(words[:a]), "".join(words[a:b]), "".join(words[b:])
    if h[3] % 100 < 80:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_fill_in_middle_matches_a_plain_version_and_can_be_undone(spark):
    rng = random.Random(5)
    texts = ODD_TEXTS * 6 + ["".join(rng.choices("ab é\n\t中<P>", k=rng.randint(1, 4000))) for _ in range(150)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, form string")
    out = fill_middle.fill_in_middle(docs)
    rows = out.withColumn("back", fill_middle.restored(out["output"], out["form"])).collect()
    assert len(rows) == len(texts) and {r["form"] for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        text = texts[r["doc_id"]] or ""
        assert tuple(r)[1:] == (*_filled(r["doc_id"], text), text)


def test_fill_in_middle_of_rows_without_key_and_of_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, None), (7, "a b"), (7, "a b")], "doc_id long, text string")
    rows = sorted(map(tuple, fill_middle.fill_in_middle(docs).collect()), key=str)
    assert len(rows) == 4 and rows[0] == rows[1] == (7, *_filled(7, "a b"))
    assert fill_middle.fill_in_middle(docs.where("false")).count() == 0


def test_rank_index_is_exact_with_few_segments():
    rng = np.random.default_rng(3)
    offsets = np.cumsum(np.r_[0, rng.integers(2, 12, 50_000), 10_000, rng.integers(2, 12, 50_000)])
    index = fill_middle.RankIndex(offsets)
    assert (index(np.arange(len(offsets))) == offsets).all() and index.residual.dtype == np.int8
    assert len(index.rank) < len(offsets) / 500


def test_packing_covers_every_token_without_gaps(spark):
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    rng = random.Random(6)
    letters = "aB é\n\t ́中Σς<|endoftext|>'s 12 "
    texts = ODD_TEXTS * 3 + ["".join(rng.choices(letters, k=rng.randint(1, 3000))) for _ in range(120)]
    texts += ["w " * n for n in (2046, 2047, 2048, 4095, 4096, 9000)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, sequence_id int").repartition(5)
    packed = packing.pack(packing.token_pieces(docs, path))
    rows = packed.collect()
    taken, ids = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        assert r["start"] == len(ids[r["doc_id"]]) and r["length"] == len(r["token_ids"])
        assert r["ids_crc32"] == zlib.crc32(np.array(r["token_ids"], dtype="<u4").tobytes())
        ids[r["doc_id"]] += r["token_ids"]
        taken[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        assert ids[i] == [*plain.encode(text or "", add_special_tokens=False).ids, 0]
    for spans in taken.values():
        spans.sort()
        assert [a for a, _ in spans] == [0, *np.cumsum([n for _, n in spans])[:-1]] and sum(spans[-1]) <= 2048
    whole = {r["sequence_id"]: r["token_ids"] for r in packing.sequences(packed).collect()}
    assert all(whole[r["sequence_id"]][r["offset"]:r["offset"] + r["length"]] == r["token_ids"] for r in rows)


def test_packing_keeps_rows_with_equal_or_no_keys_and_takes_no_rows(spark):
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    docs = spark.createDataFrame([(None, "a b"), (None, None), (7, "a b"), (7, "a b")], "doc_id long, text string")
    rows = packing.pack(packing.token_pieces(docs, path, with_ids=False)).collect()
    assert sorted((r["length"], r["offset"]) for r in rows) == [(1, 9), (3, 0), (3, 3), (3, 6)]
    assert packing.pack(packing.token_pieces(docs.where("false"), path)).count() == 0


def _best_fit(lengths: list[int], capacity: int) -> int:
    """Number of bins when pieces go one by one, from long to short, where they leave the least room."""
    rooms = []
    for length in sorted(lengths, reverse=True):
        fits = [r for r in rooms if r >= length]
        if fits:
            rooms.remove(min(fits))
        rooms.append((min(fits) if fits else capacity) - length)
    return len(rooms)


def test_plan_needs_no_more_sequences_than_piecewise_best_fit():
    rng = random.Random(7)
    for capacity in (7, 30, 100):
        for _ in range(60):
            lengths = rng.choices(range(1, capacity + 1), weights=[1 / x for x in range(1, capacity + 1)], k=rng.randint(0, 300))
            runs = packing.plan(np.bincount(lengths, minlength=capacity + 1), capacity).sort_values(["length", "first"])
            filled, n = Counter(), Counter(lengths)
            for length, group in runs.groupby("length"):
                ends = [*group["first"][1:], n[length]]
                for (_, _, sequence, each, _), first, end in zip(group.itertuples(index=False), group["first"], ends):
                    for i in range(end - first):
                        filled[sequence + i // each] += length
            assert sum(filled.values()) == sum(lengths) and all(v <= capacity for v in filled.values())
            assert len(filled) <= _best_fit(lengths, capacity)


def test_trie_counts_prefixes_of_invented_conversations(spark):
    # letters stand for the turns of invented conversations
    built = {3: "AB", 5: "A", 7: "ABC", 8: "ABC", 9: "", 11: "X" * 40, 12: "X" * 39 + "Y", 13: "ABD"}
    turns = [(c, d + 1, "user" if d % 2 else None, x * 3) for c, text in built.items() for d, x in enumerate(text)]
    turns = spark.createDataFrame([*turns, (None, 1, "user", "lost")], "conv_id long, position long, role string, text string")
    rows = conversation_trie.conversation_trie(turns, spark.createDataFrame([(9,), (3,), (None,)], "conv_id long")).collect()
    members = defaultdict(list)
    for c, text in built.items():
        for d in range(len(text) + 1):
            members[text[:d]].append(c)
    expected = set()
    for node, inside in members.items():
        below = [n for n in members if n.startswith(node)]
        digest = hashlib.sha256(",".join(str(c) for c in sorted(built) if built[c] == node).encode()).hexdigest()
        expected.add((min(inside), len(node), min(members[node[:-1]]) if node else None, len(inside), sum(n[:-1] == node and n != "" for n in members),
                      sum(all(m == n or not m.startswith(n) for m in members) for n in below), sum(3 * (len(members[n]) - 1) for n in below if n), digest))
    assert len(rows) == len(expected) and set(map(tuple, rows)) == expected


def test_trie_of_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_trie.conversation_trie(conversation_trie.numbered_turns(none)).count() == 0
