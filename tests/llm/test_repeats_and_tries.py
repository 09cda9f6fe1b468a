"""Collocations, conversation tries and repeated passages against brute force, on small made-up texts."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from claimforge.llm import collocations, passages, prefix_trie

A_TO_Z = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORDS = [a + b for a in "abcdeéß" for b in ("n", "st", "lo", "")]


def text_rows(spark, seed=4):
    """Texts that share passages, with NULLs, blanks, exact copies, one repeated character, and columns that get in the way."""
    pick = random.Random(seed)
    prose = lambda n: "".join(pick.choice(WORDS[: pick.randint(3, 28)]) + pick.choice([" ", " ", " ", "  ", "\t", ", ", ".\n"]) for _ in range(n))
    shared = [prose(40) for _ in range(6)]
    texts = [prose(pick.randint(0, 60)) + pick.choice(shared) + prose(20) + pick.choice(shared)[: pick.randint(10, 90)] for _ in range(60)]
    texts += [texts[0], texts[1].upper(), None, "", " ", "é" * 200, "é" * 180, "x" * 51, "x" * 50, "One two. One two! ONE\ttwo", shared[0] * 30]
    rows = [(i, t, ("en", "fr", None)[i % 3], i, -i) for i, t in enumerate(texts)]
    pick.shuffle(rows)
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n int, code int").repartition(5)


def best_phrases(rows, top, min_count):
    counts = defaultdict(Counter)
    for r in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", (r.text or "").translate(A_TO_Z)):
            words = re.findall(r"[^ \t]+", piece)
            for size in range(1, 5):
                counts[r.lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = set()
    for lang, f in counts.items():
        long = {p: n for p, n in f.items() if len(p) > 1 and n >= min_count}
        parts = {p[a:b] for p, n in long.items() for a in range(len(p)) for b in range(a + 2, len(p) + 1) if b - a < len(p) and 100 * n >= 80 * f[p[a:b]]}
        scored = []
        for p in long.keys() - parts:
            score, k = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        n = sum(c for p, c in f.items() if len(p) == 1)
        found |= {(lang, i, p.decode(), -a, l, r, n, -score) for i, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1)}
    return found


@pytest.mark.parametrize("top, min_count", [(5, 3), (2000, 4)])
def test_collocations_equal_brute_force(spark, top, min_count):
    docs = text_rows(spark)
    found = {tuple(r) for r in collocations.find_collocations(docs, top, min_count).collect()}
    assert found and found == best_phrases(docs.collect(), top, min_count)


def test_scores_do_not_overflow(spark):
    words = spark.createDataFrame([("en", "a", 9 * 10**17), ("en", "b", 8 * 10**17)], "lang string, phrase string, n long")
    pair = spark.createDataFrame([("en", "a b", 7 * 10**17)], "lang string, phrase string, n long")
    row = collocations.with_scores(pair, words).first()
    assert row.score == 2_000_000 * 7 // 17


def trie(conversations):
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    found = {}
    for node, inside in members.items():
        below = [n for n in members if n[: len(node)] == node]
        parents = {n[:-1] for n in below if n}
        ends = ",".join(str(c) for c in sorted(inside) if len(conversations[c]) == len(node))
        found[min(inside), len(node)] = (
            min(members[node[:-1]]) if node else None,
            len(inside),
            sum(len(n) == len(node) + 1 for n in below),
            sum(n not in parents for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
            hashlib.sha256(ends.encode()).hexdigest(),
        )
    return found


@pytest.mark.parametrize("stretch_turns", [1, 7, 500_000])
def test_trie_equals_brute_force(spark, stretch_turns):
    pick = random.Random(8)
    given = {c: [("user" if i % 2 else "", pick.choice(["", "é", "yes", "no way"])) for i in range(pick.randint(1, 6))] for c in range(0, 300_000, 3_000)}
    given |= {c: given[0] for c in range(1, 40)} | {70: [("user", "long")] * 150}
    rows = [(c, None if i == 0 else i, role or None, text or None, 0) for c, turns in given.items() for i, (role, text) in enumerate(turns)]
    pick.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int")
    silent = spark.createDataFrame([(c,) for c in (0, 71, 90_001)], "conv_id long")
    found = {(r.conv_id, r.depth): tuple(r)[2:] for r in prefix_trie.prefix_trie(turns, silent, stretch_turns).collect()}
    assert found == trie(given | {71: [], 90_001: []})


def test_perfect_slots_are_gapless_and_find_strangers():
    digests = np.random.default_rng(2).integers(0, 2**64, (5000, 2), dtype=np.uint64)
    table = prefix_trie.PerfectSlots(digests[1:])
    assert sorted(table.find(digests[1:])) == list(range(4999))
    with pytest.raises(LookupError):
        table.find(digests[:1])


def without_repeats(rows):
    first, found = {}, {}
    for doc_id, text in sorted((r.doc_id, (r.text or "").encode()) for r in rows):
        strings = [text[i : i + 50] for i in range(len(text) - 49)]
        gone = {i + k for i, s in enumerate(strings) if first.get(s, doc_id) < doc_id for k in range(50)}
        for s in strings:
            first.setdefault(s, doc_id)
        gaps = sum(i - 1 not in gone for i in gone)
        found[doc_id] = (len(text), len(gone), gaps, hashlib.sha256(bytes(b for i, b in enumerate(text) if i not in gone)).hexdigest())
    return found


@pytest.mark.parametrize("crowd, block_bytes, hot", [(20_000, 2_000_000, 20_000), (1, 700, 2)])
def test_repeated_passages_equal_brute_force(spark, crowd, block_bytes, hot):
    """Small blocks cut texts and indexes; small limits send most anchors the ways meant for very frequent ones."""
    docs = text_rows(spark)
    found = {r.doc_id: tuple(r)[1:] for r in passages.removal_report(docs, crowd, block_bytes, hot).collect()}
    assert found == without_repeats(docs.collect())


def test_marked_strings_are_cut_from_a_text_at_once():
    text = "".join(chr(97 + i % 26) for i in range(200))
    at, repeats = np.array([0, 120]), np.array([0b101, 0b1])  # strings that begin at 0, 2 and 120
    batch = pd.DataFrame({"doc_id": [1, 2], "text": [text, "é"], "at": [at, None], "repeats": [repeats, None]})
    cut, whole = next(passages._remove(iter([batch]))).itertuples(index=False)
    assert cut.removed == [{"start": 0, "length": 52}, {"start": 120, "length": 50}]
    assert cut.kept == (text[52:120] + text[170:]).encode()
    assert (whole.n_bytes, whole.removed, whole.kept) == (2, [], "é".encode())


def test_empty_tables_give_no_rows(spark):
    none = text_rows(spark).limit(0)
    assert collocations.find_collocations(none).isEmpty()
    assert passages.remove_repeats(none).isEmpty()
    assert prefix_trie.prefix_trie(none.selectExpr("doc_id AS conv_id", "doc_id AS turn", "lang AS role", "text")).isEmpty()


def test_rows_without_id_stay_whole(spark):
    text = "A made up passage of more than fifty bytes that three rows repeat."
    rows = spark.createDataFrame([(None, text), (1, text), (2, text)], "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in passages.removal_report(rows).collect()} == {None: 0, 1: 0, 2: len(text)}


def test_hashes_of_parts_follow_from_running_sums():
    text = np.frombuffer(b"the same words, the same words, and others" * 3, dtype=np.uint8)
    sums = passages.running_sums(text)
    every, at = passages.window_hashes(sums, 14), np.array([0, 16, 42, 5])
    assert (passages.window_hashes(sums, 14, at) == every[at]).all()
    parts = [text[i : i + 14].tobytes() for i in range(len(every))]
    assert len(set(every.tolist())) == len(set(parts)) and every[0] == every[16] == every[42]
