import random
import re
from collections import Counter

import numpy as np
import pytest

from treelift.llm import collocations as module
from treelift.llm.collocations import Trie, collocations


def brute_force(rows, least, reported):
    counts = {}
    for text, lang in rows:
        own = counts.setdefault(lang or "und", Counter())
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            own.update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, own in counts.items():
        n = sum(f for p, f in own.items() if len(p) == 1)
        frequent = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        covered = {p[i:i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= 80 * own[p[i:i + k]]}
        ranked = []
        for p, a in frequent.items():
            if p not in covered:
                score, k = min((2_000_000 * a // (own[p[:k]] + own[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, n, -score) for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:reported], 1)]
    return sorted(out)


def made_up_texts():
    rng = random.Random(5)
    words = ["new", "york", "the", "city", "of", "Of", "éa", "x", "ice", "cream", "don't"]
    rows = []
    for i in range(400):
        text = "".join(rng.choice(words) + rng.choice([" "] * 9 + ["\t ", ", ", ". ", "\n", "  "]) for _ in range(rng.randrange(40)))
        rows.append((text + rng.choice(["New York City hall", "", "ice cream ice cream"]), rng.choice(["en", "en", "de", None])))
    return rows + rows[:50] + [(None, "en"), ("", "fr"), ("the city " * 40_000, "en"), ("x" * 100_000 + " x", "de"), ("und und und", "und")]


@pytest.mark.parametrize("phrases, reported", [(1_000_000, 2000), (50, 20)])
def test_matches_brute_force(spark, monkeypatch, phrases, reported):
    monkeypatch.setattr(module, "PHRASES", phrases)
    rows = made_up_texts()
    docs = spark.createDataFrame([(*row, 1, "w") for row in rows], "text string, lang string, often int, word string")
    found = collocations(docs, least=12, reported=reported).collect()
    assert sorted(map(tuple, found)) == brute_force(rows, 12, reported)


def test_no_phrases(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).collect() == []
    assert collocations(spark.createDataFrame([("one two", "en")], "text string, lang string")).collect() == []


def test_trie_finds_every_phrase():
    rng = np.random.default_rng(2)
    phrases = np.unique(rng.zipf(1.3, (20_000, 4)).astype(np.uint64) % np.uint64(3000) + np.uint64(1), axis=0)
    phrases[::3, 3] = 0
    phrases[::7, 2:] = 0
    phrases = np.unique(phrases, axis=0)
    trie = Trie(phrases)
    text = phrases.ravel()[phrases.ravel() != 0]
    piece = np.repeat(np.arange(len(phrases)), (phrases != 0).sum(axis=1))
    found = trie.count(text, piece, 4)
    expected = Counter()
    for row in phrases.tolist():
        own = [word for word in row if word]
        expected.update(tuple(own[i:i + k]) for k in range(2, 5) for i in range(len(own) - k + 1))
    states = {int(row): at for at, row in enumerate(trie.phrase) if row >= 0}
    assert len(states) == len(phrases)
    for row, words in enumerate(phrases.tolist()):
        assert found[states[row]] == expected[tuple(word for word in words if word)]
