"""The automaton over word numbers, and fingerprints counted in blocks."""

import random
import re

import numpy as np
import pytest
import xxhash

from botsift.llm import near_documents
from botsift.llm.automaton import SLICE, PatternSet


@pytest.mark.parametrize(("length", "letters"), [(1, 3), (3, 2), (5, 2), (13, 2), (13, 40)])
def test_matches_equal_brute_force(length, letters):
    random.seed(length * letters)
    alphabet = [str(n).encode() for n in range(letters)]
    texts = [random.choices(alphabet, k=random.randint(0, 2 * length)) for _ in range(60)]
    patterns = PatternSet(length)
    for text in texts:
        patterns.add(text)
    windows = {}
    for owner, text in enumerate(texts):
        for at in range(max(1, len(text) - length + 1) if text else 0):
            windows.setdefault(tuple(text[at:at + length]), set()).add(owner)
    automaton = patterns.automaton()
    assert patterns.windows == sum(max(1, len(t) - length + 1) for t in texts if t)
    read = [w for _ in range(30) for w in [*random.choice(texts), *random.choices([*alphabet, b"other"], k=random.randint(0, SLICE // 4))]]
    places, states = automaton.find(automaton.numbered(read))
    found = {(last - size + 1, last + 1): automaton.owners_of([state])
             for last, size, state in zip(places.tolist(), automaton.sizes(states).tolist(), states.tolist(), strict=True)}
    expected = {(a, b): windows[tuple(read[a:b])] for a in range(len(read)) for b in range(a + 1, min(a + length, len(read)) + 1)
                if tuple(read[a:b]) in windows}
    assert len(read) > SLICE and expected and found == expected


def test_no_patterns_match_nothing():
    automaton = PatternSet(13).automaton()
    for words in ([], [b"a"] * 1000):
        assert len(automaton.find(automaton.numbered(words))[0]) == 0


@pytest.mark.parametrize("block", [1, 30, 1_000_000])
def test_fingerprints_do_not_depend_on_blocks(monkeypatch, block):
    monkeypatch.setattr(near_documents, "BLOCK", block)
    random.seed(block)
    for size in [0, 1, 3, 4, 5, 200]:
        text = "".join(random.choice(["A", "bé", "ÇA", "x" * 50]) + random.choice([" ", "\n\t", "\x1c", "  "]) for _ in range(size))
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = np.array([xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64)
        bits = [n for n in range(64) if 2 * int((hashes >> np.uint64(n) & np.uint64(1)).sum()) > len(hashes)]
        assert near_documents.fingerprint(text) == sum(1 << n for n in bits)
