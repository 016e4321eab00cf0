"""Removal of repeated passages against a brute-force version. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from assayer.llm import repeated_passages, words
from llm.conftest import table


def brute_force(texts: dict[int, str | None], least: int) -> dict[int, tuple[int, int, str]]:
    found = {i: re.findall(r"[^\x20\x09-\x0D]+", text or "") for i, text in texts.items()}
    first: dict[tuple, int] = {}
    for i in sorted(found):
        for at in range(len(found[i]) - least + 1):
            first.setdefault(tuple(found[i][at:at + least]), i)
    out = {}
    for i, own in found.items():
        gone = set()
        for at in range(len(own) - least + 1):
            if first[tuple(own[at:at + least])] < i:
                gone |= set(range(at, at + least))
        out[i] = len(own), len(gone), " ".join(w for at, w in enumerate(own) if at not in gone)
    return out


def found(docs, least: int = 13) -> dict[int, tuple[int, int, str]]:
    return {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in repeated_passages.without_repeats(docs, least).collect()}


@pytest.mark.parametrize("least", [3, 13])
def test_passages_of_earlier_documents_go(spark, least):
    draw = random.Random(least)
    passages = [[draw.choice("abcdefghijkl") * draw.randint(1, 3) for _ in range(draw.randint(least - 2, 40))] for _ in range(12)]
    texts = {}
    for i in range(0, 240, 3):
        own = [w for _ in range(draw.randint(0, 5)) for w in (*draw.choice(passages)[draw.randint(0, 9):], *(str(draw.random()) for _ in range(draw.randint(0, 4))))]
        texts[i] = draw.choice([" ", "\n", "\t "]).join(own)
    assert found(table(spark, texts), least) == brute_force(texts, least)


def test_chance_likeness_of_short_runs(spark):
    """Few distinct words: most anchors have a home, which holds few of the passages around them."""
    draw = random.Random(9)
    stock = [draw.choice("abc") for _ in range(4000)]
    cut = lambda a: " ".join(stock[a:a + draw.randint(3, 60)])
    texts = {i: " ".join(cut(draw.randrange(3900)) for _ in range(3)) for i in range(150)}
    assert found(table(spark, texts)) == brute_force(texts, 13)


def test_odd_texts(spark, odd_docs, odd_texts, no_docs):
    assert found(odd_docs) == brute_force(odd_texts, 13)
    assert found(no_docs) == {}
    twice = {1: odd_texts[12]}
    assert repeated_passages.without_repeats(table(spark, twice).union(table(spark, twice))).where("n_removed = 0").count() == 2


def test_long_texts_are_handled_in_pieces(spark, monkeypatch):
    """Pieces of a few hundred bytes: passages that cross their borders are found all the same."""
    draw = random.Random(5)
    long = [draw.choice(["ab", "c", "dé", "fgh", "x" * 50]) + str(draw.randint(0, 99)) for _ in range(900)]
    texts = {1: " ".join(long), 2: " ".join(long[100:700]), 3: "new " + "  ".join(long[:50] + long[40:90]), 4: "y" * 3000 + " " + " ".join(long[5:60])}
    pieces = [p for batch in repeated_passages._pieces(13, 300)(iter([table(spark, texts).select("doc_id", "text").toArrow().to_batches()[0]]))
              for p in batch.to_pylist()]
    assert len(pieces) > 20
    spans = repeated_passages.repeated_spans(table(spark, texts), piece_bytes=300).collect()
    covered = {i: set() for i in texts}
    for row in spans:
        covered[row["id"]] |= set(range(row["start"], row["until"]))
    assert {i: len(x) for i, x in covered.items()} == {i: n for i, (_, n, _) in brute_force(texts, 13).items()}


def test_one_group_of_copies_is_spread_over_tasks(spark):
    """A passage that every document shares: its automaton is built in many tasks, and the result is whole."""
    draw = random.Random(1)
    shared = [f"w{draw.randint(0, 50)}" for _ in range(60)]
    texts = {i: " ".join([f"a{i}"] + shared + [f"z{i}", "end"]) for i in range(400)}
    assert found(table(spark, texts)) == brute_force(texts, 13)


def test_automaton_holds_exactly_the_passages_added():
    automaton = repeated_passages.SuffixAutomaton()
    automaton.add(b"a b c a b d".split())
    automaton.add(b"b d e".split())
    held = automaton.matches(b"a b d b d e a b c a".split(), 3)
    np.testing.assert_array_equal(held, [True, False, False, True, False, False, True, True])


@pytest.mark.parametrize("lower", [True, False])
def test_long_texts_have_the_hashes_of_short_ones(monkeypatch, lower):
    """A long text is hashed range by range; words of any length cross the borders."""
    draw = random.Random(2)
    texts = ["".join(draw.choice(["Ab", "é", "x" * 40, " ", "\n ", " q ", " " * 30]) for _ in range(draw.randint(1, 400))) for _ in range(60)]
    want = [words.word_hashes(pa.array([text]), lower) for text in texts]
    monkeypatch.setattr(words, "LONG_BYTES", 0)
    monkeypatch.setattr(words, "CHUNK_BYTES", 13)
    for text, (hashes, offsets) in zip(texts, want):
        found, ends = words.word_hashes(pa.array([text]), lower)
        np.testing.assert_array_equal(found, hashes)
        np.testing.assert_array_equal(ends, offsets)


def test_chunks_cut_no_word():
    data = b"  one two\n" + b"x" * 30 + b" three "
    parts = [data[a:b] for a, b in words.chunks(data, 8)]
    assert b"".join(parts) == data and sum((p.split() for p in parts), []) == data.split()
