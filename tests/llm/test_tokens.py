"""Token files and packing, against the tokenizer library's own ids."""

from __future__ import annotations

import io
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from assayer.llm import best_fit, store, token_planes, tokens


@pytest.fixture(scope="module")
def plain_ids(odd_texts):
    library = Tokenizer.from_file(tokens.vocabulary())
    return {i: library.encode(t or "", add_special_tokens=False).ids for i, t in odd_texts.items()}


def crc(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_gives_the_librarys_ids(odd_texts, name):
    # Made-up texts: characters that Python strips as white space, though the vocabulary may hold them.
    marks = [f"word{mark} next word{mark}" for mark in "\x1c\x1d\x1e\x1f\x85\xa0\u2028"]
    texts = [t or "" for t in odd_texts.values()] + marks + ["a <|endoftext|> b", "(x)y-z 1a2 é,é…, ×÷ a'b 's 'sa ''"]
    library = Tokenizer.from_file(tokens.vocabulary(name))
    for rows in (texts, texts[:5], [""], texts[:-2]):
        ids, offsets = tokens.Encoder(tokens.vocabulary(name)).encode(pa.array(rows, pa.string()))
        found = [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:])]
        assert found == [library.encode(t, add_special_tokens=False).ids for t in rows]


@pytest.mark.parametrize("kind", ["byte", "bit"])
def test_planes_round_trip(kind):
    ids = np.random.default_rng(1).integers(0, 2**32, 1000, dtype=np.uint32)
    counts = np.array([0, 1, 499, 0, 500])
    out = io.BytesIO()
    writer = token_planes.PlaneWriter(out, kind, chunk_ids=64)
    writer.add(np.arange(3), counts[:3], ids[:500])
    writer.add(np.arange(3, 5), counts[3:], ids[500:])
    assert writer.close() == (5, 1000)
    reader = token_planes.PlaneReader(pa.BufferReader(out.getvalue()))
    read = [(doc, np.concatenate([np.empty(0, np.uint32), *parts])) for doc, parts in reader.documents()]
    assert [doc for doc, _ in read] == list(range(5)) and [len(x) for _, x in read] == counts.tolist()
    assert (np.concatenate([x for _, x in read]) == ids).all()


def test_cut_file_is_an_error():
    with pytest.raises(ValueError, match="whole"):
        token_planes.PlaneReader(pa.BufferReader(b"TOKPLANE" + b"0" * 40))


def test_token_files_hold_every_document_in_order(spark, odd_docs, no_docs, plain_ids):
    for docs, expected in ((odd_docs, plain_ids), (no_docs, {})):
        folder = store.new_folder(spark, "test-planes")
        files = token_planes.write_token_files(docs, folder, tokens.vocabulary(), end_id=2)
        rows = sorted(token_planes.read_token_files(files, folder).collect())
        start = 0
        assert [r.doc_id for r in rows] == sorted(expected)
        for row in rows:
            ids = [*expected[row.doc_id], 2]
            assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), crc(ids))
            start += len(ids)


def check_packing(rows, expected, capacity):
    """Every piece is there once, and the pieces of a sequence follow each other without gaps."""
    pieces, sequences = defaultdict(dict), defaultdict(list)
    for row in rows:
        pieces[row.doc_id][row.piece] = np.frombuffer(row.ids, "<u4").tolist()
        assert row.start == row.piece * capacity and row.length == len(row.ids) // 4 and row.ids_crc32 == zlib.crc32(row.ids)
        sequences[row.sequence_id].append((row.offset, row.length))
    assert {i: sum((p[k] for k in sorted(p)), []) for i, p in pieces.items()} == {i: [*ids, 0] for i, ids in expected.items()}
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def test_packing_holds_every_piece_once(odd_docs, no_docs, plain_ids):
    rows = best_fit.packed_sequences(odd_docs, capacity=512).collect()
    count = check_packing(rows, plain_ids, 512)
    assert count <= sum(len(ids) + 1 for ids in plain_ids.values()) / 512 * 1.05 + 1
    assert best_fit.packed_sequences(no_docs).collect() == []


def test_long_texts_are_packed_by_many_tasks(spark):
    docs = spark.range(3).selectExpr("id as doc_id", "repeat('word ', 40000) as text")
    rows = best_fit.packed_sequences(docs, with_ids=False, text_bytes_per_task=320_000).groupBy((F.col("sequence_id") / 2**40).cast("int")).agg(F.sum("length"))
    tokens_of = [r[1] for r in rows.collect()]
    assert len(tokens_of) == 2 and sum(tokens_of) == 120_003 and max(tokens_of) < 90_000


def test_best_fit_takes_the_tightest_open_sequence():
    draw, capacity = np.random.default_rng(5), 100
    lengths = sorted(draw.integers(1, capacity + 1, 2000).tolist(), reverse=True)
    packed, room = best_fit.OpenSequences(capacity), []
    for length in lengths:
        number, offset = packed.put(length)
        tightest = min((r for r in room if r >= length), default=None)
        if tightest is None:
            room.append(capacity)
            assert number == len(room) - 1
        else:
            assert room[number] == tightest
        assert offset == capacity - room[number]
        room[number] -= length
