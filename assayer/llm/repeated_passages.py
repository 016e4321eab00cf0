"""Removal of passages that an earlier document already holds.

The earlier document's words form a suffix automaton. Later documents stream past it, and for each
of their words it gives the length of the longest passage ending there that the automaton holds
(matching statistics). Passages of at least ``least`` words are removed.

No document needs to meet the automata of all others. Out of every ``least`` consecutive words a few
runs, the anchors, are chosen by their hashes alone, so documents that share a passage share an
anchor. The first document with an anchor is its home: the passages around the anchor, wherever they
occur, stream past an automaton of that document's own. Two levels settle everything. At the first,
anchors are short. What the home does not hold may still be shared by later documents, so the second
level takes the unmatched passages with every run of ``least`` words as an anchor. An automaton covers
one piece of a document at most, and is built in as many tasks as its passages are spread over.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.llm import words
from assayer.llm.store import stored
from assayer.operators.relational import hot_keys, split_hot_join

ANCHOR_WORDS = 5
SLICE_BYTES = 4 << 20
SALTS = 64

_WORD = re.compile(rb"[^ \t-\r]+")


class SuffixAutomaton:
    """All word sequences that occur in the added passages, in space proportional to their length."""

    def __init__(self) -> None:
        self.follow: list[dict] = [{}]
        self.link, self.length = [-1], [0]
        self.last = self.passages = 0

    def _extend(self, word: bytes | int) -> None:
        follow, link, length = self.follow, self.link, self.length
        new, state = len(follow), self.last
        follow.append({})
        link.append(0)
        length.append(length[state] + 1)
        while state >= 0 and word not in follow[state]:
            follow[state][word] = new
            state = link[state]
        if state >= 0:
            target = follow[state][word]
            if length[target] == length[state] + 1:
                link[new] = target
            else:
                split = len(follow)
                follow.append(dict(follow[target]))
                link.append(link[target])
                length.append(length[state] + 1)
                while state >= 0 and follow[state].get(word) == target:
                    follow[state][word] = split
                    state = link[state]
                link[target] = link[new] = split
        self.last = new

    def add(self, passage: list[bytes]) -> None:
        """Add a passage; no sequence runs across the border to the next one."""
        for word in passage:
            self._extend(word)
        self.passages += 1
        self._extend(self.passages)  # a number equals no word

    def matches(self, passage: list[bytes], least: int) -> np.ndarray:
        """For each run of ``least`` words of the passage whether the automaton holds it."""
        follow, link, length = self.follow, self.link, self.length
        state = size = 0
        ends = []
        for at, word in enumerate(passage):
            while (following := follow[state].get(word)) is None and state:
                state = link[state]
                size = length[state]
            if following is not None:
                state = following
                size += 1
                if size >= least:
                    ends.append(at)
        held = np.zeros(max(0, len(passage) - least + 1), bool)
        held[np.array(ends, np.int64) - least + 1] = True
        return held


def anchors(texts: pa.Array, width: int, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, word number and hash of every anchor.

    Anchors are the runs of ``width`` words with the smallest hash within some ``least`` consecutive
    words of a text.
    """
    hashes, offsets = words.word_hashes(texts, lower=False)
    windows, within = len(hashes) - least + 1, least - width + 1
    if windows <= 0:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    runs = np.zeros(len(hashes) - width + 1, np.uint64)
    for k, factor in enumerate(words.mixed(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)):
        runs += hashes[k:k + len(runs)] * factor
    runs = words.mixed(runs)
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))
    whole = text[:windows] == text[least - 1:]
    smallest = runs[:windows].copy()
    for k in range(1, within):
        np.minimum(smallest, runs[k:k + windows], out=smallest)
    chosen = np.zeros(len(runs), bool)
    for k in range(within):
        chosen[k:k + windows] |= whole & (runs[k:k + windows] == smallest)
    at = np.flatnonzero(chosen)
    return text[at], at - offsets[text[at]], runs[at]


def _pieces(least: int, size: int):
    """Arrow function: long texts cut into pieces, each with the words that its last runs reach into."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = words.filled(batch.column(1))
            _, offsets = words.buffers(texts)
            long = np.flatnonzero(np.diff(offsets) > size)
            if not len(long):
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.zeros(len(texts), np.int64)), texts], names=["id", "start", "text"])
                continue
            short = pa.array(np.diff(offsets) <= size)
            ids = batch.column(0)
            yield pa.RecordBatch.from_arrays([ids.filter(short), pa.array(np.zeros(len(texts) - len(long), np.int64)), texts.filter(short)],
                                             names=["id", "start", "text"])
            for row in long.tolist():
                data, start = texts[row].as_buffer().to_pybytes(), 0
                for a, b in words.chunks(data, size):
                    tail = max((m.end() for m in islice(_WORD.finditer(data, b), least - 1)), default=b)
                    yield pa.RecordBatch.from_arrays([ids[row:row + 1], pa.array([start], pa.int64()), pa.array([data[a:tail]]).cast(pa.string())],
                                                     names=["id", "start", "text"])
                    start += len(data[a:b].split())

    return run


def _anchored(width: int, least: int):
    """Arrow function: one row per anchor of each piece."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = words.filled(batch.column(2))
            for part in words.slices(texts, SLICE_BYTES):
                text, at, hashes = anchors(texts[part], width, least)
                rows = pa.array(text)
                yield pa.RecordBatch.from_arrays([batch.column(0)[part].take(rows), batch.column(1)[part].take(rows), pa.array(at),
                                                  pa.array(hashes.view(np.int64))], names=["id", "start", "at", "anchor"])

    return run


def _passages(width: int, least: int):
    """Arrow function: the passages of each piece around anchors with the same home."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reach = least - width
        for batch in batches:
            texts = words.filled(batch["text"])
            found = []
            for row, (id_, start, places) in enumerate(zip(batch["id"].to_pylist(), batch["start"].to_pylist(), batch["places"])):
                data = texts[row].as_buffer().to_pybytes()
                inside = np.concatenate([[False], ~words.SPACE[np.frombuffer(data, np.uint8)], [False]])
                edges = np.flatnonzero(inside[1:] != inside[:-1])
                at, home, part = (places.values.field(k).to_numpy() for k in range(3))
                order = np.lexsort((at, part, home))
                # A longer passage may start at the same word; its further anchors are not in this one.
                order = order[at[order] + width <= len(edges) // 2]
                if not len(order):
                    continue
                at, home, part = at[order], home[order], part[order]
                new = np.ones(len(at), bool)
                new[1:] = (home[1:] != home[:-1]) | (part[1:] != part[:-1]) | (at[1:] - at[:-1] > reach + 1)
                first = np.flatnonzero(new)
                begin = np.maximum(at[first] - reach, 0)
                end = np.minimum(at[np.append(first[1:], len(at)) - 1] + least, len(edges) // 2)
                for k, a, b in zip(first.tolist(), begin.tolist(), end.tolist()):
                    found.append((int(home[k]), int(part[k]), id_, start + a, data[edges[2 * a]:edges[2 * b - 1]]))
            columns = zip(*found) if found else [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, [pa.int64()] * 4 + [pa.binary()])],
                                             names=["home", "part", "id", "start", "text"])

    return run


def _streamed(least: int):
    """Arrow function: spans that the home holds (without text), and the passages that it does not.

    The rows of each home come together, its own passages first.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, automaton = None, SuffixAutomaton()
        for batch in batches:
            found = []
            for home, part, salt, id_, start, text in zip(*(column.to_pylist() for column in batch.columns)):
                if current != (home, part, salt):
                    current, automaton = (home, part, salt), SuffixAutomaton()
                passage = text.split()
                held = automaton.matches(passage, least)
                if id_ == home and not held.all():
                    automaton.add(passage)
                if id_ == home or not len(held):
                    continue
                edges = np.flatnonzero(np.diff(held, prepend=~held[:1], append=~held[-1:])).tolist()
                for a, b in zip(edges[:-1], edges[1:]):
                    left = None if held[a] else b" ".join(passage[a:b + least - 1])
                    found.append((id_, start + a, start + b + least - 1, left))
            columns = zip(*found) if found else [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, [pa.int64()] * 3 + [pa.binary()])],
                                             names=["id", "start", "until", "text"])

    return run


def _level(pieces: DataFrame, width: int, least: int) -> DataFrame:
    """Stream passages past their homes' automata, with anchors of ``width`` words."""
    anchored = pieces.mapInArrow(_anchored(width, least), "id long, start long, at long, anchor long")
    shared = stored(anchored.groupBy("anchor").agg(F.min("id").alias("home"), F.min_by("start", "id").alias("part"),
                                                   F.max("id").alias("last"), F.count("*").alias("n"))
                    .where("home < last").drop("last"), "passage-anchors")
    total = shared.agg(F.sum("n")).first()[0] or 0
    hot = [row["anchor"] for row in shared.where(F.col("n") > max(1, total // 100)).select("anchor").collect()]
    places = (split_hot_join(anchored, shared.drop("n"), "anchor", spread="id", hot=hot)
              .groupBy("id", "start").agg(F.collect_list(F.struct("at", "home", "part")).alias("places")))
    passages = stored(pieces.join(places, ["id", "start"]).select("id", "start", "text", "places")
                      .mapInArrow(_passages(width, least), "home long, part long, id long, start long, text binary"), "passages")
    busy = hot_keys(passages, "home", 0.01)
    copies = F.when(~F.col("home").isin(busy), F.array(F.lit(0))) if busy else F.when(F.lit(True), F.array(F.lit(0)))
    salts = copies.when(F.col("id") == F.col("home"), F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(
        F.array(F.pmod(F.xxhash64("id"), F.lit(SALTS)).cast("int")))
    spread = (passages.select("home", "part", F.explode(salts).alias("salt"), "id", "start", "text")
              .repartition("home", "part", "salt")
              .sortWithinPartitions("home", "part", "salt", F.col("id") != F.col("home")))
    return stored(spread.mapInArrow(_streamed(least), "id long, start long, until long, text binary"), "passage-matches")


def repeated_spans(docs: DataFrame, least: int = 13, piece_bytes: int = words.CHUNK_BYTES) -> DataFrame:
    """Spans of words that repeat a passage of at least ``least`` words of a document with a smaller id.

    Reads ``doc_id`` and ``text``. Returns ``id``, ``start`` (number of the first word, from 0) and ``until``
    (that of the first word after the span). Spans can overlap; together they cover exactly the words
    that lie in ``least`` consecutive words which a smaller ``doc_id`` also has. Longer texts are worked on
    in pieces of ``piece_bytes``.
    """
    source = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("id"), "text")
    pieces = source.mapInArrow(_pieces(least, piece_bytes), "id long, start long, text string")
    first = _level(pieces, min(ANCHOR_WORDS, least), least)
    left = first.where("text is not null").select("id", "start", F.col("text").cast("string").alias("text"))
    second = _level(left, least, least)
    return first.union(second).where("text is null").drop("text")


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, counts, removed, kept = words.filled(batch.column(1)), [], [], []
        for row, spans in enumerate(batch.column(2)):
            data, n, gone, parts = texts[row].as_buffer().to_pybytes(), 0, 0, []
            starts, untils = (spans.values.field(k).to_numpy() for k in range(2)) if spans.is_valid else (np.empty(0, np.int64),) * 2
            for a, b in words.chunks(data):
                found = data[a:b].split()
                inside = (starts < n + len(found)) & (untils > n)
                if inside.any():
                    change = np.zeros(len(found) + 1, np.int64)
                    np.add.at(change, np.maximum(starts[inside] - n, 0), 1)
                    np.add.at(change, np.minimum(untils[inside] - n, len(found)), -1)
                    covered = np.cumsum(change[:-1]) > 0
                    gone += int(covered.sum())
                    parts += [b" ".join([w for w, out in zip(found, covered.tolist()) if not out])]
                else:
                    parts += [b" ".join(found)]
                n += len(found)
            counts.append(n)
            removed.append(gone)
            kept.append(b" ".join([x for x in parts if x]))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                                          pa.array(kept, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "n_removed", "text"])


def without_repeats(docs: DataFrame, least: int = 13) -> DataFrame:
    """Documents without the passages that a document with a smaller ``doc_id`` already has.

    Reads ``doc_id`` and ``text`` and ignores other columns. Words are runs of characters other than ASCII
    white space, compared as they are. Returns ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the words
    left, joined by single spaces. What is repeated is judged on the input, not on what is left.

    Null, empty and blank texts have no words. Rows with a null ``doc_id`` are kept whole and remove
    nothing. Rows that repeat a ``doc_id`` should have the same text; they count as one document and
    get a row each. An empty table gives an empty result.
    """
    spans = (repeated_spans(docs, least).groupBy("id").agg(F.collect_list(F.struct("start", "until")).alias("spans")))
    rows = docs.select("doc_id", "text").join(spans, F.col("doc_id").cast("long") == F.col("id"), "left").select("doc_id", "text", "spans")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(_kept, f"doc_id {kind}, n_words long, n_removed long, text string")


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Words of each document, how many repeat an earlier document, and a digest of the rest."""
    found = without_repeats(spark.read.parquet(f"{base}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
