"""Search for secrets by fixed patterns and by character Markov models.

Patterns find keys that announce themselves: values assigned to password-like names, access key
ids and long hexadecimal strings. Two first-order Markov models find the others. One has learnt
the character sequences of random strings, the other those of ordinary words and identifiers. A
long string is reported when it is much more likely under the first (log-likelihood ratio).

The models learn from the corpus itself: the values that the patterns capture are labelled
random; all other long strings, with their digits, dashes and slashes, are ordinary.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.llm import words
from assayer.llm.store import sampled

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
KINDS = ("assign", "access", "hex", "random")
MASK = "[secret]"

# Finds the texts that can hold an assignment; the exact pattern then runs on those only.
_NAMED = r"(?i)password|passwd|secret|token|api_?key"

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
LONG = 16
ORDINARY = 8
SLICE_BYTES = 8 << 20

_CODE = np.full(256, len(ALPHABET), np.uint8)
_CODE[np.frombuffer(ALPHABET.encode(), np.uint8)] = np.arange(len(ALPHABET))


@dataclass(frozen=True)
class StringModel:
    """Log-likelihood ratio of each character pair, random over ordinary; row 0 starts a string."""

    ratios: np.ndarray
    least: float = 0.5

    @classmethod
    def fitted(cls, random: np.ndarray, ordinary: np.ndarray, least: float = 0.5) -> StringModel:
        """From pair counts of both kinds. Pairs after a rare character lean on how common the second
        one is; without samples all characters are alike."""

        def chances(counts: np.ndarray) -> np.ndarray:
            single = (counts.sum(axis=0) + 1) / (counts.sum() + counts.shape[1])
            return (counts + 10 * single) / (counts.sum(axis=1, keepdims=True) + 10)

        return cls(np.log(chances(random) / chances(ordinary)), least)

    def score(self, string: str) -> float:
        """Mean ratio per character, in nats."""
        codes = _CODE[np.frombuffer(string.encode(), np.uint8)].astype(np.int64) + 1
        return float(self.ratios[np.concatenate([[0], codes[:-1]]), codes - 1].mean())

    def is_random(self, string: str) -> bool:
        """Whether a string looks random; one without letters is a number and does not."""
        return any(c.isalpha() for c in string) and self.score(string) >= self.least


def _runs(data: np.ndarray, offsets: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Byte ranges of all runs of at least ``least`` characters of ``ALPHABET``, within one text each."""
    inside = np.concatenate([[False], _CODE[data] < len(ALPHABET), [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    cuts = offsets[1:-1]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    edges = np.sort(np.concatenate([edges, cuts, cuts]))
    starts, ends = edges[::2], edges[1::2]
    return starts[ends - starts >= least], ends[ends - starts >= least]


def _assigned(text: str) -> list[re.Match]:
    return [m for m in ASSIGNED.finditer(text) if len(m[2]) >= 8]


def _searched(texts: pa.Array) -> Iterator[tuple[int, str, list[re.Match], list[tuple[int, int]]]]:
    """For each text that may hold a secret: its row, assignments, and long strings by code point."""
    data, offsets = words.buffers(texts)
    starts, ends = _runs(data, offsets, LONG)
    first, last = np.searchsorted(starts, offsets[:-1]), np.searchsorted(starts, offsets[1:])
    named = pc.match_substring_regex(texts, _NAMED).to_numpy(zero_copy_only=False)
    for row in np.flatnonzero(named | (last > first)).tolist():
        raw = data[offsets[row]:offsets[row + 1]]
        own, own_ends = starts[first[row]:last[row]] - offsets[row], ends[first[row]:last[row]] - offsets[row]
        before = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)]) if len(own) else np.zeros(1, np.int64)
        text = raw.tobytes().decode()
        yield row, text, _assigned(text) if named[row] else [], list(zip(before[own].tolist(), before[own_ends].tolist()))


def _announced(text: str, long: list[tuple[int, int]]) -> list[tuple[str, int, int]]:
    """Access key ids and hexadecimal strings within the long strings of a text."""
    spans = []
    for start, end in long:
        spans += [("access", *m.span()) for m in ACCESS_KEY.finditer(text, start, end) if m.end() - m.start() >= 16]
        spans += [("hex", *m.span()) for m in HEX.finditer(text, start, end) if m.end() - m.start() >= 32]
    return spans


def found_in(text: str, assigned: list[re.Match], long: list[tuple[int, int]], model: StringModel) -> list[tuple[str, int, int]]:
    """All secrets of a text as (kind, start, end), in order of start and kind."""
    spans = [("assign", *m.span()) for m in assigned] + _announced(text, long)
    known = list(spans)
    spans += [("random", start, end) for start, end in long
              if not any(a < end and start < b for _, a, b in known) and model.is_random(text[start:end])]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def masked(text: str, spans: list[tuple[str, int, int]]) -> str:
    """``text`` with every secret, and all that overlap, replaced by one mark."""
    parts, at = [], 0
    for _, start, end in spans:
        if start >= at:
            parts += [text[at:start], MASK]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def _pairs(strings: list[str]) -> np.ndarray:
    """How often each character follows another in the strings; row 0 counts first characters."""
    counts = np.zeros((len(ALPHABET) + 2, len(ALPHABET) + 1), np.int64)
    codes = _CODE[np.frombuffer(" ".join(["", *strings]).encode(), np.uint8)].astype(np.int64)
    before = np.where(codes[:-1] == len(ALPHABET), 0, codes[:-1] + 1)
    np.add.at(counts, (before, codes[1:]), 1)
    counts[:, -1] = 0
    return counts


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = {True: 0, False: 0}
    for batch in batches:
        texts = words.filled(batch.column(0))
        for part in words.slices(texts, SLICE_BYTES):
            random, without = [], {}
            for row, text, assigned, long in _searched(texts[part]):
                if spans := [("assign", *m.span(2)) for m in assigned] + _announced(text, long):
                    random += [text[a:b] for _, a, b in spans]
                    without[row] = masked(text, sorted(spans, key=lambda span: span[1]))
            keep = np.ones(len(texts[part]), bool)
            keep[list(without)] = False
            rest = pa.concat_arrays([texts[part].filter(pa.array(keep)), pa.array(list(without.values()), pa.string())])
            data, offsets = words.buffers(rest)
            raw = data.tobytes()
            totals[True] += _pairs(random)
            totals[False] += _pairs([raw[a:b].decode() for a, b in zip(*_runs(data, offsets, ORDINARY))])
    for is_random, counts in totals.items():
        if not isinstance(counts, int):
            before, after = np.nonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([is_random] * len(before), pa.bool_()), pa.array(before, pa.int32()), pa.array(after, pa.int32()),
                 pa.array(counts[before, after])], names=["random", "before", "after", "n"])


def fit_model(docs: DataFrame, training_documents: int = 50_000, least: float = 0.5) -> StringModel:
    """Fit both Markov models on about ``training_documents`` documents, chosen by a hash of their id.

    Only the counts of character pairs, a table of fixed size, reach the driver.
    """
    rows = (sampled(docs, "doc_id", training_documents).select("text").mapInArrow(_count_pairs, "random boolean, before int, after int, n long")
            .groupBy("random", "before", "after").agg(F.sum("n").alias("n")).collect())
    counts = np.zeros((2, len(ALPHABET) + 2, len(ALPHABET) + 1))
    for row in rows:
        counts[int(row["random"]), row["before"], row["after"]] = row["n"]
    return StringModel.fitted(counts[1], counts[0], least)


def _digest(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def scan(docs: DataFrame, model: StringModel) -> DataFrame:
    """Secrets of every document.

    Reads ``doc_id`` and ``text`` and ignores other columns. Returns ``doc_id``, the counts
    ``n_assign``, ``n_access``, ``n_hex`` and ``n_random``, ``base_sha256`` (of the spans that patterns
    found) and ``spans``, all as ``kind:start:end`` in code points, joined by commas. Null and empty
    texts have none. Repeated rows get a row each. An empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = hashlib.sha256(b"").hexdigest()
        for batch in batches:
            texts = words.filled(batch.column(1))
            counts = np.zeros((len(texts), len(KINDS)), np.int64)
            digests, spans = [nothing] * len(texts), [""] * len(texts)
            for part in words.slices(texts, SLICE_BYTES):
                for row, text, assigned, long in _searched(texts[part]):
                    if found := found_in(text, assigned, long, model):
                        row += part.start
                        for kind, _, _ in found:
                            counts[row, KINDS.index(kind)] += 1
                        digests[row] = hashlib.sha256(_digest([x for x in found if x[0] != "random"]).encode()).hexdigest()
                        spans[row] = _digest(found)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(np.ascontiguousarray(counts[:, k])) for k in range(len(KINDS))), pa.array(digests), pa.array(spans)],
                names=["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_assign long, n_access long, n_hex long, n_random long, base_sha256 string, spans string")


def without_secrets(docs: DataFrame, model: StringModel) -> DataFrame:
    """``docs`` with every secret in ``text`` masked; texts without secrets, and all other columns, stay."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = words.filled(batch.column(at))
            changed = {}
            for part in words.slices(texts, SLICE_BYTES):
                for row, text, assigned, long in _searched(texts[part]):
                    if spans := found_in(text, assigned, long, model):
                        changed[part.start + row] = masked(text, spans)
            if changed:
                mask = np.zeros(len(texts), bool)
                mask[list(changed)] = True
                new = pc.replace_with_mask(batch.column(at), pa.array(mask), pa.array([changed[k] for k in sorted(changed)], batch.column(at).type))
                batch = batch.set_column(at, batch.schema.field(at), new)
            yield batch

    return docs.mapInArrow(run, docs.schema)


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in every document of the corpus, with models fitted on the same corpus."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    return scan(docs, fit_model(docs))
