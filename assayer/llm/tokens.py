"""Token ids of many texts, encoding each distinct word once."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from assayer.llm import words

SLICE_BYTES = 6 << 20
CACHED_WORDS = 600_000

_SPACES, _LETTERS, _DIGITS, _MARKS, _OTHER = range(5)


def vocabulary(name: str = "word_bpe_49k.json") -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _byte_classes() -> np.ndarray:
    classes = np.full(256, _OTHER, np.uint8)
    for code in range(33, 127):
        if chr(code) != "'":
            classes[code] = _LETTERS if chr(code).isalpha() else _DIGITS if chr(code).isdigit() else _MARKS
    classes[words.SPACE] = _SPACES
    return classes


_CLASSES = _byte_classes()


class Encoder:
    """Encodes texts with a vocabulary file of the ``tokenizers`` library, without special tokens.

    The ids are those that the library gives for each whole text. A vocabulary that lower-cases,
    drops white space and ends words with a mark never joins characters across certain borders:
    white space, and ASCII letters, digits and punctuation next to each other. Texts are cut
    there, and each distinct piece is encoded once. Other vocabularies, and texts that spell out
    a special token, go to the library whole.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        spec = json.loads(self.tokenizer.to_str())
        self.by_word = spec["model"].get("end_of_word_suffix") == "</w>" and '"Lowercase"' in json.dumps(spec["normalizer"])
        self.special = [token["content"] for token in spec["added_tokens"]]
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.zeros(1 << 20, np.uint32)
        self.ends = np.zeros(1 << 18, np.int64)

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces and append their ids to the pool."""
        model = self.tokenizer.model
        plain = [x.isascii() and x.isalpha() for x in (piece.rstrip(" ") for piece in pieces)]
        whole = iter(self.tokenizer.encode_batch_fast([x for x, p in zip(pieces, plain) if not p],
                                                      add_special_tokens=False))
        found = [[t.id for t in model.tokenize(x.rstrip(" "))] if p else next(whole).ids for x, p in zip(pieces, plain)]
        count, used = len(self.known), int(self.ends[len(self.known)])
        ends = used + np.cumsum([len(x) for x in found])
        while count + len(found) + 1 > len(self.ends):
            self.ends = np.concatenate([self.ends, np.zeros_like(self.ends)])
        while ends[-1] > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ends[count + 1:count + 1 + len(found)] = ends
        self.ids[used:ends[-1]] = np.fromiter((i for x in found for i in x), np.uint32, ends[-1] - used)
        self.known.update(zip(pieces, range(count, count + len(pieces))))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts joined, and the n + 1 offsets that separate the texts."""
        data, offsets = words.buffers(texts)
        if not self.by_word or any(pc.any(pc.match_substring(texts, x)).as_py() for x in self.special):
            found = [x.ids for x in self.tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)]
            ends = np.concatenate([[0], np.cumsum([len(x) for x in found], dtype=np.int64)])
            return np.fromiter((i for x in found for i in x), np.uint32, ends[-1]), ends
        if not len(data):
            return np.empty(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        data = np.where(words.SPACE[data], np.uint8(32), words.LOWER[data])
        classes = _CLASSES[data]
        latin = np.flatnonzero(data[:-1] == 0xC3)  # two-byte letters, but for the signs U+00D7 and U+00F7
        latin = latin[(data[latin + 1] != 0x97) & (data[latin + 1] != 0xB7)]
        classes[latin] = classes[latin + 1] = _LETTERS
        before, after = classes[:-1], classes[1:]
        between = np.append((before == _SPACES) & (after != _SPACES)
                            | (before != after) & (before > _SPACES) & (before < _OTHER) & (after > _SPACES) & (after < _OTHER)
                            | (before == _DIGITS) & (after == _DIGITS), True)
        between[offsets[1:][offsets[1:] > 0] - 1] = True
        cuts = np.concatenate([[0], np.flatnonzero(between) + 1])
        pieces = pa.StringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(data))
        pieces = pieces.dictionary_encode()
        distinct = pieces.dictionary.to_pylist()
        if len(self.known) > CACHED_WORDS:
            self._forget()
        if new := [x for x in distinct if x not in self.known]:
            self._learn(new)
        at = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))[pieces.indices.to_numpy()]
        first, counts = self.ends[at], self.ends[at + 1] - self.ends[at]
        ends = np.concatenate([[0], np.cumsum(counts)])
        ids = self.ids[np.repeat(first - ends[:-1], counts) + np.arange(ends[-1])]
        return ids, ends[np.searchsorted(cuts, offsets)]


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of a vocabulary file, kept for the later tasks of a Python worker."""
    return Encoder(path)


def encoded(batches: Iterator[pa.RecordBatch], path: str, end_id: int,
            ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """For (id, text) batches: ids of the rows, their token ids with ``end_id`` after each text, offsets."""
    encode = encoder(path).encode
    for batch in batches:
        texts = words.filled(batch.column(1))
        for part in words.slices(texts, SLICE_BYTES):
            ids, offsets = encode(texts[part])
            yield batch.column(0)[part], np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
