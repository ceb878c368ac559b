"""Token ids of whole texts, encoded with the ``tokenizers`` library inside Spark tasks."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from sitelens.llm.hashing import BYTE_VALUES, span_hashes

# Texts encoded at a time; bounds what a task holds besides one Arrow batch.
SLICE = 512
# Bytes of text looked up at a time.
PIECE = 2**18
# Words given to the tokenizer as one text.
JOINED = 16
# Words with more ids are not remembered.
WORD_IDS = 8
# Separates words in one call to the tokenizer; words that hold it are encoded alone.
MARK = "\x01"


def tokenizer_path(path: str | None = None) -> str:
    """``path``, or the word vocabulary in the folder named by TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer file's content; tasks get it with their code, so executors need no such file."""
    with open(tokenizer_path(path), encoding="utf-8") as file:
        return file.read()


class WordEncoder:
    """Encodes texts and remembers the ids of words it has met.

    A tokenizer that drops white space gives each space-separated word the same
    ids wherever it stands.  Most words of a corpus repeat, so each is encoded
    once while it is remembered.  Words are told apart by 64-bit hashes, and each has one
    possible slot in a table of ``2 ** slot_bits``, where it takes the place of the word before:
    so memory is bounded, at about 30 bytes a slot.  Other tokenizers encode whole texts.
    """

    def __init__(self, definition: str, slot_bits: int = 20):
        self.tokenizer = Tokenizer.from_str(definition)
        small = self.tokenizer.get_vocab_size() <= 2**16
        self.slots = np.uint64(2**slot_bits - 1)
        self.hashes = np.zeros(2**slot_bits, dtype=np.uint64)
        self.lengths = np.zeros(2**slot_bits, dtype=np.uint8)
        self.ids = np.zeros((2**slot_bits, WORD_IDS), dtype=np.uint16 if small else np.uint32)
        mark = self._ids(MARK)
        self.mark = mark[0] if len(mark) == 1 else None
        apart = np.concatenate([self._ids("ab"), self._ids("Cd.")])
        self.by_word = self.mark is not None and all(
            np.array_equal(apart, self._ids(f"ab{gap}Cd.")) for gap in (" ", "\n", " \n  "))

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4")

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, one after the other, and the number of each word's."""
        if any(MARK in word for word in words):
            alone = [self._ids(word) for word in words]
            return np.concatenate(alone), np.array([len(x) for x in alone], dtype=np.int64)
        groups = [words[i:i + JOINED] for i in range(0, len(words), JOINED)]
        found = self.tokenizer.encode_batch_fast([f" {MARK} ".join(group) for group in groups], add_special_tokens=False)
        ids = np.array([x for part in found for x in (*part.ids, self.mark)], dtype="<u4")
        ends = np.flatnonzero(ids == self.mark)
        if len(ends) != len(words):
            raise ValueError("the tokenizer joins separate words")
        return ids[ids != self.mark], np.diff(ends, prepend=-1) - 1

    def _look_up(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ends of the words of ``text``, each word's number of ids, and all ids in order."""
        data = np.frombuffer(text, dtype=np.uint8)
        gap = np.concatenate([[True], (data == 32) | (data == 10), [True]])
        edges = np.flatnonzero(gap[1:] != gap[:-1])
        starts, ends = edges[::2], edges[1::2]
        words, first, which = np.unique(span_hashes(BYTE_VALUES[data], starts, ends), return_index=True,
                                        return_inverse=True)
        slots = words & self.slots
        known = (self.hashes[slots] == words) & (self.lengths[slots] > 0)
        lengths = self.lengths[slots].astype(np.int64)
        remembered = self.ids[slots[known]][np.arange(WORD_IDS) < lengths[known, None]].astype("<u4")
        new = np.flatnonzero(~known)
        spans = zip(starts[first[new]].tolist(), ends[first[new]].tolist())
        learned, lengths[new] = self._encode_words([text[start:end].decode() for start, end in spans])

        places = np.empty(len(words), dtype=np.int64)
        places[known] = np.cumsum(lengths[known]) - lengths[known]
        places[new] = len(remembered) + np.cumsum(lengths[new]) - lengths[new]
        ids = np.concatenate([remembered, learned])
        keep = new[(lengths[new] > 0) & (lengths[new] <= WORD_IDS)]
        inside = np.arange(WORD_IDS) < lengths[keep, None]
        rows = ids[np.where(inside, places[keep, None] + np.arange(WORD_IDS), 0)] if len(keep) else self.ids[:0]
        # Of words that share a slot, the last one stays in all three tables.
        self.hashes[slots[keep]], self.lengths[slots[keep]], self.ids[slots[keep]] = words[keep], lengths[keep], rows

        counts = lengths[which]
        shift = places[which] - (np.cumsum(counts) - counts)
        return ends, counts, ids[np.repeat(shift, counts) + np.arange(counts.sum())]

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """Per text, its ids as little-endian unsigned 32-bit integers."""
        texts = list(texts)
        if not self.by_word:
            found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            return [np.array(x.ids, dtype="<u4").tobytes() for x in found]
        parts: list[list[bytes]] = [[] for _ in texts]
        for members, starts, text in _joined(texts):
            ends, counts, ids = self._look_up(text)
            upto = np.concatenate([[0], np.cumsum(counts)])
            cuts = upto[np.searchsorted(ends, [*starts[1:], len(text) + 1])].tolist()
            data, start = ids.tobytes(), 0
            for member, end in zip(members, cuts):
                parts[member].append(data[4 * start:4 * end])
                start = end
        return [b"".join(found) for found in parts]


def _joined(texts: list[str]) -> Iterator[tuple[list[int], list[int], bytes]]:
    """Pieces of about ``PIECE`` bytes with the texts in them and where each begins; long texts are cut between words."""
    members: list[int] = []
    starts: list[int] = []
    held: list[bytes] = []
    size = 0
    for i, text in enumerate(texts):
        data, at = text.encode(), 0
        while at < len(data):
            end = len(data)
            if end - at > PIECE:
                end = next((x for x in (data.find(b" ", at + PIECE), data.find(b"\n", at + PIECE)) if x >= 0), end)
            members.append(i)
            starts.append(size)
            held.append(data[at:end])
            size, at = size + end - at + 1, end
            if size >= PIECE:
                yield members, starts, b"\n".join(held)
                members, starts, held, size = [], [], [], 0
    if held:
        yield members, starts, b"\n".join(held)


_ENCODERS: dict[int, WordEncoder] = {}


def encoder(definition: str) -> WordEncoder:
    """This worker process's encoder, kept between its tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    key = hash(definition)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = WordEncoder(definition)
    return _ENCODERS[key]


def encoded_slices(batches: Iterator[pa.RecordBatch], definition: str,
                   end_id: int) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of batches with a ``text`` column, and each text's ids with ``end_id`` after them (null: empty)."""
    tool, end = encoder(definition), np.array([end_id], dtype="<u4").tobytes()
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE):
            part = batch.slice(at, SLICE)
            texts = [text or "" for text in part.column("text").to_pylist()]
            yield part, [ids + end for ids in tool.encode(texts)]
