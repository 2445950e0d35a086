"""Byte-pair encoding of whole texts and decoding back to vocabulary strings.

The vocabulary file describes a lower-casing BPE with word ends: texts are
normalised (NFC, white space, lower case), cut into words, digits and runs of
symbols, and each piece is merged by rank.  Merging keeps the symbols of a piece
in a doubly linked list and the possible merges in a priority queue; an entry
whose symbols have changed since it was queued is skipped.  A piece of n bytes
therefore takes O(n log n) steps, however long it is.

Decoding looks the ids up in the vocabulary and concatenates their strings with
a space between tokens, as a vocabulary without a decoder is read.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import normalizers

from statlake.llm.batches import Remembered, slices, texts_of, worker_cache
from statlake.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
ENCODED = ("doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")

# White space of the vocabulary's normaliser. str.split() also cuts at the separators U+001C to U+001F.
_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
# Composed and lower-cased by the library's own character tables, which know other marks than Python's do.
_NORMAL = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
_PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


def vocabulary_path(path: str | None = None) -> str:
    """``path``, or the word vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def normalise(text: str) -> str:
    """A text as the vocabulary sees it: composed characters in lower case."""
    return text.lower() if text.isascii() else _NORMAL.normalize_str(text)


def split_words(text: str) -> list[str]:
    """The parts of a text between white space; no piece of the vocabulary crosses it."""
    if any(c in text for c in "\x1c\x1d\x1e\x1f"):
        return [w for w in _SPACE.split(text) if w]
    return text.split()


class WordBpe:
    """An encoder and decoder for one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        vocab = model["vocab"]
        self.end = model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings = {i: s for s, i in [*vocab.items(), *self.special.items()]}
        self.merges = {}
        for rank, (left, right) in enumerate(model["merges"]):
            self.merges[vocab[left], vocab[right]] = (rank, vocab[left + right])
        characters = byte_characters()
        self.inner = [vocab[c] for c in characters]
        self.last = [vocab[c + self.end] for c in characters]
        self._special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")

    def merge(self, piece: bytes) -> list[int]:
        """The ids of one piece: best-ranked pairs merged first, from the left among equals."""
        ids = [self.inner[b] for b in piece]
        ids[-1] = self.last[piece[-1]]
        n, merges = len(ids), self.merges
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        queue = [(*found, i, ids[i], ids[i + 1]) for i in range(n - 1)
                 if (found := merges.get((ids[i], ids[i + 1])))]
        heapq.heapify(queue)
        while queue:
            _, merged, i, left, right = heapq.heappop(queue)
            j = after[i]
            if ids[i] != left or j >= n or ids[j] != right:
                continue  # stale: one of the two symbols has been merged since
            ids[i], ids[j] = merged, -1
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if found := merges.get((merged, ids[k])):
                    heapq.heappush(queue, (*found, i, merged, ids[k]))
            h = before[i]
            if h >= 0 and (found := merges.get((ids[h], merged))):
                heapq.heappush(queue, (*found, h, ids[h], merged))
        return [i for i in ids if i >= 0]

    def encode_word(self, word: str) -> list[int]:
        """The ids of a text without white space and special tokens."""
        return [i for piece in _PIECE.findall(normalise(word)) for i in self.merge(piece.encode())]

    def segments(self, text: str) -> list[str]:
        """The text cut at special tokens; every second part is one."""
        return self._special.split(text) if "<|" in text else [text]

    def decode(self, ids: list[int]) -> str:
        """The vocabulary strings of the ids, one space between them."""
        return " ".join(map(self.strings.__getitem__, ids))


class PackedWords(Remembered):
    """Word -> its ids as little-endian 32-bit integers, computed once and remembered."""

    def __init__(self, bpe: WordBpe):
        super().__init__()
        self.bpe = bpe

    def ids_of(self, word: str) -> list[int]:
        return self.bpe.encode_word(word)

    def __missing__(self, word: str) -> bytes:
        packed = np.array(self.ids_of(word), "<u4").tobytes()
        return self.remember(word, packed, len(packed))

    def encode(self, text: str) -> bytes:
        """All ids of a whole text, packed."""
        out = []
        for k, part in enumerate(self.bpe.segments(text)):
            if k % 2:
                out.append(self.bpe.special[part].to_bytes(4, "little"))
            else:
                out.extend(map(self.__getitem__, split_words(part)))
        return b"".join(out)


def load(path: str) -> PackedWords:
    """The encoder of a vocabulary file; a worker process loads it once."""
    return worker_cache(("encoder", path), lambda: PackedWords(WordBpe(path)))


def encode(docs: DataFrame, path: str | None = None, keep_ids: bool = False) -> DataFrame:
    """Encode every text and decode the ids again: one row per document.

    Columns: doc_id, n_tokens, ids_sha256 (of the ids as little-endian 32-bit integers),
    decoded_sha256 (of the decoded text) and, with ``keep_ids``, the ids themselves.
    A null or empty text has no tokens and decodes to an empty text.  Rows with
    equal doc_id are encoded each on its own; other columns are ignored.
    """
    path = vocabulary_path(path)

    def run(batches):
        words = load(path)
        for batch in slices(batches):
            rows = []
            for text in batch["text"].to_pylist():
                packed = words.encode(text)
                ids = np.frombuffer(packed, "<u4")
                row = [len(ids), hashlib.sha256(packed).hexdigest(),
                       hashlib.sha256(words.bpe.decode(ids.tolist()).encode()).hexdigest()]
                rows.append(row + [ids.astype("i4")] if keep_ids else row)
            kinds = [pa.int64(), pa.string(), pa.string(), pa.list_(pa.int32())]
            columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=False)]
            names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], names[:len(columns) + 1])

    return texts_of(docs).mapInArrow(run, ENCODED + (", ids array<int>" if keep_ids else ""))


def decode(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """doc_id and text of encoded documents (doc_id, ids); null ids decode to an empty text."""
    path = vocabulary_path(path)

    def run(batches):
        bpe = load(path).bpe
        for batch in slices(batches):
            texts = [bpe.decode(ids or []) for ids in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of the ids and of the decoded text of every document."""
    return encode(read_table(spark, tables_dir, "documents"))
