"""Byte-pair encoding and decoding with a ``tokenizers`` vocabulary file.

A word's symbols form a doubly linked list; the merges possible between
neighbours wait in a priority queue ordered by merge rank, then place. Popping
the best one joins two symbols and queues the pairs the new symbol makes.
Entries whose symbols have changed since are stale and skipped, so a word of n
symbols takes O(n log n) steps. Decoding concatenates vocabulary strings.

Supported are files with the normalisers NFC, white space to one blank and
lower case, a split into words, letters standing for bytes, and word-end marks.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Distinct words whose ids one worker keeps; beyond it the memory starts anew.
MEMORY_WORDS = 600_000
#: Below this code point every engine agrees on what a letter is.
SETTLED = 0x530
ENCODED_SCHEMA = "doc_id string, n_tokens long, ids binary, decoded string"


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves; the others take the code
    points from 256 on, in order.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(rest)) for b in range(256)]


def later_letters() -> frozenset[str]:
    """Letters and numbers that the regex engine knows and ``unicodedata`` does not.

    Texts that hold one are normalised and split by the ``tokenizers`` library, whose
    tables know some of them as letters and others as signs.
    """
    unknown = "".join(c for c in map(chr, [*range(0xD800), *range(0xE000, 0x110000)]) if unicodedata.category(c) == "Cn")
    return frozenset(regex.findall(r"[\p{L}\p{N}]", unknown))


def settled_pattern(pattern: str) -> str:
    """The split pattern for texts below ``SETTLED``, with its classes written out for the faster standard engine."""
    for name in "LN":
        held = "".join(c for c in map(chr, range(SETTLED)) if unicodedata.category(c)[0] == name)
        pattern = pattern.replace(rf"\p{{{name}}}", held)
    return pattern.replace(r"[^\s", r"[^\x20\t-\r\x85\xa0")


def merge_word(symbols: list[str], ranks: dict[tuple[str, str], int]) -> list[str]:
    """Apply the merges to one word, lowest rank first, leftmost first on ties."""
    n = len(symbols)
    text: list[str | None] = list(symbols)
    before, after = list(range(-1, n - 1)), [*range(1, n), -1]
    queue = [(rank, i, a, b) for i, (a, b) in enumerate(zip(symbols, symbols[1:], strict=False))
             if (rank := ranks.get((a, b))) is not None]
    heapq.heapify(queue)
    while queue:
        _, i, left, right = heapq.heappop(queue)
        j = after[i]
        if text[i] != left or j < 0 or text[j] != right:
            continue  # stale: one of the two has been merged since
        text[i], text[j] = left + right, None
        after[i] = after[j]
        if after[j] >= 0:
            before[after[j]] = i
        for p, q in ((before[i], i), (i, after[i])):
            if p >= 0 and q >= 0 and (rank := ranks.get((text[p], text[q]))) is not None:
                heapq.heappush(queue, (rank, p, text[p], text[q]))
    return [s for s in text if s is not None]


class WordMemory(dict):
    """Word -> its ids as little-endian 32-bit bytes, worked out when first asked for."""

    def __init__(self, codec: "Codec"):
        super().__init__()
        self.codec = codec

    def __missing__(self, word: str) -> bytes:
        ids = self.codec.word_ids(word)
        if len(word) <= 64:
            if len(self) >= MEMORY_WORDS:
                self.clear()
            self[word] = ids
        return ids


class Codec:
    """Encoder and decoder for one vocabulary file's content."""

    def __init__(self, content: str):
        spec = json.loads(content)
        model = spec["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self.end = model.get("end_of_word_suffix") or ""
        self.ranks = {tuple(m.split(" ") if isinstance(m, str) else m): i for i, m in enumerate(model["merges"])}
        self.letters = byte_letters()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = {text: np.array([i], "<u4").tobytes() for text, i in special.items()}
        self.special_split = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self.strings = [""] * (max([*self.vocab.values(), *special.values()]) + 1)
        for text, i in [*self.vocab.items(), *special.items()]:
            self.strings[i] = text
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.settled_words = re.compile(settled_pattern(pattern))
        self.beyond = re.compile(f"[{chr(SETTLED)}-\U0010ffff]")
        self.later = later_letters()
        self.words = regex.compile(pattern)
        self.library = Tokenizer.from_str(content)
        self.memory = WordMemory(self)

    def word_ids(self, word: str) -> bytes:
        symbols = [self.letters[b] for b in word.encode("utf-8")]
        symbols[-1] += self.end
        return np.array([self.vocab[s] for s in merge_word(symbols, self.ranks) if s in self.vocab], "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a whole text, as little-endian unsigned 32-bit integers."""
        if self.special_split and any(s in text for s in self.special):
            return b"".join(self.special.get(part) or self._plain(part) for part in self.special_split.split(text))
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        if not text.isascii() and not self.later.isdisjoint(text):
            return b"".join(map(self.memory.__getitem__, self._library_words(text)))
        if not text.isascii():
            # letter by letter, so a capital sigma never takes its word-end form
            text = unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3")
        text, words = text.lower(), self.settled_words
        if not text.isascii() and self.beyond.search(text):
            words = self.words
        return b"".join(map(self.memory.__getitem__, words.findall(text)))

    def _library_words(self, text: str) -> list[str]:
        text = self.library.normalizer.normalize_str(text)
        return [text[start:end] for _, (start, end) in self.library.pre_tokenizer.pre_tokenize_str(text)]

    def decode(self, ids: bytes) -> str:
        """The vocabulary strings one after another, parted by blanks (the file names no decoder)."""
        return " ".join(map(self.strings.__getitem__, np.frombuffer(ids, "<u4").tolist()))


class LibraryCodec(Codec):
    """The same ids, with each new word merged by the ``tokenizers`` library instead of here."""

    def word_ids(self, word: str) -> bytes:
        return np.array([t.id for t in self.library.model.tokenize("".join(map(self.letters.__getitem__, word.encode("utf-8"))))], "<u4").tobytes()


@lru_cache(maxsize=2)
def codec_for(content: str, kind: type[Codec] = Codec) -> Codec:
    """One codec per worker process, kept from task to task."""
    return kind(content)


def vocabulary(path: str) -> str:
    """The vocabulary file's content, sent to the workers with each job (a few MB)."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode_documents(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text and decode it again.

    Returns one row per input row: ``doc_id``, ``n_tokens``, ``ids`` (binary,
    little-endian unsigned 32-bit) and ``decoded``. A null text counts as empty
    (no ids, empty string); other columns are ignored; repeated rows stay.
    """
    def run(batches: Iterator[pd.DataFrame], content) -> Iterator[pd.DataFrame]:
        codec = codec_for(content.value)
        for batch in batches:
            ids = [codec.encode(t or "") for t in batch["t"]]
            yield pd.DataFrame({"doc_id": batch["d"], "n_tokens": [len(x) // 4 for x in ids], "ids": ids,
                                "decoded": [codec.decode(x) for x in ids]})

    return _over_texts(docs, vocabulary_path, id_col, text_col, run, ENCODED_SCHEMA)


def token_digests(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """As ``encode_documents``, with SHA-256 digests in place of the ids and the decoded text.

    Digesting beside the encoder keeps ids and decoded texts out of the rows that leave Python.
    """
    def run(batches: Iterator[pd.DataFrame], content) -> Iterator[pd.DataFrame]:
        codec = codec_for(content.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["d"], batch["t"], strict=True):
                ids = codec.encode(text or "")
                rows.append((doc_id, len(ids) // 4, hashlib.sha256(ids).hexdigest(),
                             hashlib.sha256(codec.decode(ids).encode("utf-8")).hexdigest()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return _over_texts(docs, vocabulary_path, "doc_id", "text", run,
                       "doc_id string, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _over_texts(docs: DataFrame, vocabulary_path: str, id_col: str, text_col: str, run, schema: str) -> DataFrame:
    content = docs.sparkSession.sparkContext.broadcast(vocabulary(vocabulary_path))
    slim = docs.select(docs[id_col].cast("string").alias("d")  # as text, since nulls would turn numbers into floats
                       , docs[text_col].alias("t"))
    return slim.mapInPandas(lambda batches: run(batches, content), schema).withColumn("doc_id", F.col("doc_id").cast("long"))
