"""Aligning the tokens that two tokenizers cut from the same text.

Tokens of the two sides are linked where their bytes overlap. Every token points
to the farthest-right token it overlaps; following these pointers leads to the last
token of its group, where both sides end together. Instead of walking, each round
replaces all pointers by the pointers of what they point to, so a chain of n
tokens takes log n rounds over whole arrays.

Neither tokenizer joins anything across a single blank between two other
characters, so texts are cut there and each different piece is encoded and aligned
once per worker.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm.common import stored

#: How the byte-level vocabulary cuts a text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE_ENDS = re.compile(r"(?<=\S) (?=\S)")
#: Pieces one worker remembers; beyond it the memory starts anew. Longer pieces are not kept.
MEMORY_PIECES = 400_000
KEPT_LENGTH = 64
#: Pair counts in one broadcast table (24 bytes each); more are applied part after part.
PAIRS_AT_ONCE = 4_000_000
#: What follows an id in a group's description: another of its side, the other side, the next group, or nothing.
ID_ENDS = (b",", b"|", b";", b"")


class Piece(NamedTuple):
    """The alignment of one piece of text."""

    n_a: int
    n_b: int
    n_groups: int
    links: bytes  # id pairs as 32-bit numbers, one per overlapping pair of tokens
    groups: bytes  # ids of both sides, group by group


def farthest_right(ends_a: np.ndarray, ends_b: np.ndarray) -> np.ndarray:
    """The last token of each token's group, all tokens of side A numbered before those of side B."""
    next_b, next_a = np.searchsorted(ends_b, ends_a), np.searchsorted(ends_a, ends_b)
    own = len(ends_a) + np.arange(len(ends_b))
    target = np.concatenate([len(ends_a) + next_b, np.where(ends_a[next_a] == ends_b, own, next_a)])
    while True:
        further = target[target]
        if np.array_equal(further, target):
            return target
        target = further


class Aligner:
    """Both tokenizers and the pieces aligned so far."""

    def __init__(self, ranks_path_content: bytes, model: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_path_content.splitlines())}
        self.a = tiktoken.Encoding("words", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.b.get_piece_size()
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode("utf-8")
                        for i, p in enumerate(map(self.b.id_to_piece, range(size)))]
        self.length_a = np.zeros(max(ranks.values()) + 1, np.int64)
        self.length_a[list(ranks.values())] = list(map(len, ranks))
        self.length_b = np.array(list(map(len, self.bytes_b)), np.int64)
        self.width = size
        self.described = [str(i).encode() + end for end in ID_ENDS for i in range(max(len(self.length_a), size))]
        self.memory: dict[str, Piece | None] = {}

    def pieces(self, texts: list[str | None]) -> Iterator[list[Piece] | None]:
        """The aligned pieces of each text; None where it is null or empty, or one side does not give back its bytes."""
        cut = [PIECE_ENDS.split(t) if t else [] for t in texts]
        if len(self.memory) > MEMORY_PIECES:
            self.memory.clear()
        new = list({p for pieces in cut for p in pieces} - self.memory.keys())
        found = dict(zip(new, self.align(new), strict=True)) if new else {}
        self.memory.update((p, a) for p, a in found.items() if len(p) <= KEPT_LENGTH)
        for pieces in cut:
            aligned = [found[p] if p in found else self.memory[p] for p in pieces]
            yield aligned if aligned and None not in aligned else None

    def align(self, texts: list[str]) -> list[Piece | None]:
        """Encode and align many pieces at once; each counts with the blank before it."""
        target = [b" " + t.encode("utf-8") for t in texts]
        ids_a = [self.a.encode_ordinary(" " + t) for t in texts]
        ids_b = self.b.encode(texts, num_threads=1)
        good = [b"".join(map(self.bytes_b.__getitem__, b)) == t and a for a, b, t in zip(ids_a, ids_b, target, strict=True)]
        if not all(good):
            kept = iter(self.align([t for t, g in zip(texts, good, strict=True) if g]) if any(good) else [])
            return [next(kept) if g else None for g in good]
        a, b = (np.array([i for ids in side for i in ids], np.int64) for side in (ids_a, ids_b))
        ends_a, ends_b = np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b])
        last = farthest_right(ends_a, ends_b)
        # links: for each token of side A, all of side B from the one at its first byte to the one at its last
        first_b = np.searchsorted(ends_b, ends_a - self.length_a[a], "right")
        spans = np.searchsorted(ends_b, ends_a) - first_b + 1
        begins = np.cumsum(spans) - spans
        linked = np.repeat(first_b - begins, spans) + np.arange(spans.sum())
        links = (np.repeat(a, spans) * self.width + b[linked]).astype("<u4").tobytes()
        # groups: all tokens by group, then side, then place
        order = np.argsort(last, kind="stable")
        group, side, ids = last[order], order >= len(a), np.concatenate([a, b])[order]
        same_group, same_side = group[1:] == group[:-1], side[1:] == side[:-1]
        end = np.append(np.where(same_group, np.where(same_side, 0, 1), 2), 3)
        text_of = np.cumsum(np.array(list(map(len, ids_a))) + list(map(len, ids_b)))
        end[text_of - 1] = 3
        words = list(map(self.described.__getitem__, (end * (len(self.described) // len(ID_ENDS)) + ids).tolist()))
        ends_group = np.concatenate([[0], np.cumsum(end >= 2)[text_of - 1]])
        link_at = np.concatenate([[0], np.cumsum(spans)[np.cumsum(list(map(len, ids_a))) - 1]]) * 4
        out, at = [], 0
        for i, (x, y) in enumerate(zip(ids_a, ids_b, strict=True)):
            out.append(Piece(len(x), len(y), int(ends_group[i + 1] - ends_group[i]), links[link_at[i]:link_at[i + 1]],
                             b"".join(words[at:text_of[i]])))
            at = text_of[i]
        return out


@lru_cache(maxsize=1)
def aligner_for(ranks: bytes, model: bytes) -> Aligner:
    """One aligner per worker process, kept from task to task."""
    return Aligner(ranks, model)


def _links(pieces: list[Piece]) -> np.ndarray:
    return np.frombuffer(b"".join([p.links for p in pieces]), "<u4")


def _texts(batches: Iterator[pa.RecordBatch], step: int = 500) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), step):
            yield batch.slice(at, step)


def aligned_documents(docs: DataFrame, ranks: bytes, model: bytes) -> DataFrame:
    """Encode and align every text once: its figures, its different id pairs (``pairs``) and how often each is linked (``times``)."""
    shared = docs.sparkSession.sparkContext.broadcast((ranks, model))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = aligner_for(*shared.value)
        for batch in _texts(batches):
            rows = []
            for pieces in aligner.pieces(batch["text"].to_pylist()):
                if not pieces:
                    rows.append((0, 0, 0, 0, "", b"", b""))
                    continue
                links = _links(pieces)
                pairs, times = np.unique(links, return_counts=True)
                digest = hashlib.sha256(b";".join([p.groups for p in pieces])).hexdigest()
                rows.append((sum([p.n_a for p in pieces]), sum([p.n_b for p in pieces]), sum([p.n_groups for p in pieces]), len(links), digest,
                             pairs.tobytes(), times.astype("<u4").tobytes()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, zip(*rows, strict=True))], schema.names)

    schema = T.StructType([docs.schema["doc_id"], *[T.StructField(c, T.LongType()) for c in ("n_a", "n_b", "n_groups", "n_links")]])
    schema = schema.add("groups_sha256", "string").add("pairs", "binary").add("times", "binary")
    return docs.mapInArrow(align, schema)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair, n``: in how many documents each pair of ids is linked, added up within each task before it moves."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in _texts(batches, 2000):
            seen = np.concatenate([pairs, np.frombuffer(b"".join(batch["pairs"].to_pylist()), "<u4")])
            pairs, places = np.unique(seen, return_inverse=True)
            counts = np.bincount(places, np.concatenate([counts, np.ones(len(seen) - len(counts))]), len(pairs)).astype(np.int64)
            if len(pairs) > PAIRS_AT_ONCE:
                yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "n"])
                pairs, counts = pairs[:0], counts[:0]
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "n"])

    return aligned.select("pairs").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def add_counts(aligned: DataFrame, table: tuple[np.ndarray, np.ndarray, np.ndarray]) -> DataFrame:
    """Add what one part of the pair counts (sorted pairs, documents, whether best) gives to ``n_best`` and ``count_sum``."""
    found = aligned.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf("n_best long, count_sum long")
    def sums(held: pd.Series, times: pd.Series) -> pd.DataFrame:
        pairs, n, best = found.value
        out = []
        for p, t in zip(held, times, strict=True):
            p, t = np.frombuffer(p, "<u4"), np.frombuffer(t, "<u4").astype(np.int64)
            at = np.minimum(np.searchsorted(pairs, p), len(pairs) - 1)
            t = np.where(pairs[at] == p, t, 0)
            out.append((int(t @ best[at]), int(t @ n[at])))
        return pd.DataFrame(out, columns=["n_best", "count_sum"])

    return aligned.withColumn("_more", sums("pairs", "times")).withColumns(
        {c: F.col(c) + F.col(f"_more.{c}") for c in ("n_best", "count_sum")}).drop("_more")


def align_tokens(docs: DataFrame, ranks_path: str, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align each text's tokens of a byte-level vocabulary (A) and a sentencepiece model (B).

    ``ranks_path`` is the vocabulary's rank file. Returns per input row ``doc_id``, the numbers of tokens
    ``n_a`` and ``n_b``, of groups and of links, ``n_best`` (links whose pair is linked in more documents than any
    other of its A id, ties included), ``count_sum`` (the documents of each link's pair, added up) and
    ``groups_sha256``, the digest of ``a1,a2|b1;...`` with the ids of each group. A text that is null or empty, or
    that B does not give back byte for byte, has zeros and an empty digest. Other columns
    are ignored and repeated rows stay; an empty table gives an empty result.
    """
    with open(ranks_path, "rb") as ranks, open(model_path, "rb") as model:
        files = ranks.read(), model.read()
    width = sentencepiece.SentencePieceProcessor(model_proto=files[1]).get_piece_size()
    slim = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))
    aligned = stored(aligned_documents(slim, *files))
    counts = stored(pair_counts(aligned).withColumn("a", F.expr(f"pair div {width}")))
    top = counts.groupBy("a").agg(F.max("n").alias("top"))  # one row per id of A at most
    marked = counts.join(F.broadcast(top), "a").select("pair", "n", (F.col("n") == F.col("top")).alias("best"))
    done = aligned.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    parts = -(-counts.count() // PAIRS_AT_ONCE)
    for part in range(parts):
        table = marked.where(F.col("pair") % parts == part).toPandas().sort_values("pair")
        if len(table):
            done = add_counts(done, tuple(table[c].to_numpy(np.int64) for c in ("pair", "n", "best")))
    return done.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
