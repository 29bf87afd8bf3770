"""Exact copies of texts through an extendible-hash index.

A text's key is the head of the digest of its bytes without white space. The
directory maps leading key bits to buckets. It starts with one bucket; an overfull
bucket is split by one more bit, and the directory doubles when it has too few
bits for that. Each bucket thus covers a range of keys and is owned by one task,
which chains texts with the same key and compares their bytes. What the owners find
is kept as the index, one row per different text, in the shared checkpoint folder.

Copies are merged within each batch before anything moves. A text that makes up a
third of all rows reaches its owner as one row per batch, and its rows get
their result from a broadcast table, which groups of that size keep short.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm.common import stored

BLANKS = b" \t\n\v\f\r"
#: The directory never has more than 2**20 entries; from there on buckets grow with the input.
DIRECTORY_BITS = 20
KEY_BITS = 63
#: Groups with more than this share of all rows are looked up in a broadcast table of at most 1000 rows.
LARGE_SHARE = 1000


class Directory:
    """Leading key bits -> bucket."""

    def __init__(self) -> None:
        self.depth = 0
        self.buckets = np.zeros(1, np.int32)
        self.prefixes = [(0, 0)]  # each bucket's leading bits and how many they are

    def split(self, bucket: int) -> int:
        """Give the upper half of a bucket's keys to a new bucket and return it."""
        prefix, bits = self.prefixes[bucket]
        if bits == self.depth:
            self.buckets, self.depth = np.repeat(self.buckets, 2), self.depth + 1
        self.prefixes[bucket] = (2 * prefix, bits + 1)
        self.prefixes.append((2 * prefix + 1, bits + 1))
        span = 1 << (self.depth - bits - 1)
        self.buckets[(2 * prefix + 1) * span:(2 * prefix + 2) * span] = len(self.prefixes) - 1
        return len(self.prefixes) - 1

    def fill(self, sizes: np.ndarray, capacity: int) -> None:
        """Split until no bucket holds more than ``capacity``, given the size below each of 2**n key heads."""
        total, bits = np.concatenate([[0], np.cumsum(sizes)]), len(sizes).bit_length() - 1
        waiting = [0]
        while waiting:
            bucket = waiting.pop()
            prefix, used = self.prefixes[bucket]
            span = 1 << (bits - used)
            if used < bits and total[(prefix + 1) * span] - total[prefix * span] > capacity:
                waiting += [bucket, self.split(bucket)]

    def bucket_of(self, key: int) -> int:
        return int(self.buckets[key >> (KEY_BITS - self.depth)])


def key_of(digest: bytes, key_bits: int) -> int:
    """The leading ``key_bits`` of a digest as a number of ``KEY_BITS`` bits, the rest being 0."""
    cut = KEY_BITS - key_bits
    return int.from_bytes(digest[:8], "big") >> 1 >> cut << cut


def better(a: tuple, b: tuple) -> tuple:
    """Of two rows (code points, id), the longer text; ties go to the smaller id, a missing id last."""
    return min(a, b, key=lambda r: (-r[0], r[1] is None, r[1] or 0))


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bucket_bytes: int = 32 << 20,
                key_bits: int = KEY_BITS) -> DataFrame:
    """Find the rows whose texts are equal once all ASCII white space is deleted.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the copy that stays: the
    most code points, then the smallest id), ``group_size``, ``kept`` and
    ``text_sha256`` of the text without white space. A null text counts as empty, and all
    empty texts form one group. Rows that repeat both id and text stay or go together. Other
    columns are ignored; an empty table gives an empty result. Fewer ``key_bits``
    only make more texts share a key.
    """
    id_type = docs.schema[id_col].dataType
    slim = docs.select(docs[id_col].alias("doc_id"), docs[text_col].cast("binary").alias("text"),
                       F.coalesce(F.char_length(docs[text_col]), F.lit(0)).cast("long").alias("n_chars"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(t or b"").translate(None, BLANKS) for t in batch["text"].to_pylist()]
            found = [hashlib.sha256(t).digest() for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(found, pa.binary()), pa.array([key_of(d, key_bits) for d in found], pa.int64()),
                 pa.array(list(map(len, texts)), pa.int64())], ["doc_id", "digest", "key", "size"])

    rows = stored(slim.mapInArrow(digest, T.StructType([T.StructField("doc_id", id_type)]).add("digest", "binary")
                                  .add("key", "long").add("size", "long")))
    heads = rows.groupBy("key").agg(F.max("size").alias("size")).groupBy(
        F.shiftright("key", KEY_BITS - DIRECTORY_BITS).alias("head")).agg(F.sum("size").alias("size")).toPandas()
    sizes = np.zeros(1 << DIRECTORY_BITS, np.int64)
    sizes[heads["head"].to_numpy(np.int64)] = heads["size"]
    directory = Directory()
    directory.fill(sizes, bucket_bytes)
    shared = docs.sparkSession.sparkContext.broadcast(directory)

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The different texts of each batch, with their count and the copy to keep."""
        for batch in batches:
            found: dict[bytes, tuple] = {}
            for doc_id, text, n in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "n_chars")), strict=True):
                text = (text or b"").translate(None, BLANKS)
                count, best = found.get(text, (0, (n, doc_id)))
                found[text] = (count + 1, better(best, (n, doc_id)))
            keys = [key_of(hashlib.sha256(t).digest(), key_bits) for t in found]
            yield pa.RecordBatch.from_arrays(
                [pa.array([shared.value.bucket_of(k) for k in keys], pa.int32()), pa.array(keys, pa.int64()),
                 pa.array(list(found), pa.binary()), pa.array([c for c, _ in found.values()], pa.int64()),
                 pa.array([b[0] for _, b in found.values()], pa.int64()),
                 pa.array([b[1] for _, b in found.values()], batch["doc_id"].type)], ["bucket", "key", "text", "n", "n_chars", "doc_id"])

    entry = T.StructType().add("bucket", "integer").add("key", "long").add("text", "binary").add("n", "long").add("n_chars", "long")
    entries = slim.mapInArrow(enter, entry.add("doc_id", id_type))

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Walk a task's entries in key order; only the texts that share the current key are held."""
        chain: dict[bytes, tuple] = {}
        current = None
        for batch in batches:
            done = []
            for key, text, n, n_chars, doc_id in zip(*(batch[c].to_pylist() for c in ("key", "text", "n", "n_chars", "doc_id")), strict=True):
                if key != current:
                    done += chain.items()
                    chain, current = {}, key
                count, best = chain.get(text, (0, (n_chars, doc_id)))
                chain[text] = (count + n, better(best, (n_chars, doc_id)))
            yield settled(done, batch["doc_id"].type)
        if chain:
            yield settled(list(chain.items()), batch["doc_id"].type)

    def settled(done: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([hashlib.sha256(t).digest() for t, _ in done], pa.binary()), pa.array([best[1] for _, (_, best) in done], kind),
             pa.array([n for _, (n, _) in done], pa.int64())], ["digest", "keep_id", "group_size"])

    index = stored(entries.repartition("bucket").sortWithinPartitions("key").mapInArrow(
        own, T.StructType().add("digest", "binary").add("keep_id", id_type).add("group_size", "long")))
    groups = index.where("group_size > 1")
    limit = rows.count() // LARGE_SHARE
    large = F.broadcast(groups.where(F.col("group_size") > limit))
    small = groups.where(F.col("group_size") <= limit)
    found = rows.join(large, "digest").unionByName(rows.join(large, "digest", "left_anti").join(small, "digest", "left"), allowMissingColumns=True)
    size = F.coalesce("group_size", F.lit(1)).cast("long")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select("doc_id", keep.alias("keep_id"), size.alias("group_size"), F.col("doc_id").eqNullSafe(keep).alias("kept"),
                        F.lower(F.hex("digest")).alias("text_sha256"))
