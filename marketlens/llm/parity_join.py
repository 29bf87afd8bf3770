"""Near-duplicate groups by an exact Jaccard join on word shingles.

A document's set of shingle hashes is dealt into blocks, and each block is the
XOR of its hashes. A shingle that only one of two documents holds changes one
block, so the number of unequal blocks is a lower bound of how many shingles
differ. Two documents of one size band that are similar enough differ in fewer
shingles than there are blocks: at least one block is equal, and an equi-join on
blocks finds every such pair. Candidates are then compared by parity bit
sketches, whose Hamming distance is a lower bound again, and at last by their sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components
from marketlens.llm.common import hash_filter, may_hold, stored

#: Words whose hashes one worker keeps at a time.
MEMORY_WORDS = 100_000
#: Bytes of shingle sets compared within one task at a time.
BLOCK_BYTES = 4_000_000
ODD = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """Word -> its 64-bit hash."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MEMORY_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


HASHES = WordHashes()


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct ``width``-word shingles, A-Z lower-cased.

    A shorter text is one shingle; a text without words has none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    h = np.fromiter(map(HASHES.__getitem__, words), np.uint64, len(words))
    n = max(len(h) - width + 1, min(len(h), 1))
    joined = h[:n].copy()
    for k in range(1, min(width, len(h))):
        joined = mix(joined) + h[k:n + k]
    return np.unique(mix(joined + np.uint64(min(width, len(h)))))


def fingerprint(shingles: np.ndarray) -> int | None:
    """One signed 64-bit number for a whole set; null for an empty one."""
    return int(mix(np.array([shingles.sum(dtype=np.uint64) ^ np.uint64(len(shingles))])).view(np.int64)[0]) if len(shingles) else None


def most_different(size: float, similarity: float) -> int:
    """The most shingles in which two sets of ``size`` at most can differ and still be ``similarity`` alike."""
    return int((1 - similarity) / (1 + similarity) * 2 * size + 1e-9)


def size_band(size: int, similarity: float) -> int:
    """Sets in bands further apart than one differ too much in size to be similar."""
    return int(math.log(size) / -math.log(similarity) + 1e-9)


def spare_blocks(differ: int, similarity: float) -> int:
    """How many blocks to add so that a document's empty ones can be left out.

    Twice the empty blocks expected of the smallest sets at a level, and one more.
    """
    per_block = similarity ** 2 * (1 + similarity) / (1 - similarity) / 2
    return math.ceil(2 * differ * math.exp(-per_block)) + 1


def block_keys(shingles: np.ndarray, similarity: float) -> np.ndarray:
    """The document's block values at its own size band and the next larger one.

    Similar sets lie in one band or in neighbouring ones, so they meet in the larger set's band.
    """
    band = size_band(len(shingles), similarity)
    keys = []
    for level in (band, band + 1):
        differ = most_different(similarity ** -(level + 1), similarity)
        if not differ:
            continue  # only equal sets are alike, and those share their fingerprint
        # similar sets share more than ``spare`` blocks, so one at least that is not empty
        spare = spare_blocks(differ, similarity)
        blocks = differ + 1 + spare
        owner = (shingles % np.uint64(blocks)).astype(np.uint16 if blocks < 1 << 16 else np.uint32)
        order = np.argsort(owner, kind="stable")
        held, first = np.unique(owner[order], return_index=True)
        values = np.bitwise_xor.reduceat(mix(shingles[order]), first)
        if blocks - len(held) > spare:
            held, values = np.arange(blocks), _spread(held, values, blocks)
        keys.append(mix(values + held.astype(np.uint64) * ODD + np.uint64(level)))
    return np.concatenate(keys) if keys else np.empty(0, np.uint64)


def _spread(held: np.ndarray, values: np.ndarray, blocks: int) -> np.ndarray:
    """All block values, 0 for the empty ones."""
    out = np.zeros(blocks, np.uint64)
    out[held] = values
    return out


def bit_sketches(sets: list[np.ndarray], words: int) -> np.ndarray:
    """Per set, ``64 * words`` bits; each shingle flips one."""
    bits = [np.bincount((s % np.uint64(64 * words)).astype(np.int64), minlength=64 * words) & 1 for s in sets]
    return np.packbits(np.array(bits, np.uint8), axis=1).view(np.uint64)


def unpacked(held: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Sizes and bits of sketches that ``sketched`` made, all folded to the width of the narrowest."""
    lengths = np.array([len(x) for x in held])
    width = lengths.min() // 8 - 1
    sizes, words = np.empty(len(held), np.int64), np.empty((len(held), width), np.uint64)
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        rows = np.frombuffer(b"".join([held[i] for i in at]), np.uint64).reshape(len(at), -1)
        sizes[at], rows = rows[:, 0], rows[:, 1:]
        while rows.shape[1] > width:
            rows = rows[:, :rows.shape[1] // 2] ^ rows[:, rows.shape[1] // 2:]
        words[at] = rows
    return sizes, words


def may_be_similar(a: Column, b: Column, similarity: float) -> Column:
    """False where the sketches ``a`` and ``b`` rule out that their sets are ``similarity`` alike."""
    @F.pandas_udf("boolean")
    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        out = np.zeros(len(a), bool)
        widths = np.minimum(a.map(len), b.map(len)).to_numpy()
        for width in np.unique(widths):
            at = np.flatnonzero(widths == width)
            sizes, words = unpacked([*a.iloc[at], *b.iloc[at]])
            (m, n), (x, y) = np.split(sizes, 2), np.split(words, 2)
            out[at] = ((np.minimum(m, n) >= similarity * np.maximum(m, n) - 1e-6)
                       & (np.bitwise_count(x ^ y).sum(1) <= (1 - similarity) / (1 + similarity) * (m + n) + 1e-6))
        return pd.Series(out)

    return compare(a, b)


def linked_by_sketch(nodes: np.ndarray, joined: np.ndarray, held: list[bytes], side: np.ndarray, similarity: float) -> Iterator[tuple[int, int]]:
    """Links between sets whose sketches do not rule out that they are similar."""
    yield from _links(nodes, joined, *unpacked(held), side, similarity, None)


def linked_by_sets(nodes: np.ndarray, joined: np.ndarray, held: list[bytes], side: np.ndarray, similarity: float) -> Iterator[tuple[int, int]]:
    """Links between sets that are at least ``similarity`` alike."""
    sets = [np.frombuffer(x, np.uint64) for x in held]
    sizes = np.array([len(s) for s in sets])
    sketches = bit_sketches(sets, max(4, most_different(sizes.max(), similarity) // 16))
    yield from _links(nodes, joined, sizes, sketches, side, similarity, sets)


def _links(nodes: np.ndarray, joined: np.ndarray, sizes: np.ndarray, sketches: np.ndarray, side: np.ndarray, similarity: float,
           sets: list[np.ndarray] | None) -> Iterator[tuple[int, int]]:
    """Links that join all sets connected by similar pairs.

    Sets with one value in ``joined`` are linked already. With two sides, only pairs across
    them are compared. Pairs already joined are skipped, so there are fewer links than sets.
    """
    _, root, members = np.unique(joined, return_inverse=True, return_counts=True)
    # every pair left to compare has a set outside the largest group, which comes last
    order = np.argsort(root == members.argmax(), kind="stable")
    root, nodes, sizes, sketches, side = root[order], nodes[order], sizes[order], sketches[order], side[order]
    sets = sets and [sets[i] for i in order]
    across = len(np.unique(side)) > 1
    for i in range(len(sizes) - members.max()):
        small, large = np.minimum(sizes[i], sizes[i + 1:]), np.maximum(sizes[i], sizes[i + 1:])
        open_ = (root[i + 1:] != root[i]) & (small >= similarity * large - 1e-6)
        if across:
            open_ &= side[i + 1:] != side[i]
        rest = np.flatnonzero(open_) + i + 1
        apart = np.bitwise_count(sketches[rest] ^ sketches[i]).sum(1)
        for j in rest[apart <= (1 - similarity) / (1 + similarity) * (sizes[i] + sizes[rest]) + 1e-6]:
            if root[i] == root[j]:
                continue
            if sets is not None:
                shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * shared < round(100 * similarity) * (sizes[i] + sizes[j] - shared):
                    continue
            root[root == root[j]] = root[i]
            yield int(nodes[i]), int(nodes[j])


def sketched(described: DataFrame) -> DataFrame:
    """``node`` and ``held`` (size and bit sketch) of each different set with ``shingles``.

    A sketch has a power of two of words, and about as many bits as its set has shingles.
    """
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            held = []
            for shingles in batch["shingles"].map(lambda x: np.frombuffer(x, np.uint64)):
                bits = bit_sketches([shingles], 1 << ((len(shingles) - 1) // 64).bit_length())[0]
                held.append(np.array([len(shingles)], np.uint64).tobytes() + bits.tobytes())
            yield pd.DataFrame({"node": batch["node"], "held": held})

    rows = described.where("shingles is not null").select("node", "shingles").mapInPandas(sketch, "node long, held binary")
    return rows.groupBy("node").agg(F.first("held").alias("held"))


def close_groups(described: DataFrame, meetings: DataFrame, similarity: float) -> DataFrame:
    """``node`` and ``component`` of the sets connected by pairs that share a block and whose sketches are close.

    Only sets that meet in a block are compared, never all that a chain of blocks connects:
    such chains run through most of a large table. Each set is first compared with the smallest and the
    largest of its block, which settles most blocks; the others are compared in full.
    """
    sketches = stored(sketched(described))
    ends = F.array(F.element_at("nodes", 1), F.element_at("nodes", -1))
    pairs = (meetings.select("nodes", F.explode(ends).alias("end")).select("end", F.explode("nodes").alias("node")).where("end != node")
             .select(F.least("end", "node").alias("a"), F.greatest("end", "node").alias("b")).distinct())
    near = stored(pairs.join(sketches.select(F.col("node").alias("a"), F.col("held").alias("x")), "a")
                  .join(sketches.select(F.col("node").alias("b"), F.col("held").alias("y")), "b")
                  .where(may_be_similar(F.col("x"), F.col("y"), similarity)).select("a", "b"))
    linked = stored(connected_components(near))
    # in a block of up to three sets, every pair has one of its ends
    members = (meetings.where(F.size("nodes") > 3).select(F.xxhash64("nodes").alias("block"), F.explode("nodes").alias("node"))
               .join(linked, "node", "left").select("block", "node", F.coalesce("component", "node").alias("joined")))
    unsettled = members.groupBy("block").agg(F.min("joined").alias("low"), F.max("joined").alias("high")).where("low != high").select("block")
    held = members.join(unsettled, "block").join(sketches, "node").select(F.col("block").alias("component"), "node", "joined", "held")
    more = compare_parts(stored(held), similarity, linked_by_sketch)
    return connected_components(linked.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))


def compare_parts(held: DataFrame, similarity: float, links) -> DataFrame:
    """Links (``a``, ``b``) within each ``component`` of ``held``, a large one compared in pairs of parts of bounded size.

    Rows with the same ``joined`` are linked already and not compared.
    """
    parts = held.groupBy("component").agg(F.ceil(F.sum(F.length("held")) / BLOCK_BYTES).cast("int").alias("parts"), F.count("*").alias("n")).where("n > 1")
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    dealt = (held.join(parts, "component").withColumn("part", part)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("component", F.least("part", "other").alias("p"), F.greatest("part", "other").alias("q"), "part", "node", "joined", "held"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def found(rows: list[tuple]) -> Iterator[tuple[int, int]]:
            sides, nodes, joined, values = zip(*rows, strict=True)
            return links(np.array(nodes), np.array(joined), list(values), np.array(sides), similarity)

        last, rows, out = None, [], []
        for batch in batches:
            for component, p, q, *row in batch.itertuples(index=False):
                if (component, p, q) != last and rows:
                    out.extend(found(rows))
                    rows = []
                last = (component, p, q)
                rows.append(row)
            yield pd.DataFrame(out, columns=["a", "b"], dtype="int64")
            out = []
        if rows:
            yield pd.DataFrame(list(found(rows)), columns=["a", "b"], dtype="int64")

    return dealt.repartition("component", "p", "q").sortWithinPartitions("component", "p", "q").mapInPandas(compare, "a long, b long")


def shared_blocks(texts: DataFrame, width: int, similarity: float) -> DataFrame:
    """The sorted ``nodes`` of all sets that share a block, each group of them once."""
    def emit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for batch in batches:
            for at in range(0, len(batch), 500):
                keys, nodes = [], []
                for text in batch["t"].iloc[at:at + 500]:
                    shingles = shingle_set(text, width)
                    node = fingerprint(shingles)
                    if node is None or node in seen:
                        continue  # a copy would only repeat the same blocks
                    if len(seen) < MEMORY_WORDS:
                        seen.add(node)
                    keys.append(block_keys(shingles, similarity).view(np.int64))
                    nodes.append(np.full(len(keys[-1]), node))
                if keys:
                    yield pd.DataFrame({"key": np.concatenate(keys), "node": np.concatenate(nodes)})

    blocks = texts.mapInPandas(emit, "key long, node long")
    # dealt out before grouping, since few keys occur twice in one task
    met = blocks.repartition("key").groupBy("key").agg(F.collect_set("node").alias("nodes")).where(F.size("nodes") > 1)
    return met.select(F.array_sort("nodes").alias("nodes")).distinct()


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                      similarity: float = 0.8) -> DataFrame:
    """Group all documents connected by pairs whose shingle sets are at least ``similarity`` alike.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest ``doc_id`` that links lead to), ``group_key`` (the same number for all
    rows of a group, null without words) and ``text_hash``. Texts that are null or have no word
    form no link; equal texts always do, also very short ones. Rows without an id keep
    a null id unless linked to one with an id.
    """
    texts = docs.select(docs[id_col].cast("string").alias("d"), docs[text_col].alias("t"))
    meetings = stored(shared_blocks(texts.select("t"), width, similarity))
    busy = docs.sparkSession.sparkContext.broadcast(hash_filter(meetings.select(F.explode("nodes"))))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["d"], batch["t"], strict=True):
                shingles = shingle_set(text, width)
                node = fingerprint(shingles)
                compared = node is not None and may_hold(busy.value, np.int64(node))
                rows.append((doc_id, len(shingles), node, shingles.tobytes() if compared else None))
            frame = pd.DataFrame(rows, columns=["doc_id", "n_shingles", "node", "shingles"], dtype=object)
            yield frame.assign(node=pd.array([r[2] for r in rows], "Int64"), text_hash=batch["h"].to_numpy())

    described = stored(texts.withColumn("h", F.xxhash64("t"))
                       .mapInPandas(describe, "doc_id string, n_shingles long, node long, shingles binary, text_hash long")
                       .withColumn("doc_id", F.col("doc_id").cast("long")))
    # sketches are a small part of the sets' size, and tell most pairs apart before any set moves
    close = close_groups(described, meetings, similarity)
    held = (described.where("shingles is not null").select("node", "shingles").join(close, "node")
            .groupBy("node").agg(F.first("component").alias("component"), F.col("node").alias("joined"), F.first("shingles").alias("held")))
    joined = connected_components(compare_parts(held, similarity, linked_by_sets))
    rooted = described.select("doc_id", "n_shingles", "node", "text_hash").join(joined, "node", "left").withColumn("root", F.coalesce("component", "node"))
    lowest = rooted.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("lowest"))
    return rooted.join(lowest, "root", "left").select("doc_id", "n_shingles", F.coalesce("lowest", "doc_id").alias("component_id"),
                                                      F.col("root").alias("group_key"), "text_hash")


def without_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                        similarity: float = 0.8) -> DataFrame:
    """Keep one row of each group that ``similar_documents`` finds, with all its columns.

    That with the smallest id stays, one without an id only where no other has one;
    between equal ids the text's hash decides, and of rows equal in both any one stays.
    Different texts that share an id are told apart. Rows without words all stay.
    """
    def key(doc_id: Column, text_hash: Column) -> Column:
        return F.struct(doc_id.isNull().alias("no_id"), F.coalesce(doc_id, F.lit(0)).alias("id"), text_hash.alias("text_hash"))

    groups = similar_documents(docs, id_col, text_col, width, similarity).where("group_key is not null")
    rows = stored(groups.groupBy("group_key", key(F.col("doc_id"), F.col("text_hash")).alias("_key")).agg(F.count("*").alias("n")))
    first = rows.groupBy("group_key").agg(F.min("_key").alias("first"))
    marked = stored(rows.join(first, "group_key").select("_key", (F.col("_key") == F.col("first")).alias("stays"), "n")
                    .where("not stays or n > 1"))
    keyed = docs.withColumn("_key", key(docs[id_col].cast("long"), F.xxhash64(docs[text_col])))
    single = keyed.join(marked.select("_key"), "_key", "left_anti").drop("_key")
    repeated = marked.where("stays").select("_key")
    if repeated.isEmpty():
        return single
    return single.unionByName(keyed.join(repeated, "_key").dropDuplicates(["_key"]).drop("_key"))
