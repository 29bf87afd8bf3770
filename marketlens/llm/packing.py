"""Packing tokenised documents into as few fixed-length sequences as possible.

Only how many pieces there are of each length matters for a plan, and lengths
are bounded by the capacity, so the plan is made from that histogram alone
(at most ``capacity`` numbers, however large the corpus).

First the pieces are reduced, longest first: a small set of pieces sharing a
sequence is fixed for good when it dominates every other set that holds its longest
piece, that is, when any other packing can be changed to use it without needing
more sequences. Pieces for which no such set is certain are packed best-fit, longest first.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.bpe import LibraryCodec, codec_for, vocabulary
from marketlens.llm.common import global_positions

PIECE_SCHEMA = "doc_id string, piece int, start long, length long, ids_crc32 long"
PLACE_SCHEMA = "sequence_id long, offset long"


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Plan sequences for ``counts[length]`` pieces of each length.

    Returns (lengths in the sequence, number of such sequences) pairs that use every piece once.
    """
    left = Counter({n: c for n, c in counts.items() if c})
    plan: Counter[tuple[int, ...]] = Counter()
    _reduce(left, capacity, plan)
    _best_fit(left, capacity, plan)
    return sorted(plan.items(), reverse=True)


def _reduce(left: Counter, capacity: int, plan: Counter) -> None:
    """Fix dominating sets for the pieces of each length while there are any."""
    for longest in range(capacity, 0, -1):
        while left[longest]:
            room = capacity - longest
            lengths = sorted(n for n, c in left.items() if c > (n == longest))
            fitting = [n for n in lengths if n <= room]
            if not fitting:  # nothing fits beside it: alone it dominates
                fixed, times = (longest,), left[longest]
            else:
                partner = fitting[-1]
                small = fitting[0]
                two = 2 * small if left[small] - (small == longest) > 1 else small + (fitting[1] if len(fitting) > 1 else capacity)
                # an exact fit, or no two pieces fit together: the largest partner dominates
                if partner != room and two <= room:
                    break
                fixed = (longest, partner)
                times = left[longest] // 2 if partner == longest else min(left[longest], left[partner])
                if partner != room and small != partner:
                    times = min(times, max(1, left[partner]))
            plan[fixed] += times
            for n in fixed:
                left[n] -= times


def _best_fit(left: Counter, capacity: int, plan: Counter) -> None:
    """Place each piece, longest first, in the fullest open sequence with room for it."""
    open_by_room: list[Counter] = [Counter() for _ in range(capacity + 1)]
    open_by_room[capacity][()] = sum(left.values())  # as many empty sequences as could be needed
    for length in sorted((n for n, c in left.items() if c), reverse=True):
        rest = left.pop(length)
        room = length
        while rest:
            while not open_by_room[room]:
                room += 1
            held, available = open_by_room[room].popitem()
            # sequences that this length fills several times over take all of it at once
            fit = max(1, min(room // length, rest))
            times = min(available, rest // fit)
            if times < available:
                open_by_room[room][held] = available - times
            open_by_room[room - fit * length][held + (length,) * fit] += times
            rest -= fit * times
            room = length
    for groups in open_by_room:
        for held, times in groups.items():
            if held:
                plan[held] += times


def placement_runs(plan: list[tuple[tuple[int, ...], int]]) -> tuple[np.ndarray, ...]:
    """The plan as runs over all pieces sorted by length.

    Run ``i`` starts at piece ``starts[i]``; its pieces go to consecutive
    sequences from ``sequences[i]`` on, at place ``offsets[i]`` in each.
    """
    runs, first = [], 0
    for lengths, times in plan:
        offset = 0
        for n in lengths:
            runs.append((n, first, offset, times))
            offset += n
        first += times
    runs.sort(key=lambda r: r[0])
    table = np.array(runs, np.int64).reshape(-1, 4)
    return np.cumsum(table[:, 3]) - table[:, 3], table[:, 1], table[:, 2]


def cut_pieces(docs: DataFrame, vocabulary_path: str, capacity: int, end_id: int = 0,
               id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode each whole text, append ``end_id`` and cut it every ``capacity`` tokens.

    A null text counts as empty and gives one piece of one token.
    """
    content = docs.sparkSession.sparkContext.broadcast(vocabulary(vocabulary_path))
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = codec_for(content.value, LibraryCodec)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["d"], batch["t"], strict=True):
                ids = codec.encode(text or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    pieces = docs.select(docs[id_col].cast("string").alias("d"), docs[text_col].alias("t")).mapInPandas(run, PIECE_SCHEMA)
    return pieces.withColumn("doc_id", F.col("doc_id").cast("long"))


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row of ``pieces`` (``length`` from 1 to ``capacity``).

    Equal pieces are told apart by their place in the order of length, so repeated
    documents each get a place of their own. An empty table gives an empty result.
    """
    ordered = global_positions(pieces, ["length", "doc_id", "piece"], "_at")
    counts = {r["length"]: r["count"] for r in ordered.groupBy("length").count().collect()}
    starts, sequences, offsets = placement_runs(plan_sequences(counts, capacity))

    @F.pandas_udf(PLACE_SCHEMA)
    def place(at: pd.Series) -> pd.DataFrame:
        run = np.searchsorted(starts, at.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": sequences[run] + at.to_numpy() - starts[run], "offset": offsets[run]})

    return ordered.withColumn("_place", place("_at")).select(*pieces.columns, "_place.*")


def pack_documents(docs: DataFrame, vocabulary_path: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Cut ``docs`` into pieces and pack them into sequences of at most ``capacity`` tokens."""
    return pack_pieces(cut_pieces(docs, vocabulary_path, capacity, end_id), capacity)
