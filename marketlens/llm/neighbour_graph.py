"""Approximate nearest neighbours on neighbour graphs.

The vectors are dealt at random into parts that fit a task, and each part gets its own graph:
vectors meet in small groups around sampled centres, and each links to the nearest it met and
to those that link to it. A query walks the graph of every part, always on from its nearest nodes
not yet visited, until none of them is left. The nearest nodes of all walks are ranked by their exact distance.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from marketlens.llm.common import stored

FOUND_SCHEMA = "node long, ids array<long>, gaps array<float>"
PART_VALUES = 1 << 24  # components of all vectors in a part: 64 MB
GROUP_ROWS = 1024


def valid(vector: Column) -> Column:
    """True for vectors with finite components that are not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def packed(vector: Column | str, scale: float = 1.0) -> Column:
    """Single-precision bytes of ``vector / scale``, enough to build and walk the graph; components beyond 10,000 are cut to it."""
    @F.pandas_udf(BinaryType())
    def pack(vectors: pd.Series) -> pd.Series:
        return vectors.map(lambda v: np.clip(np.asarray(v, float) / scale, -1e4, 1e4).astype(np.float32).tobytes())

    return pack(vector)


def matrix(codes: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(codes), np.float32).reshape(len(codes), -1)


def gaps_between(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of ``a`` and ``b``."""
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)


def nearest_met(vectors: np.ndarray, degree: int, meetings: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and squared distances of the ``degree`` nearest rows that each row meets; -1 where there are fewer.

    A row meets others at its ``meetings`` nearest centres. The rows at a crowded centre are split into several groups.
    """
    n, draw = len(vectors), np.random.default_rng(0)
    centres = vectors[draw.choice(n, -(-n // GROUP_ROWS), replace=False)]
    meetings = min(meetings, len(centres))
    at = np.concatenate([np.argpartition(gaps_between(some, centres), meetings - 1, axis=1)[:, :meetings]
                         for some in np.array_split(vectors, -(-n * len(centres) // 4_000_000))]).ravel()
    ids, gaps = np.full((n, meetings * degree), -1, np.int32), np.full((n, meetings * degree), np.inf, np.float32)
    by_centre = np.argsort(at, kind="stable")
    for crowd in np.split(by_centre, np.flatnonzero(np.diff(at[by_centre])) + 1):
        for group in np.array_split(draw.permutation(crowd), -(-len(crowd) // (2 * GROUP_ROWS))):
            row, k = group // meetings, min(degree, len(group) - 1)
            if not k:
                continue
            between = gaps_between(vectors[row], vectors[row])
            np.fill_diagonal(between, np.inf)
            near = np.argpartition(between, k - 1, axis=1)[:, :k]
            place = (group % meetings * degree)[:, None] + np.arange(k)
            ids[row[:, None], place], gaps[row[:, None], place] = row[near], np.take_along_axis(between, near, 1)
    for some in np.array_split(np.arange(n), -(-n // 20_000)):  # two rows may have met more than once
        order = np.argsort(ids[some], axis=1)
        found, far = np.take_along_axis(ids[some], order, 1), np.take_along_axis(gaps[some], order, 1)
        far[:, 1:][found[:, 1:] == found[:, :-1]] = np.inf
        order = np.argsort(far, axis=1)
        ids[some], gaps[some] = np.take_along_axis(found, order, 1), np.take_along_axis(far, order, 1)
    ids[np.isinf(gaps)] = -1
    return ids[:, :degree], gaps[:, :degree]


def both_ways(links: list[np.ndarray], vectors: np.ndarray) -> np.ndarray:
    """``links`` as one row per node, with as many links back to the nearest nodes that list it; -1 fills the rest.

    Without them a walk cannot reach nodes that no list holds.
    """
    n, sizes = len(links), np.array([len(found) for found in links])
    width = max(1, int(sizes.max()))
    row, to = np.repeat(np.arange(n), sizes), np.concatenate(links)
    out = np.full((n, 2 * width), -1, np.int32)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = to
    gaps = np.concatenate([((vectors[a] - vectors[b]) ** 2).sum(1) for a, b in zip(
        *(np.array_split(x, -(-len(row) // 100_000) or 1) for x in (row, to)), strict=True)])
    order = np.lexsort((gaps, to))
    row, to = row[order], to[order]
    rank = np.arange(len(to)) - np.searchsorted(to, to)
    out[to[rank < width], width + rank[rank < width]] = row[rank < width]
    return out


def walk_part(queries: np.ndarray, vectors: np.ndarray, links: np.ndarray, width: int, step: int = 16) -> tuple[np.ndarray, np.ndarray]:
    """Walk one graph for all ``queries`` together; returns the ``width`` nearest rows found for each, and their squared distances.

    Walks start from the nearest among every sixteenth row. Each step visits the links of the ``step`` nearest
    rows not yet visited; a walk ends when the whole pool has been visited.
    """
    n, starts = len(vectors), np.arange(0, len(vectors), 16)
    squares, own = (vectors * vectors).sum(1), (queries * queries).sum(1)
    gaps = gaps_between(queries, vectors[starts])
    nearest = np.argsort(gaps, axis=1)[:, :width]
    ids, gaps = starts[nearest], np.take_along_axis(gaps, nearest, 1)
    done, live = np.zeros(ids.shape, bool), np.arange(len(queries))
    met = np.zeros(len(queries) * n, np.int32)  # -1: this query has met this row
    met[live[:, None] * n + ids] = -1
    all_ids, all_gaps = np.full((len(queries), width), -1), np.full((len(queries), width), np.inf, np.float32)
    while len(live):
        ahead = np.argsort(np.where(done, np.inf, gaps), axis=1)[:, :step]
        row, place = np.nonzero(~np.take_along_axis(done, ahead, 1))
        place = ahead[row, place]
        done[row, place] = True
        to, row = links[ids[row, place]].ravel(), np.repeat(row, links.shape[1])
        row, to = row[to >= 0], to[to >= 0]
        cell = live[row] * n + to
        row, to, cell = (x[met[cell] >= 0] for x in (row, to, cell))
        turn = np.arange(len(cell), dtype=np.int32)
        met[cell] = turn
        once = met[cell] == turn  # several rows may link to the same one
        row, to = row[once], to[once]
        met[cell] = -1
        gap = np.maximum(squares[to] + own[live[row]] - 2 * np.einsum("ij,ij->i", vectors[to], queries[live[row]]), 0)
        if ids.shape[1] == width:
            nearer = gap < gaps.max(1)[row]
            row, to, gap = row[nearer], to[nearer], gap[nearer]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        more = (len(live), int(place.max(initial=-1)) + 1)
        new_ids, new_gaps = np.full(more, -1), np.full(more, np.inf, np.float32)
        new_ids[row, place], new_gaps[row, place] = to, gap
        ids, gaps, done = np.c_[ids, new_ids], np.c_[gaps, new_gaps], np.c_[done, new_ids < 0]
        if ids.shape[1] > width:
            near = np.argpartition(gaps, width - 1, axis=1)[:, :width]
            ids, gaps, done = (np.take_along_axis(x, near, 1) for x in (ids, gaps, done))
        ended = done.all(1)
        all_ids[live[ended], :ids.shape[1]], all_gaps[live[ended], :ids.shape[1]] = ids[ended], gaps[ended]
        ids, gaps, done, live = ids[~ended], gaps[~ended], done[~ended], live[~ended]
    return all_ids, all_gaps


def by_part(rows: DataFrame, parts: int) -> DataFrame:
    """``rows`` dealt by their ``part``; with more partitions than parts, few of them share a task."""
    return rows.repartition(4 * parts, "part")


def part_of(node: str, parts: int) -> Column:
    return F.pmod(F.xxhash64(node), F.lit(parts)).cast("int").alias("part")


def build_graph(nodes: DataFrame, degree: int, parts: int = 1) -> DataFrame:
    """A neighbour list (``node``, ``ids``, ``gaps``) for every row of ``nodes`` (``node``, ``code``), from the rows of its part."""
    def link(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("node")
        names = rows["node"].to_numpy()
        ids, gaps = nearest_met(matrix(rows["code"]), degree)
        return pd.DataFrame({"node": names, "ids": [names[i[i >= 0]] for i in ids], "gaps": [g[i >= 0] for i, g in zip(ids, gaps, strict=True)]})

    return by_part(nodes.select(part_of("node", parts), "node", "code"), parts).groupBy("part").applyInPandas(link, FOUND_SCHEMA)


def walk(queries: DataFrame, graph: DataFrame, nodes: DataFrame, width: int, parts: int = 1, keep: int | None = None) -> DataFrame:
    """Walk the graph of every part for each query; returns ``node`` (the query's) with the ``ids`` and ``gaps`` of other nodes, nearest first.

    A walk holds ``width`` nodes. There is one row for each query and part, with the ``keep`` nearest (all by default).
    """
    def run(lists: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        asks = rows["asks"].to_numpy(bool)
        asked, rows = rows[asks], rows[~asks].sort_values("node")
        out = []
        if len(asked) and len(rows):
            names, vectors, wanted = rows["node"].to_numpy(), matrix(rows["code"]), matrix(asked["code"])
            lists = lists.sort_values("node")["ids"]
            ends = np.cumsum([len(i) for i in lists])[:-1]
            links = both_ways(np.split(np.searchsorted(names, np.concatenate(lists.to_list())), ends), vectors)
            for some in np.array_split(np.arange(len(asked)), -(-len(asked) * len(names) // 8_000_000)):
                for query, ids, gaps in zip(asked["node"].to_numpy()[some], *walk_part(wanted[some], vectors, links, width), strict=True):
                    order = np.argsort(gaps, kind="stable")
                    order = order[(ids[order] >= 0) & (names[ids[order]] != query)][:keep]
                    out.append((query, names[ids[order]], gaps[order]))
        return pd.DataFrame(out, columns=["node", "ids", "gaps"])

    rows = nodes.select(part_of("node", parts), "node", "code", F.lit(False).alias("asks")).union(
        queries.select(F.explode(F.sequence(F.lit(0), F.lit(parts - 1))), "node", "code", F.lit(True)))
    lists = graph.select(part_of("node", parts), "node", "ids")
    return by_part(lists, parts).groupBy("part").cogroup(by_part(rows, parts).groupBy("part")).applyInPandas(run, FOUND_SCHEMA)


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding",
                       degree: int = 24, width: int = 160) -> DataFrame:
    """The ``k`` nearest rows found for each row of ``vectors`` where ``queries`` holds.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the Euclidean distance in
    double precision; ties go to the smaller id. Null and zero vectors and those with null
    or non-finite components take no part, nor do rows without an id. Equal vectors share
    one node, which keeps its ``k + 1`` smallest ids: no others can be among the nearest.
    A walk keeps ``width`` nodes, and more in large parts, growing with the root of their rows. Every query
    walks all parts, so where parts are full, time grows with the number of queries times that of rows.
    """
    rows = stored(vectors.select(vectors[id_col].cast("long").alias("id"), vectors[vector_col].alias("v"), queries.alias("asks"))
                  .where(valid(F.col("v")) & F.col("id").isNotNull()).dropDuplicates(["id", "v"]))
    by_id = Window.partitionBy("v").orderBy("id")
    first = rows.withColumn("n", F.row_number().over(by_id)).where(F.col("n") <= k + 1)
    nodes = stored(first.groupBy("v").agg(F.min("id").alias("node"), F.collect_list("id").alias("members")))
    # the median is a scale that single very long or short vectors cannot shift
    largest = F.array_max(F.transform("v", lambda x: F.abs(x)))
    total, size, scale = nodes.agg(F.count("*"), F.max(F.size("v")), F.percentile_approx(largest, 0.5)).first()
    # small tables are dealt out too, so that all cores have work
    parts = max(1, min(24, total // 4096), -(-total * (size or 1) // PART_VALUES))
    width = max(width, int(1.25 * math.sqrt(total / parts)))
    codes = nodes.select("node", packed("v", scale or 1.0).alias("code"))
    asked = stored(rows.where("asks").join(nodes.select("v", "node"), "v").select("id", "v", "node"))
    ended = walk(asked.dropDuplicates(["node"]).select("node", packed("v", scale or 1.0).alias("code")), build_graph(codes, degree, parts), codes, width, parts, 2 * k)
    by_gap = Window.partitionBy("query").orderBy("gap", "node")
    near = (ended.select(F.col("node").alias("query"), F.explode(F.arrays_zip("ids", "gaps")).alias("to"))
            .select("query", F.col("to.ids").alias("node"), F.col("to.gaps").alias("gap"))
            .withColumn("n", F.row_number().over(by_gap)).where(F.col("n") <= 2 * k).select("query", "node"))
    # the query's own node may hold copies of it
    own = asked.select(F.col("node").alias("query"), "node").distinct()
    reached = asked.select(F.col("id").alias("query_id"), F.col("v").alias("q"), F.col("node").alias("query")).join(near.union(own), "query")
    squares = F.zip_with("q", "v", lambda a, b: (a.cast("double") - b) * (a.cast("double") - b))
    scored = (reached.join(nodes, "node")
              .select("query_id", F.sqrt(F.aggregate(squares, F.lit(0.0), lambda s, x: s + x)).alias("score"), F.explode("members").alias("vec_id"))
              .where("vec_id != query_id"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
