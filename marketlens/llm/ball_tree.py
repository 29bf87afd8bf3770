"""Ranked lexical search by exact inner products over sparse ball trees.

A document's weight for a term depends on how often it holds the term and on its
length; its score for a query is the inner product of the two sparse vectors.
Each task puts the vectors of a block of documents into a binary tree of balls.
No document in a ball can score more than the product of the query and the ball's
centre, plus the query's length times the radius. Subtrees are visited best bound
first and left out once that bound, rounded up, cannot reach the results found so
far. Scores at the leaves are computed in whole numbers, so the result is exact.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Queries searched together; more are searched block after block.
QUERY_BLOCK = 500
#: Documents in one tree, and the most in a leaf.
TREE_DOCS = 16_384
LEAF_DOCS = 64
#: Lower case for A-Z, a blank for every other ASCII byte that is no letter or digit.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a text: unbroken runs of letters, digits and non-ASCII characters."""
    return (text or b"").translate(TERM_BYTES).split()


class QueryBlock:
    """The terms of some queries, numbered, and which of them each query holds."""

    def __init__(self, queries: list[tuple[int, bytes | None]]):
        held: dict[int, set[bytes]] = {}
        for item_id, text in queries:  # rows that repeat an id count as one query
            held.setdefault(item_id, set()).update(terms_of(text))
        self.places = {t: i for i, t in enumerate(sorted(set().union(*held.values())))}
        self.queries = {item_id: np.array(sorted(map(self.places.__getitem__, terms)), np.int64) for item_id, terms in held.items() if terms}


class Ball:
    """A node: the rows it holds, its radius, and either two halves or, in a leaf, nothing."""

    __slots__ = ("rows", "centre", "radius", "halves")


class BallTree:
    """A tree over sparse rows given as (``starts``, ``terms``, ``values``)."""

    def __init__(self, starts: np.ndarray, terms: np.ndarray, values: np.ndarray, width: int):
        self.starts, self.terms, self.values, self.width = starts, terms, values, width
        self.squares = np.add.reduceat(values * values, starts[:-1])
        self.root = self.grow(np.arange(len(starts) - 1))

    def entries(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the entries of ``rows`` stand, and where each row begins among them."""
        lengths = self.starts[rows + 1] - self.starts[rows]
        begins = np.cumsum(lengths) - lengths
        return np.repeat(self.starts[rows] - begins, lengths) + np.arange(lengths.sum()), begins

    def grow(self, rows: np.ndarray) -> Ball:
        at, begins = self.entries(rows)
        terms, values, squares = self.terms[at], self.values[at], self.squares[rows]
        ball = Ball()
        ball.rows, ball.halves = rows, ()
        ball.centre = np.bincount(terms, values, self.width) / len(rows)

        def apart(point: np.ndarray) -> np.ndarray:
            return squares - 2 * np.add.reduceat(point[terms] * values, begins) + point @ point

        away = apart(ball.centre)
        # the differences above lose up to half the digits, which the margin covers
        ball.radius = math.sqrt(max(away.max(), 0)) + 1e-6 * math.sqrt(squares.max())
        if len(rows) > LEAF_DOCS:
            far = self.row(rows[away.argmax()])
            near_far = apart(far)
            side = near_far - apart(self.row(rows[near_far.argmax()]))
            order = np.argsort(side, kind="stable")
            ball.halves = tuple(self.grow(rows[part]) for part in np.array_split(order, 2))
        return ball

    def row(self, row: int) -> np.ndarray:
        out = np.zeros(self.width)
        part = slice(self.starts[row], self.starts[row + 1])
        out[self.terms[part]] = self.values[part]
        return out


class Best:
    """The best results of one query so far, highest score first, then smallest id."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def least(self) -> int:
        """A score below this cannot enter any more."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least()
        if good.any():
            scores, ids = np.concatenate([self.scores, scores[good]]), np.concatenate([self.ids, ids[good]])
            order = np.lexsort([ids, -scores])[:self.k]
            self.scores, self.ids = scores[order], ids[order]


def search_tree(tree: BallTree, exact: np.ndarray, ids: np.ndarray, wanted: np.ndarray, weights: np.ndarray, best: Best) -> None:
    """Add the documents of ``tree`` that a query (the terms ``wanted``) ranks among its best; ``exact`` has the whole-number products."""
    pull, asked = weights[wanted], np.zeros(tree.width, bool)
    asked[wanted] = True
    length = math.sqrt(pull @ pull)

    def bound(ball: Ball) -> float:
        return (ball.centre[wanted] @ pull + length * ball.radius) * (1 + 1e-9) + 1

    waiting = [(-bound(tree.root), 0, tree.root)]
    n = 0
    while waiting and -waiting[0][0] >= best.least():
        ball = heapq.heappop(waiting)[2]
        if ball.halves:
            for half in ball.halves:
                n += 1
                heapq.heappush(waiting, (-bound(half), n, half))
        else:
            at, begins = tree.entries(ball.rows)
            best.add(np.add.reduceat(np.where(asked[tree.terms[at]], exact[at], 0), begins), ids[ball.rows])


def ranked_search(docs: DataFrame, queries: DataFrame, k: int = 50, id_col: str = "doc_id", text_col: str = "text",
                  query_id_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """The ``k`` documents with the highest score above 0 for each query: ``item_id, rank, doc_id, score``.

    Ranks start at 1; equal scores go to the smaller ``doc_id``. Texts that are null or
    have no term match nothing, and a query without terms gives no row. Documents without an id count in the
    statistics but are not returned. Rows that repeat a query id count as one query.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    slim = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].cast("binary").alias("text"))
    asked = queries.select(queries[query_id_col].cast("long"), queries[query_text_col].cast("binary")).where(
        F.col(query_id_col).isNotNull()).orderBy(query_id_col).toLocalIterator()
    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    while block := [tuple(row) for row in islice(asked, QUERY_BLOCK)]:
        found = found.unionByName(_search_block(slim, QueryBlock(block), k))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def _search_block(docs: DataFrame, block: QueryBlock, k: int) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(block)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Documents that hold each term; in the last two places all documents with terms, and all terms."""
        places = shared.value.places
        total = np.zeros(len(places) + 2, np.int64)
        for batch in batches:
            for text in batch["text"].to_pylist():
                terms = terms_of(text)
                if terms:
                    total[[places[t] for t in places.keys() & set(terms)]] += 1
                    total[-2:] += 1, len(terms)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "n"])

    sums = dict(docs.mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n")).collect())
    df = np.array([sums.get(i, 0) for i in range(len(block.places))], np.int64)
    n_docs, n_terms = sums.get(len(df), 0), sums.get(len(df) + 1, 0)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(d) + 1))) for d in df], np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {item: Best(k) for item in shared.value.queries}
        for ids, rows, terms, values in _blocks(batches, shared.value.places, n_docs, n_terms):
            roots = np.sqrt(weights)
            starts = np.append(np.flatnonzero(np.diff(rows, prepend=-1)), len(rows))
            tree = BallTree(starts, terms, values * roots[terms], len(weights))
            for item, wanted in shared.value.queries.items():
                search_tree(tree, values * weights[terms], ids, wanted, roots, best[item])
        yield pa.RecordBatch.from_arrays(
            [pa.array([item for item, b in best.items() for _ in b.ids], pa.int64()),
             pa.array(np.concatenate([np.zeros(0, np.int64), *(b.ids for b in best.values())])),
             pa.array(np.concatenate([np.zeros(0, np.int64), *(b.scores for b in best.values())]))], ["item_id", "doc_id", "score"])

    return docs.where("doc_id IS NOT NULL").mapInArrow(search, "item_id long, doc_id long, score long")


def _blocks(batches: Iterator[pa.RecordBatch], places: dict[bytes, int], n_docs: int,
            n_terms: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For every ``TREE_DOCS`` documents: the ids of those with a wanted term, and their entries (row, term, value)."""
    def counted() -> Iterator[tuple[int, int, np.ndarray]]:
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                terms = terms_of(text)
                yield doc_id, len(terms), np.array([places[t] for t in terms if t in places], np.int64)

    docs_left = counted()
    while part := list(islice(docs_left, TREE_DOCS)):
        ids, lengths, held = zip(*part, strict=True)
        entry, tf = np.unique(np.repeat(np.arange(len(part)), list(map(len, held))) * len(places) + np.concatenate(held), return_counts=True)
        if len(entry):
            docs, terms = np.divmod(entry, len(places))
            size = 50 + 50 * np.array(lengths, np.int64)[docs] * n_docs // n_terms
            kept, rows = np.unique(docs, return_inverse=True)
            yield np.array(ids, np.int64)[kept], rows, terms, 1_000_000_000 * tf // (1000 * tf + 20 * size)
