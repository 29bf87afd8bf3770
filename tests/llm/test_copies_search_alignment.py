"""Exact copies, ranked search and token alignment against brute-force versions on small made-up texts."""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from marketlens.llm import ball_tree
from marketlens.llm.ball_tree import ranked_search
from marketlens.llm.copy_index import Directory, copy_groups
from marketlens.llm.token_alignment import align_tokens

DOCS = "doc_id long, text string, keep_id string, rank int"
# made-up texts: copies that differ in white space, blank and missing ones, repeated rows, odd characters
TEXTS = ["a b c", "abc", "a  b\tc\n", None, "", " \n", "a b c", "Été ÉTÉ été 12-12", "été", "x" * 300_000, "x" * 300_000 + " ",
         "don't stop  \n\n  now", "日本語 テキスト", "<|endoftext|> <s> hi", "▁ low line", "\x00\x1f b", "ﬁ ² ½", "a b c", "😀 😀😀", "Word word WORD word-word"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", 1) for i, t in enumerate(TEXTS)] + [(1, "abc", "clash", 1), (None, "lost id", None, None)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.mark.parametrize("key_bits", [63, 1])
def test_copies(docs, key_bits):
    groups = defaultdict(list)
    rows = [(r.doc_id, r.text or "") for r in docs.collect()]
    for doc_id, text in rows:
        groups[re.sub(r"[ \t-\r]", "", text)].append((-len(text), doc_id is None, doc_id))
    expected = Counter()
    for text, members in groups.items():
        keep = min(members)[2]
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected.update((doc_id, keep, len(members), doc_id == keep, digest) for _, _, doc_id in members)
    assert Counter(map(tuple, copy_groups(docs, bucket_bytes=10, key_bits=key_bits).collect())) == expected
    assert copy_groups(docs.limit(0)).count() == 0


def test_overfull_buckets_split_until_they_fit():
    sizes = [0] * 16
    sizes[5], sizes[4], sizes[15] = 9, 3, 1
    directory = Directory()
    directory.fill(np.array(sizes), 10)
    held = Counter()
    for head, size in enumerate(sizes):
        held[directory.bucket_of(head << 59)] += size
    assert sorted(held.values())[-3:] == [1, 3, 9] and len(directory.buckets) == 2 ** directory.depth == 16


def brute_force_search(docs, queries, k):
    held = {d: Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))) for d, t in docs}
    n_docs, n_terms = sum(bool(c) for c in held.values()), sum(c.total() for c in held.values())
    df = Counter(t for c in held.values() for t in c)
    out = []
    for item, text in queries:
        scores = []
        for d, c in held.items():
            m = 50 + 50 * c.total() * n_docs // n_terms
            terms = set(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m)) for t in terms if c[t])
            if score > 0:
                scores.append((-score, d))
        out += [(item, rank, d, -s) for rank, (s, d) in enumerate(sorted(scores)[:k], 1)]
    return out


def test_ranked_search(spark, monkeypatch):
    words = ["alpha", "Beta", "gamma", "été", "x1", "zeta", "eta", "theta"]
    texts = [" ".join(words[(i * j) % 8] for j in range(1, 2 + i % 11)) + "." for i in range(300)] + [None, "", "--", "alpha alpha", "alpha alpha"]
    queries = [(1, "ALPHA beta"), (2, "été; x1 nowhere"), (3, None), (4, "nowhere"), (5, " ".join(words))]
    monkeypatch.setattr(ball_tree, "QUERY_BLOCK", 2)
    found = ranked_search(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2),
                          spark.createDataFrame(queries, "item_id long, text string"), k=20)
    assert sorted(map(tuple, found.collect())) == brute_force_search(list(enumerate(texts)), queries, 20)
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert ranked_search(empty, spark.createDataFrame(queries, "item_id long, text string")).count() == 0


def test_trees_leave_out_subtrees_and_keep_every_result():
    draw = np.random.default_rng(3)
    # made-up rows: groups of 200 near copies, each with terms of its own
    rows = np.array([np.sort(draw.choice(np.arange(30 * (i // 200), 30 * (i // 200) + 30), 20, replace=False)) for i in range(4000)])
    values = draw.integers(900, 1000, rows.shape)
    tree = ball_tree.BallTree(np.arange(0, rows.size + 1, 20), rows.ravel(), values.ravel() * 1.0, 600)
    visited = []
    best = ball_tree.Best(10)
    add = best.add
    best.add = lambda scores, ids: (visited.append(len(ids)), add(scores, ids))
    wanted = np.arange(60, 75)
    ball_tree.search_tree(tree, values.ravel(), np.arange(4000), wanted, np.ones(600), best)
    scores = np.where(np.isin(rows, wanted), values, 0).sum(1)
    order = np.lexsort([np.arange(4000), -scores])[:10]
    assert best.ids.tolist() == order.tolist() and best.scores.tolist() == scores[order].tolist()
    assert sum(visited) < 2000


def brute_force_alignment(texts):
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    byte_of = {chr(i if i in shown else next(rest)): i for i in range(256)}
    out, pairs = [], Counter()
    for text in texts:
        target = (" " + (text or "")).encode()
        ids_a = a.encode(" " + (text or ""), add_special_tokens=False).ids
        ids_b = b.encode(text or "")
        tokens_a = [bytes(map(byte_of.__getitem__, a.id_to_token(i))) for i in ids_a]
        tokens_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids_b, map(b.id_to_piece, ids_b))]
        if not text or b"".join(tokens_a) != target or b"".join(tokens_b) != target:
            out.append(None)
            continue
        owner_a = [i for i, t in enumerate(tokens_a) for _ in t]
        owner_b = [i for i, t in enumerate(tokens_b) for _ in t]
        links = sorted(set(zip(owner_a, owner_b)))
        groups, x, y = [], [], []
        for at in range(len(target)):
            last = at + 1 == len(target)
            end_a, end_b = last or owner_a[at] != owner_a[at + 1], last or owner_b[at] != owner_b[at + 1]
            x += [str(ids_a[owner_a[at]])] * end_a
            y += [str(ids_b[owner_b[at]])] * end_b
            if end_a and end_b:
                groups.append(",".join(x) + "|" + ",".join(y))
                x, y = [], []
        named = [(ids_a[i], ids_b[j]) for i, j in links]
        pairs.update(set(named))
        out.append((len(ids_a), len(ids_b), len(groups), named, ";".join(groups)))
    top = defaultdict(int)
    for (i, _), n in pairs.items():
        top[i] = max(top[i], n)
    return [(0, 0, 0, 0, 0, 0, "") if r is None else
            (*r[:3], len(r[3]), sum(pairs[p] == top[p[0]] for p in r[3]), sum(pairs[p] for p in r[3]), hashlib.sha256(r[4].encode()).hexdigest())
            for r in out]


@pytest.mark.parametrize("at_once", [4_000_000, 20])
def test_alignment(spark, docs, monkeypatch, at_once):
    from marketlens.llm import token_alignment
    monkeypatch.setattr(token_alignment, "PAIRS_AT_ONCE", at_once)
    folder = os.environ["TOKENIZER_DIR"]
    rows = [r for r in docs.collect() if len(r.text or "") < 1000]
    small = spark.createDataFrame(rows, DOCS)
    found = align_tokens(small, f"{folder}/byte_bpe_50k.tiktoken", f"{folder}/piece_bpe_32k.model").collect()
    expected = [(r.doc_id, *e) for r, e in zip(rows, brute_force_alignment([r.text for r in rows]), strict=True)]
    assert Counter(map(tuple, found)) == Counter(expected)
