"""Text operators against brute-force versions, on small made-up rows with nulls, repeats and odd texts."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from marketlens.llm import bpe, language_mixture, license_scan, packing, parity_join, quality_rules

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PROSE = "The river rises in the hills and runs past three old mills before it meets the sea near the town."
# made-up texts
TEXTS = [None, "", "   \n\t ", "It's 42 O'Clock!", PROSE, PROSE, PROSE + " Again.", "a b c " * 700, "ΣΑΣ İstanbul ﬁn été",
         "x<|endoftext|>y", "Licensed under the Apache License, Version 2.0.", "cc by CC-BY mit license", "home | about | shop | cart | help | more", "日本語 текст"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if i != 3 else None, t, "en", "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words string")


def test_encoding_equals_the_library(docs):
    library = Tokenizer.from_file(VOCABULARY)
    expected = [library.encode(t or "", add_special_tokens=False).ids for t in TEXTS]
    rows = bpe.encode_documents(docs, VOCABULARY).collect()
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in rows] == expected
    assert [r.decoded for r in rows] == [library.decode(ids, skip_special_tokens=False) for ids in expected]
    digests = bpe.token_digests(docs, VOCABULARY).collect()
    assert [r.ids_sha256 for r in digests] == [hashlib.sha256(r.ids).hexdigest() for r in rows]
    assert bpe.encode_documents(docs.limit(0), VOCABULARY).count() == 0


@pytest.mark.parametrize("seed", range(30))
def test_plan_uses_every_piece_once(seed):
    draw = np.random.default_rng(seed)
    counts = Counter(draw.integers(1, 21, draw.integers(0, 60)).tolist())
    used: Counter[int] = Counter()
    for lengths, times in (plan := packing.plan_sequences(counts, 20)):
        assert sum(lengths) <= 20 and times > 0
        used.update({n: lengths.count(n) * times for n in set(lengths)})
    assert used == counts
    assert sum(t for _, t in plan) <= 1.25 * sum(n * c for n, c in counts.items()) / 20 + 1


def test_packed_pieces_fill_sequences_without_gaps(docs):
    rows = packing.pack_documents(docs, VOCABULARY, capacity=64).toPandas().sort_values(["sequence_id", "offset"])
    assert (rows.groupby("sequence_id")["length"].cumsum() - rows["length"] == rows["offset"]).all()
    assert rows.groupby("sequence_id")["length"].sum().max() <= 64
    library = Tokenizer.from_file(VOCABULARY)
    assert rows["length"].sum() == sum(len(library.encode(t or "", add_special_tokens=False).ids) + 1 for t in TEXTS)
    assert packing.pack_documents(docs.limit(0), VOCABULARY).count() == 0


def test_quality_counts_equal_a_plain_count(docs):
    for text, row in zip(TEXTS, quality_rules.judge_documents(docs).collect(), strict=True):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(inside))
        assert row.kept == (text is not None and text.startswith("The river"))


def test_line_cleaning_keeps_prose_and_drops_menus(spark):
    text = f"{PROSE}\nhome | about | shop | cart | help | more\nWe and our site uses cookies to serve you.\nA heading"
    row = quality_rules.clean_lines(spark.createDataFrame([(text,)], "text string")).first()
    assert row.clean_text == f"{PROSE}\nA heading"


def test_one_phrase_or_a_few_separators_do_not_fail_a_long_line(spark):
    # made-up documents of one line: prose with a phrase or separators, also without full stops, and standard text or a menu alone
    prose = " ".join(f"In year {i} the miller of village {i * 7} sold {i * 3} sacks of flour to baker number {i * 11}." for i in range(12))
    menu = " | ".join(f"Item {i}" for i in range(60))
    good = [f"{prose} Read our privacy policy.", f"{prose} Home | News | Sport | Shop | Help", f"{prose} click here to go on".replace(".", ""),
            prose.replace(". In year", " | In year")]
    bad = ["We use it as our privacy policy says. " * 9, "Read the cookie policy and privacy policy and terms of use, all rights reserved " * 9, menu]
    rows = spark.createDataFrame([(t,) for t in good + bad], "text string")
    assert [r.kept_share for r in quality_rules.clean_lines(rows, min_distinct=0).collect()] == [1.0] * 4 + [0.0] * 3


def test_licences(docs):
    rows = {i: r for i, r in enumerate(license_scan.scan_licenses(docs).collect())}
    assert (rows[10].base_labels, rows[10].labels, rows[10].first_word, rows[10].score) == ("apache", "apache", 3, 1.0)
    assert (rows[11].base_labels, rows[11].n_base, rows[11].first_word, rows[11].last_word) == ("cc-by,mit", 3, 0, 4)
    assert (rows[0].n_words, rows[0].n_base, rows[0].first_word, rows[0].labels) == (0, 0, None, "")


def test_language_mixture(spark):
    # made-up sentences of two languages
    english, german = "the man with the hat was there and then he went", "der mann mit dem hut war da und dann ging er weg"
    labelled = spark.createDataFrame([(english, "en"), (german, "de")] * 20 + [(None, "en"), (english, None)], "text string, lang string")
    asked = spark.createDataFrame([("the hat was there",), ("der hut und der mann",), (None,), ("123 !",),
                                   (" ".join([english] * 30 + [german] * 15),)], "text string")
    rows = language_mixture.identify_languages(asked, labelled).collect()
    assert [r.lang_pred for r in rows] == ["en", "de", "und", "und", "en"]
    assert set(rows[4].mixture) == {"en", "de"} and 0.5 < rows[4].score < 0.85
    assert {r.lang_pred for r in language_mixture.identify_languages(asked, labelled.limit(0)).collect()} == {"und"}


def test_near_copies_equal_all_pairs(spark):
    draw = np.random.default_rng(7)
    texts: list[str | None] = [None, "", "one two", "one two", "One  TWO"]
    for size in (12, 40, 150, 600):
        base = [f"w{x}" for x in draw.integers(0, 5000, size)]
        for edits in (0, 0, 1, 2, 4, 8, 15):
            words = list(base)
            for at in draw.integers(0, size, edits):
                words[at] = f"e{draw.integers(0, 9999)}"
            texts.append(" ".join(words))
    sets = [set(parity_join.shingle_set(t, 3).tolist()) for t in texts]
    lowest = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 90 * len(a | b):
                    lowest[i] = lowest[j] = min(lowest[i], lowest[j])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = parity_join.similar_documents(docs, width=3, similarity=0.9).orderBy("doc_id").collect()
    assert [(r.component_id, r.n_shingles) for r in rows] == [(a, len(s)) for a, s in zip(lowest, sets, strict=True)]
    assert parity_join.similar_documents(docs.limit(0)).count() == 0


def test_only_sets_that_share_a_block_are_compared(spark):
    # each text shares half its words with the next: a chain runs through all of them, but only neighbours meet
    parts = [" ".join(f"w{i}x{k}" for k in range(60)) for i in range(41)]
    chain = spark.createDataFrame([(f"{a} {b}",) for a, b in zip(parts, parts[1:], strict=False)], "t string")
    met = [r.nodes for r in parity_join.shared_blocks(chain, 3, 0.8).collect()]
    assert len({n for nodes in met for n in nodes}) == 40 and {len(nodes) for nodes in met} == {2}


def test_near_copies_among_texts_with_a_common_passage(spark):
    passage = " ".join(f"common{k}" for k in range(60))
    texts = [f"{passage} " + " ".join(f"w{i}x{k}" for k in range(60)) for i in range(12)]
    docs = spark.createDataFrame(list(enumerate(texts + [f"{t} end" for t in texts])), "doc_id long, text string")
    rows = parity_join.similar_documents(docs, width=3, similarity=0.8).collect()
    assert {r.doc_id: r.component_id for r in rows} == {i: i % 12 for i in range(24)}


def test_one_row_of_each_group_stays(spark):
    # made-up rows: a repeated row, two texts that share an id, a copy without an id, and texts without words
    a, b = "one two three four five six seven", "red green blue black white grey pink"
    rows = [(1, a), (1, a), (2, a), (None, a), (3, b), (1, b), (4, None), (4, " "), (3, "alone in this small table")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, n_shingles string")
    kept = parity_join.without_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(
        [(1, a), (1, b), (4, None), (4, " "), (3, "alone in this small table")], key=str)
    assert parity_join.without_near_copies(docs.limit(0)).count() == 0


def test_letters_newer_than_the_tables_encode_as_the_library_does(spark):
    library = Tokenizer.from_file(VOCABULARY)
    newer = sorted(bpe.later_letters())
    texts = [f"ab{c}cd {c}1 !{c}" for c in newer[::7]]
    found = bpe.encode_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), VOCABULARY).orderBy("doc_id").collect()
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in found] == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def test_numbers_are_no_letters():
    assert not any(map(language_mixture.has_letter, ["²", "½ ³", "Ⅷ", "12_", ""])) and language_mixture.has_letter("½ é")


def test_reduction_goes_on_behind_an_undecided_length():
    left, plan = Counter({900: 1, 700: 100, 60: 1, 40: 1, 30: 1, 300: 100}), Counter()
    packing._reduce(left, 1000, plan)
    assert plan[(700, 300)] == 100 and left[900] == 1
