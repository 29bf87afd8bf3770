"""Language identification as inference of a language mixture.

Each language has a distribution over hashed letter trigrams, counted from
labelled texts. A document's trigrams are explained as a mixture of the
languages, whose shares expectation-maximisation estimates. The set of languages
is then chosen by penalised likelihood: one more language must explain the text
better by more than it costs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 14
UNKNOWN = "und"
LETTER = re.compile(r"[^\W\d_]")
#: Bytes that are no ASCII letter and no part of another letter count as one blank.
LETTERS_ONLY = bytes(b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def has_letter(text: str) -> bool:
    """Whether a text holds a letter; digits and numbers of any script are none."""
    return any(m[0].isalpha() for m in LETTER.finditer(text))


def trigram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The hashed letter trigrams of a whole text and how often each occurs."""
    b = np.frombuffer(b" " + text.lower().encode("utf-8", "replace").translate(LETTERS_ONLY) + b" ", np.uint8).astype(np.uint32)
    grams = (b[:-2] * np.uint32(0x9E3779B1) ^ b[1:-1] * np.uint32(0x85EBCA6B) ^ b[2:] * np.uint32(0xC2B2AE35)) >> np.uint32(18)
    counts = np.bincount(grams[(b[:-2] != 32) | (b[1:-1] != 32)], minlength=BUCKETS)
    found = np.flatnonzero(counts)
    return found, counts[found]


def learn_languages(labelled: DataFrame, text_col: str, lang_col: str, max_training_rows: int) -> tuple[list[str], np.ndarray]:
    """Trigram probabilities per language from about ``max_training_rows`` labelled rows, drawn by hash.

    Returns the language names and a table of ``BUCKETS`` rows with one column each.
    Only counts per language and trigram reach the driver, so their number is bounded.
    """
    rows = labelled.select(labelled[text_col].alias("t"), labelled[lang_col].alias("lang")).where("t is not null and lang is not null")
    share = max_training_rows / max(rows.count(), 1)
    if share < 1:
        rows = rows.where(F.pmod(F.xxhash64("t"), F.lit(1 << 20)) < int(share * (1 << 20)))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["t"], batch["lang"], strict=True):
                found, counts = trigram_counts(text)
                total.setdefault(lang, np.zeros(BUCKETS, np.int64))[found] += counts
        for lang, counts in total.items():
            found = np.flatnonzero(counts)
            yield pd.DataFrame({"lang": lang, "gram": found, "n": counts[found]})

    sums = rows.mapInPandas(count, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(sums["lang"].unique())
    table = np.full((BUCKETS, len(names)), 0.5)
    table[sums["gram"], np.searchsorted(names, sums["lang"])] += sums["n"].astype(float)
    return names, (table / table.sum(0)).astype(np.float32)


def fit_shares(likely: np.ndarray, counts: np.ndarray, starts: np.ndarray, shares: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation for many documents at once.

    ``likely`` has a row per document and trigram, documents one after another
    from ``starts`` on. Languages whose share starts at 0 stay out. Returns the shares and log-likelihoods.
    """
    owner = np.repeat(np.arange(len(starts)), np.diff([*starts, len(counts)]))
    total = np.add.reduceat(counts, starts)
    for _ in range(rounds):
        joint = likely * shares[owner]
        joint *= (counts / joint.sum(1))[:, None]
        shares = np.add.reduceat(joint, starts) / total[:, None]
    fit = np.log((likely * shares[owner]).sum(1))
    return shares, np.add.reduceat(fit * counts, starts)


def choose_languages(found: list[tuple[np.ndarray, np.ndarray]], table: np.ndarray, penalty: float, rounds: int = 12) -> np.ndarray:
    """The shares of the chosen languages for each document's trigrams."""
    counts = np.concatenate([c for _, c in found]).astype(np.float32)
    starts = np.cumsum([0, *(len(c) for _, c in found[:-1])])
    likely = table[np.concatenate([f for f, _ in found])]
    n = np.add.reduceat(counts, starts)
    mixed, _ = fit_shares(likely, counts, starts, np.full((len(found), table.shape[1]), 1 / table.shape[1], np.float32), rounds)
    alone = np.add.reduceat(np.log(likely) * counts[:, None], starts)
    best, value = np.eye(table.shape[1], dtype=np.float32)[alone.argmax(1)], alone.max(1)
    order = np.argsort(-mixed, axis=1, kind="stable")
    open_ = np.arange(len(found))
    lengths = np.diff([*starts, len(counts)])
    for size in range(2, table.shape[1] + 1):
        # only documents that gained from the last language try one more
        open_ = open_[mixed[open_, order[open_, size - 1]] > 0.02]
        if not len(open_):
            break
        rows = np.concatenate([np.arange(starts[i], starts[i] + lengths[i]) for i in open_])
        first = np.zeros((len(open_), table.shape[1]), np.float32)
        np.put_along_axis(first, order[open_, :size], 1 / size, 1)
        shares, fit = fit_shares(likely[rows], counts[rows], np.cumsum([0, *lengths[open_][:-1]]), first, rounds)
        gained = fit - penalty * (size - 1) * np.log(n[open_] + 1) > value[open_]
        open_, shares, fit = open_[gained], shares[gained], fit[gained]
        best[open_], value[open_] = shares, fit - penalty * (size - 1) * np.log(n[open_] + 1)
    return best


def identify_languages(docs: DataFrame, labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                       max_training_rows: int = 20_000, penalty: float = 8.0) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``mixture`` to every row of ``docs``.

    ``lang_pred`` is the language with the largest share of the chosen mixture,
    ``score`` that share and ``mixture`` all shares above 0. A text that is null or has
    no letter, or any text when nothing is labelled, gives ``und``, 0 and an empty
    mixture. Equal shares go to the language first in the alphabet.
    """
    names, table = learn_languages(labelled, text_col, lang_col, max_training_rows)

    @F.pandas_udf("lang_pred string, score double, mixture map<string,double>")
    def infer(texts: pd.Series) -> pd.DataFrame:
        out = [(UNKNOWN, 0.0, {})] * len(texts)
        known = [i for i, t in enumerate(texts) if t and has_letter(t)] if names else []
        for at in range(0, len(known), 256):
            part = known[at:at + 256]
            for i, s in zip(part, choose_languages([trigram_counts(texts.iloc[i]) for i in part], table, penalty), strict=True):
                s = s / s.sum()
                out[i] = (names[s.argmax()], float(s.max()), {names[k]: float(s[k]) for k in np.flatnonzero(s > 0)})
        return pd.DataFrame(out, columns=["lang_pred", "score", "mixture"])

    return docs.withColumn("_found", infer(docs[text_col])).select(
        *[docs[c] for c in docs.columns if c not in ("lang_pred", "score", "mixture")], "_found.*")
