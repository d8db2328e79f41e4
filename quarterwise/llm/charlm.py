"""Interpolated Kneser-Ney character models, stored as sorted hash arrays.

A symbol is a letter in lower case, or 0 for anything between words.  Letters are
told apart by their code points, three of which fit 63 bits, so a model grows with
the different n-grams of the text it learns from.  Where a table of all n-grams is
needed, letters other than a-z share the rest of 64 symbols instead.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

SLICE_CHARS = 1 << 20
DISCOUNT = 0.75


@dataclass(frozen=True)
class Alphabet:
    """How letters become symbols: how many bits each takes, and among how many symbols chance chooses."""

    bits: int
    symbols: int

    @property
    def is_small(self) -> bool:
        return self.bits <= 6

    def ending(self, codes: np.ndarray, order: int) -> np.ndarray:
        """The last ``order`` symbols of each n-gram."""
        return codes & ((1 << self.bits * order) - 1)


#: Every letter for itself: 21 bits hold any code point, and there are some 130,000 letters.
LETTERS = Alphabet(21, 1 << 17)
FOLDED = Alphabet(6, 1 << 6)


@lru_cache(maxsize=2)
def symbol_table(alphabet: Alphabet = FOLDED) -> np.ndarray:
    """The symbol of every code point."""
    points = np.arange(0x110000, dtype=np.int64)
    letters = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    if not alphabet.is_small:
        return np.where(letters, points, 0)
    table = np.where(letters, 27 + (points * 2654435761 >> 16) % (alphabet.symbols - 27), 0).astype(np.uint8)
    table[ord("a") : ord("z") + 1] = np.arange(1, 27)
    return table


def ngram_codes(text: str, order: int, alphabet: Alphabet = FOLDED) -> Iterator[np.ndarray]:
    """The n-gram that ends at each symbol of ``text``, in slices; nothing if it has no letter."""
    table = symbol_table(alphabet)
    seen = np.zeros(order - 1, np.int32 if alphabet.is_small else np.int64)
    for start in range(0, len(text) + 1, SLICE_CHARS):
        piece = text[start : start + SLICE_CHARS]
        if start + SLICE_CHARS > len(text):
            piece += " "
        symbols = table[np.frombuffer(piece.lower().encode("utf-32-le", "replace"), np.uint32)]
        before = np.empty_like(symbols)
        before[0], before[1:] = seen[-1], symbols[:-1]
        run = np.concatenate([seen, symbols[(symbols | before) != 0]])
        size = len(run) - order + 1
        codes = run[:size].copy()
        for k in range(1, order):
            codes <<= alphabet.bits
            codes |= run[k : k + size]
        seen = run[size:]
        yield codes


def count_ngrams(texts: DataFrame, order: int = 3, alphabet: Alphabet = FOLDED) -> DataFrame:
    """How often each n-gram occurs per label over all rows of ``texts`` (label, text)."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        waiting: dict[str, list[np.ndarray]] = defaultdict(list)
        held: Counter[str] = Counter()

        def settled(label: str) -> Iterator[pd.DataFrame]:
            codes = np.concatenate(waiting.pop(label))
            del held[label]
            if alphabet.is_small:
                totals[label] = totals.get(label, 0) + np.bincount(codes, minlength=alphabet.symbols**order)
            else:
                found, n = np.unique(codes, return_counts=True)
                yield pd.DataFrame({"label": label, "code": found, "n": n})

        for batch in batches:
            for label, text in zip(batch["label"], batch["text"]):
                for codes in ngram_codes(text, order, alphabet):
                    waiting[label].append(codes)
                    held[label] += len(codes)
                    if held[label] >= SLICE_CHARS:
                        yield from settled(label)
        for label in list(waiting):
            yield from settled(label)
        for label, counts in totals.items():
            codes = np.flatnonzero(counts)
            yield pd.DataFrame({"label": label, "code": codes, "n": counts[codes]})

    return (
        texts.select("label", "text")
        .dropna()
        .mapInPandas(counted, "label string, code long, n long")
        .groupBy("label", "code")
        .sum("n")
        .toDF("label", "code", "n")
    )


@dataclass
class _Level:
    """One order: sorted n-grams with their log probability per label, sorted contexts with their back-off."""

    codes: np.ndarray
    logp: np.ndarray
    contexts: np.ndarray
    backoff: np.ndarray


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass
class CharModels:
    """Character models of several labels, looked up together."""

    labels: list[str]
    order: int
    levels: list[_Level]
    #: Per label: mean and standard deviation of a symbol's cost in its own training text.
    mean: np.ndarray
    spread: np.ndarray
    alphabet: Alphabet = FOLDED

    def log_probs(self, codes: np.ndarray, order: int | None = None) -> np.ndarray:
        """Natural log probability of each n-gram's last symbol, one column per label."""
        order = self.order if order is None else order
        if order == 0:
            return np.full((len(codes), len(self.labels)), -np.log(self.alphabet.symbols), np.float32)
        level = self.levels[order - 1]
        at, hit = _find(level.codes, codes)
        out = level.logp[at]
        if not hit.all():
            missed = codes[~hit]
            back, known = _find(level.contexts, missed >> self.alphabet.bits)
            lower = self.log_probs(self.alphabet.ending(missed, order - 1), order - 1)
            out[~hit] = lower + np.where(known[:, None], level.backoff[back], 0)
        return out

    def costs(self, text: str) -> tuple[np.ndarray, int]:
        """Cross-entropy of ``text`` in nats per symbol under each label's model, and its number of symbols."""
        total, size = np.zeros(len(self.labels)), 0
        for codes in ngram_codes(text, self.order, self.alphabet):
            total -= self.log_probs(codes).sum(axis=0, dtype=np.float64)
            size += len(codes)
        return total / max(size, 1), size


def _level(codes: np.ndarray, counts: np.ndarray, lower: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Interpolated log probabilities of ``codes`` given those of their suffixes; contexts and back-off weights."""
    contexts, where = np.unique(codes >> bits, return_inverse=True)
    total = np.bincount(where, counts)
    backoff = DISCOUNT * np.bincount(where) / total
    p = np.maximum(counts - DISCOUNT, 0) / total[where] + backoff[where] * np.exp(lower)
    return np.log(p), contexts, np.log(backoff)


def build_models(counts: pd.DataFrame, order: int = 3, alphabet: Alphabet = FOLDED) -> CharModels:
    """Models from the counts of :func:`count_ngrams`; a lower order counts the contexts an n-gram completes."""
    labels = sorted(counts["label"].unique())
    single, stats = [], []
    for label in labels:
        own = counts[counts["label"] == label].sort_values("code")
        grams = {order: (own["code"].to_numpy(np.int64), own["n"].to_numpy(np.float64))}
        for k in range(order - 1, 0, -1):
            ends, n = np.unique(alphabet.ending(grams[k + 1][0], k), return_counts=True)
            grams[k] = ends, n.astype(np.float64)
        model = CharModels([label], order, [], np.zeros(1), np.zeros(1), alphabet)
        for k in range(1, order + 1):
            codes, n = grams[k]
            lower = model.log_probs(alphabet.ending(codes, k - 1), k - 1)[:, 0]
            logp, contexts, backoff = _level(codes, n, lower, alphabet.bits)
            model.levels.append(_Level(codes, logp[:, None], contexts, backoff[:, None]))
        cost, weight = -model.levels[-1].logp[:, 0], grams[order][1]
        mean = np.average(cost, weights=weight)
        stats.append((mean, np.sqrt(np.average((cost - mean) ** 2, weights=weight))))
        single.append(model)
    if not labels:
        return CharModels([], order, [], np.zeros(0), np.zeros(0), alphabet)
    levels = []
    for k in range(1, order + 1):
        codes = np.unique(np.concatenate([m.levels[k - 1].codes for m in single]))
        contexts = np.unique(np.concatenate([m.levels[k - 1].contexts for m in single]))
        backoff = np.zeros((len(contexts), len(labels)), np.float32)
        for j, m in enumerate(single):
            at, hit = _find(m.levels[k - 1].contexts, contexts)
            backoff[hit, j] = m.levels[k - 1].backoff[at[hit], 0]
        logp = np.hstack([m.log_probs(codes, k) for m in single]).astype(np.float32)
        kind = np.int32 if alphabet.is_small else np.int64
        levels.append(_Level(codes.astype(kind), logp, contexts.astype(kind), backoff))
    return CharModels(labels, order, levels, *map(np.array, zip(*stats)), alphabet)
