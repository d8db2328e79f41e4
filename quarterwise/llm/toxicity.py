"""Toxicity of documents, also where the words are disguised.

Words written with digits for letters, stretched or spaced out are read as the
noisy output of ordinary text: a lattice of what each character may stand for is
decoded by the Viterbi algorithm under a character model of the whole corpus.
The restored words are then scored by how much more often toxic documents
contain them, learned from labelled documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterwise.llm.charlm import FOLDED, build_models, count_ngrams, symbol_table

#: What a character may stand for besides itself.
STANDS_FOR = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t",
}
#: Log probabilities of the channel: a character in place of a letter, a letter repeated, a word spaced out.
SWAPPED, REPEATED, SPACED = -1.0, -0.2, -0.2
BEAM, READINGS = 24, 6
PUNCTUATION = ".,;:?\"'()[]{}<>*#%&=/\\~^`-_"
LETTER = r"[^\W\d_]"
SIGN = re.compile(r"[0-9@$!|+]")
#: A word that begins with signs, or a letter three times in a row.
BEGINS_OR_REPEATS = re.compile(rf"^[0-9@$!|+]+{LETTER}|({LETTER})\1\1")
#: Single characters with one separator between them; punctuation may stand around the whole, but no letter or apostrophe after one.
SPACED_OUT = re.compile(r"(?<![^\W_])(?<![^\W_]['\u2019])(?:[^\W_]|[@$!|+])(?:[ .*_-](?:[^\W_]|[@$!|+])){3,}(?![^\W_])")
WORDS = re.compile(rf"{LETTER}+")

#: Labelled documents the word weights are learned from, at most; chosen by a hash of the id.
MAX_LABELLED = 50_000
#: Toxic documents a word must occur in, and its least log odds, to count at all.
MIN_TOXIC, MIN_LOG_ODDS = 3, 1.5
PREFIX_CHARS = 5
CACHED_TOKENS = 500_000


@dataclass
class Decoder:
    """Restores disguised words under a character model given as a table of log probabilities of trigrams."""

    table: np.ndarray

    def readings(self, observed: str) -> list[str]:
        """The likeliest original texts of ``observed``, best first."""
        symbols, table = symbol_table(), self.table
        # A text is its last letter and the text before, so a step costs the same however long the text is.
        beam: dict[tuple[int, int, str], tuple[float, tuple | None]] = {(0, 0, " "): (0.0, None)}
        for c in observed:
            options = [(c, 0.0)] if c.isalpha() else [(letter, SWAPPED) for letter in STANDS_FOR.get(c, " ")]
            grown: dict[tuple[int, int, str], tuple[float, tuple | None]] = {}
            for (a, b, last), (score, text) in beam.items():
                steps = []
                for letter, cost in options:
                    s = int(symbols[ord(letter)])
                    steps.append(((b, s, letter), score + cost + float(table[(a << 2 * FOLDED.bits) | (b << FOLDED.bits) | s]), (text, letter)))
                    if letter == last:
                        steps.append(((a, b, last), score + cost + REPEATED, text))
                if options[0][0] == " ":
                    steps.append(((a, b, last), score + SPACED, text))
                for state, total, out in steps:
                    if state not in grown or total > grown[state][0]:
                        grown[state] = total, out
            beam = dict(sorted(grown.items(), key=lambda item: -item[1][0])[:BEAM])
        ended = [(score + float(table[(a << 2 * FOLDED.bits) | (b << FOLDED.bits)]), text) for (a, b, _), (score, text) in beam.items()]
        best = sorted(ended, key=lambda end: -end[0])[:READINGS]
        return list(dict.fromkeys(_spelled(text) for _, text in best))


def _spelled(text: tuple | None) -> str:
    letters = []
    while text is not None:
        text, letter = text
        letters.append(letter)
    return "".join(reversed(letters))


def bare(token: str) -> str:
    """``token`` without punctuation around it; a sign that may be a first letter stays."""
    return token.strip(PUNCTUATION).rstrip(PUNCTUATION + "!|+$@")


def is_disguised(token: str) -> bool:
    """Whether a sign stands between two letters of ``token``, or it begins with signs, or a letter is stretched."""
    first = WORDS.search(token)
    if not first:
        return False
    last = next((at for at in range(len(token) - 1, -1, -1) if token[at].isalpha()), 0)
    return bool(SIGN.search(token, first.start(), last) or BEGINS_OR_REPEATS.search(token))


def readings_of(token: str, decoder: Decoder) -> list[list[str]]:
    """The words of a lower-case token; of a disguised one, those of each of its likeliest readings, best first."""
    token = bare(token)
    if is_disguised(token) or SPACED_OUT.search(token):
        return [text.split() for text in decoder.readings(token)]
    return [WORDS.findall(token)]


def tokens_of(text: str) -> set[str]:
    """The different tokens of ``text`` in lower case; a spaced-out passage is one token."""
    text = text.lower()
    spaced = SPACED_OUT.findall(text)
    return {*spaced, *SPACED_OUT.sub(" ", text).split()} if spaced else set(text.split())


def features(word: str) -> list[str]:
    """A word and, if it is longer, its beginning."""
    return [word, word[:PREFIX_CHARS] + "*"] if len(word) > PREFIX_CHARS else [word]


@dataclass
class ToxicWords:
    """Weights of words and word beginnings, and how a document's sum of them becomes a score."""

    decoder: Decoder
    weights: dict[str, float]
    offset: float = -3.0
    slope: float = 1.0
    known: dict[str, dict[str, float]] = field(default_factory=dict, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": {}}

    def _weigh(self, token: str) -> dict[str, float]:
        """The toxic words of ``token``; of one that has several readings all those of the most toxic reading."""
        found = [{word: max(self.weights.get(f, 0.0) for f in features(word)) for word in words} for words in readings_of(token, self.decoder)]
        toxic = [{word: weight for word, weight in words.items() if weight} for words in found]
        return max(toxic, key=lambda words: sum(words.values()), default={})

    def evidence(self, text: str) -> dict[str, float]:
        """The toxic words of ``text``, restored, with their weights."""
        found = {}
        for token in tokens_of(text):
            own = self.known.get(token)
            if own is None:
                if len(self.known) >= CACHED_TOKENS:
                    self.known.clear()
                own = self.known[token] = self._weigh(token)
            if own:
                found |= own
        return found

    def total(self, text: str) -> float:
        return float(np.log1p(sum(self.evidence(text).values())))

    def score(self, text: str) -> float:
        return float(1 / (1 + np.exp(-self.offset - self.slope * self.total(text))))


def corpus_decoder(docs: DataFrame) -> Decoder:
    """A decoder under the character model of all texts of ``docs``."""
    models = build_models(count_ngrams(docs.select(F.lit("").alias("label"), "text")).toPandas())
    every = np.arange(FOLDED.symbols**3)
    return Decoder(models.log_probs(every)[:, 0] if models.labels else np.zeros(len(every), np.float32))


def learn_toxic_words(docs: DataFrame, labels: DataFrame, decoder: Decoder) -> ToxicWords:
    """Learn from the texts of ``docs`` by ``labels`` (doc_id, toxic), of which 50,000 are used if there are more.

    A weight is the log odds of a toxic document among those with the word,
    against the odds of any document, with both counts moved by their chance
    error so that rare words don't count by luck.  Disguised and spaced-out words
    count as the words they most likely are.  Without toxic or without clean
    documents every score is the same.
    """
    known = labels.select(F.col("doc_id").alias("labelled"), "toxic").dropna()
    sizes: Counter = Counter()
    for row in known.groupBy((F.col("toxic") > 0).alias("toxic")).count().collect():
        sizes[row["toxic"]] = row["count"]
    if not sizes[True] or not sizes[False]:
        return ToxicWords(decoder, {})
    share = min(1.0, MAX_LABELLED / sum(sizes.values()))
    known = known.where(F.pmod(F.xxhash64("labelled"), F.lit(1_000_000)) < share * 1_000_000)
    # At most 50,000 short rows, so the texts stay where they are.
    chosen = docs.join(F.broadcast(known), F.col("doc_id") == F.col("labelled")).select("text", "toxic").dropna()

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        @lru_cache(CACHED_TOKENS)
        def best_reading(token: str) -> list[str]:
            return readings_of(token, decoder)[0]

        for batch in batches:
            total: dict[bool, Counter] = {False: Counter(), True: Counter()}
            for text, toxic in zip(batch["text"], batch["toxic"]):
                words = {word for token in tokens_of(text) for word in best_reading(token)}
                total[toxic > 0].update({f for word in words for f in features(word)})
            names = list(total[False] | total[True])
            yield pd.DataFrame({"word": names, "toxic": [total[True][n] for n in names], "clean": [total[False][n] for n in names]})

    counts = chosen.select("text", "toxic").mapInPandas(counted, "word string, toxic long, clean long")
    sums = counts.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    prior = np.log(sizes[True] / sizes[False])
    least, most = F.col("toxic") - F.sqrt("toxic"), F.col("clean") + F.sqrt("clean") + 0.5
    odds = F.ln(least / most) - float(prior)
    strong = sums.where(F.col("toxic") >= MIN_TOXIC).select("word", odds.alias("weight")).where(F.col("weight") >= MIN_LOG_ODDS)
    # At most the words of the labelled documents used.
    best = strong.toPandas()
    model = ToxicWords(decoder, dict(zip(best["word"], best["weight"])), offset=float(prior))
    return _calibrated(model, chosen)


def _calibrated(model: ToxicWords, labelled: DataFrame) -> ToxicWords:
    """``model`` with offset and slope fitted by logistic regression to the sums of the labelled documents."""

    @F.pandas_udf("double")
    def total(texts: pd.Series) -> pd.Series:
        return pd.Series([model.total(text) for text in texts], dtype=float)

    rows = labelled.select(total("text").alias("x"), (F.col("toxic") > 0).cast("double").alias("y")).toPandas()
    x, y = np.column_stack([np.ones(len(rows)), rows["x"]]), rows["y"].to_numpy()
    fit = np.zeros(2)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        # A weak pull towards zero keeps the fit finite where the labels separate fully.
        bend = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2)
        fit = fit + np.linalg.solve(bend, x.T @ (y - p) - 0.1 * fit)
    return ToxicWords(model.decoder, model.weights, *map(float, fit))


def toxicity_of(model: ToxicWords) -> Callable[[Column], Column]:
    """A column function: text to a score from 0 to 1; null and empty texts get the score of a text without toxic words."""

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(text or "") for text in texts], dtype=float)

    return scored
