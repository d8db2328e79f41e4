"""Language identification by character models.

One interpolated Kneser-Ney model per language is learned from all labelled
documents.  A text gets the language under which its cross-entropy per symbol
is lowest.  It is rejected when it has no letters, or when even that language
explains it far worse than its own training text.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterwise.llm.charlm import LETTERS, CharModels, build_models, count_ngrams

UNDETERMINED = "und"
#: Rejection: allowed excess cost in standard deviations of one symbol, for long texts and for chance in short ones.
SLACK, CHANCE = 1.0, 6.0
#: Symbols after which more text no longer makes the score surer.
SURE_AFTER = 100


def learn_languages(docs: DataFrame, order: int = 3) -> CharModels:
    """Models from every row of ``docs`` with a text and a ``lang``; none if there are no such rows.

    The models grow with the different n-grams of the texts, not with the texts:
    one count of each per language reaches the Spark driver.
    """
    counts = count_ngrams(docs.select(F.col("lang").alias("label"), "text"), order, LETTERS)
    return build_models(counts.toPandas(), order, LETTERS)


def language_of(models: CharModels) -> Callable[[Column], Column]:
    """A column function: text to ``struct<lang_pred, score, accepted>``.

    Null, empty and letterless texts get ``und``, score 0 and are not accepted,
    and so does everything when no language was learned.  The score is the
    probability of the language among those known.  Equal costs go to the first
    language by name.
    """

    @F.pandas_udf("lang_pred string, score double, accepted boolean")
    def identify(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            cost, size = models.costs(text) if text and models.labels else (None, 0)
            if not size:
                rows.append((UNDETERMINED, 0.0, False))
                continue
            best = int(np.argmin(cost))
            odds = np.exp((cost[best] - cost) * min(size, SURE_AFTER))
            excess = (cost[best] - models.mean[best]) / max(models.spread[best], 1e-9)
            rows.append((models.labels[best], float(1 / odds.sum()), bool(excess <= SLACK + CHANCE / np.sqrt(size))))
        return pd.DataFrame(rows, columns=["lang_pred", "score", "accepted"])

    return identify


def identify_languages(docs: DataFrame, models: CharModels) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``accepted`` of every document; other columns are ignored."""
    return docs.select("doc_id", language_of(models)(docs["text"]).alias("found")).select("doc_id", "found.*")


def keep_identified(docs: DataFrame, models: CharModels) -> DataFrame:
    """The rows of ``docs``, unchanged, whose language is accepted."""
    return docs.where(language_of(models)(docs["text"])["accepted"])
