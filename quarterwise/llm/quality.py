"""Quality rules: documents whose statistics lie far outside those of their kind.

For each language and source the centre and the covariance of four transformed
statistics are estimated robustly, by the minimum covariance determinant: from
the three quarters of the documents that lie closest together.  Each estimate is
pulled towards that of the language and this towards that of all documents, the
less the more documents it rests on.  A document is
rejected when its Mahalanobis distance from them is beyond the cutoff.
Everything is built-in column functions and sums per group that combine before
they are shuffled.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterwise.llm.shared import BLANKS, covered, let, stored

MIN_WORDS, MAX_REPEAT_PERCENT, WINDOW_WORDS = 20, 30, 8
FEATURES = ("x0", "x1", "x2", "x3")
#: Share of a group the estimate rests on.
CORE = 0.75
#: How many documents the estimate above counts for: few for the centre, which few documents show well, more for the spread.
CENTRE_PULL, SPREAD_PULL = 10, 100
#: Variance added to each statistic, so that one most documents lack doesn't reject for a trace of it.
RIDGES = (0.01, 0.005, 0.01, 0.01)
#: Median and 99.9 % point of the chi-squared distribution with four degrees of freedom.
CHI2_MEDIAN, CUTOFF = 3.357, 18.467
MAX_STEPS = 10
#: Groups up to which their estimates go to every executor: about 200 bytes each.
BROADCAST_GROUPS = 200_000


def _repeated_words(words: Column) -> Column:
    """Words of ``words`` (each followed by a blank) within 8-word windows that occur more than once."""
    pattern = f"(?=((?:[^ ]++ ){{{WINDOW_WORDS}}}))[^ ]++ "

    def of_repeats(windows: Column) -> Column:
        marked = F.array_sort(F.transform(windows, lambda w, i: F.struct(F.xxhash64(w).alias("key"), i.alias("start"))))

        def spans(rows: Column) -> Column:
            def met(row: Column, i: Column) -> Column:
                near = [F.coalesce(F.get(rows, i + step)["key"] == row["key"], F.lit(False)) for step in (-1, 1)]
                return near[0] | near[1]

            found = F.filter(rows, met)
            return F.transform(found, lambda row: F.struct(row["start"].alias("start"), F.lit(WINDOW_WORDS).alias("size")))

        repeats = F.size(F.array_distinct(windows)) < F.size(windows)
        return F.when(repeats, covered(let(marked, spans))).otherwise(F.lit(0).cast("long"))

    return let(F.regexp_extract_all(words, F.lit(pattern), F.lit(1)), of_repeats)


def text_statistics(text: Column) -> list[Column]:
    """Counts of words, their characters, symbols, repeated lines and repeated words; all zero for null."""
    text = F.coalesce(text, F.lit(""))
    blanks = f"[{BLANKS}]+"
    joined = F.trim(F.regexp_replace(text, blanks, " "))
    words = F.when(joined == "", joined).otherwise(F.concat(joined, F.lit(" ")))
    letters = F.char_length(F.replace(words, F.lit(" "), F.lit("")))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{BLANKS}]"))
    return [
        (F.char_length(words) - letters).cast("long").alias("n_words"),
        letters.cast("long").alias("word_chars"),
        (F.char_length(text) - F.char_length(F.regexp_replace(text, "[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
        let(lines, lambda every: F.size(every) - F.size(F.array_distinct(every))).cast("long").alias("n_dup_lines"),
        _repeated_words(words).alias("n_repeat_words"),
        F.size(F.split(text, "\n")).alias("n_lines"),
    ]


def _features() -> dict[str, Column]:
    """Word length on a log scale, the share of symbols as a square root, shares of repeated lines and words."""
    return {
        "x0": F.ln(F.col("word_chars") / F.col("n_words")),
        "x1": F.sqrt(F.col("n_symbols") / F.col("word_chars")),
        "x2": F.col("n_dup_lines") / F.col("n_lines"),
        "x3": F.col("n_repeat_words") / F.col("n_words"),
    }


def _pulled(rows: DataFrame, mix: dict[str, Column], small: bool) -> DataFrame:
    """``rows`` (one per group) with the columns of ``mix``, made of a group's own values and those ``above_`` it."""
    levels = [rows.where("level = 0")]
    for level in (1, 2):
        above = levels[-1].select(*(F.col(name).alias(f"above_{name}") for name in rows.columns))
        above = F.broadcast(above) if small else above
        joined = rows.where(F.col("level") == level).join(above, F.col("parent") == F.col("above_group"))
        levels.append(joined.withColumns(mix).select(*rows.columns))
    return reduce(DataFrame.unionByName, levels)


def _between(name: str, pull: int) -> Column:
    """The mean of a group's own value and the one above it, weighted by the documents each counts for."""
    return (F.col("n") * F.col(name) + pull * F.col(f"above_{name}")) / (F.col("n") + pull)


def _estimates(core: DataFrame, small: bool) -> DataFrame:
    """Per group: centre ``m*``, the Cholesky factor ``l**`` of the covariance, and its log determinant.

    While it is unsure whether the group's own centre or the one above it holds,
    the distance between them widens the covariance.  For one or two documents
    it hardly does, so that outliers alone in a group stay outliers.
    """
    n = range(len(FEATURES))
    sums = [F.avg(FEATURES[i]).alias(f"m{i}") for i in n]
    sums += [F.covar_pop(FEATURES[i], FEATURES[j]).alias(f"c{i}{j}") for i in n for j in range(i + 1)]
    rows = stored(core.groupBy("group", "level", "parent").agg(F.count("*").alias("n"), *sums))
    apart = [F.col(f"m{i}") - F.col(f"above_m{i}") for i in n]
    share = F.col("n") / (F.col("n") + CENTRE_PULL)
    unsure = F.pow(share * (1 - share), 2)
    mix = {f"m{i}": _between(f"m{i}", CENTRE_PULL) for i in n}
    for i in n:
        for j in range(i + 1):
            mix[f"c{i}{j}"] = _between(f"c{i}{j}", SPREAD_PULL) + unsure * apart[i] * apart[j]
    rows = _pulled(rows, mix, small)
    for i in n:
        for j in range(i + 1):
            left = reduce(lambda c, k: c - F.col(f"l{i}{k}") * F.col(f"l{j}{k}"), range(j), F.col(f"c{i}{j}"))
            factor = F.sqrt(left + RIDGES[i]) if i == j else left / F.col(f"l{j}{j}")
            rows = rows.withColumn(f"l{i}{j}", factor)
    log_det = 2 * reduce(add, [F.ln(f"l{i}{i}") for i in n])
    factors = [f"l{i}{j}" for i in n for j in range(i + 1)]
    return rows.select(F.col("group").alias("of"), *(f"m{i}" for i in n), *factors, log_det.alias("log_det"))


def _with_distance(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """``rows`` with their squared Mahalanobis ``distance`` under the estimate of their group."""
    joined = rows.join(estimates, F.col("group") == F.col("of"))
    for i, x in enumerate(FEATURES):
        left = reduce(lambda c, k: c - F.col(f"l{i}{k}") * F.col(f"y{k}"), range(i), F.col(x) - F.col(f"m{i}"))
        joined = joined.withColumn(f"y{i}", left / F.col(f"l{i}{i}"))
    distance = reduce(add, [F.col(f"y{i}") * F.col(f"y{i}") for i in range(len(FEATURES))])
    return joined.withColumn("distance", distance).select(*rows.columns, "distance")


def _core(measured: DataFrame, small: bool) -> DataFrame:
    """The rows of each group nearest to its centre."""
    limits = measured.groupBy("group").agg(F.percentile_approx("distance", CORE, 10_000).alias("limit"))
    limits = limits.withColumnRenamed("group", "limited")
    limits = F.broadcast(limits) if small else limits
    return measured.join(limits, F.col("group") == F.col("limited")).where("distance <= limit")


def robust_estimates(rows: DataFrame) -> DataFrame:
    """Minimum covariance determinant estimates of the features per ``group``, with the ``scale`` of distances.

    Groups of ``level`` 1 and 2 are pulled towards their ``parent``, a group of the level before.

    The first core lies around the medians.  Every further step estimates from
    the core and takes the rows nearest to the estimate as the next one, until
    the determinant no longer falls.
    """
    medians = rows.groupBy("group").agg(*(F.percentile_approx(x, 0.5, 10_000).alias(f"m{x}") for x in FEATURES))
    medians = stored(medians.withColumnRenamed("group", "of"))
    small = medians.count() <= BROADCAST_GROUPS
    sent = F.broadcast if small else (lambda groups: groups)
    offsets = reduce(add, [F.pow(F.col(x) - F.col(f"m{x}"), 2) for x in FEATURES])
    start = rows.join(sent(medians), F.col("group") == F.col("of")).withColumn("distance", offsets)
    estimates, last = stored(_estimates(_core(start.select(*rows.columns, "distance"), small), small)), None
    for _ in range(MAX_STEPS):
        total = estimates.agg(F.sum("log_det")).first()[0]
        if total is None or last is not None and total > last - 1e-3:
            break
        last = total
        estimates = stored(_estimates(_core(_with_distance(rows, sent(estimates)), small), small))
    middle = stored(_with_distance(rows, sent(estimates)).groupBy("group", "level", "parent").agg(
        F.count("*").alias("n"),
        F.ln(F.greatest(F.percentile_approx("distance", 0.5, 10_000) / CHI2_MEDIAN, F.lit(1.0))).alias("log_scale"),
    ))
    # Pulled as logarithms, so that a small group of outliers can't excuse itself.
    scales = _pulled(middle, {"log_scale": _between("log_scale", SPREAD_PULL)}, small).select("group", F.exp("log_scale").alias("scale"))
    return sent(stored(estimates.join(scales, F.col("of") == F.col("group")).drop("group")))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """``doc_id``, the counts of its text, ``base_failed``, ``distance`` and ``kept`` of every document.

    Documents of under 20 words, or with over 30 % of them in repeated windows,
    fail outright and don't enter the estimates.  Null languages and sources are groups like others.  Rows that repeat a ``doc_id`` are judged one
    by one.  Columns other than ``doc_id``, ``text``, ``lang`` and ``source`` are
    ignored.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    kind = F.to_json(F.struct("lang", "source")).alias("group")
    language = F.concat(F.lit("language "), F.to_json(F.struct("lang"))).alias("language")
    counted = docs.select("doc_id", kind, language, *text_statistics(F.col("text"))).withColumn("base_failed", failed)
    counted = stored(counted)
    passed = counted.where("not base_failed").withColumns(_features())
    levels = [(F.lit("all"), F.lit("")), (F.col("language"), F.lit("all")), (F.col("group"), F.col("language"))]
    groups = [
        F.struct(group.alias("group"), F.lit(level).alias("level"), parent.alias("parent"))
        for level, (group, parent) in enumerate(levels)
    ]
    grouped = passed.select(F.explode(F.array(*groups)).alias("of"), *FEATURES).select("of.*", *FEATURES)
    estimates = robust_estimates(stored(grouped))
    measured = _with_distance(passed, estimates.drop("scale")).join(
        estimates.select(F.col("of").alias("scaled"), "scale"), F.col("group") == F.col("scaled")
    )
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    distance = F.col("distance") / F.col("scale")
    verdicts = measured.select(*names, distance.alias("distance"), (distance <= CUTOFF).alias("kept"))
    rejected = counted.where("base_failed").select(*names, F.lit(None).cast("double").alias("distance"), F.lit(False).alias("kept"))
    return verdicts.unionByName(rejected)
