"""Secrets in documents: credentials of known shapes, and strings that look random.

Three patterns find what is written as a credential.  Beyond them, every long
run of key characters is compared under two Markov models of characters, one of
random strings and one of ordinary identifiers, both learned from the labelled
samples below; each stretch of it far likelier to be random is reported too.  Everything is
built-in column functions.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterwise.llm.shared import let


@dataclass(frozen=True)
class Pattern:
    """A kind of credential: what matches, and how long a group of the match must be to count."""

    kind: str
    regex: str
    group: int
    min_chars: int


PATTERNS = (
    Pattern(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    # Runs of one class of characters: asking for the length in the pattern finds the same matches sooner.
    Pattern("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    Pattern("hex", r"[0-9a-f]{24,}", 0, 24),
)
#: Runs of key characters that the models judge.
LONG_RUN = Pattern("random", r"[A-Za-z0-9+/_=-]{20,}", 0, 20)
KEY_CHARS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
#: A word that separators set apart from a key.
PLAIN_WORD = "[A-Za-z]?[a-z]{2,}"
#: How much likelier a stretch must be as a random string, as a natural logarithm.
MIN_LOG_RATIO = 12.0
SAMPLES = 3000
#: Matches handled together.
SLICE = 256
#: Parts of the ordinary identifiers: words of code, of addresses and of running text.
COMMON_PARTS = (
    "get set is has new old add remove update delete create build parse read write open close start stop run test check "
    "user name first last file path line page item list map key value index count total size length width height color "
    "font image video audio text word number string table row column field record data base server client request response "
    "error message warning default config option setting version release main master branch commit change history report "
    "summary section chapter title header content article author editor publisher journal review science research "
    "university department government international information communication organization development environment "
    "understanding responsibility characteristic the and for with that this from have not are was will which their about "
    "versicherung gesellschaft kraftfahrzeug haftpflicht schifffahrt kapitaen donau ueberwachung rindfleisch arbeitsunfaehigkeit "
    "bescheinigung verzekeringen maatschappij waardevaststelling aansprakelijkheid tentoonstelling najniebezpieczniejszych "
    "przedsiebiorstwo przeciwdeszczowy odpornosciowy konstantynopol czykowianeczka szczegolnych gouvernement constitutionnellement "
    "aujourdhui quelquechose constitucional desarrollo trabajadores przyjazn wszystkich zwyczajny ksztalcenie"
).split()
#: Runs in the order of the alphabet or of counting.
IN_ORDER = "abcdefghijklmnopqrstuvwxyz0123456789"
#: Identifiers that are random by design but no secret.
UUID = r"(?<![0-9A-Za-z])[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}(?![0-9A-Za-z])"


def labelled_samples(spark: SparkSession) -> DataFrame:
    """``sample`` and ``random``: strings drawn at random, and identifiers joined from common parts in usual styles."""
    rows = spark.range(SAMPLES)
    digest = F.sha2(F.concat(F.lit("sample"), F.col("id").cast("string")), 256)
    encoded = F.base64(F.unhex(digest))
    drawn = F.when(F.col("id") % 4 == 0, F.substring(digest, 1, 40)).otherwise(F.substring(encoded, 1, 40))
    parts = F.array(*map(F.lit, COMMON_PARTS))
    pick = [F.element_at(parts, F.pmod(F.hash("id", F.lit(k)), F.lit(len(COMMON_PARTS))) + 1) for k in range(4)]
    capital = [F.initcap(part) for part in pick]
    styles = [
        F.concat_ws("_", *pick), F.concat_ws("-", *pick), F.concat(*pick), F.concat(pick[0], *capital[1:]),
        F.concat(*capital), F.concat_ws("/", *pick), F.upper(F.concat_ws("_", *pick)),
        F.concat_ws("-", *pick[:3], (F.col("id") % 2050).cast("string")),
        # lists of short codes
        F.upper(F.concat_ws("-", *(F.substring(part, F.lit(1) + F.pmod(F.hash("id"), F.lit(3)), F.lit(4)) for part in pick))),
        F.lit(IN_ORDER + IN_ORDER.upper() + IN_ORDER[-10:]),
        # drawn lines and padding: one character over and over
        F.repeat(F.substring(F.lit(KEY_CHARS), F.pmod(F.hash("id"), F.lit(len(KEY_CHARS))) + 1, F.lit(1)), F.lit(40)),
    ]
    usual = F.element_at(F.array(*styles), (F.col("id") % len(styles) + 1).cast("int"))
    return rows.select(drawn.alias("sample"), F.lit(True).alias("random")).unionByName(
        rows.select(usual.alias("sample"), F.lit(False).alias("random"))
    )


def log_ratios(samples: DataFrame) -> list[float]:
    """For each pair of key characters: the log of how much likelier the second follows the first at random.

    At most one count per pair and label reaches the Spark driver.
    """
    pairs = samples.select("random", F.explode(F.regexp_extract_all("sample", F.lit("(?s)(?=(..))."), F.lit(1))).alias("pair"))
    counts = Counter({(row["random"], row["pair"]): row["count"] for row in pairs.groupBy("random", "pair").count().collect()})
    firsts: Counter = Counter()
    for (random, pair), n in counts.items():
        firsts[random, pair[0]] += n
    size = len(KEY_CHARS)

    def log_p(random: bool, a: str, b: str) -> float:
        return math.log((counts[random, a + b] + 0.5) / (firsts[random, a] + 0.5 * size))

    return [log_p(True, a, b) - log_p(False, a, b) for a in KEY_CHARS for b in KEY_CHARS]


def _slices(rows: Column) -> Column:
    """``rows`` in arrays of a few hundred, so that what is built up per slice stays short in long texts."""
    last = F.ceil(F.size(rows) / SLICE).cast("int") - 1
    return F.when(F.size(rows) > 0, F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(rows, i * SLICE + 1, F.lit(SLICE)))).otherwise(
        F.slice(F.array(rows), 1, 0)
    )


def _spans(text: Column, rank: int, pattern: Pattern) -> Column:
    """``start``, ``rank`` and ``end`` (in characters, end exclusive) and ``found`` text of the matches that count."""
    regex, kind = F.lit(pattern.regex), "array<struct<start:int,rank:int,end:int,found:string>>"
    matches, gaps = F.regexp_extract_all(text, regex, F.lit(0)), F.split(text, pattern.regex)
    judged = F.regexp_extract_all(text, regex, F.lit(pattern.group)) if pattern.group else matches
    rows = F.arrays_zip(gaps.alias("gap"), matches.alias("match"), judged.alias("judged"))

    def size(row: Column) -> Column:
        return F.char_length(row["gap"]) + F.coalesce(F.char_length(row["match"]), F.lit(0))

    def add(seen: Column, row: Column) -> Column:
        start = seen["at"] + F.char_length(row["gap"])
        end = seen["at"] + size(row)
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), row["match"].alias("found"))
        counts = F.char_length(row["judged"]) >= pattern.min_chars
        return F.struct(
            end.alias("at"), F.when(counts, F.array_append(seen["spans"], span)).otherwise(seen["spans"]).alias("spans")
        )

    def within(part: Column, at: Column) -> Column:
        return F.aggregate(part, F.struct(at.alias("at"), F.array().cast(kind).alias("spans")), add, lambda seen: seen["spans"])

    def placed(parts: Column) -> Column:
        """The spans of each slice, from where it starts in the text."""
        sizes = F.transform(parts, lambda part: F.aggregate(part, F.lit(0), lambda total, row: total + size(row)))
        starts = F.aggregate(sizes, F.array(F.lit(0)), lambda seen, n: F.array_append(seen, F.element_at(seen, -1) + n))
        return let(starts, lambda at: F.flatten(F.transform(parts, lambda part, i: within(part, F.get(at, i)))))

    return F.when(text.rlike(pattern.regex), let(let(rows, _slices), placed)).otherwise(F.array().cast(kind))


def _random_stretches(run: Column, ratios: Column) -> Column:
    """``start`` and ``end`` (end exclusive) of the stretches of ``run`` whose characters follow each other as in random strings.

    A stretch ends where its sum of log ratios was highest, once the sum has
    fallen to zero or by as much as a stretch needs, so ordinary text around a
    key or between two keys doesn't count against them.  It then grows to whole
    words, as a key may begin or end with a few ordinary letters, and loses the
    plain words at its ends.
    """
    kind = "array<struct<start:int,end:int>>"
    start = F.struct(
        F.lit(-1).alias("last"), F.lit(0).alias("at"), F.lit(0.0).alias("total"), F.lit(0).alias("start"),
        F.lit(0.0).alias("best"), F.lit(0).alias("end"), F.array().cast(kind).alias("found"),
    )

    def with_best(seen: Column) -> Column:
        best = F.array_append(seen["found"], F.struct(seen["start"].alias("start"), seen["end"].alias("end")))
        return F.when(seen["best"] >= MIN_LOG_RATIO, best).otherwise(seen["found"])

    def add(seen: Column, char: Column) -> Column:
        def step(now: Column) -> Column:
            over = (now["total"] <= 0) | (seen["best"] - now["total"] >= MIN_LOG_RATIO)
            higher = ~over & (now["total"] > seen["best"])
            return F.struct(
                now["here"].alias("last"),
                (seen["at"] + 1).alias("at"),
                F.when(over, 0.0).otherwise(now["total"]).alias("total"),
                F.when(seen["total"] > 0, seen["start"]).otherwise(seen["at"]).alias("start"),
                F.when(over, 0.0).when(higher, now["total"]).otherwise(seen["best"]).alias("best"),
                F.when(higher, seen["at"] + 1).otherwise(seen["end"]).alias("end"),
                F.when(over, with_best(seen)).otherwise(seen["found"]).alias("found"),
            )

        here = F.instr(F.lit(KEY_CHARS), char) - 1
        ratio = F.when(seen["last"] < 0, 0.0).otherwise(F.get(ratios, seen["last"] * len(KEY_CHARS) + here))
        return let(F.struct(here.alias("here"), (seen["total"] + ratio).alias("total")), step)

    def whole(span: Column) -> Column:
        before = F.regexp_extract(F.substring(run, F.lit(1), span["start"]), "[A-Za-z0-9+]*$", 0)
        after = F.regexp_extract(F.substring(run, span["end"] + 1, F.char_length(run)), "^[A-Za-z0-9+]*=*", 0)
        first, last = span["start"] - F.char_length(before), span["end"] + F.char_length(after)

        def without_words(found: Column) -> Column:
            left = F.regexp_extract(found, f"^(?:(?:{PLAIN_WORD})?[/_=-])*+", 0)
            right = F.regexp_extract(found, f"(?:[/_-](?:{PLAIN_WORD})?)*+$", 0)
            return F.struct((first + F.char_length(left)).alias("start"), (last - F.char_length(right)).alias("end"))

        return let(F.substring(run, first + 1, last - first), without_words)

    stretches = F.aggregate(F.split(run, ""), start, add, with_best)
    return F.filter(
        F.array_distinct(F.transform(stretches, whole)), lambda span: span["end"] - span["start"] >= LONG_RUN.min_chars
    )


def secret_spans(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """``doc_id``, the ``base`` spans (of the patterns) and all ``spans`` of every document, in text order.

    A span has ``start``, ``rank`` (the place of its kind), ``end`` and the
    ``found`` text.  Stretches that only look random are added where they touch
    no base span.  Null texts have none.  Columns other than ``doc_id`` and
    ``text`` are ignored.
    """
    table = F.array(*map(F.lit, ratios))

    def judged(base: Column) -> Column:
        def not_in(parts: Column) -> Callable[[Column], Column]:
            """Whether a span touches none of those in ``parts``, of which most are passed over by their range."""
            def touches(run: Column, other: Column) -> Column:
                return (other["start"] < run["end"]) & (run["start"] < other["end"])

            return lambda run: ~F.exists(parts, lambda part: touches(run, part) & F.exists(part["spans"], lambda b: touches(run, b)))

        ranges = F.transform(_slices(base), lambda part: F.struct(
            part[0]["start"].alias("start"), F.array_max(F.transform(part, lambda b: b["end"])).alias("end"), part.alias("spans")
        ))

        def stretches(run: Column) -> Column:
            def placed(part: Column) -> Column:
                return F.struct(
                    (run["start"] + part["start"]).alias("start"), run["rank"].alias("rank"), (run["start"] + part["end"]).alias("end"),
                    F.substring(run["found"], part["start"] + 1, part["end"] - part["start"]).alias("found"),
                )

            return F.transform(_random_stretches(run["found"], table), placed)

        runs = _spans(F.regexp_replace("text", UUID, " " * 36), len(PATTERNS), LONG_RUN)
        found = F.flatten(F.transform(runs, stretches))
        added = let(ranges, lambda parts: F.filter(found, not_in(parts)))
        return F.struct(base.alias("base"), F.array_sort(F.concat(base, added)).alias("spans"))

    base = F.array_sort(F.concat(*[_spans(F.col("text"), rank, pattern) for rank, pattern in enumerate(PATTERNS)]))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.select("doc_id", let(base, judged).alias("found")).select("doc_id", "found.*")


def span_count(spans: Column, kind: str) -> Column:
    """How many of ``spans`` are of ``kind``, the name of a pattern."""
    rank = [pattern.kind for pattern in PATTERNS].index(kind)
    return F.size(F.filter(spans, lambda span: span["rank"] == rank)).cast("long")


def span_list(spans: Column) -> Column:
    """``spans`` as ``kind:start:end``, comma-joined."""
    kinds = F.array(*[F.lit(pattern.kind) for pattern in (*PATTERNS, LONG_RUN)])
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])), ","
    )
