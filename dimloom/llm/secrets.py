"""Secrets in texts: known patterns and strings that look random.

Three patterns find assignments, access keys and long hexadecimal strings.
Other long unbroken strings go through a battery of tests.  Which alphabet a
string uses is inferred from its characters.  Then

* a chi-squared statistic compares its symbol counts with a uniform alphabet,
* a runs test counts how often it changes between digits, lower and upper case,
* a serial correlation shows whether neighbouring symbols follow each other.

The first two are held against what ordinary words and identifiers would give
at the same length, and together yield the probability that such a string is
one.  Strings of similar length are judged together: the Benjamini-Hochberg
rule picks, for each length class over all texts, the largest set of which at
most ``FALSE_SHARE`` are expected to be ordinary.  A string whose neighbours
follow each other, such as a counting sequence, is never picked.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimloom.llm.storage import stored

#: The patterns by kind, in the order that kinds have at equal positions.
ASSIGN = (
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
ASSIGNED_LENGTH = 12

#: Strings that are tested for randomness.
STRING = r"[A-Za-z0-9+/_-]{20,}"
#: Share of ordinary strings expected among the picked ones, at most.
FALSE_SHARE = 0.01
#: How often ordinary strings repeat a symbol, and change the kind of character.
_REPEATS, _CHANGES = 0.066, 0.1
#: Serial correlations beyond so many standard errors are no chance.
_FOLLOWING = 3.5
#: Tenths of a power of ten into which probabilities are counted, and their number.
_STEPS, _LAST_STEP = 10, 300
_ALPHABET = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/-_"

_SPAN = "struct<start:int,place:int,stop:int,kind:string>"


def _spans(text: Column, pattern: str, place: int, kind: str, possible: Column, measured: int = 0, least: int = 0) -> Column:
    """All matches as spans in code points, without those whose measured group is too short.

    The parts between matches and the matches themselves add up to positions.
    ``possible`` is a cheap condition that every text with a match meets.
    """
    lengths = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length).alias("size"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(measured)), F.length).alias("measured"),
    )

    def add(state: Column, match: Column) -> Column:
        start = state["at"] + match["gap"]
        span = F.struct(
            start.alias("start"), F.lit(place).alias("place"), (start + match["size"]).alias("stop"), F.lit(kind).alias("kind")
        )
        return F.struct(
            (start + F.coalesce(match["size"], F.lit(0))).alias("at"),
            F.when(match["measured"] >= least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"),
        )

    none = F.array().cast(f"array<{_SPAN}>")
    found = F.aggregate(lengths, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda state: state["spans"])
    return F.when(possible, found).otherwise(none)


def _count(text: Column, characters: Callable[[Column], Column]) -> Column:
    return F.length(text) - F.length(characters(text))


def _tested(string: Column) -> Column:
    """Length class and step of the probability that a string is an ordinary one."""
    n = F.length(string).cast("double")
    symbols = (
        F.when(string.rlike("^([0-9a-f]+|[0-9A-F]+)$"), 16.0)
        .when(string.rlike("^([A-Z2-7]+|[a-z2-7]+)$"), 32.0)
        .when(string.rlike("^[A-Za-z0-9]+$"), 62.0).otherwise(64.0)
    )
    letters = F.split(string, "")
    squares = F.aggregate(
        F.array_distinct(letters), F.lit(0.0),
        lambda total, c: total + F.pow(F.length(string) - F.length(F.replace(string, c, F.lit(""))), F.lit(2)),
    )
    uneven = symbols / n * squares - n  # chi-squared against a uniform alphabet
    excess = n * (F.greatest(F.lit(_REPEATS), 1.5 / symbols) * symbols - 1)
    too_even = (symbols - 1 + excess - uneven) / F.sqrt(2 * (symbols - 1) + 4 * excess)

    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(string, "[0-9]+", "0"), "[a-z]+", "a"), "[A-Z]+", "A")
    changes = F.length(kinds) - 1
    too_mixed = (changes - _CHANGES * (n - 1)) / F.sqrt(_CHANGES * (1 - _CHANGES) * (n - 1))

    codes = F.transform(letters, lambda c: F.instr(F.lit(_ALPHABET), c).cast("double"))
    pairs = F.zip_with(F.slice(codes, F.lit(1), F.size(codes) - 1), F.slice(codes, F.lit(2), F.size(codes) - 1),
                       lambda a, b: F.pow(b - a, F.lit(2)))
    total = F.aggregate(codes, F.lit(0.0), lambda s, x: s + x)
    spread = F.aggregate(codes, F.lit(0.0), lambda s, x: s + x * x) - total * total / n
    steps = F.aggregate(pairs, F.lit(0.0), lambda s, x: s + x)
    following = F.abs(1 - steps / (2 * F.greatest(spread, F.lit(1e-9)))) * F.sqrt(n)

    z = (too_even + too_mixed) / F.sqrt(F.lit(2.0))
    # Tail of the normal distribution as a power of ten: -log10 P(Z > z).
    decades = (z * z / 2 + F.log(z + F.sqrt(z * z + 2.6)) + 0.22) / F.log(F.lit(10.0))
    step = F.when((z > 0) & (following < _FOLLOWING), F.least(F.floor(decades * _STEPS), F.lit(_LAST_STEP))).otherwise(0)
    return F.struct(F.floor(F.log2(n)).cast("int").alias("length_class"), step.cast("int").alias("step"))


def _limits(strings: DataFrame, false_share: float) -> dict[int, int]:
    """For each length class the first step whose strings are secrets.

    Reads one row for each class and step, of which there are few whatever
    the number of texts.
    """
    counts = strings.groupBy("length_class", "step").count()
    own = Window.partitionBy("length_class")
    ranked = counts.select(
        "length_class", "step",
        F.sum("count").over(own).alias("all"),
        F.sum("count").over(own.orderBy(F.desc("step"))).alias("picked"),
    )
    expected = F.col("all") * F.pow(F.lit(10.0), -F.col("step") / _STEPS)
    passed = ranked.where((F.col("step") > 0) & (expected <= false_share * F.col("picked")))
    return {r["length_class"]: r["first"] for r in passed.groupBy("length_class").agg(F.min("step").alias("first")).collect()}


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text: str = "text", false_share: float = FALSE_SHARE) -> DataFrame:
    """One row per document: its id, ``known`` and ``random`` spans.

    A span has start, place (of its kind at equal starts), stop and kind, in
    code points with an exclusive end.  ``known`` holds what the patterns find,
    kinds assign, access and hex; ``random`` holds strings that pass the tests
    and do not overlap a known span.  A NULL text has no spans.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    lower = F.lower(content)
    named = lower.contains("passw") | lower.contains("secret") | lower.contains("token") | lower.contains("api")
    known = F.array_sort(F.concat(
        _spans(content, ASSIGN, 0, "assign", named, measured=2, least=ASSIGNED_LENGTH),
        _spans(content, ACCESS, 1, "access", content.contains("AKIA")),
        _spans(content, HEX, 2, "hex", content.rlike("[0-9a-f]{16}")),
    ))
    strings = _spans(content, STRING, 3, "random", content.rlike("[A-Za-z0-9+/_-]{20}"))
    scanned = docs.select(F.col(id_column), content.alias("_text"), known.alias("known"), strings.alias("strings"))
    rest = F.filter("strings", lambda s: ~F.exists("known", lambda k: (k["start"] < s["stop"]) & (s["start"] < k["stop"])))
    tested = F.transform(rest, lambda s: F.struct(
        s.alias("span"), _tested(F.substring(F.col("_text"), s["start"] + 1, s["stop"] - s["start"])).alias("test"),
    ))
    scanned = stored(scanned.select(id_column, "known", tested.alias("tested")), "secrets")
    limits = _limits(scanned.select(F.inline(F.col("tested.test"))), false_share)
    limit = F.create_map(*[F.lit(x) for pair in limits.items() for x in pair]) if limits else None
    picked = F.filter("tested", lambda t: F.coalesce(t["test"]["step"] >= limit[t["test"]["length_class"]], F.lit(False))) \
        if limits else F.slice("tested", 1, 0)
    return scanned.select(id_column, "known", F.transform(picked, lambda t: t["span"]).alias("random"))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:stop, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
