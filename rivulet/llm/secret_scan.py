"""Find secrets in texts with column functions alone: known forms, and tokens that look random.

Long tokens are held against the alphabet of the encoding they seem to have
(hexadecimal, base32 or base64). Three tests ask whether a random key could
look like that: are the alphabet's quarters equally common, are there as many
runs of them as expected, and does a symbol depend on the one before? Ordinary
words and paths fail. How clear a token must pass depends on the corpus: for
each encoding and length, the cut keeps the expected share of tokens that
aren't random among those reported under a limit.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Form(NamedTuple):
    """A known form of secret: its matches count if ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int
    least: int


FORMS = [
    Form("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Form("access", r"AKIA[A-Z0-9]{12,}", 0, 16),  # a longer run of the same characters, so shorter ones can't match
    Form("hex", r"[0-9a-f]{32,}", 0, 32),
]
KINDS = [*(f.kind for f in FORMS), "random"]
#: Tokens of 20 or more characters with both a letter and a digit.
TOKEN = r"(?<![A-Za-z0-9+/_-])(?=[0-9+/_-]*[A-Za-z])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{20,}"
ALPHABETS = {"hex": "0123456789abcdef", "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
             "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"}
CUTS = [0.001, 0.005, 0.01, 0.02, 0.05, 0.1, 0.2, 0.3, 0.5]
NONE = "array<struct<start:bigint,stop:bigint,value:string>>"


def matches(text: Column, pattern: str, group: int = 0, block: int = 100) -> Column:
    """All matches from left to right: start, stop (characters) and the group's text.

    Places add up over the matches. As each step copies what it has so far,
    matches are placed in blocks, and the blocks put together at the end.
    """
    between, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = found if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    parts = F.arrays_zip(F.transform(between, F.length).alias("gap"), F.transform(found, F.length).alias("size"),
                         values.alias("value"))
    blocks = let(F.slice(parts, 1, F.size(found)), lambda p: F.transform(
        F.sequence(F.lit(1), F.size(p), F.lit(block)), lambda first: F.slice(p, first, block)))

    def place(state: Column, p: Column) -> Column:
        start = state["at"] + p["gap"]
        return F.struct((start + p["size"]).alias("at"), F.concat(state["done"], F.array(F.struct(
            start.alias("start"), (start + p["size"]).alias("stop"), p["value"].alias("value")))).alias("done"))

    def place_block(state: Column, own: Column) -> Column:
        placed = F.aggregate(own, F.struct(state["at"].alias("at"), F.array().cast(NONE).alias("done")), place)
        return let(placed, lambda x: F.struct(x["at"].alias("at"), F.concat(state["done"], F.array(x["done"])).alias("done")))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<{NONE}>").alias("done"))
    return F.when(text.rlike(pattern), F.flatten(F.aggregate(blocks, start, place_block)["done"])).otherwise(F.array().cast(NONE))


def normal_tail(z: Column) -> Column:
    """Probability that a normal variable is further from 0 than ``z`` (rational approximation, error below 1e-6)."""
    def tail(x: Column) -> Column:
        series = F.lit(0.0)
        for factor in (1.061405429, -1.453152027, 1.421413741, -0.284496736, 0.254829592):
            series = (series + factor) / (1 + 0.3275911 * x)
        return series * F.exp(-x * x)

    return let(F.abs(z) / math.sqrt(2), tail)


def encoding_of(token: Column) -> Column:
    """The smallest alphabet that has all characters of the token."""
    return F.when(token.rlike("^([0-9a-f]+|[0-9A-F]+)$"), "hex").when(token.rlike("^[A-Z2-7]+$"), "base32").otherwise(
        "base64")


def quarters(token: Column) -> Column:
    """Each symbol as the quarter (0 to 3) of its alphabet that it belongs to."""
    coded = F.lit(None).cast("string")
    for name, symbols in ALPHABETS.items():
        digits = "".join(str(4 * i // len(symbols)) for i in range(len(symbols)))
        own = F.lower(token) if name == "hex" else F.translate(token, "-_", "+/")
        coded = F.when(encoding_of(token) == name, F.translate(own, symbols, digits)).otherwise(coded)
    return coded


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def randomness(token: Column) -> Column:
    """Joint p-value of the three tests: near 0 if a random key would hardly look like the token."""
    return let(quarters(token), lambda coded: let(F.struct(
        F.length(coded).alias("n"),
        *((F.length(coded) - F.length(F.replace(coded, F.lit(str(q))))).alias(f"q{q}") for q in range(4)),
        (F.length(F.regexp_replace(coded, r"(.)(?=\1)", "")) - 1).alias("changes"),
        F.transform(F.split(coded, ""), lambda c: c.cast("double")).alias("symbols")), _joint_p))


def _joint_p(s: Column) -> Column:
    n, count = s["n"], [s[f"q{q}"] for q in range(4)]
    chi = sum((c - n / 4) * (c - n / 4) for c in count) / (n / 4)
    uniform = let(chi, lambda x: normal_tail(F.sqrt(x)) + F.sqrt(2 * x / math.pi) * F.exp(-x / 2))
    steady = normal_tail((s["changes"] - 0.75 * (n - 1)) / F.sqrt(0.1875 * (n - 1)))
    follow = F.aggregate(F.zip_with(F.slice(s["symbols"], 1, n - 1), F.slice(s["symbols"], 2, n - 1), lambda a, b: a * b),
                         F.lit(0.0), lambda total, x: total + x)
    moments = F.struct((sum(q * c for q, c in enumerate(count)) / n).alias("mean"),
                       (sum(q * q * c for q, c in enumerate(count)) / n).alias("square"))
    serial = let(moments, lambda m: F.when(m["square"] > m["mean"] * m["mean"], normal_tail(
        (follow / (n - 1) - m["mean"] * m["mean"]) / (m["square"] - m["mean"] * m["mean"]) * F.sqrt(n))).otherwise(0.0))
    half = -sum(F.log(F.greatest(p, F.lit(1e-30))) for p in (uniform, steady, serial))
    return let(half, lambda h: F.exp(-h) * (1 + h + h * h / 2))


def band(token: Column) -> Column:
    """Encoding and length class (by doubling) that a token is judged in."""
    return F.concat_ws(":", encoding_of(token), F.least(F.floor(F.log2(F.length(token) / 20.0)), F.lit(5)).cast("int"))


def fit_cuts(docs: DataFrame, text_col: str = "text", false_share: float = 0.1) -> dict[str, float]:
    """The least joint p-value to report, by band, learned from all different tokens of the texts.

    A repeated token counts once, as its copies would all have one p-value.
    Random tokens have even p-values, so those over 0.5 tell how many there
    are. The lowest cut is taken at which the other tokens above it are at most
    ``false_share`` of what is reported. A band without random tokens has none.
    """
    tokens = docs.select(F.explode(F.regexp_extract_all(F.col(text_col), F.lit(TOKEN), F.lit(0))).alias("token")).distinct()
    judged = tokens.select(band(F.col("token")).alias("band"), randomness(F.col("token")).alias("p"))
    rows = judged.groupBy("band").agg(*(F.count_if(F.col("p") >= c).alias(str(i)) for i, c in enumerate(CUTS))).collect()
    cuts = {}
    for row in rows:
        random = 2 * row[str(len(CUTS) - 1)]
        passed = [c for i, c in enumerate(CUTS) if row[str(i)] and 1 - random * (1 - c) / row[str(i)] <= false_share]
        if passed:
            cuts[row["band"]] = passed[0]
    return cuts


def secret_spans(text: Column, cuts: dict[str, float]) -> Column:
    """Spans (start, order, kind, stop) of all secrets in a text, sorted; null and empty texts have none.

    ``cuts`` come from ``fit_cuts``. A token that looks random is left out if
    it overlaps a secret of a known form.
    """
    text = F.coalesce(text, F.lit(""))

    def spans(found: Column, order: int) -> Column:
        return F.transform(found, lambda m: F.struct(
            m["start"].alias("start"), F.lit(order).alias("order"), F.lit(KINDS[order]).alias("kind"),
            m["stop"].alias("stop")))

    def found(form: Form) -> Column:
        return F.filter(matches(text, form.pattern, form.group), lambda m: F.length(m["value"]) >= form.least)

    known = F.concat(*(spans(found(f), i) for i, f in enumerate(FORMS)))
    if not cuts:
        return F.array_sort(known)
    least = F.create_map(*(F.lit(x) for pair in cuts.items() for x in pair))
    random = spans(F.filter(matches(text, TOKEN), lambda m: randomness(m["value"]) >= F.coalesce(
        F.element_at(least, band(m["value"])), F.lit(2.0))), len(FORMS))
    return let(known, lambda own: F.array_sort(F.concat(own, F.filter(random, lambda r: ~F.exists(
        own, lambda k: (k["start"] < r["stop"]) & (r["start"] < k["stop"]))))))


def find_secrets(docs: DataFrame, text_col: str = "text", false_share: float = 0.1) -> DataFrame:
    """Add ``secrets``, the spans of ``secret_spans``, to all columns of ``docs`` (replacing a column of that name)."""
    return docs.withColumn("secrets", secret_spans(F.col(text_col), fit_cuts(docs, text_col, false_share)))


def redact(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """The text with each span, or union of overlapping ones, replaced by ``mark``. A null text stays null."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, lambda state, s: F.struct(
        F.greatest(state["at"], s["stop"]).alias("at"),
        F.when(s["start"] >= state["at"], F.concat(state["parts"], F.array(F.substring(
            text, (state["at"] + 1).cast("int"), (s["start"] - state["at"]).cast("int")), F.lit(mark))))
        .otherwise(state["parts"]).alias("parts")),
        lambda state: F.concat(F.array_join(state["parts"], ""), F.substring(
            text, (state["at"] + 1).cast("int"), F.length(text))))).otherwise(text)
