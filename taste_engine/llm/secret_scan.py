"""Secret scan: known credential forms, and strings that only a random source would make.

Everything runs as DataFrame expressions inside the JVM.  Long unbroken
strings are candidates.  For each one an encoding is inferred, and a battery of
tests compares it with random characters of that alphabet: character counts
(chi-squared), runs above and below the middle of the alphabet, and serial
correlation.  Strings that look random get a p-value from the stronger of two
proofs: how likely an ordinary string of this length has characters as evenly
used, and how much likelier the string is as random characters than by the
character pairs of the whole corpus.  Among strings of similar length, the
Benjamini-Hochberg procedure then keeps the expected share of false finds below
a limit.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taste_engine.sources import tables

ASSIGN = r"""((?i)password|passwd|secret|token|api_?key)(?-i)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
KINDS = ("assign", "access", "hex", "random")

FALSE_SHARE = 0.01
# Largest deviation, in standard deviations, at which runs and serial correlation still count as random.
MAX_DEVIATION = 3.3

# Chances that two, and that three, characters of an ordinary string are equal: letters of prose, digits of numbers.
PROSE = (0.066, 0.0054)
NUMBERS = (0.1, 0.01)

_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/_-="
# Characters of candidates without regard to case, so that names in capitals count as ordinary.
_FOLDED = "0123456789abcdefghijklmnopqrstuvwxyz+/_-="
# Items of an array that are worked through before results are put together.
BLOCK = 64
# Characters in one piece of a text that is cut up for redaction.
PIECE = 1024
_SPAN = "array<struct<kind:string,start:int,end:int>>"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _running(items: Column, start: Column, step: Callable[[Column, Column], Column]) -> Column:
    """The state before each item of an array, as ``step`` carries it on from ``start``.

    Arrays grow within short blocks only, so the time is in proportion to the
    number of items, whatever that is.
    """

    def states(block: Column, first: Column) -> Column:
        none = F.array().cast("array<int>")
        return F.aggregate(
            block, F.struct(first.alias("state"), none.alias("all")),
            lambda t, item: F.struct(step(t["state"], item).alias("state"), F.concat(t["all"], F.array(t["state"])).alias("all")),
        )["all"]

    def by_block(items: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(items) / BLOCK).cast("int")), lambda b: F.slice(items, b * BLOCK + 1, BLOCK))
        firsts = F.aggregate(
            blocks, F.struct(start.alias("state"), F.array().cast("array<int>").alias("all")),
            lambda t, block: F.struct(F.aggregate(block, t["state"], step).alias("state"), F.concat(t["all"], F.array(t["state"])).alias("all")),
        )["all"]
        return F.flatten(F.zip_with(blocks, firsts, states))

    return _with(items, by_block)


def _places(text: Column, pattern: str) -> Column:
    """All matches of a pattern from left to right as structs (start, end, value, inner).

    ``inner`` is the second group for the assignment pattern, else the match.
    Positions count code points and the end is exclusive.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    inner = F.regexp_extract_all(text, F.lit(pattern), F.lit(2)) if pattern == ASSIGN else found
    gaps = F.split(text, pattern, -1)
    matches = F.filter(F.arrays_zip(gaps.alias("gap"), found.alias("value"), inner.alias("inner")), lambda m: m["value"].isNotNull())

    def place(match: Column, at: Column) -> Column:
        begin = at + F.length(match["gap"])
        return F.struct(begin.alias("start"), (begin + F.length(match["value"])).alias("end"), match["value"].alias("value"), match["inner"].alias("inner"))

    def placed(matches: Column) -> Column:
        return F.zip_with(matches, _running(matches, F.lit(0), lambda at, m: at + F.length(m["gap"]) + F.length(m["value"])), place)

    none = F.expr("cast(array() as array<struct<start:int,end:int,value:string,inner:string>>)")
    return F.when(text.rlike(pattern), _with(matches, placed)).otherwise(none)


def base_spans(text: Column) -> Column:
    """Credentials of known form as an array of (kind, start, end), by start, then in the order of ``KINDS``."""

    def named(kind: str, places: Column) -> Column:
        return F.transform(places, lambda p: F.struct(p["start"].alias("start"), F.lit(KINDS.index(kind)).alias("order"), p["end"].alias("end")))

    assigned = F.filter(_places(text, ASSIGN), lambda p: F.length(p["inner"]) >= 8)
    spans = F.concat(named("assign", assigned), named("access", _places(text, ACCESS)), named("hex", _places(text, HEX)))
    return _in_order(spans)


def _in_order(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.transform(F.array_sort(spans), lambda s: F.struct(F.get(names, s["order"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).cast(_SPAN)


def _normal_below(z: Column) -> Column:
    """Approximate chance that a standard normal value is below ``z``."""
    return 1 / (1 + F.exp(-1.5976 * z - 0.07056 * z * z * z))


def pair_costs(docs: DataFrame) -> list[float]:
    """Bits that each character costs after each other one, by the pairs inside the unbroken strings of all texts.

    The list holds a row of ``_FOLDED`` for every character of it.  Each pair
    counts once more than seen, so a small corpus proves little.
    """
    pairs = F.regexp_extract_all(F.lower("text"), F.lit("(?=([a-z0-9+/_=-]{2}))"), F.lit(1))
    seen = {row.pair: row["n"] for row in docs.select(F.explode(pairs).alias("pair")).groupBy("pair").agg(F.count("*").alias("n")).collect()}
    costs = []
    for first in _FOLDED:
        counts = [seen.get(first + second, 0) + 1 for second in _FOLDED]
        costs += [math.log2(sum(counts) / n) for n in counts]
    return costs


def strength(value: Column, costs: list[float]) -> Column:
    """How clearly a string is random: -10 log10 of its p-value, rounded down; 0 if a test of the battery fails.

    ``costs`` comes from ``pair_costs``.
    """
    is_hex = value.rlike(r"^(?=.*[0-9])(?=.*[A-Fa-f])([0-9a-f]+|[0-9A-F]+)$")
    is_base32 = value.rlike(r"^(?=.*[2-7])[A-Z2-7]+=*$")
    size = F.when(is_hex, 16).when(is_base32, 32).otherwise(64)
    n = F.length(value).cast("double")
    characters = F.split(value, "")
    counts = F.transform(F.array_distinct(characters), lambda c: n - F.length(F.replace(value, c, F.lit(""))))
    squares = F.aggregate(counts, F.lit(0.0), lambda total, c: total + c * c)
    # Chi-squared against even use of the inferred alphabet.
    chi = (size / n * squares - n - (size - 1)) / F.sqrt(2.0 * (size - 1))
    # Runs: neighbours on different sides of the alphabet's middle.
    low = F.when(is_hex, F.lit("01234567")).when(is_base32, F.lit("ABCDEFGHIJKLMNOP")).otherwise(F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUV"))
    sides = F.transform(characters, lambda c: (F.instr(low, c) > 0).cast("double"))
    changes = F.aggregate(F.zip_with(F.slice(sides, 2, F.size(sides)), F.slice(sides, 1, F.size(sides) - 1), lambda a, b: F.abs(a - b)), F.lit(0.0), lambda t, x: t + x)
    ones = F.aggregate(sides, F.lit(0.0), lambda t, x: t + x)
    mean = 2 * ones * (n - ones) / n
    runs = (changes - mean) / F.sqrt(F.greatest(mean * (mean - 1) / (n - 1), F.lit(0.01)))
    # Serial correlation of the characters' places in the alphabet.
    ranks = F.transform(characters, lambda c: F.instr(F.lit(_ALPHABET), c).cast("double"))
    centre = F.aggregate(ranks, F.lit(0.0), lambda t, x: t + x) / n
    spread = F.aggregate(ranks, F.lit(0.0), lambda t, x: t + (x - centre) * (x - centre))
    products = F.zip_with(F.slice(ranks, 2, F.size(ranks)), F.slice(ranks, 1, F.size(ranks) - 1), lambda a, b: (a - centre) * (b - centre))
    serial = F.aggregate(products, F.lit(0.0), lambda t, x: t + x) / F.greatest(spread, F.lit(0.01)) * F.sqrt(n)
    # Equal pairs of characters, against what prose or numbers of this length have.
    two, three = (F.when(is_hex, ordinary).otherwise(prose) for ordinary, prose in zip(NUMBERS, PROSE, strict=True))
    # The third moment of evenly used digits is the square of the second; keep a little variance there.
    pairs = n * (n - 1) / 2
    variance = pairs * (two - two * two) + pairs * (n - 2) * 2 * F.greatest(three - two * two, F.lit(0.0002))
    p = _normal_below(((squares - n) / 2 - pairs * two) / F.sqrt(variance))
    # An ordinary string is 2^b times likelier as random characters with a chance of 2^-b at most.
    # Two bits pay for the choice among four alphabets: hex in either case, base32 and base64.
    table = F.split(F.lit(",".join(map(str, costs))), ",").cast("array<double>")
    places = F.transform(F.split(F.lower(value), ""), lambda c: F.instr(F.lit(_FOLDED), c) - 1)
    steps = F.zip_with(F.slice(places, 1, F.size(places) - 1), F.slice(places, 2, F.size(places)), lambda a, b: F.get(table, a * len(_FOLDED) + b))
    bits = F.aggregate(steps, F.lit(0.0), lambda t, x: t + x) - (n - 1) * F.log2(size.cast("double")) - 2
    # The better of two proofs counts half.
    proof = F.greatest(-10 * F.log10(F.greatest(p, F.lit(1e-30))), bits * (10 * math.log10(2))) - 10 * math.log10(2)
    random = (chi < MAX_DEVIATION) & (F.abs(runs) < MAX_DEVIATION) & (F.abs(serial) < MAX_DEVIATION)
    return F.when(random, F.greatest(F.least(F.floor(proof), F.lit(300)), F.lit(0))).otherwise(0).cast("int")


def _limits(candidates: DataFrame, false_share: float) -> dict[int, int]:
    """For each band of lengths, the least strength at which the share of false finds stays below the limit.

    Works on counts: at most 31 bands and 301 strengths, whatever the number
    of candidates.
    """
    counts = candidates.groupBy("band", "strength").agg(F.count("*").alias("n"))
    stronger = Window.partitionBy("band").orderBy(F.desc("strength"))
    ranked = counts.select("band", "strength", F.sum("n").over(stronger).alias("found"), F.sum("n").over(Window.partitionBy("band")).alias("all"))
    kept = ranked.where((F.col("strength") > 0) & (F.pow(F.lit(10.0), -F.col("strength") / 10) <= false_share * F.col("found") / F.col("all")))
    return {row.band: row.least for row in kept.groupBy("band").agg(F.min("strength").alias("least")).collect()}


def _uncovered(candidates: Column, base: Column) -> Column:
    """Those candidates that no base span overlaps.

    Both go by place into one array, where the base spans before and after a candidate tell.
    """

    def marked(spans: Column, is_base: bool) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(is_base).alias("base")))

    def apart(places: Column) -> Column:
        before = _running(places, F.lit(0), lambda end, p: F.when(p["base"], F.greatest(end, p["end"])).otherwise(end))
        after = F.reverse(_running(F.reverse(places), F.lit(2**31 - 1), lambda start, p: F.when(p["base"], p["start"]).otherwise(start)))
        near = F.arrays_zip(places.alias("place"), before.alias("before"), after.alias("after"))
        free = F.filter(near, lambda n: ~n["place"]["base"] & (n["before"] <= n["place"]["start"]) & (n["after"] >= n["place"]["end"]))
        return F.transform(free, lambda n: n["place"])

    return F.when(F.size(base) == 0, marked(candidates, False)).otherwise(_with(F.array_sort(F.concat(marked(base, True), marked(candidates, False))), apart))


def _secrets(docs: DataFrame, kept: Column, false_share: float) -> DataFrame:
    """``kept`` of each row of ``docs``, with base (credentials of known form) and spans (these and random strings)."""
    text = F.coalesce(F.col("text"), F.lit(""))
    costs = pair_costs(docs)
    candidates = F.transform(
        _places(text, CANDIDATE),
        lambda p: F.struct(
            p["start"].alias("start"), p["end"].alias("end"), strength(p["value"], costs).alias("strength"),
            F.floor(F.log2(F.length(p["value"]))).cast("int").alias("band"),
        ),
    )
    found = docs.select(kept.alias("kept"), base_spans(text).alias("base"), candidates.alias("candidates"))
    found = tables.write_table(found, tables.new_location(docs.sparkSession, "secrets"))
    limits = _limits(found.select(F.inline("candidates")), false_share)

    def strong(c: Column) -> Column:
        limit = F.lit(1000)
        for band, value in limits.items():
            limit = F.when(c["band"] == band, value).otherwise(limit)
        return c["strength"] >= limit

    order = F.array(*map(F.lit, KINDS))
    base = F.transform("base", lambda b: F.struct(b["start"].alias("start"), (F.array_position(order, b["kind"]) - 1).cast("int").alias("order"), b["end"].alias("end")))
    found = found.withColumn("strong", F.filter("candidates", strong))
    random = F.transform(_uncovered(F.col("strong"), F.col("base")), lambda c: F.struct(c["start"].alias("start"), F.lit(3).alias("order"), c["end"].alias("end")))
    spans = F.when(F.size("strong") == 0, F.col("base")).otherwise(_in_order(F.concat(base, random)))
    return found.select("kept", "base", spans.alias("spans"))


def scan(docs: DataFrame, false_share: float = FALSE_SHARE) -> DataFrame:
    """Find the secrets in ``docs`` (doc_id, text).

    Returns doc_id, base (credentials of known form) and spans (these and the
    random strings that no known form covers), arrays of kind, start and end in
    code points, in order.  Null and empty texts have none.  Other columns are
    ignored, ids may be null and repeated rows are scanned alike.
    """
    return _secrets(docs, F.col("doc_id"), false_share).withColumnRenamed("kept", "doc_id")


def describe(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(docs: DataFrame, mark: str = "[secret]", false_share: float = FALSE_SHARE) -> DataFrame:
    """Put ``mark`` in place of every secret in ``docs``; all rows and columns stay, clean texts as they are.

    Each row carries its own finds, so ids may be null or repeated.
    """
    found = _secrets(docs, F.struct(*(docs[name] for name in docs.columns)), false_share)

    def clean(pieces: Column) -> Column:
        def part(start: Column, end: Column) -> Column:
            """Text between two places, found through the pieces that hold them."""
            first, last = (F.floor(at / PIECE).cast("int") for at in (start, end))
            near = F.array_join(F.slice(pieces, first + 1, last - first + 1), "")
            return F.substring(near, start - first * PIECE + 1, end - start)

        # Overlapping spans share one mark.
        ends = _running(F.col("spans"), F.lit(0), lambda end, span: F.greatest(end, span["end"]))
        kept = F.zip_with("spans", ends, lambda span, end: F.when(span["start"] >= end, F.concat(part(end, span["start"]), F.lit(mark))).otherwise(""))
        last = F.array_max(F.transform("spans", lambda span: span["end"]))
        return F.concat(F.array_join(kept, ""), part(last, F.greatest(F.length(text), last)))

    text = F.col("kept.text")
    text = F.when(F.size("spans") > 0, _with(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0)), clean)).otherwise(text)
    return found.select(*((text if name == "text" else F.col("kept")[name]).alias(name) for name in docs.columns))
