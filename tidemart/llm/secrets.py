"""Secrets in texts: known forms, and strings that pass for random data.

Passwords and tokens in assignments, access keys and long hexadecimal numbers
are found by pattern. Other long strings of letters and digits are put to a
battery of randomness tests over the alphabet of their encoding: chi-squared
uniformity of the symbols, the number of runs in the lower and upper half of
the alphabet, and the correlation of neighbours. Words and identifiers fail,
keys and encoded random bytes pass.

Every string tested has a chance to fail although it is random, and short ones
reveal little. So strings are ruled out band by band of similar length, with
the false discovery rate (Benjamini-Hochberg) held over the whole corpus: at
most ``FALSE_RATE`` of the strings ruled out are expected to be random.

All of it is DataFrame expressions; offsets count characters, ends exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")
PATTERNS = {
    "assign": r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{14,}",
    "hex": r"[0-9a-f]{16,}",
}
#: Strings that may be random: the longest runs over each set of characters that
#: encodings use. A key is thus tested apart from a path or name that it touches.
RUNS = (r"[A-Za-z0-9+/]{20,}={0,2}", r"[A-Za-z0-9_-]{20,}={0,2}", r"[A-Za-z0-9]{20,}={0,2}")
#: Least length of an assigned value.
ASSIGNED = 12
FALSE_RATE = 0.05
#: Matches whose places are added up at a time.
PART = 128
#: Lengths from which a new band starts.
BANDS = (20, 28, 40, 64, 128)

_UPPER, _LOWER, _DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
#: Encodings by the characters they allow, tried in this order.
ENCODINGS = (
    (r"^[0-9A-F]+$", _DIGITS + "ABCDEF"),
    (r"^[A-Z2-7]+$", _UPPER + "234567"),
    (r"^[0-9A-Z]+$", _DIGITS + _UPPER),
    (r"^[0-9a-z]+$", _DIGITS + _LOWER),
    (r"^[0-9A-Za-z+/]+$", _UPPER + _LOWER + _DIGITS + "+/"),
    (r"^[0-9A-Za-z_-]+$", _UPPER + _LOWER + _DIGITS + "-_"),
)
_SPAN = "struct<start: int, kind: int, end: int, text: string>"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, even where ``body`` loops over something else."""
    return F.transform(F.array(value), body)[0]


def _spans(text: Column, kind: str, regex: str) -> Column:
    """All matches of ``regex``, leftmost and without overlap, as ``_SPAN`` structs."""
    pattern = F.lit(regex)
    # What lies between the matches gives their places.
    between = F.transform(F.split(text, regex, -1), F.char_length)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    values = F.regexp_extract_all(text, pattern, F.lit(2)) if kind == "assign" else matches
    empty = F.array().cast(f"array<{_SPAN}>")
    start = F.struct(F.lit(0).alias("at"), empty.alias("spans"))

    def add(done: Column, match: Column) -> Column:
        begin = done["at"] + match["before"]
        end = begin + F.char_length(match["text"])
        span = F.struct(begin.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"), match["value"].alias("text"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    def follow(done: Column, part: Column) -> Column:
        """Put a part, whose places count from its own start, behind those before it."""
        placed = F.struct(done["at"].alias("at"), part["spans"].alias("spans"))
        return F.struct((done["at"] + part["at"]).alias("at"), F.concat(done["parts"], F.array(placed)).alias("parts"))

    def moved(part: Column) -> Column:
        return F.transform(part["spans"], lambda s: F.struct(
            (s["start"] + part["at"]).alias("start"), s["kind"].alias("kind"), (s["end"] + part["at"]).alias("end"), s["text"].alias("text")
        ))

    def placed(parts: Column) -> Column:
        # Arrays are copied as they grow, so they grow in parts.
        begins = F.sequence(F.lit(1), F.greatest(F.size(parts), F.lit(1)), F.lit(PART))
        summed = F.transform(begins, lambda i: F.aggregate(F.slice(parts, i, F.lit(PART)), start, add))
        none = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<struct<at: int, spans: array<{_SPAN}>>>").alias("parts"))
        return F.flatten(F.transform(F.aggregate(summed, none, follow, lambda done: done["parts"]), moved))

    parts = F.arrays_zip(F.slice(between, F.lit(1), F.size(matches)).alias("before"), matches.alias("text"), values.alias("value"))
    found = _let(parts, placed)
    if kind == "assign":
        found = F.filter(found, lambda s: F.char_length(s["text"]) >= ASSIGNED)
    return F.when(text.rlike(regex), found).otherwise(empty)


def _upper_tail(z: Column) -> Column:
    """Chance of a standard normal value above ``z``, to about 0.0002."""
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def randomness(strings: Column) -> Column:
    """For each string of an array, the chance that a random one fails the battery as clearly.

    NULL for strings that are not encoded data: those without a letter, words
    of small letters only, or characters that no encoding mixes.
    """

    # Each step names what the next ones use, so that nothing is worked out twice.
    def decode(string: Column) -> Column:
        bare = F.rtrim(string, F.lit("="))
        encoded = bare.rlike("[A-Za-z]") & bare.rlike("[^a-z]")
        alphabet = F.coalesce(*[F.when(encoded & bare.rlike(p), F.lit(a)) for p, a in ENCODINGS])
        return F.struct(bare.alias("s"), alphabet.alias("alphabet"), F.char_length(bare).cast("double").alias("n"))

    def measure(t: Column) -> Column:
        def square(total: Column, symbol: Column) -> Column:
            return total + F.pow(t["n"] - F.char_length(F.replace(t["s"], symbol, F.lit(""))), F.lit(2.0))

        half = (F.char_length(t["alphabet"]) / 2).cast("int")
        halves = F.concat(F.repeat(F.lit("l"), half), F.repeat(F.lit("u"), half))
        codes = F.transform(F.split(t["s"], ""), lambda c: F.call_function("instr", t["alphabet"], c).cast("double"))
        return F.struct(
            t["n"].alias("n"),
            F.char_length(t["alphabet"]).cast("double").alias("k"),
            F.aggregate(F.split(t["alphabet"], ""), F.lit(0.0), square).alias("squares"),
            F.call_function("translate", t["s"], t["alphabet"], halves).alias("sides"),
            codes.alias("codes"),
        )

    def centre(t: Column) -> Column:
        mean = F.aggregate(t["codes"], F.lit(0.0), lambda a, c: a + c) / t["n"]
        lower = t["n"] - F.char_length(F.replace(t["sides"], F.lit("l"), F.lit("")))
        around = F.transform(F.arrays_zip(t["codes"].alias("c"), F.array_repeat(mean, t["n"].cast("int")).alias("m")), lambda x: x["c"] - x["m"])
        return F.struct(
            ((t["k"] * t["squares"] / t["n"] - t["n"] - (t["k"] - 1)) / F.sqrt(2 * (t["k"] - 1) * (t["n"] - 1) / t["n"])).alias("uniform"),
            F.char_length(F.regexp_replace(t["sides"], "l+|u+", "x")).alias("runs"),
            (2 * lower * (t["n"] - lower) / t["n"] + 1).alias("expected"),
            around.alias("around"),
            t["n"].alias("n"),
        )

    def test(t: Column) -> Column:
        spread = F.sqrt(F.greatest((t["expected"] - 1) * (t["expected"] - 2) / (t["n"] - 1), F.lit(1e-6)))
        x, length = t["around"], F.size(t["around"]) - 1
        products = F.zip_with(F.slice(x, F.lit(1), length), F.slice(x, F.lit(2), length), lambda a, b: a * b)
        energy = F.aggregate(x, F.lit(1e-9), lambda a, c: a + c * c)
        serial = F.aggregate(products, F.lit(0.0), lambda a, c: a + c) / energy * F.sqrt(t["n"])
        worst = F.least(
            _upper_tail(t["uniform"]),
            2 * _upper_tail(F.abs((t["runs"] - t["expected"]) / spread)),
            2 * _upper_tail(F.abs(serial)),
        )
        # The first value is NULL for strings without an encoding, and least() would pass over it.
        return F.when(t["uniform"].isNotNull(), F.least(F.lit(1.0), 3 * worst))

    for step in (decode, measure, centre, test):
        strings = F.transform(strings, step)
    return strings


def _others(base: Column, runs: Column) -> Column:
    """The distinct ``runs`` that do not coincide with a span of ``base``, in one pass over all in order."""

    def placed(spans: Column, new: bool) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(new).alias("new"), s.alias("span")))

    def differing(t: Column) -> Column:
        before = F.concat(F.array(F.lit(None).cast(f"struct<start: int, end: int, new: boolean, span: {_SPAN}>")), t)

        def fresh(x: Column) -> Column:
            same = (x["now"]["start"] == x["before"]["start"]) & (x["now"]["end"] == x["before"]["end"])
            return x["now"]["new"] & ~F.coalesce(same, F.lit(False))

        return F.transform(F.filter(F.arrays_zip(t.alias("now"), before.alias("before")), fresh), lambda x: x["now"]["span"])

    return _let(F.array_sort(F.concat(placed(base, False), placed(runs, True))), differing)


def _tested(column: Column) -> Column:
    """``base``, the spans of known form in a text, and ``strings``, other long strings with their ``chance``."""
    text = F.coalesce(column, F.lit(""))
    base = F.array_sort(F.concat(*[_spans(text, kind, regex) for kind, regex in PATTERNS.items()]))
    runs = F.concat(*[_spans(text, "random", run) for run in RUNS])

    def apart(t: Column) -> Column:
        def alone(s: Column) -> Column:
            return ~F.exists(t["base"], lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))

        return F.struct(t["base"].alias("base"), F.filter(_others(t["base"], t["runs"]), alone).alias("runs"))

    def judged(t: Column) -> Column:
        chances = randomness(F.transform(t["runs"], lambda s: s["text"]))
        strings = F.filter(F.arrays_zip(t["runs"].alias("span"), chances.alias("chance")), lambda x: x["chance"].isNotNull())
        return F.struct(t["base"].alias("base"), strings.alias("strings"))

    return _let(_let(F.struct(base.alias("base"), runs.alias("runs")), apart), judged)


def _band(length: Column) -> Column:
    return sum((length >= least).cast("int") for least in BANDS)


def ruled_out(docs: DataFrame) -> list[float]:
    """For each band of lengths the chance up to which its strings are ruled out as not random."""
    # Steps of a tenth of a power of ten, so that one small table holds all counts.
    counts = (
        docs.select(F.explode(_tested(F.col("text"))["strings"]).alias("s"))
        .groupBy(
            _band(F.char_length("s.span.text")).alias("band"),
            F.least(F.floor(-10 * F.log10(F.greatest("s.chance", F.lit(1e-30)))), F.lit(300)).alias("step"),
        )
        .count()
        .collect()
    )
    limits = []
    for band in range(len(BANDS) + 1):
        steps = sorted(((r["step"], r["count"]) for r in counts if r["band"] == band), reverse=True)
        total, failed, limit = sum(n for _, n in steps), 0, 0.0
        for step, n in steps:
            failed += n
            largest = 10 ** (-step / 10)
            if largest * total <= FALSE_RATE * failed:
                limit = largest
        limits.append(limit)
    return limits


def with_secrets(docs: DataFrame) -> DataFrame:
    """Add the secrets in ``text`` as two arrays of spans, sorted by start and kind.

    ``base_spans`` has those of known form, ``secret_spans`` random strings as
    well; each span has ``start``, ``kind``, ``end`` and ``text`` (the value,
    where it is assigned). NULL texts count as empty and have none. All other
    columns are kept.
    """
    limits = F.array(*[F.lit(x) for x in ruled_out(docs)])

    def chosen(t: Column) -> Column:
        random = F.filter(t["strings"], lambda s: s["chance"] > F.get(limits, _band(F.char_length(s["span"]["text"]))))
        return F.struct(t["base"].alias("base"), F.transform(random, lambda s: s["span"]).alias("random"))

    def merged(t: Column) -> Column:
        def whole(s: Column) -> Column:
            length = F.char_length(s["text"])
            return ~F.exists(
                t["random"], lambda o: (o["start"] <= s["start"]) & (s["end"] <= o["end"]) & (F.char_length(o["text"]) > length)
            )

        return F.struct(t["base"].alias("base"), F.array_sort(F.concat(t["base"], F.filter(t["random"], whole))).alias("all"))

    found = docs.select(F.struct("*").alias("row"), _let(_let(_tested(F.col("text")), chosen), merged).alias("found"))
    return found.select(
        *[F.col("row")[c].alias(c) for c in docs.columns], F.col("found.base").alias("base_spans"), F.col("found.all").alias("secret_spans")
    )


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with each span, or run of overlapping spans, replaced by ``mark``."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def cut(done: Column, span: Column) -> Column:
        kept = F.concat(done["text"], F.substring(text, done["at"] + 1, span["start"] - done["at"]), F.lit(mark))
        return F.struct(
            F.greatest(done["at"], span["end"]).alias("at"),
            F.when(span["start"] < done["at"], done["text"]).otherwise(kept).alias("text"),
        )

    rest = F.aggregate(spans, start, cut, lambda d: F.concat(d["text"], F.substring(text, d["at"] + 1, F.char_length(text))))
    return F.when(F.size(spans) > 0, rest).otherwise(text)
