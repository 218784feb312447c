"""Personal data: exact formats, and identifiers discovered from their context.

Emails, IP addresses, card numbers and phone numbers are found by their format.
They also seed a search for identifiers of unknown format: the words that stand
before known identifiers become lexical patterns, patterns and identifiers score
each other until no further pattern is trusted, and patterns that nearly always
introduce personal data mark the other identifiers that follow them.

Positions count code points from 0; ends are exclusive.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..runtime import cut_lineage
from .common import whole_text

# Possessive quantifiers keep the scan linear; no later part can match what they give up.
_LOCAL = "[A-Za-z0-9._%+-]"
FORMATS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9]){15,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Kinds that cannot occur in a text without this character.
NEEDS = {"email": "@", "phone": "+"}
DISCOVERED = "id"
# Digest of a text, by which spans found in it are joined back: equal texts hold equal spans.
KEY = "__text_key"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
# Groups of digits such as (555) 010-9999, for numbers that are too short without their later groups.
_GROUPS = r"[0-9]++(?:(?:\)?[\x20.-]\(?|\))[0-9]{2,}+)++"


def _passes_luhn(digits: Column) -> Column:
    def add(total: Column, at: Column) -> Column:
        digit = F.substring(F.reverse(digits), at, F.lit(1)).cast("int")
        doubled = digit * 2
        return total + F.when(at % 2 == 1, digit).otherwise(doubled - F.when(doubled > 9, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, found: Column) -> Column:
    digits = F.translate(found, " +().-", "")
    if kind == "ip":
        return found.rlike(rf"\A{_BYTE}(?:\.{_BYTE}){{3}}\z")
    if kind == "card":
        return F.when(F.length(digits).between(16, 19), _passes_luhn(digits)).otherwise(F.lit(False))
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def located(text: Column, pattern: str) -> Column:
    """Every match of ``pattern`` as (start, end, found), in order.

    The pieces between matches give the positions, so the text is only scanned.
    """
    gaps = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def place(done: Column, match: Column) -> Column:
        start = done["at"] + F.length(match["gap"])
        end = start + F.length(match["found"])
        span = F.struct(start.alias("start"), end.alias("end"), match["found"].alias("found"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    pairs = F.filter(F.arrays_zip(gaps.alias("gap"), found.alias("found")), lambda x: x["found"].isNotNull())
    zero = F.expr("named_struct('at', 0, 'spans', cast(array() as array<struct<start:int,end:int,found:string>>))")
    return F.aggregate(pairs, zero, place)["spans"]


def format_spans(text: Column, kind: str) -> Column:
    """Valid matches of one kind as an array of (start, end)."""
    spans = F.transform(F.filter(located(text, FORMATS[kind]), lambda s: _valid(kind, s["found"])),
                        lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))
    none = F.expr("cast(array() as array<struct<start:int,end:int>>)")
    possible = text.contains(NEEDS[kind]) if kind in NEEDS else text.rlike(FORMATS[kind])
    return F.when(possible, spans).otherwise(none)


@dataclass(frozen=True)
class Discovery:
    """How sure a pattern must be before it marks identifiers of unknown format.

    A pattern needs ``min_known`` different known identifiers, these must be
    ``min_share`` of all it introduces, and an identifier needs ``min_digits``.
    """

    min_known: int = 5
    min_share: float = 0.8
    min_digits: int = 6


def _introduction(min_digits: int) -> str:
    """A word, one space, and what it introduces: a phone, card or number with its spaces, or one token."""
    short = rf"(?!(?:[^\s0-9]*+[0-9]){{{min_digits}}})"
    number = rf"[^\s0-9@]*+(?:{FORMATS['card']}|{short}{_GROUPS}|[0-9@])"
    return rf"(?<!\S)\S++[\x20\t](?:[^\s0-9@+]*+{FORMATS['phone']}|{number})\S*+"


def _introduced(docs: DataFrame, text: str, settings: Discovery) -> DataFrame:
    """One row for each identifier-like token after a word: text key, pattern, token and place.

    Tokens that hold a valid match of a format are known.
    """
    hits = docs.where(F.col(text).rlike("[0-9@]")).select(
        KEY, F.explode(located(F.col(text), _introduction(settings.min_digits))).alias("hit"))
    before = F.regexp_extract("hit.found", r"\A\S+", 0)
    token = F.regexp_replace("hit.found", r"\A\S+\s", "")
    lead = F.regexp_extract(token, r"\A[^\p{L}\p{N}+]*", 0)
    trimmed = F.regexp_replace(token, r"\A[^\p{L}\p{N}+]*+|[^\p{L}\p{N}]++\z", "")
    start = F.col("hit.start") + F.length(before) + 1 + F.length(lead)
    rows = hits.select(
        KEY, F.lower(F.regexp_replace(before, r"[^\p{L}\p{N}]", "")).alias("pattern"),
        trimmed.alias("token"), start.alias("start"), (start + F.length(trimmed)).alias("end"))
    known = F.lit(False)
    for kind in FORMATS:
        known = known | (F.size(format_spans(F.col("token"), kind)) > 0)
    long_enough = F.length(F.regexp_replace("token", "[^0-9]", "")) >= settings.min_digits
    return rows.withColumn("known", known).where((F.col("pattern") != "") & (F.col("known") | long_enough))


def trusted_patterns(introduced: DataFrame, settings: Discovery) -> DataFrame:
    """Patterns that introduce known identifiers, after scoring both sides in turn.

    Each round trusts the patterns whose tokens are mostly known, and then takes
    the tokens that trusted patterns introduce as known.  Known tokens only grow in
    number, so the rounds end when no pattern is added.
    """
    edges = cut_lineage(introduced.groupBy("pattern", "token").agg(F.max("known").alias("known")))
    n_trusted = 0
    while True:
        scores = edges.groupBy("pattern").agg(
            F.count_if("known").alias("n_known"), F.count(F.lit(1)).alias("n"))
        trusted = cut_lineage(scores.where((F.col("n_known") >= settings.min_known)
                                           & (F.col("n_known") >= settings.min_share * F.col("n"))).select("pattern"))
        n_before, n_trusted = n_trusted, trusted.count()
        if n_trusted == n_before:
            return trusted
        learned = edges.join(trusted, "pattern", "left_semi").select("token").distinct()
        learned = learned.withColumn("learned", F.lit(True))
        edges = cut_lineage(edges.join(learned, "token", "left").select(
            "pattern", "token", (F.col("known") | F.coalesce("learned", F.lit(False))).alias("known")))


def find_spans(docs: DataFrame, text: str = "text", settings: Discovery = Discovery()) -> DataFrame:
    """``docs`` with one array of (start, end) per kind: ``email``, ``ip``, ``card``, ``phone``, ``id``.

    The last holds discovered identifiers that no format covers.  NULL texts are
    empty.  Input columns named like a kind are replaced.
    """
    rows = docs.withColumn(KEY, F.md5(whole_text(text).cast("binary")))
    slim = rows.select(KEY, whole_text(text).alias("__text"))
    introduced = _introduced(slim, "__text", settings)
    kept = cut_lineage(introduced)
    discovered = (
        kept.where(~F.col("known")).join(trusted_patterns(kept, settings), "pattern", "left_semi")
        .groupBy(KEY).agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias(DISCOVERED))
    )
    based = rows.drop(DISCOVERED).withColumns({kind: format_spans(whole_text(text), kind) for kind in FORMATS})
    known = F.concat(*[F.col(kind) for kind in FORMATS])
    joined = based.join(discovered, KEY, "left")
    free = F.filter(F.coalesce(DISCOVERED, F.expr("cast(array() as array<struct<start:int,end:int>>)")),
                    lambda s: ~F.exists(known, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])))
    return joined.withColumn(DISCOVERED, free).drop(KEY)


def listed(kinds: list[str]) -> Column:
    """Spans of the given kinds as ``kind:start:end``, comma-joined by kind and start."""
    def lines(kind: str) -> Column:
        return F.transform(F.col(kind), lambda s: F.concat_ws(
            ":", F.lit(kind), s["start"].cast("string"), s["end"].cast("string")))

    return F.array_join(F.concat(*[lines(kind) for kind in kinds]), ",")


def redact(docs: DataFrame, text: str = "text", settings: Discovery = Discovery()) -> DataFrame:
    """``docs`` with every found span of ``text`` replaced by its kind, such as ``[EMAIL]``.

    Overlapping spans are replaced once, by the kind of the first.  Other columns
    keep their values, and NULL texts stay NULL.
    """
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("__doc"), F.col(text).alias("__text"))
    found = find_spans(whole, "__text", settings)
    kinds = [*FORMATS, DISCOVERED]

    def marked(kind: str) -> Column:
        return F.transform(F.col(kind), lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), F.lit(f"[{kind.upper()}]").alias("mark")))

    spans = F.sort_array(F.concat(*[marked(kind) for kind in kinds]))

    def replace(done: Column, span: Column) -> Column:
        body = F.col("__text")
        gap = F.substring(body, done["at"] + 1, span["start"] - done["at"])
        return F.when(span["start"] < done["at"], F.struct(
            F.greatest(done["at"], span["end"]).alias("at"), done["out"].alias("out"))).otherwise(F.struct(
                span["end"].alias("at"), F.concat(done["out"], F.array(gap, span["mark"])).alias("out")))

    zero = F.expr("named_struct('at', 0, 'out', cast(array() as array<string>))")
    cut = F.aggregate(spans, zero, replace)
    tail = F.substring(F.col("__text"), F.col("__cut.at") + 1, F.length("__text"))
    clean = F.when(F.col("__text").isNull() | (F.size(spans) == 0), F.col("__text")).otherwise(
        F.concat(F.array_join("__cut.out", ""), tail))
    done = found.withColumn("__cut", cut).withColumn("__clean", clean)
    return done.select(*[F.col("__clean").alias(c) if c == text else F.col("__doc").getField(c).alias(c)
                         for c in docs.columns])
