"""Quality rules with thresholds that adapt to each language and source.

Two rules are fixed: a document needs ten words, and at most a fifth of them may
lie in five-word windows that repeat.  All other limits are upper fences read from
quantile sketches: each source's own, merged with that of all documents of its
language.  Clean sources get tight fences, and a mostly bad one cannot set its own
unless it outweighs the rest of its language.  Sketches of groups larger than
``SKETCH_SIZE`` thin out at random, so such fences may move by about 0.1 % of the
group's documents from run to run.

NULL texts count as empty, NULL languages and sources form a group of their own,
and columns named like a result column are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.joins import sized_broadcast
from ..runtime import cut_lineage
from .common import SPACES, WORD, whole_text

SYMBOLS = "#*$%&|<>"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
SHARES = ("symbol_share", "line_copy_share", "mean_word_chars")
# What the first two shares are parts of.
WHOLES = {"symbol_share": ("n_symbols", "word_chars"), "line_copy_share": ("n_dup_lines", "n_lines")}
# Values a sketch keeps on its lowest level; ranks read from it are off by about 0.1 % of all rows.
SKETCH_SIZE = 2000
LOW_RANK = 0.1
# Distances from the lower tenth to the median at which the fence stands above the median.
SPREADS = 4.0
# Symbols or copied lines that a document of median size may hold above the fence; shorter ones may hold as many.
TOLERATED = 2.0
# Chance spread of a mean word length over one word, as a multiple of the median length.
WORD_SPREAD = 1.5
MAX_BROADCAST_GROUPS = 100_000


def _bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _covered_words(hashes: Column) -> Column:
    """Words under the windows whose hash occurs more than once in ``hashes``."""

    def starts(ordered: Column) -> Column:
        def same(x: Column, at: Column) -> Column:
            return F.coalesce(F.get(ordered, at)["h"] == x["h"], F.lit(False))

        repeated = F.filter(ordered, lambda x, k: same(x, k - 1) | same(x, k + 1))
        return F.sort_array(F.transform(repeated, lambda x: x["i"]))

    placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    zero = F.struct(F.lit(0).alias("end"), F.lit(0).alias("total"))
    return F.aggregate(_bind(placed, starts), zero, lambda done, at: F.struct(
        (at + WINDOW).alias("end"),
        (done["total"] + at + WINDOW - F.greatest(at, done["end"])).alias("total"),
    ))["total"]


def repeat_words(words: Column) -> Column:
    """Number of words inside five-word windows found at least twice in ``words``."""

    def count(w: Column) -> Column:
        hashes = F.transform(F.sequence(F.lit(0), F.size(w) - WINDOW),
                             lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)]))
        return _bind(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), _covered_words(h))
                     .otherwise(F.lit(0)))

    return _bind(words, lambda w: F.when(F.size(w) >= WINDOW, count(w)).otherwise(F.lit(0)))


def _with_shares(docs: DataFrame, text: str) -> DataFrame:
    """Counts cheap enough to take in both passes, and the shares made of them."""
    whole = whole_text(text)
    counted = docs.withColumn("__words", F.regexp_extract_all(whole, F.lit(WORD), F.lit(0)))
    written = F.filter(F.split(whole, "\n", -1), lambda line: F.length(F.translate(line, SPACES, "")) > 0)
    counted = counted.withColumns({
        "n_words": F.size("__words").cast("long"),
        "word_chars": F.length(F.translate(whole, SPACES, "")).cast("long"),
        "n_symbols": (F.length(whole) - F.length(F.translate(whole, SYMBOLS, ""))).cast("long"),
        "__lines": _bind(written, lambda x: F.struct(
            F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("distinct"))),
    })
    counted = counted.withColumn("n_dup_lines", (F.col("__lines.all") - F.col("__lines.distinct")).cast("long"))

    def share(part: str, whole: Column) -> Column:
        return F.coalesce(F.try_divide(F.col(part).cast("double"), whole.cast("double")), F.lit(0.0))

    return counted.withColumns({
        "n_lines": F.col("__lines.all").cast("long"),
        "symbol_share": share("n_symbols", F.col("word_chars")),
        "line_copy_share": share("n_dup_lines", F.col("__lines.all")),
        "mean_word_chars": share("word_chars", F.col("n_words")),
    })


def group_fences(docs: DataFrame, text: str, groups: list[str], accuracy: int = SKETCH_SIZE) -> DataFrame:
    """Median and upper fence of every share, and median sizes, for each group.

    The last of ``groups`` is the source, those before it the language.  Sketches
    are built where the rows lie, so a source holding a third of all rows is not
    shuffled; each source's sketch is then merged with that of its language.
    """
    names = [f"__g{i}" for i in range(len(groups))]
    keys = [F.col(g).alias(name) for g, name in zip(groups, names)]
    shares = _with_shares(docs.select(*keys, F.col(text).alias("__text")), "__text")
    measures = [*SHARES, *[whole for _, whole in WHOLES.values()]]
    own = cut_lineage(shares.groupBy(*names).agg(*[
        F.kll_sketch_agg_double(F.col(m).cast("double"), accuracy).alias(m) for m in measures]))
    wide = own.groupBy(*[F.col(name).alias(f"__w{name}") for name in names[:-1]]).agg(*[
        F.kll_merge_agg_double(m, accuracy).alias(f"__w_{m}") for m in measures])
    same = F.lit(True)
    for name in names[:-1]:
        same = same & F.col(name).eqNullSafe(F.col(f"__w{name}"))
    ranks = F.array(F.lit(LOW_RANK), F.lit(0.5))
    merged = own.join(wide, same).select(*names, *[
        F.kll_sketch_get_quantile_double(F.kll_sketch_merge_double(m, f"__w_{m}"), ranks).alias(m) for m in measures])
    return merged.select(*names, *[F.col(m)[1].alias(f"__mid_{m}") for m in measures], *[
        (F.col(m)[1] + SPREADS * (F.col(m)[1] - F.col(m)[0])).alias(f"__max_{m}") for m in SHARES])


def _within_fences() -> Column:
    within = F.col("mean_word_chars") <= F.col("__max_mean_word_chars") + (
        WORD_SPREAD * F.col("__mid_mean_word_chars") / F.sqrt(F.greatest("n_words", F.lit(1))))
    for share, (part, whole) in WHOLES.items():
        size = F.greatest(F.lit(1.0), F.col(whole) / F.greatest(F.col(f"__mid_{whole}"), F.lit(1.0)))
        within = within & (F.col(part) <= F.col(f"__max_{share}") * F.col(whole) + TOLERATED * size)
    return within


def judge(docs: DataFrame, text: str = "text", groups: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """``docs`` with its counts, ``base_failed`` and ``kept``.

    ``base_failed`` holds the fixed rules; ``kept`` is false for these and for
    documents above a fence of their group.
    """
    fences = group_fences(docs, text, list(groups))
    small = sized_broadcast(fences, MAX_BROADCAST_GROUPS)
    measured = _with_shares(docs, text)
    measured = measured.withColumn("n_repeat_words", repeat_words(F.col("__words")).cast("long"))
    measured = measured.withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    fences = fences if small is None else small
    same_group = F.lit(True)
    for i, group in enumerate(groups):
        same_group = same_group & measured[group].eqNullSafe(fences[f"__g{i}"])
    joined = measured.join(fences, same_group, "left").withColumn("kept", ~F.col("base_failed") & _within_fences())
    return joined.drop("__words", "__lines", "n_lines", *fences.columns)


def keep_good(docs: DataFrame, text: str = "text", groups: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """The documents that pass all rules, with their columns unchanged."""
    # Judged on copies of the columns, so that no input column is replaced.
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("__doc"),
                        F.col(text).alias("__text"), *[F.col(g).alias(f"__k{i}") for i, g in enumerate(groups)])
    kept = judge(whole, "__text", tuple(f"__k{i}" for i in range(len(groups)))).where("kept")
    return kept.select("__doc.*")
