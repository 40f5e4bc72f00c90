"""Quality rules in plain column expressions: counts, and divergence from a language's usual texts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxflow.llm.frames import durable

WHITE = r"[\x20\x09-\x0D]"
SYMBOLS = r"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
WINDOW = 3

# Character classes of the histogram; what is in none of them (mostly lower-case ASCII letters) is the last class.
CHARACTER_CLASSES = ("A-Z", "0-9", r".,;:!?'\"()\-", r"#*$%&|<>=+/\\@^~_{}\[\]`", r"\x80-\x{10FFFF}")

# Frequent function words of each language.
COMMON_WORDS = {
    "de": ("der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "auf", "für", "ist", "im"),
    "en": ("the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "as", "was", "with", "be", "on"),
    "es": ("de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un", "por", "con", "no"),
    "fr": ("de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est", "pour", "qui", "dans"),
}
N_COMMON = max(map(len, COMMON_WORDS.values()))
MAX_CHARACTER_DISTANCE = 0.32
MAX_WORD_DISTANCE = 0.285
MIN_COMPARED_WORDS = 80


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body names it."""
    return F.transform(F.array(value), body)[0]


def words_in(text: Column) -> Column:
    return F.array_remove(F.split(text, f"{WHITE}+"), "")


def count_of(text: Column, characters: str) -> Column:
    """Code points of ``text`` in a class of a regular expression."""
    return F.length(F.regexp_replace(text, f"[^{characters}]+", "")).cast("long")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return bound(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long")


def repeated_words(words: Column) -> Column:
    """Words inside any window of WINDOW words that the text has at least twice.

    Windows are compared by hash. To find where repeated ones start without comparing all
    pairs, each hash takes the number of its window in its lowest digits; equal
    windows are then neighbours in the sorted numbers.
    """

    def covered(hashes: Column) -> Column:
        digits = F.pow(F.lit(2.0), F.length(F.bin(F.size(hashes)))).cast("long") - 1
        return bound(digits, lambda low: covered_within(hashes, low))

    def covered_within(hashes: Column, low: Column) -> Column:
        numbered = F.transform(hashes, lambda h, i: h.bitwiseAND(F.bitwise_not(low)).bitwiseOR(i.cast("long")))

        def window_at(numbers: Column, i: Column) -> Column:
            return F.get(hashes, F.get(numbers, i).bitwiseAND(low).cast("int"))

        def again(numbers: Column) -> Column:
            repeated = F.filter(
                numbers,
                lambda n, i: F.coalesce(window_at(numbers, i) == window_at(numbers, i - 1), F.lit(False))
                | F.coalesce(window_at(numbers, i) == window_at(numbers, i + 1), F.lit(False)),
            )
            first = F.transform(repeated, lambda n: n.bitwiseAND(low))
            covered_words = F.transform(first, lambda place: F.array(*(place + k for k in range(WINDOW))))
            return F.size(F.array_distinct(F.flatten(covered_words)))

        return bound(F.sort_array(numbered), again)

    hashes = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - (WINDOW - 1), F.lit(0))),
        lambda w, i: F.xxhash64(w, *(F.get(words, i + k) for k in range(1, WINDOW))),
    )
    return bound(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h))).cast("long")


def jensen_shannon(counts: Column, reference: Column) -> Column:
    """Distance of two histograms (0: equal shares, 1: nothing in common); null if either is empty."""

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)

    def half(share: Column, mean: Column) -> Column:
        return F.when(share > 0, share * F.log2(share / mean)).otherwise(0.0)

    def distance(sums: Column) -> Column:
        parts = F.zip_with(
            counts,
            reference,
            lambda c, r: bound(F.array(c / sums[0], r / sums[1]), lambda s: half(s[0], (s[0] + s[1]) / 2) + half(s[1], (s[0] + s[1]) / 2)),
        )
        return F.when((sums[0] > 0) & (sums[1] > 0), F.sqrt(F.greatest(total(parts) / 2, F.lit(0.0))))

    return bound(F.array(total(counts), total(reference)), distance)


def usual_histograms(counts: DataFrame) -> DataFrame:
    """Per language the usual share of every class of both histograms, as ``usual_classes`` and ``usual_word_counts``.

    Shares are averaged over the documents of a source, so long texts weigh no more than others, and
    the median over sources is taken, so that no single source moves it.
    """
    sizes = {"classes": len(CHARACTER_CLASSES) + 1, "word_counts": N_COMMON + 1}

    def shares(name: str) -> Column:
        total = F.aggregate(name, F.lit(0.0), lambda a, b: a + b)
        return F.when(total > 0, bound(total, lambda t: F.transform(name, lambda n: n / t)))

    def each(name: str, aggregate: Callable[[Column], Column]) -> Column:
        return F.array(*(aggregate(F.get(name, F.lit(i))) for i in range(sizes[name]))).alias(name)

    rows = counts.select("lang", "source", *(shares(name).alias(name) for name in sizes))
    sources = rows.groupBy("lang", "source").agg(*(each(name, F.avg) for name in sizes))
    usual = sources.groupBy("lang").agg(*(each(name, lambda share: F.percentile_approx(share, 0.5)) for name in sizes))
    return usual.select("lang", *(F.transform(name, lambda n: F.coalesce(n, F.lit(0.0))).alias(f"usual_{name}") for name in sizes))


def text_counts(docs: DataFrame, id_col: str, text_col: str, lang_col: str, source_col: str) -> DataFrame:
    """Per document its counts and both histograms, without the text."""
    common = F.create_map(*(F.lit(x) if isinstance(x, str) else F.array(*map(F.lit, x)) for pair in COMMON_WORDS.items() for x in pair))
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(lang_col).cast("string"), F.lit("")).alias("lang"),
        (F.col(source_col).cast("string") if source_col in docs.columns else F.lit(None).cast("string")).alias("source"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
    )
    rows = rows.select("*", words_in(F.col("text")).alias("words"), F.coalesce(F.try_element_at(common, "lang"), F.array().cast("array<string>")).alias("common"))
    text, words, usual = F.col("text"), F.col("words"), F.col("common")
    word_chars = F.length(F.regexp_replace(text, f"{WHITE}+", "")).cast("long")
    classes = [count_of(text, c) for c in CHARACTER_CLASSES]

    def word_histogram(found: Column) -> Column:
        each = [F.coalesce(F.size(found) - F.size(F.array_remove(found, F.get(usual, F.lit(i)))), F.lit(0)) for i in range(N_COMMON)]
        return F.transform(F.array(*each, F.size(words) - F.size(found)), lambda n: n.cast("double"))

    rows = rows.select(
        "id",
        "lang",
        "source",
        F.size(words).cast("long").alias("n_words"),
        word_chars.alias("word_chars"),
        count_of(text, SYMBOLS).alias("n_symbols"),
        repeated_lines(text).alias("n_dup_lines"),
        repeated_words(words).alias("n_repeat_words"),
        F.array(*classes).alias("classes"),
        bound(F.filter(words, lambda w: F.array_contains(usual, w)), word_histogram).alias("word_counts"),
    )
    rest = F.col("word_chars") - F.aggregate("classes", F.lit(0).cast("long"), lambda a, b: a + b)
    return rows.withColumn("classes", F.transform(F.concat("classes", F.array(rest)), lambda n: n.cast("double")))


def quality_rules(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    min_words: int = MIN_WORDS,
    max_repeated_percent: int = MAX_REPEATED_PERCENT,
    max_character_distance: float = MAX_CHARACTER_DISTANCE,
    max_word_distance: float = MAX_WORD_DISTANCE,
    source_col: str = "source",
) -> DataFrame:
    """Judge every whole text by its counts and by how far it departs from its language.

    A language's reference is the median over its sources of their average document (null counts as
    a language of its own, and as one source; so does a missing ``source_col``). ``base_failed`` marks texts with fewer than ``min_words`` words, or with more
    than ``max_repeated_percent`` of them in repeated windows. ``kept`` needs that not to be so, and both
    Jensen-Shannon distances, of character classes and of common words, to be within their
    bounds. Common words are only compared from MIN_COMPARED_WORDS words on and in the languages of
    COMMON_WORDS; what isn't compared passes.
    Null and empty texts have zero counts and fail. The text is read once: its counts are
    stored, and references and verdicts come from them.
    """
    counts = durable(text_counts(docs, id_col, text_col, lang_col, source_col))
    known = F.col("lang").isin(*COMMON_WORDS) & (F.col("n_words") >= MIN_COMPARED_WORDS)
    judged = counts.join(usual_histograms(counts), "lang").select(
        "*",
        jensen_shannon(F.col("classes"), F.col("usual_classes")).alias("character_distance"),
        F.when(known, jensen_shannon(F.col("word_counts"), F.col("usual_word_counts"))).alias("word_distance"),
        ((F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))).alias("base_failed"),
    )
    near = (F.coalesce("character_distance", F.lit(0.0)) <= max_character_distance) & (F.coalesce("word_distance", F.lit(0.0)) <= max_word_distance)
    return judged.select(
        "id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & near).alias("kept"), "character_distance", "word_distance",
    )
