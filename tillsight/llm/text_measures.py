"""Counts that describe a whole text, computed within its row by built-in functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.columns import WORD_PATTERN, words

# The most common function words of English, German, French and Spanish.
FUNCTION_WORDS = """
    the of and to a in is that it for with was on be
    der die und den von zu das mit ist nicht
    de la le et les des un une du que
    el y en los del se las por con para
""".split()

_LOWER_CASE_OR_SPACE_PATTERN = r"[a-z\s\p{Ll}\p{Lo}\p{Lm}\p{M}]+"
_NON_ALPHA_WORD_PATTERN = r"(?<!\S)[^\s\p{L}]++(?!\S)"
_SENTENCE_END_PATTERN = '[.!?…。！？"”»]'


def compute_text_metrics(texts: DataFrame, *carried: str) -> DataFrame:
    """The ``carried`` columns, and these counts for ``text``, which is empty where it is null.

    ``n_words``, and ``word_chars`` in them. ``n_symbols``: characters of ``#*$%&|<>``.
    ``n_capitals``, ``n_exclamations``, and ``n_marks``: all characters of words that are not
    letters. ``n_letterless_words``. ``n_function_words``: how many distinct ones occur.
    ``n_lines`` with a word, of which ``n_dup_lines`` equal an earlier one and ``n_open_lines`` do
    not end a sentence. ``n_repeat_words``: words in a three-word window that occurs twice or more.
    """
    text = F.coalesce("text", F.lit(""))
    # Each step is a projection of its own, so that no array is computed again inside a lambda.
    parts = texts.select(
        *carried,
        words(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        F.regexp_replace(text, _LOWER_CASE_OR_SPACE_PATTERN, "").alias("unusual"),
        F.regexp_count(text, F.lit(_NON_ALPHA_WORD_PATTERN)).alias("letterless"),
    )
    windowed = parts.withColumn("windows", _sorted_trigram_hashes(F.col("words")))

    def is_open(line: Column) -> Column:
        return ~F.right(F.rtrim(line), F.lit(2)).rlike(_SENTENCE_END_PATTERN)

    def characters(outside: str) -> Column:
        return F.length(F.regexp_replace("unusual", f"{outside}+", ""))

    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": characters(outside="[^#*$%&|<>]"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("windows")),
        "n_capitals": characters(outside=r"\P{L}"),
        "n_exclamations": characters(outside="[^!]"),
        "n_marks": characters(outside=r"\p{L}"),
        "n_letterless_words": F.col("letterless"),
        "n_function_words": F.size(F.array_intersect("words", F.lit(FUNCTION_WORDS))),
        "n_lines": F.size("lines"),
        "n_open_lines": F.size(F.filter("lines", is_open)),
    }
    return windowed.select(
        *carried, *(n.cast("long").alias(name) for name, n in counts.items())
    )


def _sorted_trigram_hashes(all_words: Column) -> Column:
    """The 64-bit hash and the start of every three-word window; equal ones become neighbours."""
    count = F.greatest(F.size(all_words) - 2, F.lit(0))

    def window(start: Column) -> Column:
        content = F.xxhash64(
            all_words[start], all_words[start + 1], all_words[start + 2]
        )
        return F.struct(content.alias("content"), start.alias("start"))

    return F.sort_array(
        F.transform(F.slice(F.sequence(F.lit(0), count), 1, count), window)
    )


def _count_repeated_words(windows: Column) -> Column:
    def has_twin(window: Column, place: Column) -> Column:
        before, after = (F.get(windows, place + step)["content"] for step in (-1, 1))
        return (window["content"] == before) | (window["content"] == after)

    def places(window: Column) -> Column:
        return F.array(window["start"], window["start"] + 1, window["start"] + 2)

    return F.size(
        F.array_distinct(F.flatten(F.transform(F.filter(windows, has_twin), places)))
    )
