"""Lexicon-based word segmentation for text without spaces."""

import re
from collections.abc import Sequence
from itertools import groupby

from pyspark.ml.feature import RegexTokenizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.plans.joins import lookup_join
from tillsight.plans.lineage import materialize

NOUN_TAGS = ("n",)

# A lexicon that exceeds either limit is joined to the texts instead of being sent to every task.
MAX_PATTERN_CHARACTERS = 2_000_000
MAX_PATTERN_TERM_LENGTH = 100

# Used where no lexicon term matches. Characters up to U+0020 do not match and are skipped.
_FALLBACK_TOKEN_PATTERN = r"[A-Za-z0-9]+|[^\x00-\x20]"
_TRIM_CHARACTERS = "".join(map(chr, range(0x21)))
_MAX_SEQUENTIAL_BRANCHES = 8


class Segmenter:
    """Forward maximum matching tokenizer backed by a ``(term, pos_tag)`` table of unique terms.

    Scanning left to right, each token is the longest matching lexicon term, falling back to the
    longest ASCII alphanumeric run and then to a single code point. Tokens are trimmed of characters
    up to U+0020 and dropped if empty. Case and Unicode normalization form are preserved.
    """

    def __init__(
        self, lexicon: DataFrame, max_pattern_characters: int = MAX_PATTERN_CHARACTERS
    ):
        self.lexicon = lexicon
        self._terms = lexicon.filter(F.col("term") != "").select("term")
        total_characters, self._term_lengths, self._has_padded_terms = self._terms.agg(
            F.coalesce(F.sum(F.length("term")), F.lit(0)),
            F.collect_set(F.length("term")),
            F.bool_or(F.col("term") != _trim_token(F.col("term"))),
        ).first()
        self._pattern = None
        max_term_length = max(self._term_lengths, default=0)
        if (
            total_characters <= max_pattern_characters
            and max_term_length <= MAX_PATTERN_TERM_LENGTH
        ):
            terms = sorted(self._terms.toArrow()["term"].to_pylist())
            self._pattern = _build_trie_regex(terms, [_FALLBACK_TOKEN_PATTERN])

    def with_tokens(self, df: DataFrame, text_col: str) -> DataFrame:
        """Replace ``text_col`` with a ``tokens`` array. Null text yields an empty array."""
        df = df.withColumn(text_col, F.coalesce(text_col, F.lit("")))
        if self._pattern is None:
            tokenized = self._tokenize_by_join(df, text_col)
        else:
            tokenizer = RegexTokenizer(
                pattern=self._pattern, gaps=False, toLowercase=False
            )
            tokenized = (
                tokenizer.setInputCol(text_col).setOutputCol("tokens").transform(df)
            )
        if self._has_padded_terms:
            trimmed_tokens = F.array_remove(F.transform("tokens", _trim_token), "")
            tokenized = tokenized.withColumn("tokens", trimmed_tokens)
        return tokenized.drop(text_col)

    def with_tags(self, terms: DataFrame) -> DataFrame:
        """Add the ``pos_tag`` of each row's ``term``, or null if it is not in the lexicon."""
        return lookup_join(terms, self.lexicon, ["term"], "left").select(
            *terms.columns, "pos_tag"
        )

    def keep_tagged(
        self, terms: DataFrame, tags: Sequence[str] = NOUN_TAGS
    ) -> DataFrame:
        """Keep the rows whose ``term`` has a part-of-speech tag exactly equal to one in ``tags``."""
        matching_terms = self.lexicon.filter(F.col("pos_tag").isin(*tags)).select(
            "term"
        )
        return lookup_join(terms, matching_terms, ["term"], "left_semi").select(
            terms.columns
        )

    def _tokenize_by_join(self, df: DataFrame, text_col: str) -> DataFrame:
        """Join to find the terms in each distinct text, then tokenize using only those terms."""
        df = materialize(df.withColumn("_digest", F.unhex(F.sha2(text_col, 256))))
        substrings_df = (
            df.select("_digest", text_col)
            .distinct()
            .select(
                "_digest",
                F.explode(_sliding_substrings(text_col, max(self._term_lengths))).alias(
                    "ahead"
                ),
            )
        )
        prefixes = F.array(
            *(F.substring("ahead", 1, length) for length in self._term_lengths)
        )
        candidates_df = substrings_df.select(
            "_digest", F.explode(prefixes).alias("term")
        )

        # Descending order puts a term before its own prefixes, so the longest match wins.
        sorted_terms = F.sort_array(F.collect_set("term"), asc=False)
        escaped_terms = F.transform(
            sorted_terms, lambda term: F.regexp_replace(term, r"\p{Punct}", r"\\$0")
        )
        patterns_df = (
            lookup_join(candidates_df, self._terms, ["term"], "left_semi")
            .groupBy("_digest")
            .agg(F.array_join(escaped_terms, "|").alias("_terms"))
        )
        pattern = F.concat_ws("|", "_terms", F.lit(_FALLBACK_TOKEN_PATTERN))
        return (
            lookup_join(df, patterns_df, ["_digest"], "left")
            .withColumn("tokens", F.regexp_extract_all(text_col, pattern, 0))
            .drop("_digest", "_terms")
        )


def explode_tokens(tokenized: DataFrame) -> DataFrame:
    """Explode ``tokens`` into one row per token, with a 0-based ``token_no`` and its ``term``."""
    # A non-outer explode makes Spark filter out empty arrays first, tokenizing each text twice.
    exploded = F.posexplode_outer("tokens").alias("token_no", "term")
    return (
        tokenized.select("*", exploded).drop("tokens").filter(F.col("term").isNotNull())
    )


def _trim_token(token: Column) -> Column:
    return F.trim(token, F.lit(_TRIM_CHARACTERS))


def _sliding_substrings(text_col: str, max_length: int) -> Column:
    """Return the substring of up to ``max_length`` code points that starts at each position."""
    return F.regexp_extract_all(text_col, F.lit(f"(?s)(?=(.{{1,{max_length}}}))."), 1)


def _build_trie_regex(terms: Sequence[str], fallbacks: Sequence[str]) -> str:
    """Build a trie-structured regex that matches the longest of the sorted ``terms``.

    The ``fallbacks`` patterns are tried if no term matches.
    """
    branches = []
    for first_char, term_group in groupby(
        filter(None, terms), key=lambda term: term[0]
    ):
        suffixes = [term[1:] for term in term_group]
        suffix_fallbacks = [""] if suffixes[0] == "" else []
        branches.append(
            (re.escape(first_char), _build_trie_regex(suffixes, suffix_fallbacks))
        )
    alternation = _build_alternation_regex(branches, fallbacks)
    return f"(?:{alternation})" if len(branches) + len(fallbacks) > 1 else alternation


def _build_alternation_regex(
    branches: Sequence[tuple[str, str]], fallbacks: Sequence[str]
) -> str:
    if len(branches) <= _MAX_SEQUENTIAL_BRANCHES:
        return "|".join(
            [
                *(first_char + suffix_regex for first_char, suffix_regex in branches),
                *fallbacks,
            ]
        )
    # The JVM tries alternatives sequentially. A lookahead on the lower half's first-character range
    # turns that into a binary search. Both halves end with `fallbacks`, which avoids backtracking.
    lower = branches[: len(branches) // 2]
    upper = branches[len(branches) // 2 :]
    lookahead = f"(?=[{lower[0][0]}-{lower[-1][0]}])"
    return f"{lookahead}(?:{_build_alternation_regex(lower, fallbacks)})|{_build_alternation_regex(upper, fallbacks)}"
