"""Quality filtering by weak supervision (Dawid and Skene, 1979; Ratner et al., 2016).

Each rule labels a document good or bad, or abstains. Expectation-maximisation estimates, without
ground truth, each rule's accuracy on good and on bad documents. Filtering uses the posterior
probability of being good, so a single unreliable negative vote does not drop a document, as it
would if all rules had to pass. Documents are processed with built-in functions only and are never
shuffled. Fitting needs only the count of each vote pattern, at most ``3 ** len(rules)`` values.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.columns import join_lookup_columns, document_key
from tillsight.llm.text_measures import compute_text_metrics
from tillsight.plans.lineage import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1
MAX_RULES = 12

# Label model priors. They are weighted as 1% of the corpus, so that a corpus with no low-quality
# documents is not split into two classes by noise, regardless of its size.
_PRIOR_WEIGHT = 0.01
_PRIOR_GOOD_FRACTION = 0.8
_PRIOR_ACCURACY = {GOOD: 0.9, BAD: 0.5}
_MAX_ITERATIONS = 200
_TOLERANCE = 1e-7


@dataclass(frozen=True)
class QualityRule:
    """A labelling function that thresholds a SQL ``measure`` over ``compute_text_metrics`` columns.

    The rule abstains when the value lies between its two thresholds.
    """

    name: str
    measure: str
    good_up_to: float
    bad_above: float

    def vote(self) -> Column:
        """Return 1 for good, -1 for bad, and 0 if the value is null or between the thresholds."""
        value = F.expr(self.measure)
        return (
            F.when(value <= self.good_up_to, GOOD)
            .when(value > self.bad_above, BAD)
            .otherwise(ABSTAIN)
        )


QUALITY_RULES = (
    QualityRule("symbols", "try_divide(n_symbols, n_words)", 0.02, 0.1),
    QualityRule("marks", "try_divide(n_marks, word_chars)", 0.08, 0.2),
    QualityRule(
        "letterless words", "try_divide(n_letterless_words, n_words)", 0.05, 0.2
    ),
    QualityRule("capitals", "try_divide(n_capitals, word_chars)", 0.1, 0.3),
    QualityRule("exclamations", "try_divide(n_exclamations, n_words)", 0.02, 0.15),
    QualityRule("repeated phrases", "try_divide(n_repeat_words, n_words)", 0.2, 0.4),
    QualityRule("repeated lines", "try_divide(n_dup_lines, n_lines)", 0.1, 0.3),
    QualityRule("open lines", "try_divide(n_open_lines, n_lines)", 0.5, 0.88),
    QualityRule(
        "odd word length", "abs(try_divide(word_chars, n_words) - 6.5)", 2.5, 3.5
    ),
    QualityRule("few function words", "-n_function_words", -4, -2),
)


@dataclass(frozen=True)
class QualityLabelModel:
    """The fraction of good documents, and each rule's accuracy on good and on bad documents."""

    good_share: float
    accuracy_on_good: tuple[float, ...]
    accuracy_on_bad: tuple[float, ...]

    def evidence(self) -> list[dict[int, float]]:
        """Return, for each rule, the log-likelihood ratio (good versus bad) of each vote."""
        return [
            {
                GOOD: math.log(good_accuracy / (1 - bad_accuracy)),
                ABSTAIN: 0.0,
                BAD: math.log((1 - good_accuracy) / bad_accuracy),
            }
            for good_accuracy, bad_accuracy in zip(
                self.accuracy_on_good, self.accuracy_on_bad, strict=True
            )
        ]

    def prior_log_odds(self) -> float:
        """Return the prior log odds that a document is good."""
        return math.log(self.good_share / (1 - self.good_share))

    def quality(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its array of votes."""
        log_odds = F.lit(self.prior_log_odds())
        for rule_index, weights in enumerate(self.evidence()):
            log_odds += F.lit([weights[BAD], weights[ABSTAIN], weights[GOOD]])[
                votes[rule_index] + 1
            ]
        return 1 / (1 + F.exp(-log_odds))


def score_document_quality(
    docs_df: DataFrame,
    *,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    min_quality: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Return ``doc_id``, text metrics, ``votes``, posterior ``quality`` and filter flags per row.

    ``base_failed`` flags texts with fewer than ``min_words`` words or with more than
    ``max_repeat_percent`` of their words in repeated phrases. ``kept`` flags the remaining texts
    whose quality is at least ``min_quality``.

    A null or empty text has no words and fails. Null ids stay null. Duplicate rows each count in
    the fit and get the same result. Empty input gives empty output. Other columns are ignored.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"Give 1 to {MAX_RULES} rules")
    metrics_df = compute_text_metrics(
        docs_df.select(document_key().alias("key"), "text"), "key"
    )
    votes = F.array(*(rule.vote() for rule in rules))
    votes_df = materialize(metrics_df).withColumn("votes", votes)
    pattern_counts = votes_df.groupBy("votes").count().collect()
    model = fit_label_model(
        {tuple(pattern): count for pattern, count in pattern_counts}, len(rules)
    )

    is_too_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    return votes_df.select(
        "key.doc_id",
        "*",
        model.quality(F.col("votes")).alias("quality"),
        ((F.col("n_words") < min_words) | is_too_repetitive).alias("base_failed"),
    ).withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= min_quality))


def with_quality_scores(docs_df: DataFrame, scores_df: DataFrame) -> DataFrame:
    """Add ``quality`` and ``kept`` from ``score_document_quality`` for filtering or mixing."""
    lookup_df = scores_df.select("key", "quality", "kept").distinct()
    return join_lookup_columns(
        docs_df,
        document_key(),
        lookup_df,
        lambda matched: {"quality": matched["quality"], "kept": matched["kept"]},
    )


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int], num_rules: int
) -> QualityLabelModel:
    """Fit the label model by expectation-maximisation on document counts per vote pattern."""
    total = sum(pattern_counts.values())
    frequencies = {
        votes: count / total for votes, count in sorted(pattern_counts.items())
    }
    posteriors = {votes: 0.5 ** votes.count(BAD) for votes in frequencies}
    for _ in range(_MAX_ITERATIONS):
        model = _maximization_step(frequencies, posteriors, num_rules)
        vote_weights, prev_posteriors = model.evidence(), posteriors
        posteriors = {}
        for votes in frequencies:
            log_likelihood_ratio = sum(
                weights[vote] for weights, vote in zip(vote_weights, votes, strict=True)
            )
            posteriors[votes] = 1 / (
                1 + math.exp(-model.prior_log_odds() - log_likelihood_ratio)
            )
        if all(
            abs(posteriors[votes] - prev_posteriors[votes]) < _TOLERANCE
            for votes in frequencies
        ):
            break
    return model


def _maximization_step(
    frequencies: Mapping[tuple[int, ...], float],
    posteriors: Mapping[tuple[int, ...], float],
    num_rules: int,
) -> QualityLabelModel:
    weights = {
        GOOD: {
            votes: frequency * posteriors[votes]
            for votes, frequency in frequencies.items()
        },
        BAD: {
            votes: frequency * (1 - posteriors[votes])
            for votes, frequency in frequencies.items()
        },
    }

    def smoothed_ratio(numerator: float, denominator: float, prior: float) -> float:
        return (numerator + _PRIOR_WEIGHT * prior) / (denominator + _PRIOR_WEIGHT)

    def estimate_accuracy(rule_index: int, label: int) -> float:
        correct_weight = sum(
            weight
            for votes, weight in weights[label].items()
            if votes[rule_index] == label
        )
        voted_weight = sum(
            weight
            for votes, weight in weights[label].items()
            if votes[rule_index] != ABSTAIN
        )
        return smoothed_ratio(correct_weight, voted_weight, _PRIOR_ACCURACY[label])

    accuracy_on_good = tuple(estimate_accuracy(i, GOOD) for i in range(num_rules))
    # Clamp each rule to at least chance level, so a GOOD vote never lowers a document's score.
    accuracy_on_bad = tuple(
        max(estimate_accuracy(i, BAD), 1 - accuracy_on_good[i])
        for i in range(num_rules)
    )
    good_fraction = smoothed_ratio(
        sum(weights[GOOD].values()), sum(frequencies.values()), _PRIOR_GOOD_FRACTION
    )
    return QualityLabelModel(good_fraction, accuracy_on_good, accuracy_on_bad)
