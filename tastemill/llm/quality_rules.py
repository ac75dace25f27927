"""Quality filtering by weak supervision: rules vote or abstain, and a model weighs their votes.

No rule is trusted outright. Expectation-maximisation estimates, from how the rules agree over the
whole corpus, how accurate each one is (Dawid and Skene, 1979; Ratner et al., 2016). A document
is judged by its posterior probability of being good, so one weak objection doesn't remove it.

Executors run built-in functions only. The fit needs just the number of documents per pattern of
votes, of which there are at most 3 to the power of the number of rules.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.llm import signals
from tastemill.llm.corpus import keyed_texts, exclude_documents
from tastemill.llm.expressions import sigmoid
from tastemill.scratch import materialise

BAD, ABSTAIN, GOOD = -1, 0, 1
MAX_RULES = 12
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

# Every rule is assumed this accurate, as firmly as if this many votes had shown it. That fixes
# which class is which, even in a corpus without junk.
_ASSUMED_ACCURACY, _ASSUMED_VOTES = 0.8, 10
_MAX_STEPS = 200


@dataclass(frozen=True)
class Rule:
    """Votes bad or good where these SQL conditions on :func:`signals.rates` hold, else abstains."""

    name: str
    bad: str = "false"
    good: str = "false"

    def vote(self) -> Column:
        """``BAD``, ``GOOD`` or ``ABSTAIN``."""
        return (
            F.when(F.expr(self.bad), BAD)
            .when(F.expr(self.good), GOOD)
            .otherwise(ABSTAIN)
        )


RULES = (
    Rule("odd word length", bad="word_length NOT BETWEEN 3 AND 10"),
    Rule("symbols", bad="symbols_per_word > 0.1"),
    Rule("few letters", bad="alphanumerics < 0.75"),
    Rule("shouting", bad="capitals > 0.35"),
    Rule("exclaiming", bad="exclamations_per_word > 0.3"),
    Rule("duplicate lines", bad="duplicate_lines > 0.4"),
    Rule("repeated passages", bad="repeated_words > 0.3"),
    Rule("poor vocabulary", bad="vocabulary_growth < 0.65"),
    Rule(
        "plain words",
        bad="plain_words < 0.6",
        good="plain_words >= 0.8 AND vocabulary_growth >= 0.8",
    ),
    Rule(
        "sentences",
        bad="sentences_per_word NOT BETWEEN 0.005 AND 0.6",
        good="sentences_per_word <= 0.35 AND alphanumerics >= 0.9 AND repeated_words <= 0.3",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The share of good documents, and each rule's chance of being right when it votes."""

    good_share: float
    accuracies: np.ndarray

    def log_odds(self) -> tuple[float, np.ndarray]:
        """The prior log odds of being good, and the weight of each rule's vote."""
        prior = np.log(self.good_share / (1 - self.good_share))
        return float(prior), np.log(self.accuracies / (1 - self.accuracies))

    def posterior(self, votes: Column) -> Column:
        """The probability that a document with this array of votes is good."""
        prior, weights = self.log_odds()
        evidence = (votes[at] * weight for at, weight in enumerate(weights.tolist()))
        return sigmoid(sum(evidence, F.lit(prior)))


def fit_label_model(
    voted: DataFrame, n_rules: int, shrinkage: float = 0.25
) -> LabelModel:
    """Estimate the model from the ``votes`` arrays of all rows, by expectation-maximisation.

    Rules that look at the same signal agree for that reason alone, and would make each other seem
    infallible. So the assumed accuracy also weighs ``shrinkage`` times a rule's own votes; use 0
    for rules that err independently.
    """
    if n_rules > MAX_RULES:
        raise ValueError(f"at most {MAX_RULES} rules can vote, not {n_rules}")
    counted = sorted(voted.groupBy("votes").count().collect())
    patterns = np.array([votes for votes, _ in counted], int).reshape(-1, n_rules)
    counts = np.array([count for _, count in counted], float)

    def smoothed(successes, trials, assumed: float):
        weight = shrinkage * trials + _ASSUMED_VOTES
        return (successes + weight * assumed) / (trials + weight)

    model = LabelModel(0.5, np.full(n_rules, _ASSUMED_ACCURACY))
    for _ in range(_MAX_STEPS):
        prior, weights = model.log_odds()
        good = counts / (1 + np.exp(-prior - patterns @ weights))
        right = good @ (patterns == GOOD) + (counts - good) @ (patterns == BAD)
        accuracies = smoothed(right, counts @ (patterns != ABSTAIN), _ASSUMED_ACCURACY)
        before = model
        model = LabelModel(smoothed(good.sum(), counts.sum(), 0.5), accuracies)
        if np.abs(model.accuracies - before.accuracies).max() < 1e-9:
            break
    return model


def evaluate_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """One row per row of ``docs``: its key, its counts, the rules' ``votes`` and the verdict.

    ``quality`` is the posterior probability of being good. ``base_failed`` marks texts that no
    vote can save: under ``MIN_WORDS`` words, or over ``MAX_REPEATED_PERCENT`` of them in repeated
    passages. ``kept`` holds for the others if ``quality`` reaches the ``threshold``.

    Null and empty texts have no words and fail. Texts of any length are measured whole. Repeated
    rows and null ids are judged like any other row, columns beside ``doc_id`` and ``text`` are
    ignored, and an empty table gives an empty result.
    """
    measured = materialise(signals.compute_text_stats(keyed_texts(docs)))
    votes = F.array(*(rule.vote() for rule in rules)).alias("votes")
    voted = measured.withColumns(signals.rate_columns()).select(
        *measured.columns, votes
    )
    model = fit_label_model(voted, len(rules))
    repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    return voted.withColumns(
        {
            "quality": model.posterior(F.col("votes")),
            "base_failed": (F.col("n_words") < MIN_WORDS) | repetitive,
        }
    ).withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold))


def drop_rejected(
    docs: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """The rows of ``docs``, with all their columns, that :func:`judge` keeps."""
    return exclude_documents(
        docs, evaluate_quality(docs, rules, threshold).filter("NOT kept")
    )
