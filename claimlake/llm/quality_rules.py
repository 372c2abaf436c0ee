"""Quality filtering by weak supervision (Dawid and Skene, 1979; Ratner et al., 2016).

Each rule votes good, votes bad or abstains. Expectation-maximisation estimates each rule's accuracy
on good and bad documents from the agreement between rules, without labels. Documents are scored by
their posterior probability of being good, so a failed rule can be outvoted.

Text metrics are computed once, with built-in Spark expressions and no shuffle.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.functions.expressions import first_match, let, build_struct, translate
from claimlake.llm.frames import stored, unnest_row, nest_row
from claimlake.operators.frames import with_columns_evaluated_once

GOOD, ABSTAIN, BAD = 1, 0, -1
# Fitting collects one row per vote pattern, so at most 3 ** MAX_RULES rows.
MAX_RULES = 12
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_SPACES = r"\x20\x09-\x0D"
_VOTES = (GOOD, ABSTAIN, BAD)
_MAX_ITERATIONS = 200
_POSITION_BITS = 31

VotePattern = tuple[int, ...]


@dataclass(frozen=True)
class VotingRule:
    """Two SQL predicates over the columns of ``compute_text_metrics``. ``bad`` takes precedence."""

    name: str
    bad: str
    good: str = "false"

    def vote(self) -> Column:
        return first_match(
            (F.expr(self.bad), BAD), (F.expr(self.good), GOOD), default=ABSTAIN
        )


RULES = (
    VotingRule("symbols", bad="n_symbols > 0.1 * n_words"),
    VotingRule(
        "word_length", bad="word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"
    ),
    VotingRule("repeated_lines", bad="n_dup_lines > 0.3 * n_lines"),
    VotingRule("vocabulary", bad="n_distinct_words < 2 * sqrt(n_words)"),
    VotingRule("repeated_phrases", bad="n_repeat_words > 0.4 * n_words"),
    VotingRule(
        "letters",
        bad="n_letters < 0.8 * word_chars",
        good="n_letters > 0.9 * word_chars",
    ),
    VotingRule(
        "capitals",
        bad="n_capitals > 0.5 * n_letters",
        good="n_capitals > 0 AND n_capitals BETWEEN 0.5 * n_sentences AND 5 * n_sentences",
    ),
    VotingRule(
        "sentences",
        bad="n_words NOT BETWEEN 2 * n_sentences AND 200 * n_sentences",
        good="n_words > 0 AND n_words BETWEEN 4 * n_sentences AND 50 * n_sentences",
    ),
)


@dataclass(frozen=True)
class RuleAccuracy:
    """A rule's vote probabilities, conditional on the document being good or bad."""

    on_good: Mapping[int, float]
    on_bad: Mapping[int, float]

    @property
    def evidence(self) -> dict[int, float]:
        """The log-likelihood ratio (good versus bad) of each vote."""
        return {
            vote: math.log(self.on_good[vote] / self.on_bad[vote]) for vote in _VOTES
        }


@dataclass(frozen=True)
class LabelModel:
    """The prior log odds that a document is good, and the accuracy of each rule."""

    prior: float
    accuracies: tuple[RuleAccuracy, ...]

    def posterior(self, votes: Sequence[int]) -> float:
        evidence = (rule.evidence[vote] for vote, rule in zip(votes, self.accuracies))
        return 1 / (1 + math.exp(-sum(evidence, self.prior)))

    def posterior_column(self, votes: Sequence[Column]) -> Column:
        evidence = (
            translate(vote, rule.evidence) for vote, rule in zip(votes, self.accuracies)
        )
        return 1 / (1 + F.exp(-sum(evidence, self.prior)))


def _estimate_vote_probabilities(
    weights: Mapping[VotePattern, float], rule: int
) -> dict[int, float]:
    """Estimate a rule's vote probabilities with Laplace (add-one) smoothing."""
    total = sum(weights.values()) + len(_VOTES)
    return {
        vote: (
            1 + sum(weight for votes, weight in weights.items() if votes[rule] == vote)
        )
        / total
        for vote in _VOTES
    }


def fit_label_model(
    pattern_counts: Mapping[VotePattern, int], rules: int
) -> LabelModel:
    """Fit the label model by expectation-maximisation on document counts per vote pattern.

    Posteriors are initialised from all-must-pass filtering. Documents with no bad votes stay fixed
    as good, which prevents the fit from splitting a clean corpus into two spurious classes.
    """
    posteriors = {votes: float(BAD not in votes) for votes in pattern_counts}
    for _ in range(_MAX_ITERATIONS):
        good_counts = {
            votes: count * posteriors[votes] for votes, count in pattern_counts.items()
        }
        bad_counts = {
            votes: count - good_counts[votes] for votes, count in pattern_counts.items()
        }
        model = LabelModel(
            math.log((sum(good_counts.values()) + 1) / (sum(bad_counts.values()) + 1)),
            tuple(
                RuleAccuracy(
                    _estimate_vote_probabilities(good_counts, i),
                    _estimate_vote_probabilities(bad_counts, i),
                )
                for i in range(rules)
            ),
        )
        updates = {
            votes: model.posterior(votes) for votes in pattern_counts if BAD in votes
        }
        if all(
            abs(posterior - posteriors[votes]) < 1e-9
            for votes, posterior in updates.items()
        ):
            break
        posteriors |= updates
    return model


def _find_duplicates(
    items: Column, is_match: Callable[[Column, Column], Column]
) -> Column:
    """Sort the array and return the items that match an adjacent item according to ``is_match``."""

    def select_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            return is_match(item, F.get(sorted_items, index - 1)) | is_match(
                item, F.get(sorted_items, index + 1)
            )

        return F.filter(sorted_items, is_duplicate)

    return let(F.sort_array(items), select_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Integers sort much faster than strings, so each trigram is first encoded as a long: hash in the
    high bits, position in the low bits. Only trigrams with duplicate hashes are compared as text.
    """

    def encode_trigram(word: Column, position: Column) -> Column:
        digest = F.xxhash64(
            word, F.get(words, position + 1), F.get(words, position + 2)
        )
        return F.shiftleft(digest, _POSITION_BITS).bitwiseOR(position)

    def has_same_hash(left: Column, right: Column) -> Column:
        return F.shiftright(left.bitwiseXOR(right), _POSITION_BITS) == 0

    def decode_trigram(key: Column) -> Column:
        position = key.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        trigram = F.concat_ws(
            " ", *(F.get(words, position + offset) for offset in range(3))
        )
        return build_struct(window=trigram, at=position)

    keys = F.transform(F.slice(words, 1, F.size(words) - 2), encode_trigram)
    candidates = F.transform(_find_duplicates(keys, has_same_hash), decode_trigram)
    starts = _find_duplicates(
        candidates, lambda left, right: left["window"] == right["window"]
    )["at"]
    covered_positions = F.flatten(
        F.transform(starts, lambda start: F.array(start, start + 1, start + 2))
    )
    return F.when(
        F.size(words) > 3, F.size(F.array_distinct(covered_positions))
    ).otherwise(0)


def compute_text_metrics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace the text column with the metrics available to rules. Null text is treated as empty.

    Words are split on ASCII whitespace, and blank lines are ignored.
    """
    body = F.col("body")
    words = F.col("words")
    lines = F.col("lines")
    tokenised = with_columns_evaluated_once(
        nest_row(docs, body=F.coalesce(text_col, F.lit(""))),
        words=F.array_remove(F.split(body, f"[{_SPACES}]+"), ""),
        lines=F.filter(F.split(body, "\n"), lambda line: line.rlike(f"[^{_SPACES}]")),
        # Text is mostly a-z and whitespace. Strip those once so later regexes have less to scan.
        marks=F.regexp_replace(body, f"[a-z{_SPACES}]+", ""),
    )

    def count_chars(char_class: str) -> Column:
        return F.length(F.regexp_replace("marks", f"[^{char_class}]+", ""))

    word_chars = F.length(F.concat_ws("", words))
    metrics = {
        "n_words": F.size(words),
        "word_chars": word_chars,
        "n_symbols": count_chars("#*$%&|<>"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size(lines),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "n_letters": word_chars - count_chars(r"\P{L}"),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_sentences": F.regexp_count(body, F.lit(r"[.!?](?=\s+\p{L}|\s*\z)")),
    }
    # Compute metrics before unnesting: input column names could clash with nested lambda variables.
    with_metrics = tokenised.select(
        "row", *(metric.cast("long").alias(name) for name, metric in metrics.items())
    )
    return unnest_row(with_metrics, **{name: name for name in metrics}).drop(text_col)


def score_quality_by_rules(
    docs: DataFrame,
    text_col: str = "text",
    rules: Sequence[VotingRule] = RULES,
    threshold: float = 0.5,
) -> DataFrame:
    """Replace the text column with its metrics, the rules' ``votes`` and the filtering decision.

    ``quality`` is the posterior probability under a model fitted to the votes on all rows,
    including duplicates. ``base_failed`` flags texts that are too short or too repetitive to keep
    regardless of the votes, such as null and empty ones. Any other row is ``kept`` if its quality
    is at least ``threshold``. Empty input produces an empty result.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"Give 1 to {MAX_RULES} rules.")
    with_metrics = stored(compute_text_metrics(docs, text_col))
    with_votes = with_metrics.withColumn(
        "votes", build_struct(**{rule.name: rule.vote() for rule in rules})
    )
    pattern_counts = sorted(with_votes.groupBy("votes").count().collect())
    model = fit_label_model(
        {tuple(votes): count for votes, count in pattern_counts}, len(rules)
    )

    quality = model.posterior_column([F.col("votes")[rule.name] for rule in rules])
    word_count = F.col("n_words")
    repeated_count = F.col("n_repeat_words")
    base_failed = (word_count < MIN_WORDS) | (
        100 * repeated_count > MAX_REPEAT_PERCENT * word_count
    )
    should_keep = ~base_failed & (quality >= threshold)
    return with_votes.withColumns(
        {"base_failed": base_failed, "kept": should_keep, "quality": quality}
    )
