"""Quality filtering with weak supervision, using only built-in Spark functions.

Each rule votes a document good or bad, or abstains. Rule accuracies are estimated without labels
from the agreement between rules across the corpus (Dawid and Skene, 1979). Documents are filtered
on their posterior probability of being good, so a single noisy rule cannot reject one.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    exp,
    expr,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    right,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from touchline.llm.words import WORD_PATTERN
from touchline.sources.scratch import materialize


class Rule(NamedTuple):
    """Two SQL predicates on the `compute_text_signals` columns. Abstains if neither holds."""

    name: str
    good: str
    bad: str


RULES = (
    Rule("length", "n_words >= 100", "n_words < 20"),
    Rule(
        "word_length",
        "word_chars BETWEEN 4 * n_words AND 7 * n_words",
        "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
    ),
    Rule("symbols", "n_symbols < 0.02 * n_words", "n_symbols > 0.1 * n_words"),
    Rule("letters", "n_letters > 0.9 * word_chars", "n_letters < 0.8 * word_chars"),
    Rule("real_words", "n_letterless < 0.05 * n_words", "n_letterless > 0.2 * n_words"),
    Rule(
        "function_words",
        "n_small_words > 0.15 * n_words",
        "n_small_words < 0.05 * n_words",
    ),
    Rule("capitals", "n_capitals < 0.1 * n_letters", "n_capitals > 0.4 * n_letters"),
    Rule(
        "shouting", "n_exclamations < 0.02 * n_words", "n_exclamations > 0.2 * n_words"
    ),
    Rule(
        "sentence_ends",
        "n_ended_lines > 0.9 * n_lines",
        "n_ended_lines < 0.3 * n_lines",
    ),
    Rule(
        "repeated_lines", "n_dup_lines < 0.1 * n_lines", "n_dup_lines > 0.4 * n_lines"
    ),
    Rule(
        "repeated_phrases",
        "n_repeat_words < 0.1 * n_words",
        "n_repeat_words > 0.4 * n_words",
    ),
)


class Accuracy(NamedTuple):
    """The accuracy of a rule's votes on good documents and on bad documents."""

    on_good: float
    on_bad: float

    def evidence(self, vote: int) -> float:
        """Return the log-likelihood ratio of a vote (1, -1 or 0), clamped to never oppose it."""
        if vote > 0:
            return max(math.log(self.on_good / (1 - self.on_bad)), 0.0)
        return min(math.log((1 - self.on_good) / self.on_bad), 0.0) if vote else 0.0


class LabelModel(NamedTuple):
    """The prior probability of a good document and the accuracy of each rule."""

    good_share: float
    accuracies: Sequence[Accuracy]

    def log_odds(self, votes: Sequence[int] = ()) -> float:
        """Return the log odds that a document with these votes is good."""
        evidence = sum(
            accuracy.evidence(vote) for accuracy, vote in zip(self.accuracies, votes)
        )
        return math.log(self.good_share / (1 - self.good_share)) + evidence


# Priors and their weight as a pseudo-count of documents. The prior accuracy on bad documents is
# low because they have only a few defects each and so pass many rules.
_BELIEF = Accuracy(on_good=0.98, on_bad=0.4)
_GOOD_SHARE = 0.8
_BELIEF_WEIGHT = 20


def assess_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_probability: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Return the text signals, `votes`, `p_good`, `base_failed` and `kept` for each document.

    Documents with null or empty text, too few words or too many repeated words fail regardless of
    the votes. Duplicate rows are each counted and returned, extra columns are ignored, and empty
    input gives empty output. The driver collects one count per vote pattern, at most 3^rules rows.
    """
    votes = [
        when(expr(rule.bad), -1).when(expr(rule.good), 1).otherwise(0) for rule in rules
    ]
    votes_df = materialize(compute_text_signals(docs)).withColumn(
        "votes", array(*votes)
    )
    patterns = sorted(votes_df.groupBy("votes").count().collect())
    model = fit_label_model(
        {tuple(pattern): count for pattern, count in patterns}, len(rules)
    )

    log_odds = lit(model.log_odds())
    for index, accuracy in enumerate(model.accuracies):
        evidence = array(*[lit(accuracy.evidence(vote)) for vote in (-1, 0, 1)])
        log_odds += evidence[col("votes")[index] + 1]
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    failed = (n_words < min_words) | (
        100 * n_repeat_words > max_repeat_percent * n_words
    )
    scored = votes_df.withColumns(
        {"p_good": 1 / (1 + exp(-log_odds)), "base_failed": failed}
    )
    return scored.withColumn(
        "kept", ~col("base_failed") & (col("p_good") >= min_probability)
    )


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int],
    n_rules: int,
    tolerance: float = 1e-7,
    max_iterations: int = 20_000,
) -> LabelModel:
    """Fit the label model by expectation-maximisation on document counts per vote pattern."""

    def smooth(successes: float, failures: float, prior: float) -> float:
        return (successes + _BELIEF_WEIGHT * prior) / (
            successes + failures + _BELIEF_WEIGHT
        )

    model = LabelModel(_GOOD_SHARE, [_BELIEF] * n_rules)
    for _ in range(max_iterations):
        good, bad = (
            [{-1: 0.0, 0: 0.0, 1: 0.0} for _ in range(n_rules)] for _ in range(2)
        )
        total_good = 0.0
        for votes, count in pattern_counts.items():
            expected_good = count / (1 + math.exp(-model.log_odds(votes)))
            total_good += expected_good
            for rule_index, vote in enumerate(votes):
                good[rule_index][vote] += expected_good
                bad[rule_index][vote] += count - expected_good

        good_share = smooth(
            total_good, sum(pattern_counts.values()) - total_good, _GOOD_SHARE
        )
        accuracies = [
            Accuracy(
                smooth(g[1], g[-1], _BELIEF.on_good),
                smooth(b[-1], b[1], _BELIEF.on_bad),
            )
            for g, b in zip(good, bad)
        ]
        deltas = [
            abs(good_share - model.good_share),
            *map(math.dist, accuracies, model.accuracies),
        ]
        model = LabelModel(good_share, accuracies)
        if max(deltas) < tolerance:
            return model
    raise ArithmeticError(
        f"The rules' accuracies did not settle in {max_iterations} steps."
    )


def compute_text_signals(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and the counts used by the rules, each computed over the full text."""
    text = coalesce("text", lit(""))
    whitespace = r"\x20\x09-\x0D"
    parsed = docs.select(
        "doc_id",
        text.alias("text"),
        # Strip a-z and whitespace so that searches for rarer characters scan much less text.
        regexp_replace(text, f"[a-z{whitespace}]+", "").alias("marks"),
        regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )

    def count_matches(pattern: str, column: str = "marks") -> Column:
        return regexp_count(column, lit(pattern))

    word_chars = length(array_join("words", ""))
    punctuated_lines = F.filter(
        "lines", lambda line: right(line, lit(8)).rlike(r"[.!?…。][\"'”»)\s]*$")
    )
    counts = {
        "n_words": size("words"),
        "word_chars": word_chars,
        "n_symbols": count_matches(r"[#*$%&|<>]"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
        "n_lines": size("lines"),
        "n_ended_lines": size(punctuated_lines),
        "n_letters": word_chars - count_matches(r"[^\p{L}\p{M}]"),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_exclamations": count_matches("!"),
        "n_letterless": count_matches(
            rf"(?<!\S)[^{whitespace}\p{{L}}]++(?!\S)", "text"
        ),
        "n_small_words": count_matches(r" \p{L}{1,3}+(?= )", "text"),
    }
    return parsed.select(
        "doc_id", *[n.cast("bigint").alias(name) for name, n in counts.items()]
    )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if nested lambdas reference it."""
    return transform(array(value), lambda x: func(x))[0]


def _filter_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """Keep the items whose key occurs more than once. Items must sort by their key first."""

    def keep_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            prev_item = get(sorted_items, index - 1)
            next_item = get(sorted_items, index + 1)
            return (key(item) == key(prev_item)) | (key(item) == key(next_item))

        return F.filter(sorted_items, is_duplicate)

    return _bind_once(sort_array(items), keep_duplicates)


def _count_repeated_words(words: Column, width: int = 3) -> Column:
    """Count the words covered by n-grams of `width` words that occur more than once in the text.

    N-grams are first sorted as integers, with a hash in the high bits and the position in the low
    bits. Only those with equal hashes are compared as text.
    """

    def ngram_at(start: Column) -> list[Column]:
        return [get(words, start + offset) for offset in range(width)]

    def decode_ngram(code: Column) -> Column:
        start = code.bitwiseAND((1 << 32) - 1).cast("int")
        return struct(
            concat_ws(" ", *ngram_at(start)).alias("text"), start.alias("start")
        )

    encoded = transform(
        sequence(lit(0), size(words) - width),
        lambda start: shiftleft(xxhash64(*ngram_at(start)), 32) + start,
    )
    candidates = transform(
        _filter_duplicate_keys(encoded, lambda code: shiftright(code, 32)), decode_ngram
    )
    covered = transform(
        _filter_duplicate_keys(candidates, lambda ngram: ngram["text"]),
        lambda ngram: sequence(ngram["start"], ngram["start"] + width - 1),
    )
    return when(size(words) > width, size(array_distinct(flatten(covered)))).otherwise(
        0
    )
