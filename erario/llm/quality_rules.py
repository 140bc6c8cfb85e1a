"""Document quality filtering with two base rules and a decision list learned from labelled data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.llm.decision_lists import Rule, first_matching_rule, learn_rules
from erario.llm.text_statistics import text_statistics
from erario.operators.reuse import with_column_computed_once

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MAX_EXAMPLES = 50_000


def quality_features(stats: Column) -> dict[str, Column]:
    """Build rule features from a text statistics struct. Ratios with a zero denominator are 0."""

    def ratio(numerator: str, denominator: str) -> Column:
        return stats[numerator] / F.greatest(stats[denominator], F.lit(1))

    return {
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "punctuation_share": ratio("n_punctuation", "word_chars"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
        "repeated_word_share": ratio("n_repeat_words", "n_words"),
        "repeated_line_share": ratio("n_dup_lines", "n_lines"),
        "distinct_word_share": ratio("n_distinct_words", "n_words"),
        "mean_word_length": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "n_words": stats["n_words"].cast("double"),
    }


def _fails_base_rules(stats: Column) -> Column:
    is_repetitive = (
        100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * stats["n_words"]
    )
    return (stats["n_words"] < MIN_WORDS) | is_repetitive


def _with_text_statistics(docs: DataFrame) -> DataFrame:
    return with_column_computed_once(
        docs, "statistics", text_statistics(docs.sparkSession, "text")
    )


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> tuple[Rule, ...]:
    """Learn rules that reject documents that pass the base rules but are labelled `quality` 0.

    Training uses the statistics of at most `max_examples` labelled documents, sampled by a hash of
    `doc_id`, which also bounds the data broadcast and collected. Null labels, labels for unknown
    documents and conflicting labels are ignored, and duplicate rows count once. Returns no rules
    if there are no usable labels.
    """
    hash_order = (F.xxhash64("doc_id"), "doc_id")
    sampled_labels = (
        labels.where(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.min("quality").alias("worst"), F.max("quality").alias("best"))
        .where(F.col("worst") == F.col("best"))
        .select("doc_id", (F.col("best") == 0).alias("is_bad"))
        .orderBy(*hash_order)
        .limit(max_examples)
    )
    features = quality_features(F.col("statistics"))
    examples = (
        _with_text_statistics(
            docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
        )
        .where(~_fails_base_rules(F.col("statistics")))
        .select(
            "doc_id", "is_bad", *(value.alias(name) for name, value in features.items())
        )
        .distinct()
        .orderBy(*hash_order, *features)
        .limit(max_examples)
        .toArrow()
        .to_pandas()
    )
    return learn_rules(examples[list(features)], examples["is_bad"])


def with_quality_verdicts(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add `statistics`, `base_failed`, `rejected_by` and `kept`, computed over the full `text`.

    A text fails the base rules if it has fewer than 20 words (including null or empty text) or if
    over 30% of its words are in repeated n-grams. `rejected_by` is the first matching learned rule,
    if any. A document is kept if it passes the base rules and matches no learned rule.

    Requires no shuffle. Duplicate rows get the same verdict, and empty input gives empty output.
    Existing columns with the four output names are replaced; all others pass through.
    """
    stats = F.col("statistics")
    base_failed = _fails_base_rules(stats)
    rejected_by = first_matching_rule(rules, quality_features(stats))
    return _with_text_statistics(docs).withColumns(
        {
            "base_failed": base_failed,
            "rejected_by": rejected_by,
            "kept": ~base_failed & rejected_by.isNull(),
        }
    )


def filter_by_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that `with_quality_verdicts` marks as kept, preserving the input schema."""
    wrapped_docs = docs.select(F.struct("*").alias("row"), "text")
    return with_quality_verdicts(wrapped_docs, rules).where("kept").select("row.*")
