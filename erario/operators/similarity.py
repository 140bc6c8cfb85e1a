"""Exact Jaccard similarity joins of word sets, without an all-pairs comparison.

Similarity is the intersection size divided by the union size. With words sorted by ascending
frequency, two sets that must share k words share one among all but the last k - 1 of each
(prefix filtering; Chaudhuri, Ganti and Kaushik, 2006). Since k depends on both sizes, the sizes are
part of the join key, which keeps frequent words out of it. There are no false negatives.

A word that appears in no potential match affects only a set's size. Sets that are otherwise equal
have the same `shape` hash, and each shape is compared once, however many duplicates and
near-duplicates share it.

Inputs have a unique `id` and an array of distinct `words`.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.operators.reuse import materialize
from erario.operators.skew import lookup_join, salted_join

_ROWS_PER_SLICE = 500


def find_best_matches(
    queries: DataFrame, targets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return each query `id` with its best `match` and `similarity`, if it meets the threshold.

    The most similar target is selected, with ties broken by the smallest id.
    """
    is_query = F.col("is_query")
    sets = _with_set_shape(
        queries.select("id", "words", F.lit(True).alias("is_query")).unionByName(
            targets.select("id", "words", F.lit(False).alias("is_query"))
        ),
        can_be_shared=F.bool_or(is_query) & F.bool_or(~is_query),
    )
    shapes = _deduplicate_by_shape(sets)
    left = shapes.filter(is_query).withColumnRenamed("shape", "left")
    right = shapes.filter(~is_query).withColumnRenamed("id", "right")
    best_match = F.min(
        F.struct(-F.col("similarity"), F.col("right").alias("match"), "similarity")
    )
    matches_by_shape = _similarity_join(left, right, threshold).groupBy(
        F.col("left").alias("shape")
    )
    query_shapes = sets.filter(is_query).select("id", "shape")
    matched = salted_join(
        query_shapes, matches_by_shape.agg(best_match.alias("best")), ["shape"]
    )
    return matched.select("id", "best.match", "best.similarity")


def find_similar_pairs(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Self-join to find all pairs `id_a` < `id_b` whose `similarity` is at least the threshold.

    Shapes are expanded to pairs of sets only in the last step, where every pair is an output row.
    """
    sets = _with_set_shape(sets.select("id", "words"), can_be_shared=F.count("*") > 1)
    shapes = _deduplicate_by_shape(sets)
    left, right = (
        shapes.withColumnRenamed("shape", side) for side in ("left", "right")
    )
    similar_shapes = _similarity_join(
        left, right, threshold, F.col("left") <= F.col("right")
    )

    members = sets.select("shape", "id")
    left_matches = salted_join(
        members.toDF("left", "a"), similar_shapes, ["left"], _ROWS_PER_SLICE
    )
    pairs = salted_join(
        members.toDF("right", "b"), left_matches, ["right"], _ROWS_PER_SLICE
    )
    is_canonical_pair = (F.col("left") != F.col("right")) | (F.col("a") < F.col("b"))
    return pairs.filter(is_canonical_pair).select(
        F.least("a", "b").alias("id_a"),
        F.greatest("a", "b").alias("id_b"),
        "similarity",
    )


def _with_set_shape(sets: DataFrame, can_be_shared: Column) -> DataFrame:
    """Add each set's `size` and `shape` hash, and keep only its shareable `words`, rarest first."""
    keys = [*sets.drop("words").columns, "size"]
    words = sets.withColumn("size", F.size("words")).withColumn(
        "word", F.explode_outer("words")
    )
    counts = words.groupBy("word").agg(
        F.count("*").alias("count"), can_be_shared.alias("shared")
    )
    vocabulary = materialize(counts.filter("shared"), "vocabulary")

    by_rarity = F.sort_array(F.collect_list(F.struct("count", "word")))["word"]
    ordered = (
        lookup_join(words, vocabulary, ["word"])
        .groupBy(*keys)
        .agg(by_rarity.alias("words"))
    )
    shape_hash = F.unhex(F.sha2(F.to_json(F.struct("size", "words")), 256))
    return materialize(ordered.withColumn("shape", shape_hash), "word-sets")


def _deduplicate_by_shape(sets: DataFrame) -> DataFrame:
    """Deduplicate sets on all columns except `id`, keeping the smallest `id`."""
    grouped = sets.groupBy(*sets.drop("id").columns)
    return materialize(grouped.agg(F.min("id").alias("id")), "word-shapes")


def _size_bucket(size: Column) -> Column:
    """Round a size down to its four leading bits, so even large sets probe few size buckets."""
    bucket_width = F.pow(2, F.greatest(F.length(F.bin(size)) - 4, F.lit(0))).cast(
        "long"
    )
    return size - size % bucket_width


def _generate_signatures(sets: DataFrame, side: str, threshold: Fraction) -> DataFrame:
    """Generate each set's prefix signatures, the join keys used to find candidate pairs."""
    num, denom = threshold.as_integer_ratio()
    size = F.col("size").cast("long")
    min_size = F.ceil(size * num / denom)
    max_size = F.floor(size * denom / num)
    probe_buckets = F.array_distinct(
        F.transform(F.sequence(min_size, max_size), _size_bucket)
    )
    min_overlap = F.ceil((size + F.greatest("partner", min_size)) * num / (num + denom))
    prefix_length = F.greatest(F.size("words") - min_overlap + 1, F.lit(0)).cast("int")
    bucket_cols = ("own", "partner") if side == "left" else ("partner", "own")
    return (
        sets.withColumns(
            {"own": _size_bucket(size), "partner": F.explode(probe_buckets)}
        )
        .withColumn("word", F.explode(F.slice("words", 1, prefix_length)))
        .select(side, F.xxhash64("word", *bucket_cols).alias("signature"))
    )


def _similarity_join(
    left: DataFrame,
    right: DataFrame,
    threshold: Fraction,
    pair_filter: Column | None = None,
) -> DataFrame:
    """Return the `left` and `right` keys and `similarity` of pairs that meet the threshold."""
    sides = {"left": left, "right": right}
    signatures = (
        _generate_signatures(sets, side, threshold) for side, sets in sides.items()
    )
    signature_matches = salted_join(*signatures, ["signature"], _ROWS_PER_SLICE).select(
        *sides
    )
    filtered = (
        signature_matches
        if pair_filter is None
        else signature_matches.filter(pair_filter)
    )
    pairs = candidates = materialize(filtered.distinct(), "word-candidates")
    for side, sets in sides.items():
        words = sets.select(side, F.struct("size", "words").alias(f"{side}_set"))
        pairs = salted_join(
            pairs, words, [side], left_counts=candidates.groupBy(side).count()
        )

    overlap = F.size(F.array_intersect("left_set.words", "right_set.words"))
    union_size = F.col("left_set.size") + F.col("right_set.size") - overlap
    similar_pairs = pairs.filter(
        overlap * threshold.denominator >= union_size * threshold.numerator
    )
    return similar_pairs.select(*sides, (overlap / union_size).alias("similarity"))
