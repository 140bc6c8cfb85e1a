"""A battery of randomness tests on strings, with false-discovery control, as built-in expressions.

A string is read in the smallest encoding that holds all its characters. Three tests then say, in
standard deviations, how far it is from a uniform draw from that alphabet: chi-squared for the use
of the symbols, runs for the changes between digits and cases, and serial correlation.

A string counts as a key when two things hold. The battery must not reject it as random, which rules
out the likes of `0123456789abcdef`. And the battery must reject it as an ordinary name or path;
those rejections are the discoveries whose false share is controlled. The tests gain power with
length, so each class of lengths gets its own Benjamini-Hochberg cutoff.
"""

import math
import string
from collections import Counter
from collections.abc import Mapping
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erario.llm.spans import let
from erario.operators.control import collect_small_table

_ALPHANUMERIC = string.digits + string.ascii_uppercase + string.ascii_lowercase
# The alphabets of the encodings that keys are written in, smallest first.
ALPHABETS = {
    "hex": string.digits + "abcdef",
    "upper_hex": string.digits + "ABCDEF",
    "base32": "234567" + string.ascii_uppercase,
    "base36": string.digits + string.ascii_lowercase,
    "upper_base36": string.digits + string.ascii_uppercase,
    "base62": _ALPHANUMERIC,
    "base64": _ALPHANUMERIC + "+/",
    "base64url": _ALPHANUMERIC + "-_",
}

# The most random that an ordinary string is taken to be: the share of the alphabet that it uses in
# effect, its share of a random string's runs, and the correlation of neighbouring symbols.
_ORDINARY_ALPHABET = 0.4
_ORDINARY_RUNS = 0.5
_ORDINARY_CORRELATION = 0.3
# The squares of its positive scores exceed this for under one random string in ten thousand.
_RANDOMNESS_TEST_THRESHOLD = 21.1

_WORD_OR_NUMBER_PATTERN = "^(?:[A-Z]*[a-z]*|[0-9]+)$"
_RUN_PATTERN = "[A-Z]+[a-z]*|[a-z]+|[0-9]+|[^A-Za-z0-9]+"
_LEVELS_PER_HALVING = 4


def _run_boundary_moments(alphabet: str) -> tuple[float, float]:
    """The mean and variance, per pair of neighbours, of the ends of runs in a random string."""
    classes = Counter(
        (symbol.isupper(), symbol.islower(), symbol.isdigit()) for symbol in alphabet
    )

    def breaks(left: tuple, right: tuple) -> bool:
        return left != right and not (left[0] and right[1])

    once = twice = 0.0
    for a, b, c in product(classes, repeat=3):
        odds = classes[a] * classes[b] * classes[c] / len(alphabet) ** 3
        once += odds * breaks(a, b)
        twice += odds * breaks(a, b) * breaks(b, c)
    return once, once * (1 - once) + 2 * (twice - once**2)


def detect_encoding(token: Column) -> Column:
    """A struct with the `name` and `alphabet` of a string's encoding; null for a word or number."""

    def branch(case: Column, name: str) -> Column:
        alphabet = ALPHABETS[name]
        mean, variance = _run_boundary_moments(alphabet)
        fields = {
            "name": name,
            "alphabet": alphabet,
            "breaks": mean,
            "break_variance": variance,
        }
        encoding = F.struct(
            *(F.lit(value).alias(field) for field, value in fields.items())
        )
        return case.when(token.rlike(rf"^[\Q{alphabet}\E]+$"), encoding)

    return reduce(branch, ALPHABETS, F.when(token.rlike(_WORD_OR_NUMBER_PATTERN), None))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda so_far, value: so_far + value)


def _chi_squared_z_score(statistic: Column, freedom: Column) -> Column:
    """The Wilson-Hilferty normal score."""
    variance = 2 / (9 * freedom)
    return (F.cbrt(statistic / freedom) - 1 + variance) / F.sqrt(variance)


def _z_scores(
    n: Column,
    encoding: Column,
    chi_squared: Column,
    breaks: Column,
    correlation: Column,
) -> Column:
    """Three statistics as standard scores, each positive on the side of ordinary text."""
    missing_breaks = (n - 1) * encoding["breaks"] - breaks
    return F.array(
        _chi_squared_z_score(chi_squared, F.length(encoding["alphabet"]) - 1),
        missing_breaks / F.sqrt((n - 1) * encoding["break_variance"]),
        correlation * F.sqrt(n - 1),
    )


def randomness_z_scores(token: Column, encoding: Column) -> Column:
    """The standard scores of a string in the chi-squared, runs and serial correlation tests."""
    alphabet = encoding["alphabet"]
    n = F.octet_length(token)
    k = F.octet_length(alphabet)
    squared_counts = F.transform(
        F.split(alphabet, ""),
        lambda symbol: F.pow(n - F.octet_length(F.replace(token, symbol)), 2),
    )
    centred = F.transform(
        F.split(token, ""), lambda own: F.position(own, alphabet) - (k + 1) / 2
    )
    products = let(
        centred,
        lambda all_: F.transform(
            F.slice(all_, 2, n - 1), lambda own, at: own * all_[at]
        ),
    )
    return _z_scores(
        n,
        encoding,
        chi_squared=_array_sum(squared_counts) * k / n - n,
        breaks=F.regexp_count(token, F.lit(_RUN_PATTERN)) - 1,
        correlation=_array_sum(products) / (n - 1) / ((k * k - 1) / 12),
    )


def _expected_text_z_scores(n: Column, encoding: Column) -> Column:
    """The scores to be expected of an ordinary string of this length."""
    return _z_scores(
        n,
        encoding,
        chi_squared=F.length(encoding["alphabet"])
        - 1
        + (n - 1) * (1 / _ORDINARY_ALPHABET - 1),
        breaks=(n - 1) * encoding["breaks"] * _ORDINARY_RUNS,
        correlation=F.lit(_ORDINARY_CORRELATION),
    )


def _neg_log2_normal_tail(z: Column) -> Column:
    """Minus log2 of the normal tail beyond z >= 0, after Börjesson and Sundberg (1979)."""
    divisor = math.sqrt(2 * math.pi) * (0.661 * z + 0.339 * F.sqrt(z * z + 5.51))
    return z * z / (2 * math.log(2)) + F.log2(divisor)


def evidence_level(token: Column) -> Column:
    """How surely a string is a key: its p-value as an ordinary one is at most 2^(-level / 4).

    The level is 0 if the battery finds the string not random, and null if it has no encoding.
    """

    def dot(left: Column, right: Column) -> Column:
        return _array_sum(F.zip_with(left, right, lambda a, b: a * b))

    def level(seen: Column, ordinary: Column) -> Column:
        # The most powerful test weighs each score by how far ordinary strings lie in it.
        gap = F.sqrt(dot(ordinary, ordinary))
        excesses = F.filter(seen, lambda z: z > 0)
        is_random = dot(excesses, excesses) <= _RANDOMNESS_TEST_THRESHOLD
        halvings = let(
            gap - dot(ordinary, seen) / gap,
            lambda z: F.when(is_random & (z > 0), _neg_log2_normal_tail(z)).otherwise(
                0
            ),
        )
        return F.floor(_LEVELS_PER_HALVING * halvings)

    def tested(encoding: Column) -> Column:
        both = F.array(
            randomness_z_scores(token, encoding),
            _expected_text_z_scores(F.length(token), encoding),
        )
        return F.when(
            encoding.isNotNull(), let(both, lambda scores: level(scores[0], scores[1]))
        )

    return let(detect_encoding(token), tested)


def length_bucket(token: Column) -> Column:
    """A number for each half doubling of length."""
    return F.floor(2 * F.log2(F.length(token))).cast("int")


def compute_fdr_cutoffs(
    tokens: DataFrame, false_discovery_rate: float
) -> dict[int, int]:
    """The least evidence level that is a discovery, for each length class that has any.

    Every distinct `token` is one test, however often it is repeated. Only counts by class and level
    are ranked, and a row for each of at most 62 classes is collected.
    """
    token = F.col("token")
    same_class = Window.partitionBy("class")
    as_sure = F.sum("count").over(same_class.orderBy(F.desc("level")))
    allowed = false_discovery_rate * as_sure / F.sum("count").over(same_class)
    cutoffs = (
        tokens.filter(detect_encoding(token).isNotNull())
        .select(token)
        .distinct()
        .groupBy(
            length_bucket(token).alias("class"), evidence_level(token).alias("level")
        )
        .count()
        .withColumn("allowed", allowed)
        .filter(F.pow(2, -F.col("level") / _LEVELS_PER_HALVING) <= F.col("allowed"))
        .groupBy("class")
        .agg(F.min("level"))
    )
    return dict(collect_small_table(cutoffs))


def is_significant(token: Column, cutoffs: Mapping[int, int]) -> Column:
    """Whether a string reaches the cutoff of its length class. Null means that it does not."""
    levels = F.map_from_arrays(
        F.lit(list(cutoffs)).cast("array<int>"),
        F.lit(list(cutoffs.values())).cast("array<long>"),
    )
    return F.try_element_at(levels, length_bucket(token)) <= evidence_level(token)
