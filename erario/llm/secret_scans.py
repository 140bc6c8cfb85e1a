"""Finding and redacting secrets: three fixed patterns, and any string that tests as random.

Everything is a built-in expression. One pass over the corpus sets the false-discovery cutoffs, and
a second finds each row's spans where the row lies, so no text is shuffled.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.llm.randomness import compute_fdr_cutoffs, detect_encoding, is_significant
from erario.llm.spans import find_spans, let, replace_spans
from erario.operators.reuse import with_column_computed_once

# The fixed patterns, in the order in which spans that start together are listed.
BASE_PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
    r"([A-Za-z0-9+/_.=-]+)",
    "access": "AKIA[A-Z0-9]{16,}",
    "hex": "[0-9a-f]{24,}",
}
MIN_ASSIGNED_VALUE_LENGTH = 6
FALSE_DISCOVERY_RATE = 0.05
REDACTION_MARKER = "[REDACTED]"

_ENCODED_STRING_PATTERN = "([A-Za-z0-9+/_-]{16,})={0,2}"
# No encoding has both `+/` and `-_`, so a string that mixes them, as a path may, is tested in
# parts: those between `+/`, those between `-_`, and those with one sort of separator at each end.
_SUBTOKEN_PATTERNS = (
    "([A-Za-z0-9_-]{16,})={0,2}",
    "([A-Za-z0-9+/]{16,})={0,2}",
    "((?<=[+/])[A-Za-z0-9]{16,}(?=[_-])|(?<=[_-])[A-Za-z0-9]{16,}(?=[+/]))",
)


def _has_mixed_base64_alphabets(token: Column) -> Column:
    return token.rlike("[+/]") & token.rlike("[_-]")


def _extract_candidates(text: Column) -> Column:
    """The strings to test for randomness, without their padding."""

    def tested(token: Column) -> Column:
        parts = F.concat(
            *(
                F.regexp_extract_all(token, F.lit(part), 1)
                for part in _SUBTOKEN_PATTERNS
            )
        )
        return F.when(_has_mixed_base64_alphabets(token), parts).otherwise(
            F.array(token)
        )

    return F.flatten(
        F.transform(
            F.regexp_extract_all(text, F.lit(_ENCODED_STRING_PATTERN), 1), tested
        )
    )


def _candidate_spans(text: Column) -> Column:
    """The spans of the `_candidates`, with their padding."""

    def matches(within: Column, pattern: str) -> Column:
        return find_spans(within, pattern, lambda _: F.lit("candidate"))

    def tested(span: Column) -> Column:
        def in_text(part: Column) -> Column:
            start, end = (span["start"] + part[place] for place in ("start", "end"))
            return part.withField("start", start).withField("end", end)

        parts = F.transform(
            F.concat(*(matches(span["value"], part) for part in _SUBTOKEN_PATTERNS)),
            in_text,
        )
        return F.when(_has_mixed_base64_alphabets(span["value"]), parts).otherwise(
            F.array(span)
        )

    return F.flatten(F.transform(matches(text, _ENCODED_STRING_PATTERN), tested))


def _extract_secret_value(kind: str, match: Column) -> Column:
    """The part of a match that must not be shown: of an assignment, only the value."""
    return (
        F.regexp_extract(match, BASE_PATTERNS[kind], 2) if kind == "assign" else match
    )


def _all_spans(text: Column, cutoffs: Mapping[int, int]) -> Column:
    def base(kind: str) -> Column:
        def kind_of(match: Column) -> Column:
            return F.when(
                F.length(_extract_secret_value(kind, match))
                >= MIN_ASSIGNED_VALUE_LENGTH,
                kind,
            )

        return find_spans(text, BASE_PATTERNS[kind], kind_of)

    def random_kind(token: Column) -> Column:
        kind = F.concat(F.lit("random_"), detect_encoding(token)["name"])
        return F.when(is_significant(token, cutoffs), kind)

    def judged(span: Column) -> Column:
        return span.withField(
            "kind", let(F.rtrim(span["value"], F.lit("=")), random_kind)
        )

    def listed(spans: Column, source: str, order: int) -> Column:
        return F.transform(
            spans,
            lambda span: F.struct(
                span["start"].alias("start"),
                F.lit(order).alias("order"),
                span["end"].alias("end"),
                span["kind"].alias("kind"),
                (
                    span["end"] - F.length(_extract_secret_value(source, span["value"]))
                ).alias("secret_start"),
            ),
        )

    found = {kind: base(kind) for kind in BASE_PATTERNS}
    found["random"] = F.filter(
        F.transform(_candidate_spans(text), judged),
        lambda span: span["kind"].isNotNull(),
    )
    merged = F.concat(
        *(listed(found[source], source, at) for at, source in enumerate(found))
    )
    return F.transform(F.sort_array(merged), lambda span: span.dropFields("order"))


def _secret_spans(docs: DataFrame, false_discovery_rate: float) -> Column:
    text = F.coalesce("text", F.lit(""))
    tokens = F.explode_outer(_extract_candidates(text))
    cutoffs = compute_fdr_cutoffs(
        docs.select(tokens.alias("token")), false_discovery_rate
    )
    return _all_spans(text, cutoffs)


def with_secret_spans(
    docs: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Add `secrets`: the `start`, `end`, `kind` and `secret_start` of each one in `text`.

    The kinds are `assign` (a value of six or more characters given to a name such as password),
    `access`, `hex`, and `random_` with an encoding's name. Places count code points from 0, ends
    excluded. Spans of different kinds may overlap; they are in order of start, then of kind as just
    listed. `secret_start` is past the name in an assignment, and otherwise the start.

    A null or empty text has no spans. Repeated rows get the same spans and do not sway the cutoffs,
    and an empty table stays empty. Other columns pass through, but `secrets` is replaced.
    """
    return with_column_computed_once(
        docs, "secrets", _secret_spans(docs, false_discovery_rate)
    )


def redact_secrets(
    docs: DataFrame,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
    marker: str = REDACTION_MARKER,
) -> DataFrame:
    """Every row and column, with a marker in `text` for each secret that `with_secret_spans` finds.

    Secrets that overlap or touch share one marker. A text without any, or null, is unchanged.
    """
    hidden = F.transform(
        _secret_spans(docs, false_discovery_rate),
        lambda span: F.struct(
            span["secret_start"].alias("start"), span["end"].alias("end")
        ),
    )
    return with_column_computed_once(
        docs, "text", replace_spans(F.col("text"), hidden, marker)
    )
