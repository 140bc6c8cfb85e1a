"""License detection using conditional compression.

A block of text that quotes a license compresses much better when that license is the compressor's
dictionary. Each block around a legal keyword is compressed with every template as a raw zstandard
dictionary, and the templates are ranked by bytes saved. Compression cannot detect a changed version
or an added "not", so the top candidates are then verified against the block with a word-level diff.
"""

import re
from collections.abc import Iterator, Sequence
from difflib import Match, SequenceMatcher
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.llm.license_templates import TEMPLATES, Template
from erario.llm.workers import make_arrow_udf
from erario.operators.reuse import with_column_computed_once

# Every word of every template is within `_CONTEXT_SIZE` characters of one of these keywords.
CUE_PATTERN = (
    "(?i)licen[cs]|copyright|reserved|warrant|liab|damage|permi[st]|distribut"
    "|commons|cc[ -]by|cc0"
)

_CONTEXT_SIZE = 300
_BLOCK, _BLOCK_OVERLAP = 8000, 3000
_WORD_PATTERN = re.compile(r"\d+(?:\.\d+)*|[^\W\d_]+")
# A template is a candidate if it reaches this fraction of the best savings, minus a noise margin.
_RIVAL_SHARE, _NOISE_BYTES = 0.8, 20
_MIN_MATCH_RATIO = 0.6
_MAX_GAP_WORDS = 60
# Words that change the license terms wherever they are added or removed.
_CRITICAL_WORDS = frozenset(
    "not no non never nor neither except without only commercial".split()
)
# Allow for varying names, years and list numbers; treat longer insertions as new clauses.
_MAX_ADDED_WORDS = 7


class Finding(NamedTuple):
    """A license match, with its location in the text and its differences from the template."""

    license: str
    start: int
    end: int
    saved_bytes: int
    confirmed: bool
    differences: list[str]


_FINDINGS_SCHEMA = (
    "array<struct<license: string, start: long, end: long, saved_bytes: long, confirmed: boolean,"
    " differences: array<string>>>"
)
_ARROW_FIELD_TYPES = (
    pa.string(),
    pa.int64(),
    pa.int64(),
    pa.int64(),
    pa.bool_(),
    pa.list_(pa.string()),
)


def _normalize_word(word: str) -> str:
    return word.lower().removesuffix(".0")


def _build_compressor(dictionary: bytes | None = None) -> zstandard.ZstdCompressor:
    # Small tables and a thorough search suit inputs of a few kilobytes.
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY2,
        window_log=16,
        hash_log=12,
        chain_log=12,
        search_log=5,
        min_match=5,
    )
    raw_dict = dictionary and zstandard.ZstdCompressionDict(
        dictionary, zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(dict_data=raw_dict, compression_params=parameters)


class _CompiledTemplate:
    """A tokenized template, its required phrases, and a compressor using it as the dictionary."""

    def __init__(self, template: Template):
        self.license = template.license
        self.words = []
        self.phrases = []
        for i, part in enumerate(re.split("[{}]", template.text)):
            start = len(self.words)
            self.words += map(_normalize_word, _WORD_PATTERN.findall(part))
            if i % 2:
                self.phrases.append((start, len(self.words)))
        self.compress = _build_compressor(" ".join(self.words).encode()).compress

    def compare(
        self, word_matches: Sequence[re.Match], words: list[str], saved_bytes: int
    ) -> Finding | None:
        """Diff a block against this template and return a finding, or None if it does not match."""
        min_matched_words = _MIN_MATCH_RATIO * len(self.words)
        has_enough_words = (
            sum(map(set(words).__contains__, self.words)) >= min_matched_words
        )
        runs = self._shared_runs(words) if has_enough_words else []
        if sum(run.size for run in runs) < min_matched_words:
            return None
        match_start = runs[0].b
        match_end = runs[-1].b + runs[-1].size
        anchors = [
            Match(0, match_start, 0),
            *runs,
            Match(len(self.words), match_end, 0),
        ]
        gaps = (
            (
                self.words[left.a + left.size : right.a],
                words[left.b + left.size : right.b],
            )
            for left, right in pairwise(anchors)
        )
        changes = [(removed, added) for removed, added in gaps if removed or added]
        if negations := {"not", "never"}.intersection(
            words[max(0, match_start - runs[0].a - 1) : match_start]
        ):
            changes.insert(0, ([], sorted(negations)))
        has_phrase = [
            any(run.a <= start and stop <= run.a + run.size for run in runs)
            for start, stop in self.phrases
        ]
        if has_phrase and not any(has_phrase):
            return None
        terms_unchanged = all(
            _CRITICAL_WORDS.isdisjoint(removed + added)
            and len(added) <= _MAX_ADDED_WORDS
            for removed, added in changes
        )
        differences = [
            f"{' '.join(removed)} -> {' '.join(added)}" for removed, added in changes
        ]
        span = word_matches[match_start].start(), word_matches[match_end - 1].end()
        return Finding(
            self.license,
            *span,
            saved_bytes,
            all(has_phrase) and terms_unchanged,
            differences,
        )

    def _shared_runs(self, words: list[str]) -> list[Match]:
        """Return matching runs of words, dropping spurious matches far from the longest run."""
        runs = SequenceMatcher(
            None, self.words, words, autojunk=False
        ).get_matching_blocks()[:-1]
        longest_idx = max(range(len(runs)), key=lambda i: runs[i].size, default=0)
        chain = runs[longest_idx : longest_idx + 1]
        for run in runs[longest_idx + 1 :]:
            if _is_within_gap_limit(chain[-1], run, run.size):
                chain.append(run)
        for run in reversed(runs[:longest_idx]):
            if _is_within_gap_limit(run, chain[0], run.size):
                chain.insert(0, run)
        return chain


def _is_within_gap_limit(left: Match, right: Match, run_length: int) -> bool:
    """Check whether the net insertion between two runs is within the limit for `run_length`."""
    num_added = (right.b - left.b) - (right.a - left.a)
    return num_added <= min(_MAX_GAP_WORDS, 4 * run_length)


class LicenseMatcher:
    """Matches text against license templates."""

    def __init__(
        self, templates: Sequence[Template] = TEMPLATES, cues: str = CUE_PATTERN
    ):
        self._wordings = [_CompiledTemplate(template) for template in templates]
        self._compress_alone = _build_compressor().compress
        self._cues = re.compile(cues)

    def scan(self, text: str) -> list[Finding]:
        """Return findings sorted by start offset, keeping the longer one when two overlap."""
        candidates = (
            match
            for block in self._blocks(text)
            for match in self._scan_block(text, *block)
        )
        findings: list[Finding] = []
        for finding in sorted(candidates, key=lambda match: (match.start, -match.end)):
            if not findings or finding.start >= findings[-1].end:
                findings.append(finding)
            else:
                findings[-1] = max(
                    findings[-1], finding, key=lambda match: match.end - match.start
                )
        return findings

    def rank(self, words: Sequence[str]) -> list[tuple[int, _CompiledTemplate]]:
        """Return (bytes saved, template) pairs for compressing `words`, largest savings first."""
        content = " ".join(words).encode()
        baseline_size = len(self._compress_alone(content))
        savings = (
            (baseline_size - len(template.compress(content)), template)
            for template in self._wordings
        )
        return sorted(savings, key=lambda pair: -pair[0])

    def _blocks(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield spans around cues, splitting long ones into blocks that overlap by a template."""
        spans: list[list[int]] = []
        for cue in self._cues.finditer(text):
            if not spans or cue.start() - _CONTEXT_SIZE > spans[-1][1]:
                spans.append([max(0, cue.start() - _CONTEXT_SIZE), 0])
            spans[-1][1] = cue.end() + _CONTEXT_SIZE
        for start, stop in spans:
            start_limit = max(start + 1, stop - _BLOCK_OVERLAP)
            for block_start in range(start, start_limit, _BLOCK - _BLOCK_OVERLAP):
                yield block_start, min(block_start + _BLOCK, stop)

    def _scan_block(self, text: str, start: int, stop: int) -> Iterator[Finding]:
        """Yield the block's best match, then repeat on the text before and after it."""
        pending = [(start, stop)]
        while pending:
            start, stop = pending.pop()
            if self._cues.search(text, start, stop) and (
                best_match := self._winner(text, start, stop)
            ):
                yield best_match
                pending += [(start, best_match.start), (best_match.end, stop)]

    def _winner(self, text: str, start: int, stop: int) -> Finding | None:
        """Return the best word-level match among templates with near-best compression savings."""
        word_matches = list(_WORD_PATTERN.finditer(text, start, stop))
        words = [_normalize_word(word_match[0]) for word_match in word_matches]
        candidates: list[Finding] = []
        for saved_bytes, template in self.rank(words):
            if (
                candidates
                and saved_bytes
                < candidates[0].saved_bytes * _RIVAL_SHARE - _NOISE_BYTES
            ):
                break
            if finding := template.compare(word_matches, words, saved_bytes):
                candidates.append(finding)
        return min(
            candidates,
            key=lambda match: (not match.confirmed, len(match.differences)),
            default=None,
        )


@lru_cache(maxsize=2)
def _get_matcher(templates: tuple[Template, ...], cues: str) -> LicenseMatcher:
    return LicenseMatcher(templates, cues)


def with_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, cues: str = CUE_PATTERN
) -> DataFrame:
    """Scan the full `text` and add its `findings` and distinct confirmed `licenses`.

    Each finding has the fields of `Finding`; offsets are zero-based, end-exclusive and counted in
    code points. A finding is unconfirmed if a required phrase is missing, a clause was added, or a
    word such as "not" was added or removed. Ties go to the earlier template. `cues` must be a valid
    regex in both Java and Python, and only texts that match it are sent to Python workers.

    Requires no shuffle. Null or empty text has no findings, duplicate rows are scanned separately,
    and empty input gives empty output. Existing `findings` and `licenses` columns are overwritten;
    other columns pass through.
    """
    templates = tuple(templates)

    def scan_batch(texts: pa.Array) -> pa.Array:
        matcher = _get_matcher(templates, cues)
        findings = [matcher.scan(text) if text else [] for text in texts.to_pylist()]
        return pa.array(
            findings, pa.list_(pa.struct(zip(Finding._fields, _ARROW_FIELD_TYPES)))
        )

    candidate_text = F.when(F.col("text").rlike(cues), F.col("text"))
    findings = make_arrow_udf(docs.sparkSession, scan_batch, _FINDINGS_SCHEMA)(
        candidate_text
    )
    confirmed = F.filter("findings", lambda finding: finding["confirmed"])
    licenses = F.array_sort(F.array_distinct(confirmed["license"]))
    return with_column_computed_once(docs, "findings", findings).withColumn(
        "licenses", licenses
    )
