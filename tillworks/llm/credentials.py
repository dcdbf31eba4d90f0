"""Detect secrets in text, including credential components that look harmless in isolation.

A credential has up to three components: an identifier, a secret and an endpoint. Strong matches
are always reported. Weak matches, such as a username or a short password, are reported only when
an interval join finds a complementary component nearby in the same paragraph.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.rows import prepare_text_for_udf

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class CredentialPattern:
    """A detection rule for one credential component.

    Attributes:
        pattern: Regex matched left to right without overlap; the full match is the span. It must
            behave identically in RE2 and in Python's ASCII mode.
        min_length: Minimum length of the ``value`` group, or of the match if there is no such group.
        weak: Whether a match is reported only when a complementary component is nearby.
        mixed: Whether the value must contain lowercase, uppercase and digits, like a random key.
    """

    name: str
    role: str
    pattern: str
    min_length: int = 1
    weak: bool = False
    mixed: bool = False

    def find(self, text: str) -> Iterator[CredentialMatch]:
        """Yield the matches that meet the length and character class requirements."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            value = match.groupdict().get("value", match[0])
            required_classes = ("[a-z]", "[A-Z]", "[0-9]") if self.mixed else ()
            if len(value) >= self.min_length and all(
                re.search(regex, value) for regex in required_classes
            ):
                yield CredentialMatch(self, *match.span())


class CredentialMatch(NamedTuple):
    """A candidate match covering the code point range ``[start, end)``."""

    kind: CredentialPattern
    start: int
    end: int


def _build_assignment_regex(
    key_pattern: str, value_pattern: str = "[A-Za-z0-9+/_.=-]+"
) -> str:
    return rf"""(?i:{key_pattern})["']?\x20*[:=]\x20*["']?(?P<value>{value_pattern})"""


# Default patterns. Spans with the same start offset are listed in this order.
CREDENTIAL_PATTERNS = (
    CredentialPattern(
        "assign",
        SECRET,
        _build_assignment_regex("password|passwd|secret|token|api_?key"),
        min_length=6,
    ),
    CredentialPattern("access", IDENTIFIER, "AKIA[A-Z0-9]+", min_length=20),
    CredentialPattern("hex", SECRET, "[0-9a-f]{24,}"),
    CredentialPattern("key", SECRET, "[A-Za-z0-9+/]{32,}=*", weak=True, mixed=True),
    CredentialPattern(
        "passphrase",
        SECRET,
        _build_assignment_regex(
            r"pass(?:word|wd|phrase)|secret|_key|\b(?:pass|pwd|pin|key)",
            r"""[^\s"',;]+""",
        ),
        min_length=3,
        weak=True,
    ),
    CredentialPattern("url_password", SECRET, r":[^\s:/@]{3,}@", weak=True),
    CredentialPattern(
        "account",
        IDENTIFIER,
        _build_assignment_regex(
            "user(?:_?name)?|login|(?:account|client|key|user)_?id", r"[\w.@+-]+"
        ),
        weak=True,
    ),
    CredentialPattern(
        "host",
        ENDPOINT,
        _build_assignment_regex("host(?:name)?|server|endpoint", r"[\w.:/-]+"),
        weak=True,
    ),
    CredentialPattern(
        "url",
        ENDPOINT,
        r"\b[a-z][a-z0-9+]{1,15}://(?:[^\s/@]+@)?[\w.-]+(?::\d+)?",
        weak=True,
    ),
)

_SCOPE_BREAK = re.compile(r"\n[ \t\r]*\n")


@dataclass(frozen=True)
class SecretScanner:
    """Credential scanner. Links matches within ``reach`` code points with no blank line between."""

    kinds: Sequence[CredentialPattern] = CREDENTIAL_PATTERNS
    reach: int = 200

    def scan(self, texts: pa.Array) -> Iterator[tuple[int, str, list[CredentialMatch]]]:
        """Yield ``(index, text, matches)`` for each text with findings, matches sorted by start.

        A single RE2 pass over the batch first filters out texts that cannot have any findings.
        """
        prefilter_patterns = (
            kind.pattern for kind in self.kinds if kind.role == SECRET or not kind.weak
        )
        prefilter = "|".join(
            f"(?:{pattern})" for pattern in prefilter_patterns
        ).replace("?P<value>", "?:")
        is_candidate = pc.match_substring_regex(texts, prefilter).to_numpy(
            zero_copy_only=False
        )
        for index in np.flatnonzero(is_candidate).tolist():
            text = texts[index].as_py()
            matches = [match for kind in self.kinds for match in kind.find(text)]
            if findings := self._linked(
                sorted(matches, key=lambda match: match.start), text
            ):
                yield index, text, findings

    def _linked(
        self, matches: list[CredentialMatch], text: str
    ) -> list[CredentialMatch]:
        """Keep strong matches, and weak ones with a complement within ``reach`` in their paragraph.

        A secret complements an identifier or an endpoint, and vice versa.
        """
        boundaries = [
            0,
            *(match.start() + 1 for match in _SCOPE_BREAK.finditer(text)),
            len(text),
        ]
        secrets = _IntervalIndex(
            [match for match in matches if match.kind.role == SECRET]
        )
        non_secrets = _IntervalIndex(
            [match for match in matches if match.kind.role != SECRET]
        )

        def has_complement(match: CredentialMatch) -> bool:
            scope_index = bisect_right(boundaries, match.start)
            start = max(match.start - self.reach, boundaries[scope_index - 1])
            end = min(match.end + self.reach, boundaries[scope_index])
            return (non_secrets if match.kind.role == SECRET else secrets).touch(
                start, end
            )

        return [
            match for match in matches if not match.kind.weak or has_complement(match)
        ]


class _IntervalIndex:
    """An index for O(log n) overlap queries. Matches must be sorted by start offset."""

    def __init__(self, matches: list[CredentialMatch]):
        self._starts = [match.start for match in matches]
        self._furthest_ends = list(
            accumulate((match.end for match in matches), max, initial=-1)
        )

    def touch(self, start: int, end: int) -> bool:
        """Return whether any match overlaps or is adjacent to the given interval."""
        return self._furthest_ends[bisect_right(self._starts, end)] >= start


def find_secrets(
    documents: DataFrame, scanner: SecretScanner = SecretScanner()
) -> DataFrame:
    """Add a ``spans`` column with the ``kind``, ``start`` and ``end`` of each finding.

    Offsets are zero-based code points with an exclusive end, and spans of different kinds may
    overlap. The full ``text`` is scanned in linear time; null or empty text has no spans. Rows are
    processed independently, so there is no shuffle, duplicates are kept and empty input returns an
    empty result. An existing ``spans`` column is overwritten.
    """
    span_type = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})

    @F.arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def find_spans(texts: pa.Array) -> pa.Array:
        spans = [()] * len(texts)
        for index, _, matches in scanner.scan(texts):
            spans[index] = [(kind.name, start, end) for kind, start, end in matches]
        return pa.array(spans, pa.list_(span_type))

    return documents.withColumn("spans", find_spans(prepare_text_for_udf(documents)))


def redact_secrets(
    documents: DataFrame,
    scanner: SecretScanner = SecretScanner(),
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Replace each run of overlapping or adjacent spans in ``text`` with ``placeholder``.

    Texts without findings (including nulls) and all other columns are unchanged.
    """

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        redacted = [None] * len(texts)
        for index, text, matches in scanner.scan(texts):
            redacted[index] = placeholder.join(_split_around_matches(matches, text))
        return pa.array(redacted, pa.string())

    return documents.withColumn(
        "text", F.coalesce(redact(prepare_text_for_udf(documents)), "text")
    )


def _split_around_matches(matches: list[CredentialMatch], text: str) -> Iterator[str]:
    """Yield the substrings before, between and after the merged match spans."""
    max_end = -1
    for match in matches:
        if match.start > max_end:
            yield text[max(max_end, 0) : match.start]
        max_end = max(max_end, match.end)
    yield text[max_end:]
