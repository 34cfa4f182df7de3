"""Detect passwords, tokens and keys in documents.

Three *base* regexes cover the simple cases. In addition, assignments are lexed into identifiers and literals,
constants are propagated between identifiers, and each literal is scored by the most sensitive identifier it
flows into. This detects secrets in any format, including those concatenated from harmlessly named variables.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from gapfolio.llm.assignments import Assignment, lex_assignments
from gapfolio.llm.batches import apply_text_udf

MIN_SCORE = 0.5
SECRET_KINDS = ("assign", "access", "hex", "literal")
SPANS_SCHEMA = "ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT, score: DOUBLE, target: STRING>>"
# Identifiers are scored in full, but a span's target label keeps only this many trailing characters.
TARGET_LABEL_CHARS = 128

ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.I | re.A,
)
MIN_ASSIGNED_CHARS = 6
SECRET_PATTERNS = {
    "access": re.compile("AKIA[A-Z0-9]{16,}"),
    "hex": re.compile("[0-9a-f]{24,}"),
}

# Confidence that an identifier holds a secret, keyed by one of its words or two adjacent words concatenated.
SENSITIVE_WORDS = {
    **dict.fromkeys(
        (
            "password",
            "passwd",
            "passphrase",
            "passwort",
            "secret",
            "apikey",
            "privatekey",
        ),
        1.0,
    ),
    **dict.fromkeys(
        (
            "token",
            "pwd",
            "credential",
            "accesskey",
            "signingkey",
            "encryptionkey",
            "masterkey",
        ),
        0.9,
    ),
    **dict.fromkeys(("pass", "auth", "authorization", "bearer", "sessionid"), 0.7),
    **dict.fromkeys(("key", "salt"), 0.5),
}
# Trailing words that mark an identifier as metadata about a secret, and words that mark it as non-sensitive.
METADATA_WORDS = frozenset(
    "count dir endpoint env field file format header hint label len length limit name path policy prompt size "
    "timeout ttl type uri url".split()
)
PUBLIC_WORDS = frozenset(("public", "primary", "foreign", "sort", "partition", "cache"))
# Prefilter: every sensitive word or URL contains one of these substrings, so texts without them skip lexing.
SENSITIVE_SUBSTRINGS = (
    "pass",
    "secret",
    "key",
    "token",
    "pwd",
    "credential",
    "auth",
    "bearer",
    "session",
    "salt",
    "://",
)

IDENTIFIER_WORD_PATTERN = re.compile("[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
PLACEHOLDER_PATTERN = re.compile(
    r"none|null|nil|true|false|undefined|redacted|example|todo|<.*>|your[ _-].*|[x*.#-]+",
    re.I,
)
CHARACTER_CLASSES = [
    re.compile(pattern) for pattern in ("[a-z]", "[A-Z]", "[0-9]", r"[^\w\s.-]")
]


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float = 1.0
    target: str | None = None


class ConstantSummary(NamedTuple):
    """Bounded-size features for scoring a constant, whose full text could double in size with every line."""

    length: int
    classes: frozenset[int]
    quoted: bool

    SATURATED_LENGTH = 16

    def plausibility(self) -> float:
        """Score from 0 to 1 by length and character variety. Unquoted words, likely variables or prose, score 0."""
        if self.length < 4 or not (self.quoted or self.classes - {0, 1}):
            return 0.0
        return min(
            1.0,
            0.1 + 0.5 * self.length / self.SATURATED_LENGTH + 0.2 * len(self.classes),
        )


def secret_spans(text: Column | str, min_score: float = MIN_SCORE) -> Column:
    """Return a text's secret spans, sorted by start and then in ``SECRET_KINDS`` order. Null text has no spans.

    A span has ``kind``, ``start`` and ``end`` (0-based code point offsets, end exclusive), ``score`` and ``target``.
    The base kinds score 1: ``assign`` is a keyword with its operator and value, ``access`` is a cloud access
    key and ``hex`` is a long hexadecimal string. A ``literal`` flows into the identifier ``target`` and scores at least
    ``min_score``. Spans of different kinds may overlap. Runs in linear time; each text must fit in a task's memory.
    """
    fields = {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "score": pa.float64(),
        "target": pa.string(),
    }

    def scan_batch(texts: pa.Array) -> pa.Array:
        spans = [_scan(content.decode(), min_score) for content in texts.to_pylist()]
        return pa.array(spans, pa.list_(pa.struct(fields)))

    return apply_text_udf(scan_batch, text, SPANS_SCHEMA)


def find_secrets(
    docs: DataFrame, text: str = "text", min_score: float = MIN_SCORE
) -> DataFrame:
    """Add a ``secrets`` column containing each document's ``secret_spans``."""
    return docs.withColumn("secrets", secret_spans(text, min_score))


def _scan(text: str, min_score: float) -> list[Span]:
    spans = [
        Span(kind, *match.span())
        for kind, pattern in SECRET_PATTERNS.items()
        for match in pattern.finditer(text)
    ]
    lower_text = text.lower()
    if any(substring in lower_text for substring in SENSITIVE_SUBSTRINGS):
        assignment_matches = (
            match
            for match in ASSIGNMENT_PATTERN.finditer(text)
            if len(match[2]) >= MIN_ASSIGNED_CHARS
        )
        spans += [
            Span("assign", *match.span(), target=match[1])
            for match in assignment_matches
        ]
        spans += [span for span in _score_literals(text) if span.score >= min_score]
    return sorted(
        spans, key=lambda span: (span.start, SECRET_KINDS.index(span.kind), span.end)
    )


def _score_literals(text: str) -> Iterator[Span]:
    """Propagate constants forward through assignments, then propagate scores back to the source literals."""
    assignments = lex_assignments(text)
    values: list[ConstantSummary] = []
    for assignment in assignments:
        assignment.literals = [
            span
            for span in assignment.literals
            if not PLACEHOLDER_PATTERN.fullmatch(text, *span)
        ]
        literal_text = "".join(text[start:end] for start, end in assignment.literals)
        char_classes = frozenset(
            idx
            for idx, pattern in enumerate(CHARACTER_CLASSES)
            if pattern.search(literal_text)
        )
        source_values = [values[source] for source in assignment.sources]
        length = min(
            len(literal_text) + sum(value.length for value in source_values),
            ConstantSummary.SATURATED_LENGTH,
        )
        is_quoted = assignment.quoted or any(value.quoted for value in source_values)
        values.append(
            ConstantSummary(
                length,
                char_classes.union(*[value.classes for value in source_values]),
                is_quoted,
            )
        )

    best_scores = list(map(_score_assignment, assignments, values))
    literal_scores: dict[tuple[int, int], tuple[float, str]] = {}
    for idx, assignment in reversed(list(enumerate(assignments))):
        for source in assignment.sources:
            best_scores[source] = max(best_scores[source], best_scores[idx])
        for span in assignment.literals:
            literal_scores[span] = max(
                literal_scores.get(span, best_scores[idx]), best_scores[idx]
            )
    return (
        Span("literal", *span, round(score, 3), target)
        for span, (score, target) in literal_scores.items()
        if score
    )


def _score_assignment(
    assignment: Assignment, value: ConstantSummary
) -> tuple[float, str]:
    """Return the confidence that ``value`` is a secret, and the most sensitive identifier it is assigned to."""
    sensitivity, name = max(
        (_score_name_sensitivity(name), name) for name in assignment.names
    )
    score = (
        float(value.length > 0)
        if assignment.credential
        else sensitivity * value.plausibility()
    )
    return score, name[-TARGET_LABEL_CHARS:]


def _score_name_sensitivity(name: str) -> float:
    words = [word.lower() for word in IDENTIFIER_WORD_PATTERN.findall(name)]
    if not words or words[-1] in METADATA_WORDS or PUBLIC_WORDS.intersection(words):
        return 0.0
    terms = [*words, *map("".join, zip(words, words[1:]))]
    return max(
        SENSITIVE_WORDS.get(term, SENSITIVE_WORDS.get(term.removesuffix("s"), 0.0))
        for term in terms
    )
