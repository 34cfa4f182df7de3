"""Detect and redact personally identifiable information (PII) using only Spark built-in functions.

Candidate spans are the leftmost non-overlapping matches of a regex. Validators such as the Luhn and mod-97
checksums score or reject each candidate, context keywords raise or lower the score, and spans below a threshold
are dropped. *Base* spans, the standard formats of email addresses, IPv4 addresses, card numbers and international
phone numbers, are kept regardless of context. If adjacent digits make such a number fail validation, its
substrings are also considered as candidates. Every step runs in linear or near-linear time in the text length.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapfolio.llm.columns import bind, prefix_scan, to_valid_utf8

MIN_SCORE = 0.5
CONTEXT_BYTES_BEFORE, CONTEXT_BYTES_AFTER = 48, 24
CONTEXT_WEIGHT = 0.3
# Keywords indicating that the following number is a non-personal identifier.
NON_PII_KEYWORDS = "order|invoice|serial|isbn|doi|version|build|release|tracking|sku|part|ticket|section"
SPAN_TYPE = "STRUCT<kind: STRING, start: INT, end: INT, score: DOUBLE, base: BOOLEAN, byte_start: INT, byte_end: INT>"
SPAN_ARRAY_TYPE = f"ARRAY<{SPAN_TYPE}>"

# Country codes by IBAN length, from the ISO 13616 registry.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


def passes_luhn(digits: Column) -> Column:
    """Check whether a digit string has a valid Luhn check digit."""

    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    terms = F.transform(F.split(F.reverse(digits), ""), weight_digit)
    return F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0


def passes_mod97(iban: Column) -> Column:
    """Check whether an uppercase alphanumeric IBAN has valid ISO 7064 check digits."""

    def update_remainder(remainder: Column, value: Column) -> Column:
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    rotated = F.split(F.concat(F.substring(iban, 5, 30), F.substring(iban, 1, 4)), "")
    return (
        F.aggregate(
            F.transform(rotated, lambda char: F.conv(char, 36, 10).cast("int")),
            F.lit(0),
            update_remainder,
        )
        == 1
    )


def _extract_digits(candidate: Column) -> Column:
    return F.regexp_replace(candidate, "[^0-9]", "")


def _match_result(score: float, is_base: bool = False) -> Column:
    return F.struct(F.lit(score).alias("score"), F.lit(is_base).alias("base"))


def _validate_ip(candidate: Column) -> Column:
    return F.when(
        F.forall(F.split(candidate, r"\."), lambda octet: octet.try_cast("int") <= 255),
        _match_result(0.6, True),
    )


def _validate_card(candidate: Column) -> Column:
    def score_digits(digits: Column) -> Column:
        is_short_card = digits.rlike("^(?:3[47][0-9]{13}|3[068][0-9]{12}|4[0-9]{12})$")
        result = F.when(F.length(digits) >= 16, _match_result(0.7, True)).when(
            is_short_card, _match_result(0.4)
        )
        return F.when(F.length(digits) <= 19, F.when(passes_luhn(digits), result))

    return bind(_extract_digits(candidate), score_digits)


def _validate_card_part(candidate: Column) -> Column:
    return F.when(passes_luhn(_extract_digits(candidate)), _match_result(0.5))


def _validate_phone(candidate: Column) -> Column:
    return F.when(
        F.length(_extract_digits(candidate)).between(8, 15), _match_result(0.6, True)
    )


def _validate_iban(candidate: Column) -> Column:
    def score_iban(iban: Column) -> Column:
        return F.when(
            F.length(iban).between(15, 34) & passes_mod97(iban), _match_result(0.8)
        )

    return bind(F.upper(F.translate(candidate, " -", "")), score_iban)


def _validate_ssn(candidate: Column) -> Column:
    return F.when(~candidate.rlike("^(?:000|666|9)|-00-|-0000"), _match_result(0.4))


def _validate_ipv6(candidate: Column) -> Column:
    groups = F.regexp_count(candidate, F.lit("[^:]+"))
    double_colons = F.regexp_count(candidate, F.lit("(?=::)"))
    is_valid = ((double_colons == 0) & (groups == 8)) | (
        (double_colons == 1) & groups.between(3, 7)
    )
    return F.when(is_valid, _match_result(0.6))


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    ``judge`` validates a match of ``pattern``, returning its score and base flag, or null to reject it. Every
    match contains ``marker``, so texts without it are skipped. ``context`` lists keywords that boost the score.
    Set ``digit_at`` only if every match is ASCII and has a digit at that 1-based position. The search is then
    anchored at each digit and matches may overlap, so a rejected match cannot hide a valid one.
    """

    kind: str
    marker: str
    pattern: str
    judge: Callable[[Column], Column]
    context: str
    digit_at: int = 0


def _embedded_digits_pattern(layout: str) -> str:
    """Build a regex for complete digit groups that match ``layout`` and are preceded or followed by another group."""
    return rf"(?=[2-6][0-9]{{3}})(?<![0-9])(?:(?<=[0-9][ -])(?:{layout})(?![0-9])|(?:{layout})(?=[ -][0-9]))"


def _digit_groups_pattern(*sizes: str) -> str:
    """Build a regex for digit groups of the given sizes, separated by spaces, hyphens or nothing."""
    return "|".join(
        separator.join(f"[0-9]{{{size}}}" for size in sizes)
        for separator in (" ", "-", "")
    )


_CARD_KEYWORDS = (
    "card|credit|debit|visa|mastercard|amex|diners|kreditkarte|carte|tarjeta"
)
_PHONE_KEYWORDS = "phone|tel|call|mobile|fax|telefon"
# Card issuer prefixes and their digit groupings.
_CARD_LAYOUTS = (
    f"(?=2[2-7]|35|4|5[1-5]|6[0245])(?:{_digit_groups_pattern('4', '4', '4', '4')})|(?=3[04678])(?:{_digit_groups_pattern('4', '6', '4,5')})",
    f"(?=4|6[25])(?:{_digit_groups_pattern('4', '4', '4', '4', '3')})",
)
_REGISTERED_IBAN = "|".join(
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:[ -]?[A-Z0-9]){{{length - 4}}}"
    for length, countries in IBAN_COUNTRIES.items()
)
_PHONE_DIGITS = "[0-9](?:[ ().-]{0,3}+[0-9]){7,14}"

# The possessive quantifiers and lookbehinds do not change the matches here. They stop Java's regex engine
# from recursing, or restarting at every character, inside a long run of letters or digits.
RECOGNIZERS = (
    Recognizer(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda candidate: _match_result(0.9, True),
        "e-?mail|mailto|contact|courriel|correo",
    ),
    Recognizer(
        "ip",
        ".",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        _validate_ip,
        "ip|address|host|client|server",
    ),
    Recognizer(
        "card", "", r"[0-9](?:[ -]?[0-9]){12,}+", _validate_card, _CARD_KEYWORDS
    ),
    *[
        Recognizer(
            "card",
            "",
            _embedded_digits_pattern(layout),
            _validate_card_part,
            _CARD_KEYWORDS,
            1,
        )
        for layout in _CARD_LAYOUTS
    ],
    Recognizer(
        "phone", "+", r"\+[0-9][ ().0-9-]+[0-9]", _validate_phone, _PHONE_KEYWORDS
    ),
    Recognizer(
        "phone",
        "+",
        rf"\+(?=(?:[ ().-]*+[0-9]){{16}})(?:{_PHONE_DIGITS}(?=\.?[ (])|{_PHONE_DIGITS}(?![0-9]))",
        lambda candidate: _match_result(0.5),
        _PHONE_KEYWORDS,
    ),
    Recognizer(
        "iban",
        "",
        rf"(?<![A-Za-z0-9])(?:(?i:{_REGISTERED_IBAN})|[A-Z]{{2}}[0-9]{{2}}(?:[A-Z0-9]{{11,30}}|"
        r"(?: [A-Z0-9]{4}){2}(?: (?=[A-Z]{0,3}[0-9])[A-Z0-9]{4}){0,5}(?: (?=[A-Z]{0,2}[0-9])[A-Z0-9]{1,3})?))"
        r"(?![A-Za-z0-9])",
        _validate_iban,
        "iban|account|bank|transfer|konto|compte|cuenta",
        digit_at=3,
    ),
    Recognizer(
        "ssn",
        "-",
        r"[0-9](?<![0-9-]{2})[0-9]{2}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        _validate_ssn,
        "ssn|social security",
    ),
    Recognizer(
        "local_phone",
        "",
        r"[(2-9](?<![0-9+].)(?<![0-9][ .(-].)(?<![0-9] \(.)(?:(?<=\()[0-9]{3}\) ?|(?<!\()[0-9]{2}[ .-])"
        r"[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        lambda candidate: _match_result(0.3),
        "phone|telephone|tel|call|mobile|cell|fax",
    ),
    Recognizer(
        "ipv6",
        ":",
        r"(?<![0-9A-Za-z:])[0-9A-Fa-f]{1,4}+(?:::?[0-9A-Fa-f]{1,4}+){2,7}(?![0-9A-Za-z]|:[0-9A-Fa-f:])",
        _validate_ipv6,
        "ip|ipv6|address|host|client|server",
    ),
)


def pii_spans(text: Column | str, min_score: float = MIN_SCORE) -> Column:
    """Return the PII spans in a text, sorted by kind (in ``RECOGNIZERS`` order) and then by position.

    Each span has ``kind``, ``start`` and ``end`` (0-based code points, end exclusive), ``score`` (0 to 1), ``base``,
    and the UTF-8 offsets ``byte_start`` and ``byte_end``. Spans of different kinds may overlap. Null text produces
    no spans. Each individual text must fit in task memory.
    """
    return bind(
        to_valid_utf8(text), lambda valid_text: _all_spans(valid_text, min_score)
    )


def find_pii(
    docs: DataFrame, text_col: str = "text", min_score: float = MIN_SCORE
) -> DataFrame:
    """Add a ``pii`` column with each document's ``pii_spans``."""
    return docs.withColumn("pii", pii_spans(text_col, min_score))


def redact_pii(
    docs: DataFrame, text_col: str = "text", min_score: float = MIN_SCORE
) -> DataFrame:
    """Replace each PII span with a tag for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's tag. Null texts and texts without spans are unchanged.
    """

    def redact(text: Column) -> Column:
        def to_sort_key(span: Column) -> Column:
            return F.struct(
                span.byte_start.alias("start"),
                (-span.byte_end).alias("minus_end"),
                span.kind,
            )

        return bind(
            F.sort_array(F.transform(_all_spans(text, min_score), to_sort_key)),
            lambda spans: F.when(
                F.size(spans) > 0,
                bind(text.cast("binary"), lambda data: _mask_spans(data, spans)),
            ),
        )

    return docs.withColumn(
        text_col, F.coalesce(bind(to_valid_utf8(text_col), redact), F.col(text_col))
    )


def _mask_spans(data: Column, spans: Column) -> Column:
    def build_masked_text(max_ends: Column) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            tag = F.concat(F.lit("["), F.upper(span.kind), F.lit("]"))
            return F.when(
                span.start >= max_ends[index],
                F.concat(_slice_bytes(data, max_ends[index], span.start), tag),
            )

        return F.concat(
            F.array_join(F.transform(spans, build_segment), ""),
            _slice_bytes(data, max_ends[F.size(spans)], F.length(data)),
        )

    ends = F.concat(F.array(F.lit(0)), F.transform(spans, lambda span: -span.minus_end))
    return bind(
        prefix_scan(ends, lambda left, right: F.greatest(left, right)),
        build_masked_text,
    )


def _slice_bytes(data: Column, start: Column, end: Column) -> Column:
    """Return a byte range as a string. Slicing by code point would rescan the text from the start each time."""
    return F.substring(data, start + 1, end - start).cast("string")


def _all_spans(text: Column, min_score: float) -> Column:
    def find_spans(recognizer: Recognizer) -> Column:
        def to_spans(matches: Column) -> Column:
            return F.when(
                F.size(matches) > 0, _score_matches(text, matches, recognizer)
            )

        candidates = F.regexp_extract_all(
            text, F.lit(_build_search_pattern(recognizer)), int(recognizer.digit_at > 0)
        )
        return F.coalesce(
            F.when(text.contains(recognizer.marker), bind(candidates, to_spans)),
            F.array().cast(SPAN_ARRAY_TYPE),
        )

    spans_by_kind = [
        F.sort_array(F.concat(*map(find_spans, group)))
        for _, group in groupby(RECOGNIZERS, lambda r: r.kind)
    ]
    return F.filter(
        F.concat(*spans_by_kind), lambda span: span.base | (span.score >= min_score)
    )


def _build_search_pattern(recognizer: Recognizer) -> str:
    """Build the search regex. With ``digit_at`` set, it consumes only that digit and captures the surrounding match."""
    pattern = recognizer.pattern
    digit_at = recognizer.digit_at
    return f"[0-9](?<=(?=({pattern}))[ -~]{{{digit_at}}})" if digit_at else pattern


def _score_matches(text: Column, matches: Column, recognizer: Recognizer) -> Column:
    """Return a scored span for each match, or null where the validator rejects it.

    Spark returns matches without offsets. Splitting on the same pattern gives the gaps between them, and prefix sums
    of gap and match lengths give the end offsets: code points in the high 32 bits, bytes in the low 32 bits.
    """

    def pack_lengths(segment: Column) -> Column:
        return F.shiftleft(F.length(segment).cast("long"), 32) + F.octet_length(segment)

    def consumed_lengths(match: Column) -> Column:
        return pack_lengths(F.lit("0") if recognizer.digit_at else match)

    def score_match(data: Column, match: Column, consumed_end: Column) -> Column:
        suffix = F.substr(match, F.lit(recognizer.digit_at + 1))
        packed_end = (
            consumed_end + pack_lengths(suffix) if recognizer.digit_at else consumed_end
        )
        end = F.shiftright(packed_end, 32).cast("int")
        byte_end = (packed_end % (1 << 32)).cast("int")
        byte_start = byte_end - F.octet_length(match)
        before = _slice_bytes(
            data, F.greatest(byte_start - CONTEXT_BYTES_BEFORE, F.lit(0)), byte_start
        )
        after = _slice_bytes(data, byte_end, byte_end + CONTEXT_BYTES_AFTER)
        has_pii_context = F.concat_ws(" ", before, after).rlike(
            rf"(?i)\b(?:{recognizer.context})s?\b"
        )
        has_non_pii_context = before.rlike(
            rf"(?i)\b(?:{NON_PII_KEYWORDS})\b(?: no| number| id)?\W*$"
        )
        adjustment = CONTEXT_WEIGHT * (
            has_pii_context.cast("int") - has_non_pii_context.cast("int")
        )

        def build_span(result: Column) -> Column:
            fields = {
                "kind": F.lit(recognizer.kind),
                "start": end - F.length(match),
                "end": end,
                "score": F.round(F.least(result.score + adjustment, F.lit(1.0)), 2),
                "base": result.base,
                "byte_start": byte_start,
                "byte_end": byte_end,
            }
            return F.when(
                result.isNotNull(),
                F.struct(*[value.alias(name) for name, value in fields.items()]),
            )

        return bind(recognizer.judge(match), build_span)

    gaps = F.slice(F.split(text, _build_search_pattern(recognizer)), 1, F.size(matches))
    ends = prefix_scan(
        F.zip_with(
            gaps,
            matches,
            lambda gap, match: pack_lengths(gap) + consumed_lengths(match),
        ),
        operator.add,
    )
    return bind(
        text.cast("binary"),
        lambda data: F.zip_with(
            matches, ends, lambda match, end: score_match(data, match, end)
        ),
    )
