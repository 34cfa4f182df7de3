"""Curated unit assignment rules: regex aliases and per-author overrides.

Alias patterns use Python regex syntax. The JVM rejects some constructs (``(?P<name>...)``, ``{,3}``)
and interprets others differently (word characters, nested sets), so patterns run in Python on Arrow
batches. Affiliations repeat heavily, so each task searches a distinct string only once, evaluating
only the rules whose longest literal substring appears in it.
"""

import logging
import re
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from gapfolio.errors import InputError
from gapfolio.functions.text import non_blank, non_empty
from gapfolio.operators.relational import (
    first_per_key,
    known,
    join_skewed,
    zero_if_null,
)

log = logging.getLogger(__name__)

# Every task holds all rules in memory, so the count is checked before they are sent to executors.
MAX_ALIAS_RULES = 20_000
_TEXT_CACHE_SIZE = 100_000

# Match patterns without groups, classes, counted repeats or alternation, and the tokens that delimit their literals.
_PLAIN_PATTERN = re.compile(r"(?:\(\?i\))?((?:\\[bBdDsSwW.]|[^\\|()\[\]{}])*)")
_NOT_LITERAL = re.compile(r"\\.|.[*?]|[^A-Za-z0-9 ]")
# Letters that match an ASCII letter case-insensitively but do not lowercase to exactly that letter.
_ASCII_CASE_FOLDS = str.maketrans("İıſ", "iis")


class AliasRule(NamedTuple):
    """A compiled alias rule. A null unit ID or name falls back to that of the authorship's institution."""

    line_no: int
    pattern: re.Pattern
    unit_id: str | None
    unit_name: str | None


def extract_required_literal(pattern: str) -> str:
    """Return a lowercased ASCII substring that every match must contain, or "" if none is guaranteed."""
    plain_match = _PLAIN_PATTERN.fullmatch(pattern)
    return (
        max(_NOT_LITERAL.split(plain_match[1]), key=len).lower() if plain_match else ""
    )


def build_rule_matcher(
    rules: Sequence[AliasRule],
) -> Callable[[str], Iterator[AliasRule]]:
    """Build a function that yields the rules matching a string, in priority order."""
    rules_with_literals = [
        (extract_required_literal(rule.pattern.pattern), rule) for rule in rules
    ]

    def match_rules(text: str) -> Iterator[AliasRule]:
        normalized = text.translate(_ASCII_CASE_FOLDS).lower()
        return (
            rule
            for literal, rule in rules_with_literals
            if literal in normalized and rule.pattern.search(text)
        )

    return match_rules


def _map_distinct_texts(
    function: Callable[[str], Any], text: Column, result_type: pa.DataType
) -> Column:
    """Apply a Python function to a string column once per distinct value, preserving nulls."""

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cached_function = lru_cache(_TEXT_CACHE_SIZE)(function)
        for batch in batches:
            encoded = batch.dictionary_encode()
            results = [
                cached_function(value) for value in encoded.dictionary.to_pylist()
            ]
            yield pa.array(results, result_type).take(encoded.indices)

    return F.arrow_udf(map_batches, from_arrow_type(result_type))(text)


def _rule_priority_order() -> list[Column]:
    return [F.desc("priority"), F.asc("line_no")]


def clean_alias_rules(aliases: DataFrame) -> DataFrame:
    """Trim the rules' string columns, convert blanks to null and default a missing priority to 0."""
    text_columns = [
        non_blank(name).alias(name) for name in ("pattern", "unit_id", "unit_name")
    ]
    return aliases.select(
        "line_no", *text_columns, zero_if_null("priority").alias("priority")
    )


def rank_alias_rules(
    aliases: DataFrame, rules: Sequence[AliasRule] | None = None
) -> DataFrame:
    """Rank all cleaned rules from 1 by priority, then file order, and flag whether each is ``usable``.

    Pass ``rules`` to reuse already compiled rules. Compilation enforces the rule limit, which bounds
    the size of the single-partition ranking window.
    """
    usable_lines = [
        rule.line_no
        for rule in (compile_alias_rules(aliases) if rules is None else rules)
    ]
    return clean_alias_rules(aliases).select(
        "line_no",
        F.row_number().over(Window.orderBy(*_rule_priority_order())).alias("rule_rank"),
        "pattern",
        "unit_id",
        "unit_name",
        "priority",
        F.col("line_no").isin(usable_lines).alias("usable"),
    )


def compile_alias_rules(aliases: DataFrame) -> list[AliasRule]:
    """Compile the rules in priority order. Invalid patterns are logged and skipped without failing the job."""
    ordered = clean_alias_rules(aliases).orderBy(*_rule_priority_order())
    rows = ordered.limit(MAX_ALIAS_RULES + 1).collect()
    if len(rows) > MAX_ALIAS_RULES:
        raise InputError(
            f"There are over {MAX_ALIAS_RULES} alias rules; merge the patterns of a unit with '|'."
        )
    rules = []
    for row in rows:
        if row.pattern is None:
            continue
        try:
            rules.append(
                AliasRule(
                    row.line_no, re.compile(row.pattern), row.unit_id, row.unit_name
                )
            )
        except (re.error, OverflowError, RecursionError, ValueError) as error:
            log.warning(
                "Skipping the invalid alias pattern %r on line %d: %s",
                row.pattern,
                row.line_no,
                error,
            )
    return rules


def match_best_alias(text: Column, rules: Sequence[AliasRule]) -> Column:
    """Return the ``line_no``, ``unit_id`` and ``unit_name`` of the first matching rule, or null."""
    match_rules = build_rule_matcher(rules)

    def find_first_match(value: str) -> tuple | None:
        return next(
            (
                (rule.line_no, rule.unit_id, rule.unit_name)
                for rule in match_rules(value)
            ),
            None,
        )

    result_type = pa.struct(
        [("line_no", pa.int64()), ("unit_id", pa.string()), ("unit_name", pa.string())]
    )
    return _map_distinct_texts(find_first_match, non_empty(text), result_type)


def match_all_aliases(text: Column, rules: Sequence[AliasRule]) -> Column:
    """Return the line numbers of all matching rules in priority order, or null for an empty string."""
    match_rules = build_rule_matcher(rules)

    def find_all_matches(value: str) -> list[int]:
        return [rule.line_no for rule in match_rules(value)]

    return _map_distinct_texts(find_all_matches, non_empty(text), pa.list_(pa.int64()))


def dedupe_overrides(overrides: DataFrame) -> DataFrame:
    """Keep the last override row for each author. Blank values are not filled from earlier rows."""
    cleaned = overrides.select(
        non_blank("author_id").alias("author_id"),
        "line_no",
        non_blank("unit_id").alias("unit_id"),
        non_blank("unit_name").alias("unit_name"),
    )
    return first_per_key(
        cleaned.where(known("author_id")), ["author_id"], [F.desc("line_no")]
    )


def apply_overrides(
    df: DataFrame, overrides: DataFrame, broadcast: bool = False
) -> DataFrame:
    """Add the author's ``override`` as a struct of ``unit_id`` and ``unit_name``, or null if there is none."""
    author_overrides = dedupe_overrides(overrides).select(
        "author_id", F.struct("unit_id", "unit_name").alias("override")
    )
    return join_skewed(
        df,
        F.broadcast(author_overrides) if broadcast else author_overrides,
        ["author_id"],
        "left",
    )
