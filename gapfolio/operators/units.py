"""Assign authorships to organisational units."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapfolio.functions.documents import (
    affiliation_text,
    author_fallback_unit,
    most_specific_institution,
)
from gapfolio.functions.text import strip
from gapfolio.operators.relational import (
    BROADCAST_ROWS,
    broadcast_if_small,
    max_text_per_key,
)
from gapfolio.operators.rules import (
    AliasRule,
    apply_overrides,
    match_best_alias,
    compile_alias_rules,
)
from gapfolio.sources.storage import materialize

UNIT_FIELDS = ("unit_id", "unit_name")


def with_affiliation(authorships: DataFrame) -> DataFrame:
    """Add ``raw_affiliation``, the ``candidate`` institution and ``search_text`` from the ``authorship`` struct."""
    affiliation_cols = {
        "raw_affiliation": F.col("authorship.raw_affiliation_string"),
        "candidate": most_specific_institution(F.col("authorship.institutions")),
    }
    search_text = affiliation_text(F.col("raw_affiliation"), F.col("candidate.name"))
    return authorships.withColumns(affiliation_cols).withColumn(
        "search_text", search_text
    )


def match_alias_rules(authorships: DataFrame, rules: Sequence[AliasRule]) -> DataFrame:
    """Apply ``with_affiliation`` and add the alias rule that best matches the search text as ``rule``."""
    return with_affiliation(authorships).withColumn(
        "rule", match_best_alias(F.col("search_text"), rules)
    )


def resolve_unit(authorships: DataFrame, rules: Sequence[AliasRule]) -> DataFrame:
    """Assign a unit to each row from its ``author_id``, ``override`` and nullable ``authorship``.

    The order of precedence is author override, best alias rule, candidate institution, then a
    per-author fallback unit; ``resolved_by`` records which one applied. ``institution_ror`` is the
    candidate's ID, or null when overridden, so an override excludes the author from
    institution-level reports.
    """
    has_override = F.col("override").isNotNull()
    has_alias = F.col("rule.line_no").isNotNull()
    has_institution = F.col("candidate.id").isNotNull()
    fallback_unit = author_fallback_unit("author_id")

    resolved_cols = {
        "resolved_by": (
            F.when(has_override, "override")
            .when(has_alias, "alias")
            .when(has_institution, "institution")
            .otherwise("author")
        ),
        "institution_ror": F.when(~has_override, F.col("candidate.id")),
    }
    for field, candidate_value in zip(
        UNIT_FIELDS, (F.col("candidate.id"), F.col("candidate.name"))
    ):
        resolved_value = (
            F.when(has_override, F.col("override")[field])
            .when(has_alias, F.coalesce(F.col("rule")[field], candidate_value))
            .when(has_institution, candidate_value)
        )
        resolved_cols[f"{field}_auto"] = F.coalesce(
            resolved_value, fallback_unit[field]
        )
    matched = match_alias_rules(authorships, rules)
    return matched.withColumns(resolved_cols).drop(
        "authorship", "override", "candidate", "search_text", "rule"
    )


def reassign_units(
    facts: DataFrame, aliases: DataFrame, overrides: DataFrame
) -> DataFrame:
    """Apply the current rules to stored facts, keeping every row and recording its old unit in ``previous_unit_id``.

    Rows that match no rule keep their unit. ``institution_ror`` is left as harvested, so that an
    override can be reverted later. If a rule gives no name for the new unit, the name is looked up
    from other rows, falling back to the unit ID as in a harvest.
    """
    rule = match_best_alias(strip("raw_affiliation"), compile_alias_rules(aliases))
    # Both joins use row counts to decide on broadcasting; planner estimates would shuffle all facts for a small lookup.
    with_overrides = apply_overrides(
        facts, overrides, broadcast=overrides.count() <= BROADCAST_ROWS
    )
    with_rules = with_overrides.withColumns(
        {"rule": rule, "previous_unit_id": F.col("unit_id_auto")}
    )

    has_override = F.col("override").isNotNull()
    fallback_unit = author_fallback_unit("author_id")
    unit_id = (
        F.when(has_override, F.coalesce("override.unit_id", fallback_unit["unit_id"]))
        .when(
            F.col("rule.line_no").isNotNull(),
            F.coalesce("rule.unit_id", "institution_ror", fallback_unit["unit_id"]),
        )
        .otherwise(F.col("unit_id_auto"))
    )
    unit_name = F.coalesce(
        F.when(has_override, F.col("override.unit_name")).otherwise(
            F.col("rule.unit_name")
        ),
        F.when(
            F.col("unit_id_auto") == F.col("previous_unit_id"), F.col("unit_name_auto")
        ),
        F.when(
            F.col("unit_id_auto") == fallback_unit["unit_id"],
            fallback_unit["unit_name"],
        ),
        "known_name",
        "unit_id_auto",
    )
    named_facts = facts.filter(F.col("unit_name_auto") != F.col("unit_id_auto"))
    name_lookup = materialize(
        max_text_per_key(named_facts, ["unit_id_auto"], "unit_name_auto", "known_name")
    )
    with_new_ids = with_rules.withColumn("unit_id_auto", unit_id).join(
        broadcast_if_small(name_lookup), "unit_id_auto", "left"
    )
    reassigned = with_new_ids.withColumn("unit_name_auto", unit_name)
    return reassigned.select(
        *facts.drop("previous_unit_id").columns, "previous_unit_id"
    )


def unit_moves(reassigned: DataFrame) -> DataFrame:
    """Count the rows and works that ``reassign_units`` moved, per author, old unit and new unit."""
    assignments = reassigned.withColumnsRenamed(
        {"previous_unit_id": "old_unit_id", "unit_id_auto": "new_unit_id"}
    )
    return (
        assignments.filter(F.col("old_unit_id") != F.col("new_unit_id"))
        .groupBy("author_id", "old_unit_id", "new_unit_id")
        .agg(
            F.count("*").alias("fact_rows"), F.count_distinct("work_id").alias("works")
        )
    )
