"""Column expressions for the nested fields of a work document: authorships, institutions and concepts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gapfolio.functions.text import first_non_empty, non_empty, strip, title_case


def find_authorship(authorships: Column, author_id: Column) -> Column:
    """Return the first authorship that exactly matches ``author_id``, or null if there is none."""
    return F.get(
        authorships,
        (F.array_position(authorships["author"]["id"], author_id) - 1).cast("int"),
    )


def deduplicate_authorships(authorships: Column) -> Column:
    """Deduplicate authorships by author ID, keeping the first occurrence.

    Duplicates are detected by sorting because a work can have thousands of authors.
    """

    def keep_first_per_author(entries: Column) -> Column:
        first_entries = F.filter(
            entries,
            lambda entry, i: (i == 0)
            | ~entry["id"].eqNullSafe(F.get(entries, i - 1)["id"]),
        )
        return F.transform(
            first_entries, lambda entry: F.get(authorships, entry["place"])
        )

    author_ids = authorships["author"]["id"]
    sorted_entries = F.sort_array(
        F.transform(
            author_ids,
            lambda id_, index: F.struct(id_.alias("id"), index.alias("place")),
        )
    )
    deduplicated = F.transform(F.array(sorted_entries), keep_first_per_author)[0]
    return F.when(
        F.size(F.array_distinct(author_ids)) < F.size(author_ids), deduplicated
    ).otherwise(authorships)


def institution_id(institution: Column) -> Column:
    """Return an institution's ROR ID, falling back to its catalogue ID."""
    return first_non_empty(institution["ror"], institution["id"])


def institution_ids(authorships: Column) -> Column:
    """Return the distinct institution IDs across a work's authorships."""
    institutions = F.flatten(F.array_compact(authorships["institutions"]))
    return F.array_distinct(F.array_compact(F.transform(institutions, institution_id)))


def most_specific_institution(institutions: Column) -> Column:
    """Return the ``id`` and ``name`` of the institution with the longest name, taking the first on ties.

    Name length is a proxy for specificity: a department's name tends to be longer than its university's.
    """

    def name_length(institution: Column) -> Column:
        return F.when(institution.isNull(), -1).otherwise(
            F.coalesce(F.length(institution["display_name"]), F.lit(0))
        )

    return F.aggregate(
        institutions,
        F.get(institutions, 0),
        lambda best, candidate: F.when(
            name_length(candidate) > name_length(best), candidate
        ).otherwise(best),
        lambda best: F.struct(
            institution_id(best).alias("id"),
            first_non_empty(best["display_name"], institution_id(best)).alias("name"),
        ),
    )


def affiliation_text(raw_affiliation: Column, institution_name: Column) -> Column:
    """Concatenate the raw affiliation and institution name for alias rule matching."""
    return strip(F.concat_ws(" ", raw_affiliation, institution_name))


def author_fallback_unit(author_id: Column | str) -> Column:
    """Build the ``unit_id`` and ``unit_name`` of the single-author fallback unit for an unassigned author."""
    return F.struct(
        F.concat(F.lit("author:"), author_id).alias("unit_id"),
        F.concat(F.lit("Author "), author_id).alias("unit_name"),
    )


def is_author_fallback_unit(unit_id: Column) -> Column:
    """Check whether the unit ID was generated by ``author_fallback_unit``."""
    return unit_id.startswith("author:")


def is_usable_concept(concept: Column) -> Column:
    """Check whether a concept has both an ID and a level. The result is never null."""
    return non_empty(concept["id"]).isNotNull() & concept["level"].isNotNull()


def top_level_field(concepts: Column) -> Column:
    """Return a work's top-level research field: the smallest ID among its level-0 concepts."""
    return F.array_min(
        F.filter(
            concepts, lambda concept: (concept["level"] == 0) & (concept["id"] != "")
        )["id"]
    )


def humanize_concept_id(concept_id: Column) -> Column:
    """A readable name from an ID's last path segment: "x/3d_foo-BAR" gives "3D Foo-Bar"."""
    return title_case(
        F.translate(F.substring_index(non_empty(concept_id), "/", -1), "_", " ")
    )
