"""Explicit DDL schemas for every input, so reads avoid an extra pass for schema inference."""

WORK = """
    id STRING,
    title STRING,
    publication_date STRING,
    from_publication_date STRING,
    publication_year INT,
    host_venue STRUCT<published_date: STRING>,
    authorships ARRAY<STRUCT<
        author: STRUCT<id: STRING, display_name: STRING>,
        raw_affiliation_string: STRING,
        institutions: ARRAY<STRUCT<id: STRING, ror: STRING, display_name: STRING>>>>,
    concepts ARRAY<STRUCT<id: STRING, level: INT, display_name: STRING>>,
    cited_by_count BIGINT
"""

WORK_DOCS = f"record_id BIGINT, {WORK}, fetched_at TIMESTAMP"

RESULT_PAGES = """
    page_id BIGINT, author_id STRING, page_cursor STRING, http_status INT, fetched_at TIMESTAMP, body STRING
"""
PAGE_META = "meta STRUCT<next_cursor: STRING>"
PAGE_RESULTS = f"results ARRAY<STRUCT<{WORK}>>"

FACTS = """
    work_id STRING, published_date STRING, year INT, author_id STRING, raw_affiliation STRING,
    unit_id_auto STRING, unit_name_auto STRING, institution_ror STRING,
    concept_id STRING, concept_level INT, concept_name STRING
"""
FACT_COLUMNS = tuple(field.split()[0] for field in FACTS.split(","))
# Required fact columns: without them the models would produce plausible but wrong reports.
MODEL_COLUMNS = tuple(
    sorted({*FACT_COLUMNS} - {"raw_affiliation", "unit_id_auto", "unit_name_auto"})
)
# Informational columns, optional in the input.
DESCRIPTIVE_COLUMNS = ("raw_affiliation", "unit_name_auto")

TIMED_FACTS = f"{FACTS}, harvested_at TIMESTAMP"

FACT_HISTORY = """
    work_id STRING, author_id STRING, institution_ror STRING, year INT, concept_id STRING, concept_level INT,
    valid_from TIMESTAMP, valid_to TIMESTAMP, seen_at ARRAY<TIMESTAMP>
"""

FACT_FILES = "file_id BIGINT, file_name STRING, csv_text STRING"

BASELINE = "concept_id STRING, period INT, global_works BIGINT"

CELLS = "unit_id STRING, concept_id STRING, period INT, works BIGINT, authors_touching BIGINT"
CELL_MEMBERS = "unit_id STRING, concept_id STRING, period INT, kind STRING, member STRING, fact_rows BIGINT"

ROSTER = """
    line_no BIGINT, name STRING, email STRING, level STRING, rg1 STRING, rg2 STRING, rg3 STRING, rg4 STRING,
    category STRING, appointment STRING, author_id STRING, orcid STRING, display_name STRING,
    h_index STRING, i10_index STRING, works_count STRING, total_citations STRING
"""

OVERRIDES = "line_no BIGINT, author_id STRING, unit_id STRING, unit_name STRING"

ALIASES = (
    "line_no BIGINT, pattern STRING, unit_id STRING, unit_name STRING, priority INT"
)

TAXONOMY_NODES = """
    id STRING, label STRING, level INT, parents ARRAY<STRING>, synonyms ARRAY<STRING>,
    include_keywords ARRAY<STRING>, exclude_keywords ARRAY<STRING>
"""

TAXONOMY_SEED = """
    id STRING, label STRING, level INT, parents STRING, synonyms STRING,
    include_keywords STRING, exclude_keywords STRING
"""

PEER_UNITS = "line_no BIGINT, peer_name STRING"
