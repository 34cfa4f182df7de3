"""Parse stored catalogue API responses: validate pages, extract results and find where to resume pagination."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapfolio.functions.text import is_json_object, non_empty
from gapfolio.operators.relational import first_per_key, known, zero_if_null
from gapfolio.operators.roster import distinct_author_ids
from gapfolio.sources import schemas

FIRST_CURSOR = "*"
STATUS_OK = 200
# Throttling and server errors: the same request may succeed later.
RETRYABLE_STATUSES = (429, 500, 502, 503, 504)
OUTCOMES = ("good", "broken", "retryable", "refused")


def classify_page_outcome() -> Column:
    """Classify a response as ``good``, ``broken`` (HTTP 200 without a JSON object), ``retryable`` or ``refused``."""
    status = F.col("http_status")
    return (
        F.when(
            status == STATUS_OK,
            F.when(is_json_object("body"), "good").otherwise("broken"),
        )
        .when(status.isin(*RETRYABLE_STATUSES), "retryable")
        .otherwise("refused")
    )


def broken_pages(pages: DataFrame) -> DataFrame:
    """Return HTTP 200 pages whose body is truncated or is not a JSON object."""
    return pages.filter((F.col("http_status") == STATUS_OK) & ~is_json_object("body"))


def accepted_pages(pages: DataFrame) -> DataFrame:
    """Return the latest valid page for each author and cursor."""
    valid_pages = pages.filter(
        (F.col("http_status") == STATUS_OK) & is_json_object("body")
    )
    return first_per_key(
        valid_pages,
        ["author_id", "page_cursor"],
        [F.desc("fetched_at"), F.desc("page_id")],
    )


def unpack_result_pages(pages: DataFrame) -> DataFrame:
    """Explode accepted pages into one nested work document per result, with its page ID, index and author ID."""
    results = F.from_json("body", schemas.PAGE_RESULTS)["results"]
    exploded = accepted_pages(pages).select(
        "*", F.posexplode(results).alias("result_index", "work")
    )
    return exploded.filter(known("work")).select(
        "page_id", "result_index", "author_id", "work.*", "fetched_at"
    )


def build_resume_plan(pages: DataFrame, roster: DataFrame) -> DataFrame:
    """Return each roster author's fetch ``state`` and the ``resume_cursor`` to continue from.

    The required pages are the first page and every page referenced by an accepted one. The state is
    ``unstarted`` if no request was made and ``complete`` if no page is missing; otherwise it is ``failed``
    if the missing page was requested, and ``interrupted`` if not. Response bodies are never shuffled.
    """
    next_cursor = non_empty(
        F.from_json("body", schemas.PAGE_META)["meta"]["next_cursor"]
    ).alias("next_cursor")
    valid_page = F.when(
        classify_page_outcome() == "good",
        F.struct("fetched_at", "page_id", next_cursor),
    )
    requested_pages = (
        pages.select("author_id", "page_cursor", valid_page.alias("page"))
        .groupBy("author_id", "page_cursor")
        .agg(F.count("*").alias("requests"), F.max("page").alias("page"))
    )

    def build_cursor_entry(
        cursor_column: str, requests: Column, is_accepted: Column, is_needed: Column
    ) -> Column:
        fields = {
            "cursor": F.col(cursor_column),
            "requests": requests,
            "accepted": is_accepted,
            "needed": is_needed,
        }
        return F.struct(*[value.alias(name) for name, value in fields.items()])

    cursor_entries = F.array(
        build_cursor_entry(
            "page_cursor",
            F.col("requests"),
            known("page"),
            F.col("page_cursor") == FIRST_CURSOR,
        ),
        build_cursor_entry(
            "page.next_cursor", F.lit(0).cast("long"), F.lit(False), F.lit(True)
        ),
    )
    cursor_stats = (
        requested_pages.select("author_id", F.inline(cursor_entries))
        .unionByName(
            distinct_author_ids(roster).withColumns(
                {"cursor": F.lit(FIRST_CURSOR), "needed": F.lit(True)}
            ),
            allowMissingColumns=True,
        )
        .filter(known("cursor"))
        .groupBy("author_id", "cursor")
        .agg(
            zero_if_null(F.sum("requests")).alias("requests"),
            F.count_if("accepted").alias("accepted_pages"),
            F.bool_or("needed").alias("needed"),
        )
    )
    is_missing = F.col("needed") & (F.col("accepted_pages") == 0)
    author_stats = cursor_stats.groupBy("author_id").agg(
        F.min(F.when(is_missing, F.struct("cursor", "requests"))).alias("missing"),
        F.sum("requests").alias("requests"),
        F.sum("accepted_pages").alias("accepted_pages"),
    )
    state = (
        F.when(F.col("requests") == 0, "unstarted")
        .when(F.col("missing").isNull(), "complete")
        .when(F.col("missing.requests") > 0, "failed")
        .otherwise("interrupted")
    )
    return author_stats.join(
        distinct_author_ids(roster), "author_id", "left_semi"
    ).select(
        "author_id",
        state.alias("state"),
        F.col("missing.cursor").alias("resume_cursor"),
        "requests",
        "accepted_pages",
    )
