"""Attribute the change between a published gap score and its current value.

Late-arriving and corrected works can change even a closed year. A score depends on three metrics of one cell: its
works, the unit's other works that year, and the concept's baseline share, which depends on where all units are
active. These are updated one at a time, followed by the year. The four contributions sum to the total change.
"""

from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapfolio.errors import InputError
from gapfolio.functions.measures import gap_score, location_quotient, share
from gapfolio.operators.history import is_valid_at
from gapfolio.operators.metrics import join_momentum, latest_per_key
from gapfolio.operators.panel import (
    CELL_KEYS,
    PAIR_KEYS,
    baseline_shares,
    join_unit_totals,
    filter_topic_rows,
)
from gapfolio.operators.relational import repartition_by_row_count, known
from gapfolio.settings import DEFAULTS, Settings
from gapfolio.sources.storage import materialize

CAUSES = ("by_own_works", "by_other_works", "by_baseline_share", "by_latest_year")


def compare_work_membership(
    history: DataFrame, published_at: datetime, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag whether each work belonged to a cell at publication (``counted``) and whether it does now (``counts``).

    A work belongs to a cell as long as at least one of its authors links it to that cell.
    """
    if settings.unit_column not in history.columns:
        raise InputError(f"The history does not record {settings.unit_column}.")
    validity_flags = {
        "counted": is_valid_at(published_at),
        "counts": ~known("valid_to"),
    }
    rows = (
        filter_topic_rows(history, settings, having=CELL_KEYS)
        .withColumns(validity_flags)
        .select(*CELL_KEYS, "work_id", *validity_flags)
    )
    works = repartition_by_row_count(rows, rows.count(), *CELL_KEYS).groupBy(
        *CELL_KEYS, "work_id"
    )
    return works.agg(*[F.bool_or(name).alias(name) for name in validity_flags]).filter(
        "counted OR counts"
    )


def moved_works(membership: DataFrame) -> DataFrame:
    """Return the works ``added`` to or ``dropped`` from each cell, as an audit trail for the restatement."""
    change = F.when(F.col("counts"), "added").otherwise("dropped").alias("change")
    return membership.filter("counted <> counts").select(*CELL_KEYS, "work_id", change)


def restated_gaps(
    membership: DataFrame, baseline: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return ``gap_then`` and ``gap_now`` per unit and concept, with the difference broken down by ``CAUSES``.

    ``works_then``, ``works_added`` and ``works_dropped`` refer to the published year, ``period_then``. A pair found
    in only one report has nulls for the other report and for the contributions. Both use the same ``baseline``.
    """
    was_member = F.col("counted")
    is_member = F.col("counts")
    conditions = {
        "then": was_member,
        "now": is_member,
        "added": is_member & ~was_member,
        "dropped": was_member & ~is_member,
    }
    cells = materialize(
        membership.groupBy(*CELL_KEYS).agg(
            *[F.count_if(c).alias(f"works_{n}") for n, c in conditions.items()]
        )
    )
    previous, current = (
        _aggregate_snapshot_metrics(cells, snapshot, baseline, settings)
        for snapshot in ("then", "now")
    )

    published = latest_per_key(previous, PAIR_KEYS).join(
        current.select(*CELL_KEYS, "others_now", "share_now"), list(CELL_KEYS), "left"
    )
    lq_latest = _location_quotient_from_counts(
        "works_now", "others_now", "share_now"
    ).alias("lq_latest")
    latest = latest_per_key(current, PAIR_KEYS).select(
        *PAIR_KEYS, F.col("period").alias("period_now"), lq_latest
    )
    pairs = published.withColumnRenamed("period", "period_then").join(
        latest, list(PAIR_KEYS), "full"
    )

    lq_steps = [
        _location_quotient_from_counts("works_then", "others_then", "share_then"),
        _location_quotient_from_counts("works_now", "others_then", "share_then"),
        _location_quotient_from_counts("works_now", "others_now", "share_then"),
        _location_quotient_from_counts("works_now", "others_now", "share_now"),
        F.col("lq_latest"),
    ]
    with_lq_steps = join_momentum(pairs, baseline, settings).withColumns(
        {f"lq_{i}": lq for i, lq in enumerate(lq_steps)}
    )
    gaps = [gap_score("global_growth", f"lq_{i}") for i in range(len(lq_steps))]
    in_both = known("period_then", "period_now")
    contributions = [
        F.when(in_both, after - before).alias(cause)
        for cause, (before, after) in zip(CAUSES, pairwise(gaps))
    ]
    snapshot_gaps = [
        F.when(known(f"period_{snapshot}"), gaps[i]).alias(f"gap_{snapshot}")
        for snapshot, i in (("then", 0), ("now", -1))
    ]
    count_columns = ("works_then", "works_added", "works_dropped")
    return with_lq_steps.select(
        *PAIR_KEYS,
        "period_then",
        "period_now",
        *count_columns,
        *snapshot_gaps,
        *contributions,
    )


def _aggregate_snapshot_metrics(
    cells: DataFrame, snapshot: str, baseline: DataFrame, settings: Settings
) -> DataFrame:
    """Return a snapshot's non-empty cells with the unit's other works that year and the baseline share."""
    non_empty_cells = cells.withColumn("works", F.col(f"works_{snapshot}")).filter(
        F.col("works") > 0
    )
    shares = join_unit_totals(non_empty_cells).join(
        baseline_shares(non_empty_cells, baseline, settings), ["concept_id", "period"]
    )
    other_works = (F.col("works_all") - F.col("works")).alias(f"others_{snapshot}")
    return shares.select(
        *cells.columns, other_works, F.col("share_global").alias(f"share_{snapshot}")
    )


def _location_quotient_from_counts(
    works: str, other_works: str, share_global: str
) -> Column:
    return location_quotient(
        share(F.col(works), F.col(works) + F.col(other_works)), F.col(share_global)
    )
