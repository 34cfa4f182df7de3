"""Test the physical plan properties that queries need to scale to large, skewed data."""

import re

import pytest
from pyspark.sql import functions as F

from gapfolio.operators.output import build_output_rollup
from gapfolio.operators.relational import with_total
from gapfolio.operators.rules import apply_overrides
from gapfolio.plans.catalog import named_queries
from tests.builders import make_df

QUERIES = named_queries()


@pytest.mark.parametrize(
    "name", ["critical_mass", "calendar_growth", "distinct_headcount"]
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, small_dir, name, capsys
):
    QUERIES[name](spark, small_dir).explain("formatted")
    plan = capsys.readouterr().out
    (pushed_filters,), (read_schema,) = re.findall(
        r"PushedFilters: .*", plan
    ), re.findall(r"ReadSchema: .*", plan)
    assert (
        "In(concept_level, [2,3])" in pushed_filters
        and "IsNotNull(institution_ror)" in pushed_filters
    )
    assert "raw_affiliation" not in read_schema and "published_date" not in read_schema


def test_rolling_headcount_rank_and_growth_share_one_shuffle(spark, small_dir, capsys):
    QUERIES["unit_scorecard"](spark, small_dir).explain()
    plan = capsys.readouterr().out
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\(unit_id#\d+, concept_id#\d+, \d+\)", plan
            )
        )
        == 1
    )
    assert "Python" not in plan and "SinglePartition" not in plan


def test_harvest_prunes_unused_document_fields(spark, small_dir, capsys):
    QUERIES["work_concept_rows"](spark, small_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert len(re.findall(r"\(\d+\) ArrowEvalPython", plan)) == 1
    assert "title" not in plan and "BatchEvalPython" not in plan


@pytest.mark.parametrize(
    "name", ["concept_experts", "top_gaps_per_unit", "author_citation_metrics"]
)
def test_top_n_limit_is_applied_before_shuffle(spark, small_dir, name, capsys):
    QUERIES[name](spark, small_dir).explain()
    assert re.search(r"WindowGroupLimit .*, Partial", capsys.readouterr().out)


@pytest.mark.parametrize("join", ["total", "override"])
def test_skew_join_splits_hot_key_when_broadcast_is_unavailable(spark, join, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    ids = session.range(0, 60_000, 1, 8)
    skewed_df = ids.selectExpr(
        "if(id % 5 > 0, 'hot', string(id)) AS author_id", "md5(string(id))"
    )
    if join == "total":
        joined = with_total(skewed_df, ["author_id"], F.lit(1), "rows")
    else:
        joined = apply_overrides(
            skewed_df,
            make_df(session, "author_overrides", [(1, "hot", "u"), (2, "5", "v")]),
        )
    assert len(joined.collect()) == 60_000
    joined.explain()
    assert "skew=true" in capsys.readouterr().out


def test_rollup_avoids_skew_from_concept_shared_by_all_units(spark, capsys):
    id_columns = ("institution_ror", "unit_id_auto", "work_id", "author_id")
    facts = spark.range(5000).selectExpr(
        *[f"string(id) AS {name}" for name in id_columns], "2020 year", "'C' concept_id"
    )
    rollup = build_output_rollup(facts)
    rollup.explain()
    assert all(
        "institution_ror" in keys
        for keys in re.findall(r"hashpartitioning\((.*?)\)", capsys.readouterr().out)
    )
    assert rollup.filter("grain = 'total'").first()[-3:] == (5000, 5000, 1)
