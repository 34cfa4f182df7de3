"""ML model tests: accuracy on holdout years, absence of data leakage and reproducibility."""

import math
import random
from collections import Counter
from itertools import permutations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gapfolio.learning import archetypes, forecast, placement, recommend, themes
from gapfolio.learning.evaluation import MODEL, SCORES
from gapfolio.learning.text_classifier import TextClassifier
from gapfolio.operators.panel import PAIR_KEYS
from gapfolio.plans import estimates, portfolio
from gapfolio.sources.tables import read_table
from tests import brute_force
from tests.builders import authorship, concept, doc, make_fact, make_df
from tests.comparing import assert_rows


@pytest.fixture(scope="module")
def facts(medium_dir):
    return pd.read_parquet(f"{medium_dir}/work_facts.parquet")


@pytest.fixture(scope="module")
def topics(facts):
    return facts[facts.concept_level.isin([2, 3]) & facts.work_id.notna()]


def scores(spark, output_dir):
    return spark.read.parquet(str(output_dir / SCORES)).first()


def test_predicts_institutions_from_affiliations(spark, medium_dir, facts, tmp_path):
    predictions = estimates.learn_institution_from_affiliation(
        spark, medium_dir, output_dir=str(tmp_path)
    ).toPandas()
    assert sorted(predictions.raw_affiliation) == sorted(
        facts.raw_affiliation.dropna().unique()
    )
    assert predictions.confidence.between(0, 1).all()

    examples = (
        facts[["work_id", "author_id", "raw_affiliation", "institution_ror", "year"]]
        .dropna()
        .drop_duplicates()
    )
    assert set(predictions[predictions.in_training].raw_affiliation) == set(
        examples[examples.year < 2024].raw_affiliation
    )
    holdout = examples[examples.year >= 2024].merge(predictions)
    is_correct = holdout.predicted_ror == holdout.institution_ror
    assert is_correct.mean() >= 0.9 and is_correct[~holdout.in_training].mean() >= 0.6
    assert tuple(scores(spark, tmp_path)) == pytest.approx(
        (is_correct.mean(), is_correct[~holdout.in_training].mean())
    )


def test_training_excludes_holdout_rows_and_saved_model_is_reusable(spark, tmp_path):
    rows = [
        make_fact("w1", "a1", "north", raw_affiliation="Northhill University"),
        make_fact("w2", "a1", "north", raw_affiliation="Northhill University"),
        make_fact("w3", "a1", "south", raw_affiliation="Southbay College"),
        make_fact("w4", "a1", "east", year=2024, raw_affiliation="Qqq"),
        make_fact(None, "a1", None, raw_affiliation="SOUTHBAI"),
    ]
    predictions = placement.train_institution_classifier(
        make_df(spark, "work_facts", rows), 2024, str(tmp_path)
    )
    unseen = predictions.where("NOT in_training").select(
        "raw_affiliation", "predicted_ror", "confidence"
    )
    assert_rows(unseen, [("Qqq", "north", 0.0), ("SOUTHBAI", "south", 1.0)])
    loaded_model = TextClassifier.load(spark, str(tmp_path / MODEL))
    assert_rows(
        loaded_model.predict(make_df(spark, "text STRING", [("southbay",)]), "text"),
        [("southbay", "south", 1.0)],
    )


def test_tokens_shared_by_many_labels_still_affect_predictions(spark, tmp_path):
    examples = [
        (f"lab {'odd' if n % 2 else 'even'} n{n}", f"L{n:02}") for n in range(60)
    ]
    examples += [("lab", "L31"), ("tie", "L10"), ("tie", "L11")]
    model = TextClassifier.train(
        make_df(spark, "text STRING, label STRING", examples),
        "text",
        "label",
        str(tmp_path),
    )
    expected = [
        ("the lab", "L31"),
        ("tie odd", "L11"),
        ("tie even", "L10"),
        ("lab even n7", "L07"),
    ]
    assert_rows(
        model.predict(make_df(spark, "text STRING", expected), "text").drop(
            "confidence"
        ),
        expected,
    )


def test_predicts_fields_from_titles(spark, medium_dir, tmp_path):
    predictions = estimates.learn_field_from_title(
        spark, medium_dir, output_dir=str(tmp_path)
    ).toPandas()
    assert predictions.work_id.is_unique and predictions.predicted_field.notna().all()
    labeled = predictions.dropna()
    accuracy = (labeled.known_field == labeled.predicted_field).mean()
    assert accuracy >= labeled.known_field.value_counts(normalize=True).max() + 0.15
    assert scores(spark, tmp_path).accuracy == pytest.approx(accuracy)


def test_predicted_field_is_null_without_training_data(spark, tmp_path):
    docs = [
        doc(
            1, "w", concepts=[concept("F2", 0), concept("F1", 0), None], title="Undated"
        ),
        doc(2, "x", title=""),
    ]
    assert_rows(
        placement.train_field_classifier(
            make_df(spark, "work_docs", docs), 2024, str(tmp_path)
        ),
        [("w", "F1", None, 0.0)],
    )


def test_forecast_beats_naive_baseline_without_data_leakage(
    spark, medium_dir, tmp_path
):
    forecasts = estimates.forecast_unit_output(
        spark, medium_dir, output_dir=str(tmp_path / "all")
    ).collect()

    def compute_rmse(column):
        return math.sqrt(
            np.mean([(row[column] - row.works_actual) ** 2 for row in forecasts])
        )

    assert min(row.works_forecast for row in forecasts) >= 0
    assert compute_rmse("works_forecast") < compute_rmse("works_previous")
    assert tuple(scores(spark, tmp_path / "all")) == pytest.approx(
        (compute_rmse("works_forecast"), compute_rmse("works_previous"))
    )

    history = read_table(spark, medium_dir, "work_facts").where("year < 2025")
    history_only_forecasts = forecast.forecast_output(
        history.union(history), 2025, str(tmp_path / "past")
    )
    assert sorted(history_only_forecasts.collect()) == sorted(
        (*row[:3], 0, row.works_forecast) for row in forecasts
    )


def test_forecast_falls_back_to_two_year_mean_without_training_data(spark, tmp_path):
    rows = [
        make_fact("w1", "a", year=2024),
        make_fact("w2", "a", year=2025),
        make_fact("w3", "a", "new", year=2025),
    ]
    result = forecast.forecast_output(
        make_df(spark, "work_facts", rows), 2025, str(tmp_path)
    )
    assert_rows(result, [("u1", "CA", 1, 1, 0.5)])


def test_archetype_clusters_are_compact_converged_and_deterministic(
    spark, medium_dir, topics, tmp_path
):
    result = estimates.unit_archetypes(spark, medium_dir, str(tmp_path / "first"))
    counts = (
        topics.groupby(["institution_ror", "concept_id"])
        .work_id.nunique()
        .unstack(fill_value=0)
    )
    portfolios = counts.div(counts.sum(axis=1), axis=0)
    assignments = result.toPandas().set_index("unit_id").loc[portfolios.index]
    centroids = portfolios.groupby(assignments.archetype_id).mean()
    squared_distances = (
        (portfolios.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)

    assert len(centroids) <= 8 and all(
        archetype_id == units.index.min()
        for archetype_id, units in assignments.groupby("archetype_id")
    )
    assert list(assignments.squared_distance) == pytest.approx(
        list(squared_distances.min(axis=1)), abs=1e-12
    )
    assert (
        assignments.squared_distance.sum()
        <= 0.75 * ((portfolios - portfolios.mean()) ** 2).sum().sum()
    )
    stored = pd.read_parquet(tmp_path / "first" / archetypes.MEAN_PORTFOLIOS)
    stored_centroids = stored.pivot(
        index="archetype_id", columns="concept_id", values="mean_share"
    ).fillna(0)
    pd.testing.assert_frame_equal(stored_centroids, centroids, check_like=True)

    facts_df = read_table(spark, medium_dir, "work_facts")
    assert_rows(
        archetypes.cluster_unit_archetypes(
            facts_df.union(facts_df).repartition(5), str(tmp_path / "again")
        ),
        result.collect(),
    )


def test_fewer_portfolios_than_archetypes(spark, tmp_path):
    facts_df = make_df(
        spark,
        "work_facts",
        [
            make_fact("w", "a", "u2"),
            make_fact("w", "a", "u1"),
            make_fact("w", "a", "u3", "CB"),
        ],
    )
    result = archetypes.cluster_unit_archetypes(facts_df, str(tmp_path))
    assert_rows(
        result, [("u1", 1, "u1", 0.0), ("u2", 1, "u1", 0.0), ("u3", 1, "u3", 0.0)]
    )


def test_recommendations_exclude_seen_concepts_and_beat_popularity_baseline(
    spark, medium_dir, topics, tmp_path
):
    seen_by_author = brute_force.group_by_key(
        topics[topics.year < 2024][["author_id", "concept_id"]].to_numpy()
    )
    holdout_pairs = set(
        map(tuple, topics[topics.year >= 2024][["author_id", "concept_id"]].to_numpy())
    )
    author_counts = Counter(
        concept_id for concepts in seen_by_author.values() for concept_id in concepts
    )
    popular = sorted(
        author_counts, key=lambda concept_id: (-author_counts[concept_id], concept_id)
    )
    popular_hits = sum(
        (a, c) in holdout_pairs
        for a in seen_by_author
        for c in [c for c in popular if c not in seen_by_author[a]][:10]
    )

    recommendations = estimates.recommend_concepts(
        spark, medium_dir, output_dir=str(tmp_path)
    ).collect()
    recommendations_by_author = brute_force.group_by_key(
        (row.author_id, row) for row in recommendations
    )
    assert recommendations_by_author.keys() == seen_by_author.keys()
    for author, rows in recommendations_by_author.items():
        ordered = sorted(rows, key=lambda row: (-row.score, row.concept_id))
        assert [row.suggestion_rank for row in ordered] == list(range(1, 11))
        assert (
            len(
                {row.concept_id for row in rows}
                & (author_counts.keys() - seen_by_author[author])
            )
            == 10
        )
    assert all(
        row.taken_up == ((row.author_id, row.concept_id) in holdout_pairs)
        for row in recommendations
    )
    assert sum(row.taken_up for row in recommendations) > popular_hits
    assert scores(spark, tmp_path).popular_hit_rate == pytest.approx(
        popular_hits / len(recommendations)
    )


def test_recommendations_stop_when_unseen_concepts_are_exhausted(spark, tmp_path):
    rows = [
        make_fact("w1", "all"),
        make_fact("w2", "all", concept="CB"),
        make_fact("w3", "one"),
        make_fact("w4", "one", None, "CB", 2024),
    ]
    result = recommend.recommend_concepts(
        make_df(spark, "work_facts", rows), 2024, str(tmp_path)
    )
    assert_rows(result.drop("score"), [("one", 1, "CB", True)])


def test_staff_candidates_are_unit_authors_in_related_concepts(spark):
    rows = [
        *[
            make_fact("both", "inside", concept=concept_id)
            for concept_id in ("gap", "related")
        ],
        *[
            make_fact(work, "busy", concept="related")
            for work in ("w1", "w2", "w2", None)
        ],
        make_fact("w3", "casual", concept="related"),
        make_fact("w4", "outsider", "u2", "related"),
        make_fact("w5", "former", concept="related", year=2015),
        make_fact("w6", "unplaced", None, "related"),
        make_fact("w7", "distant", concept="other"),
    ]
    gaps = make_df(
        spark,
        "unit_id STRING, concept_id STRING, gap_score DOUBLE",
        [("u1", "gap", 0.5), ("u2", "gap", 0.0)],
    )
    result = recommend.gap_staff_candidates(
        make_df(spark, "work_facts", rows), gaps, (2022, 2025)
    )
    assert_rows(
        result,
        [("u1", "gap", "busy", 1, 0.2, 0.5), ("u1", "gap", "casual", 2, 0.1, 0.5)],
    )


def test_staff_candidates_match_brute_force_ranking(spark, medium_dir, topics):
    concepts_by_work = brute_force.group_by_key(
        topics[["work_id", "concept_id"]].to_numpy()
    )
    concept_counts = Counter(
        concept_id
        for concept_ids in concepts_by_work.values()
        for concept_id in concept_ids
    )
    pair_weights = Counter()
    for concept_ids in concepts_by_work.values():
        for pair in permutations(concept_ids, 2):
            pair_weights[pair] += 1 / (len(concept_ids) - 1)
    recent = topics[topics.year.between(2022, 2025)]
    work_counts = recent.groupby(
        ["institution_ror", "author_id", "concept_id"]
    ).work_id.nunique()
    staff_by_unit = brute_force.group_by_key(
        (unit, (author, concept_id, count))
        for (unit, author, concept_id), count in work_counts.items()
    )

    expected = []
    for unit, gap in (
        portfolio.gaps_portfolio(spark, medium_dir)
        .where("gap_score > 1e-9")
        .select(*PAIR_KEYS)
        .collect()
    ):
        author_scores = Counter()
        for author, concept_id, count in staff_by_unit.get(unit, ()):
            author_scores[author] += count * math.ceil(
                round(pair_weights[concept_id, gap], 6)
                / (concept_counts[concept_id] + 3)
                * 10**8
            )
        active_in_gap = {
            author
            for author, concept_id, _ in staff_by_unit.get(unit, ())
            if concept_id == gap
        }
        ranking = sorted(
            (-score, author)
            for author, score in author_scores.items()
            if score and author not in active_in_gap
        )
        expected += [
            (unit, gap, author, rank) for rank, (_, author) in enumerate(ranking[:3], 1)
        ]
    assert_rows(
        estimates.gap_staff_candidates(spark, medium_dir).drop(
            "closeness", "gap_score"
        ),
        expected,
    )


def test_recovers_synthetic_themes_and_flags_theme_missing_from_taxonomy(
    spark, tmp_path
):
    rng = random.Random(1)
    vocabulary_by_unit = {
        "optics": ["lasers", "laser", "prism", "mirror"],
        "soil": ["loam", "humus", "worms", "clay"],
    }
    docs = [
        doc(
            n,
            f"w{n}",
            [authorship("a", None, (unit, None, None))],
            title="A study of " + " and ".join(words),
        )
        for n, unit in enumerate(["optics", "soil"] * 20)
        for words in [rng.sample(vocabulary_by_unit[unit], 3)]
    ]
    docs += [doc(100, "untitled", None), doc(101, None, title="loam clay")]
    docs += [
        doc(102, title, [authorship("a", None, ("odd",))], title=title)
        for title in ("Of", "Erratum")
    ]
    nodes = make_df(
        spark, "taxonomy_nodes", [{"id": "T", "include_keywords": ["laser*"]}]
    )
    result = themes.discover_themes(
        make_df(spark, "work_docs", docs), nodes, str(tmp_path)
    )
    top_terms = F.sort_array(F.slice(F.split("new_terms", r"\|"), 1, 4))
    assert_rows(
        result.select(
            "unit_id",
            "works",
            "share",
            "untagged_share",
            top_terms,
            F.col("theme").isNull(),
        ),
        [
            ("optics", 20, 1.0, 0.0, None, False),
            ("soil", 20, 1.0, 1.0, ["clay*", "humu*", "loam*", "worm*"], False),
            ("odd", 2, 1.0, 1.0, None, True),
        ],
    )


def test_themes_account_for_every_titled_work(spark, small_dir, tmp_path):
    records = pd.read_parquet(f"{small_dir}/work_docs.parquet").dropna(subset="id")
    latest = records.sort_values(["fetched_at", "record_id"]).drop_duplicates(
        "id", keep="last"
    )
    titled = (
        latest[latest.title.fillna("") != ""]
        .explode("authorships")
        .dropna(subset="authorships")
    )
    affiliations = (
        titled.assign(place=titled.authorships.str["institutions"])
        .explode("place")
        .dropna(subset="place")
    )
    unit_work_pairs = {
        (institution["ror"] or institution["id"], work)
        for institution, work in zip(affiliations.place, affiliations.id)
    }
    result = estimates.discover_research_themes(
        spark, small_dir, output_dir=str(tmp_path)
    )
    assert_rows(
        result.groupBy("unit_id").sum("works"),
        Counter(unit for unit, _ in unit_work_pairs if unit).items(),
    )
