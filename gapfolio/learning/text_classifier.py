"""A text classifier that stores its model as a table, so it scales to one label per institution.

MLlib's classifiers keep a dense label-by-feature matrix in one process. Here each feature votes for
every label it occurred with, weighted by how specific it is to that label. Words common to all labels
have tiny votes, and prediction finds the exact top label without scanning all of them.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gapfolio.functions.text import words
from gapfolio.operators.relational import (
    join_by_key_frequency,
    join_skewed,
    spread,
    with_total,
)
from gapfolio.sources import files
from gapfolio.sources.storage import materialize, release_scratch_tables

VOTES_SCHEMA = "feature STRING, label STRING, vote BIGINT"

# Votes are integers, so their sums do not depend on summation order.
_VOTE_SCALE = 1_000_000
_CHAR_NGRAM_SIZE = 5
# Maximum fraction of the top score that a text's weak votes may sum to. Any value below 1 gives the same result.
_WEAK_VOTE_SHARE = 0.25


def _extract_features(text_col: str) -> Column:
    """Extract words, their character 5-grams (robust to typos and suffixes) and the full normalized text."""

    def word_features(word: Column) -> Column:
        padded = F.concat(F.lit("<"), word, F.lit(">"))
        return F.array_append(
            F.regexp_extract_all(padded, F.lit(f"(?=(.{{{_CHAR_NGRAM_SIZE}}}))"), 1),
            padded,
        )

    def text_features(tokens: Column) -> Column:
        return F.array_append(
            F.flatten(F.transform(tokens, word_features)), F.array_join(tokens, " ")
        )

    return F.array_distinct(F.transform(F.array(words(text_col)), text_features)[0])


@dataclass(frozen=True)
class TextClassifier:
    """Classifier backed by feature-to-label ``votes``. The row with a null feature holds the most frequent label."""

    votes: DataFrame

    @classmethod
    def train(
        cls, examples: DataFrame, text_col: str, label_col: str, model_dir: str
    ) -> "TextClassifier":
        """Train on labeled texts and save the model to ``model_dir``."""
        example_counts = materialize(
            examples.groupBy(text_col, F.col(label_col).alias("label")).agg(
                F.count("*").alias("examples")
            )
        )
        examples_sum = F.sum("examples").alias("examples")
        features = spread(example_counts, text_col).select(
            F.explode(_extract_features(text_col)).alias("feature"), "label", "examples"
        )
        feature_label_counts = materialize(
            features.groupBy("feature", "label").agg(examples_sum)
        )
        feature_label_counts = with_total(
            feature_label_counts, ["feature"], "examples", "total"
        )
        # Smooth the denominator to avoid overconfidence in features seen only once.
        purity = F.col("examples") / (F.col("total") + 1)
        vote = F.ceil(purity**2 * _VOTE_SCALE).alias("vote")
        votes = feature_label_counts.select("feature", "label", vote)
        fallback_label = (
            example_counts.groupBy("label")
            .agg(examples_sum)
            .orderBy(F.desc("examples"), "label")
            .limit(1)
        )
        return cls(
            files.store(
                votes.unionByName(
                    fallback_label.select("label"), allowMissingColumns=True
                ),
                model_dir,
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "TextClassifier":
        """Load a model saved by ``train``."""
        return cls(files.read_dataset(spark, model_dir, VOTES_SCHEMA))

    def commonest_label(self) -> Column:
        """Return the most frequent training label, or null if the training set was empty."""
        return self.votes.filter(F.col("feature").isNull()).select("label").scalar()

    def predict(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add the ``predicted`` label and its ``confidence``, that label's share of all votes.

        Texts with no known features fall back to the most frequent label with a confidence of 0.
        """
        distinct_texts = spread(df.select(text_col).distinct(), text_col)
        texts = materialize(
            distinct_texts.select(
                F.xxhash64(text_col).alias("text_key"),
                _extract_features(text_col).alias("features"),
            )
        )
        feature_counts = (
            _explode_features(texts).groupBy("feature").agg(F.count("*").alias("uses"))
        )
        votes = materialize(
            join_skewed(self.votes, feature_counts.hint("merge"), ["feature"])
        )
        texts_with_bounds = _with_score_bounds(texts, votes)
        candidates = _find_candidate_labels(texts_with_bounds, votes)
        predictions = materialize(
            _join_on_features(candidates, votes, "label")
            .groupBy("text_key", "all_votes", "label")
            .agg(F.sum("vote").alias("votes"))
            .groupBy("text_key", "all_votes")
            .agg(
                F.min(F.struct(-F.col("votes"), "label"))["label"].alias("predicted"),
                (F.max("votes") / F.col("all_votes")).alias("confidence"),
            )
            .drop("all_votes")
        )
        release_scratch_tables(texts, votes, texts_with_bounds, candidates)
        return join_skewed(
            df.withColumn("text_key", F.xxhash64(text_col)),
            predictions,
            ["text_key"],
            "left",
        ).select(
            *df.columns,
            F.coalesce("predicted", self.commonest_label()).alias("predicted"),
            F.coalesce("confidence", F.lit(0.0)).alias("confidence"),
        )


def _explode_features(texts: DataFrame) -> DataFrame:
    return texts.withColumn("feature", F.explode("features")).drop("features")


def _join_on_features(
    texts: DataFrame, lookup_df: DataFrame, *extra_keys: str
) -> DataFrame:
    """Explode each text's features and join the materialized ``lookup_df`` on ``feature`` and ``extra_keys``."""
    return join_by_key_frequency(
        _explode_features(texts), lookup_df, "feature", *extra_keys
    )


def _with_score_bounds(texts: DataFrame, votes: DataFrame) -> DataFrame:
    """Return texts with ``known`` features, adding a top-score lower bound (``reached``) and strong-vote threshold (``floor``).

    The bound is computed from each feature's top label. The threshold is low enough that weak votes alone sum to well
    below the bound, and is rounded down to a power of four to keep the number of distinct thresholds small.
    """
    top_vote = F.max(F.struct("vote", "label")).alias("best")
    feature_stats = materialize(
        votes.groupBy("feature", "uses").agg(top_vote, F.sum("vote").alias("votes"))
    )
    lower_bounds = (
        _join_on_features(texts, feature_stats)
        .groupBy("text_key", "best.label")
        .agg(
            F.sum("best.vote").alias("vote"),
            F.sum("votes").alias("votes"),
            F.count("*").alias("known"),
        )
        .groupBy("text_key")
        .agg(
            F.max("vote").alias("reached"),
            F.sum("votes").alias("all_votes"),
            F.sum("known").alias("known"),
        )
    )
    threshold = F.greatest(
        _WEAK_VOTE_SHARE * F.col("reached") / F.col("known"), F.lit(1.0)
    )
    bounds = lower_bounds.withColumn(
        "floor", F.pow(4.0, F.floor(F.log(4.0, threshold))).cast("long")
    )
    texts_with_bounds = materialize(texts.join(bounds.hint("merge"), "text_key"))
    release_scratch_tables(feature_stats)
    return texts_with_bounds


def _find_candidate_labels(texts_with_bounds: DataFrame, votes: DataFrame) -> DataFrame:
    """Pair each text with every ``label`` that could still score highest, given its strong votes.

    A feature's purities sum to less than 1, so at most about sqrt(_VOTE_SCALE / floor) of its votes are strong,
    regardless of how many labels it occurred with.
    """
    thresholds = (
        _explode_features(texts_with_bounds).select("feature", "floor").distinct()
    )
    strong_votes = materialize(
        join_skewed(votes, thresholds.hint("merge"), ["feature"]).filter(
            F.col("vote") >= F.col("floor")
        )
    )
    upper_bound = F.col("vote") + (F.col("known") - F.col("voters")) * (
        F.col("floor") - 1
    )
    labels = (
        _join_on_features(texts_with_bounds, strong_votes, "floor")
        .groupBy("text_key", "label", "reached", "known", "floor")
        .agg(F.sum("vote").alias("vote"), F.count("*").alias("voters"))
        .filter(upper_bound >= F.col("reached"))
        .withColumn("lead", F.max("vote").over(Window.partitionBy("text_key")))
        .filter(upper_bound >= F.col("lead"))
        .select("text_key", "label")
    )
    candidates = materialize(
        texts_with_bounds.select("text_key", "features", "all_votes").join(
            labels.hint("merge"), "text_key"
        )
    )
    release_scratch_tables(strong_votes)
    return candidates
