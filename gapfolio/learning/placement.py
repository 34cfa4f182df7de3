"""Text classifiers that predict missing labels: institutions for authorships and top-level fields for works."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapfolio.functions.documents import top_level_field
from gapfolio.learning.evaluation import MODEL, PREDICTIONS, report_scores
from gapfolio.learning.text_classifier import TextClassifier
from gapfolio.operators.documents import get_latest_records
from gapfolio.operators.relational import known
from gapfolio.sources import files
from gapfolio.sources.storage import materialize


def _accuracy(
    prediction: Column, label_col: str, condition: Column | None = None
) -> Column:
    is_correct = (prediction == F.col(label_col)).cast("int")
    return F.avg(is_correct if condition is None else F.when(condition, is_correct))


def train_institution_classifier(
    facts: DataFrame, holdout_start_year: int, output_dir: str
) -> DataFrame:
    """Train on the years before the holdout and predict an institution for every distinct affiliation text.

    Saves the model and reports its accuracy on the held-out years, overall and for unseen texts.
    """
    example_cols = (
        "work_id",
        "author_id",
        "raw_affiliation",
        "institution_ror",
        "year",
    )
    examples = materialize(
        facts.filter(known("raw_affiliation")).select(*example_cols).distinct()
    )
    is_training = known(*example_cols) & (F.col("year") < holdout_start_year)
    model = TextClassifier.train(
        examples.filter(is_training),
        "raw_affiliation",
        "institution_ror",
        f"{output_dir}/{MODEL}",
    )

    texts = examples.groupBy("raw_affiliation").agg(
        F.bool_or(is_training).alias("in_training")
    )
    predicted = model.predict(texts, "raw_affiliation").withColumnRenamed(
        "predicted", "predicted_ror"
    )
    predictions = files.store(predicted, f"{output_dir}/{PREDICTIONS}")

    holdout = examples.filter(known(*example_cols) & ~is_training).join(
        predictions, "raw_affiliation"
    )
    scores = holdout.agg(
        _accuracy(F.col("predicted_ror"), "institution_ror").alias("accuracy"),
        _accuracy(
            F.col("predicted_ror"), "institution_ror", ~F.col("in_training")
        ).alias("unseen_accuracy"),
    )
    report_scores(scores, output_dir)
    return predictions


def train_field_classifier(
    docs: DataFrame, holdout_start_year: int, output_dir: str
) -> DataFrame:
    """Train on titles and predict the top-level field for the latest record of each work outside the training set.

    Saves the model and reports its accuracy alongside a majority-class baseline.
    """
    latest_docs = get_latest_records(
        docs.withColumn("known_field", top_level_field(F.col("concepts")))
    ).filter(F.col("title") != "")
    is_training = known("known_field", "publication_year") & (
        F.col("publication_year") < holdout_start_year
    )
    works = materialize(
        latest_docs.select(
            F.col("id").alias("work_id"),
            "title",
            "known_field",
            is_training.alias("trains"),
        )
    )
    model = TextClassifier.train(
        works.filter("trains"), "title", "known_field", f"{output_dir}/{MODEL}"
    )

    predicted = model.predict(works.filter("NOT trains"), "title").select(
        "work_id",
        "known_field",
        F.col("predicted").alias("predicted_field"),
        "confidence",
    )
    predictions = files.store(predicted, f"{output_dir}/{PREDICTIONS}")
    scores = predictions.withColumn("commonest", model.commonest_label()).agg(
        _accuracy(F.col("predicted_field"), "known_field").alias("accuracy"),
        _accuracy(F.col("commonest"), "known_field").alias("commonest_field_accuracy"),
    )
    report_scores(scores, output_dir)
    return predictions
