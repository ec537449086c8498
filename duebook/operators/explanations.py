"""Per-record feature contributions for the logistic regression model."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.operators.classifiers import TrainingSet
from duebook.schema import LABEL_COLUMN

EXPLANATION_SCHEMA = (
    "record_key string, actual_label int, risk_probability double, base_log_odds double, "
    "contributions array<double>, reasons array<string>"
)


def explain_records(
    df: DataFrame, model: PipelineModel, training: TrainingSet, max_reasons: int = 3
) -> DataFrame:
    """Decompose each row's log odds into ``base_log_odds`` (the training mean) plus one contribution per predictor.

    A contribution is the predictor's term minus that term's mean over the training rows. ``reasons`` lists the
    predictors with the largest positive contributions in descending order, with ties broken by predictor order.
    """
    classifier = model.stages[-1]
    terms = training.preparation.terms(classifier.coefficients.toArray().tolist())
    # Clamp each mean to its term's range so that rounding error cannot make a constant predictor appear as a reason.
    mean_exprs = [
        F.least(F.greatest(F.avg(term), F.min(term)), F.max(term)).alias(name)
        for name, term in terms.items()
    ]
    means = model.transform(training.rows).agg(*mean_exprs).first()

    explained_df = model.transform(df).select(
        "record_key",
        F.col(LABEL_COLUMN).alias("actual_label"),
        vector_to_array(classifier.getProbabilityCol())[1].alias("risk_probability"),
        F.lit(classifier.intercept + sum(means)).alias("base_log_odds"),
        F.array(*[term - means[name] for name, term in terms.items()]).alias(
            "contributions"
        ),
    )
    sort_keys = F.transform(
        "contributions",
        lambda value, index: F.struct((-value).alias("relief"), index.alias("place")),
    )
    top_contributors = F.slice(
        F.sort_array(F.filter(sort_keys, lambda x: x["relief"] < 0)), 1, max_reasons
    )
    return explained_df.withColumn(
        "reasons",
        F.transform(top_contributors, lambda x: F.lit(list(terms))[x["place"]]),
    )
