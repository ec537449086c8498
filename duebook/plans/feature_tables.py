"""Jobs that write preprocessed features for analysts and externally trained models."""

from __future__ import annotations

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.cluster.session import run_concurrently
from duebook.cluster.workspace import (
    persist_result,
    create_small_dataframe,
    temporary_tables,
)
from duebook.functions.keys import TRAIN
from duebook.operators import features
from duebook.operators.classifiers import FEATURES_COLUMN_BY_MODEL
from duebook.operators.modelling import filter_split
from duebook.operators.reshape import explode_records
from duebook.plans.train import materialize_split
from duebook.schema import RANDOM_FOREST, LABEL_COLUMN, LOGISTIC_REGRESSION, MODELS
from duebook.settings import DEFAULT_EXPERIMENT, Experiment
from duebook.sources.model_store import save_model
from duebook.sources.tables import replace_table
from duebook.sources.zones import read_zone


@temporary_tables()
def store_imputed_rows(
    spark: SparkSession,
    zone: str,
    output: str,
    experiment: Experiment = DEFAULT_EXPERIMENT,
) -> DataFrame:
    """Impute numeric nulls with training-set medians, write the model rows and return the imputation report."""
    split_df = materialize_split(read_zone(spark, zone), experiment)
    numeric_stats = features.learn_numerics(filter_split(split_df, TRAIN))
    replace_table(features.impute_medians(split_df, numeric_stats), output)
    return persist_result(features.imputation_report(split_df, numeric_stats))


@temporary_tables()
def store_feature_vectors(
    spark: SparkSession,
    zone: str,
    output: str,
    experiment: Experiment = DEFAULT_EXPERIMENT,
) -> DataFrame:
    """Write each model's vectors to ``output/vectors`` and its preprocessing pipeline to ``output/preparation``.

    Returns the feature name, usage count and sum of values for each vector index.
    Encoding is expensive, so it runs once: the stored random forest vectors are scaled for logistic regression.
    """
    split_df = materialize_split(read_zone(spark, zone), experiment)
    preprocessing = features.learn_preparation(
        filter_split(split_df, TRAIN), experiment.predictors, exact_medians=True
    )
    record_columns = ("record_key", LABEL_COLUMN, "side")
    forest_path = f"{output}/vectors/model={RANDOM_FOREST}"
    encoded_df = (
        preprocessing.encoding()
        .transform(split_df)
        .select(*record_columns, features.FEATURES)
    )
    write_tasks = [partial(replace_table, encoded_df, forest_path)]
    for name, features_column in FEATURES_COLUMN_BY_MODEL.items():
        pipeline = PipelineModel(preprocessing.stages(features_column))
        write_tasks.append(
            partial(
                save_model,
                spark,
                pipeline,
                f"{output}/preparation",
                experiment.run_id,
                name,
            )
        )
    run_concurrently(spark, *write_tasks)

    vectors_df = preprocessing.scaling().transform(
        spark.read.schema(encoded_df.schema).parquet(forest_path)
    )
    scaled_df = vectors_df.select(
        *record_columns, F.col(features.SCALED_FEATURES).alias(features.FEATURES)
    )
    replace_table(scaled_df, f"{output}/vectors/model={LOGISTIC_REGRESSION}")

    feature_index_rows = [
        (name, *indexed_name)
        for name in MODELS
        for indexed_name in enumerate(preprocessing.feature_names)
    ]
    return features.describe_vectors(
        vectors_df.select(
            explode_records(
                {"model": name, features.FEATURES: F.col(features_column)}
                for name, features_column in FEATURES_COLUMN_BY_MODEL.items()
            )
        ),
        create_small_dataframe(
            spark,
            feature_index_rows,
            "model string, feature_index int, feature_name string",
        ),
    )
