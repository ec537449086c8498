"""Feature preprocessing, fitted once on the training set, shared by both models and applicable to any dataset.

All categorical columns are fitted in one scan and all numeric columns in a few, regardless of the predictor count.
"""

from __future__ import annotations

import itertools
import json
import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import (
    ElementwiseProduct,
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.cluster.session import run_concurrently
from duebook.cluster.skew import join_lookup, with_row_number
from duebook.cluster.workspace import materialise
from duebook.functions.keys import TEST, TRAIN
from duebook.functions.parsing import finite_or_null
from duebook.functions.sql_text import sql_text
from duebook.operators.medians import (
    ColumnHistogram,
    compute_lower_medians,
    compute_histograms,
)
from duebook.operators.modelling import split_counts
from duebook.schema import (
    CATEGORICAL_PREDICTORS,
    MISSING_CATEGORY,
    NUMERIC_PREDICTORS,
    PREDICTORS,
)

FEATURES = "features"
SCALED_FEATURES = "scaled_features"
UNSEEN_CATEGORY = "__unknown"

_MEDIAN_TOLERANCE = 0.0005


def _finite_double_sql(name: str) -> str:
    """Return SQL that casts a predictor to double, treating non-finite values such as overflowed ratios as null."""
    return finite_or_null(f"double({name})")


@dataclass(frozen=True)
class NumericStats:
    """A predictor's median, used to impute nulls, and its standard deviation after imputation."""

    median: float | None
    deviation: float

    @property
    def scale(self) -> float:
        """The scaling factor for unit standard deviation, or 0 for a constant (uninformative) predictor."""
        return 1 / self.deviation if self.deviation else 0.0

    def filled(self, name: str) -> str:
        return f"coalesce({_finite_double_sql(name)}, {self.median or 0.0!r}D)"

    def scaled(self, name: str) -> str:
        return f"{self.filled(name)} / {self.deviation!r}D" if self.deviation else "0D"


@dataclass(frozen=True)
class OneHotEncoding:
    """The one-hot feature names of each categorical predictor and the fitted stages that encode them."""

    slots: Mapping[str, Sequence[str]]
    stages: Sequence[Transformer]


@dataclass(frozen=True)
class FeaturePreprocessor:
    """The fitted one-hot encoding of the categorical predictors and the statistics of each numeric predictor."""

    codes: OneHotEncoding
    numerics: Mapping[str, NumericStats]

    @property
    def feature_names(self) -> list[str]:
        """``predictor=value`` for each one-hot feature, followed by the numeric predictor names."""
        return [
            *itertools.chain.from_iterable(self.codes.slots.values()),
            *self.numerics,
        ]

    def encoding(self) -> PipelineModel:
        """Return the pipeline shared by both models, which adds :data:`FEATURES` from the predictor columns."""
        numeric_exprs = {
            f"{name}_number": stats.filled(name)
            for name, stats in self.numerics.items()
        }
        assembler = VectorAssembler(
            inputCols=[*_add_suffix(self.codes.slots, "slots"), *numeric_exprs],
            outputCol=FEATURES,
        )
        return PipelineModel(
            [
                _build_sql_transformer(
                    _category_tokens_sql(self.codes.slots) | numeric_exprs
                ),
                *self.codes.stages,
                assembler,
            ]
        )

    def scaling(self) -> Transformer:
        """Return the stage that adds :data:`SCALED_FEATURES`, with numeric features at unit standard deviation."""
        num_one_hot = len(self.feature_names) - len(self.numerics)
        factors = Vectors.dense(
            [1.0] * num_one_hot + [stats.scale for stats in self.numerics.values()]
        )
        return ElementwiseProduct(
            scalingVec=factors, inputCol=FEATURES, outputCol=SCALED_FEATURES
        )

    def stages(self, features_col: str) -> list[Transformer]:
        """Return all stages needed to add ``features_col``, including scaling if required."""
        return [
            *self.encoding().stages,
            *([self.scaling()] if features_col == SCALED_FEATURES else []),
        ]

    def terms(self, coefficients: Iterable[float]) -> dict[str, Column]:
        """Return each predictor's term in the dot product of an encoded row's scaled vector and ``coefficients``."""
        coef_iter, terms = iter(coefficients), {}
        for name, slots in self.codes.slots.items():
            category_coefs = F.from_json(
                F.lit(json.dumps(list(itertools.islice(coef_iter, len(slots))))),
                "array<double>",
            )
            terms[name] = category_coefs[F.col(f"{name}_index").cast("int")]
        for name, stats in self.numerics.items():
            terms[name] = F.col(f"{name}_number") * stats.scale * next(coef_iter)
        return terms


def _add_suffix(names: Iterable[str], suffix: str) -> list[str]:
    return [f"{name}_{suffix}" for name in names]


def _category_tokens_sql(names: Iterable[str]) -> dict[str, str]:
    """Return SQL formatting each category as ``predictor=value``, which also avoids empty names the encoder rejects."""
    return {
        f"{name}_token": f"concat('{name}=', coalesce({name}, {sql_text(MISSING_CATEGORY)}))"
        for name in names
    }


def _build_sql_transformer(column_exprs: Mapping[str, str]) -> Transformer:
    """Build a stage that adds columns from a mapping of column names to SQL expressions."""
    select_list = ", ".join(f"{sql} AS {name}" for name, sql in column_exprs.items())
    return SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__")


def category_index(split_df: DataFrame) -> DataFrame:
    """Return every categorical predictor value with its index and its train and test row counts.

    Training values are indexed by frequency, across several tasks if needed. Test-only values share the next index.
    """
    unpivoted_df = split_df.unpivot(
        "side", list(CATEGORICAL_PREDICTORS), "column_name", "value"
    )
    counts_df = materialise(
        unpivoted_df.groupBy("column_name", "value").agg(*split_counts()), "categories"
    )
    ranked_df = with_row_number(
        counts_df, ["column_name"], [F.desc("train_rows"), "value"], "place"
    )
    # Small enough to broadcast: one row per predictor.
    cardinality_df = F.broadcast(_count_train_categories(counts_df))
    index = (
        F.least(F.col("place") - 1, "train_values").cast("int").alias("category_index")
    )
    return ranked_df.join(cardinality_df, "column_name").select(
        "column_name", "value", index, "train_rows", "test_rows"
    )


def _count_train_categories(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy("column_name").agg(
        F.count_if(F.col("train_rows") > 0).alias("train_values")
    )


def learn_categories(
    train: DataFrame, names: Sequence[str] = CATEGORICAL_PREDICTORS
) -> OneHotEncoding:
    """Fit a one-hot encoding in :func:`category_index` order, with an extra slot per predictor for unseen values."""
    if not names:
        return OneHotEncoding({}, ())
    tokens_df = train.selectExpr(
        *[f"{sql} AS {name}" for name, sql in _category_tokens_sql(names).items()]
    )
    index_cols = _add_suffix(names, "index")
    indexer = StringIndexer(
        inputCols=tokens_df.columns, outputCols=index_cols, handleInvalid="keep"
    ).fit(tokens_df)
    encoder = OneHotEncoder(
        inputCols=index_cols, outputCols=_add_suffix(names, "slots"), dropLast=False
    )
    slots = {
        name: [*labels, f"{name}={UNSEEN_CATEGORY}"]
        for name, labels in zip(names, indexer.labelsArray, strict=True)
    }
    return OneHotEncoding(slots, (indexer, encoder.fit(indexer.transform(tokens_df))))


def learn_numerics(
    train: DataFrame,
    names: Sequence[str] = NUMERIC_PREDICTORS,
    exact_medians: bool = False,
) -> dict[str, NumericStats]:
    """Compute each numeric predictor's statistics. Medians have up to 0.1% rank error unless ``exact_medians`` is set."""
    if not names:
        return {}
    numeric_df = train.selectExpr(
        *[f"{_finite_double_sql(name)} AS {name}" for name in names]
    )
    histograms = compute_histograms(numeric_df, names)
    medians = compute_lower_medians(
        numeric_df, names, 0.0 if exact_medians else _MEDIAN_TOLERANCE, histograms
    )
    return {
        name: NumericStats(median, _imputed_stddev(histograms[name], median))
        for name, median in medians.items()
    }


def _imputed_stddev(histogram: ColumnHistogram, median: float | None) -> float:
    """Compute the sample standard deviation after median imputation by pooling the bins with the imputed values."""
    if all(bin_row.low == bin_row.high == median for bin_row in histogram.bins):
        return 0.0
    groups = [
        (histogram.nulls, 0.0, 0.0),
        *[
            (bin_row.size, bin_row.mean - median, bin_row.variance)
            for bin_row in histogram.bins
        ],
    ]
    row_count = sum(size for size, _, _ in groups)
    mean_offset = sum(size * offset for size, offset, _ in groups) / row_count
    sum_of_squares = sum(
        size * (variance + (offset - mean_offset) * (offset - mean_offset))
        for size, offset, variance in groups
    )
    return (
        math.sqrt(sum_of_squares / (row_count - 1))
        if math.isfinite(sum_of_squares)
        else 0.0
    )


def learn_preparation(
    train: DataFrame,
    predictors: Sequence[str] = PREDICTORS,
    exact_medians: bool = False,
) -> FeaturePreprocessor:
    """Fit the categorical encoding and numeric statistics of ``predictors`` concurrently."""
    categorical_cols = [name for name in CATEGORICAL_PREDICTORS if name in predictors]
    numeric_cols = [name for name in NUMERIC_PREDICTORS if name in predictors]
    fit_jobs = partial(learn_categories, train, categorical_cols), partial(
        learn_numerics, train, numeric_cols, exact_medians
    )
    return FeaturePreprocessor(*run_concurrently(train.sparkSession, *fit_jobs))


def one_hot_indices(split_df: DataFrame) -> DataFrame:
    """Return each record's one-hot vector size and active indices, without collecting categories to the driver."""
    index_df = materialise(category_index(split_df), "categories")
    cardinalities = dict(_count_train_categories(index_df).collect())
    offset = 0
    active_indices = []
    for name in CATEGORICAL_PREDICTORS:
        lookup_df = index_df.filter(f"column_name = '{name}'").selectExpr(
            f"value AS {name}", f"category_index AS {name}_index"
        )
        split_df = join_lookup(split_df, lookup_df, [name])
        active_indices.append(offset + F.col(f"{name}_index"))
        offset += cardinalities.get(name, 0) + 1
    return split_df.select(
        "record_key",
        F.lit(offset).alias("width"),
        F.array(*active_indices).alias("hot_positions"),
    )


def scale_numerics(
    df: DataFrame, numeric_stats: Mapping[str, NumericStats]
) -> DataFrame:
    """Impute each record's numeric predictors and scale them to unit standard deviation, without centring."""
    return df.selectExpr(
        "record_key",
        *[f"{stats.scaled(name)} AS {name}" for name, stats in numeric_stats.items()],
    )


def impute_medians(
    df: DataFrame, numeric_stats: Mapping[str, NumericStats]
) -> DataFrame:
    """Replace nulls with each predictor's median. Predictors without a median keep their nulls."""
    medians = {
        name: stats.median
        for name, stats in numeric_stats.items()
        if stats.median is not None
    }
    return df.fillna(medians) if medians else df


def imputation_report(
    split_df: DataFrame, numeric_stats: Mapping[str, NumericStats]
) -> DataFrame:
    """Report each numeric predictor's median, non-null training count and imputed counts in train and test."""
    column_summaries = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(stats.median).cast("double").alias("median_value"),
            F.expr(
                f"count_if(side = '{TRAIN}' AND {name} IS NOT NULL) AS train_values"
            ),
            *[
                F.expr(
                    f"count_if(side = '{split_name}' AND {name} IS NULL) AS {split_name}_filled"
                )
                for split_name in (TRAIN, TEST)
            ],
        )
        for name, stats in numeric_stats.items()
    ]
    return split_df.agg(F.array(*column_summaries).alias("per_column")).select(
        F.inline("per_column")
    )


def describe_vectors(vectors_df: DataFrame, indices_df: DataFrame) -> DataFrame:
    """Add the non-zero count and sum from ``vectors_df`` to each (``model``, ``feature_index``) in ``indices_df``."""
    summary = Summarizer.metrics("numNonZeros", "sum").summary(F.col(FEATURES))
    summaries_df = vectors_df.groupBy("model").agg(summary.alias("summary"))
    feature_stats_df = summaries_df.select(
        "model",
        F.posexplode(vector_to_array("summary.numNonZeros")).alias(
            "feature_index", "nonzero"
        ),
        vector_to_array("summary.sum").alias("totals"),
    ).selectExpr(
        "model",
        "feature_index",
        "bigint(nonzero) AS nonzero_rows",
        "totals[feature_index] AS total",
    )
    return indices_df.join(feature_stats_df, ["model", "feature_index"], "left").fillna(
        0, ["nonzero_rows", "total"]
    )
