"""Shared training utilities for feature hashing and convergence checks."""

import logging
from collections.abc import Sequence

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.feature import (
    CountVectorizerModel,
    FeatureHasher,
    VectorAssembler,
    VectorSlicer,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array_repeat,
    explode,
    flatten,
    lit,
    unwrap_udt,
    when,
    zip_with,
)
from pyspark.sql.types import NumericType

log = logging.getLogger(__name__)

# Training normally converges well before this limit.
MAX_ITERATIONS = 500

_SLOTS_PER_CATEGORY = 32
_MIN_SLOTS = 2**14


def choose_num_hash_slots(train_df: DataFrame, feature_cols: Sequence[str]) -> int:
    """Return a power-of-two slot count large enough that at most about 1 in 32 distinct values has a hash collision."""
    num_categories = sum(
        train_df.agg(*(approx_count_distinct(name) for name in feature_cols)).first()
    )
    return max(1 << (_SLOTS_PER_CATEGORY * num_categories).bit_length(), _MIN_SLOTS)


def fit_on_active_slots(
    hasher: FeatureHasher, estimator: Estimator, train_df: DataFrame
) -> PipelineModel:
    """Fit a model on hashed features, with coefficients only for the slots that occur in `train_df`.

    Each iteration collects one value per coefficient, and nearly all slots from `choose_num_hash_slots` are empty.
    Empty slots would get zero weight, so dropping them doesn't change predictions. Score with `apply_model`.
    """
    active_slots = sorted(
        slot
        for (slot,) in _with_hash_slots(hasher, train_df)
        .select(explode("slots"))
        .distinct()
        .collect()
    )
    # CountVectorizerModel requires a non-empty vocabulary.
    stages = [
        hasher,
        CountVectorizerModel.from_vocabulary(
            active_slots or [""], inputCol="slots", outputCol="categories"
        ),
    ]
    if numeric_slots := _get_numeric_slots(hasher, train_df):
        stages.append(
            VectorSlicer(
                inputCol=hasher.getOutputCol(),
                outputCol="numbers",
                indices=numeric_slots,
            )
        )
        stages.append(
            VectorAssembler(inputCols=["categories", "numbers"], outputCol="effects")
        )
    features_df = apply_model(PipelineModel(stages), train_df)
    return PipelineModel(
        [
            *stages,
            estimator.fit(
                features_df, {estimator.featuresCol: stages[-1].getOutputCol()}
            ),
        ]
    )


def apply_model(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add predictions using a model returned by `fit_on_active_slots`."""
    for stage in model.stages:
        df = (
            _with_hash_slots(stage, df)
            if isinstance(stage, FeatureHasher)
            else stage.transform(df)
        )
    return df


def check_convergence(model: Model) -> dict[str, int | bool]:
    """Return `iterations` and `converged` for a newly fitted model, and log a warning if it didn't converge."""
    summary = model.summary
    iterations = (
        summary.numIter if hasattr(summary, "numIter") else summary.totalIterations
    )
    converged = iterations < model.getMaxIter()
    if not converged:
        log.warning(
            "%s stopped after %d iterations without converging",
            type(model).__name__,
            iterations,
        )
    return {"iterations": iterations, "converged": converged}


def _with_hash_slots(hasher: FeatureHasher, df: DataFrame) -> DataFrame:
    """Add `slots`: the hash slots of each row's categorical features, repeated once per occurrence."""
    vector = unwrap_udt(hasher.getOutputCol())
    numeric_slots = _get_numeric_slots(hasher, df)

    def repeat_slot(slot: Column, count: Column) -> Column:
        return array_repeat(
            slot.cast("string"),
            when(slot.isin(numeric_slots), 0).otherwise(count.cast("int")),
        )

    slots = flatten(zip_with(vector["indices"], vector["values"], repeat_slot))
    return hasher.transform(df).withColumn("slots", slots)


def _get_numeric_slots(hasher: FeatureHasher, df: DataFrame) -> list[int]:
    """Return the hash slots of the numeric features, which depend only on the column names."""
    numeric_cols = [
        name
        for name in hasher.getInputCols()
        if isinstance(df.schema[name].dataType, NumericType)
    ]
    if not numeric_cols:
        return []
    dummy_df = df.sparkSession.range(1, numPartitions=1).withColumns(
        dict.fromkeys(numeric_cols, lit(1.0))
    )
    return (
        hasher.transform(dummy_df, {hasher.inputCols: numeric_cols})
        .first()[hasher.getOutputCol()]
        .indices.tolist()
    )
