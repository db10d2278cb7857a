"""A price model that imputes costs more accurately than the fallback averages.

Air time is sold from rate cards: a channel's base price times factors for daypart, duration, spot type and so
on. Log cost is therefore fitted with a linear model. A ridge penalty shrinks rare channels and cities towards the
baseline for their medium, which is also used for unseen ones.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    expr,
    first,
    greatest,
    least,
    lit,
    log,
    max_by,
    percentile_approx,
    struct,
    unix_date,
    when,
)

from airtally.functions.text import fold_name
from airtally.learning.fitting import (
    MAX_ITERATIONS,
    apply_model,
    fit_on_active_slots,
    choose_num_hash_slots,
)
from airtally.operators.joins import lookup
from airtally.sources.scratch import materialize

NAME = "spot_cost"

TEST_DAYS = 3

# Regularization strength, expressed as a number of pseudo-observations with zero effect.
_PRIOR_SPOTS = 1.0

# Costs can be off by factors of 100. Clip per-second costs to within this factor of the channel and daypart mean.
_OUTLIER_FACTOR = 4

_TOLERANCE = 1e-4

_FEATURES = (
    "slot",
    "tier",
    "channel",
    "city",
    "kind",
    "weekday",
    "length",
    "log_length",
)


def with_train_test_split(spots: DataFrame, test_days: int = TEST_DAYS) -> DataFrame:
    """Add `split`: `test` for priced spots in the last `test_days`, `train` for other priced spots, else `unpriced`."""
    is_priced = col("costo_usd_real") > 0
    latest_day = (
        spots.filter(is_priced).agg(F.max(unix_date("fecha_emision"))).first()[0]
    )
    is_recent = unix_date("fecha_emision") > lit(latest_day).cast("int") - test_days
    return spots.withColumn(
        "split",
        when(is_priced & is_recent, "test")
        .when(is_priced, "train")
        .otherwise("unpriced"),
    )


def fit(priced_spots: DataFrame, max_iterations: int = MAX_ITERATIONS) -> PipelineModel:
    """Fit the model on spots with a positive real cost. With no training data, the model predicts one dollar."""
    train_df = _with_features(
        priced_spots.filter("costo_usd_real < double('inf')")
    ).withColumn("label", log("costo_usd_real"))
    weighted_examples = materialize(
        _clip_outliers(train_df)
        .groupBy(*_FEATURES)
        .agg(avg("label").alias("label"), count("*").alias("weight"))
    )
    kind_counts = weighted_examples.groupBy("kind").agg(F.sum("weight").alias("weight"))
    n_spots, reference_kind = kind_counts.agg(
        F.sum("weight"), max_by("kind", struct("weight", "kind"))
    ).first()
    if not n_spots:
        null_features = weighted_examples.agg(
            *(first(name).alias(name) for name in _FEATURES)
        )
        weighted_examples = null_features.selectExpr("*", "0d AS label", "1 AS weight")

    # Use the most common spot type as the reference category, so unseen types from other markets are priced like it.
    reference_encoder = SQLTransformer(
        statement=f"SELECT *, nullif(kind, '{reference_kind}') AS unusual_kind FROM __THIS__"
    )
    input_cols = [name if name != "kind" else "unusual_kind" for name in _FEATURES]
    hasher = FeatureHasher(
        inputCols=input_cols,
        outputCol="features",
        numFeatures=choose_num_hash_slots(weighted_examples, _FEATURES),
    )
    regression = LinearRegression(
        weightCol="weight",
        regParam=_PRIOR_SPOTS / (n_spots or 1),
        standardization=False,
        solver="l-bfgs",
        tol=_TOLERANCE,
        maxIter=max_iterations,
    )
    return PipelineModel(
        [
            reference_encoder,
            *fit_on_active_slots(
                hasher, regression, reference_encoder.transform(weighted_examples)
            ).stages,
        ]
    )


def predict(model: PipelineModel, spots: DataFrame) -> DataFrame:
    """Add `predicted_cost`, which is always finite and positive."""
    clipped_cost_expr = "exp(least(greatest(prediction, -700), 700)) AS predicted_cost"
    return apply_model(model, _with_features(spots)).selectExpr(
        *spots.columns, clipped_cost_expr
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Return one row with the median relative error of the model and of the fallback averages on the test set."""
    test_df = predictions.filter("split = 'test' AND costo_usd_estimado IS NOT NULL")
    estimate_cols = {
        "model_error": "predicted_cost",
        "fallback_error": "costo_usd_estimado",
    }
    errors = [
        percentile_approx(
            F.abs(col(estimate_col) / col("costo_usd_real") - 1), 0.5
        ).alias(name)
        for name, estimate_col in estimate_cols.items()
    ]
    return test_df.agg(count("*").alias("test_spots"), *errors)


def _with_features(spots: DataFrame) -> DataFrame:
    return spots.withColumn(
        "channel", concat_ws("/", "medio", fold_name(col("canal_normalizado")))
    ).selectExpr(
        "*",
        "concat_ws('/', medio, segmento_horario) AS slot",
        "concat_ws('/', medio, IF(grupo_canal IS NULL, 'independent', 'group')) AS tier",
        "localidad AS city",
        "string(xxhash64(spot_tipo)) AS kind",
        "string(dayofweek(fecha_emision)) AS weekday",
        "string(duracion_segundos) AS length",
        "IF(duracion_segundos > 0, ln(duracion_segundos / 30), 0) AS log_length",
    )


def _clip_outliers(train_df: DataFrame) -> DataFrame:
    rates = materialize(
        train_df.groupBy("channel", "slot").agg(expr("avg(label - log_length) AS rate"))
    )
    expected_label = expr("rate + log_length")
    max_deviation = log(lit(_OUTLIER_FACTOR))
    clipped_label = least(
        greatest("label", expected_label - max_deviation),
        expected_label + max_deviation,
    )
    return lookup(train_df, rates, ["channel", "slot"]).withColumn(
        "label", clipped_label
    )
