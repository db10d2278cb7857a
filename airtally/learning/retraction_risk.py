"""Predict the probability that the next audit file retracts a spot, using a model trained on earlier files."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_add,
    datediff,
    expr,
    floor,
    lag,
    lead,
    when,
    xxhash64,
    zeroifnull,
)

from airtally.functions import clock
from airtally.functions.text import fold_name
from airtally.learning.fitting import (
    MAX_ITERATIONS,
    apply_model,
    fit_on_active_slots,
    choose_num_hash_slots,
)
from airtally.markets import RawTables
from airtally.operators.dedup import first_per_key, tie_break_order
from airtally.operators.joins import lookup
from airtally.plans import cycles
from airtally.plans.mart import assign_daypart
from airtally.plans.reconcile import SPOT_KEY
from airtally.sources.scratch import materialize

MODEL_NAME = "retraction_risk"

_TOLERANCE = 1e-4

# Precision (inverse variance) of the prior on each log-odds coefficient.
_PRIOR_PRECISION = 5.0

# Number of risk bins used to compute ROC AUC.
_RISK_BINS = 100_000

# The provider still revises recent airings, and misidentifies very short spots more often.
_FRESH_DAYS = 3
_SHORT_SPOT_SECONDS = 10

_FEATURES = tuple(
    "fresh is_new uncovered medio cobertura segmento_horario spot_tipo channel short cut untitled".split()
)


def build_observations(raw: RawTables) -> DataFrame:
    """Return one row per file and spot, with `file_rank` (1 for a market's latest file) and the `retracted` label.

    The label is null where a retraction can't be observed: in the latest file, and on a file's edge date (`on_edge`).
    """
    attribute_cols = ["medio", "spot_tipo", "cobertura", "segundos_truncados"]
    spot_keys = cycles.extract_spot_keys(raw, also=attribute_cols)
    spot_window = Window.partitionBy(xxhash64(*SPOT_KEY), *SPOT_KEY).orderBy(
        "archivo_fuente"
    )
    adjacent_files = {
        "before": lag("archivo_fuente").over(spot_window),
        "after": lead("archivo_fuente").over(spot_window),
    }
    return (
        first_per_key(
            spot_keys, ["archivo_fuente", *SPOT_KEY], tie_break_order(attribute_cols)
        )
        .withColumns(adjacent_files)
        .transform(
            lookup,
            materialize(cycles.build_file_calendar(spot_keys)),
            cycles.AUDIT_FILE_KEY,
        )
        .withColumn("on_edge", expr("coalesce(fecha_emision = edge_date, false)"))
        .selectExpr(
            *spot_keys.columns,
            "file_rank",
            "next_file",
            "on_edge",
            "before IS DISTINCT FROM previous_file AS is_new",
            "CASE WHEN after = next_file THEN false WHEN file_rank > 1 AND NOT on_edge THEN true END AS retracted",
        )
    )


def fit(history: DataFrame, max_iterations: int = MAX_ITERATIONS) -> PipelineModel:
    """Fit the model on the labelled rows from `build_observations`."""
    train_df = _with_features(
        history.filter("retracted IS NOT NULL"),
        next_audit=clock.file_date(col("next_file")),
    )
    observed_counts = train_df.groupBy(
        *_FEATURES, col("retracted").cast("double").alias("label")
    ).count()
    # Add one example with null features per class, so the fit is defined even if history has one class or is empty.
    pseudo_counts = history.sparkSession.range(2, numPartitions=1).selectExpr(
        "double(id) AS label", "1L AS count"
    )
    weighted_examples = materialize(
        observed_counts.unionByName(pseudo_counts, allowMissingColumns=True)
    )

    hasher = FeatureHasher(
        inputCols=list(_FEATURES),
        outputCol="features",
        numFeatures=choose_num_hash_slots(weighted_examples, _FEATURES),
    )
    reg_param = _PRIOR_PRECISION / weighted_examples.agg(F.sum("count")).first()[0]
    regression = LogisticRegression(
        weightCol="count",
        regParam=reg_param,
        standardization=False,
        tol=_TOLERANCE,
        maxIter=max_iterations,
    )
    return fit_on_active_slots(hasher, regression, weighted_examples)


def score(model: PipelineModel, observations: DataFrame) -> DataFrame:
    """Add `risk` to each observation using only its own file, assuming the next file arrives one day later.

    Spots on the edge date get zero risk because they leave the coverage window and can no longer be retracted.
    """
    next_audit_date = date_add(clock.file_date(col("archivo_fuente")), 1)
    risk = when(col("on_edge"), 0.0).otherwise(vector_to_array("probability")[1])
    return apply_model(
        model, _with_features(observations, next_audit=next_audit_date)
    ).select(*observations.columns, risk.alias("risk"))


def evaluate(scored: DataFrame) -> DataFrame:
    """Return one row of metrics for the labelled observations: count, retraction rate, mean risk and ROC AUC."""
    bins = (
        scored.filter("retracted IS NOT NULL")
        .groupBy(floor(col("risk") * _RISK_BINS).alias("bin"))
        .agg(
            count_if("retracted").alias("gone"),
            count_if(~col("retracted")).alias("kept"),
            F.sum("risk").alias("risk"),
        )
        .withColumn(
            "kept_below", F.sum("kept").over(Window.orderBy("bin")) - col("kept") / 2
        )
    )
    return bins.selectExpr(
        "coalesce(sum(gone + kept), 0) AS labelled_spots",
        "sum(gone) / sum(gone + kept) AS retraction_rate",
        "sum(risk) / sum(gone + kept) AS mean_risk",
        "try_divide(sum(gone * kept_below), double(sum(gone)) * sum(kept)) AS auc",
    )


def _with_features(observations: DataFrame, next_audit: Column) -> DataFrame:
    age_days = datediff(clock.file_date(col("archivo_fuente")), "fecha_emision")
    return assign_daypart(observations).withColumns(
        {
            "fresh": age_days <= _FRESH_DAYS,
            # A skipped file or an early outlier date can drop whole days other than the edge date from coverage.
            "uncovered": datediff(next_audit, "fecha_emision") > cycles.COVERAGE_DAYS,
            "channel": fold_name(col("canal_raw")),
            "short": col("key_duration") < _SHORT_SPOT_SECONDS,
            "cut": zeroifnull("segundos_truncados") > 0,
            "untitled": col("version") == "",
        }
    )
