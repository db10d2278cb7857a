"""Cluster advertisers into segments by their media buying mix."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from airtally.concurrency import run_concurrently
from airtally.functions.measures import spot_count
from airtally.learning.fitting import MAX_ITERATIONS, check_convergence
from airtally.schemas import (
    BROADCAST_TV,
    CABLE_TV,
    DAY,
    GREYTIME,
    PRIMETIME,
    RADIO_AM,
    RADIO_FM,
)
from airtally.sources.scratch import materialize

# Each feature is the fraction of a brand's spots that match a (column, value) pair.
SHARE_FEATURES = {
    "cable_share": ("medio", CABLE_TV),
    "broadcast_share": ("medio", BROADCAST_TV),
    "fm_share": ("medio", RADIO_FM),
    "am_share": ("medio", RADIO_AM),
    "primetime_share": ("segmento_horario", PRIMETIME),
    "day_share": ("segmento_horario", DAY),
    "greytime_share": ("segmento_horario", GREYTIME),
}


def compute_buying_mix(spots_df: DataFrame, min_spots: int = 5) -> DataFrame:
    """Compute `SHARE_FEATURES` for brands with at least `min_spots` spots, since smaller samples are too noisy."""
    count_exprs = {
        name: count_if(col(column) == value)
        for name, (column, value) in SHARE_FEATURES.items()
    }
    share_exprs = [
        (count / F.count("*")).alias(name) for name, count in count_exprs.items()
    ]
    mix_df = (
        spots_df.filter("marca_comercial IS NOT NULL")
        .groupBy("marca_comercial")
        .agg(spot_count(), *share_exprs)
    )
    return mix_df.filter(col("spots") >= min_spots)


def segment_brands(
    mix_df: DataFrame, n_segments: int = 5, n_init: int = 3
) -> DataFrame:
    """Cluster the output of `compute_buying_mix` with k-means and add a `segment` column.

    K-means can converge to a poor local optimum, so the lowest-cost model from `n_init` initializations is used.
    """
    features_df = VectorAssembler(
        inputCols=list(SHARE_FEATURES), outputCol="features"
    ).transform(materialize(mix_df))
    if len(features_df.select(*SHARE_FEATURES).distinct().head(2)) < 2:
        return features_df.select(*mix_df.columns, lit(0).alias("segment"))
    estimators = [
        KMeans(k=n_segments, seed=seed, predictionCol="segment", maxIter=MAX_ITERATIONS)
        for seed in range(n_init)
    ]
    models = run_concurrently(
        mix_df.sparkSession,
        *(partial(estimator.fit, features_df) for estimator in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    check_convergence(best_model)
    return best_model.transform(features_df).drop("features")
