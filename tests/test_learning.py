"""Tests for the ML models: held-out accuracy, data leakage, and robustness to outliers and missing data."""

import random
from datetime import date

import numpy
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.sql.functions import expr

from airtally.learning import (
    brand_segments,
    fitting,
    queries,
    retraction_risk,
    spot_cost,
)
from airtally.learning.store import load_model, load_quality_report
from airtally.plans.mart import valid_spots
from airtally.plans.reconcile import SPOT_KEY
from airtally.schemas import MART, MEDIA
from tests import tangled
from tests.builders import (
    make_brasil_row,
    create_df,
    make_mart_row,
    collect_sorted_rows,
    write_input_tables,
)
from tests.compare import assert_same_rows, run_sql_statement


@pytest.fixture(autouse=True)
def build_each_mart_once(share_marts):
    share_marts(queries)


def test_cost_model_beats_mean_baseline_and_is_saved(spark, sample_dir, warehouse):
    predictions = queries.learn_spot_cost(spark, sample_dir, warehouse.root).toPandas()
    held_out = predictions[predictions.split == "test"].dropna(
        subset="costo_usd_estimado"
    )
    relative_errors = (
        held_out[["predicted_cost", "costo_usd_estimado"]].div(
            held_out.costo_usd_real, axis=0
        )
        - 1
    )
    model_error, baseline_error = relative_errors.abs().median()
    assert held_out.fecha_emision.nunique() == 3
    assert model_error < 0.4 * baseline_error
    metrics = load_quality_report(warehouse, spot_cost.NAME).first()
    assert metrics[:3] == pytest.approx(
        (len(held_out), model_error, baseline_error), rel=0.02
    )
    assert metrics.converged

    edge_cases_df = create_df(
        spark,
        MART,
        [
            {},
            make_mart_row(medio="unheard of", duracion_segundos=2**62),
            make_mart_row(duracion_segundos=-1),
        ],
    )
    for row in spot_cost.predict(
        load_model(warehouse, spot_cost.NAME), edge_cases_df
    ).collect():
        assert 0 < row.predicted_cost < float("inf")


def test_cost_model_recovers_rate_card_despite_decimal_point_errors(spark):
    rng = random.Random(4)
    base_prices = {"Uno": 4000, "Dos": 900, "Tres": 60}
    type_multipliers = {"normal": 1, "menção": 0.5}

    def make_priced_row():
        channel = rng.choice(list(base_prices))
        spot_type = rng.choice(["normal"] * 3 + ["menção"])
        seconds = rng.choice([10, 15, 30, 60])
        cost = (
            base_prices[channel] * type_multipliers[spot_type] * (seconds / 30) ** 0.8
        )
        return make_mart_row(
            canal_normalizado=channel,
            spot_tipo=spot_type,
            duracion_segundos=seconds,
            costo_usd_real=cost,
        )

    outliers = [
        {**row, "costo_usd_real": row["costo_usd_real"] * 100}
        for row in (make_priced_row() for _ in range(12))
    ]
    edge_cases = [make_mart_row(costo_usd_real=float("inf")), {"costo_usd_real": 5.0}]
    model = spot_cost.fit(
        create_df(
            spark, MART, [make_priced_row() for _ in range(600)] + outliers + edge_cases
        )
    )

    unseen_type_row = make_mart_row(
        canal_normalizado="UNO", spot_tipo="SPOT REGULAR", costo_usd_real=4000
    )
    for row in spot_cost.predict(
        model,
        create_df(
            spark, MART, [make_priced_row() for _ in range(50)] + [unseen_type_row]
        ),
    ).collect():
        assert row.predicted_cost == pytest.approx(row.costo_usd_real, rel=0.1)


def test_risk_model_learns_per_channel_retraction_rates(spark, tmp_path):
    rng = random.Random(6)
    retraction_rates = {"FIEL": 0.02, "FALSO": 0.3, None: 0.1}
    airings = [
        (channel, f"10:{n // 60}:{n % 60}")
        for channel in retraction_rates
        for n in range(400)
    ]
    rows = []
    for file_id in ("20240804", "20240805", "20240806", "20240807"):
        rows += [make_brasil_row(file_id, "01/08/2024", None, emisora="FALSO")]
        rows += [
            make_brasil_row(file_id, "02/08/2024", time, emisora=channel)
            for channel, time in airings
        ]
        airings = [
            (channel, time)
            for channel, time in airings
            if rng.random() > retraction_rates[channel]
        ]

    scored_df = queries.learn_retraction_risk(
        spark, write_input_tables(tmp_path, raw_brasil=rows)
    )
    for row in scored_df.where("archivo_fuente = '20240807'").collect():
        is_edge_date = row.fecha_emision == date(2024, 8, 1)
        assert row.retracted is None
        assert row.risk == pytest.approx(
            0 if is_edge_date else retraction_rates[row.canal_raw], abs=0.05
        )


def test_held_out_costs_do_not_leak_into_predictions(
    spark, tangled_dir, mart_of, monkeypatch
):
    baseline_df = queries.learn_spot_cost(spark, tangled_dir)
    inflated_cost = expr("costo_usd_real * IF(split = 'test', 1000, 1)")
    perturbed_df = spot_cost.with_train_test_split(
        valid_spots(mart_of(tangled_dir))
    ).withColumns(
        {
            "costo_usd_real": inflated_cost,
            "costo_usd_estimado": inflated_cost,
            "costo_usd_final": inflated_cost,
        }
    )
    monkeypatch.setattr(
        queries, "mart_from_folder", lambda *_: perturbed_df.drop("split")
    )
    cost_columns = ["costo_usd_real", "costo_usd_estimado"]
    assert_same_rows(
        queries.learn_spot_cost(spark, tangled_dir).drop(*cost_columns),
        baseline_df.drop(*cost_columns),
    )


def test_risk_model_auc_and_calibration_on_latest_cycle(spark, sample_dir, warehouse):
    scored = queries.learn_retraction_risk(spark, sample_dir, warehouse.root).toPandas()
    assert scored.risk.between(0, 1).all()
    positive_scores, negative_scores = (
        scored.risk[scored.retracted == label].to_numpy() for label in (True, False)
    )
    auc = (positive_scores[:, None] > negative_scores).mean() + (
        positive_scores[:, None] == negative_scores
    ).mean() / 2
    metrics = load_quality_report(warehouse, retraction_risk.MODEL_NAME).first()
    assert auc >= 0.6 and metrics.converged
    assert metrics.auc == pytest.approx(auc, abs=0.001)
    assert metrics.retraction_rate == len(positive_scores) / (
        len(positive_scores) + len(negative_scores)
    )
    assert 0.5 < metrics.mean_risk / metrics.retraction_rate < 2


def test_latest_file_labels_previous_file_without_changing_risk_scores(
    spark, tangled_dir, tmp_path
):
    def score_previous_file(data_dir):
        return queries.learn_retraction_risk(spark, data_dir).where(
            "archivo_fuente = '20250309'"
        )

    label_by_status = {"retracted": True, "confirmed": False, "slid_out": None}
    expected = {
        tuple(row[name] for name in SPOT_KEY): label_by_status[row["status"]]
        for row in run_sql_statement("reconcile_increment", tangled_dir).to_pylist()
        if row["archivo_dia1"] == "20250309" and row["status"] in label_by_status
    }
    baseline_df = score_previous_file(tangled_dir)
    assert {
        row[:-1]: row[-1]
        for row in collect_sorted_rows(baseline_df, *SPOT_KEY, "retracted")
    } == expected

    downsampled_tables = {
        name: [
            row
            for index, row in enumerate(rows)
            if row.get("archivo_fuente") != "20250310" or index % 2
        ]
        for name, rows in tangled.generate_input_tables(seed=1).items()
    }
    assert_same_rows(
        score_previous_file(write_input_tables(tmp_path, **downsampled_tables)).drop(
            "retracted"
        ),
        baseline_df.drop("retracted"),
    )


def test_clusters_are_compact_and_non_empty(spark, sample_dir):
    brands = queries.cluster_brands_by_mix(spark, sample_dir).toPandas()
    shares = brands[list(brand_segments.SHARE_FEATURES)]
    centroids = shares.groupby(brands.segment).mean()
    squared_distances = ((shares.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert brands.spots.min() == 5
    assert (squared_distances.argmin(axis=1) == brands.segment).mean() >= 0.95
    total_sum_of_squares = ((shares - shares.mean()) ** 2).sum().sum()
    assert (
        squared_distances[numpy.arange(len(brands)), brands.segment].sum()
        <= 0.4 * total_sum_of_squares
    )


def test_five_buying_patterns_produce_five_segments(spark):
    rng = random.Random(8)
    patterns = [(medium, "Primetime") for medium in MEDIA] + [(None, None)]
    rows = [
        make_mart_row(
            marca_comercial=f"{pattern_id}-{brand}",
            medio=medium,
            segmento_horario=daypart,
        )
        for pattern_id, dominant_pattern in enumerate(patterns)
        for brand in range(8)
        for medium, daypart in [dominant_pattern] * 9 + [rng.choice(patterns)]
    ]
    excluded_rows = [make_mart_row(marca_comercial="too few")] * 4 + [
        make_mart_row(marca_comercial=None)
    ] * 5
    segmented = brand_segments.segment_brands(
        brand_segments.compute_buying_mix(create_df(spark, MART, rows + excluded_rows))
    ).collect()
    assert len(segmented) == 40
    assert sorted(
        segment
        for _, segment in {(row.marca_comercial[0], row.segment) for row in segmented}
    ) == [*range(5)]


def test_clustering_handles_fewer_distinct_mixes_than_segments(spark):
    rows = [
        make_mart_row(marca_comercial=brand, medio=medium)
        for brand in "AB"
        for medium in ["RADIO_FM"] * 4 + [None]
    ]
    segmented_df = brand_segments.segment_brands(
        brand_segments.compute_buying_mix(create_df(spark, MART, rows))
    )
    assert (
        collect_sorted_rows(segmented_df, "fm_share", "primetime_share", "segment")
        == [(0.8, 1.0, 0)] * 2
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.learn_spot_cost,
        queries.learn_retraction_risk,
        queries.cluster_brands_by_mix,
        queries.calibrate_market_factor,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_non_convergence_is_reported(spark, tangled_dir, mart_of, caplog):
    model = spot_cost.fit(
        mart_of(tangled_dir).where("costo_usd_real > 0"), max_iterations=1
    )
    assert fitting.check_convergence(model.stages[-1]) == {
        "iterations": 1,
        "converged": False,
    }
    assert "without converging" in caplog.text


def test_hash_slot_count_scales_with_cardinality(spark):
    stations_df = spark.range(50_000).selectExpr("id AS station", "id % 3 AS kind")
    assert fitting.choose_num_hash_slots(stations_df, ["kind"]) == 2**14
    assert fitting.choose_num_hash_slots(stations_df, ["kind", "station"]) == 2**21


@pytest.mark.parametrize(
    "features", [["station", "kind"], ["station", "kind", "length"]]
)
def test_unused_hash_slots_are_dropped_without_changing_predictions(spark, features):
    df = spark.range(300, numPartitions=1).selectExpr(
        "id",
        "string(id % 17) AS station",
        "string(id % 7) AS kind",
        "id % 5 - 1.5d AS length",
        "id % 17 % 2 AS label",
    )
    # Use few slots to force hash collisions, and exclude one station from the training data.
    hasher = FeatureHasher(inputCols=features, outputCol="features", numFeatures=64)
    train_df = df.where("station <> '3'")
    regression = LogisticRegression(regParam=0.1, standardization=False, maxIter=5)
    compact_model = fitting.fit_on_active_slots(hasher, regression, train_df)
    baseline_model = regression.fit(hasher.transform(train_df))

    assert compact_model.stages[-1].numFeatures <= 16 + 7 + 1
    expected = [
        row.probability[1]
        for row in baseline_model.transform(hasher.transform(df)).collect()
    ]
    assert [
        row.probability[1] for row in fitting.apply_model(compact_model, df).collect()
    ] == pytest.approx(expected)
