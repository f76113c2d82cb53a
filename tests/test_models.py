"""Tests for holdout accuracy, absence of data leakage and inference from persisted models."""

import math
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from skyledger.defaults import TRAINING_CUTOFF
from skyledger.forecasts.verification import read_history_and_raw
from skyledger.functions.times import midnight_epoch
from skyledger.models import anomalies, corrections, next_day, zones
from skyledger.models.corrections import RainCalibration, TemperatureCorrection
from skyledger.models.linear import fit_least_squares
from skyledger.sql_checks import load_sql
from tests.comparing import assert_rows, connect_duckdb, rows_of
from tests.samples import START, make_forecast, to_utc_datetime, make_reading, table

SQL = load_sql()
CUTOFF = midnight_epoch(TRAINING_CUTOFF)


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


def query_predictions(data_dir, predictions, sql):
    with connect_duckdb(data_dir) as conn:
        conn.register("predictions", predictions.toArrow())
        return conn.sql(sql).fetchall()[0]


def test_temperature_correction_outperforms_service_on_holdout(
    spark, data_dir, tmp_path
):
    predictions = corrections.correct_forecast_temperature(
        spark, data_dir, path=str(tmp_path)
    )
    forecast_count, prediction_count, *metrics = query_predictions(
        data_dir,
        predictions,
        f"""
        SELECT count(*), count(*) FILTER (isfinite(corrected_temp)), count(observed_temp),
               avg(abs(corrected_temp - observed_temp)), avg(abs(forecast_temp - observed_temp))
        FROM ({SQL["match_forecasts_to_readings"]})
        LEFT JOIN predictions USING (city_id, issued_at, dt, forecast_temp)
        WHERE epoch(issued_at) >= {CUTOFF} AND forecast_temp IS NOT NULL
    """,
    )

    assert forecast_count == prediction_count == predictions.count()
    assert metrics[1] < 0.8 * metrics[2]
    evaluation_df = TemperatureCorrection(spark, str(tmp_path)).evaluation.read()
    assert_rows(evaluation_df, [("mean_absolute_error", *metrics)])


def test_rain_calibration_outperforms_service_and_base_rate(spark, data_dir, tmp_path):
    predictions = corrections.predict_rain(spark, data_dir, path=str(tmp_path))
    example_count, model_brier, service_brier, base_rate_brier = query_predictions(
        data_dir,
        predictions,
        f"""
        SELECT count(*), avg((rain_probability - outcome) ^ 2), avg((pop - outcome) ^ 2),
               var_pop(outcome)
        FROM (
            SELECT p.*, first(rainy ORDER BY abs(r.dt - p.dt), r.dt)::INT AS outcome
            FROM predictions AS p JOIN ({SQL["distinct_readings"]}) AS r
                ON r.id = p.city_id AND r.dt BETWEEN p.dt - 5400 AND p.dt + 5400
            GROUP BY ALL
        )
    """,
    )

    assert model_brier < 0.9 * min(service_brier, base_rate_brier)
    assert all(
        0 <= probability <= 1
        for (probability,) in rows_of(predictions, "rain_probability")
    )
    evaluation_df = RainCalibration(spark, str(tmp_path)).evaluation.read()
    assert_rows(
        evaluation_df, [("brier_score", example_count, model_brier, service_brier)]
    )


def test_next_day_model_outperforms_persistence_baseline(spark, data_dir, tmp_path):
    predictions = next_day.predict_next_day_temperature(
        spark, data_dir, path=str(tmp_path)
    )
    example_count, model_mae, baseline_mae = query_predictions(
        data_dir,
        predictions,
        """
        SELECT count(*), avg(abs(p.next_day_temp - t.day_temp)), avg(abs(p.day_temp - t.day_temp))
        FROM predictions AS p JOIN predictions AS t ON t.id = p.id AND t.date = p.date + 1
    """,
    )

    assert model_mae < 0.9 * baseline_mae
    assert predictions.agg(F.min("date")).first()[0] == TRAINING_CUTOFF - timedelta(
        days=1
    )
    evaluation_df = next_day.NextDayModel(spark, str(tmp_path)).evaluation.read()
    assert_rows(
        evaluation_df, [("mean_absolute_error", example_count, model_mae, baseline_mae)]
    )


@pytest.mark.parametrize("kind", [TemperatureCorrection, RainCalibration])
def test_correction_training_ignores_data_after_cutoff(
    spark, data_root, tmp_path, kind
):
    history, raw = read_history_and_raw(spark, str(data_root / "sf0.001"))
    pre_cutoff_inputs = history.filter(
        col("issued_at") < to_utc_datetime(CUTOFF)
    ), raw.filter(col("dt") < CUTOFF)
    kind(spark, f"{tmp_path}/all").fit(history, raw, TRAINING_CUTOFF)
    kind(spark, f"{tmp_path}/past").fit(*pre_cutoff_inputs, TRAINING_CUTOFF)

    actual_df, expected_df = (
        kind(spark, f"{tmp_path}/{name}").predict(history) for name in ("all", "past")
    )
    assert_rows(actual_df, expected_df.collect())


def test_next_day_prediction_ignores_future_readings(spark, data_root, tmp_path):
    _, raw = read_history_and_raw(spark, str(data_root / "sf0.001"))

    def predict_cutoff_day(readings, name):
        daily_examples = next_day.build_daily_examples(readings)
        model = next_day.NextDayModel(spark, f"{tmp_path}/{name}").fit(
            daily_examples, TRAINING_CUTOFF
        )
        previous_day_df = daily_examples.filter(
            col("date") == TRAINING_CUTOFF - timedelta(days=1)
        )
        return model.predict(previous_day_df).select("id", "next_day_temp")

    expected_rows = predict_cutoff_day(raw.filter(col("dt") < CUTOFF), "past").collect()
    assert expected_rows
    assert_rows(predict_cutoff_day(raw, "all"), expected_rows)


def test_models_fall_back_to_service_forecast_without_training_data(spark, tmp_path):
    row = make_forecast("Alfa", "2023-12-01", city_id=1, temp=7, pop=0.3)
    history = table(spark, "forecast_history", [row])
    empty_readings = table(spark, "raw_readings", [])
    for model_class, expected in ((TemperatureCorrection, 7.0), (RainCalibration, 0.3)):
        model = model_class(spark, f"{tmp_path}/{model_class.__name__}").fit(
            history, empty_readings, TRAINING_CUTOFF
        )
        assert model.predict(history).first()[-1] == pytest.approx(expected)


def test_models_fit_small_training_sets(spark, tmp_path):
    linear_df = spark.range(20).withColumn("label", 3.0 + 2 * col("id"))
    assert fit_least_squares(linear_df, {"x": col("id")})["x"] == pytest.approx(
        2, abs=0.05
    )
    assert fit_least_squares(linear_df.limit(1), {"x": col("id")}) == {
        "intercept": 3,
        "x": 0,
    }

    # It rains in all ten slots with a forecast probability of 0.3, and in none of those with 0.1.
    slots = [(START + n * 10_800, n % 2) for n in range(20)]
    forecasts = [
        make_forecast("A", "2023-11-01", city_id=1, dt=dt, pop=0.1 + is_rainy / 5)
        for dt, is_rainy in slots
    ]
    readings = [
        make_reading(1, dt, main="Rain" if is_rainy else "Clear")
        for dt, is_rainy in slots
    ]
    history = table(spark, "forecast_history", forecasts)
    raw = table(spark, "raw_readings", readings)
    model = RainCalibration(spark, str(tmp_path)).fit(history, raw, TRAINING_CUTOFF)
    assert (
        model.predict(history).filter("pop > 0.2 AND rain_probability > 0.8").count()
        == 10
    )


def test_climate_clusters_are_compact_and_stable_and_support_new_cities(
    spark, data_dir, tmp_path
):
    zones_df = zones.climate_zones(spark, data_dir, str(tmp_path))
    with connect_duckdb(data_dir) as conn:
        expected_features = conn.sql(f"""
            SELECT id, avg(temp), stddev_pop(temp), avg(rainy::INT)
            FROM ({SQL["distinct_readings"]})
            WHERE temp BETWEEN -90 AND 60 GROUP BY id HAVING count(*) >= 10
        """)
        assert_rows(zones_df.drop("zone"), expected_features.fetchall())

    rows = np.array(zones_df.drop("id").collect())
    points = (rows[:, :3] - rows[:, :3].mean(0)) / rows[:, :3].std(0)
    labels = rows[:, 3].astype(int)
    assert set(labels) == set(range(6))
    centroids = np.array([points[labels == label].mean(0) for label in range(6)])
    assert (
        ((points[:, None] - centroids) ** 2).sum(2).argmin(1) == labels
    ).mean() >= 0.97
    assert ((points - centroids[labels]) ** 2).sum() <= 0.4 * (points**2).sum()

    new_city_df = zones_df.drop("zone").orderBy("id").limit(1).withColumn("id", lit(-1))
    assignments = zones.ClimateZones(spark, str(tmp_path)).assign(new_city_df)
    assert assignments.first()["zone"] == zones_df.orderBy("id").first()["zone"]


def test_identical_cities_share_one_zone(spark, tmp_path):
    rows = [
        make_reading(city_id, START + step, 0.1)
        for city_id in (1, 2)
        for step in range(10)
    ]
    features = zones.compute_climate_features(table(spark, "raw_readings", rows))
    assignments = (
        zones.ClimateZones(spark, str(tmp_path)).fit(features).assign(features)
    )
    assert rows_of(assignments, "id", "zone") == [(1, 0), (2, 0)]


def test_multivariate_anomaly_ranks_first_and_sensor_faults_do_not(spark, tmp_path):
    def make_daily_reading(city_id, day, **overrides):
        # In the baseline data, humidity falls as temperature rises and wind speed is constant.
        temp_factor = math.sin(day)
        baseline = {
            "temp": 10 * city_id + 5 * temp_factor,
            "humidity": round(60 - 20 * temp_factor),
            "speed": 2.0,
        }
        return make_reading(
            city_id,
            START + day * 86400,
            pressure=1010 + day % 3,
            **baseline | overrides,
        )

    rows = [
        make_daily_reading(city_id, day) for city_id in (1, 2) for day in range(29)
    ] + [make_daily_reading(3, 0)]
    rows += [
        make_daily_reading(1, 29, temp=14.0, humidity=76),
        make_daily_reading(2, 29, speed=15.0),
    ]
    rows += [
        make_daily_reading(1, 5, temp=-999.0),
        make_daily_reading(2, 30, temp=293.15),
        make_reading(None, START),
    ]
    daily_means = anomalies.compute_daily_measure_means(
        table(spark, "raw_readings", rows)
    )

    ranked = (
        anomalies.CityNormals(spark, str(tmp_path)).fit(daily_means).rank(daily_means)
    )

    assert ranked.count() == 61
    humidity_anomaly, wind_anomaly, single_day_row = (
        ranked.filter("city_rank = 1").orderBy("id").collect()
    )
    assert (single_day_row["id"], single_day_row["score"]) == (3, 0)
    assert humidity_anomaly["date"] == wind_anomaly["date"] == date(2023, 11, 30)
    assert abs(humidity_anomaly["departure"]) < 1.5 < 4 < humidity_anomaly["score"]
    assert wind_anomaly["main_measure"] == "speed" and wind_anomaly["departure"] > 4
