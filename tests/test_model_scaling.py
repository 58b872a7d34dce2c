"""Tests that limit shuffles, recomputation and disk usage in preparation, training and scoring. All data is synthetic."""

import re
import threading
from datetime import timedelta
from functools import partial
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, when

from hazecast.domain import LABEL, NUMERIC_PREDICTORS, SPLIT_DATE
from hazecast.models import binning, growing, lineup, newton, packing
from hazecast.models.encoding import FeatureEncoder, filter_split
from hazecast.models.training import TrainingSettings, TrainingSet
from hazecast.operators import quantiles
from hazecast.operators.imputation import MedianCascade
from hazecast.plans import datasets, model_choice, modelling, next_day, study
from hazecast.sources.records import read_records
from hazecast.storage.output import OutputFolder
from hazecast.storage.scratch import get_shared_folder
from tests.support import (
    assert_same_rows,
    session_settings,
    measure_shuffle_sizes,
    write_tables,
)

SMALL_MODEL_SETTINGS = TrainingSettings(tree_depth=2, forest_depth=2, forest_trees=4)


@pytest.fixture(scope="module")
def records_dir(tmp_path_factory) -> str:
    records = [
        {
            "row_id": station * 100 + day,
            "obs_date": SPLIT_DATE + timedelta(day - 45),
            "station": f"Site {station}",
            "district": f"Ward {(station + day // 30) % 4}" if day % 11 else None,
            "daily_max_aqhi": float((station + day * day) % 10),
            "daily_mean_wspd": float(day % 7) if day % 5 else None,
            LABEL: int((station + day) % 3 == 0),
        }
        for station in range(12)
        for day in range(60)
    ]
    return write_tables(tmp_path_factory.mktemp("records"), station_days=records)


@pytest.fixture(scope="module")
def dataset(spark, records_dir):
    return datasets.read_dataset(spark, records_dir, SPLIT_DATE)


@pytest.fixture(scope="module")
def encoder(dataset) -> FeatureEncoder:
    return FeatureEncoder.fit(dataset)


def test_read_dataset_leaves_no_intermediate_staging_dirs(spark, records_dir):
    shared_dir = Path(urlparse(get_shared_folder(spark)).path)
    existing_dirs = set(shared_dir.glob("staged*"))
    dataset = datasets.read_dataset(spark, records_dir, SPLIT_DATE)
    assert set(shared_dir.glob("staged*")) - existing_dirs == {
        Path(urlparse(file).path).parent for file in dataset.inputFiles()
    }


def test_training_rows_are_shuffled_once(spark, dataset, encoder):
    shuffle_sizes = measure_shuffle_sizes(
        spark, lambda: TrainingSet.prepare(dataset, encoder=encoder)
    )
    assert shuffle_sizes.count(filter_split(dataset, "train").count()) == 1


def test_partitioning_by_station_preserves_slots_for_null_unseen_and_duplicate_categories(
    dataset, encoder
):
    station = when(col("row_id") % 7 > 1, col("station")).when(
        col("row_id") % 7 == 1, "Unseen"
    )
    edge_case_df = dataset.withColumn("station", station).unionByName(dataset)
    assert_same_rows(
        encoder.with_slots_by_station(edge_case_df, 3), encoder.with_slots(edge_case_df)
    )


def test_batch_tree_fit_bins_rows_once_and_matches_individual_fit(dataset, encoder):
    training_set = TrainingSet.prepare(dataset, encoder=encoder)
    candidates = lineup.with_settings(
        [lineup.TREE, lineup.FOREST, lineup.BALANCED_FOREST], SMALL_MODEL_SETTINGS
    )
    with patch.object(
        binning, "learn_thresholds", wraps=binning.learn_thresholds
    ) as thresholds_spy:
        batch_models = lineup.fit_each(training_set, candidates)
    assert thresholds_spy.call_count == 1
    assert (
        batch_models[-1].fitted.to_arrow()
        == candidates[-1].fit(training_set).fitted.to_arrow()
    )


def test_batch_scoring_shares_shuffles_and_matches_individual_scoring(
    spark, dataset, encoder
):
    candidates = lineup.with_settings(
        [lineup.LOGISTIC, lineup.TREE, lineup.BALANCED_LOGISTIC], SMALL_MODEL_SETTINGS
    )
    models = lineup.fit_all(TrainingSet.prepare(dataset, encoder=encoder), candidates)
    batch_df = lineup.score_all(dataset, encoder, models)
    expected_df = dataset
    assert measure_shuffle_sizes(spark, batch_df.collect).count(dataset.count()) == 2
    for candidate, model in models.items():
        expected_df = model.score(expected_df, candidate.column)
    assert_same_rows(batch_df, expected_df, tolerance=0)


def test_hyperparameter_search_shuffles_validation_rows_twice_regardless_of_grid_size(
    spark, records_dir
):
    ranked_rows = []
    options = {
        "inverse_penalties": (0.01, 1.0),
        "depths": (1,),
        "settings": SMALL_MODEL_SETTINGS,
    }
    search = partial(model_choice.model_settings_search, spark, records_dir, **options)
    shuffle_sizes = measure_shuffle_sizes(
        spark, lambda: ranked_rows.extend(search().collect())
    )
    assert shuffle_sizes.count(ranked_rows[0].n_valid) == 2


def test_logistic_scoring_does_not_shuffle_predictor_columns(
    spark, dataset, encoder, capsys
):
    model = lineup.LOGISTIC.fit(TrainingSet.prepare(dataset, encoder=encoder))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        model.score(dataset).select("row_id", "prob").explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert exchange_inputs and not any("aqhi" in columns for columns in exchange_inputs)


def test_history_is_computed_once_for_training_and_forecasting(
    spark, records_dir, tmp_path
):
    records_df = read_records(spark, records_dir)
    output = OutputFolder(spark, str(tmp_path))
    history_shuffle_sizes = measure_shuffle_sizes(
        spark, datasets.build_history(records_df).collect
    )
    job_shuffle_sizes = measure_shuffle_sizes(
        spark, lambda: next_day.next_day_forecast(spark, records_dir, str(tmp_path))
    )
    assert job_shuffle_sizes.count(records_df.count()) == len(history_shuffle_sizes)
    assert_same_rows(
        output.read("forecasts"), next_day.Forecaster.load(output).forecast(records_df)
    )


def test_logistic_coefficients_shuffles_training_rows_once(spark, records_dir, dataset):
    shuffle_sizes = measure_shuffle_sizes(
        spark, lambda: modelling.logistic_coefficients(spark, records_dir)
    )
    assert shuffle_sizes.count(filter_split(dataset, "train").count()) == 1


def test_risk_experiment_bins_rows_once_for_all_tree_models(spark, records_dir):
    with patch.object(
        binning, "learn_thresholds", wraps=binning.learn_thresholds
    ) as thresholds_spy:
        ranking_df = modelling.risk_experiment(
            spark, records_dir, settings=SMALL_MODEL_SETTINGS
        )
    assert thresholds_spy.call_count == 1 and ranking_df.count() == len(
        lineup.MODEL_CANDIDATES
    )


def test_saved_model_scores_shuffles_test_rows_twice_each_for_fitted_and_loaded_models(
    spark, records_dir, dataset
):
    shuffle_sizes = measure_shuffle_sizes(
        spark,
        lambda: model_choice.saved_model_scores(
            spark, records_dir, settings=SMALL_MODEL_SETTINGS
        ),
    )
    assert shuffle_sizes.count(filter_split(dataset, "test").count()) == 4


def test_batch_fit_packs_rows_once_shares_passes_and_matches_individual_fits(
    dataset, encoder
):
    training_set = TrainingSet.prepare(dataset, encoder=encoder)
    candidates = lineup.with_settings(
        lineup.MODEL_CANDIDATES,
        TrainingSettings(tree_depth=2, forest_depth=3, forest_trees=4),
    )
    with (
        patch(
            "hazecast.models.training.pack_rows", wraps=packing.pack_rows
        ) as pack_spy,
        patch.object(
            growing, "_candidates", wraps=growing._candidates
        ) as tree_level_spy,
        patch.object(newton, "_add_up", wraps=newton._add_up) as newton_pass_spy,
    ):
        batch_models = lineup.fit_each(training_set, candidates)
    assert (
        pack_spy.call_count,
        tree_level_spy.call_count,
        len(newton_pass_spy.call_args_list[0].args[1]),
    ) == (1, 3, 2)
    logistic_model, *tree_models = (
        candidate.fit(training_set) for candidate in candidates[3:]
    )
    assert_same_rows(batch_models[3].to_table(), logistic_model.to_table())
    assert [model.fitted.to_arrow() for model in batch_models[4:]] == [
        model.fitted.to_arrow() for model in tree_models
    ]


def test_median_imputation_avoids_global_sort_for_many_districts_with_few_distinct_medians(
    spark,
):
    n_districts = 2 * quantiles.MAX_BUFFERED_VALUES
    wind_df = spark.range(n_districts).selectExpr(
        "id AS district", "nullif(id % 4, 0) * 1.5D AS wind"
    )
    with patch.object(
        quantiles, "_select_by_rank", wraps=quantiles._select_by_rank
    ) as sort_spy:
        imputer = MedianCascade.fit(wind_df, ["wind"], [["district"], []])
    assert not sort_spy.called
    assert sorted(imputer.fill(wind_df.filter("district < 4")).collect()) == [
        (0, 3.0),
        (1, 1.5),
        (2, 3.0),
        (3, 4.5),
    ]


def test_saved_model_scores_are_staged_once_without_predictor_columns(
    spark, records_dir, dataset
):
    with patch.object(model_choice, "staged", wraps=model_choice.staged) as staged_spy:
        scores_df = model_choice.saved_model_scores(
            spark, records_dir, settings=SMALL_MODEL_SETTINGS
        )
    assert staged_spy.call_count == 1 and not set(
        staged_spy.call_args.args[0].columns
    ) & set(NUMERIC_PREDICTORS)
    assert (
        scores_df.filter("prob = fitted_prob").count()
        == len(lineup.MODEL_CANDIDATES) * filter_split(dataset, "test").count()
    )


def test_study_runs_experiment_concurrently_with_exports(spark, tmp_path):
    experiment_started = threading.Event()
    wait_results = []

    def fake_export(*_) -> None:
        wait_results.append(experiment_started.wait(timeout=180))

    with (
        patch.object(study.master, "export_master", fake_export),
        patch.object(study, "export_model_ready", fake_export),
        patch.object(study, "run_experiment", lambda *_: experiment_started.set()),
    ):
        study.raw_to_risk_report(spark, write_tables(tmp_path))
    assert wait_results == [True, True]
