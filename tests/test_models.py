"""Tests for the classifiers against an exact reference solver and on the held-out test period."""

from datetime import date, timedelta
from functools import cache
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    count_distinct,
    date_from_unix_date,
    lit,
    pmod,
    when,
)

from hazecast.domain import HISTORY_COLUMNS, LABEL, NUMERIC_PREDICTORS
from hazecast.models import training, trees
from hazecast.models.encoding import FeatureEncoder
from hazecast.models.lineup import BALANCED_FOREST, BALANCED_LOGISTIC, TREE
from hazecast.models.logistic import LogisticModel
from hazecast.models.store import ModelStore
from hazecast.models.training import TrainingSettings
from hazecast.plans import datasets, model_choice, modelling, next_day, study
from hazecast.plans.datasets_sql import FEATURE_MATRIX, HISTORY_FEATURES, MODEL_DATASETS
from hazecast.storage.output import OutputFolder
from hazecast.streaming.forecasts import stream_risk_scoring
from tests.support import area_under_roc, load_table, run_sql, write_tables

MODEL_FAMILIES = ["Logistic Regression", "Decision Tree", "Random Forest"]
MODEL_NAMES = [*MODEL_FAMILIES, *(f"{family} (balanced)" for family in MODEL_FAMILIES)]


class ReferenceFeatureMatrix:
    """Feature matrix built from the reference SQL and indexed by ``row_id``, with an exact logistic solver."""

    def __init__(self, data_dir: str):
        self.rows = run_sql(data_dir, FEATURE_MATRIX).to_pandas().set_index("row_id")
        indicators = [
            pd.get_dummies(self.rows[name])
            for name in ("district_feature", "station_feature")
        ]
        self.features = pd.concat(
            [self.rows[list(NUMERIC_PREDICTORS)], *indicators], axis=1
        ).astype(float)
        self.train, self.test = (
            self.rows[self.rows.split == split] for split in ("train", "test")
        )
        self.baseline_area = area_under_roc(self.test[LABEL], self.test.daily_max_aqhi)

    def weights(self, weighting: str) -> pd.Series:
        class_counts = self.train.groupby(LABEL)[LABEL].transform("size")
        return (
            len(self.train) / 2 / class_counts
            if weighting == "balanced"
            else class_counts / class_counts
        )

    @cache
    def logistic(self, weighting: str) -> tuple[pd.Series, pd.Series]:
        """Fit L2-regularised logistic regression by Newton's method and return coefficients and probabilities."""
        design = self.features.assign(intercept=1.0)
        x = design.loc[self.train.index].to_numpy()
        y = self.train[LABEL].to_numpy()
        w = self.weights(weighting).to_numpy()
        beta = np.zeros(x.shape[1])
        penalty = np.diag([1.0] * (x.shape[1] - 1) + [0.0])
        for _ in range(25):
            p = 1 / (1 + np.exp(-x @ beta))
            beta -= np.linalg.solve(
                (x.T * (w * p * (1 - p))) @ x + penalty,
                x.T @ (w * (p - y)) + penalty @ beta,
            )
        return pd.Series(beta[:-1], self.features.columns), 1 / (
            1 + np.exp(-design @ beta)
        )


@pytest.fixture(scope="module")
def matrix(sample_dir) -> ReferenceFeatureMatrix:
    return ReferenceFeatureMatrix(sample_dir)


def scores_by_weighting(df, matrix: ReferenceFeatureMatrix) -> dict[str, pd.DataFrame]:
    scores = {
        weighting: group.set_index("row_id")
        for weighting, group in df.toPandas().groupby("weighting")
    }
    assert set(scores) == {"plain", "balanced"}
    for group in scores.values():
        assert (
            group[["split", LABEL]]
            .sort_index()
            .equals(matrix.rows[["split", LABEL]].sort_index())
        )
        assert group.prob.between(0, 1).all()
        assert (group.pred == (group.prob >= 0.5)).all()
    return scores


def assert_consistent_metrics(result: pd.DataFrame) -> None:
    assert (result.tn + result.fp + result.fn + result.tp == result.n_test).all()
    assert (result.fn + result.tp == result.n_positive).all()
    assert np.allclose(result.recall, result.tp / result.n_positive, atol=5.1e-5)
    assert np.allclose(
        result.accuracy, (result.tp + result.tn) / result.n_test, atol=5.1e-5
    )


def assert_ranked_comparison(ranking: pd.DataFrame) -> pd.DataFrame:
    assert_consistent_metrics(ranking)
    comparison = ranking.set_index("model").loc[MODEL_NAMES]
    sorted_by_metrics = comparison.sort_values(
        ["recall", "f1", "roc_auc"], ascending=False, kind="stable"
    )
    assert list(sorted_by_metrics.rank_no) == [1, 2, 3, 4, 5, 6]
    return comparison


@pytest.mark.parametrize("long_form", [False, True])
def test_encoded_exports_match_feature_matrix(spark, mixed_dir, tmp_path, long_form):
    expected = ReferenceFeatureMatrix(mixed_dir)
    datasets.model_datasets(spark, mixed_dir, str(tmp_path), long_form=long_form)
    output = OutputFolder(spark, str(tmp_path))
    feature_names = [
        row.feature for row in output.read("feature_slots").orderBy("slot").collect()
    ]
    assert feature_names == list(expected.features.columns)
    for split, split_df in {"train": expected.train, "test": expected.test}.items():
        stored = output.read(f"{split}_predictors").collect()
        predictors = {
            row.row_id: (
                np.zeros(len(feature_names)) if long_form else row.features.toArray()
            )
            for row in stored
        }
        for row in stored if long_form else ():
            predictors[row.row_id][feature_names.index(row.feature)] = row.value
        assert (
            dict(output.read(f"{split}_labels").collect()) == split_df[LABEL].to_dict()
        )
        assert len(predictors) == len(split_df)
        assert np.allclose(
            [predictors[row_id] for row_id in split_df.index],
            expected.features.loc[split_df.index],
        )


def test_logistic_scores_match_reference_solver(spark, mixed_dir):
    matrix = ReferenceFeatureMatrix(mixed_dir)
    for weighting, scores in scores_by_weighting(
        modelling.logistic_scores(spark, mixed_dir), matrix
    ).items():
        assert (scores.prob - matrix.logistic(weighting)[1]).abs().max() < 0.005


def test_logistic_coefficients_match_reference_solver(spark, sample_dir, matrix):
    result = (
        modelling.logistic_coefficients(spark, sample_dir)
        .toPandas()
        .sort_values("rank_no")
        .set_index("feature")
    )
    expected, _ = matrix.logistic("balanced")
    assert sorted(result.index) == sorted(expected.index)
    assert (result.coefficient - expected).abs().max() < 0.01
    assert result.coefficient.is_monotonic_decreasing
    assert (
        list(result.in_top)
        == list(result.in_bottom)[::-1]
        == [rank < 15 for rank in range(len(result))]
    )


def test_tree_leaf_probability_equals_weighted_positive_rate(spark, sample_dir, matrix):
    for weighting, scores in scores_by_weighting(
        modelling.tree_scores(spark, sample_dir), matrix
    ).items():
        train = scores.loc[matrix.train.index].assign(weight=matrix.weights(weighting))
        assert 16 < scores.prob.nunique() <= 32
        for prob, leaf in train.groupby("prob"):
            assert prob == pytest.approx(
                np.average(leaf[LABEL], weights=leaf.weight), abs=1e-6
            )
        assert (
            area_under_roc(matrix.test[LABEL], scores.prob[matrix.test.index])
            >= matrix.baseline_area - 0.1
        )


def make_synthetic_dataset(spark, n_rows: int, **columns):
    """Build a synthetic training DataFrame whose numeric predictors are 0 unless overridden in ``columns``."""
    defaults = {
        "split": lit("train"),
        "district": lit("Harbour"),
        "obs_date": date_from_unix_date(col("id").cast("int")),
    }
    return spark.range(n_rows).withColumns(
        dict.fromkeys(NUMERIC_PREDICTORS, lit(0.0)) | defaults | columns
    )


def test_tree_splits_on_rare_stations_that_sampling_would_miss(spark):
    is_rare = col("id") < 10
    station = when(is_rare, concat(lit("Rare "), col("id") % 5)).otherwise("Common")
    dataset = make_synthetic_dataset(
        spark, 120_000, station=station, **{LABEL: is_rare.cast("int")}
    )
    training_set = training.TrainingSet.prepare(dataset)
    scored = trees.TreeModel.fit_tree(training_set, balanced=False).score(
        dataset.where("id < 20")
    )
    assert all(row.prob == pytest.approx(row[LABEL]) for row in scored.collect())
    assert training_set.for_trees(False, max_rows=5000).count() == pytest.approx(
        5000, rel=0.05
    )


def test_tree_trains_on_all_rows_with_high_cardinality_stations(spark):
    station_no = col("id") % 30_000
    label = (station_no == 7) | (pmod(F.hash("id"), lit(10)) < col("id") % 3)
    columns = {
        "station": station_no.cast("string"),
        "rain_mm": col("id") % 3 * 1.0,
        LABEL: label.cast("int"),
    }
    dataset = make_synthetic_dataset(spark, 1_200_000, **columns)
    tree = trees.TreeModel.fit_tree(
        training.TrainingSet.prepare(dataset), False, TrainingSettings(tree_depth=3)
    )
    leaves = tree.score(dataset).groupBy("prob").agg(avg(LABEL), count("*")).collect()
    assert all(
        prob == pytest.approx(positive_rate, abs=1e-12)
        for prob, positive_rate, _ in leaves
    )
    assert (1.0, 1.0, 40) in leaves


@pytest.mark.parametrize("balanced", [False, True])
def test_tree_splits_minimise_gini_impurity(spark, balanced):
    def hash_bucket(salt: int, n_buckets: int):
        return pmod(F.hash("id", lit(salt)), lit(n_buckets))

    label = (
        hash_bucket(4, 60)
        < hash_bucket(1, 9) + hash_bucket(2, 20) / 2 + hash_bucket(3, 12) % 4 * 4
    )
    numeric_columns = {
        "rain_mm": hash_bucket(1, 9) - 4.0,
        "lag1_aqhi": hash_bucket(2, 20) / 4,
    }
    dataset = make_synthetic_dataset(
        spark,
        3000,
        station=hash_bucket(3, 12).cast("string"),
        **numeric_columns,
        **{LABEL: label.cast("int")},
    )
    training_set = training.TrainingSet.prepare(dataset)
    scored = (
        trees.TreeModel.fit_tree(training_set, balanced, TrainingSettings(tree_depth=3))
        .score(dataset)
        .toPandas()
    )
    features = np.hstack(
        [scored[list(numeric_columns)], pd.get_dummies(scored.station, drop_first=True)]
    ).T
    split_masks = [
        feature > value for feature in features for value in np.unique(feature)
    ]
    labels = scored[LABEL].to_numpy()
    weights = 1 / np.bincount(labels)[labels] if balanced else np.ones(len(labels))

    def impurity(mask: np.ndarray) -> float:
        return np.bincount(labels[mask], weights[mask], 2).prod() / (
            weights[mask].sum() or 1
        )

    leaves = [np.full(len(labels), True)]
    for _ in range(3):
        splits_by_leaf = (
            [(leaf & mask, leaf & ~mask) for mask in split_masks] for leaf in leaves
        )
        leaves = [
            child
            for splits in splits_by_leaf
            for child in min(splits, key=lambda pair: sum(map(impurity, pair)))
        ]
    for leaf in leaves:
        assert np.allclose(
            scored.prob[leaf],
            np.average(labels[leaf], weights=weights[leaf]),
            rtol=0,
            atol=1e-12,
        )


def test_forest_maintains_auc_with_over_a_thousand_stations(spark, sample_dir, matrix):
    # Hash the sample rows across synthetic stations.
    station = (F.abs(F.hash("row_id")) % 1100).cast("string")
    dataset = datasets.read_dataset(spark, sample_dir, date(2025, 9, 5)).withColumn(
        "station", station
    )
    forest = trees.TreeModel.fit_forest(
        training.TrainingSet.prepare(dataset), balanced=True
    )
    assert (
        forest.fitted.getNumTrees == 200
        and forest.fitted.numFeatures == forest.encoder.n_features > 1100
    )
    prob = forest.score(dataset).toPandas().set_index("row_id").prob
    assert np.average(
        prob[matrix.train.index], weights=matrix.weights("balanced")
    ) == pytest.approx(0.5, abs=0.08)
    assert (
        area_under_roc(matrix.test[LABEL], prob[matrix.test.index])
        >= matrix.baseline_area - 0.05
    )


def test_logistic_converges_in_few_spark_jobs_with_thousands_of_stations(spark):
    station_no = col("id") % 3000
    label = pmod(F.hash("id"), lit(30)) < station_no % 5 + col("id") % 7
    categorical_columns = {
        "station": station_no.cast("string"),
        "district": (station_no % 40).cast("string"),
    }
    dataset = make_synthetic_dataset(
        spark,
        60_000,
        **categorical_columns,
        rain_mm=col("id") % 7 * 50.0,
        **{LABEL: label.cast("int")},
    )
    training_set = training.TrainingSet.prepare(dataset)
    sc = spark.sparkContext
    sc.setJobGroup("regression", "one fit")
    try:
        model = LogisticModel.fit(training_set, balanced=False)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup("regression")) < 25

    # At the optimum, each station's coefficient equals the sum of its residuals (label - probability).
    by_station = model.score(dataset).groupBy(
        concat(lit("station_"), "station").alias("feature")
    )
    residual_sums = by_station.agg(F.sum(col(LABEL) - col("prob")).alias("excess"))
    joined = residual_sums.join(model.coefficients(), "feature").toPandas()
    assert len(joined) == 2999 and np.allclose(
        joined.excess, joined.coefficient, rtol=0, atol=1e-3
    )


def test_long_format_export_supports_thousands_of_features(spark):
    dataset = make_synthetic_dataset(
        spark, 3001, station=col("id").cast("string"), rain_mm=lit(2.0)
    )
    counts = (
        FeatureEncoder.fit(dataset)
        .long_features(dataset, ["id"])
        .groupBy("value")
        .agg(count_distinct("feature"))
    )
    assert dict(counts.collect()) == {1.0: 3000, 2.0: 1}


def test_forests_are_calibrated_with_test_auc_near_baseline(spark, sample_dir, matrix):
    for weighting, scores in scores_by_weighting(
        modelling.forest_scores(spark, sample_dir), matrix
    ).items():
        bias = np.average(
            scores.prob[matrix.train.index] - matrix.train[LABEL],
            weights=matrix.weights(weighting),
        )
        assert abs(bias) < 0.08
        assert (
            area_under_roc(matrix.test[LABEL], scores.prob[matrix.test.index])
            >= matrix.baseline_area - 0.05
        )


def test_forest_is_invariant_to_test_labels_and_row_order(
    spark, mixed_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(training, "_TREE_CELLS_PER_PARTITION", 3000)
    perturbed_days = load_table(mixed_dir, "station_days")[::-1]
    for day in perturbed_days:
        if day[LABEL] is not None and (day["obs_date"] or date.min) >= date(2025, 9, 5):
            day[LABEL] = 1 - day[LABEL]
    original, perturbed = (
        modelling.forest_error_analysis(spark, data_dir)
        .toPandas()
        .set_index("row_id")
        .sort_index()
        for data_dir in (mixed_dir, write_tables(tmp_path, station_days=perturbed_days))
    )
    assert list(original.index) == sorted(ReferenceFeatureMatrix(mixed_dir).test.index)
    assert np.allclose(original.prob, perturbed.prob, rtol=0, atol=1e-12)
    error_types = {
        (0, 0): "correct",
        (1, 1): "correct",
        (1, 0): "false_negative",
        (0, 1): "false_positive",
    }
    assert list(original.error_type) == [
        error_types[pair] for pair in zip(original[LABEL], original.pred, strict=True)
    ]


def test_forest_importances_rank_most_correlated_predictor_in_top_five(
    spark, sample_dir, matrix
):
    result = (
        modelling.forest_importances(spark, sample_dir)
        .toPandas()
        .sort_values("rank_no")
        .set_index("feature")
    )
    assert sorted(result.index) == sorted(matrix.features.columns)
    assert result.importance.sum() == pytest.approx(1)
    assert result.importance.is_monotonic_decreasing
    assert result.importance.min() >= 0
    assert result.in_top.sum() == 20
    assert (
        result.rank_no[
            matrix.train[list(NUMERIC_PREDICTORS)]
            .corrwith(matrix.train[LABEL])
            .abs()
            .idxmax()
        ]
        <= 5
    )


def test_forest_trains_without_categorical_features(spark, mixed_dir):
    importances = modelling.forest_importances(spark, mixed_dir, categorical=())
    assert sorted(row.feature for row in importances.collect()) == sorted(
        NUMERIC_PREDICTORS
    )


def test_lower_thresholds_never_reduce_positive_predictions(spark, sample_dir, matrix):
    result = (
        modelling.threshold_tuning(spark, sample_dir)
        .toPandas()
        .sort_values("threshold", ascending=False)
    )
    assert_consistent_metrics(result)
    assert set(result.model) == {MODEL_NAMES[3], MODEL_NAMES[5]}
    for _, model_metrics in result.groupby("model"):
        assert list(model_metrics.threshold) == [0.5, 0.4, 0.3, 0.2]
        assert model_metrics.tp.is_monotonic_increasing
        assert model_metrics.fp.is_monotonic_increasing
    expected_auc = area_under_roc(
        matrix.test[LABEL], matrix.logistic("balanced")[1][matrix.test.index]
    )
    assert np.allclose(
        result[result.model == MODEL_NAMES[3]].roc_auc, expected_auc, atol=1e-3
    )


def test_experiment_ranks_six_models_and_writes_outputs(
    spark, sample_dir, matrix, tmp_path
):
    comparison = assert_ranked_comparison(
        modelling.risk_experiment(spark, sample_dir, str(tmp_path)).toPandas()
    )
    assert set(zip(comparison.n_train, comparison.n_test, strict=True)) == {
        (len(matrix.train), len(matrix.test))
    }
    assert (comparison.roc_auc >= matrix.baseline_area - 0.1).all()
    assert (comparison.recall.to_numpy()[3:] >= comparison.recall.to_numpy()[:3]).all()

    output = OutputFolder(spark, str(tmp_path))
    assert [row.model for row in output.read("comparison").collect()] == MODEL_NAMES
    assert (
        output.read("reports/best_model").first().model == comparison.rank_no.idxmin()
    )
    n_features = len(matrix.features.columns)
    expected_counts = {
        "threshold_tuning": 8,
        "reports/per_class": 24,
        "forest_errors": len(matrix.test),
    }
    expected_counts |= {
        "forest_importances": n_features,
        "logistic_coefficients": n_features,
    }
    assert {
        name: output.read(name).count() for name in expected_counts
    } == expected_counts

    store = ModelStore(output)
    scored = output.read("test_scores")
    assert store.load().candidate.name == comparison.rank_no.idxmin()
    for candidate in (BALANCED_LOGISTIC, TREE, BALANCED_FOREST):
        rescored = store.load(candidate.key).predict(scored).toPandas()
        assert len(rescored) == len(matrix.test) and np.allclose(
            rescored.prob, rescored[candidate.column], rtol=0, atol=1e-12
        )


def test_loaded_models_match_fitted_scores_and_best_has_highest_recall(
    spark, mixed_dir, tmp_path
):
    fast_settings = TrainingSettings(inverse_penalty=0.001, forest_trees=3)
    scores = model_choice.saved_model_scores(
        spark, mixed_dir, str(tmp_path), settings=fast_settings, threshold=0.4
    ).toPandas()
    assert scores.groupby("model").size().to_dict() == dict.fromkeys(
        MODEL_NAMES, len(ReferenceFeatureMatrix(mixed_dir).test)
    )
    assert np.allclose(scores.prob, scores.fitted_prob, rtol=0, atol=1e-12)
    assert (scores.pred == (scores.prob >= 0.4)).all()
    best = ModelStore(OutputFolder(spark, str(tmp_path))).load()
    recalls = scores[scores[LABEL] == 1].groupby("model").pred.mean()
    assert (
        set(scores[scores.is_best].model) == {best.candidate.name}
        and recalls[best.candidate.name] == recalls.max()
    )
    assert (best.threshold, best.candidate.settings) == (0.4, fast_settings)


def test_hyperparameter_search_validates_on_latest_training_dates_and_tests_only_best_model(
    spark, sample_dir, matrix, tmp_path
):
    results = model_choice.model_settings_search(
        spark, sample_dir, str(tmp_path), settings=TrainingSettings(forest_trees=5)
    )
    train = run_sql(
        sample_dir, f"FROM ({MODEL_DATASETS}) WHERE split = 'train'"
    ).to_pandas()
    ranked = results.toPandas().sort_values("rank_no")
    dates = sorted(set(train.obs_date))
    validation = train[train.obs_date >= dates[len(dates) * 4 // 5]]
    expected_counts = (
        len(matrix.train) - len(validation),
        len(validation),
        validation[LABEL].sum(),
    )
    assert (
        list(zip(ranked.n_fit, ranked.n_valid, ranked.n_positive, strict=True))
        == [expected_counts] * 6
    )
    assert (
        ranked.recall.is_monotonic_decreasing
        and (ranked.roc_auc > 0.5).all()
        and ranked.roc_auc.nunique() == 6
    )
    assert list(ranked.test_roc_auc.notna()) == [True] + [False] * 5

    test = datasets.read_dataset(spark, sample_dir, date(2025, 9, 5)).where(
        "split = 'test'"
    )
    scored = (
        ModelStore(OutputFolder(spark, str(tmp_path))).load().predict(test).toPandas()
    )
    assert area_under_roc(scored[LABEL], scored.prob) == pytest.approx(
        ranked.test_roc_auc.iloc[0], abs=5.1e-5
    )


def test_end_to_end_study_trains_once_and_reuses_outputs_on_rerun(
    spark, sample_dir, tmp_path
):
    first_run, second_run = (
        study.raw_to_risk_report(
            spark, sample_dir, str(tmp_path), categorical=["district"]
        ).toPandas()
        for _ in range(2)
    )
    comparison = assert_ranked_comparison(first_run)
    output = OutputFolder(spark, str(tmp_path))
    days = output.read("model_ready").toPandas().dropna(subset=list(HISTORY_COLUMNS))
    test = days[days.obs_date >= date(2025, 9, 5)]
    assert set(zip(comparison.n_train, comparison.n_test, strict=True)) == {
        (len(days) - len(test), len(test))
    }
    assert (
        comparison.recall.to_numpy()[3:] >= comparison.recall.to_numpy()[:3]
    ).all() and (comparison.roc_auc > 0.5).all()
    non_tree_aucs = comparison.roc_auc[~comparison.index.str.contains("Tree")]
    assert (
        non_tree_aucs
        >= area_under_roc(test[LABEL], test.daily_max_aqhi.fillna(0)) - 0.1
    ).all()
    exported_features, model_features = (
        set(output.read(name).toPandas().feature)
        for name in ("feature_slots", "forest_importances")
    )
    assert exported_features == model_features and not any(
        name.startswith("station") for name in model_features
    )
    assert first_run.equals(second_run)
    assert not list(Path(tmp_path).rglob("v000002"))


def test_streaming_scores_match_reference_solver_and_are_written_exactly_once(
    spark, sample_dir, matrix, tmp_path
):
    stream_risk_scoring(spark, sample_dir, str(tmp_path))
    scores = (
        stream_risk_scoring(spark, sample_dir, str(tmp_path))
        .toPandas()
        .set_index("row_id")
    )
    assert sorted(scores.index) == sorted(matrix.test.index)
    assert (
        scores.prob - matrix.logistic("balanced")[1][scores.index]
    ).abs().max() < 0.005


def test_forecast_scores_latest_day_per_station_including_unlabelled(
    spark, sample_dir, matrix, tmp_path
):
    # A renamed, unlabelled copy of a station is unseen in training, so it is scored as the reference category.
    records = load_table(sample_dir, "station_days")
    latest_days_sql = f"FROM ({HISTORY_FEATURES}) QUALIFY obs_date = max(obs_date) OVER (PARTITION BY station)"
    latest = run_sql(sample_dir, latest_days_sql).to_pandas().set_index("station")
    labelled = latest[latest.row_id.isin(matrix.rows.index)]
    copies = [
        {
            **day,
            "row_id": day["row_id"] + 10**12,
            "station": f"Copy of {day['station'].strip()}",
            LABEL: None,
        }
        for day in records
        if day["station"] and day["station"].strip() in labelled.index
    ]
    forecasts = next_day.next_day_forecast(
        spark, write_tables(tmp_path, station_days=records + copies)
    ).toPandas()
    forecasts = forecasts.set_index("station")

    assert len(forecasts) == len(latest) + len(labelled)
    assert (
        forecasts.forecast_date[latest.index] == latest.obs_date + timedelta(days=1)
    ).all()
    assert (
        (forecasts.status[latest.index] == "no_history")
        == latest[list(HISTORY_COLUMNS)].isna().any(axis=1)
    ).all()
    assert (forecasts.prob.isna() == (forecasts.status == "no_history")).all()
    coefficients, expected_probs = matrix.logistic("balanced")
    for station, prob in zip(
        labelled.index, expected_probs[labelled.row_id], strict=True
    ):
        unseen_odds = (
            prob / (1 - prob) / np.exp(coefficients.get(f"station_{station}", 0))
        )
        assert forecasts.prob[station] == pytest.approx(prob, abs=0.005)
        assert forecasts.prob[f"Copy of {station}"] == pytest.approx(
            unseen_odds / (1 + unseen_odds), abs=0.005
        )


@pytest.mark.parametrize(
    ("job", "split_date"),
    [
        (modelling.tree_scores, date(2000, 1, 1)),
        (modelling.risk_experiment, date(2100, 1, 1)),
    ],
)
def test_split_without_both_classes_returns_no_rows(spark, mixed_dir, job, split_date):
    assert job(spark, mixed_dir, split_date=split_date).collect() == []
