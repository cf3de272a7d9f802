"""Tests for jobs with no SQL equivalent: models, train/test splits and approximate aggregates."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from garrigue.jobs import JOBS
from garrigue.plans.survival_data import WEATHER_FEATURES
from garrigue.sources.output import JobOutput
from garrigue.survival.baseline import HORIZONS
from tests import brute_force
from tests.support import load_table, run_statement


@pytest.fixture(scope="module")
def records(data_dir):
    features = (
        load_table(data_dir, "town_days")
        .select(["row_id", *WEATHER_FEATURES])
        .to_pandas()
    )
    targets = run_statement(data_dir, "survival_targets").to_pandas()
    return targets.merge(features).sort_values("row_id", ignore_index=True)


@pytest.fixture(scope="module")
def models_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("models"))


def to_sorted_pandas(df):
    return df.toPandas().sort_values("row_id", ignore_index=True)


def assert_probabilities(predictions, log_risk, time, event):
    for horizon in HORIZONS:
        hazard = brute_force.cumulative_hazard(
            time.to_numpy(), event.to_numpy(), horizon
        )
        expected = 1 - np.exp(-hazard * np.exp(log_risk))
        np.testing.assert_allclose(predictions[f"proba_{horizon}"], expected)


def test_split_ratio_holds_per_department_and_year(spark, large_data_dir):
    split_df = JOBS["train_test_split"](spark, large_data_dir).withColumn(
        "annee", F.year("obs_date")
    )
    for group_col in ("dep", "annee"):
        counts = (
            split_df.groupBy(group_col)
            .agg(F.count("*"), F.count_if("is_test"))
            .collect()
        )
        assert all(abs(n_test - 0.3 * n) <= 2.5 * n**0.5 for _, n, n_test in counts)


def test_scaler_is_fitted_on_training_period_only(spark, data_dir, records, out_dir):
    result = to_sorted_pandas(JOBS["features_impute_scale"](spark, data_dir, out_dir))
    cutoff = sorted(records.obs_date)[-(-len(records) * 7 // 10) - 1]
    train_mask = (records.obs_date <= cutoff).to_numpy()
    assert result.is_train.tolist() == train_mask.tolist()
    expected = brute_force.standardise(
        records[list(WEATHER_FEATURES)].to_numpy(), train_mask
    )
    np.testing.assert_allclose(result.iloc[:, 2:], expected, atol=1e-10)
    saved_scales = (
        JobOutput(spark, out_dir, "features_impute_scale")
        .document("scales")
        .load()["scales"]
    )
    recomputed = [
        (records[s["name"]].fillna(s["median"]) - s["mean"]) / s["deviation"]
        for s in saved_scales
    ]
    np.testing.assert_allclose(np.transpose(recomputed), expected, atol=1e-10)


def test_approx_quartiles_are_within_one_percent_rank_error(spark, data_dir):
    readings = run_statement(data_dir, "valid_readings").to_pandas(date_as_object=False)
    readings["mois"] = readings.obs_date.dt.month
    unpivoted = readings.melt(["dep", "mois"], ["rr", "tx", "ffm", "um"])
    groups = unpivoted.dropna().groupby(["dep", "mois", "variable"]).value
    rows = JOBS["weather_quantiles_approx"](spark, data_dir).collect()
    assert {row[:3]: row.n_values for row in rows} == groups.size().to_dict()
    for row in rows:
        values = groups.get_group(row[:3]).to_numpy()
        for quantile, estimate in zip((0.25, 0.5, 0.75), row[4:]):
            ranks = np.arange((values < estimate).sum(), (values <= estimate).sum()) + 1
            assert (
                np.abs(ranks - quantile * len(values)).min() <= 0.01 * len(values) + 1
            )


def test_approx_distinct_commune_counts_are_within_five_percent(spark, data_dir):
    fires = (
        run_statement(data_dir, "timed_fires")
        .to_pandas()
        .dropna(subset=["departement", "code_insee"])
    )
    codes_by_group = {}
    for dep, year, code in zip(fires.departement, fires.annee, fires.code_insee):
        grains = (
            ("department_year", dep, year),
            ("department", dep, None),
            ("year", None, year),
        )
        for group in (*grains, ("all", None, None)):
            codes_by_group.setdefault(group, []).append(code)
    rows = JOBS["burnt_towns_approx"](spark, data_dir).collect()
    expected_counts = {group: len(codes) for group, codes in codes_by_group.items()}
    assert {row[:3]: row.n_rows for row in rows} == expected_counts
    for row in rows:
        assert row.n_communes == pytest.approx(
            len(set(codes_by_group[row[:3]])), rel=0.05, abs=2
        )
