"""Test that models beat simple baselines on holdout data, have no temporal leakage, and are deterministic."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import run_sql_definition, frame, run_sql, collect_sorted_tuples
from tests.tables import Tables, make_timestamp
from touchmark import FitError, Mart, Settings
from touchmark.catalog import JOB_GROUPS
from touchmark.models import HOLDOUT_START
from touchmark.models.allocation import allocate_offers_under_capacity
from touchmark.models.channel_mix import channel_mix_model
from touchmark.models.forecast import forecast_daily_requests
from touchmark.models.issue_amounts import issue_amount_model
from touchmark.models.labels import learn_campaign_labels
from touchmark.models.recommendations import next_best_product
from touchmark.models.response import (
    ResponseModel,
    contact_uplift_model,
    response_propensity_model,
)
from touchmark.models.segments import customer_segments

PRODUCTS = sorted(Settings().product_names)
DAYS = pd.date_range("2024-01-01", "2024-06-30")


def make_modified_mart(spark, folder: str, table: str, transform) -> Mart:
    mart = Mart.of(spark, folder)
    return mart.with_tables(**{table: transform(mart.table(table))})


def compute_roc_auc(scores: pd.Series, is_positive: pd.Series) -> float:
    n_positive = is_positive.sum()
    return (scores.rank()[is_positive].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * (~is_positive).sum()
    )


def count_daily_by_product(df: pd.DataFrame, time_col: str) -> pd.DataFrame:
    return pd.crosstab(df[time_col].dt.floor("D"), df.crm_prod_nm).reindex(
        index=DAYS, columns=PRODUCTS, fill_value=0
    )


@pytest.mark.parametrize("job", JOB_GROUPS["Models"])
def test_results_are_complete_and_deterministic_on_messy_data(
    spark, shared_mart, messy, messy_reordered, job
):
    result = job(spark, shared_mart(messy))
    rows = collect_sorted_tuples(result)
    assert rows and rows == collect_sorted_tuples(
        job(spark, shared_mart(messy_reordered))
    )
    result_pdf = pd.DataFrame(rows, columns=result.columns).drop(
        columns="known_label", errors="ignore"
    )
    assert result_pdf.notna().all(axis=None) and np.isfinite(
        result_pdf.select_dtypes(float)
    ).all(axis=None)


@pytest.mark.parametrize("job", JOB_GROUPS["Models"])
def test_handles_empty_tables(spark, empty, job):
    rows = collect_sorted_tuples(job(spark, empty))
    assert [row[-1] for row in rows] == [0] * {
        forecast_daily_requests: 84,
        channel_mix_model: 30,
    }.get(job, 0)


def test_propensity_beats_response_rate_by_channel_and_control_flag(
    spark, shared_mart, large_sample
):
    touches = frame(run_sql_definition("dated_touches", large_sample))
    group_cols = ["channel_cd", "is_control"]
    rates = (
        touches[touches.window_end <= HOLDOUT_START]
        .groupby(group_cols)
        .responded.mean()
        .rename("baseline")
    )
    holdout = touches[touches.contact_dttm >= HOLDOUT_START].join(rates, on=group_cols)
    scores = frame(response_propensity_model(spark, shared_mart(large_sample)))
    scored = holdout.merge(scores, "outer", validate="1:1")
    assert len(scored) == len(holdout) and scored.score.between(0, 1).all()
    assert (
        compute_roc_auc(scored.score, scored.responded)
        > compute_roc_auc(scored.baseline, scored.responded) + 0.06
    )
    assert scored.score.mean() == pytest.approx(scored.responded.mean(), abs=0.03)


def test_uplift_ranks_touches_by_treatment_effect(spark, shared_mart, large_sample):
    def measure_uplift(df: pd.DataFrame) -> float:
        return df.responded[~df.is_control].mean() - df.responded[df.is_control].mean()

    scored = frame(contact_uplift_model(spark, shared_mart(large_sample)))
    above_median = scored.uplift > scored.uplift.median()
    assert (
        measure_uplift(scored[above_median])
        > measure_uplift(scored[~above_median]) + 0.02
    )
    assert scored.uplift.mean() == pytest.approx(measure_uplift(scored), abs=0.03)


@pytest.mark.parametrize("job", [response_propensity_model, contact_uplift_model])
def test_scores_ignore_requests_on_or_after_contact_date(spark, messy, job):
    truncated_mart = make_modified_mart(
        spark,
        messy,
        "product_requests",
        lambda df: df.where("request_dt < '2024-06-03'"),
    )
    full_df, truncated_df = (
        job(spark, source).where("contact_dttm < '2024-06-04'")
        for source in (messy, truncated_mart)
    )
    assert collect_sorted_tuples(full_df.drop("responded")) == collect_sorted_tuples(
        truncated_df.drop("responded")
    )


def test_uplift_ignores_control_flag_and_delivery_status(spark, messy):
    def mark_holdout_untreated(contacts):
        is_holdout = F.col("contact_dttm") >= HOLDOUT_START
        flags = {"ctrl_grp_flg": 1, "delivery_status": "FAILED"}
        overrides = {
            name: F.when(is_holdout, value).otherwise(F.col(name))
            for name, value in flags.items()
        }
        return contacts.withColumns(overrides)

    untreated_mart = make_modified_mart(
        spark, messy, "contact_history", mark_holdout_untreated
    )
    assert collect_sorted_tuples(
        contact_uplift_model(spark, messy), "uplift"
    ) == collect_sorted_tuples(contact_uplift_model(spark, untreated_mart), "uplift")


def test_non_convergence_raises_fit_error(spark, shared_mart, messy, monkeypatch):
    monkeypatch.setattr(ResponseModel, "MAX_STEPS", 3)
    with pytest.raises(FitError):
        response_propensity_model(spark, shared_mart(messy))


def test_touches_are_scored_without_any_history(spark, tmp_path):
    folder = Tables().touch(1, 1, "06-01").write(tmp_path)
    assert collect_sorted_tuples(
        response_propensity_model(spark, folder), "responded", "score"
    ) == [(False, 0.5)]


def test_amount_model_beats_per_product_geometric_mean(spark, large_sample):
    issues = frame(run_sql_definition("current_requests", large_sample)).dropna(
        subset=["issue_dt", "issue_sum"]
    )
    issues = issues[issues.issue_sum > 0].assign(
        actual=lambda df: np.log(df.issue_sum.astype(float))
    )
    is_train = issues.issue_dt < HOLDOUT_START
    scored = issues[~is_train].merge(
        frame(issue_amount_model(spark, large_sample)), "outer", validate="1:1"
    )
    baseline = scored.crm_prod_nm.map(
        issues[is_train].groupby("crm_prod_nm").actual.mean()
    )
    assert len(scored) == (~is_train).sum()
    assert ((np.log(scored.predicted_sum) - scored.actual) ** 2).mean() < 0.7 * (
        (baseline - scored.actual) ** 2
    ).mean()


def test_amount_model_has_no_target_leakage(spark, messy):
    tripled = F.col("issue_sum") * F.when(
        F.col("issue_dt") >= HOLDOUT_START, 3
    ).otherwise(1)
    modified_mart = make_modified_mart(
        spark, messy, "product_requests", lambda df: df.withColumn("issue_sum", tripled)
    )
    before, after = (
        collect_sorted_tuples(issue_amount_model(spark, source).drop("issue_sum"))
        for source in (messy, modified_mart)
    )
    assert before == after


def test_predicted_labels_match_manual_labels_without_target_leakage(spark, sample):
    labels = frame(learn_campaign_labels(spark, sample))
    coverage = labels.merge(
        frame(run_sql_definition("audit_dictionary_coverage", sample)),
        "outer",
        validate="1:1",
    )
    assert (
        len(coverage) == len(labels)
        and (coverage.known_label.notna() == (coverage.verdict == "ok")).all()
    )
    labelled = labels.dropna()
    assert (labelled.known_label == labelled.predicted_label).mean() > 0.9

    name = labelled.campaign_nm.mode()[0]
    wrong_label = F.when(F.col("campaign_nm") == name, "monkey").otherwise(
        F.col("crm_prod_nm")
    )
    relabelled_mart = make_modified_mart(
        spark,
        sample,
        "campaign_dict",
        lambda df: df.withColumn("crm_prod_nm", wrong_label),
    )
    refit_labels = frame(
        learn_campaign_labels(spark, relabelled_mart).drop("known_label")
    )
    assert (labels.merge(refit_labels).campaign_nm == name).sum() == (
        labels.campaign_nm == name
    ).sum()


def test_segments_converge_to_compact_clusters(spark, sample):
    requests = frame(run_sql_definition("current_requests", sample))
    segments = (
        frame(customer_segments(spark, sample)).set_index("customer_id").sort_index()
    )
    counts = pd.crosstab(requests.customer_id, requests.crm_prod_nm).to_numpy()
    profiles = counts / counts.sum(axis=1, keepdims=True)
    centroids = np.array(
        [profiles[segments.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert (segments.request_cnt == counts.sum(axis=1)).all()
    assert (segments.segment == distances.argmin(axis=1)).all()
    np.testing.assert_allclose(segments.distance, distances.min(axis=1), atol=1e-9)
    assert (segments.distance**2).sum() < 0.35 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


def test_rarest_profile_can_be_an_initial_centroid(spark, empty):
    """One customer with a different product is separated from 600 similar profiles of two customers each."""
    requests = spark.range(1200).selectExpr(
        "id AS customer_id", "explode(sequence(0, 50 + id % 600)) AS request"
    )
    typical_requests = requests.selectExpr(
        "customer_id", "if(request = 0, 'pills', 'gepard') AS crm_prod_nm"
    )
    mart = Mart.of(spark, empty)
    mart.current_requests = typical_requests.union(spark.sql("SELECT -1, 'monkey'"))
    assert collect_sorted_tuples(
        customer_segments(spark, mart, 2).groupBy("segment").count(), "count"
    ) == [(1,), (1200,)]


def test_fewer_profiles_than_segments(spark, tmp_path):
    tables = (
        Tables().request(1, 1, None).request(2, 2, None).request(3, 3, None, "monkey")
    )
    assert collect_sorted_tuples(customer_segments(spark, tables.write(tmp_path))) == [
        (1, 1, 0, 0),
        (2, 1, 0, 0),
        (3, 1, 1, 0),
    ]


def test_recommendations_beat_popularity_baseline(spark, large_sample):
    requests = frame(run_sql_definition("request_rows", large_sample))
    first_request_dates = requests.pivot_table(
        "request_dt", "customer_id", "crm_prod_nm", "min"
    )
    is_owned = first_request_dates < HOLDOUT_START
    is_new = first_request_dates >= HOLDOUT_START
    recommendations = (
        frame(next_best_product(spark, large_sample))
        .set_index("customer_id")
        .sort_index()
    )
    assert list(recommendations.index) == list(
        first_request_dates.index[is_owned.sum(axis=1).between(1, 5)]
    )

    def has_product(flags: pd.DataFrame, products: pd.Series) -> np.ndarray:
        return flags.stack()[list(products.items())].to_numpy()

    assert not has_product(is_owned, recommendations.recommended_product).any()
    assert (
        recommendations.hit == has_product(is_new, recommendations.recommended_product)
    ).all()
    assert (recommendations.has_new == is_new.any(axis=1)[recommendations.index]).all()
    baseline = (~is_owned * is_owned.sum()).idxmax(axis=1)[
        recommendations.index[recommendations.has_new]
    ]
    assert (
        recommendations.hit[recommendations.has_new].mean()
        > has_product(is_new, baseline).mean() + 0.1
    )


def test_forecast_beats_four_week_mean_without_temporal_leakage(spark, large_sample):
    counts = count_daily_by_product(
        frame(run_sql_definition("current_requests", large_sample)), "request_dt"
    ).to_numpy()
    forecast_df = forecast_daily_requests(spark, large_sample)
    result = frame(forecast_df).pivot(index="request_day", columns="crm_prod_nm")
    actual = counts[-14:]
    assert (result.actual_cnt == actual).all(axis=None)
    assert (
        abs(result.forecast_cnt.to_numpy() - actual).sum()
        < 0.8 * abs(counts[-42:-14].mean(axis=0) - actual).sum()
    )

    truncated_mart = Mart.of(spark, large_sample)
    truncated_mart.current_requests = truncated_mart.current_requests.where(
        "request_dt < '2024-06-17'"
    )
    assert collect_sorted_tuples(forecast_df, "forecast_cnt") == collect_sorted_tuples(
        forecast_daily_requests(spark, truncated_mart), "forecast_cnt"
    )


@pytest.mark.parametrize("tables", ["messy", "sample"])
def test_channel_mix_matches_ridge_regression_on_daily_counts(spark, request, tables):
    folder, expected = request.getfixturevalue(tables), []
    touches = frame(run_sql_definition("product_touches", folder)).query(
        "not is_control and not is_failed"
    )
    batches = count_daily_by_product(
        frame(run_sql("FROM batch_contacts", folder)), "contact_dt"
    )
    requests = count_daily_by_product(
        frame(run_sql_definition("current_requests", folder)), "request_dt"
    )
    for product in PRODUCTS:
        x = pd.DataFrame(
            {
                "intercept": 1.0,
                "batch": batches[product],
                "weekend": (DAYS.weekday >= 5) * 1.0,
            }
        )
        for channel in ("telegramm", "telepathy"):
            channel_touches = touches[
                (touches.crm_prod_nm == product) & (touches.channel_cd == channel)
            ]
            x[channel] = [
                (
                    (channel_touches.window_start <= day)
                    & (day < channel_touches.window_end)
                ).sum()
                for day in DAYS
            ]
        coefficients, *_ = np.linalg.lstsq(
            np.vstack([x, np.eye(5)[1:]]), [*requests[product], 0, 0, 0, 0]
        )
        expected += zip([product] * 5, x.columns, coefficients)
    assert collect_sorted_tuples(channel_mix_model(spark, folder)) == [
        pytest.approx(row, abs=1e-9) for row in sorted(expected)
    ]


def test_allocation_fills_channel_capacity_with_highest_value_offers(
    spark, shared_mart, sample
):
    mart = shared_mart(sample)
    plan = frame(allocate_offers_under_capacity(spark, mart))
    assert plan.customer_id.is_unique and (plan.expected_sum > 0).all()
    assert (
        plan.groupby("channel_cd").customer_id.transform("size")
        == plan.channel_capacity
    ).all()

    capped, uncapped = (
        frame(allocate_offers_under_capacity(spark, mart, {"telepathy": capacity}))
        for capacity in (50, 10**10)
    )
    assert sorted(capped.expected_sum) == sorted(uncapped.expected_sum)[-50:]


def test_allocation_uses_capacities_booked_for_next_wave(spark, tmp_path):
    tables = Tables().request(1, 1, "01-02", issue=(1, "01-03", 100.0))
    for customer_id in range(9):
        tables.touch(customer_id, customer_id, "01-01")
    for booking_id, wave_date, slots in [
        (1, "01-01", 7),
        (2, "02-01", 2),
        (2, "02-01", 2),
        (2, "02-01", 1),
        (3, "02-01", -1),
    ]:
        tables.add(
            "channel_capacities",
            booking_id=booking_id,
            channel_cd="telepathy",
            wave_dttm=make_timestamp(wave_date),
            slot_cnt=slots,
        )
    plan = allocate_offers_under_capacity(spark, tables.write(tmp_path))
    assert (
        collect_sorted_tuples(plan, "channel_cd", "channel_capacity")
        == [("telepathy", 3)] * 3
    )


def test_allocation_respects_frequency_cap_and_rejects_unknown_channels(
    spark, tmp_path
):
    tables = (
        Tables()
        .touch(1, 1, "01-01")
        .touch(2, 2, "01-01")
        .request(1, 1, "01-02", issue=(1, "01-03", 100.0))
    )
    tables.request(2, 3, "01-02", issue=(2, "01-03", 100.0))
    for contact_id in range(100, 109):
        tables.contact(contact_id, 1 + contact_id % 2, "02-01", "sms")
    plan = allocate_offers_under_capacity(
        spark, tables.write(tmp_path), {"telegramm": 9, "telepathy": 9}
    )
    assert collect_sorted_tuples(plan) == [(2, "pills", "telepathy", 0.5, 50, 9)]
    with pytest.raises(ValueError, match="Capacities"):
        allocate_offers_under_capacity(spark, tables.write(tmp_path), {"pigeon": 1})
