"""Tests that evaluate the models on held-out payments."""

import random
from datetime import date, timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from payloom import Feeds
from payloom.plans.models import fraud, linkage
from payloom.plans.models.anomalies import payment_anomaly_scores
from payloom.plans.models.forecast import daily_volume_forecast, forecast_volumes
from payloom.plans.models.peers import assign_peer_groups, payer_peer_groups
from payloom.plans.payments import Payments
from tests.support import (
    assert_rows_equal,
    at,
    query_with_shared_ctes,
    data_dir,
    feed,
    make_df,
    write_feeds,
)


@pytest.fixture(params=["sf0.01", "sf0.1"])
def folder(request):
    return data_dir(request.param)


def roc_auc(labels, scores):
    positives = (labels == 1).sum()
    negatives = (labels == 0).sum()
    rank_sum = scores.rank()[labels == 1].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)


def test_fraud_model_meets_auc_threshold_on_holdout(spark, folder, record_property):
    scored = fraud.fraud_action_model(spark, folder).toPandas().dropna()
    auc = roc_auc(scored.label, scored.score)
    record_property("area", auc)
    assert auc >= (0.8 if scored.label.sum() >= 300 else 0.75)


def test_fraud_model_learns_synthetic_rule(spark, tmp_path):
    rng, reports = random.Random(0), []
    for _ in range(2_000):
        amount = 10 ** rng.uniform(1, 4)
        currency = rng.choice(["CAD"] * 8 + ["USD", None])
        is_risky = (amount > 3_000 or currency == "USD") != (rng.random() < 0.02)
        reports.append(
            {
                "amount": amount,
                "currency": currency,
                "fraud_check_action": "HOLD" if is_risky else "ALLOW",
                "acceptance_date_time": at(hours=rng.randrange(24 * 118)),
            }
        )
    outlier_report = {
        "acceptance_date_time": at(days=100),
        "transaction_type": "NEW",
        "amount": -1e300,
    }
    folder = write_feeds(tmp_path, payment_reports=[*reports, outlier_report])
    scored = fraud.fraud_action_model(spark, folder, f"{tmp_path}/out").toPandas()

    assert (tmp_path / "out" / "model").is_dir()
    assert scored.score.between(0, 1).all()
    assert roc_auc(scored.dropna().label, scored.dropna().score) > 0.9


def test_fraud_model_scores_edge_cases_without_label_leakage(
    spark, awkward_dir, tmp_path
):
    is_holdout = F.col("acceptance_date_time") >= fraud.DEFAULT_TRAINING_END
    masked_outcomes = {
        name: F.when(is_holdout, "BLOCK").otherwise(F.col(name))
        for name in ("fraud_check_action", "payment_status")
    }
    masked_df = Feeds(spark, awkward_dir).reports.withColumns(masked_outcomes)
    masked_df.write.parquet(str(tmp_path / "payment_reports.parquet"))

    scored = sorted(fraud.fraud_action_model(spark, awkward_dir).collect())
    scored_masked = sorted(fraud.fraud_action_model(spark, str(tmp_path)).collect())
    expected = query_with_shared_ctes(
        awkward_dir,
        """SELECT src_txn_id, MAP {'ALLOW': 0, 'HOLD': 1, 'BLOCK': 1}[fraud_check_action]
           FROM latest_reports WHERE posted_on >= DATE '2024-06-01'""",
    )
    assert_rows_equal([row[:2] for row in scored], expected)
    assert all(0 <= row.score <= 1 for row in scored)
    assert [row.score for row in scored_masked] == pytest.approx(
        [row.score for row in scored], abs=1e-6
    )


@pytest.mark.parametrize("data", ["awkward", "sf0.01", "sf0.1"])
def test_peer_groups_have_low_within_cluster_variance(
    spark, awkward_dir, data, record_property
):
    folder = awkward_dir if data == "awkward" else data_dir(data)
    clustered_df = payer_peer_groups(spark, folder)
    profiles = query_with_shared_ctes(
        folder,
        """SELECT debtor_id, count(*), CAST(sum(cents) AS DOUBLE) / count(*),
               count(DISTINCT creditor_id)
           FROM valued WHERE debtor_id IS NOT NULL GROUP BY 1""",
    )
    assert_rows_equal(clustered_df.drop("peer_group"), profiles)

    payers = clustered_df.toPandas()
    features = np.log(
        payers[["payments", "mean_amount"]].assign(payees=payers.payees + 1)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(payers.peer_group).mean()
    sq_distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(payers)), payers.peer_group]
    unexplained_variance = (
        assigned_sq_distances.sum() / (features.to_numpy() ** 2).sum()
    )
    record_property("unexplained", unexplained_variance)
    assert list(centroids.index) == list(range(6))
    assert unexplained_variance <= 0.35
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.9


@pytest.mark.parametrize("amounts", [(5.0,), (5.0, 5.0), (5.0, 5.0, 80.0)])
def test_peer_groups_with_fewer_distinct_profiles_than_clusters(spark, amounts):
    rows = [(1, amount, 1) for amount in amounts]
    profiles = make_df(spark, rows, "payments long, mean_amount double, payees long")
    clustered_df = assign_peer_groups(profiles)
    assert len({row.peer_group for row in clustered_df.collect()}) == len(set(amounts))


def test_forecast_outperforms_recent_mean_baseline(spark, folder, record_property):
    counts = query_with_shared_ctes(
        folder,
        """SELECT instructing_agent_fi, posted_on, count(*) FROM latest_reports
           WHERE instructing_agent_fi IS NOT NULL AND posted_on >= DATE '2024-03-01'
           GROUP BY ALL""",
    )
    actual = {(agent, day): count for agent, day, count in counts}
    recent_mean = {agent: 0 for agent, day in actual if day <= date(2024, 6, 16)}
    for agent, day, count in counts:
        if date(2024, 5, 20) <= day <= date(2024, 6, 16):
            recent_mean[agent] += count / 28

    rows = daily_volume_forecast(spark, folder).collect()
    forecast_keys = [
        (agent, date(2024, 6, day)) for agent in recent_mean for day in range(17, 31)
    ]
    assert_rows_equal(
        [row[:3] for row in rows], [(*key, actual.get(key, 0)) for key in forecast_keys]
    )
    forecast_error = sum((row.forecast - row.actual) ** 2 for row in rows)
    baseline_error = sum((recent_mean[row[0]] - row.actual) ** 2 for row in rows)
    record_property("error_ratio", forecast_error / baseline_error)
    assert forecast_error <= 0.8 * baseline_error


def test_forecast_reproduces_weekly_seasonality_and_ignores_future_data(spark):
    days = [day for day in range(28) for _ in range(day % 7)] + [28] * 50
    reports = [
        {"instructing_agent_fi": "A", "acceptance_date_time": at(days=day)}
        for day in days
    ]
    reports += [{"instructing_agent_fi": "A"}, {"acceptance_date_time": at()}]
    reports += [reports[0] | {"src_txn_id": None}, reports[0] | {"src_txn_id": "p1"}]
    payments = Payments.from_reports(feed(spark, "payment_reports", reports))
    forecasts = sorted(
        forecast_volumes(payments, at().date(), at(days=27).date(), horizon=7).collect()
    )
    assert [row.forecast for row in forecasts] == pytest.approx(range(7))
    assert [row.actual for row in forecasts] == [50, 0, 0, 0, 0, 0, 0]


def test_linkage_meets_recall_threshold(spark, folder, record_property):
    links = linkage.learned_ledger_linkage(spark, folder).toPandas()
    known_matches = links.dropna(subset="true_key")
    recall = (known_matches.predicted_key == known_matches.true_key).mean()
    record_property("found", recall)
    assert recall >= 0.9
    assert (links.score.isna() == links.predicted_key.isna()).all()
    assert links.score.dropna().between(0, 1).all()


def test_linkage_handles_high_volume_account_and_corrupt_bookings(spark, tmp_path):
    rng, reports, ledger = random.Random(0), [], []
    for i in range(1_500):
        account = rng.choice(["busy", f"a{i % 90}"])
        amount = rng.randrange(1, 400)
        accepted_at = at(minutes=rng.randrange(60 * 24 * 118))
        timestamps = {"acceptance_date_time": accepted_at, "received_at": accepted_at}
        report = {
            "transaction_id": f"k{i}",
            "account_key": account,
            "amount": float(amount),
        }
        booking = {
            "source_transaction_id": f"k{i}",
            "account_key": account,
            "orig_curr_amount": str(amount),
            "execution_local_date_time": accepted_at
            + timedelta(seconds=rng.randrange(200)),
        }
        corrupt_fields = rng.choice(
            [{}] * 8 + [{"account_key": None}, {"orig_curr_amount": "n/a"}]
        )
        reports.append(report | timestamps)
        ledger += [booking | corrupt_fields] * rng.choice((0, 1, 1, 1, 2))
    folder = write_feeds(tmp_path, payment_reports=reports, ledger_txns=ledger)

    links = linkage.learned_ledger_linkage(spark, folder).toPandas()
    is_booked = links.true_key.notna()
    assert (links.predicted_key == links.true_key)[is_booked].mean() > 0.95
    assert links.predicted_key[~is_booked].isna().mean() > 0.95


def test_linkage_disambiguates_same_amount_and_timestamp_by_payee(spark, tmp_path):
    reports, ledger = [], []
    for week, employee in product(range(17), range(1, 20)):
        key = f"k{week}-{employee}"
        payday = at(weeks=week)
        reports.append(
            {
                "transaction_id": key,
                "account_key": "1-2",
                "creditor_account": f"010-7-{employee:05d}",
                "acceptance_date_time": payday,
                "received_at": payday,
            }
        )
        ledger.append(
            {
                "source_transaction_id": key,
                "holding_branch_key": "1",
                "account_number": "2",
                "opp_account_number": str(employee),
                "orig_curr_amount": "1.00",
                "execution_local_date_time": payday,
            }
        )
    folder = write_feeds(tmp_path, payment_reports=reports, ledger_txns=ledger)
    links = linkage.learned_ledger_linkage(spark, folder).collect()
    assert links and all(link.predicted_key == link.true_key for link in links)


def test_linkage_returns_one_row_per_holdout_report(spark, as_if_large, awkward_dir):
    expected = query_with_shared_ctes(
        awkward_dir,
        """SELECT report_id, CASE WHEN match_key IN (SELECT source_transaction_id FROM ledger_txns)
                                  THEN match_key END
           FROM single_reports WHERE received_on >= DATE '2024-06-01'""",
    )
    links = linkage.learned_ledger_linkage(spark, awkward_dir)
    assert_rows_equal(links.select("report_id", "true_key"), expected)


def test_linkage_predictions_do_not_depend_on_holdout_ids(spark):
    feeds = Feeds(spark, data_dir("sf0.001"))
    training_end = linkage.DEFAULT_TRAINING_END
    id_columns = (
        "transaction_id",
        "account_servicer_reference",
        "src_txn_id",
        "interac_ref_num",
    )
    masked_ids = {
        name: F.when(F.col("received_at") < training_end, F.col(name))
        for name in id_columns
    }
    assert_rows_equal(
        linkage.link_reports(
            feeds.reports.withColumns(masked_ids), feeds.ledger, training_end
        ).drop("true_key"),
        linkage.link_reports(feeds.reports, feeds.ledger, training_end).drop(
            "true_key"
        ),
    )


def test_injected_anomalies_score_highest_with_expected_reason(spark, tmp_path):
    rng = random.Random(0)

    def make_normal_report(payer):
        return {
            "debtor_id": f"m{payer}",
            "creditor_id": f"m{payer + 1}",
            "amount": 20 * 1.2**payer * rng.uniform(0.8, 1.2),
            "currency": "CAD",
            "acceptance_date_time": at(days=rng.randrange(90), hours=4),
        }

    anomalies = {
        "amount_for_payer": make_normal_report(0) | {"amount": 900.0},
        "night": make_normal_report(11) | {"acceptance_date_time": at(hours=-5)},
        "currency": make_normal_report(12) | {"currency": "EUR"},
        "payee": make_normal_report(13) | {"creditor_id": "stranger"},
        "device": make_normal_report(14) | {"transaction_id": "odd"},
    }
    reports = [make_normal_report(payer) for payer in range(25) for _ in range(40)]
    reports += [report | {"src_txn_id": reason} for reason, report in anomalies.items()]
    known_device = {
        "user_id": "u",
        "ip_address": "192.0.2.1",
        "user_device_type": "PHONE",
    }
    ledger = [known_device] * 500 + [
        known_device | {"ip_address": "192.0.2.2", "source_transaction_id": "odd"}
    ]
    folder = write_feeds(tmp_path, payment_reports=reports, ledger_txns=ledger)

    top_scores_df = (
        payment_anomaly_scores(spark, folder)
        .orderBy(F.desc("score"))
        .limit(len(anomalies))
    )
    assert_rows_equal(
        top_scores_df.select("src_txn_id", "main_reason"), zip(anomalies, anomalies)
    )


def test_each_edge_case_payment_gets_one_finite_anomaly_score(
    spark, as_if_large, awkward_dir
):
    scored = payment_anomaly_scores(spark, awkward_dir).toPandas()
    payments = query_with_shared_ctes(
        awkward_dir, "SELECT src_txn_id FROM latest_reports"
    )
    assert_rows_equal(zip(scored.src_txn_id), payments)
    assert (np.isfinite(scored.score) & (scored.score >= 0)).all()
    zero_amount_rows = scored[scored.amount == 0]
    assert len(zero_amount_rows) and not zero_amount_rows.filter(like="amount_for").any(
        axis=None
    )
