"""Test that models outperform simple baselines on holdout data without data leakage."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from cardflow.models import anomalies, declines, forecast, limits
from cardflow.operators.authorization import card_accounts
from cardflow.plans import learning
from cardflow.plans.common import HOLDOUT_PERIOD, TRAINING_PERIOD
from cardflow.plans.common_sql import DECIDED, UNIQUE_KEY_LOG, MERCHANT, region_of
from cardflow.schemas import CARDS, CUSTOMERS, DECISION_LOG, TRANSACTIONS, Table
from cardflow.sources.dataset import Dataset
from cardflow.sources.scratch import Scratch
from tests.support import (
    assert_matches_sql,
    at,
    make_df,
    collect_sorted_rows,
    run_sql,
    collect_stage_metrics,
    write_tables,
)

LABELED_SQL = (
    f"SELECT *, status = 'declined' AS declined FROM ({UNIQUE_KEY_LOG}) WHERE {DECIDED}"
)


@pytest.fixture(params=["sf0.01", "sf0.1"])
def sample_dir(request, data_root):
    return str(data_root / request.param)


def test_decline_model_outperforms_mean_rate_baseline(spark, sample_dir):
    baseline_sql = (
        f"SELECT avg(declined::INT) FROM ({LABELED_SQL}) WHERE timestamp < '2025-06-01'"
    )
    [(rate,)] = run_sql(sample_dir, baseline_sql).fetchall()
    scored = learning.predict_declines(spark, sample_dir).toPandas()
    assert ((scored.probability - scored.declined) ** 2).mean() <= 0.7 * (
        (rate - scored.declined) ** 2
    ).mean()


def test_predicts_declines_in_session_with_observed_metrics(spark):
    session = spark.newSession()
    session.range(1).observe(Observation(), F.count("*")).collect()
    outcomes = [
        {"amount": 20, "status": "approved"},
        {"amount": 900, "status": "declined"},
    ]
    log = [
        {"transaction_id": n, "card_id": 1, "timestamp": at(n * 86_400)}
        | outcomes[n % 2]
        for n in range(90)
    ]
    cards = make_df(
        session, CARDS, [{"card_id": 1, "credit_limit": 1000, "current_balance": 0}]
    )
    accounts = card_accounts(cards, make_df(session, CUSTOMERS, []))
    scored = declines.predict_declines(
        make_df(session, DECISION_LOG, log), accounts, HOLDOUT_PERIOD.first_day
    )
    assert collect_sorted_rows(scored) == [
        (n, n % 2 == 1, pytest.approx(n % 2, abs=0.01)) for n in range(84, 90)
    ]


def test_holdout_labels_and_balances_do_not_leak_into_predictions(spark, awkward_dir):
    data = Dataset(spark, awkward_dir)
    is_holdout = "timestamp >= TIMESTAMP_NTZ '2025-06-01'"
    perturbed_log = data.decision_log.withColumns(
        {
            "status": F.expr(
                f"if({is_holdout} AND status = 'pending', 'declined', status)"
            ),
            "pending_balance": F.expr(f"if({is_holdout}, 77, pending_balance)"),
        }
    )
    accounts = card_accounts(data.cards, data.customers)
    logs = (data.decision_log, perturbed_log)
    original_df, perturbed_df = (
        declines.predict_declines(log, accounts, HOLDOUT_PERIOD.first_day)
        for log in logs
    )
    expected_sql = f"SELECT transaction_id, declined FROM ({LABELED_SQL}) WHERE timestamp >= '2025-06-01'"
    assert_matches_sql(original_df.drop("probability"), awkward_dir, expected_sql)
    probabilities = dict(
        collect_sorted_rows(original_df, "transaction_id", "probability")
    )
    assert all(0 <= probability <= 1 for probability in probabilities.values())
    assert dict(
        collect_sorted_rows(perturbed_df, "transaction_id", "probability")
    ) == pytest.approx(probabilities)


@pytest.mark.parametrize(
    "income",
    [
        lambda n: n * n * 9_000,
        lambda n: 50_000,
        lambda n: 1_000 * n,
        lambda n: None if n % 2 else 9e9 - n,
    ],
    ids=["independent", "constant", "collinear", "huge or missing"],
)
def test_fitted_limits_match_least_squares(spark, income):
    owners = [
        {"customer_id": n, "credit_score": 600 + 7 * n, "annual_income": income(n)}
        for n in range(12)
    ]
    cards = [
        {"card_id": n, "customer_id": n % 14, "credit_limit": (n * 37) % 11 * 500}
        for n in range(40)
    ]
    fitted = limits.fit_credit_limits(
        make_df(spark, CARDS, cards), make_df(spark, CUSTOMERS, owners)
    )

    valid_owners = {
        owner["customer_id"]: owner
        for owner in owners
        if owner["annual_income"] is not None
    }
    training_rows = [
        c | valid_owners[c["customer_id"]]
        for c in cards
        if c["credit_limit"] and c["customer_id"] in valid_owners
    ]
    predictors = np.array(
        [[row["credit_score"], row["annual_income"]] for row in training_rows],
        dtype=float,
    )
    design_matrix = np.column_stack(
        [np.ones(len(training_rows)), predictors - predictors[0]]
    )
    expected = (
        design_matrix
        @ np.linalg.lstsq(
            design_matrix, [row["credit_limit"] for row in training_rows], rcond=1e-12
        )[0]
    )
    assert dict(
        collect_sorted_rows(fitted, "card_id", "expected_limit")
    ) == pytest.approx(
        {row["card_id"]: value for row, value in zip(training_rows, expected)}
    )


def test_segments_are_compact_and_match_nearest_centroid(spark, sample_dir):
    segmented = learning.segment_customers(spark, sample_dir)
    customers = segmented.join(
        Dataset(spark, sample_dir).customers, "customer_id"
    ).toPandas()
    features = np.column_stack(
        [
            np.log(customers.charge_count),
            np.log(customers.charge_total.astype(float)),
            customers.credit_score,
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(customers.segment) == set(range(5))
    centroids = np.array(
        [features[customers.segment == n].mean(axis=0) for n in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        distances[np.arange(len(customers)), customers.segment].sum()
        <= 0.5 * (features**2).sum()
    )
    assert (distances.argmin(axis=1) == customers.segment).mean() >= 0.95


def test_segments_every_customer_with_charges_and_credit_score(spark, awkward_dir):
    expected_sql = """
        SELECT customer_id, count(*) AS charge_count, sum(amount) AS charge_total
        FROM card_transactions JOIN cards USING (card_id) JOIN customers USING (customer_id)
        WHERE amount > 0 AND credit_score IS NOT NULL GROUP BY ALL"""
    segmented = learning.segment_customers(spark, awkward_dir).where(
        "segment BETWEEN 0 AND 4"
    )
    assert_matches_sql(segmented.drop("segment"), awkward_dir, expected_sql)


def get_merchants_by_customer(data_dir, comparison_op):
    query = f"""
        SELECT customer_id, list(DISTINCT {MERCHANT}) FROM card_transactions JOIN cards USING (card_id)
        WHERE amount > 0 AND customer_id IS NOT NULL AND {MERCHANT} IS NOT NULL AND timestamp {comparison_op} '2025-06-01'
        GROUP BY ALL"""
    return {
        customer: set(merchants)
        for customer, merchants in run_sql(data_dir, query).fetchall()
    }


def collect_recommendations(spark, data_dir):
    recommendations = defaultdict(list)
    for customer, rank, merchant in collect_sorted_rows(
        learning.recommend_merchants(spark, data_dir)
    ):
        recommendations[customer].append(merchant)
        assert rank == len(recommendations[customer])
    return recommendations


def test_recommendations_outperform_popularity_baseline(spark, sample_dir):
    training = get_merchants_by_customer(sample_dir, "<")
    holdout = get_merchants_by_customer(sample_dir, ">=")
    customer_counts = Counter(
        merchant for visited in training.values() for merchant in visited
    )
    ranked_merchants = sorted(
        customer_counts, key=lambda merchant: (-customer_counts[merchant], merchant)
    )
    baseline = {
        customer: [m for m in ranked_merchants if m not in visited][:5]
        for customer, visited in training.items()
    }

    def count_hits(recommendations):
        return sum(
            not holdout.get(customer, set()).isdisjoint(merchants)
            for customer, merchants in recommendations.items()
        )

    assert count_hits(collect_recommendations(spark, sample_dir)) >= 1.1 * count_hits(
        baseline
    )


@pytest.mark.usefixtures("as_if_large")
def test_recommends_up_to_five_unvisited_merchants_per_customer(spark, awkward_dir):
    training = get_merchants_by_customer(awkward_dir, "<")
    recommendations = collect_recommendations(spark, awkward_dir)
    all_merchants = set().union(*training.values())
    assert set(recommendations) <= set(training)
    for customer, visited in training.items():
        assert set(recommendations[customer]) <= all_merchants - visited
        assert (
            len(set(recommendations[customer]))
            == len(recommendations[customer])
            == min(5, len(all_merchants - visited))
        )


def get_daily_counts(data_dir):
    query = f"""
        SELECT {region_of("location")} AS region, timestamp::DATE, count(*) FROM card_transactions
        WHERE region IS NOT NULL GROUP BY ALL"""
    return Counter(
        {
            (region, day): count
            for region, day, count in run_sql(data_dir, query).fetchall()
        }
    )


def test_forecast_outperforms_regional_mean_baseline(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    counts = get_daily_counts(data_dir)
    result = learning.forecast_daily_volume(spark, data_dir).toPandas()
    means = result.region.map(
        lambda region: np.mean([counts[region, day] for day in TRAINING_PERIOD.days])
    )
    assert (result.forecast_count - result.actual_count).abs().sum() <= 0.85 * (
        means - result.actual_count
    ).abs().sum()


def test_forecast_covers_every_region_and_day_without_leakage(spark, awkward_dir):
    counts = get_daily_counts(awkward_dir)
    transactions = Dataset(spark, awkward_dir).transactions
    training_df = transactions.where("timestamp < TIMESTAMP_NTZ '2025-06-01'")
    full_forecast = forecast.forecast_daily_volume(
        transactions, TRAINING_PERIOD, HOLDOUT_PERIOD
    )
    training_only_forecast = forecast.forecast_daily_volume(
        training_df, TRAINING_PERIOD, HOLDOUT_PERIOD
    )
    regions = sorted({region for region, day in counts if day in TRAINING_PERIOD.days})
    expected = [
        (region, day, counts[region, day])
        for region in regions
        for day in HOLDOUT_PERIOD.days
    ]
    assert (
        collect_sorted_rows(
            full_forecast.where("forecast_count BETWEEN 0 AND 1e6").drop(
                "forecast_count"
            )
        )
        == expected
    )
    assert collect_sorted_rows(
        full_forecast.drop("actual_count")
    ) == collect_sorted_rows(training_only_forecast.drop("actual_count"))


def test_charges_deviating_from_card_history_rank_first(spark):
    def make_typical_charge(card, day):
        defaults = {
            "merchant_name": f"Shop {card % 3}",
            "location": "XB 11513",
            "timestamp": at(day * 86_400),
        }
        return defaults | {
            "transaction_id": card * 100 + day,
            "card_id": card,
            "amount": 20 + card + day % 5,
        }

    # Synthetic anomalies. The anomalous merchant is a typical one for other cards.
    anomaly_overrides = {
        "amount": {"amount": 4000},
        "time": {"timestamp": at(12 * 3600)},
        "place": {"location": "XJ 95907"},
        "merchant": {"merchant_name": "Shop 1"},
    }
    rows = [make_typical_charge(card, day) for card in range(9) for day in range(60)]
    rows += [
        make_typical_charge(card, 99) | overrides
        for card, overrides in enumerate(anomaly_overrides.values())
    ]
    rows += [
        {"transaction_id": -1, "card_id": 5, "amount": 25},
        {"transaction_id": -2, "amount": 9000},
    ]
    accounts = card_accounts(
        make_df(spark, CARDS, [{"card_id": 0}]), make_df(spark, CUSTOMERS, [])
    )
    scored = anomalies.score_anomalies(make_df(spark, TRANSACTIONS, rows), accounts)

    ranked = collect_sorted_rows(
        scored.where("score >= 0"), "rank_no", "transaction_id", "main_reason"
    )
    assert [rank for rank, _, _ in ranked] == list(range(1, len(rows)))
    assert {key: reason for _, key, reason in ranked[:4]} == {
        n * 100 + 99: name for n, name in enumerate(anomaly_overrides)
    }


def test_ranks_all_rows_with_card_id_and_injected_anomalies_rank_high(
    spark, data_root, tmp_path
):
    tables = {
        t: pq.read_table(data_root / "sf0.01" / f"{t.name}.parquet").to_pylist()
        for t in (CARDS, CUSTOMERS)
    }
    source_rows = pq.read_table(
        data_root / "sf0.01" / f"{TRANSACTIONS.name}.parquet"
    ).to_pylist()
    # Inject a synthetic card history, a refund and a card-testing charge.
    defaults = {
        "card_id": -1,
        "merchant_name": "Shop",
        "location": "XB 11513",
        "timestamp": at(0),
    }
    injected_rows = [
        defaults | {"transaction_id": -n, "amount": 80 + n % 9} for n in range(10, 400)
    ]
    injected_rows += [
        defaults
        | {
            "transaction_id": -1,
            "amount": -3000,
            "merchant_name": "Stranger",
            "location": "XJ 95907",
        }
    ]
    injected_rows += [
        defaults | {"transaction_id": -2, "amount": "0.01", "merchant_name": "Tester"}
    ]
    data_dir = write_tables(
        tmp_path, tables | {TRANSACTIONS: source_rows + injected_rows}
    )

    ranks = dict(
        collect_sorted_rows(
            learning.score_unusual_transactions(spark, data_dir),
            "transaction_id",
            "rank_no",
        )
    )
    assert set(ranks) == {
        row["transaction_id"]
        for row in source_rows + injected_rows
        if row["card_id"] is not None
    }
    assert max(ranks[-1], ranks[-2]) < len(ranks) / 100


def test_scoring_materializes_each_transaction_once(spark, monkeypatch):
    row_counts, materialize = [], Scratch.materialize

    def materialize_spy(scratch, df):
        materialized_df = materialize(scratch, df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(Scratch, "materialize", materialize_spy)
    rows = [
        {
            "transaction_id": n,
            "card_id": n % 3,
            "merchant_name": f"shop {n}",
            "amount": n,
        }
        for n in range(60)
    ]
    accounts = card_accounts(make_df(spark, CARDS, []), make_df(spark, CUSTOMERS, []))
    assert (
        anomalies.score_anomalies(make_df(spark, TRANSACTIONS, rows), accounts).count()
        == 60
    )
    assert [count for count in row_counts if count > 3] == [60]


def test_scoring_shuffles_five_records_per_transaction(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    # Every (card, merchant) pair is unique, so aggregating visits does not reduce the shuffle size.
    rows = [
        {"transaction_id": n, "card_id": n % 200, "merchant_name": f"shop {n // 200}"}
        for n in range(40_000)
    ]
    transactions = make_df(spark, TRANSACTIONS, rows).localCheckpoint()
    accounts = card_accounts(make_df(spark, CARDS, []), make_df(spark, CUSTOMERS, []))
    stages = collect_stage_metrics(
        spark, lambda: anomalies.score_anomalies(transactions, accounts).collect()
    )
    assert (
        len(rows)
        < sum(stage.shuffleWriteRecords() for stage in stages)
        < 5.5 * len(rows)
    )


@pytest.mark.usefixtures("as_if_large")
def test_hot_card_feature_counts_span_all_segments(spark):
    cards = [0 if n % 3 else n % 60 for n in range(300)]
    features = {
        "time": [None if n % 7 == 0 else n * n % 6 for n in range(300)],
        "place": [None if n % 11 == 0 else n % 4 for n in range(300)],
        "merchant": [None if n % 13 == 0 else n * n % 17 for n in range(300)],
    }
    rows = [
        {
            "transaction_id": n,
            "card_id": card,
            "timestamp": None if time is None else at(86_400 + time * 4 * 3600),
            "location": None if region is None else f"XB {region}1513",
            "merchant_name": None if merchant is None else f"shop {merchant}",
        }
        for n, (card, time, region, merchant) in enumerate(
            zip(cards, *features.values())
        )
    ]
    accounts = spark.range(0, 60, 2).selectExpr(
        "id AS card_id", "id AS customer_id", "'11513' AS home_zip"
    )
    scored = anomalies.score_anomalies(make_df(spark, TRANSACTIONS, rows), accounts)

    def compute_surprisal(values, n):
        card_values = [value for card, value in zip(cards, values) if card == cards[n]]
        peer_values = [
            value for card, value in zip(cards, values) if card % 2 == cards[n] % 2
        ]
        probability = (
            card_values.count(values[n])
            - 1
            + 10 * peer_values.count(values[n]) / len(peer_values)
        ) / (len(card_values) - 1 + 10)
        return pytest.approx(0 if values[n] is None else -np.log(probability))

    expected = [
        (n, *(compute_surprisal(values, n) for values in features.values()))
        for n in range(300)
    ]
    assert (
        collect_sorted_rows(
            scored, "transaction_id", *(f"{feature}_surprise" for feature in features)
        )
        == expected
    )
