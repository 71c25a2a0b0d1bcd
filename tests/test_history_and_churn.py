"""The account history, the churn scores and the busiest moments, on small rows made up for the tests."""

import pytest
from pyspark.sql import functions as F

from fareline import jobs
from fareline.operators.churn import churn_scores
from fareline.operators.models import busiest_moment_by_day
from fareline.plans.history import read_history, snapshot_accounts
from fareline.schema import ACCOUNT_SCHEMA
from tests.helpers import ts


def export_of(spark, *accounts):
    """Accounts given by number, surname and balance."""
    rows = [{"customer_id": number, "surname": name, "balance": balance} for number, name, balance in accounts]
    return spark.createDataFrame([tuple(r.get(c) for c in ACCOUNT_SCHEMA.names) for r in rows], ACCOUNT_SCHEMA)


def versions(history):
    return sorted((r.customer_id, r.surname, r.balance, r.valid_from, r.valid_to) for r in history.collect())


def test_history_opens_closes_and_reopens_versions(spark, scratch):
    path = f"{scratch}/history"
    snapshot_accounts(spark, export_of(spark, (1, "Ek", None), (2, "Oy", 5.0), (3, "Ur", 1.0)), 1, path)
    changed = export_of(spark, (1, "Ek", None), (2, "Oy", 6.0))
    expected = [(1, "Ek", None, 1, None), (2, "Oy", 5.0, 1, 2), (2, "Oy", 6.0, 2, None), (3, "Ur", 1.0, 1, 2)]
    assert versions(snapshot_accounts(spark, changed, 2, path)) == expected
    # Neither the same export again nor an equal later one changes anything.
    assert versions(snapshot_accounts(spark, changed, 2, path)) == expected
    assert versions(snapshot_accounts(spark, changed, 3, path)) == expected
    back = snapshot_accounts(spark, export_of(spark, (3, "Ur", 1.0)), 4, path)
    assert versions(back.where("customer_id = 3")) == [(3, "Ur", 1.0, 1, 2), (3, "Ur", 1.0, 4, None)]
    assert back.where("valid_to is null").count() == 1


def test_history_takes_a_corrected_last_export(spark, scratch):
    path = f"{scratch}/history"
    snapshot_accounts(spark, export_of(spark, (1, "Ek", 1.0)), 1, path)
    snapshot_accounts(spark, export_of(spark), 2, path)
    assert versions(snapshot_accounts(spark, export_of(spark, (1, "Ek", 1.0)), 2, path)) == [(1, "Ek", 1.0, 1, None)]


def test_history_refuses_old_and_repeating_exports(spark, scratch):
    path = f"{scratch}/history"
    snapshot_accounts(spark, export_of(spark, (1, "Ek", 1.0)), 2, path)
    with pytest.raises(ValueError, match="already holds"):
        snapshot_accounts(spark, export_of(spark, (1, "Ek", 2.0)), 1, path)
    with pytest.raises(Exception, match="lists an account twice"):
        snapshot_accounts(spark, export_of(spark, (1, "Ek", 2.0), (1, "Ek", 3.0)), 3, path)
    assert versions(read_history(spark, path)) == [(1, "Ek", 1.0, 2, None)]


def test_churn_scores_rank_and_match_the_share(spark, data_root):
    rows = jobs.churn_scores(spark, f"{data_root}/sf0.01").toPandas()
    assert rows["customer_id"].is_unique and rows["churn_probability"].between(0, 1).all()
    known = rows.dropna(subset=["churned"])
    ranks = known["churn_probability"].rank()
    left = known["churned"] == 1
    pairs = left.sum() * (~left).sum()
    assert (ranks[left].sum() - left.sum() * (left.sum() + 1) / 2) / pairs >= 0.65
    assert abs(known["churn_probability"].mean() - left.mean()) <= 0.03


def test_own_outcome_never_bears_on_a_score(spark, data_root):
    accounts = jobs.clean_accounts(spark, f"{data_root}/sf0.001")
    one = accounts.agg(F.min("customer_id")).first()[0]
    flipped = accounts.withColumn("churned", F.when(F.col("customer_id") == one, 1 - F.col("churned")).otherwise(F.col("churned")))
    before, after = (churn_scores(a).where(F.col("customer_id") == one).first()["churn_probability"] for a in (accounts, flipped))
    assert before == pytest.approx(after, abs=1e-9)


def test_accounts_without_outcomes_get_a_half(spark):
    scores = churn_scores(export_of(spark, (1, "Ek", None), (2, None, 3.0))).collect()
    assert [r.churn_probability for r in scores] == [0.5, 0.5]
    assert churn_scores(export_of(spark)).collect() == []


def test_busiest_moments(spark):
    trips = [
        ("2024-01-01 10:00:00", "2024-01-01 10:30:00"),
        ("2024-01-01 10:30:00", "2024-01-01 11:00:00"),  # begins as the first ends
        ("2024-01-01 23:00:00", "2024-01-03 00:00:00"),  # under way all of the 2nd
        ("2024-01-01 23:30:00", "2024-01-02 00:10:00"),
        ("2024-01-02 12:00:00", "2024-01-02 12:30:00"),
        ("2024-01-03 00:00:00", "2024-01-03 00:05:00"),
        ("2024-01-05 08:00:00", "2024-01-05 07:00:00"),  # ends before it begins
        ("junk", "2024-01-05 07:00:00"),
    ]
    raw = spark.createDataFrame(trips, "tpep_pickup_datetime string, tpep_dropoff_datetime string")
    assert sorted(map(tuple, busiest_moment_by_day(raw).collect())) == [
        (ts("2024-01-01 00:00:00").date(), 2, ts("2024-01-01 23:30:00")),
        (ts("2024-01-02 00:00:00").date(), 2, ts("2024-01-02 00:00:00")),
        (ts("2024-01-03 00:00:00").date(), 1, ts("2024-01-03 00:00:00")),
    ]
