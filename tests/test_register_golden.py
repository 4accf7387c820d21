"""Register maintenance on hand-sized, made-up registers and requests."""

import datetime as dt
from decimal import Decimal

import pytest

from pasarlytics import schemas
from pasarlytics.operators import register as R

D = dt.date(2024, 1, 1)
T0 = dt.datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def stores(spark):
    rows = [("s1", "u1", "shopee", "a", D, "shopee_a"), ("s2", "u1", "shopee", "z", D, "shopee_z"),
            ("s3", "u1", "tiktok", "b", D, "tiktok_b"), ("s4", "u2", "shopee", "a", D, "shopee_a")]
    return spark.createDataFrame(rows, schemas.STORES)


@pytest.fixture(scope="module")
def income(spark):
    rows = [(f"i{i}", u, D + dt.timedelta(days=i), sid, sid.split("_")[0], sid.split("_")[1],
             Decimal(10)) for i, (u, sid) in enumerate(
                 [("u1", "shopee_a")] * 6 + [("u1", "tiktok_b"), ("u2", "shopee_a")])]
    return spark.createDataFrame(rows, schemas.INCOME)


def requests(spark, rows):
    full = []
    for seq, user, action, store, account, target, new_store, new_account in rows:
        full.append((seq, T0, user, action, store, account, D if action == "add" else None,
                     target, new_store, new_account))
    return spark.createDataFrame(full, schemas.REQUESTS)


def test_adds_reject_case_duplicates_and_underscore_collisions(spark, stores):
    rq = requests(spark, [(1, "u1", "add", "SHOPEE", "A", None, None, None),
                          (2, "u3", "add", "SHOPEE", "A", None, None, None),
                          (3, "u3", "add", "a_b", "c", None, None, None),
                          (4, "u3", "add", "a", "b_c", None, None, None),
                          (5, "u3", "add", "", "x", None, None, None)])
    got = {r.request_seq: (r.store_account_id, r.outcome)
           for r in R.add_stores(rq, stores).collect()}
    assert got == {1: ("SHOPEE_A", "rejected_duplicate"), 2: ("SHOPEE_A", "added"),
                   3: ("a_b_c", "added"), 4: ("a_b_c", "rejected_duplicate"),
                   5: (None, "rejected_empty_store")}


def test_rename_moves_income_and_logs(spark, stores, income):
    rq = requests(spark, [(1, "u1", "rename", None, None, "shopee_a", "shopee", "n")])
    decided = R.decide_renames(rq, stores)
    assert [r.outcome for r in decided.collect()] == ["applied"]
    applied = decided.where("outcome = 'applied'")
    moved = R.apply_renames(income, applied).collect()
    assert sum(r.store_account_id == "shopee_n" for r in moved) == 6
    assert {r.store_account_id for r in moved if r.username == "u2"} == {"shopee_a"}
    log = R.store_edit_log(decided).collect()
    assert [(r.prev_store_account_id, r.new_store_account_id) for r in log] == [
        ("shopee_a", "shopee_n")]


def test_rename_onto_another_store_collides(spark, stores):
    rq = requests(spark, [(1, "u1", "rename", None, None, "shopee_a", "Shopee", "Z")])
    assert [r.outcome for r in R.rename_stores(rq, stores).collect()] == ["rejected_collision"]


def test_delete_keeps_income_and_logs_once(spark, stores):
    rq = requests(spark, [(1, "u1", "delete", None, None, "tiktok_b", None, None),
                          (2, "u1", "delete", None, None, "tiktok_b", None, None),
                          (3, "u1", "delete", None, None, "TIKTOK_B", None, None)])
    left = {(r.username, r.store_account_id) for r in R.delete_stores(rq, stores).collect()}
    assert left == {("u1", "shopee_a"), ("u1", "shopee_z"), ("u2", "shopee_a")}
    assert [r.deleted_store_account_id for r in R.store_delete_log(rq, stores).collect()] == [
        "tiktok_b"]


def test_ordered_requests_see_earlier_effects(spark, stores):
    rq = requests(spark, [(1, "u1", "delete", None, None, "shopee_z", None, None),
                          (2, "u1", "rename", None, None, "shopee_a", "shopee", "z"),
                          (3, "u1", "add", "Shopee", "A", None, None, None),
                          (4, "u1", "rename", None, None, "shopee_a", "x", "y")])
    got = {r.request_seq: (r.outcome, r.store_account_id)
           for r in R.request_outcomes(R.replay_requests(rq, stores)).collect()}
    # The delete frees shopee_z for the rename, which frees shopee_a for the add.
    assert got == {1: ("applied", "shopee_z"), 2: ("applied", "shopee_z"),
                   3: ("applied", "Shopee_A"), 4: ("rejected_unknown", None)}
