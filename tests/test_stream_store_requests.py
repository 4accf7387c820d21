"""Requests that arrive late and in parts leave the register that they leave in order."""

import datetime as dt
import random
import tempfile

import pytest
from pyspark.errors import StreamingQueryException

from pasarlytics import schemas
from pasarlytics.operators import register as R
from pasarlytics.sources.tables import Tables
from pasarlytics.streaming.settlement_stream import read_landing
from pasarlytics.streaming.store_requests import StoreRequestStream
from tests.support import assert_same_rows


@pytest.mark.parametrize("which", ["tables_01", "tables_odd"])
def test_late_requests_count_in_their_order(spark, request, which, monkeypatch):
    t = Tables(spark, request.getfixturevalue(which))
    landing, state = tempfile.mkdtemp(prefix="requests-"), tempfile.mkdtemp(prefix="register-state-")
    rows = t.requests().collect()
    random.Random(3).shuffle(rows)

    def run():
        job = StoreRequestStream(spark, t.stores(), state)
        job.start(read_landing(spark, f"{landing}/*", "part", schemas.REQUESTS)).awaitTermination()
        return job

    def land(name, part):
        spark.createDataFrame(part, schemas.REQUESTS).coalesce(1).write.parquet(f"{landing}/{name}")

    land("a", rows[:len(rows) // 2])
    run()
    land("b", rows[len(rows) // 2:] + rows[:3])
    replay = R.replay_requests
    monkeypatch.setattr(R, "replay_requests", lambda *_: 1 / 0)
    with pytest.raises(StreamingQueryException):
        run()
    monkeypatch.setattr(R, "replay_requests", replay)
    job = run()

    replayed = R.replay_requests(t.requests(), t.stores()).cache()
    assert_same_rows(job.register(), R.register_after(replayed, t.requests(), t.stores()).toPandas())
    assert_same_rows(job.outcomes(), R.request_outcomes(replayed).toPandas())
    assert_same_rows(job.income(t.income()), R.income_after(replayed, t.income()).toPandas())
    assert_same_rows(job.edit_log(), R.applied_edits(replayed).toPandas())
    assert_same_rows(job.delete_log(), R.applied_deletes(replayed).toPandas())


def test_a_late_rename_changes_what_later_requests_did(spark):
    """Made-up requests: the deletion of s_b comes first and finds no store, until the rename before it arrives."""
    landing, state = tempfile.mkdtemp(prefix="requests-"), tempfile.mkdtemp(prefix="register-state-")
    when, day = dt.datetime(2024, 1, 1), dt.date(2024, 1, 1)
    stores = spark.createDataFrame([("1", "u", "s", "a", day, "s_a"), ("2", "v", "s", "a", day, "s_a")], schemas.STORES)
    requests = {2: (2, when, "u", "delete", None, None, None, "s_b", None, None), 1: (1, when, "u", "rename", None, None, None, "s_a", "s", "b"),
                3: (3, when, "u", "add", "s", "c", day, None, None, None)}
    found = []
    for number, row in requests.items():
        spark.createDataFrame([row], schemas.REQUESTS).coalesce(1).write.parquet(f"{landing}/{number}")
        job = StoreRequestStream(spark, stores, state)
        job.start(read_landing(spark, f"{landing}/*", "part", schemas.REQUESTS)).awaitTermination()
        found.append(({(r.username, r.store_account_id) for r in job.register().collect()},
                      {r.request_seq: r.outcome for r in job.outcomes().collect()}))
    assert found == [({("u", "s_a"), ("v", "s_a")}, {2: "rejected_unknown"}), ({("v", "s_a")}, {1: "applied", 2: "applied"}),
                     ({("u", "s_c"), ("v", "s_a")}, {1: "applied", 2: "applied", 3: "applied"})]
