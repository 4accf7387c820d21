"""Ordered register requests against a plain Python replay of the same rules."""

import pandas as pd

from pasarlytics.operators import register as R
from pasarlytics.plans import register as RP
from pasarlytics.sources.tables import Tables
from tests.support import assert_same_rows


def _blank(v):
    return v is None or (isinstance(v, float) and pd.isna(v)) or v == ""


def replay(requests: pd.DataFrame, stores: pd.DataFrame):
    """Apply requests one at a time; return outcomes, final register ids, income moves."""
    reg = {}
    for r in stores.itertuples():
        reg.setdefault(r.username, []).append(r.store_account_id)
    moves = {}          # (user, original id) -> current id
    outcomes = []
    for q in requests.sort_values("request_seq").itertuples():
        ids = reg.setdefault(q.username, [])
        sid = None
        if q.action == "add":
            if _blank(q.store_name):
                out = "rejected_empty_store"
            elif _blank(q.account_name):
                out = "rejected_empty_account"
            elif q.store_create_date is None or pd.isna(q.store_create_date):
                out = "rejected_no_date"
            else:
                new = f"{q.store_name}_{q.account_name}"
                if any(x.lower() == new.lower() for x in ids):
                    out = "rejected_duplicate"
                else:
                    out, sid = "applied", new
                    ids.append(new)
        elif q.action == "rename":
            old = None if _blank(q.store_account_id) else q.store_account_id
            if old is None or old not in ids:
                out = "rejected_unknown"
            elif _blank(q.new_store_name) or _blank(q.new_account_name):
                out = "rejected_blank"
            else:
                new = f"{q.new_store_name}_{q.new_account_name}"
                if new == old:
                    out, sid = "noop", old
                elif any(x.lower() == new.lower() and x != old for x in ids):
                    out = "rejected_collision"
                else:
                    out, sid = "applied", new
                    reg[q.username] = [new if x == old else x for x in ids]
                    carried = [o for (u, o), cur in moves.items() if u == q.username and cur == old]
                    if (q.username, old) not in moves:
                        carried.append(old)
                    for o in carried:
                        moves[(q.username, o)] = new
        else:
            old = q.store_account_id
            if not _blank(old) and old in ids:
                out, sid = "applied", old
                reg[q.username] = [x for x in ids if x != old]
            else:
                out = "rejected_unknown"
        outcomes.append((q.request_seq, q.username, q.action, out, sid))
    cols = ["request_seq", "username", "action", "outcome", "store_account_id"]
    return pd.DataFrame(outcomes, columns=cols), reg, moves


def test_outcomes_match_plain_replay(spark, tables_01, tables_odd):
    for tables in (tables_01, tables_odd):
        t = Tables(spark, tables)
        expected, _, _ = replay(t.requests().toPandas(), t.stores().toPandas())
        got = R.request_outcomes(R.replay_requests(t.requests(), t.stores()))
        assert_same_rows(got, expected)


def test_register_and_income_after_replay(spark, tables_01):
    t = Tables(spark, tables_01)
    stores, income = t.stores().toPandas(), t.income().toPandas()
    _, reg, moves = replay(t.requests().toPandas(), stores)
    replayed = R.replay_requests(t.requests(), t.stores())
    after = R.register_after(replayed, t.requests(), t.stores()).toPandas()
    got_ids = sorted(zip(after.username, after.store_account_id))
    want = sorted((u, i) for u, ids in reg.items() for i in ids)
    untouched = stores[~stores.username.isin(reg.keys())]
    want = sorted(want + list(zip(untouched.username, untouched.store_account_id)))
    assert got_ids == want
    renamed = R.income_after(replayed, t.income()).toPandas()
    expect_ids = [moves.get((u, i), i) for u, i in zip(income.username, income.store_account_id)]
    assert sorted(zip(renamed.username, renamed.store_account_id)) == \
        sorted(zip(income.username, expect_ids))
    # Renames move income; they never change a tenant's total.
    assert renamed.groupby("username").net_income.sum().to_dict() == \
        income.groupby("username").net_income.sum().to_dict()


def follow(applied: pd.DataFrame) -> dict:
    """Chains as stated: from each old id's latest applied rename, follow later renames."""
    out = {}
    for (user, old), grp in applied.groupby(["username", "old_id"]):
        start = grp.sort_values("request_seq").iloc[-1]
        cur, seq, steps = start.new_id, start.request_seq, 1
        mine = applied[applied.username == user].sort_values("request_seq")
        while True:
            nxt = mine[(mine.old_id == cur) & (mine.request_seq > seq)]
            if nxt.empty:
                break
            row = nxt.iloc[0]
            cur, seq, steps = row.new_id, row.request_seq, steps + 1
        out[(user, old)] = (cur, steps)
    return out


def test_current_store_id_map_follows_chains(spark, tables_01):
    t = Tables(spark, tables_01)
    outcomes, _, _ = replay(t.requests().toPandas(), t.stores().toPandas())
    req = t.requests().toPandas().set_index("request_seq")
    applied = outcomes[(outcomes.action == "rename") & (outcomes.outcome == "applied")].copy()
    applied["old_id"] = [req.loc[s, "store_account_id"] for s in applied.request_seq]
    applied["new_id"] = applied.store_account_id
    expected = pd.DataFrame([(u, o, c, s) for (u, o), (c, s) in follow(applied).items()],
                            columns=["username", "old_id", "current_id", "steps"])
    got = RP.run_current_store_id_map(spark, tables_01)
    assert_same_rows(got, expected)


def test_chain_of_renames_resolves_to_last_id(spark):
    # Made-up rename history: a -> b -> c -> d, plus an unrelated x -> y.
    rows = [("u1", 1, "a", "b"), ("u1", 2, "b", "c"), ("u1", 5, "c", "d"), ("u1", 3, "x", "y"),
            ("u2", 4, "b", "z")]
    applied = spark.createDataFrame(rows, "username string, request_seq long, old_id string, "
                                          "new_id string")
    got = {(r.username, r.old_id): (r.current_id, r.steps)
           for r in R.follow_renames(applied).collect()}
    assert got == {("u1", "a"): ("d", 3), ("u1", "b"): ("d", 2), ("u1", "c"): ("d", 1),
                   ("u1", "x"): ("y", 1), ("u2", "b"): ("z", 1)}


def test_metrics_under_current_ids(spark, tables_01):
    t = Tables(spark, tables_01)
    id_map = RP.run_current_store_id_map(spark, tables_01).toPandas()
    m = t.metrics().toPandas()
    m = m[m.date.notna() & m.store_account_id.notna()].copy()
    lookup = {(u, o): c for u, o, c in zip(id_map.username, id_map.old_id, id_map.current_id)}
    m["store_account_id"] = [lookup.get((u, i), i) for u, i in zip(m.username, m.store_account_id)]
    expected = (m.groupby(["username", "store_account_id", "date", "type"], dropna=False)
                .value.sum(min_count=1).reset_index())
    assert_same_rows(RP.run_metrics_under_current_ids(spark, tables_01), expected)


def test_random_requests_match_plain_replay(spark):
    """Made-up requests over a few ids that collide in case, renamed back and forth."""
    import datetime as dt
    import random

    from pasarlytics import schemas

    rng = random.Random(11)
    names = ["Shopee", "shopee", "TikTok", "tiktok", ""]
    accounts = ["a", "A", "b", "c", None]
    stores, requests = [], []
    for user in ("u1", "u2"):
        for i, (n, a) in enumerate([("Shopee", "a"), ("TikTok", "b"), ("shopee", "c")]):
            stores.append((f"{user}-{i}", user, n, a, dt.date(2024, 1, 1), f"{n}_{a}"))
    for seq in range(1, 401):
        user = rng.choice(["u1", "u2"])
        action = rng.choice(["add", "rename", "rename", "delete"])
        n, a = rng.choice(names), rng.choice(accounts)
        target = f"{rng.choice(names[:4])}_{rng.choice(accounts[:4])}"
        date = dt.date(2024, 2, 1) if rng.random() > 0.1 else None
        if action == "add":
            requests.append((seq, dt.datetime(2024, 1, 1), user, action, n, a, date, None,
                             None, None))
        elif action == "rename":
            requests.append((seq, dt.datetime(2024, 1, 1), user, action, None, None, None,
                             target, n, a))
        else:
            requests.append((seq, dt.datetime(2024, 1, 1), user, action, None, None, None,
                             target, None, None))
    st = spark.createDataFrame(stores, schemas.STORES)
    rq = spark.createDataFrame(requests, schemas.REQUESTS)
    expected, reg, moves = replay(rq.toPandas(), st.toPandas())
    replayed = R.replay_requests(rq, st).cache()
    assert_same_rows(R.request_outcomes(replayed), expected)
    after = R.register_after(replayed, rq, st).toPandas()
    assert sorted(zip(after.username, after.store_account_id)) == \
        sorted((u, i) for u, ids in reg.items() for i in ids)
    moved = replayed.where("kind = 'moved'").toPandas()
    got_moves = {(u, o): c for u, o, c in zip(moved.username, moved.old_store_account_id,
                                             moved.store_account_id)}
    assert got_moves == moves


def test_long_chains_of_renames_need_few_rounds(spark, monkeypatch):
    """Made-up requests: 1,000 renames, each of the id that the one before gave, and requests without an id."""
    import datetime as dt
    import random

    from pyspark.sql.classic.dataframe import DataFrame

    from pasarlytics import schemas

    ids = random.Random(4).sample(range(10_000), 1001)
    when = dt.datetime(2024, 1, 1)
    rows = [(i, when, "u", "rename", None, None, None, f"s_{a}", "s", str(b)) for i, (a, b) in enumerate(zip(ids, ids[1:]))]
    rows += [(2000 + i, when, "u", "delete", None, None, None, None, None, None) for i in range(20)]
    requests = spark.createDataFrame(rows, schemas.REQUESTS)
    checkpoint, rounds = DataFrame.checkpoint, []
    monkeypatch.setattr(DataFrame, "checkpoint", lambda df, *args: rounds.append(1) or checkpoint(df, *args))
    components = R.request_components(requests).collect()
    assert len(components) == 1001 and {row["component"] for row in components} == {min(f"s_{i}" for i in ids)}
    assert len(rounds) <= 14


def test_income_of_a_deleted_store_keeps_its_names(spark):
    """Made-up requests: a becomes b, b is deleted, and another store takes the id b."""
    import datetime as dt

    from pasarlytics import schemas

    day, when = dt.date(2024, 1, 1), dt.datetime(2024, 1, 1)
    stores = spark.createDataFrame([("1", "u", "s", "a", day, "s_a"), ("2", "u", "s", "c", day, "s_c")], schemas.STORES)
    requests = spark.createDataFrame([
        (1, when, "u", "rename", None, None, None, "s_a", "s", "x_b"), (2, when, "u", "delete", None, None, None, "s_x_b", None, None),
        (3, when, "u", "rename", None, None, None, "s_c", "s_x", "b")], schemas.REQUESTS)
    moved = R.moved_ids(R.replay_requests(requests, stores)).collect()
    assert {tuple(row)[1:] for row in moved} == {("s_a", "s_x_b", "s", "x_b"), ("s_c", "s_x_b", "s_x", "b")}
