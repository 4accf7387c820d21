"""Store register maintenance.

Form actions of the register (add, rename, delete) are applied as batches:
the current register and a DataFrame of requests go in; the new register,
rewritten income rows, audit logs and per-request outcomes come out.

A store's id is ``store_name + "_" + account_name`` with letter case kept;
a tenant may not hold two ids that are equal when case is ignored. Only
exact ids match a rename or delete target.

Two forms exist. The batch operators (:func:`add_stores`,
:func:`rename_stores`, :func:`delete_stores`) decide every request against
the register as given and are pure joins and window functions over the
requests. :func:`replay_requests` applies a mixed stream of requests in
submission order, each seeing the effects of the earlier ones. A request only
depends on the ids it touches, compared ignoring case, and only renames link
two ids; so each tenant's requests split into independent groups, the
connected components of ids linked by renames. Each group is an ordered fold
that runs in its own task, with only the group's live store ids in memory, so
a tenant with a huge number of requests is spread over many tasks.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pasarlytics.functions.ids import stable_id
from pasarlytics.session import work_dir

ADD, RENAME, DELETE = "add", "rename", "delete"

# Outcomes of register requests.
ADDED = "added"
APPLIED = "applied"
NOOP = "noop"
REJECTED_EMPTY_STORE = "rejected_empty_store"
REJECTED_EMPTY_ACCOUNT = "rejected_empty_account"
REJECTED_NO_DATE = "rejected_no_date"
REJECTED_DUPLICATE = "rejected_duplicate"
REJECTED_UNKNOWN = "rejected_unknown"
REJECTED_BLANK = "rejected_blank"
REJECTED_CONFLICT = "rejected_conflict"
REJECTED_COLLISION = "rejected_collision"

STORE_COLUMNS = ["uniqueid", "username", "store_name", "account_name", "store_create_date",
                 "store_account_id"]


def store_id(store_name, account_name):
    """The account id of a store: marketplace, underscore, account; case kept."""
    return F.concat(store_name, F.lit("_"), account_name)


def _empty(c):
    return c.isNull() | (c == "")


# ------------------------------------------------------------------- add

def decide_adds(requests: DataFrame, stores: DataFrame) -> DataFrame:
    """Outcome of each add request against the register and earlier adds.

    Columns: request_seq, username, store_name, account_name,
    store_create_date, store_account_id (null if rejected before the id is
    derived), outcome.
    """
    adds = requests.where(F.col("action") == ADD)
    precheck = (F.when(_empty(F.col("store_name")), F.lit(REJECTED_EMPTY_STORE))
                .when(_empty(F.col("account_name")), F.lit(REJECTED_EMPTY_ACCOUNT))
                .when(F.col("store_create_date").isNull(), F.lit(REJECTED_NO_DATE)))
    decided = adds.select("request_seq", "username", "store_name", "account_name",
                         "store_create_date", precheck.alias("_pre"))
    decided = decided.withColumn(
        "store_account_id",
        F.when(F.col("_pre").isNull(), store_id(F.col("store_name"), F.col("account_name"))))
    decided = decided.withColumn("_id_lower", F.lower("store_account_id"))
    held = (stores.select("username", F.lower("store_account_id").alias("_id_lower"))
            .distinct().withColumn("_held", F.lit(True)))
    decided = decided.join(held, ["username", "_id_lower"], "left")
    first = Window.partitionBy("username", "_id_lower").orderBy("request_seq")
    decided = decided.withColumn(
        "_rank", F.when(F.col("_pre").isNull() & F.col("_held").isNull(),
                        F.row_number().over(first)))
    outcome = F.coalesce(
        F.col("_pre"),
        F.when(F.col("_held") | (F.col("_rank") > 1), F.lit(REJECTED_DUPLICATE))
        .otherwise(F.lit(ADDED)))
    return decided.select("request_seq", "username", "store_name", "account_name",
                         "store_create_date", "store_account_id", outcome.alias("outcome"))


def add_stores(requests: DataFrame, stores: DataFrame) -> DataFrame:
    """``request_seq, username, store_account_id, outcome`` per add request."""
    return decide_adds(requests, stores).select("request_seq", "username", "store_account_id",
                                               "outcome")


def added_store_rows(decided_adds: DataFrame) -> DataFrame:
    """Register rows for accepted adds, with ids derived from the request."""
    return (decided_adds.where(F.col("outcome") == ADDED)
            .select(stable_id(F.lit(ADD), "username", "request_seq").alias("uniqueid"),
                    "username", "store_name", "account_name", "store_create_date",
                    "store_account_id"))


# ---------------------------------------------------------------- rename

def decide_renames(requests: DataFrame, stores: DataFrame) -> DataFrame:
    """Outcome of each rename request, decided against the register as given.

    Columns: request_seq, username, old_store_account_id,
    new_store_account_id, new_store_name, new_account_name, outcome.
    """
    ren = (requests.where(F.col("action") == RENAME)
           .select("request_seq", "username",
                   F.col("store_account_id").alias("old_store_account_id"),
                   "new_store_name", "new_account_name",
                   store_id(F.col("new_store_name"), F.col("new_account_name"))
                   .alias("new_store_account_id")))
    known = (stores.select("username", F.col("store_account_id").alias("old_store_account_id"))
             .distinct().withColumn("_known", F.lit(True)))
    ren = ren.join(known, ["username", "old_store_account_id"], "left")

    same_target = Window.partitionBy("username", "old_store_account_id")
    same_new = Window.partitionBy("username", "new_store_account_id")
    ren = (ren.withColumn("_n_target", F.count(F.lit(1)).over(same_target))
           .withColumn("_n_new", F.count(F.lit(1)).over(same_new)))
    targeted = (requests.where(F.col("action") == RENAME)
                .select("username", F.col("store_account_id").alias("new_store_account_id"))
                .distinct().withColumn("_targeted", F.lit(True)))
    ren = ren.join(targeted, ["username", "new_store_account_id"], "left")

    others = stores.select("username", F.col("store_account_id").alias("_other"),
                           F.lower("store_account_id").alias("_other_lower"))
    collide = (ren.select("request_seq", "username", "old_store_account_id",
                          F.lower("new_store_account_id").alias("_other_lower"))
               .join(others, ["username", "_other_lower"])
               .where(F.col("_other") != F.col("old_store_account_id"))
               .select("request_seq").distinct().withColumn("_collides", F.lit(True)))
    ren = ren.join(collide, "request_seq", "left")

    blank = _empty(F.col("new_store_name")) | _empty(F.col("new_account_name"))
    conflict = ((F.col("_n_target") > 1)
                | ((F.col("_n_new") > 1) & F.col("new_store_account_id").isNotNull())
                | F.coalesce("_targeted", F.lit(False)))
    outcome = (F.when(F.col("_known").isNull(), F.lit(REJECTED_UNKNOWN))
               .when(blank, F.lit(REJECTED_BLANK))
               .when(F.col("new_store_account_id") == F.col("old_store_account_id"), F.lit(NOOP))
               .when(conflict, F.lit(REJECTED_CONFLICT))
               .when(F.coalesce("_collides", F.lit(False)), F.lit(REJECTED_COLLISION))
               .otherwise(F.lit(APPLIED)))
    return ren.select("request_seq", "username", "old_store_account_id", "new_store_account_id",
                      "new_store_name", "new_account_name", outcome.alias("outcome"))


def rename_stores(requests: DataFrame, stores: DataFrame) -> DataFrame:
    """``request_seq, username, old/new_store_account_id, outcome`` per rename."""
    return decide_renames(requests, stores).select(
        "request_seq", "username", "old_store_account_id", "new_store_account_id", "outcome")


def apply_renames(table: DataFrame, renames: DataFrame) -> DataFrame:
    """Rewrite names and id of rows whose (username, id) an applied rename targets.

    ``renames`` has username, old_store_account_id, new_store_account_id,
    new_store_name, new_account_name; at most one row per target.
    """
    r = renames.select("username", F.col("old_store_account_id").alias("store_account_id"),
                       F.col("new_store_account_id").alias("_new_id"),
                       F.col("new_store_name").alias("_new_store"),
                       F.col("new_account_name").alias("_new_account"))
    columns = table.columns
    joined = table.join(r, ["username", "store_account_id"], "left")
    hit = F.col("_new_id").isNotNull()
    return joined.select(*[
        F.when(hit, F.col("_new_id")).otherwise(F.col(c)).alias(c) if c == "store_account_id"
        else F.when(hit, F.col("_new_store")).otherwise(F.col(c)).alias(c) if c == "store_name"
        else F.when(hit, F.col("_new_account")).otherwise(F.col(c)).alias(c) if c == "account_name"
        else F.col(c)
        for c in columns])


def store_edit_log(decided_renames: DataFrame) -> DataFrame:
    """Audit rows of applied renames: previous and new id."""
    return (decided_renames.where(F.col("outcome") == APPLIED)
            .select(stable_id(F.lit(RENAME), "username", "request_seq").alias("uniqueid"),
                    "username", F.col("old_store_account_id").alias("prev_store_account_id"),
                    "new_store_account_id"))


# ---------------------------------------------------------------- delete

def delete_targets(requests: DataFrame, stores: DataFrame) -> DataFrame:
    """Distinct (username, store_account_id) of delete requests that match a store."""
    wanted = (requests.where(F.col("action") == DELETE)
              .select("username", "store_account_id").distinct())
    return wanted.join(stores.select("username", "store_account_id"),
                       ["username", "store_account_id"], "left_semi")


def delete_stores(requests: DataFrame, stores: DataFrame) -> DataFrame:
    """The register after removing every row a delete request names exactly."""
    wanted = requests.where(F.col("action") == DELETE).select("username", "store_account_id")
    return stores.join(wanted, ["username", "store_account_id"], "left_anti")


def store_delete_log(requests: DataFrame, stores: DataFrame) -> DataFrame:
    return (delete_targets(requests, stores)
            .select(stable_id(F.lit(DELETE), "username", "store_account_id").alias("uniqueid"),
                    "username", F.col("store_account_id").alias("deleted_store_account_id")))


# ------------------------------------------------- ordered request stream

FOLD_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),          # outcome, store or moved
    T.StructField("request_seq", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("store_account_id", T.StringType()),
    T.StructField("old_store_account_id", T.StringType()),
    T.StructField("uniqueid", T.StringType()),
    T.StructField("store_name", T.StringType()),
    T.StructField("account_name", T.StringType()),
    T.StructField("store_create_date", T.DateType()),
])


class _TenantRegister:
    """One tenant's live register while its requests are replayed in order."""

    def __init__(self, username: str):
        self.username = username
        self.rows: dict[str, list[dict]] = {}       # exact id -> register rows
        self.by_lower: dict[str, set[str]] = {}     # lower-cased id -> exact ids
        self.moved_to: dict[str, str] = {}          # original id -> id it carries now
        self.arrived: dict[str, set[str]] = {}      # id -> original ids now carrying it
        self.names: dict[str, tuple[str, str]] = {}  # original id -> names set by its last rename

    def insert(self, row: dict) -> None:
        sid = row["store_account_id"]
        self.rows.setdefault(sid, []).append(row)
        self.by_lower.setdefault(sid.lower(), set()).add(sid)

    def remove(self, sid: str) -> list[dict]:
        gone = self.rows.pop(sid, [])
        ids = self.by_lower.get(sid.lower())
        if ids is not None:
            ids.discard(sid)
            if not ids:
                del self.by_lower[sid.lower()]
        return gone

    def holds_ignoring_case(self, sid: str, besides: str | None = None) -> bool:
        return any(x != besides for x in self.by_lower.get(sid.lower(), ()))

    def move_income(self, old: str, new: str, names: tuple[str, str]) -> None:
        """Income rows now carrying ``old`` move to ``new``."""
        origins = set(self.arrived.pop(old, set()))
        if old not in self.moved_to:
            origins.add(old)
        for o in origins:
            self.moved_to[o], self.names[o] = new, names
        self.arrived.setdefault(new, set()).update(origins)

    def apply(self, req: dict) -> dict:
        action, sid = req["action"], None
        if action == ADD:
            store, account = req["store_name"], req["account_name"]
            if store is None or store == "":
                outcome = REJECTED_EMPTY_STORE
            elif account is None or account == "":
                outcome = REJECTED_EMPTY_ACCOUNT
            elif req["store_create_date"] is None:
                outcome = REJECTED_NO_DATE
            else:
                new_id = f"{store}_{account}"
                if self.holds_ignoring_case(new_id):
                    outcome = REJECTED_DUPLICATE
                else:
                    outcome, sid = APPLIED, new_id
                    self.insert({"uniqueid": req["add_uniqueid"], "store_name": store,
                                 "account_name": account,
                                 "store_create_date": req["store_create_date"],
                                 "store_account_id": new_id})
        elif action == RENAME:
            old = req["store_account_id"]
            store, account = req["new_store_name"], req["new_account_name"]
            if old is None or old not in self.rows:
                outcome = REJECTED_UNKNOWN
            elif store is None or store == "" or account is None or account == "":
                outcome = REJECTED_BLANK
            elif f"{store}_{account}" == old:
                outcome, sid = NOOP, old
            elif self.holds_ignoring_case(f"{store}_{account}", besides=old):
                outcome = REJECTED_COLLISION
            else:
                new_id = f"{store}_{account}"
                outcome, sid = APPLIED, new_id
                for row in self.remove(old):
                    self.insert(dict(row, store_name=store, account_name=account,
                                     store_account_id=new_id))
                self.move_income(old, new_id, (store, account))
        elif action == DELETE:
            old = req["store_account_id"]
            if old is not None and old in self.rows:
                outcome, sid = APPLIED, old
                self.remove(old)
            else:
                outcome = REJECTED_UNKNOWN
        else:
            outcome = "rejected_action"
        return {"kind": "outcome", "request_seq": req["seq"], "username": self.username,
                "action": action, "outcome": outcome, "store_account_id": sid,
                "old_store_account_id": req["store_account_id"]}

    def final_rows(self) -> list[dict]:
        out = []
        for rows in self.rows.values():
            for row in rows:
                out.append(dict(row, kind="store", username=self.username))
        for origin, now in self.moved_to.items():
            store, account = self.names[origin]
            out.append({"kind": "moved", "username": self.username,
                        "old_store_account_id": origin, "store_account_id": now,
                        "store_name": store, "account_name": account})
        return out


def _typed_frame(rows: list[dict], schema: T.StructType) -> pd.DataFrame:
    """A pandas frame whose column dtypes convert cleanly to the Arrow schema.

    Nullable integers use pandas' ``Int64``; every other column stays an
    object column, so all-null columns never get inferred as float.
    """
    data = {}
    for field in schema.fields:
        values = [r.get(field.name) for r in rows]
        if isinstance(field.dataType, (T.LongType, T.IntegerType)):
            data[field.name] = pd.array(values, dtype="Int64")
        else:
            data[field.name] = pd.Series(values, dtype=object)
    return pd.DataFrame(data)


def _replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fold each group's ordered events: register rows first, then requests."""
    group: _TenantRegister | None = None
    group_key = None
    out: list[dict] = []

    def flush():
        nonlocal out
        if out:
            frame = _typed_frame(out, FOLD_SCHEMA)
            out = []
            return frame
        return None

    for pdf in batches:
        for rec in pdf.to_dict("records"):
            rec = {k: (None if (v is None or (isinstance(v, float) and pd.isna(v))) else v)
                   for k, v in rec.items()}
            key = (rec["username"], rec["component"])
            if group is None or key != group_key:
                if group is not None:
                    out.extend(group.final_rows())
                group, group_key = _TenantRegister(rec["username"]), key
            if rec["event"] == "store":
                group.insert({"uniqueid": rec["uniqueid"], "store_name": rec["store_name"],
                              "account_name": rec["account_name"],
                              "store_create_date": rec["store_create_date"],
                              "store_account_id": rec["store_account_id"]})
            else:
                out.append(group.apply(rec))
        frame = flush()
        if frame is not None:
            yield frame
    if group is not None:
        out.extend(group.final_rows())
    frame = flush()
    if frame is not None:
        yield frame


# The fold runs in Python workers; shipping this module's code with the task
# means workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _blank(c):
    return c.isNull() | (c == "")


def request_key():
    """The lower-cased id a request touches: the new id of an add, else its target."""
    added = F.when(~_blank(F.col("store_name")) & ~_blank(F.col("account_name")),
                   F.lower(store_id(F.col("store_name"), F.col("account_name"))))
    return F.when(F.col("action") == ADD, added).otherwise(F.lower("store_account_id"))


def touched_keys(requests: DataFrame) -> DataFrame:
    """Every (username, key) a request reads or writes, keys lower-cased."""
    targets = requests.select("username", request_key().alias("key"))
    new_ids = (requests.where(F.col("action") == RENAME)
               .select("username", F.lower(store_id(F.col("new_store_name"),
                                                    F.col("new_account_name"))).alias("key")))
    return targets.unionByName(new_ids).where(F.col("key").isNotNull()).distinct()


def request_components(requests: DataFrame) -> DataFrame:
    """Group touched keys of each tenant into components linked by renames.

    Links are contracted: each round leads the larger neighbours of a key to its
    smallest one, then the smaller ones, until every key of a component is linked to
    the smallest one only. So a chain of renames needs rounds by the logarithm of its
    length. Returns username, key, component.
    """
    work_dir(requests.sparkSession)
    old, new = F.lower("store_account_id"), F.lower(store_id(F.col("new_store_name"), F.col("new_account_name")))
    links = (requests.where((F.col("action") == RENAME) & (old != new))
             .select("username", F.greatest(old, new).alias("key"), F.least(old, new).alias("to")).distinct().checkpoint())
    seen = None
    while True:
        both = links.unionByName(links.select("username", F.col("to").alias("key"), F.col("key").alias("to")))
        least = both.groupBy("username", "key").agg(F.least(F.min("to"), F.col("key")).alias("least"))
        links = (both.join(least, ["username", "key"]).where("to > key")
                 .select("username", F.col("to").alias("key"), F.col("least").alias("to")).distinct())
        least = links.groupBy("username", "key").agg(F.min("to").alias("least"))
        is_least = F.col("to") == F.col("least")
        links = (links.join(least, ["username", "key"])
                 .select("username", F.when(is_least, F.col("key")).otherwise(F.col("to")).alias("key"),
                         F.col("least").alias("to")).distinct().checkpoint())
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("username", "key", "to").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return touched_keys(requests).join(links, ["username", "key"], "left").select(
        "username", "key", F.coalesce("to", "key").alias("component"))


def replay_requests(requests: DataFrame, stores: DataFrame) -> DataFrame:
    """Apply requests in submission order; one row per fold output.

    ``kind`` is ``outcome`` (one per request), ``store`` (the final state of
    every register row whose id a request touches, plus added stores) or
    ``moved`` (original id -> id that income rows of that id carry after all
    renames, with their new names).
    """
    components = request_components(requests)
    seed = (stores.withColumn("key", F.lower("store_account_id"))
            .join(components, ["username", "key"])
            .select(F.lit("store").alias("event"), F.lit(-1).cast("long").alias("seq"),
                    F.lit(None).cast("long").alias("request_seq"), "username", "component",
                    F.lit(None).cast("string").alias("action"), "uniqueid", "store_name",
                    "account_name", "store_create_date", "store_account_id",
                    F.lit(None).cast("string").alias("new_store_name"),
                    F.lit(None).cast("string").alias("new_account_name"),
                    F.lit(None).cast("string").alias("add_uniqueid")))
    reqs = (requests.withColumn("key", request_key())
            .join(components, ["username", "key"], "left")
            .select(
                F.lit("request").alias("event"), F.col("request_seq").alias("seq"),
                # A request without any id is rejected on its own, so it needs no group.
                "request_seq", "username",
                F.coalesce("component", F.concat(F.lit("\0"), "request_seq")).alias("component"),
                "action", F.lit(None).cast("string").alias("uniqueid"), "store_name",
                "account_name", "store_create_date", "store_account_id", "new_store_name",
                "new_account_name",
                stable_id(F.lit(ADD), "username", "request_seq").alias("add_uniqueid")))
    events = (seed.unionByName(reqs)
              .repartition("username", "component")
              .sortWithinPartitions("username", "component", "seq"))
    return events.mapInPandas(_replay, FOLD_SCHEMA)


def request_outcomes(replayed: DataFrame) -> DataFrame:
    return (replayed.where(F.col("kind") == "outcome")
            .select("request_seq", "username", "action", "outcome", "store_account_id"))


def _applied(replayed: DataFrame, action: str) -> DataFrame:
    return replayed.where((F.col("kind") == "outcome") & (F.col("outcome") == APPLIED) & (F.col("action") == action)).select(
        stable_id(F.lit(action), "username", "request_seq").alias("uniqueid"), "username", "old_store_account_id", "store_account_id")


def applied_edits(replayed: DataFrame) -> DataFrame:
    """Audit rows of the renames that took effect."""
    return _applied(replayed, RENAME).select("uniqueid", "username", F.col("old_store_account_id").alias("prev_store_account_id"),
                                             F.col("store_account_id").alias("new_store_account_id"))


def applied_deletes(replayed: DataFrame) -> DataFrame:
    """Audit rows of the deletions that took effect."""
    return _applied(replayed, DELETE).select("uniqueid", "username", F.col("store_account_id").alias("deleted_store_account_id"))


def register_after(replayed: DataFrame, requests: DataFrame, stores: DataFrame) -> DataFrame:
    """The whole register after the ordered requests.

    Rows whose id no request touches pass through; the replay returns the
    final state of all the others.
    """
    untouched = (stores.withColumn("key", F.lower("store_account_id"))
                 .join(touched_keys(requests), ["username", "key"], "left_anti"))
    changed = replayed.where(F.col("kind") == "store").select(*STORE_COLUMNS)
    return untouched.select(*STORE_COLUMNS).unionByName(changed)


def moved_ids(replayed: DataFrame) -> DataFrame:
    """Where the income rows of each renamed id belong after all renames, and their new names."""
    return (replayed.where(F.col("kind") == "moved")
            .select("username", "old_store_account_id", F.col("store_account_id").alias("new_store_account_id"),
                    F.col("store_name").alias("new_store_name"), F.col("account_name").alias("new_account_name")))


def income_after(replayed: DataFrame, income: DataFrame) -> DataFrame:
    """Income rows renamed along every applied rename chain; other rows unchanged."""
    return apply_renames(income, moved_ids(replayed))


# ------------------------------------------------------- rename chains

def follow_renames(applied: DataFrame, checkpoint: bool = True) -> DataFrame:
    """Map each renamed id to the id it carries now.

    ``applied`` holds applied renames (username, request_seq, old_id, new_id).
    A rename's successor is the next applied rename of the same tenant, by
    request_seq, whose target is its new id. Chains are resolved by pointer
    doubling: each round joins the pointer table with itself, so a chain of
    length n needs about log2(n) rounds of a table with one row per rename.
    Returns one row per (username, old_id) starting at its latest applied
    rename: current_id and steps.
    """
    if checkpoint:
        work_dir(applied.sparkSession)
    arrivals = applied.select("username", F.col("new_id").alias("id"),
                              F.col("request_seq").alias("seq"),
                              F.lit(True).alias("_arrival"))
    departures = applied.select("username", F.col("old_id").alias("id"),
                                F.col("request_seq").alias("seq"),
                                F.lit(False).alias("_arrival"))
    later = (Window.partitionBy("username", "id").orderBy("seq", "_arrival")
             .rowsBetween(1, Window.unboundedFollowing))
    nxt = (arrivals.unionByName(departures)
           .withColumn("next_seq", F.min(F.when(~F.col("_arrival"), F.col("seq"))).over(later))
           .where("_arrival").select("username", "seq", "next_seq"))
    pointers = (applied.select("username", F.col("request_seq").alias("seq"), "new_id")
                .join(nxt, ["username", "seq"], "left")
                .select("username", "seq", "next_seq", F.col("new_id").alias("end_id"),
                        F.lit(1).alias("steps")))
    while True:
        if checkpoint:
            pointers = pointers.checkpoint()
        if pointers.where(F.col("next_seq").isNotNull()).isEmpty():
            break
        hop = pointers.select("username", F.col("seq").alias("next_seq"),
                              F.col("next_seq").alias("_next2"), F.col("end_id").alias("_end2"),
                              F.col("steps").alias("_steps2"))
        joined = pointers.join(hop, ["username", "next_seq"], "left")
        pointers = joined.select(
            "username", "seq",
            F.col("_next2").alias("next_seq"),
            F.coalesce("_end2", "end_id").alias("end_id"),
            (F.col("steps") + F.coalesce("_steps2", F.lit(0))).alias("steps"))
    latest = Window.partitionBy("username", "old_id").orderBy(F.col("request_seq").desc())
    starts = (applied.withColumn("_r", F.row_number().over(latest)).where(F.col("_r") == 1)
              .select("username", "old_id", F.col("request_seq").alias("seq")))
    return (starts.join(pointers, ["username", "seq"])
            .select("username", "old_id", F.col("end_id").alias("current_id"),
                    F.col("steps").cast("int").alias("steps")))


def applied_renames(replayed: DataFrame) -> DataFrame:
    """Applied renames of the ordered replay: username, request_seq, old_id, new_id."""
    return (replayed.where((F.col("kind") == "outcome") & (F.col("action") == RENAME)
                           & (F.col("outcome") == APPLIED))
            .select("username", "request_seq",
                    F.col("old_store_account_id").alias("old_id"),
                    F.col("store_account_id").alias("new_id")))


def metrics_under_ids(metrics: DataFrame, id_map: DataFrame) -> DataFrame:
    """Metric sums per store, day and type after moving former ids to current ones."""
    m = id_map.select("username", F.col("old_id").alias("store_account_id"), "current_id")
    rows = (metrics.where(F.col("date").isNotNull() & F.col("store_account_id").isNotNull())
            .groupBy("username", "store_account_id", "date", "type").agg(F.sum("value").alias("value"))
            .join(m, ["username", "store_account_id"], "left")
            .withColumn("store_account_id", F.coalesce("current_id", "store_account_id")))
    return (rows.groupBy("username", "store_account_id", "date", "type")
            .agg(F.sum("value").cast("decimal(38,2)").alias("value")))
