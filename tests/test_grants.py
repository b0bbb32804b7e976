"""Access operators on hand-worked grants, and request replay against a brute-force simulation."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from ferryline.operators import grants as gr
from ferryline.streaming import action_stream as ast

GRANTS_SCHEMA = "schema_name string, table_name string, principal string, permission string, grantable boolean"
ACTIONS_SCHEMA = ("action_id bigint, action string, schema_name string, table_name string, account string, "
                  "principal_type string, principal_name string, permissions string, level string, "
                  "submitted_at timestamp")
A = "arn:aws:iam::000000000001:"
QS = "arn:aws:quicksight:eu-west-1:000000000001:"


def test_permission_list_literals(spark):
    df = spark.createDataFrame([("['SELECT', 'ALTER']",), ('["DROP"]',), ("[]",), ("SELECT",), ("('SELECT',)",),
                                (None,), ("['SELECT','SELECT']",), ("[ 'A' ,\"B\" ]",)], "l string")
    got = [r[0] for r in df.select(gr.parse_permission_list(F.col("l"))).collect()]
    assert got == [["ALTER", "SELECT"], ["DROP"], [], None, None, None, ["SELECT"], ["A", "B"]]


def test_normalize_merges_entries_and_grant_option(spark):
    entry = "array<struct<principal:struct<identifier:string>,permissions:array<string>," \
            "permissions_with_grant_option:array<string>>>"
    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    dump = spark.createDataFrame([
        ("dw", "sales", [((A + "role/r",), ["SELECT", "SELECT"], None), ((A + "role/r",), ["ALTER"], ["SELECT"]),
                         ((None,), ["DROP"], None), (("IAM_ALLOWED_PRINCIPALS",), None, None)], t1),
        ("dw", "sales", [((A + "role/old",), ["DROP"], None)], t0),
        ("dw", "empty", [], t1),
    ], f"schema_name string, table_name string, principal_resource_permissions {entry}, listed_at timestamp")
    got = sorted(tuple(r) for r in gr.normalize_grants(dump).collect())
    assert got == [("dw", "sales", A + "role/r", "ALTER", False), ("dw", "sales", A + "role/r", "SELECT", True)]


def test_hand_worked_sync(spark):
    # Made-up principals and tables for the test.
    grants = spark.createDataFrame([
        ("dw", "sales", A + "role/Analyst", "SELECT", True), ("dw", "sales", A + "role/Analyst", "ALTER", False),
        ("dw", "sales", A + "user/svc_etl", "SELECT", False), ("dw", "stock", A + "role/Admin", "DROP", False),
        ("dw", "stock", A + "user/Analyst", "SELECT", False),
    ], GRANTS_SCHEMA)
    inventory = spark.createDataFrame([("dw", "sales"), ("dw", "stock")], "schema_name string, table_name string")
    mapping = spark.createDataFrame([("svc_etl", "Analyst", "user", "iam", None),
                                     ("Readers", "Admin", "group/default", "quicksight", True)],
                                    "target_name string, source_role string, target_type string, "
                                    "target_level string, select_only boolean")
    added = sorted(tuple(r) for r in gr.role_sync_additions(grants, inventory, mapping).collect())
    assert added == [("dw", "sales", A + "user/svc_etl", "ALTER", False),
                     ("dw", "stock", QS + "group/default/Readers", "SELECT", False)]
    after = gr.role_sync_run(grants, inventory, mapping)
    assert after.count() == 7
    assert gr.role_sync_additions(after, inventory, mapping).count() == 0
    closure = gr.role_sync_closure(grants, inventory, mapping)
    assert sorted(r["round"] for r in closure.collect()) == [1, 1]


def _simulate(start: dict, actions: list) -> dict:
    """Apply requests one at a time in submission order, the plain way."""
    state = dict(start)
    for a in sorted(actions, key=lambda a: (a[9], a[0])):
        perms = a[7]
        for p in perms:
            key = (a[2], a[3], A + f"{a[5]}/{a[6]}", p)
            if a[1] == "grant":
                state.setdefault(key, False)
            else:
                state.pop(key, None)
    return state


def test_replay_matches_sequential_simulation(spark):
    rnd = random.Random(3)
    start = {("dw", f"t{t}", A + f"role/r{r}", p): rnd.random() < 0.5
             for t in range(3) for r in range(2) for p in ("SELECT", "ALTER") if rnd.random() < 0.6}
    actions = []
    for i in range(120):
        perms = rnd.sample(["SELECT", "ALTER", "DROP"], rnd.randint(1, 2))
        actions.append((i, rnd.choice(["grant", "revoke"]), "dw", f"t{rnd.randint(0, 2)}", "000000000001", "role",
                        f"r{rnd.randint(0, 1)}", perms, "iam",
                        dt.datetime(2024, 1, 1) + dt.timedelta(minutes=rnd.randint(0, 30))))
    rows = [a[:7] + ("[" + ", ".join(f"'{p}'" for p in a[7]) + "]",) + a[8:] for a in actions]
    # One request with an unparseable literal is skipped.
    rows.append((999, "revoke", "dw", "t0", "000000000001", "role", "r0", "SELECT", "iam", dt.datetime(2024, 2, 1)))
    start_df = spark.createDataFrame([k + (v,) for k, v in start.items()], GRANTS_SCHEMA)
    parsed = gr.parse_access_actions(spark.createDataFrame(rows, ACTIONS_SCHEMA))
    expected = _simulate(start, actions)
    got = {tuple(r[:4]): r[4] for r in gr.replay_actions(start_df, parsed).collect()}
    assert got == expected
    # The streaming state merge reaches the same grants whatever the batch split and order.
    halves = [parsed.filter(F.col("action_id") % 2 == k) for k in (1, 0)]
    state = ast.batch_state(halves[0])
    state = ast.merge_state(state, ast.batch_state(halves[1]))
    state = ast.merge_state(state, ast.batch_state(halves[1]))
    streamed = {tuple(r[:4]): r[4] for r in ast.grants_from_state(start_df, state).collect()}
    assert streamed == expected


def test_grant_twice_equals_once_and_revoke_all_is_a_name(spark):
    start = spark.createDataFrame([("dw", "t", A + "role/r", "ALL", True), ("dw", "t", A + "role/r", "SELECT", True)],
                                  GRANTS_SCHEMA)
    acts = spark.createDataFrame([
        (1, "grant", "dw", "t", "000000000001", "role", "r", "['SELECT', 'DROP']", "iam", dt.datetime(2024, 1, 1)),
        (2, "grant", "dw", "t", "000000000001", "role", "r", "['SELECT', 'DROP']", "iam", dt.datetime(2024, 1, 2)),
        (3, "revoke", "dw", "t", "000000000001", "role", "r", "['ALL']", "iam", dt.datetime(2024, 1, 3)),
    ], ACTIONS_SCHEMA)
    parsed = gr.parse_access_actions(acts)
    once = sorted(tuple(r) for r in gr.apply_grants(start, parsed.filter("action_id <> 2")).collect())
    twice = sorted(tuple(r) for r in gr.apply_grants(start, parsed).collect())
    assert once == twice == [("dw", "t", A + "role/r", "ALL", True), ("dw", "t", A + "role/r", "DROP", False),
                             ("dw", "t", A + "role/r", "SELECT", True)]
    revoked = sorted(tuple(r) for r in gr.apply_revokes(start, parsed).collect())
    assert revoked == [("dw", "t", A + "role/r", "SELECT", True)]


def test_revokes_when_the_source_role_has_lost_everything(spark):
    """The target's keys are stale even though its source role holds nothing any more."""
    grants = spark.createDataFrame([("s", "t", "arn:aws:iam::000000000001:role/target", "SELECT", False), ("s", "t", "arn:x/y", "SELECT", False)],
                                   "schema_name string, table_name string, principal string, permission string, grantable boolean")
    inventory = spark.createDataFrame([("s", "t")], "schema_name string, table_name string")
    mapping = spark.createDataFrame([("target", "gone", "role", "iam", None)], "target_name string, source_role string, target_type string, target_level string, select_only boolean")
    assert [(r.principal, r.action) for r in gr.role_driven_revokes(grants, inventory, mapping).collect()] == [("arn:aws:iam::000000000001:role/target", "revoke")]
