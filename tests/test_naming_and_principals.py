"""Extract-name routing rules and principal parsing and building."""

from __future__ import annotations

from pyspark.sql import functions as F

from ferryline.functions import naming
from ferryline.functions import principals as pr

NAMES = [
    # name, suffix rule (table, partition), six-digit rule (table, partition)
    ("ORDERS_202001.csv", ("ORDERS", 202001), ("ORDERS", 202001)),
    ("ORDERS_202001.csv.gz", ("ORDERS", 202001), ("ORDERS", 202001)),
    ("ORDER_ITEMS.csv", ("ORDER_ITEMS", None), ("ORDER_ITEMS", None)),
    ("ORDERS.csv", ("ORDERS", None), ("ORDERS", None)),
    ("ORDERS_007.csv", ("ORDERS", 7), ("ORDERS_007", None)),
    ("ORDERS_20200115.csv", ("ORDERS", 20200115), ("ORDERS_20200115", None)),
    ("ORDERS202001.csv", ("ORDERS202001", None), ("ORDERS202001", None)),
    ("T_202001_FIX.csv", ("T_202001_FIX", None), ("T_202001_FIX", None)),
    ("lower case_12.csv", ("lower case", 12), ("lower case_12", None)),
]


def test_routing_rules(spark):
    df = spark.createDataFrame([(n,) for n, _, _ in NAMES], "n string")
    st, sp = naming.route(F.col("n"), naming.SUFFIX)
    xt, xp = naming.route(F.col("n"), naming.SIX_DIGIT)
    got = {r[0]: ((r[1], r[2]), (r[3], r[4])) for r in df.select("n", st, sp, xt, xp).collect()}
    for name, suffix, six in NAMES:
        assert got[name] == (suffix, six), name


def test_extract_name_from_paths(spark):
    df = spark.createDataFrame([
        ("/landing/core/ORDERS_1.csv", "core"),
        ("/landing/core/GL_20191201.csv/part-00000-x.csv", "core"),
        ("/landing/GL_20191201.csv/part-00001-x.csv", "core"),
        ("/landing/METER_083.csv", None),
    ], "p string, g string")
    got = [r[0] for r in df.select(naming.extract_name(F.col("p"), F.col("g"))).collect()]
    assert got == ["ORDERS_1.csv", "GL_20191201.csv", "GL_20191201.csv", "METER_083.csv"]


PRINCIPALS = [
    # principal, account, type, name, level (all made up for the test)
    ("arn:aws:iam::000000000001:role/Analyst", "000000000001", "role", "Analyst", "iam"),
    ("arn:aws:iam::000000000001:user/svc_etl", "000000000001", "user", "svc_etl", "iam"),
    ("arn:aws:quicksight:us-east-1:000000000001:group/default/Readers", "000000000001", "group/default",
     "Readers", "quicksight"),
    ("arn:aws:iam::000000000001:role/team/Analyst", "000000000001", "role/team", "Analyst", "iam"),
    ("arn:aws:iam::000000000001:role/name with space", "000000000001", "role", "name with space", "iam"),
    ("IAM_ALLOWED_PRINCIPALS", None, None, "IAM_ALLOWED_PRINCIPALS", None),
    ("000000000001:saml-provider", None, None, "000000000001:saml-provider", None),
]


def test_parse_principals(spark):
    df = spark.createDataFrame([(p[0],) for p in PRINCIPALS], "p string")
    parts = pr.parse(F.col("p"))
    got = {r[0]: tuple(r[1:]) for r in df.select(
        "p", parts["account"], parts["principal_type"], parts["principal_name"], parts["level"]).collect()}
    for p, *expected in PRINCIPALS:
        assert got[p] == tuple(expected), p


def test_build_inverts_parse(spark):
    df = spark.createDataFrame([(p[0],) for p in PRINCIPALS], "p string")
    parts = pr.parse(F.col("p"))
    rebuilt = pr.build(parts["account"], parts["principal_type"], parts["principal_name"], parts["level"],
                       region="us-east-1")
    for original, back in df.select("p", rebuilt).collect():
        assert original == back


def test_build_levels_and_nulls(spark):
    df = spark.createDataFrame([
        ("1", "role", "x", "quicksight"), ("1", "role", "x", "QUICKSIGHT"), ("1", "role", "x", "iam"),
        (None, "role", "x", "iam"), (None, None, "IAM_ALLOWED_PRINCIPALS", None),
    ], "a string, t string, n string, l string")
    got = [r[0] for r in df.select(pr.build(F.col("a"), F.col("t"), F.col("n"), F.col("l"))).collect()]
    assert got == ["arn:aws:quicksight:eu-west-1:1:role/x", "arn:aws:iam::1:role/x", "arn:aws:iam::1:role/x",
                   None, "IAM_ALLOWED_PRINCIPALS"]
