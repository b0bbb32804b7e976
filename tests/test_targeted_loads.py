"""Partition loads and repeated keys on small extracts made up for the tests."""

from __future__ import annotations

from ferryline.operators import checks as chk
from ferryline.plans import ingest as ing
from landed import landed, load, new_layout


def test_two_partition_loads(spark):
    files = {"/schemas/core/T.csv": ["K", "0"], "/landing/core/T_1.csv": ["K", "1"], "/landing/core/T_2.csv": ["WRONG", "2"],
             "/landing/core/T_3.csv": ["K", "3", "4"], "/landing/core/T_1.csv.gz": ["K", "5", "6", "7"], "/landing/core/T_4.csv": ["K"],
             "/landing/core/U_1.csv": ["K", "8"], "/landing/core/V.csv": ["K", "9"]}
    layout = new_layout("dw_two_loads")
    out = ing.two_partition_loads(spark, *landed(spark, files), layout)
    # Five extracts of T: two in the first load, of which one is rejected, three in the second.
    assert {tuple(r) for r in out.collect()} == {("T", 1, 3, 2), ("T", 3, 2, 2), ("T", 4, 0, 2)}
    assert sorted(tuple(r) for r in spark.table("dw_two_loads.T").collect()) == [(3, 3), (4, 3), (5, 1), (6, 1), (7, 1)]
    assert {(r.load_partition, r.rows) for r in ing.published_slices(spark, layout).collect()} == {(1, 3), (3, 2), (4, 0)}


def test_repeated_keys(spark):
    files = {"/landing/core/T_1.csv": ["K,V", "1,a", "1,a", "2,b", ",c", ",c"], "/landing/core/T_2.csv": ["K,V", "2,x", "3,y"], "/landing/core/U.csv": ["A", "1", "1"]}
    layout, _, shapes = load(spark, files, "dw_repeated")
    assert {tuple(r) for r in chk.duplicate_keys(spark, layout, shapes, {"T": "k"}).collect()} == {("T", "1", 2, 1, True), ("T", "2", 2, 2, False)}
