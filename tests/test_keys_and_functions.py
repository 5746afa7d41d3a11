"""Key assignment, scalar functions and the warehouse store."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from presswork.functions import author_key, fold_name, iso_z_text, parse_iso_utc, pub_day
from presswork.operators import reports
from presswork.operators.keys import assign_keys
from presswork.session import scratch_path
from presswork.sources.warehouse import Warehouse


@pytest.mark.parametrize("partitions", [1, 3, 11])
def test_assign_keys_is_consecutive_and_partition_independent(spark, partitions):
    rng = random.Random(7)
    rows = [(rng.randint(0, 50), f"p{rng.randint(0, 9)}", i) for i in range(2000)]
    df = spark.createDataFrame(rows, "t int, p string, i int").repartition(partitions)
    keyed = assign_keys(df, ["t", "p", "i"], seed=100, partitions=partitions)
    got = {(r.t, r.p, r.i): r.row_id for r in keyed.collect()}
    want = {k: 101 + n for n, k in enumerate(sorted(rows))}
    assert got == want


def test_publication_times(spark):
    df = spark.createDataFrame([("2024-04-30T23:30:00-0400",), ("2024-04-30T23:30:00+0000",), ("junk",), (None,)], "c string")
    rows = df.select(iso_z_text(parse_iso_utc("c")).alias("z"), pub_day("c").alias("d")).collect()
    assert rows[0].z == "2024-05-01T03:30:00Z" and rows[0].d == dt.date(2024, 4, 30)
    assert rows[1].z == "2024-04-30T23:30:00Z"
    assert rows[2].z is None and rows[2].d is None and rows[3].z is None


def test_fold_name_ignores_case_accents_and_trailing_spaces(spark):
    # Made-up names; the second one is written with a combining diaeresis.
    df = spark.createDataFrame([("Zoë Vale",), ("zoë vale ",), ("ZOE VALE",), ("Łukasz",), (None,)], "c string")
    got = [r[0] for r in df.select(fold_name("c")).collect()]
    assert got[:3] == ["zoe vale"] * 3
    assert got[3] == "łukasz" and got[4] is None


def test_author_key_separates_null_empty_and_shifts(spark):
    df = spark.createDataFrame([("Ana María", None, "Vale"), ("Ana", "María", "Vale"), ("Ana", "", "Vale"),
                                ("Ana", None, "Vale"), ("Ana", None, "Vale")], "f string, m string, l string")
    keys = [r[0] for r in df.select(author_key("f", "m", "l")).collect()]
    assert len(set(keys[:4])) == 4 and keys[3] == keys[4]


def test_region_terms(spark):
    df = spark.createDataFrame([("London.",), ("London calls",), ("Indiana",), ("america",), ("America and China",),
                                (None,)], "abstract string")
    row = reports.region_mentions(df).first()
    assert (row.America_count, row.Other_Continents_count) == (1, 3)
    row = reports.region_mentions(df, case_sensitive=False).first()
    assert (row.America_count, row.Other_Continents_count) == (2, 3)
    dotted = spark.createDataFrame([("\u0130ndia",), ("NEW YORK",), ("asian",)], "abstract string")
    row = reports.region_mentions(dotted, case_sensitive=False).first()
    assert (row.America_count, row.Other_Continents_count) == (1, 2)
    empty = reports.region_mentions(df.limit(0)).first()
    assert empty.America_count is None and empty.Other_Continents_count is None


def test_warehouse_commit_and_replace(spark, sf001):
    wh = Warehouse(spark, scratch_path(spark, "warehouse"), seed=sf001)
    seeded = wh.table("section").count()
    wh.append("section", spark.createDataFrame([(999, "Made-up", None, "Desk")],
                                               "section_id long, section_name string, subsection_name string, news_desk string"))
    assert wh.table("section").count() == seeded + 1
    assert Warehouse(spark, wh.root, seed=sf001).table("section").count() == seeded + 1
    wh.replace("section", wh.table("section").filter(F.col("section_id") == 999))
    assert wh.table("section").count() == 1
    # Files written but never committed stay invisible.
    spark.range(3).write.parquet(f"{wh.root}/section/uncommitted")
    assert Warehouse(spark, wh.root, seed=sf001).table("section").count() == 1


def test_enforce_keys_accepts_first_of_each_key(spark):
    from presswork.operators.integrity import enforce_keys
    rows = [("a", 1, "x"), ("a", 2, "y"), ("a", 2, "y"), ("b", 3, "toolong"), ("c", 4, "z"), ("c", 4, "z"),
            (None, 5, "n"), (None, 6, "n")]
    df = spark.createDataFrame(rows, "k string, o int, v string")
    parent = spark.createDataFrame([("x",), ("y",), ("n",), ("toolong",)], "v string")
    ok, bad = enforce_keys(df, ["k"], fks=[(["v"], parent, ["v"])], max_len={"v": 5}, order=["o"])
    assert sorted(map(tuple, ok.collect()), key=str) == sorted([("a", 1, "x"), (None, 5, "n"), (None, 6, "n")], key=str)
    reasons = sorted(r.reason for r in bad.collect())
    assert reasons == ["duplicate_key", "duplicate_key", "missing_parent:v", "missing_parent:v", "too_long:v"]


def test_warehouse_rename_and_compact(spark, sf001):
    wh = Warehouse(spark, scratch_path(spark, "warehouse"), seed=sf001)
    n = wh.table("section").count()
    wh.append("section", spark.createDataFrame([(999, "Made-up", None, "Desk")],
                                               "section_id long, section_name string, subsection_name string, news_desk string"))
    wh.rename("section", "section_old")
    assert wh.table("section").count() == 0
    assert wh.table("section_old").count() == n + 1
    wh.append("section", wh.table("section_old"))
    wh.compact("section", 1)
    assert wh.table("section").count() == n + 1
    assert len(wh.parts("section")[1]) == 1


def test_assign_keys_orders_by_struct(spark):
    rows = [(f"p{i % 7}", i % 5, i) for i in range(500)]
    df = spark.createDataFrame(rows, "p string, d int, i int").select(
        F.struct("p", "d", "i").alias("_seq"), "i")
    keyed = assign_keys(df, ["_seq"])
    assert {r.i: r.row_id for r in keyed.collect()} == {r[2]: 1 + n for n, r in enumerate(sorted(rows))}
    assert "SinglePartition" not in keyed._jdf.queryExecution().executedPlan().toString()
    assert assign_keys(df.limit(0), ["_seq"]).count() == 0


def test_enforce_keys_keeps_a_valid_row_after_a_failing_one(spark):
    from presswork.operators.integrity import enforce_keys
    df = spark.createDataFrame([("x", 1, "unknown"), ("x", 2, "known"), ("x", 3, "known")], "k string, o int, v string")
    ok, bad = enforce_keys(df, ["k"], fks=[(["v"], spark.createDataFrame([("known",)], "v string"), ["v"])], order=["o"])
    assert [r.o for r in ok.collect()] == [2]
    assert sorted(r.reason for r in bad.collect()) == ["duplicate_key", "missing_parent:v"]


def test_dedupe_keeps_rows_without_a_key(spark):
    from presswork.operators.clean import dedupe
    df = spark.createDataFrame([("a", 1), ("a", 2), (None, 3), (None, 4)], "k string, n int")
    assert sorted(r.n for r in dedupe(df, ["k"], ["n"]).collect()) == [1, 3, 4]


def test_key_check_keeps_ok_rows_and_rejects(spark, odd, tmp_path):
    from presswork import jobs
    from presswork.operators.integrity import PRIMARY_KEYS, check_warehouse_keys
    from presswork.sources.warehouse import Warehouse
    found = jobs.check_warehouse_keys(spark, odd, warehouse_dir=str(tmp_path / "wh")).collect()
    store = Warehouse(spark, str(tmp_path / "wh"))
    rejected = {t: store.table(f"{t}_rejects").count() for t in PRIMARY_KEYS}
    for t in PRIMARY_KEYS:
        assert store.table(f"{t}_ok").count() + rejected[t] == jobs.wh(spark, odd, t).count()
    assert {t for t, n in rejected.items() if n} == {r.table_name.removeprefix("wh_") for r in found} != set()
    kept = check_warehouse_keys({t: store.table(f"{t}_ok") for t in PRIMARY_KEYS})
    assert kept.where("reason = 'duplicate_key'").count() == 0


def test_enforce_keys_moves_no_text(spark):
    from presswork.operators.integrity import enforce_keys
    rows = [(i % 50, i % 7, f"text {i}") for i in range(200)] + [(3, 3, "text 3")] * 2
    df = spark.createDataFrame(rows, "k int, parent int, body string")
    ok, bad = enforce_keys(df, ["k"], fks=[(["parent"], spark.range(5).selectExpr("cast(id as int) p"), ["p"])])
    assert ok.count() == 50 and bad.count() == len(rows) - 50
    for plan in (ok, bad):
        text = plan._jdf.queryExecution().executedPlan().toString()
        assert "Exchange hashpartitioning" not in text and "SortMergeJoin" not in text
