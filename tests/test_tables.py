"""Stored tables: read by name in any session; a rerun replaces them for readers and deletes nothing."""

from __future__ import annotations

import os

from ladderflow.plans import jobs
from ladderflow.sources.tables import StoredTables, database_name, read_input


def table(spark, rows):
    return spark.createDataFrame(rows, "product_id string, n int")


def test_rerun_replaces_rows_for_readers(spark, tmp_path):
    first = StoredTables(spark, "ladderflow_rerun", str(tmp_path))
    stored = first.write(table(spark, [("A", 1), ("B", 2)]), "t", partition_by="product_id")
    other = spark.newSession()
    under_way = other.table("ladderflow_rerun.t")
    assert sorted((r.product_id, r.n) for r in under_way.collect()) == [("A", 1), ("B", 2)]
    StoredTables(spark, "ladderflow_rerun", str(tmp_path)).write(table(spark, [("C", 3)]), "t", partition_by="product_id")
    assert [(r.product_id, r.n) for r in other.table("ladderflow_rerun.t").collect()] == [("C", 3)]
    # Whoever began to read before keeps the rows of then.
    assert under_way.count() == stored.count() == 2
    assert len(os.listdir(tmp_path / "t")) == 2


def test_tables_of_one_build_appear_together(spark, tmp_path):
    store = StoredTables(spark, "ladderflow_together", str(tmp_path))
    for n in (1, 2):
        store.write(table(spark, [("A", n)]), "book", publish=False)
        store.write(table(spark, [("A", n)]), "quotes", publish=False)
        if n == 1:
            store.publish()
    assert [store.read(t).first().n for t in ("book", "quotes")] == [1, 1]
    store.publish()
    assert [store.read(t).first().n for t in ("book", "quotes")] == [2, 2]


def test_empty_tables_keep_their_columns(spark, tmp_path):
    store = StoredTables(spark, "ladderflow_empty", str(tmp_path))
    store.write(table(spark, []), "plain")
    store.write(table(spark, []), "cut", partition_by="product_id")
    for name in ("plain", "cut"):
        assert set(store.read(name).columns) == {"product_id", "n"} and store.read(name).count() == 0


def test_models_are_read_in_sql_by_another_session(spark, sf0001):
    built = jobs.build_models(spark, sf0001)
    other = spark.newSession()
    other.catalog.setCurrentDatabase(database_name(sf0001))
    assert sorted(map(tuple, other.table("quotes").collect()), key=str) == sorted(map(tuple, built.collect()), key=str)
    one = other.sql("SELECT * FROM order_book WHERE market = 'EZE-USD'")
    plan = one._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(market" in plan and one.count() == other.table("order_book").where("product_id = 'EZE-USD'").count() > 0


def test_tasks_read_bounded_pieces_of_the_log(spark, sf0001):
    at_once = "spark.sql.files.maxPartitionBytes"
    fresh, tuned = spark.newSession(), spark.newSession()
    read_input(fresh, sf0001, "level_log")
    assert fresh.conf.get(at_once) == "16m"
    tuned.conf.set(at_once, "4m")
    read_input(tuned, sf0001, "level_log")
    assert tuned.conf.get(at_once) == "4m"
