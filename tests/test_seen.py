"""Ids seen by earlier batches: one bit each, also for ids at the edges."""

from __future__ import annotations

from registrar.session import work_folder
from registrar.streaming import seen as seen_module
from registrar.streaming.seen import SeenIds
from registrar.streaming.store import BatchStore


def test_ids_are_kept_by_bits(spark):
    store = BatchStore(spark, work_folder(spark, "test-seen"))
    top = (1 << 63) - 1
    batches = [[0, 1, 32768, 32769, top], [1, 2, 2, 65536 * 256, -1, -32768], [-(1 << 63), -1, 0, 2, top - 1, top]]
    had = set()
    for number, ids in enumerate(batches):
        seen, rows = SeenIds(store, "ids"), spark.createDataFrame([(i,) for i in ids], "id bigint")
        new, folder = seen.first_time(rows, "id"), store.new_folder(number)
        assert sorted(r.id for r in new.collect()) == sorted(set(ids) - had)
        store.commit(number, {"folder": folder, "parts": {"ids": seen.add(new, "id", folder)}})
        had |= set(ids)
    many = SeenIds(BatchStore(spark, work_folder(spark, "test-seen")), "ids")
    assert len(many.add(spark.range(1, 200_001), "id", f"{many.store.root}/bits")) == 4
    assert spark.read.parquet(f"{many.store.root}/bits").count() <= 12      # rows for 200,000 ids


def test_whole_rows_are_compared_once(spark, monkeypatch):
    store = BatchStore(spark, work_folder(spark, "test-seen"))
    ids, folder = SeenIds(store, "ids"), store.new_folder(0)
    store.commit(0, {"folder": folder, "parts": {"ids": ids.add(spark.range(2), "id", folder)}})
    plans = []

    def keep_plan(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return df

    monkeypatch.setattr(seen_module, "materialize", keep_plan)
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b")], "id bigint, text string")
    assert [tuple(r) for r in ids.first_time(rows, "id").collect()] == [(2, "b")]
    # one aggregate drops repeated rows, the other repeated ids
    assert sum("Aggregate [id#" in line for line in plans[0].splitlines()) == 1
