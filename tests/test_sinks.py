"""Round trips through the sinks and sources."""

from __future__ import annotations

import struct

import pytest

from registrar.plans import jobs
from registrar.session import work_folder
from registrar.sources import SchemaMismatch, files, read_table, tables


def test_json_export_round_trip_keeps_nulls_and_bits(spark, data_dir):
    src = f"{data_dir}/odd"
    scores = read_table(spark, src, "scores")
    back = jobs.export_json(spark, src)
    assert back.count() == scores.count()
    a = {r.id: r for r in scores.collect()}
    for r in back.collect():
        o = a[r.id]
        assert (r.student_id, r.semester_id, r.subject_name) == (
            o.student_id, o.semester_id, o.subject_name)
        if o.score is None:
            assert r.score is None
        else:
            assert struct.pack("<d", r.score) == struct.pack("<d", o.score)


def test_catalog_export_keeps_order_in_files(spark, data_dir):
    back = jobs.course_catalog_export(spark, f"{data_dir}/sf0.01")
    ids = [r.id for r in back.collect()]
    assert ids == sorted(ids, reverse=True) and len(ids) == len(set(ids))


def test_write_table_never_overwrites_its_input(spark, data_dir, golden):
    target = work_folder(spark, "t")
    files.write_table(golden["scores"], target)
    again = spark.read.parquet(target)
    with pytest.raises(ValueError):
        files.write_table(again.where("id > 1"), target)
    assert spark.read.parquet(target).count() == 4
    back = jobs.write_table(spark, f"{data_dir}/odd")
    assert back.count() == back.select("id").distinct().count()


def test_jdbc_round_trip(spark, golden):
    url = f"jdbc:derby:memory:records{id(spark)};create=true"
    files.write_table(golden["scores"], url, table="scores")
    back = read_table(spark, url, "scores", num_partitions=3)
    assert back.rdd.getNumPartitions() == 3
    assert sorted(tuple(r) for r in back.collect()) == sorted(
        tuple(r) for r in golden["scores"].collect())


def test_load_tables_checks_schema(spark, data_dir, golden):
    got = {r.table_name: (r.rows, r.columns) for r in
           tables.load_tables(spark, f"{data_dir}/sf0.001").collect()}
    assert set(got) == set(tables.RECORD_TABLES)
    with pytest.raises(SchemaMismatch):
        tables.check_schema(golden["scores"].drop("subject_name"), "scores",
                            tables.RECORD_SCHEMAS["scores"])
    with pytest.raises(SchemaMismatch):
        tables.check_schema(golden["scores"].withColumn("student_id", golden["scores"]["score"]),
                            "scores", tables.RECORD_SCHEMAS["scores"])
