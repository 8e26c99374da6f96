"""Loads that fail half-way, and deletes that leave other files alone.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
from urllib.parse import unquote, urlparse

import pytest
from pyspark.sql import functions as F

from lakeshore.operators import layout, tables
from lakeshore.session import run_database


def failing(rows):
    """The same rows, but reading the last one fails after others have been written."""
    return rows.withColumn("id", F.when(F.col("id") == 39, F.raise_error("broken input").cast("bigint")).otherwise(F.col("id")))


def files_of(spark, name) -> dict[str, float]:
    paths = [r[0] for r in spark.table(name).select("_metadata.file_path").distinct().collect()]
    return {x: os.stat(unquote(urlparse(x).path)).st_mtime_ns for x in paths}


LOADS = {
    "create_table_as": lambda df, name: tables.create_table_as(df, name),
    "create_partitioned": lambda df, name: tables.create_table_as(df, name, ["p"]),
    "truncate_load": lambda df, name: tables.truncate_load(df, name),
    "cluster_by": lambda df, name: layout.cluster_by(df, ["id"], name),
    "partition_by_range": lambda df, name: layout.partition_by_range(df, "id", 0, 100, 10, name),
}


@pytest.mark.parametrize("partitioned", [False, True])
@pytest.mark.parametrize("load", LOADS)
def test_a_failed_load_keeps_all_old_rows(spark, load, partitioned):
    db = run_database(spark, "failed_load")
    old = spark.range(20).select("id", (F.col("id") % 3).alias("p"))
    tables.create_table_as(old, f"{db}.t", ["p"] if partitioned else [])
    layout.set_table_options(spark, f"{db}.t", {"description": "kept"})
    new = spark.range(0, 40, 1, 4).select("id", (F.col("id") % 4).alias("p"))
    with pytest.raises(Exception, match="broken input"):
        LOADS[load](failing(new), f"{db}.t")
    assert spark.table(f"{db}.t").count() == 20
    assert [r["tableName"] for r in spark.sql(f"SHOW TABLES IN {db}").where("NOT isTemporary").collect()] == ["t"]
    LOADS[load](new, f"{db}.t")
    assert spark.table(f"{db}.t").where("p = 3").count() == 10 and spark.table(f"{db}.t").count() == 40
    if load == "truncate_load":
        assert tables.partition_columns(spark, f"{db}.t") == (["p"] if partitioned else [])
        assert layout.table_options(spark, f"{db}.t", ["description"]).first()["option_value"] == "kept"


def test_a_table_can_be_replaced_by_rows_read_from_it(spark):
    name = f"{run_database(spark, 'itself')}.t"
    tables.create_table_as(spark.range(10), name)
    tables.truncate_load(spark.table(name).where("id < 4"), name)
    assert tables.create_table_as(spark.table(name).where("id < 3"), name).count() == 3


def test_a_replacement_that_stopped_between_its_renames_is_undone(spark):
    name = f"{run_database(spark, 'stopped')}.t"
    tables.create_table_as(spark.range(10), name)
    spark.sql(f"ALTER TABLE {name} RENAME TO {name}{tables.REPLACED}20240101000000000000")
    with pytest.raises(Exception, match="broken"):
        tables.create_table_as(spark.range(1).select(F.raise_error("broken").alias("id")), name)
    assert spark.table(name).count() == 10


def test_deletes_rewrite_only_partitions_with_a_match(spark):
    name = f"{run_database(spark, 'deletes')}.t"
    days = [None, *(dt.date(2024, 1, d) for d in (1, 2, 3))]
    rows = spark.createDataFrame([(i, i % 2, days[i % 4], "x'y" if i % 3 else None) for i in range(48)], "id int, odd int, day date, kind string")
    tables.create_table_as(rows, name, ["day", "kind"])
    before = files_of(spark, name)
    tables.delete_where(spark, name, "id IN (0, 4) OR day = DATE'2024-01-01' AND kind IS NULL OR id > 99")
    after = files_of(spark, name)
    gone = {x for x in before if after.get(x) != before[x]}
    assert gone and all("__HIVE_DEFAULT_PARTITION__/" in x or "2024-01-01/kind=__HIVE" in x for x in gone)
    assert len(before) - len(gone) >= 5
    assert {r["id"] for r in spark.table(name).collect()} == {i for i in range(48) if i not in (0, 4) and not (i % 4 == 1 and i % 3 == 0)}
    tables.delete_keys(spark, name, spark.createDataFrame([(2,), (2,), (77,)], "id int"))
    assert spark.table(name).where("id = 2").isEmpty()
    assert tables.delete_where(spark, name, "id = 2") is None
    flat = f"{name}_flat"
    tables.create_table_as(rows, flat)
    same = files_of(spark, flat)
    tables.delete_where(spark, flat, "id = 99")
    assert files_of(spark, flat) == same
    tables.delete_where(spark, flat, F.col("id") < 10)
    assert spark.table(flat).count() == 38
