"""CSV files whose columns change from file to file.  All files are made up for the tests."""

from __future__ import annotations

import itertools
import os

import pytest

from lakeshore.session import run_database
from lakeshore.streaming.landing import load_csv_files

FILES = {
    "a.csv": "id,name,at\n1,Kim,2024-01-02\n007,,\n",
    "b.csv": 'At,extra,ID,name\n2024-01-03,1.5,8,"x, ""y""\nz"\n',
    "c.csv": "﻿id,flag\nC9,true\n,\n",
    "empty.csv": "",
}
ROWS = {("1", "Kim", "2024-01-02", None, None), ("007", None, None, None, None), ("8", 'x, "y"\nz', "2024-01-03", 1.5, None),
        ("C9", None, None, None, True), (None, None, None, None, None)}


@pytest.fixture
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("files", numbered=True)
    for name, text in FILES.items():
        (path / name).write_text(text)
    return str(path)


def seen(rows) -> set[tuple]:
    return {(r["id"], r["name"], r["at"] and str(r["at"]), r["extra"], r["flag"]) for r in rows.selectExpr("id", "name", "at", "extra", "flag").toDF("id", "name", "at", "extra", "flag").collect()}


@pytest.mark.parametrize("order", list(itertools.permutations(["a.csv", "b.csv", "c.csv"]))[::2])
def test_columns_match_by_name_in_any_order_of_arrival(spark, folder, order):
    table = f"{run_database(spark, 'landing')}.t"
    for number, name in enumerate(order):
        for _ in range(2):  # a replayed batch
            load_csv_files(spark, [os.path.join(folder, name), os.path.join(folder, "empty.csv")], table, number)
    assert seen(spark.table(table)) == ROWS and spark.table(table).count() == 5
    assert {x.lower(): kind for x, kind in spark.table(table).dtypes} == {
        "id": "string", "name": "string", "at": "date", "extra": "double", "flag": "boolean"}
