"""The daily customer load and spreadsheet-export appends.

A day's file must have arrived before the load runs; the load replaces a
staging table with the file's rows and then the customer table with the
derived columns.  Both are plain overwrites, so a rerun (or a run for
another day) replaces the previous result.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators.layout import set_table_options, table_options
from lakeshore.operators.relational import case_when
from lakeshore.operators.tables import (
    append_or_create,
    create_table,
    create_table_as,
    delete_keys,
    replacement,
    restore_interrupted,
    table_exists,
)
from lakeshore.session import configure, read_table, run_database
from lakeshore.sources.files import csv_scan_inferred


class FileNotArrived(Exception):
    """The expected input did not arrive before the wait ran out."""


def wait_for_rows(open_rows: Callable[[], DataFrame], timeout_s: float = 0.0, poll_s: float = 300.0) -> DataFrame:
    """Wait until the input holds rows, checking every ``poll_s`` seconds, and return it.

    The input is opened anew for each check, because Spark lists the files of
    a table only once, when it is opened.  Each check stops at the first row.
    """
    deadline = time.monotonic() + timeout_s
    while (rows := open_rows()).isEmpty():
        if time.monotonic() >= deadline:
            raise FileNotArrived("the expected input has not arrived")
        time.sleep(min(poll_s, max(0.0, deadline - time.monotonic())))
    return rows


def day_file(run_date: dt.date) -> str:
    return f"customer_data/{run_date.isoformat()}.csv"


def customer_daily_load(open_signups: Callable[[], DataFrame], run_date: dt.date, staging: str, target: str,
                        timeout_s: float = 0.0, poll_s: float = 300.0) -> DataFrame:
    """Stage one day's customer file, then replace the customer table.

    ``platform`` is 'Web' for data source exactly 'WEB', else 'Mobile';
    ``segment`` is 'New'.  ``open_signups`` opens the sign-up rows as they
    are now; the load waits up to ``timeout_s`` seconds for the day's file.
    """
    todays = wait_for_rows(lambda: open_signups().filter(F.col("source_file") == day_file(run_date)), timeout_s, poll_s)
    staged = create_table_as(todays, staging)
    result = staged.select(
        "customer_id", "email", "join_date",
        case_when("data_source", {"WEB": "Web"}, "Mobile").alias("platform"),
        F.lit("New").alias("segment"),
    )
    return create_table_as(result, target)


PLATFORM = {"WEB": "Web"}
LOADS = "lakeshore.loads"  # option holding the number of the last load
MASTER_COLUMNS = ["customer_id", "email", "join_date", "platform", "first_day", "last_day", "day_count"]


def merged_days(spark: SparkSession, table: str) -> tuple[DataFrame, int]:
    """The days that a master table holds, and the number of its last load.

    The days of a load are recorded before its table takes the old one's
    place, and count once it has: the table carries the load's number.
    """
    ledger = f"{table}_days"
    create_table(spark, ledger, "day DATE, load INT", partitioned_by=["load"])
    last = int(table_options(spark, table, [LOADS]).first()["option_value"]) if table_exists(spark, table) else 0
    return spark.table(ledger).where(F.col("load") <= last), last


def customer_master_load(open_signups: Callable[[], DataFrame], run_date: dt.date, table: str,
                         timeout_s: float = 86_400.0, poll_s: float = 300.0) -> DataFrame:
    """Merge customer files into one lasting table with a single row per customer.

    Waits for the file of ``run_date`` and leaves the table unchanged if it
    never arrives.  Then every file up to that day that was not merged before
    is taken in, however late it came; a merged day changes nothing any more.

    A customer's details come from the last file holding them; of several
    rows there, the one that sorts first by email, join date and platform
    (nulls last) counts.
    """
    wait_for_rows(lambda: open_signups().where(F.col("source_file") == day_file(run_date)), timeout_s, poll_s)
    signups = open_signups()
    spark = signups.sparkSession
    restore_interrupted(spark, table)
    done, last = merged_days(spark, table)
    day = F.to_date(F.regexp_extract("source_file", r"(\d{4}-\d{2}-\d{2})\.csv$", 1))
    new = signups.withColumn("day", day).where(F.col("day") <= F.lit(run_date))
    # One entry per file.  A file that arrives from here on waits for the next load.
    days = new.select("day").distinct().join(done, "day", "left_anti").collect()
    spark.sql(f"INSERT OVERWRITE TABLE {table}_days PARTITION (load = {last + 1}) SELECT day FROM {{days}}",
              days=spark.createDataFrame(days, "day date"))
    platform = case_when("data_source", PLATFORM, "Mobile")
    details = F.struct(F.col("email").isNull().alias("no_email"), "email", F.col("join_date").isNull().alias("no_date"),
                       "join_date", platform.alias("platform"))
    daily = new.where(F.col("day").isin([r["day"] for r in days])).groupBy("customer_id", "day").agg(F.min(details).alias("d"))
    states = daily.select("customer_id", "d.email", "d.join_date", "d.platform", F.col("day").alias("first_day"),
                          F.col("day").alias("last_day"), F.lit(1).cast("long").alias("day_count"))
    if table_exists(spark, table):
        states = spark.table(table).select(*MASTER_COLUMNS).union(states)
    latest = F.max_by(F.struct("email", "join_date", "platform"), "last_day")
    merged = states.groupBy("customer_id").agg(latest.alias("d"), F.min("first_day").alias("first_day"),
                                               F.max("last_day").alias("last_day"), F.sum("day_count").alias("day_count"))
    with replacement(spark, table) as fresh:
        merged.select("customer_id", "d.*", "first_day", "last_day", "day_count").write.format("parquet").saveAsTable(fresh)
        set_table_options(spark, fresh, {LOADS: last + 1})
    return spark.table(table)


def run_customer_master_load(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Merge all customer files into one table, in two runs of which the second builds on the first."""
    configure(spark)
    table = f"{database or run_database(spark, 'customers')}.customer_master"
    last = read_table(spark, root, "signup_rows").agg(F.max("source_file")).first()[0]
    for day in (RUN_DATE, dt.date.fromisoformat(last[-14:-4])):
        merged = customer_master_load(lambda: read_table(spark, root, "signup_rows"), day, table, timeout_s=0)
    return merged


CUSTOMER_MASTER_SQL = """
WITH r AS (
  SELECT customer_id, CAST(regexp_extract(source_file, '(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE) AS day, email, join_date,
         CASE WHEN data_source = 'WEB' THEN 'Web' ELSE 'Mobile' END AS platform
  FROM signup_rows),
f AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY day DESC, email NULLS LAST, join_date NULLS LAST, platform) AS n FROM r),
s AS (SELECT customer_id, min(day) AS first_day, max(day) AS last_day, count(DISTINCT day) AS day_count FROM r GROUP BY 1)
SELECT customer_id, email, join_date, platform, first_day, last_day, day_count FROM f JOIN s USING (customer_id) WHERE n = 1"""


def erase_customers(spark: SparkSession, requests: DataFrame, signups: str, customers: str) -> DataFrame:
    """Remove every row of the customers in ``requests`` (customer_id) from the stored sign-ups and the customer table.

    Sign-ups are stored by source_file; files without a requested customer
    are not touched.  Returns and stores, per source_file, the rows removed
    and kept, counted in the table before and after.  A run that failed can
    be repeated, and a second run removes nothing.
    """
    report = f"{signups}_erasure"
    asked = requests.select("customer_id").distinct()
    create_table_as(spark.table(signups).groupBy("source_file").agg(F.count("*").alias("before")), report)
    for table in (signups, customers):
        delete_keys(spark, table, asked)
    after = spark.table(signups).groupBy("source_file").agg(F.count("*").alias("after"))
    kept = F.coalesce("after", F.lit(0))
    return create_table_as(spark.table(report).join(after, "source_file", "left")
                           .select("source_file", (F.col("before") - kept).alias("rows_removed"), kept.alias("rows_kept")), report)


def sheet_append(spark: SparkSession, paths: str | list[str], table: str, as_text: bool = True) -> DataFrame:
    """Append spreadsheet CSV exports to ``table``, keeping its earlier rows.

    With ``as_text`` every field stays text (empty fields become null);
    otherwise column types are inferred.
    """
    rows = csv_scan_inferred(spark, paths, as_text=as_text)
    if as_text:
        rows = rows.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in rows.columns])
    append_or_create(rows, table)
    return spark.table(table)


def run_sheet_append(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Append the spreadsheet CSV exports of a folder to one table, every field as text."""
    return sheet_append(configure(spark), f"{root}/*.csv", f"{database or run_database(spark, 'sheets')}.sheets")


RUN_DATE = dt.date(2024, 2, 15)


def run_customer_daily_load(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    configure(spark)
    db = database or run_database(spark, "customers")
    return customer_daily_load(lambda: read_table(spark, root, "signup_rows"), RUN_DATE,
                               f"{db}.customer_staging", f"{db}.customers")


DAILY_LOAD_SQL = """
SELECT customer_id, email, join_date,
       CASE WHEN data_source = 'WEB' THEN 'Web' ELSE 'Mobile' END AS platform, 'New' AS segment
FROM signup_rows WHERE source_file = 'customer_data/2024-02-15.csv'"""
