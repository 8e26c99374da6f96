"""Loaded-file rollups, yearly per-country totals and access-policy snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from lakeshore.operators.tables import append_or_create, create_table_as, truncate_load
from lakeshore.sinks.files import csv_sink
from lakeshore.sources.files import csv_scan_typed
from lakeshore.session import configure, read_table, run_database, run_folder, utc

EMISSIONS_SCHEMA = StructType(
    [StructField(c, StringType(), True) for c in
     ["year", "anzsic", "nzsioc", "anzsic_descriptor", "category", "variable", "units", "magnitude",
      "source"]]
    + [StructField("data_value", DoubleType(), True)])
EMISSIONS_KEYS = ["year", "anzsic_descriptor", "variable", "source"]


def emissions_rollup(spark: SparkSession, csv_path: str, staging: str, summary: str) -> DataFrame:
    """Load a typed CSV into ``staging`` (replaced), then replace ``summary``
    with the sum of ``data_value`` per year, descriptor, variable and source.

    The CSV is read by declared schema, header skipped; a line that does
    not fit fails the job.  ``year`` stays text.
    """
    loaded = truncate_load(csv_scan_typed(spark, csv_path, EMISSIONS_SCHEMA, header=True, fail_fast=True),
                           staging)
    rollup = loaded.groupBy(*EMISSIONS_KEYS).agg(F.sum("data_value").alias("sum_data_value"))
    return create_table_as(rollup, summary)


MEASURES = ["new_confirmed", "new_deceased", "cumulative_confirmed", "cumulative_deceased"]
YEARLY_SCHEMA = ("country_name string, year int, new_confirmed bigint, new_deceased bigint, "
                 "cumulative_confirmed bigint, cumulative_deceased bigint")


def yearly_country_totals(daily: DataFrame) -> DataFrame:
    """Sums of the four daily measures per country and year, sorted.

    Cumulative columns are summed too, as the job always has.
    """
    return (daily.groupBy("country_name", F.year("date").alias("year"))
            .agg(*[F.sum(m).cast("bigint").alias(m) for m in MEASURES])
            .orderBy("country_name", "year"))


def export_yearly_country_totals(daily: DataFrame, path: str) -> DataFrame:
    """Write the totals as header-less CSV in sort order; an existing path fails.

    The total sort is range-partitioned, so each file holds a contiguous
    slice of the order and file names follow it.
    """
    csv_sink(yearly_country_totals(daily), path, header=False)
    return daily.sparkSession.read.schema(YEARLY_SCHEMA).csv(path).orderBy("country_name", "year")


SNAPSHOT_FORMAT = "MM/dd/yyyy HH:mm:ss"


def policy_bindings(documents: DataFrame, column: str = "bindings") -> DataFrame:
    """One row per role binding of policy documents holding an array of
    (role, members) structs; members are not flattened further."""
    return documents.select(F.inline(F.col(column))).select("role", "members")


def policy_snapshot(bindings: DataFrame, as_of: dt.datetime, table: str) -> DataFrame:
    """Append one row per binding, stamped with ``as_of`` as text, keeping
    earlier snapshots.  Returns the rows of this snapshot."""
    stamp = F.date_format(F.lit(utc(as_of)).cast("timestamp"), SNAPSHOT_FORMAT)
    rows = bindings.select("role", F.sort_array("members").alias("members"), stamp.alias("snapshot_time"))
    append_or_create(rows, table)
    return bindings.sparkSession.table(table).filter(F.col("snapshot_time") == stamp)


def run_emissions_rollup(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Sum the values of emissions.csv per year, descriptor, variable and source."""
    db = database or run_database(configure(spark), "emissions")
    return emissions_rollup(spark, f"{root}/emissions.csv", f"{db}.emissions_staging", f"{db}.emissions")


def run_yearly_country_totals(spark: SparkSession, root: str) -> DataFrame:
    """Yearly sums of the daily measures in the table daily_cases per country, exported as sorted CSV."""
    return export_yearly_country_totals(read_table(configure(spark), root, "daily_cases"), run_folder(spark, "yearly_totals"))


def run_policy_snapshot(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Append the role bindings in the table policy_documents, stamped with the time of the run."""
    documents = read_table(configure(spark), root, "policy_documents")
    table = f"{database or run_database(spark, 'policies')}.policy_snapshots"
    return policy_snapshot(policy_bindings(documents), dt.datetime.now(dt.timezone.utc), table)
