"""Physical layout of stored tables: partitioning, clustering, retention.

These are jobs over ordinary partitioned Parquet tables.  A partitioned
table remembers, as table properties, which source column and time unit
its partition column was derived from, so that a filter on the source
column can be turned into a bound on the partition column (Spark prunes
partitions only on the partition column itself).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.times import range_bucket
from lakeshore.operators.tables import append_or_create, create_table_as
from lakeshore.session import utc

SOURCE = "lakeshore.partition.source"
UNIT = "lakeshore.partition.unit"
COLUMN = "lakeshore.partition.column"
REQUIRE_FILTER = "require_partition_filter"
EXPIRATION_DAYS = "partition_expiration_days"
DESCRIPTION = "description"


class PartitionFilterRequired(Exception):
    """A read of a table that requires a partition filter had none."""


def _save(df: DataFrame, name: str, partition_cols: Sequence[str],
          properties: Mapping[str, str] | None = None, mode: str = "overwrite") -> DataFrame:
    spark = df.sparkSession
    if mode == "append":
        append_or_create(df, name, partition_cols)
    else:
        create_table_as(df, name, partition_cols)
    if properties:
        set_table_options(spark, name, properties)
    return spark.table(name)


def _rebalanced(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Group rows of a partition value into few files without a hot task.

    The rebalance hint lets adaptive execution split a very large partition
    value over several tasks and merge small ones.
    """
    return df.hint("rebalance", *cols)


def partition_by_time(df: DataFrame, source: str, unit: str, name: str,
                      column: str = "bucket", as_date: bool = False) -> DataFrame:
    """Store ``df`` partitioned by the UTC hour, day, month or year of ``source``.

    The partition column holds the start of the period (a date when
    ``as_date``).  Every input column is kept.
    """
    start = F.date_trunc(unit, F.col(source))
    part = F.to_date(start) if as_date else start
    out = _rebalanced(df.withColumn(column, part), [column])
    return _save(out, name, [column], {SOURCE: source, UNIT: unit, COLUMN: column})


def partition_by_range(df: DataFrame, source: str, start: int, stop: int, step: int, name: str,
                       column: str = "bucket") -> DataFrame:
    """Store ``df`` partitioned by fixed-width integer ranges of ``source``."""
    out = _rebalanced(df.withColumn(column, range_bucket(source, start, stop, step)), [column])
    return _save(out, name, [column], {COLUMN: column, SOURCE: source,
                                       "lakeshore.range": f"{start},{stop},{step}"})


def partition_by_ingest_time(df: DataFrame, loaded_at: Column | dt.datetime, name: str,
                             column: str = "ingest_hour", expiration_days: int | None = None,
                             require_filter: bool = False, append: bool = True) -> DataFrame:
    """Append ``df`` to a table partitioned by the hour it was loaded.

    ``loaded_at`` is the load time: a literal for a single load, or a column
    when one write stands for several loads.
    """
    when = F.lit(utc(loaded_at)) if isinstance(loaded_at, dt.datetime) else loaded_at
    out = _rebalanced(df.withColumn(column, F.date_trunc("hour", when)), [column])
    props = {COLUMN: column, UNIT: "hour"}
    if expiration_days is not None:
        props[EXPIRATION_DAYS] = str(expiration_days)
    if require_filter:
        props[REQUIRE_FILTER] = "true"
    spark = df.sparkSession
    exists = spark.catalog.tableExists(name)
    table = _save(out, name, [column], None, mode="append" if append and exists else "overwrite")
    set_table_options(spark, name, props)
    return table


def cluster_by(df: DataFrame, cols: Sequence[str], name: str) -> DataFrame:
    """Store ``df`` with rows of equal keys together and each file sorted.

    Range partitioning on the keys gives files with (mostly) disjoint key
    ranges, so Parquet min/max statistics let a filter on the leading key
    skip most files.  Nulls sort first.  A hash of the row is the last range
    key, so rows of one very common key spread over several files.
    """
    order = [F.col(c).asc_nulls_first() for c in cols]
    out = df.repartitionByRange(*order, F.xxhash64(*df.columns)).sortWithinPartitions(*order)
    return _save(out, name, [], {"lakeshore.cluster": ",".join(cols)})


def partition_and_cluster(df: DataFrame, source: str, cols: Sequence[str], name: str,
                          column: str = "day") -> DataFrame:
    """Store ``df`` partitioned by UTC day of ``source``, clustered by ``cols`` within each day.

    Rows of one very common key spread over several files, as in ``cluster_by``.
    """
    keyed = df.withColumn(column, F.to_date(F.col(source)))
    order = [F.col(column), *[F.col(c).asc_nulls_first() for c in cols]]
    out = keyed.repartitionByRange(*order, F.xxhash64(*df.columns)).sortWithinPartitions(*order)
    return _save(out, name, [column], {SOURCE: source, UNIT: "day", COLUMN: column,
                                       "lakeshore.cluster": ",".join(cols)})


# ------------------------------------------------------------ table options


def set_table_options(spark: SparkSession, name: str, options: Mapping[str, object]) -> None:
    """Set or change table options (retention, filter requirement, description)."""
    pairs = ", ".join(f"'{k}' = '{_text(v)}'" for k, v in options.items())
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({pairs})")


def _text(v: object) -> str:
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v).replace("'", "\\'")


def table_options(spark: SparkSession, name: str, keys: Sequence[str] | None = None) -> DataFrame:
    """The table's options as (option_name, option_value) rows."""
    props = spark.sql(f"SHOW TBLPROPERTIES {name}").select(
        F.col("key").alias("option_name"), F.col("value").alias("option_value"))
    if keys is not None:
        props = props.filter(F.col("option_name").isin(*keys))
    return props


def _properties(spark: SparkSession, name: str) -> dict[str, str]:
    # A table's properties are a handful of catalog entries, not data.
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}


# -------------------------------------------------------------------- reads


def _bound(value: object, unit: str, as_date: bool) -> Column:
    start = F.date_trunc(unit, F.lit(utc(value)).cast("timestamp"))
    return F.to_date(start) if as_date else start


def scan_partitioned(spark: SparkSession, name: str, lower: object = None, upper: object = None,
                     on: str | None = None) -> DataFrame:
    """Read a partitioned table between inclusive bounds.

    ``on`` names the column the bounds apply to: the partition column, or
    the source column it was derived from (the default).  For a source
    column, rows are filtered exactly and the bounds are also translated to
    the partition column, so only partitions that can hold matches are read.
    Reversed bounds give no rows.  A table marked as requiring a partition
    filter rejects a read without a bound on one of these two columns.
    """
    props = _properties(spark, name)
    part_col = props.get(COLUMN)
    source = props.get(SOURCE)
    unit = props.get(UNIT)
    on = on or source or part_col
    unbounded = lower is None and upper is None
    if (unbounded or on not in (part_col, source)) and props.get(REQUIRE_FILTER, "false").lower() == "true":
        raise PartitionFilterRequired(f"{name} requires a filter on {part_col}" + (f" or {source}" if source else ""))
    if unbounded:
        return spark.table(name)
    table = spark.table(name)
    cond = F.lit(True)
    if lower is not None:
        cond = cond & (F.col(on) >= F.lit(utc(lower)))
    if upper is not None:
        cond = cond & (F.col(on) <= F.lit(utc(upper)))
    if on == source and part_col and unit:
        as_date = dict(table.dtypes).get(part_col) == "date"
        if lower is not None:
            cond = cond & (F.col(part_col) >= _bound(lower, unit, as_date))
        if upper is not None:
            cond = cond & (F.col(part_col) <= _bound(upper, unit, as_date))
    return table.filter(cond)


def pruned_scan(spark: SparkSession, name: str, lower: object, upper: object) -> DataFrame:
    """Rows whose source timestamp lies in [lower, upper], reading only the
    partitions whose period overlaps the bounds."""
    return scan_partitioned(spark, name, lower, upper)


# ---------------------------------------------------------------- retention


def expire_partitions(spark: SparkSession, name: str, as_of: dt.datetime, days: int | None = None) -> list[str]:
    """Drop, with their files, the partitions whose start plus ``days`` is not after ``as_of``.

    The period is the table's own ``partition_expiration_days`` unless given;
    a table without one keeps everything.  Works for hour, day, month and
    year partitions.  Returns the starts of the dropped partitions.
    Partition names are catalog metadata, so the driver can list them.
    """
    props = _properties(spark, name)
    days = int(props[EXPIRATION_DAYS]) if days is None and props.get(EXPIRATION_DAYS) else days
    part_col = props.get(COLUMN)
    if days is None or part_col is None or UNIT not in props:
        return []
    cutoff = utc(as_of) - dt.timedelta(days=days)
    expired = []
    for (spec,) in spark.sql(f"SHOW PARTITIONS {name}").collect():
        value = unquote(dict(p.split("=", 1) for p in spec.split("/"))[part_col])
        if value != "__HIVE_DEFAULT_PARTITION__" and utc(dt.datetime.fromisoformat(value)) <= cutoff:
            expired.append(value)
    if expired:
        specs = ", ".join(f"PARTITION ({part_col} = '{v}')" for v in expired)
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {specs}")
    return expired


def require_partition_filter(spark: SparkSession, name: str, required: bool = True) -> None:
    """Mark a table so that unbounded reads through ``scan_partitioned`` and ``with_partition_filters`` fail."""
    set_table_options(spark, name, {REQUIRE_FILTER: required})


def with_partition_filters(query: DataFrame) -> DataFrame:
    """A query of any form, unless it reads all partitions of a table that requires a partition filter; then it fails here.

    Looks at the optimised plan, subqueries included, before anything runs:
    ``with_partition_filters(spark.sql("SELECT ..."))``.
    """
    plan = query._jdf.queryExecution().optimizedPlan()
    nested = plan.subqueriesAll()
    for part in [plan, *(nested.apply(i) for i in range(nested.size()))]:
        leaves = part.collectLeaves()
        for leaf in (leaves.apply(i) for i in range(leaves.size())):
            if leaf.getClass().getSimpleName() != "LogicalRelation" or leaf.catalogTable().isEmpty():
                continue
            name = leaf.catalogTable().get().identifier().quotedString()
            # Spark puts a list of files in the place of the whole catalogue once a filter picks partitions.
            whole = leaf.relation().location().getClass().getSimpleName() == "CatalogFileIndex"
            if whole and _properties(query.sparkSession, name).get(REQUIRE_FILTER, "false").lower() == "true":
                raise PartitionFilterRequired(f"{name} requires a filter on its partition column")
    return query


def sweep_expired(spark: SparkSession, names: Sequence[str], as_of: dt.datetime) -> DataFrame:
    """Remove from each table the partitions its own setting no longer keeps, and report what went and what stayed.

    One row per table: its name, ``expiration_days`` (null where unset, and
    then everything stays), partitions and rows removed and kept.  A second
    sweep at the same time removes nothing.
    """
    report = []
    for name in names:
        before, rows = spark.sql(f"SHOW PARTITIONS {name}").count(), spark.table(name).count()
        gone = len(expire_partitions(spark, name, as_of))
        kept = spark.table(name).count() if gone else rows
        days = _properties(spark, name).get(EXPIRATION_DAYS)
        report.append((name.rsplit(".", 1)[-1], days and int(days), gone, before - gone, rows - kept, kept))
    return spark.createDataFrame(report, "table_name string, expiration_days int, partitions_removed bigint, "
                                         "partitions_kept bigint, rows_removed bigint, rows_kept bigint")
