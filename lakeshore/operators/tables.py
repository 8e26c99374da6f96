"""Creating, replacing, appending to and deleting from tables.

Tables are ordinary Parquet tables in the session catalog.  Rows only ever
move executor-to-storage; nothing here collects data on the driver.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.session import setting

PENDING = "lakeshore.pending"  # option naming partitions that have been copied and can go
REPLACED = "__replaced_"  # marks a table that is about to give way to its replacement


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def create_table(spark: SparkSession, name: str, schema_ddl: str, mode: str = "if_absent",
                 partitioned_by: Sequence[str] = (), properties: dict[str, str] | None = None,
                 bucketed_by: tuple[Sequence[str], int] | None = None) -> None:
    """Create an empty typed Parquet table.

    ``mode`` is ``"create"`` (fail if it exists), ``"replace"`` (drop first)
    or ``"if_absent"`` (keep an existing table).  ``bucketed_by`` =
    (columns, n) hash-buckets the rows by those columns, so joins and
    lookups on them read the table without shuffling it.
    """
    if mode not in ("create", "replace", "if_absent"):
        raise ValueError(f"unknown mode {mode!r}")
    if mode == "replace":
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    guard = "IF NOT EXISTS " if mode == "if_absent" else ""
    parts = f" PARTITIONED BY ({', '.join(partitioned_by)})" if partitioned_by else ""
    if bucketed_by:
        cols, n = bucketed_by
        parts += f" CLUSTERED BY ({', '.join(cols)}) INTO {int(n)} BUCKETS"
    props = ""
    if properties:
        props = " TBLPROPERTIES (" + ", ".join(f"'{k}' = '{v}'" for k, v in properties.items()) + ")"
    spark.sql(f"CREATE TABLE {guard}{name} ({schema_ddl}) USING parquet{parts}{props}")


def _beside(name: str, suffix: str) -> str:
    """The name of a table beside ``name`` in its database."""
    return f"{name[:-1]}{suffix}`" if name.endswith("`") else name + suffix


def _rename(spark: SparkSession, name: str, new_name: str) -> None:
    """Rename a table.  Spark's in-memory catalog leaves its partitions registered under the earlier folder, so they are listed anew."""
    spark.sql(f"ALTER TABLE {name} RENAME TO {new_name}")
    if spark.conf.get("spark.sql.catalogImplementation") == "in-memory" and partition_columns(spark, new_name):
        spark.sql(f"MSCK REPAIR TABLE {new_name} SYNC PARTITIONS")


def partition_columns(spark: SparkSession, name: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(name) if c.isPartition]


def restore_interrupted(spark: SparkSession, name: str) -> None:
    """Put a table back whose replacement stopped between its two renames."""
    if table_exists(spark, name):
        return
    *database, table = name.replace("`", "").split(".")
    scope = f" IN `{database[-1]}`" if database else ""
    found = spark.sql(f"SHOW TABLES{scope} LIKE '{table}{REPLACED}*'").agg(F.max("tableName")).first()[0]
    if found:
        _rename(spark, ".".join([*database, f"`{found}`"]), name)


@contextmanager
def replacement(spark: SparkSession, name: str):
    """Fill a new table beside ``name``, which takes its place once the block has ended well.

    The block gets the new table's name.  Until the new table is complete the
    old one stays as it is, so a load that fails half-way loses nothing, and
    the new rows may be derived from the old table.
    """
    restore_interrupted(spark, name)
    fresh = _beside(name, f"__new_{uuid.uuid4().hex[:12]}")
    try:
        yield fresh
    except BaseException:
        spark.sql(f"DROP TABLE IF EXISTS {fresh}")
        raise
    old = None
    if table_exists(spark, name):
        old = _beside(name, f"{REPLACED}{dt.datetime.now(dt.timezone.utc):%Y%m%d%H%M%S%f}")
        _rename(spark, name, old)
    try:
        _rename(spark, fresh, name)
    except BaseException:
        if old:
            _rename(spark, old, name)
        raise
    spark.catalog.refreshTable(name)
    if old:
        spark.sql(f"DROP TABLE {old}")


def create_table_as(df: DataFrame, name: str, partitioned_by: Sequence[str] = ()) -> DataFrame:
    """Replace the table ``name``, schema included, with the rows of ``df``.

    The old table stays until all rows are written; ``df`` may read it.
    """
    spark = df.sparkSession
    with replacement(spark, name) as fresh:
        writer = df.write.format("parquet")
        if partitioned_by:
            writer = writer.partitionBy(*partitioned_by)
        writer.saveAsTable(fresh)
    return spark.table(name)


def append_rows(df: DataFrame, name: str, by_name: bool = True) -> None:
    """Append ``df`` to an existing table, keeping rows already there.

    Columns are matched by name (``by_name``) or by position.
    """
    spark = df.sparkSession
    if by_name:
        target_cols = spark.table(name).columns
        df = df.select(*target_cols)
    df.write.insertInto(name, overwrite=False)


def append_or_create(df: DataFrame, name: str, partitioned_by: Sequence[str] = ()) -> None:
    """Append to ``name``, creating it from ``df``'s schema on first use."""
    if table_exists(df.sparkSession, name):
        append_rows(df, name)
    else:
        writer = df.write.mode("append").format("parquet")
        if partitioned_by:
            writer = writer.partitionBy(*partitioned_by)
        writer.saveAsTable(name)


def insert_values(spark: SparkSession, name: str, columns: Sequence[str],
                  rows: Iterable[Sequence[object]]) -> None:
    """Insert literal rows into the named columns, as ``INSERT ... VALUES``.

    Values travel as bound parameters, never spliced into the SQL text.
    """
    rows = list(rows)
    if not rows:
        return
    args: dict[str, object] = {}
    tuples = []
    for i, row in enumerate(rows):
        if len(row) != len(columns):
            raise ValueError(f"row {i} has {len(row)} values for {len(columns)} columns")
        marks = []
        for j, value in enumerate(row):
            key = f"v{i}_{j}"
            args[key] = value
            marks.append(f":{key}")
        tuples.append("(" + ", ".join(marks) + ")")
    spark.sql(f"INSERT INTO {name} ({', '.join(columns)}) VALUES " + ", ".join(tuples), args=args)


def truncate_load(df: DataFrame, name: str) -> DataFrame:
    """Create the table if needed, then replace all of its rows with ``df``.

    Partitioning, buckets and options stay.  An existing table whose columns
    differ from ``df``'s is replaced outright, as a load with an inferred
    schema may change columns.  The old rows stay until the new ones are
    complete; ``df`` may read them.
    """
    spark = df.sparkSession
    restore_interrupted(spark, name)
    if not table_exists(spark, name) or spark.table(name).schema.simpleString() != df.schema.simpleString():
        return create_table_as(df, name)
    options = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    with replacement(spark, name) as fresh:
        spark.sql(f"CREATE TABLE {fresh} LIKE {name}")
        if options:
            pairs = ", ".join(f"{_sql_literal(k)} = {_sql_literal(v)}" for k, v in options.items())
            spark.sql(f"ALTER TABLE {fresh} SET TBLPROPERTIES ({pairs})")
        df.write.insertInto(fresh)
    return spark.table(name)


def delete_where(spark: SparkSession, name: str, predicate: Column | str,
                 partition: dict[str, object] | None = None) -> None:
    """Delete the rows of ``name`` that match ``predicate``.

    Rows for which the predicate is null stay.  When the caller names the
    ``partition`` the predicate selects exactly, the partition is dropped as
    a metadata change and no data is rewritten.  Otherwise only partitions
    with a matching row are rewritten; see ``delete_rows``.
    """
    if partition is not None:
        spec = ", ".join(f"{k} = {_sql_literal(v)}" for k, v in partition.items())
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION ({spec})")
        return
    pred = F.coalesce(F.expr(predicate) if isinstance(predicate, str) else predicate, F.lit(False))
    delete_rows(spark, name, lambda table: table.where(pred), lambda table: table.where(~pred))


def delete_keys(spark: SparkSession, name: str, keys: DataFrame) -> None:
    """Delete the rows of ``name`` whose values occur in ``keys``, matched on the columns of ``keys``."""
    delete_rows(spark, name, lambda table: table.join(keys, keys.columns, "left_semi"),
                lambda table: table.join(keys, keys.columns, "left_anti"))


def delete_rows(spark: SparkSession, name: str, gone: Callable[[DataFrame], DataFrame],
                kept: Callable[[DataFrame], DataFrame]) -> None:
    """Remove the rows that ``gone`` picks from a table, leaving those that ``kept`` picks.

    Partitions without such a row keep their files.  The others are
    rewritten; each takes effect only once all remaining rows are written, so
    a run that fails loses nothing and can be repeated.  A table without
    partitions is replaced as a whole, or left alone if nothing matches.
    """
    table, columns = spark.table(name), partition_columns(spark, name)
    if not columns:
        if not gone(table).isEmpty():
            truncate_load(kept(table).select(*table.columns), name)
        return
    # Partition values are catalog entries, not data.
    touched = [tuple(r) for r in gone(table).select(*columns).distinct().collect()]
    if not touched:
        return
    specs = spark.createDataFrame(touched, table.select(*columns).schema).toDF(*[f"_{i}" for i in range(len(columns))])
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{i}")) for i, c in enumerate(columns)])
    rest = kept(table.where(in_values(columns[0], [x[0] for x in touched]))).join(F.broadcast(specs), same, "left_semi").select(*table.columns)
    left = {tuple(r) for r in rest.select(*columns).distinct().collect()}
    if left:
        with setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
            rest.hint("rebalance", *columns).write.insertInto(name, overwrite=True)
    for spec in set(touched) - left:
        pairs = ", ".join(f"`{c}` = {_sql_literal(v)}" for c, v in zip(columns, spec, strict=True))
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION ({pairs})")


def in_values(column: str, values: Iterable[object]) -> Column:
    """Whether a column holds one of some values, null among them."""
    values = set(values)
    return F.col(column).isin(list(values - {None})) | (F.col(column).isNull() if None in values else F.lit(False))


def replace_partitions(rows: DataFrame, name: str, old: Sequence[dict[str, object]]) -> None:
    """Write rows derived from some partitions into new partitions of the same table, then drop the old ones.

    The old partitions are noted in the table before they go.  So a stop at
    any point loses nothing, and ``finish_replacing`` ends what was begun.
    Until it has, readers see the rows in both places.
    """
    spark = rows.sparkSession
    with setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):  # also replaces what a stopped attempt left
        rows.select(*spark.table(name).columns).write.insertInto(name, overwrite=True)
    specs = "; ".join("PARTITION (" + ", ".join(f"`{k}` = {_sql_literal(v)}" for k, v in spec.items()) + ")" for spec in old)
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{PENDING}' = {_sql_literal(specs)})")
    finish_replacing(spark, name)


def finish_replacing(spark: SparkSession, name: str) -> None:
    """Drop the partitions whose rows ``replace_partitions`` has copied.  Repeating it changes nothing."""
    pending = spark.sql(f"SHOW TBLPROPERTIES {name}").where(F.col("key") == PENDING).first()
    if pending and pending["value"]:
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS " + ", ".join(pending["value"].split("; ")))
        spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{PENDING}' = '')")


def _sql_literal(value: object) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (int, float)):
        return repr(value)
    if isinstance(value, dt.datetime):
        return f"TIMESTAMP '{value.strftime('%Y-%m-%d %H:%M:%S.%f')}'"
    if isinstance(value, dt.date):
        return f"DATE '{value.isoformat()}'"
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{text}'"
