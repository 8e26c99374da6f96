"""Cleaning census survey rows and loading them under a key.

The cleaning is a single narrow projection.  The keyed insert checks the
key and not-null constraints as Spark jobs (one shuffle on the key) before
anything is written; a batch with a repeated or existing key is refused
whole and its offending keys are reported.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators.keyed import KeyViolation, duplicate_keys, keyed_insert
from lakeshore.operators.relational import replace_sentinel, truthy
from lakeshore.operators.tables import create_table, create_table_as
from lakeshore.session import configure, read_table, run_database

COLUMNS = ["trid", "age", "workclass", "education", "marital_status", "occupation",
           "relationship", "sex", "native_country", "income_bracket"]
TABLE_DDL = ("trid BIGINT NOT NULL, age BIGINT NOT NULL, workclass STRING, education STRING, "
             "marital_status STRING, occupation STRING, relationship STRING, sex STRING, "
             "native_country STRING, income_bracket STRING")


def census_clean(records: DataFrame) -> DataFrame:
    """Drop rows without a usable age (null, NaN, 0) or with work class exactly '?';
    '?' becomes 'NA' in education, occupation and native_country."""
    kept = records.filter(truthy("age") & ~F.col("workclass").eqNullSafe("?"))
    kept = replace_sentinel(kept, ["education", "occupation", "native_country"], "?", "NA")
    return kept.select(*[F.col(c).cast("bigint").alias(c) if c == "age" else F.col(c) for c in COLUMNS])


def census_key_violations(cleaned: DataFrame) -> DataFrame:
    """trids occurring more than once: copies and distinct versions."""
    return duplicate_keys(cleaned, ["trid"])


@dataclass
class CensusLoad:
    rows: DataFrame
    loaded: bool
    violations: DataFrame | None


def census_clean_load(records: DataFrame, table: str, buckets: int = 16) -> CensusLoad:
    """Clean the rows and insert them into the keyed ``table`` (created if absent).

    The insert is all-or-nothing: any repeated, existing or null key refuses
    the batch.  The repeated keys are then stored in ``<table>_violations``
    and all breaches come back in ``violations``.  The
    table is bucketed by ``trid``, so checking a batch against the keys
    already stored shuffles only the batch, never the table.
    """
    spark = records.sparkSession
    create_table(spark, table, TABLE_DDL, mode="if_absent", bucketed_by=(["trid"], buckets))
    rows = census_clean(records)
    try:
        keyed_insert(rows, table, key=["trid"], not_null=["age"])
        return CensusLoad(rows, True, None)
    except KeyViolation as breach:
        create_table_as(census_key_violations(rows), f"{table}_violations")
        return CensusLoad(rows, False, breach.violations)


def run_census_clean_load(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    db = run_database(spark, "census")
    return census_clean_load(read_table(spark, root, "census_records"), f"{db}.census").rows


def load_census_or_fail(spark: SparkSession, root: str) -> DataFrame:
    """Clean the census rows and insert them into a keyed table; fail when it refuses them."""
    configure(spark)
    table = f"{run_database(spark, 'census')}.census"
    load = census_clean_load(read_table(spark, root, "census_records"), table)
    if load.violations is not None:
        raise KeyViolation(f"nothing was loaded; the repeated keys are in {table}_violations", load.violations)
    return load.rows


def run_census_key_violations(spark: SparkSession, root: str) -> DataFrame:
    return census_key_violations(census_clean(read_table(configure(spark), root, "census_records")))


_CLEAN_SQL = """
SELECT trid, CAST(age AS BIGINT) AS age, workclass,
       CASE WHEN education = '?' THEN 'NA' ELSE education END AS education, marital_status,
       CASE WHEN occupation = '?' THEN 'NA' ELSE occupation END AS occupation, relationship, sex,
       CASE WHEN native_country = '?' THEN 'NA' ELSE native_country END AS native_country, income_bracket
FROM census_records
WHERE age IS NOT NULL AND NOT isnan(age) AND age <> 0 AND workclass IS DISTINCT FROM '?'"""

CLEAN_SQL = _CLEAN_SQL

KEY_VIOLATIONS_SQL = f"""
WITH c AS ({_CLEAN_SQL})
SELECT trid, CAST(sum(n) AS BIGINT) AS copies, count(*) AS versions
FROM (SELECT *, count(*) AS n FROM c GROUP BY ALL) GROUP BY trid HAVING sum(n) > 1"""
