"""Audit-log parsing, job-type counts, rejects, and landing of JSON bodies.

Lines are parsed once into Spark's semi-structured VARIANT type; fields are
read from it by path, so a missing field, a wrong type or a cut-off line
gives null instead of failing the job.  Classification into accepted and
rejected lines is one pass; both outputs are written from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.payloads import is_json, read_fields
from lakeshore.functions.strings import split_count, split_part, strip_trailing
from lakeshore.operators.tables import truncate_load
from lakeshore.session import configure, read_table, run_database, run_folder, staged
from lakeshore.sinks.files import json_lines_sink, text_sink

ENTRY_COLUMNS = ["user", "job_type", "info_type", "timestamp"]

# Method names containing this text come in the long dotted form
# ``<marker>.<service>.<version>.<Service>.<Method>`` and are shortened.
LONG_METHOD_MARKER = "google.cloud"
# Characters stripped from the end of every lower-cased job type.
TRAILING_STRIP = "job"


def _field(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "string")


def job_type_of(method: Column) -> Column:
    """Short job type of a method name.

    A name containing 'google.cloud' keeps its dot-separated parts 4 and 5;
    the result is lower-cased and loses every trailing 'j', 'o' and 'b'.
    """
    short = F.when(method.contains(LONG_METHOD_MARKER),
                   F.concat_ws(".", split_part(method, ".", 4), split_part(method, ".", 5))
                   ).otherwise(method)
    return strip_trailing(F.lower(short), TRAILING_STRIP)


def classify_audit_lines(lines: DataFrame, column: str = "line") -> DataFrame:
    """Every line with its parsed entry fields and a reject ``reason`` (null when accepted)."""
    parsed = read_fields(lines, [F.col(column).alias("line")], column, lambda v: [
        v.isNull().alias("_bad_json"),
        _field(v, "$.protoPayload.methodName").alias("_method"),
        _field(v, "$.protoPayload.authenticationInfo.principalEmail").alias("user"),
        _field(v, "$.severity").alias("info_type"),
        _field(v, "$.timestamp").alias("timestamp"),
    ])
    method = F.col("_method")
    missing = method.isNull() | F.col("user").isNull() | F.col("info_type").isNull() | F.col("timestamp").isNull()
    short = method.contains(LONG_METHOD_MARKER) & (split_count(method, ".") < 6)
    reason = (F.when(F.col("_bad_json"), F.lit("invalid_json"))
              .when(missing, F.lit("missing_field"))
              .when(short, F.lit("short_method")))
    return parsed.select("line", "user", job_type_of(method).alias("job_type"), "info_type", "timestamp",
                         reason.alias("reason"))


def audit_entries(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNull()).select(*ENTRY_COLUMNS)


def audit_rejects(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNotNull()).select("line", "reason")


def audit_job_counts(entries: DataFrame) -> DataFrame:
    """Entries per (job_type, info_type)."""
    return entries.groupBy("job_type", "info_type").agg(F.count(F.lit(1)).alias("count"))


def audit_log_load(lines: DataFrame, table: str, counts_path: str, rejects_path: str) -> DataFrame:
    """The whole audit-log job.

    Parses the lines once, replaces ``table`` with the accepted entries,
    writes the rejected lines to ``rejects_path``, and writes the job-type
    counts (computed from the stored table, not by parsing again) to
    ``counts_path`` as one JSON object per line.
    """
    with staged(classify_audit_lines(lines), "audit_lines") as classified:
        stored = truncate_load(audit_entries(classified), table)
        audit_rejects(classified).write.mode("errorifexists").parquet(rejects_path)
    json_lines_sink(audit_job_counts(stored), counts_path)
    return stored


def valid_json_bodies(bodies: DataFrame, column: str) -> DataFrame:
    """Bodies that are one JSON value, as written (key order kept) but without
    surrounding white space and with spaces for line breaks between their
    parts, so each lands as exactly one line."""
    return bodies.filter(is_json(column)).select(
        F.regexp_replace(F.regexp_replace(F.col(column), r"^\s+|\s+$", ""), r"[\r\n]+", " ").alias("body"))


def api_payload_landing(bodies: DataFrame, column: str, path: str) -> DataFrame:
    """Land the valid JSON bodies as text files, one value per line."""
    valid = valid_json_bodies(bodies, column)
    text_sink(valid.select(F.col("body").alias("value")), path)
    return bodies.sparkSession.read.text(path).select(F.col("value").alias("body"))


# ------------------------------------------------------------------ runners


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(configure(spark), root, "audit_log_lines")


def run_audit_log_load(spark: SparkSession, root: str) -> DataFrame:
    db = run_database(spark, "audit")
    out = run_folder(spark, "audit_outputs")
    return audit_log_load(_lines(spark, root), f"{db}.audit_entries", f"{out}/job_counts", f"{out}/rejects")


def run_audit_job_counts(spark: SparkSession, root: str) -> DataFrame:
    out = run_folder(spark, "audit_job_counts")
    json_lines_sink(audit_job_counts(audit_entries(classify_audit_lines(_lines(spark, root)))), out)
    return spark.read.schema("job_type string, info_type string, count bigint").json(out)


def run_audit_lines_rejected(spark: SparkSession, root: str) -> DataFrame:
    """Audit lines that cannot be parsed into an entry, with the reason."""
    return audit_rejects(classify_audit_lines(_lines(spark, root)))


def run_api_payload_landing(spark: SparkSession, root: str) -> DataFrame:
    return api_payload_landing(_lines(spark, root), "line", run_folder(spark, "api_payloads"))


# ------------------------------------------- equivalent SQL (DuckDB dialect)

_CLASSIFIED_SQL = """
WITH v AS (
  SELECT line, CASE WHEN coalesce(json_valid(line), false) THEN line END AS j FROM audit_log_lines),
p AS (
  SELECT line,
         coalesce(json_type(j) = 'OBJECT', false) AS ok,
         json_extract_string(j, '$.protoPayload.methodName') AS m,
         json_extract_string(j, '$.protoPayload.authenticationInfo.principalEmail') AS u,
         json_extract_string(j, '$.severity') AS s,
         json_extract_string(j, '$.timestamp') AS t
  FROM v),
c AS (
  SELECT line, u AS "user",
         rtrim(lower(CASE WHEN contains(m, 'google.cloud')
                          THEN split_part(m, '.', 5) || '.' || split_part(m, '.', 6) ELSE m END), 'job') AS job_type,
         s AS info_type, t AS "timestamp",
         CASE WHEN NOT ok THEN 'invalid_json'
              WHEN m IS NULL OR u IS NULL OR s IS NULL OR t IS NULL THEN 'missing_field'
              WHEN contains(m, 'google.cloud') AND len(string_split(m, '.')) < 6 THEN 'short_method' END AS reason
  FROM p)
"""

AUDIT_LOG_LOAD_SQL = _CLASSIFIED_SQL + """
SELECT "user", job_type, info_type, "timestamp" FROM c WHERE reason IS NULL"""

AUDIT_JOB_COUNTS_SQL = _CLASSIFIED_SQL + """
SELECT job_type, info_type, count(*) AS count FROM c WHERE reason IS NULL GROUP BY 1, 2"""

AUDIT_REJECTED_SQL = _CLASSIFIED_SQL + """
SELECT line, reason FROM c WHERE reason IS NOT NULL"""

API_PAYLOAD_SQL = """
SELECT trim(line, ' ' || chr(9) || chr(10) || chr(13)) AS body FROM audit_log_lines
WHERE coalesce(json_valid(line), false) AND trim(line) <> ''"""
