"""Access reviews from delivered policy changes: who holds which role, and how roles change per day.

Messages arrive late, out of order and more than once.  Each micro-batch
stores the changes of its messages in a partition of its own, and both
results are built from maxima and distinct messages, which neither order nor
repetition can alter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.payloads import read_fields
from lakeshore.functions.strings import after_first
from lakeshore.operators.tables import create_table_as, table_exists, truncate_load
from lakeshore.session import configure, read_table, run_database, run_folder, utc
from lakeshore.streaming.audit import CHANGE_COLUMNS, decode_audit_messages, policy_change_fields
from lakeshore.streaming.jobs import table_file_stream
from lakeshore.streaming.sinks import BATCH, run_to_tables

DELTAS = "$.protoPayload.serviceData.policyDelta.bindingDeltas"
DELTA_TYPE = "array<struct<action:string,role:string,member:string>>"
RFC_3339 = r"^\d{4}-\d\d-\d\d[Tt ]\d\d:\d\d:\d\d(\.\d+)?([Zz]|[+-]\d\d:\d\d)$"
GRANT = ["resource", "role", "member"]


def rfc_time(text: Column) -> Column:
    """An RFC 3339 time with any offset as a timestamp, else null."""
    return F.when(text.rlike(RFC_3339), F.upper(text).try_cast("timestamp"))


def decode_changes(messages: DataFrame) -> DataFrame:
    """Each message with its time, resource and typed changes, and a reject ``reason`` where it has none."""
    decoded = decode_audit_messages(messages)
    fields = policy_change_fields()
    complete = F.lit(True)
    for field in fields:
        complete = complete & field.isNotNull()
    at = rfc_time(fields[CHANGE_COLUMNS.index("Actvity_Time")])
    reason = (F.when(F.col("reason").isNotNull(), F.col("reason")).when(F.col("data").isNull(), "no_payload")
              .when(~complete, "missing_field").when(at.isNull(), "invalid_time"))
    return decoded.select("message_id", "publish_time", "data", reason.alias("reason"), at.alias("changed_at"),
                          fields[CHANGE_COLUMNS.index("Resource_Name")].alias("resource"),
                          F.try_variant_get("entry", DELTAS, DELTA_TYPE).alias("deltas"))


def accepted_changes(decoded: DataFrame) -> DataFrame:
    """One row per grant added or removed, with a digest that copies of a message share."""
    message = F.sha2(F.concat_ws("|", "message_id", "data"), 256)
    return (decoded.where("reason IS NULL").select(message.alias("message"), "changed_at", "resource", F.posexplode("deltas").alias("place", "delta"))
            .select("message", "changed_at", "resource", "place", "delta.*")
            .where("role IS NOT NULL AND member IS NOT NULL AND action IN ('ADD', 'REMOVE')"))


def rejected_deliveries(decoded: DataFrame) -> DataFrame:
    return decoded.where("reason IS NOT NULL").select("message_id", "publish_time", "data", "reason")


def access_change_job(messages: DataFrame, changes: str, rejects: str, checkpoint: str, available_now: bool = True):
    """Append the changes and the rejected messages of each micro-batch to their tables."""
    return run_to_tables(decode_changes(messages), {changes: accepted_changes, rejects: rejected_deliveries},
                         checkpoint, "append", available_now)


def last_changes(changes: DataFrame) -> DataFrame:
    """The latest change of each grant; at equal times a removal wins.  Repeated and reordered changes make no difference."""
    return (changes.groupBy(*GRANT).agg(F.max(F.struct("changed_at", "action")).alias("last"))  # 'REMOVE' sorts after 'ADD'
            .select(*GRANT, "last.*"))


def update_access_state(spark: SparkSession, changes: str, table: str) -> DataFrame:
    """Bring the stored access state up to date and return the grants in force.

    ``table`` keeps the last change of every grant, removals too, so that a
    late change finds what it came after.  Only partitions of ``changes``
    that were not read before are merged into it; ``{table}_read`` names
    those that were.  Reading one again, as after a stop, changes nothing.
    """
    stored = {int(r[0].split("=")[1]) for r in spark.sql(f"SHOW PARTITIONS {changes}").collect()}
    exists = table_exists(spark, table)
    read = {r[0] for r in spark.table(f"{table}_read").collect()} if table_exists(spark, f"{table}_read") and exists else set()
    if stored - read or not exists:
        new = last_changes(spark.table(changes).where(F.col(BATCH).isin(list(stored - read))))
        truncate_load(last_changes(spark.table(table).unionByName(new)) if exists else new, table)
        create_table_as(spark.createDataFrame([(x,) for x in stored], f"{BATCH} bigint"), f"{table}_read")
    return spark.table(table).where("action = 'ADD'").select(*GRANT, F.col("changed_at").alias("granted_at"))


def changes_by_role(changes: DataFrame) -> DataFrame:
    """Additions and removals per UTC day of the change and role, each message counted once."""
    once = changes.dropDuplicates(["message", "place"])
    return once.groupBy(F.to_date("changed_at").alias("day"), "role").agg(
        F.count_if(F.col("action") == "ADD").alias("additions"), F.count_if(F.col("action") == "REMOVE").alias("removals"))


def _stored_changes(spark: SparkSession, root: str, database: str | None, checkpoint: str | None) -> str:
    db = database or run_database(spark, "access")
    access_change_job(table_file_stream(spark, root, "policy_deliveries"), f"{db}.changes", f"{db}.rejects",
                      checkpoint or run_folder(spark, "access_checkpoint")).awaitTermination()
    return f"{db}.changes"


def run_policy_access_state(spark: SparkSession, root: str, database: str | None = None,
                            checkpoint: str | None = None) -> DataFrame:
    """Who holds which role on which resource, replayed from the stream of delivered policy changes."""
    configure(spark)
    changes = _stored_changes(spark, root, database, checkpoint)
    return update_access_state(spark, changes, f"{changes.split('.')[0]}.access_state")


def run_policy_changes_by_role(spark: SparkSession, root: str, database: str | None = None,
                               checkpoint: str | None = None) -> DataFrame:
    """Role additions and removals per day from the stream of delivered policy changes."""
    configure(spark)
    return changes_by_role(spark.table(_stored_changes(spark, root, database, checkpoint)))


UNUSED_DAYS = 30


def unused_access(grants: DataFrame, log_lines: DataFrame, as_of: dt.datetime, days: int = UNUSED_DAYS) -> DataFrame:
    """Grants older than ``days`` whose holder has not worked in their project for as long.

    ``log_lines`` are JSON audit entries; a grant's project is the first two
    parts of its resource name.  Groups are left out, as their members'
    work cannot be told apart.  Only the last time of each person and project
    is joined, so busy accounts cost one row.
    """
    entries = read_fields(log_lines, [], "line", lambda v: [
        F.try_variant_get(v, "$.protoPayload.authenticationInfo.principalEmail", "string").alias("who"),
        F.try_variant_get(v, "$.protoPayload.resourceName", "string").alias("used"), rfc_time(F.try_variant_get(v, "$.timestamp", "string")).alias("at")])
    work = (entries.where("who IS NOT NULL AND used IS NOT NULL AND at IS NOT NULL")
            .groupBy("who", F.substring_index("used", "/", 2).alias("project")).agg(F.max("at").alias("at")))
    held = grants.where(~F.col("member").startswith("group:")).select(
        "*", F.when(F.col("member").contains(":"), after_first("member", ":")).alias("who"), F.substring_index("resource", "/", 2).alias("project"))
    since = F.lit(utc(as_of) - dt.timedelta(days=days))
    last = F.when(F.col("at") >= F.col("granted_at"), F.col("at"))
    return (held.join(work, ["who", "project"], "left").select(*GRANT, "granted_at", last.alias("last_used"))
            .where((F.col("granted_at") < since) & (F.col("last_used").isNull() | (F.col("last_used") < since))))


def run_unused_access_report(spark: SparkSession, root: str, database: str | None = None, checkpoint: str | None = None,
                             as_of: dt.datetime = dt.datetime(2024, 4, 1)) -> DataFrame:
    """Access grants still in force whose holder has not worked in that project for 30 days."""
    return unused_access(run_policy_access_state(spark, root, database, checkpoint), read_table(spark, root, "audit_log_lines"), as_of)


_CHANGES_SQL = """
WITH m AS (SELECT DISTINCT message_id, data, try(decode(from_base64(data))) AS t FROM policy_deliveries WHERE data IS NOT NULL),
j AS (SELECT message_id, data, CAST(t AS JSON) AS j FROM m WHERE json_valid(t) AND json_type(t) = 'OBJECT'),
f AS (SELECT message_id, data, j->>'$.timestamp' AS ts, j->>'$.protoPayload.resourceName' AS resource,
             j->'$.protoPayload.serviceData.policyDelta.bindingDeltas' AS deltas
      FROM j WHERE j->>'$.protoPayload.methodName' IS NOT NULL AND j->>'$.protoPayload.authenticationInfo.principalEmail' IS NOT NULL),
c AS (SELECT try_cast(ts AS TIMESTAMPTZ) AS at_time, resource, unnest(CAST(deltas AS JSON[])) AS d FROM f
      WHERE resource IS NOT NULL AND json_type(deltas) = 'ARRAY' AND try_cast(ts AS TIMESTAMPTZ) IS NOT NULL),
g AS (SELECT at_time, resource, d->>'$.role' AS role, d->>'$.member' AS member, d->>'$.action' AS action FROM c
      WHERE d->>'$.action' IN ('ADD', 'REMOVE') AND d->>'$.role' IS NOT NULL AND d->>'$.member' IS NOT NULL)
"""

ACCESS_STATE_SQL = _CHANGES_SQL + """
SELECT resource, role, member, at_time AS granted_at
FROM (SELECT *, row_number() OVER (PARTITION BY resource, role, member ORDER BY at_time DESC, action DESC) AS n FROM g)
WHERE n = 1 AND action = 'ADD'"""

CHANGES_BY_ROLE_SQL = _CHANGES_SQL + """
SELECT CAST(at_time AT TIME ZONE 'UTC' AS DATE) AS day, role, count(*) FILTER (action = 'ADD') AS additions,
       count(*) FILTER (action = 'REMOVE') AS removals FROM g GROUP BY 1, 2"""


UNUSED_ACCESS_SQL = _CHANGES_SQL + """,
s AS (SELECT resource, role, member, at_time AS granted_at
      FROM (SELECT *, row_number() OVER (PARTITION BY resource, role, member ORDER BY at_time DESC, action DESC) AS n FROM g)
      WHERE n = 1 AND action = 'ADD' AND member NOT LIKE 'group:%'),
e AS (SELECT CAST(line AS JSON) AS j FROM audit_log_lines WHERE json_valid(line)),
u AS (SELECT j->>'$.protoPayload.authenticationInfo.principalEmail' AS who, j->>'$.protoPayload.resourceName' AS used,
             try_cast(j->>'$.timestamp' AS TIMESTAMPTZ) AS at FROM e),
l AS (SELECT s.*, max(u.at) AS last_used FROM s LEFT JOIN u ON u.who = substr(member, strpos(member, ':') + 1) AND u.at >= granted_at
        AND string_split(used, '/')[1:2] = string_split(resource, '/')[1:2] GROUP BY ALL)
SELECT * FROM l WHERE granted_at < TIMESTAMPTZ '2024-03-02 00:00:00+00' AND (last_used IS NULL OR last_used < TIMESTAMPTZ '2024-03-02 00:00:00+00')"""
