"""Decoding pushed audit messages into access-policy changes, and exports
triggered by audit messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.functions.payloads import base64_to_bytes, parse_json_object

CHANGE_COLUMNS = ["Actvity_Time", "Resource_Name", "Actvity_Type", "Activity_done_by", "Change_in_IAM_policies"]


def decode_audit_messages(messages: DataFrame) -> DataFrame:
    """Each message with its decoded entry (a VARIANT) and a ``reason`` when
    a present payload cannot be decoded or parsed."""
    raw = base64_to_bytes(F.col("data"))
    text = F.try_validate_utf8(raw.cast("string"))
    entry = parse_json_object(text)
    reason = (F.when(F.col("data").isNull(), F.lit(None))
              .when(raw.isNull(), F.lit("invalid_base64"))
              .when(text.isNull(), F.lit("invalid_utf8"))
              .when(entry.isNull(), F.lit("invalid_json")))
    return messages.select("*", text.alias("_text"), entry.alias("entry"), reason.alias("reason"))


def _text(path: str):
    return F.try_variant_get(F.col("entry"), path, "string")


def policy_change_fields() -> list[Column]:
    """The text fields of a policy change, in the order of CHANGE_COLUMNS, over decoded messages."""
    # The deltas as compact JSON text in their original key order.
    deltas = F.when(F.col("entry").isNotNull(), F.get_json_object(
        "_text", "$.protoPayload.serviceData.policyDelta.bindingDeltas"))
    return [
        _text("$.timestamp").alias("Actvity_Time"),
        _text("$.protoPayload.resourceName").alias("Resource_Name"),
        _text("$.protoPayload.methodName").alias("Actvity_Type"),
        _text("$.protoPayload.authenticationInfo.principalEmail").alias("Activity_done_by"),
        deltas.alias("Change_in_IAM_policies"),
    ]


def policy_changes(decoded: DataFrame) -> DataFrame:
    """One row per message whose entry holds every field of a policy change."""
    return decoded.select(*policy_change_fields()).dropna(how="any")


def rejected_messages(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("reason").isNotNull()).select("message_id", "publish_time", "data", "reason")


def carries_payload(messages: DataFrame) -> DataFrame:
    return messages.filter(F.col("data").isNotNull() & (F.length("data") > 0))


# ------------------------------------------- equivalent SQL (DuckDB dialect)

POLICY_CHANGES_SQL = """
WITH d AS (SELECT try(decode(try(from_base64(data)))) AS t FROM audit_messages),
j AS (SELECT CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS j FROM d)
SELECT * FROM (
  SELECT json_extract_string(j, '$.timestamp') AS "Actvity_Time",
         json_extract_string(j, '$.protoPayload.resourceName') AS "Resource_Name",
         json_extract_string(j, '$.protoPayload.methodName') AS "Actvity_Type",
         json_extract_string(j, '$.protoPayload.authenticationInfo.principalEmail') AS "Activity_done_by",
         CAST(json_extract(j, '$.protoPayload.serviceData.policyDelta.bindingDeltas') AS VARCHAR)
           AS "Change_in_IAM_policies"
  FROM j)
WHERE "Actvity_Time" IS NOT NULL AND "Resource_Name" IS NOT NULL AND "Actvity_Type" IS NOT NULL
  AND "Activity_done_by" IS NOT NULL AND "Change_in_IAM_policies" IS NOT NULL"""
