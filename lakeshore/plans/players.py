"""Per-player run and wicket totals from JSON player records.

Each record is parsed once into a VARIANT; matches are unnested with
``inline`` and summed per player with a partial aggregate, so no player's
matches are ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators.relational import has_any_token
from lakeshore.functions.payloads import read_fields
from lakeshore.operators.tables import truncate_load
from lakeshore.session import configure, read_table, run_database, run_folder, staged

NOT_PLAYED = ["NotBatted", "NotBowled"]
MATCH_TYPE = "array<struct<MatchNo string, RunsScored string, Wickets string>>"
KEYS = ["PlayerName", "Age", "team", "Previous3IPLBattingAvg"]


def parse_player_lines(lines: DataFrame, column: str = "line") -> DataFrame:
    """Player records with typed fields, and ``_ok`` false for lines that are not JSON objects."""
    return read_fields(lines, [F.col(column).alias("line")], column, lambda v: [
        v.isNotNull().alias("_ok"),
        F.try_variant_get(v, "$.PlayerName", "string").alias("PlayerName"),
        F.try_variant_get(v, "$.Age", "string").alias("Age"),
        F.try_variant_get(v, "$.Team", "string").alias("team"),
        F.try_variant_get(v, "$.Previous3IPLBattingAvg", "array<double>").alias("Previous3IPLBattingAvg"),
        F.try_variant_get(v, "$.Performance", MATCH_TYPE).alias("Performance"),
    ])


def player_totals_from(parsed: DataFrame) -> DataFrame:
    """Sum runs and wickets of the matches that were both batted and bowled."""
    matches = parsed.filter("_ok").select(*KEYS, F.inline("Performance"))
    played = matches.filter(~has_any_token(["RunsScored", "Wickets"], NOT_PLAYED))
    return played.groupBy(*KEYS).agg(
        F.sum(F.col("RunsScored").try_cast("bigint")).cast("bigint").alias("total_RunsScored"),
        F.sum(F.col("Wickets").try_cast("bigint")).cast("bigint").alias("total_Wickets"),
    )


def player_rejects(parsed: DataFrame) -> DataFrame:
    return parsed.filter(~F.col("_ok")).select("line")


def player_totals(lines: DataFrame, table: str, rejects_path: str) -> DataFrame:
    """The whole player job: parse once, quarantine bad lines, replace ``table``."""
    with staged(parse_player_lines(lines), "player_lines") as parsed:
        player_rejects(parsed).write.mode("errorifexists").parquet(rejects_path)
        return truncate_load(player_totals_from(parsed), table)


def run_player_totals(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    db = run_database(spark, "players")
    return player_totals(read_table(spark, root, "player_lines"), f"{db}.player_totals",
                         run_folder(spark, "player_rejects"))


def run_player_lines_rejected(spark: SparkSession, root: str) -> DataFrame:
    """Player lines that are not JSON objects."""
    return player_rejects(parse_player_lines(read_table(configure(spark), root, "player_lines")))


PLAYER_TOTALS_SQL = """
WITH v0 AS (SELECT CASE WHEN coalesce(json_valid(line), false) THEN line END AS j0 FROM player_lines),
v AS (SELECT CASE WHEN json_type(j0) = 'OBJECT' THEN j0 END AS j FROM v0),
p AS (
  SELECT json_extract_string(j, '$.PlayerName') AS "PlayerName", json_extract_string(j, '$.Age') AS "Age",
         json_extract_string(j, '$.Team') AS team,
         CAST(json_extract(j, '$.Previous3IPLBattingAvg') AS DOUBLE[]) AS "Previous3IPLBattingAvg",
         unnest(CAST(json_extract(j, '$.Performance') AS JSON[])) AS m
  FROM v WHERE j IS NOT NULL),
q AS (
  SELECT *, json_extract_string(m, '$.RunsScored') AS r, json_extract_string(m, '$.Wickets') AS w FROM p)
SELECT "PlayerName", "Age", team, "Previous3IPLBattingAvg",
       CAST(sum(TRY_CAST(r AS BIGINT)) AS BIGINT) AS "total_RunsScored",
       CAST(sum(TRY_CAST(w AS BIGINT)) AS BIGINT) AS "total_Wickets"
FROM q
WHERE NOT coalesce(r IN ('NotBatted', 'NotBowled'), false) AND NOT coalesce(w IN ('NotBatted', 'NotBowled'), false)
GROUP BY ALL"""

PLAYER_REJECTED_SQL = """
WITH v AS (SELECT line, CASE WHEN coalesce(json_valid(line), false) THEN line END AS j FROM player_lines)
SELECT line FROM v WHERE NOT coalesce(json_type(j) = 'OBJECT', false)"""
