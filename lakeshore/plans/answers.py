"""Q&A site queries: a parameterised SQL table function, a case-insensitive
owner join, and range partitioning of answers by id."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators import layout
from lakeshore.operators.relational import join_case_insensitive
from lakeshore.session import configure, read_table, run_database, utc

RECENT_ANSWERS_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION {name}(cutoff TIMESTAMP)
RETURNS TABLE (id BIGINT, owner_display_name STRING, score BIGINT)
RETURN SELECT id, owner_display_name, score FROM {answers}
       WHERE creation_date >= cutoff AND owner_display_name IS NOT NULL
"""


def define_recent_answers(spark: SparkSession, answers_view: str, name: str = "recent_answers") -> str:
    """Define the SQL table function ``name(cutoff)`` over the view ``answers_view``.

    Answers created at or after the cutoff that have an owner name (empty
    or blank names included).  Callable from any SQL in the session.
    """
    spark.sql(RECENT_ANSWERS_FUNCTION.format(name=name, answers=answers_view))
    return name


def recent_answers(spark: SparkSession, cutoff: dt.datetime, name: str = "recent_answers") -> DataFrame:
    return spark.sql(f"SELECT * FROM {name}(:cutoff)", args={"cutoff": utc(cutoff)})


def answers_by_question_owner(answers: DataFrame, questions: DataFrame) -> DataFrame:
    """Every (answer, question) pair whose owner names are equal when upper-cased.

    Full Unicode case mapping, no trimming; nulls never match.  Adaptive
    execution spreads a very common name over many tasks.
    """
    q = questions.select(F.col("owner_display_name").alias("_q_owner"), "view_count", "title")
    pairs = join_case_insensitive(answers, q, "owner_display_name", "_q_owner")
    return pairs.select("id", "owner_display_name", "score", "view_count", "title")


def _answers_view(spark: SparkSession, root: str) -> str:
    view = f"answers_{uuid.uuid4().hex[:12]}"
    read_table(spark, root, "answers").createOrReplaceTempView(view)
    return view


def run_recent_answers(spark: SparkSession, root: str) -> DataFrame:
    """Answers created on or after 2024-03-01 that have an owner, through the SQL table function."""
    configure(spark)
    fn = define_recent_answers(spark, _answers_view(spark, root))
    return recent_answers(spark, dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc), fn)


def run_answers_by_question_owner(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    fn = define_recent_answers(spark, _answers_view(spark, root))
    return answers_by_question_owner(recent_answers(spark, dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), fn),
                                     read_table(spark, root, "questions"))


ID_RANGE = (0, 100_000_000_000_000, 10_000)


def run_answers_partition_by_id_range(spark: SparkSession, root: str) -> DataFrame:
    """Store the answers partitioned by id ranges of 10,000 and read them back with the range number."""
    configure(spark)
    db = run_database(spark, "answers")
    table = layout.partition_by_range(read_table(spark, root, "answers"), "id", *ID_RANGE,
                                      f"{db}.answers_by_id_range")
    return table.select("id", "parent_id", "score", "bucket")


# Equivalent SQL (DuckDB dialect).  DuckDB upper-cases 'ß' to 'ẞ'; Spark uses the
# full mapping to 'SS', so the SQL maps it explicitly.

RECENT_ANSWERS_SQL = """
SELECT id, owner_display_name, score FROM answers
WHERE creation_date >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND owner_display_name IS NOT NULL"""

BY_QUESTION_OWNER_SQL = """
SELECT a.id, a.owner_display_name, a.score, q.view_count, q.title
FROM answers a JOIN questions q
  ON replace(upper(a.owner_display_name), 'ẞ', 'SS') = replace(upper(q.owner_display_name), 'ẞ', 'SS')
WHERE a.creation_date >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND a.owner_display_name IS NOT NULL"""

ID_RANGE_SQL = """
SELECT id, parent_id, score,
       CASE WHEN id IS NULL THEN NULL WHEN id < 0 THEN 0
            ELSE least(CAST(floor(id / 10000) AS BIGINT) + 1, 10000000000) END AS bucket
FROM answers"""


def answers_owner_summary(answers: DataFrame) -> DataFrame:
    """Answers, total score and distinct questions per owner name, ignoring case.

    Names are upper-cased with full Unicode mapping and not trimmed;
    answers without an owner form the null group.  The distinct count is
    planned as a grouping on (owner, question) first, so a very common name
    is spread over its questions before it is reduced.
    """
    return (answers.groupBy(F.upper("owner_display_name").alias("owner_key"))
            .agg(F.count(F.lit(1)).alias("answers"), F.sum("score").alias("total_score"),
                 F.countDistinct("parent_id").alias("questions")))


def run_answers_owner_summary(spark: SparkSession, root: str) -> DataFrame:
    return answers_owner_summary(read_table(configure(spark), root, "answers"))


OWNER_SUMMARY_SQL = """
SELECT replace(upper(owner_display_name), 'ẞ', 'SS') AS owner_key, count(*) AS answers, sum(score) AS total_score,
       count(DISTINCT parent_id) AS questions
FROM answers GROUP BY 1"""
