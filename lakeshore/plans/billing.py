"""Reports over a cloud billing export.

Each charge row carries nested records (service, project, location, usage),
a list of credits and a list of labels.  Credit amounts are summed inside
the row with array functions, so costs are never multiplied by exploding
the credits, and the reports need no join.  Grouping keys (invoice month,
service) have few values, so the partial aggregate before the shuffle
reduces every task's output to a handful of rows, however skewed the
projects are.

Totals come in two forms: ``total`` sums doubles, ``total_exact`` sums
values first converted to ``decimal(27,9)`` (half up), which is exact and
independent of partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.functions.arrays import array_field_join, array_field_sum
from lakeshore.functions.strings import ColumnLike
from lakeshore.operators.relational import EXACT, exact, left_join_unnest

TOTAL_EXACT = "decimal(38,9)"


def billing_lines(billing: DataFrame) -> DataFrame:
    """One flat row per charge: main fields, credit total and credit names."""
    return billing.select(
        F.col("invoice.month").alias("month"),
        F.col("service.description").alias("service"),
        "usage_start_time",
        "usage_end_time",
        F.col("project.name").alias("project_name"),
        F.col("location.region").alias("region"),
        "cost",
        "currency",
        F.col("usage.amount").alias("usage_amount"),
        F.col("usage.unit").alias("usage_unit"),
        array_field_sum("credits", "amount").alias("credits_amount"),
        array_field_join("credits", "full_name", ",").alias("credit_full_name"),
    )


def _credit_sum(exact_values: bool) -> ColumnLike:
    """Per-row credit total, 0 when the row has none."""
    if exact_values:
        return F.coalesce(array_field_sum("credits", "amount", cast=EXACT), F.lit(0).cast(EXACT))
    return F.coalesce(array_field_sum("credits", "amount"), F.lit(0.0))


def _by(billing: DataFrame, keys: list, net: bool) -> DataFrame:
    rows = billing.select(
        *keys,
        F.col("cost").alias("_cost"),
        exact("cost").alias("_cost_x"),
        *([_credit_sum(False).alias("_cr"), _credit_sum(True).alias("_cr_x")] if net else []),
    )
    if net:
        aggs = [
            (F.sum("_cost") + F.sum("_cr")).alias("total"),
            (F.sum("_cost_x") + F.sum("_cr_x")).cast(TOTAL_EXACT).alias("total_exact"),
        ]
    else:
        aggs = [F.sum("_cost").alias("total"), F.sum("_cost_x").cast(TOTAL_EXACT).alias("total_exact")]
    key_names = rows.columns[: len(keys)]
    return rows.groupBy(*key_names).agg(*aggs).orderBy(key_names[0])


def billing_by_month(billing: DataFrame) -> DataFrame:
    """Cost per invoice month before credits, ordered by month."""
    return _by(billing, [F.col("invoice.month").alias("month")], net=False)


def billing_by_month_net(billing: DataFrame) -> DataFrame:
    """Cost per invoice month with each row's credits added."""
    return _by(billing, [F.col("invoice.month").alias("month")], net=True)


def billing_by_service(billing: DataFrame) -> DataFrame:
    """Cost before credits per invoice month and service, ordered by month."""
    return _by(billing, [F.col("invoice.month").alias("month"),
                         F.col("service.description").alias("service")], net=False)


def billing_by_service_net(billing: DataFrame) -> DataFrame:
    """Cost with credits added per invoice month and service."""
    return _by(billing, [F.col("invoice.month").alias("month"),
                         F.col("service.description").alias("service")], net=True)


def billing_by_label(billing: DataFrame, key: str = "cluster") -> DataFrame:
    """Cost before credits per value of one label key.

    A row counts once under each of its labels with that key (a repeated
    key counts it again) and once under null when it has none.
    """
    unnested = left_join_unnest(billing.select("labels", "cost"), "labels",
                                lambda l: l["key"] == F.lit(key), alias="label")
    return (unnested.groupBy(F.col("label.value").alias("cluster_name"))
            .agg(F.sum("cost").alias("cost_before_credits")))


# ------------------------------------------------------------------ runners

def _billing(spark: SparkSession, root: str) -> DataFrame:
    from lakeshore.session import configure, read_table

    return read_table(configure(spark), root, "billing_export")


def run_billing_lines(spark: SparkSession, root: str) -> DataFrame:
    return billing_lines(_billing(spark, root))


def run_billing_by_month(spark: SparkSession, root: str) -> DataFrame:
    return billing_by_month(_billing(spark, root))


def run_billing_by_month_net(spark: SparkSession, root: str) -> DataFrame:
    return billing_by_month_net(_billing(spark, root))


def run_billing_by_service(spark: SparkSession, root: str) -> DataFrame:
    return billing_by_service(_billing(spark, root))


def run_billing_by_service_net(spark: SparkSession, root: str) -> DataFrame:
    return billing_by_service_net(_billing(spark, root))


def run_billing_by_label(spark: SparkSession, root: str) -> DataFrame:
    return billing_by_label(_billing(spark, root), "cluster")


# ------------------------------------------- equivalent SQL (DuckDB dialect)
# Each states the same result over the raw ``billing_export`` table.

BILLING_LINES_SQL = """
SELECT invoice.month AS month, service.description AS service, usage_start_time, usage_end_time,
       project.name AS project_name, location.region AS region, cost, currency,
       usage.amount AS usage_amount, usage.unit AS usage_unit,
       CASE WHEN len(list_filter(credits, lambda c: c.amount IS NOT NULL)) > 0
            THEN list_sum(list_transform(list_filter(credits, lambda c: c.amount IS NOT NULL), lambda c: c.amount)) END
         AS credits_amount,
       CASE WHEN len(list_filter(credits, lambda c: c.full_name IS NOT NULL)) > 0
            THEN array_to_string(list_transform(list_filter(credits, lambda c: c.full_name IS NOT NULL),
                                                lambda c: c.full_name), ',') END AS credit_full_name
FROM billing_export"""

_CREDITS = "coalesce(list_sum(list_transform(credits, lambda c: c.amount)), 0)"
_CREDITS_X = "coalesce(list_sum(list_transform(credits, lambda c: CAST(c.amount AS DECIMAL(27,9)))), 0)"

BILLING_BY_MONTH_SQL = """
SELECT invoice.month AS month, sum(cost) AS total,
       CAST(sum(CAST(cost AS DECIMAL(27,9))) AS DECIMAL(38,9)) AS total_exact
FROM billing_export GROUP BY 1 ORDER BY 1"""

BILLING_BY_MONTH_NET_SQL = f"""
SELECT invoice.month AS month, sum(cost) + sum({_CREDITS}) AS total,
       CAST(sum(CAST(cost AS DECIMAL(27,9))) + sum({_CREDITS_X}) AS DECIMAL(38,9)) AS total_exact
FROM billing_export GROUP BY 1 ORDER BY 1"""

BILLING_BY_SERVICE_SQL = """
SELECT invoice.month AS month, service.description AS service, sum(cost) AS total,
       CAST(sum(CAST(cost AS DECIMAL(27,9))) AS DECIMAL(38,9)) AS total_exact
FROM billing_export GROUP BY 1, 2 ORDER BY 1"""

BILLING_BY_SERVICE_NET_SQL = f"""
SELECT invoice.month AS month, service.description AS service, sum(cost) + sum({_CREDITS}) AS total,
       CAST(sum(CAST(cost AS DECIMAL(27,9))) + sum({_CREDITS_X}) AS DECIMAL(38,9)) AS total_exact
FROM billing_export GROUP BY 1, 2 ORDER BY 1"""

BILLING_BY_LABEL_SQL = """
SELECT l.value AS cluster_name, sum(cost) AS cost_before_credits
FROM (SELECT cost,
             unnest(CASE WHEN len(list_filter(labels, lambda x: x.key = 'cluster')) > 0
                         THEN list_filter(labels, lambda x: x.key = 'cluster') ELSE [NULL] END) AS l
      FROM billing_export)
GROUP BY 1"""


def billing_by_project_net(billing: DataFrame) -> DataFrame:
    """Cost with credits per invoice month and project name (null project is its own group).

    One project may hold a large share of all charges; the partial
    aggregate before the shuffle reduces each task's rows for it to one.
    """
    return _by(billing, [F.col("invoice.month").alias("month"),
                         F.col("project.name").alias("project_name")], net=True)


def run_billing_by_project_net(spark: SparkSession, root: str) -> DataFrame:
    return billing_by_project_net(_billing(spark, root))


BILLING_BY_PROJECT_NET_SQL = f"""
SELECT invoice.month AS month, project.name AS project_name, sum(cost) + sum({_CREDITS}) AS total,
       CAST(sum(CAST(cost AS DECIMAL(27,9))) + sum({_CREDITS_X}) AS DECIMAL(38,9)) AS total_exact
FROM billing_export GROUP BY 1, 2 ORDER BY 1"""


def billing_credits_by_type(billing: DataFrame) -> DataFrame:
    """Credit amounts per invoice month and credit type.

    Credits are unnested here because the credit is the unit being
    reported; rows without credits contribute nothing, and credits with a
    null amount count in ``credits`` but not in the sums.
    """
    credits = billing.select(F.col("invoice.month").alias("month"), F.explode("credits").alias("c"))
    return credits.groupBy("month", F.col("c.type").alias("credit_type")).agg(
        F.count(F.lit(1)).alias("credits"),
        F.sum("c.amount").alias("amount"),
        F.sum(exact("c.amount")).cast(TOTAL_EXACT).alias("amount_exact"))


def run_billing_credits_by_type(spark: SparkSession, root: str) -> DataFrame:
    return billing_credits_by_type(_billing(spark, root))


BILLING_CREDITS_BY_TYPE_SQL = """
SELECT month, c.type AS credit_type, count(*) AS credits, sum(c.amount) AS amount,
       CAST(sum(CAST(c.amount AS DECIMAL(27,9))) AS DECIMAL(38,9)) AS amount_exact
FROM (SELECT invoice.month AS month, unnest(credits) AS c FROM billing_export)
GROUP BY 1, 2"""


# ------------------------------------------------------------- daily spending


def dollar_value() -> Column:
    """A charge after credits in US dollars, at its own rate (units of its currency per dollar)."""
    return (F.col("cost") + F.coalesce(array_field_sum("credits", "amount"), F.lit(0.0))) / F.col("currency_conversion_rate")


def billing_daily_spend(billing: DataFrame) -> DataFrame:
    """Each project's cost after credits per UTC day in US dollars, and over the seven days to that day.

    A charge is converted at its own rate (units of its currency per dollar);
    charges without a positive rate are left out.  Days without charges have
    no row and add nothing to the seven-day cost.  The window runs over daily
    sums, so a project with very many charges stays small.
    """
    daily = (billing.where("currency_conversion_rate > 0")
             .groupBy(F.col("project.id").alias("project_id"), F.to_date("usage_start_time").alias("day"))
             .agg(F.sum(dollar_value()).alias("cost_usd")))
    week = Window.partitionBy("project_id").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return daily.withColumn("cost_usd_7d", F.sum("cost_usd").over(week))


def run_billing_daily_spend(spark: SparkSession, root: str) -> DataFrame:
    """Daily spending of every project in US dollars beside its last seven days."""
    return billing_daily_spend(_billing(spark, root))


BILLING_DAILY_SPEND_SQL = """
WITH d AS (
  SELECT project.id AS project_id, CAST(usage_start_time AT TIME ZONE 'UTC' AS DATE) AS day,
         sum((cost + coalesce(list_sum(list_transform(credits, lambda c: c.amount)), 0)) / currency_conversion_rate) AS cost_usd
  FROM billing_export WHERE currency_conversion_rate > 0 GROUP BY 1, 2)
SELECT project_id, day, cost_usd, (SELECT sum(e.cost_usd) FROM d e
       WHERE e.project_id IS NOT DISTINCT FROM d.project_id AND e.day BETWEEN d.day - 6 AND d.day) AS cost_usd_7d
FROM d"""


def billing_chargeback(billing: DataFrame, key: str = "team") -> DataFrame:
    """Each invoice month's full cost in US dollars, charged to the teams that its charges are labelled with.

    Cost without a team is shared out in proportion to the teams' direct
    cost.  In a month without direct cost it stays under a null team.
    Charges without a positive conversion rate are left out.
    """
    label = F.get(F.filter("labels", lambda x: x["key"] == key), F.lit(0))["value"]
    costs = (billing.where("currency_conversion_rate > 0")
             .groupBy(F.col("invoice.month").alias("month"), F.nullif(label, F.lit("")).alias("team")).agg(F.sum(dollar_value()).alias("cost")))
    month = Window.partitionBy("month")  # a handful of sums per month
    owned = F.col("team").isNotNull()
    costs = (costs.withColumn("direct", F.coalesce(F.sum(F.when(owned, F.col("cost"))).over(month), F.lit(0.0)))
             .withColumn("unowned", F.coalesce(F.sum(F.when(~owned, F.col("cost"))).over(month), F.lit(0.0))))
    direct = F.when(owned, F.col("cost")).otherwise(0.0)
    shared = F.when(~owned, F.col("cost")).when(F.col("direct") == 0, 0.0).otherwise(F.col("unowned") * F.try_divide("cost", "direct"))
    return costs.where(owned | (F.col("direct") == 0)).select(
        "month", "team", direct.alias("direct_cost"), shared.alias("shared_cost"), (direct + shared).alias("total_cost"))


def run_billing_chargeback(spark: SparkSession, root: str) -> DataFrame:
    """Direct, shared and total cost per invoice month and team in US dollars."""
    return billing_chargeback(_billing(spark, root))


BILLING_CHARGEBACK_SQL = """
WITH c AS (
  SELECT invoice.month AS month, nullif(list_filter(labels, lambda l: l.key = 'team')[1].value, '') AS team,
         (cost + coalesce(list_sum(list_transform(credits, lambda c: c.amount)), 0)) / currency_conversion_rate AS usd
  FROM billing_export WHERE currency_conversion_rate > 0),
g AS (SELECT month, team, sum(usd) AS cost FROM c GROUP BY 1, 2),
m AS (SELECT month, coalesce(sum(cost) FILTER (team IS NOT NULL), 0) AS direct, coalesce(sum(cost) FILTER (team IS NULL), 0) AS rest FROM g GROUP BY 1)
SELECT month, team, cost AS direct_cost, CASE WHEN direct = 0 THEN 0 ELSE rest * cost / direct END AS shared_cost,
       cost + CASE WHEN direct = 0 THEN 0 ELSE rest * cost / direct END AS total_cost
FROM g JOIN m USING (month) WHERE team IS NOT NULL
UNION ALL
SELECT month, NULL, 0, cost, cost FROM g JOIN m USING (month) WHERE team IS NULL AND direct = 0"""
