"""Net traded quantity per symbol from quoted trade CSV lines.

Each line is split on the double-quote character, so a comma inside a
quoted security name never shifts the fields.  Quantities lose their
thousands separators (plain or lakh grouping).  The side test is exact:
only 'BUY' adds, everything else subtracts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.strings import split_count, split_part
from lakeshore.operators.tables import create_table, create_table_as, truncate_load
from lakeshore.session import configure, read_table, run_database, run_folder, setting, staged


def classify_trade_lines(lines: DataFrame) -> DataFrame:
    """Data lines (header lines dropped) with symbol, signed quantity and reject reason."""
    data = lines.filter(F.col("line_no") != 1)
    line = F.col("line")
    symbol = split_part(line, '"', 3)
    side = split_part(line, '"', 9)
    q = F.replace(split_part(line, '"', 11), F.lit(","), F.lit(""))
    short = split_count(line, '"') < 12
    well_formed = q.rlike("^[0-9]+$") | ((side == "BUY") & q.rlike("^-[0-9]+$"))
    value = q.try_cast("bigint")
    signed = F.when(side == "BUY", value).otherwise(-value)
    reason = (F.when(short, F.lit("short_line"))
              .when(~well_formed | value.isNull(), F.lit("bad_quantity")))
    return data.select("file_name", "line_no", "line", symbol.alias("symbol"),
                       signed.alias("signed_qty"), reason.alias("reason"))


def net_quantity(classified: DataFrame) -> DataFrame:
    """``SYMBOL, BUY_SELL_QTY`` per exact symbol text; zero totals kept."""
    return (classified.filter(F.col("reason").isNull())
            .groupBy(F.col("symbol").alias("SYMBOL"))
            .agg(F.sum("signed_qty").cast("bigint").alias("BUY_SELL_QTY")))


def trade_rejects(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def trade_net_quantity(lines: DataFrame, table: str, rejects_path: str) -> DataFrame:
    """The whole trade job: classify once, quarantine rejects, replace ``table``."""
    with staged(classify_trade_lines(lines), "trade_lines") as classified:
        trade_rejects(classified).write.mode("errorifexists").parquet(rejects_path)
        return truncate_load(net_quantity(classified), table)


def run_trade_net_quantity(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    db = run_database(spark, "trades")
    return trade_net_quantity(read_table(spark, root, "trade_lines"), f"{db}.trade_net_quantity",
                              run_folder(spark, "trade_rejects"))


def run_trade_lines_rejected(spark: SparkSession, root: str) -> DataFrame:
    """Trade lines that give no symbol and signed quantity, with the reason."""
    return trade_rejects(classify_trade_lines(read_table(configure(spark), root, "trade_lines")))


MOST_REJECTED = 0.025  # share of a delivery's lines that may be rejected
FEED = ["feed", "file_name", "line_no", "symbol", "quantity"]


def published_lines(classified: DataFrame, checked: DataFrame) -> DataFrame:
    """Accepted lines of the last delivery of each feed that passed its check.

    A feed publishes one file, so the join's shuffle by file also brings the
    feed's rows together for the write.  That is the only shuffle of the
    lines, however many deliveries there are; a broadcast of the deliveries
    would leave the rows scattered and need another.
    """
    resent = F.col("file_name").endswith(".resent.csv")
    last = checked.where("passes").groupBy("feed").agg(F.max_by("file_name", resent).alias("file_name"))
    return (classified.where("reason IS NULL").join(last.hint("shuffle_hash"), "file_name")
            .withColumn("quantity", F.col("signed_qty").cast("bigint")))


def publish_feeds(lines: DataFrame, table: str, failures: str) -> DataFrame:
    """Publish each delivered trade file whole or not at all.

    A delivery passes with at least one accepted line and no more than
    ``MOST_REJECTED`` of its lines rejected.  It replaces everything
    published for its feed; ``X.resent.csv`` is a later delivery of
    ``X.csv``.  Deliveries are checked before any of their rows are written,
    feeds without a passing delivery keep what they have, and a failed run
    leaves all published rows.  ``failures`` lists the deliveries that did
    not pass, with their counts.
    """
    with staged(classify_trade_lines(lines).drop("line"), "trade_feeds") as classified:
        deliveries = classified.groupBy("file_name").agg(F.count_if(F.col("reason").isNull()).alias("accepted"), F.count_if(F.col("reason").isNotNull()).alias("rejected"))
        checked = deliveries.withColumn("feed", F.regexp_replace("file_name", r"\.resent\.csv$", ".csv")).withColumn(
            "passes", (F.col("accepted") > 0) & (F.col("rejected") <= MOST_REJECTED * (F.col("accepted") + F.col("rejected"))))
        create_table_as(checked.where("NOT passes").select("feed", "file_name", "accepted", "rejected"), failures)
        create_table(lines.sparkSession, table, "file_name STRING, line_no BIGINT, symbol STRING, quantity BIGINT, feed STRING", partitioned_by=["feed"])
        with setting(lines.sparkSession, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
            published_lines(classified, checked).select(*lines.sparkSession.table(table).columns).write.insertInto(table, overwrite=True)
    return lines.sparkSession.table(table).select(*FEED)


def run_trade_feed_publish(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Published trade lines per feed, from the last delivery of each that passed its check."""
    configure(spark)
    db = database or run_database(spark, "feeds")
    return publish_feeds(read_table(spark, root, "trade_lines"), f"{db}.trade_feeds", f"{db}.failed_deliveries")


FEED_PUBLISH_SQL = """
WITH d AS (SELECT file_name, line_no, string_split(line, '"') AS p FROM trade_lines WHERE line_no <> 1),
f AS (SELECT file_name, line_no, p[4] AS symbol, p[10] AS side, replace(p[12], ',', '') AS q, len(p) AS n FROM d),
c AS (SELECT *, coalesce(n >= 12 AND (regexp_full_match(q, '[0-9]+') OR (side = 'BUY' AND regexp_full_match(q, '-[0-9]+'))), false) AS ok FROM f),
k AS (SELECT file_name, regexp_replace(file_name, '\\.resent\\.csv$', '.csv') AS feed FROM c GROUP BY 1
      HAVING count(*) FILTER (ok) > 0 AND 1000 * count(*) FILTER (NOT ok) <= 25 * count(*)),
l AS (SELECT feed, arg_max(file_name, CAST(file_name LIKE '%.resent.csv' AS INT)) AS file_name FROM k GROUP BY 1)
SELECT feed, file_name, line_no, symbol, CASE WHEN side = 'BUY' THEN CAST(q AS BIGINT) ELSE -CAST(q AS BIGINT) END AS quantity
FROM c JOIN l USING (file_name) WHERE ok"""

NET_QUANTITY_SQL = """
WITH d AS (
  SELECT line, string_split(line, '"') AS p FROM trade_lines WHERE line_no <> 1),
f AS (
  SELECT p[4] AS symbol, p[10] AS side, replace(p[12], ',', '') AS q, len(p) AS n FROM d)
SELECT symbol AS "SYMBOL",
       CAST(sum(CASE WHEN side = 'BUY' THEN CAST(q AS BIGINT) ELSE -CAST(q AS BIGINT) END) AS BIGINT)
         AS "BUY_SELL_QTY"
FROM f
WHERE n >= 12 AND (regexp_full_match(q, '[0-9]+') OR (side = 'BUY' AND regexp_full_match(q, '-[0-9]+')))
GROUP BY symbol"""

REJECTED_SQL = """
WITH d AS (
  SELECT file_name, line_no, line, string_split(line, '"') AS p FROM trade_lines WHERE line_no <> 1),
f AS (
  SELECT file_name, line_no, line, p[10] AS side, replace(p[12], ',', '') AS q, len(p) AS n FROM d)
SELECT file_name, line_no, line,
       CASE WHEN n < 12 THEN 'short_line' ELSE 'bad_quantity' END AS reason
FROM f
WHERE n < 12 OR NOT (regexp_full_match(q, '[0-9]+') OR (side = 'BUY' AND regexp_full_match(q, '-[0-9]+')))"""
