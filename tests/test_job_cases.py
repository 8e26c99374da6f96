"""Hand-worked cases of the jobs' semantic rules, on rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeshore.operators.keyed import KeyViolation, keyed_insert
from lakeshore.operators.tables import create_table
from lakeshore.plans import billing, census, players, trades
from lakeshore.plans.audit import classify_audit_lines
from lakeshore.plans.players import parse_player_lines, player_totals_from
from lakeshore.session import run_database

BILLING_SCHEMA = ("invoice struct<month string>, service struct<description string>, cost double, "
                  "credits array<struct<amount double, full_name string>>, "
                  "labels array<struct<key string, value string>>")


def test_billing_credits_are_added_once_per_row(spark):
    rows = [(("202401",), ("Compute",), 10.0, [(-1.0, "a"), (-2.0, "b")], [("cluster", "prod")]),
            (("202401",), ("Compute",), 5.0, None, [("cluster", "prod"), ("cluster", "Prod")]),
            (("202401",), ("Storage",), 1.0, [], None),
            (("202402",), ("Storage",), 2.0, [(None, None)], [("env", "x"), ("cluster", "")])]
    df = spark.createDataFrame(rows, BILLING_SCHEMA)
    month = {r["month"]: (r["total"], float(r["total_exact"])) for r in billing.billing_by_month(df).collect()}
    net = {r["month"]: r["total"] for r in billing.billing_by_month_net(df).collect()}
    assert month == {"202401": (16.0, 16.0), "202402": (2.0, 2.0)}
    assert net == {"202401": 13.0, "202402": 2.0}
    labels = {r["cluster_name"]: r["cost_before_credits"] for r in billing.billing_by_label(df).collect()}
    assert labels == {"prod": 15.0, "Prod": 5.0, None: 1.0, "": 2.0}


def test_trade_sign_rules_and_rejects(spark):
    # Made-up trade lines for the test, some deliberately malformed.
    head = '"TRADE_DATE","SYMBOL","SECURITY_NAME","CLIENT_REF","BUY_SELL","QUANTITY","PRICE"'

    def line(sym, side, qty):
        return f'"2024-01-02","{sym}","Name, Inc","C1","{side}","{qty}","1.0"'

    rows = [("f.csv", 1, head), ("f.csv", 2, line("AB", "BUY", "1,00,000")), ("f.csv", 3, line("AB", "buy", "10")),
            ("f.csv", 4, line("AB", " BUY", "5")), ("f.csv", 5, line("C D", "SELL", "1,000")),
            ("f.csv", 6, line("C D", "BUY", "-3")), ("f.csv", 7, line("C D", "SELL", "-3")),
            ("f.csv", 8, line("C D", "SHORT", "n/a")), ("f.csv", 9, ""), ("f.csv", 10, '"short","x"'),
            ("f.csv", 11, line("Z", "BUY", "7")), ("f.csv", 12, line("Z", "SELL", "7"))]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    classified = trades.classify_trade_lines(df)
    net = {r[0]: r[1] for r in trades.net_quantity(classified).collect()}
    assert net == {"AB": 100000 - 10 - 5, "C D": -1000 - 3, "Z": 0}
    reasons = {r["line_no"]: r["reason"] for r in trades.trade_rejects(classified).collect()}
    assert reasons == {7: "bad_quantity", 8: "bad_quantity", 9: "short_line", 10: "short_line"}


def test_player_matches_marked_not_played_are_dropped_whole(spark):
    # Made-up player records for the test; the last one is deliberately cut short.
    lines = [
        '{"PlayerName": "A", "Age": 31, "Team": "T", "Previous3IPLBattingAvg": [1.5], "Performance": ['
        '{"MatchNo": "1", "RunsScored": "30", "Wickets": "1"}, {"MatchNo": "2", "RunsScored": 50, "Wickets": "NotBowled"},'
        '{"MatchNo": "3", "RunsScored": "NotBatted", "Wickets": 2}, {"MatchNo": "4", "RunsScored": 5, "Wickets": 0}]}',
        '{"PlayerName": "A", "Age": "31", "Team": "T", "Previous3IPLBattingAvg": [1.5], "Performance": []}',
        '{"PlayerName": "B", "Age": 20, "Team": "T", "Previous3IPLBattingAvg": null, "Performance": ['
        '{"MatchNo": "1", "RunsScored": "NotBatted", "Wickets": "0"}]}',
        '{"PlayerName": "C", "Age": 2',
    ]
    parsed = parse_player_lines(spark.createDataFrame([(x,) for x in lines], "line string"))
    rows = [tuple(r) for r in player_totals_from(parsed).collect()]
    assert rows == [("A", "31", "T", [1.5], 35, 1)]
    assert [r[0] for r in players.player_rejects(parsed).collect()] == [lines[3]]


def test_audit_reasons(spark):
    # Made-up audit entries and addresses for the test, some deliberately broken.
    ok = ('{"protoPayload": {"authenticationInfo": {"principalEmail": "o\'neil@x"}, '
          '"methodName": "google.cloud.svc.v2.JobService.InsertJob"}, "severity": "INFO", "timestamp": "t"}')
    short = ('{"protoPayload": {"authenticationInfo": {"principalEmail": "a"}, '
             '"methodName": "google.cloud.svc"}, "severity": "INFO", "timestamp": "t"}')
    missing = '{"protoPayload": {"methodName": "x"}, "severity": "INFO", "timestamp": "t"}'
    df = spark.createDataFrame([(ok,), (short,), (missing,), ("",), ('{"a": ',), ("[1]",)], "line string")
    got = [(r["user"], r["job_type"], r["reason"]) for r in classify_audit_lines(df).collect()]
    assert got[0] == ("o'neil@x", "jobservice.insert", None)
    assert [g[2] for g in got[1:]] == ["short_method", "missing_field", "invalid_json", "invalid_json",
                                       "invalid_json"]


def test_census_cleaning_rules(spark):
    schema = ("trid bigint, age double, workclass string, education string, marital_status string, "
              "occupation string, relationship string, sex string, native_country string, income_bracket string")
    rows = [(1, None, "Private", "?", "m", "?", "?", "M", "?", "x"),
            (2, float("nan"), "Private", "a", "m", "b", "c", "M", "d", "x"),
            (3, 0.0, "Private", "a", "m", "b", "c", "M", "d", "x"),
            (4, 30.0, "?", "a", "m", "b", "c", "M", "d", "x"),
            (5, 30.0, " ?", "?", "m", "?", "?", "M", "?", "x"),
            (6, 40.0, None, None, "m", None, "c", "M", None, "x")]
    out = census.census_clean(spark.createDataFrame(rows, schema)).orderBy("trid").collect()
    assert [r["trid"] for r in out] == [5, 6]
    assert (out[0]["education"], out[0]["occupation"], out[0]["relationship"], out[0]["native_country"]) == (
        "NA", "NA", "?", "NA")
    assert out[0]["age"] == 30 and out[1]["workclass"] is None


def test_keyed_insert_is_all_or_nothing(spark):
    db = run_database(spark, "keyed_test")
    table = f"{db}.employee"
    create_table(spark, table, "empid BIGINT NOT NULL, empname VARCHAR(1024), salary DOUBLE", mode="create")
    good = spark.createDataFrame([(1, "a", 1.0), (2, "b", 2.0)], "empid bigint, empname string, salary double")
    keyed_insert(good, table, ["empid"], max_lengths={"empname": 1024})
    again = spark.createDataFrame([(3, "c", 1.0), (2, "dup", 2.0)], "empid bigint, empname string, salary double")
    with pytest.raises(KeyViolation) as err:
        keyed_insert(again, table, ["empid"])
    assert {r["reason"] for r in err.value.violations.collect()} == {"existing_key"}
    long_name = spark.createDataFrame([(9, "x" * 1025, 1.0), (None, "n", 1.0)],
                                      "empid bigint, empname string, salary double")
    with pytest.raises(KeyViolation) as err:
        keyed_insert(long_name, table, ["empid"], max_lengths={"empname": 1024})
    assert {r["reason"] for r in err.value.violations.collect()} == {"too_long_empname", "null_empid"}
    assert sorted(r[0] for r in spark.table(table).collect()) == [1, 2]


def test_census_key_violations_count_copies_and_versions(spark):
    schema = "trid bigint, age bigint, workclass string"
    rows = [(1, 30, "a"), (1, 30, "a"), (1, 31, "a"), (2, 40, None), (2, 40, None), (3, 50, "b")]
    out = {r["trid"]: (r["copies"], r["versions"]) for r in
           census.census_key_violations(spark.createDataFrame(rows, schema)).collect()}
    assert out == {1: (3, 2), 2: (2, 1)}


def test_customer_platform_rule(spark):
    # Made-up customers for the test.
    from lakeshore.plans.customers import FileNotArrived, customer_daily_load

    rows = [("customer_data/2024-02-15.csv", i, f"n{i}", f"e{i}", dt.date(2024, 2, 1), src)
            for i, src in enumerate(["WEB", "web", "Web ", "STORE", "", None, "APP"])]
    df = spark.createDataFrame(rows, "source_file string, customer_id bigint, name string, email string, "
                                     "join_date date, data_source string")
    db = run_database(spark, "customers_test")
    out = customer_daily_load(lambda: df, dt.date(2024, 2, 15), f"{db}.staging", f"{db}.customers")
    assert [r["platform"] for r in out.orderBy("customer_id").collect()] == ["Web"] + ["Mobile"] * 6
    with pytest.raises(FileNotArrived):
        customer_daily_load(lambda: df, dt.date(2024, 2, 16), f"{db}.staging", f"{db}.customers")
    assert out.filter(F.col("segment") != "New").count() == 0


def test_owner_join_uses_full_case_mapping(spark):
    # Made-up owner names for the test.
    from lakeshore.plans.answers import answers_by_question_owner, answers_owner_summary

    answers = spark.createDataFrame([(1, 10, "Straße", 5), (2, 11, "STRASSE", 1), (3, 12, "Kim ", 2), (4, 12, None, 3)],
                                    "id bigint, parent_id bigint, owner_display_name string, score bigint")
    questions = spark.createDataFrame([("strasse", 7, "t1"), ("Kim", 8, "t2"), (None, 9, "t3")],
                                      "owner_display_name string, view_count bigint, title string")
    pairs = sorted((r["id"], r["title"]) for r in answers_by_question_owner(answers, questions).collect())
    assert pairs == [(1, "t1"), (2, "t1")]
    summary = {r["owner_key"]: (r["answers"], r["total_score"], r["questions"])
               for r in answers_owner_summary(answers).collect()}
    assert summary == {"STRASSE": (2, 6, 2), "KIM ": (1, 2, 1), None: (1, 3, 1)}


def test_census_load_into_bucketed_keyed_table(spark):
    schema = ("trid bigint, age double, workclass string, education string, marital_status string, "
              "occupation string, relationship string, sex string, native_country string, income_bracket string")
    rows = [(i, 30.0 + i, "Private", "a", "m", "b", "c", "M", "d", "x") for i in range(20)]
    db = run_database(spark, "census_test")
    first = census.census_clean_load(spark.createDataFrame(rows, schema), f"{db}.census", buckets=4)
    assert first.loaded and spark.table(f"{db}.census").count() == 20
    again = census.census_clean_load(spark.createDataFrame(rows[:3], schema), f"{db}.census", buckets=4)
    assert not again.loaded and {r["reason"] for r in again.violations.collect()} == {"existing_key"}
    assert spark.table(f"{db}.census").count() == 20
