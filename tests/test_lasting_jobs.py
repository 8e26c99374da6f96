"""Jobs that build on what their earlier runs left.  All messages are made up for the tests."""

from __future__ import annotations

import base64
import datetime as dt
import json

import pytest
from lakeshore.plans import customers, growth
from lakeshore.session import run_database, run_folder
from lakeshore.streaming import access


def delivery(number: int, at: str, deltas: list) -> tuple:
    entry = {"timestamp": at, "protoPayload": {"resourceName": "r", "methodName": "Set", "authenticationInfo": {"principalEmail": "p"},
                                               "serviceData": {"policyDelta": {"bindingDeltas": deltas}}}}
    now = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    return f"m{number}", now, now, base64.b64encode(json.dumps(entry).encode()).decode()


def change(action: str, member: str = "u", role: str = "viewer") -> dict:
    return {"action": action, "role": role, "member": member}


def test_access_state_survives_stops_late_and_repeated_messages(spark):
    root, db, checkpoint = run_folder(spark, "deliveries"), run_database(spark, "reviews"), run_folder(spark, "reviews_checkpoint")
    schema = "message_id string, publish_time timestamp, delivery_time timestamp, data string"
    first = [delivery(1, "2024-01-01T10:00:00Z", [change("ADD"), change("ADD", "v"), change("ACTION_UNSPECIFIED", "w")]),
             delivery(2, "2024-01-01T12:00:00+05:30", [change("REMOVE")]),  # 06:30 UTC, before the addition
             ("m3", *delivery(3, "x", [])[1:3], "not base64!"), delivery(4, "yesterday", [change("ADD", "x")])]
    spark.createDataFrame(first, schema).write.parquet(f"{root}/policy_deliveries.parquet")
    state = access.run_policy_access_state(spark, root, db, checkpoint)
    assert sorted(r["member"] for r in state.collect()) == ["u", "v"]
    later = [first[0], delivery(5, "2024-01-02T00:00:00Z", [change("ADD", "v"), change("REMOVE", "v")])]  # at equal times a removal wins
    spark.createDataFrame(later, schema).write.mode("append").parquet(f"{root}/policy_deliveries.parquet")
    state = access.run_policy_access_state(spark, root, db, checkpoint)
    assert [r["member"] for r in state.collect()] == ["u"]
    days = {(str(r["day"]), r["additions"], r["removals"]) for r in access.changes_by_role(spark.table(f"{db}.changes")).collect()}
    assert days == {("2024-01-01", 2, 1), ("2024-01-02", 1, 1)}
    spark.sql(f"TRUNCATE TABLE {db}.changes")  # a later run needs only new changes
    spark.createDataFrame([delivery(6, "2024-01-01T11:00:00Z", [change("ADD", "v"), change("ADD", "z")])], schema).write.mode("append").parquet(
        f"{root}/policy_deliveries.parquet")  # late for v, whose removal was on the next day
    assert sorted(r["member"] for r in access.run_policy_access_state(spark, root, db, checkpoint).collect()) == ["u", "z"]
    assert sorted(r["reason"] for r in spark.table(f"{db}.rejects").collect()) == ["invalid_base64", "invalid_time"]


def test_a_customer_file_that_arrives_late_is_merged_once(spark, monkeypatch):
    table, arrived = f"{run_database(spark, 'late_files')}.master", [1, 3]
    schema = "source_file string, customer_id long, email string, join_date date, data_source string"

    def signups():
        return spark.createDataFrame([(f"customer_data/2024-01-0{d}.csv", c, f"day{d}", None, "WEB") for d in arrived for c in (d, 9)], schema)

    def load(day):
        return {r["customer_id"]: (r["email"], r["first_day"].day, r["last_day"].day, r["day_count"])
                for r in customers.customer_master_load(signups, dt.date(2024, 1, day), table, timeout_s=0).collect()}

    assert load(3) == {1: ("day1", 1, 1, 1), 3: ("day3", 3, 3, 1), 9: ("day3", 1, 3, 2)}
    arrived.append(2)
    with monkeypatch.context() as patch:  # stops after recording the day, before the table is replaced
        patch.setattr(customers, "set_table_options", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            load(3)
    expected = {1: ("day1", 1, 1, 1), 2: ("day2", 2, 2, 1), 3: ("day3", 3, 3, 1), 9: ("day3", 1, 3, 3)}
    assert load(3) == expected
    assert load(3) == load(2) == expected


def test_growth_alerts_compare_with_earlier_weeks(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(n) for n in range(70)]
    weekly = [("d", "weekly", x, 1000 * (n // 7)) for n, x in enumerate(days)]
    jump = [("d", "jump", x, 10 * n + (5000 if n >= 60 else 0)) for n, x in enumerate(days) if n != 59]
    rows = spark.createDataFrame(weekly + jump + jump[:3], "dataset_name string, table_name string, stats_collect_date date, record_count long")
    assert [(r["table_name"], r["stats_collect_date"], r["previous_date"], r["growth"], r["usual_growth"]) for r in growth.growth_alerts(rows).collect()] == [
        ("jump", days[60], days[58], 5020, 20.0)]


def test_growth_alerts_bring_rows_together_once_and_pass_over_nulls(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(n) for n in range(70)]
    jump = [(n, 10 * n + (5000 if n >= 60 else 0)) for n in range(70)]
    named = [("d", "t", days[n], None if n in (52, 63) else count) for n, count in jump]  # 52 is a day looked back on
    unnamed = [(dataset, table, days[n], count) for dataset, table in ((None, "t"), ("d", None), (None, None)) for n, count in jump]
    rows = spark.createDataFrame([*named, *unnamed, ("d", "t", None, 7), ("d", "u", None, None)],
                                 "dataset_name string, table_name string, stats_collect_date date, record_count long")
    alerts = growth.growth_alerts(rows)
    assert [tuple(r) for r in alerts.collect()] == [("d", "t", days[60], days[59], 5600, 5010, 10.0)]
    assert growth.growth_alerts(rows.where("dataset_name IS NULL OR stats_collect_date IS NULL")).count() == growth.growth_alerts(rows.limit(0)).count() == 0
    plan = alerts._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    assert "Join" not in plan and "Generate" not in plan and plan.count("Exchange hashpartitioning") <= 2


def test_growth_keeps_earlier_counts_and_replaces_a_days_own(spark):
    store = f"{run_database(spark, 'growth')}.counts"
    for day, n in ((1, 5), (2, 7), (2, 9)):
        growth.record_counts(spark, {"t": spark.range(n)}, dt.date(2024, 1, day), store)
    rows = growth.table_growth(spark, store).orderBy("stats_collect_date").collect()
    assert [(r["record_count"], r["previous_count"], r["added_count"]) for r in rows] == [(5, None, None), (9, 5, 4)]
