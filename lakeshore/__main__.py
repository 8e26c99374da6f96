"""Run one job from the command line and store its result.

    python -m lakeshore list
    python -m lakeshore run billing_by_month_net --root /data/tables --out /data/reports/billing_by_month_net

The job reads its input tables from ``--root`` (``{root}/{table}.parquet``)
and its result is written to ``--out`` (Parquet unless ``--format`` says
otherwise); an existing output fails the run.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from lakeshore.plans import answers, audit, billing, census, customers, downloads, extensions, growth, objects, players, reports, sales, trades
from lakeshore.streaming import access, archive
from lakeshore.streaming import jobs as streams

JOBS = {
    "billing_lines": billing.run_billing_lines,
    "billing_by_month": billing.run_billing_by_month,
    "billing_by_month_net": billing.run_billing_by_month_net,
    "billing_by_service": billing.run_billing_by_service,
    "billing_by_service_net": billing.run_billing_by_service_net,
    "billing_by_project_net": billing.run_billing_by_project_net,
    "billing_by_label": billing.run_billing_by_label,
    "billing_credits_by_type": billing.run_billing_credits_by_type,
    "downloads_min_max_time": downloads.run_downloads_min_max_time,
    "downloads_count_by_time": downloads.run_downloads_count_by_time,
    "downloads_first_rows": downloads.run_downloads_first_rows,
    "downloads_by_country": downloads.run_downloads_by_country,
    "downloads_by_os": downloads.run_downloads_by_os,
    "downloads_by_system_family": downloads.run_downloads_by_system_family,
    "downloads_partition_by_month": downloads.run_downloads_partition_by_month,
    "downloads_partition_day_cluster_country": downloads.run_downloads_partition_day_cluster_country,
    "downloads_cluster_by_project": downloads.run_downloads_cluster_by_project,
    "downloads_pruned_scan": downloads.run_downloads_pruned_scan,
    "downloads_expire_partitions": downloads.run_downloads_expire_partitions,
    "downloads_require_partition_filter": downloads.run_downloads_require_partition_filter,
    "downloads_table_options": downloads.run_downloads_table_options,
    "downloads_delete_day": downloads.run_downloads_delete_day,
    "audit_log_load": audit.run_audit_log_load,
    "audit_job_counts": audit.run_audit_job_counts,
    "audit_lines_rejected": audit.run_audit_lines_rejected,
    "api_payload_landing": audit.run_api_payload_landing,
    "trade_net_quantity": trades.run_trade_net_quantity,
    "trade_lines_rejected": trades.run_trade_lines_rejected,
    "player_totals": players.run_player_totals,
    "player_lines_rejected": players.run_player_lines_rejected,
    "census_clean_load": census.load_census_or_fail,
    "census_key_violations": census.run_census_key_violations,
    "table_growth": growth.run_table_growth,
    "customer_daily_load": customers.run_customer_daily_load,
    "customer_master_load": customers.run_customer_master_load,
    "billing_daily_spend": billing.run_billing_daily_spend,
    "downloads_by_country_month": downloads.run_downloads_by_country_month,
    "object_inventory": objects.run_object_inventory,
    "object_storage_by_class": objects.run_object_storage_by_class,
    "version_list": objects.run_version_list,
    "version_restore": objects.run_version_restore,
    "version_purge": objects.run_version_purge,
    "lifecycle_plan": objects.run_lifecycle_plan,
    "recent_answers": answers.run_recent_answers,
    "answers_by_question_owner": answers.run_answers_by_question_owner,
    "answers_owner_summary": answers.run_answers_owner_summary,
    "answers_partition_by_id_range": answers.run_answers_partition_by_id_range,
    "user_flat_map": extensions.run_user_flat_map,
    "user_row_map": extensions.run_user_row_map,
    "user_group_reduce": extensions.run_user_group_reduce,
    "stream_messages_rejected": streams.run_stream_messages_rejected,
    "policy_access_state": access.run_policy_access_state,
    "policy_changes_by_role": access.run_policy_changes_by_role,
    "stream_policy_changes": streams.run_stream_policy_changes,
    "stream_triggered_export": streams.run_stream_triggered_export,
    "stream_file_ledger": streams.run_stream_file_ledger,
    "stream_file_load": streams.run_stream_file_load,
    "stream_window_counts": streams.run_stream_window_counts,
    "stream_window_report": streams.run_stream_window_report,
    "policy_message_archive": archive.run_policy_message_archive,
    "unused_access_report": access.run_unused_access_report,
    "sales_detail": sales.run_sales_detail,
    "sales_by_customer": sales.run_sales_by_customer,
    "sales_by_item": sales.run_sales_by_item,
    "emissions_rollup": reports.run_emissions_rollup,
    "yearly_country_totals": reports.run_yearly_country_totals,
    "policy_snapshot": reports.run_policy_snapshot,
    "sheet_append": customers.run_sheet_append,
    "stats_snapshot": growth.run_stats_snapshot,
    "table_growth_alert": growth.run_table_growth_alert,
    "trade_feed_publish": trades.run_trade_feed_publish,
    "billing_chargeback": billing.run_billing_chargeback,
    "storage_daily_usage": objects.run_storage_daily_usage,
    "outdated_release_downloads": downloads.run_outdated_release_downloads,
}


def describe(name: str) -> str:
    """First docstring line of the job: the runner's own, else the job function it runs."""
    run = JOBS[name]
    doc = run.__doc__
    if not doc:
        job = getattr(sys.modules[run.__module__], name, None)
        doc = job.__doc__ if callable(job) else None
    return doc.strip().splitlines()[0] if doc else ""


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m lakeshore", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--root", required=True, help="folder holding the input tables")
    run.add_argument("--out", required=True, help="where to write the result")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    run.add_argument("--database", help="existing database whose tables earlier runs left and this run builds on")
    run.add_argument("--checkpoint", help="folder with a stream's progress; the same one resumes it")
    run.add_argument("--state-partitions", type=int, help="partitions in which a stream keeps its state, fixed by its first run")
    args = parser.parse_args(argv)
    if args.command == "list":
        width = max(len(n) for n in JOBS)
        print("\n".join(f"{n:<{width}}  {describe(n)}" for n in sorted(JOBS)))
        return 0
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"lakeshore {args.job}").getOrCreate()
    lasting = {name: value for name in ("database", "checkpoint", "state_partitions") if (value := getattr(args, name))}
    if unknown := lasting.keys() - inspect.signature(JOBS[args.job]).parameters:
        parser.error(f"{args.job} takes no {' or '.join(sorted(unknown)).replace('_', '-')}")
    result = JOBS[args.job](spark, args.root, **lasting)
    writer = result.write.mode("errorifexists").format(args.format)
    if args.format == "csv":
        writer = writer.option("header", True)
    writer.save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
