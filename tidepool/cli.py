"""Command-line runner: ``python -m tidepool JOB TABLES_DIR OUT [--format parquet]``.

Runs one job over the Parquet tables in ``TABLES_DIR`` and writes its result
to ``OUT``. ``python -m tidepool --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import sys

from tidepool.plans import cabs, fraud, graphs, market, numbers, posts, sales, staff
from tidepool.session import build_session
from tidepool.sinks.formats import format_sink, write_format
from tidepool.streaming import jobs as streams

#: Every job the runner knows, by name; each takes ``(spark, tables_dir)``.
JOBS = {
    **{name: getattr(sales, name) for name in (
        "project", "category_profit", "category_profit_sql", "sort_by_total", "running_sum",
        "running_min", "running_max", "running_min_by", "running_max_by", "running_avg",
        "count_trigger_totals", "purging_count_window", "count_evictor",
        "tumbling_arrival_totals", "sliding_arrival_totals", "session_arrival_totals")},
    **{name: getattr(numbers, name) for name in (
        "watermark_ascending", "tumbling_event_sum", "allowed_lateness", "late_rows",
        "sliding_event_sum", "session_event_sum", "watermark_bounded", "delta_evictor",
        "time_evictor", "count_batch_sum", "count_batch_list", "count_batch_reduce",
        "state_snapshot", "route_split", "iterate_until", "ingestion_time")},
    **{name: getattr(fraud, name) for name in (
        "watchlist_alerts", "lost_card_alerts", "velocity_alerts", "city_change_alerts",
        "fraud_alerts", "fraud_case_report", "evolving_watchlist_alerts")},
    **{name: getattr(staff, name) for name in (
        "filter_rows", "prefix_count", "running_prefix_count", "exclusion_join",
        "running_headcount", "headcount", "evolving_lookup", "join_inner", "join_left",
        "join_right", "join_full", "join_hinted", "text_sink", "delimited_sink")},
    **{name: getattr(cabs, name) for name in (
        "ongoing_trips", "avg_passengers_by_pickup", "avg_passengers_by_driver",
        "popular_destination", "cab_trip_report")},
    **{name: getattr(market, name) for name in (
        "typed_ingest", "price_bars", "large_move_alerts", "market_bar_corrections",
        "market_report_lines")},
    **{name: getattr(posts, name) for name in (
        "post_ingest", "english_posts", "keyword_filter", "classify_source",
        "posts_by_source_hour", "post_trends", "tokenize", "running_token_count")},
    **{name: getattr(graphs, name) for name in ("graph_from_edges", "shortest_paths",
                                                "friends_of_friends")},
    "format_sink": format_sink,
    **{f"stream_{name}": getattr(streams, name) for name in (
        "sales_running_stats", "headcount_monitor", "post_trend_monitor", "card_fraud_monitor",
        "market_monitor", "allowed_lateness", "allowed_lateness_updates", "evolving_lookup",
        "evolving_lookup_stream", "running_token_count",
        "resumable_batch_sum", "state_snapshot", "stream_file_sink", "buffered_sink",
        "topic_ingest")},
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tidepool", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder of <table>.parquet inputs")
    parser.add_argument("out", nargs="?", help="folder for the result")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(JOBS)))
        return 0
    if not (args.job and args.tables_dir and args.out):
        parser.error("JOB, TABLES_DIR and OUT are required")
    if args.job not in JOBS:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = build_session(args.master)
    write_format(JOBS[args.job](spark, args.tables_dir), args.out, args.format)
    return 0


if __name__ == "__main__":
    sys.exit(main())
