"""Command line for the scheduled and continuous jobs.

Run with ``spark-submit roadpulse/cli.py <job> [options]`` or
``python -m roadpulse <job> [options]``:

- ``ingest``: continuously land the reading topic into the raw layer.
- ``refresh-daily``: rebuild the three daily serving tables from all readings.
- ``hourly-kpis``: publish zone-hour KPIs and the all-history summary.
- ``processed-summary``: publish all-time zone, road and overall means.
- ``refresh-days``: recompute chosen days of date-partitioned daily tables.
- ``refresh-recent``: recompute the days that received readings landed since
  a given time, e.g. the start of the previous run.
- ``refresh-sql``: bring the SQL serving tables up to date with recent landings.
- ``compact``: rewrite the raw layer into a new root with few files per folder.
- ``compact-days``: gather the small files of chosen days in place.
- ``clean-readings``: build the trusted table of readings.
- ``recover-rejected``: land quarantined messages whose zone the road list knows.
- ``archive-kpis``: move superseded rows of the SQL KPI history into files.
- ``live-means``: keep zone-hour, daily or all-history means current from the
  topic, written to a changelog folder.
- ``snapshot-means``: snapshot a changelog so reading it stays cheap.
- ``publish-kpis``: bring a SQL serving table of zone-hour means up to date with a
  changelog, changing only rows whose means changed.
- ``publish-means``: replace a serving table or Parquet dataset with the current
  means of a changelog.
- ``report``: run one report over the raw layer (optionally only some days)
  and write it as Parquet.

Paths may be any Hadoop file system URI.  SQL tables go to a JDBC database when
``--jdbc-url`` is given, else to the Spark catalog.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import sys

from pyspark.sql import SparkSession

from roadpulse.operators import congestion, means, quality, roads, speeds, trends
from roadpulse.plans import history, jobs
from roadpulse.session import RECOMMENDED_CONF
from roadpulse.sources import compaction, files, raw_layer, sql_tables, topic
from roadpulse.schema import MESSAGE_SCHEMA, ROAD_SCHEMA
from roadpulse.streaming import ingest, live_means, recovery

# Continuously updated means: how to sum messages, the key of the result, and
# how to finish the means.
LIVE_SUMS = {
    "hourly": (live_means.hourly_kpi_sums, ["zone", "event_hour"], live_means.hourly_kpis),
    "daily-zone": (live_means.daily_zone_sums, ["event_date", "zone"], live_means.daily_zone_means),
    "daily-road": (live_means.daily_road_sums, ["event_date", "road_id"], live_means.daily_road_speed),
    "overall": (live_means.overall_occupancy_sums, [], live_means.overall_occupancy),
}


# Reports over the readings of the raw layer, by command-line name.
READING_REPORTS = {
    "daily-zone-volume": means.daily_zone_volume,
    "daily-road-speed": means.daily_road_speed,
    "daily-zone-congestion": means.daily_zone_congestion,
    "daily-zone-kpis": means.daily_zone_kpis,
    "daily-road-kpis": means.daily_road_kpis,
    "zone-volume": means.zone_volume,
    "road-speed": means.road_speed,
    "overall-congestion": means.overall_congestion,
    "rush-hour-zone-means": means.rush_hour_zone_means,
    "zone-hour-of-day-profile": means.zone_hour_of_day_profile,
    "distinct-sensors-per-zone-day": quality.distinct_sensors_per_zone_day,
    "approx-distinct-sensors-per-zone-day": quality.approx_distinct_sensors_per_zone_day,
    "approx-speed-quantiles-per-road-day": quality.approx_speed_quantiles_per_road_day,
    "raw-partition-sizes": quality.raw_partition_sizes,
    "sensor-daily-counts": quality.sensor_daily_counts,
    "sensor-last-seen": quality.sensor_last_seen,
    "occupancy-rule-violations": quality.occupancy_rule_violations,
    "exact-duplicate-readings": quality.exact_duplicate_readings,
    "road-speed-day-over-day": trends.road_speed_day_over_day,
    "slow-zone-hours": trends.slow_zone_hours,
    "sensor-silent-days": trends.sensor_silent_days,
    "peak-congestion-hour": trends.peak_congestion_hour,
    "slowest-roads-per-day": trends.slowest_roads_per_day,
    "congestion-spells": congestion.congestion_spells,
    "daily-speed-summaries": speeds.daily_speed_summaries,
    "lasting-speed-changes": speeds.lasting_speed_changes,
    "sensors-and-peers": speeds.sensors_and_peers,
}

# Reports that also read the road list.
ROAD_REPORTS = {
    "road-attribute-mismatches": roads.road_attribute_mismatches,
    "readings-unknown-roads": roads.readings_unknown_roads,
    "road-type-daily-speed": roads.road_type_daily_speed,
}


def _session(app: str) -> SparkSession:
    builder = SparkSession.builder.appName(f"roadpulse-{app}")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _jdbc(args) -> tuple[str | None, dict[str, str]]:
    props = json.loads(args.jdbc_properties) if args.jdbc_properties else {}
    return args.jdbc_url, props


def _add_sql_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--jdbc-url")
    parser.add_argument("--jdbc-properties", help="JSON object: user, password, driver")


def _daily_sql_tables(args):
    """The daily serving tables an incremental refresh should replace, if any."""
    if not (args.serve or args.jdbc_url):
        return None
    url, props = _jdbc(args)
    return jobs.DailyTargets.sql_tables(args.serve, url, props).sql


def _run_time(text: str | None) -> dt.datetime | None:
    return dt.datetime.fromisoformat(text) if text else None


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="roadpulse", description=__doc__.split("\n\n")[0])
    jobs_parser = parser.add_subparsers(dest="job", required=True)

    p = jobs_parser.add_parser("ingest", help="land the reading topic continuously")
    p.add_argument("--servers", required=True, help="Kafka bootstrap servers")
    p.add_argument("--topic", default="traffic-events")
    p.add_argument("--raw", required=True, help="root of the raw layer")
    p.add_argument("--quarantine", required=True, help="where rejected messages go")
    p.add_argument("--checkpoints", required=True, help="streaming checkpoint folder")
    p.add_argument("--trigger", default="1 minute", help="micro-batch interval")
    p.add_argument("--max-offsets", type=int, help="most records per micro-batch")
    p.add_argument("--min-partitions", type=int, help="least tasks per micro-batch")

    for name in ("refresh-daily", "hourly-kpis", "processed-summary"):
        p = jobs_parser.add_parser(name)
        p.add_argument("--raw", required=True, help="root of the raw layer")
        _add_sql_options(p)
        p.add_argument("--out", help="output folder for Parquet and JSON results")
        p.add_argument("--at", help="run time, ISO-8601; default now")

    for name in ("refresh-days", "refresh-recent"):
        p = jobs_parser.add_parser(name)
        p.add_argument("--raw", required=True)
        p.add_argument("--out", required=True, help="root of the date-partitioned daily tables")
        p.add_argument("--serve", help="database whose daily serving tables are replaced as well")
        _add_sql_options(p)
        if name == "refresh-days":
            p.add_argument("dates", nargs="+", help="event dates, YYYY-MM-DD")
        else:
            p.add_argument("--since", required=True, help="landing time, ISO-8601 with offset")

    p = jobs_parser.add_parser("live-means", help="keep means current from the topic")
    p.add_argument("which", choices=sorted(LIVE_SUMS))
    p.add_argument("--servers", required=True, help="Kafka bootstrap servers")
    p.add_argument("--topic", default="traffic-events")
    p.add_argument("--changelog", required=True, help="folder of per-batch changed rows")
    p.add_argument("--checkpoint", required=True, help="streaming checkpoint folder")
    p.add_argument("--trigger", default="1 minute", help="micro-batch interval")
    p.add_argument("--lateness", help="watermark delay for hourly means, e.g. '2 hours'")

    p = jobs_parser.add_parser("snapshot-means", help="snapshot a changelog of live means")
    p.add_argument("which", choices=sorted(LIVE_SUMS))
    p.add_argument("--changelog", required=True)
    p.add_argument("--snapshots", required=True)

    p = jobs_parser.add_parser("publish-means", help="serve the current live means")
    p.add_argument("which", choices=sorted(LIVE_SUMS))
    p.add_argument("--changelog", required=True)
    p.add_argument("--snapshots")
    target = p.add_mutually_exclusive_group(required=True)
    target.add_argument("--out", help="Parquet folder to replace")
    target.add_argument("--table", help="SQL table to replace")
    _add_sql_options(p)

    p = jobs_parser.add_parser("publish-kpis", help="serve zone-hour means, changed rows only")
    p.add_argument("--changelog", required=True)
    p.add_argument("--snapshots")
    p.add_argument("--table", required=True, help="SQL table to keep current")
    p.add_argument("--progress", required=True, help="folder that notes what is published")
    p.add_argument("--at", help="run time, ISO-8601; default now")
    _add_sql_options(p)

    p = jobs_parser.add_parser("refresh-sql", help="refresh the daily SQL tables by day")
    p.add_argument("--raw", required=True)
    p.add_argument("--since", required=True, help="landing time, ISO-8601 with offset")
    p.add_argument("--database", help="database of the serving tables")
    _add_sql_options(p)

    p = jobs_parser.add_parser("compact-days", help="gather the files of some days in place")
    p.add_argument("--raw", required=True)
    p.add_argument("--staging", required=True, help="folder for the copies that make it safe")
    p.add_argument("--max-lines-per-file", type=int, default=1_000_000)
    p.add_argument("dates", nargs="*", help="event dates, YYYY-MM-DD")

    p = jobs_parser.add_parser("clean-readings", help="build the trusted table of readings")
    p.add_argument("--raw", required=True)
    p.add_argument("--roads", required=True, help="the road list as Parquet")
    p.add_argument("--out", required=True, help="folder for clean and set_aside")

    p = jobs_parser.add_parser("recover-rejected", help="land messages whose zone is listed")
    p.add_argument("--quarantine", required=True)
    p.add_argument("--recovered", required=True, help="folder that notes recovered messages")
    p.add_argument("--roads", required=True, help="the road list as Parquet")
    p.add_argument("--raw", required=True)

    p = jobs_parser.add_parser("archive-kpis", help="move superseded KPI rows into files")
    p.add_argument("--table", default="traffic_kpis")
    p.add_argument("--archive", required=True)
    _add_sql_options(p)

    p = jobs_parser.add_parser("compact")
    p.add_argument("--raw", required=True)
    p.add_argument("--target", required=True)
    p.add_argument("--max-lines-per-file", type=int)
    p.add_argument("--dates", nargs="*", help="only these event-date folders, YYYY-MM-DD")

    p = jobs_parser.add_parser("report", help="run one report over the raw layer")
    p.add_argument("name", choices=sorted([*READING_REPORTS, *ROAD_REPORTS, "validate-road-list"]))
    p.add_argument("--raw", help="root of the raw layer")
    p.add_argument("--roads", help="the road list as Parquet (road_id, road_type, zone, road_name)")
    p.add_argument("--out", required=True, help="Parquet folder the report replaces")
    p.add_argument("--dates", nargs="*", help="only these event-date folders, YYYY-MM-DD")

    args = parser.parse_args(argv)
    spark = _session(args.job)

    if args.job == "ingest":
        messages = topic.read_topic(
            spark,
            args.servers,
            args.topic,
            max_offsets_per_trigger=args.max_offsets,
            min_partitions=args.min_partitions,
        )
        running = ingest.ingest_stream(
            messages, args.raw, args.quarantine, args.checkpoints, processing_time=args.trigger
        )
        running.awaitTermination()
        return 0

    if args.job in ("live-means", "snapshot-means", "publish-means"):
        sums_of, keys, finish = LIVE_SUMS[args.which]
        if args.job == "live-means":
            messages = topic.read_topic(spark, args.servers, args.topic)
            if args.lateness and args.which == "hourly":
                sums = live_means.watermarked_hourly_kpi_sums(messages, args.lateness)
            else:
                sums = sums_of(messages)
            live_means.start_changelog(
                sums, args.changelog, args.checkpoint, processing_time=args.trigger
            ).awaitTermination()
        else:
            empty = spark.createDataFrame([], MESSAGE_SCHEMA)
            schema = sums_of(empty).schema
            if args.job == "publish-means":
                current = finish(
                    live_means.read_changelog(spark, args.changelog, schema, keys, args.snapshots)
                )
                if args.out:
                    files.write_parquet(current, args.out)
                else:
                    sql_tables.replace_table(current, sql_tables.SqlTable(args.table, *_jdbc(args)))
                return 0
            upto = live_means.snapshot_changelog(
                spark, args.changelog, args.snapshots, schema, keys
            )
            print(f"snapshot covers batches up to {upto}")
        return 0

    if args.job == "refresh-days":
        present = jobs.refresh_days(spark, args.raw, args.dates, args.out, _daily_sql_tables(args))
        print(f"refreshed {len(present)} of {len(set(args.dates))} days")
        return 0

    if args.job == "refresh-recent":
        present = jobs.refresh_landed_since(
            spark, args.raw, _run_time(args.since), args.out, _daily_sql_tables(args)
        )
        print(f"refreshed {len(present)} days: {' '.join(present)}")
        return 0

    if args.job == "publish-kpis":
        table = live_means.serving_table(args.table, *_jdbc(args))
        changed = live_means.publish_hourly_kpis(
            spark, args.changelog, table, args.progress, _run_time(args.at), args.snapshots
        )
        print(f"{changed} zone-hours changed")
        return 0

    if args.job == "refresh-sql":
        tables = jobs.DailyTargets.sql_tables(args.database, *_jdbc(args), by_day=True).sql
        days = jobs.refresh_sql_since(spark, args.raw, _run_time(args.since), tables)
        print(f"refreshed {len(days)} days: {' '.join(days)}")
        return 0

    if args.job == "compact-days":
        days = compaction.compact_days(
            spark, args.raw, args.dates, args.max_lines_per_file, args.staging
        )
        print(f"compacted {len(days)} days: {' '.join(days)}")
        return 0

    if args.job in ("clean-readings", "recover-rejected"):
        road_list = spark.read.schema(ROAD_SCHEMA).parquet(args.roads)
        if args.job == "clean-readings":
            jobs.build_trusted_readings(
                spark, raw_layer.scan_raw_typed(spark, args.raw), road_list, args.out
            )
        else:
            landed = recovery.recover_rejected(
                spark, args.quarantine, args.recovered, road_list, args.raw
            )
            print(f"recovered {landed} messages")
        return 0

    if args.job == "archive-kpis":
        moved = history.archive_superseded(
            spark, sql_tables.SqlTable(args.table, *_jdbc(args)), args.archive
        )
        print(f"archived {moved} rows")
        return 0

    if args.job == "compact":
        raw_layer.compact_raw(spark, args.raw, args.target, args.max_lines_per_file, args.dates)
        return 0

    if args.job == "report":
        _report(spark, parser, args).write.mode("overwrite").parquet(args.out)
        return 0

    readings = raw_layer.scan_raw_typed(spark, args.raw)
    url, props = _jdbc(args)
    if args.job == "refresh-daily":
        targets = (
            jobs.DailyTargets.sql_tables(url=url, properties=props)
            if url or not args.out
            else jobs.DailyTargets(parquet_root=args.out)
        )
        done = jobs.refresh_daily(spark, readings, targets)
    elif args.job == "hourly-kpis":
        if not args.out:
            parser.error("hourly-kpis needs --out")
        table = sql_tables.SqlTable("traffic_kpis", url, props)
        targets = jobs.HourlyTargets(f"{args.out}/by_zone", f"{args.out}/overall", table)
        done = jobs.run_hourly_kpis(spark, readings, targets, _run_time(args.at))
    else:
        if not args.out:
            parser.error("processed-summary needs --out")
        jobs.run_processed_summary(spark, readings, args.out)
        done = True
    if not done:
        print("no readings; outputs left as they were")
    return 0


def _report(spark: SparkSession, parser: argparse.ArgumentParser, args):
    road_list = None
    if args.name in ROAD_REPORTS or args.name == "validate-road-list":
        if not args.roads:
            parser.error(f"report {args.name} needs --roads")
        road_list = spark.read.schema(ROAD_SCHEMA).parquet(args.roads)
    if args.name == "validate-road-list":
        return roads.validate_road_list(road_list)
    if not args.raw:
        parser.error(f"report {args.name} needs --raw")
    readings = raw_layer.scan_landed(spark, args.raw, args.dates)
    if args.name in ROAD_REPORTS:
        return ROAD_REPORTS[args.name](readings, road_list)
    return READING_REPORTS[args.name](readings)


if __name__ == "__main__":
    sys.exit(main())
