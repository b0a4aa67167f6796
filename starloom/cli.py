"""Command line: ``python -m starloom --help``."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from inspect import getdoc, signature

from pyspark.sql import DataFrame, SparkSession

from starloom.errors import Refusal
from starloom.jobs import JOBS
from starloom.model import LoadWindow, Table
from starloom.operators.integrity import row_counts
from starloom.plans.auditing.audit import AUDIT_REPORT, write_audit
from starloom.plans.auditing.findings import REVIEW, write_findings
from starloom.plans.auditing.integrity import company_countries, company_postings
from starloom.plans.incremental.merge import merge_feed
from starloom.plans.loading.end_to_end import STAGES, build_summary, run_build
from starloom.plans.maintenance.consolidation import consolidate_members
from starloom.plans.maintenance.migration import migrate_salaries
from starloom.plans.maintenance.window import roll_window
from starloom.plans.reporting.flat_view import publish_flat_star
from starloom.plans.reporting.lookups import (
    MEMBER_COLUMNS,
    find_member_postings,
    write_lookup_copies,
)
from starloom.plans.schema import LOAD_YEAR, STAR_TABLES
from starloom.session import build_session
from starloom.sources.parquet import SALARY_TYPE_SETTING, read_table
from starloom.sources.raw import FEED_SKILLS, POSTING_FEED
from starloom.sources.scratch import scratch_scope
from starloom.sources.warehouse import Draft, Warehouse, create_warehouse


def _get_docstring_summary(function: Callable) -> str:
    return getdoc(function).splitlines()[0]


def _build_load_window(options: Namespace) -> LoadWindow:
    return LoadWindow(
        options.first_day,
        options.last_day,
        options.whole_last_day,
        options.keep_undated,
    )


def _publish_change(
    spark: SparkSession, options: Namespace, change: Callable[[Draft], None]
) -> DataFrame:
    """Publish one change to the warehouse, and count the rows of its star."""
    warehouse = Warehouse(spark, options.warehouse)
    with warehouse.transaction() as draft:
        change(draft)
    release = warehouse.latest()
    return row_counts(
        release.read_all(table for table in STAR_TABLES if table in release)
    )


def _run(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run one job on a folder of raw tables."""
    job = JOBS[options.job]
    if not options.warehouse:
        return job(spark, options.source)
    if "warehouse_dir" not in signature(job).parameters:
        raise SystemExit(f"{options.job} stores nothing, so it takes no --warehouse")
    return job(spark, options.source, warehouse_dir=options.warehouse)


def _create(spark: SparkSession, options: Namespace) -> DataFrame:
    """Create the nine tables of the star, empty, unless they exist."""
    return row_counts(
        create_warehouse(spark, STAR_TABLES, options.warehouse)
        .latest()
        .read_all(STAR_TABLES)
    )


def _build(spark: SparkSession, options: Namespace) -> DataFrame | None:
    """Profile, load, repair, audit and publish a warehouse, or resume such a build."""
    warehouse = Warehouse(spark, options.warehouse)
    run_build(
        warehouse,
        options.source,
        _build_load_window(options),
        options.stop_after,
        options.restart,
    )
    return None if options.stop_after else build_summary(warehouse.latest())


def _merge(spark: SparkSession, options: Namespace) -> DataFrame:
    """Apply the posting feed to a built warehouse."""
    feed, skills = (
        read_table(spark, options.source, table)
        for table in (POSTING_FEED, FEED_SKILLS)
    )
    return _publish_change(
        spark, options, lambda draft: merge_feed(draft, feed, skills)
    )


def _roll(spark: SparkSession, options: Namespace) -> DataFrame:
    """Move the load window of a built warehouse forward, and archive the days that expire."""
    return _publish_change(
        spark,
        options,
        lambda draft: roll_window(draft, options.source, _build_load_window(options)),
    )


def _consolidate(spark: SparkSession, options: Namespace) -> DataFrame:
    """Fold the respelled companies and skills of a built warehouse into their masters."""
    return _publish_change(spark, options, consolidate_members)


def _migrate(spark: SparkSession, options: Namespace) -> DataFrame:
    """Store the salaries of a built warehouse under another decimal type."""
    return _publish_change(
        spark, options, lambda draft: migrate_salaries(draft, options.new_type)
    )


def _audit(spark: SparkSession, options: Namespace) -> DataFrame:
    """Audit a built warehouse as it stands."""
    warehouse = Warehouse(spark, options.warehouse)
    with warehouse.transaction() as draft:
        write_audit(draft)
    return warehouse.read(AUDIT_REPORT)


def _review(spark: SparkSession, options: Namespace) -> DataFrame:
    """List the dense companies and duplicates of a built warehouse in the tables findings_*."""
    warehouse = Warehouse(spark, options.warehouse)
    with warehouse.transaction() as draft:
        write_findings(draft)
    return warehouse.read(REVIEW)


def _sort(spark: SparkSession, options: Namespace) -> DataFrame:
    """Store fact and bridge a second time in order of their members, so that find reads little."""
    return _publish_change(spark, options, write_lookup_copies)


def _find(spark: SparkSession, options: Namespace) -> DataFrame:
    """List the postings with one skill, title, location, profile or channel."""
    return find_member_postings(
        Warehouse(spark, options.warehouse).latest(), options.kind, options.values
    )


def _flatten(spark: SparkSession, options: Namespace) -> DataFrame:
    """Store the star of a built warehouse, as it stands, as the one table flat_star."""
    return publish_flat_star(Warehouse(spark, options.warehouse))


def _drill(spark: SparkSession, options: Namespace) -> DataFrame:
    """List one company's postings in a built warehouse, or count them by country."""
    report = company_countries if options.by_country else company_postings
    return report(Warehouse(spark, options.warehouse).latest(), options.company_key)


def _sql(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a Spark SQL query over the tables of a warehouse."""
    release = Warehouse(spark, options.warehouse).latest()
    for name in release.tables:
        release.read_partitioned(Table(name)).createOrReplaceTempView(name)
    return spark.sql(options.query)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="starloom",
        description="Build, audit and maintain a job-postings warehouse.",
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the jobs.")

    def command(
        action: Callable, source: bool = False, needs_warehouse: bool = True
    ) -> ArgumentParser:
        options = commands.add_parser(
            action.__name__.lstrip("_"), help=_get_docstring_summary(action)
        )
        options.set_defaults(action=action, salary_type=None)
        if source:
            options.add_argument(
                "--source", required=True, help="folder of the raw Parquet tables"
            )
            options.add_argument(
                "--salary-type", help="type of their salaries (default: decimal(18,2))"
            )
        options.add_argument(
            "--warehouse", required=needs_warehouse, help="folder of the warehouse"
        )
        options.add_argument(
            "--output",
            help="write the result as Parquet to this new folder instead of showing it",
        )
        options.add_argument(
            "--rows",
            type=int,
            default=50,
            help="rows of the result to show (default: 50)",
        )
        return options

    def with_window(options: ArgumentParser, required: bool) -> ArgumentParser:
        options.add_argument(
            "--first-day",
            type=date.fromisoformat,
            default=LOAD_YEAR.first_day,
            required=required,
        )
        options.add_argument(
            "--last-day",
            type=date.fromisoformat,
            default=LOAD_YEAR.last_day,
            required=required,
        )
        options.add_argument(
            "--whole-last-day",
            action="store_true",
            help="load the last day past its first instant",
        )
        options.add_argument(
            "--keep-undated",
            action="store_true",
            help="load undated postings on the unknown day",
        )
        return options

    command(_run, source=True, needs_warehouse=False).add_argument(
        "job", choices=JOBS, metavar="JOB"
    )
    command(_create)
    build = with_window(command(_build, source=True), required=False)
    build.add_argument(
        "--stop-after", choices=STAGES, help="stop after this stage, without publishing"
    )
    build.add_argument(
        "--restart", action="store_true", help="do the stages of a stopped build again"
    )
    command(_merge, source=True)
    with_window(command(_roll, source=True), required=True)
    command(_consolidate)
    command(_migrate).add_argument("new_type", help="such as decimal(38,18)")
    command(_audit)
    command(_review)
    command(_sort)
    find = command(_find)
    find.add_argument("kind", choices=MEMBER_COLUMNS)
    members = "; ".join(
        f"{kind}: {' '.join(names)}" for kind, names in MEMBER_COLUMNS.items()
    )
    find.add_argument("values", nargs="+", help=members)
    command(_flatten)
    drill = command(_drill)
    drill.add_argument("company_key", type=int)
    drill.add_argument("--by-country", action="store_true")
    command(_sql).add_argument("query")
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(arguments)
    if options.command == "list":
        print(
            "\n".join(
                f"{name:32}{_get_docstring_summary(job)}" for name, job in JOBS.items()
            )
        )
        return 0

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)
    spark = build_session(
        settings=(
            {SALARY_TYPE_SETTING: options.salary_type} if options.salary_type else None
        )
    )
    with scratch_scope(spark):
        try:
            result = options.action(spark, options)
        except Refusal as refusal:
            raise SystemExit(f"starloom: {refusal}") from refusal
        if result is not None and options.output:
            result.write.parquet(options.output)
        elif result is not None:
            result.show(options.rows, truncate=60)
    return 0
