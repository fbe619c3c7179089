"""Audit building models and keep their scorecards."""

from __future__ import annotations

import inspect
import json
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, time, timedelta
from pathlib import Path

from pyspark.sql import SparkSession

from plumbline.audits import scorecard
from plumbline.plans import (
    catalog_change,
    current,
    extract,
    history,
    project,
    reporting,
)
from plumbline.plans.audit import Audit
from plumbline.plans.standards import read_catalog
from plumbline.queries import all_queries
from plumbline.rules import Rules
from plumbline.runtime.session import build_session
from plumbline.schemas import SchemaError
from plumbline.sinks.bucketed import DEFAULT_BUCKETS, BucketedTable
from plumbline.sinks.database import append_once
from plumbline.sources import workbooks
from plumbline.sources.inputs import Inputs
from plumbline.sources.tables import Database, DatabaseSource, FolderSource
from plumbline.streaming.feeds import FEEDS

log = logging.getLogger("plumbline")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.run(build_session(args.master), args)
    except SchemaError as error:
        print(error, file=sys.stderr)
        return 2
    return 0


def _weekly(spark: SparkSession, args: Namespace) -> None:
    """Audit all files, add the run to the history, and log what became of each project."""
    history.run_weekly(
        _inputs(spark, args), args.run_time, args.history, again=args.again
    )
    _finalize_run(spark, args)


def _retry(spark: SparkSession, args: Namespace) -> None:
    """Audit again only the projects that failed in a stored run."""
    inputs = _inputs(spark, args)
    inputs = history.inputs_as_of(inputs, args.run_time) if args.as_then else inputs
    history.retry_failed(inputs, args.run_time, args.history)
    _finalize_run(spark, args)


def _finalize_run(spark: SparkSession, args: Namespace) -> None:
    stored = history.History(spark, args.history)
    outcomes = stored.outcomes(args.run_time).groupBy("outcome").count()
    log.info("Projects in run %s: %s", args.run_time, dict(outcomes.collect()))
    if args.deliver:
        scores = stored.scores(args.run_time)
        added = append_once(
            scores,
            _database_from_settings(args.deliver),
            args.deliver["table"],
            scorecard.KEY,
        )
        log.info("Appended %d rows to %s", added, args.deliver["table"])


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the history for every past week, or for the given snapshots."""
    history.backfill(_inputs(spark, args), args.history, args.snapshot)


def _current(spark: SparkSession, args: Namespace) -> None:
    """Fill the current-scorecard table, or rescore the projects changed --since a time."""
    inputs = _inputs(spark, args)
    table = current.scorecard_table(spark, args.output)
    if args.since:
        current.rescore_changed(inputs, args.since, args.run_time, table)
    else:
        current.score_all(inputs, args.run_time, table)


def _findings(spark: SparkSession, args: Namespace) -> None:
    """Replace the table of everything that needs fixing."""
    audit = Audit.of_all_files(_inputs(spark, args).open(), _current_week_start())
    current.export_findings(
        audit, current.findings_table(spark, args.output, args.buckets)
    )


def _worklists(spark: SparkSession, args: Namespace) -> None:
    """Replace the table of findings routed to the people who answer for them."""
    audit = Audit.of_all_files(_inputs(spark, args).open(), _current_week_start())
    current.export_worklists(
        audit, current.worklist_table(spark, args.output, args.buckets)
    )


def _project(spark: SparkSession, args: Namespace) -> None:
    """Audit one project by name, and store its scores, findings and data faults."""
    summary = project.audit_project(
        _inputs(spark, args), args.name, args.run_time, args.output
    )
    summary.show(truncate=False)


def _impact(spark: SparkSession, args: Namespace) -> None:
    """Show the scores that a change of family catalogue would move, and store what it touches."""
    inputs = _inputs(spark, args)
    paths = (args.before, args.after)
    before, after = (
        read_catalog(spark, path) if path else inputs.family_catalog for path in paths
    )
    audit = Audit.of_all_files(inputs, _current_week_start(), checks=["families"])
    table = BucketedTable(spark, args.output, "project_id", args.buckets)
    moved = catalog_change.assess_catalog_change(audit, before, after, table).filter(
        "changed_keys > 0"
    )
    moved.orderBy(moved.score_after - moved.score_before).show(truncate=False)


def _report(spark: SparkSession, args: Namespace) -> None:
    """Refresh the reports from the history. Of the inputs, only names and regions are read."""
    inputs = _inputs(spark, args)
    stored = history.History(spark, args.history)
    assignments = workbooks.project_assignments(inputs.workbook_rows)
    reporting.refresh_reports(
        stored, inputs.projects, assignments, args.output, inputs.rules
    )


def _extract(spark: SparkSession, args: Namespace) -> None:
    """Copy the active projects' tables into a staging area."""
    inputs = _inputs(spark, args)
    extract.reconcile(inputs, extract.extract(inputs, args.output)).show(truncate=False)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job until it has caught up with --source, or --every so often for good."""
    job = FEEDS[args.name].job(_inputs(spark, args), args.output)
    if args.every:
        job.follow(args.every).awaitTermination()
    else:
        job.catch_up()


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run one of the named queries on a folder of Parquet tables, with the default rules."""
    result = all_queries()[args.name](spark, args.source)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _inputs(spark: SparkSession, args: Namespace) -> Inputs:
    if args.source:
        source = FolderSource(spark, args.source, args.format)
    elif args.staging:
        source = extract.StagingArea(spark, args.staging)
    else:
        layout = {k: v for k, v in args.database.items() if k not in ("url", "options")}
        source = DatabaseSource(spark, _database_from_settings(args.database), **layout)
    inputs = Inputs(source, Rules.from_mapping(args.rules))
    return inputs.with_standards(
        args.registry_file, args.system_workbooks, args.skip_damaged
    )


def _database_from_settings(settings: dict) -> Database:
    return Database(settings["url"], settings.get("options", {}))


def _json_file(path: str) -> dict:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _current_week_start() -> datetime:
    today = date.today()
    return datetime.combine(today - timedelta(days=today.weekday()), time())


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="plumbline", description=__doc__)
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    commands = parser.add_subparsers(required=True, metavar="command")
    moment = {"type": datetime.fromisoformat, "metavar": "TIME"}

    def command(run: Callable[[SparkSession, Namespace], None]) -> ArgumentParser:
        summary = inspect.getdoc(run)
        options = commands.add_parser(
            run.__name__.strip("_"), help=summary, description=summary
        )
        options.set_defaults(run=run)
        return options

    weekly, backfill, scores, findings, staging, stream, query = map(
        command, (_weekly, _backfill, _current, _findings, _extract, _stream, _query)
    )
    retry, worklists, one_project, impact, report = map(
        command, (_retry, _worklists, _project, _impact, _report)
    )
    storing = (
        scores,
        findings,
        worklists,
        one_project,
        impact,
        report,
        staging,
        stream,
    )
    for options in (weekly, retry, backfill, *storing):
        _add_input_options(options, folder_only=options is stream)
    for options in (weekly, retry, backfill, report):
        options.add_argument(
            "--history", required=True, help="location of the history tables"
        )
    for options in storing:
        options.add_argument(
            "--output", required=True, help="location of the stored result"
        )
    for options in (weekly, retry, scores, one_project):
        options.add_argument(
            "--run-time",
            **moment,
            default=_current_week_start(),
            help="default: this Monday 00:00",
        )
    for options in (findings, worklists, impact):
        options.add_argument(
            "--buckets", type=int, default=DEFAULT_BUCKETS, help="of a new table"
        )
    weekly.add_argument(
        "--again", action="store_true", help="replace the run even if it is stored"
    )
    for options in (weekly, retry):
        options.add_argument(
            "--deliver", type=_json_file, help="JSON: url, options, result table"
        )
    retry.add_argument(
        "--as-then", action="store_true", help="ignore files loaded since the run"
    )
    for side in ("--before", "--after"):
        impact.add_argument(
            side, help="Parquet table or workbooks; default: the source's table"
        )
    backfill.add_argument(
        "--snapshot", **moment, action="append", help="may be repeated"
    )
    scores.add_argument("--since", **moment, help="time of the previous run")
    one_project.add_argument("name", help="the project's exact name")
    stream.add_argument("name", choices=FEEDS)
    stream.add_argument("--every", metavar="INTERVAL", help="such as '5 minutes'")
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="%(choices)s"
    )
    query.add_argument("--source", required=True, help="folder of Parquet input tables")
    query.add_argument(
        "--output", help="new folder for the result; default: show some rows"
    )
    return parser


def _add_input_options(options: ArgumentParser, folder_only: bool) -> None:
    source = options.add_mutually_exclusive_group(required=True)
    source.add_argument("--source", help="folder of input tables")
    if not folder_only:
        source.add_argument("--staging", help="location that the extract command wrote")
        source.add_argument(
            "--database", type=_json_file, help="JSON: url, options and names"
        )
    options.add_argument(
        "--format", choices=("parquet", "orc", "csv"), default="parquet"
    )
    options.add_argument(
        "--registry-file", help="UTF-16LE parameter registry; default: its table"
    )
    options.add_argument(
        "--system-workbooks", help="system-family workbooks; default: their table"
    )
    options.add_argument(
        "--skip-damaged", action="store_true", help="omit unreadable workbooks"
    )
    options.add_argument(
        "--rules", type=_json_file, default={}, help="JSON: rules to override"
    )
