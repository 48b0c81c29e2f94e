"""The command line: publish a brief, ask questions, or run any job."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from kpiloom import plans
from kpiloom.functions.literals import create_literal_df
from kpiloom.model import ModelError, load_model
from kpiloom.operators.narration import narrate_answers, narrate_reports
from kpiloom.operators.validation import NotReleasedError
from kpiloom.plans.briefs import run_brief, build_verified_findings
from kpiloom.plans.questions import ranked_members
from kpiloom.session import build_session
from kpiloom.storage.tables import SnapshotTable
from kpiloom.streaming import backfills


def discover_jobs() -> dict[str, Callable]:
    """Return the public functions that require only ``spark`` and ``data_dir``, keyed by name."""
    plan_modules = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    modules = [
        *(importlib.import_module(module.name) for module in plan_modules),
        backfills,
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and _get_required_arguments(function) == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 for an invalid model or a failed validation."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("kpiloom").setLevel(logging.INFO)
    try:
        arguments.handle(arguments)
    except (ModelError, NotReleasedError) as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    data_parser = argparse.ArgumentParser(add_help=False)
    data_parser.add_argument("--data", required=True, help="folder of input tables")
    model_parser = argparse.ArgumentParser(add_help=False, parents=[data_parser])
    model_parser.add_argument(
        "--model", required=True, help="telecom, retail or the path of a model file"
    )
    model_parser.add_argument(
        "--approved", type=_read_json, help="JSON file of KPI names and figures"
    )

    parser = argparse.ArgumentParser(prog="kpiloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    brief_parser = subparsers.add_parser(
        "brief", parents=[model_parser], help="publish and print a model's brief"
    )
    brief_parser.add_argument(
        "--metrics", nargs="+", default=(), help="report on these KPIs only"
    )
    brief_parser.add_argument(
        "--output", help="folder for the scorecard and the fact sheet"
    )
    brief_parser.set_defaults(handle=_brief)
    ask_parser = subparsers.add_parser(
        "ask", parents=[model_parser], help="answer questions from verified facts"
    )
    ask_parser.add_argument("questions", nargs="+")
    ask_parser.set_defaults(handle=_ask)
    run_parser = subparsers.add_parser("run", parents=[data_parser], help="run one job")
    run_parser.add_argument("job", choices=discover_jobs(), metavar="job")
    run_parser.add_argument(
        "--output", help="new folder for the result; without it, rows are shown"
    )
    run_parser.add_argument(
        "--output-dir", help="folder where the job publishes, and resumes from"
    )
    run_parser.set_defaults(handle=_run, refuse=run_parser.error)
    files_parser = subparsers.add_parser(
        "files", help="list the current files of a published table"
    )
    files_parser.add_argument(
        "table", help="folder of a published table or set of documents"
    )
    files_parser.add_argument(
        "--superseded", action="store_true", help="list what may be expired instead"
    )
    files_parser.set_defaults(handle=_files)
    subparsers.add_parser("list", help="list the jobs").set_defaults(handle=_list)
    return parser


def _brief(arguments: argparse.Namespace) -> None:
    model = load_model(arguments.model)
    findings = run_brief(
        _get_session(),
        arguments.data,
        model,
        arguments.approved,
        arguments.output,
        arguments.metrics,
    )
    print(narrate_reports(findings, model).first().report)


def _ask(arguments: argparse.Namespace) -> None:
    model = load_model(arguments.model)
    spark = _get_session()
    findings = build_verified_findings(spark, arguments.data, model, arguments.approved)
    rows = [
        {"question_id": question_id, "domain": model.domain, "question": text}
        for question_id, text in enumerate(arguments.questions)
    ]
    questions = create_literal_df(
        spark, rows, "struct<question_id int, domain string, question string>"
    )
    members = ranked_members(spark, arguments.data, model)
    for row in sorted(narrate_answers(questions, findings, members, model).collect()):
        print(f"> {arguments.questions[row.question_id]}\n\n{row.answer}\n")


def _run(arguments: argparse.Namespace) -> None:
    job = discover_jobs()[arguments.job]
    options = {"output_dir": arguments.output_dir} if arguments.output_dir else {}
    if options.keys() - inspect.signature(job).parameters.keys():
        arguments.refuse(
            f"{arguments.job} stores nothing of its own; use --output for its result"
        )
    result = job(_get_session(), arguments.data, **options)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=False)


def _files(arguments: argparse.Namespace) -> None:
    table = SnapshotTable(_get_session(), arguments.table)
    for path in (
        table.superseded()
        if arguments.superseded
        else sorted(table.read().inputFiles())
    ):
        print(path)


def _list(_: argparse.Namespace) -> None:
    for name, job in sorted(discover_jobs().items()):
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session("kpiloom")


def _read_json(path: str) -> dict:
    return json.loads(Path(path).read_text("utf-8"))


def _get_required_arguments(function: Callable) -> list[str]:
    parameters = inspect.signature(function).parameters.values()
    return [param.name for param in parameters if param.default is param.empty]
