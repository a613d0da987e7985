"""CLI with one subcommand per job, exposing its parameters as options, plus table import, export and compaction."""

import argparse
import dataclasses
import inspect
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from types import NoneType, UnionType
from typing import get_args, get_origin

from pyspark.sql import SparkSession

from dwellflow.catalog import Job, discover_jobs
from dwellflow.session import open_session
from dwellflow.sources.exchange import export_rows, import_table
from dwellflow.sources.warehouse import Warehouse


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    given = vars(build_parser(discover_jobs()).parse_args(argv))
    given["run"](open_session(given["master"], dict(given["conf"])), given)


def build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Each field of a config dataclass becomes a separate option."""
    parser = argparse.ArgumentParser(
        prog="dwellflow", description="Property-market data jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, description: str, run: Callable[[SparkSession, dict], None]
    ) -> argparse.ArgumentParser:
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("data_dir", help="the folder of tables")
        subparser.add_argument(
            "--master", help="the Spark master; leave it out under spark-submit"
        )
        _add_key_value_option(subparser, "--conf", "a Spark setting")
        subparser.set_defaults(run=run)
        return subparser

    for name, job in jobs.items():
        _add_job_options(
            add_command(name, inspect.getdoc(job), partial(_run_job, job)), job
        )
    import_parser = add_command(
        "import_table", "Append an outside source to an input table.", _run_import
    )
    export_parser = add_command(
        "export_table", "Write a table to an outside sink.", _run_export
    )
    compact_parser = add_command(
        "compact_table", "Pack all parts of a table into one.", _run_compaction
    )
    for subparser in (import_parser, export_parser, compact_parser):
        subparser.add_argument("table", help="the name of the table")
    for subparser in (import_parser, export_parser):
        subparser.add_argument(
            "--format",
            required=True,
            help="a Spark data source, such as json, csv or jdbc",
        )
        _add_key_value_option(
            subparser,
            "--option",
            "an option of that data source, such as its path or url",
        )
    import_parser.add_argument(
        "--label", help="skip the import if one with this label was completed"
    )
    export_parser.add_argument(
        "--append", action="store_true", help="add to a sink that exists already"
    )
    return parser


def build_job_kwargs(job: Job, given: dict) -> dict:
    """Build the job's keyword arguments from the parsed CLI arguments; omitted options keep the job's defaults."""
    kwargs = {}
    for parameter in _optional_parameters(job):
        if dataclasses.is_dataclass(parameter.annotation):
            field_names = {
                field.name for field in dataclasses.fields(parameter.annotation)
            } & given.keys()
            if field_names:
                kwargs[parameter.name] = parameter.annotation(
                    **{name: given[name] for name in field_names}
                )
        elif parameter.name in given:
            kwargs[parameter.name] = given[parameter.name]
    return kwargs


def _run_job(job: Job, spark: SparkSession, given: dict) -> None:
    result_df = job(spark, given["data_dir"], **build_job_kwargs(job, given))
    if given["save_result"]:
        export_rows(result_df, given["format"], {"path": given["save_result"]})
    else:
        result_df.show(given["show"], truncate=False)


def _run_import(spark: SparkSession, given: dict) -> None:
    warehouse = Warehouse(spark, given["data_dir"])
    import_table(
        warehouse,
        given["table"],
        given["format"],
        dict(given["option"]),
        given["label"],
    )


def _run_export(spark: SparkSession, given: dict) -> None:
    df = Warehouse(spark, given["data_dir"]).read(given["table"])
    export_rows(df, given["format"], dict(given["option"]), given["append"])


def _run_compaction(spark: SparkSession, given: dict) -> None:
    Warehouse(spark, given["data_dir"]).compact(given["table"])


def _optional_parameters(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many result rows to print",
    )
    parser.add_argument(
        "--save-result",
        metavar="PATH",
        help="write the result to this new folder instead",
    )
    parser.add_argument(
        "--format", default="parquet", help="the file format of the saved result"
    )
    for parameter in _optional_parameters(job):
        if dataclasses.is_dataclass(parameter.annotation):
            for field in dataclasses.fields(parameter.annotation):
                _add_option(parser, field.name, field.type, field.default)
        else:
            _add_option(parser, parameter.name, parameter.annotation, parameter.default)


def _add_option(
    parser: argparse.ArgumentParser, name: str, option_type: type, default: object
) -> None:
    if isinstance(option_type, UnionType):
        option_type = next(
            type_arg for type_arg in get_args(option_type) if type_arg is not NoneType
        )
    if option_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif get_origin(option_type) is Sequence:
        kwargs = {"nargs": "+", "type": get_args(option_type)[0]}
    elif get_origin(option_type) is Mapping:
        kwargs = {
            "nargs": "+",
            "type": _parse_key_value,
            "action": _MergeKeyValueAction,
            "metavar": "KEY=VALUE",
        }
    else:
        kwargs = {"type": option_type}
    help_text = None if default is None else f"default: {default}"
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        default=argparse.SUPPRESS,
        help=help_text,
        **kwargs,
    )


def _add_key_value_option(
    parser: argparse.ArgumentParser, flag: str, help_text: str
) -> None:
    parser.add_argument(
        flag,
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help=help_text,
    )


def _parse_key_value(argument: str) -> tuple[str, str]:
    key, value = argument.split("=", 1)
    return key, value


class _MergeKeyValueAction(argparse.Action):
    def __call__(self, parser, namespace, pairs, option_string=None) -> None:
        setattr(namespace, self.dest, getattr(namespace, self.dest, {}) | dict(pairs))
