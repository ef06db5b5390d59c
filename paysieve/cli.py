"""Run any job from the command line: ``python -m paysieve JOB INPUT_DIR OUTPUT_DIR``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from paysieve.plans import (
    evaluation,
    explanation,
    exploration,
    feature_tables,
    features,
    inference,
    ingest,
    investigation,
    preparation,
    reports,
    retraining,
    training,
    validation,
)
from paysieve.schema import SchemaError
from paysieve.session import build_session
from paysieve.sources.storage import MissingOutputError, publish, write_table
from paysieve.streaming import arrivals, monitors, scoring

JOB_MODULES = (
    ingest,
    exploration,
    investigation,
    features,
    feature_tables,
    preparation,
    training,
    validation,
    retraining,
    explanation,
    inference,
    evaluation,
    reports,
    arrivals,
    monitors,
    scoring,
)

FOLDER_HELP = "the output folder of the job that stored it"
OPTION_HELP = {
    "model": "logistic_regression, decision_tree or boosted_trees",
    "stop_metric": "average_precision or logloss",
    "tokenizer_dir": "the folder of the tokenizer files, if not TOKENIZER_DIR",
}


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing keyword-only parameters as options."""
    parser = argparse.ArgumentParser(
        prog="paysieve", description="Fraud analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "input_dir", help="the folder with the input tables or CSV exports"
        )
        subparser.add_argument(
            "output_dir", help="the folder to publish the results in"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="result rows to print"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    required=parameter.default is parameter.empty,
                    default=parameter.default,
                    help=OPTION_HELP.get(parameter.name, FOLDER_HELP),
                )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run one job. If it takes no ``output_dir``, publish its DataFrame as the ``result`` table."""
    options = vars(build_parser(modules).parse_args(argv))
    job_name, input_dir, output_dir, show_rows = map(
        options.pop, ("job", "input_dir", "output_dir", "show")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("paysieve").setLevel(logging.INFO)
    job = discover_jobs(modules)[job_name]
    spark = build_session()
    try:
        if "output_dir" in inspect.signature(job).parameters:
            result_df = job(spark, input_dir, output_dir, **options)
        else:
            with publish(spark, output_dir) as publish_dir:
                result_df = write_table(
                    job(spark, input_dir, **options), f"{publish_dir}/result"
                )
    except (MissingOutputError, SchemaError) as error:
        raise SystemExit(f"paysieve {job_name}: {error}") from error
    if show_rows:
        result_df.show(show_rows)
