"""Command-line interface. See ``python -m riskspark --help``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from contextlib import suppress
from datetime import date
from typing import Any

from riskspark.catalog import all_jobs, run_job
from riskspark.learning.settings import BOOSTING_TYPES, Settings
from riskspark.limits import MAX_MODELS
from riskspark.portfolio import Portfolio
from riskspark.session import get_session
from riskspark.sources.files import Folder
from riskspark.sources.workspace import scratch_scope


def _parse_option(text: str) -> tuple[str, Any]:
    """Parse ``name=value``, trying the value as JSON, then as an ISO date, then as a plain string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected name=value, not {text!r}")
    for parse in (json.loads, date.fromisoformat):
        with suppress(ValueError):
            return name, parse(value)
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="riskspark", description="Credit-default analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the jobs that 'run' knows")

    run_parser = subparsers.add_parser(
        "run", help="run a job over a folder of input tables"
    )
    run_parser.add_argument("job", choices=list(all_jobs()), metavar="job")
    run_parser.add_argument("input_dir")
    run_parser.add_argument(
        "options",
        nargs="*",
        type=_parse_option,
        help="such as output_dir=out rounds=500",
    )
    run_parser.add_argument(
        "--result", help="new folder for the returned rows; otherwise some are shown"
    )

    def add_portfolio_command(
        name: str, help_text: str, *arguments: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text)
        subparser.add_argument(
            "portfolio", help="folder of features, models and predictions"
        )
        for argument in arguments:
            subparser.add_argument(argument)
        return subparser

    add_portfolio_command(
        "prepare-training", "build the training features", "statements", "labels"
    )
    add_portfolio_command("prepare-scoring", "build the scoring features", "statements")
    add_model_parser = add_portfolio_command("add", "register a model", "model")
    add_model_parser.add_argument(
        "--boosting", choices=BOOSTING_TYPES, default=Settings.boosting
    )
    add_model_parser.add_argument("--rounds", type=int, default=Settings.rounds)
    add_model_parser.add_argument("--folds", type=int, default=Settings.folds)
    add_portfolio_command("list", "list the models with their state and scores")
    add_portfolio_command(
        "train", "cross-validate a model, resuming a stopped run", "model"
    )
    predict_parser = add_portfolio_command(
        "predict", "write a model's prediction file", "model"
    )
    predict_parser.add_argument(
        "--strict", action="store_true", help="fail on an unseen category"
    )
    evaluate_parser = add_portfolio_command(
        "evaluate", "rate a model on later outcomes", "model", "labels"
    )
    for subparser in (predict_parser, evaluate_parser):
        subparser.add_argument("--combine", choices=("last", "mean"), default="last")
    add_portfolio_command("remove", "take a model off the list", "model")
    return parser


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in all_jobs().items():
        print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")


def _run_job_command(args: argparse.Namespace) -> None:
    with scratch_scope():
        result_df = run_job(get_session(), args.job, args.input_dir, dict(args.options))
        if args.result:
            result_df.write.parquet(args.result)
        else:
            result_df.show()


def _run_portfolio_command(args: argparse.Namespace) -> None:
    spark = get_session()
    portfolio = Portfolio(Folder(spark, args.portfolio))
    match args.command:
        case "prepare-training":
            portfolio.prepare_training(args.statements, args.labels)
        case "prepare-scoring":
            portfolio.prepare_scoring(args.statements)
        case "add":
            portfolio.models.add(args.model, args.boosting, args.rounds, args.folds)
        case "list":
            models_df = (
                portfolio.models.listing().drop("run_folder").orderBy("model_name")
            )
            models_df.show(MAX_MODELS.of(spark), truncate=60)
        case "train":
            run = portfolio.train(args.model)
            print(f"risk score {run.risk_score}, by fold {run.fold_scores}")
        case "predict":
            print(portfolio.predict(args.model, args.combine, args.strict))
        case "evaluate":
            print(
                f"risk score {portfolio.evaluate(args.model, args.labels, args.combine)}"
            )
        case "remove":
            portfolio.models.remove(args.model)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a single command. An invalid request prints the error and exits with status 1."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("riskspark").setLevel(logging.INFO)
    try:
        {"jobs": _list_jobs, "run": _run_job_command}.get(
            args.command, _run_portfolio_command
        )(args)
    except (ValueError, LookupError, FileNotFoundError) as exc:
        raise SystemExit(f"riskspark: {exc}") from exc
