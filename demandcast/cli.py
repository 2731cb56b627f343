"""Command-line interface: ``python -m demandcast JOB DATA_DIR OUT_DIR [options]``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date
from typing import Any, Literal, get_args, get_origin

from demandcast.jobs import JOBS, writes_output
from demandcast.session import create_session
from demandcast.sources.readers import table_path
from demandcast.sources.sinks import log_preview, write_parquet

log = logging.getLogger("demandcast")


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing keyword-only parameters as options."""
    parser = argparse.ArgumentParser(
        "demandcast", description="Demand forecasting on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("data_dir", help="folder with the input tables")
        subparser.add_argument(
            "out_dir", help="folder for the job's tables and reports"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    default=parameter.default,
                    help="default: %(default)s",
                    **_get_argument_options(parameter.annotation),
                )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit code: 0 on success, 1 on failure."""
    options = vars(build_parser().parse_args(argv))
    name, data_dir, out_dir = (
        options.pop(key) for key in ("job", "data_dir", "out_dir")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        spark = create_session(f"demandcast {name}")
        job = JOBS[name]
        if writes_output(job):
            job(spark, data_dir, out_dir, **options)
        else:
            log_preview(
                write_parquet(
                    job(spark, data_dir, **options), table_path(out_dir, name)
                ),
                10,
            )
    except Exception:
        log.exception("%s failed", name)
        return 1
    return 0


def _get_argument_options(annotation: Any) -> dict[str, Any]:
    """Map a type annotation to keyword arguments for ``add_argument``."""
    if annotation is bool:
        return {"action": "store_true"}
    if get_origin(annotation) is Literal:
        return {"choices": get_args(annotation)}
    value_type = next(iter(get_args(annotation)), annotation)
    return {
        "type": date.fromisoformat if value_type is date else value_type,
        "nargs": "*" if get_origin(annotation) is Sequence else None,
    }
