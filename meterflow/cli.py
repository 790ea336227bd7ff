"""CLI entry point: ``python -m meterflow JOB DATA_DIR [options]``. Options map to a job's keyword-only parameters."""

import argparse
import inspect
import typing
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from decimal import Decimal
from types import NoneType, UnionType

from pyspark.sql import DataFrame

from meterflow.functions.clock import DEFAULT_TIMEZONE
from meterflow.plans import (
    billing,
    compiling,
    downloads,
    fleet,
    ingest,
    learning,
    maintenance,
    quality,
    reports,
    savings,
    steps,
    totals,
    usage,
)
from meterflow.settings import build_session
from meterflow.streaming import (
    area_load,
    costs,
    download_delays,
    exports,
    meter_health,
    sessions,
)

_JOB_MODULES = (
    compiling,
    ingest,
    downloads,
    totals,
    reports,
    billing,
    savings,
    quality,
    maintenance,
    usage,
    fleet,
    learning,
    exports,
    costs,
    meter_health,
    area_load,
    download_delays,
    sessions,
    steps,
)

_OPTION_HELP = {
    "exports_dir": "read exports from the folders meter_id=<id> in this folder instead of the export_files table",
    "output_dir": "the folder to write to; default: a new one under spark.checkpoint.dir",
    "zone": "the meters' time zone; default: %(default)s",
    "as_of": "the day to plan for; default: today in --zone",
    "strict": "stop at a file or row that cannot be read instead of quarantining it",
    "day_count": "elapsed or calendar; default: %(default)s",
    "retrain": "fit a new model (the default), or apply the one saved in the output folder",
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the functions in the job modules whose first parameters are ``(spark, data_dir)``, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="meterflow",
        description="Hourly metering and time-of-use billing on Spark.",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="rows to print without --save",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    default=None if parameter.name == "as_of" else parameter.default,
                    help=_OPTION_HELP.get(parameter.name, "default: %(default)s"),
                    **_get_argument_kwargs(parameter.annotation),
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job_name = options.pop("job")
    output_path = options.pop("save")
    num_rows = options.pop("show")
    timezone_conf = {
        "spark.sql.session.timeZone": options.get("zone", DEFAULT_TIMEZONE)
    }
    result_df = discover_jobs()[job_name](
        build_session(f"meterflow {job_name}", timezone_conf), **options
    )
    if output_path:
        result_df.write.parquet(output_path, mode="errorifexists")
    else:
        result_df.show(num_rows, truncate=False, vertical=len(result_df.columns) > 12)


def _get_argument_kwargs(annotation: type) -> dict:
    if isinstance(annotation, UnionType):
        (annotation,) = set(typing.get_args(annotation)) - {NoneType}
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if typing.get_origin(annotation) is Sequence:
        return {"nargs": "*", "type": typing.get_args(annotation)[0]}
    return {
        "type": {date: day, datetime: parse_timestamp, Decimal: number}.get(
            annotation, annotation
        )
    }


def day(text: str) -> date:
    """Parse a date in dd/mm/yyyy or yyyy-mm-dd format."""
    return (
        datetime.strptime(text, "%d/%m/%Y").date()
        if "/" in text
        else date.fromisoformat(text)
    )


def number(text: str) -> Decimal:
    """Parse a decimal number."""
    return Decimal(str(float(text)))


def parse_timestamp(text: str) -> datetime:
    """Parse an ISO timestamp, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)
