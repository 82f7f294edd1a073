"""Command-line interface: `python -m ordermart JOB SOURCE [--target MART] [options]`.

A job is a public function in `JOB_MODULES` whose first parameters are `(spark, source)`. Its
remaining parameters become command-line options and its docstring becomes the help text.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame

from ordermart.history import (
    extracts,
    inferred,
    merging,
    refresh,
    routing,
    timeline,
    unguarded,
)
from ordermart.learning import catalogue, demand, recommendations, risk, segments
from ordermart.plans import calendar, dimensions, incremental, staging, star, updating
from ordermart.quality import (
    anomalies,
    identity,
    profiling,
    quarantine,
    rules,
    staging_audit,
)
from ordermart.reports import (
    customers,
    estimates,
    from_star,
    fulfilment,
    products,
    sales,
)
from ordermart.session import build_session
from ordermart.sources import masking, sampling
from ordermart.sources.storage import get_run_folder
from ordermart.streaming import members, orders

JOB_MODULES = (
    *(star, staging, dimensions, calendar, incremental, updating),
    *(refresh, merging, routing, timeline, unguarded, extracts, inferred),
    *(rules, quarantine, profiling, staging_audit, anomalies, identity),
    *(sales, products, customers, fulfilment, estimates, from_star),
    *(members, orders),
    *(catalogue, demand, recommendations, risk, segments),
    *(masking, sampling),
)
# Required on the command line: their defaults are meant for notebooks, not scheduled runs.
ALWAYS_ASKED = ("target", "salt")


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions, keyed by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and either write its result as Parquet or show the first rows."""
    options = vars(_parser().parse_args(argv))
    job = jobs()[options.pop("job")]
    output = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logger = logging.getLogger("ordermart")
    spark = build_session()
    logger.setLevel(logging.INFO)
    result = job(spark, **options)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=False)
    logger.info("no longer needed: %s", get_run_folder(spark))


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ordermart", description="Run a job of the order mart."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs().items():
        doc = inspect.getdoc(job)
        command = subparsers.add_parser(name, help=doc.splitlines()[0], description=doc)
        command.add_argument("source", help="the folder of the source tables")
        command.add_argument(
            "--output", help="a new folder to save the result in, as Parquet"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            command.add_argument(
                f"--{parameter.name.replace('_', '-')}", **_argument_options(parameter)
            )
    return parser


def _argument_options(parameter: inspect.Parameter) -> dict[str, Any]:
    """Build the `add_argument` keyword arguments for a scalar, optional or tuple parameter."""
    types = get_args(parameter.annotation) or (parameter.annotation,)
    kwargs: dict[str, Any] = {"type": types[0]}
    if types[0] is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    if get_origin(parameter.annotation) is tuple:
        kwargs["nargs"] = len(types)
    if parameter.name in ALWAYS_ASKED:
        return {**kwargs, "required": True}
    return {**kwargs, "default": parameter.default, "help": "default: %(default)s"}
