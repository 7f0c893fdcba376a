"""Run a job from the command line, and show or save its result."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from riskframe.cluster import get_session
from riskframe.models.forest import RandomForest
from riskframe.plans import (
    evaluation,
    features,
    imputation,
    ingestion,
    labelling,
    outliers,
    sampling,
    saved_models,
    training,
    tuning,
    workflows,
)
from riskframe.plans.stages import saved_forest
from riskframe.streaming import history, scoring

_JOB_MODULES = (
    ingestion,
    labelling,
    features,
    outliers,
    imputation,
    sampling,
    training,
    tuning,
    evaluation,
    workflows,
    saved_models,
    history,
    scoring,
)


def discover_jobs() -> dict[str, Callable]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="riskframe", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name)
            elif parameter.annotation == str | None:
                subparser.add_argument(f"--{parameter.name}")
            elif parameter.annotation is int:
                subparser.add_argument(
                    f"--{parameter.name}", type=int, default=parameter.default
                )
            elif parameter.annotation == RandomForest | None:
                subparser.add_argument(
                    "--forest", help="a run whose forest's settings to use"
                )
        subparser.add_argument(
            "--result", help="a new Parquet folder for the whole result"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(_build_parser().parse_args(argv))
    job = args.pop("job")
    result_path = args.pop("result")
    spark = get_session(f"riskframe {job.__name__}")
    if args.get("forest"):
        args["forest"] = RandomForest(**saved_forest(spark, args["forest"])[0].settings)
    result_df = job(spark, **args)
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
