"""Run a job from the command line: ``python -m garrigue JOB --data DIR --out DIR``."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence

from garrigue.jobs import JOBS
from garrigue.session import build_session, scratch_space
from garrigue.sources.output import JobOutput, log


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    parser = argparse.ArgumentParser(
        "garrigue", description="Wildfire-risk analytics on Spark."
    )
    parser.add_argument(
        "job", nargs="?", help="the job to run; without one, all jobs are listed"
    )
    parser.add_argument(
        "--data", help="the folder of input tables; omit it to read about the job"
    )
    parser.add_argument(
        "--out", help="the folder for stored tables, models and reports"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    parser.add_argument(
        "--save", action="store_true", help="store the result as JOB/result too"
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="result rows to print"
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="""a job parameter as JSON or text, such as 'departments=["13"]'""",
    )
    args = parser.parse_args(argv)

    if args.job is None:
        for name, job in jobs.items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return
    if args.job not in jobs:
        parser.error(f"there is no job {args.job}; run without arguments for a list")
    job = jobs[args.job]
    if args.data is None:
        print(f"{args.job}{inspect.signature(job)}\n\n{inspect.getdoc(job)}")
        return
    try:
        parameters = _build_job_parameters(job, args.set, args.out)
    except (TypeError, ValueError) as exc:
        parser.error(str(exc))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session(
        args.master, dict(entry.partition("=")[::2] for entry in args.conf)
    )
    with scratch_space(spark, args.out):
        result_df = job(spark, args.data, **parameters)
        if args.save:
            table = JobOutput(spark, args.out, args.job).table("result")
            table.write(result_df)
            result_df = table.read()
        if args.show:
            result_df.show(args.show)


def _build_job_parameters(
    job: Callable, overrides: Sequence[str], out_dir: str | None
) -> dict:
    accepted = dict(list(inspect.signature(job).parameters.items())[2:])
    parameters = {"out_dir": out_dir} if "out_dir" in accepted else {}
    for override in overrides:
        name, _, raw_value = override.partition("=")
        if name not in accepted:
            raise ValueError(
                f"{job.__name__} has no parameter {name}; it has {list(accepted)}"
            )
        try:
            value = json.loads(raw_value)
        except json.JSONDecodeError:
            value = raw_value
        default = accepted[name].default
        if dataclasses.is_dataclass(default):
            value = dataclasses.replace(default, **value)
        elif accepted[name].annotation.startswith("Sequence") and not isinstance(
            value, list
        ):
            raise ValueError(f"{name} must be a JSON list")
        parameters[name] = value
    return parameters


if __name__ == "__main__":
    main()
