"""Command-line interface: ``python -m tractwise list | run | chain``."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from tractwise.jobs import JOBS
from tractwise.plans.chain import STAGES, StagedPipeline
from tractwise.session import build_session
from tractwise.sources.catalog import DEFAULT_DATABASE


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in JOBS.items():
            print(f"{name:32} {inspect.getdoc(job).splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tractwise").setLevel(logging.INFO)
    if args.command == "chain":
        _run_pipeline(args)
    elif (
        args.work_dir and "work_dir" not in inspect.signature(JOBS[args.job]).parameters
    ):
        parser.error(f"{args.job} stores nothing, so it takes no --work-dir")
    else:
        _run_job(args)


def _run_job(args: argparse.Namespace) -> None:
    spark = build_session(f"tractwise {args.job}", args.master)
    job_kwargs = {"work_dir": args.work_dir} if args.work_dir else {}
    result_df = JOBS[args.job](spark, args.data_dir, **job_kwargs)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


def _run_pipeline(args: argparse.Namespace) -> None:
    spark = build_session("tractwise chain", args.master)
    pipeline = StagedPipeline(spark, args.raw_dir, args.output_dir, args.database)
    if args.stage:
        pipeline.run_stage(args.stage)
    else:
        pipeline.run().show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tractwise")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    run = subparsers.add_parser("run", help="run one job on Parquet tables")
    run.add_argument("job", choices=JOBS, metavar="job")
    run.add_argument("data_dir", help="the folder that holds <table>.parquet")
    run.add_argument(
        "--output", help="write the result to this new folder instead of showing it"
    )
    run.add_argument(
        "--work-dir", help="where the job keeps its tables, models and reports"
    )

    chain = subparsers.add_parser(
        "chain", help="run or resume the chain from raw files to scores"
    )
    chain.add_argument(
        "raw_dir", help="the folder with one subfolder of files per source"
    )
    chain.add_argument("output_dir", help="where the stages store their output")
    chain.add_argument("--stage", choices=STAGES, help="run only this stage")
    chain.add_argument("--database", default=DEFAULT_DATABASE)

    for subparser in (run, chain):
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
    return parser
