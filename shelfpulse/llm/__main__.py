"""Run one of the built-in corpus reports and write its result as Parquet."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from shelfpulse.llm.queries import REPORTS
from shelfpulse.session import build_session
from shelfpulse.sources.sinks import write_output
from shelfpulse.workspace import scratch_freed


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="python -m shelfpulse.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="name", required=True)
    for report in REPORTS:
        subparser = subparsers.add_parser(
            report.__name__, help=report.__doc__, description=report.__doc__
        )
        subparser.set_defaults(report=report)
        subparser.add_argument(
            "--data", required=True, help="folder that holds the tables as NAME.parquet"
        )
        subparser.add_argument(
            "--output",
            required=True,
            help="folder for the result and for any files that are stored",
        )
        subparser.add_argument(
            "--master", help="Spark master, if not set by spark-submit"
        )
    args = parser.parse_args(argv)

    writes_files = "output" in inspect.signature(args.report).parameters
    options = {"output": f"{args.output}/{args.name}_files"} if writes_files else {}
    with scratch_freed():
        write_output(
            args.report(build_session(args.master), args.data, **options),
            args.output,
            args.name,
        )


if __name__ == "__main__":
    main()
