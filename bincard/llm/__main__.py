"""Apply one corpus operator to a folder of tables and write its report as Parquet."""

import argparse
from collections.abc import Sequence

from bincard.llm.reports import REPORTS
from bincard.scratch import discarding_scratch
from bincard.session import open_session


@discarding_scratch()
def main(arguments: Sequence[str] | None = None) -> None:
    reports = {report.__name__: report for report in REPORTS}
    parser = argparse.ArgumentParser(
        prog="python -m bincard.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name}\n    {report.__doc__.splitlines()[0]}"
            for name, report in reports.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "report", choices=reports, metavar="report", help="one of those listed below"
    )
    parser.add_argument(
        "source",
        help="folder that holds the tables documents, pages, labels and benchmark",
    )
    parser.add_argument("target", help="a new folder for the report")
    args = parser.parse_args(arguments)
    reports[args.report](open_session(args.report), args.source).write.parquet(
        args.target
    )


if __name__ == "__main__":
    main()
