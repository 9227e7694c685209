"""Command line: run a build or every data check over an input location.

    python -m acoflow full-refresh <location>   build and publish all layers, then run every check
    python -m acoflow validate <location>       run every check over the raw inputs

Prints the check report. Exits with status 1 when an error-severity check
finds violations; warnings are printed and do not fail the run.
"""

from __future__ import annotations

import sys

from acoflow.operators.checks import DataCheckError, enforce
from acoflow.plans import builds, queries
from acoflow.session import get_session


def main(argv: list[str]) -> int:
    if len(argv) != 2 or argv[0] not in ("full-refresh", "validate"):
        print(__doc__)
        return 2
    command, location = argv
    spark = get_session("acoflow")
    report = (builds.full_refresh_build(spark, location) if command == "full-refresh"
              else queries.validate_build(spark, location))
    report.orderBy("check_name").show(100, truncate=False)
    try:
        enforce(report)
    except DataCheckError as exc:
        print(exc, file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
