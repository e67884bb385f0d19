"""Run every pending submission end to end.

    python -m countvault <tables folder> <state folder>

Prints one outcome line per submission and exits with status 1 when any run
failed a stage (after every record and verdict has been written).
"""

from __future__ import annotations

import sys

from countvault.plans.runs import SubmissionRunner
from countvault.session import build_session
from countvault.sources.landing import Landing


def main(argv: list[str]) -> int:
    if len(argv) != 2:
        print(__doc__, file=sys.stderr)
        return 2
    tables, state = argv
    spark = build_session(app_name="countvault")
    outcomes = SubmissionRunner(spark, Landing.read(spark, tables), state).run()
    failed = 0
    for row in outcomes.orderBy("submission_id").toLocalIterator():
        print(f"{row.submission_id}\t{row.last_stage}\t{row.status}\t{row.failure or ''}\t{row.run_id or ''}")
        failed += row.status != "PASS"
    spark.stop()
    return 1 if failed else 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
