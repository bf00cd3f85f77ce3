"""Run one job and write its result as Parquet.

    python -m ledgerline.plans.run JOB SOURCE_DIR OUTPUT_DIR

SOURCE_DIR holds the delivered tables as ``<name>.parquet``. The session's
``spark.checkpoint.dir`` names the shared folder for intermediates.
"""

from __future__ import annotations

import sys

from ledgerline.plans.catalog import JOBS
from ledgerline.session import build_session


def main(argv: list[str]) -> int:
    if len(argv) != 3 or argv[0] not in JOBS:
        print(__doc__)
        print("jobs:", ", ".join(sorted(JOBS)))
        return 2
    job, source_dir, output_dir = argv
    spark = build_session(app_name=f"ledgerline-{job}")
    JOBS[job](spark, source_dir).write.mode("overwrite").parquet(output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
