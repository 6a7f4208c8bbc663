"""Command line for the file-to-file report jobs.

    python -m shopflow <report> <input folder> <output folder> <brand or all>
    python -m shopflow all-reports <input folder> <output folder> <brand or all>

<report> is one of views, average, extremes, stddev, median.  The input
folder holds raw comma-separated log files; the output folder must not exist.
The invalid-record counts are printed and written next to the report.
"""

from __future__ import annotations

import json
import sys

from shopflow.plans import jobs
from shopflow.session import build_session
from shopflow.sources.report_text import REPORT_KINDS
from shopflow.sources.tables import read_raw_log_folder


def main(argv: list[str]) -> int:
    if len(argv) != 4 or argv[0] not in (*REPORT_KINDS, "all-reports"):
        print(__doc__, file=sys.stderr)
        return 2
    kind, input_dir, output_dir, brand = argv
    spark = build_session("shopflow-report")
    try:
        if kind == "all-reports":
            rows = jobs.run_all_reports(read_raw_log_folder(spark, input_dir), output_dir, brand)
            for r in rows.collect():
                print(f"{r.report}: {r.lines_written} lines")
            counts_path = f"{output_dir}/invalid_records"
        else:
            jobs.run_report_job_on_folder(spark, input_dir, kind, output_dir, brand)
            counts_path = f"{output_dir}.invalid_records"
        counts = spark.read.json(counts_path).first().asDict()
        print(json.dumps(counts))
    finally:
        spark.stop()
    return 0


def run() -> None:
    """Console entry point."""
    sys.exit(main(sys.argv[1:]))


if __name__ == "__main__":
    run()
