"""CLI entry point for the corpus queries: ``python -m trunkline.llm QUERY DATA_DIR [options]``."""

from trunkline.cli import main
from trunkline.jobs import discover_jobs
from trunkline.llm import queries

if __name__ == "__main__":
    main(jobs=discover_jobs(queries))
