"""CLI entry point for the corpus queries: ``python -m loreloom.llm JOB``."""

from loreloom.cli import main
from loreloom.llm.queries import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
