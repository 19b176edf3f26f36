"""Command-line entry point for the corpus jobs: ``python -m wireloom.llm JOB --data FOLDER``."""

from wireloom.cli import main
from wireloom.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
