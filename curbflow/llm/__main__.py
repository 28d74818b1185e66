"""CLI entry point for corpus jobs: ``python -m curbflow.llm JOB --data-dir FOLDER``."""

from curbflow.cli import main
from curbflow.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
