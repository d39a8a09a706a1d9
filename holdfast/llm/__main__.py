"""Command-line entry point for the corpus jobs: `python -m holdfast.llm JOB DATA_DIR [options]`."""

from holdfast.catalog import get_module_jobs
from holdfast.cli import main
from holdfast.llm import jobs

if __name__ == "__main__":
    main(offered=get_module_jobs(jobs))
