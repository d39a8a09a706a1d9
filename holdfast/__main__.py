"""Entry point for running the package with `python -m holdfast` or `spark-submit`."""

from holdfast.cli import main

main()
