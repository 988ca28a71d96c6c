"""``python -m changeflow``: the command-line entry point of the feed jobs."""

from changeflow.cli import main

main()
