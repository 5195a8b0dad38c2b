"""CLI entry point for the corpus queries: ``python -m shelfscan.llm --help``."""

from shelfscan.cli import discover_commands, main
from shelfscan.llm import queries

if __name__ == "__main__":
    main(commands=discover_commands(queries))
