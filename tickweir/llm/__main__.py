"""Command-line interface for the corpus jobs: ``python -m tickweir.llm JOB DATA_DIR``."""

from collections.abc import Sequence

from tickweir import cli
from tickweir.llm import jobs
from tickweir.plans.catalog import get_public_functions


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job on a data directory, and show or write its result."""
    parser = cli.build_session_parser(
        "tickweir.llm", "Clean, score and pack a corpus for training language models."
    )
    cli.add_commands(
        parser.add_subparsers(required=True, metavar="JOB"), get_public_functions(jobs)
    )
    cli.run(parser.parse_args(argv))


if __name__ == "__main__":
    main()
