"""Command-line interface for the corpus operators: `python -m forecourt.llm --help`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from forecourt.llm import queries
from forecourt.session import build_session

QUERIES = (
    queries.toxicity_scores,
    queries.quality_grades,
    queries.near_duplicate_classes,
    queries.source_mix,
    queries.token_counts,
    queries.piece_round_trip,
    queries.stored_token_ids,
    queries.nearest_neighbours,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="forecourt.llm")
    commands = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        command = commands.add_parser(query.__name__, help=inspect.getdoc(query))
        command.add_argument(
            "--data", required=True, help="folder of documents, labels and embeddings"
        )
        command.add_argument(
            "--output", required=True, help="new folder for the result as Parquet"
        )
        command.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
