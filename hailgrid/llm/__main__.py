"""CLI for corpus queries: ``python -m hailgrid.llm QUERY --input DATA_DIR --output FOLDER``."""

import argparse
from collections.abc import Sequence

from hailgrid.llm import queries
from hailgrid.runtime.session import session_builder

QUERIES = (
    queries.license_scan,
    queries.token_counts,
    queries.simhash_near_dedup,
    queries.sequence_packing,
    queries.substring_dedup,
    queries.language_id,
    queries.secret_spans,
    queries.lm_scores,
    queries.quality_rules,
    queries.benchmark_decontamination,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query and write its result as Parquet. Fails if the output folder exists."""
    parser = argparse.ArgumentParser(
        "hailgrid.llm", description="Prepare a corpus for training."
    )
    subparsers = parser.add_subparsers(title="queries", metavar="QUERY", required=True)
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.add_argument(
            "--input", required=True, help="the folder with the corpus tables"
        )
        subparser.add_argument("--output", required=True, help="the folder to write to")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(session_builder().getOrCreate(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
