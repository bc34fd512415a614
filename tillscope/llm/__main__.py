"""CLI for the corpus queries: ``python -m tillscope.llm NAME --data DIR --output DIR``."""

import argparse
from collections.abc import Sequence

from tillscope.llm import queries
from tillscope.session import build_session

QUERIES = (
    queries.page_texts,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.sampled_pieces,
    queries.nearest_embeddings,
    queries.packed_pieces,
    queries.exact_duplicates,
    queries.near_duplicates,
    queries.deduplicated_lines,
    queries.token_file_contents,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query named in ``argv`` and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="tillscope.llm", description="Apply one corpus operator to a whole table."
    )
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.add_argument(
            "--data", required=True, help="folder that holds the tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
