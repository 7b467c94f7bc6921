"""Apply one corpus operator to a folder of NAME.parquet tables."""

import argparse
import inspect
from collections.abc import Sequence

from ticklake.llm import queries
from ticklake.session import session_builder

COMMANDS = (
    queries.quality_verdicts,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.languages,
    queries.exact_copies,
    queries.near_copies,
    queries.formatted_chats,
    queries.token_digests,
    queries.length_batches,
    queries.document_shards,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m ticklake.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in COMMANDS:
        subparser = subparsers.add_parser(
            query.__name__, help=inspect.getdoc(query).splitlines()[0]
        )
        subparser.add_argument(
            "--data", required=True, help="path or URI of the folder"
        )
        subparser.add_argument(
            "--output", help="a new folder to write Parquet to, or else print"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)

    result_df = args.query(
        session_builder(args.query.__name__).getOrCreate(), args.data
    )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
