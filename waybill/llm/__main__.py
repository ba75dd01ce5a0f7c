"""Run a ready-made corpus query and write its result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence

from waybill.cli.options import add_job_argument
from waybill.llm import queries
from waybill.session import build_session

_QUERIES = (
    queries.ctw_language_scores,
    queries.personal_data_surrogates,
    queries.page_main_text,
    queries.benchmark_contamination,
    queries.pfor_token_shards,
    queries.progressive_exact_dedup,
    queries.probminhash_near_dedup,
    queries.string_kernel_toxicity,
    queries.collapsed_chats,
    queries.curriculum_mix,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected query."""
    queries_by_name = {query.__name__: query for query in _QUERIES}
    parser = ArgumentParser(
        "python -m waybill.llm",
        description=__doc__,
        formatter_class=RawDescriptionHelpFormatter,
    )
    add_job_argument(parser, "query", queries_by_name)
    parser.add_argument("--tables", required=True, help="folder of the corpus tables")
    parser.add_argument("--output", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    queries_by_name[args.query](build_session(args.query), args.tables).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
