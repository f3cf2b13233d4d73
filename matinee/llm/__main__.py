"""Run and save a report from :mod:`matinee.llm.queries`: ``python -m matinee.llm REPORT DATA_DIR OUTPUT``."""

import argparse
from collections.abc import Sequence

from matinee.llm import queries
from matinee.session import build_session

REPORTS = {
    "page-texts": queries.page_texts,
    "rule-verdicts": queries.rule_verdicts,
    "rule-ablations": queries.rule_ablations,
    "quality-scores": queries.quality_scores,
    "exact-copies": queries.exact_copies,
    "near-copies": queries.near_copies,
    "repeated-passages": queries.repeated_passages,
    "repeated-bytes": queries.repeats_of_earlier_documents,
    "benchmark-like-sample": queries.benchmark_like_sample,
    "spellings": queries.spellings,
    "token-counts": queries.token_counts,
    "byte-bpe-round-trip": queries.byte_bpe_round_trip,
    "packed-pieces": queries.packed_pieces,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the report specified on the command line and write it as Parquet."""
    parser = argparse.ArgumentParser(
        prog="python -m matinee.llm",
        description="\n".join(
            f"{name}: {report.__doc__}" for name, report in REPORTS.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "report", choices=REPORTS, metavar="REPORT", help="one of the above"
    )
    parser.add_argument("data_dir", help="folder with the corpus's Parquet tables")
    parser.add_argument("output", help="new folder for the report, as Parquet")
    args = parser.parse_args(argv)
    REPORTS[args.report](build_session("matinee-llm"), args.data_dir).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
