"""Command-line interface for the corpus reports: ``python -m shelfmark.llm --help``."""

import argparse

from shelfmark import cli
from shelfmark.llm import queries

REPORTS = (
    queries.language_predictions,
    queries.similarity_classes,
    queries.training_shards,
    queries.benchmark_contamination,
    queries.deduplicated_lines,
    queries.quality_scores,
    queries.secret_findings,
    queries.personal_data_findings,
    queries.quality_verdicts,
    queries.token_digests,
)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with a subcommand for each report in `REPORTS`."""
    return cli.build_command_parser(
        REPORTS, "shelfmark.llm", "Spark jobs that prepare a text corpus for training."
    )


if __name__ == "__main__":
    cli.main(parser=build_parser())
