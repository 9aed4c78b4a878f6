"""Entry point for running the corpus jobs with ``python -m stayscope.llm`` or ``spark-submit``."""

import sys
from collections.abc import Sequence

from stayscope import cli
from stayscope.llm import jobs

COMMANDS = {
    "learn-languages": jobs.learn_languages,
    "identify-languages": jobs.identify_languages,
    "learn-language-model": jobs.learn_language_model,
    "score-documents": jobs.score_documents,
    "index-texts": jobs.index_texts,
    "export-distinct": jobs.export_distinct,
    "archive-pages": jobs.archive_pages,
    "extract-pages": jobs.extract_pages,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process's exit status."""
    return cli.main(
        argv, COMMANDS, "stayscope.llm", "Preparing text corpora on Apache Spark."
    )


if __name__ == "__main__":
    sys.exit(main())
