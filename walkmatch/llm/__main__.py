"""CLI entry point for ``python -m walkmatch.llm <job> ...``."""

import sys

from walkmatch import cli
from walkmatch.llm.derivatives import build_derivatives
from walkmatch.llm.queries import QUERIES

JOBS = {job.__name__: job for job in (*QUERIES, build_derivatives)}

if __name__ == "__main__":
    sys.exit(
        cli.main(
            offered=JOBS, about="Prepare text corpora for training language models."
        )
    )
