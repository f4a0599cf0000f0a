"""Applies one operator to the corpus in a folder and writes its per-document report as Parquet."""

import argparse
from collections.abc import Sequence

from cancelmart.llm import queries
from cancelmart.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        queries.benchmark_contamination,
        queries.token_plane_export,
        queries.language_identification,
        queries.toxicity_scores,
        queries.quality_scores,
        queries.bpe_round_trip,
        queries.file_licenses,
        queries.personal_data_spans,
        queries.line_frequency_filter,
        queries.simhash_groups,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job. If the report already exists, fail without overwriting it."""
    parser = argparse.ArgumentParser(
        prog="python -m cancelmart.llm", description=__doc__
    )
    parser.add_argument("job", choices=JOBS, metavar="job", help=", ".join(JOBS))
    parser.add_argument("corpus", help="the folder of the input tables")
    parser.add_argument(
        "output", help="gets the folder `report`, and `tokens` for token files"
    )
    args = parser.parse_args(argv)

    job = JOBS[args.job]
    job_kwargs = (
        {"folder": f"{args.output}/tokens"} if job is queries.token_plane_export else {}
    )
    job(build_session(), args.corpus, **job_kwargs).write.parquet(
        f"{args.output}/report"
    )
