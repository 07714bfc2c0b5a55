"""Run one corpus job over a folder of Parquet tables, and write its result to a new folder."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from rollbook.errors import RollbookError
from rollbook.jobs import parameters
from rollbook.llm import jobs
from rollbook.session import build_session

_JOBS = {
    job.__name__: job
    for job in (
        jobs.quality_scores,
        jobs.toxicity_scores,
        jobs.near_duplicates,
        jobs.simhash_duplicates,
        jobs.importance_sample,
        jobs.selected_documents,
        jobs.document_fingerprints,
        jobs.nearest_vectors,
        jobs.whitened_embeddings,
        jobs.whitened_vectors,
        jobs.formatted_chats,
        jobs.piece_ids,
        jobs.token_file_counts,
        jobs.packed_pieces,
        jobs.training_shards,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="python -m rollbook.llm", description=__doc__)
    parser.add_argument("job", choices=_JOBS)
    parser.add_argument(
        "--source", required=True, help="folder of <table>.parquet or of *.bin"
    )
    parser.add_argument("--output", required=True, help="folder to create")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")
    args = parser.parse_args(argv)
    job = _JOBS[args.job]
    try:
        job_kwargs = parameters(job, args.set)
        job(build_session(), args.source, **job_kwargs).write.parquet(args.output)
    except RollbookError as error:
        parser.exit(1, f"rollbook: {error}\n")


if __name__ == "__main__":
    main()
