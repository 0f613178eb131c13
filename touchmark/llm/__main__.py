"""Apply one corpus operator to a directory of tables: ``python -m touchmark.llm JOB --source DIR --output DIR``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from inspect import getdoc, signature

from touchmark.llm import queries
from touchmark.session import build_session
from touchmark.sources.store import TableStore

JOBS = {
    job.__name__: job
    for job in (
        queries.archived_pages,
        queries.page_main_texts,
        queries.document_languages,
        queries.quality_verdicts,
        queries.quality_ablations,
        queries.simhash_groups,
        queries.benchmark_contamination,
        queries.secret_findings,
        queries.language_model_scores,
        queries.shuffled_shards,
        queries.length_bucket_batches,
        queries.document_runs,
        queries.embedding_groups,
        queries.embedding_link_recall,
        queries.embedding_codes,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and write its result to a table named after it, alongside any ledger or model it produces."""
    jobs_help = "\n".join(
        f"  {name:26}{getdoc(job).splitlines()[0].replace('``', '')}"
        for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        "touchmark.llm",
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="job")
    parser.add_argument(
        "--source",
        required=True,
        help="folder with <table>.parquet for the tables that the job reads",
    )
    parser.add_argument("--output", required=True, help="folder for the stored tables")
    args = parser.parse_args(argv)
    spark, job = build_session(), JOBS[args.job]
    job_kwargs = (
        {"output": args.output} if "output" in signature(job).parameters else {}
    )
    TableStore(spark, args.output).replace(
        args.job, job(spark, args.source, **job_kwargs)
    )


if __name__ == "__main__":
    main()
