"""Run one job of the obesity study, from its sources into an output folder."""

import argparse
import inspect
from collections.abc import Sequence

from tractwise.plans import (
    audit,
    comparison,
    corrections,
    deliveries,
    exploration,
    forest_studies,
    knn_studies,
    preparation,
    quality,
    resumable,
    score_reports,
    svm_studies,
)
from tractwise.session import build_session
from tractwise.sources.locations import TableLocations
from tractwise.streaming import launch

# Every job is a function of (spark, source, output) that returns its main result.
JOBS = {
    "full-study": comparison.full_study,
    "study-from-files": comparison.study_from_files,
    "prepare": preparation.prepare_merged_table,
    "prepare-from-files": deliveries.prepare_from_files,
    "audit-deliveries": audit.audit_deliveries,
    "export-workbook-rollup": deliveries.export_workbook_rollup,
    "validate-tracts": quality.validate_tracts,
    "upsert-revisions": corrections.upsert_tract_revisions,
    "refresh-merged": corrections.refresh_merged_table,
    "correlation-study": exploration.correlation_study,
    "knn-tuning-study": knn_studies.knn_tuning_study,
    "knn-retest-study": knn_studies.knn_retest_study,
    "standalone-knn-study": knn_studies.standalone_knn_study,
    "refit-tuned": knn_studies.refit_tuned,
    "resume-study": resumable.resume_study,
    "svm-tuning-study": svm_studies.svm_tuning_study,
    "forest-study": forest_studies.forest_study,
    "score-unrated-states": forest_studies.score_unrated_states,
    "model-report": score_reports.model_report,
    "compare-models": score_reports.paired_model_comparison,
}
STREAMING_JOBS = {
    "stream-state-rollup": launch.state_rollup,
    "stream-revised-rollup": launch.revised_rollup,
    "stream-workbook-ingest": launch.workbook_ingest,
    "stream-merge-sources": launch.merge_sources,
    "stream-column-pruning": launch.column_pruning,
    "stream-target-corr": launch.target_correlations,
    "stream-daily-metrics": launch.daily_metrics,
    "stream-knn-scoring": launch.knn_scoring,
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tractwise", description=__doc__)
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="JOB")
    for name, job in (JOBS | STREAMING_JOBS).items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job, every=None)
        subparser.add_argument(
            "--source", help="folder with source tables under their usual names"
        )
        subparser.add_argument(
            "--table",
            nargs=2,
            action="append",
            default=[],
            metavar=("NAME", "PATH"),
            help="read one source table from this file or folder instead; may be repeated",
        )
        subparser.add_argument(
            "--output", required=True, help="folder for the job's tables"
        )
        if name in STREAMING_JOBS:
            subparser.add_argument(
                "--every",
                metavar="INTERVAL",
                help="keep running, and look for new files at this interval, such as '1 minute'",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line and show the first rows of its result."""
    args = _build_parser().parse_args(argv)
    options = {"trigger": {"processingTime": args.every}} if args.every else {}
    source = TableLocations(dict(args.table), args.source)
    args.job(build_session(), source, args.output, **options).show(truncate=40)
