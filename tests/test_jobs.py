"""End-to-end tests for batch job outputs and rerun behaviour."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.helpers import assert_matches_sql, assert_same_rows, rows, run_sql
from tractwise import cli
from tractwise.domain import MEASURE_COLUMNS
from tractwise.functions.schema import MissingColumnError
from tractwise.operators.metrics import CONFUSION_COLUMNS, REPORTED_METRICS
from tractwise.plans import comparison, corrections, preparation, quality, resumable
from tractwise.queries import (
    classifiers,
    cleaning_sql,
    correlations_sql,
    merging,
    merging_sql,
    neighbours_sql,
)


@pytest.fixture
def source(awkward_dir, tmp_path) -> Path:
    """Return a temporary copy of the source tables that a test can modify."""
    return Path(shutil.copytree(awkward_dir, tmp_path / "source"))


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


def test_full_study_writes_tables_and_meets_auc_thresholds(spark, medium_dir, output):
    report_df = comparison.full_study(spark, medium_dir, output)
    models = {row.model: row for row in report_df.collect()}
    assert set(models) == {
        "knn_baseline",
        "knn_tuned",
        "svm_baseline",
        "svm_tuned",
        "forest",
    }
    n_rows = spark.read.parquet(f"{output}/merged").count()
    for row in models.values():
        assert row.tp + row.fn == row.n_positive
        assert row.tp + row.fp + row.fn + row.tn == row.n_test == n_rows - row.n_train
    assert min(models["svm_baseline"].auc, models["svm_tuned"].auc) >= 0.75
    assert models["forest"].auc >= 0.8

    knn_df = report_df.filter("model LIKE 'knn%'").select(
        "model", *CONFUSION_COLUMNS, *REPORTED_METRICS
    )
    knn_sql = (
        f"SELECT * EXCLUDE (k, weights, cv_f1) FROM ({neighbours_sql.KNN_TUNING_STUDY})"
    )
    assert_matches_sql(knn_df, knn_sql, medium_dir)
    reference_sql_by_table = {
        "rollup": merging_sql.GROUP_SUMMARY,
        "correlation_matrix": correlations_sql.CORR_MATRIX,
        "top_correlations": correlations_sql.CORRELATION_STUDY,
    }
    for name, sql in reference_sql_by_table.items():
        assert_matches_sql(spark.read.parquet(f"{output}/{name}"), sql, medium_dir)
    assert spark.read.parquet(f"{output}/top_importances").count() == 10


def test_individual_studies_match_full_study(spark, awkward_dir):
    full_df = classifiers.full_study(spark, awkward_dir)
    metric_columns = ("n_test", *REPORTED_METRICS)
    svm_df = classifiers.svm_tuning_study(spark, awkward_dir)
    assert_same_rows(
        svm_df.select(*metric_columns),
        full_df.filter("model LIKE 'svm%'").select(*metric_columns),
    )
    forest_df = classifiers.forest_study(spark, awkward_dir)
    assert_same_rows(
        forest_df.select(*metric_columns),
        rows(full_df.filter("model = 'forest'"), *metric_columns) * 10,
    )
    assert rows(forest_df, "rank", "in_top_five") == [
        (rank, rank <= 5) for rank in range(1, 11)
    ]


def test_cv_compares_three_model_families_on_same_folds(spark, medium_dir):
    report_df = classifiers.cv_model_comparison(spark, medium_dir)
    models = {row.model: row for row in report_df.collect()}
    baseline_sql = (
        f"FROM ({neighbours_sql.KNN_GRID_ACCURACY}) WHERE k = 5 AND weights = 'uniform'"
    )
    (accuracy,) = run_sql(baseline_sql, medium_dir)["mean_score"].to_pylist()
    assert models["knn"].accuracy == pytest.approx(accuracy)
    assert models["knn"].n == models["svm"].n == models["forest"].n
    assert models["svm"].auc >= 0.7 and models["forest"].auc >= 0.8


def test_cli_overwrites_existing_and_partial_output(spark, source, output, capsys):
    stale_temp_dir = Path(output, "merged", "_temporary")
    stale_temp_dir.mkdir(parents=True)
    shutil.copy(
        source / "obesity_rates.parquet", stale_temp_dir.parent / "part-0.parquet"
    )
    for _ in range(2):
        cli.main(["prepare", "--source", str(source), "--output", output])
    assert "pop2010" in capsys.readouterr().out
    overview_df = preparation.merged_overview(spark.read.parquet(f"{output}/merged"))
    assert_matches_sql(overview_df, merging_sql.PREPARE_MERGED_TABLE, str(source))


@pytest.mark.parametrize(
    "job", ["full-study", "standalone-knn-study", "validate-tracts"]
)
def test_missing_source_column_fails_job_before_writing(spark, source, output, job):
    path = source / "food_access.parquet"
    pq.write_table(pq.read_table(path).drop_columns("urban"), path)
    with pytest.raises(
        MissingColumnError, match=r"food_access lacks the column\(s\) urban"
    ):
        cli.JOBS[job](spark, str(source), output)
    assert not Path(output).exists()


def test_merged_table_has_expected_schema(spark, awkward_dir):
    merged_df = merging.three_way_join(spark, awkward_dir)
    assert dict(merged_df.drop("name", *MEASURE_COLUMNS).dtypes) == {
        **dict.fromkeys(("geo_id", "look_alike"), "string"),
        **dict.fromkeys(
            ("pay.median", "overflows", "constant", "obesity", "land_area"), "double"
        ),
        **{"whole": "bigint", "provisional": "boolean", "obese": "int"},
    }
    overview_df = preparation.merged_overview(merged_df)
    assert_matches_sql(overview_df, merging_sql.PREPARE_MERGED_TABLE, awkward_dir)


def test_save_pruned_writes_all_rows_with_only_retained_columns(
    spark, awkward_dir, output
):
    rates_df = preparation.read_rates(spark, awkward_dir)
    quality.save_pruned(rates_df, output)
    assert rows(spark.read.parquet(output)) == rows(
        rates_df, "name", "land_area", "provisional"
    )


def test_validation_passes_or_quarantines_every_row(spark, awkward_dir, output):
    quality.validate_tracts(spark, awkward_dir, output)
    passed_df, quarantined_df = (
        spark.read.parquet(f"{output}/checked/food_access/status={status}")
        for status in ("passed", "quarantined")
    )
    tracts_df = preparation.read_tracts(spark, awkward_dir)
    assert passed_df.count() + quarantined_df.count() == tracts_df.count()
    assert passed_df.count() == passed_df.select("censustract").distinct().count()
    assert rows(quarantined_df.filter("urban = 9"), "failed_rules") == [
        (["bad_count", "bad_flag"],)
    ]


def test_upsert_handles_out_of_order_and_replayed_batches(
    spark, awkward_dir, source, output
):
    revisions = pq.read_table(source / "tract_revisions.parquet")
    for batch in (revisions[70:], revisions[:30], revisions[20:70], revisions):
        pq.write_table(batch, source / "tract_revisions.parquet")
        upserted_df = corrections.upsert_tract_revisions(spark, str(source), output)
    assert_matches_sql(upserted_df, cleaning_sql.UPSERT_TRACT_REVISIONS, awkward_dir)


def test_refresh_merged_table_applies_new_revisions(spark, either_size, source, output):
    revisions = pq.read_table(source / "tract_revisions.parquet").sort_by("revised_at")
    for snapshot in (revisions[:25], revisions, revisions):
        pq.write_table(snapshot, source / "tract_revisions.parquet")
        merged_df = corrections.refresh_merged_table(spark, str(source), output)
        merged_df = merged_df.select("name", "touched", *MEASURE_COLUMNS, "obese")
        assert_matches_sql(merged_df, merging_sql.REFRESH_MERGED_TABLE, str(source))


def test_resume_study_reruns_only_incomplete_stages(spark, awkward_dir, output):
    def get_output_mtimes() -> dict[Path, int]:
        return {
            file: file.stat().st_mtime_ns
            for file in Path(output).rglob("*")
            if file.is_file()
        }

    study = resumable.StagedStudy(spark, awkward_dir, output)
    study.run(stop_after="merged")
    mtimes_before_resume = get_output_mtimes()
    # A stage with output but no ledger entry must be treated as incomplete.
    spark.range(3).write.parquet(f"{output}/split")

    progress_df = resumable.resume_study(spark, awkward_dir, output)
    assert_matches_sql(progress_df, neighbours_sql.RESUME_STUDY, awkward_dir)
    mtimes_after_resume = get_output_mtimes()
    assert mtimes_before_resume.items() <= mtimes_after_resume.items()
    study.run()
    assert get_output_mtimes() == mtimes_after_resume
