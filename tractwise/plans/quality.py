"""Data quality reports on validation failures and data dropped during preparation."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.domain import (
    COUNT_COLUMNS,
    FLAG_COLUMNS,
    PROFILE_KEYS,
    SUPPRESSION_MARKER,
)
from tractwise.functions.cells import MISSING_TOKENS
from tractwise.operators.census import (
    drop_rejected_columns,
    profile_missing_values,
    flag_columns_to_keep,
)
from tractwise.operators.summaries import summarize
from tractwise.operators.validation import REPEATED_KEY, check_rows, failure_counts
from tractwise.plans.corrections import read_revisions
from tractwise.plans.preparation import (
    Sources,
    rename_state_to_name,
    read_tracts,
    drop_description_row,
)
from tractwise.runtime import run_concurrently, materialize
from tractwise.sources.locations import Source
from tractwise.sources.tables import save_table

# Maps each rule name to a SQL predicate matching tract rows that are invalid for the rollup.
TRACT_FAILURES = {
    "no_state": "state IS NULL OR trim(state) = ''",
    "bad_count": " OR ".join(
        f"({column} >= 0) IS NOT TRUE" for column in COUNT_COLUMNS
    ),
    "bad_flag": " OR ".join(
        f"({column} IN (0, 1)) IS NOT TRUE" for column in FLAG_COLUMNS
    ),
}


def _validate(
    df: DataFrame, source_name: str, key_column: str, output: str
) -> DataFrame:
    failure_conditions = {
        rule: F.expr(condition) for rule, condition in TRACT_FAILURES.items()
    }
    status = F.expr("if(size(failed_rules) = 0, 'passed', 'quarantined')")
    checked = check_rows(df, failure_conditions, key_column).withColumn(
        "status", status
    )
    saved = save_table(
        checked, f"{output}/checked/{source_name}", partition_by=["status"]
    )
    return failure_counts(saved, [*failure_conditions, REPEATED_KEY]).select(
        F.lit(source_name).alias("source"), "*"
    )


def validate_tracts(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """Validate tracts and revisions, save passed and quarantined rows, and count failures."""
    tracts = read_tracts(spark, source)
    revisions = read_revisions(spark, source).filter("NOT withdrawn")
    reports = run_concurrently(
        spark,
        lambda: _validate(tracts, "food_access", "censustract", output),
        lambda: _validate(revisions, "tract_revisions", "revision_id", output),
    )
    return reduce(DataFrame.unionByName, reports)


def save_pruned(
    df: DataFrame, path: str, gaps: bool = True, markers: Sequence[str] = ()
) -> DataFrame:
    """Prune columns as ``prune_columns`` does, save the result, and return a per-column report."""
    column_report = materialize(flag_columns_to_keep(df, gaps, markers))
    save_table(drop_rejected_columns(df, column_report), path)
    return column_report


def name_coverage(sources: Sources) -> DataFrame:
    """Report which sources contain each state name, with its tract row count and population."""
    tracts = rename_state_to_name(summarize(sources.tracts, ["state"], ["pop2010"]))
    tagged_dfs = (
        tracts.selectExpr("*", "'tracts' AS at"),
        drop_description_row(sources.profile).selectExpr(
            "name", "0L", "0L", "'profile'"
        ),
        sources.rates.selectExpr("name", "0L", "0L", "'rates'"),
    )
    presence_flags = [
        F.expr(f"bool_or(at = '{tag}') AS in_{tag}")
        for tag in ("tracts", "profile", "rates")
    ]
    totals = [F.sum(column).alias(column) for column in ("n_rows", "pop2010")]
    return (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy("name")
        .agg(*presence_flags, *totals)
    )


def find_unmatched_states(sources: Sources) -> DataFrame:
    """Return the state names that the join drops because they are missing from a source."""
    return name_coverage(sources).filter("NOT (in_tracts AND in_profile AND in_rates)")


def pruning_order_report(sources: Sources) -> DataFrame:
    """Classify prunable columns by their missing or suppressed counts before and after the join.

    A column is "recoverable" if all its invalid values are in rows that the join drops anyway.
    """
    matched_states = name_coverage(sources).filter(
        "in_tracts AND in_profile AND in_rates"
    )
    matched_states = materialize(matched_states.select("name"))

    def compare_invalid_counts(
        source_name: str, source_df: DataFrame, exclude: tuple, markers: tuple = ()
    ) -> DataFrame:
        def count_invalid(df: DataFrame, alias: str) -> DataFrame:
            column_stats = profile_missing_values(df.drop(*exclude), markers)
            return column_stats.selectExpr(
                "column_name", f"n_missing + n_marked AS {alias}"
            )

        matched_counts = count_invalid(
            source_df.join(matched_states, "name", "left_semi"), "n_bad_joined"
        )
        counts = count_invalid(source_df, "n_bad").join(matched_counts, "column_name")
        return counts.select(F.lit(source_name).alias("source"), "*")

    sentinels = (*MISSING_TOKENS, SUPPRESSION_MARKER)
    profile = compare_invalid_counts(
        "education_profile",
        drop_description_row(sources.profile),
        PROFILE_KEYS,
        sentinels,
    )
    rates = compare_invalid_counts("obesity_rates", sources.rates, ("name", "obesity"))
    status_sql = """CASE WHEN n_bad = 0 THEN 'kept'
                      WHEN n_bad_joined > 0 THEN 'lost'
                      ELSE 'recoverable' END"""
    return profile.unionByName(rates).withColumn("verdict", F.expr(status_sql))
