"""Apply tract corrections to the saved tract and merged tables.

The tract table stores each row's revision and keeps withdrawn tracts as tombstones. This makes
applying corrections idempotent and independent of their order and batching.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.domain import REVISION_TYPES, TRACT_VALUE_COLUMNS
from tractwise.functions.schema import require_columns
from tractwise.operators.columns import select_columns
from tractwise.operators.joins import LookupTable
from tractwise.operators.revisions import latest_per_key, filter_newer_revisions
from tractwise.plans.preparation import (
    Sources,
    rename_state_to_name,
    clean_profile,
    merge_states,
    prune_rates,
    read_tracts,
    state_rollup,
)
from tractwise.runtime import run_concurrently, materialize
from tractwise.sources import filesystem
from tractwise.sources.locations import Source
from tractwise.sources.tables import read_table
from tractwise.sources.versioned import VersionedTable

TRACT_KEY = "censustract"

TRACTS_PER_BUCKET = 2_000_000

# The latest revision of a tract takes precedence, with ties broken by the highest revision id.
PRECEDENCE = ("revised_at", "revision_id")


def read_revisions(spark: SparkSession, source: Source) -> DataFrame:
    """Read the log of tract corrections."""
    return read_table(spark, source, "tract_revisions", list(REVISION_TYPES))


def open_tract_table(published: DataFrame, path: str) -> VersionedTable:
    """Open the tract table at ``path``, creating version 0 from ``published`` if it is missing."""
    require_columns(published, [TRACT_KEY, *TRACT_VALUE_COLUMNS], "The tract table")
    spark = published.sparkSession
    bucket_metadata_path = f"{path}/buckets"
    if not filesystem.exists(spark, path):
        filesystem.create_file(
            spark,
            f"{bucket_metadata_path}/{published.count() // TRACTS_PER_BUCKET + 1}",
        )
    n_buckets = max(
        map(int, filesystem.list_names(spark, bucket_metadata_path)), default=1
    )
    table = VersionedTable(spark, path, [TRACT_KEY], n_buckets)
    if not table.exists():
        revision_defaults = (
            "CAST(NULL AS timestamp_ntz) AS revised_at",
            "CAST(NULL AS bigint) AS revision_id",
            "false AS withdrawn",
        )
        table.replace(
            published.selectExpr(TRACT_KEY, *revision_defaults, *TRACT_VALUE_COLUMNS),
            version=0,
        )
    return table


def current_tracts(stored: DataFrame) -> DataFrame:
    """Return the active rows of the tract table, excluding tombstones."""
    return stored.filter("NOT withdrawn").select(
        TRACT_KEY, "revision_id", *TRACT_VALUE_COLUMNS
    )


def effective_revisions(revisions: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the revisions that change the tract table, at most one per tract."""
    applied = stored.filter("revision_id IS NOT NULL")
    return filter_newer_revisions(
        select_columns(revisions, REVISION_TYPES), applied, TRACT_KEY, PRECEDENCE
    )


def upsert_tract_revisions(
    spark: SparkSession, source: Source, output: str
) -> DataFrame:
    """Merge corrections into the saved tract table as updates, inserts and soft deletes."""
    revisions = read_revisions(spark, source)
    table = open_tract_table(read_tracts(spark, source), f"{output}/revised_tracts")
    table.upsert(effective_revisions(revisions, table.read()))
    return current_tracts(table.read())


def _rollup_states(tracts: DataFrame, states: DataFrame) -> DataFrame:
    """Roll up only ``states``, filtering after aggregation if there are too many to broadcast."""
    state_lookup = LookupTable(states.select("state"), "state")
    if state_lookup.is_small:
        return state_rollup(state_lookup.matching(tracts))
    return state_rollup(tracts).join(states, "state", "left_semi")


def _affected_states(
    old_tracts: DataFrame, new_tracts: DataFrame, saved: DataFrame
) -> DataFrame:
    """Return each ``state`` to recompute, with ``touched`` set if a current revision affects it."""
    revised_states = old_tracts.select("state").union(new_tracts.select("state"))
    # States affected only by a superseded revision must also be recomputed.
    previously_revised = saved.filter("touched").selectExpr("name", "false")
    state_flags = (
        revised_states.selectExpr("state", "true AS touched")
        .union(previously_revised)
        .dropna()
    )
    return state_flags.groupBy("state").agg(F.bool_or("touched").alias("touched"))


def refresh_merged_table(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """Incrementally refresh the merged table, rewriting only the states affected by corrections.

    Adds a ``touched`` column. Assumes that the published sources do not change, although the
    correction log may grow between runs.
    """
    sources = Sources.read(spark, source)
    revisions = read_revisions(spark, source)
    published = select_columns(sources.tracts, [TRACT_KEY, *TRACT_VALUE_COLUMNS])
    profile, rates, latest_revisions = run_concurrently(
        spark,
        lambda: clean_profile(sources.profile),
        lambda: prune_rates(sources.rates),
        lambda: materialize(latest_per_key(revisions, TRACT_KEY, PRECEDENCE)),
    )
    table = VersionedTable(spark, f"{output}/revised_merged", ["name"])
    if not table.exists():
        merged = merge_states(state_rollup(published), profile, rates)
        table.replace(merged.withColumn("touched", F.lit(False)))
    saved = table.read()

    revised_keys = LookupTable(latest_revisions.select(TRACT_KEY), TRACT_KEY)
    new_tracts = latest_revisions.filter("NOT withdrawn").select(*published.columns)
    affected_states = materialize(
        _affected_states(revised_keys.matching(published), new_tracts, saved)
    )
    tracts = revised_keys.join(published, "left_anti").unionByName(new_tracts)
    recomputed = merge_states(_rollup_states(tracts, affected_states), profile, rates)
    changes = (
        rename_state_to_name(affected_states)
        .join(recomputed, "name", "left")
        .to(saved.schema)
    )
    table.upsert(changes, delete=F.col("obese").isNull())
    return table.read()
