"""Build and transform example tables: ``name``, ``label`` and ``features`` (finite double array).

Feature names are stored in the metadata of the ``features`` column, which is preserved through
filters, joins, checkpoints and Parquet files.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractwise.functions.cells import is_finite
from tractwise.functions.schema import (
    literal,
    literal_array,
    numeric_columns,
    quoted,
    require_columns,
)
from tractwise.runtime import materialize

# Explode to one row per feature. The outer variant avoids re-evaluating arrays to check emptiness.
EXPLODE_FEATURES_SQL = "posexplode_outer(features) AS (position, value)"


def _vector(exprs: Sequence[str], names: Sequence[str]) -> Column:
    if not names:
        raise ValueError("No usable feature column is left")
    elements_sql = ", ".join(f"double({expr})" for expr in exprs)
    return F.expr(f"array({elements_sql})").alias(
        "features", metadata={"names": list(names)}
    )


def feature_names(examples: DataFrame) -> list[str]:
    """Return the ordered feature names from the ``features`` column metadata."""
    require_columns(examples, ["features"])
    names = examples.schema["features"].metadata.get("names")
    if names is None:
        raise ValueError(
            "The features have no names; build them with feature_table or assemble"
        )
    return names


def assemble(
    df: DataFrame,
    key_col: str,
    feature_cols: Sequence[str],
    carry: Sequence[Column | str] = (),
) -> DataFrame:
    """Assemble a ``features`` array, keeping ``key_col`` as ``name`` and the ``carry`` columns."""
    require_columns(df, [key_col, *feature_cols])
    vector = _vector([quoted(name) for name in feature_cols], feature_cols)
    return df.select(F.col(quoted(key_col)).alias("name"), *carry, vector)


def keep_features(examples: DataFrame, names: Sequence[str]) -> DataFrame:
    """Restrict the ``features`` array to the named features, in the given order."""
    current_names = feature_names(examples)
    if list(names) == current_names:
        return examples
    missing_names = [name for name in names if name not in current_names]
    if missing_names:
        raise ValueError(f"The examples lack the feature(s) {', '.join(missing_names)}")
    vector = _vector(
        [f"features[{current_names.index(name)}]" for name in names], names
    )
    return examples.select(F.expr("* EXCEPT (features)"), vector)


def feature_table(
    df: DataFrame, key_col: str, label_col: str, exclude: Sequence[str] = ()
) -> DataFrame:
    """Build a checkpointed example table from a DataFrame with a unique key and a 0/1 label.

    All other numeric columns become features, unless excluded or containing null or non-finite
    values.
    """
    require_columns(df, [key_col, label_col, *exclude])
    names = [
        name
        for name in numeric_columns(df)
        if name not in (key_col, label_col, *exclude)
    ]
    label = F.col(quoted(label_col)).cast("int").alias("label")
    examples = materialize(assemble(df, key_col, names, [label]))
    invalid_positions = (
        examples.selectExpr(EXPLODE_FEATURES_SQL)
        .filter(f"{is_finite('value')} IS NOT TRUE")
        .select("position")
        .distinct()
    )
    invalid_names = {names[row.position] for row in invalid_positions.collect()}
    return keep_features(
        examples, [name for name in names if name not in invalid_names]
    )


def feature_columns(examples: DataFrame) -> DataFrame:
    """Expand the ``features`` array into one named column per feature."""
    indexed_names = enumerate(feature_names(examples))
    columns = [
        f"features[{position}] AS {quoted(name)}" for position, name in indexed_names
    ]
    return examples.selectExpr("* EXCEPT (features)", *columns)


def feature_values(examples: DataFrame) -> DataFrame:
    """Explode ``features`` into rows of ``feature``, ``feature_no`` (1-based) and ``value``."""
    return examples.selectExpr("*", EXPLODE_FEATURES_SQL).selectExpr(
        "* EXCEPT (features, position, value)",
        f"{literal_array(feature_names(examples))}[position] AS feature",
        "position + 1 AS feature_no",
        "value",
    )


def standardize(examples: DataFrame, fit_on: DataFrame | None = None) -> DataFrame:
    """Convert features to z-scores using the population standard deviation.

    Statistics come from ``fit_on``, which defaults to ``examples``. Constant features become 0.
    """
    names = feature_names(examples)
    stats_df = (
        keep_features(examples if fit_on is None else fit_on, names)
        .selectExpr(EXPLODE_FEATURES_SQL)
        .groupBy("position")
        .agg(F.avg("value"), F.stddev_pop("value"), F.min("value") < F.max("value"))
    )
    z_score_exprs = {
        position: f"(features[{position}] - {literal(mean)}) / {literal(stddev)}"
        for position, mean, stddev, is_nonconstant in stats_df.collect()
        if is_nonconstant and stddev > 0
    }
    vector = _vector(
        [z_score_exprs.get(position, "0") for position in range(len(names))], names
    )
    return examples.select(F.expr("* EXCEPT (features)"), vector)
