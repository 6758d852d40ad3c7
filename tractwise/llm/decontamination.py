"""Detect benchmark contamination in documents using fuzzy matching.

The benchmark is indexed and broadcast in size-bounded blocks, and each block is matched map-side
against all documents. The corpus is never shuffled.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.functions.schema import quoted
from tractwise.llm.batches import add_batch_columns, to_strings
from tractwise.llm.columns import (
    get_column,
    non_conflicting_names,
    text_or_empty,
    unique_column_name,
)
from tractwise.llm.qgrams import PassageIndex, MatchTolerance
from tractwise.operators.ranking import running_totals
from tractwise.runtime import materialize

BLOCK_CHARS = 1 << 19


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    text: str = "text",
    keep: Sequence[str] | None = None,
    name: str = "matches",
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Add column ``name`` listing the ``benchmark`` items (``item_id``, ``text``) found in each text.

    Matching ignores case, punctuation and whitespace. Each entry contains the ``item_id`` and, for
    the best-matching passage, its ``start`` and exclusive ``end`` offsets in code points and the
    number of ``edits``. Ties go to the earliest match, and entries are sorted by start.

    Null and empty texts on either side never match. Benchmark rows are deduplicated, and a null
    ``item_id`` is preserved. Each document row is searched independently. A benchmark larger than
    ``block_chars`` characters requires one extra pass and checkpoint per additional block.
    """
    output_cols = non_conflicting_names(docs.columns if keep is None else keep, [name])
    block_matches_col = unique_column_name([*docs.columns, name])
    all_matches_col = unique_column_name([*docs.columns, name, block_matches_col])
    first_block, *remaining_blocks = _blocks(benchmark, block_chars)
    passthrough_cols = (
        list(dict.fromkeys([*output_cols, text])) if remaining_blocks else output_cols
    )
    docs = _search(
        docs, first_block, tolerance, text, all_matches_col, passthrough_cols
    )
    for block in remaining_blocks:
        docs = _search(
            materialize(docs),
            block,
            tolerance,
            text,
            block_matches_col,
            [*passthrough_cols, all_matches_col],
        )
        docs = docs.withColumn(
            all_matches_col, F.concat(all_matches_col, block_matches_col)
        ).drop(block_matches_col)
    return docs.select(
        *map(quoted, output_cols), F.sort_array(all_matches_col).alias(name)
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    text: str = "text",
) -> DataFrame:
    """Drop rows in which ``find_contamination`` finds a match, leaving the rest unchanged."""
    name = unique_column_name(docs.columns)
    with_matches = find_contamination(docs, benchmark, tolerance, text, name=name)
    return with_matches.filter(F.size(name) == 0).drop(name)


def _blocks(benchmark: DataFrame, block_chars: int) -> list[DataFrame]:
    """Split the distinct items into one or more blocks of at most ``block_chars`` plus one item."""
    items = benchmark.select(
        get_column(benchmark, "item_id"), text_or_empty(benchmark, "text").alias("text")
    )
    size = F.length("text") + 1
    if items.select(F.zeroifnull(F.sum(size))).first()[0] <= block_chars:
        return [items.distinct()]
    with_offsets = running_totals(
        items.distinct(), [F.xxhash64("item_id", "text")], {"end": size}
    )
    with_block_ids = materialize(
        with_offsets.withColumn("block", F.floor((F.col("end") - size) / block_chars))
    )
    block_ids = sorted(
        row.block for row in with_block_ids.select("block").distinct().collect()
    )
    return [
        with_block_ids.filter(F.col("block") == block_id).select("item_id", "text")
        for block_id in block_ids
    ]


def _search(
    docs: DataFrame,
    block: DataFrame,
    tolerance: MatchTolerance,
    text: str,
    name: str,
    keep: list[str],
) -> DataFrame:
    items = block.toArrow()
    index = PassageIndex.of(to_strings(items["text"]), tolerance)
    broadcast_index = docs.sparkSession.sparkContext.broadcast(
        (index, items["item_id"].to_pylist())
    )

    def find_best_matches(texts: pa.Array) -> Iterator[list]:
        index, item_ids = broadcast_index.value
        best_matches: list[dict] = [{} for _ in range(len(texts))]
        for match in sorted(index.search(to_strings(texts)), reverse=True):
            best_matches[match.text][match.item] = (
                match.start,
                match.end,
                item_ids[match.item],
                match.edits,
            )
        yield [list(by_item.values()) for by_item in best_matches]

    item_type = block.schema["item_id"].dataType.simpleString()
    schema = f"{name} array<struct<start: long, end: long, item_id: {item_type}, edits: int>>"
    return add_batch_columns(docs, text, schema, find_best_matches, keep)
