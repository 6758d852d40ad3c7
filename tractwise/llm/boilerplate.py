"""Removing the lines that a site repeats on many of its pages, with built-in functions only.

Lines are counted as hashes, and summed in each task before they are shuffled, so neither a large
site nor a common line weighs on one task. Texts are shuffled at most once, to meet the numbers of
the lines that they lose.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractwise.llm.columns import (
    WHITESPACE,
    ROW_STRUCT_COLUMN,
    get_column,
    fingerprint,
    let,
    nest_columns,
    unnest_columns,
)
from tractwise.operators.joins import lookup_join
from tractwise.runtime import materialize

MAX_RATIO = 0.01
MIN_PAGES = 5


def extract_host(url: Column) -> Column:
    """A URL's host in lower case; null if it has none or is malformed."""
    return F.lower(F.try_parse_url(url, F.lit("HOST")))


def drop_boilerplate(
    pages: DataFrame,
    host: str = "source",
    text: str = "text",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Remove from ``text`` every line that is on more than ``max_ratio`` of its host's pages.

    Such a line must also be on ``min_pages`` pages, or a small site would lose everything. Lines
    end at line feeds and are compared without outer white space. Adds ``n_lines``, counted before
    the removal, and ``n_dropped_lines``.

    Equal texts of one host count as one page, so repeated rows change nothing and a much-copied
    page is not mistaken for boilerplate. A line counts once per page, and one that is exactly at
    the ratio stays. Blank lines stay. Pages without a host form one site. A null text stays null,
    has no lines and is no page. Every row is returned, even if its text is now empty.
    """
    if not 0 <= max_ratio <= 1:
        raise ValueError("The boilerplate ratio must be from 0 to 1")
    site = F.xxhash64(get_column(pages, host))
    body = get_column(pages, text).cast("string")
    page = fingerprint(F.concat(site.cast("string"), F.lit(":"), body))
    rows = nest_columns(pages, site=site, page=page)
    body = F.col(ROW_STRUCT_COLUMN)[text].cast("string")

    distinct = materialize(
        rows.filter(body.isNotNull())
        .select(
            "page", "site", F.transform(F.split(body, "\n"), _line_hash).alias("hashes")
        )
        .dropDuplicates(["page"])
    )
    losses = materialize(
        lookup_join(
            _explode_lines(distinct),
            _find_boilerplate_lines(distinct, max_ratio, min_pages),
            "line",
            "left_semi",
        )
        .groupBy("page")
        .agg(F.collect_list("number").alias("dropped"))
    )

    dropped = F.col("dropped")
    return unnest_columns(
        lookup_join(rows, losses, "page", "left"),
        **{
            text: F.when(dropped.isNull(), body).otherwise(_remove_lines(body, dropped))
        },
        n_lines=F.zeroifnull(F.array_size(F.split(body, "\n"))).cast("long"),
        n_dropped_lines=F.zeroifnull(F.array_size(dropped)).cast("long"),
    )


def _line_hash(line: Column) -> Column:
    content = F.btrim(line, F.lit(WHITESPACE))
    return F.when(content != "", F.xxhash64(content))


def _explode_lines(pages: DataFrame) -> DataFrame:
    """One row per line that is not blank: its ``page``, its ``number`` and the key ``line``."""
    return (
        pages.select("page", "site", F.posexplode("hashes").alias("number", "hash"))
        .filter("hash IS NOT NULL")
        .select("page", "number", F.struct("site", "hash").alias("line"))
    )


def _find_boilerplate_lines(
    pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """The ``line`` keys that are boilerplate on their site."""
    totals = pages.groupBy("site").agg(F.count("*").alias("total"))
    repeated = (
        pages.select("site", F.explode(F.array_distinct("hashes")).alias("hash"))
        .filter("hash IS NOT NULL")
        .groupBy("site", "hash")
        .agg(F.count("*").alias("pages"))
        .filter(F.col("pages") >= min_pages)
    )
    large_sites = materialize(totals.filter(F.col("total") >= min_pages))
    return materialize(
        lookup_join(repeated, large_sites, "site")
        .filter(F.col("pages") / F.col("total") > max_ratio)
        .select(F.struct("site", "hash").alias("line"))
    )


def _remove_lines(text: Column, numbers: Column) -> Column:
    def remaining(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), numbers)
        return F.array_join(F.transform(kept, lambda number: lines[number]), "\n")

    return let(F.split(text, "\n"), remaining)
