"""Finding secrets, and judging each by who uses it, with built-in functions only.

A key from a tutorial turns up under many owners, while a leaked one stays with its own. So every
candidate is hashed, and the hashes are counted by distinct repositories and owners over the whole
corpus. Only hashes and positions are shuffled or returned, never a secret itself.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tractwise.llm.columns import (
    get_column,
    fingerprint,
    let,
    nest_columns,
    text_or_empty,
    unnest_columns,
)
from tractwise.operators.joins import lookup_join
from tractwise.runtime import materialize


@dataclass(frozen=True)
class Detector:
    """A kind of secret, which is group ``group`` of the leftmost non-overlapping matches.

    Secrets shorter than ``min_length`` are dropped. Those of a ``base`` kind are always reported,
    and the others only if ownership shows them to be live. With ``whole_match``, a finding spans
    all of its match, such as ``token=`` and the value, though only the secret is judged.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    base: bool = False
    whole_match: bool = False


DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
        base=True,
    ),
    Detector("access", r"AKIA[A-Z0-9]{16,}", base=True),
    Detector("hex", r"[0-9a-f]{24,}", base=True),
    Detector("url", r"://[^\s:/@]+:([^\s/@]+)@", group=1, min_length=6),
    Detector("bearer", r"Bearer +([A-Za-z0-9+/_.=~-]{16,})", group=1),
    Detector(
        "vendor", r"\b(?:gh[pousr]_|glpat-|xox[abprs]-|[sr]k_live_|sk-|AIza)[\w-]{20,}"
    ),
)

# What stands in for a secret in documentation.
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|placeholder|change_?me|redacted|your[_-]|xxxx|12345678"
)
_MIN_DISTINCT_CHARACTERS = 6

_FINDINGS_TYPE = (
    "array<struct<kind: string, start: bigint, end: bigint, base: boolean, verdict: string,"
    " repositories: bigint, owners: bigint>>"
)


def scan_secrets(
    files: DataFrame,
    repository: str = "doc_id",
    owner: str = "source",
    text: str = "text",
    example_owners: int = 3,
    example_repositories: int = 10,
    detectors: Sequence[Detector] = DETECTORS,
) -> DataFrame:
    """Add ``findings``: the secrets in ``text``, by start and then in the order of ``detectors``.

    A finding has its ``kind``, its ``start`` and exclusive ``end`` in code points, whether the kind
    is ``base``, the numbers of ``repositories`` and ``owners`` that hold the same secret, and one
    of these as its ``verdict``:

    * ``example``: it has ``example_owners`` owners, or several with ``example_repositories``
      repositories between them.
    * ``placeholder``: it is a stock phrase, has only letters or has few distinct characters.
    * ``shared``: it looks real, but has more than one owner.
    * ``live``: it looks real and has a single owner.

    Null and empty texts have no findings. Null counts as one owner, or as one repository of its
    owner. Repeated rows get the same findings and change no count.
    """
    body = text_or_empty(files, text)
    scanned = materialize(
        files.select(
            fingerprint(body).alias("content"),
            F.xxhash64(get_column(files, owner)).alias("owner"),
            F.xxhash64(get_column(files, repository)).alias("repository"),
            F.concat(
                *(_extract_matches(body, *pair) for pair in enumerate(detectors))
            ).alias("matches"),
        )
    ).filter(F.size("matches") > 0)

    owners = F.col("owners")
    repositories = F.col("repositories")
    copied = (owners >= example_owners) | (
        (owners > 1) & (repositories >= example_repositories)
    )
    verdict = (
        F.when(copied, "example")
        .when(~F.col("plausible"), "placeholder")
        .when(owners > 1, "shared")
        .otherwise("live")
    )
    judged = lookup_join(
        _locate_secrets(scanned),
        materialize(_count_repositories_and_owners(scanned)),
        "secret",
    ).withColumns(
        {
            "kind": F.lit([detector.kind for detector in detectors])[F.col("detector")],
            "base": F.lit([detector.base for detector in detectors])[F.col("detector")],
            "verdict": verdict,
        }
    )
    finding = F.struct(
        "kind", "start", "end", "base", "verdict", "repositories", "owners"
    )
    in_order = F.sort_array(
        F.collect_list(F.struct("start", "detector", finding.alias("finding")))
    )
    reported = judged.filter("base OR verdict = 'live'")
    by_content = materialize(
        reported.groupBy("content").agg(in_order["finding"].alias("findings"))
    )

    rows = lookup_join(
        nest_columns(files, content=fingerprint(body)), by_content, "content", "left"
    )
    return unnest_columns(
        rows, findings=F.coalesce("findings", F.array().cast(_FINDINGS_TYPE))
    )


def _extract_matches(text: Column, number: int, detector: Detector) -> Column:
    """A detector's matches in text order. ``step`` is the distance from the last one's end."""
    pattern = F.lit(detector.pattern)

    def describe(found: Column) -> Column:
        match, secret = found["match"], found["secret"]
        span = match if detector.whole_match else secret
        return F.struct(
            F.lit(number).alias("detector"),
            (F.length(found["gap"]) + F.length(match)).alias("step"),
            (F.position(F.reverse(span), F.reverse(match)) - 1).alias("trailing"),
            F.length(span).alias("length"),
            F.when(F.length(secret) >= detector.min_length, fingerprint(secret)).alias(
                "secret"
            ),
            _is_plausible_secret(secret).alias("plausible"),
        )

    def described(matches: Column) -> Column:
        zipped = F.arrays_zip(
            matches.alias("match"),
            F.regexp_extract_all(text, pattern, detector.group).alias("secret"),
            F.slice(F.split(text, pattern), 1, F.size(matches)).alias("gap"),
        )
        return F.when(F.size(matches) > 0, F.transform(zipped, describe)).otherwise(
            F.array()
        )

    return let(F.regexp_extract_all(text, pattern, 0), described)


def _is_plausible_secret(secret: Column) -> Column:
    varied = F.size(F.array_distinct(F.split(secret, ""))) >= _MIN_DISTINCT_CHARACTERS
    return varied & secret.rlike("[^A-Za-z_.-]") & ~secret.rlike(_PLACEHOLDER_PATTERN)


def _locate_secrets(scanned: DataFrame) -> DataFrame:
    """Where each secret lies, once per distinct text."""
    so_far = Window.partitionBy("content", "detector").orderBy("number")
    return (
        scanned.dropDuplicates(["content"])
        .select("content", F.posexplode("matches").alias("number", "match"))
        .select("content", "number", "match.*")
        .withColumn("end", F.sum("step").over(so_far) - F.col("trailing"))
        .withColumn("start", F.col("end") - F.col("length"))
        .filter("secret IS NOT NULL")
        .select("content", "start", "end", "detector", "secret", "plausible")
    )


def _count_repositories_and_owners(scanned: DataFrame) -> DataFrame:
    """Distinct ``repositories`` and ``owners`` per secret, counted in steps that pre-aggregate."""
    return (
        scanned.select(
            "owner", "repository", F.explode("matches.secret").alias("secret")
        )
        .filter("secret IS NOT NULL")
        .distinct()
        .groupBy("secret", "owner")
        .count()
        .groupBy("secret")
        .agg(F.sum("count").alias("repositories"), F.count("*").alias("owners"))
    )
