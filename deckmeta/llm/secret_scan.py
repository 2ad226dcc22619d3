"""Detect credentials and use distinct owner counts to separate live secrets from copied examples.

Uses only native Spark expressions, so no Python runs on the executors. Candidate values are hashed before the shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deckmeta.llm.frames import unpack_documents, pack_documents, settle
from deckmeta.operators.relational import lookup_join


@dataclass(frozen=True)
class Detector:
    """Regex detection rule for one type of credential.

    Matches of ``pattern`` are leftmost and non-overlapping. ``group`` is the capture group containing the credential;
    a match is dropped if that group has fewer than ``min_length`` characters. A ``tentative`` pattern is prone to
    false positives, so its matches are reported only when classified as live.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    tentative: bool = False


# Supported credential formats. Their order breaks ties between findings with the same start offset.
DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    Detector("access", "AKIA[A-Z0-9]{14,}"),
    Detector("hex", "[0-9a-f]{16,}"),
    Detector("url_password", r"://[^\s/:@]++:([^\s/@]{8,}+)@", group=1, tentative=True),
    Detector("opaque", "(?<![A-Za-z0-9+_-])[A-Za-z0-9+_-]{24,}={0,2}", tentative=True),
)

# Keywords and character sequences that indicate a placeholder value.
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|placeholder|change_?me|your[_-]|1234567|abcdefg|(.)\1{5}"
)
_MIN_DISTINCT_CHARACTERS = 6


def scan_secrets(
    docs: DataFrame,
    owner: str,
    repository: str,
    max_owners: int = 2,
    max_repositories: int = 50,
    detectors: Sequence[Detector] = DETECTORS,
) -> DataFrame:
    """Add a ``secrets`` column with each document's findings, sorted by start offset and then detector order.

    ``owner`` and ``repository`` are the names of the owner and repository columns. Each finding has ``start`` and
    ``end`` (offsets of the full match in code points, end exclusive), ``kind``, ``n_owners`` and ``n_repositories``
    (corpus-wide distinct counts for the same value), and a ``verdict``:

    - ``example``: has more than ``max_owners`` owners, or multiple owners and over ``max_repositories`` repositories;
    - ``live``: not an example, and looks generated (contains letters and digits and is not a placeholder);
    - ``doubtful``: anything else.

    Null or empty text has no findings. Null owners count as a single owner, and null repositories count as a single
    repository per owner. Duplicate rows do not affect these counts, and ids may be null.
    """
    documents = pack_documents(docs)
    source_cols = (
        F.col(name) if name == "doc_id" else F.col("carried")[name]
        for name in (owner, repository)
    )
    candidates = settle(_candidates(documents, *source_cols, detectors))

    per_owner = candidates.groupBy("value_hash", "owner").agg(
        F.count_distinct("repository").alias("repositories")
    )
    value_counts = per_owner.groupBy("value_hash").agg(
        F.count("*").alias("n_owners"), F.sum("repositories").alias("n_repositories")
    )
    n_owners = F.col("n_owners")
    is_widely_copied = (n_owners > max_owners) | (
        (n_owners > 1) & (F.col("n_repositories") > max_repositories)
    )
    verdict = (
        F.when(is_widely_copied, "example")
        .when(F.col("looks_live"), "live")
        .otherwise("doubtful")
    )
    classified = lookup_join(candidates, value_counts, ["value_hash"]).withColumn(
        "verdict", verdict
    )

    is_tentative = F.lit([detector.tentative for detector in detectors])[
        F.col("detector")
    ]
    finding = F.struct(
        "start", "detector", "end", "verdict", "n_owners", "n_repositories"
    )
    reported = classified.filter(~is_tentative | (F.col("verdict") == "live"))
    findings = settle(
        reported.groupBy("doc_key").agg(
            F.sort_array(F.collect_set(finding)).alias("findings")
        )
    )

    kinds = F.lit([detector.kind for detector in detectors])
    secrets = F.transform(
        F.coalesce("findings", F.array()),
        lambda item: item.withField("kind", kinds[item["detector"]]).dropFields(
            "detector"
        ),
    )
    return unpack_documents(
        documents.join(findings, "doc_key", "left").withColumn("secrets", secrets),
        "secrets",
    )


def _candidates(
    documents: DataFrame,
    owner: Column,
    repository: Column,
    detectors: Sequence[Detector],
) -> DataFrame:
    """Return one row per match, with its offsets and the hashes of its value, owner and repository.

    Spark's regex extraction does not return offsets, so each end offset is computed as the cumulative length of the
    matches so far and the gaps before them.
    """
    matches = documents.select(
        "doc_key",
        F.xxhash64(owner).alias("owner"),
        F.xxhash64(repository).alias("repository"),
        F.inline(
            F.concat(
                *(
                    _find_matches(index, detector)
                    for index, detector in enumerate(detectors)
                )
            )
        ),
    )
    value = F.col("value")
    annotated = matches.withColumns(
        {
            "value_hash": F.unhex(F.sha2(value, 256)),
            "long_enough": F.length(value)
            >= F.lit([detector.min_length for detector in detectors])[
                F.col("detector")
            ],
            "looks_live": _is_likely_secret(value),
        }
    )
    match_window = Window.partitionBy(
        "doc_key", "owner", "repository", "detector"
    ).orderBy("nth")
    end = F.sum(F.col("gap") + F.col("length")).over(match_window)
    with_offsets = (
        annotated.drop("value")
        .distinct()
        .withColumns({"start": end - F.col("length"), "end": end})
    )
    return with_offsets.filter("long_enough").drop(
        "nth", "gap", "length", "long_enough"
    )


def _find_matches(detector_index: int, detector: Detector) -> Column:
    """Return a detector's matches in ``text``. Texts with no match, the common case, are scanned only once."""
    text = F.col("text")
    pattern = F.lit(detector.pattern)
    segments = F.arrays_zip(
        F.split(text, detector.pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("whole"),
        F.regexp_extract_all(text, pattern, detector.group).alias("value"),
    )

    def build_match_struct(segment: Column, match_index: Column) -> Column:
        return F.struct(
            F.lit(detector_index).alias("detector"),
            match_index.alias("nth"),
            F.length(segment["gap"]).alias("gap"),
            F.length(segment["whole"]).alias("length"),
            segment["value"].alias("value"),
        )

    matches = F.transform(
        F.filter(segments, lambda segment: segment["whole"].isNotNull()),
        build_match_struct,
    )
    return F.when(text.rlike(detector.pattern), matches).otherwise(F.array())


def _is_likely_secret(value: Column) -> Column:
    has_varied_chars = (
        F.size(F.array_distinct(F.split(value, ""))) >= _MIN_DISTINCT_CHARACTERS
    )
    return (
        value.rlike("[0-9]")
        & value.rlike("[A-Za-z]")
        & ~value.rlike(_PLACEHOLDER_PATTERN)
        & has_varied_chars
    )
