"""Find credentials in text, and use owner counts to distinguish leaks from examples.

Patterns alone can't distinguish a tutorial key from a real one. However, an example is copied by
many unrelated owners, while a real credential has a single owner, even if it appears in many of
that owner's repositories. Every candidate is therefore hashed and counted across the whole corpus.

The texts are read once and never shuffled. Candidates only leave their task as hashes, and the
counts are joined back with a sliced join to handle skew from widely copied examples.
"""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from stakewatch.llm.text import null_to_empty
from stakewatch.partitioning.joins import sliced_join
from stakewatch.session import register_pickle_by_value
from stakewatch.sources.scratch import materialize

register_pickle_by_value(__name__)

PLACEHOLDER = "placeholder"
EXAMPLE = "example"
SHARED = "shared"
OWNER_SPECIFIC = "owner_specific"


class Detector(NamedTuple):
    """A pattern, valid in both Python and RE2, whose only capture group is the candidate secret.

    ``min_mixing`` is the minimum ratio of lowercase, uppercase and digit runs to candidate length.
    """

    kind: str
    pattern: str
    min_length: int = 0
    min_mixing: float = 0.0


# Findings from these detectors are always reported.
BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
    ),
    Detector("access", r"(AKIA[A-Z0-9]{16,})"),
    Detector("hex", r"([0-9a-f]{24,})"),
)

# Findings from these detectors are reported unless classified as placeholders or examples.
WIDER_DETECTORS = (
    Detector(
        "private_key",
        r"PRIVATE KEY-----\s*([A-Za-z0-9+/]{40,}(?:\s+[A-Za-z0-9+/]+)*=*)",
    ),
    Detector(
        "provider",
        r"\b((?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|sk_live_|sk-|AIza|hf_|npm_)[\w-]{20,})",
        min_mixing=0.25,
    ),
    Detector("web_token", r"\b(eyJ[\w.-]{39,}[\w-])"),
    Detector("bearer", r"\b[Bb]earer +([\w.~+/=-]{16,})", min_mixing=0.25),
    Detector("url_password", r"://[^\s:/@]+:([^\s/@]+)@", min_length=6),
    Detector("random", r"([A-Za-z0-9+/]{32,}=*)", min_mixing=0.45),
)

DETECTORS = BASE_DETECTORS + WIDER_DETECTORS

# Common markers of placeholder values.
_PLACEHOLDER_PATTERN = re.compile(
    r"example|sample|dummy|change_?me|placeholder|your[_-]|xxxx|[<{$]", re.I
)
_CLASS_RUN_PATTERN = re.compile(r"[a-z]+|[A-Z]+|[0-9]+")
_MIN_ENTROPY_BITS = 2.0

_CANDIDATES_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int64(),
            "detector": pa.int32(),
            "end": pa.int64(),
            "digest": pa.string(),
            "looks_live": pa.bool_(),
            "match_start": pa.int64(),
        }
    )
)


def _is_likely_secret(value: str) -> bool:
    probs = [count / len(value) for count in Counter(value).values()]
    entropy = -sum(p * math.log2(p) for p in probs)
    return entropy >= _MIN_ENTROPY_BITS and not _PLACEHOLDER_PATTERN.search(value)


def _find_candidates(text: str) -> Iterator[tuple]:
    """Yield candidate secrets, skipping non-base matches that earlier candidates fully cover."""
    covered = bytearray(len(text))
    for detector_index, detector in enumerate(DETECTORS):
        for match in re.finditer(detector.pattern, text, re.ASCII):
            value, (start, end) = match[1], match.span(1)
            is_mixed = len(
                _CLASS_RUN_PATTERN.findall(value)
            ) >= detector.min_mixing * len(value)
            is_new = detector in BASE_DETECTORS or covered.find(0, start, end) >= 0
            if len(value) >= detector.min_length and is_mixed and is_new:
                covered[start:end] = b"\1" * len(value)
                digest = hashlib.sha256(value.encode()).hexdigest()[:32]
                yield start, detector_index, end, digest, _is_likely_secret(
                    value
                ), match.start()


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find each batch's candidates, prefiltering with RE2 so Python scans only matching texts."""
    combined_pattern = "|".join(detector.pattern for detector in DETECTORS)
    for batch in batches:
        texts = batch["text"]
        candidates = [[]] * len(batch)
        for i in pc.indices_nonzero(
            pc.match_substring_regex(texts, combined_pattern)
        ).to_pylist():
            candidates[i] = list(
                _find_candidates(texts[i].as_py().decode(errors="replace"))
            )
        yield batch.drop_columns("text").append_column(
            "candidates", pa.array(candidates, _CANDIDATES_TYPE)
        )


def count_owners_and_repositories(candidates: DataFrame) -> DataFrame:
    """Count distinct owners and repositories per digest, from rows of (digest, owner, repository).

    Each step aggregates map-side before its shuffle, so a hot digest cannot overload a task.
    """
    distinct_df = candidates.select("digest", "owner", "repository").distinct()
    per_owner_df = distinct_df.groupBy("digest", "owner").count()
    return per_owner_df.groupBy("digest").agg(
        F.count("*").alias("owners"), F.sum("count").alias("repositories")
    )


def scan_secrets(
    documents: DataFrame,
    repository: Column | str = "repository",
    owner: Column | str = "owner",
    min_example_owners: int = 3,
    min_example_repositories: int = 5,
) -> DataFrame:
    """Return the doc_id and ``findings`` of each row of (doc_id, text).

    Findings are sorted by start, then by detector. Each has kind, start and end (code point
    offsets, end exclusive), digest, owners, repositories, verdict, is_base, is_reported and
    match_start. Start and end delimit the value, and match_start includes any prefix, such as
    ``token = "``. The verdict is

    * ``placeholder`` for a value that doesn't look like a credential,
    * ``example`` for one with at least ``min_example_owners`` and ``min_example_repositories``,
    * ``shared`` for any other value with multiple owners, as after a fork, and otherwise
    * ``owner_specific``.

    A null text is treated as empty. Null owners count as one owner, and an owner's null
    repositories as one repository. Every row is returned regardless of its id, and duplicate rows
    do not inflate the counts.
    """
    input_df = documents.select(
        "doc_id",
        xxhash64(owner).alias("owner"),
        xxhash64(repository).alias("repository"),
        null_to_empty("text").cast("binary").alias("text"),
    )
    schema = input_df.drop("text").schema.add(
        "candidates", from_arrow_type(_CANDIDATES_TYPE)
    )
    scanned_df = materialize(
        input_df.mapInArrow(_scan, schema).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    candidates_df = scanned_df.select(
        "row", "doc_id", "owner", "repository", inline("candidates")
    )
    n_owners = col("owners")
    n_repositories = col("repositories")
    verdict = (
        when(~col("looks_live"), PLACEHOLDER)
        .when(
            (n_owners >= min_example_owners)
            & (n_repositories >= min_example_repositories),
            EXAMPLE,
        )
        .when(n_owners > 1, SHARED)
        .otherwise(OWNER_SPECIFIC)
    )
    is_base = col("detector") < len(BASE_DETECTORS)
    finding = struct(
        get(lit([detector.kind for detector in DETECTORS]), "detector").alias("kind"),
        *("start", "end", "digest", n_owners, n_repositories),
        verdict.alias("verdict"),
        is_base.alias("is_base"),
        (is_base | verdict.isin(SHARED, OWNER_SPECIFIC)).alias("is_reported"),
        "match_start",
    )
    sorted_findings = sort_array(
        collect_list(struct("start", "detector", finding.alias("finding")))
    )
    findings_df = (
        sliced_join(
            candidates_df,
            materialize(count_owners_and_repositories(candidates_df)),
            ["digest"],
            row_id="row",
        )
        .groupBy("row", "doc_id")
        .agg(sorted_findings.finding.alias("findings"))
        .drop("row")
    )
    return findings_df.union(
        scanned_df.where(size("candidates") == 0).select("doc_id", array())
    )
