"""Detect each file's licence from its own notice, or from the nearest licence file above it.

The texts are read once and never shuffled. Inheritance is resolved per directory, by joining its
ancestors to the directories that contain a licence file. To handle skew, a directory with a large
share of all files or folders under it is joined in slices.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from stakewatch.llm.license_match import (
    LICENSE_KEYWORD_PATTERN,
    UNRECOGNISED,
    TemplateIndex,
)
from stakewatch.llm.license_templates import LicenseTemplate, default_templates
from stakewatch.llm.text import null_to_empty
from stakewatch.partitioning.joins import sliced_join
from stakewatch.session import register_pickle_by_value
from stakewatch.sources.scratch import materialize

register_pickle_by_value(__name__)

MIN_SIMILARITY = 0.65

_LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][^/.]*)?(\.(txt|md|rst|lesser))?\z"
)

_NOTICES_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "similarity": pa.float64(),
            "start": pa.int64(),
            "end": pa.int64(),
        }
    )
)


def _match_licenses(
    batches: Iterator[pa.RecordBatch], index: TemplateIndex, min_similarity: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch["text"]
        is_license_file = batch["is_license_file"]
        notices = [[]] * len(batch)
        is_candidate = pc.or_(
            is_license_file, pc.match_substring_regex(texts, LICENSE_KEYWORD_PATTERN)
        )
        for row in pc.indices_nonzero(is_candidate).to_pylist():
            text = texts[row].as_py().decode(errors="replace")
            notices[row] = index.notices(
                text, is_license_file[row].as_py(), min_similarity
            )
        yield batch.drop_columns("text").append_column(
            "notices", pa.array(notices, _NOTICES_TYPE)
        )


def _folder_key(repository: Column, path_parts: Column) -> Column:
    return struct(repository.alias("repository"), path_parts.alias("names"))


def _find_nearest_license_files(scanned: DataFrame) -> DataFrame:
    """Return the best licence file of each folder's nearest licensed ancestor, if it has one."""
    best_notice = get("notices", 0)
    candidate = struct(
        -size("folder.names"),
        -coalesce(best_notice.similarity, lit(0.0)),
        "path",
        coalesce(best_notice.license, lit(UNRECOGNISED)).alias("license"),
        best_notice.similarity.alias("similarity"),
    )
    licenses_by_folder = scanned.where("is_license_file").groupBy(
        col("folder").alias("ancestor")
    )
    path_parts = col("folder.names")
    ancestors = transform(
        sequence(lit(0), size(path_parts)),
        lambda depth: _folder_key(
            col("folder.repository"), F.slice(path_parts, 1, depth)
        ),
    )
    folders = materialize(
        scanned.select("folder").where(path_parts.isNotNull()).distinct()
    )
    folder_ancestors = folders.withColumns(
        {"id": xxhash64("folder"), "ancestor": explode(ancestors)}
    )
    return materialize(
        sliced_join(
            folder_ancestors,
            materialize(licenses_by_folder.agg(F.min(candidate).alias("terms"))),
            ["ancestor"],
        )
        .groupBy("folder")
        .agg(F.min("terms").alias("inherited"))
    )


def scan_licenses(
    files: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Detect the licence of each row of (doc_id, repository, path, text).

    Returns doc_id, repository, path, license, similarity, origin, license_path and ``notices``,
    all matching passages anywhere in the text. origin is ``own``, ``inherited`` or ``none``. A
    licence file that matches no template still overrides parent licences, as ``NOASSERTION``. If a
    folder has several, the closest match is used, with ties broken by path. A notice of a known
    licence with a missing or unknown version marks the file ``NOASSERTION``, so it inherits nothing.

    A null text is treated as empty, and a null repository as an ordinary key. A row with a null
    path inherits nothing. Ids do not affect the result, and duplicate rows are preserved.
    """
    index = TemplateIndex(default_templates() if templates is None else templates)
    directory = regexp_extract("path", r"(?s)\A(.*)/", 1)
    path_parts = F.filter(split(directory, "/"), lambda part: ~part.isin("", "."))
    rows = files.select(
        "doc_id",
        "repository",
        "path",
        null_to_empty("path").rlike(_LICENSE_FILE_PATTERN).alias("is_license_file"),
        null_to_empty("text").cast("binary").alias("text"),
    )
    schema = rows.drop("text").schema.add("notices", from_arrow_type(_NOTICES_TYPE))
    matched = rows.mapInArrow(
        partial(_match_licenses, index=index, min_similarity=min_similarity), schema
    )
    key_cols = {
        "id": monotonically_increasing_id(),
        "folder": _folder_key(col("repository"), path_parts),
    }
    scanned = materialize(matched.withColumns(key_cols))
    own_notice = get("notices", 0)
    inherited = col("inherited")
    origin = when(own_notice.isNotNull(), "own").when(
        inherited.isNotNull(), "inherited"
    )
    # Hint a sort-merge join: paths compress so well that Spark underestimates their broadcast size.
    return sliced_join(
        scanned, _find_nearest_license_files(scanned).hint("merge"), ["folder"], "left"
    ).select(
        "doc_id",
        "repository",
        "path",
        coalesce(own_notice.license, inherited.license).alias("license"),
        coalesce(own_notice.similarity, inherited.similarity).alias("similarity"),
        origin.otherwise("none").alias("origin"),
        when(own_notice.isNotNull(), col("path"))
        .otherwise(inherited.path)
        .alias("license_path"),
        "notices",
    )
