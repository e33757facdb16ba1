"""Test that source mixing reaches the target sizes without exceeding the upsampling cap."""

import math
from collections import Counter

from pyspark.sql.functions import lit

from stakewatch.llm import mixing, queries
from tests.llm import corpus
from tests.llm.corpus import make_document
from tests.support import assert_same_rows, to_tuples


def reference_targets(sizes: dict, weights: dict) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(uncapped.values())
        newly_capped = {
            s: 3.0 * sizes[s]
            for s, weight in uncapped.items()
            if weight * scale > 3 * sizes[s]
        }
        if not newly_capped:
            return capped | {
                source: weight * scale for source, weight in uncapped.items()
            }
        capped |= newly_capped


def make_sources_df(spark, *rows):
    return spark.createDataFrame(rows, "source string, source_size long, weight double")


def test_sampled_source_sizes_are_within_tolerance_of_targets(
    spark, as_if_large, tmp_path
):
    counts = {"": 3, "B": 900, "a": 2000, "z": 300, "é": 60, "\uffff": 500, "🎲": 700}
    rows = [
        make_document(10_000 * (i + 1) + n, "word " * (5 + n % 20), source=source)
        for i, (source, count) in enumerate(counts.items())
        for n in range(count)
    ]
    rows += [make_document(1, None, source="blank"), *corpus.make_edge_case_documents()]
    sizes = Counter()
    for _, text, _, source, _ in rows:
        sizes[source] += len(corpus.words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_targets(
        sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted_sources)}
    )
    assert (
        2 < sum(targets[source] == 3 * sizes[source] for source in sizes) < len(sizes)
    )

    result = queries.source_mix(spark, corpus.write_corpus(tmp_path, documents=rows))
    expected = [
        (r[0], len(corpus.words(r[1])), sizes[r[3]], targets[r[3]]) for r in rows
    ]
    assert_same_rows(result.select("doc_id", "size", "source_size", "target"), expected)
    corpus.assert_efficient_jvm_plan(result)
    mixed = result.collect()
    for source, target in targets.items():
        source_rows, rate = [row for row in mixed if row.source == source], target / (
            sizes[source] or 1
        )
        assert {row.copies for row in source_rows} <= {
            math.floor(rate),
            math.ceil(rate),
        }
        max_stddev = math.sqrt(sum(row.size**2 for row in source_rows)) / 2
        assert abs(sum(row.taken for row in source_rows) - target) <= 4 * max_stddev


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    plan = mixing.plan_mix(
        make_sources_df(spark, ("a", 2, 5.0), ("b", 18, 2.0), ("c", 80, 1.0))
    )
    assert_same_rows(
        plan.select("source", "target"), [("a", 6.0), ("b", 54.0), ("c", 40.0)]
    )


def test_infeasible_budget_caps_all_sources(spark):
    sources = make_sources_df(
        spark, ("a", 10, 1.0), ("b", 500, 0.0), ("c", 500, None), (None, 0, 1.0)
    )
    rates = mixing.plan_mix(sources).select("source", "rate")
    assert_same_rows(rates, [("a", 3.0), ("b", 0.0), ("c", 0.0), (None, 0.0)])


def test_resampling_copies_full_rows_and_is_independent_of_partitioning(spark):
    rows = [make_document(n, "two words", source="ab"[n % 4 > 0]) for n in range(400)]
    documents = corpus.with_clashing_columns(
        corpus.table(spark, "documents", rows),
        "rate",
        "copies",
        "weight",
        "target",
        "source_size",
    )
    plan = queries.production_mix(documents, lit(2))
    mixed = mixing.resample_documents(documents, plan)
    copy_counts = dict(
        to_tuples(
            mixing.sample_copy_counts(documents, plan).select(
                "document.doc_id", "copies"
            )
        )
    )
    assert mixed.columns == documents.columns and set(copy_counts.values()) == {
        0,
        1,
        2,
        3,
    }
    assert_same_rows(
        mixed, [row for row in to_tuples(documents) for _ in range(copy_counts[row[0]])]
    )
    assert_same_rows(mixed, mixing.resample_documents(documents.repartition(3), plan))
    assert sorted(to_tuples(mixed)) != sorted(
        to_tuples(mixing.resample_documents(documents, plan, seed=1))
    )
