"""Test source mixing against a reference that sorts each source by hash."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, table, split_words
from wearcast.llm import jobs
from wearcast.llm.mixing import (
    Census,
    assign_cyclic_weights,
    plan_mixture,
    allocate_budget,
)

DOCUMENTS_SCHEMA = "doc_id bigint, source string, text string"


def make_corpus() -> list[tuple]:
    rng = random.Random(0)
    sources = rng.choices(["hot", "b", "", None], [6, 1, 1, 1], k=400)
    rows = [
        (doc_id, source, "w " * rng.randrange(40))
        for doc_id, source in enumerate(sources)
    ]
    rows += [(500 + i, "odd", text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    return [
        *rows,
        *rows[:5],
        (None, "b", "no id"),
        (600, "void", None),
        (601, "b", "w " * 99_000),
    ]


def test_cyclic_weights_follow_code_point_order(spark):
    names = ["", "B", "a", "src10", "src2", "￿", "😀", None]
    sources_df = table(
        spark, [(name,) for name in reversed(names)], "source string"
    ).select("source")

    assert dict(assign_cyclic_weights(sources_df, (5, 2, 1)).collect()) == dict(
        zip(names, [5, 2, 1] * 3)
    )


@pytest.mark.parametrize(
    ("budget", "targets"),
    [
        (9, [5, 2, 1, 1, 0, 0]),
        (150, [20, 60, 35, 35, 0, 0]),
        (10**6, [20, 60, 200, 200, 0, 0]),
    ],
)
def test_redistributes_excess_budget_from_capped_sources(spark, budget, targets):
    rows = [(10, 5), (30, 2), (100, 1), (100, 1), (0, 5), (50, None)]
    sources_df = table(spark, rows, "source_size bigint, weight double")

    assert [
        row.target for row in allocate_budget(sources_df, budget, 2).collect()
    ] == pytest.approx(targets)


def test_samples_are_nested_hash_order_prefixes_closest_to_target(spark):
    docs_df = table(spark, make_corpus(), DOCUMENTS_SCHEMA)
    census = Census.of(docs_df)
    previous_counts = Counter()
    sampling_hash = F.shiftrightunsigned(F.xxhash64(F.lit(0), "fingerprint"), 4)
    for epochs in (0.3, 0.65, 2.5):
        targets_df = census.sources.withColumn("target", F.col("source_size") * epochs)
        mixture = plan_mixture(census, targets_df, bucket_bits=4)
        report = mixture.report(census).orderBy(sampling_hash).collect()
        rows_by_source = defaultdict(list)
        for row in report:
            rows_by_source[row.source].append(row)
        for source_rows in rows_by_source.values():
            copies = [row.copies for row in source_rows]
            assert (
                copies == sorted(copies, reverse=True) and copies[0] - copies[-1] <= 1
            )
            total = int(epochs) * source_rows[0].source_size
            prefix_sums = {"nothing": total} | {
                row.doc_id: (total := total + row.size) for row in source_rows
            }
            abs_error = abs(
                sum(row.copies * row.size for row in source_rows)
                - source_rows[0].target
            )
            assert abs_error == pytest.approx(
                min(abs(n - source_rows[0].target) for n in prefix_sums.values())
            )

        mixed_df = mixture.apply(docs_df.repartition(5))
        sampled_counts = Counter(row.doc_id for row in mixed_df.collect())
        assert mixed_df.columns == docs_df.columns
        assert sampled_counts == Counter(
            row.doc_id for row in report for _ in range(row.copies)
        )
        assert previous_counts < sampled_counts
        previous_counts = sampled_counts


def test_source_mix_job_handles_edge_cases(spark, tmp_path):
    rows = make_corpus()
    table(spark, rows, DOCUMENTS_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    actual = jobs.source_mix(spark, str(tmp_path)).collect()

    expected_sizes = [(doc_id, len(split_words(text))) for doc_id, _, text in rows]
    assert Counter((row.doc_id, row.size) for row in actual) == Counter(expected_sizes)
    assert all(row.taken in (0, row.size, 2 * row.size) for row in actual)
    targets = {row.source: row.target for row in actual}
    assert sum(targets.values()) == pytest.approx(
        1.5 * sum(size for _, size in expected_sizes)
    )


def test_sources_with_null_or_duplicate_ids_meet_targets(spark):
    id_by_source = {"nameless": None, "one id": 7}
    rows = [
        (id_by_source[source], source, f"text {i}")
        for source in id_by_source
        for i in range(100)
    ]
    docs_df = table(spark, rows, DOCUMENTS_SCHEMA)
    census = Census.of(docs_df)
    mixed_df = plan_mixture(
        census, census.sources.withColumn("target", F.lit(260.0))
    ).apply(docs_df)

    assert Counter(row.source for row in mixed_df.collect()) == dict.fromkeys(
        id_by_source, 130
    )


def test_empty_input_produces_empty_mix(spark):
    empty_df = table(spark, [], DOCUMENTS_SCHEMA)

    assert jobs.build_default_mixture(Census.of(empty_df)).apply(empty_df).isEmpty()
