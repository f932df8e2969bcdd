"""End-to-end corpus pipeline tests in which each stage consumes the previous stage's output."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_reference_encoder,
    generate_text,
    table,
)
from wearcast.llm import jobs
from wearcast.settings import MAX_BROADCAST_ROWS
from wearcast.sources.staging import stage

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


@pytest.mark.parametrize("broadcast_rows", [MAX_BROADCAST_ROWS.default, 0])
def test_each_stage_produces_expected_output(spark, tmp_path, limits, broadcast_rows):
    limits({MAX_BROADCAST_ROWS: broadcast_rows})
    rng = random.Random(0)
    texts = {doc_id: generate_text(rng, 150) for doc_id in range(60)}
    # Synthetic cases: low-quality texts, an unknown script, an exact and a near duplicate.
    texts |= {
        doc_id: generate_text(rng, 90).upper().replace(" ", "$$ ")
        for doc_id in range(60, 80)
    }
    texts |= {
        80: generate_text(rng, 150, "λα μο ρι θε ψυ"),
        81: texts[1],
        82: texts[2] + " and more",
    }
    texts |= {83: None, 84: ""}
    rows = [
        (
            doc_id,
            text,
            "xx" if doc_id < 50 else None,
            ("a", "b", "c", None)[doc_id % 4],
            None,
        )
        for doc_id, text in [*texts.items(), (3, texts[3])]
    ]
    labels = [(doc_id, int(doc_id < 60), None) for doc_id in range(0, 80, 2)] + [
        (1, None, None)
    ]
    table(spark, labels, LABELS_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    stage_dfs = [table(spark, rows, DOCUMENTS_SCHEMA)]
    for _, stage_fn in corpus_pipeline.STAGES:
        stage_dfs.append(stage(stage_fn(spark, stage_dfs[-1], str(tmp_path))))
    after_quality, after_language, after_dedup, after_mixing = (
        Counter(row.doc_id for row in df.collect()) for df in stage_dfs[1:5]
    )

    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    assert after_quality == Counter([*range(60), 80, 81, 82, 3])
    assert after_language == Counter([*range(60), 81, 82, 3])
    assert after_dedup == Counter(range(60))
    assert set(after_mixing) <= set(after_dedup) and set(after_mixing.values()) == {
        1,
        2,
    }
    assert abs(after_mixing.total() - 90) <= 2
    encode = make_reference_encoder(jobs.load_vocabulary(end_id=1))
    token_counts = Counter()
    for segment in stage_dfs[-1].collect():
        token_counts[segment.doc_id] += segment.length
    assert token_counts == {
        doc_id: n * len(encode(texts[doc_id])) for doc_id, n in after_mixing.items()
    }


def test_output_is_empty_when_all_documents_are_filtered_out(spark, tmp_path):
    rows = [(None, text, None, None, None) for text in EDGE_CASE_TEXTS]
    table(spark, rows, DOCUMENTS_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, [], LABELS_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")

    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
