"""Tests that each corpus pipeline stage drops the expected rows. All texts are synthetic."""

from collections import Counter

import corpus_pipeline
from orderlake.llm.runtime import stored
from tests.llm.support import (
    DOCUMENTS_DDL,
    edge_case_rows,
    generate_text,
    token_ids,
    with_conflicting_columns,
)
from tests.support import make_df


def write_dataset(spark, data_dir, rows):
    docs = with_conflicting_columns(make_df(spark, rows, DOCUMENTS_DDL))
    docs.write.parquet(f"{data_dir}/documents.parquet")
    make_df(spark, [], "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return docs


def test_each_stage_transforms_previous_stage_output(spark, root):
    rows = [
        (n, generate_text(n), "en", "web" if n % 10 else "books") for n in range(150)
    ] + edge_case_rows()
    rows += [
        (200, generate_text(200).replace(" ", " | "), "en", "web"),
        (
            201,
            generate_text(201) + " You are a worthless idiot. I will hurt you.",
            "en",
            "web",
        ),
        (202, generate_text(7) + " The end.", "en", "web"),
    ]
    docs = write_dataset(spark, root, rows)
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(stored(stage(spark, results[-1], root)))
    raw, high_quality, non_toxic, deduped, mixed, pieces = (
        result.collect() for result in results
    )

    def get_removed_ids(before, after):
        return Counter(row.doc_id for row in before) - Counter(
            row.doc_id for row in after
        )

    assert all(result.columns == docs.columns for result in results[:-1])
    assert get_removed_ids(raw, high_quality) == Counter(
        [200, 900, 901, 902, 905, None]
    )
    assert get_removed_ids(high_quality, non_toxic) == Counter([201])
    assert get_removed_ids(non_toxic, deduped) == Counter([202, 904])
    assert set(mixed) < set(deduped) and get_removed_ids(mixed, deduped)[10] >= 1
    assert sum(piece.length for piece in pieces) == sum(
        len(token_ids(r.text)) + 1 for r in mixed
    )


def test_empty_input_writes_no_sequences(spark, root):
    write_dataset(spark, root, [])
    corpus_pipeline.main([root, f"{root}/sequences"])

    assert spark.read.parquet(f"{root}/sequences").collect() == []
