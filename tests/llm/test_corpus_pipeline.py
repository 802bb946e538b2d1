import pytest

import corpus_pipeline
from starhouse.llm.tasks import store
from tests.llm.support import (
    replace_random_words,
    generate_text,
    read_records,
    with_conflicting_columns,
)
from tests.support import collect_sorted, get_data_folder, create_df

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def collect_stage_results(spark, rows) -> list:
    docs = with_conflicting_columns(create_df(spark, COLUMNS, rows))
    results = [
        docs := store(stage(spark, docs, get_data_folder("sf0.01")))
        for _, stage in corpus_pipeline.STAGES
    ]
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    return results


def test_each_stage_produces_expected_output(spark):
    text = generate_text(0, 20_000)
    # The insults and the password are synthetic test data.
    texts = {
        1: "you idiot, you pathetic clown",
        2: text,
        3: text,
        4: replace_random_words(text, 0, 50),
        6: None,
        7: "",
    }
    texts[5] = "log in with password=9f3b7c1de08a4625bd today"
    rows = [
        (doc_id, text, None, None, text and len(text) or None)
        for doc_id, text in texts.items()
    ]
    *stage_outputs, packed_df = collect_stage_results(
        spark, [*rows, rows[1], (None, "no id", "en", "web", 5)]
    )
    assert [
        [doc_id for (doc_id,) in collect_sorted(docs, "doc_id")]
        for docs in stage_outputs
    ] == [
        [None, 2, 2, 3, 4, 5, 6, 7],
        [None, 2, 4, 5, 6],
        [None, 2, 5, 6],
        [None, 2, 5, 6],
    ]
    redacted = collect_sorted(stage_outputs[-1].filter("doc_id > 2"), "text", "n_chars")
    assert redacted == [(None, None), ("log in with password=[SECRET] today", 35)]
    assert collect_sorted(packed_df.filter("start = 0"), "doc_id") == [
        (None,),
        (2,),
        (5,),
        (6,),
    ]


def test_empty_table(spark):
    assert [result.count() for result in collect_stage_results(spark, [])] == [0] * 5


def test_pipeline_packs_most_clean_documents_without_duplicates(spark):
    folder = get_data_folder("sf0.01")
    packed_ids = [
        doc_id
        for (doc_id,) in collect_sorted(
            corpus_pipeline.run(spark, folder).filter("start = 0"), "doc_id"
        )
    ]
    texts = {row["doc_id"]: row["text"] for row in read_records(folder, "documents")}
    assert (
        len({texts[doc_id] for doc_id in packed_ids})
        == len(packed_ids)
        == pytest.approx(0.8 * len(texts), rel=0.15)
    )
