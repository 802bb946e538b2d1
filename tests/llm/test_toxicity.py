from random import Random

import pandas as pd
import pytest

from starhouse.llm.queries import read_table, build_toxicity_model, toxicity_scores
from starhouse.llm.toxicity import drop_toxic, train_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted, get_data_folder, create_df

# Synthetic insults, and a small synthetic vocabulary for the surrounding text.
INSULTS = ["grobnik", "zwump", "fyx"]
VOCABULARY = generate_text(0, 500).split()


def generate_comment(seed: int, num_words: int, insult: str = "") -> str:
    words = Random(seed).choices(VOCABULARY, k=num_words)
    return " ".join([*words[: num_words // 2], insult, *words[num_words // 2 :]])


def labels(spark, rows):
    return with_conflicting_columns(create_df(spark, "doc_id bigint, toxic int", rows))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_comment(n, 40, INSULTS[n % 3] if n < 90 else ""))
        for n in range(600)
    ]
    # Add many duplicates of one toxic text that also contains harmless words.
    rows += [
        (n, generate_comment(0, 40, "grobnik zwump harmless bystander"))
        for n in range(600, 700)
    ]
    rows += [(700, None), (None, "x")]
    label_rows = [(n, int(n < 90 or 600 <= n < 700)) for n in range(701)] + [
        (1, 1),
        (2, None),
        (None, 1),
        (9999, 1),
    ]
    return train_toxicity(create_documents_df(spark, rows), labels(spark, label_rows))


def test_detects_single_insult_anywhere_in_long_text(spark, model):
    toxic_texts = [
        generate_comment(1, 100_000, "Zwump!"),
        f"{generate_comment(2, 50_000)} FYX",
        "grobnik, you",
        generate_comment(3, 30, "(grobnik)"),
    ]
    clean_texts = [
        *EDGE_CASE_TEXTS,
        generate_comment(1, 100_000),
        generate_comment(4, 30, "harmless bystander"),
        "unfyxed",
    ]
    docs_df = create_documents_df(
        spark,
        [
            *enumerate(clean_texts),
            *enumerate(toxic_texts, start=100),
            (None, "fine"),
            (None, "fine"),
        ],
    )
    filtered_df = drop_toxic(docs_df, model, 0.7)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted(filtered_df, "doc_id") == [
        (None,),
        (None,),
        *((n,) for n in range(len(clean_texts))),
    ]


def test_word_can_be_toxic_only_when_repeated(spark):
    train_df = create_documents_df(
        spark,
        [
            (n, generate_comment(n, 40, "plonk " * (3 if n < 100 else 1)))
            for n in range(400)
        ],
    )
    trained_model = train_toxicity(
        train_df, labels(spark, [(n, int(n < 100)) for n in range(400)])
    )
    test_df = create_documents_df(
        spark,
        [
            (1, generate_comment(1001, 40, "plonk")),
            (2, f"Plonk! {generate_comment(1002, 40, 'plonk')} plonk"),
        ],
    )
    assert collect_sorted(drop_toxic(test_df, trained_model, 0.7), "doc_id") == [(1,)]


def test_empty_table(spark, model):
    assert drop_toxic(create_documents_df(spark, []), model, 0.7).count() == 0


@pytest.mark.parametrize(("count", "lowest", "highest"), [(0, 0.5, 0.5), (50, 0, 0.1)])
def test_score_is_constant_without_toxic_examples(spark, count, lowest, highest):
    docs_df = create_documents_df(
        spark, [(n, generate_comment(n, 20)) for n in range(count)]
    )
    baseline_model = train_toxicity(
        docs_df, labels(spark, [(n, 0) for n in range(count)])
    )
    (score,) = {
        score
        for (score,) in collect_sorted(
            create_documents_df(spark, enumerate([None, "zwump"])).select(
                baseline_model.score("text")
            )
        )
    }
    assert lowest <= score <= highest


def test_held_out_labels_do_not_leak_into_training(spark):
    docs_df, labels_df = (
        read_table(spark, get_data_folder("sf0.01"), name)
        for name in ("documents", "labels")
    )
    flipped_df = labels_df.selectExpr(
        "doc_id", "if(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic) AS toxic"
    )
    assert build_toxicity_model(docs_df, labels_df) == build_toxicity_model(
        docs_df.repartition(5), flipped_df
    )


@pytest.fixture(scope="module")
def held_out(spark) -> pd.DataFrame:
    folder = get_data_folder("sf0.1")
    scored_df = (
        toxicity_scores(spark, folder)
        .where("held_out")
        .join(read_table(spark, folder, "labels"), "doc_id")
    )
    return scored_df.toArrow().to_pandas()


def test_held_out_auc_and_false_positive_rate(held_out):
    is_toxic = held_out.toxic == 1
    roc_auc = (held_out.score.rank()[is_toxic].mean() - (is_toxic.sum() + 1) / 2) / (
        ~is_toxic
    ).sum()
    assert roc_auc > 0.95
    assert held_out.predicted[~is_toxic].mean() < 0.01


def test_held_out_recall(held_out):
    assert held_out.predicted[held_out.toxic == 1].mean() > 0.9
