from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from starhouse.llm.piece_lattice import Lattice, to_code_points, build_suffix_array
from starhouse.llm.queries import (
    PIECE_MODEL,
    sentence_piece_ids,
    resolve_tokenizer_path,
)
from starhouse.llm.sentence_pieces import PieceTokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_records,
)
from tests.support import collect_sorted, get_data_folder, collect_tuples

VOCABULARIES = st.dictionaries(
    st.text("ab", min_size=2, max_size=5), st.integers(-9, -1), max_size=20
).map(lambda pieces: {**pieces, "a": -10, "b": -10})
WORDS = st.lists(st.text("aaabbc", min_size=1, max_size=25), min_size=1, max_size=6)


@pytest.fixture(scope="module")
def processor() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_MODEL))


def segment(scores: dict[str, int], model_type: str, words: list[str]) -> list[str]:
    text = "".join(words)
    starts, _ = Lattice(scores, model_type).segment(
        to_code_points(text), np.array([*map(len, words)])
    )
    return [
        text[start:stop]
        for start, stop in zip(starts, [*starts[1:], len(text)], strict=True)
    ]


@given(st.text("ab梦", min_size=1, max_size=60), st.integers(1, 40))
def test_suffix_array_is_sorted_up_to_depth(text, depth):
    prefixes = [
        text[start : start + depth]
        for start in build_suffix_array(to_code_points(text), depth)
    ]
    assert prefixes == sorted(text[start : start + depth] for start in range(len(text)))


@settings(max_examples=200, deadline=None)
@given(VOCABULARIES, WORDS)
def test_bpe_segmentation_matches_greedy_merging(scores, words):
    def apply_merges(word: str) -> list[str]:
        parts = list(word)
        while candidates := [
            n for n in range(len(parts) - 1) if parts[n] + parts[n + 1] in scores
        ]:
            best = max(candidates, key=lambda n: scores[parts[n] + parts[n + 1]])
            parts[best : best + 2] = [parts[best] + parts[best + 1]]
        return parts

    assert segment(scores, "bpe", words) == [
        part for word in words for part in apply_merges(word)
    ]


@settings(max_examples=200, deadline=None)
@given(VOCABULARIES, WORDS)
def test_unigram_segmentation_finds_highest_scoring_path(scores, words):
    all_scores = {**scores, "c": -20}

    @cache
    def compute_best_score(word: str) -> int:
        return max(
            (
                score + compute_best_score(word[len(p) :])
                for p, score in all_scores.items()
                if word.startswith(p)
            ),
            default=0,
        )

    assert sum(all_scores[piece] for piece in segment(scores, "unigram", words)) == sum(
        map(compute_best_score, words)
    )


def test_edge_case_texts_match_sentencepiece_and_round_trip(spark, processor):
    vocabulary = "".join(
        map(processor.id_to_piece, range(259, processor.get_piece_size()))
    ).replace("▁", " ")
    texts = [
        *EDGE_CASE_TEXTS,
        "<s></s><unk><0x41>",
        " " * 70 + "x  y ",
        "=" * 99,
        "𠜎\U0010ffff",
    ]
    texts += [vocabulary, generate_text(0, 50_000)]
    docs_df = create_documents_df(
        spark, [*enumerate(texts), (None, "twice"), (None, "twice")]
    )
    tokenizer = PieceTokenizer(resolve_tokenizer_path(PIECE_MODEL))
    actual = (
        docs_df.withColumn("ids", tokenizer.encode("text"))
        .select("text", "ids", tokenizer.decode("ids"))
        .collect()
    )
    assert len(actual) == len(texts) + 2
    for text, ids, decoded in actual:
        assert ids == processor.encode(text or "")
        assert decoded == (text or "")


def test_decode_handles_special_null_and_invalid_ids(spark, processor):
    ids_df = spark.sql(
        "VALUES (0, array(1, 272, NULL, 272, 2)), (1, NULL), (2, array(-1)), (3, array(258)) AS t(n, ids)"
    )
    decoded_df = ids_df.orderBy("n").select(
        PieceTokenizer(resolve_tokenizer_path(PIECE_MODEL)).decode("ids")
    )
    assert collect_tuples(decoded_df) == [
        ("the the",),
        ("",),
        (processor.decode([0]),),
        ("�",),
    ]


def test_empty_table(spark):
    assert (
        create_documents_df(spark, [])
        .select(PieceTokenizer(resolve_tokenizer_path(PIECE_MODEL)).encode("text"))
        .collect()
        == []
    )


def test_query_matches_sentencepiece(spark, processor):
    folder = get_data_folder("sf0.01")
    expected = [
        (row["doc_id"], processor.encode(row["text"] or ""), True)
        for row in read_records(folder, "documents")
    ]
    assert collect_sorted(
        sentence_piece_ids(spark, folder), "doc_id", "ids", "decodes_to_text"
    ) == collect_sorted(expected)
