"""Test the transducer against SentencePiece and the token counter against greedy matching."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import (
    ModelProto,
    NormalizerSpec,
    TrainerSpec,
)
from tokenizers.models import WordPiece

from milepost.llm import queries
from milepost.llm.tokens import pieces, vocabularies
from milepost.llm.tokens.counts import LongestMatchAutomaton, count_tokens
from milepost.llm.tokens.transducer import Transducer
from tests.compare import column, rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    get_physical_plan,
    generate_text,
    sample,
)
from tests.made_up_fleet import create_df

TEXTS = [
    *EDGE_CASE_TEXTS[1:],
    generate_text(20, 1),
    "<s> <unk> <0x41> </s>",
    "def f(x):\n" + " " * 37 + "return x ** 12345",
    "ﬁ Ａ ½ \N{NO-BREAK SPACE} 𝔘𝔘 \N{OGHAM LETTER BEITH}\U000e0100\U000e0101 한국어",
    "a" * 5001 + "-" * 300,
    "<turn>Sing <sep>along<turn>|<turn",
]
# Covers a prefix of another piece, a piece with a leading space, and two that NFKC would change.
USER_PIECES = ["<turn>", "<turn>|", "▁<sep>", "ing", "ＡＢ", "½"]


@pytest.fixture(scope="module")
def processor():
    return SentencePieceProcessor(model_file=str(vocabularies.default_model_path()))


@pytest.fixture(scope="module")
def transducer():
    return Transducer(vocabularies.read_model())


@settings(database=None, derandomize=True, deadline=None, max_examples=400)
@given(st.text(max_size=30) | st.text("ethina .-=\n", max_size=60))
def test_shortest_path_matches_bpe_encoding(transducer, processor, text):
    assert transducer.shortest_path(transducer.normalise(text)) == processor.encode(
        text
    )


def as_unigram(model: ModelProto) -> None:
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for index, piece in enumerate(model.pieces[259:]):
        piece.score = -4 - (index * 7919 % 1021) / 128


def with_normalisation(model: ModelProto) -> None:
    serialized_spec = SentencePieceNormalizer(
        rule_name="nmt_nfkc"
    ).serialized_normalizer_spec()
    spec = NormalizerSpec.FromString(serialized_spec)
    model.normalizer_spec.precompiled_charsmap = spec.precompiled_charsmap
    model.normalizer_spec.remove_extra_whitespaces = True


def without_bytes_or_prefix(model: ModelProto) -> None:
    del model.pieces[3:259]
    model.trainer_spec.byte_fallback = model.normalizer_spec.add_dummy_prefix = False


def with_user_pieces(model: ModelProto) -> None:
    pieces_by_text = {piece.piece: piece for piece in model.pieces}
    for text in USER_PIECES:
        piece = pieces_by_text.get(text) or model.pieces.add(piece=text)
        piece.type = ModelProto.SentencePiece.USER_DEFINED


@pytest.mark.parametrize("change", [id, as_unigram, with_normalisation])
def test_user_defined_piece_encoding_matches_sentencepiece(tmp_path, change):
    model = ModelProto.FromString(vocabularies.default_model_path().read_bytes())
    change(model)
    with_user_pieces(model)
    path = tmp_path / "changed.model"
    path.write_bytes(model.SerializeToString())
    reference = SentencePieceProcessor(model_file=str(path))
    tokenizer = Transducer(vocabularies.read_model(path))
    rng = random.Random(1)
    fragments = [*USER_PIECES, *"<>| Ａﬁe\u0301\u0338", "turn", "str"]
    for text in (
        "".join(rng.choices(fragments, k=rng.randint(1, 8))) for _ in range(3000)
    ):
        assert tokenizer.shortest_path(tokenizer.normalise(text)) == reference.encode(
            text
        ), text


@pytest.mark.parametrize(
    "change",
    [id, as_unigram, with_normalisation, without_bytes_or_prefix, with_user_pieces],
)
def test_encode_and_decode_match_sentencepiece(spark, tmp_path, change):
    model = ModelProto.FromString(vocabularies.default_model_path().read_bytes())
    change(model)
    path = tmp_path / "changed.model"
    path.write_bytes(model.SerializeToString())
    reference = SentencePieceProcessor(model_file=str(path))
    for row in pieces.decode(
        pieces.encode(create_documents_df(spark, TEXTS), path), path
    ).collect():
        assert row.piece_ids == reference.encode(row.text)
        assert row.decoded == reference.decode(row.piece_ids)
        assert row.lossless == (row.decoded == row.text)


def test_literal_whitespace_marker_is_reported_as_lossy(spark):
    assert column(
        pieces.encode(create_documents_df(spark, ["a▁b", "a b"])), "lossless"
    ) == [False, True]


def test_decode_handles_null_special_and_out_of_range_ids(spark, processor):
    word_id = processor.piece_to_id("▁word")
    ids_df = create_df(
        spark,
        "piece_ids array<long>",
        (None,),
        ([1, word_id, word_id, 2],),
        ([None, -1, 1 << 40],),
        ([258],),
    )
    assert column(pieces.decode(ids_df), "decoded") == ["", "word word", " ⁇ " * 3, "�"]


def test_read_model_rejects_unsupported_piece_type(tmp_path):
    model = ModelProto.FromString(vocabularies.default_model_path().read_bytes())
    model.pieces[300].type = ModelProto.SentencePiece.UNUSED
    (tmp_path / "m").write_bytes(model.SerializeToString())
    with pytest.raises(ValueError, match="unused"):
        vocabularies.read_model(tmp_path / "m")


def test_sample_encoding_matches_sentencepiece_in_single_pass(
    spark, small_fleet, processor
):
    texts = {doc["doc_id"]: doc["text"] for doc in sample(small_fleet, "documents")}
    encoded_df = queries.sentencepiece_ids(spark, small_fleet)
    assert get_physical_plan(encoded_df).count(
        "EvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(encoded_df)
    expected = {
        doc_id: (processor.encode(text), True) for doc_id, text in texts.items()
    }
    assert {
        row.doc_id: (row.piece_ids, row.lossless) for row in encoded_df.collect()
    } == expected


def count_tokens_greedily(vocabulary: set[bytes], word: bytes) -> int:
    remaining, count = b" " + word, 0
    while remaining:
        match_length = next(
            (n for n in range(len(remaining), 0, -1) if remaining[:n] in vocabulary), 0
        )
        if not match_length:
            return 0
        remaining, count = remaining[match_length:], count + 1
    return count


@settings(database=None, derandomize=True, deadline=None, max_examples=400)
@given(
    st.sets(st.from_regex(rb" ?[ab]{1,5}", fullmatch=True), min_size=8),
    st.text("ab", min_size=1),
)
def test_automaton_count_matches_greedy_tokenization(vocabulary, word):
    assert LongestMatchAutomaton(vocabulary).count(
        word.encode()
    ) == count_tokens_greedily(vocabulary, word.encode())


def test_wordpiece_counts_match_tokenizers_library(spark, tmp_path):
    vocabulary = [
        "[UNK]",
        "un",
        "unable",
        "a",
        "##a",
        "##ab",
        "##able",
        "##ff",
        "##b",
        "é",
    ]
    (tmp_path / "vocab.txt").write_text("\n".join(vocabulary), encoding="utf-8")
    model = WordPiece(
        {piece: piece_id for piece_id, piece in enumerate(vocabulary)},
        unk_token="[UNK]",
    )
    text = " unaffable unabl\tunab\n\néa x unable "
    expected = [token.value for word in text.split() for token in model.tokenize(word)]
    counts_df = count_tokens(create_documents_df(spark, [text]), tmp_path / "vocab.txt")
    assert rows(counts_df, "n_words", "n_tokens", "n_unknown") == [
        (6, len(expected), 2)
    ]


def test_reads_tiktoken_ranks_as_word_pieces():
    path = vocabularies.default_model_path().with_name("byte_bpe_50k.tiktoken")
    assert LongestMatchAutomaton(vocabularies.read_word_pieces(path)).count(b"the") == 1


def test_sample_token_counts_match_greedy_tokenization(spark, small_fleet):
    vocabulary = set(vocabularies.read_word_pieces())
    expected = {
        doc["doc_id"]: sum(
            count_tokens_greedily(vocabulary, word.encode())
            for word in doc["text"].split()
        )
        for doc in sample(small_fleet, "documents")
    }
    assert (
        dict(rows(queries.token_counts(spark, small_fleet), "doc_id", "n_tokens"))
        == expected
    )
