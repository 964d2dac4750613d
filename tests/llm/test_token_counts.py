"""Test token counts against brute-force segmentation and SentencePiece's unigram encoder."""

import os
import struct
from random import Random

import pyarrow as pa
import pytest
import sentencepiece

from cardwarden.llm import queries
from cardwarden.llm.token_counts import (
    UNKNOWN_PENALTY,
    Segmenter,
    Trie,
    UnigramVocabulary,
    count_tokens,
    aggregate_token_counts,
)
from tests.llm.corpus import (
    BLANK_TEXTS,
    collect_by_id,
    make_documents_df,
    add_conflicting_columns,
)

PIECES = {
    " ": -2.13,
    "  ": -3.01,
    "a": -2.57,
    "b": -2.91,
    " a": -3.3,
    "ab": -3.77,
    "ba": -6.1,
    "bab": -4.03,
    "é": -5.0,
}


def enumerate_segmentations(text: str) -> list[tuple[float, int]]:
    """Return the score and token count of every possible segmentation of the text."""
    if not text:
        return [(0.0, 0)]
    prefixes = [
        (len(piece), score, 1)
        for piece, score in PIECES.items()
        if text.startswith(piece)
    ]
    if text[0] not in PIECES:
        prefixes.append(
            (1, min(PIECES.values()) - UNKNOWN_PENALTY, len(text[0].encode()))
        )
    return [
        (score + suffix_score, n + n_suffix)
        for length, score, n in prefixes
        for suffix_score, n_suffix in enumerate_segmentations(text[length:])
    ]


def serialize_unigram_model(vocabulary: UnigramVocabulary) -> bytes:
    """Serialize the vocabulary to SentencePiece's protobuf format as a unigram model with byte fallback."""

    def encode_field(field_number: int, content: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(content)]) + content

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    pieces = [
        encode_piece("<unk>", 0, 2),
        *(encode_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256)),
    ]
    pieces += [
        encode_piece(text.replace(" ", "▁"), score, 1)
        for text, score in vocabulary.scores.items()
    ]
    unigram_with_byte_fallback = b"\x18\x01\x98\x02\x01"
    preserve_whitespace = b"\x20\x00"
    return b"".join(
        [
            *pieces,
            encode_field(2, unigram_with_byte_fallback),
            encode_field(3, preserve_whitespace),
        ]
    )


@pytest.mark.parametrize("trie_bytes", [10_000, 4])
def test_counts_match_highest_scoring_segmentation(spark, trie_bytes):
    rng = Random(0)
    texts = [
        *BLANK_TEXTS,
        *(
            "".join(rng.choices("aaabbb  é😀\n", k=rng.randint(1, 12)))
            for _ in range(150)
        ),
    ]
    docs_df = add_conflicting_columns(make_documents_df(spark, texts * 2), "n_tokens")
    results = collect_by_id(
        count_tokens(docs_df, UnigramVocabulary(PIECES), trie_bytes)
    )
    for doc_id, text in enumerate(texts * 2):
        score, n_tokens = max(enumerate_segmentations(f" {text}" if text else ""))
        assert (results[doc_id].log_probability, results[doc_id].n_tokens) == (
            pytest.approx(score),
            n_tokens,
        )


def test_shared_prefix_is_scored_once_and_ties_prefer_longer_piece():
    trie = Trie(pa.array(["aa", "aab", "aaba", "aa😀"]))
    _, counts = Segmenter(
        UnigramVocabulary({"a": -1.0, "aa": -2.0, "b": -1.0}, byte_fallback=False)
    ).forward(trie)
    assert counts[trie.terminals].tolist() == [1, 2, 3, 2]
    assert len(trie) == len({"", "a", "aa", "aab", "aaba", "aa😀"})


def test_counts_very_long_word_and_aggregates_by_source(spark):
    docs_df = make_documents_df(spark, ["a" * 200_000, "a a", None]).selectExpr(
        "*", "IF(doc_id < 2, 'web', NULL) AS source"
    )
    totals_df = aggregate_token_counts(
        count_tokens(docs_df, UnigramVocabulary(PIECES), trie_bytes=1000), ["source"]
    )
    assert set(totals_df.collect()) == {
        ("web", 2, 200_002, 200_002 / 3),
        (None, 1, 0, None),
    }
    assert count_tokens(docs_df.limit(0), UnigramVocabulary(PIECES)).count() == 0


def test_query_matches_sentencepiece(spark, sample_data, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    vocabulary = UnigramVocabulary.from_sentencepiece(path)
    (tmp_path / "unigram.model").write_bytes(serialize_unigram_model(vocabulary))
    encoder = sentencepiece.SentencePieceProcessor(
        model_file=str(tmp_path / "unigram.model")
    )
    results = collect_by_id(queries.document_tokens(spark, sample_data))
    docs = queries.table(spark, sample_data, "documents").collect()
    # SentencePiece sums scores in single precision, so near ties in long texts occasionally resolve differently.
    differences = [
        abs(results[doc.doc_id].n_tokens - len(encoder.encode(doc.text)))
        for doc in docs
    ]
    assert max(differences) <= 1 and sum(differences) <= 0.01 * len(docs)
    reloaded_vocabulary = UnigramVocabulary.from_sentencepiece(
        str(tmp_path / "unigram.model")
    )
    assert reloaded_vocabulary.scores == pytest.approx(vocabulary.scores)
