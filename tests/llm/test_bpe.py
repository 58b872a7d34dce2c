"""Test that BPE encoding matches tiktoken and that decoding restores the original text."""

import hashlib
import random
import string
import struct
from collections import Counter

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from hazecast.llm.bpe import Vocabulary, with_token_ids
from hazecast.llm.queries import load_default_vocabulary, token_round_trip
from hazecast.llm.word_split import SPLIT_PATTERN, split_words
from tests.llm.corpora import edge_case_rows, documents
from tests.support import load_table

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def build_reference_encoder(vocabulary: Vocabulary):
    ranks = dict(vocabulary.ranks)
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def assert_matches_tiktoken(
    spark, vocabulary: Vocabulary, input_rows: list[tuple], lexicon_words: int
) -> None:
    encoded_df = with_token_ids(documents(spark, input_rows), vocabulary, lexicon_words)
    actual = encoded_df.select(
        "doc_id", "text", "token_ids", vocabulary.decode("token_ids").alias("decoded")
    ).collect()
    encode = build_reference_encoder(vocabulary)
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(
        row[:2] for row in input_rows
    )
    for row in actual:
        assert row.token_ids == encode(row.text or "")
        assert row.decoded == (row.text or "").encode()


def test_matches_tiktoken_on_edge_case_texts_and_long_words(spark):
    rng = random.Random(1)
    alphabet = [
        "a",
        "e",
        "th",
        "'s",
        "'S",
        " ",
        "  ",
        "\n",
        "\r",
        "\x1c",
        "\x85",
        "\u00a0",
        "\u2028",
        "7",
        "½",
        "é",
        "語",
        "😀",
    ]
    texts = ["".join(rng.choices(alphabet, k=60)) for _ in range(200)]
    texts += [
        "<|endoftext|>",
        "a" * 20_001,
        " " * 3000,
        "=-" * 700,
        "".join(rng.choices("etaoinshr日本", k=20_000)),
    ]
    assert_matches_tiktoken(
        spark,
        load_default_vocabulary(),
        [*enumerate(texts), *edge_case_rows(5000)],
        lexicon_words=50,
    )


def test_matches_tiktoken_with_out_of_order_merges_and_unreachable_tokens(spark):
    rng = random.Random(2)
    tokens = list(
        dict.fromkeys(
            "".join(rng.choices("ab", k=rng.randint(2, 6))).encode() for _ in range(60)
        )
    )
    vocabulary = Vocabulary(
        BYTE_RANKS | {token: 256 + rank for rank, token in enumerate([*tokens, b"xyz"])}
    )
    texts = [
        "xyz",
        "xyzx",
        *(
            "".join(rng.choices("ab", k=rng.choice((3, 9, 40, 700))))
            for _ in range(100)
        ),
    ]
    assert_matches_tiktoken(spark, vocabulary, list(enumerate(texts)), lexicon_words=0)


def test_matches_tiktoken_when_long_word_suffix_affects_earlier_merges(spark):
    letters = string.ascii_letters
    pair_ranks = {
        letters[start : start + 2].encode(): 1000 - start
        for start in range(len(letters) - 1)
    }
    texts = [
        "a" * padding + letters[:length]
        for padding in (220, 221)
        for length in (51, 52)
    ]
    assert_matches_tiktoken(
        spark,
        Vocabulary(BYTE_RANKS | pair_ranks),
        list(enumerate(texts)),
        lexicon_words=10,
    )


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.text("'strevmldS  \n\u00a0é7½.😀", max_size=14), min_size=1, max_size=4)
)
def test_split_words_matches_split_pattern(texts):
    expected = [
        [word.encode() for word in regex.findall(SPLIT_PATTERN, text)] for text in texts
    ]
    assert split_words(pa.table({"text": texts})).to_pylist() == expected


def test_handles_empty_input_and_unknown_ids_and_rejects_incomplete_vocabulary(spark):
    vocabulary = Vocabulary(BYTE_RANKS)
    assert with_token_ids(documents(spark, []), vocabulary).collect() == []
    assert (
        spark.range(1).select(vocabulary.decode(lit([104, 999, -1, 105]))).first()[0]
        == b"hi"
    )
    with pytest.raises(ValueError, match="every single byte"):
        Vocabulary({b"a": 0})


def test_token_round_trip_hashes_ids_and_decoded_bytes(spark, sample_dir):
    encode = build_reference_encoder(load_default_vocabulary())
    expected = []
    for row in load_table(sample_dir, "documents"):
        ids = encode(row["text"])
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), row["text"].encode())
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert sorted(map(tuple, token_round_trip(spark, sample_dir).collect())) == sorted(
        expected
    )


def test_explain_output_does_not_inline_vocabulary(spark, capsys):
    vocabulary = load_default_vocabulary()
    encoded_df = spark.range(3).select(
        vocabulary.encode_word(col("id").cast("string").cast("binary")).alias("ids")
    )
    encoded_df.select(
        vocabulary.decode("ids").alias("word"), vocabulary.packed("ids").alias("ids")
    ).explain("formatted")
    assert len(capsys.readouterr().out) < 50_000


def test_decode_returns_null_for_null_array_and_skips_unknown_ids(spark):
    df = spark.createDataFrame(
        [(None,), ([],), ([104, 300, None, -1, 105],)], "ids array<int>"
    )
    decoded_df = df.select(Vocabulary(BYTE_RANKS).decode("ids").alias("text"))
    assert [row.text for row in decoded_df.collect()] == [None, b"", b"hi"]
