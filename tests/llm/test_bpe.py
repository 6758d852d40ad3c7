import hashlib
import os
import random
import sys
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.helpers import rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    load_texts_by_id,
    with_conflicting_columns,
)
from tractwise.llm import bpe, queries
from tractwise.runtime import create_literal_df


@pytest.fixture(scope="module")
def folder() -> Path:
    return Path(os.environ[bpe.TOKENIZER_DIR_ENV_VAR])


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return bpe.Vocabulary.load()


@pytest.fixture(scope="module")
def library_ids(folder):
    tokenizer = Tokenizer.from_file(str(folder / bpe.DEFAULT_FILE))
    return lambda texts: [
        e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


def test_edge_case_texts_match_reference_tokenizer(vocabulary, library_ids):
    rng = random.Random(0)
    fragments = [
        *" \n\t\r\x00\x1c\x85\xa0\u2028\u200b'sSaé٣½😀中!-=0",
        "'ll",
        "  ",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(4000)]
    texts += [
        character * size for character in "a =0\n" for size in (2, 3, 7, 100, 4097)
    ]
    texts.append(generate_text(0, 2000).replace(" ", ""))
    ids = vocabulary.encode(pa.array(texts))
    assert ids.to_pylist() == library_ids(texts)
    assert vocabulary.decode(ids) == texts


def test_unicode_letter_and_number_classes_match_reference_tokenizer(
    vocabulary, library_ids
):
    code_points = [*range(0, 0xD800, 3), *range(0xE000, 0x34000, 7), sys.maxunicode]
    # The suffix "'s" is a single token after a letter, a number or whitespace.
    texts = [f"{chr(code_point)}'s" for code_point in code_points]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == library_ids(texts)


def test_special_tokens_can_be_encoded_as_plain_text(vocabulary):
    ids = vocabulary.encode(pa.array(["a<|endoftext|>"]), match_specials=False)
    assert 50256 not in ids[0].as_py() and vocabulary.decode(ids) == ["a<|endoftext|>"]


def test_rejects_non_byte_level_tokenizer(folder):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.load(folder / "word_bpe_49k.json")


def test_edge_case_rows_round_trip(spark, vocabulary):
    texts = [None, "", "same", "same", generate_text(0, 400_000)]
    docs = with_conflicting_columns(
        documents(spark, texts, doc_id=[None, 1, 2, 2, 3]), "Token_Ids"
    )
    decoded_df = bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
    assert [text for _, text in rows(decoded_df, "doc_id", "decoded")] == [
        "",
        *texts[1:],
    ]
    assert_conflicting_columns_preserved(decoded_df)
    assert rows(bpe.encode(docs.limit(0), vocabulary)) == []


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark, vocabulary):
    lead_byte_token = vocabulary.byte_tokens[0xC3].item()
    records = [(0, None), (1, [64, None, -1, 99_999, 65]), (2, [lead_byte_token])]
    tokens_df = create_literal_df(spark, records, "n int, token_ids array<int>")
    assert rows(bpe.decode(tokens_df, vocabulary, keep=["n"])) == [
        (0, ""),
        (1, "ab"),
        (2, "\ufffd"),
    ]


def test_sample_corpus_matches_reference_tokenizer(spark, medium_dir, library_ids):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    texts = load_texts_by_id(medium_dir)
    assert rows(queries.token_digests(spark, medium_dir)) == sorted(
        (doc_id, len(ids), sha256_hex(",".join(map(str, ids))), sha256_hex(text))
        for (doc_id, text), ids in zip(texts.items(), library_ids(list(texts.values())))
    )
