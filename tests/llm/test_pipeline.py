import hashlib

import pyarrow as pa
import pytest

import corpus_pipeline
from tests.helpers import rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tractwise.llm.bpe import Vocabulary
from tractwise.runtime import create_literal_df


@pytest.fixture
def source(spark, tmp_path):
    benchmark = create_literal_df(
        spark, [(0, generate_text(50, 30))], "item_id long, text string"
    )
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    return tmp_path


def test_each_stage_filters_out_expected_documents(spark, source):
    languages = ["en", "fr"] * 4
    clean = [generate_text(seed, 150, lang) for seed, lang in enumerate(languages)] + [
        generate_text(8, 50_000)
    ]
    texts = [f"Sign in\n{text}" for text in clean]
    texts += [
        None,
        "",
        "1 2 3",
        "Sign in",
        f"{clean[0]} the end",
        f"{generate_text(9)} {generate_text(50, 30)}",
    ]
    docs = documents(spark, texts, lang=[*languages, *[None] * 4, "en", "en", "en"])
    docs = with_conflicting_columns(
        docs.union(docs.filter("doc_id = 2")), "score", "n_lines"
    )
    docs.write.parquet(str(source / "documents.parquet"))

    encoded = corpus_pipeline.run(spark, str(source), str(source / "out"))
    extra_ids_by_stage = {
        "language_id": [2, 12, 13, 14],
        "line_dedup": [2, 13, 14],
        "near_dedup": [14],
        "decontamination": [],
    }
    for name, extra_ids in extra_ids_by_stage.items():
        stage_output = spark.read.parquet(str(source / "out" / name))
        assert stage_output.dtypes == docs.dtypes
        assert [doc_id for (doc_id,) in rows(stage_output, "doc_id")] == sorted(
            [*range(9), *extra_ids]
        )
    _, sizes, token_ids, digests = zip(
        *rows(encoded, "doc_id", "n_chars", "token_ids", "decoded_sha256")
    )
    assert Vocabulary.load().decode(pa.array(token_ids)) == clean and sizes == tuple(
        map(len, clean)
    )
    assert digests == tuple(hashlib.sha256(text.encode()).hexdigest() for text in clean)
    assert_conflicting_columns_preserved(encoded)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input_and_null_rows(spark, source, name, stage):
    null_docs = documents(
        spark, [None] * 2, doc_id=[None] * 2, lang=[None] * 2, source=[None] * 2
    )
    assert stage(spark, null_docs.limit(0), str(source)).collect() == []
    assert len(stage(spark, null_docs, str(source)).collect()) == (
        0 if name == "language_id" else 2
    )
