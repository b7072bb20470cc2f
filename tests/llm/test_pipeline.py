"""Tests for the corpus pipeline. The documents and email address are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from lakeloom.frames import materialize
from lakeloom.llm.queries import default_tokenizer_path
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import apply_random_edits, generate_text


@pytest.fixture
def question(frame, tmp_path):
    text = generate_text(random.Random(0), 20)
    frame("item_id long, text string", (1, text)).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return text


def test_applies_each_stage_and_preserves_clean_documents(
    spark, documents, tmp_path, question
):
    rng = random.Random(1)
    clean_texts = {n: generate_text(rng, 150) for n in range(200)}
    rows = [
        *clean_texts.items(),
        (0, clean_texts[0]),
        (201, None),
        (202, ""),
        (203, generate_text(rng, 150, "west")),
        (204, clean_texts[1]),
    ]
    rows += [
        (205, " ".join(apply_random_edits(rng, clean_texts[2].split(), 2))),
        (206, f"{generate_text(rng, 150)} {question}"),
    ]
    rows += [(207, f"{(body := generate_text(rng, 150))} torvik@hal.example")]
    metadata_columns = {
        "lang": F.when(F.col("doc_id") > 0, "north"),
        "n_chars": F.lit(None).cast("long"),
    }
    docs_df = documents(rows).withColumns(metadata_columns)
    expected_columns = docs_df.columns
    dropped_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, str(tmp_path)))
        dropped_ids_by_stage.append(
            [
                doc_id
                for (doc_id,) in collect_sorted_rows(
                    input_df.select("doc_id").exceptAll(docs_df.select("doc_id"))
                )
            ]
        )
        assert docs_df.columns == expected_columns
    assert dropped_ids_by_stage == [[201, 202, 203], [0, 204, 205], [206], []]
    assert docs_df.filter("NOT n_chars <=> length(text)").isEmpty()

    decode = Tokenizer.from_file(default_tokenizer_path()).decode
    chunks = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path)).collect()
    decoded_texts = {
        chunk.doc_id: decode(np.frombuffer(chunk.ids, "<u4")[:-1].tolist())
        for chunk in chunks
    }
    assert decoded_texts == clean_texts | {207: f"{body} [EMAIL]"}


def test_empty_input_returns_no_sequences(spark, frame, tmp_path, question):
    frame("doc_id long, text string, lang string").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
