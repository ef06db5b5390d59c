"""End-to-end tests for the corpus pipeline, with input that exercises each stage."""

import corpus_pipeline
from paysieve.runtime import create_local_table, spooled
from tests.llm.support import (
    generate_random_words,
    collect_result_rows,
    has_same_rows,
    build_tiktoken_encoder,
    with_conflicting_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Alphabets of two synthetic test languages.
ALPHABETS = {"aa": "abcdefg", "zz": "stuvwxyß"}


def generate_line(seed, lang="aa", n_words=20):
    return " ".join(generate_random_words(seed, n_words, ALPHABETS[lang]))


def write_tables(spark, data_dir, rows, benchmark_rows):
    docs_df = with_conflicting_columns(
        create_local_table(spark, rows, DOCUMENT_SCHEMA), ["score", "leaks", "others"]
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = create_local_table(
        spark, benchmark_rows, "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return docs_df


def test_each_stage_drops_expected_rows_and_preserves_clean_documents(
    spark, tmp_path, monkeypatch
):
    footer = "\n".join(generate_line(seed) for seed in (100, 101, 102))
    benchmark_text = generate_line(103)
    clean_rows = [
        (doc_id, generate_line(doc_id, lang), lang)
        for doc_id, lang in enumerate([*ALPHABETS] * 10)
    ]
    clean_rows += [
        (20, f"{generate_line(20)}\n{footer}", "aa"),
        (21, generate_line(21, n_words=20_000), None),
    ]
    clean_rows += [(None, generate_line(22), "aa")]
    boilerplate_row = (30, f"{footer}\n{generate_line(30)}", "aa")
    dropped_by_stage = [
        [(40, None, "aa"), (41, "", None), (42, "12 + 34", "zz")],
        [(43, footer, "aa")],
        [(44, f"{clean_rows[21][1]} abc", "aa"), clean_rows[0]],
        [(45, f"{generate_line(45)} {benchmark_text.upper()}", "aa")],
    ]
    rows = [
        *clean_rows,
        boilerplate_row,
        *[row for stage_rows in dropped_by_stage for row in stage_rows],
    ]
    full_rows = [(*row, None, len(row[1] or "")) for row in rows]
    docs_df = write_tables(spark, tmp_path, full_rows, [(1, benchmark_text)])
    stage_outputs = []

    def capture_stage_output(df):
        stage_outputs.append(spooled(df))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "spooled", capture_stage_output)
    tokens_df = corpus_pipeline.run(spark, str(tmp_path))
    for output_df, dropped_rows in zip(
        stage_outputs[:-1], dropped_by_stage, strict=True
    ):
        for row in dropped_rows:
            rows.remove(row)
        assert output_df.dtypes == docs_df.dtypes
        assert has_same_rows(
            collect_result_rows(output_df, "doc_id", "score"),
            [(row[0], "mine") for row in rows],
        )

    expected_texts = [*[row[:2] for row in clean_rows], (30, generate_line(30))]
    expected_docs = [(doc_id, text, len(text)) for doc_id, text in expected_texts]
    assert has_same_rows(
        collect_result_rows(stage_outputs[-2], "doc_id", "text", "n_chars"),
        expected_docs,
    )
    encode = build_tiktoken_encoder()
    expected_tokens = [(doc_id, encode(text), True) for doc_id, text in expected_texts]
    assert has_same_rows(tokens_df.drop("n_tokens").collect(), expected_tokens)


def test_handles_empty_tables(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
