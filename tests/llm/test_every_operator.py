"""Shared tests for all operators and pipeline stages: empty input, column name conflicts and physical plans."""

import re

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from quern.llm.__main__ import main
from quern.llm.decontamination import find_contamination
from quern.llm.fingerprints import with_fingerprint
from quern.llm.html_text import extract_main_text
from quern.llm.language_id import fit_language_model, identify_language
from quern.llm.pieces import decode_pieces, encode_pieces
from quern.llm.pii import find_personal_data
from quern.llm.queries import BYTE_TOKENIZER, PIECE_MODEL
from quern.llm.segments import tokenizer_file
from quern.llm.sentence_spans import remove_repeated_spans
from quern.llm.sharding import assign_shards
from quern.llm.simhash import near_duplicate_classes
from quern.llm.token_files import read_token_files, write_token_files
from quern.workspace import create_scratch_folder
from tests.llm.support import CONFLICTING_COLUMNS, generate_text, stored
from tests.support import assert_rows, get_physical_plan, rows_of

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
OUTPUT_COLUMNS = [
    "spans",
    "matches",
    "ids",
    "removed",
    "lang_pred",
    "fingerprint",
    "path",
    "shard",
    "n_tokens",
]


def through_token_files(docs):
    path = create_scratch_folder(docs.sparkSession, "tokens")
    write_token_files(docs, path, tokenizer_file(BYTE_TOKENIZER), end_id=0)
    return read_token_files(docs.sparkSession, path)


# Output column -> (operator that produces it, whether the operator passes other columns through).
OPERATORS = {
    "spans": (find_personal_data, True),
    "path": (
        lambda docs: extract_main_text(
            docs.withColumns({"url": docs.source, "html": docs.text})
        ),
        True,
    ),
    "matches": (
        lambda docs: find_contamination(docs, docs.withColumn("item_id", docs.doc_id)),
        True,
    ),
    "ids": (lambda docs: encode_pieces(docs, tokenizer_file(PIECE_MODEL)), True),
    "removed": (remove_repeated_spans, True),
    "lang_pred": (lambda docs: identify_language(docs, fit_language_model(docs)), True),
    "fingerprint": (with_fingerprint, True),
    "n_tokens": (through_token_files, False),
    "shard": (lambda docs: assign_shards(docs, 3), False),
    "component_id": (near_duplicate_classes, False),
}


def with_conflicting_columns(docs):
    return docs.select(
        "*",
        *(lit("foreign").alias(name) for name in CONFLICTING_COLUMNS + OUTPUT_COLUMNS),
    )


@pytest.mark.parametrize("output", OPERATORS)
def test_empty_input_returns_no_rows(table, output):
    result = OPERATORS[output][0](table(DOCUMENTS_SCHEMA))
    assert output in result.columns and not rows_of(result)


@pytest.mark.parametrize("output", OPERATORS)
def test_conflicting_columns_are_preserved_or_overwritten(table, output):
    operator, passes_through = OPERATORS[output]
    result = operator(
        with_conflicting_columns(
            table(DOCUMENTS_SCHEMA, (1, "Words at 10.0.0.1", "en", None, None))
        )
    )
    (row,) = result.toArrow().to_pylist()
    assert row[output] != "foreign" and len(row) == len(result.columns)
    assert not passes_through or {
        row[name] for name in CONFLICTING_COLUMNS + OUTPUT_COLUMNS if name != output
    } == {"foreign"}
    if output in ("spans", "fingerprint", "shard"):
        assert not re.search("Python|Pandas|InArrow", get_physical_plan(result))
    if output in ("matches", "ids", "lang_pred", "fingerprint"):
        assert "Exchange" not in get_physical_plan(result)


@pytest.fixture
def folder(table, tmp_path) -> str:
    table(
        "item_id bigint, text string", (1, generate_text(9, 30)), (None, None)
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_pipeline_applies_every_stage(spark, table, folder):
    # The email address is synthetic.
    clean_text = generate_text(1, 400)
    long_text = generate_text(2, 50_000)
    pii_text = generate_text(3, 30) + " kim@example.com"
    texts = [
        None,
        "",
        "12345",
        clean_text,
        clean_text,
        clean_text + " end",
        generate_text(4, 20) + " " + generate_text(9, 30),
        pii_text,
        long_text,
    ]
    rows = [
        (n, text, "xx" if n % 2 else None, None, None) for n, text in enumerate(texts)
    ]
    docs = table(
        DOCUMENTS_SCHEMA, *rows, rows[3], (None, generate_text(5, 30), None, None, None)
    )
    with_conflicting_columns(docs).write.parquet(f"{folder}/documents.parquet")
    decoded = decode_pieces(
        corpus_pipeline.run(spark, folder), tokenizer_file(PIECE_MODEL)
    )
    expected = [
        (3, clean_text),
        (7, generate_text(3, 30) + " <EMAIL>"),
        (8, long_text),
        (None, generate_text(5, 30)),
    ]
    assert_rows(decoded.where("lossless").select("doc_id", "decoded"), expected)


def test_stages_preserve_schema_on_empty_input(spark, table, folder):
    docs = with_conflicting_columns(table(DOCUMENTS_SCHEMA))
    results = [stage(spark, docs, folder) for _, stage in corpus_pipeline.STAGES]
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    assert not any(map(rows_of, results))


def test_cli_writes_report(spark, small_dir, tmp_path):
    main(["page_texts", "--data-dir", small_dir, "--output-dir", str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out")).count() == len(
        stored(small_dir, "pages")
    )
