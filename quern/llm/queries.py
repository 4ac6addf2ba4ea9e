"""Queries that run each corpus operator with production settings over a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from quern.llm.decontamination import find_contamination
from quern.llm.html_text import extract_main_text
from quern.llm.language_id import fit_language_model, identify_language
from quern.llm.pieces import encode_pieces
from quern.llm.pii import find_personal_data
from quern.llm.pii_mentions import PII_FORMATS
from quern.llm.rows import sanitized_text
from quern.llm.segments import tokenizer_file
from quern.llm.sentence_spans import remove_repeated_spans
from quern.llm.sharding import assign_shards
from quern.llm.simhash import near_duplicate_classes
from quern.llm.token_files import read_token_files, write_token_files
from quern.operators.relational import repartition_small_scan
from quern.sources.tables import read_table
from quern.workspace import create_scratch_folder

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_ID = 0
SHARDS = 16
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _filter_by_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda span: span["kind"] == kind)


def _format_spans(spans: Column) -> Column:
    by_kind = concat(*(_filter_by_kind(spans, kind) for kind in PII_FORMATS))
    return array_join(
        transform(by_kind, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
        ",",
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and a digest of each document's well-formed PII, plus all spans as kind:start:end."""
    spans = col("spans")
    well_formed = F.filter(spans, lambda span: ~span["discovered"])
    return find_personal_data(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(_filter_by_kind(well_formed, kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PII_FORMATS
        ),
        sha2(_format_spans(well_formed), 256).alias("base_sha256"),
        _format_spans(spans).alias("spans"),
        (size(spans) - size(well_formed)).cast("bigint").alias("n_discovered"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text and the path of its container element."""
    extracted = extract_main_text(
        repartition_small_scan(read_table(spark, data_dir, "pages"))
    )
    return extracted.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars"), "path"
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, listing each match with its word-level edit distance."""
    annotated = find_contamination(
        repartition_small_scan(_read_documents(spark, data_dir)),
        read_table(spark, data_dir, "benchmark"),
    )
    match_count = size("matches").cast("bigint")
    return annotated.select(
        "doc_id",
        (match_count > 0).alias("contaminated"),
        match_count.alias("n_matches"),
        "matches",
    )


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids, the decoded text, and whether the round trip is lossless."""
    encoded = encode_pieces(
        repartition_small_scan(_read_documents(spark, data_dir)),
        tokenizer_file(PIECE_MODEL),
        decode_again=True,
    )
    token_count = size("ids").cast("bigint")
    is_lossless = col("decoded") == sanitized_text()
    return encoded.select(
        "doc_id",
        "ids",
        token_count.alias("n_tokens"),
        "decoded",
        is_lossless.alias("lossless"),
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus from each document, and report the removed ranges."""
    return remove_repeated_spans(
        repartition_small_scan(_read_documents(spark, data_dir))
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on all but a 20% holdout set."""
    held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)
    model = fit_language_model(
        read_table(spark, data_dir, "documents").where(~held_out)
    )
    predictions = identify_language(
        repartition_small_scan(_read_documents(spark, data_dir)), model
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def stored_token_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to compressed token files, then read back each document's offset, length and checksum."""
    path = create_scratch_folder(spark, "tokens")
    write_token_files(
        _read_documents(spark, data_dir), path, tokenizer_file(BYTE_TOKENIZER), END_ID
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by byte size. This scheme cannot add a shard incrementally."""
    return assign_shards(_read_documents(spark, data_dir), SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash over 4-word shingles, and cluster by linking pairs within Hamming distance 4."""
    return near_duplicate_classes(
        repartition_small_scan(_read_documents(spark, data_dir)),
        SHINGLE_WORDS,
        MAX_BIT_DISTANCE,
    )
