"""Corpus preprocessing pipeline: language filtering, deduplication, decontamination, PII masking, tokenization.

Every stage takes (spark, docs, sf_dir), where ``sf_dir`` is the data directory, and processes the full output of
the previous stage. All stages except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from quern.llm.decontamination import drop_contaminated
from quern.llm.language_id import drop_unidentified, fit_language_model
from quern.llm.pieces import encode_pieces
from quern.llm.pii import mask_pii
from quern.llm.queries import MAX_BIT_DISTANCE, PIECE_MODEL, SHINGLE_WORDS
from quern.llm.rows import sanitized_text
from quern.llm.segments import tokenizer_file
from quern.llm.simhash import drop_near_duplicates
from quern.sources.tables import read_table
from quern.workspace import create_scratch_folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labelled documents and drop documents not mainly in a known language.

    Rows whose text is null or has no letters are dropped. A null label alone does not exclude a row, but if no
    document is labelled, all rows are dropped.
    """
    return drop_unidentified(docs, fit_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the lowest id from each group."""
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder for its type and recompute ``n_chars``. No rows are dropped."""
    return mask_pii(docs).withColumn("n_chars", length("text").cast("bigint"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document with SentencePiece and flag lossless round trips. Null text yields no ids."""
    encoded = encode_pieces(
        docs.select("doc_id", "text"), tokenizer_file(PIECE_MODEL), decode_again=True
    )
    token_count = size("ids").cast("bigint")
    is_lossless = col("decoded") == sanitized_text()
    return encoded.select(
        "doc_id", "ids", token_count.alias("n_tokens"), is_lossless.alias("lossless")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_dedup", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("pii", mask_identifiers),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the ``documents`` table, materializing each stage as Parquet in shared storage."""
    scratch_dir = create_scratch_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
