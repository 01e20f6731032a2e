"""Pipeline that cleans raw documents and packs them into training sequences.

Each stage consumes the previous stage's output, and all but the last preserve the input columns.
Null and empty texts fail the quality rules; later stages treat null as empty. Duplicate rows are
deduplicated, extra columns pass through, and empty input produces empty output. No stage
truncates a text, regardless of its length.
"""

from argparse import ArgumentParser
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length
from pyspark.sql.types import NumericType

from daybrief.llm import settings
from daybrief.llm.chunks import get_tokenizer_path
from daybrief.llm.columns import text_or_empty
from daybrief.llm.exact_dedup import drop_exact_duplicates
from daybrief.llm.packing import pack
from daybrief.llm.pieces import tokenize_into_pieces
from daybrief.llm.pii import pseudonymise
from daybrief.llm.quality import drop_low_quality
from daybrief.llm.queries import read_table
from daybrief.llm.simhash import drop_near_duplicates
from daybrief.llm.stages import run_stages
from daybrief.session import get_session
from daybrief.storage import files
from daybrief.storage.scratch import new_scratch_path


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents that pass every quality rule, evaluated on the full text."""
    return drop_low_quality(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on the full text, ignoring ASCII case and keeping the largest id."""
    return drop_exact_duplicates(docs, settings.DEDUP_KEEP_POLICY)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates by full-text SimHash and keep the smallest id in each cluster."""
    return drop_near_duplicates(docs, settings.SHINGLE_WORDS, settings.MAX_BIT_DISTANCE)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values in the full text of every document.

    ``n_chars`` is updated if it has a numeric type and left unchanged otherwise.
    """
    surrogate_key = settings.get_surrogate_key(spark)
    n_chars_type = (
        docs.schema["n_chars"].dataType if "n_chars" in docs.columns else None
    )
    if not isinstance(n_chars_type, NumericType):
        return pseudonymise(docs, surrogate_key)
    # Adjust n_chars by the change in text length, so documents without PII are unchanged.
    n_chars = col("n_chars")
    text_length = length(text_or_empty())
    pseudonymised = pseudonymise(
        docs.withColumn("n_chars", n_chars - text_length), surrogate_key
    )
    return pseudonymised.withColumn(
        "n_chars", (n_chars + text_length).try_cast(n_chars_type)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each piece's token ``ids``, sequence and offset.

    A text that exceeds the sequence length is split into multiple pieces.
    """
    tokenizer_path = get_tokenizer_path(settings.TOKENIZER_FILE)
    pieces = tokenize_into_pieces(
        docs, tokenizer_path, settings.SEQUENCE_TOKENS, settings.END_OF_DOCUMENT_ID
    )
    return pack(pieces.withColumn("ids_crc32", crc32("ids")), settings.SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("pii", replace_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, checkpointing after each stage.

    Packed pieces are written to the new directory ``output_dir`` (by default under the shared
    scratch directory), and intermediate files are removed. After a failure, a rerun with the same
    directories skips completed stages, unless the documents or the settings have changed.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    stages = [(name, partial(stage, spark, sf_dir=sf_dir)) for name, stage in STAGES]
    docs = read_table(spark, sf_dir)
    return run_stages(
        docs, stages, output_dir, _build_job_name(spark, sf_dir, output_dir)
    )


def _build_job_name(spark: SparkSession, sf_dir: str, output_dir: str) -> str:
    table_path = f"{sf_dir}/documents.parquet"
    config = {name: value for name, value in vars(settings).items() if name.isupper()}
    version = files.size(spark, table_path), files.get_modification_time(
        spark, table_path
    )
    inputs = table_path, version, config, settings.get_surrogate_key(spark), output_dir
    return f"corpus-{sha256(repr(inputs).encode()).hexdigest()[:16]}"


def main() -> None:
    parser = ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "--input", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the packed pieces"
    )
    args = parser.parse_args()
    print(
        f"Wrote {run(get_session('corpus pipeline'), args.input, args.output).count()} pieces."
    )


if __name__ == "__main__":
    main()
