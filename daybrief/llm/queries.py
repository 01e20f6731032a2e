"""Queries that run each text operator on full tables in a data directory with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    crc32,
    format_string,
    lit,
    sha2,
    size,
)

from daybrief.llm import quality, settings, sharding
from daybrief.llm.bpe import BytePairCodec
from daybrief.llm.chunks import get_tokenizer_path
from daybrief.llm.columns import is_held_out, text_or_empty
from daybrief.llm.exact_dedup import mark_exact_duplicates
from daybrief.llm.mixing import mix_sources
from daybrief.llm.packing import pack
from daybrief.llm.pieces import tokenize_into_pieces
from daybrief.llm.pii import replace_entities
from daybrief.llm.simhash import near_duplicate_groups
from daybrief.llm.substring_dedup import remove_repeated_passages
from daybrief.llm.toxicity import fit_toxicity, score_toxicity
from daybrief.llm.workers import materialize_result
from daybrief.storage.scratch import new_scratch_path


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with its PII replaced, along with the spans of the surrogates."""
    replaced = replace_entities(
        read_table(spark, data_dir), settings.get_surrogate_key(spark)
    )
    return replaced.withColumn("n_entities", size("entities").cast("long"))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    codec = BytePairCodec.from_file(
        spark, get_tokenizer_path(settings.RANKS_FILE, tokenizer_dir)
    )
    encoded = read_table(spark, data_dir).select(
        "doc_id", codec.encode("text").alias("ids")
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    docs = read_table(spark, data_dir)
    groups = near_duplicate_groups(
        docs, settings.SHINGLE_WORDS, settings.MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 20% holdout."""
    docs = read_table(spark, data_dir)
    held_out = is_held_out("doc_id")
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    scores = score_toxicity(docs, model)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "language"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece with a checksum of its token ids, its sequence and its offset."""
    pieces = tokenize_into_pieces(
        read_table(spark, data_dir),
        get_tokenizer_path(settings.TOKENIZER_FILE, tokenizer_dir),
        settings.SEQUENCE_TOKENS,
        settings.END_OF_DOCUMENT_ID,
    )
    checksums = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return pack(checksums, settings.SEQUENCE_TOKENS)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in repeated passages and a digest of the kept text."""
    cleaned = remove_repeated_passages(
        read_table(spark, data_dir), settings.PASSAGE_WORDS
    )
    kept_sha256 = sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", kept_sha256)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, the rules it fails, and whether it is kept."""
    base_rules = lit([rule.name for rule in quality.BASE_RULES])
    return quality.assess_quality(read_table(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        arrays_overlap("broken_rules", base_rules).alias("base_failed"),
        "kept",
        array_join("broken_rules", ",").alias("broken_rules"),
    )


def shard_assignment(
    spark: SparkSession, data_dir: str, map_dir: str | None = None
) -> DataFrame:
    """Update the slot map in ``map_dir`` and return each document's shard and position (``slot``)."""
    checksum = crc32(text_or_empty().cast("binary")).alias("text_crc32")
    records = materialize_result(
        sharding.extract_shard_metadata(read_table(spark, data_dir), checksum),
        "records",
    )
    map_dir = map_dir or new_scratch_path(spark, "slot-map")
    slot_map = sharding.update_slot_map(records, map_dir, settings.NUM_SHARDS)
    return sharding.assign_shards(records, slot_map).select(
        *("doc_id", "size", "text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the copy that deduplication retains and the number of copies."""
    return mark_exact_duplicates(
        read_table(spark, data_dir), settings.DEDUP_KEEP_POLICY
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the training mix takes from each document, and its source's target."""
    docs = read_table(spark, data_dir)
    mix = mix_sources(
        docs, settings.SOURCE_WEIGHTS, settings.MIX_BUDGET, settings.MAX_REPEATS
    )
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source")
