"""Replace PII and secrets with surrogates, consistently across a corpus.

1. Entity detection runs once per text, and only the detections are stored.
2. Names are resolved across the corpus. A word's kind and gender are decided by majority vote of
   all texts that identify it as a name, and a full name identified in one text matches in all.
3. A keyed candidate surrogate is generated for each distinct entity. A candidate that collides with
   a real entity in the corpus, or with another entity's surrogate, is rejected and regenerated.
4. The edits are joined to the documents, which are read a second time and must not have changed.

Two mentions therefore share a surrogate if and only if they refer to the same entity, regardless of
formatting or context. Document text is never stored, and the tables containing original values are
written to a scratch directory that is deleted when the job succeeds.
"""

from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    explode,
    flatten,
    greatest,
    inline,
    length,
    lit,
    make_valid_utf8,
    mode,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from daybrief.functions.rows import record
from daybrief.llm import names
from daybrief.llm.entities import detect_entities
from daybrief.llm.surrogates import generate_surrogate, match_mention_format
from daybrief.llm.workers import (
    ddl_to_arrow_type,
    make_arrow_udf,
    materialize_result,
    make_scalar_udf,
)
from daybrief.operators.skew import HotKeys, salted_join
from daybrief.storage.scratch import ScratchDir

_SPAN_FIELDS = "start: int, end: int"
_DETECTIONS_SCHEMA = f"""struct<
    mentions: array<struct<{_SPAN_FIELDS}, kind: string, value: string>>,
    words: array<struct<word: string, stem: string, kind: string, spans: array<struct<{_SPAN_FIELDS}>>>>,
    pairs: array<struct<
        first: string, second: string, shown: boolean, given: string, spans: array<struct<{_SPAN_FIELDS}>>
    >>
>"""
_REWRITE_SCHEMA = (
    f"struct<text: string, entities: array<struct<{_SPAN_FIELDS}, kind: string>>>"
)

_MAX_ATTEMPTS = 64


def replace_entities(docs: DataFrame, key: bytes) -> DataFrame:
    """Return ``doc_id``, the rewritten ``text`` and the inserted ``entities`` for each input row.

    Each entity has a kind and a code point span in the rewritten text. Text without entities,
    including null or empty text, is unchanged. Long texts are scanned in full, duplicate rows get
    the same surrogates, other columns are ignored, and empty input gives empty output. A tied vote
    on a name resolves to given name over family name, and to unknown gender.

    An initial is replaced with the initial of its given name's surrogate. If several names match,
    the one in the same text is preferred, then the one in the most texts, then the first in sort
    order.
    """
    rows = _rewrite_rows(docs.select("doc_id", "text"), key)
    return rows.select("row.*", "entities")


def pseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """Return all rows and columns, with ``text`` rewritten as in ``replace_entities``."""
    return _rewrite_rows(docs, key).select("row.*")


def assign_surrogates(
    entities: DataFrame, key: bytes, scratch: ScratchDir
) -> DataFrame:
    """Assign each distinct (``kind``, ``value``) a ``surrogate`` that is unique within its kind.

    All name kinds share one namespace. A surrogate never equals a real entity, except for listed
    given names, which are permuted among themselves. On a collision, the smaller value wins.
    """
    spark = entities.sparkSession
    collision_keys = ["rivals", "surrogate"]
    candidate_udf = make_scalar_udf(
        spark, lambda *args: generate_surrogate(key, *args), "string"
    )
    is_unlisted_name = col("kind").isin(*names.KINDS) & (col("kind") != names.LISTED)
    namespace = when(is_unlisted_name, "name").otherwise(col("kind")).alias("rivals")
    listed_names = spark.range(1).select(
        lit("name"), explode(lit(sorted(names.LISTED_NAMES)))
    )

    pending = scratch.keep(entities.select("value", "kind").distinct())
    real_values = pending.filter(col("kind") != names.LISTED).select(namespace, "value")
    reserved = real_values.union(listed_names).toDF(*collision_keys)
    assignments = []
    for attempt in range(_MAX_ATTEMPTS):
        candidates = pending.withColumn(
            "surrogate", candidate_udf("kind", "value", lit(attempt))
        )
        min_entity = F.min(struct("value", "kind")).alias("first")
        accepted = (
            candidates.groupBy(namespace, "surrogate")
            .agg(min_entity)
            .join(reserved, collision_keys, "left_anti")
        )
        assignments.append(scratch.keep(accepted.select("first.*", "surrogate")))
        pending = scratch.keep(
            pending.join(assignments[-1], ["value", "kind"], "left_anti")
        )
        if pending.isEmpty():
            return reduce(DataFrame.union, assignments)
        reserved = reserved.union(assignments[-1].select(namespace, "surrogate"))
    raise RuntimeError(f"the surrogates of kind {pending.first().kind!r} are used up")


def _rewrite_rows(docs: DataFrame, key: bytes) -> DataFrame:
    """Return each input ``row`` as a struct with its text rewritten, along with its ``entities``."""
    if not key:
        raise ValueError("surrogates need a key that is not empty")
    spark = docs.sparkSession
    detections_type = ddl_to_arrow_type(_DETECTIONS_SCHEMA)
    detect_udf = make_arrow_udf(
        spark,
        lambda texts: pa.array(detect_entities(texts), detections_type),
        _DETECTIONS_SCHEMA,
    )
    # Include doc_id in the join key so that duplicate texts are spread across tasks.
    join_key = unhex(sha2(concat_ws(":", F.hex(xxhash64("doc_id")), "text"), 256))
    rows = docs.select(join_key.alias("identity"), struct("*").alias("row"))
    text = make_valid_utf8("row.text")

    with ScratchDir(spark, "surrogates") as scratch:
        scanned = scratch.keep(rows.select("identity", detect_udf(text).alias("found")))
        hot_keys = HotKeys.find(scanned, "identity")
        detections = scanned.select("identity", "found.*").filter(
            "size(mentions) + size(words) > 0"
        )
        detections = scratch.keep(detections.dropDuplicates(["identity"]))
        edits = materialize_result(_build_edits(detections, key, scratch), "edits")

    has_edits = col("edits").isNotNull()
    rewrite_udf = make_arrow_udf(
        spark,
        partial(_rewrite_texts, ddl_to_arrow_type(_REWRITE_SCHEMA)),
        _REWRITE_SCHEMA,
    )
    new_text = when(has_edits, col("new.text")).otherwise(col("row.text"))
    # Edits grow with the corpus, so never broadcast them. A shuffle hash join avoids sorting text.
    return (
        hot_keys.join(rows, edits.hint("shuffle_hash"), "identity", "left")
        .withColumn("new", rewrite_udf(when(has_edits, text), "edits"))
        .select(
            col("row").withField("text", new_text).alias("row"),
            coalesce("new.entities", array()).alias("entities"),
        )
    )


def _build_edits(detections: DataFrame, key: bytes, scratch: ScratchDir) -> DataFrame:
    """Return each document's spans to replace and their surrogates, omitting the original values."""
    pattern_mentions = detections.select("identity", inline("mentions"))
    mentions = scratch.keep(
        pattern_mentions.unionByName(_find_name_mentions(detections, scratch))
    )
    entity_key = concat_ws(" ", "kind", "value").alias("entity")
    surrogates = assign_surrogates(mentions, key, scratch).select(
        entity_key, "surrogate"
    )
    replacements = salted_join(
        mentions.select("*", entity_key), surrogates, "entity", by="identity"
    )
    edit = struct("start", "end", "kind", "surrogate")
    return replacements.groupBy("identity").agg(
        sort_array(collect_list(edit)).alias("edits")
    )


def _find_name_mentions(detections: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return all spans of words that their text identifies as names or uses in a known full name."""

    def is_name(word: Column) -> Column:
        return word["kind"].isNotNull() | array_contains("recognised", word["word"])

    with_known_names = detections.join(
        _match_known_names(detections), "identity", "left"
    )
    doc_names = concat(F.filter("words", is_name), coalesce("initials", array()))
    words = scratch.keep(with_known_names.select("identity", inline(doc_names)))
    word_kinds = words.groupBy("word").agg(
        _majority_name_kind().alias("kind"), F.max("stem").alias("stem")
    )
    value = when(col("kind") == names.FAMILY, col("stem")).otherwise(col("word"))
    suffix_length = length("word") - length(value)
    return (
        salted_join(words.drop("kind", "stem"), word_kinds, "word", by="identity")
        .select(
            "identity",
            inline("spans"),
            "kind",
            value.alias("value"),
            suffix_length.alias("ending"),
        )
        .withColumn("end", greatest(col("end") - col("ending"), col("start") + 1))
        .drop("ending")
    )


def _match_known_names(detections: DataFrame) -> DataFrame:
    """Return each text's words and ``initials`` that match full names identified in other texts."""
    pairs = detections.select("identity", inline("pairs"))
    pairs = pairs.withColumn("pair", array("first", "second"))
    most_common_given = mode("given", deterministic=True).alias("given")
    full_names = pairs.filter("shown").groupBy("pair").agg(most_common_given)
    unconfirmed_pairs = pairs.filter("NOT shown").select("identity", "pair", "spans")
    null_string = lit(None).cast("string")
    word_struct = record(
        word=col("given"), stem=null_string, kind=null_string, spans=col("spans")
    )
    return (
        salted_join(unconfirmed_pairs, full_names, "pair", by="identity")
        .groupBy("identity")
        .agg(
            flatten(collect_list("pair")).alias("recognised"),
            collect_list(when(size("spans") > 0, word_struct)).alias("initials"),
        )
    )


def _majority_name_kind() -> Column:
    listed, female, male, unknown, family = (
        count_if(col("kind") == k) for k in names.KINDS
    )
    return (
        when(listed > 0, names.LISTED)
        .when(family > female + male + unknown, names.FAMILY)
        .when(female > male, names.FEMALE)
        .when(male > female, names.MALE)
        .otherwise(names.UNKNOWN)
    )


def _rewrite_texts(
    result_type: pa.DataType, texts: pa.Array, edits: pa.Array
) -> pa.Array:
    rows = zip(texts.to_pylist(), edits.to_pylist(), strict=True)
    return pa.array(
        (row_edits and _apply_edits(text, row_edits) for text, row_edits in rows),
        result_type,
    )


def _apply_edits(text: str, edits: list[dict]) -> tuple[str, list[tuple]]:
    parts, spans, read_pos, write_pos = [], [], 0, 0
    for edit in edits:
        # Skip overlapping edits: an initial between two known family names gets one from each.
        if edit["start"] < read_pos:
            continue
        unchanged = text[read_pos : edit["start"]]
        original = text[edit["start"] : edit["end"]]
        surrogate = match_mention_format(original, edit["kind"], edit["surrogate"])
        parts += (unchanged, surrogate)
        read_pos = edit["end"]
        write_pos = write_pos + len(unchanged) + len(surrogate)
        spans.append((write_pos - len(surrogate), write_pos, edit["kind"]))
    return "".join([*parts, text[read_pos:]]), spans
