"""Mix sources to target weights when a document may belong to several sources.

1. Aggregate documents by *pool*: the exact set of sources that they belong to.
2. Allocate the word budget by weight, redistributing whatever exceeds a source's capacity.
3. Route words from pools to these targets with a min-cost flow. Cost rises with each repeat, so
   shared documents are not oversampled while a source still has unused documents of its own.
4. Order each pool's documents by a seeded hash and assign each flow a contiguous range of word
   offsets, wrapping around as often as needed.

The flow networks have one row per pool and source, regardless of the number of documents. Sources
that share no documents are solved independently, in parallel on the executors.
"""

from collections import Counter
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    call_function,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    make_valid_utf8,
    map_from_arrays,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from daybrief.graph.components import assign_components
from daybrief.llm.columns import (
    WORD_PATTERN,
    decode_sort_key,
    encode_sort_key,
    text_or_empty,
)
from daybrief.llm.flows import solve_min_cost_flow
from daybrief.llm.ranges import with_exclusive_prefix_sum
from daybrief.llm.workers import detach_result, ship_library
from daybrief.operators.skew import lookup, salted_join
from daybrief.storage.scratch import ScratchDir

Weights = Mapping[str | None, float] | Sequence[float]


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
    max_arcs: int = 1_000_000,
) -> DataFrame:
    """Compute the number of words sampled (``taken``) from each document for each of its sources.

    The ``source`` column is a name or an array of names. ``weights`` is either a mapping from name
    to weight (default 0), or a sequence assigned round-robin to sources sorted by name, nulls last.
    The mix targets ``budget`` times the corpus word count and uses each word at most
    ``max_repeats`` times.

    The output also has ``doc_id``, ``text_hash``, ``size``, ``source_size`` and ``target``. Each
    source meets its target to the nearest word. Sources that overlap too much for that all fall
    short by the same fraction, which preserves their relative weights. Documents are sampled whole,
    except where a source's share of a pool ends mid-document.

    A null text has zero words, and a null or empty source list is treated as its own source. Texts
    are never truncated when counting, duplicate rows each count, ties are broken by ``seed``, other
    columns are ignored, and empty input returns an empty result. A network with more than
    ``max_arcs`` rows would not fit in one task and raises ``ValueError``.
    """
    weight_values = weights.values() if isinstance(weights, Mapping) else weights
    if not weight_values or min(weight_values) < 0 or budget < 0 or max_repeats < 1:
        raise ValueError(
            "a mix needs weights and a budget of 0 or more, and at least one pass"
        )
    with ScratchDir(docs.sparkSession, "mixing") as scratch:
        doc_stats_df = docs.select(
            "doc_id", _text_hash(), _word_count(), _pool(docs).alias("pool")
        )
        doc_stats_df = doc_stats_df.withColumn(
            "draw", xxhash64(lit(seed), "doc_id", "text_hash")
        )
        doc_stats_df = scratch.keep(
            with_exclusive_prefix_sum(
                doc_stats_df, "start", col("size"), "pool", ["draw"], scratch
            )
        )
        pools_df = scratch.keep(
            doc_stats_df.groupBy("pool").agg(F.sum("size").alias("mass"))
        )

        arcs_df = pools_df.withColumn("source", explode("pool"))
        sources_df = arcs_df.groupBy("source").agg(F.sum("mass").alias("source_size"))
        sources_df = scratch.keep(_with_weights(sources_df, weights, scratch))
        word_budget = budget * (pools_df.agg(F.sum("mass")).first()[0] or 0)
        sources_df = _with_network_ids(
            allocate_word_budget(sources_df, word_budget, max_repeats),
            pools_df,
            scratch,
        )
        flows_df = _solve_flows(
            scratch.keep(lookup(arcs_df, sources_df, "source")), max_repeats, max_arcs
        )

        sampled_words = _covered_word_count(col("flow_end")) - _covered_word_count(
            col("flow_start")
        )
        mix_df = salted_join(
            doc_stats_df, scratch.keep(flows_df), "pool", by="start"
        ).select(
            *("doc_id", "text_hash", decode_sort_key(col("source")).alias("source")),
            *("size", "source_size", "target", sampled_words.alias("taken")),
        )
        return detach_result(mix_df, "mix")


def build_mixed_corpus(docs: DataFrame, mix_df: DataFrame) -> DataFrame:
    """Build the mixed corpus, with columns ``doc_id``, ``copy`` and ``text``.

    A document's last copy may be truncated at a word boundary. Unsampled documents are omitted, and
    duplicate rows share one sequence of copy numbers.
    """
    join_key = struct("doc_id", "text_hash").alias("identity")
    sampled_df = (
        mix_df.groupBy(join_key, "size")
        .agg(F.sum("taken").alias("taken"))
        .filter("taken > 0")
    )
    texts_df = (
        docs.select("doc_id", _text_hash(), "text").select(join_key, "text").distinct()
    )
    remaining_words = col("taken") - col("copy") * col("size")
    words = regexp_extract_all("text", lit(rf"\G[\x20\x09-\x0D]*+{WORD_PATTERN}"), 0)
    truncated_text = array_join(F.slice(words, 1, remaining_words.cast("int")), "")
    text = when(remaining_words < col("size"), truncated_text).otherwise(col("text"))
    return (
        texts_df.join(sampled_df, "identity")
        .withColumn("copy", explode(sequence(lit(0), expr("(taken - 1) div size"))))
        .select("identity.doc_id", "copy", text.alias("text"))
    )


def allocate_word_budget(
    sources_df: DataFrame, word_budget: float, max_repeats: int
) -> DataFrame:
    """Add ``target``: a weighted share of ``word_budget``, capped at ``max_repeats`` times the size.

    Uses water-filling: the excess from capped sources is redistributed among the rest until no
    further source reaches its cap.
    """
    weight = col("weight")
    capacity = col("source_size") * float(max_repeats)
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= capacity
        capped_words, uncapped_weight = sources_df.agg(
            zeroifnull(F.sum(when(is_capped, capacity))),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_words_per_weight = (
            (word_budget - capped_words) / float(uncapped_weight)
            if uncapped_weight
            else 0.0
        )
        if next_words_per_weight <= words_per_weight:
            return sources_df.withColumn(
                "target", least(weight * words_per_weight, capacity)
            )
        words_per_weight = next_words_per_weight


def _word_count() -> Column:
    return regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size")


def _text_hash() -> Column:
    return xxhash64(text_or_empty()).alias("text_hash")


def _pool(docs: DataFrame) -> Column:
    is_array = docs.select("source").dtypes[0][1].startswith("array")
    names = (col("source") if is_array else array("source")).cast("array<string>")
    names = when(size(names) > 0, names).otherwise(array(lit(None)))
    sort_keys = transform(
        names, lambda name: encode_sort_key(make_valid_utf8(name), nulls_last=True)
    )
    return sort_array(array_distinct(sort_keys))


def _with_weights(
    sources_df: DataFrame, weights: Weights, scratch: ScratchDir
) -> DataFrame:
    """Add ``weight`` as a decimal, so that sums do not depend on aggregation order."""
    if isinstance(weights, Mapping):
        source_keys = (
            encode_sort_key(lit(name).cast("string"), nulls_last=True)
            for name in weights
        )
        weight_map = map_from_arrays(
            array(*source_keys), lit([*map(float, weights.values())])
        )
        weight = zeroifnull(try_element_at(weight_map, "source"))
    else:
        single_group_df = sources_df.withColumn("all", lit(0))
        sources_df = with_exclusive_prefix_sum(
            single_group_df, "rank", lit(1), "all", ["source"], scratch
        )
        weight = lit([*map(float, weights)])[(col("rank") % len(weights)).cast("int")]
    return sources_df.select(
        "source", "source_size", weight.cast("decimal(28, 12)").alias("weight")
    )


def _with_network_ids(
    sources_df: DataFrame, pools_df: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Add ``network``: the source's connected component, where shared documents form the edges."""
    pool = col("pool")
    edges_df = pools_df.filter(size(pool) > 1).select(
        pool[0].alias("src"), explode(pool).alias("dst")
    )
    components_df = assign_components(edges_df.withColumn("weight", lit(1)), scratch)
    joined_df = sources_df.join(
        components_df.withColumnRenamed("node", "source"), "source", "left"
    )
    network_id = coalesce("group", "source").alias("network")
    return joined_df.select("source", "source_size", "target", network_id)


def _solve_flows(arcs_df: DataFrame, max_repeats: int, max_arcs: int) -> DataFrame:
    """Solve each network and assign each arc a range of its pool's word offsets, repeats included."""
    max_network_size = (
        arcs_df.groupBy("network").count().agg(F.max("count")).first()[0] or 0
    )
    if max_network_size > max_arcs:
        raise ValueError(
            f"sources overlap in {max_network_size} ways; merge some, or raise max_arcs"
        )
    ship_library(arcs_df.sparkSession)
    schema = f"{arcs_df.schema.toDDL()}, flow_start long, flow_end long"

    def solve_network(network: pa.Table) -> pa.Table:
        return _with_flows(network, max_repeats)

    return arcs_df.groupBy("network").applyInArrow(solve_network, schema)


def _with_flows(arcs: pa.Table, max_repeats: int) -> pa.Table:
    arcs = arcs.sort_by("source")
    pools = [*map(tuple, arcs["pool"].to_pylist())]
    sources = arcs["source"].to_pylist()
    pool_sizes = dict(zip(pools, arcs["mass"].to_pylist(), strict=True))
    quotas = dict(zip(sources, map(round, arcs["target"].to_pylist()), strict=True))
    flows = solve_min_cost_flow(pool_sizes, quotas, max_repeats)
    pool_offsets = Counter()
    starts = []
    ends = []
    for pool, source in zip(pools, sources, strict=True):
        starts.append(pool_offsets[pool])
        pool_offsets[pool] += flows.get((pool, source), 0)
        ends.append(pool_offsets[pool])
    return arcs.append_column("flow_start", [starts]).append_column("flow_end", [ends])


def _covered_word_count(offset: Column) -> Column:
    """Count a document's words among the first ``offset`` words of its pool, repeats included."""
    pool_size = greatest("mass", lit(1))
    doc_size = col("size")
    partial_pass_words = least(
        greatest(offset % pool_size - col("start"), lit(0)), doc_size
    )
    return call_function("div", offset, pool_size) * doc_size + partial_pass_words
