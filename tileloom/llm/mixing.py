"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size word blocks.

Each source's documents, in seeded random order and repeated for every epoch, form a word stream that is split
into blocks. Blocks are allocated one at a time to the source with the highest quotient
target / (2 * allocated blocks + 1). Each shard takes the next equal slice of that sequence, so individual shards,
not just the overall mix, match the weights as closely as whole blocks allow. A source fills its quotas with
consecutive blocks from its stream.
"""

from __future__ import annotations

import string
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    lag,
    least,
    lit,
    ltrim,
    pmod,
    row_number,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tileloom.llm.staging import StagingArea, stored
from tileloom.llm.texts import NOT_SPACE, make_text_udf
from tileloom.operators.rows import (
    fits_broadcast,
    broadcast_if_small,
    first_row_per_key,
)

# Stream offsets are cumulative sums within this many buckets, which spreads a large source across many tasks.
_NUM_RANGE_BUCKETS = 4096
# Heavily replicated rows are generated in batches of this size, which are distributed across tasks.
_LOT = 1024
# Bucket stride between successive copies of a row. Based on the golden ratio to keep any number of copies spread out.
_COPY_STEP = 1565


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of `share` times the corpus word count, with at most `max_epochs` epochs per source.

    A source's last block is partial if whole blocks would miss its target by more than the relative `tolerance`.
    """

    share: float = 1.5
    max_epochs: int = 2
    block_words: int = 2048
    shards: int = 16
    seed: int = 0
    tolerance: float = 0.001

    def __post_init__(self) -> None:
        if (
            min(self.share, self.tolerance) < 0
            or min(self.max_epochs, self.block_words, self.shards) < 1
        ):
            raise ValueError(f"out of range: {self}")


@dataclass(frozen=True)
class MixPlan:
    """Per-shard block quotas and per-document word allocations for a mix.

    `quotas` has the `first_block` and number of `blocks` for each `source` and `shard`.

    `documents` has one row per input row, with `doc_id`, `source`, `size`, the source's word counts (`source_size`,
    `target`, `granted`), the stream offset (`position`), the words `taken` including repeats, and a seeded hash (`draw`).
    """

    mix: MixConfig
    quotas: DataFrame
    documents: DataFrame

    def pieces(self) -> DataFrame:
        """Return the spans in each `shard`: `n_words` starting at `first_word` of `doc_id`, with `source` and `epoch`."""
        bin_size = f"(granted div {self.mix.shards} + 1)"
        document_ranges = (
            self.documents.filter("taken > 0")
            .withColumn("epoch", expr("explode(sequence(0, (taken - 1) div size))"))
            .withColumn("begin", expr("epoch * source_size + position"))
            .withColumn("end", expr("least(begin + size, granted)"))
            .withColumn(
                "cell",
                expr(
                    f"explode(sequence(begin div {bin_size}, (`end` - 1) div {bin_size}))"
                ),
            )
        )
        shard_ranges = (
            self.quotas.filter("blocks > 0")
            .withColumn("low", col("first_block") * self.mix.block_words)
            .withColumn("high", col("low") + col("blocks") * self.mix.block_words)
            .withColumn(
                "cell",
                expr(
                    f"explode(sequence(low div {bin_size}, (high - 1) div {bin_size}))"
                ),
            )
            .select("source", "cell", "shard", "low", "high")
        )
        return (
            _null_safe_join(document_ranges, shard_ranges, "source", "cell")
            .filter(
                f"begin < high AND low < `end` AND greatest(begin, low) div {bin_size} = cell"
            )
            .withColumn("first_word", expr("greatest(low - begin, 0)"))
            .withColumn("n_words", expr("least(`end`, high) - begin - first_word"))
            .select(
                "shard", "source", "doc_id", "draw", "epoch", "first_word", "n_words"
            )
        )


def cycling_weights(*weights: float) -> Column:
    """Assign `weights` round-robin to the sources, ordered by code point with nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return lit([float(weight) for weight in weights])[source_index % len(weights)]


def named_weights(weights: Mapping[str | None, float], default: float = 0) -> Column:
    weight_expr = when(lit(False), 0.0)
    for source, weight in weights.items():
        weight_expr = weight_expr.when(col("source").eqNullSafe(source), weight)
    return weight_expr.otherwise(default)


def plan_mix(
    documents: DataFrame, weight: Column, mix: MixConfig = MixConfig()
) -> MixPlan:
    """Compute how many words to sample from each row. `weight` may reference `source` and `source_size`.

    Targets are proportional to the weights but capped at `max_epochs` times the source size, with the excess
    redistributed. Each source is allocated the words in its blocks, with the last block adjusted to bring the total
    within tolerance of its target. Words are delimited by ASCII whitespace, and texts are never truncated.

    Null texts have no words and are not sampled. Null sources and ids are treated as ordinary values.
    Duplicate rows count separately. Other columns are ignored. The plan depends on the seed, not on partitioning.
    Empty input returns an empty plan.
    """
    return _build_plan(_sizes(documents, mix), weight, mix)


def mix_documents(
    documents: DataFrame, weight: Column, mix: MixConfig = MixConfig()
) -> DataFrame:
    """Return each row, with all its columns, as many times as `plan_mix` samples it.

    Texts are never split: the document in which a source's last block ends is included if at least half is sampled.

    A row's stream position is determined by its values, so the plan reduces to one cutoff per source. Rows are
    replicated map-side, and are shuffled only if there are too many sources to broadcast the cutoffs.
    """
    planned = _with_sort_keys(
        plan_mix(documents, weight, mix).documents.filter("size > 0")
    )
    cutoffs = stored(_compute_epoch_cutoffs(planned))
    non_blank = documents.filter(ltrim("text", lit(string.whitespace)) != "")
    rows = _with_sort_keys(
        non_blank.select(
            "doc_id",
            "source",
            _seeded_row_hash(mix).alias("draw"),
            struct("*").alias("row"),
        )
    )
    if fits_broadcast(cutoffs):
        rows = _null_safe_join(rows, broadcast(cutoffs), "source")
    else:
        buckets = planned.select("source", "stretch").distinct()
        rows = _null_safe_join(
            rows, _null_safe_join(buckets, cutoffs, "source"), "source", "stretch"
        )

    mixed = _repeated(rows, "epochs + int(cut IS NULL OR place < cut)")
    if not cutoffs.filter("owed > 0").isEmpty():
        cutoff_rows = first_row_per_key(
            rows.filter("owed > 0 AND place = cut"), ["source"]
        )
        batches = cutoff_rows.withColumn(
            "made", expr(f"explode(sequence(0, owed - 1, {_LOT}))")
        )
        repartitioned = batches.repartition(
            documents.sparkSession.sparkContext.defaultParallelism, "draw", "made"
        )
        mixed = mixed.union(_repeated(repartitioned, f"least(owed - made, {_LOT})"))
    return mixed


def assign_shards(mixed: DataFrame, mix: MixConfig = MixConfig()) -> DataFrame:
    """Return each row's `doc_id`, `source`, `text` and `shard`, preserving the source proportions in every shard.

    Words are apportioned as in `plan_mix`, and each row goes to the shard that contains its first word.
    Duplicates of a row are spread across their source's stream. Rows with no words go to the same shard as their
    neighbours. Null sources and ids are treated as ordinary values, and empty input returns no rows.

    Texts are shuffled once. Each partition is a range of the seeded order, sorted by shard and then by that order.
    """
    copy_index = row_number().over(Window.partitionBy("draw").orderBy("draw")) - 1
    copy_hash = shiftright("draw", 1) + copy_index.cast("long") * _COPY_STEP
    # Pack the bucket and hash into a single sort key that matches stream order.
    sort_key = expr(
        f"shiftleft(pmod(draw, {_NUM_RANGE_BUCKETS}), 51) + shiftright(draw, 13)"
    ).alias("place")

    single_epoch_mix = replace(mix, share=1, max_epochs=1, tolerance=0)
    plan = _build_plan(
        _sizes(mixed, mix).withColumn("draw", copy_hash),
        col("source_size"),
        single_epoch_mix,
    )
    shard_starts = (
        plan.pieces()
        .filter("first_word = 0")
        .groupBy("source", "shard")
        .agg(F.min(sort_key).alias("place"))
    )
    shard_map = expr("map_from_entries(collect_list(struct(place, shard))) AS shards")
    shard_lookup = broadcast_if_small(
        stored(shard_starts.groupBy(struct("source").alias("key")).agg(shard_map))
    )

    rows = mixed.select(
        "doc_id",
        "source",
        "text",
        _seeded_row_hash(mix).alias("draw"),
        struct("source").alias("key"),
    )
    rows = rows.join(shard_lookup, "key", "left").repartitionByRange("draw")
    rows = rows.withColumns({"order": col("draw"), "draw": copy_hash}).select(
        "*", sort_key
    )
    shard = expr(
        "nvl(shards[array_max(filter(map_keys(shards), start -> start <= place))], 0)"
    )
    sorted_rows = rows.withColumn("shard", shard).sortWithinPartitions("shard", "order")
    return sorted_rows.select("doc_id", "source", "text", "shard")


def apportion_blocks(
    sources: DataFrame, weight_col: str, total_blocks: int, num_shards: int
) -> DataFrame:
    """Apportion `total_blocks`, returning the number of `blocks` and the `first_block` per `source` and `shard`.

    Ties go to the first source by code point. With n sources, rounding their shares of a total that is n/2 blocks
    smaller gives a lower bound on each allocation, and a total n/2 larger gives an upper bound. Only the quotients
    between these bounds are ranked, so the cost does not grow with `total_blocks`.
    """
    num_sources, total_weight = sources.agg(count("*"), F.sum(weight_col)).first()
    share = col(weight_col) / (total_weight or 1)
    margin = num_sources / 2 + 1
    candidates = (
        sources.select(
            "source",
            weight_col,
            explode(sequence(lit(0), lit(num_shards - 1))).alias("shard"),
        )
        .withColumn("house", expr(f"(shard + 1) * {total_blocks}L div {num_shards}"))
        .withColumn(
            "sure", floor(share * greatest(col("house") - margin, lit(0)) + 0.5)
        )
        .withColumn(
            "open", col("house") - F.sum("sure").over(Window.partitionBy("shard"))
        )
        .withColumn(
            "seat",
            explode(
                sequence(col("sure") + 1, floor(share * (col("house") + margin) + 1.5))
            ),
        )
    )
    quotient = col(weight_col) / (2 * col("seat") - 1)
    rank = row_number().over(
        Window.partitionBy("shard").orderBy(quotient.desc(), asc_nulls_last("source"))
    )
    grouped = candidates.withColumn("won", rank <= col("open")).groupBy(
        "source", "shard"
    )
    cumulative_blocks = grouped.agg((F.max("sure") + count_if("won")).alias("so_far"))
    first_block = lag("so_far", default=0).over(
        Window.partitionBy("source").orderBy("shard")
    )
    quotas = cumulative_blocks.withColumn("first_block", first_block).withColumn(
        "blocks", expr("so_far - first_block")
    )
    return _null_safe_join(sources, quotas.drop("so_far"), "source")


def _sizes(documents: DataFrame, mix: MixConfig) -> DataFrame:
    word_count = make_text_udf(
        lambda texts: [texts.runs(NOT_SPACE).counts], "size long"
    )("text")["size"]
    return documents.select(
        "doc_id",
        "source",
        _seeded_row_hash(mix).alias("draw"),
        word_count.alias("size"),
    )


def _build_plan(sizes: DataFrame, weight: Column, mix: MixConfig) -> MixPlan:
    with StagingArea() as staging:
        sizes = staging.keep(sizes)
        sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        sources = _with_targets(
            staging.keep(sources.withColumn("weight", greatest(weight, lit(0.0)))), mix
        )

        total_blocks = round(
            (sources.agg(F.sum("target")).first()[0] or 0) / mix.block_words
        )
        quotas = stored(
            _with_granted_words(
                apportion_blocks(sources, "target", total_blocks, mix.shards), mix
            )
        )

        allocations = quotas.filter("shard = 0").select(
            "source", "source_size", "target", "granted"
        )
        partial_epoch_words = (
            "least(greatest(granted % source_size - position, 0), size)"
        )
        sampled_words = expr(
            f"if(size = 0, 0, granted div source_size * size + {partial_epoch_words})"
        )
        return MixPlan(
            mix,
            quotas,
            stored(
                _with_stream_offsets(sizes, allocations).withColumn(
                    "taken", sampled_words
                )
            ),
        )


def _with_granted_words(quotas: DataFrame, mix: MixConfig) -> DataFrame:
    """Add the word count `granted` to each source and adjust its block quotas to match."""
    apportioned_words = (
        F.sum("blocks").over(Window.partitionBy("source")) * mix.block_words
    )
    min_words, max_words = (
        F.round(col("target") * (1 + sign * mix.tolerance)).cast("long")
        for sign in (-1, 1)
    )
    granted = least(
        greatest(apportioned_words, min_words),
        max_words,
        mix.max_epochs * col("source_size"),
    )
    remaining_blocks = f"greatest((granted + {mix.block_words - 1}) div {mix.block_words} - first_block, 0)"
    blocks = expr(
        f"if(shard = {mix.shards - 1}, {remaining_blocks}, least(blocks, {remaining_blocks}))"
    )
    return quotas.withColumn("granted", granted).withColumn("blocks", blocks)


def _with_targets(sources: DataFrame, mix: MixConfig) -> DataFrame:
    """Add `target` by water-filling: raise the words per unit weight until uncapped sources make up for capped ones."""
    word_budget = mix.share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    cap = mix.max_epochs * col("source_size")
    scale = 0.0
    while True:
        is_capped = cap <= scale * col("weight")
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, col("weight")))
        ).first()
        next_scale = (
            (word_budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return sources.withColumn(
                "target", least(cap.cast("double"), scale * col("weight"))
            )
        scale = next_scale


def _with_stream_offsets(sizes: DataFrame, allocations: DataFrame) -> DataFrame:
    """Add each document's word offset in its source's stream, along with the columns of `allocations`."""

    def exclusive_cumsum(size_col: str, window: Window) -> Column:
        return F.sum(size_col).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col(size_col)

    bucketed = _with_sort_keys(sizes).drop("place")
    buckets = bucketed.groupBy("source", "stretch").agg(F.sum("size").alias("words"))
    buckets = buckets.withColumn(
        "words",
        exclusive_cumsum("words", Window.partitionBy("source").orderBy("stretch")),
    )
    offset_in_bucket = exclusive_cumsum(
        "size", Window.partitionBy("source", "stretch").orderBy("draw", "doc_id")
    )
    joined = _null_safe_join(
        bucketed, _null_safe_join(buckets, allocations, "source"), "source", "stretch"
    )
    return joined.withColumn("position", col("words") + offset_in_bucket).drop(
        "stretch", "words"
    )


def _with_sort_keys(df: DataFrame) -> DataFrame:
    """Add each row's stream bucket (`stretch`) and a sort key (`place`) that matches stream order."""
    bucketed = df.withColumn("stretch", pmod("draw", _NUM_RANGE_BUCKETS))
    return bucketed.withColumn("place", struct("stretch", "draw", "doc_id"))


def _compute_epoch_cutoffs(planned: DataFrame) -> DataFrame:
    """Return the number of full `epochs` per `source` and the sort key (`cut`) at which its partial epoch ends.

    Rows before the cutoff get one extra copy; if it is null, all rows do. Duplicate rows share a sort key, so the
    stream can end partway through them. `owed` is the number of rows at the cutoff that get an extra copy.
    """
    extra_copies = expr("count_if(2 * (taken - epochs * size) >= size) AS owed")
    by_sort_key = planned.withColumn("epochs", expr("granted div source_size")).groupBy(
        "source", "epochs", "place"
    )
    return (
        by_sort_key.agg(extra_copies, count("*").alias("copies"))
        .groupBy("source", "epochs")
        .agg(expr("min(if(owed < copies, struct(place AS cut, owed), NULL)) AS ending"))
        .select("source", "epochs", "ending.*")
    )


def _repeated(df: DataFrame, count_expr: str) -> DataFrame:
    return df.selectExpr("row", f"explode(array_repeat(0, int({count_expr})))").select(
        "row.*"
    )


def _seeded_row_hash(mix: MixConfig) -> Column:
    return xxhash64(lit(mix.seed), "doc_id", "source", isnull("source"), "text")


def _null_safe_join(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Inner join on `keys`, wrapped in a struct so that nulls compare equal."""
    join_key = struct(*keys)
    return (
        left.withColumn("key", join_key)
        .join(right.withColumn("key", join_key).drop(*keys), "key")
        .drop("key")
    )
