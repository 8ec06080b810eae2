"""Mix sources to target weights by pivotal sampling (dependent rounding), using only DataFrame functions.

A source's target sets the expected number of copies of each of its documents, e.g. 1.4. Every document gets
the integer part. Fractional parts are rounded pairwise: mass, measured in words, moves randomly between two
documents, preserving expectations, until one has a full copy or none (Deville and Tillé, "Unequal Probability
Sampling without Replacement through a Splitting Method", 1998). The undecided document continues through a
tree reduction with bounded fan-in, so a task handles at most a few dozen documents of a source at once. The
final fraction is rounded to the nearest integer, so a source misses its target by at most half a document.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.llm.frames import (
    Workspace,
    attach,
    quoted_columns,
    unique_column_name,
    with_struct_fields,
)
from cardflow.operators.joins import lookup, union_all

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Mass is stored as a fixed-point word count so that transfers are exact.
_FIXED_POINT_SCALE = 1 << 24


@dataclass(frozen=True)
class MixConfig:
    """Size and sampling settings for a source mix.

    Attributes:
        share: Ratio of the mix size to the corpus size, in words.
        max_copies: Maximum number of times a document may appear.
        seed: Random seed for sampling.
        fan_in: Approximate number of undecided documents per node of the reduction tree.
    """

    share: float = 1.0
    max_copies: int = 3
    seed: int = 0
    fan_in: int = 64


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, in code point order with nulls last."""
    ranked = Workspace(docs.sparkSession).ranked(
        docs.select("source").distinct(), F.asc_nulls_last("source")
    )
    weights = F.lit([float(weight) for weight in cycle])
    return ranked.select(
        "source", weights[(F.col("rank") % len(cycle)).cast("int")].alias("weight")
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Add ``size`` (word count), ``source_size``, the source's ``target``, ``copies``, and ``taken`` (words sampled).

    The mix is allocated by ``weights``, a table of ``source`` and ``weight``. Any shortfall due to ``max_copies``
    is redistributed to the other sources. Null is treated as a regular source. Unweighted sources and texts
    that are null or have no words get zero copies. Copies are split evenly among duplicate rows. The sample
    depends only on the rows and the seed, not on row order or partitioning.
    """
    unit_column = unique_column_name(docs)
    distinct_docs = attach(
        docs,
        _row_key(docs),
        _allocate_copies(docs, weights, config).toDF("key", unit_column),
        distinct=True,
    )
    unit = F.col(unit_column)

    def build_row_plan(index: Column) -> Column:
        copies = F.call_function("div", unit.copies + index, unit.rows)
        size_fields = (
            unit[field].alias(field) for field in ("size", "source_size", "target")
        )
        return F.struct(
            *size_fields, copies.alias("copies"), (copies * unit["size"]).alias("taken")
        )

    repeated, index_column = _repeat_rows(distinct_docs, unit.rows)
    return with_struct_fields(repeated, build_row_plan(F.col(index_column))).drop(
        unit_column, index_column
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return the mixed corpus, repeating each row according to its ``plan_mix`` copy count."""
    copies_column = unique_column_name(docs)
    copies = (
        _allocate_copies(docs, weights, config)
        .select("key", F.col("unit.copies").alias(copies_column))
        .filter(F.col(copies_column) > 0)
    )
    repeated, index_column = _repeat_rows(
        attach(docs, _row_key(docs), copies, "inner", distinct=True),
        F.col(copies_column),
    )
    return repeated.drop(copies_column, index_column)


def _row_key(docs: DataFrame) -> Column:
    hash_inputs = [
        part
        for column in quoted_columns(docs)
        for part in (column.isNull(), column.cast("string"))
    ]
    return F.struct("doc_id", F.xxhash64(*hash_inputs)).cast(
        "struct<doc_id: bigint, row_hash: bigint>"
    )


def _repeat_rows(df: DataFrame, repeats: Column) -> tuple[DataFrame, str]:
    """Return the repeated rows and the name of their zero-based index column. Explodes twice to keep arrays small."""
    index_column = unique_column_name(df)
    chunk_size = 1 << 16
    chunks = df.withColumn(
        index_column, F.explode(F.sequence(F.lit(0), repeats - 1, F.lit(chunk_size)))
    )
    indices = F.sequence(
        F.col(index_column), F.least(F.col(index_column) + chunk_size, repeats) - 1
    )
    return chunks.withColumn(index_column, F.explode(indices)), index_column


def _allocate_copies(
    docs: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Return a ``unit`` struct for each ``key`` of identical rows, with their row count and total copies."""
    workspace = Workspace(docs.sparkSession)
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )
    # Wrap the source in a struct to make the join key null-safe.
    doc_sizes = docs.select(
        _row_key(docs).alias("key"),
        F.struct("source").alias("source"),
        word_count.alias("size"),
    )
    units = workspace.materialize(
        doc_sizes.groupBy("key", "source", "size").agg(F.count("*").alias("rows"))
    )

    sources = units.groupBy("source").agg(
        F.expr("sum(size * rows) AS source_size"), F.count("*").alias("units")
    )
    source_weights = weights.groupBy(F.struct("source").alias("source")).agg(
        F.sum("weight").alias("weight")
    )
    sources = _with_targets(
        workspace.materialize(sources.join(source_weights, "source", "left")), config
    )

    expected_copies = F.when(
        F.col("size") > 0, F.expr("target / source_size * rows")
    ).otherwise(0.0)
    units = lookup(units, sources, "source").withColumn("wanted", expected_copies)
    rounded_up = _round_fractional_copies(
        units, sources.agg(F.max("units")).first()[0] or 0, config, workspace
    )
    copies = F.floor("wanted") + F.coalesce("extra", F.lit(0))
    unit = F.struct("rows", "size", "source_size", "target", copies.alias("copies"))
    return units.join(rounded_up.withColumn("extra", F.lit(1)), "key", "left").select(
        "key", unit.alias("unit")
    )


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``target`` by water-filling: raise words per unit weight until uncapped sources cover the remainder."""
    weight = F.greatest("weight", F.lit(0.0))
    capacity = F.col("source_size") * config.max_copies
    level = 0.0
    while True:
        is_capped = level * weight >= capacity
        remaining_words = F.sum("source_size") * config.share - F.sum(
            F.when(is_capped, capacity).otherwise(0)
        )
        next_level = sources.agg(
            F.try_divide(remaining_words, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn(
                "target", F.least(level * weight, capacity.cast("double"))
            )
        level = next_level


def _round_fractional_copies(
    units: DataFrame, max_units: int, config: MixConfig, workspace: Workspace
) -> DataFrame:
    """Return the keys whose fractional copy count is rounded up."""
    full_mass = F.col("size") * _FIXED_POINT_SCALE
    mass = F.round(F.col("wanted") % 1 * full_mass).cast("bigint")
    undecided = units.select(
        "source", "units", "key", full_mass.alias("full"), mass.alias("mass")
    ).filter("mass > 0")
    rounded_up, subtree_size = [], 1
    while subtree_size < max_units:
        subtree_size *= config.fan_in
        nodes = workspace.materialize(
            _sample_tree_level(undecided, subtree_size, config.seed)
        )
        rounded_up.append(nodes.select(F.explode("winners").alias("key")))
        undecided = nodes.select("source", "units", "holder.*")
    return union_all([*rounded_up, undecided.filter("2 * mass >= full").select("key")])


def _sample_tree_level(undecided: DataFrame, subtree_size: int, seed: int) -> DataFrame:
    """Run pivotal sampling on one tree level, where each node covers about ``subtree_size`` units of a source."""

    def seeded_hash(salt: str) -> Column:
        return F.xxhash64("key", F.lit(f"{salt} {seed} {subtree_size}"))

    node_id = F.pmod(seeded_hash("node"), F.ceil(F.col("units") / subtree_size))
    draw = F.shiftrightunsigned(seeded_hash("draw"), 11) / float(1 << 53)
    candidate = F.struct(
        seeded_hash("turn").alias("turn"),
        draw.alias("draw"),
        F.struct("key", "full", "mass").alias("unit"),
    )
    queue = F.sort_array(F.collect_list(candidate)).alias("queue")
    nodes = undecided.groupBy("source", "units", node_id.alias("node")).agg(queue)

    initial_state = F.expr(
        "struct(queue[0].unit AS holder, slice(queue.unit.key, 1, 0) AS winners)"
    )
    final_state = F.aggregate(
        F.expr("slice(queue, 2, size(queue))"), initial_state, _pivotal_sampling_step
    )
    return nodes.select("source", "units", F.inline(F.array(final_state)))


def _pivotal_sampling_step(state: Column, entrant: Column) -> Column:
    """Transfer mass between the pivot and the next unit until one is full or empty. The other becomes the pivot."""
    pivot, candidate = state.holder, entrant.unit
    gain = F.least(pivot.full - pivot.mass, candidate.mass)
    loss = F.least(pivot.mass, candidate.full - candidate.mass)
    delta = F.when(entrant.draw * (gain + loss) < loss, gain).otherwise(-loss)
    updated_pair = F.struct(
        pivot.withField("mass", pivot.mass + delta).alias("holder"),
        candidate.withField("mass", candidate.mass - delta).alias("rival"),
    )

    def update_state(pair: Column) -> Column:
        is_pivot_decided = pair.holder.mass % pair.holder.full == 0
        decided = F.when(is_pivot_decided, pair.holder).otherwise(pair.rival)
        rounded_up = F.when(
            decided.mass > 0, F.concat(state.winners, F.array(decided.key))
        ).otherwise(state.winners)
        return F.struct(
            F.when(is_pivot_decided, pair.rival).otherwise(pair.holder).alias("holder"),
            rounded_up.alias("winners"),
        )

    return F.transform(F.array(updated_pair), update_state)[0]
