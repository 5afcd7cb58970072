"""Mixing sources to target weights, with built-in functions only.

The tokens of each source, here its words, are laid end to end and cut into blocks of one length. Every
output shard draws from a multinomial how many blocks it takes from each source. A source's draws are
numbered through all shards, each number goes through a pseudorandom permutation of that source's blocks,
and the blocks are joined by the index that comes out. No block returns before all others have had their turn.

Only sizes and positions are shuffled while the mix is planned. A source is spread over many buckets, so
one that holds most of the corpus is no bottleneck.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waypost.llm.frames import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    bucket_index,
    row_key,
    get_shuffle_partitions,
    unique_column_name,
)
from waypost.operators.joins import spread
from waypost.sources.workspace import materialize

# The table of sources is ranked in one task and broadcast. More sources than this are refused.
MAX_SOURCES = 100_000
SHUFFLE_ROUNDS = 48

# The weight of each row of a table with one row per ``source`` and its ``source_size``.
Weights = Callable[[], Column]


def named_weights(weights: Mapping[str | None, float]) -> Weights:
    """Weights by the source's name. Sources that are not named are left out of the mix."""
    return lambda: F.coalesce(
        *(
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ),
        F.lit(0.0),
    )


def cycling_weights(weights: Sequence[float]) -> Weights:
    """Weights dealt out again and again to the sources in code point order, the null source last."""
    return lambda: F.get(
        F.lit(list(weights)),
        (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
        % len(weights),
    )


@dataclass(frozen=True)
class MixConfig:
    """What to mix: ``share`` of the corpus's size in all, and no source more than ``max_epochs`` times over."""

    weights: Weights
    share: float = 1.0
    max_epochs: int = 3
    block_tokens: int = 2048
    shard_blocks: int = 8192
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.share < 0
            or min(self.max_epochs, self.block_tokens, self.shard_blocks) < 1
        ):
            raise ValueError(
                f"The share must not be negative, and the other sizes must be positive: {self}"
            )


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Where the pseudorandom permutation of ``0 .. size - 1`` that ``key`` chooses takes ``index``.

    This is the swap-or-not shuffle of Hoang, Morris and Rogaway (2012), which fits any size and needs no table.
    """

    def swap_or_not(place: Column, step: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, step), size) - place, size)
        return F.when(
            F.xxhash64(key, step, F.greatest(place, partner)) < 0, partner
        ).otherwise(place)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(SHUFFLE_ROUNDS)), index.cast("long"), swap_or_not
    )


class CorpusMix:
    """The mix of a table with ``doc_id``, ``source`` and ``text``. Equal rows and recipes give equal mixes.

    Each source gives its target, rounded to a whole token. Blocks are full, except for the one that ends a
    source and the one that reaches its target.

    Null is a source of its own. A null or empty text has size 0 and is never taken; a long one spans many
    blocks. Repeated rows and rows without an id count like any other, and ties are settled by a hash of the
    row. Other columns take no part, whatever their names. An empty table gives empty results.
    """

    # A fixed number, so that the mix does not depend on the session. Each source has up to this many buckets.
    MAX_BUCKETS = 1 << 16
    BUCKET_ROWS = 100

    def __init__(self, docs: DataFrame, recipe: MixConfig):
        self.docs, self.recipe = docs, recipe
        size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
            "long"
        )
        sizes = materialize(
            docs.select(row_key(docs).alias("key"), "source", size.alias("size"))
        )
        self.sources = materialize(self._targets(sizes))
        self._placed = materialize(self._place(sizes))

    def _targets(self, sizes: DataFrame) -> DataFrame:
        """Each source's target and its ``quota`` of blocks.

        Every source gets one level of tokens per weight, or its ceiling. Supposing that the sources with
        the lowest ceilings per weight are full gives a level that is never too high, and the highest is right.
        """
        recipe = self.recipe
        block = self.recipe.block_tokens
        counts = F.expr("sum(size) AS source_size"), F.expr("count(*) AS docs")
        totals = materialize(sizes.groupBy("source").agg(*counts))
        if totals.count() > MAX_SOURCES:
            raise ValueError(
                f"A mix takes at most {MAX_SOURCES} sources; group them first"
            )
        everything = Window.partitionBy()
        filling = Window.orderBy(
            F.try_divide("ceiling", "weight").asc_nulls_last(), "number"
        )
        full = F.sum("ceiling").over(filling) - F.col("ceiling")
        open_weight = F.sum("weight").over(
            filling.rowsBetween(0, Window.unboundedFollowing)
        )
        level = F.try_divide(
            F.sum("source_size").over(everything) * float(recipe.share) - full,
            open_weight,
        )
        return (
            totals.withColumn(
                "number",
                F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1,
            )
            .withColumn(
                "weight", F.greatest(recipe.weights().cast("double"), F.lit(0.0))
            )
            .withColumn("ceiling", F.col("source_size") * recipe.max_epochs)
            .withColumn("level", F.coalesce(level, F.lit(0.0)))
            .withColumn(
                "target",
                F.least("ceiling", F.col("weight") * F.max("level").over(everything)),
            )
            .selectExpr(
                "*",
                "bigint(round(target)) AS tokens",
                f"ceil(source_size / {block}) AS blocks",
            )
            .withColumn(
                "quota",
                F.expr(
                    f"IF(tokens = 0, 0, (tokens div source_size) * blocks + ceil(tokens % source_size / {block}))"
                ),
            )
            .drop("ceiling", "level")
        )

    def _with_source(self, rows: DataFrame, *columns: str) -> DataFrame:
        return rows.join(F.broadcast(self.sources.select("number", *columns)), "number")

    def _place(self, sizes: DataFrame) -> DataFrame:
        """The ``offset`` of every document among its source's tokens, as a running sum on two levels."""
        sources = F.broadcast(
            self.sources.selectExpr("source AS name", "number", "docs")
        )
        buckets = f"least(ceil(docs / {self.BUCKET_ROWS}), {self.MAX_BUCKETS})"
        rows = sizes.join(sources, F.expr("source <=> name")).selectExpr(
            "key",
            "size",
            "number",
            f"pmod(xxhash64(key, {self.recipe.seed}L), {buckets}) AS bucket",
        )
        starts = (
            rows.groupBy("number", "bucket")
            .agg(F.expr("sum(size) AS size"))
            .selectExpr(
                "number",
                "bucket",
                "sum(size) OVER (PARTITION BY number ORDER BY bucket) - size AS start",
            )
        )
        before = "sum(size) OVER (PARTITION BY number, bucket ORDER BY key ROWS UNBOUNDED PRECEDING) - size"
        placed = rows.join(starts, ["number", "bucket"])
        return placed.selectExpr("key", "size", "number", f"start + {before} AS offset")

    def _shard_counts(self) -> DataFrame:
        """The draws ``first`` to ``last`` of each source that each shard takes.

        A source stops at its quota. What chance has left short of it goes into one closing shard.
        """
        recipe = self.recipe
        quotas = [
            row.quota
            for row in sorted(self.sources.select("number", "quota").collect())
        ]
        slots = sum(quotas)
        ticket = F.pmod(F.xxhash64("id", F.lit(recipe.seed)), F.lit(max(slots, 1)))
        drawn = (
            self.docs.sparkSession.range(
                slots, numPartitions=get_shuffle_partitions(self.docs)
            )
            .groupBy(
                F.expr(f"id div {recipe.shard_blocks} AS shard"),
                bucket_index(list(accumulate(quotas)), ticket).alias("number"),
            )
            .count()
        )
        closing = self.sources.selectExpr(
            f"{-(-slots // recipe.shard_blocks)}L AS shard", "number", "quota AS count"
        )
        return (
            self._with_source(drawn.unionByName(closing), "quota")
            .selectExpr(
                "*", "sum(count) OVER (PARTITION BY number ORDER BY shard) AS so_far"
            )
            .selectExpr(
                "shard",
                "number",
                "so_far - count AS first",
                "least(so_far, quota) - 1 AS last",
            )
            .filter("first <= last")
        )

    def _slots(self) -> DataFrame:
        """The ``block`` that each draw takes, in which ``epoch``, and how many tokens it has ``room`` for."""
        block = self.recipe.block_tokens
        draws = spread(self._shard_counts(), "shard", "number").selectExpr(
            "shard", "number", "explode(sequence(first, last)) AS draw"
        )
        turns = self._with_source(
            draws, "source", "source_size", "tokens", "blocks"
        ).selectExpr(
            "*",
            "draw div blocks AS epoch",
            "draw % blocks AS turn",
            f"source_size div {block} AS full_blocks",
        )
        shuffled = permute_index(
            F.col("turn"),
            F.col("full_blocks"),
            F.xxhash64("number", "epoch", F.lit(self.recipe.seed)),
        )
        return turns.select(
            *("shard", "number", "source", "draw", "epoch"),
            # The short block at a source's end comes last in each epoch, so the tokens before a draw are known.
            F.when(F.expr("turn < full_blocks"), shuffled)
            .otherwise(F.col("turn"))
            .alias("block"),
            F.expr(
                f"least({block}, tokens - epoch * source_size - turn * {block}) AS room"
            ),
        )

    def _pieces(self) -> DataFrame:
        block = self.recipe.block_tokens
        packed = self._placed.filter("size > 0").selectExpr(
            "*",
            f"explode(sequence(offset div {block}, (offset + size - 1) div {block})) AS block",
        )
        return (
            packed.join(self._slots(), ["number", "block"])
            .selectExpr(
                "*",
                f"greatest(offset - block * {block}, 0) AS position",
                f"greatest(block * {block} - offset, 0) AS start",
                f"least(block * {block} + room - offset, size) AS stop",
            )
            .filter("start < stop")
        )

    def blocks(self) -> DataFrame:
        """The content of the shards, one row for each document in each drawn block.

        The tokens from ``start`` up to ``stop`` of ``doc_id`` stand at ``position`` in the block that fills
        a ``slot`` of a ``shard``. The sources alternate at random through the slots.
        """
        slot = F.dense_rank().over(
            Window.partitionBy("shard").orderBy(
                F.xxhash64("number", "draw"), "number", "draw"
            )
        )
        place = "shard", (slot - 1).alias("slot"), "position"
        return self._pieces().select(
            *place, "source", "epoch", "block", "key.doc_id", "start", "stop"
        )

    def usage(self) -> DataFrame:
        """Every document's ``size``, its ``source_size`` and ``target``, and the tokens ``taken``, repeats counted."""
        taken = (
            self._pieces()
            .groupBy("key", "offset")
            .agg(F.expr("sum(stop - start) AS taken"))
        )
        rows = self._with_source(
            self._placed.join(taken, ["key", "offset"], "left"),
            "source",
            "source_size",
            "target",
        )
        return rows.selectExpr(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        )

    def documents(self) -> DataFrame:
        """The mix in the input's columns: a row for each unbroken stretch that an epoch takes from a document.

        A document that is taken whole keeps its text exactly. Otherwise ``text`` holds the stretch alone.
        """
        key = unique_column_name(self.docs, "key")
        spans = unique_column_name(self.docs, "spans")
        # Where one piece stops and another starts, the two belong to one stretch.
        merged = F.expr(
            "arrays_zip(sort_array(array_except(collect_list(start), collect_list(stop))), "
            "sort_array(array_except(collect_list(stop), collect_list(start))))"
        ).cast("array<struct<start: int, stop: int>>")
        stretches = (
            self._pieces()
            .repartition("key")
            .groupBy("key", "size", "offset", "epoch")
            .agg(merged.alias("spans"))
            .groupBy("key", "size")
            .agg(F.expr("flatten(collect_list(spans)) AS ranges"))
            .select(F.col("key").alias(key), F.struct("size", "ranges").alias(spans))
        )
        distinct = (
            self.docs.withColumn(key, row_key(self.docs))
            .repartition(key)
            .dropDuplicates([key])
        )
        texts = _extract_span_texts(
            F.col("text"), F.col(spans)["size"], F.col(spans)["ranges"]
        )
        return (
            distinct.join(stretches, key)
            .withColumn("text", F.explode(texts))
            .drop(key, spans)
        )


def _extract_span_texts(text: Column, size: Column, spans: Column) -> Column:
    def is_whole(span: Column) -> Column:
        return span.stop - span.start == size

    def cut(words: Column) -> Column:
        def stretch(span: Column) -> Column:
            part = F.array_join(
                F.slice(words, span.start + 1, span.stop - span.start), ""
            )
            return F.when(is_whole(span), text).otherwise(part)

        return F.transform(spans, stretch)

    # Passing the words through an array splits the text once, and only if it is not taken whole.
    words = F.when(
        ~F.forall(spans, is_whole),
        F.regexp_extract_all(text, F.lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0),
    )
    return F.transform(F.array(words), cut)[0]
