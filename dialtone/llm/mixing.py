"""Mix sources to target weights with Pfair scheduling, using only built-in Spark functions.

Each source is shuffled and split into blocks. Block ``k`` (zero-based) of a source with weight
``w`` is released at slot ``floor(k / w)`` and is due before slot ``ceil((k + 1) / w)``. Each slot
is assigned to the released block with the earliest deadline. No deadline is ever missed, so after
any ``t`` slots, the block count of a non-exhausted source differs from ``w * t`` by less than one
(Baruah et al., "Proportionate Progress", 1996).

Weights are integer shares of a period, after which the schedule repeats. Only one period is
computed sequentially; each block's slot is then derived arithmetically.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction
from math import gcd, lcm

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from dialtone.llm.expressions import let, literal_array
from dialtone.llm.frames import (
    hash_range_bucket,
    pack_rows,
    unpack_rows,
    with_prefix_sum,
)
from dialtone.session import materialize_table

# Sequential work scales with the sum of the distinct shares, regardless of the number of sources.
MAX_SHARE_SUM = 20_000

_SCHEDULE_COLUMNS = (
    "target_weight",
    "block",
    "offset",
    "release",
    "deadline",
    "slot",
    "in_mix",
)


@dataclass(frozen=True)
class BlockConfig:
    """Block ``size``, in documents or in units of a ``measure`` such as bytes or tokens.

    A document belongs to the block in which it starts. A null or negative measure counts as 0.
    """

    size: int = 4
    measure: Column | None = None

    def amount(self) -> Column:
        """Return a document's contribution to the size of its block."""
        return (
            F.lit(1)
            if self.measure is None
            else F.greatest(self.measure, F.lit(0)).cast("long")
        )

    def per_source(self, docs: DataFrame) -> DataFrame:
        """Count the ``blocks`` per ``source``. The last block may be partial."""
        blocks = _ceil_div(F.sum(self.amount()), F.lit(self.size))
        return docs.groupBy("source").agg(F.greatest(blocks, F.lit(1)).alias("blocks"))


@dataclass(frozen=True)
class MixTargets:
    """Each ``source``'s integer ``share`` of a period's slots, and the mix length in periods.

    A source's ``quota`` is the maximum number of blocks it may contribute to the mix.
    """

    shares: DataFrame
    periods: int
    blocks: BlockConfig


def build_weighted_targets(
    docs: DataFrame,
    weights: Mapping[str | None, float],
    blocks: BlockConfig = BlockConfig(),
) -> MixTargets:
    """Build targets for the longest mix of full periods with exactly these relative weights.

    No document is reused. Sources without a weight get no slots, and weights of sources without
    documents are ignored.
    """
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("Weights cannot be negative.")
    ratios = {
        name: Fraction(w).limit_denominator(10**9) for name, w in weights.items() if w
    }
    scale = lcm(*[weight.denominator for weight in ratios.values()])
    divisor = gcd(*[int(weight * scale) for weight in ratios.values()])
    share_rows = [
        {"name": name, "share": int(w * scale) // divisor} for name, w in ratios.items()
    ]
    requested_shares = docs.sparkSession.range(1).select(
        F.inline(literal_array(share_rows, "struct<name: string, share: long>"))
    )
    shares = materialize_table(
        blocks.per_source(docs).join(
            requested_shares, F.col("source").eqNullSafe(F.col("name"))
        )
    )
    periods = shares.agg(F.min(_div(F.col("blocks"), F.col("share")))).first()[0] or 0
    quota = (F.col("share") * periods).alias("quota")
    return MixTargets(shares.select("source", "share", quota), periods, blocks)


def build_capped_targets(
    docs: DataFrame,
    cap_fraction: float = 0.05,
    resolution: int = 4096,
    blocks: BlockConfig = BlockConfig(),
) -> MixTargets:
    """Build targets that keep small sources in full and downsample large ones to a common cap.

    The cap is the greater of the mean source size and ``cap_fraction`` times the corpus size.
    Weights are rounded up to multiples of about ``1 / resolution``, which affects the order of the
    mix but never its content. A source's slots stay empty once it is exhausted or reaches the cap.
    """
    block_counts = materialize_table(blocks.per_source(docs))
    total_blocks, num_sources = block_counts.agg(
        F.coalesce(F.sum("blocks"), F.lit(0)), F.count("*")
    ).first()
    cap = F.ceil(F.lit(total_blocks * max(cap_fraction, 1 / max(num_sources, 1))))
    capped_blocks = F.least("blocks", cap)
    periods = (
        block_counts.agg(_ceil_div(F.sum(capped_blocks), F.lit(resolution))).first()[0]
        or 1
    )
    share = _ceil_div(capped_blocks, F.lit(periods)).alias("share")
    # Zero-size documents start an extra block if they follow a full final block.
    quota = (
        F.when(F.col("blocks") > cap, cap).otherwise(F.col("blocks") + 1).alias("quota")
    )
    return MixTargets(block_counts.select("source", share, quota), periods, blocks)


def schedule_documents(
    docs: DataFrame, targets: MixTargets, seed: int = 0
) -> DataFrame:
    """Assign a position in the mix to each row of ``doc_id``, ``text`` and ``source``.

    Adds the source's ``target_weight``; the document's ``block`` in its source and ``offset`` in
    that block; the block's ``release``, ``deadline`` and ``slot``; and ``in_mix``, which is false
    for blocks beyond the source's quota. The mix is ordered by slot and offset.

    Null is treated as a regular source, and duplicate rows are counted separately. Sources without
    a share have weight 0 and no slots. Deadline ties go to the larger share, and sources with equal
    shares are scheduled round-robin in a fixed order. Empty input produces empty output.
    """
    return unpack_rows(_build_schedule(docs, targets, seed), *_SCHEDULE_COLUMNS)


def mix_sources(docs: DataFrame, targets: MixTargets, seed: int = 0) -> DataFrame:
    """Return the selected documents, unchanged and in mix order; see :func:`schedule_documents`."""
    mixed = _build_schedule(docs, targets, seed).filter("in_mix")
    return unpack_rows(mixed.orderBy("slot", "offset", "ticket"))


def _build_schedule(docs: DataFrame, targets: MixTargets, seed: int) -> DataFrame:
    period_length, slots = _plan_period(targets.shares)
    sort_key = F.xxhash64(F.lit(seed), "doc_id", "text")
    rows = with_prefix_sum(
        pack_rows(
            docs,
            source=F.col("source"),
            ticket=sort_key,
            amount=targets.blocks.amount(),
        ),
        "before",
        key=F.col("source"),
        stretch=hash_range_bucket(docs.sparkSession, "ticket"),
        order=["ticket", "amount"],
        amount=F.col("amount"),
        per_key=slots,
    )
    period = F.lit(period_length)
    share = F.array_size("slots")
    block = _div(F.col("before"), F.lit(targets.blocks.size))
    return rows.withColumns(
        {
            "target_weight": F.coalesce(F.try_divide(share, period), F.lit(0.0)),
            "block": block,
            "offset": F.col("before") % targets.blocks.size,
            "release": _div(block * period, share),
            "deadline": _ceil_div((block + 1) * period, share),
            "slot": _div(block, share) * period
            + F.get("slots", (block % share).cast("int")),
            "in_mix": F.coalesce(block < F.col("quota"), F.lit(False)),
        }
    ).drop("slots", "quota")


def _plan_period(shares: DataFrame) -> tuple[int, DataFrame]:
    """Return the period length and, per source (``key``), its ``quota`` and ``slots`` in a period.

    Slots are sorted in ascending order. Sources with equal shares have the same release times and
    deadlines, so they are scheduled as one tier, whose slots go to its members round-robin.
    """
    spark = shares.sparkSession
    tier_sizes = shares.groupBy("share").agg(F.count("*").alias("members"))
    tiers = tier_sizes.orderBy(F.desc("share")).take(MAX_SHARE_SUM)
    if sum(tier.share for tier in tiers) > MAX_SHARE_SUM:
        raise ValueError(
            f"Round the weights: their shares add up to over {MAX_SHARE_SUM}."
        )
    period_length = sum(tier.share * tier.members for tier in tiers)

    runs = spark.range(1).select(
        F.inline(_earliest_deadline_runs(tiers, period_length))
    )
    assignments = runs.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.col("turns") - 1))
    ).select(
        "share",
        ((F.col("turn") + F.col("step")) % F.col("members")).alias("member"),
        (F.col("slot") + F.col("step")).alias("slot"),
    )
    sorted_slots = F.sort_array(F.collect_list("slot"))
    slots = assignments.groupBy("share", "member").agg(sorted_slots.alias("slots"))
    members = with_prefix_sum(
        shares,
        "member",
        key=F.col("share"),
        stretch=hash_range_bucket(spark, F.xxhash64("source")),
        order=[F.xxhash64("source"), "source"],
    )
    source_slots = members.join(slots, ["share", "member"])
    return period_length, materialize_table(
        source_slots.select(F.col("source").alias("key"), "slots", "quota")
    )


def _earliest_deadline_runs(tiers: list[Row], period_length: int) -> Column:
    """Schedule one period as an array of runs, each giving one tier ``turns`` consecutive slots.

    A run ends when every member of the tier has been scheduled, or when another block is released.
    Each event occurs ``share`` times per tier, which bounds the number of runs.
    """
    tier_specs = literal_array(
        [t.asDict() for t in tiers], "struct<share: long, members: long>"
    )
    period = F.lit(period_length).cast("long")

    def get_next_block(turn: Column, tier: Column) -> Column:
        share = tier_specs[tier].share
        members = tier_specs[tier].members
        block = _div(turn, members)
        return F.struct(
            _ceil_div((block + 1) * period, share).alias("deadline"),
            tier.alias("tier"),
            _div(block * period, share).alias("release"),
        )

    def select_next_run(state: Column, pending: Column) -> Column:
        earliest_due = F.array_min(
            F.filter(pending, lambda block: block.release <= state.slot)
        )
        next_release = F.array_min(
            F.filter(pending.release, lambda slot: slot > state.slot)
        )

        def build_run(tier: Column) -> Column:
            turn = state.taken[tier]
            members = tier_specs[tier].members
            return F.struct(
                tier.alias("tier"),
                tier_specs[tier].share.alias("share"),
                members.alias("members"),
                turn.alias("turn"),
                state.slot.alias("slot"),
                F.least(members - turn % members, next_release - state.slot).alias(
                    "turns"
                ),
            )

        return let(earliest_due.tier, build_run)

    def apply_run(state: Column, run: Column) -> Column:
        turns_taken = F.transform(
            state.taken,
            lambda turn, tier: turn + F.when(tier == run.tier, run.turns).otherwise(0),
        )
        return F.struct(
            (state.slot + run.turns).alias("slot"),
            turns_taken.alias("taken"),
            F.concat(state.runs, F.array(run)).alias("runs"),
        )

    def advance(state: Column, _: Column) -> Column:
        run = let(
            F.transform(state.taken, get_next_block),
            lambda pending: select_next_run(state, pending),
        )
        return F.when(
            state.slot < period, let(run, lambda r: apply_run(state, r))
        ).otherwise(state)

    run_type = "struct<tier: int, share: long, members: long, turn: long, slot: long, turns: long>"
    initial_state = F.struct(
        F.lit(0).cast("long").alias("slot"),
        literal_array([0] * len(tiers), "long").alias("taken"),
        literal_array([], run_type).alias("runs"),
    )
    max_runs = 2 * sum(tier.share for tier in tiers)
    return F.aggregate(
        F.array_repeat(F.col("id"), max_runs), initial_state, advance
    ).runs


def _div(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def _ceil_div(dividend: Column, divisor: Column) -> Column:
    return _div(dividend + divisor - 1, divisor)
