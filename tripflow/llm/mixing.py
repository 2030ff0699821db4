"""Order training documents so that the source mixture follows a curriculum.

Training progress runs from position 0 to 1. A source's cumulative demand for words is the integral
of its weight. Documents are shuffled within each source, and each is positioned where cumulative
demand reaches its word offset. Uses only the DataFrame API; no text is serialized to Python.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.frames.reshape import with_row_number
from tripflow.llm.tables import Scratch, join_annotations, temp_column_name

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Running totals use 2 ** BUCKET_BITS buckets per source, to spread a skewed source across tasks.
BUCKET_BITS = 12


@dataclass(frozen=True)
class Schedule:
    """A source's weights at evenly spaced points from start to end, linearly interpolated."""

    weights: Sequence[float]

    def __post_init__(self):
        if len(self.weights) < 2 or min(self.weights) < 0:
            raise ValueError(
                "a schedule needs two or more weights, and none below zero"
            )

    def integrated(self) -> Column:
        """Return a struct of the mean ``weight`` and ``stretches``, the segments with any demand.

        Total demand is normalized to 1. Each segment has a start position (``begins``), the
        cumulative demand at that point (``met``), an initial ``rate`` and a ``slope``.
        """
        num_segments = len(self.weights) - 1
        areas = [
            (left + right) / 2 / num_segments for left, right in pairwise(self.weights)
        ]
        total = sum(areas)
        segments = [
            (
                i / num_segments,
                sum(areas[:i]) / total,
                left / total,
                (right - left) * num_segments / total,
            )
            for i, (left, right) in enumerate(pairwise(self.weights))
            if areas[i]
        ]
        segment_array = F.array(
            *(F.struct(*map(F.lit, segment)) for segment in segments)
        )
        schema = (
            "array<struct<begins: double, met: double, rate: double, slope: double>>"
        )
        return F.struct(
            F.lit(total).alias("weight"), segment_array.cast(schema).alias("stretches")
        )


@dataclass(frozen=True)
class Curriculum:
    """Per-source weight schedules and the total word budget.

    Sources are sorted by code point, nulls last, and assigned schedules from ``rotation``
    round-robin, unless overridden in ``named``. The mix has ``budget`` times the corpus word count.
    A source is read at most ``max_epochs`` times; any shortfall is redistributed among the other
    sources by weight.
    """

    rotation: Sequence[Schedule]
    named: Mapping[str, Schedule] = field(default_factory=dict)
    budget: float = 1.0
    max_epochs: int = 3

    def schedule_of(self, source: Column, rank: Column) -> Column:
        """Return the integrated schedule for a source, given its 1-based ``rank`` in sort order."""
        rotation = F.array(*(schedule.integrated() for schedule in self.rotation))
        selected = F.get(rotation, ((rank - 1) % len(self.rotation)).cast("int"))
        for name, schedule in self.named.items():
            selected = F.when(source == name, schedule.integrated()).otherwise(selected)
        return selected


def mix_sources(
    docs: DataFrame, curriculum: Curriculum, seed: int = 0, keep_unused: bool = False
) -> DataFrame:
    """Return one row per read of a document in training, range-sorted by ``position``.

    Adds ``size`` (the document's word count), ``source_size``, ``target`` (the source's target word
    count), ``queue_place`` (1-based rank within the source), ``epoch`` (0-based), ``taken`` and
    ``position``. ``taken`` equals ``size``, except in a source's last row, where it is capped to
    meet the target. The result depends on the seed but not on input partitioning.

    Null is treated as a separate source. Every row counts as a document, even with a null or
    duplicate id. Texts that are null or have no words are never read. With ``keep_unused``, each
    unused document gets one row at the end, with no words taken and a null epoch and position.
    """
    sort_key_col, bucket_col, plan_col, offset_col = (
        temp_column_name() for _ in range(4)
    )
    bucket_number = F.shiftright(sort_key_col, 64 - BUCKET_BITS).alias("number")
    bucketed = docs.withColumns(
        {
            "size": F.coalesce(
                F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)
            ).cast("long"),
            sort_key_col: F.xxhash64(F.lit(seed), "doc_id", "text"),
        }
    ).withColumn(bucket_col, F.xxhash64("source", bucket_number))

    with Scratch(docs.sparkSession, "mixing") as scratch:
        aggregates = F.sum("size").alias("words"), F.count("*").alias("rows")
        buckets = scratch.note(
            bucketed.groupBy(
                F.col(bucket_col).alias("lot"), "source", bucket_number
            ).agg(*aggregates)
        )
        plans = scratch.keep(
            _plan_buckets(buckets, _plan_sources(buckets, curriculum, scratch))
        )

    bucket_window = (
        Window.partitionBy(bucket_col)
        .orderBy(sort_key_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    plan = F.col(plan_col)
    ranked = join_annotations(
        bucketed, F.col(bucket_col), plans, lambda annotation: {plan_col: annotation}
    ).withColumns(
        {
            "source_size": plan["source_size"],
            "target": plan["target"],
            "queue_place": plan["rows_ahead"] + F.row_number().over(bucket_window),
            offset_col: plan["words_ahead"]
            + F.sum("size").over(bucket_window)
            - F.col("size"),
        }
    )
    reads = _schedule_reads(F.col(offset_col), plan["stretches"])
    sort_cols = [F.col("position").asc_nulls_last(), "source", "queue_place"]
    return (
        ranked.drop("epoch", "taken", "position")
        .select("*", F.inline_outer(reads) if keep_unused else F.inline(reads))
        .drop(sort_key_col, bucket_col, plan_col, offset_col)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )


def _plan_sources(
    buckets: DataFrame, curriculum: Curriculum, scratch: Scratch
) -> DataFrame:
    """Compute each source's size, target word count and schedule segments."""
    sizes = buckets.groupBy("source").agg(F.sum("words").alias("source_size"))
    ranked = with_row_number(
        sizes.withColumn("line", F.lit(0)),
        ["line"],
        [F.col("source").asc_nulls_last()],
        "number",
    )
    schedule = curriculum.schedule_of(F.col("source"), F.col("number")).alias(
        "schedule"
    )
    sources = scratch.store(ranked.select("source", "source_size", schedule))
    capacity = F.col("source_size") * curriculum.max_epochs
    weight = F.col("schedule.weight")

    # Each iteration caps newly exhausted sources and splits the remaining budget among the rest.
    words_per_weight = 0.0
    while True:
        is_exhausted = capacity <= weight * words_per_weight
        allocated = F.sum(F.when(is_exhausted, capacity).otherwise(0))
        remaining = F.sum("source_size") * curriculum.budget - allocated
        next_words_per_weight = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~is_exhausted, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            break
        words_per_weight = next_words_per_weight
    target = F.least(capacity.cast("double"), weight * words_per_weight).alias("target")
    return sources.select("source", "source_size", target, "schedule.stretches")


def _plan_buckets(buckets: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute each bucket's row and word offsets within its source, and join the source's plan."""
    source_window = Window.partitionBy("source").orderBy("number")
    offsets = buckets.select(
        "lot",
        F.col("source").alias("owner"),
        (F.sum("words").over(source_window) - F.col("words")).alias("words_ahead"),
        (F.sum("rows").over(source_window) - F.col("rows")).alias("rows_ahead"),
    )
    return offsets.join(sources, F.expr("owner <=> source")).drop("owner", "source")


def _schedule_reads(word_offset: Column, segments: Column) -> Column:
    """Return an array with the epoch, words taken and position of each read of a document."""
    quota = F.round("target").cast("long")
    size = F.col("size")
    epoch_size = F.col("source_size")

    def build_read(read_offset: Column, epoch: Column) -> Column:
        taken = F.least(size, quota - read_offset)
        position = _invert_cumulative_demand(
            (read_offset + taken / 2) / quota, segments
        )
        return F.struct(
            epoch.alias("epoch"), taken.alias("taken"), position.alias("position")
        )

    read_offsets = F.sequence(word_offset, quota - 1, epoch_size)
    return F.when(
        (size > 0) & (word_offset < quota), F.transform(read_offsets, build_read)
    )


def _invert_cumulative_demand(demand: Column, segments: Column) -> Column:
    """Find where cumulative demand reaches ``demand`` by solving that segment's quadratic."""
    segment = F.element_at(F.filter(segments, lambda s: s["met"] <= demand), -1)
    remaining = demand - segment["met"]
    start_rate = segment["rate"]
    end_rate = F.sqrt(
        F.greatest(
            start_rate * start_rate + 2 * segment["slope"] * remaining, F.lit(0.0)
        )
    )
    return segment["begins"] + F.coalesce(
        F.try_divide(2 * remaining, start_rate + end_rate), F.lit(0.0)
    )
