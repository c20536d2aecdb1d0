"""Mix sources to target weights by hash-based sampling, without sorting or shuffling documents.

Each document gets a sampling hash (the ``draw`` column) of its id and text. A source is repeated in
full as many times as its target allows, and documents whose hash is below the source's threshold
are included once more. The threshold comes from a histogram of word counts by hash, refining only
the boundary bucket. The sample for a larger target is therefore a superset of that for a smaller one.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction
from itertools import cycle

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from sluice.llm.corpus import (
    WORD_PATTERN,
    join_aggregate,
    row_to_struct,
    build_doc_key,
    text_or_empty,
)
from sluice.llm.scratch import stored

Source = str | None

_DRAW_BITS, _BUCKET_BITS = 60, 10


def assign_round_robin_weights(
    sources: Iterable[Source], weights: Sequence[int] = (1, 2, 3)
) -> dict[Source, int]:
    """Assign ``weights`` round-robin to the sources, sorted by code point with null last."""
    return dict(
        zip(
            sorted(sources, key=lambda source: (source is None, source)), cycle(weights)
        )
    )


class CorpusMixer:
    """Computes word counts per ``source`` once, then resamples the corpus to any set of targets.

    A document's size is its word count, which is zero for null text. Null is treated as a regular
    source, and sources with no words are excluded. Duplicate rows have the same hash, so they are
    sampled together. Per-source totals are collected to the driver, and more than ``max_sources``
    sources raises ``ValueError``.
    """

    def __init__(self, docs: DataFrame, seed: int = 0, max_sources: int = 100_000):
        sampling_hash = F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), *build_doc_key(docs)), 64 - _DRAW_BITS
        )
        sampling_columns = docs["source"].cast("string").alias(
            "source"
        ), sampling_hash.alias("draw")
        word_count = (
            F.regexp_count(text_or_empty(docs), F.lit(WORD_PATTERN))
            .cast("long")
            .alias("size")
        )
        self._rows = docs.select(row_to_struct(docs).alias("row"), *sampling_columns)
        self._sizes = stored(docs.select("doc_id", word_count, *sampling_columns))
        totals = (
            self._sizes.groupBy("source").sum("size").limit(max_sources + 1).collect()
        )
        if len(totals) > max_sources:
            raise ValueError(
                f"More than {max_sources} sources; raise max_sources or merge some"
            )
        self.source_sizes: dict[Source, int] = dict(totals)

    def targets(
        self, weights: Mapping[Source, float], share: float = 1, max_repeats: float = 3
    ) -> dict[Source, Fraction]:
        """Allocate ``share`` of the total word count to sources by weight. Unlisted sources get zero.

        Each target is capped at ``max_repeats`` times the source's size. Any excess is redistributed
        by weight among the sources that are still below their cap.
        """
        if any(value < 0 for value in (share, max_repeats, *weights.values())):
            raise ValueError("Weights, share and repeats must not be negative")
        caps = {
            source: Fraction(max_repeats) * size
            for source, size in self.source_sizes.items()
        }
        active_weights = {
            source: Fraction(weights[source]) for source in caps if weights.get(source)
        }
        remaining_words = Fraction(share) * sum(self.source_sizes.values())
        remaining_weight = sum(active_weights.values())
        targets = dict.fromkeys(caps, Fraction(0))
        for source in sorted(
            active_weights, key=lambda source: caps[source] / active_weights[source]
        ):
            targets[source] = min(
                caps[source],
                remaining_words * active_weights[source] / remaining_weight,
            )
            remaining_words -= targets[source]
            remaining_weight -= active_weights[source]
        return targets

    def account(self, targets: Mapping[Source, Fraction | int]) -> DataFrame:
        """Return sampling statistics per input row: ``doc_id, size, source_size, target, taken, copies, source``.

        Documents are never split, so a source may miss its target by up to half a document.
        """
        sampled_words = (F.col("size") * F.col("copies")).alias("taken")
        with_copies = self._with_copies(self._sizes, targets)
        return with_copies.select(
            "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
        )

    def mix(self, targets: Mapping[Source, Fraction | int]) -> DataFrame:
        """Return the input rows with all their columns, each repeated as many times as it is sampled."""
        repeats = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
        return (
            self._with_copies(self._rows, targets)
            .select("row", repeats)
            .select("row.*")
        )

    def _with_copies(
        self, df: DataFrame, targets: Mapping[Source, Fraction | int]
    ) -> DataFrame:
        sizes = self.source_sizes
        effective_targets = {
            source: targets.get(source, 0) if size else 0
            for source, size in sizes.items()
        }
        quotas = {
            source: divmod(effective_targets[source], size or 1)
            for source, size in sizes.items()
        }
        thresholds = self._thresholds(
            {
                source: remainder
                for source, (_, remainder) in quotas.items()
                if remainder
            }
        )
        sampling_plan = self._by_source(
            sizes,
            source_size=pa.array(sizes.values(), pa.int64()),
            target=pa.array(map(float, effective_targets.values()), pa.float64()),
            passes=pa.array([int(passes) for passes, _ in quotas.values()], pa.int32()),
            threshold=pa.array(
                [thresholds.get(source, 0) for source in sizes], pa.int64()
            ),
        )
        copies = F.col("passes") + (F.col("draw") < F.col("threshold")).cast("int")
        return join_aggregate(df, sampling_plan, "source").withColumn("copies", copies)

    def _thresholds(self, budgets: dict[Source, Fraction]) -> dict[Source, int]:
        """Find the hash threshold that brings each source's sampled word count closest to its budget."""
        thresholds = {}
        prefixes = dict.fromkeys(budgets, 0)
        shift = _DRAW_BITS
        while prefixes:
            boundaries = self._boundary_buckets(prefixes, budgets, shift)
            prefixes, shift = {}, shift - _BUCKET_BITS
            for boundary in boundaries:
                budgets[boundary.source] -= boundary.before
                if boundary.least < boundary.greatest:
                    prefixes[boundary.source] = boundary.bucket
                else:
                    thresholds[boundary.source] = boundary.least + (
                        2 * budgets[boundary.source] >= boundary.words
                    )
        return thresholds

    def _boundary_buckets(
        self,
        prefixes: Mapping[Source, int],
        budgets: Mapping[Source, Fraction],
        shift: int,
    ) -> list[Row]:
        """Bucket the hashes under each source's prefix and return the bucket that crosses its budget."""
        search_params = self._by_source(
            prefixes,
            prefix=pa.array(prefixes.values(), pa.int64()),
            budget=pa.array([int(budgets[source]) for source in prefixes], pa.int64()),
        )
        cumulative_words = F.sum("words").over(
            Window.partitionBy("source").orderBy("bucket")
        )
        return (
            join_aggregate(self._sizes, search_params, "source")
            .filter(_leading_bits(shift) == F.col("prefix"))
            .groupBy(
                "source", "budget", _leading_bits(shift - _BUCKET_BITS).alias("bucket")
            )
            .agg(
                F.sum("size").alias("words"),
                F.min("draw").alias("least"),
                F.max("draw").alias("greatest"),
            )
            .withColumn("before", cumulative_words - F.col("words"))
            .filter("before <= budget AND budget < before + words")
            .collect()
        )

    def _by_source(self, sources: Iterable[Source], **columns: pa.Array) -> DataFrame:
        table = pa.table({"source": pa.array(list(sources), pa.string()), **columns})
        return F.broadcast(self._sizes.sparkSession.createDataFrame(table))


def _leading_bits(shift: int) -> Column:
    return F.shiftright("draw", shift)
