"""Exact order statistics and quantiles for groups of any size, plus cheaper approximations.

Spark's ``percentile`` holds all distinct values of a group in a single task's memory, and a sort
shuffles every value. This module builds a histogram of narrow buckets instead. The counts identify
the bucket that contains each target rank, and a second scan sorts only those buckets: a few
thousandths of the rows. Buckets too large to sort are subdivided first, so even a trillion values
take only three or four scans, and the histogram scans shuffle only counts.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from wearcast.functions.columns import summary_window
from wearcast.operators.lookups import KeyedLookup
from wearcast.settings import MAX_GROUP_ROWS
from wearcast.sources.staging import stage_with_metrics

# The relative rank error of an approximate quantile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000

# The first scan buckets values by their LEADING_BITS most significant bits. Later scans split an
# oversized bucket into PARTS_PER_RANGE equal-width sub-buckets.
LEADING_BITS = 10
PARTS_PER_RANGE = 4096


@dataclass(frozen=True)
class Pooling:
    """Assigns rows to overlapping groups (pools), such as an expanding window of prior months.

    Attributes:
        part: name of the column that determines which pools a row belongs to.
        pool: name of the column that identifies the pool.
        pools: an array of all pools.
        includes: the membership predicate, over ``part`` and ``pool``.
    """

    part: str
    pool: str
    pools: Column
    includes: Column

    def copies(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per pool it belongs to."""
        return df.withColumn(self.pool, F.explode(self.pools)).filter(self.includes)


def order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    ranks: Sequence[Column],
    pooling: Pooling | None = None,
) -> DataFrame:
    """Return the sort values at the given ranks of each group.

    Args:
        df: the input, scanned more than once. Rows whose first ``order`` value is null are ignored.
        keys: the grouping columns. With ``pooling``, rows are also grouped by pool.
        order: the sort expressions, of type double or long.
        ranks: zero-based ranks, as expressions over the keys and the group size ``n``.

    Returns:
        The keys, ``n``, and ``found``: an array with one struct of ``order`` values per rank, or
        null where the rank is out of bounds.
    """
    search = _RankSearch(df, list(keys), order, ranks, pooling)
    oversized = F.expr(
        f"_low != _high AND _size > {MAX_GROUP_ROWS.get(df.sparkSession)}"
    )
    buckets, n_buckets, n_oversized = stage_with_metrics(
        search.first_ranges(), F.count_if(oversized)
    )
    while n_oversized:
        refined = search.divide(buckets.filter(oversized), n_buckets).unionByName(
            buckets.filter(~oversized)
        )
        buckets, n_buckets, n_oversized = stage_with_metrics(
            refined, F.count_if(oversized)
        )
    return search.pick(buckets, n_buckets)


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    fractions: Mapping[str, float | Column],
    pooling: Pooling | None = None,
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles for each group with a non-null value.

    Returns the keys, the value count ``n``, and one column per entry of ``fractions``. A fraction
    may be an expression over the keys.
    """
    positions = {
        name: F.expr("n - 1") * fraction for name, fraction in fractions.items()
    }
    ranks = [
        round_fn(pos) for pos in positions.values() for round_fn in (F.floor, F.ceil)
    ]
    stats_df = order_statistics(df, keys, [F.col(value_col)], ranks, pooling)
    bounds = [F.expr(f"found[{index}].col1") for index in range(len(ranks))]
    quantiles = map(_interpolate, positions.values(), bounds[0::2], bounds[1::2])
    return stats_df.withColumns(dict(zip(positions, quantiles))).drop("found")


def sorted_quantile(values: Column, fraction: float) -> Column:
    """Return the linearly interpolated quantile of a sorted, null-free array; null if empty."""
    pos = (F.size(values) - 1) * fraction
    low, high = (
        F.get(values, round_fn(pos).cast("int")) for round_fn in (F.floor, F.ceil)
    )
    return _interpolate(pos, low, high)


def estimated_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, fractions: Mapping[str, float]
) -> DataFrame:
    """Approximate ``exact_quantiles`` in a single pass, using a mergeable sketch."""
    estimates = F.percentile_approx(
        value_col, list(fractions.values()), SKETCH_ACCURACY
    )
    quantiles = (estimates[index].alias(name) for index, name in enumerate(fractions))
    return (
        df.groupBy(*keys).agg(F.count(value_col).alias("n"), *quantiles).filter("n > 0")
    )


def _interpolate(place: Column, low: Column, high: Column) -> Column:
    return low + (place % 1) * (high - low)


class _RankSearch:
    """Implements the histogram refinement steps of ``order_statistics``.

    The sort columns are aliased ``col1``, ``col2`` and so on. A bucket represents a range of
    ``_size`` consecutive rows in a sorted group, starting at offset ``_skipped``. Its ``_low`` and
    ``_high`` structs hold the minimum and maximum of each sort column over those rows.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: list[str],
        order: Sequence[Column],
        ranks: Sequence[Column],
        pooling: Pooling | None,
    ):
        self.keys, self.pooling = keys, pooling
        self.group = [pooling.pool, *keys] if pooling else keys
        self.source = [pooling.part, *keys] if pooling else keys
        self.columns = [f"col{index}" for index in range(1, len(order) + 1)]
        sort_cols = (expr.alias(name) for name, expr in zip(self.columns, order))
        self.values = df.select(*self.source, *sort_cols).filter("col1 IS NOT NULL")
        self.n_ranks = len(ranks)
        first = F.col("_skipped")
        last = F.expr("_skipped + _size - 1")
        # Offset of each target rank within a bucket; null if the rank falls outside the bucket.
        self.places = F.transform(
            F.array(*ranks),
            lambda rank: F.when(rank.between(first, last), rank - first),
        )

    def first_ranges(self) -> DataFrame:
        """Bucket all values by their leading bits and keep the buckets with a target rank."""
        buckets = self._count(self.values, self.source, _round_to_leading_bits("col1"))
        if self.pooling:
            pooled = self.pooling.copies(buckets).groupBy(*self.group, "_part")
            buckets = pooled.agg(
                *self._extent("sum(_size)", "min(_low.{0})", "max(_high.{0})")
            )
        buckets = buckets.withColumn("_skipped", F.lit(0))
        with_totals = buckets.withColumn(
            "n", F.sum("_size").over(_range_window(self.group))
        )
        return self._keep_wanted(with_totals, self.group)

    def divide(self, buckets: DataFrame, n_buckets: int) -> DataFrame:
        """Split each bucket into equal-width sub-buckets on its first non-constant sort column."""
        # The minimum gets its own sub-bucket, so every bucket shrinks regardless of rounding. If
        # the bucket width overflows a long, values are normalised by the range of longs instead.
        fraction_sql = (
            "WHEN _low.{0} != _high.{0} THEN if({0} = _low.{0}, NULL, coalesce("
            "try_subtract({0}, _low.{0}) / try_subtract(_high.{0}, _low.{0}), {0} / 1e19))"
        )
        bucket_id = F.expr(
            f"rint({PARTS_PER_RANGE} * CASE {self._each(fraction_sql, ' ')} END)"
        )
        parent_keys = [*self.group, "n", "_skipped"]
        return self._keep_wanted(
            self._count(self._inside(buckets, n_buckets), parent_keys, bucket_id),
            parent_keys,
        )

    def pick(self, buckets: DataFrame, n_buckets: int) -> DataFrame:
        """Extract the values at the target ranks from buckets that are small or constant."""
        sorted_values = F.expr(
            f"sort_array(collect_list(struct({self._each('{0}')}))) AS _sorted"
        )
        non_constant = self._inside(buckets.filter("_low != _high"), n_buckets)
        non_constant = non_constant.groupBy(*buckets.columns).agg(sorted_values)
        all_buckets = non_constant.unionByName(
            buckets.filter("_low = _high"), allowMissingColumns=True
        )

        def get_value_at(place: Column) -> Column:
            return F.when(
                place >= 0, F.coalesce(F.get("_sorted", place.try_cast("int")), "_low")
            )

        found_sql = ", ".join(f"max(_found[{index}])" for index in range(self.n_ranks))
        found_df = all_buckets.withColumn(
            "_found", F.transform(self.places, get_value_at)
        )
        return found_df.groupBy(*self.group, "n").agg(
            F.expr(f"array({found_sql}) AS found")
        )

    def _count(
        self, df: DataFrame, keys: Sequence[str], bucket_id: Column
    ) -> DataFrame:
        grouped = df.groupBy(*keys, bucket_id.alias("_part"))
        return grouped.agg(*self._extent("count(*)", "min({0})", "max({0})"))

    def _extent(self, size: str, low: str, high: str) -> list[Column]:
        bounds = (
            f"struct({self._each(low)}) AS _low",
            f"struct({self._each(high)}) AS _high",
        )
        return [F.expr(sql) for sql in (f"{size} AS _size", *bounds)]

    def _keep_wanted(self, buckets: DataFrame, parent_keys: Sequence[str]) -> DataFrame:
        """Compute each bucket's starting offset and keep the buckets that contain a target rank."""
        cumulative_size = F.sum("_size").over(
            _range_window(parent_keys).orderBy("_part")
        )
        return (
            buckets.withColumn("_skipped", cumulative_size + F.expr("_skipped - _size"))
            .filter(F.exists(self.places, F.isnotnull))
            .select(*self.group, "n", "_skipped", "_size", "_low", "_high")
        )

    def _inside(self, buckets: DataFrame, n_buckets: int) -> DataFrame:
        """Join values to the buckets that contain them, dropping unmatched values.

        Very few values match, so the join uses one cheap hash key and the full predicate is
        applied afterwards.
        """
        key_aliases = {
            key: f"_value_key_{index}" for index, key in enumerate(self.keys)
        }
        probe_df = self.values.withColumn(
            "_probe", F.xxhash64(*self.keys, _round_to_leading_bits("col1"))
        )
        lookup_df = buckets.withColumn(
            "_probe", F.xxhash64(*self.keys, _round_to_leading_bits("_low.col1"))
        )
        candidates = KeyedLookup(lookup_df, ["_probe"], n_buckets).attach(
            probe_df.withColumnsRenamed(key_aliases), "inner"
        )
        predicates = [
            F.expr(self._each("{0} >= _low.{0} AND {0} <= _high.{0}", " AND "))
        ]
        predicates += [F.equal_null(key, alias) for key, alias in key_aliases.items()]
        predicates += [self.pooling.includes] if self.pooling else []
        # With a plain AND, the optimiser would add the key comparisons to the join key.
        return candidates.filter(F.least(F.lit(True), *predicates))

    def _each(self, template: str, separator: str = ", ") -> str:
        """Format a SQL template for each sort column and join the results."""
        return separator.join(map(template.format, self.columns))


def _range_window(keys: Sequence[str]) -> WindowSpec:
    return summary_window(keys, F.expr("_size > 0"))


def _round_to_leading_bits(col_name: str) -> Column:
    """Round a number of any magnitude to its most significant bits (Veltkamp splitting)."""
    clamped = f"greatest(-1e290D, least(1e290D, double({col_name})))"
    scaled = f"{clamped} * {2 ** (53 - LEADING_BITS) + 1}D"
    return F.expr(f"{scaled} - ({scaled} - {clamped})")
