"""Split examples into training, test and validation sets of exact size.

To avoid ranking every row, a split finds only the boundary rows and assigns the rest by comparing
against them, without a shuffle. The examples are scanned more than once, and ``keys`` must identify
them uniquely. Key columns other than numbers and timestamps are ordered by their hash.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, IntegralType, TimestampType

from wearcast.functions.rowwise import count_true
from wearcast.layout import RANDOM_FIFTH, Holdout
from wearcast.operators.lookups import stage_lookup
from wearcast.operators.quantiles import order_statistics

TEST_SHARE = RANDOM_FIFTH.test_share
SEED = RANDOM_FIFTH.seed

SPLIT, TRAIN, TEST = "split", "train", "test"
FOLD = "fold"


def with_holdout_split(
    examples: DataFrame, keys: Sequence[str], holdout: Holdout
) -> DataFrame:
    """Add ``split``, using the random or time-based strategy configured in ``holdout``."""
    if holdout.latest_by:
        return split_by_time(examples, holdout.latest_by, keys, holdout.test_share)
    return split_at_random(examples, keys, holdout.test_share, holdout.seed)


def split_at_random(
    examples: DataFrame,
    keys: Sequence[str],
    test_fraction: float = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split``, holding out a uniform sample determined only by the keys and the seed."""
    return _hold_out_last(examples, F.xxhash64(F.lit(seed), *keys), keys, test_fraction)


def split_by_time(
    examples: DataFrame,
    time_col: str,
    keys: Sequence[str],
    test_fraction: float = TEST_SHARE,
) -> DataFrame:
    """Add ``split``, holding out the latest examples. Ties are broken by ``keys``."""
    return _hold_out_last(examples, F.unix_micros(time_col), keys, test_fraction)


def with_folds(
    examples: DataFrame, label_col: str, keys: Sequence[str], halvings: int = 1
) -> DataFrame:
    """Add a zero-based ``fold``, stratified by label, by halving each class in key order.

    If the count is odd, the first half gets the extra row. With two halvings, folds 0 and 1 make up
    the first half and folds 2 and 3 the second, as nested cross-validation requires.
    """
    size = F.col("n")
    edges = [F.lit(0), size]
    for _ in range(halvings):
        midpoints = [
            F.shiftright(low + high + 1, 1) for low, high in zip(edges, edges[1:])
        ]
        edges = [edge for pair in zip(edges, midpoints) for edge in pair] + [size]
    return _bucket_by_rank(
        examples, [label_col], _numeric_key_columns(examples, keys), edges[1:-1], FOLD
    )


def _hold_out_last(
    examples: DataFrame, order: Column, keys: Sequence[str], test_fraction: float
) -> DataFrame:
    """Assign the last ``test_fraction`` of the ordered examples, rounded up, to the test set."""
    if not 0 <= test_fraction <= 1:
        raise ValueError(
            f"The test share must lie between 0 and 1, not {test_fraction}"
        )
    train_fraction = 1 - Fraction(test_fraction).limit_denominator(100_000)
    n_train = F.expr(f"n * {train_fraction.numerator} DIV {train_fraction.denominator}")
    bucketed_df = _bucket_by_rank(
        examples, [], [order, *_numeric_key_columns(examples, keys)], [n_train], SPLIT
    )
    return bucketed_df.withColumn(
        SPLIT, F.when(F.col(SPLIT) == 0, TRAIN).otherwise(TEST)
    )


def _bucket_by_rank(
    examples: DataFrame,
    strata: Sequence[str],
    order: Sequence[Column],
    boundaries: Sequence[Column],
    output_col: str,
) -> DataFrame:
    """Add a bucket index within each stratum, starting a new bucket at each boundary rank."""
    boundary_df = order_statistics(examples, strata, order, boundaries)
    lookup = stage_lookup(
        boundary_df.select(*strata, F.col("found").alias("_starts")), strata
    )
    sort_key = F.struct(*order)
    comparisons = [
        sort_key >= F.get("_starts", index) for index in range(len(boundaries))
    ]
    return (
        lookup.attach(examples)
        .withColumn(output_col, count_true(comparisons))
        .drop("_starts")
    )


def _numeric_key_columns(examples: DataFrame, keys: Sequence[str]) -> list[Column]:
    def to_numeric(name: str) -> Column:
        data_type = examples.schema[name].dataType
        if isinstance(data_type, IntegralType):
            return F.col(name).cast("bigint")
        if isinstance(data_type, FractionalType):
            return F.col(name).cast("double")
        return (
            F.unix_micros(name)
            if isinstance(data_type, TimestampType)
            else F.xxhash64(name)
        )

    return [to_numeric(name) for name in keys]
