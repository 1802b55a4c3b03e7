"""Equi-joins that keep one copy of the join key, with null-safe matching and hot key salting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spintally.operators.skew import HotKeyDetector, build_hot_key_predicate
from spintally.session import estimate_size_bytes, can_broadcast, get_shuffle_partitions

# Several salts per task keep the load balanced even when some hash to the same partition.
_SALTS_PER_TASK = 4

# Maximum dimension bytes per task for a shuffle hash join, which avoids sorting the facts.
_HASHED_BYTES_PER_TASK = 16 * 2**20

# The columns by which the output of `colocate_join` is partitioned.
COLOCATION_KEYS = ("_key", "_salt")


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Perform an inner, left, semi or anti join on `keys`, null-safe if `match_nulls` is set."""
    if not match_nulls:
        return left.join(right, list(keys), how)
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    match_nulls: bool = False,
    skew_of: DataFrame | HotKeyDetector | None = None,
) -> DataFrame:
    """Join facts to a dimension like `join_on`, handling skewed join keys in the facts.

    A dimension under the session's broadcast threshold is broadcast to avoid shuffling the
    facts. Otherwise, fact rows with hot keys are salted across all tasks, and only the dimension
    rows for those keys are replicated. Adaptive query execution alone is not enough: it does not
    split a skewed join whose other side is aggregated by the same key.

    `skew_of` is either a cheaper DataFrame with the same hot keys, useful when the facts come from
    a join, or a `HotKeyDetector` shared by several lookups on the same facts.
    """
    if can_broadcast(dimension):
        return join_on(
            facts, F.broadcast(dimension), keys, how, match_nulls=match_nulls
        )
    num_partitions = get_shuffle_partitions(facts.sparkSession)
    strategy = _choose_join_strategy(facts, dimension)
    is_hot = build_hot_key_predicate(facts if skew_of is None else skew_of, keys)
    if is_hot is None:
        return join_on(
            facts, dimension.hint(strategy), keys, how, match_nulls=match_nulls
        )

    num_salts = F.when(is_hot, _SALTS_PER_TASK * num_partitions).otherwise(1)
    # Hashing the input partition id spreads even identical rows and, unlike a random salt, is
    # deterministic across task retries.
    salt = F.pmod(F.hash(F.spark_partition_id(), *facts.columns), num_salts)
    salted = facts.withColumn("_salt", salt)
    replicated = dimension.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    joined = join_on(
        salted,
        replicated.hint(strategy),
        [*keys, "_salt"],
        how,
        match_nulls=match_nulls,
    )
    return joined.drop("_salt")


def colocate_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    hot_keys: HotKeyDetector,
) -> DataFrame:
    """Perform a null-safe inner lookup join that colocates fact rows with the same key.

    A subsequent window or aggregation by `COLOCATION_KEYS` needs no extra shuffle. Rows with hot
    keys are still salted across all tasks; use `is_key_colocated` to distinguish them.
    """
    is_hot = hot_keys.test(keys)
    num_salts = F.lit(_SALTS_PER_TASK * get_shuffle_partitions(facts.sparkSession))
    if is_hot is None:
        is_hot = F.lit(False)
    salt = F.when(
        is_hot, 1 + F.pmod(F.hash(F.spark_partition_id(), *facts.columns), num_salts)
    )
    all_salts = F.when(is_hot, F.sequence(F.lit(1), num_salts)).otherwise(
        F.array(F.lit(0))
    )
    salted, replicated = (
        df.select("*", F.struct(*keys).alias("_key"), salt_expr.alias("_salt")).drop(
            *keys
        )
        for df, salt_expr in (
            (facts, salt.otherwise(0)),
            (dimension, F.explode(all_salts)),
        )
    )
    joined = salted.join(
        replicated.hint(_choose_join_strategy(facts, dimension)), list(COLOCATION_KEYS)
    )
    return joined.select("*", "_key.*")


def is_key_colocated() -> Column:
    """Return a predicate for `colocate_join` rows whose key is unsalted, so in one partition."""
    return F.col("_salt") == 0


def _choose_join_strategy(facts: DataFrame, dimension: DataFrame) -> str:
    max_hash_bytes = get_shuffle_partitions(facts.sparkSession) * _HASHED_BYTES_PER_TASK
    return (
        "shuffle_hash" if estimate_size_bytes(dimension) <= max_hash_bytes else "merge"
    )
