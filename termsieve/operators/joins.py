"""Lookup joins for high-cardinality, heavily skewed join keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, desc, isnull, struct, when

from termsieve.sources.scratch import materialize

MAX_HOT_KEYS = 10_000


def join_skewed(
    df: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    weight_col: str,
    salt_col: str,
    hot_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Left-join ``df`` to a ``lookup`` with one row per key, salting hot keys to avoid skew.

    The top ``hot_keys`` lookup rows by ``weight_col`` are broadcast. Rows that match them are
    salted by ``salt_col`` in the shuffle join that handles the remaining keys, none of which can
    account for more than ``1 / hot_keys`` of the total weight.
    """
    value_cols = [name for name in lookup.columns if name not in keys]
    hot_lookup = lookup.orderBy(desc(weight_col), *keys).limit(hot_keys)
    hot_lookup = hot_lookup.select(*keys, struct(*value_cols).alias("hot"))
    # A literal default would be constant-folded out of the join keys, removing the salt too.
    key_hash = F.hash(*keys)
    full_lookup = lookup.select(
        *keys, key_hash.alias("salt"), struct(*value_cols).alias("rest")
    )
    return (
        df.join(broadcast(hot_lookup), keys, "left")
        .withColumn("salt", when(isnull("hot"), key_hash).otherwise(F.hash(salt_col)))
        .join(full_lookup, [*keys, "salt"], "left")
        .withColumn("partner", coalesce("hot", "rest"))
        .select(*df.columns, "partner.*")
    )


def join_skewed_split(
    df: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    weight_col: str,
    hot_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Left-join like :func:`join_skewed`, but without shuffling rows that have hot keys.

    This scans ``df`` twice, so it should be materialized. Use it when the hot keys account for most
    rows regardless of table size, as common words do in natural language.
    """
    hot_lookup = broadcast(
        materialize(lookup.orderBy(desc(weight_col), *keys).limit(hot_keys))
    )
    cold_rows = df.join(hot_lookup, keys, "left_anti").join(lookup, keys, "left")
    return df.join(hot_lookup, keys).unionByName(cold_rows)
