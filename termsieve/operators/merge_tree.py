"""A hierarchy of the categories, by merging the two groups that lose least chi-square.

This is Ward's method on the categories' term profiles (Greenacre, 1988). The vocabulary is read
once, for the loss of every two categories. The losses of a merged group follow from those of its
parts by the Lance-Williams formula.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from termsieve.operators.contrasts import category_pairs, number_categories
from termsieve.operators.joins import join_skewed
from termsieve.operators.profiles import profile_gram_matrix
from termsieve.operators.scoring import attach_term_total
from termsieve.sources.scratch import materialize, release, supersede

MAX_DENSE_GROUPS = 1000
RELATIVE_TIE_TOLERANCE = 1e-9

Merge = tuple[int, int, float]


def _pair_losses(pairs: DataFrame, categories: DataFrame, total: int) -> DataFrame:
    """``(i, j, m_i, m_j, loss)`` for every two categories ``i < j``."""
    numbered = join_skewed(
        attach_term_total(pairs), categories, ["category"], "m", "term"
    )
    entries = numbered.selectExpr("category_no", "term", "a / m / sqrt(f_t) AS value")
    products = materialize(profile_gram_matrix(entries).drop("together"))
    squares = products.filter("i = j").selectExpr("i AS category_no", "dot AS square")
    distance = "greatest(square_a + square_b - 2 * nvl(dot, 0), 0)"
    return (
        category_pairs(categories.drop("category").join(squares, "category_no"))
        .withColumnsRenamed({"category_no_a": "i", "category_no_b": "j"})
        .join(products, ["i", "j"], "left")
        .withColumn("loss", expr(f"{total}D * m_a * m_b / (m_a + m_b) * {distance}"))
        .selectExpr("i", "j", "m_a AS m_i", "m_b AS m_j", "loss")
    )


def _merge_in_table(losses: DataFrame, tie: float) -> tuple[Merge, DataFrame]:
    """The next merge, and the losses after it."""
    least = losses.agg(F.min("loss")).scalar()
    g, h, m_g, m_h, lost = (
        losses.filter(col("loss") <= least + tie).orderBy("i", "j").first()
    )
    other_first = f"if(i IN ({g}, {h}), (j AS k, m_j AS m_k), (i AS k, m_i AS m_k))"
    joined = (
        losses.filter(f"(i IN ({g}, {h})) != (j IN ({g}, {h}))")
        .selectExpr(f"inline(array({other_first}))", "(m_i + m_j) * loss AS part")
        .groupBy("k", "m_k")
        .agg(
            ((F.sum("part") - col("m_k") * lost) / (col("m_k") + m_g + m_h)).alias(
                "loss"
            )
        )
        .selectExpr(
            f"least(k, {g})",
            f"greatest(k, {g})",
            f"if(k < {g}, m_k, {m_g + m_h})",
            f"if(k < {g}, {m_g + m_h}, m_k)",
            "greatest(loss, 0)",
        )
    )
    return (g, h, lost), losses.filter(
        f"i NOT IN ({g}, {h}) AND j NOT IN ({g}, {h})"
    ).union(joined)


def _merge_in_memory(losses: DataFrame, tie: float) -> Iterator[Merge]:
    """All remaining merges, for groups that have been checked to be few."""
    i, j, m_i, m_j, loss = (column.to_numpy() for column in losses.toArrow().columns)
    groups, (i, j) = np.unique([i, j], return_inverse=True)
    mass = np.zeros(len(groups))
    matrix = np.full((len(groups), len(groups)), np.inf)
    mass[i], mass[j] = m_i, m_j
    matrix[i, j] = matrix[j, i] = loss
    for _ in groups[1:]:
        g, h = divmod((matrix <= matrix.min() + tie).argmax(), len(groups))
        yield int(groups[g]), int(groups[h]), float(matrix[g, h])
        parts = (
            (mass + mass[g]) * matrix[g]
            + (mass + mass[h]) * matrix[h]
            - mass * matrix[g, h]
        )
        matrix[g] = matrix[:, g] = np.maximum(parts / (mass + mass[g] + mass[h]), 0)
        matrix[h] = matrix[:, h] = np.inf
        mass[g] += mass[h]


def merge_tree(pairs: DataFrame, max_dense: int = MAX_DENSE_GROUPS) -> DataFrame:
    """``(merge_no, group_a, group_b, n_categories, chi2_lost)`` for stored pairs.

    A group is named after its first category, and near ties go to the first names. While there
    are more than ``max_dense`` groups, their losses stay a table.
    """
    categories = number_categories(pairs.groupBy("category").agg(expr("sum(a) AS m")))
    n_groups, total = categories.selectExpr("count(*)", "nvl(sum(m), 0)").first()
    losses = materialize(_pair_losses(pairs, categories, total))
    merges = []
    for _ in range(n_groups - max_dense):
        merge, after = _merge_in_table(losses, RELATIVE_TIE_TOLERANCE * total)
        merges.append(merge)
        losses = supersede(losses, after.hint("rebalance"))
    merges += _merge_in_memory(losses, RELATIVE_TIE_TOLERANCE * total)
    release(losses)

    members, rows = {}, []
    for number, (g, h, lost) in enumerate(merges, start=1):
        members[g] = members.get(g, 1) + members.pop(h, 1)
        rows.append((number, g, h, members[g], lost))
    columns = "merge_no long, g long, h long, n_categories long, chi2_lost double"
    names = categories.select("category_no", "category")
    return (
        pairs.sparkSession.createDataFrame(rows, columns)
        .join(names.toDF("g", "group_a"), "g")
        .join(names.toDF("h", "group_b"), "h")
        .select("merge_no", "group_a", "group_b", "n_categories", "chi2_lost")
    )
