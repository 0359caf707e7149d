"""Ridge regression on two crossed sets of ids, with the effects stored in DataFrames.

MLlib holds a model's coefficients in one vector on one machine, which does not scale to one coefficient per
customer. Here the second set's effects are eliminated from the normal equations, and the remaining system
``(diag(own) - C C') x = b`` is solved by preconditioned conjugate gradients, with two joins per
matrix-vector product.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, sqrt, try_divide

from doorstep.operators.joins import skew_join
from doorstep.operators.skew import detect_hot_keys
from doorstep.storage.scratch import ScratchDir, checkpoint

MAX_ITERATIONS = 500

# Hot key predicates for "subject" and "other", matching the ids that appear in very many pairs.
HotKeyFilters = Mapping[str, Column | None]


def _build_coupling_entries(
    pairs: DataFrame, hot_keys: HotKeyFilters, penalty: float
) -> DataFrame:
    """Compute each id pair's entry in C (``coupling``) and its contributions to the right-hand side and row sum."""
    mean = pairs.agg(try_divide(F.sum("total"), F.sum("n"))).first()[0] or 0.0
    centred = pairs.withColumn("total", col("total") - col("n") * mean)
    other_totals = centred.groupBy("other").agg(
        F.sum("n").alias("other_n"), F.sum("total").alias("other_total")
    )
    n = col("n")
    regularised_n = col("other_n") + penalty
    return skew_join(centred, other_totals, ["other"], hot_keys["other"]).select(
        "subject",
        "other",
        n,
        (n / sqrt(regularised_n)).alias("coupling"),
        (col("total") - n * col("other_total") / regularised_n).alias("right_side"),
        (n * penalty / regularised_n).alias("row_sum"),
    )


def _init_solver_state(entries: DataFrame, penalty: float) -> DataFrame:
    regularised_n = F.sum("n") + penalty
    return entries.groupBy("subject").agg(
        F.sum("n").alias("n"),
        regularised_n.alias("own"),
        (regularised_n - F.sum(col("coupling") ** 2)).alias("diagonal"),
        (F.sum("row_sum") + penalty).alias("row_sum"),
        F.sum("right_side").alias("residual"),
        lit(0.0).alias("effect"),
        lit(0.0).alias("direction"),
    )


def _with_matrix_vector_product(
    state: DataFrame, entries: DataFrame, hot_keys: HotKeyFilters
) -> DataFrame:
    """Add ``product``, the system matrix multiplied by the ``direction`` vector."""
    couplings = entries.select("subject", "other", "coupling")
    transpose_product = (
        skew_join(
            couplings,
            state.select("subject", "direction"),
            ["subject"],
            hot_keys["subject"],
        )
        .groupBy("other")
        .agg(F.sum(col("coupling") * col("direction")).alias("outward"))
    )
    gram_product = (
        skew_join(couplings, transpose_product, ["other"], hot_keys["other"])
        .groupBy("subject")
        .agg(F.sum(col("coupling") * col("outward")).alias("back"))
    )
    product = col("own") * col("direction") - col("back")
    return (
        state.join(gram_product, "subject").withColumn("product", product).drop("back")
    )


def crossed_effects(
    df: DataFrame,
    subject_col: str,
    other_col: str,
    value_col: str,
    penalty: float,
    tolerance: float,
) -> DataFrame:
    """Return ``num_rows`` and the ``effect`` on ``value_col`` per ``subject_col`` id, controlling for ``other_col``.

    The effects minimise the squared error of ``mean + subject effect + other effect`` plus ``penalty``
    times the sum of all squared effects. Each is within ``tolerance`` of the exact solution: the system is an
    M-matrix, so the error is bounded by the largest ratio of a residual to its row sum.
    """
    pairs = df.groupBy(
        col(subject_col).alias("subject"), col(other_col).alias("other")
    ).agg(count("*").alias("n"), F.sum(value_col).alias("total"))
    residual = col("residual")
    direction = col("direction")
    preconditioned = residual / col("diagonal")
    with ScratchDir(df.sparkSession) as scratch:
        pairs = scratch.store(pairs)
        hot_keys = {
            side: detect_hot_keys(pairs, [side]) for side in ("subject", "other")
        }
        entries = scratch.store(_build_coupling_entries(pairs, hot_keys, penalty))
        state, prev_norm = scratch.store(_init_solver_state(entries, penalty)), float(
            "inf"
        )
        for _ in range(MAX_ITERATIONS):
            norm, error = state.agg(
                F.sum(residual * preconditioned),
                F.max(F.abs(residual) / col("row_sum")),
            ).first()
            if error is None or error <= tolerance:
                return checkpoint(
                    state.select("subject", "n", "effect").toDF(
                        subject_col, "num_rows", "effect"
                    )
                )
            state = state.withColumn(
                "direction", preconditioned + direction * (norm / prev_norm)
            )
            state = scratch.store(_with_matrix_vector_product(state, entries, hot_keys))
            step = norm / state.agg(F.sum(direction * col("product"))).first()[0]
            updates = {
                "effect": col("effect") + step * direction,
                "residual": residual - step * col("product"),
            }
            state, prev_norm = state.withColumns(updates), norm
    raise RuntimeError(
        f"the effects of {subject_col} did not settle within {MAX_ITERATIONS} steps"
    )
