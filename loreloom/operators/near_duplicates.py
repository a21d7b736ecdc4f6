"""Near-duplicate detection for short lines, using Ratcliff/Obershelp similarity on their ``form`` column."""

from collections import Counter
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loreloom.functions.similarity import code_points, gestalt_ratio, gestalt_similarity
from loreloom.operators.evaluation import repartition_by_rows, with_computed
from loreloom.operators.joins import JoinSide, lookup, partition_into_tiles
from loreloom.operators.matrices import rank_within_runs
from loreloom.operators.ordering import first_per_group
from loreloom.session import materialize

NEAR_DUPLICATE_THRESHOLD = 0.85

_CHAR_FEATURE_COLUMNS = 251
_PAIRS_PER_TASK = 200_000


def _char_occurrence_matrix(forms: list[str]) -> np.ndarray:
    """Build a feature matrix that hashes the n-th occurrence of each character to a column.

    The dot product of two rows is an upper bound on the number of matching characters between the two lines.
    """
    row_ids = np.repeat(np.arange(len(forms)), list(map(len, forms)))
    sorted_keys = np.sort(row_ids << 32 | code_points("".join(forms)))
    columns = (
        (sorted_keys & 0xFFFFFFFF) + 27 * rank_within_runs(sorted_keys)
    ) % _CHAR_FEATURE_COLUMNS
    counts = np.bincount(
        row_ids * _CHAR_FEATURE_COLUMNS + columns,
        minlength=len(forms) * _CHAR_FEATURE_COLUMNS,
    )
    return counts.reshape(len(forms), -1).astype(np.float32)


def find_near_duplicate_pairs(
    lines: DataFrame,
    key: str,
    threshold: float = NEAR_DUPLICATE_THRESHOLD,
    tile_lines: int = 2048,
) -> DataFrame:
    """Return all pairs ``line_a`` < ``line_b`` of distinct forms per ``key`` with ``similarity`` >= ``threshold``.

    A key's lines are compared in tiles of bounded size, each pair in exactly one tile. A matrix product of character
    features prunes most pairs before they become rows, and edit distance prunes most of the rest. Neither filter
    produces false negatives.
    """

    def find_candidates(left: pa.Table, right: pa.Table) -> dict:
        left_features, right_features = (
            _char_occurrence_matrix(side["form"].to_pylist()) for side in (left, right)
        )
        min_matches = np.add.outer(
            left_features.sum(axis=1), right_features.sum(axis=1)
        ) * (threshold / 2 - 1e-6)
        rows, columns = np.nonzero(left_features @ right_features.T >= min_matches)
        pairs = {
            key: left[key].take(rows),
            "line_a": left["form"].take(rows),
            "line_b": right["form"].take(columns),
        }
        is_ordered = pc.less(pairs["line_a"], pairs["line_b"])
        return {name: values.filter(is_ordered) for name, values in pairs.items()}

    forms_df = materialize(lines.select(key, "form").distinct())
    side = JoinSide(forms_df, ["form"], tile_lines)
    pairs_df = partition_into_tiles(side, side, [key]).apply(
        find_candidates,
        forms_df.selectExpr(key, "form AS line_a", "form AS line_b").schema,
    )
    # The edit distance is at most the number of unmatched characters; Spark returns -1 when it exceeds the limit.
    max_edits = (
        (1 - threshold) * (F.length("line_a") + F.length("line_b")) + 1e-6
    ).cast("int")
    distances_df = with_computed(
        pairs_df, edits=F.call_function("levenshtein", "line_a", "line_b", max_edits)
    )
    candidates_df = repartition_by_rows(
        distances_df.where(F.col("edits") >= 0).drop("edits"), _PAIRS_PER_TASK
    )
    scored_df = candidates_df.withColumn(
        "similarity", gestalt_similarity("line_a", "line_b")
    )
    return scored_df.where(F.col("similarity") >= threshold)


def _distinct_positions(
    forms: Column, num_preselected: Column, limit: int, threshold: float
) -> Column:
    """Return the positions of the first ``limit`` forms that are not near duplicates of an earlier selected form.

    The first ``num_preselected`` forms are selected without being checked.
    """

    def with_char_occurrences(form: str) -> tuple[str, set]:
        return form, {
            (char, occurrence)
            for char, count in Counter(form).items()
            for occurrence in range(count)
        }

    def is_near_duplicate(
        form: str, chars: set, selected_form: str, selected_chars: set
    ) -> bool:
        upper_bound = (
            2 * len(chars & selected_chars) / max(1, len(form) + len(selected_form))
        )
        return (
            upper_bound >= threshold and gestalt_ratio(form, selected_form) >= threshold
        )

    def select_positions(candidates: list[str], prefix_size: int) -> list[int]:
        selected = {}
        for position, line in enumerate(map(with_char_occurrences, candidates)):
            if position < prefix_size or not any(
                is_near_duplicate(*line, *earlier)
                for earlier in reversed(selected.values())
            ):
                selected[position] = line
            if len(selected) == limit:
                break
        return list(selected)

    @F.arrow_udf("array<int>")
    def select_positions_udf(form_lists: pa.Array, prefix_sizes: pa.Array) -> pa.Array:
        return pa.array(
            map(select_positions, form_lists.to_pylist(), prefix_sizes.to_pylist()),
            pa.list_(pa.int32()),
        )

    return select_positions_udf(forms, num_preselected)


def first_distinct_lines(
    lines: DataFrame,
    key: str,
    order_by: Sequence[str],
    limit: int,
    threshold: float = NEAR_DUPLICATE_THRESHOLD,
    window: int = 999,
) -> DataFrame:
    """Return, per ``key``, an array ``kept`` of its first ``limit`` lines, skipping near duplicates of kept lines.

    Selection is sequential, but only a key's first ``window`` lines are collected per pass. If they do not fill the
    limit, near duplicates of the selected lines are filtered out of all the key's lines in parallel, and selection
    runs again. Each pass selects at least one more line, and the result equals that of scanning every line in order.
    """
    window = max(window, limit)
    line_struct = F.struct(
        *order_by, *[name for name in lines.columns if name not in (key, *order_by)]
    )
    remaining_df = (
        lines.groupBy(key, "form").agg(F.min(line_struct).alias("line")).drop("form")
    )
    needs_another_pass = (F.col("seen") == window) & (F.size("kept") < limit)
    completed_dfs = []
    while True:
        first_lines = first_per_group(remaining_df, [key], ["line"], window).groupBy(
            key
        )
        collected_df = first_lines.agg(
            F.sort_array(F.collect_list("line")).alias("lines"),
            F.count("*").alias("seen"),
        )
        positions_df = collected_df.withColumn(
            "positions",
            _distinct_positions(F.col("lines.form"), F.lit(0), limit, threshold),
        )
        selected_df = materialize(
            positions_df.select(
                key,
                "seen",
                F.transform("positions", lambda pos: F.col("lines")[pos]).alias("kept"),
            )
        )
        completed_dfs.append(selected_df.where(~needs_another_pass).select(key, "kept"))
        pending_df = selected_df.where(needs_another_pass).select(
            key, F.col("kept.form").alias("forms")
        )
        if pending_df.isEmpty():
            return reduce(DataFrame.union, completed_dfs)

        positions_with_line = _distinct_positions(
            F.array_append("forms", F.col("line.form")),
            F.size("forms"),
            limit,
            threshold,
        )
        should_keep = F.array_contains("forms", F.col("line.form")) | (
            F.size(positions_with_line) > F.size("forms")
        )
        remaining_df = materialize(
            lookup(remaining_df, pending_df, [key])
            .where(should_keep)
            .select(key, "line")
        )
