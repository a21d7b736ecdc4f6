"""Pack documents into training sequences using bulk-synchronous best-fit bin packing.

Each step range-partitions and sorts the pending pieces and the gaps (free space in open sequences) by descending size.
A scan in that order pushes gaps onto a stack, and each piece pops the top one, which is its tightest fit. Pieces that
compete for a gap are assigned by rank. A row's stack level is derived from its rank and the row counts preceding its
run of equal-sized rows, so all partitions are scanned in parallel and pieces are matched to gaps in a shuffle by level.
Gaps then shrink by the space used, new sequences are opened for the longest unmatched pieces, and the remaining pieces
carry over to the next step.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from loreloom.functions.core import collect_in_order, alias_columns, coalesce_array
from loreloom.llm.arrays import Ragged, concat_ranges
from loreloom.llm.byte_pairs import SLICE_BYTES, BytePairEncoder
from loreloom.llm.texts import to_binary_array, map_slices
from loreloom.session import materialize

# Row types in the packing state. Rows of equal size are scanned in this order.
_GAP, _WAITING, _PLACED = range(3)
_RUN_KEY = ["range", "size", "kind"]


def tokenize_and_split(
    docs: DataFrame, encoder: BytePairEncoder, capacity: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and split the result into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (little-endian uint32). A null or
    empty text yields one piece containing only ``eos_id``. Rows are not deduplicated, and other columns are ignored.
    """

    def tokenize_batch(batch: pa.RecordBatch, texts: pa.Array) -> dict:
        token_ids = encoder.encode(texts)
        doc_lengths = token_ids.lengths + 1
        piece_counts = -(-doc_lengths // capacity)
        row_indices = np.repeat(np.arange(len(token_ids)), piece_counts)
        piece_indices = concat_ranges(0, piece_counts)
        piece_lengths = np.minimum(
            doc_lengths[row_indices] - piece_indices * capacity, capacity
        )
        data = (
            np.insert(token_ids.values, token_ids.offsets[1:], eos_id)
            .astype("<u4")
            .view(np.uint8)
        )
        return {
            "doc_id": batch["doc_id"].take(row_indices),
            "piece": piece_indices,
            "start": piece_indices * capacity,
            "length": piece_lengths,
            "ids": to_binary_array(Ragged.of_lengths(data, 4 * piece_lengths)),
        }

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_slices(
        docs.select("doc_id", "text"), tokenize_batch, schema, SLICE_BYTES
    )


class _StepPlan(NamedTuple):
    """Plan shared by all partitions for one step: each run's carry-in state and the number of sequences to open."""

    carries: list[dict]
    longest: int
    shortest: int
    opened: int


def _plan_step(runs: list[Row], capacity: int) -> _StepPlan:
    """Plan a step by scanning the runs on the driver. There are at most two runs per size, plus one per partition."""
    sizes = np.arange(capacity + 1)
    gap_counts, pending_counts, unmatched_counts = np.zeros((3, capacity + 1), np.int64)
    lengths = [run.size for run in runs if run.kind == _WAITING]
    max_length = max(lengths)
    carries, depth, total_unmatched = [], 0, 0
    for run in sorted(runs, key=lambda run: run.first):
        carries.append(run.asDict() | {"depth": depth, "passed_over": total_unmatched})
        if run.kind == _GAP:
            gap_counts[run.size] += run.rows
            depth += run.rows * max(1, run.size // max_length)
        else:
            n_unmatched = max(0, run.rows - depth)
            pending_counts[run.size] += run.rows
            unmatched_counts[run.size] += n_unmatched
            depth = depth - run.rows + n_unmatched
            total_unmatched = total_unmatched + n_unmatched
    for carry in reversed(carries):
        carry["lowest_later"], depth = depth, min(depth, carry["depth"])

    # Open only as many sequences as are strictly required, and only for long pieces, so that short ones fill the gaps.
    per_sequence = capacity // max_length
    count_bound = -(
        -unmatched_counts[capacity // (per_sequence + 1) + 1 :].sum() // per_sequence
    )
    space_deficit = np.cumsum(((pending_counts - gap_counts) * sizes)[::-1]).max()
    volume_bound = -(
        -min(space_deficit, (unmatched_counts * sizes)[max_length // 2 + 1 :].sum())
        // capacity
    )
    return _StepPlan(
        carries, max_length, min(lengths), int(max(count_bound, volume_bound))
    )


def _match_pieces_to_gaps(
    state: DataFrame, plan: _StepPlan, capacity: int, next_sequence_id: int
) -> DataFrame:
    """Return one row per usable gap and pending piece, with its assigned ``sequence`` and free space (``room``)."""
    size = F.col("size")
    level = F.col("level")
    is_gap = F.col("kind") == _GAP
    carries = F.broadcast(
        state.sparkSession.createDataFrame(pa.Table.from_pylist(plan.carries))
    )
    # A gap gets one stack slot per maximum-length piece it can hold, and at least one.
    n_slots = F.when(
        is_gap, F.greatest(F.lit(1), F.floor(size / plan.longest))
    ).otherwise(1)
    rank = F.col("position") - F.col("first")
    depth = F.col("depth")
    # Skip slots that are never popped, except the first, which carries the gap into the next step.
    base_level = depth + rank * n_slots
    first_used_slot = F.greatest(F.col("lowest_later") - base_level + 1, F.lit(2))
    extra_slots = coalesce_array(
        F.when(first_used_slot <= n_slots, F.sequence(first_used_slot, n_slots))
    )
    # When the stack is empty, unmatched pieces get levels counting down from 0.
    piece_level = (
        depth - rank - F.when(rank >= depth, F.col("passed_over")).otherwise(0)
    )
    with_levels = (
        state.where(size >= plan.shortest)
        .join(carries, _RUN_KEY)
        .withColumn("slot", F.explode(F.array_prepend(extra_slots, 1)))
        .withColumn(
            "level", F.when(is_gap, base_level + F.col("slot")).otherwise(piece_level)
        )
    )
    gap = F.struct("sequence", size.alias("room"))
    per_sequence = capacity // plan.longest
    new_sequence_id = next_sequence_id + F.floor(-level / per_sequence)
    new_gap = F.struct(
        *alias_columns(sequence=new_sequence_id, room=F.lit(capacity).cast("long"))
    )
    # Each level has at most one gap and one piece of each size.
    top_of_stack = F.lag(gap).over(Window.partitionBy("level").orderBy("position"))
    assignment = (
        F.when(is_gap, gap)
        .when(level > 0, top_of_stack)
        .when(-level < plan.opened * per_sequence, new_gap)
    )
    return (
        with_levels.withColumn("home", assignment)
        .where(F.col("slot") == 1)
        .select("kind", "size", "row", "home.*")
    )


def _state_row(kind: int, **fields: Column) -> Column:
    values = {
        name: fields.get(name, F.lit(0)).cast("long")
        for name in ("size", "sequence", "row", "offset")
    }
    return F.struct(*alias_columns(kind=F.lit(kind), **values))


def _update_state(matched: DataFrame, capacity: int) -> DataFrame:
    """Return the next state: newly placed pieces, pieces still pending, and the remaining gaps."""
    size = F.col("size")
    row_id = F.col("row")
    sequence = F.col("sequence")
    is_piece = F.col("kind") == _WAITING
    window = Window.partitionBy("sequence", "waiting_row").orderBy("kind", "row")
    used_space = F.sum(F.when(is_piece, size).otherwise(0)).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    allocated = matched.withColumn(
        "waiting_row", F.when(sequence.isNull(), row_id)
    ).withColumns(
        {
            "left": F.col("room") - used_space,
            "is_last": F.lead("kind").over(window).isNull(),
        }
    )
    free_space = F.col("left")
    placed = _state_row(
        _PLACED, sequence=sequence, row=row_id, offset=capacity - free_space - size
    )
    piece = F.when(sequence.isNull(), _state_row(_WAITING, size=size, row=row_id)).when(
        is_piece, placed
    )
    gap = F.when(
        F.col("is_last") & (free_space > 0),
        _state_row(_GAP, size=free_space, sequence=sequence),
    )
    return allocated.select(F.inline(F.array(piece, gap))).where(
        F.col("kind").isNotNull()
    )


def pack_sequences(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Bin-pack ``pieces`` into sequences of at most ``capacity`` tokens, adding ``sequence_id`` and ``offset``.

    Sequences are numbered from 0 and filled contiguously from offset 0. Ties are broken by input order, and duplicate
    rows are placed separately. Both columns are null if ``length`` is null or outside 1 to ``capacity``. Existing
    columns with these names are replaced. All other columns pass through and are excluded from the packing steps.
    """
    size, row_id = F.col("size"), F.col("row")
    columns = alias_columns(
        piece=F.struct("*"), size=F.col("length"), row=F.monotonically_increasing_id()
    )
    indexed_pieces = materialize(pieces.drop("sequence_id", "offset").select(*columns))
    pending = F.inline(F.array(_state_row(_WAITING, size=size, row=row_id)))
    state = indexed_pieces.where(size.between(1, capacity)).select(pending)
    position_cols = alias_columns(
        range=F.spark_partition_id(), position=F.monotonically_increasing_id()
    )
    placed, n_sequences = state.limit(0), 0
    while True:
        sorted_state = state.orderBy(size.desc(), "kind", "sequence", "row")
        state = materialize(sorted_state.select("*", *position_cols))
        placed = placed.union(
            state.where(F.col("kind") == _PLACED).select(placed.columns)
        )
        active_rows = state.where(F.col("kind") != _PLACED)
        runs = (
            active_rows.groupBy(_RUN_KEY)
            .agg(*alias_columns(first=F.min("position"), rows=F.count("*")))
            .collect()
        )
        if all(run.kind == _GAP for run in runs):
            break
        plan = _plan_step(runs, capacity)
        state = _update_state(
            _match_pieces_to_gaps(state, plan, capacity, n_sequences), capacity
        )
        n_sequences += plan.opened
    assignments = placed.select("row", F.col("sequence").alias("sequence_id"), "offset")
    return indexed_pieces.join(assignments, "row", "left").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, plus its pieces' ``doc_ids`` and ``offsets`` for attention masking."""
    pieces = collect_in_order(F.struct("offset", "doc_id", "ids"), "offset")
    sequences = packed.groupBy("sequence_id").agg(pieces.alias("pieces"))
    token_ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    output_cols = alias_columns(
        ids=token_ids, doc_ids=F.col("pieces.doc_id"), offsets=F.col("pieces.offset")
    )
    return sequences.select("sequence_id", *output_cols)
