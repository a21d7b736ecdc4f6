"""Merge speech segments into transcripts, removing the words that overlap with the preceding text.

The overlap of a segment is the largest n, up to ``MAX_OVERLAP``, for which its first n words equal the last n
accumulated words. This looks sequential, but the accumulated text always ends with the whole segment, regardless of
the overlap. A recording can therefore be split into blocks that are folded in parallel, each using only its own words:

* If those words determine a segment's overlap, the rest of the segment extends the block's current *run*.
* If the overlap could extend back beyond them, the segment starts a new run and its overlap is left unresolved.

Each new run lengthens the known suffix, so a block has at most ``MAX_OVERLAP`` runs. The final merge resolves one
overlap per run. It never processes individual segments and needs little more memory than the resulting transcript.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loreloom.functions.core import ColumnOrName, collect_in_order, let, alias_columns
from loreloom.functions.text import non_empty, sentence_per_line, words

MAX_OVERLAP = 12
BLOCK_SEGMENTS = 256

# Run fields: the first segment's words, the deduplicated text after them, the trailing words, and the counts of
# segments used and words removed. The counts exclude the first segment, whose overlap is still unresolved.
_RUN = "struct<opening: array<string>, rest: string, ending: array<string>, used: bigint, removed: bigint>"
RUNS = f"array<{_RUN}>"


def _struct(**fields: Column) -> Column:
    return F.struct(*alias_columns(**fields))


def _last(items: Column, count: Column | int) -> Column:
    return F.slice(items, F.greatest(F.size(items) - count + 1, F.lit(1)), count)


def _drop_first(items: Column, count: Column) -> Column:
    return F.slice(items, count + 1, F.size(items))


def _longest_overlap(
    suffix: Column, segment: Column, ending_is_partial: bool
) -> Column:
    """Return the longest overlap consistent with ``suffix``, in words. It may be longer than a partial suffix."""

    def overlap_matches(n: Column) -> Column:
        return _last(F.slice(segment, 1, n), F.size(suffix)) == _last(suffix, n)

    def last_word_matches(n: Column) -> Column:
        return F.coalesce(
            segment[n - 1] == F.try_element_at(suffix, F.lit(-1)), F.lit(True)
        )

    max_length = F.least(
        F.size(segment), F.lit(MAX_OVERLAP) if ending_is_partial else F.size(suffix)
    )
    lengths = F.sequence(F.lit(0), max_length)
    return F.array_max(
        F.filter(
            lengths, lambda n: (n == 0) | (last_word_matches(n) & overlap_matches(n))
        )
    )


def _extend_run(run: Column, segment: Column, overlap: Column) -> Column:
    return let(
        _drop_first(segment, overlap),
        lambda new_words: _struct(
            opening=run["opening"],
            rest=F.concat_ws(" ", non_empty(run["rest"]), new_words),
            ending=_last(F.concat(run["ending"], new_words), MAX_OVERLAP),
            used=run["used"] + (F.size(new_words) > 0).cast("int"),
            removed=run["removed"] + overlap,
        ),
    )


def _start_run(segment: Column) -> Column:
    zero = F.lit(0).cast("bigint")
    return _struct(
        opening=segment,
        rest=F.lit(""),
        ending=_last(segment, MAX_OVERLAP),
        used=zero,
        removed=zero,
    )


def _add_segment(runs: Column, segment: Column) -> Column:
    run = F.element_at(runs, -1)

    def extend_or_start_run(overlap: Column) -> Column:
        extended = F.array_append(
            F.slice(runs, 1, F.size(runs) - 1), _extend_run(run, segment, overlap)
        )
        return F.when(
            overlap > F.size(run["ending"]), F.array_append(runs, _start_run(segment))
        ).otherwise(extended)

    updated_runs = let(
        _longest_overlap(run["ending"], segment, ending_is_partial=True),
        extend_or_start_run,
    )
    return F.when(F.size(runs) == 0, F.array(_start_run(segment))).otherwise(
        updated_runs
    )


def block_index(position_col: str, block_segments: int = BLOCK_SEGMENTS) -> Column:
    """Return the block index for a segment position. Positions are distinct, which bounds the block size."""
    return F.floor(F.col(position_col) / block_segments).alias("block")


def fold_block(texts: ColumnOrName) -> Column:
    """Fold a block's ordered segment texts into runs, skipping null and blank texts."""
    segments = F.filter(
        F.transform(texts, lambda text: words(text)),
        lambda segment: F.size(segment) > 0,
    )
    return F.aggregate(segments, F.array().cast(RUNS), _add_segment)


def _resolve_run_overlaps(runs: Column) -> Column:
    """Compute the overlap between each run's first segment and the preceding text."""

    def resolve_run(state: Column, run: Column) -> Column:
        def update_state(overlap: Column) -> Column:
            # A suffix shorter than MAX_OVERLAP contains all of the run's words, including the overlapping ones.
            combined = _last(
                F.concat(state["ending"], _drop_first(run["ending"], overlap)),
                MAX_OVERLAP,
            )
            suffix = F.when(
                F.size(run["ending"]) == MAX_OVERLAP, run["ending"]
            ).otherwise(combined)
            return _struct(
                ending=suffix, overlaps=F.array_append(state["overlaps"], overlap)
            )

        return let(
            _longest_overlap(state["ending"], run["opening"], ending_is_partial=False),
            update_state,
        )

    initial_state = _struct(
        ending=F.array().cast("array<string>"), overlaps=F.array().cast("array<int>")
    )
    return F.aggregate(runs, initial_state, resolve_run)["overlaps"]


def merge_runs(runs: ColumnOrName) -> Column:
    """Merge a recording's ordered runs into a struct of ``segments_used``, ``words_removed`` and ``transcript``."""

    def finalize_run(run: Column, overlap: Column) -> Column:
        return _struct(
            text=non_empty(
                F.concat_ws(
                    " ", _drop_first(run["opening"], overlap), non_empty(run["rest"])
                )
            ),
            used=run["used"] + (F.size(run["opening"]) > overlap).cast("int"),
            removed=run["removed"] + overlap,
        )

    def sum_counts(counts: Column) -> Column:
        return F.aggregate(
            counts, F.lit(0).cast("bigint"), lambda acc, count: acc + count
        )

    return let(
        let(
            runs,
            lambda run_array: F.zip_with(
                run_array, _resolve_run_overlaps(run_array), finalize_run
            ),
        ),
        lambda finalized_runs: _struct(
            segments_used=sum_counts(finalized_runs["used"]),
            words_removed=sum_counts(finalized_runs["removed"]),
            transcript=sentence_per_line(F.array_join(finalized_runs["text"], " ")),
        ),
    )


def merge_blocks(blocks: DataFrame, key: str, *agg_exprs: Column) -> DataFrame:
    """Merge rows with ``block`` and ``runs`` into one transcript per ``key``, also computing ``agg_exprs``."""
    recordings = blocks.groupBy(key).agg(
        F.flatten(collect_in_order("runs", "block")).alias("runs"), *agg_exprs
    )
    return recordings.select("*", F.inline(F.array(merge_runs("runs")))).drop("runs")


def merge_segments(
    segments: DataFrame,
    key: str,
    position_col: str,
    *flag_cols: str,
    block_segments: int = BLOCK_SEGMENTS,
) -> DataFrame:
    """Deduplicate segments and merge their ``text`` into one transcript per ``key``, ordered by ``position_col``.

    Each boolean column in ``flag_cols`` is aggregated to the number of segments for which it is true.
    """
    sorted_segments = F.sort_array(
        F.collect_set(F.struct(position_col, "text", *flag_cols))
    ).alias("members")
    flag_counts = [
        F.size(F.filter(F.col("members")[flag], lambda is_set: is_set)).alias(flag)
        for flag in flag_cols
    ]
    blocks = segments.groupBy(key, block_index(position_col, block_segments)).agg(
        sorted_segments
    )
    block_runs = blocks.select(
        key, "block", fold_block("members.text").alias("runs"), *flag_counts
    )
    return merge_blocks(
        block_runs, key, *[F.sum(flag).alias(flag) for flag in flag_cols]
    )
