"""Build transcripts incrementally from a stream of speech segments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loreloom.functions.core import alias_columns
from loreloom.jobs import job
from loreloom.operators.transcripts import RUNS, block_index, fold_block, merge_blocks
from loreloom.plans.media.speech import SPEECH_TRACK, spoken_text
from loreloom.session import materialize
from loreloom.sources.tables import stream_table
from loreloom.sources.workspace import Workspace
from loreloom.streaming.runner import run_stream

_BLOCK_SCHEMA = (
    f"media_id bigint, block bigint, segments int, last_seg_no int, runs {RUNS}"
)
_TRANSCRIPT_SCHEMA = (
    "media_id bigint, segments bigint, last_seg_no int, transcript string"
)


@job
def stream_transcript_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update each recording's transcript as segments arrive, including late and out-of-order segments.

    State is keyed by block of segments, which bounds its size per key. Each micro-batch recomputes only the affected
    blocks, then rebuilds the transcripts of those recordings from the stored blocks.
    """
    workspace = Workspace(spark, output_dir)
    blocks = workspace.table(
        "transcript_blocks", _BLOCK_SCHEMA, ["media_id", "block"], bucketed=True
    )
    transcripts = workspace.table("live_transcripts", _TRANSCRIPT_SCHEMA, ["media_id"])

    def upsert_batch(batch: DataFrame, label: str) -> None:
        changed_media_ids = (
            blocks.upsert(materialize(batch), label).select("media_id").distinct()
        )
        totals = alias_columns(
            segments=F.sum("segments"), last_seg_no=F.max("last_seg_no")
        )
        merged_df = merge_blocks(
            blocks.read(matching=changed_media_ids), "media_id", *totals
        )
        transcripts.upsert(merged_df.select(transcripts.schema.names), label)

    summary_columns = alias_columns(
        segments=F.size("members"),
        last_seg_no=F.array_max("members.seg_no"),
        runs=fold_block("members.text"),
    )
    changed_blocks = (
        stream_table(spark, data_dir, "speech_segments", files_per_batch)
        .where(F.col("track") == SPEECH_TRACK)
        .groupBy("media_id", block_index("seg_no"))
        .agg(
            F.sort_array(
                F.collect_set(F.struct("seg_no", spoken_text().alias("text")))
            ).alias("members")
        )
        .select("media_id", "block", *summary_columns)
    )
    run_stream(changed_blocks, workspace, "speech_segments", upsert_batch, every)
    return transcripts.read()
