"""Backfill speech and screen text by running user-supplied recognisers on unprocessed media files.

A recogniser is a plug-in whose factory returns a function ``(path, duration) -> list of dicts``:

* for speech, with the keys ``start_s``, ``end_s``, ``text`` and, if known, ``no_speech_prob``, in spoken order;
* for screen text, with the keys ``frame_path``, ``line_no``, ``t0``, ``t1``, ``bbox`` and ``text``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loreloom.functions.core import alias_columns
from loreloom.jobs import job
from loreloom.operators.evaluation import repartition_by_rows
from loreloom.operators.inference import map_with_retries, compute_missing
from loreloom.plans.media.probes import read_media, read_videos
from loreloom.plans.media.speech import SPEECH_TRACK, read_asr_segments
from loreloom.plugins import Plugin, resolve
from loreloom.session import run_concurrently
from loreloom.sources.datasets import KeyedTable
from loreloom.sources.tables import read_table
from loreloom.sources.workspace import Workspace

RESULT_TYPES = {
    "speech": "array<struct<start_s: double, end_s: double, text: string, no_speech_prob: double>>",
    "screen": "array<struct<frame_path: string, line_no: int, t0: double, t1: double, bbox: array<int>, text: string>>",
}

FILES_PER_TASK = 100


def _results_table(workspace: Workspace, task: str) -> KeyedTable:
    schema = f"media_id bigint, result {RESULT_TYPES[task]}, error string"
    return workspace.table(f"recognised_{task}", schema, ["media_id"])


def backfill(
    media: DataFrame,
    existing: DataFrame,
    task: str,
    recogniser: Plugin | None,
    workspace: Workspace,
    commits: int,
) -> DataFrame:
    """Run the recogniser on ``media`` files with no rows in ``existing`` and return each file's ``status``.

    Each file's result is stored as a single row, so it is written atomically. An empty result counts as done;
    failed files are retried on the next run. Without a recogniser, unprocessed files are reported as 'pending'.
    """
    existing_ids = existing.select("media_id").distinct()
    candidates = media.select("media_id", "path", "duration").join(
        existing_ids, "media_id", "left_anti"
    )
    table = _results_table(workspace, task)
    if recogniser is None:
        results = candidates.join(table.read(), "media_id", "left")
    else:
        factory = resolve(recogniser)

        def recognise(files: DataFrame) -> DataFrame:
            outputs = map_with_retries(
                repartition_by_rows(files, FILES_PER_TASK),
                factory,
                ["path", "duration"],
                RESULT_TYPES[task],
            )
            result = F.when(F.col("error").isNull(), F.coalesce("result", F.array()))
            return outputs.select("media_id", result.alias("result"), "error")

        results = compute_missing(
            table,
            candidates,
            ["media_id"],
            recognise,
            commits,
            is_done=F.col("error").isNull(),
        )
    status = (
        F.when(F.col("result").isNotNull(), "done")
        .when(F.col("error").isNotNull(), "failed")
        .otherwise("pending")
    )
    return results.select(
        "media_id",
        *alias_columns(task=F.lit(task), status=status, rows=F.array_size("result")),
        "error",
    )


@job
def media_recognition_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    speech: Plugin | None = None,
    screen: Plugin | None = None,
    commits: int = 8,
) -> DataFrame:
    """Run speech and screen-text recognisers on files that lack segments or lines, resuming an interrupted run.

    Returns each file's status. Use ``backfilled_segments`` and ``backfilled_lines`` to read the recognised rows.
    """
    workspace = Workspace(spark, output_dir)
    media = read_media(spark, data_dir)
    videos = read_videos(spark, data_dir)
    speech_status, screen_status = run_concurrently(
        spark,
        lambda: backfill(
            media,
            read_asr_segments(spark, data_dir),
            "speech",
            speech,
            workspace,
            commits,
        ),
        lambda: backfill(
            videos,
            read_table(spark, data_dir, "screen_lines"),
            "screen",
            screen,
            workspace,
            commits,
        ),
    )
    return speech_status.union(screen_status)


def backfilled_segments(workspace: Workspace) -> DataFrame:
    """Return the speech recognised so far as rows for the ``speech_segments`` table."""
    segments = (
        _results_table(workspace, "speech")
        .read()
        .select("media_id", F.posexplode("result").alias("seg_no", "segment"))
    )
    return segments.select(
        "media_id", F.lit(SPEECH_TRACK).alias("track"), "seg_no", "segment.*"
    )


def backfilled_lines(workspace: Workspace) -> DataFrame:
    """Return the screen text recognised so far as rows for the ``screen_lines`` table."""
    return (
        _results_table(workspace, "screen")
        .read()
        .select("media_id", F.inline("result"))
    )
