"""Validate production requests and compute their frame sampling timestamps."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loreloom.functions.core import alias_columns
from loreloom.jobs import job
from loreloom.operators.evaluation import repeat_rows
from loreloom.operators.joins import lookup
from loreloom.operators.validation import REASONS, filter_valid, validate, is_valid
from loreloom.plans.media.probes import read_media
from loreloom.session import run_concurrently
from loreloom.sources.tables import read_table
from loreloom.sources.workspace import Workspace

# Allowed values for request settings. Null always means the default.
RANGES = {
    "noise_no": (0, 2147483647),
    "sample_every": (0.2, 5.0),
    "scene_sensitivity": (0.05, 0.9),
    "target_seconds": (20, 900),
    "min_line_len": (3, 50),
    "max_lines": (4, 40),
}
TELL_MODES = ("story", "script")
MIN_SCRIPT_LENGTH = 10

DEFAULT_SAMPLE_STEP, MIN_SAMPLE_STEP = 0.8, 0.5


def request_checks(*columns: str) -> dict[str, Column]:
    """Return a violation predicate for each column, sorted by name. Defaults to all columns that have a rule."""
    checks = {
        name: ~F.col(name).between(low, high) for name, (low, high) in RANGES.items()
    }
    checks["script"] = F.col("script").isNull() | (
        F.length("script") < MIN_SCRIPT_LENGTH
    )
    checks["tell_mode"] = ~F.col("tell_mode").isin(*TELL_MODES)
    return {name: checks[name] for name in sorted(columns or checks)}


@job
def content_request_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate production requests, report every rule violation and quarantine invalid rows."""
    workspace = Workspace(spark, output_dir)
    validated = validate(
        read_table(spark, data_dir, "content_requests"), request_checks()
    )
    run_concurrently(
        spark,
        lambda: workspace.quarantine("content_requests", validated, "job_id"),
        lambda: workspace.publish("accepted_content_requests", filter_valid(validated)),
    )
    return validated.select(
        "job_id", *alias_columns(valid=is_valid(), violations=F.col(REASONS))
    )


@job
def frame_sample_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the timestamps at which to sample each requested video for screen text."""
    requests = filter_valid(
        validate(
            read_table(spark, data_dir, "content_requests"),
            request_checks("sample_every"),
        )
    )
    step = F.greatest(
        F.coalesce("sample_every", F.lit(DEFAULT_SAMPLE_STEP)), F.lit(MIN_SAMPLE_STEP)
    )
    request_steps = requests.select(
        "job_id", *alias_columns(media_id=F.col("video_id"), step=step)
    )
    joined = lookup(
        request_steps,
        read_media(spark, data_dir).select("media_id", "duration"),
        ["media_id"],
    )
    samples = repeat_rows(
        joined, F.ceil(F.col("duration") / F.col("step")) + 1, "sample_no"
    )
    times = samples.withColumn("t", F.col("sample_no") * F.col("step")).where(
        F.col("t") < F.col("duration")
    )
    return times.select("job_id", "sample_no", "media_id", "t")
