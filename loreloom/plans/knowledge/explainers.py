"""Build LLM prompts for narrated explanations of source files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loreloom.functions.core import alias_columns
from loreloom.functions.paths import base_name, safe_name
from loreloom.functions.text import decode_replacing
from loreloom.jobs import job
from loreloom.operators.ordering import latest_per_key
from loreloom.operators.validation import validate, require_range
from loreloom.plans.knowledge.files import FILE_KEY, VERSION_ORDER, read_latest_files
from loreloom.sources.folders import scan_folder
from loreloom.sources.tables import read_table
from loreloom.sources.workspace import Workspace

MAX_SOURCE_BYTES = 2 * 1024 * 1024
MODES = ("story", "script")

# Section headings of an explanation, mapped to their purpose.
HEADINGS = {
    "Hook": "a line or two that makes the listener curious",
    "Cast": "the main functions, classes or ideas, introduced as characters",
    "Plot": "the problem that the file solves",
    "Scenes": "what happens, in order",
    "Twist": "where it can go wrong",
    "Moral": "what to remember",
    "Quiz": "three multiple-choice questions, with the answers",
}


@dataclass(frozen=True)
class Style:
    """Narration style settings. ``humor`` ranges from 0 to 3."""

    audience: str = "Beginner"
    tone: str = "calm"
    humor: int = 1
    seconds: int = 90
    words: int = 180
    analogies_from: str | None = None
    language: str = "English"

    def instructions(self, mode: str) -> str:
        """Build the prompt instructions that precede the file's text."""
        if mode not in MODES:
            raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
        require_range("humor", self.humor, 0, 3)
        analogies = (
            f" Draw your analogies from {self.analogies_from}."
            if self.analogies_from
            else ""
        )
        outline = "\n".join(
            f"{heading}: {purpose}" for heading, purpose in HEADINGS.items()
        )
        return (
            f"Explain the file below as a {mode} to be read aloud, in {self.language}. Say nothing that the file does "
            f"not bear out.\nAudience: {self.audience}. Tone: {self.tone}. Humor: {self.humor} out of 3.{analogies}\n"
            f"Length: {self.seconds} seconds, about {self.words} words.\n\nUse these headings:\n{outline}\n\nFile:\n"
        )


def explainer_prompts(
    files: DataFrame, mode: str = "story", style: Style = Style()
) -> DataFrame:
    """Return one row per file with its ``status`` and, if that is 'ok', its text, title, output name and prompt."""
    size_bytes = F.octet_length("content")
    within_limit = size_bytes <= MAX_SOURCE_BYTES
    decoded = files.select(
        *FILE_KEY,
        *alias_columns(
            status=F.when(within_limit, "ok")
            .when(size_bytes.isNull(), "unreadable")
            .otherwise("too_large"),
            text=F.when(within_limit, decode_replacing("content")),
            title=F.when(
                within_limit, F.concat(F.lit("Explainer for "), base_name("path"))
            ),
        ),
    )
    prompt = F.concat(F.lit(style.instructions(mode)), "text")
    return decoded.withColumns({"safe_name": safe_name("title"), "prompt": prompt})


def _publish_prompts(
    files: DataFrame, workspace: Workspace, mode: str, style: dict | None
) -> DataFrame:
    prompts = workspace.publish(
        "explainer_prompts", explainer_prompts(files, mode, Style(**(style or {})))
    )
    failure_conditions = {
        status: F.col("status") == status for status in ("unreadable", "too_large")
    }
    workspace.quarantine(
        "explainer_sources", validate(prompts, failure_conditions), *FILE_KEY
    )
    return prompts


@job
def explain_source_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    mode: str = "story",
    style: dict | None = None,
) -> DataFrame:
    """Build the prompt and output name of a narrated explanation for every file of up to 2 MiB."""
    return _publish_prompts(
        read_latest_files(spark, data_dir), Workspace(spark, output_dir), mode, style
    )


@job
def explain_source(
    spark: SparkSession,
    output_dir: str,
    *,
    path: str | None = None,
    url: str | None = None,
    pages_dir: str | None = None,
    mode: str = "story",
    style: dict | None = None,
) -> DataFrame:
    """Build explainer prompts for exactly one source: a file or folder ``path``, or a ``url`` saved in ``pages_dir``."""
    if (path is None) == (url is None):
        raise ValueError("give exactly one of path and url")
    if path is not None:
        files = scan_folder(spark, path)
    elif pages_dir is None:
        raise ValueError(
            "a url is looked up among saved pages, so pages_dir is needed too"
        )
    else:
        files = latest_per_key(
            read_table(spark, pages_dir, "kb_files").where(F.col("url") == url),
            ["url"],
            VERSION_ORDER,
        )
    return _publish_prompts(files, Workspace(spark, output_dir), mode, style)
