"""Batch language model inference. A model is a plug-in whose factory returns ``(instructions, prompt) -> reply``."""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loreloom.functions.core import alias_columns
from loreloom.functions.ids import fingerprint
from loreloom.functions.text import is_blank
from loreloom.operators.evaluation import repartition_by_rows
from loreloom.operators.inference import map_with_retries, compute_missing
from loreloom.operators.joins import lookup
from loreloom.plugins import Plugin, get_plugin_name, resolve
from loreloom.session import materialize
from loreloom.sources.workspace import Workspace

_PROMPTS_PER_TASK = 500


def quoting_model() -> Callable[[str, str], str]:
    """Return an extractive model that needs no weights.

    It quotes the sentence with the highest word overlap with the prompt's last question.
    """

    def quote(instructions: str, prompt: str) -> str:
        *context, question = re.split(r"\n\n(?:User Question:|Q:)", prompt)
        question_words = set(re.findall(r"\w+", question.lower()))
        sentences = re.findall(
            r"[^\s.!?][^\n.!?]*[.!?]?", "\n".join(context).partition("\n")[2]
        )
        overlaps = {
            sentence: len(question_words & set(re.findall(r"\w+", sentence.lower())))
            for sentence in sentences
        }
        return max(overlaps, key=overlaps.get, default="No passage.")

    return quote


MODELS = {"quote": quoting_model}


@dataclass(frozen=True)
class LanguageModel:
    """A language model plug-in and its call settings.

    Replies are cached per ``model_id``, which defaults to the plug-in's name and is required for a factory, since a
    factory has no name. Replies are committed in ``commits`` batches, so an interruption loses at most one batch.
    """

    plugin: Plugin | None
    model_id: str | None = None
    attempts: int = 3
    retry_seconds: float = 1.0
    concurrency: int = 4
    commits: int = 1

    def __post_init__(self):
        if self.plugin is not None and not (
            self.model_id or get_plugin_name(self.plugin)
        ):
            raise ValueError("a model that is given as a factory needs a model_id")

    @classmethod
    def of(cls, model: "LanguageModel | str | None") -> "LanguageModel":
        """Return an existing instance unchanged, or create one from a plug-in name with the default settings."""
        return model if isinstance(model, cls) else cls(model)

    def ask(self, df: DataFrame, workspace: Workspace) -> DataFrame:
        """Add the ``reply`` to each row's ``instructions`` and ``prompt``, and an ``error`` for failed or blank replies.

        Identical requests are deduplicated and null prompts are skipped. A rerun resends only those that had an error.
        """
        if self.plugin is None:
            return df.withColumns(
                {
                    "reply": F.lit(None).cast("string"),
                    "error": F.lit("no model is configured"),
                }
            )
        load_model = resolve(self.plugin, MODELS)
        model_id = F.lit(self.model_id or self.plugin)
        keyed_df = materialize(
            df.withColumn("digest", fingerprint(model_id, "instructions", "prompt"))
        )
        requests_df = (
            keyed_df.where(F.col("prompt").isNotNull())
            .select("digest", "instructions", "prompt")
            .distinct()
        )
        options = {
            "attempts": self.attempts,
            "retry_seconds": self.retry_seconds,
            "concurrency": self.concurrency,
        }

        def send_prompts(prompts_df: DataFrame) -> DataFrame:
            partitioned_df = repartition_by_rows(prompts_df, _PROMPTS_PER_TASK)
            results_df = map_with_retries(
                partitioned_df,
                load_model,
                ["instructions", "prompt"],
                "string",
                **options
            )
            error = F.coalesce("error", F.when(is_blank("result"), "empty reply"))
            return results_df.select(
                "digest", *alias_columns(reply=F.col("result"), error=error)
            )

        table = workspace.table(
            "model_replies", "digest string, reply string, error string", ["digest"]
        )
        replies_df = compute_missing(
            table,
            requests_df,
            ["digest"],
            send_prompts,
            self.commits,
            is_done=F.col("error").isNull(),
        )
        return lookup(keyed_df, replies_df, ["digest"], "left").drop("digest")
