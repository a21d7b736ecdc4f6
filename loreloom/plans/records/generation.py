"""Run batch LLM inference on prepared prompts and parse summaries from the responses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loreloom.functions.core import let, alias_columns, coalesce_array
from loreloom.functions.json_values import array_at, parse_object, string_at
from loreloom.functions.text import first_non_empty, coalesce_text, render
from loreloom.jobs import job
from loreloom.operators.evaluation import with_computed
from loreloom.operators.language_models import LanguageModel
from loreloom.operators.validation import filter_valid
from loreloom.plans.records.blog import enrich_drafts
from loreloom.plans.records.writeups import (
    validate_writeups,
    render_knowledge_page,
    rule_based_summary,
    summary_with_fallback,
)
from loreloom.plans.retrieval.answers import NO_ANSWER, build_cited_prompts
from loreloom.plans.retrieval.requests import validate_searchable, read_requests
from loreloom.plugins import Plugin
from loreloom.sources.collections import open_points
from loreloom.sources.tables import read_table
from loreloom.sources.workspace import Workspace

INSTRUCTIONS = {
    "answer": (
        "Answer briefly, from the numbered passages alone, and cite each by its number in brackets. "
        f"If they do not hold the answer, reply: {NO_ANSWER}"
    ),
    "summary": "Give a one-line summary, then five bullet lines, then a short voice-over.",
    "article": "You write short, accurate blog articles.",
}
SUMMARY_PROMPT = "{title}\nGoal: {goal}\nSteps: {steps_taken}\nIssues: {issues}\nFixes: {fixes}\nOutcome: {outcome}"
ARTICLE_PROMPT = "{prompt}\n\nFacts:\n{facts}"

# Prompts and instructions for the JSON and text models that summarize write-ups.
BRIEF_TEMPLATE = "{title}\n{goal}\nSteps: {steps_taken}\nIssues: {issues}\nFixes: {fixes}\nOutcome: {outcome}"
JSON_INSTRUCTIONS = "Summarise as one JSON object: tldr (one line), bullets (five strings) and a short voiceover."
TEXT_PROMPT = "Summarize concisely:\n{brief}\nReturn TLDR (1 line) + 5 bullets + 1 short voiceover."


def _build_tasks(
    df: DataFrame, task: str, id_column: str, prompt: Column, fallback: Column
) -> DataFrame:
    return df.select(
        *alias_columns(
            task=F.lit(task),
            item_id=F.col(id_column),
            instructions=F.lit(INSTRUCTIONS[task]),
            prompt=prompt,
            fallback=fallback,
        )
    )


def prepare_prompts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build a prompt and fallback text for each question, write-up and blog topic.

    Answers fall back to the top passage, summaries to the rule-based summary, and articles to the draft or search facts.
    """
    requests = filter_valid(validate_searchable(read_requests(spark, data_dir)))
    cited_prompts = build_cited_prompts(
        requests, open_points(spark, data_dir, store_dir)
    )
    top_passage = F.substring_index(
        F.substring_index("prompt", "\n\nContext:\n", -1), "\n", 1
    )

    writeups = filter_valid(
        validate_writeups(read_table(spark, data_dir, "poc_records"))
    ).withColumn("rule", rule_based_summary())
    joined_fields = {
        name: F.array_join(name, "; ") for name in ("steps_taken", "issues", "fixes")
    }
    fallback_summary = F.concat_ws("\n", "rule.tldr", "rule.bullets", "rule.voiceover")

    drafts = enrich_drafts(read_table(spark, data_dir, "content_requests"))
    return (
        _build_tasks(
            cited_prompts,
            "answer",
            "request_id",
            F.col("prompt"),
            F.coalesce("fixed_answer", top_passage),
        )
        .union(
            _build_tasks(
                writeups,
                "summary",
                "record_id",
                render(SUMMARY_PROMPT, **joined_fields),
                fallback_summary,
            )
        )
        .union(
            _build_tasks(
                drafts,
                "article",
                "job_id",
                render(ARTICLE_PROMPT),
                first_non_empty("blog", "facts"),
            )
        )
    )


def generate(tasks: DataFrame, workspace: Workspace, model: LanguageModel) -> DataFrame:
    """Run the model on each task and return its ``text``, ``origin`` ('model' or 'fallback') and any ``error``."""
    response = F.when(F.col("error").isNull(), F.col("reply"))
    result_columns = alias_columns(
        origin=F.when(response.isNotNull(), "model").otherwise("fallback"),
        text=F.coalesce(response, "fallback"),
    )
    return model.ask(tasks, workspace).select(
        "task", "item_id", *result_columns, "error"
    )


@job
def llm_batch_generation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: Plugin | None = None,
    model_id: str | None = None,
    store_dir: str | None = None,
    attempts: int = 3,
    retry_seconds: float = 1.0,
    concurrency: int = 4,
    commits: int = 4,
) -> DataFrame:
    """Generate and publish answers, summaries and articles with an LLM, using fallback text on failure."""
    workspace = Workspace(spark, output_dir)
    llm = LanguageModel(model, model_id, attempts, retry_seconds, concurrency, commits)
    generated_texts = generate(
        prepare_prompts(spark, data_dir, store_dir), workspace, llm
    )
    return workspace.publish("generated_texts", generated_texts)


def _json_summary(json_column: str) -> Column:
    raw_bullets = F.transform(
        array_at(json_column, "$.bullets"), lambda bullet: string_at(bullet, "$")
    )
    bullets = let(
        raw_bullets,
        lambda texts: F.when(F.forall(texts, lambda text: text.isNotNull()), texts),
    )
    tldr, voiceover = (
        coalesce_text(string_at(json_column, f"$.{name}"))
        for name in ("tldr", "voiceover")
    )
    return F.struct(
        *alias_columns(
            method=F.lit("json"),
            tldr=tldr,
            bullets=coalesce_array(bullets),
            voiceover=voiceover,
        )
    )


def generate_summaries(
    records: DataFrame,
    workspace: Workspace,
    json_model: LanguageModel,
    text_model: LanguageModel,
) -> DataFrame:
    """Return each record's summary and ``markdown`` page, along with the raw model ``reply``.

    The text model is called only if the JSON model returns no JSON object. If the text model also
    returns no response, the rule-based summary is used.
    """
    brief = render(
        BRIEF_TEMPLATE,
        **{
            name: F.array_join(name, "; ", "")
            for name in ("steps_taken", "issues", "fixes")
        },
    )
    text_prompt = render(TEXT_PROMPT, brief=brief)
    has_json = F.col("json_reply").isNotNull()
    json_results = json_model.ask(
        records.withColumns(
            {"instructions": F.lit(JSON_INSTRUCTIONS), "prompt": brief}
        ),
        workspace,
    )
    json_response = F.when(parse_object("reply").isNotNull(), F.col("reply"))
    json_results = with_computed(json_results, json_reply=json_response).drop(
        "reply", "error"
    )
    fallback_inputs = {
        "instructions": F.lit(INSTRUCTIONS["summary"]),
        "prompt": F.when(~has_json, text_prompt),
    }
    results = text_model.ask(json_results.withColumns(fallback_inputs), workspace)
    results = with_computed(results, document=parse_object("json_reply"))
    summary = F.when(has_json, _json_summary("document")).otherwise(
        summary_with_fallback(F.col("reply"))
    )
    return with_computed(results, summary=summary).select(
        "record_id",
        "poc_key",
        *alias_columns(prompt=text_prompt, reply=F.coalesce("json_reply", "reply")),
        "summary.*",
        render_knowledge_page(F.col("summary.tldr")).alias("markdown"),
    )


@job
def generated_summary_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    json_model: str | LanguageModel | None = None,
    text_model: str | LanguageModel | None = None,
) -> DataFrame:
    """Publish a summary and page per write-up, trying the JSON model, the text model, then the rule-based fallback."""
    workspace = Workspace(spark, output_dir)
    records = workspace.quarantine(
        "writeups",
        validate_writeups(read_table(spark, data_dir, "poc_records")),
        "record_id",
    )
    summaries = generate_summaries(
        records, workspace, LanguageModel.of(json_model), LanguageModel.of(text_model)
    )
    return workspace.publish("generated_summaries", summaries).drop("markdown")
