"""Enrich blog drafts with search facts, a writing prompt and missing SEO keywords."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loreloom.functions.core import alias_columns, coalesce_array
from loreloom.functions.json_values import array_at, parse_object, string_at
from loreloom.functions.text import coalesce_text, render
from loreloom.jobs import job
from loreloom.operators.evaluation import with_computed
from loreloom.sources.tables import read_table

NO_FACTS = "No real-time facts found."
KEYWORD_LINE = "\n\nSEO Keyword: {keyword}"
BLOG_PROMPT = (
    "Draft a blog article of 100 to 200 words about: {blog_topic}\n"
    "Open with an introduction, group the body under subheadings and end with a conclusion. Work in the terms that "
    "readers would search for. Reply with the article alone."
)


def missing_keywords(draft: Column, keywords: Column) -> Column:
    """Return the keywords not found in the draft or in a previously appended keyword line, ignoring case."""

    def append_if_missing(acc: Column, keyword: Column) -> Column:
        text = F.concat(acc["text"], F.lower(render(KEYWORD_LINE, keyword=keyword)))
        updated = F.struct(
            *alias_columns(text=text, added=F.array_append(acc["added"], keyword))
        )
        return F.when(~acc["text"].contains(F.lower(keyword)), updated).otherwise(acc)

    initial = F.struct(
        *alias_columns(text=F.lower(draft), added=F.array().cast("array<string>"))
    )
    return F.aggregate(coalesce_array(keywords), initial, append_if_missing)["added"]


def enrich_drafts(requests: DataFrame) -> DataFrame:
    """Return the search facts, draft with missing keywords appended, and prompt for each request with a topic."""
    results = array_at(parse_object("search_reply"), "$.organic_results")
    enriched = with_computed(
        requests.where(F.col("blog_topic").isNotNull()),
        snippets=F.array_compact(
            F.transform(results, lambda result: string_at(result, "$.snippet"))
        ),
        added=missing_keywords(coalesce_text("blog_draft"), F.col("keywords")),
    )
    keyword_lines = F.transform(
        "added", lambda keyword: render(KEYWORD_LINE, keyword=keyword)
    )
    return enriched.select(
        "job_id",
        F.when(F.size("snippets") > 0, F.array_join("snippets", "\n"))
        .otherwise(NO_FACTS)
        .alias("facts"),
        F.concat_ws("", "blog_draft", keyword_lines).alias("blog"),
        "added",
        render(BLOG_PROMPT).alias("prompt"),
    )


@job
def blog_seo_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the search facts for each blog topic and append any missing keywords to its draft."""
    return enrich_drafts(read_table(spark, data_dir, "content_requests"))
