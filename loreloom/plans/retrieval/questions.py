"""Plain-text question answering over a stored collection, with web fallback."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loreloom.functions.core import alias_columns
from loreloom.functions.text import TERM
from loreloom.jobs import job
from loreloom.operators.embedding import DEFAULT_PROVIDER, QUESTION, embed
from loreloom.operators.joins import lookup
from loreloom.operators.language_models import LanguageModel
from loreloom.operators.points import PAYLOAD, POINT_KEY
from loreloom.plans.retrieval.answers import (
    context_prompt,
    routing_columns,
    source_line,
    web_prompt,
    with_hits,
)
from loreloom.plans.retrieval.requests import (
    MAX_TOP_K,
    validate_requests,
    read_requests,
)
from loreloom.plans.retrieval.search import search_nearest_points
from loreloom.session import materialize
from loreloom.sources.collections import CollectionStore, open_points, open_store
from loreloom.sources.tables import TABLES
from loreloom.sources.workspace import Workspace

# Fallback messages returned instead of an answer, and the instructions sent to the model.
NO_MATCH_NOTICE = "No strong KB match and web fallback disabled."
WEB_FAILED_NOTICE = "Web fallback failed"
INSTRUCTIONS = "Answer briefly, from the given context alone."


def with_question_vectors(requests: DataFrame, store: CollectionStore) -> DataFrame:
    """Embed each ``question`` that contains a word, using its collection's ``provider`` from the catalog.

    The provider and vector are null if the collection is unknown, was loaded with precomputed vectors, or was
    embedded by an unnamed provider.
    """
    catalog = store.catalog.read().select("collection_name", "provider")
    providers = catalog.agg(F.collect_set("provider")).first()[0]
    joined = lookup(requests, catalog, ["collection_name"], "left")
    question = F.when(F.col("question").rlike(TERM), F.col("question"))
    vectors = [
        embed(
            F.when(F.col("provider") == name, question), name, QUESTION, normalize=False
        )
        for name in providers
    ]
    return materialize(
        joined.withColumn(
            "question_vector", F.coalesce(*vectors, F.lit(None).cast("array<float>"))
        )
    )


def answer_requests(
    requests: DataFrame,
    store: CollectionStore,
    workspace: Workspace,
    model: LanguageModel,
) -> DataFrame:
    """Retrieve hits for each valid request, prompt the model based on its route, and publish the answer and sources.

    Collections with no recorded embedding provider return no hits and are listed in ``reports/without_provider``.
    """
    validated = validate_requests(requests.drop("question_vector"))
    embedded = with_question_vectors(
        workspace.quarantine("ask_requests", validated, "request_id"), store
    )
    workspace.publish(
        "reports/without_provider",
        embedded.where("provider IS NULL").groupBy("collection_name").count(),
    )
    hits = search_nearest_points(
        embedded,
        store.points(),
        payload=["doc_id", "title", "source", "text"],
        max_k=MAX_TOP_K,
    )
    routed = with_hits(embedded, hits, F.struct("score", "text", source_line())).select(
        "*", *routing_columns()
    )
    is_web_route = F.col("route") == "web"
    notice = F.when(is_web_route & F.col("web_results").isNull(), WEB_FAILED_NOTICE)
    notice = notice.when(~is_web_route & (F.size("hits") == 0), NO_MATCH_NOTICE)
    prompt = F.when(
        notice.isNull(),
        F.when(is_web_route, web_prompt()).otherwise(
            context_prompt(F.col("hits.text"))
        ),
    )
    prompts = routed.select(
        "request_id",
        "best_score",
        "route",
        "sources",
        *alias_columns(notice=notice, prompt=prompt),
    )
    responses = model.ask(
        prompts.withColumn("instructions", F.lit(INSTRUCTIONS)), workspace
    )
    return workspace.publish(
        "answers",
        responses.select(
            *prompts.columns, F.coalesce("notice", "reply").alias("answer")
        ),
    )


@job
def ask_text_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    provider: str = DEFAULT_PROVIDER,
    model: str | LanguageModel = "quote",
) -> DataFrame:
    """Embed the texts of all collections, and answer each question from its collection or the web, with sources."""
    workspace = Workspace(spark, output_dir)
    store = CollectionStore(workspace)
    text_points = open_points(spark, data_dir).rows.where(F.col("text").rlike(TERM))
    store.index(
        text_points.select(*POINT_KEY, "write_seq", *PAYLOAD),
        provider,
        recreate=True,
        normalize=False,
    )
    return answer_requests(
        read_requests(spark, data_dir), store, workspace, LanguageModel.of(model)
    )


@job
def ask(
    spark: SparkSession,
    questions: list,
    collection: str,
    store_dir: str,
    output_dir: str | None = None,
    *,
    top_k: int | None = None,
    model: str | LanguageModel = "quote",
) -> DataFrame:
    """Answer a list of questions from a stored collection. ``request_id`` is the question's 1-based list position."""
    rows = [
        {
            "request_id": request_id,
            "collection_name": collection,
            "question": question,
            "top_k": top_k,
        }
        for request_id, question in enumerate(questions, 1)
    ]
    requests = spark.createDataFrame(rows, TABLES["ask_requests"].schema)
    store = open_store(spark, store_dir)
    if (
        store.catalog.read()
        .where(F.col("collection_name") == collection)
        .dropna(subset="provider")
        .isEmpty()
    ):
        raise ValueError(
            f"no provider is recorded for collection {collection!r}; model_embedding_job can embed it"
        )
    return answer_requests(
        requests, store, Workspace(spark, output_dir), LanguageModel.of(model)
    )
