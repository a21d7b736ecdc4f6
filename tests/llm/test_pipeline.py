"""End-to-end tests for the corpus pipeline, where each stage consumes the previous stage's output."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, data_dir, documents, table
from tests.llm.test_jaccard import brute_force_components
from tests.llm.test_packing import assert_well_packed
from tests.support import collect_rows


def test_drops_low_quality_toxic_and_duplicate_documents_before_packing(spark):
    texts = {doc["doc_id"]: doc["text"] for doc in table("documents")} | dict(
        enumerate(EDGE_CASE_TEXTS, 10_000)
    )
    docs = documents(spark, [*texts.values(), texts[0]], [*texts, 0])
    columns, retained_ids = docs.columns, {}
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs = spark.createDataFrame(stage(spark, docs, data_dir()).toArrow())
        assert docs.columns == columns
        retained_ids[name] = [row.doc_id for row in docs.select("doc_id").collect()]

    def get_retention_rate(stage_name: str, **label_filter) -> float:
        ids = {
            row["doc_id"]
            for row in table("labels")
            if label_filter.items() <= row.items()
        }
        return len(ids & set(retained_ids[stage_name])) / len(ids)

    assert (
        get_retention_rate("quality", quality=0) < 0.1
        and get_retention_rate("toxicity", toxic=1) < 0.35
    )
    assert get_retention_rate("toxicity", quality=1, toxic=0) > 0.95
    components = brute_force_components(
        {doc_id: texts[doc_id] for doc_id in retained_ids["toxicity"]}
    )
    assert sorted(retained_ids["near_duplicates"]) == sorted(
        {component for _, _, component, _ in components}
    )
    pieces = collect_rows(packing_stage(spark, docs, data_dir()))
    assert {piece["doc_id"] for piece in pieces} == set(retained_ids["near_duplicates"])
    assert_well_packed(pieces, 2048)


def test_pipeline_handles_empty_tables(spark, tmp_path):
    for name in ("documents", "labels"):
        pq.write_table(
            pa.Table.from_pylist(table(name, "sf0.001")).slice(0, 0),
            tmp_path / f"{name}.parquet",
        )
    assert collect_rows(corpus_pipeline.run(spark, tmp_path)) == []
