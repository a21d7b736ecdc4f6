"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from loreloom.llm.components import connected_components
from loreloom.llm.jaccard import drop_near_duplicates, jaccard_join
from loreloom.llm.queries import near_duplicate_components
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    data_dir,
    documents,
    lower,
    prose,
    table,
    split_words,
)
from tests.support import make_dataframe, collect_rows
from tests.test_recovery import simulate_executor_loss


def brute_force_components(
    texts: dict, width: int = 5, percent: int = 80
) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words(lower(text))
        shingles[doc_id] = {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
    components, degrees = {doc_id: {doc_id} for doc_id in shingles}, dict.fromkeys(
        shingles, 0
    )
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        if left and 100 * min(len(left), len(right)) >= percent * max(
            len(left), len(right)
        ):
            if (100 + percent) * len(left & right) >= percent * (
                len(left) + len(right)
            ):
                degrees[left_id], degrees[right_id] = (
                    degrees[left_id] + 1,
                    degrees[right_id] + 1,
                )
                merged = components[left_id] | components[right_id]
                components |= dict.fromkeys(merged, merged)
    return sorted(
        (doc_id, len(shingles[doc_id]), min(components[doc_id]), degrees[doc_id])
        for doc_id in shingles
    )


def make_near_duplicate_texts() -> list[str]:
    """Generate variants above and below the threshold, sliding windows, prefixes, and texts with a shared passage."""
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *[prose(50)] * 30]
    for seed in range(12):
        base = prose(seed, rng.choice([12, 40, 120])).split()
        for _ in range(80 if seed == 0 else 8):
            variant = list(base)
            for _ in range(rng.randint(0, 4)):
                variant[rng.randrange(len(variant))] = rng.choice(
                    ["the", "of", prose(rng.random(), 1)]
                )
            texts.append(" ".join(variant))
    words = prose(99, 400).split()
    texts += [" ".join(words[start : start + 94]) for start in range(0, 300, 10)]
    texts += [
        " ".join(prose(98, 200).split()[: size + 4])
        for size in (4, 5, 40, 50, 63, 80, 100, 126)
    ]
    texts += [prose(97, 70) + " " + prose(200 + size, size) for size in range(2, 40)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "width, percent, group_docs", [(5, 80, 256), (5, 80, 3), (2, 50, 1)]
)
def test_components_and_link_counts_match_brute_force(
    spark, width, percent, group_docs
):
    texts = make_near_duplicate_texts()
    actual = jaccard_join(
        documents(spark, texts), width, percent, count_links=True, group_docs=group_docs
    )
    simulate_executor_loss(spark)
    assert sorted(map(tuple, actual.collect())) == brute_force_components(
        dict(enumerate(texts)), width, percent
    )


def test_near_duplicate_components_match_brute_force(spark):
    expected = brute_force_components(
        {doc["doc_id"]: doc["text"] for doc in table("documents")}
    )
    assert sorted(
        map(tuple, near_duplicate_components(spark, data_dir()).collect())
    ) == [row[:3] for row in expected]


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    text = prose(1, 400_000)
    rows = [
        (5, text),
        (3, text + " more"),
        (7, "b"),
        (7, "b"),
        (7, "a"),
        (8, "B"),
        (None, "b"),
        (9, None),
        (10, None),
    ]
    ids, texts = zip(*rows)
    docs = documents(spark, texts, ids)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(
        repr(tuple(row)) for row in deduplicated_df.select("doc_id", "text").collect()
    ) == sorted(map(repr, [rows[1], (7, "a"), (None, "b"), (9, None), (10, None)]))


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert collect_rows(drop_near_duplicates(documents(spark, []))) == []
    with pytest.raises(ValueError):
        jaccard_join(documents(spark, []), percent=0)


def test_long_path_forms_single_component(spark):
    nodes = random.Random(0).sample(range(60), 60)
    edges = make_dataframe(
        spark, "a long, b long", [*zip(nodes, nodes[1:]), (70, 71), (80, 80)]
    )
    assert dict(connected_components(edges).collect()) == dict.fromkeys(
        range(1, 60), 0
    ) | {71: 70}
