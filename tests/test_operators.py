"""Test generic operators against brute-force references, with thresholds low enough to hit every skew-handling path."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from loreloom.operators.evaluation import repeat_rows
from loreloom.operators.inference import map_with_retries
from loreloom.operators.intervals import interval_join
from loreloom.operators.joins import JoinSide, partition_into_tiles
from loreloom.operators.near_duplicates import (
    first_distinct_lines,
    find_near_duplicate_pairs,
)
from loreloom.operators.ordering import number_within_groups
from loreloom.operators.transcripts import MAX_OVERLAP, fold_block, merge_segments
from loreloom.plans.retrieval.collections import dimension_history
from tests.models import media
from tests.models.basics import group_rows
from tests.support import (
    assert_same_rows,
    evaluate_expression,
    make_dataframe,
    collect_rows,
)


@pytest.fixture
def dice():
    return random.Random(7)


@pytest.fixture(scope="module")
def uncoalesced(spark):
    """Return a session with AQE shuffle partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def test_row_numbers_are_consecutive_across_partitions(uncoalesced, dice):
    rows = [
        {"key": dice.choice("aabcde"), "at": position}
        for position in dice.sample(range(10_000), 900)
    ]
    numbered_df = number_within_groups(
        make_dataframe(uncoalesced, "key string, at int", rows), ["key"], ["at"], "no"
    )
    groups = group_rows(sorted(rows, key=lambda row: row["at"]), "key").values()
    assert_same_rows(
        collect_rows(numbered_df),
        [row | {"no": i} for group in groups for i, row in enumerate(group, start=1)],
    )


def test_repeat_rows_handles_counts_larger_than_stride(spark):
    repeated_df = repeat_rows(
        make_dataframe(spark, "n int", [(None,), (0,), (3,), (7,)]),
        F.col("n"),
        "i",
        stride=3,
    )
    assert sorted(map(tuple, repeated_df.collect())) == [
        (n, i) for n in (3, 7) for i in range(n)
    ]


@pytest.mark.parametrize("max_broadcast", [1, 100])
def test_tiled_join_emits_each_pair_once_and_bounds_tile_size(spark, max_broadcast):
    df = make_dataframe(
        spark,
        "key string, id int",
        [(key, id_) for id_, key in enumerate("a" * 200 + "b" * 70 + "c")],
    )
    sides = [
        JoinSide(df.withColumnRenamed("id", name), [name], 20)
        for name in ("left", "right")
    ]
    tiles = partition_into_tiles(
        *sides, ["key"], prune=True, max_broadcast=max_broadcast
    )
    pairs = collect_rows(tiles.left.join(tiles.right, tiles.key))
    assert len(pairs) == len(group_rows(pairs, "left right")) == 200**2 + 70**2 + 1
    assert max(map(len, group_rows(pairs, " ".join(tiles.key)).values())) < 40**2


def test_interval_join_emits_each_overlapping_pair_once(spark, dice):
    def generate_intervals(count):
        starts = [float(dice.randint(-40, 200)) for _ in range(count)]
        return [
            (dice.randint(1, 2), i, start, start + dice.choice([-5, 0, 10, 30, 95]))
            for i, start in enumerate(starts)
        ]

    events = generate_intervals(80) + [(1, -1, -1e300, 1e300)]
    intervals = generate_intervals(40)
    joined_df = interval_join(
        make_dataframe(spark, "key int, event int, a double, b double", events),
        make_dataframe(
            spark, "key int, interval int, start_s double, end_s double", intervals
        ),
        ["key"],
        "a",
        "b",
    )
    expected = [
        (e[1], i[1])
        for e in events
        for i in intervals
        if e[0] == i[0] and max(e[2], i[2]) <= min(e[3], i[3])
    ]
    assert sorted(
        map(tuple, joined_df.select("event", "interval").collect())
    ) == sorted(expected)


def generate_speech_segments(rng, count: int) -> list[str]:
    """Generate synthetic speech from a vocabulary small enough that overlaps often span several segments."""
    transcript, texts = [], []
    for _ in range(count):
        overlap = (
            transcript[len(transcript) - rng.randint(0, min(14, len(transcript))) :]
            if rng.random() < 0.6
            else []
        )
        new_words = rng.choices("aab.", k=rng.choice([0, 1, 1, 2, 13]))
        texts.append(" ".join(overlap + new_words))
        transcript += new_words
    return texts


@pytest.mark.parametrize("block_segments", [1, 2, 7, 1000])
def test_merge_segments_is_independent_of_block_size(spark, dice, block_segments):
    recordings = [generate_speech_segments(dice, 40) for _ in range(150)] + [
        ["x y a"] + ["a"] * 30 + ["x y a b"]
    ]
    rows = [
        (key, i, text)
        for key, texts in enumerate(recordings)
        for i, text in enumerate(texts)
    ]
    segments_df = make_dataframe(
        spark, "key int, no int, text string", rows + rows[::5]
    )
    merged_df = merge_segments(segments_df, "key", "no", block_segments=block_segments)
    assert_same_rows(
        collect_rows(merged_df),
        [
            dict(key=key, **media.merge_segment_texts(texts))
            for key, texts in enumerate(recordings)
        ],
    )


def test_fold_block_bounds_unresolved_overlaps(spark):
    growing_segments = [" ".join("a" * size) for size in range(1, 20)] * 10
    assert (
        len(
            evaluate_expression(spark, fold_block, [growing_segments], "array<string>")[
                0
            ]
        )
        == MAX_OVERLAP
    )


def generate_noisy_ocr_lines(rng, num_originals: int, num_copies: int) -> list[str]:
    """Generate copies of random lines, with characters substituted or dropped to simulate OCR errors."""

    def add_ocr_noise(line):
        return "".join(
            rng.choice(["", "0", "1", "rn"]) if rng.random() < 0.06 else char
            for char in line
        )

    lines = [
        "".join(rng.choices("abcdefghiklmnoprstué😀 ", k=rng.randint(12, 60)))
        for _ in range(num_originals)
    ]
    return [add_ocr_noise(line) for line in lines for _ in range(num_copies)]


def test_near_duplicate_pairs_match_brute_force(spark, dice):
    recordings = {
        1: generate_noisy_ocr_lines(dice, 60, 5)
        + generate_noisy_ocr_lines(dice, 1, 120),
        2: generate_noisy_ocr_lines(dice, 8, 5),
    }
    recordings[1] += ["branch select config", "b ra nch  se lec t  conf ig"]
    lines_df = make_dataframe(
        spark,
        "key int, form string",
        [(key, line) for key, lines in recordings.items() for line in lines],
    )
    actual = [
        tuple(row)
        for row in find_near_duplicate_pairs(lines_df, "key", tile_lines=32).collect()
    ]
    pairs = [
        (key, *pair)
        for key, lines in recordings.items()
        for pair in combinations(sorted(set(lines)), 2)
    ]
    expected = {
        (key, a, b, similarity)
        for key, a, b in pairs
        if (similarity := media.similarity_ratio(a, b)) >= 0.85
    }
    assert sorted(actual) == sorted(expected)


def test_first_distinct_lines_scans_past_window_of_near_duplicates(spark, dice):
    lines, distinct_lines = generate_noisy_ocr_lines(dice, 6, 25), []
    for line in lines:
        distinct_lines += [line] * all(
            media.similarity_ratio(line, previous) < 0.85 for previous in distinct_lines
        )
    lines_df = make_dataframe(
        spark,
        "key int, no int, form string",
        [(1, *row) for row in enumerate(lines)] + [(2, 0, "only")],
    )
    outlines_df = first_distinct_lines(lines_df, "key", ["no"], limit=6, window=12)
    assert dict(outlines_df.select("key", "kept.form").collect()) == {
        1: distinct_lines[:6],
        2: ["only"],
    }


def test_dimension_changes_are_detected_across_partitions(uncoalesced):
    dims = {"steady": [2, 2, 2], "changing": [2, 2, 3, 3, 2, 2, 2, 3, 4, 4] * 3}
    rows = [
        (name, seq, dim)
        for name, series in dims.items()
        for seq, dim in enumerate(series)
    ]
    history_df = dimension_history(
        make_dataframe(
            uncoalesced, "collection_name string, write_seq long, dim int", rows * 2
        )
    )
    assert sorted(map(tuple, history_df.collect())) == [
        ("changing", 4, 14, 28),
        ("steady", 2, 0, 0),
    ]


def test_calls_are_retried_and_errors_are_captured_per_row(spark):
    def load_model():
        attempted = set()

        def predict(name):
            if name == "down" or (name == "flaky" and name not in attempted):
                attempted.add(name)
                raise OSError("no reply")
            return "not a number" if name == "wrong" else len(name)

        return predict

    names_df = make_dataframe(
        spark, "name string", [("fine",), ("flaky",), ("down",), ("wrong",)]
    )
    result_df = map_with_retries(
        names_df,
        load_model,
        ["name"],
        "int",
        attempts=2,
        retry_seconds=0,
        concurrency=2,
    )
    outcomes = {
        name: (result, error and error.partition(":")[0])
        for name, result, error in result_df.collect()
    }
    assert outcomes == dict(
        fine=(4, None),
        flaky=(5, None),
        down=(None, "OSError"),
        wrong=(None, "ArrowInvalid"),
    )
