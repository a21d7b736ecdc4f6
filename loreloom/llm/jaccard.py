"""Exact Jaccard similarity self-join over word shingles, using a token-group matrix.

1. Prune documents that have too many unique shingles to reach the similarity threshold.
2. Partition the remaining candidates into small groups of similar documents, each stored with its token union.
3. Use the token-group matrix to find the groups that contain a rare token of a document in another group.
4. Use the document's overlap with each such group's token union as an upper bound on its similarity to any member.
   Only compare individual members if that bound reaches the threshold.

MinHash is only used for group assignment, so it affects performance but never the result. Tokens are 64-bit hashes.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loreloom.functions.core import alias_columns
from loreloom.llm.arrays import Ragged, concat_ranges
from loreloom.llm.components import connected_components
from loreloom.llm.shingles import band_signatures, shingle_sets
from loreloom.llm.texts import map_slices
from loreloom.llm.token_groups import GROUP_TYPE, Group, min_overlap
from loreloom.operators.evaluation import repeat_rows
from loreloom.operators.joins import broadcast_if_small, lookup
from loreloom.session import materialize

GROUP_DOCS = 256
GROUP_TOKENS = 1 << 18


def _map_groups(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterator[dict]], schema: str
) -> DataFrame:
    """Apply ``func`` to each Arrow batch and return the yielded rows as a DataFrame."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: (
            pa.RecordBatch.from_pylist(list(func(batch)), arrow_schema)
            for batch in batches
        ),
        schema,
    )


def _sketch(docs: DataFrame, width: int) -> DataFrame:
    def compute_signatures(batch: pa.RecordBatch, texts: pa.Array) -> dict:
        shingles = shingle_sets(texts, width)
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": shingles.lengths,
            "bands": band_signatures(shingles).to_arrow(),
        }

    return materialize(
        map_slices(
            docs, compute_signatures, "doc_id long, n_shingles long, bands array<long>"
        )
    )


def _with_unique_token_counts(
    df: DataFrame, token_sets: DataFrame, key: str
) -> DataFrame:
    """Add ``own``, the per-key count of tokens found in only one row of ``token_sets``. Hot tokens aggregate map-side."""
    by_token = token_sets.select(key, F.explode("tokens").alias("token")).groupBy(
        "token"
    )
    unique_tokens = by_token.agg(
        F.min(key).alias(key), F.count("*").alias("holders")
    ).where(F.col("holders") == 1)
    return df.join(
        unique_tokens.groupBy(key).agg(F.count("*").alias("own")), key, "left"
    ).fillna(0, ["own"])


def _find_candidates(
    docs: DataFrame, sketches: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return documents that pass the prefix filter on their smallest tokens, plus those with a duplicate id.

    The first k common tokens of two linked sets lie within the first size - overlap + k tokens of each. Setting k to
    about 5% of the set size prevents a common footer from making every document a candidate.
    """

    def extract_prefixes(batch: pa.RecordBatch, texts: pa.Array) -> dict:
        sets = shingle_sets(texts, width)
        prefix_lengths = np.minimum(
            sets.lengths - min_overlap(sets.lengths, percent) + 1 + sets.lengths // 20,
            sets.lengths,
        )
        tokens = Ragged.of_lengths(
            sets.values[concat_ranges(sets.offsets[:-1], prefix_lengths)],
            prefix_lengths,
        )
        return {"doc_id": batch["doc_id"], "tokens": tokens.to_arrow()}

    size = F.col("n_shingles")
    by_id = sketches.where(F.col("doc_id").isNotNull() & (size > 0)).groupBy("doc_id")
    stats = by_id.agg(
        *alias_columns(rows=F.count("*"), n_shingles=F.max(size), bands=F.max("bands"))
    )
    counts = _with_unique_token_counts(
        stats,
        map_slices(docs, extract_prefixes, "doc_id long, tokens array<long>"),
        "doc_id",
    )
    overlap = F.ceil(size * percent / 100)
    max_unique = size - overlap + F.floor(size / 20) - F.floor(overlap / 20)
    return counts.where((F.col("own") <= max_unique) | (F.col("rows") > 1)).select(
        "doc_id", "n_shingles", "bands"
    )


def _assign_groups(candidates: DataFrame, group_docs: int) -> DataFrame:
    """Bucket documents by their most frequent LSH band. The member with the highest total band count is the ``anchor``.

    Large buckets are hash-partitioned into parts of bounded size, with the anchor replicated to every part.
    """
    doc_bands = (
        materialize(candidates).withColumn("band", F.explode("bands")).drop("bands")
    )
    band_counts = lookup(
        doc_bands, doc_bands.groupBy("band").agg(F.count("*").alias("votes")), ["band"]
    )
    weight = F.greatest(F.max("n_shingles") / GROUP_TOKENS, F.lit(1 / group_docs))
    agg_exprs = alias_columns(
        family=F.max_by("band", F.struct("votes", "band")),
        votes=F.sum("votes"),
        weight=weight,
    )
    bucketed = materialize(band_counts.groupBy("doc_id").agg(*agg_exprs))
    n_parts = F.least(F.ceil(F.sum("weight")), F.count("*"))
    buckets = bucketed.groupBy("family").agg(
        *alias_columns(
            anchor=F.max_by("doc_id", F.struct("votes", "doc_id")), parts=n_parts
        )
    )
    non_anchors = lookup(bucketed, buckets, ["family"]).where("doc_id != anchor")
    anchors = repeat_rows(buckets, F.col("parts"), "part").select(
        "anchor", "anchor", "part"
    )
    return non_anchors.select(
        "doc_id", "anchor", F.pmod(F.xxhash64("doc_id"), "parts").alias("part")
    ).union(anchors)


def _build_groups(
    docs: DataFrame, assignments: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return ``group_id``, ``label`` and ``group`` for each group. Documents with the same label are connected.

    Documents connected to the anchor within a part use the anchor as their label. This avoids pairwise comparisons
    between the groups of a very large near-duplicate cluster.
    """

    def split_into_components(batch: pa.RecordBatch) -> Iterator[dict]:
        for anchor, part, members in zip(
            batch["anchor"].to_pylist(), batch["part"].to_pylist(), batch["members"]
        ):
            shingles = shingle_sets(members.values.field("text"), width)
            non_empty = np.flatnonzero(shingles.lengths)
            doc_ids = members.values.field("doc_id").to_numpy()[non_empty]
            shingles = shingles.take(non_empty)
            full_group = Group.of(doc_ids, shingles)
            for indices in full_group.components(percent):
                label = anchor if anchor in doc_ids[indices] else doc_ids[indices].min()
                output_indices = indices[(doc_ids[indices] != anchor) | (part == 0)]
                if len(output_indices) == len(doc_ids):
                    yield {"label": label, "group": vars(full_group)}
                elif len(output_indices):
                    yield {
                        "label": label,
                        "group": vars(
                            Group.of(
                                doc_ids[output_indices], shingles.take(output_indices)
                            )
                        ),
                    }

    assigned_docs = lookup(
        docs.where(F.col("text").isNotNull()),
        broadcast_if_small(assignments),
        ["doc_id"],
    )
    member = F.struct("doc_id", F.make_valid_utf8("text").alias("text"))
    parts = assigned_docs.groupBy("anchor", "part").agg(
        F.collect_set(member).alias("members")
    )
    groups = _map_groups(
        parts, split_into_components, f"label long, group {GROUP_TYPE}"
    )
    return materialize(groups.withColumn("group_id", F.monotonically_increasing_id()))


def _with_shared_tokens(groups: DataFrame, key: str, percent: int) -> DataFrame:
    """Keep groups that share enough tokens with other ``key`` values to link, and add those tokens, rarest first."""
    max_unique = F.size("group.tokens") - F.ceil(
        F.array_min("group.sizes") * percent / 100
    )
    token_unions = groups.select("group_id", "group.tokens")
    counts = _with_unique_token_counts(
        groups.select("group_id", max_unique.alias("room")), token_unions, "group_id"
    )
    groups = materialize(
        groups.join(
            broadcast_if_small(counts.where("own <= room").select("group_id")),
            "group_id",
        )
    )
    matrix = groups.select(
        "group_id", "label", F.explode("group.tokens").alias("token")
    )
    token_stats = matrix.groupBy("token").agg(
        *alias_columns(groups=F.count("*"), is_shared=F.min(key) != F.max(key))
    )
    shared_tokens = lookup(
        matrix.drop("label"), token_stats.where("is_shared"), ["token"]
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("groups", "token")))["token"]
    has_min_overlap = 100 * F.size("shared").cast("long") >= percent * F.array_min(
        "group.sizes"
    )
    shared_by_group = shared_tokens.groupBy("group_id").agg(
        rarest_first.alias("shared")
    )
    return materialize(groups.join(shared_by_group, "group_id").where(has_min_overlap))


def _postings(groups: DataFrame, percent: int) -> DataFrame:
    """Build an inverted index of the members' prefix tokens: ``group_id``, ``label``, ``token`` and ``in_short``."""

    def extract_prefixes(batch: pa.RecordBatch) -> Iterator[dict]:
        keys = batch.select(["group_id", "label"]).to_pylist()
        for key, group, shared in zip(
            keys, Group.read(batch["group"]), batch["shared"]
        ):
            tokens = shared.values.to_numpy()
            in_long, in_short = group.prefixes(tokens, percent)
            yield key | {"token": tokens[in_long], "in_short": in_short[in_long]}

    prefixes = _map_groups(
        groups,
        extract_prefixes,
        "group_id long, label long, token array<long>, in_short array<boolean>",
    )
    return materialize(prefixes).select(
        "group_id", "label", F.inline(F.arrays_zip("token", "in_short"))
    )


def _as_other(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed(
        {"group_id": "other_group_id", "label": "other_label", "group": "other_group"}
    )


def _verify_group_pairs(pairs: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Compare candidate group ``pairs``. Return both labels and the ``doc_id`` and ``n_links`` arrays per linked pair."""

    def compare_groups(batch: pa.RecordBatch) -> Iterator[dict]:
        keys = batch.select(["label", "other_label"]).to_pylist()
        for key, left, right in zip(
            keys, Group.read(batch["group"]), Group.read(batch["other_group"])
        ):
            links = left.links_with(right, percent)
            if links.any():
                n_links = np.concatenate([links.sum(axis=1), links.sum(axis=0)])
                yield key | {
                    "doc_id": np.concatenate([left.doc_ids, right.doc_ids]),
                    "n_links": n_links,
                }

    id_cols = ["group_id", "other_group_id"]
    group_data = groups.select("group_id", "label", "group")
    distinct_pairs = (
        pairs.select(F.least(*id_cols), F.greatest(*id_cols)).toDF(*id_cols).distinct()
    )
    joined = lookup(
        lookup(distinct_pairs, group_data, id_cols[:1]),
        _as_other(group_data),
        id_cols[1:],
    )
    return _map_groups(
        joined,
        compare_groups,
        "label long, other_label long, doc_id array<long>, n_links array<long>",
    )


def _linked_labels(postings: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Find linked label pairs. One link is enough, so check one group pair before all that share a prefix token."""
    label_cols = ["label", "other_label"]
    id_cols = ["group_id", "other_group_id"]
    agg_exprs = alias_columns(
        group_id=F.min("group_id"), in_short=F.bool_or("in_short")
    )
    by_label = postings.groupBy("token", "label").agg(*agg_exprs)
    prefix_index = _as_other(by_label.where("in_short").drop("in_short"))
    candidates = materialize(
        by_label.drop("in_short")
        .join(prefix_index, "token")
        .where("label != other_label")
    )
    initial_pairs = candidates.groupBy(label_cols).agg(
        *(F.min(name).alias(name) for name in id_cols)
    )
    verified = materialize(
        _verify_group_pairs(initial_pairs, groups, percent).select(label_cols)
    )
    unresolved = candidates.drop(*id_cols).join(
        verified.union(verified.select(label_cols[::-1])), label_cols, "left_anti"
    )
    pairs = unresolved.join(postings.drop("in_short"), ["token", "label"])
    pairs = pairs.join(_as_other(postings.where("in_short")), ["token", "other_label"])
    return verified.union(
        _verify_group_pairs(pairs, groups, percent).select(label_cols)
    )


def _link_counts(
    groups: DataFrame, candidate_groups: DataFrame, postings: DataFrame, percent: int
) -> DataFrame:
    def count_intra_group_links(batch: pa.RecordBatch) -> Iterator[dict]:
        for group in Group.read(batch["group"]):
            links = group.inner_links(percent) & np.not_equal.outer(
                group.doc_ids, group.doc_ids
            )
            yield {"doc_id": group.doc_ids, "n_links": links.sum(axis=1)}

    intra_group = _map_groups(
        groups, count_intra_group_links, "doc_id array<long>, n_links array<long>"
    )
    pairs = postings.join(_as_other(postings.where("in_short")), "token").where(
        "group_id != other_group_id"
    )
    counts = intra_group.union(
        _verify_group_pairs(pairs, candidate_groups, percent).select(
            intra_group.columns
        )
    )
    return (
        counts.select(F.inline(F.arrays_zip(*intra_group.columns)))
        .groupBy("doc_id")
        .agg(F.sum("n_links").alias("n_links"))
    )


def _component_ids(groups: DataFrame, links: DataFrame) -> DataFrame:
    roots = connected_components(links).toDF("label", "root")
    with_roots = lookup(
        groups.select("label", "group.doc_ids"), roots, ["label"], "left"
    )
    with_roots = materialize(
        with_roots.select(F.coalesce("root", "label").alias("root"), "doc_ids")
    )
    min_ids = with_roots.groupBy("root").agg(
        F.min(F.array_min("doc_ids")).alias("component_id")
    )
    doc_id = F.explode(F.array_distinct("doc_ids")).alias("doc_id")
    return lookup(with_roots, min_ids, ["root"]).select(doc_id, "component_id")


def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    count_links: bool = False,
    group_docs: int = GROUP_DOCS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the connected component's minimum id) for each input row.

    Two documents are linked if their sets of ``width``-word shingles, after ASCII lowercasing, have a Jaccard
    similarity of at least ``percent``. A text with fewer words is a single shingle. Null or blank texts have no
    shingles and no links. Rows with a null id have no links and a null component. Rows with the same id are treated
    as one document with the links of all its texts. Other columns are ignored.

    ``count_links`` adds ``n_links``, the number of other documents each one is linked to. This requires comparing all
    groups of a near-duplicate cluster pairwise, which is not needed for components alone.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive and percent from 1 to 100")
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = _sketch(docs, width)
    groups = _build_groups(
        docs,
        _assign_groups(_find_candidates(docs, sketches, width, percent), group_docs),
        width,
        percent,
    )
    candidate_groups = _with_shared_tokens(
        groups, "group_id" if count_links else "label", percent
    )
    postings = _postings(candidate_groups, percent)
    components = _component_ids(
        groups, _linked_labels(postings, candidate_groups, percent)
    )
    result = sketches.select("doc_id", "n_shingles").join(components, "doc_id", "left")
    result = result.withColumn("component_id", F.coalesce("component_id", "doc_id"))
    if count_links:
        result = result.join(
            _link_counts(groups, candidate_groups, postings, percent), "doc_id", "left"
        ).fillna(0, ["n_links"])
    return result


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each ``jaccard_join`` component, preserving all columns.

    If several rows have that id, the one whose text sorts first is kept. Rows with a null id are always kept.
    """
    components = jaccard_join(docs, width, percent).where(F.col("doc_id").isNotNull())
    duplicate_flags = materialize(
        components.groupBy("doc_id")
        .agg(
            *alias_columns(
                is_copy=F.min("component_id") != F.col("doc_id"),
                is_repeated=F.count("*") > 1,
            )
        )
        .where("is_copy OR is_repeated")
    )
    flagged_ids = broadcast_if_small(duplicate_flags.select("doc_id"))
    unflagged_docs = docs.join(
        flagged_ids, docs["doc_id"] == flagged_ids["doc_id"], "left_anti"
    )
    repeated_ids = duplicate_flags.where("NOT is_copy").select("doc_id")
    if repeated_ids.count() == 0:
        return unflagged_docs
    repeated_rows = docs.select("doc_id", F.struct("*").alias("row")).join(
        repeated_ids, "doc_id", "left_semi"
    )
    canonical_row = F.min_by("row", F.coalesce("row.text", F.lit(""))).alias("row")
    return unflagged_docs.union(
        repeated_rows.groupBy("doc_id").agg(canonical_row).select("row.*")
    )
