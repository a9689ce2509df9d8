"""Near-duplicate clustering with b-bit MinHash, without enumerating all pairs within a cluster.

Identical shingle sets are deduplicated first. Documents that share an LSH bucket are candidates. Their
signatures prune unlikely pairs, and the rest are verified on full shingle sets. This takes two passes:

1. Each document is compared with the *centre* of each of its buckets, the member with the largest total
   bucket size. This connects a cluster of duplicates with a number of comparisons linear in its size.
2. Where a bucket still spans several components, documents outside the centre's component are compared
   with all others that share that centre, so no edge that could change the result is missed. Shingles
   unique to a document give an upper bound on its similarity, which prunes documents that only share
   a passage or a template. The rest are verified in the join condition, so only true edges are emitted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    isnull,
    least,
    lit,
    size,
    struct,
    when,
)

from paytide.llm.components import connected_components
from paytide.llm.minhash import SKETCH_SCHEMA, MinHash
from paytide.llm.staging import settle, exclude_documents
from paytide.llm.text import map_text_chunks

_SHINGLE_SET_KEYS = ["digest", "n_shingles", "signature"]


def find_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Cluster documents into connected components, linking pairs with a Jaccard similarity of at least ``min_percent``.

    Similarity is computed on distinct 64-bit shingle hashes. Words are split on ASCII whitespace, with
    A-Z lowercased. A text shorter than one shingle counts as a single shingle. Returns ``doc_id``, ``n_shingles``,
    ``component_id`` (the component's minimum id) and ``kept`` (whether the document has that id).

    Null and blank texts match nothing. Rows with a null id also match nothing; they are kept and have
    a null ``component_id``. Rows that share an id each get an output row, but are treated as one document
    with the union of their edges. Empty input produces empty output.
    """
    sketches = settle(map_text_chunks(documents, minhash.sketch, SKETCH_SCHEMA))
    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    nodes = settle(
        valid_sketches.groupBy(*_SHINGLE_SET_KEYS, "buckets").agg(
            F.min("doc_id").alias("node")
        )
    )
    members = _find_bucket_members(nodes)
    texts = documents.select(col("doc_id").alias("node"), "text").join(
        members, "node", "left_semi"
    )
    shingle_sets = settle(
        map_text_chunks(texts, minhash.full_sets, "shingles array<long>", keep=["node"])
    )

    components = connected_components(
        _links_with_centres(members, shingle_sets, minhash)
    )
    members_with_roots = settle(_with_roots(members, components))
    merged_roots = connected_components(
        _find_cross_group_edges(members_with_roots, shingle_sets, minhash)
    ).toDF("root", "merged_root")

    labelled = _with_roots(nodes, components).join(merged_roots, "root", "left")
    labels = labelled.select(
        *_SHINGLE_SET_KEYS, coalesce("merged_root", "root").alias("least_id")
    )
    component_id = when(col("doc_id").isNotNull(), coalesce("least_id", "doc_id"))
    return sketches.join(labels, _SHINGLE_SET_KEYS, "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Keep only the rows of the document with the minimum id in each component, preserving all columns."""
    return exclude_documents(
        documents, find_near_duplicates(documents, minhash).filter(~col("kept"))
    )


def _find_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return nodes that share a bucket, with their shared ``buckets`` and ``centrality`` (the total size of those buckets)."""
    entries = nodes.select("node", "digest", explode("buckets").alias("bucket"))
    shared_buckets = settle(
        entries.groupBy("bucket").agg(count("*").alias("size")).filter("size > 1")
    )
    memberships = entries.join(shared_buckets, "bucket").groupBy("node", "digest")
    memberships = memberships.agg(
        collect_list("bucket").alias("buckets"), F.sum("size").alias("centrality")
    )
    return settle(nodes.drop("buckets").join(memberships, ["node", "digest"]))


def _with_roots(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return nodes.join(components, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def _entries(members: DataFrame) -> DataFrame:
    return members.withColumn("bucket", explode("buckets")).drop("buckets")


def _most_central_node(*columns: str) -> Column:
    return F.min(struct(-col("centrality"), "node", *columns)).alias("centre")


def _links_with_centres(
    members: DataFrame, sets: DataFrame, minhash: MinHash
) -> DataFrame:
    entries = _entries(members)
    centres = settle(entries.groupBy("bucket").agg(_most_central_node("signature")))
    is_candidate = minhash.may_match(col("signature"), col("centre.signature"))
    pairs = entries.join(centres, "bucket").filter(
        (col("node") != col("centre.node")) & is_candidate
    )
    pairs = pairs.select("node", col("centre.node").alias("other_node")).distinct()
    pairs_with_sets = pairs.join(sets, "node").join(
        _prefix_columns_with_other(sets), "other_node"
    )
    return pairs_with_sets.filter(_full_sets_match(minhash)).select(
        "node", "other_node"
    )


def _find_cross_group_edges(
    members: DataFrame, sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return root pairs of components joined by an edge. One match suffices for an edge to the centre's component."""
    candidates = _find_candidates_by_centre(members, sets, minhash)
    in_component = candidates.filter("root = centre_root")
    out_of_component = candidates.filter("root != centre_root")
    same_centre = col("centre") == col("other_centre")
    is_match = (
        _meets_jaccard_threshold(
            least("shared", "other_shared"),
            size("shingles") + size("other_shingles"),
            minhash,
        )
        & minhash.may_match(col("signature"), col("other_signature"))
        & _full_sets_match(minhash)
    )
    centre_edges = out_of_component.join(
        _prefix_columns_with_other(in_component), same_centre & is_match, "left_semi"
    )
    non_centre_edges = out_of_component.join(
        _prefix_columns_with_other(out_of_component),
        same_centre & (col("root") > col("other_root")) & is_match,
    )
    return centre_edges.select("root", "centre_root").union(
        non_centre_edges.select("root", "other_root")
    )


def _find_candidates_by_centre(
    members: DataFrame, sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return candidate nodes from buckets that span components, with their shingle sets, once per centre."""
    spans_components = (F.min("root") < F.max("root")).alias("spans")
    spanning_buckets = (
        _entries(members)
        .groupBy("bucket")
        .agg(_most_central_node("root"), spans_components)
        .filter("spans")
    )
    spanning_buckets = settle(
        spanning_buckets.select("bucket", "centre.node", "centre.root").toDF(
            "bucket", "centre", "centre_root"
        )
    )
    neighbours = (
        _entries(members)
        .join(spanning_buckets, "bucket")
        .select("centre", "centre_root", "node", "root", "signature")
    )
    neighbours = settle(neighbours.distinct())

    shared_counts = _count_shared_shingles(
        sets.join(neighbours.select("node").distinct(), "node", "left_semi")
    )
    candidates = settle(
        neighbours.join(
            shared_counts.filter(
                100 * col("shared") >= minhash.min_percent * col("size")
            ),
            "node",
        )
    )
    unresolved_centres = settle(
        candidates.filter("root != centre_root").select("centre").distinct()
    )
    return settle(
        candidates.join(unresolved_centres, "centre", "left_semi").join(sets, "node")
    )


def _count_shared_shingles(sets: DataFrame) -> DataFrame:
    """Return each node's set ``size`` and the number of its shingles ``shared`` with any other set in ``sets``."""
    shingles = sets.select("node", explode("shingles").alias("shingle"))
    unshared_shingles = (
        shingles.groupBy("shingle")
        .agg(F.min("node").alias("node"), count("*").alias("n"))
        .filter("n = 1")
    )
    sizes_and_unshared = sets.select("node", size("shingles").alias("size")).union(
        unshared_shingles.select("node", lit(None))
    )
    shared_count = F.sum("size") - count_if(isnull("size"))
    return sizes_and_unshared.groupBy("node").agg(
        F.min("size").alias("size"), shared_count.alias("shared")
    )


def _prefix_columns_with_other(rows: DataFrame) -> DataFrame:
    return rows.toDF(*(f"other_{name}" for name in rows.columns))


def _full_sets_match(minhash: MinHash) -> Column:
    intersection_size = size(array_intersect("shingles", "other_shingles"))
    return _meets_jaccard_threshold(
        intersection_size, size("shingles") + size("other_shingles"), minhash
    )


def _meets_jaccard_threshold(
    intersection_size: Column, size_sum: Column, minhash: MinHash
) -> Column:
    return (100 + minhash.min_percent) * intersection_size.cast(
        "long"
    ) >= minhash.min_percent * size_sum.cast("long")
