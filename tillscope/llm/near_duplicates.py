"""Cluster near-duplicate documents using MinHash LSH, exact verification and connected components.

1. Sketch all texts in one pass. Link documents with identical shingle sets and keep the lowest id as representative.
2. Split signatures into bands. Documents that match on a whole band share a bucket.
3. Compare each document with only the most central document in its buckets, first by signature and, if that passes,
   by full shingle sets. This resolves most of any cluster in linear time, regardless of its size.
4. Exhaustively compare signatures, in tiles, within buckets that still span several components. Group the candidates
   into neighbourhoods, so that each text is shuffled once rather than once per band, and verify them on full sets.
5. Compute connected components of the verified links by alternating large-star and small-star steps.

Every link is therefore verified on full sets, and every pair sharing a bucket is either compared or already connected.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    octet_length,
    row_number,
    sequence,
    struct,
    substring,
    xxhash64,
)

from tillscope.functions.text import named
from tillscope.llm.documents import make_temp_column_name
from tillscope.llm.expressions import integer_id, text_or_empty
from tillscope.llm.minhash import (
    SKETCH_SCHEMA,
    MinHash,
    JaccardVerifier,
    SignatureFilter,
    signatures_of,
)
from tillscope.llm.tasks import apply_arrow_udf
from tillscope.llm.tiles import BLOCK_BYTES, Comparison, find_cross_side_links
from tillscope.scaling.components import connected_components
from tillscope.scaling.joins import lookup_table, shuffle_join
from tillscope.scaling.scratch import materialize, materialize_as_table


def _deduplicate_sets(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one representative `node` per distinct non-empty shingle set, and the links to its duplicates."""
    valid_sketches = sketches.filter(
        (col("n_shingles") > 0) & col("doc_id").isNotNull()
    )
    sets = valid_sketches.groupBy("fingerprint", "signature").agg(
        F.min("doc_id").alias("node"),
        F.max("bytes").alias("bytes"),
        count("*").alias("copies"),
    )
    sets = materialize_as_table(sets)
    duplicates = sets.filter(col("copies") > 1).select("fingerprint", "node")
    return sets, shuffle_join(valid_sketches, duplicates, "fingerprint").select(
        "node", col("doc_id").alias("other")
    )


def _find_candidate_buckets(sets: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the members of each multi-node LSH bucket (`group`). A node's `centrality` sums its buckets' sizes."""
    band_size = minhash.band_size
    band_starts = sequence(lit(1), lit(minhash.hashes - band_size + 1), lit(band_size))
    banded = sets.withColumn("band", explode(band_starts)).select(
        xxhash64("band", substring("signature", col("band"), band_size)).alias("group"),
        "node",
        "bytes",
    )
    members = shuffle_join(
        banded, banded.groupBy("group").count().filter(col("count") > 1), "group"
    )
    centrality = F.sum("count").over(Window.partitionBy("node"))
    return materialize_as_table(
        members.select("group", "node", "bytes", centrality.alias("centrality"))
    )


def _build_star_groups(buckets: DataFrame) -> DataFrame:
    """Group each node with its leader, the most central node across its buckets. Leaders get `side` 1, the rest 0."""
    leaders = buckets.groupBy("group").agg(
        F.max(struct("centrality", "node", "bytes")).alias("leader")
    )
    assignments = (
        shuffle_join(buckets, leaders, "group")
        .groupBy("node", "bytes")
        .agg(F.max("leader").alias("leader"))
    )
    endpoints = array(struct("node", "bytes"), struct("leader.node", "leader.bytes"))
    followers = assignments.filter(col("node") != col("leader.node"))
    members = followers.select(col("leader.node").alias("group"), inline(endpoints))
    return materialize(
        members.distinct().withColumn(
            "side", (col("node") == col("group")).cast("long")
        )
    )


def _explode_edge_endpoints(links: DataFrame) -> DataFrame:
    return links.select("group", explode(array("node", "other")).alias("node"))


def _with_component_labels(members: DataFrame, components: DataFrame) -> DataFrame:
    joined = shuffle_join(members, components, "node", "left")
    return materialize(
        joined.select(
            "group", "node", "bytes", coalesce("component", "node").alias("side")
        )
    )


def near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` (the lowest id in its component) and `kept` flag.

    Texts that are null or contain no words have no shingles and are never linked. Rows with a null id are not linked
    either; they have a null component and are kept. Rows that share an id share a component, which includes the links
    of all their texts. Other columns are ignored, and an empty input produces an empty result.

    Args:
        block_bytes: Approximate bytes of text in each of the two blocks that a task compares.
    """
    texts = docs.select(integer_id(), text_or_empty().alias("text"))
    sketched = texts.withColumn(
        "sketch", apply_arrow_udf(col("text"), minhash.sketch, SKETCH_SCHEMA)
    )
    sketches = materialize_as_table(
        sketched.select("doc_id", octet_length("text").alias("bytes"), "sketch.*")
    )
    sets, duplicate_links = _deduplicate_sets(sketches)
    buckets = _find_candidate_buckets(sets, minhash)

    signature_comparison = Comparison(
        sets.select("node", col("signature").alias("payload")),
        signatures_of,
        partial(SignatureFilter, min_agreement=minhash.min_agreement),
    )
    jaccard_comparison = Comparison(
        texts.toDF("node", "payload"),
        minhash.shingle_sets,
        partial(JaccardVerifier, min_percent=minhash.min_percent),
    )

    star_groups = _build_star_groups(buckets)
    matched_nodes = _explode_edge_endpoints(
        find_cross_side_links(star_groups, signature_comparison, block_bytes)
    )
    candidates = shuffle_join(
        star_groups, matched_nodes, ["group", "node"], "left_semi"
    )
    star_links = find_cross_side_links(
        materialize(candidates), jaccard_comparison, block_bytes
    ).drop("group")
    initial_components = materialize(
        connected_components(star_links.union(duplicate_links), "node", "other")
    )

    labelled = _with_component_labels(buckets, initial_components)
    neighbourhoods = connected_components(
        find_cross_side_links(labelled, signature_comparison, block_bytes),
        "node",
        "other",
    )
    neighbours = shuffle_join(
        labelled.drop("group").distinct(), neighbourhoods.toDF("node", "group"), "node"
    )
    remaining_links = find_cross_side_links(
        materialize(neighbours), jaccard_comparison, block_bytes
    ).drop("group")

    components = connected_components(
        remaining_links.union(initial_components), "node", "other"
    ).toDF("doc_id", "component_id")
    component = coalesce("component_id", "doc_id")
    return shuffle_join(
        sketches.select("doc_id", "n_shingles"), components, "doc_id", "left"
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group, preserving all columns.

    If several rows share that id, only one is kept. All rows with a null id are kept.
    """
    groups = near_duplicate_groups(docs, minhash).filter(col("doc_id").isNotNull())
    id_counts = groups.groupBy("doc_id", "kept").count()
    duplicate_ids = materialize(id_counts.filter(~col("kept") | (col("count") > 1)))
    unique_docs = docs.join(
        lookup_table(duplicate_ids.select("doc_id")), "doc_id", "left_anti"
    )
    shared_id_docs = docs.join(
        lookup_table(duplicate_ids.filter("kept").select("doc_id")),
        "doc_id",
        "left_semi",
    )
    rank_col = make_temp_column_name()
    ranked = shared_id_docs.withColumn(
        rank_col, row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    )
    return unique_docs.union(ranked.filter(col(rank_col) == 1).drop(rank_col)).select(
        *map(named, docs.columns)
    )
