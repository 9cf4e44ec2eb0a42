"""Queries that run each corpus operator on a directory of tables and return compact results for comparing runs.

The tables are Parquet files or directories: `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id,
toxic), `benchmark` (item_id, text), `pages` (page_id, url, html) and `embeddings` (vec_id, embedding).
"""

import os
from collections.abc import Sequence
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    crc32,
    get,
    length,
    lit,
    sha2,
)

from tillscope.llm import (
    decontamination,
    html_extraction,
    html_practice,
    lexical_search,
    mixing,
    near_duplicates,
    personal_data,
    pieces,
    sanitisation,
    sharding,
    token_files,
    top_k,
    toxicity,
    warc,
)
from tillscope.llm.expressions import text_or_empty
from tillscope.llm.manifest import Manifest, compute_root_from_proof
from tillscope.llm.minhash import MinHash
from tillscope.llm.piece_model import PieceModel
from tillscope.llm.subwords import SubwordClassifier
from tillscope.scaling.scratch import materialize_as_table, new_scratch_dir

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 1


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file. The directory defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def load_reference_sql(name: str) -> str:
    """Load the packaged DuckDB query that defines the expected result of the function called `name`."""
    return (
        resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )


def packed_tokens(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents to token files, and read back each one's start offset, token count and checksum."""
    target_dir = output_dir or new_scratch_dir(spark, "tokens")
    docs = read_table(spark, input_dir, "documents")
    token_files.write_token_files(
        docs,
        target_dir,
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
        END_OF_DOCUMENT_ID,
    )
    stored = token_files.read_token_files(spark, target_dir, as_bytes=True)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def sentence_pieces(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return its token count and digests of the ids and the decoded text."""
    model = PieceModel(resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    return pieces.encode_and_decode(
        read_table(spark, input_dir, "documents"), model
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit weights on the built-in training pages and on pages labelled by markup, and extract each page's main text."""
    pages = read_table(spark, input_dir, "pages")
    labelled = html_extraction.label_by_markup(pages).union(
        html_practice.build_labelled_pages(spark)
    )
    weights = html_extraction.fit_weights(labelled)
    return html_extraction.extract_main_text(pages, weights).select(
        "page_id", "url", "text", "n_chars"
    )


def archived_pages(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives, and read back each one's payload size, digest and record type."""
    target_dir = output_dir or new_scratch_dir(spark, "archives")
    warc.write_archives(read_table(spark, input_dir, "pages"), target_dir)
    records = warc.read_archives(spark, target_dir).withColumn(
        "payload_bytes", length("payload").cast("long")
    )
    index = materialize_as_table(records.drop("payload", "url", "file"))
    resolved = warc.resolve_revisits(index, ["payload_bytes", "payload_digest"])
    return resolved.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "defect",
    )


def nearest_vectors(
    spark: SparkSession, input_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """For each embedding whose id is divisible by `query_every`, find the `k` others with the highest inner product."""
    vectors = top_k.quantise(read_table(spark, input_dir, "embeddings"))
    return top_k.top_inner_products(
        vectors.filter(col("vec_id") % query_every == 0), vectors, k
    )


def balanced_shards(
    spark: SparkSession,
    input_dir: str,
    n_shards: int = 24,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the documents to `n_shards` byte-balanced shards, and read back each one's location, size and checksum."""
    target_dir = output_dir or new_scratch_dir(spark, "shards")
    stored = sharding.write_document_shards(
        read_table(spark, input_dir, "documents"), target_dir, n_shards
    )
    size = sharding.document_size().alias("size")
    text_crc32 = crc32(text_or_empty().cast("binary")).alias("text_crc32")
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return stored.select(
        "doc_id", size, text_crc32, strategy, "shard", "slot", grown_shard
    )


def personal_data_spans(
    spark: SparkSession, input_dir: str, near_chars: int | None = None
) -> DataFrame:
    """Count each document's PII by kind, and list the spans of both the PII and the revealing terms.

    Every word in a text is scored against that text's PII, unless `near_chars` limits the distance. A term that
    reveals any PII is flagged in every document that contains it.
    """
    docs = read_table(spark, input_dir, "documents").select("doc_id", "text")
    annotated = sanitisation.with_spans(
        docs, strictness=sanitisation.CORPUS_STRICTNESS, near_chars=near_chars
    )
    annotated = annotated.withColumn(
        "base",
        F.filter("spans", lambda span: span["kind"].isin(*personal_data.PATTERNS)),
    )
    counts = (
        (F.size("base") - F.size(array_remove("base.kind", kind)))
        .cast("long")
        .alias(f"n_{kind}")
        for kind in personal_data.PATTERNS
    )
    base_sha256 = sha2(personal_data.spelled(col("base")), 256).alias("base_sha256")
    return annotated.select(
        "doc_id",
        *counts,
        base_sha256,
        personal_data.spelled(col("spans")).alias("spans"),
    )


def duplicate_groups(
    spark: SparkSession, input_dir: str, shingle_words: int = 3, min_percent: int = 85
) -> DataFrame:
    """Assign each document the lowest id in its near-duplicate group, and flag whether it is the one to keep."""
    docs = read_table(spark, input_dir, "documents")
    return near_duplicates.near_duplicate_groups(
        docs, MinHash(shingle_words, min_percent)
    )


def toxicity_model(spark: SparkSession, input_dir: str) -> SubwordClassifier:
    """Train the toxicity classifier on the corpus documents, excluding the held-out labels."""
    labels = read_table(spark, input_dir, "labels").filter(~toxicity.is_held_out())
    return toxicity.fit_toxicity(read_table(spark, input_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score every document for toxicity, and flag those held out from training for evaluation."""
    scored = toxicity.score_toxicity(
        read_table(spark, input_dir, "documents"), toxicity_model(spark, input_dir)
    )
    return scored.select(
        "doc_id", toxicity.is_held_out().alias("held_out"), "score", "predicted"
    )


def benchmark_leaks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of leaked benchmark items and evidence for the top match."""
    docs = read_table(spark, input_dir, "documents").select("doc_id", "text")
    annotated = decontamination.with_leaks(
        docs, read_table(spark, input_dir, "benchmark")
    )
    top_leak = get("leaks", 0)
    share_cols = (
        coalesce(top_leak[name], lit(0.0)).alias(name)
        for name in ("lcs_share", "answer_share")
    )
    summary_cols = (F.size("leaks") > 0).alias("contaminated"), F.size("leaks").alias(
        "n_items"
    )
    return annotated.select(
        "doc_id", *summary_cols, top_leak["item_id"].alias("item_id"), *share_cols
    )


def source_mix(
    spark: SparkSession,
    input_dir: str,
    weights: Sequence[float] = (5, 2, 1),
    max_copies: int = 3,
) -> DataFrame:
    """Plan a corpus-sized data mix, cycling `weights` over the sources, and return each document's allocation."""
    docs = read_table(spark, input_dir, "documents")
    return mixing.plan_mix(
        docs, mixing.cycled_weights(docs, weights), max_copies=max_copies
    ).drop("row_key")


def benchmark_matches(spark: SparkSession, input_dir: str, k: int = 50) -> DataFrame:
    """Rank all documents by BM25 for each benchmark item, and return the top `k`."""
    docs, items = (
        read_table(spark, input_dir, name) for name in ("documents", "benchmark")
    )
    return lexical_search.rank_documents(docs, items, k)


def audited_documents(
    docs: DataFrame, replica: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Write the manifest of `docs`, and verify each document's row in `replica` against the Merkle root."""
    audit = Manifest.write(docs, output_dir).audit(replica)
    computed_root = coalesce(
        "changed_root",
        compute_root_from_proof(col("leaf"), col("sides"), col("siblings")),
    )
    proof_sha256 = sha2(array_join("siblings", ""), 256).alias("proof_sha256")
    report = audit.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        proof_sha256,
        computed_root.alias("folded_root"),
    )
    return report.withColumn("verified", col("folded_root") == col("root"))
