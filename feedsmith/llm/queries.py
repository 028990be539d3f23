"""Each operator applied to a whole table of a tables directory, with its usual settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsmith.llm import decontamination, manifest, pieces, vector_codes
from feedsmith.llm.class_ngrams import score_documents
from feedsmith.llm.jaccard_join import jaccard_components
from feedsmith.llm.line_dedup import drop_repeated_lines
from feedsmith.llm.pii import personal_data
from feedsmith.llm.quality import apply_quality_rules
from feedsmith.llm.sharding import assign_shards
from feedsmith.llm.storage import stored
from feedsmith.llm.urls import judge_urls

BASE_KINDS = ["email", "ip", "card", "phone"]
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
MANIFEST_FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def model_path() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document: counts by kind, a digest of the base kinds, and all spans."""
    found = personal_data(_table(spark, tables_dir, "documents").select("doc_id", "text"))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kinds(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    base = of_kinds(*BASE_KINDS)
    counts = [F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select("row.doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SentencePiece ids of each document's text, and whether they decode to it exactly."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return pieces.encode(docs, pieces.load_model(model_path())).select(
        "row.doc_id", F.size("ids").cast("long").alias("n_tokens"), "round_trip", "ids")


def document_language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probabilities of each document; a seventh of the documents, by id, is kept out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_documents(_table(spark, tables_dir, "documents"), held_out)


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's text without lines that an earlier document, or an earlier place in it, already has."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("row.doc_id", F.size("dropped").cast("long").alias("n_dropped"), "dropped", "text")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of each document's words repeat 13-word windows of benchmark items, and of which items."""
    index = decontamination.build_index(_table(spark, tables_dir, "documents"))
    matches = decontamination.search_index(index, _table(spark, tables_dir, "benchmark"))
    found = decontamination.contamination(index, matches)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated",
        F.size("near_items").cast("long").alias("n_near_items"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of each document's text and whether the quality rules keep it."""
    judged = apply_quality_rules(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"),
                                 carry=["doc_id"])
    return judged.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "failed_rules")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's component of near duplicates: five-word shingles, Jaccard similarity 0.8 or more."""
    return jaccard_components(_table(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forty shards of near-equal bytes; shards of other numbers are not derived from them."""
    return assign_shards(_table(spark, tables_dir, "documents"), shards=40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to fetch each page's url, by the rules or, where none fits, by the character models."""
    judged = judge_urls(_table(spark, tables_dir, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("row.page_id", "host", "path", "rule", "verdict", "score")


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's place in the Merkle manifest, and whether a copy of the row passes for it.

    A third of the copies, by id, has been tampered with: their texts are lower-cased (A-Z).
    """
    docs = _table(spark, tables_dir, "documents")
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    fields = {field: F.col(field) for field in MANIFEST_FIELDS} | {"text": lowered}
    copy = F.when(tampered, manifest.record_digest(*fields.values()))
    found = manifest.build_manifest(docs, MANIFEST_FIELDS, "lang", "doc_id", carry=[F.col("doc_id"), copy.alias("copy")])
    folded = manifest.folded_root(F.coalesce("row.copy", "leaf"), F.col("path"))
    return (found.select("row.doc_id", "leaf", "subroot", "root", manifest.path_digest(F.col("path")).alias("proof_sha256"),
                         folded.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def vector_codes_of_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight-byte codes of all embeddings, and the error that each code and each label has."""
    vectors = _table(spark, tables_dir, "embeddings")
    books = vector_codes.train_codebooks(vectors, "vec_id", "embedding")
    codes = stored(vector_codes.encode_vectors(vectors, books, "embedding", ["vec_id", "label"]).where("code is not null")
                   .select("row.*", "code", "error"), "vector-codes")
    of_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(of_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books.digest() if books else None).alias("codebooks_sha256"))
