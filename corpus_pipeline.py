"""From raw documents to token ids: filter, deduplicate, decontaminate, encode.

Each stage takes the documents its predecessor kept.  All but the last return the
columns of the documents table; `run` writes each stage's result to the shared folder
and reads it back for the next.

Every stage takes an empty table, and columns of any other names.  Rows that share an id are
one document where documents are compared, and stay or go together there; the first stage
judges them row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsmith.llm import decontamination, pieces
from feedsmith.llm.jaccard_join import jaccard_components
from feedsmith.llm.line_dedup import drop_repeated_lines
from feedsmith.llm.quality import apply_quality_rules
from feedsmith.llm.queries import model_path
from feedsmith.llm.storage import stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the base rules and every cutoff certified on the labels; null texts have no words and go."""
    judged = apply_quality_rules(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return judged.where("kept").select("row.*")


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without lines that an earlier document has; documents with nothing else go.

    Null texts, and rows with a null id, stay as they are.
    """
    cleaned = drop_repeated_lines(docs).where((F.size("dropped") == 0) | (F.trim(F.replace("text", F.lit("\n"))) != ""))
    changed = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.size("dropped") == 0, F.col("row.n_chars")).otherwise(
            F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*[changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each component of near duplicates, the document with the smallest id.

    Null and blank texts are nobody's duplicates; rows with a null id stay.
    """
    repeats = jaccard_components(docs).where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(stored(repeats, "near-duplicates"), "doc_id", "left_anti").select(*docs.columns)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which benchmark passages take less than a twentieth of the words; null ids and texts stay."""
    index = decontamination.build_index(docs)
    matches = decontamination.search_index(index, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), slop=0)
    found = decontamination.contamination(index, matches).where("contaminated").select("doc_id").distinct()
    return docs.join(stored(found, "contaminated"), "doc_id", "left_anti").select(*docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each remaining text, checked by decoding them; null for a null text."""
    encoded = pieces.encode(docs.select("doc_id", "text"), pieces.load_model(model_path()))
    return encoded.select("row.doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), "round_trip")


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", remove_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("decontamination", remove_contaminated),
    ("encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of `sf_dir`."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "pipeline")
    return docs
