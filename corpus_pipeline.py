"""Build a tokenised training mix from raw documents: filter, deduplicate documents and passages, mix and encode.

Each stage consumes the output of the previous one. All but the last return the ``documents``
schema and drop any extra columns. Null text is treated as empty, text is never truncated, and
empty input produces empty output. The three middle stages are keyed on ``doc_id``: they drop rows
with a null ID and deduplicate on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from sheettrail.llm import bpe, jaccard, mixing, passages, queries
from sheettrail.llm.steps import deduplicate_by_key, settle, workspace
from sheettrail.llm.vocabulary import resolve_vocabulary_path

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
# A repeated passage is removed if it meets either threshold, so byte length is irrelevant above fifty words.
PASSAGE_BYTES = 250
PASSAGE_WORDS = 51


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows that pass the quality classifier, which is trained on the ``labels`` table in ``sf_dir``."""
    scored_df = queries.with_quality(
        docs.select(*COLUMNS), queries.read_table(spark, sf_dir, "labels")
    )
    return scored_df.filter("predicted = 1").select(*COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` in each near-duplicate group. Documents with no words are never grouped."""
    docs = deduplicate_by_key(docs.select(*COLUMNS), "doc_id")
    return jaccard.deduplicate_by_group(docs, jaccard.find_near_duplicate_groups(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages and recompute ``n_chars``. Drop documents whose entire text is removed."""
    docs = deduplicate_by_key(docs.select(*COLUMNS), "doc_id")
    deduplicated_df = passages.remove_repeated_passages(
        docs, min_bytes=PASSAGE_BYTES, min_words=PASSAGE_WORDS, whole_characters=True
    )
    is_modified = size("spans") > 0
    remaining_text = col("kept").cast("string")
    updates = {"text": remaining_text, "n_chars": length(remaining_text)}
    updated_df = deduplicated_df.withColumns(
        {
            name: when(is_modified, expr).otherwise(col(name))
            for name, expr in updates.items()
        }
    )
    return updated_df.filter(~is_modified | (length("kept") > 0)).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the training mix, emitting zero to two copies of each."""
    docs = deduplicate_by_key(docs.select(*COLUMNS), "doc_id")
    return mixing.mix_documents(docs, queries.training_mix())


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row, including copies, as ``token_ids``, with digests of the IDs and of the decoded bytes."""
    tokeniser = bpe.ByteBpe(resolve_vocabulary_path(queries.BYTE_RANKS))
    decoded_df = bpe.round_trip(docs.select(*COLUMNS), tokeniser)
    return decoded_df.select(
        "doc_id", "n_tokens", *queries.token_digests(), "lang", "source", "token_ids"
    )


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("byte_level_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each as Parquet in the shared directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with workspace(docs, "corpus") as materialize:
        for _, stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return settle(final_stage(spark, docs, sf_dir))
