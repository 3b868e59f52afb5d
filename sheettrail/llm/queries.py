"""Queries that run each corpus operator with production parameters on a full table in a Parquet dataset directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, make_valid_utf8, sha2, size

from sheettrail.frames import new_scratch_path
from sheettrail.llm import (
    bpe,
    jaccard,
    mixing,
    neighbours,
    passages,
    quality,
    quotes,
    token_files,
    top_k,
    urls,
)
from sheettrail.llm.batches import text_bytes
from sheettrail.llm.vocabulary import resolve_vocabulary_path

BYTE_RANKS = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
SOURCE_WEIGHTS = (5, 2, 1)
# Word count at which a document gets half the sampling preference of a very long document.
STUB_WORDS = 50
URL_RULES = (
    urls.UrlRule(urls.ALLOW, "org", "/"),
    urls.UrlRule(urls.BLOCK, "example.org", "/es/"),
    urls.UrlRule(urls.BLOCK, "example.org", "/en/1"),
    urls.UrlRule(urls.ALLOW, "com", "/fr/"),
    urls.UrlRule(urls.BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings``, ``pages`` or ``conversations`` table."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def exact_top_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 integer inner products for each vector whose id is divisible by 100."""
    embeddings = read_table(spark, folder, "embeddings")
    return top_k.top_inner_products(
        embeddings, embeddings.filter("vec_id % 100 = 0"), 10
    )


def byte_bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return digests of the token ids and the decoded bytes."""
    tokenizer = bpe.ByteBpe(resolve_vocabulary_path(BYTE_RANKS, tokenizer_dir))
    encoded = bpe.round_trip(read_table(spark, folder, "documents"), tokenizer)
    return encoded.select("doc_id", "n_tokens", *token_digests())


def token_file_offsets(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, read them back, and return each document's offset, length and checksum."""
    encoder = token_files.TokenEncoder(
        resolve_vocabulary_path(WORD_TOKENIZER, tokenizer_dir), END_ID, by_word=True
    )
    output_path = new_scratch_path(spark, "tokens")
    token_files.write_token_files(
        read_table(spark, folder, "documents"), output_path, encoder
    )
    stored = token_files.read_token_files(spark, output_path)
    return stored.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to a tree model trained on the rules and seed words."""
    pages = read_table(spark, folder, "pages")
    classified = urls.classify_urls(
        pages, URL_RULES, urls.fit_url_model(urls.seed_labels(pages, URL_RULES))
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents by linking pairs whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return jaccard.find_near_duplicate_groups(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's number of copies in the training mix, with its source's size and target."""
    return mixing.plan_mix(read_table(spark, folder, "documents"), training_mix())


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with rules fitted on 80% of the labels; the other 20% are flagged ``held_out``."""
    scored = with_quality(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def repeated_passages(
    spark: SparkSession,
    folder: str,
    *,
    with_text: bool = False,
    strict_words: int | None = None,
) -> DataFrame:
    """Remove duplicate passages of 400 bytes or more, and return per-document counts and a digest of the remainder.

    ``with_text`` adds the remaining content as ``text``. A removal may split a multi-byte character. The
    resulting invalid UTF-8 appears in ``text`` as U+FFFD, while the counts and digest use the raw bytes.

    ``strict_words`` also removes from ``text`` duplicates of that many words that are under 400 bytes. The counts
    and digest still reflect only the byte-based removal, so ``text`` can be shorter than they indicate.
    """
    documents = read_table(spark, folder, "documents")
    n_bytes = length(text_bytes()).cast("long")
    report = passages.remove_repeated_passages(
        documents, strict_words=strict_words
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        make_valid_utf8(
            col("strict_kept" if strict_words else "kept").cast("string")
        ).alias("text"),
    )
    return report if with_text else report.drop("text")


def chats(spark: SparkSession, folder: str) -> DataFrame:
    """Render all conversations as reply-ordered chats with quoted text removed."""
    return quotes.render_chats(
        quotes.thread_messages(read_table(spark, folder, "conversations"))
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 5 cosine neighbours, at a calibrated recall of 0.95, of each vector whose id is divisible by 50."""
    embeddings = read_table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 50 = 0"), 5
    )


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set, whose labels are never used for training."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def with_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score documents with quality rules fitted on the labels outside the holdout set."""
    return quality.score_quality(
        documents, quality.fit_quality_rules(documents, labels.filter(~is_held_out()))
    )


def training_mix() -> mixing.MixConfig:
    """Configure a mix with a budget of 150% of all words, at most two copies per document, and stubs downweighted."""
    length_weight = col("size") / (col("size") + STUB_WORDS)
    return mixing.MixConfig(
        SOURCE_WEIGHTS, budget=1.5, most_copies=2, preference=length_weight
    )


def token_digests() -> list[Column]:
    """Return SHA-256 digest columns for ``token_ids`` and the ``decoded`` bytes."""
    return [
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]
