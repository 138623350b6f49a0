"""The corpus operators applied to whole tables, with production parameters.

Each function takes ``(spark, sf_dir)``, reads ``documents``, ``pages``,
``labels`` or ``benchmark`` there, and returns one row per document, piece or page.  Long
texts are reduced to digests, so results stay small and comparable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.byte_passages import earlier_byte_passages
from tallyline.llm.decontaminate import benchmark_matches
from tallyline.llm.filter_audit import failure_counts, filter_interactions
from tallyline.llm.importance import resampled_documents
from tallyline.llm.katz import katz_scores
from tallyline.llm.minhash_groups import near_duplicate_groups
from tallyline.llm.packing import most_pieces, pack, token_pieces
from tallyline.llm.private_data import KINDS, private_spans
from tallyline.llm.quality_rules import ledger, passes
from tallyline.llm.similarity_join import linked_documents
from tallyline.llm.token_sections import tokens_per_section
from tallyline.llm.url_filter import judge_urls
from tallyline.llm.word_passages import repeated_word_passages

END_ID = 2
SEQUENCE = 4096


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _removed(spans: str = "removed") -> Column:
    return F.aggregate(spans, F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"]).alias("n_removed")


def word_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words left after removing every passage of 35 words that occurs more than once."""
    r = repeated_word_passages(_table(spark, sf_dir, "documents"), window=35)
    return r.select("doc_id", "n_words", _removed(), F.sha2("text", 256).alias("kept_sha256"))


def byte_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes left after removing every 100-byte string that already started earlier."""
    r = earlier_byte_passages(_table(spark, sf_dir, "documents"), length=100)
    spans = F.size("removed").cast("bigint").alias("n_spans")
    return r.select("doc_id", "n_bytes", _removed(), spans, F.sha2("kept", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Katz trigram score of every document, learning from all but one hash class in seven."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    r = katz_scores(_table(spark, sf_dir, "documents"), learn=~held_out, order=3)
    return r.select(
        "doc_id",
        (~F.col("learned")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        F.col("add_one_score").alias("base_score"),
        "score",
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of every tokenized document lies in sequences of 4096 tokens."""
    docs = _table(spark, sf_dir, "documents")
    pieces = token_pieces(docs, tokenizer_file("word_bpe_49k.json"), END_ID, SEQUENCE)
    pieces = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return pack(pieces, most_pieces(docs, SEQUENCE), SEQUENCE)


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and all spans, those of revealing words included."""
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return private_spans(_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *map(count, KINDS),
        F.sha2(text("base"), 256).alias("base_sha256"),
        F.concat_ws(",", *[F.when(F.size(c) > 0, text(c)) for c in ("base", "revealing")]).alias("spans"),
    )


def quality_ledger(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measurements and failed rules of every document, and whether the current policy keeps it."""
    return ledger(_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~passes("base")).alias("base_failed"),
        passes("v1").alias("kept"),
        "failed",
    )


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page's address is allowed, by host rules and else by its vocabulary."""
    return judge_urls(_table(spark, sf_dir, "pages"))


def section_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every paragraph of every document, each document encoded once."""
    return tokens_per_section(_table(spark, sf_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items that occur in documents, exactly or nearly."""
    return benchmark_matches(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents connected by sets of four-word shingles at least 85 % similar."""
    return linked_documents(_table(spark, sf_dir, "documents"), n=4, percent=85)


def documents_like_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quarter of the documents, drawn more often the more they look like the benchmark's texts."""
    return resampled_documents(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"), percent=25)


def filter_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What five filters remove from each language in every order they could run in."""
    return filter_interactions(failure_counts(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels")), "ABCDE")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents connected by sets of two-word shingles at least 80 % similar, and which one to keep."""
    return near_duplicate_groups(_table(spark, sf_dir, "documents"), n=2, percent=80)
