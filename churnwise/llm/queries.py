"""Corpus jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm import block_naming, bottom_k, fragment_join, host_trust, maxent_lm, merkle, mixture, ranked_search, text_rules, token_frames, toxicity, vector_packing, warc_store
from churnwise.llm.scratch import new_folder

URL_RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block")]


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(parts: int = 5) -> Column:
    """A document's part of the data, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which pages may be used, by url rules and by trust that travels along host links."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return host_trust.judge_urls(read(spark, root, "pages"), rules)


def warc_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages with shared payloads stored once, and list the records read back."""
    path = new_folder(spark, "archive")
    records = read(spark, root, "pages").select(F.col("page_id").alias("record_id"), "url", F.col("html").cast("binary").alias("payload"))
    warc_store.write_archive(records, path)
    refers_to = F.regexp_extract(warc_store.header_field("WARC-Refers-To"), "([0-9-]+)>", 1)
    return warc_store.read_archive(spark, path).select(
        F.col("record_id").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        warc_store.header_field("WARC-Type").alias("record_type"),
        refers_to.try_cast("long").alias("refers_to"),
        F.octet_length("record").cast("long").alias("record_bytes"),
    )


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """The documents of each pass that bring form, language and source to their target weights."""
    levels = {"domain": mixture.document_form(F.col("text")), "lang": F.col("lang"), "source": F.col("source")}
    weights = {"domain": {"article": 1.0, "longform": 1.5, "brief": 0.5}}
    return mixture.mix_sources(read(spark, root, "documents"), levels, weights).select("row.doc_id", "row.lang", "row.source", "epoch", "tokens")


def token_file_positions(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files and list where each one lies in the stream of ids."""
    path = new_folder(spark, "token_files")
    token_frames.write_token_files(read(spark, root, "documents"), path, tokenizer("byte_bpe_50k.json"), end_id=2)
    return token_frames.token_positions(token_frames.read_token_files(spark, path))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of equal texts and the document that stays of each."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    digest = F.sha2(F.coalesce("row.text", F.lit("")).cast("binary"), 256)
    return block_naming.exact_groups(docs).select("row.doc_id", "keep_id", "group_size", "kept", digest.alias("text_sha256"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Place every document's tokens in as few sequences of 2048 as best fit finds."""
    capacity = vector_packing.Capacity(tokens=2048)
    pieces = vector_packing.token_pieces(read(spark, root, "documents"), tokenizer("word_bpe_49k.json"), end_id=0, longest=capacity.tokens)
    return vector_packing.pack_pieces(pieces, capacity)


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles, directly or through others."""
    return bottom_k.near_groups(read(spark, root, "documents"), bottom_k.Likeness(words=3, percent=85))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents for toxicity; a fifth of them lends no labels."""
    docs = read(spark, root, "documents")
    model = toxicity.learn_toxicity(docs, read(spark, root, "labels").filter(fold() != 0))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", (fold() == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of all documents, and whether fixed limits and the learned rules keep them."""
    judged = text_rules.judge_texts(read(spark, root, "documents"), read(spark, root, "labels"), columns=["doc_id"])
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("row.doc_id", *(f"stats.{c}" for c in counts), "base_failed", "kept")


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probabilities of all documents under a model learned from four fifths of them."""
    docs = read(spark, root, "documents")
    held_out = F.coalesce(fold() == 1, F.lit(False))
    scored = maxent_lm.score_texts(docs, docs.filter(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def manifest_proofs(spark: SparkSession, root: str) -> DataFrame:
    """Seal all documents in a tree of digests, then see which of a third with changed text its proofs expose."""
    docs = read(spark, root, "documents")
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    changed = F.when(fold(3) == 0, F.translate("text", upper, lower)).otherwise(F.col("text"))
    leaf, altered = (merkle.row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text) for text in (F.col("text"), changed))
    sealed = merkle.dataset_manifest(docs.select("doc_id", "lang", leaf.alias("leaf"), altered.alias("altered")), "lang", "doc_id", "leaf")
    proofs = sealed.select("row.doc_id", "leaf", "subroot", "root", merkle.path_digest(F.col("path")).alias("proof_sha256"),
                           merkle.folded(F.col("row.altered"), F.col("path")).alias("folded_root"))
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))


def shingle_join(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles, with no link missed."""
    return fragment_join.joined_groups(read(spark, root, "documents"), words=4, percent=85)


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that match each benchmark item best by their words."""
    return ranked_search.rank_documents(read(spark, root, "documents"), read(spark, root, "benchmark"))
