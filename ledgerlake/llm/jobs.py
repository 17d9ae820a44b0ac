"""Corpus jobs over a data folder: each reads whole tables and returns one row per document, page or piece.

``tokenizers`` names the folder of tokenizer files; it defaults to the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import decontaminate, embedding_join, language, lexical_search, line_dedup, packing, quality_rules, simhash, token_shards, toxicity, warc
from ledgerlake.llm.tables import stored
from ledgerlake.session import run_folder
from ledgerlake.sources.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
# The id that closes a document in token streams.
END_ID = 2
SEQUENCE_TOKENS = 2048
SHARD_SEQUENCES = 8192
TOXIC_FROM = 0.7


def word_tokenizer(tokenizers: str | None = None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)


def fold(id_col: str, folds: int) -> Column:
    """The fold of a row, from the CRC-32 of its id as text; rows without an id are in fold 0."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds, F.lit(0))


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document: doc_id, held_out, lang_pred, score, rejected. Documents of fold 0 of 5 are held
    out of the training sample."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold("doc_id", 5) == 0
    model = language.train(language.sample_texts(docs.filter(~held_out)))
    rows = docs.select("doc_id", held_out.alias("held_out"), "text")
    return language.identify(rows, model).select("doc_id", "held_out", "lang_pred", "score", "rejected")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document: doc_id, held_out, score, predicted. Documents of fold 1 of 3 are held out of the
    training sample."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold("doc_id", 3) == 1
    weights = toxicity.train(toxicity.sample_texts(docs, read_table(spark, data_dir, "labels").filter(~held_out)))
    scored = toxicity.score(docs.select("doc_id", held_out.alias("held_out"), "text"), weights)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that stand, exactly or within two edits, in an earlier one: doc_id, text,
    lines_removed."""
    return line_dedup.dedup_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes every page to WARC archives, then reads them back: page_id, payload_bytes, payload_digest, record_type,
    refers_to."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", F.encode("html", "UTF-8").alias("payload"))
    folder = run_folder(spark, "page-archives")
    warc.write_warc(pages, folder)
    page = lambda c: F.expr(f"try_cast(regexp_extract({c}, '^<urn:page:(.*)>$', 1) as bigint)")
    return warc.read_warc(spark, folder).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measurements and failed rules of every document, stored, so that policies and ablations never measure a text
    again."""
    return stored(quality_rules.ledger(read_table(spark, data_dir, "documents")), run_folder(spark, "quality"), "ledger")


def judge_quality(spark: SparkSession, data_dir: str, policy: str = "2024-2") -> DataFrame:
    """The verdict of a policy on every document, and what it rests on: doc_id, counts, base_failed, kept, n_lines and
    failed (rule bits)."""
    rows = quality_ledger(spark, data_dir)
    base = quality_rules.fails("base")
    found = rows.withColumns({"base_failed": base, "kept": ~base & ~quality_rules.fails(policy)})
    last = ["base_failed", "kept", "n_lines", "failed"]
    return found.select(*[c for c in found.columns if c not in last], *last)


def ablate_quality(spark: SparkSession, data_dir: str, policy: str = "2024-2") -> DataFrame:
    """What each rule of a policy removes from the documents, alone or with others: policy, rule, failed_by_rule,
    only_by_rule."""
    return quality_rules.ablations(quality_ledger(spark, data_dir), policy)


def materialise_training_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents as token sequences to shards in training order, then reads them back: slot, shard,
    position, ids_crc32."""
    docs, folder = read_table(spark, data_dir, "documents"), run_folder(spark, "token-shards")
    sequences = token_shards.cut_sequences(docs, word_tokenizer(), END_ID, SEQUENCE_TOKENS)
    token_shards.write_shards(sequences, folder, key=20240229, shard_rows=SHARD_SEQUENCES)
    return token_shards.list_slots(spark, folder, 2 * SEQUENCE_TOKENS, SHARD_SEQUENCES)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens: doc_id, start, length, ids_crc32, doc_tokens, sequence_id,
    offset of each piece."""
    pieces = packing.pack(read_table(spark, data_dir, "documents"), word_tokenizer(), END_ID)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark: doc_id, n_words, n_hit, n_items, items_sha256, contaminated,
    near_items."""
    found = decontaminate.contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "near_items",
    )


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document: doc_id, fingerprint, component_id."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def search_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item: item_id, rank, doc_id, score."""
    return lexical_search.search_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def find_similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.9 or more: vec_id, n_links, component_id, kept."""
    return embedding_join.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
