"""The operators of this subpackage applied to the tables of a data folder.

Each function takes a session and a folder of Parquet tables (``documents``, ``labels``, ``pages``,
``embeddings``), works on every row of the tables it names and returns one DataFrame.  Token
counts and packing need a folder of tokenizer files, taken from the environment variable
``TOKENIZER_DIR`` unless given.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from propensity.llm import (license_scan, merge_pieces, nearest_neighbours, packing, quality_rules, ranked_search, simhash,
                            token_counts, toxicity, url_filter, vector_codes, web_archives)
from propensity.llm.license_texts import LICENSE_TEXTS
from propensity.llm.url_filter import Rule
from propensity.sources.tables import materialize, scratch_path

TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
SEQUENCE_END = 1
URL_RULES = [
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_path(tokenizer_dir: str | None, name: str = TOKENIZER) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fifth that no training looks at."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    return toxicity.train_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, with the sentences that cause it.

    Returns ``doc_id, held_out, score, predicted, sentences``.  The model learns only from labels of documents that
    are not held out.
    """
    docs = table(spark, data_dir, "documents")
    scored = toxicity.score_toxicity(docs, toxicity_model(docs, table(spark, data_dir, "labels")))
    return scored.select(F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "sentences")


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into training sequences of at most 2048 tokens, one row per piece."""
    pieces = packing.pack_documents(table(spark, data_dir, "documents"), tokenizer_path(tokenizer_dir), SEQUENCE_END)
    return pieces.withColumnRenamed("id", "doc_id")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-copy group of every document: ``doc_id, fingerprint, component_id``.

    Fingerprints of 4-word shingles link at 4 or fewer differing bits.
    """
    groups = simhash.near_copy_groups(table(spark, data_dir, "documents"), shingle_words=4, max_distance=4)
    return groups.select(F.col("id").alias("doc_id"),
                         F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def labelled_statistics(measured: DataFrame, labels: DataFrame) -> DataFrame:
    """Text statistics of the documents with a quality label; the language is the stratum."""
    return measured.join(labels.select("doc_id", "quality"), "doc_id").select("statistics", "stratum", "quality")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and quality verdict of every document.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept``.  The cutoffs
    are certified per language on all documents with a quality label.
    """
    measured = materialize(quality_rules.with_text_statistics(table(spark, data_dir, "documents")).select(
        "row.doc_id", F.coalesce("row.lang", F.lit("")).alias("stratum"), "statistics"), "quality-statistics")
    cutoffs = quality_rules.certify_cutoffs(labelled_statistics(measured, table(spark, data_dir, "labels")))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    statistics = F.col("statistics")
    return measured.select("doc_id", *[f"statistics.{c}" for c in counts],
                           quality_rules.base_failed(statistics).alias("base_failed"),
                           quality_rules.passes_rules(statistics, F.col("stratum"), cutoffs).alias("kept"))


def archived_pages(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """All pages written to web archives, made seekable and read back.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to, archive, offset``.  Of pages with equal
    payloads the one with the smallest id is a response and the others revisit it.  The archives stay in ``folder``,
    by default a new one in the cluster's shared folder.
    """
    folder = folder or scratch_path(spark, "archives")
    records = web_archives.write_archives(table(spark, data_dir, "pages"), folder)
    index = web_archives.normalise_archives(web_archives.first_copies(records), folder)
    return web_archives.read_members(index).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "archive",
        "offset")


def token_count_report(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    counts = token_counts.count_tokens(table(spark, data_dir, "documents"), tokenizer_path(tokenizer_dir))
    return counts.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens",
                         (F.col("n_tokens") > 512).alias("over_limit"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth embedding: ``query_id, rank, vec_id, score``."""
    vectors = table(spark, data_dir, "embeddings")
    found = nearest_neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"), 10)
    return found.withColumnRenamed("id", "vec_id")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every document: ``doc_id, notices``."""
    return license_scan.scan_licenses(table(spark, data_dir, "documents"), LICENSE_TEXTS).withColumnRenamed("id", "doc_id")


def piece_encodings(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document as SentencePiece ids under merge dropout, decoded again.

    Returns ``doc_id, pieces, n_pieces, restored``; ``restored`` tells whether decoding gives the text back.
    """
    docs, model = table(spark, data_dir, "documents"), tokenizer_path(tokenizer_dir, PIECE_MODEL)
    return merge_pieces.encode_texts(docs, model, dropout=0.1, seed=1).select(
        F.col("id").alias("doc_id"), "pieces", F.size("pieces").alias("n_pieces"), "restored")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block for every page's address: ``page_id, host, path, rule, verdict, block_score``."""
    return url_filter.judge_urls(table(spark, data_dir, "pages"), URL_RULES).withColumnRenamed("id", "page_id")


#: Copies of each label's total, so that rows of a frequent label meet it in as many tasks.
LABEL_COPIES = 16


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding as four one-byte codes: ``vec_id, code, error, label_error, codebooks_sha256``.

    ``code`` is in hexadecimal, ``error`` the squared distance to what it stands for and ``label_error`` the sum over the
    embeddings of one label.  The digest is that of all codebook numbers, joined by commas.
    """
    found, books = vector_codes.encode_vectors(table(spark, data_dir, "embeddings"))
    numbers = "" if books is None else ",".join(map(str, books.entries.ravel().tolist()))
    digits = F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0"))
    coded = found.select("row.vec_id", F.array_join(digits, "").alias("code"), "error", F.struct("row.label").alias("group"),
                         F.pmod(F.xxhash64("row.vec_id"), F.lit(LABEL_COPIES)).alias("copy"))
    totals = coded.groupBy("group").agg(F.sum("error").alias("label_error")).withColumn(
        "copy", F.explode(F.array(*map(F.lit, range(LABEL_COPIES)))))
    return coded.join(totals, ["group", "copy"]).select(
        "vec_id", "code", "error", "label_error",
        F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best: ``item_id, rank, doc_id, score``."""
    found = ranked_search.search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), 50)
    return found.toDF("item_id", "rank", "doc_id", "score")
