"""Jobs over a folder of tables, one per operator: each reads its whole table and returns compact results."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from feedcheck.llm import benchmark_overlap, language_model, near_vectors, packing, piece_coding, repeated_passages, secret_scan, similar_documents, text_search, token_alignment, toxicity, url_filter, vector_search
from feedcheck.llm.words import bound_batches

END_ID = 1  # token id behind every document
LONGEST_SEQUENCE = 2048

#: Which hosts and paths a crawl takes or leaves; the longest rule that fits a url wins.
URL_RULES = [
    url_filter.Rule("allow", "com", "/"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    bound_batches(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(doc_id: str, folds: int) -> F.Column:
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(folds))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; one fold of three is never learned from."""
    documents, held_out = _table(spark, tables_dir, "documents"), F.coalesce(_fold("doc_id", 3) == 1, F.lit(False))
    model = toxicity.fit(documents, _table(spark, tables_dir, "labels").where(~held_out))
    scored = toxicity.score_documents(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), F.col("is_toxic").cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as power-of-two sequences of at most 2048 tokens, with a checksum of each one's ids."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = packing.pack_documents(_table(spark, tables_dir, "documents"), file, end_id=END_ID, longest=LONGEST_SEQUENCE)
    return packed.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", F.lit(0).cast("long").alias("offset"), "bucket")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 largest integer inner products for every twentieth embedding, against all others."""
    rows = vector_search.finite_vectors(_table(spark, tables_dir, "embeddings"), "embedding")
    scaled = rows.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("vector"))
    return vector_search.top_inner_products(scaled, scaled.where("vec_id % 20 = 0"), 20)


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings of one label with a cosine of 0.98 or more: links per vector and their groups."""
    return near_vectors.link_vectors(_table(spark, tables_dir, "embeddings"), cosine=0.98)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts per format, a digest of their spans, and all spans as text."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = secret_scan.find_secrets(documents, secret_scan.fit(secret_scan.labelled_samples(documents)))
    count = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    formats = F.filter("secrets", lambda x: x["kind"] != "random")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(joined(formats), 256).alias("base_sha256"), joined("secrets").alias("spans"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, and by which rule."""
    ruled = url_filter.apply_rules(_table(spark, tables_dir, "pages").select("page_id", "url"), URL_RULES)
    return url_filter.judge_urls(ruled, url_filter.fit(ruled)).select("page_id", "host", "path", "rule", "verdict", "block_probability")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words left of every document once passages of 35 words that occur twice are gone, with a digest of them."""
    kept = repeated_passages.remove_repeats(_table(spark, tables_dir, "documents").select("doc_id", "text"), window=35)
    spaced = F.btrim(F.regexp_replace(F.coalesce("kept_text", F.lit("")), r"[\x20\x09-\x0D]+", " "), F.lit(" "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(spaced, 256).alias("kept_sha256"))


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 0.8 of their five-word n-grams."""
    return similar_documents.join_similar(_table(spark, tables_dir, "documents"), length=5, percent=80).drop("row_key", "group")


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The three best piece segmentations of every document, and whether decoding the best gives its text back."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = piece_coding.encode_texts(_table(spark, tables_dir, "documents").select("doc_id", "text"), file, n=3)
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return piece_coding.decode_texts(encoded, file).select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", "piece_score", "others", same.alias("round_trip"))


def text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document; one fold of five is never learned from."""
    documents = _table(spark, tables_dir, "documents").withColumn("held_out", _fold("doc_id", 5) == 1)
    return language_model.score_texts(documents, "held_out")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that stand in a passage of a benchmark item, with a digest of the items."""
    found = benchmark_overlap.find_benchmark_words(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def benchmark_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item's terms best."""
    items = _table(spark, tables_dir, "benchmark").select(F.col("item_id").alias("query_id"), "text")
    return text_search.top_documents(_table(spark, tables_dir, "documents"), items, 20).withColumnRenamed("query_id", "item_id")


def aligned_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level tokenizer and of a piece model cover every document."""
    files = (os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return token_alignment.align_tokens(_table(spark, tables_dir, "documents"), *files)
