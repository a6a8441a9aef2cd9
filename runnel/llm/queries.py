"""Jobs over tables of documents, web pages and embeddings.

Each takes a session and the folder of the named Parquet tables and returns one row per input
row (packing: per piece). Training keeps a fold of documents out, marked ``held_out``.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.llm import collocations, decontaminate, embedding_dedup, html_text, language, packing, pii, quality, simhash, toxicity, url_filter, vector_codes, word_model
from runnel.llm.samples import id_remainder
from runnel.session import stored
from runnel.sources.tables import read_table

URL_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/")]


def _held_out(divisor: int, remainder: int):
    return F.coalesce(id_remainder("doc_id", divisor) == remainder, F.lit(False))


def tokenizer_path(folder: str | None = None) -> str:
    """The byte-level BPE file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def surrogate_key() -> str:
    """The secret that SURROGATE_KEY holds; without one, a new secret for each run, which gives
    other surrogates each time."""
    return os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic: (doc_id, held_out, score, predicted)."""
    docs, held_out = read_table(spark, tables_dir, "documents"), _held_out(5, 0)
    model = toxicity.train(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    scored = toxicity.with_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprints of word 4-grams and the components they form at up to 4 differing
    bits: (doc_id, fingerprint, component_id)."""
    return simhash.simhash_components(read_table(spark, tables_dir, "documents"), shingle=4, radius=4)


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that lie in benchmark passages of 10 words: (doc_id, n_words,
    n_hit, n_items, items_sha256, contaminated)."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontaminate.benchmark_hits(docs, read_table(spark, tables_dir, "benchmark"), window=10).select("doc_id", "hits.*")
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span[1] - span[0])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The share of each document in good lines: (doc_id, held_out, score, predicted)."""
    docs, held_out = read_table(spark, tables_dir, "documents"), _held_out(4, 2)
    model = quality.train(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    scored = quality.with_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The place of each piece of each document in sequences of 1024 tokens: (doc_id, piece,
    start, length, ids_crc32, sequence_id, offset)."""
    return packing.pack(read_table(spark, tables_dir, "documents"), tokenizer_path(tokenizer_dir), capacity=1024, end_id=2)


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked: (page_id, host, path, rule, verdict)."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return url_filter.judged_urls(pages, URL_RULES).select("page_id", "judged.*")


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of each page: (page_id, url, text, n_chars)."""
    pages = html_text.with_main_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def documents_with_surrogates(spark: SparkSession, tables_dir: str, key: str | None = None) -> DataFrame:
    """The documents with personal data replaced by surrogates, in the columns of the table.
    ``key`` is a secret; see :func:`surrogate_key` for its default."""
    docs = pii.with_surrogates(read_table(spark, tables_dir, "documents"), key or surrogate_key())
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings linked at a cosine of 0.9 or more: (vec_id, n_links, component_id, kept)."""
    return embedding_dedup.embedding_components(read_table(spark, tables_dir, "embeddings"), similarity=0.9)


def document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document: (doc_id, held_out, lang_pred, score)."""
    docs, held_out = read_table(spark, tables_dir, "documents"), _held_out(3, 1)
    model = language.train(docs, docs.select("doc_id", "lang").where(~held_out))
    named = language.with_language(docs.select("doc_id", "text"), model)
    return named.select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score")


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings as codes of 8 parts with 16 entries each: (vec_id, code, error, label_error,
    codebooks_sha256). Embeddings with null or non-finite components are left out."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "label", "embedding")
    books = vector_codes.learn(vectors, "embedding", order="vec_id")
    if books is None:
        return spark.createDataFrame([], "vec_id long, code string, error long, label_error long, codebooks_sha256 string")
    coded = stored(vector_codes.with_codes(vectors, books, "embedding").select("vec_id", "label", "codes.*"), "embedding_codes")
    errors = coded.groupBy(F.col("label").alias("same_label")).agg(F.sum("error").alias("label_error"))
    joined = coded.join(errors, F.col("label").eqNullSafe(F.col("same_label")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(books.sha256()).alias("codebooks_sha256"))


def document_word_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document's words are in this corpus: (doc_id, held_out, n_tokens, n_known,
    train_tokens, base_score, score)."""
    held_out = _held_out(7, 2)
    scored = word_model.word_scores(read_table(spark, tables_dir, "documents"), learned=~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of each language: (lang, rank, phrase, a, l, r, n, score)."""
    return collocations.collocations(read_table(spark, tables_dir, "documents"))
