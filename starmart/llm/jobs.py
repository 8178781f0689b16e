"""Corpus processing jobs with production settings, run against a directory of tables.

The directory holds ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic), ``pages``
(page_id, url) and ``embeddings`` (vec_id, embedding), each as ``<name>.parquet``. Tokenizers are
read from ``$TOKENIZER_DIR``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import bpe
from starmart.llm.language_model import score_documents
from starmart.llm.licenses import scan_licenses
from starmart.llm.near_duplicates import find_near_duplicates
from starmart.llm.packing import tokenize_and_split, pack_pieces
from starmart.llm.quality import assess_quality, fit_quality
from starmart.llm.search import quantize, top_inner_products
from starmart.llm.subwords import resolve_tokenizer_path
from starmart.llm.token_counts import count_tokens
from starmart.llm.toxicity import fit_toxicity, score_toxicity
from starmart.llm.urls import (
    ALLOW,
    BLOCK,
    SiteRule,
    classify_urls,
    mine_rules,
    generate_weak_labels,
)

BYTE_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_LENGTH = 2048
TOKEN_LIMIT = 1024

SITE_RULES = (
    SiteRule(BLOCK, "net", "/"),
    SiteRule(ALLOW, "example.net", "/en/"),
    SiteRule(BLOCK, "example.com", "/de/"),
    SiteRule(ALLOW, "org", "/fr/"),
)

# Notices whose exact matches are listed separately in the license report.
BASE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def held_out(modulus: int) -> Column:
    """Flag holdout rows by a CRC32 of ``doc_id``, reproducible in any tool; null for a null id."""
    return F.crc32(F.col("doc_id").cast("string")) % modulus == 0


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the site rules, falling back to rules mined from weak labels."""
    pages = read_table(spark, data_dir, "pages")
    return classify_urls(pages, SITE_RULES, mine_rules(generate_weak_labels(pages)))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, with 20% of the labels held out for evaluation."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return score_toxicity(docs, fit_toxicity(docs, labels.filter(~held_out(5)))).select(
        "doc_id",
        held_out(5).alias("held_out"),
        "score",
        F.expr("int(score >= 0.5) AS predicted"),
        F.size("passages").alias("n_passages"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the quality filter."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return assess_quality(docs, fit_quality(docs, labels))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbors by inner product for every 50th embedding, excluding itself.

    Components are quantized in steps of 1/256, so scores are exact on any machine.
    """
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(F.col("embedding"), 256).alias("vector")
    )
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
)
SELECT q.vec_id AS query_id,
    row_number() OVER (
        PARTITION BY q.vec_id ORDER BY list_inner_product(q.vector, c.vector) DESC, c.vec_id
    )::INTEGER AS rank,
    c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id
WHERE q.vec_id % 50 = 0
QUALIFY rank <= 5
"""


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under models trained on the corpus, with 10% held out."""
    docs = read_table(spark, data_dir, "documents")
    return score_documents(docs, resolve_tokenizer_path(BYTE_TOKENIZER), held_out(10))


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Return each document piece's sequence and offset, with a checksum replacing its token ids."""
    pieces = tokenize_and_split(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), SEQUENCE_LENGTH
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the manifest for packing all documents into training sequences."""
    return packing_manifest(read_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep per group."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(greatest(len(words) - 4, 1)), lambda i: array_to_string(words[i + 1 : i + 5], ' ')
    )) AS shingle
    FROM split WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other FROM common
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 75 * (a.n_shingles + b.n_shingles - shared)
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links ON reached = one
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles
"""


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning SHA-256 digests for auditing both steps."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER)
    encoded = bpe.encode(docs, tokenizer_path).withColumn(
        "json", F.to_json("ids").cast("binary")
    )
    with_digest = encoded.selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(substring(json, 2, length(json) - 2), 256) AS ids_sha256",
        "ids",
    )
    decoded = bpe.decode(with_digest, tokenizer_path)
    return decoded.withColumn("decoded_sha256", F.sha2("text", 256)).drop("text")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents over the token limit."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), resolve_tokenizer_path(BYTE_TOKENIZER)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses each document cites, with its best match's similarity as ``score``.

    The base columns cover only exact matches of ``BASE_PHRASES``.
    """

    def format_labels(labels_col: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels_col)), ",")

    base_matches = F.filter(
        "matches", lambda match: (match.edits == 0) & match.phrase.isin(*BASE_PHRASES)
    )
    scanned = scan_licenses(read_table(spark, data_dir, "documents")).withColumn(
        "base", base_matches
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"),
        format_labels("base.label").alias("base_labels"),
        format_labels("matches.label").alias("labels"),
        F.coalesce(F.array_max("matches.similarity"), F.lit(0.0)).alias("score"),
    )
