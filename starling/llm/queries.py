"""The corpus operators applied to the stored tables, as functions of (spark, data folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm import (
    benchmark_leaks,
    bpe,
    language_model,
    lexical_search,
    line_quality,
    near_duplicates,
    quality_network,
    surrogates,
    token_counts,
    token_store,
    url_rules,
    web_archive,
)
from starling.llm.common import tokenizer_file
from starling.sources.tables import read_table, spread

#: From this probability on, a document counts as good.
GOOD_ENOUGH = 0.3
#: A training sequence's length.
CONTEXT_TOKENS = 2048
#: Ends a document in the token files.
END_OF_DOCUMENT = 2
#: Sites that are decided by hand; the longest rule wins.
SITE_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
#: Words in host names of sites that no corpus wants.
UNWANTED_HOSTS = [
    # gambling
    *["casino", "casinos", "bet", "bets", "betting", "gambling", "jackpot", "lottery", "lotto", "poker", "roulette", "slots"],
    # adult sites
    *["adult", "adults", "cams", "escort", "escorts", "erotic", "hentai", "milf", "nude", "nudes", "porn", "porno", "sex", "xxx"],
    # medicines and other goods that are sold by spam
    *["cialis", "pills", "steroids", "viagra", "payday", "replica", "replicas"],
    # advertising and tracking
    *["ad", "ads", "adserver", "adservice", "adverts", "banners", "clickbait", "doubleclick", "popups", "tracker", "trackers"],
    # spam, fraud and malware
    *["linkfarm", "malware", "phishing", "ransomware", "scam", "scams", "spam", "spammer", "spyware", "trojan"],
    # pirated goods
    *["cracked", "cracks", "keygen", "keygens", "nulled", "torrent", "torrents", "warez"],
]
#: Makes surrogates reproducible here; real runs pass their own secret.
SURROGATE_KEY = "not-a-secret"


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document and back, with digests of both, to prove the round trip."""
    docs = spread(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    digest = bpe.round_trip_digest(F.col("text"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return docs.select("doc_id", digest.alias("digest")).select("doc_id", "digest.*")


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are worth keeping once their bad lines are gone."""
    docs = spread(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return line_quality.judge_documents(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "kept_share"
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long every document is in tokens, and which exceed one training sequence."""
    docs = spread(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    tokens = token_counts.token_count(F.col("text"), tokenizer_file("word_bpe_49k.json"))
    counted = docs.select("doc_id", n_bytes.alias("n_bytes"), tokens.alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def stored_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, and list what the files hold."""
    docs = read_table(spark, data_dir, "documents")
    files = token_store.write_tokens(docs, tokenizer_file("word_bpe_49k.json"), END_OF_DOCUMENT)
    return token_store.read_documents(files)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates that every document belongs to."""
    return near_duplicates.near_duplicate_classes(spread(read_table(spark, data_dir, "documents")))


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold which benchmark items, small edits included."""
    docs = spread(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return benchmark_leaks.find_leaks(docs, read_table(spark, data_dir, "benchmark"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as web archives, and list what the archives hold."""
    return web_archive.read_archive(web_archive.write_archive(read_table(spark, data_dir, "pages")))


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with surrogates in place of personal data."""
    docs = spread(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return surrogates.replace_distinctly(docs, SURROGATE_KEY).select(
        "doc_id", "text", F.size("entities").cast("long").alias("n_replaced")
    )


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is to a model of nine tenths of them."""
    docs = spread(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return language_model.score_documents(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 != 0)


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages to keep, by their URLs alone."""
    return url_rules.judge_urls(read_table(spark, data_dir, "pages"), SITE_RULES, UNWANTED_HOSTS)


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that share most with each benchmark item, word by word."""
    index = lexical_search.index_documents(spread(read_table(spark, data_dir, "documents").select("doc_id", "text")))
    return lexical_search.search(index, read_table(spark, data_dir, "benchmark"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good every document is, by a network that learned from the labels of four fifths of them."""
    docs = spread(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    network = quality_network.train(docs, read_table(spark, data_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_network.quality_score(docs, network, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_ENOUGH).cast("int"))
