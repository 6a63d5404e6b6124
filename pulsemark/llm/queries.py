"""The operators applied to the `documents` table of a folder, with the
parameters used in production and results as digests that can be compared."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemark.llm import alignment, byte_pairs, hyperminhash, imatch, language, lexical_search, mixing, pitman_yor, private_data, quality, shards, simhash, token_files
from pulsemark.llm.neighbours import with_next
from pulsemark.llm.text import documents, fold, utf8
from pulsemark.session import checkpoint_dir, run_folder


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from four of five labelled ones."""
    docs = documents(spark, folder)
    model = language.train(docs.filter(fold(F.col("doc_id"), 5) != 0))
    return language.identify(docs, model).select(
        "row.doc_id", (fold(F.col("row.doc_id"), 5) == 0).alias("held_out"), "lang_pred", "score")


def write_and_read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place, length and checksum in newly written token files."""
    path = f"{run_folder(spark, 'tokens')}/files"
    token_files.write_token_files(documents(spark, folder), path, token_files.read_tokenizer())
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every document under a language model that has
    not seen one in seven of them."""
    scored = pitman_yor.score_texts(documents(spark, folder), fold(F.col("doc_id"), 7) != 2)
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's rule statistics and whether it is good enough to keep."""
    checkpoint_dir(spark)
    statistics = quality.rule_statistics(documents(spark, folder)).checkpoint()
    forest = quality.train(statistics, spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet"))
    return quality.judge(statistics, forest).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "anomaly")


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, and how alike it is to those of an edited
    text and of the next document.

    The edited text has the last third replaced by the start of the next
    document, in descending order of doc_id."""
    docs = documents(spark, folder).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    terms = imatch.lexicon(docs)
    edited = with_next(docs, "doc_id", {"next_text": "text"})
    edited = edited.withColumn("n_chars", F.length("text").cast("long")).withColumn("cut", F.floor(F.col("n_chars") / 3))
    edited = edited.withColumn("edited", F.concat(
        F.substring("text", 1, (F.col("n_chars") - F.col("cut")).cast("int")), F.substring("next_text", 1, F.col("cut").cast("int"))))
    signed = imatch.fingerprints(
        edited.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "text", "edited", "next_text"),
        terms, {"fingerprint": "text", "edited_fingerprint": "edited", "next_fingerprint": "next_text"})
    return signed.select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        imatch.likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        imatch.likeness("fingerprint", "next_fingerprint").alias("near_next"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    checkpoint_dir(spark)
    sized = documents(spark, folder).select(
        "doc_id", "source", mixing.words().alias("size"), mixing.source_key("source").alias("queue")).checkpoint()
    taken = mixing.mix(sized)
    same = sized.doc_id.eqNullSafe(taken.doc_id) & (sized.queue == taken.queue)
    return sized.join(taken, same).select(
        sized.doc_id, "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def encode_byte_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids, and of their decoding."""
    ranks = byte_pairs.read_ranks()
    decoded = byte_pairs.decode(byte_pairs.encode(documents(spark, folder), ranks), ranks)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicates(documents(spark, folder))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and slot in a uniform shuffle into eight shards."""
    checkpoint_dir(spark)
    rows = documents(spark, folder).select(
        "doc_id", (F.octet_length(utf8()) + 1).cast("long").alias("size"), F.crc32(utf8()).alias("text_crc32")).checkpoint()
    return shards.shuffle_into_shards(rows, 8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def align_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level and a sentencepiece tokenizer cut every document, and
    how common the links between their tokens are in all documents."""
    path = f"{run_folder(spark, 'alignment')}/texts"
    aligned = alignment.align(documents(spark, folder), byte_pairs.read_ranks(name=alignment.RANKS), alignment.read_pieces())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    (aligned.select("row.doc_id", "n_a", "n_b", "n_groups", "n_links", digest.alias("groups_sha256"), "slice", "pairs", "dictionary")
     .write.option("compression", "zstd").parquet(path))
    return alignment.count_links(spark.read.parquet(path)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def search_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that share the most telling terms with each benchmark item."""
    items = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    return lexical_search.search(documents(spark, folder), items, 20)


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near copies by shared word shingles, and
    whether it is the one to keep."""
    return hyperminhash.near_duplicates(documents(spark, folder))
