"""From raw documents to token ids for training.

Five stages, each over everything that the one before kept: drop what is in
no known language, keep one of each group of near copies, mask personal data,
mix the sources to target weights, and encode.  Each stage's result is a
written Parquet table, so a failed run loses no more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemark.llm import byte_pairs, language, mixing, private_data, simhash
from pulsemark.llm.private_examples import labelled_examples
from pulsemark.llm.text import documents
from pulsemark.session import checkpoint_dir, run_folder


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts whose language can't be told: those without letters, and those
    long enough to show that they fit no known language.  `lang` becomes the
    language found.  Where no document has a label nothing can be learnt, and
    all of them stay as they are."""
    model = language.train(docs)
    if not model.languages:
        return docs
    found = language.identify(docs, model, keep=tuple(docs.columns))
    fits = (F.col("fit") >= language.LEAST_FIT) | (F.col("n_grams") < language.ENOUGH)
    known = found.filter((F.col("lang_pred") != language.UNDETERMINED) & fits)
    return known.select(*[F.col("lang_pred" if c == "lang" else f"row.`{c}`").alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies.
    Different texts that share that doc_id all stay, and so do documents without one."""
    checkpoint_dir(spark)
    groups = simhash.near_duplicates(docs).select(F.col("component_id").alias("doc_id")).distinct()
    named = docs.join(groups, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).select(docs.columns)
    return named.union(docs.filter("doc_id is null"))


def mask_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and credentials in the texts by their kind."""
    masked = private_data.mask(docs, private_data.train(labelled_examples()))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources have their target shares.
    Documents of a source that share a doc_id, or have none, are taken together."""
    checkpoint_dir(spark)
    sized = docs.select("doc_id", "source", mixing.words().alias("size")).checkpoint()
    taken = mixing.mix(sized).filter("copies > 0").select(F.col("doc_id").alias("_key"), F.col("queue").alias("_queue"), "copies")
    placed = docs.select(F.struct(*docs.columns).alias("row"), mixing.source_key("source").alias("queue"))
    mixed = placed.join(taken, F.col("row.doc_id").eqNullSafe(F.col("_key")) & (F.col("queue") == F.col("_queue")))
    turns = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))
    return mixed.select("row", turns.alias("turn")).select("row.*")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids, and whether they decode to its very text."""
    ranks = byte_pairs.read_ranks()
    kept = docs.select("doc_id", "lang", "source", "text", F.sha2("text", 256).alias("digest"))
    decoded = byte_pairs.decode(byte_pairs.encode(kept, ranks, keep=("doc_id", "lang", "source", "digest")), ranks)
    return decoded.select("doc_id", "lang", "source", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids",
                          (F.sha2("decoded", 256) == F.coalesce("digest", F.sha2(F.lit(""), 256))).alias("intact"))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("masking of personal data", mask_private_data),
    ("mixing of sources", mix_to_weights),
    ("byte-level BPE", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of `sf_dir`; returns the last one's result."""
    docs, folder = documents(spark, sf_dir), run_folder(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return STAGES[-1][1](spark, docs, sf_dir)
