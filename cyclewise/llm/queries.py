"""Named queries of ``(spark, data_dir)`` over whole text tables.

Each applies one operator of this package with production parameters and
reduces its output to a row per document, page, query or piece.  Tokenizer
files are looked up in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclewise.llm import alignment, bpe, jaccard, lines, neighbours, packing, periods, personal, pieces, quality, toxicity, urls

URL_RULES = (
    urls.Rule("allow", "org/"),
    urls.Rule("block", "example.org/es/"),
    urls.Rule("block", "example.org/en/1"),
    urls.Rule("allow", "com/fr/"),
    urls.Rule("block", "com/de/"),
)
#: Secret key of the pseudonyms.  Without the setting every process draws its own, and pseudonyms stay linked within it alone.
PSEUDONYM_KEY = os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(32)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents is held out of training."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.train(docs, _table(spark, data_dir, "labels").where(~held_out))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending"
    )


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts of every document and a digest of the text left after dropping shared lines."""
    kept = lines.drop_shared_lines(_table(spark, data_dir, "documents"), min_chars=40, min_docs=5)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's piece ids and of the text decoded from them."""
    coded = pieces.encode_and_decode(_table(spark, data_dir, "documents"), tokenizer("piece_bpe_32k.model"))
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word and repetition counts of every document and whether the quality rules keep it."""
    return quality.judge(_table(spark, data_dir, "documents")).select("doc_id", *quality.COUNTS, "base_failed", "kept")


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with personal data replaced by format-preserving pseudonyms."""
    return personal.pseudonymize(_table(spark, data_dir, "documents"), PSEUDONYM_KEY)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of every document under 3-word shingles and a Jaccard similarity of 0.9 or more."""
    return jaccard.jaccard_components(_table(spark, data_dir, "documents"), size=3, percent=90)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return neighbours.nearest(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 2048 tokens."""
    packed = packing.pack(_table(spark, data_dir, "documents"), tokenizer("byte_bpe_50k.json"), size=2048, end_id=1)
    return packed.select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Every document's runs of repeated words: how many, the one with most repetitions, and digests of all and of the text without them."""
    most = F.expr("aggregate(slice(runs, 2, size(runs)), get(runs, 0), (a, b) -> if(b.length * a.period > a.length * b.period, b, a))")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return periods.collapse_runs(docs).withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How two tokenizers' tokens line up in every document, and how well its links are supported by the others."""
    found = alignment.align(_table(spark, data_dir, "documents"), tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return alignment.with_support(found.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the text decoded from them."""
    coded = bpe.encode_and_decode(_table(spark, data_dir, "documents"), tokenizer("byte_bpe_50k.json"))
    return coded.select(
        "doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )
