"""Named jobs that apply the operators to whole tables of a data folder.

Each takes ``(spark, data_dir)``; tables are Parquet datasets ``<data_dir>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslab.llm import (bpe, centroid_clusters, exact_copies, language_model, ngram_join, packing, personal_data, quality, repeats,
                           toxicity, vector_codes, vector_search)
from corpuslab.llm.common import read_columns, staged, tokenizer_file
from corpuslab.operators.joins import attach_groups


def held_out(doc_id: Column, parts: int = 5, part: int = 0) -> Column:
    """A fixed share of the documents that models do not learn from."""
    return F.crc32(doc_id.cast("string")) % parts == part


def learning_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    return read_columns(spark, data_dir, "labels", "doc_id", F.col(column).alias("label")).filter(~held_out(F.col("doc_id")))


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents in training sequences of 1,024 tokens, with a checksum of each piece's ids."""
    pieces = packing.pack_documents(read_columns(spark, data_dir, "documents", "doc_id", "text"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vectors of highest inner product with every hundredth vector."""
    weights = vector_search.quantized(F.col("embedding"))
    rows = read_columns(spark, data_dir, "embeddings", F.col("vec_id").alias("id"), weights.alias("weights"))
    terms = F.transform("weights", lambda _, i: i)
    return vector_search.top_k(rows.withColumn("terms", terms), F.col("id") % 100 == 0)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document; at 0.3 and above it counts as good."""
    docs = read_columns(spark, data_dir, "documents", "doc_id", "text")
    model = quality.fit(docs, learning_labels(spark, data_dir, "quality"))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.score(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int"))


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy that stays of its group of equal texts."""
    found = exact_copies.find_exact_copies(read_columns(spark, data_dir, "documents", "doc_id", "text"))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document; at 0.5 and above it counts as toxic."""
    docs = read_columns(spark, data_dir, "documents", "doc_id", "text")
    model = toxicity.fit(docs, learning_labels(spark, data_dir, "toxic"))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.score(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts, and digests of the ids and of the decoded text, for every document."""
    docs = read_columns(spark, data_dir, "documents", "doc_id", "text")
    encoded = docs.select("doc_id", bpe.encode(F.col("text"), tokenizer_file()).alias("ids"))
    decoded = encoded.withColumn("decoded", bpe.decode(F.col("ids"), tokenizer_file()))
    return decoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every text without the passages of 200 bytes or more that occur anywhere else."""
    docs = read_columns(spark, data_dir, "documents", "doc_id", "text")
    rows = repeats.cut_repeats(docs, 200, keep_first=False, whole_characters=False)
    return rows.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "cut.n_removed",
                       "cut.n_spans", F.sha2("cut.kept", 256).alias("kept_sha256"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the smallest id of its group of near copies."""
    return ngram_join.similar_groups(read_columns(spark, data_dir, "documents", "doc_id", "text"))


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probabilities of all documents under models learned from six sevenths of them."""
    docs = read_columns(spark, data_dir, "documents", "doc_id", "text")
    apart = held_out(F.col("doc_id"), 7, 2)
    scored = language_model.score_texts(docs.withColumn("learn", ~apart))
    return scored.select("doc_id", apart.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mail and network addresses, card, phone and account numbers in every document, as ``kind:start:end``.

    The digest covers the four kinds that have counts; ``spans`` lists all.
    """
    docs = read_columns(spark, data_dir, "documents", "doc_id", "text")
    found = docs.select("doc_id", personal_data.personal_data(F.col("text")).alias("found"))
    counted = ("email", "ip", "card", "phone")

    def of_kinds(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select("doc_id", *[F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in counted],
                        F.sha2(listed(of_kinds(*counted)), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """All vectors of 64 components in eight clusters, with the distance of each to its centroid."""
    vectors = read_columns(spark, data_dir, "embeddings", F.col("vec_id").alias("id"), vector_search.quantized(F.col("embedding")).alias("vector"))
    found = centroid_clusters.cluster(vectors.filter(F.size("vector") == 64), k=8, rounds=10, seed=3)
    return found.select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """All vectors as eight codes, one for each part, with the error of each vector and of all with its label."""
    vectors = read_columns(spark, data_dir, "embeddings", F.col("vec_id").alias("id"), "label",
                           vector_search.quantized(F.col("embedding"), 4096).alias("vector"))
    found, codebooks = vector_codes.compress(vectors, parts=8, entries=16, rounds=6)
    key = F.coalesce(F.col("label").cast("string"), F.lit(""))
    coded = staged(found.withColumn("key", key), "vector-codes")
    labels = coded.groupBy("key").agg(F.sum("error").alias("label_error"), F.count(F.lit(1)).alias("n"))
    digits = F.array_join(F.transform("codes", lambda code: F.lpad(F.lower(F.hex(code)), 2, "0")), "")
    numbers = ",".join(str(x) for x in codebooks.ravel())
    return attach_groups(coded, labels, "key", "n", coded.count()).select(
        F.col("id").alias("vec_id"), digits.alias("code"), "error", "label_error",
        F.sha2(F.lit(numbers), 256).alias("codebooks_sha256"))
