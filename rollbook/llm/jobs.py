"""Jobs that run the corpus operators with production settings on a folder of Parquet tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, posexplode_outer

from rollbook.llm import pieces
from rollbook.llm.chats import format_chats
from rollbook.llm.corpus import ensure_parallelism, read_table
from rollbook.llm.importance import (
    NgramFeatures,
    ImportanceModel,
    sample_documents,
    fit_importance,
    resample,
)
from rollbook.llm.jaccard import JaccardSettings, near_duplicate_groups
from rollbook.llm.packing import pack, explode_pieces
from rollbook.llm.piece_model import PieceModel
from rollbook.llm.quality import QualityModel, fit_quality
from rollbook.llm.saved import fit_or_load_model
from rollbook.llm.screening import ScreeningTask
from rollbook.llm.shards import ShardLayout, write_shards
from rollbook.llm.simhash import (
    SimHash,
    to_hex,
    update_simhash_groups,
    from_hex,
    simhash_groups,
)
from rollbook.llm.syncmers import Syncmers, compute_fingerprints
from rollbook.llm.token_counts import document_lengths
from rollbook.llm.tokens import Tokenizer, tokenizer_path
from rollbook.llm.top_k import quantize, top_k
from rollbook.llm.toxicity import ToxicityModel, fit_toxicity
from rollbook.llm.whitening import WhiteningModel, fit_whitening, squared_deviation
from rollbook.workspace import materialize, new_scratch_path

VOCABULARY = "word_bpe_49k.json"
END_OF_TEXT = "<|endoftext|>"
PIECE_MODEL = "piece_bpe_32k.model"
SEQUENCE_LENGTH = 2048

QUALITY = ScreeningTask(
    fit_quality,
    QualityModel.from_bytes,
    "quality",
    folds=4,
    held_out_fold=2,
    threshold=0.7,
)
TOXICITY = ScreeningTask(
    fit_toxicity,
    ToxicityModel.from_bytes,
    "toxic",
    folds=5,
    held_out_fold=0,
    threshold=0.5,
)


def quality_scores(
    spark: SparkSession,
    folder: str,
    model_path: str | None = None,
    retrain: bool = True,
) -> DataFrame:
    """Score documents for quality. If ``retrain`` is false, use the model at ``model_path``."""
    classifier = QUALITY.classifier(spark, folder, model_path, retrain)
    return QUALITY.report(read_table(spark, folder, "documents"), classifier)


def toxicity_scores(
    spark: SparkSession,
    folder: str,
    model_path: str | None = None,
    retrain: bool = True,
) -> DataFrame:
    """Score documents for toxicity. If ``retrain`` is false, use the model at ``model_path``."""
    classifier = TOXICITY.classifier(spark, folder, model_path, retrain)
    return TOXICITY.report(read_table(spark, folder, "documents"), classifier)


def near_duplicates(
    spark: SparkSession, folder: str, words: int = 4, threshold: float = 0.85
) -> DataFrame:
    """Return each document's shingle set size and near-duplicate group."""
    docs = read_table(spark, folder, "documents")
    return near_duplicate_groups(docs, JaccardSettings(words, threshold))


def simhash_duplicates(
    spark: SparkSession,
    folder: str,
    words: int = 3,
    max_distance: int = 2,
    earlier: str | None = None,
) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group.

    For an incremental run, set ``earlier`` to the path of this job's previous output. ``folder``
    then holds only the new documents, and the result covers both old and new.
    """
    docs = read_table(spark, folder, "documents")
    settings = SimHash(words, max_distance)
    if earlier:
        previous = spark.read.parquet(earlier).withColumn(
            "fingerprint", from_hex("fingerprint")
        )
        groups = update_simhash_groups(previous, docs, settings)
    else:
        groups = simhash_groups(docs, settings)
    return groups.withColumn("fingerprint", to_hex("fingerprint"))


def importance_sample(
    spark: SparkSession,
    folder: str,
    longest_ngram: int = 1,
    buckets: int = 10_000,
    percent: int = 10,
    min_words: int = 20,
    seed: int = 2024,
) -> DataFrame:
    """Weight each document by its similarity to ``benchmark`` and rank the sampled ones."""
    docs, target = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    model = fit_importance(docs, target, NgramFeatures(longest_ngram, buckets))
    scored = resample(docs, model, percent, min_words, seed)
    return scored.select("doc_id", "n_features", "weight", "score", "rank")


def selected_documents(
    spark: SparkSession,
    folder: str,
    longest_ngram: int = 1,
    buckets: int = 10_000,
    percent: int = 10,
    min_words: int = 20,
    seed: int = 2024,
    model_path: str | None = None,
    retrain: bool = True,
) -> DataFrame:
    """Return the documents selected by ``importance_sample``, with all their columns.

    The model is saved to ``model_path``. If ``retrain`` is false, the latest saved model is applied
    with the feature settings it was fitted with, and ``benchmark`` is not read.
    """
    docs = read_table(spark, folder, "documents")
    features = NgramFeatures(longest_ngram, buckets)
    model = fit_or_load_model(
        spark,
        lambda: fit_importance(docs, read_table(spark, folder, "benchmark"), features),
        ImportanceModel.from_bytes,
        name="importance",
        model_path=model_path,
        retrain=retrain,
    )
    return sample_documents(docs, model, percent, min_words, seed)


def document_fingerprints(
    spark: SparkSession, folder: str, k: int = 8, s: int = 2
) -> DataFrame:
    """Fingerprint every document by its closed syncmers of ``k`` words."""
    return compute_fingerprints(
        ensure_parallelism(read_table(spark, folder, "documents")), Syncmers(k, s)
    )


def nearest_vectors(
    spark: SparkSession, folder: str, k: int = 10, every: int = 100, scale: int = 1024
) -> DataFrame:
    """Find the ``k`` nearest neighbors of each embedding whose id is a multiple of ``every``."""
    embeddings = read_table(spark, folder, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", scale).alias("vector"))
    return top_k(vectors.where(col("vec_id") % every == 0), vectors, k)


def whitened_embeddings(
    spark: SparkSession, folder: str, components: int = 4, scale: int = 256
) -> DataFrame:
    """Fit on the distinct embeddings and whiten each finite one, returning a row per component.

    ``n`` is the number of training vectors, ``deviation`` is the ``squared_deviation``, and
    ``explained`` is the component's explained variance ratio. ``identity_error`` is measured on the
    training vectors.
    """
    embeddings = read_table(spark, folder, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", scale).alias("vector"))
    vectors = vectors.dropna(subset="vector")
    distinct_vectors = materialize(vectors.select("vector").distinct())
    model = fit_whitening(distinct_vectors, components)
    whitened = vectors.select(
        "vec_id",
        squared_deviation("vector", model).alias("deviation"),
        model.whiten(spark).alias("values"),
    )
    # With a plain explode, Spark would whiten a second time to filter out the empty arrays.
    per_component = whitened.select("vec_id", "deviation", posexplode_outer("values"))
    return per_component.dropna(subset="pos").select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        lit(model.count).cast("long").alias("n"),
        "deviation",
        col("col").alias("whitened"),
        lit(model.explained.tolist())
        .cast("array<double>")[col("pos")]
        .alias("explained"),
        lit(model.identity_error(distinct_vectors)).alias("identity_error"),
    )


def whitened_vectors(
    spark: SparkSession,
    folder: str,
    components: int | None = None,
    model_path: str | None = None,
    retrain: bool = True,
) -> DataFrame:
    """Return ``embeddings`` with whitened, unrounded vectors. Non-finite vectors become null.

    The model is fitted on all rows and saved to ``model_path``. If ``retrain`` is false, the latest
    saved model is applied, so new vectors are projected into the same space as earlier ones.
    """
    embeddings = read_table(spark, folder, "embeddings")
    model = fit_or_load_model(
        spark,
        lambda: fit_whitening(embeddings, components, "embedding"),
        WhiteningModel.from_bytes,
        name="whitening",
        model_path=model_path,
        retrain=retrain,
    )
    return embeddings.withColumn("embedding", model.whiten(spark, "embedding"))


def formatted_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Render the conversations, dropping any that are an earlier snapshot of another."""
    return format_chats(read_table(spark, folder, "conversations"))


def piece_ids(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode every document with SentencePiece and check that it round-trips."""
    model = PieceModel.load(tokenizer_path(PIECE_MODEL, tokenizers))
    return pieces.encode(read_table(spark, folder, "documents"), model)


def token_file_counts(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Count the tokens of every document in the flat ``*.bin`` token files of a folder."""
    tokenizer = Tokenizer.load(tokenizer_path(VOCABULARY, tokenizers), END_OF_TEXT)
    return document_lengths(spark, folder, tokenizer.end_id, tokenizer.dtype)


def packed_pieces(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Pack all documents into sequences and return the sequence and offset of each piece."""
    return packing_list(read_table(spark, folder, "documents"), tokenizers).drop("ids")


def packing_list(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Pack ``docs`` with EOS id 1 and return each piece with its 32-bit token ids and checksum."""
    path = tokenizer_path(VOCABULARY, tokenizers)
    tokenizer = replace(Tokenizer.load(path, end=1, match_specials=True), dtype="<u4")
    return explode_pieces(pack(docs, tokenizer, SEQUENCE_LENGTH), tokenizer).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def training_shards(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    key: str = "epoch-0",
    tokenizers: str | None = None,
) -> DataFrame:
    """Pack all documents, write the sequences as shuffled shards, and return the shard index.

    Output is byte-identical for the same documents and key. Every row is packed, with null or empty
    text encoded as just the EOS token. If ``output`` is not set, the shards go to a scratch path
    that lasts only as long as the Spark application.
    """
    tokenizer = Tokenizer.load(tokenizer_path(VOCABULARY, tokenizers), END_OF_TEXT)
    docs = read_table(spark, folder, "documents")
    sequences = pack(docs, tokenizer, SEQUENCE_LENGTH, reproducible=True)
    return write_shards(
        sequences.select("sequence_id", "ids", col("pieces.doc_id").alias("doc_ids")),
        output or new_scratch_path(spark, "shards"),
        key,
        ShardLayout(SEQUENCE_LENGTH, tokenizer.dtype, tokenizer.end_id),
    )
