"""SentencePiece encoding and decoding, with lattices built from DataFrame operations.

The substrings of each distinct word are joined to the piece table. The matches are the edges of the
word's lattice; they are grouped by word, and the Viterbi algorithm finds the lowest-cost path. The
ids match the SentencePiece library for unigram and BPE models (see ``PieceModel.piece_table``).

Texts are never shuffled. The corpus is divided into regions of bounded size, each with a persisted
lexicon that its tasks use for word lookups. Each word is segmented once per group of 64 regions.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    bit_get,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    element_at,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from rollbook.llm.batches import (
    Batches,
    make_arrow_udf,
    map_batches,
    sizes_to_offsets,
    run_starts,
    slice_text_batches,
)
from rollbook.llm.corpus import select_id_and_text, ensure_parallelism
from rollbook.llm.files import resolve_filesystem
from rollbook.llm.piece_model import POSITION_STRIDE, PieceModel
from rollbook.llm.words import Words, binary_to_lists, concat_segments
from rollbook.operators.skew import input_bytes
from rollbook.sources.folders import Folder
from rollbook.workspace import materialize, new_scratch_path, short_lived_shuffles

_SPLIT_BATCH_BYTES = 1 << 20
# Stored input bytes per Viterbi task. Once the task count is capped at _MAX_TASKS, tasks spill.
_VITERBI_TASK_BYTES = 4 << 20
_MAX_TASKS = 100_000
# One region per bit of a 64-bit mask.
_REGIONS_PER_GROUP = 64
# Number of consecutive rows in a file that are assigned to the same region.
_ROWS_PER_BLOCK = 1 << 16


def encode(
    docs: DataFrame, model: PieceModel, region_bytes: int = 1 << 30
) -> DataFrame:
    """Encode each row's full text, returning ``doc_id``, token ``ids`` and a ``lossless`` flag.

    ``lossless`` is true if decoding reproduces the text. Null or empty text yields no ids. Rows
    with a null or duplicate ``doc_id`` are encoded normally. Words over ``MAX_WORD_LENGTH`` bytes
    are segmented in chunks, and one lexicon is built per ``region_bytes`` of stored input. Neither
    affects the result.
    """
    spark = docs.sparkSession
    texts = _assign_regions(select_id_and_text(docs), region_bytes)
    num_partitions = max(
        input_bytes(texts) // _VITERBI_TASK_BYTES, spark.sparkContext.defaultParallelism
    )
    words_df = map_batches(
        texts, partial(_distinct_words, model), "region int, word string"
    )
    lexicon_dir = Folder(spark, new_scratch_path(spark, "lexicon"))
    with short_lived_shuffles(spark):
        lexicon_df = _build_lexicons(words_df, model, min(num_partitions, _MAX_TASKS))
        lexicon_df.hint("rebalance", "region").write.partitionBy("region").parquet(
            lexicon_dir.path
        )
    lookup_fn = partial(_look_up_token_ids, model, lexicon_dir.address)
    return map_batches(
        texts, lookup_fn, "doc_id long, ids array<int>, lossless boolean"
    )


def decode(spark: SparkSession, ids: Column | str, model: PieceModel) -> Column:
    """Decode a column of token id arrays to text, preserving nulls.

    Control tokens are dropped, out-of-vocabulary ids decode as the unknown piece, and invalid
    UTF-8 bytes become U+FFFD.
    """
    return make_arrow_udf(spark, model.decode, "string")(ids)


def segment(words_df: DataFrame, model: PieceModel) -> DataFrame:
    """Add the ``ids`` of the lowest-cost path. Expects distinct rows with a non-empty ``word``."""
    piece_table = model.piece_table()
    max_piece_length = pc.max(pc.utf8_length(piece_table["piece"])).as_py()
    # Safe to broadcast: one row per vocabulary piece, regardless of corpus size.
    pieces_df = broadcast(words_df.sparkSession.createDataFrame(piece_table))

    start, end = col("start"), col("end")
    substrings_df = (
        words_df.withColumn("end", explode(sequence(lit(1), length("word"))))
        .withColumn(
            "start",
            explode(sequence(greatest(end - max_piece_length, lit(0)), end - 1)),
        )
        .withColumn("piece", substring("word", start + 1, end - start))
    )
    # Out-of-vocabulary characters get an edge with a null id, so that a path always exists.
    edges_df = substrings_df.join(pieces_df, "piece", "left").where(
        "id IS NOT NULL OR end = start + 1"
    )
    lattices_df = edges_df.groupBy(words_df.columns).agg(
        sort_array(collect_list(struct("end", "start", "id", "cost"))).alias("edges")
    )
    return lattices_df.select(
        *words_df.columns, _viterbi(model, piece_table).alias("ids")
    )


def _build_lexicons(
    words_df: DataFrame, model: PieceModel, num_partitions: int
) -> DataFrame:
    """Return the token ``ids`` for each distinct ``region`` and ``word``.

    Words are deduplicated per region group (``district``). A bitmask carried through segmentation
    records which regions in the group contain each word.
    """
    group_size = _REGIONS_PER_GROUP
    distinct_df = (
        words_df.withColumn("district", expr(f"int(region div {group_size})"))
        .repartition(num_partitions, "district", "word")
        .groupBy("district", "word")
        .agg(expr(f"bit_or(shiftleft(1L, region % {group_size}))").alias("regions"))
    )
    return (
        segment(distinct_df, model)
        .withColumn("bit", explode(sequence(lit(0), lit(group_size - 1))))
        .where(bit_get("regions", "bit") == 1)
        .select(
            (col("district") * group_size + col("bit")).alias("region"), "word", "ids"
        )
    )


def _viterbi(model: PieceModel, piece_table: pa.Table) -> Column:
    """Aggregate ``edges`` in order of end position, tracking the best path to each position."""
    if model.is_bpe:
        # The trailing sentinel makes a list with an extra merge sort before the list without it.
        initial_cost, unknown_cost = array(lit(2**63 - 1)), array()
    else:
        # SentencePiece scores an unknown character 10 below its least likely piece.
        initial_cost, unknown_cost = lit(0.0), lit(
            pc.max(piece_table["cost"]).as_py() + 10
        )

    def extend_path(path: Column, edge: Column) -> Column:
        cost = coalesce(edge["cost"], unknown_cost)
        if model.is_bpe:
            shifted_merges = transform(
                cost, lambda merge: merge + edge["start"] * POSITION_STRIDE
            )
            cost = sort_array(concat(path["cost"], shifted_merges))
        else:
            cost = path["cost"] + cost
        fallback_ids = _unknown_ids(substring("word", edge["end"], lit(1)), model)
        ids = when(edge["id"].isNull(), fallback_ids).otherwise(array(edge["id"]))
        return _path(cost, edge["start"], concat(path["ids"], ids))

    def relax_edge(paths: Column, edge: Column) -> Column:
        best_path = least(
            get(paths, edge["end"]), extend_path(paths[edge["start"]], edge)
        )
        return array_append(F.slice(paths, 1, edge["end"]), best_path)

    empty_path = _path(initial_cost, lit(0), array().cast("array<int>"))
    return element_at(aggregate("edges", array(empty_path), relax_edge), -1)["ids"]


def _path(cost: Column, last_start: Column, ids: Column) -> Column:
    """Build a path struct that sorts by cost, with ties going to the longer last piece."""
    return struct(cost.alias("cost"), last_start.alias("last_start"), ids.alias("ids"))


def _unknown_ids(character: Column, model: PieceModel) -> Column:
    if model.first_byte_id is None:
        return array(lit(model.unknown_id))
    hex_bytes = regexp_extract_all(F.hex(character), lit(".."), 0)
    return transform(
        hex_bytes, lambda byte: conv(byte, 16, 10).cast("int") + model.first_byte_id
    )


def _assign_regions(texts: DataFrame, region_bytes: int) -> DataFrame:
    """Add a ``region`` derived from file path and row index, so it is stable across passes."""
    num_regions = max(math.ceil(input_bytes(texts) / region_bytes), 1)
    try:
        metadata = texts.metadataColumn("_metadata")
        block_hash = xxhash64(
            metadata["file_path"], floor(metadata["row_index"] / _ROWS_PER_BLOCK)
        )
        return ensure_parallelism(
            texts.withColumn("region", pmod(block_hash, lit(num_regions)).cast("int"))
        )
    except AnalysisException:
        # This metadata is only available for rows read from Parquet files.
        return _assign_regions(materialize(texts), region_bytes)


def _split_by_region(batches: Batches) -> Batches:
    for batch in batches:
        regions = batch["region"].unique()
        for region in regions:
            yield (
                batch.filter(pc.equal(batch["region"], region))
                if len(regions) > 1
                else batch
            )


def _distinct_words(model: PieceModel, batches: Batches) -> Batches:
    for batch in _split_by_region(batches):
        word_chunks = (
            model.words(chunk["text"])
            for chunk in slice_text_batches([batch], _SPLIT_BATCH_BYTES)
        )
        words = pa.chunked_array(
            [word_chunk.values.unique() for word_chunk in word_chunks]
        ).unique()
        yield pa.record_batch(
            {"region": pa.repeat(batch["region"][0], len(words)), "word": words}
        )


def _look_up_token_ids(model: PieceModel, lexicon: str, batches: Batches) -> Batches:
    for batch in _split_by_region(batches):
        chunks = list(slice_text_batches([batch], _SPLIT_BATCH_BYTES))
        word_chunks = (model.words(chunk["text"]) for chunk in chunks)
        dict_encoded = [
            Words(words.dictionary_encode(), offsets) for words, offsets in word_chunks
        ]
        lookup_keys = pa.concat_arrays([words.dictionary for words, _ in dict_encoded])
        entries = _read_lexicon_entries(
            f"{lexicon}/region={batch['region'][0]}", lookup_keys
        )
        for chunk, (words, offsets) in zip(chunks, dict_encoded):
            ids = binary_to_lists(
                concat_segments(entries.take(words.indices), offsets), "<i4"
            )
            entries = entries[len(words.dictionary) :]
            if model.first_byte_id is None:
                ids = _collapse_unknown_runs(ids, model.unknown_id)
            lossless = pc.equal(model.decode(ids), chunk["text"])
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "ids": ids, "lossless": lossless}
            )


def _read_lexicon_entries(partition_dir: str, words: pa.Array) -> pa.Array:
    """Return each word's token ids as bytes, streaming the lexicon and keeping only matches."""
    if not len(words):
        return pa.array([], pa.binary())
    filesystem, path = resolve_filesystem(partition_dir)
    matches = ds.dataset(path, filesystem=filesystem).to_table(
        filter=pc.field("word").isin(words.unique()),
        use_threads=False,
        fragment_readahead=1,
    )
    indices = pc.index_in(words, matches["word"].combine_chunks())
    if indices.null_count:
        raise ValueError("the texts changed while they were being encoded")
    id_lists = matches["ids"].combine_chunks()
    packed_ids = concat_segments(
        id_lists.flatten().view(pa.binary(4)), id_lists.offsets.to_numpy()
    )
    return packed_ids.take(indices)


def _collapse_unknown_runs(ids: pa.Array, unknown_id: int) -> pa.Array:
    """Collapse consecutive unknown tokens in each row into one."""
    flat_ids = ids.flatten().to_numpy()
    row_indices = pc.list_parent_indices(ids).to_numpy()
    keep_mask = run_starts(row_indices, flat_ids) | (flat_ids != unknown_id)
    sizes = np.bincount(row_indices[keep_mask], minlength=len(ids))
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes), flat_ids[keep_mask])
