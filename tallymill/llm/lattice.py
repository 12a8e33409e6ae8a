"""Segment words by Viterbi decoding over a lattice built with explode, join and groupBy."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    element_at,
    exists,
    explode,
    greatest,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tallymill.llm.expressions import bind
from tallymill.llm.piece_table import PieceModel

_PATH_TYPE = "struct<score: double, n_chars: int, tail: int, ids: array<int>>"
_RANGE_COLUMNS = ("tail_from", "tail_to", "head_from", "head_to")


def segment_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Add the token ``ids`` for each normalised, non-empty ``word``. Input rows must be distinct.

    Every substring up to the maximum piece length is joined to the piece table, which is broadcast
    because the vocabulary does not grow with the corpus. If ``words`` is already partitioned by any
    of its columns, neither the words nor their edges are shuffled again.
    """
    word = col("word")
    start = col("start")
    end = col("end")
    min_start = greatest(end - model.max_piece_chars, lit(0))
    edge = struct(
        *("end", "start"),
        (start + col("split")).alias("split"),
        coalesce("score", lit(model.unknown_score)).alias("score"),
        *("id", "tail", "head", *_RANGE_COLUMNS),
    )
    return (
        words.withColumn("end", explode(sequence(lit(1), length(word))))
        .withColumn("start", explode(sequence(min_start, end - 1)))
        .withColumn("piece", word.substr(start + 1, end - start))
        .join(
            broadcast(words.sparkSession.createDataFrame(model.table)), "piece", "left"
        )
        .filter(col("id").isNotNull() | (end - start == 1))
        .groupBy(*words.columns)
        .agg(sort_array(collect_list(edge)).alias("edges"))
        .select(*words.columns, _viterbi(word, col("edges"), model).alias("ids"))
    )


def _viterbi(word: Column, edges: Column, model: PieceModel) -> Column:
    """Return the token ids of the best path through ``edges``, which are sorted by end offset.

    The accumulator holds the best path to each end offset seen so far. Some edge always extends a
    path to the next offset, so a path's index in the accumulator equals its end offset.
    """

    def find_best_path(merges_by_boundary: Column) -> Column:
        def relax_edge(paths: Column, edge: Column) -> Column:
            start, end = edge["start"], edge["end"]
            prefix = paths[start]
            fallback_ids = _byte_fallback_ids(word.substr(end, lit(1)), model)
            ids = when(edge["id"].isNull(), fallback_ids).otherwise(array(edge["id"]))
            path = struct(
                (prefix["score"] + edge["score"]).alias("score"),
                (end - start).alias("n_chars"),
                edge["tail"].alias("tail"),
                concat(prefix["ids"], ids).alias("ids"),
            )
            is_blocked = exists(
                merges_by_boundary[start],
                lambda m: _merge_crosses_boundary(m, prefix["tail"], edge["head"]),
            )
            return (
                when(is_blocked, paths)
                .when(size(paths) == end, concat(paths, array(path)))
                .otherwise(
                    concat(F.slice(paths, 1, end), array(greatest(paths[end], path)))
                )
            )

        empty_path = struct(lit(0), lit(0), lit(None), array()).cast(_PATH_TYPE)
        return aggregate(
            edges, array(empty_path), relax_edge, lambda p: element_at(p, -1)["ids"]
        )

    def group_by_boundary(merges: Column) -> Column:
        boundaries = sequence(lit(0), length(word) - 1)
        return transform(
            boundaries, lambda pos: F.filter(merges, lambda m: m["split"] == pos)
        )

    return bind(
        bind(
            F.filter(edges, lambda edge: edge["split"].isNotNull()), group_by_boundary
        ),
        find_best_path,
    )


def _merge_crosses_boundary(merge: Column, tail: Column, head: Column) -> Column:
    """Check whether ``merge`` applies across the boundary between two adjacent pieces.

    Can be null next to an unknown character or at the start of a word. Null never blocks an edge.
    """
    head_in_range = (head >= merge["head_from"]) & (head <= merge["head_to"])
    return head_in_range & (tail >= merge["tail_from"]) & (tail <= merge["tail_to"])


def _byte_fallback_ids(character: Column, model: PieceModel) -> Column:
    if model.first_byte_id is None:
        return array(lit(model.unknown_id))
    hex_bytes = regexp_extract_all(F.hex(character), lit(".."), 0)
    return transform(
        hex_bytes, lambda byte: conv(byte, 16, 10).cast("int") + model.first_byte_id
    )
