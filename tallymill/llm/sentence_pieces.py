"""SentencePiece encoding and decoding of whole corpora.

Texts are split into words at boundaries that no piece can span, and lattice segmentation runs only
on distinct words. ``word_bundles`` routes the words to segmentation and maps their token ids back
to the documents.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    get,
    lit,
    make_valid_utf8,
    substr,
    transform,
    when,
)

from tallymill.llm import word_bundles as bundling
from tallymill.llm.expressions import bind, utf8_bytes
from tallymill.llm.lattice import segment_words
from tallymill.llm.piece_table import PieceModel
from tallymill.plans.lineage import stored
from tallymill.plans.sizes import get_shuffle_partitions

BUNDLE_BYTES = 16 << 20

# A word's lattice edges are much larger than the word itself, so use more, smaller partitions.
_LATTICE_SPREAD = 4


def encode(
    docs: DataFrame, model: PieceModel, bundle_bytes: int = BUNDLE_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``text`` and the SentencePiece ``ids`` of the full text for each row.

    Null text is returned as an empty string with no token ids. Duplicate rows and rows with a null
    ``doc_id`` are encoded normally, and no other columns are read. The rare word longer than
    ``MAX_LATTICE_BYTES`` is passed whole to the sentencepiece library for segmentation.
    """
    # Bundle ids depend on read order, which is only reproducible on retry if the rows are stored.
    texts = stored(docs.select("doc_id", "text"))
    texts = texts.select(col("doc_id").cast("bigint"), utf8_bytes("text").alias("text"))
    processor = bundling.BundleProcessor(model)
    n_partitions = get_shuffle_partitions(docs.sparkSession)

    def repartition_by_shard(df: DataFrame) -> DataFrame:
        return df.repartition(_LATTICE_SPREAD * n_partitions, "shard")

    def assemble(bundle: pa.Table, bundle_responses: pa.Table) -> pa.Table:
        return processor.assemble(bundle["data"][0].as_buffer(), bundle_responses)

    bundles = texts.mapInArrow(
        partial(bundling.bundle, n_bytes=bundle_bytes), bundling.BUNDLE_SCHEMA
    )
    bundles = bundles.repartition(n_partitions, "bundle")
    requests = repartition_by_shard(
        bundles.mapInArrow(processor.ask, bundling.MESSAGE_SCHEMA)
    )
    words = requests.groupBy("shard").applyInArrow(
        bundling.distinct_words, bundling.WORD_SCHEMA
    )
    lexicon = segment_words(repartition_by_shard(words), model)
    responses = (
        requests.groupBy("shard")
        .cogroup(lexicon.groupBy("shard"))
        .applyInArrow(bundling.answer, bundling.MESSAGE_SCHEMA)
    )
    return (
        bundles.groupBy("bundle")
        .cogroup(responses.groupBy("bundle"))
        .applyInArrow(assemble, "doc_id bigint, text binary, ids array<int>")
        .withColumn("text", col("text").cast("string"))
    )


def decode(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column, replacing any column of that name.

    Control, null and out-of-vocabulary ids are skipped, invalid UTF-8 bytes become replacement
    characters, and a null array decodes to null. With byte fallback and no normalisation, any text
    round-trips exactly, except that SentencePiece treats U+2581 as a space.
    """
    vocabulary = df.sparkSession.createDataFrame(
        pa.table({"surfaces": [model.surfaces]})
    )
    surfaces = vocabulary.select(col("surfaces").cast("array<string>")).scalar()
    # Subqueries are not allowed inside higher-order functions, so pass this one in as a column.
    df = df.withColumn("decoded", surfaces)
    surfaces = col("decoded")
    text = bind(
        surfaces,
        lambda s: array_join(transform("ids", lambda token_id: get(s, token_id)), ""),
    )
    if model.adds_space:
        text = bind(
            text, lambda t: when(t.startswith(" "), substr(t, lit(2))).otherwise(t)
        )
    return df.withColumn("decoded", make_valid_utf8(text))
