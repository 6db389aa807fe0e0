"""SentencePiece encoding and decoding through a table of distinct words.

No piece of the model crosses from a word into the space marker after it, so the model segments each
distinct marked word once and the pieces are joined back by the words' positions. A model that has
such pieces, or that rewrites white space, gets whole texts instead.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tokens import WordTable, cut_at_spaces, one_by_one, read_file, slices
from quarry.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"
MARKER = "▁"
# A marked word is a run of spaces with what follows up to the next space.
MARKED_WORD = re.compile(rb" +[^ ]*")


@lru_cache(2)
def piece_model(content: bytes) -> tuple[sentencepiece.SentencePieceProcessor, WordTable]:
    """The model and its word table; one per worker and model file."""
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    crossing = any(MARKER in model.id_to_piece(i).lstrip(MARKER) for i in range(model.vocab_size()))
    if crossing or model.normalize(" ﬁ  a ") != f"{MARKER}{MARKER}ﬁ{MARKER}{MARKER}a{MARKER}":
        return model, WordTable(lambda texts: pc.split_pattern(texts, b"\xff"), partial(one_by_one, model.encode))

    def cut(texts: pa.Array) -> pa.Array:
        """The model puts a space before each text that isn't empty; a marker in a text is a space to it."""
        led = pc.binary_join_element_wise(pa.scalar(b" "), pc.replace_substring(texts, MARKER.encode(), b" "), pa.scalar(b""))
        led = pc.if_else(pc.equal(pc.binary_length(texts), 0), pa.scalar(b"", led.type), led)
        return cut_at_spaces(led, MARKED_WORD.findall, "  | $")

    # The model adds the first space of a word itself, except that it leaves an empty text alone.
    marker = [model.piece_to_id(MARKER)]
    return model, WordTable(cut, partial(one_by_one, lambda word: marker if word == " " else model.encode(word[1:])))


def encode_decode(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The document's id, the piece ``ids`` of its whole text and the text ``decoded`` from them, both equal to
    what the library gives without begin and end ids. A null text counts as empty; rows stay apart."""
    content = docs.sparkSession.sparkContext.broadcast(read_file(model_file))  # below a MB
    kind = docs.schema[id_col].dataType.simpleString()

    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, table = piece_model(content.value)
        for batch in slices(batches, 1):
            ids, edges = table.ids(batch.column(1))
            lists = pa.ListArray.from_arrays(pa.array(edges, "int32"), pa.array(ids.view(np.int32)))
            decoded = [model.decode(ids[a:b].tolist()) for a, b in zip(edges, edges[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), lists, pa.array(decoded, "string")], [id_col, "ids", "decoded"])

    texts = docs.select(F.col(id_col), F.col(text_col).cast("binary").alias("_text"))
    return texts.mapInArrow(segment, f"`{id_col}` {kind}, ids array<int>, decoded string")


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of pieces of every document, and SHA-256 digests of its ids and of the text decoded from
    them, with the piece model in ``$TOKENIZER_DIR``."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    return encode_decode(read_table(spark, base_dir, "documents"), model_file).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
