"""Replace the text spans detected by an operator."""

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from cardwarden.llm.frames import wrap_in_struct


def rewrite_texts(
    docs: DataFrame, rewrite: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``rewrite`` to the ``text`` column. Other columns are preserved, and any columns it adds are dropped."""
    wrapped_docs = wrap_in_struct(docs, "text").withColumn(
        "doc", col("doc").withField("text", lit(""))
    )
    return (
        rewrite(wrapped_docs)
        .select(col("doc").withField("text", col("text")).alias("doc"))
        .select("doc.*")
    )


def replace_spans(
    texts: pa.Array, spans: list[list[tuple[int, int]]], replacement: str
) -> pa.Array:
    """Replace each text's spans with ``replacement``. Spans are ``[start, end)`` in code points, sorted by start.

    Overlapping spans are merged into one replacement. Texts without spans, including null texts, are unchanged.
    """
    has_spans = pa.array(map(bool, spans), pa.bool_())
    pairs = zip(texts.filter(has_spans).to_pylist(), filter(None, spans))
    rewritten = pa.array(
        [
            replacement.join(_split_around_spans(text, text_spans))
            for text, text_spans in pairs
        ],
        texts.type,
    )
    return pc.replace_with_mask(texts, has_spans, rewritten)


def _split_around_spans(text: str, spans: list[tuple[int, int]]) -> list[str]:
    segments, cursor = [], 0
    for start, end in spans:
        if start >= cursor:
            segments.append(text[cursor:start])
        cursor = max(cursor, end)
    return [*segments, text[cursor:]]
