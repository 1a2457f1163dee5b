"""Token counts by a whole-token shortcut.

Which strings encode alone as one token is worked out once, before the job
starts. Pre-tokens in that set count one; only the others are merged.
"""

from __future__ import annotations

import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from shelfwise.llm.common import Memo, map_batches, read_table, text_or_empty, tokenizer_file, type_of
from shelfwise.llm.word_pieces import WordPieces, words_of


def count_tokens(docs: DataFrame, spec: bytes, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 2048) -> DataFrame:
    """Rows (id, n_bytes, n_tokens, over_limit), one for each row of docs.

    spec is the content of a word-level tokenizers JSON file. A null text
    counts as empty and has no tokens; rows with a null or repeated id are
    counted like any other; columns of docs besides the two named are not read.
    """
    whole = docs.sparkSession.sparkContext.broadcast(WordPieces(spec).whole_tokens())  # vocabulary-sized

    def start():
        pieces, single = WordPieces(spec), whole.value
        merged = Memo(lambda p: len(pieces.merge(p)))
        size = Memo(lambda word: sum(1 if isinstance(p, int) or p in single else merged[p]
                                     for p in pieces.pre_tokens(word)))

        def count(ids, texts):
            n = [sum(map(size.__getitem__, words_of(t))) for t in texts.to_pylist()]
            return [ids, pc.cast(pc.binary_length(texts), "int64"), n, [x > limit for x in n]]

        return count

    return map_batches(docs.select(id_col, text_or_empty(text_col).alias(text_col)), start,
                       f"`{id_col}` {type_of(docs, id_col)}, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and whether it exceeds a context of 2048."""
    return count_tokens(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
