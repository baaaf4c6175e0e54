"""Removal of word passages that an earlier document already has."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilewatch.llm.repeats import covered, repeated_windows, text_key, with_repeats
from tilewatch.llm.text import AS_WRITTEN, word_hashes

def remove_repeated_passages(docs: DataFrame, length: int = 50, seed: int = 20) -> DataFrame:
    """Cut from each ``text`` the words in any run of ``length`` words that a smaller ``doc_id`` also has.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the kept words joined by one blank.
    Words are compared as written. Runs are judged on the input, so what one document loses doesn't
    save another. A null text has no words. Rows without a ``doc_id`` stay whole and shorten no
    others, and neither do rows of the same ``doc_id``. Other columns are left out.
    """
    repeats = repeated_windows(docs, lambda texts: word_hashes(texts, AS_WRITTEN), length, seed)

    @F.arrow_udf("n_words bigint, n_removed bigint, text string")
    def keep(texts: pa.Array, begins: pa.Array, windows: pa.Array) -> pa.Array:
        n_words, n_removed, kept = [], [], []
        for text, begin, n in zip(texts.cast(pa.binary()), begins, windows, strict=True):
            words = left = (text.as_py() or b"").split()
            if begin.is_valid:
                gone = covered(np.array(begin.as_py()), np.array(n.as_py()), len(words), length)
                left = [w for w, g in zip(words, gone.tolist(), strict=True) if not g]
            n_words.append(len(words))
            n_removed.append(len(words) - len(left))
            kept.append(b" ".join(left))
        return pa.StructArray.from_arrays([pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                                           pa.array(kept, pa.binary()).cast(pa.string())], ["n_words", "n_removed", "text"])

    keep = keep.asNondeterministic()  # so that its three results come from one call
    placed = with_repeats(docs.select(F.col("doc_id").cast("bigint"), "text", text_key()), repeats)
    return placed.select("doc_id", keep("text", "begins", "windows").alias("kept")).select("doc_id", "kept.*")
