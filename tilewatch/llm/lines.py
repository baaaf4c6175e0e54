"""Removal of line runs that stand earlier in the corpus."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilewatch.llm.repeats import covered, repeated_windows, text_key, with_repeats
from tilewatch.llm.text import LINES, word_hashes


def words_of_lines(texts: pa.Array) -> np.ndarray:
    """The number of words in every line that isn't empty."""
    lines = pc.list_flatten(pc.split_pattern(texts.cast(pa.large_string()), "\n"))
    lines = lines.filter(pc.not_equal(lines, ""))
    return pc.count_substring_regex(lines, r"[^ \t\v\f\r]+").to_numpy(zero_copy_only=False)


def remove_repeated_lines(docs: DataFrame, length: int = 3, words: int = 6) -> DataFrame:
    """Cut from each ``text`` the runs of at least ``length`` lines or ``words`` words that stand earlier.

    A shorter run, such as a heading or a brief answer, may well be written anew each time, so it stays.
    Earlier is in a smaller ``doc_id``, or further up in the same text without overlapping. The
    smallest line hash of every ``length`` lines is a fingerprint that each such run must share.
    Lines are compared as written; empty lines don't count and go with the line before them.

    Returns all columns of ``docs`` with the new ``text``, and ``lines_removed``. Every row stays,
    with an empty text if nothing is left of it. A null text stays null. Rows without a ``doc_id``
    stay whole and shorten no others, and neither do rows of the same ``doc_id``.
    """
    repeats = repeated_windows(docs, lambda texts: word_hashes(texts, LINES), length, 1, within=True,
                               weigh=words_of_lines, enough=words)

    @F.arrow_udf("text string, lines_removed bigint")
    def keep(texts: pa.Array, begins: pa.Array, windows: pa.Array) -> pa.Array:
        found = begins.is_valid()
        shorter, removed = [], np.zeros(len(texts), np.int64)
        for i in np.flatnonzero(found.to_numpy(zero_copy_only=False)):
            lines, kept, last, gone = texts[i].as_py().split("\n"), [], -1, False
            cut = covered(np.array(begins[i].as_py()), np.array(windows[i].as_py()), sum(map(bool, lines)), length).tolist()
            for line in lines:
                if line:
                    last += 1
                    gone = cut[last]
                if not gone:
                    kept.append(line)
            shorter.append("\n".join(kept))
            removed[i] = sum(cut)
        texts = pc.replace_with_mask(texts, found, pa.array(shorter, texts.type))
        return pa.StructArray.from_arrays([texts, pa.array(removed)], ["text", "lines_removed"])

    keep = keep.asNondeterministic()  # so that a filter on the result doesn't run it a second time
    whole = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").cast("bigint"), text_key())
    kept = (with_repeats(whole, repeats)
            .withColumn("kept", keep("row.text", "begins", "windows"))
            .select(F.col("row").withField("text", F.col("kept.text"))
                    .withField("lines_removed", F.col("kept.lines_removed")).alias("row")))
    return kept.select("row.*")
