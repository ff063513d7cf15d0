"""Remove long word sequences that an earlier document already has: suffix trees partitioned by prefix.

The suffixes of all texts, cut off at ``window`` words, form one tree that is
far too large for a machine.  It is split by prefix, and each part is small:

* the first split is the label all suffixes of a part share, the eight words
  that each window picks by content, so that equal windows land in the same
  part;
* parts with several continuations get longer labels: first the words of a
  whole run of neighbouring suffixes, then all ``window`` words.  A part with
  one leaf is never extended.

A node is known by the hash of its label.  Internal nodes at full depth are
the repeats: the leaves of later documents are removed.  See ``repeats`` for
how the parts are laid out over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tesoura.llm.arrays import flat, word_codes
from tesoura.llm.repeats import Depth, covered, field, with_repeats
from tesoura.llm.tasks import map_batches
from tesoura.sources.tables import read_table


def words_of(column: pa.Array):
    """One code per word of every row."""
    return word_codes(*flat(column))


def _strip(window: int, digest: bool):
    names = ["doc_id", "n_words", "n_removed", "kept_sha256" if digest else "kept_text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            texts = field(batch.column(0), 1).to_pylist()
            for text, starts, stops in zip(texts, *(batch.column(i).to_pylist() for i in (1, 2)), strict=True):
                words = (text or "").encode().split()
                kept, at = [], 0
                for a, b in zip(*(x.tolist() for x in covered(starts, stops, window)), strict=True):
                    kept += words[at:a]
                    at = b
                kept += words[at:]
                left = b" ".join(kept)
                rows.append((len(words), len(words) - len(kept), hashlib.sha256(left).hexdigest() if digest else left.decode()))
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0).field(0).cast(pa.int64()), *map(pa.array, zip(*rows, strict=True))], names=names)

    return run


def remove_repeated_words(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50, digest: bool = False
) -> DataFrame:
    """Texts without the words covered by a ``window``-word sequence that also starts in an earlier document.

    Earlier means a smaller id.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and the remaining words
    joined by one space: ``kept_text``, or with ``digest`` its SHA-256.
    Windows are judged on the input.  A null or empty text has no words.
    Rows that repeat an id with the same text count as one document.  Different
    texts that share an id are documents of their own, ordered by a hash; so are
    those without an id, which come after the others.  Other columns are ignored.
    """
    depth = Depth(words_of, window, min(8, window), within=False)
    last = "kept_sha256" if digest else "kept_text"
    found = with_repeats(docs, [id_col, text_col], id_col, text_col, depth)
    return map_batches(found, _strip(window, digest), f"doc_id long, n_words long, n_removed long, {last} string")


def repeated_word_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of ``documents`` that repeat an earlier document's 50-word sequence, removed; one row per document."""
    return remove_repeated_words(read_table(spark, tables_dir, "documents"), digest=True)
