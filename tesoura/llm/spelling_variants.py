"""Spelling variants: rare words next to a far more frequent one, found over permuterm rotations.

A word with a terminator (``house$``) has one rotation per position
(``house$``, ``ouse$h``, ``use$ho``, ...).  The rotation that starts after an
edited character puts that character last, so words that differ only there
share all of it but the last character:

* replaced  ``hoUse`` and ``hoRse`` give ``se$ho`` + ``u`` and ``se$ho`` + ``r``
* inserted  ``hose`` has ``se$ho`` itself as a rotation

Sorted by rotation, such words stand together: every stretch below one prefix
is a group in which each word is one edit from every other.  A group has at
most one word per letter and one without, whatever the size of the corpus, and
each word needs only the group's size and its two most frequent members, so no
pairs are listed.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tesoura.llm.arrays import PIECE
from tesoura.llm.tasks import map_batches
from tesoura.sources.storage import checkpointed as materialize
from tesoura.sources.tables import read_table

#: A run of letters: A-Z (lower-cased before) and U+00C0 to U+00FF.
LETTERS = "a-zÀ-ÿ"
#: Distinct words a task holds before it passes its counts on.
HELD = 300_000
END = "$"


def _parts(text: str) -> Iterator[str]:
    """The text in parts of about a million characters that end between words."""
    gap, at = re.compile(f"[^{LETTERS}]"), 0
    while len(text) - at > 2 * PIECE:
        found = gap.search(text, at + PIECE)
        if not found:
            break
        yield text[at : found.end()]
        at = found.end()
    yield text[at:] if at else text


def _count(least_chars: int, drop_every: int | None):
    """Words and their numbers in each task, with a few characters dropped where ``drop_every`` says so."""
    words = re.compile(f"[{LETTERS}]{{{least_chars},}}")

    def rows(total: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(total), pa.string()), pa.array(list(total.values()), pa.int64())], names=["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                # Bytes lower-case A-Z only.
                lower = (text.as_py() or "").encode().lower().decode()
                found: Counter = Counter()
                for part in _parts(lower):
                    found.update(words.findall(part))
                if not drop_every:
                    total.update(found)
                else:
                    seed = zlib.crc32(f"{'' if doc is None else doc}:".encode())
                    for word, n in found.items():
                        drawn = zlib.crc32(word.encode(), seed)
                        if drawn % drop_every == 0:
                            at = drawn % len(word)
                            word = word[:at] + word[at + 1 :]
                            if len(word) < least_chars:
                                continue
                        total[word] += n
                if len(total) > HELD:
                    yield rows(total)
                    total.clear()
        if total:
            yield rows(total)

    return run


def word_counts(
    docs: DataFrame, least_chars: int = 6, least_n: int = 5, drop_every: int | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for words of enough characters and occurrences.

    With ``drop_every`` about one in so many words of each document loses a
    character, picked by CRC-32 of ``<id>:<word>``: misspellings to measure
    with.  A null text has no words; a null id counts as an empty one.
    """
    texts = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    counted = map_batches(texts, _count(least_chars, drop_every), "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_n)


def near_words(words: DataFrame) -> DataFrame:
    """For each word with words one edit away: how many, and the most frequent of them.

    ``words`` has distinct ``word`` (without ``$``) and ``n``.  Returns
    ``word``, ``n_near`` and ``best``, a struct of ``order`` (minus its number)
    and ``near``; ties go to the word that comes first in code-point order.
    """
    at = F.explode(F.sequence(F.lit(0), F.char_length("word"))).alias("at")
    turned = words.select("word", "n", at).withColumn(
        "rotation", F.concat(F.expr("substring(word, at + 1)"), F.lit(END), F.expr("substring(word, 1, at)"))
    )
    # Each rotation stands for itself, and for all words with another last character.
    places = F.array(
        F.struct(F.col("rotation").alias("prefix"), F.lit("").alias("skipped")),
        F.struct(F.expr("left(rotation, char_length(rotation) - 1)").alias("prefix"), F.expr("right(rotation, 1)").alias("skipped")),
    )
    placed = turned.select("word", "n", F.explode(places).alias("place")).select("word", "n", "place.*").filter(F.col("skipped") != END)
    order = F.struct((-F.col("n")).alias("order"), F.col("word").alias("near"))
    group = Window.partitionBy("prefix")
    ranked = group.orderBy((-F.col("n")), "word").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # A character that equals the one before it could be any of its row: such a pair is counted at the first of them only.
    counts = (F.col("skipped") != "") & (F.col("skipped") != F.expr("right(prefix, 1)"))
    scanned = placed.withColumns(
        {
            "letters": F.sum((F.col("skipped") != "").cast("long")).over(group),
            "firsts": F.sum(counts.cast("long")).over(group),
            "without": F.max(F.col("skipped") == "").over(group),
            "first": F.first(order).over(ranked),
            "second": F.nth_value(order, 2).over(ranked),
        }
    ).filter("second is not null")
    near = F.when(F.col("skipped") == "", F.col("firsts")).otherwise(F.col("letters") - 1 + (F.col("without") & counts).cast("long"))
    best = F.when(F.col("first.near") == F.col("word"), F.col("second")).otherwise(F.col("first"))
    return scanned.select("word", near.alias("near"), best.alias("best")).groupBy("word").agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """The last word of each chain of forms: ``word``, ``root``.

    Every round halves the chains, and numbers grow by a factor along them, so few rounds do.
    """
    links, moved = materialize(forms.select("word", F.col("form").alias("root"))), 1
    while moved:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        stored = materialize(links.join(onward, "root", "left"))
        links, moved = stored.select("word", F.coalesce("further", "root").alias("root")), stored.filter("further is not null").count()
    return links


def variants(words: DataFrame, factor: int = 5) -> DataFrame:
    """Group words under the spelling they are probably meant to have.

    ``words`` has distinct ``word`` and ``n``.  A word's ``form`` is the most
    frequent word one inserted, deleted or replaced character away, if that
    occurs at least ``factor`` times as often; else null.  ``root`` follows
    forms to the last one and is the word itself without a form.  Returns
    ``word``, ``form``, ``root``, ``n``, ``n_near`` (0: none) and ``form_n``.
    """
    words = materialize(words.select("word", "n"))
    stands = -F.col("best.order") >= factor * F.col("n")
    formed = materialize(
        words.join(near_words(words), "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(stands, F.col("best.near")).alias("form"), F.when(stands, -F.col("best.order")).alias("form_n"),
        )
    )
    roots = _roots(formed.filter("form is not null"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of ``documents``, one in 199 of them misspelled, with the spelling each stands for."""
    return variants(word_counts(read_table(spark, tables_dir, "documents"), drop_every=199))
