"""Text clean-up expressions: white space, case, mis-decoded UTF-8, accents, payment labels.

Every function takes and returns a Spark ``Column`` and is built only from
``pyspark.sql.functions``, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outer white space as Python's str.strip() sees it: the Unicode white-space
# characters plus the information separators U+001C..U+001F, in code point order.
OUTER_WHITE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Any character that Latin-1 cannot encode.
ABOVE_LATIN1 = r"[^\x{00}-\x{ff}]"


def blank_if_null(c: Column) -> Column:
    """NULL becomes the empty string; other values pass."""
    return F.coalesce(c, F.lit(""))


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (tabs, NBSP, ... included)."""
    return F.btrim(c, F.lit(OUTER_WHITE_SPACE_CHARS))


def upper_key(c: Column) -> Column:
    """Join key of a service or category on sales lines: spaces trimmed, upper-cased."""
    return F.upper(F.trim(c))


def catalog_key(c: Column) -> Column:
    """Join key of a catalog name: all outer white space stripped, upper-cased."""
    return F.upper(strip_ws(c))


def repair_utf8(c: Column) -> Column:
    """Undo one round of UTF-8 bytes being decoded as Latin-1.

    The characters are taken as Latin-1 bytes and decoded as UTF-8; when that
    is not possible (a character above U+00FF, or bytes that are not valid
    UTF-8) the value is returned unchanged.  NULL stays NULL.
    """
    decoded = F.try_validate_utf8(F.encode(c, "ISO-8859-1").cast("string"))
    return F.when(c.rlike(ABOVE_LATIN1), c).otherwise(F.coalesce(decoded, c))


# Letters that do not decompose into a base letter plus marks, spelled out
# the way an ASCII transliteration writes them.
LIGATURES = {"ß": "ss", "ẞ": "SS", "æ": "ae", "Æ": "AE", "œ": "oe", "Œ": "OE", "ǽ": "ae", "Ǽ": "AE", "ǣ": "ae", "Ǣ": "AE"}
# Accents written as characters of their own, after their letter.
COMBINING_MARKS = "".join(map(chr, range(0x0300, 0x0370)))
SINGLE_LETTERS = {"ø": "o", "Ø": "O", "đ": "d", "Đ": "D", "ł": "l", "Ł": "L"}

# Unicode blocks whose letters get their accents removed: Latin-1 Supplement,
# Latin Extended-A and -B, Latin Extended Additional.
LATIN_BLOCKS = ((0x00C0, 0x024F), (0x1E00, 0x1EFF))


@lru_cache(maxsize=1)
def accent_table() -> tuple[str, str]:
    """(from, to) strings for ``translate``: each accented Latin letter to its base.

    Built by rule: a letter qualifies when its canonical decomposition is one
    ASCII letter followed only by combining marks.
    """
    src, dst = [], []
    for lo, hi in LATIN_BLOCKS:
        for cp in range(lo, hi + 1):
            ch = chr(cp)
            parts = unicodedata.normalize("NFD", ch)
            base, marks = parts[0], parts[1:]
            if (
                len(parts) > 1
                and base.isascii()
                and base.isalpha()
                and all(unicodedata.category(m) == "Mn" for m in marks)
            ):
                src.append(ch)
                dst.append(base)
    for ch, base in SINGLE_LETTERS.items():
        src.append(ch)
        dst.append(base)
    return "".join(src), "".join(dst)


def strip_accents(c: Column) -> Column:
    """Replace accented Latin letters by their base letters; other scripts stay."""
    src, dst = accent_table()
    # Characters without a counterpart are removed.
    out = F.translate(c, src + COMBINING_MARKS, dst)
    for ch, rep in LIGATURES.items():
        out = F.replace(out, F.lit(ch), F.lit(rep))
    return out


def fold_name(c: Column) -> Column:
    """Plain-ASCII client name: strip, repair when garbled, remove accents, strip again."""
    s = strip_ws(blank_if_null(c))
    repaired = F.when(s.contains("Ã") | s.contains("Â"), repair_utf8(s)).otherwise(s)
    return strip_ws(strip_accents(repaired))


def normalize_payment(c: Column) -> Column:
    """Prefix rules of the staging view: 'pix...' is Pix, '*credito pacote...' is Crédito Pacote."""
    low = F.lower(c)
    return (
        F.when(low.startswith("pix"), F.lit("Pix"))
        .when(low.startswith("*credito pacote"), F.lit("Crédito Pacote"))
        .otherwise(c)
    )


# Exact relabels the appointment ledger applies to payment texts.
LEDGER_PAYMENT_LABELS = {"PIX (Externo)": "Pix", "*Credito Pacote": "Crédito Pacote"}


def map_payment_label(c: Column) -> Column:
    """Exact, case-sensitive relabel for the ledger; NULL becomes ''."""
    s = blank_if_null(c)
    out = s
    for src, dst in LEDGER_PAYMENT_LABELS.items():
        out = F.when(s == src, F.lit(dst)).otherwise(out)
    return out
