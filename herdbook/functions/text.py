"""Column expressions for names, codes and text.

Everything here returns a ``Column`` built from Spark's own functions, so it
runs inside whole-stage codegen on the executors.  The Python helpers with a
``_str`` suffix apply the same rule to plain strings (schema names, stems of a
catalog) on the driver.
"""

from __future__ import annotations

import re
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from herdbook.functions._columns import as_col

# White space for trimming: ASCII white space plus every Unicode separator,
# so non-breaking and other wide spaces are trimmed too.
WHITE_SPACE = r"[\s\p{Z}]"


def trim_ws(c) -> Column:
    """Trim leading and trailing white space, non-breaking spaces included."""
    return F.regexp_replace(as_col(c), rf"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")


def normalize_name(c) -> Column:
    """Lower-case, then delete every character outside ``a-z`` and ``0-9``.

    Accented letters and non-breaking spaces are deleted, not folded, so
    ``Work Book_Path`` and ``workbookPath`` both become ``workbookpath``.
    """
    return F.regexp_replace(F.lower(as_col(c)), "[^a-z0-9]", "")


def normalize_name_str(name: str) -> str:
    """The rule of :func:`normalize_name` for a Python string."""
    return re.sub("[^a-z0-9]", "", name.lower())


def _is_ascii_alnum(s: str) -> bool:
    return len(s) == 1 and ("a" <= s <= "z" or "0" <= s <= "9")


@lru_cache(maxsize=1)
def _accent_table() -> tuple[str, str]:
    """Pairs (character, base letter) for every BMP character whose canonical
    decomposition, with combining marks dropped, is one ASCII letter or digit.

    Built from the Unicode database by rule, so ``translate`` with it equals
    NFD followed by removal of marks for everything that survives the
    ``[a-z0-9]`` filter of :func:`fold_text`.
    """
    src, dst = [], []
    for cp in range(0x80, 0x10000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        decomposed = unicodedata.normalize("NFD", ch)
        if decomposed == ch:
            continue
        base = "".join(c for c in decomposed if not unicodedata.category(c).startswith("M"))
        if len(base) == 1 and _is_ascii_alnum(base.lower()):
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


def fold_text(c) -> Column:
    """Fold accents, lower-case, then keep only ``a-z`` and ``0-9``.

    ``Montbéliard``, ``MONTBELIARD`` and `` montbeliard `` all give
    ``montbeliard``.  Combining marks of already decomposed text are removed by
    the final filter.
    """
    src, dst = _accent_table()
    return F.regexp_replace(F.lower(F.translate(as_col(c), src, dst)), "[^a-z0-9]", "")


def fold_text_str(s: str) -> str:
    """The rule of :func:`fold_text` for a Python string."""
    decomposed = unicodedata.normalize("NFD", s)
    base = "".join(c for c in decomposed if not unicodedata.category(c).startswith("M"))
    return re.sub("[^a-z0-9]", "", base.lower())


def html_escape(c) -> Column:
    """Escape ``&`` (first), ``<`` and ``>`` for HTML; quotes stay as they are."""
    x = F.replace(as_col(c), F.lit("&"), F.lit("&amp;"))
    x = F.replace(x, F.lit("<"), F.lit("&lt;"))
    return F.replace(x, F.lit(">"), F.lit("&gt;"))


def html_escape_str(s: str) -> str:
    return s.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")


# Characters kept in export stems; every other code point becomes one "_".
STEM_UNICODE = r"[^\p{L}\p{N}._-]"
STEM_ASCII = r"[^A-Za-z0-9._-]"


def export_stem(share, schema, name, ascii_only: bool = False) -> Column:
    """File stem of a shared table: ``share__schema__name`` made file-safe.

    With ``ascii_only`` only ASCII letters and digits survive, so ``é`` becomes
    ``_``.  Case is kept.
    """
    joined = F.concat_ws("__", as_col(share), as_col(schema), as_col(name))
    return F.regexp_replace(joined, STEM_ASCII if ascii_only else STEM_UNICODE, "_")
