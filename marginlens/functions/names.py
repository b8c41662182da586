"""Name and address helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_name(c: Column | str) -> Column:
    """Greeting name from a name written 'Last, First Middle'.

    With a comma: the first white-space separated word between the first and the
    second comma ('' when that part is blank). Without a comma: the whole name
    trimmed of surrounding white space.
    """
    name = _col(c)
    after_comma = F.regexp_extract(name, r"(?U)^[^,]*,\s*([^,\s]*)", 1)
    trimmed = F.regexp_replace(name, r"(?U)^\s+|\s+$", "")
    return F.when(name.contains(","), after_comma).otherwise(trimmed)


def normalized_email(c: Column | str) -> Column:
    """An address trimmed of spaces and lower-cased, for matching typed variants."""
    return F.lower(F.trim(_col(c)))


def safe_file_stem(c: Column | str) -> Column:
    """A person name usable in a file name: path separators become underscores."""
    return F.translate(_col(c), "/\\", "__")
