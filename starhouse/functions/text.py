"""Text comparison and normalization. "Space" always means U+0020; tabs and non-breaking spaces are preserved."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    rtrim,
    substr,
    substring,
    translate,
    upper,
    when,
)

from starhouse.functions import ColumnOrName, as_column

UNKNOWN = "n/a"


def normalize_text(text: ColumnOrName) -> Column:
    """Normalize text for comparison. The source systems ignore case and trailing spaces."""
    return upper(rtrim(text))


def decode_labels(
    code: ColumnOrName,
    labels: Mapping[str, str],
    default: str = UNKNOWN,
    trim: bool = True,
) -> Column:
    """Map a code to its label (case-insensitive). Unknown codes and nulls map to ``default``.

    With ``trim=False``, a code with a leading space is treated as unknown.
    """
    return _map_labels(
        upper(F.trim(code)) if trim else normalize_text(code), labels
    ).otherwise(default)


def normalize_aliases(
    text: ColumnOrName, aliases: Mapping[str, str], blank_label: str = UNKNOWN
) -> Column:
    """Map aliases to canonical values and blank or null text to ``blank_label``. Other values are unchanged."""
    key = upper(F.trim(coalesce(text, lit(""))))
    return _map_labels(key, {"": blank_label, **aliases}).otherwise(as_column(text))


def strip_prefix(text: ColumnOrName, prefix: str) -> Column:
    """Remove one leading ``prefix`` (case-insensitive)."""
    has_prefix = upper(substring(text, 1, len(prefix))) == prefix.upper()
    return when(has_prefix, substr(text, lit(len(prefix) + 1))).otherwise(
        as_column(text)
    )


def remove_separators(text: ColumnOrName, separators: str = "-") -> Column:
    """Remove all occurrences of each character in ``separators``."""
    return translate(text, separators, "")


def split_composite_key(
    key: ColumnOrName, prefix_length: int = 5
) -> tuple[Column, Column]:
    """Split ``AB-CD-XY-100`` into its category id ``AB_CD`` and its item number ``XY-100``."""
    category_id = translate(substring(key, 1, prefix_length), "-", "_")
    return category_id, substr(key, lit(prefix_length + 2))


def coalesce_known(
    primary: ColumnOrName, fallback: ColumnOrName, placeholder: str = UNKNOWN
) -> Column:
    """Coalesce ``primary``, ``fallback`` and ``placeholder``, treating a placeholder in ``primary`` as null."""
    primary = as_column(primary)
    return coalesce(when(primary != placeholder, primary), fallback, lit(placeholder))


def full_name(first_name: ColumnOrName, last_name: ColumnOrName) -> Column:
    """Join first and last name with a space. Nulls are treated as empty strings, so the space is always kept."""
    return concat_ws("", first_name, lit(" "), last_name)


def _map_labels(key: Column, labels: Mapping[str, str]) -> Column:
    (first_code, first_label), *remaining = labels.items()
    result = when(key == first_code.upper(), first_label)
    for code, label in remaining:
        result = result.when(key == code.upper(), label)
    return result
