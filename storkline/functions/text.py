"""Text cleaning: null tokens, Unicode trimming and blanks."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 code points treated as whitespace. Spark's built-in trim only strips U+0020.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Strings that spreadsheet readers interpret as missing values.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def trim(text: Column) -> Column:
    """Strip leading and trailing WHITE_SPACE characters."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def blank_to_null(text: Column) -> Column:
    """Trim a string, returning null if the result is empty."""
    return F.nullif(trim(text), F.lit(""))


def is_null_token(cell: Column) -> Column:
    """Return whether the untrimmed cell exactly matches a null token: 'NA' does, ' NA ' does not."""
    return cell.isin(*NULL_TOKENS)


def token_to_null(cell: Column) -> Column:
    """Replace null tokens with null, leaving other values unchanged."""
    return F.when(~is_null_token(cell), cell)


def _has_visible_ascii_ends(text: Column) -> Column:
    """Return whether both ends are visible ASCII. This lets most cells skip trim, which decodes the whole string."""
    last_byte = F.substring(text.cast("binary"), -1, 1)
    return text.between("!", "~") & last_byte.between(F.lit(b"!"), F.lit(b"~"))


def clean_text(cell: Column) -> Column:
    """Trim a raw cell for silver, mapping null tokens and blanks to null.

    Not idempotent, so apply only once: ' NA ' becomes 'NA', which a second pass would turn into null.
    """
    trimmed = trim(cell)
    return (
        F.when(is_null_token(cell), None)
        .when(_has_visible_ascii_ends(cell), cell)
        .when(trimmed != "", trimmed)
    )
