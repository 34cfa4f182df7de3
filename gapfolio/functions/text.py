"""Column expressions for cleaning, tokenizing and parsing manually entered text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points with the Unicode White_Space property. Spark's trim removes only the ASCII space.
_WHITESPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _WHITESPACE_CODE_POINTS))

_LETTERS = r"\p{L}"
_LETTERS_AND_DIGITS = r"\p{L}\p{Nd}"
_DECIMAL_NUMBER = r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"
_WHOLE_NUMBER = r"\A[+-]?[0-9]++(\.0)?\z"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def non_empty(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def non_blank(text: Column | str) -> Column:
    """Strip surrounding whitespace, returning null if the result is empty."""
    return non_empty(strip(text))


def first_non_empty(*cols: Column | str) -> Column:
    """Return the first value that is neither null nor empty."""
    return F.coalesce(*map(non_empty, cols))


def words(text: Column | str) -> Column:
    """Split text into lowercase alphanumeric tokens, preserving their order."""
    return _lowercase_tokens(text, _LETTERS_AND_DIGITS)


def name_key(name: Column | str) -> Column:
    """Build a match key shared by "Ada King", "KING, Ada" and "ada-king". Return null if the name has no letters."""
    return non_empty(
        F.array_join(
            F.sort_array(F.array_distinct(_lowercase_tokens(name, _LETTERS))), " "
        )
    )


def _lowercase_tokens(text: Column | str, char_class: str) -> Column:
    return F.array_remove(
        F.split(F.lower(F.regexp_replace(text, f"[^{char_class}]+", " ")), " "), ""
    )


def plain_text(text: Column | str) -> Column:
    """Lowercase text and collapse punctuation and whitespace into single spaces, preserving accents."""
    return F.trim(F.regexp_replace(F.lower(text), f"[^{_LETTERS_AND_DIGITS}]+", " "))


def title_case(text: Column) -> Column:
    """Capitalise each sequence of letters. Unlike ``initcap``, this also applies after a digit or hyphen."""

    def capitalise(token: Column) -> Column:
        capitalised = F.concat(
            F.upper(F.left(token, F.lit(1))), F.lower(F.substr(token, F.lit(2)))
        )
        return F.when(token.rlike(_LETTERS), capitalised).otherwise(token)

    tokens = F.regexp_extract_all(text, F.lit(f"[{_LETTERS}]+|[^{_LETTERS}]+"), 0)
    return F.array_join(F.transform(tokens, capitalise), "")


def number_or_zero(text: Column | str) -> Column:
    """Parse a finite double. Return 0 for null, blank or invalid input such as "NaN", "inf" or "1,204"."""
    stripped = strip(text)
    number = F.when(stripped.rlike(_DECIMAL_NUMBER), stripped).try_cast("double")
    return F.when(F.abs(number) < float("inf"), number).otherwise(0.0)


def whole_number(text: Column, data_type: str = "int") -> Column:
    """Parse an integer such as "2021" or the spreadsheet-style "2021.0". Return null for anything else."""
    return F.when(text.rlike(_WHOLE_NUMBER), F.substring_index(text, ".", 1)).try_cast(
        data_type
    )


def is_json_object(text: Column | str) -> Column:
    """Check whether the entire string is one well-formed JSON object. The result is never null.

    Spark's JSON functions stop after the first value and ignore trailing content. Wrapping the
    text in an array with a trailing sentinel forces them to parse all of it. The sentinel holds a
    hash of the text, so the input cannot spoof it.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit(',{"end":"'), sentinel, F.lit('"}]'))
    entries = F.from_json(wrapped, "array<struct<end: string>>", _STRICT_JSON)
    is_valid = F.exists(
        F.array(entries),
        lambda pair: (F.size(pair) == 2)
        & F.get(pair, 0).isNotNull()
        & (F.get(pair, 1)["end"] == sentinel),
    )
    return F.coalesce(is_valid, F.lit(False))
