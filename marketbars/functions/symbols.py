"""SQL expression builders for normalizing symbols and names."""

# The characters with the Unicode White_Space property. Spark's built-in trim removes only ASCII spaces.
_WHITE_SPACE_CODES = (
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))


def trim(text: str) -> str:
    """Strip leading and trailing Unicode whitespace."""
    return f"btrim({text}, '{WHITE_SPACE}')"


def clean_symbols(symbols: str) -> str:
    """Trim and uppercase an array of symbols, dropping nulls and blanks. Order and duplicates are preserved."""
    return f"filter(transform({symbols}, raw -> upper({trim('raw')})), symbol -> symbol != '')"


def first_occurrences(symbols: str) -> str:
    """Normalize and deduplicate an array of symbols, keeping the first occurrence of each."""
    return f"array_distinct({clean_symbols(symbols)})"


def clean_names(names: str) -> str:
    """Trim, lowercase and deduplicate an array of names, dropping nulls and blanks."""
    return f"array_distinct(filter(transform({names}, raw -> lower({trim('raw')})), name -> name != ''))"
