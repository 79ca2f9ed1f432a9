"""Words as runs of characters other than ASCII white space."""

import re

WORD = re.compile("[^\x20\x09-\x0d]+")
ASCII_LOWER = {upper: upper + 32 for upper in range(65, 91)}


def lowered(text: str) -> str:
    """text with A to Z in lower case and all other characters as they are."""
    return text.lower() if text.isascii() else text.translate(ASCII_LOWER)


def words(text: str | None) -> list[str]:
    """The words of the lower-cased text; none for null."""
    return WORD.findall(lowered(text)) if text else []
