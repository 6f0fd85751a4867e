"""Words of texts, also in scripts that are written without spaces between them."""

from __future__ import annotations

import re

# Thai, Lao, Burmese, Khmer, Japanese and Chinese characters.
UNSPACED = ("฀-໿က-႟ក-៿々-〇぀-ヿㇰ-ㇿ㐀-䶿"
            "一-鿿豈-﫿ｦ-ﾟ\U00020000-\U0003ffff")

_find_unspaced = re.compile(f"[{UNSPACED}]").search


def has_unspaced(text: str) -> bool:
    return not text.isascii() and _find_unspaced(text) is not None
