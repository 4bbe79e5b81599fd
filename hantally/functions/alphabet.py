"""Character classes used for tokenization."""

# The CJK Unified Ideographs block. Characters in the extension blocks are treated as separators.
FIRST_HAN = "一"
LAST_HAN = "鿿"

# Regex character class contents, without the brackets. These assume normalized text.
HAN = f"{FIRST_HAN}-{LAST_HAN}"
LETTERS = "a-zß-öø-ɏ"
DIGITS = "0123456789"
NUMERALS = "零〇一二两三四五六七八九十百千万亿"
CONNECTORS = r".&+\-"

# Full-width forms and the ideographic space, and their ASCII equivalents.
FULL_WIDTH = "".join(map(chr, range(0xFF01, 0xFF5F))) + "\u3000"
HALF_WIDTH = "".join(map(chr, range(0x21, 0x7F))) + " "
