"""Regular expressions shared by the text jobs (Java regex syntax).

Both SENTENCE and TOKEN|WS cover a text without gaps, so a running sum of the
lengths of consecutive matches gives every piece's offset in code points.
"""

# White space as the text jobs see it: space, tab, LF, CR and form feed.
WS_CHARS = " \t\n\r\f"
WS_CLASS = r"[ \t\n\r\f]"
WS = WS_CLASS + "+"

# A sentence piece: the shortest run ending in terminal punctuation followed by
# white space, or the end of the text.  A bare newline is no boundary.
SENTENCE = r"(?s).+?(?:[.!?]+[ \t\n\r\f]+|\z)"

# A word (letters, marks and digits, with inner apostrophes or hyphens) or any
# other single code point that is not white space.
TOKEN = r"[\p{L}\p{M}\p{N}]+(?:['’-][\p{L}\p{M}\p{N}]+)*|[^\p{L}\p{M}\p{N} \t\n\r\f]"

# TOKEN or a white-space run: consecutive matches tile a sentence.
TOKEN_OR_WS = "(?:" + TOKEN + ")|" + WS

# A token with the white space after it: consecutive matches tile a trimmed sentence.
TOKEN_TRAILING_WS = "(?:" + TOKEN + ")" + WS_CLASS + "*"

# Letters, and the characters that normalization removes: everything else.
LETTER = r"\p{L}"
NOT_LETTER = r"[^\p{L}]"

# A hashtag: '#' at the start or after anything but a letter, digit or underscore, then a maximal run.
# An emoji may end in a combining mark, so marks don't count as part of a word before '#'.
HASHTAG = r"(?:^|[^\p{L}\p{N}_])#([\p{L}\p{M}\p{N}_]+)"

# A mention: '@' at the start or after a character outside [A-Za-z0-9_].
MENTION = r"(?:^|[^A-Za-z0-9_])@([A-Za-z0-9_]+(?:\.[A-Za-z0-9_]+)*)"

# Default affixes of the white-space tokenizer used by the spelling job.
DEFAULT_PREFIXES = ['"', "(", "["]
DEFAULT_SUFFIXES = [".", ",", "?", ")", "!", "'s", "’s", "‘s"]
