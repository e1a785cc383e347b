"""Text expressions with the exact string semantics the jobs promise.

Spark's own ``trim`` removes only spaces and its ``split`` keeps trailing empty
tokens, so the helpers below rebuild the classic JVM-string behaviour with
native expressions (no Python UDF):

* ``jvm_trim``: strip every leading and trailing character from U+0000 to U+0020.
* ``space_tokens``: split on the single space character, keeping leading and inner
  empty tokens, dropping trailing ones; ``''`` gives ``['']`` and a text of
  spaces only gives ``[]``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Control characters U+0000 to U+001F and space, the set a JVM String trim removes at both ends.
_CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))

# Everything that is not an ASCII letter or one of the six white-space
# characters space, tab, newline, vertical tab, form feed and carriage return.
_NOT_LETTER_OR_SPACE = r"[^a-zA-Z \t\n\x0B\f\r]"

# The ten ASCII digits.
DIGITS = "0123456789"


def jvm_trim(text: Column) -> Column:
    """Remove leading and trailing characters U+0000 to U+0020 (NULL stays NULL)."""
    return F.trim(text, F.lit(_CONTROL_AND_SPACE))


def space_tokens(text: Column) -> Column:
    """Tokens of ``text`` split on single spaces, trailing empty tokens dropped.

    'a b  ' -> [a, b]; ' a  b' -> ['', a, '', b]; '' -> ['']; '   ' -> []; NULL -> NULL.
    Tabs, line breaks and other white space stay inside tokens.
    """
    body = F.rtrim(text)
    return (
        F.when(text == "", F.array(F.lit("")))
        .when(body == "", F.array().cast("array<string>"))
        .otherwise(F.split(body, " ", -1))
    )


def first_token(text: Column) -> Column:
    """Text before the first space; the whole text without a space; '' when it starts with one."""
    return F.substring_index(text, " ", 1)


def ascii_words_text(text: Column) -> Column:
    """Delete all but ASCII letters and the six white-space characters, trim, lower-case.

    Characters are deleted rather than replaced, so "Don't" becomes "dont" and
    accented letters vanish.
    """
    return F.lower(jvm_trim(F.regexp_replace(text, _NOT_LETTER_OR_SPACE, "")))


def is_all_digits(token: Column) -> Column:
    """True when the token is one or more ASCII digits and nothing else."""
    return (F.length(token) > 0) & (F.translate(token, DIGITS, "") == "")


def characters(text: Column) -> Column:
    """The code points of non-empty ``text`` as one-character strings.

    An empty text gives ``['']``; callers that count characters drop that token
    after exploding, which keeps the expression inside generated code.
    """
    return F.split(text, "", -1)


# Default prefix of a string profile: a fixed phrase ending in ', '.
PROFILE_PREFIX = "God's plan baby, "


def string_profile(text: Column, prefix: str = PROFILE_PREFIX) -> Column:
    """prefix + trimmed upper-case text + ', ' + length + ', ' + first char + ', ' + reverse.

    Length, first character and reverse use the untrimmed text, by code point.
    Upper-casing is full Unicode (ß becomes SS). NULL gives NULL.
    """
    return F.concat(
        F.lit(prefix),
        jvm_trim(F.upper(text)),
        F.lit(", "), F.length(text).cast("string"),
        F.lit(", "), F.substring(text, 1, 1),
        F.lit(", "), F.reverse(text),
    )


def log_level(line: Column) -> Column:
    """Text before the first colon, unchanged; the whole line when it has none."""
    return F.substring_index(line, ":", 1)


def log_date(line: Column) -> Column:
    """Text between the first and second colon, or to the end, with its leading space.

    NULL when the line has no colon, or when only colons follow the first one
    (a colon split that drops trailing empty fields has no second field then).
    """
    rest = F.substr(line, F.instr(line, ":") + 1)
    return (
        F.when(F.instr(line, ":") == 0, F.lit(None).cast("string"))
        .when(F.ltrim(rest, F.lit(":")) == "", F.lit(None).cast("string"))
        .otherwise(F.substring_index(rest, ":", 1))
    )
