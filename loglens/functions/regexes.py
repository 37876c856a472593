"""Rewrite a user-supplied regex into an equivalent one that Java can match against very long lines.

Java's regex engine recurses on every repetition of an alternation group, and a stack overflow kills the executor.
"""

import re

# This thread stack size handles repeated groups that are not rewritten, on lines of roughly 100,000 characters.
THREAD_STACK_OPTION = "-Xss128m"

_CHARACTER_CLASS = r"\[\^?+(?:[^\\\[\]&]|\\[^c])+\]"
_CHARACTER = rf"[^\\\[\](){{}}|^$*+?]|\\[^A-Za-z0-9]|\\[dswDSWtnrf]|\\[pP]\{{\w+\}}|{_CHARACTER_CLASS}"
_TOKEN = re.compile(
    rf"\((?:\?:)?(?P<choices>(?:{_CHARACTER})(?:\|(?:{_CHARACTER}))+)\)(?=[*+{{])"
    rf"|(?P<last_repeat>\)[*+]\Z)|{_CHARACTER_CLASS}|(?P<unclear>\[|\\[1-9ckQ]|\(\?[i-]*[dmsuxU])|\\?.",
    re.DOTALL,
)
_NO_LINE_END = r"[^\n\r\u0085\u2028\u2029]"


def rewrite_without_recursion(regex: str) -> str:
    """Rewrite ``regex``, preserving its matches but not its capture groups. Unsupported patterns are returned as is.

    A repeated alternation of single characters becomes a character class. A trailing repeated group becomes
    possessive, since nothing follows it that could force backtracking.
    """

    def to_class_member(character: str) -> str:
        return (
            _NO_LINE_END
            if character == "."
            else f"\\{character}" if character in ("-", "&") else character
        )

    def rewrite_token(token: re.Match) -> str:
        if token["choices"]:
            return f"[{''.join(map(to_class_member, re.findall(_CHARACTER, token['choices'])))}]"
        return f"{token[0]}+" if token["last_repeat"] else token[0]

    return (
        regex
        if any(token["unclear"] for token in _TOKEN.finditer(regex))
        else _TOKEN.sub(rewrite_token, regex)
    )
