"""Parse and score SPDX license expressions, e.g. ``MIT OR (GPL-2.0 WITH Classpath-exception-2.0)``.

An expression evaluates to an *openness* score from 0 (no reuse) to 1 (unrestricted reuse). The
score ranks documents for review and is not legal advice.
"""

import re
from collections.abc import Iterable

UNKNOWN_LICENSE_SCORE = 0.5

# Openness score per license family, keyed by identifier prefix. The longest matching prefix is used.
OPENNESS_SCORES = {
    "public-domain": 1.0,
    "cc0": 1.0,
    "unlicense": 1.0,
    "0bsd": 1.0,
    "mit": 0.9,
    "isc": 0.9,
    "zlib": 0.9,
    "bsd": 0.9,
    "apache": 0.9,
    "cc-by": 0.8,
    "mpl": 0.6,
    "epl": 0.6,
    "lgpl": 0.6,
    "cc-by-sa": 0.4,
    "gfdl": 0.4,
    "gpl": 0.4,
    "agpl": 0.3,
    "cc-by-nd": 0.2,
    "cc-by-nc": 0.1,
    "reserved": 0.0,
}

# Linking exceptions give a GPL-family license the same score as the LGPL.
_LINKING_EXCEPTIONS = (
    "autoconf-",
    "bison-",
    "classpath-",
    "font-",
    "gcc-",
    "linux-syscall-",
    "llvm-",
)

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN_PATTERN = re.compile(r"[a-z0-9](?:[a-z0-9.-]*[a-z0-9])?\+?|\S")


def to_postfix(text: str) -> tuple[list[str], int]:
    """Convert the expression at the start of ``text`` to postfix with the shunting-yard algorithm.

    Parsing stops at the first token that cannot continue the expression, such as a comment
    terminator. Returns the lowercase tokens and the number of characters consumed, or ``([], 0)``
    if the expression is incomplete or malformed.
    """
    output = []
    operator_stack = []
    depth = 0
    consumed = 0
    expects_operand, is_bare_license = True, False
    for match in _TOKEN_PATTERN.finditer(text.lower()):
        token = match[0]
        is_exception = operator_stack[-1:] == ["with"]
        if expects_operand and token == "(" and not is_exception:
            operator_stack.append(token)
            depth += 1
        elif expects_operand and token[0].isalnum() and token not in _PRECEDENCE:
            output.append(token)
            expects_operand = False
            is_bare_license = not is_exception
        elif expects_operand or (token == "with" and not is_bare_license):
            return [], 0
        elif token in _PRECEDENCE:
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
            expects_operand = True
        elif token == ")" and depth:
            output.extend(iter(operator_stack.pop, "("))
            depth, is_bare_license = depth - 1, False
        else:
            break
        consumed = match.end()
    return (
        ([], 0)
        if expects_operand or depth
        else (output + operator_stack[::-1], consumed)
    )


def evaluate_postfix(postfix: Iterable[str]) -> tuple[float, list[str]]:
    """Return the openness score of a postfix expression and the licenses it references.

    ``OR`` allows either license, so it takes the higher score. ``AND`` requires both, so it takes
    the lower score.
    """
    score_stack, licenses = [], []
    for token in postfix:
        if token == "with":
            score_stack.pop()
            if licenses.pop().startswith(_LINKING_EXCEPTIONS) and "gpl" in licenses[-1]:
                score_stack[-1] = OPENNESS_SCORES["lgpl"]
        elif token in _PRECEDENCE:
            score_stack.append(
                (max if token == "or" else min)(score_stack.pop(), score_stack.pop())
            )
        else:
            score_stack.append(openness(token))
            licenses.append(token)
    return score_stack[0], licenses


def openness(identifier: str) -> float:
    """Return the openness score for a lowercase license identifier."""
    parts = identifier.removesuffix("+").split("-", 3)
    prefixes = ("-".join(parts[:count]) for count in range(len(parts), 0, -1))
    return next(
        (OPENNESS_SCORES[prefix] for prefix in prefixes if prefix in OPENNESS_SCORES),
        UNKNOWN_LICENSE_SCORE,
    )
