"""Licence expressions such as `MIT OR (GPL-2.0-only WITH Classpath-exception-2.0)`."""

import re
from collections.abc import Callable, Iterator

# Operators with higher values bind more tightly.
PRECEDENCE = {"or": 1, "and": 2, "with": 3}

_TOKEN = re.compile(rb"[ \t]*([()]|[A-Za-z0-9](?:[A-Za-z0-9.:-]*[A-Za-z0-9])?\+?)")


class MalformedExpressionError(ValueError):
    """Raised when the text after an SPDX tag is not a valid licence expression."""


def to_postfix(text: bytes, start: int = 0) -> list[str]:
    """Parse the expression at `start` into lowercase postfix tokens (shunting-yard algorithm).

    Parsing stops at the end of the line or at anything that cannot continue the expression, such
    as a comment terminator.
    """
    output, operators, expects_operand = [], [], True
    for token in _tokenize(text, start):
        if expects_operand:
            if token == ")" or token in PRECEDENCE:
                raise MalformedExpressionError(f"a licence must come before {token!r}")
            expects_operand = token == "("
            (operators if expects_operand else output).append(token)
        elif token in PRECEDENCE:
            while operators and PRECEDENCE.get(operators[-1], 0) >= PRECEDENCE[token]:
                output.append(operators.pop())
            operators.append(token)
            expects_operand = True
        elif token == ")":
            while operators and operators[-1] != "(":
                output.append(operators.pop())
            if not operators:
                break
            operators.pop()
        else:
            break
    if expects_operand or "(" in operators:
        raise MalformedExpressionError("the expression is unfinished")
    return output + operators[::-1]


def evaluate(
    postfix: list[str], score_license: Callable[[str, str | None], float]
) -> tuple[float, list[str]]:
    """Return a postfix expression's restriction score and the licence identifiers it contains.

    `score_license` scores a licence and its optional exception. OR takes the lower score because
    the user may choose either licence, while AND takes the higher because both apply.
    """
    stack: list[str | float] = []
    license_ids = []

    def score_operand(operand: str | float, exception: str | None = None) -> float:
        if not isinstance(operand, str):
            return operand
        license_ids.append(operand)
        return score_license(operand, exception)

    for token in postfix:
        if token not in PRECEDENCE:
            stack.append(token)
            continue
        right, left = stack.pop(), stack.pop()
        if token != "with":
            stack.append(
                (min if token == "or" else max)(
                    score_operand(left), score_operand(right)
                )
            )
        elif isinstance(left, str) and isinstance(right, str):
            stack.append(score_operand(left, right))
        else:
            raise MalformedExpressionError("WITH joins one licence to one exception")
    return score_operand(stack.pop()), license_ids


def _tokenize(text: bytes, position: int) -> Iterator[str]:
    while match := _TOKEN.match(text, position):
        yield match[1].decode().lower()
        position = match.end()
