"""Parse and evaluate SPDX licence expressions like ``MIT OR (GPL-2.0+ WITH Classpath-exception-2.0 AND Apache-2.0)``."""

from __future__ import annotations

import re
from typing import NamedTuple

from meterwise.runtime import register_module_by_value

register_module_by_value(__name__)

OTHER = "other"

# Permissiveness score of each licence family, from 0 (no reuse allowed) to 1 (unconditional reuse).
PERMISSIVENESS = {
    "public-domain": 1.0,
    "mit": 0.9,
    "bsd": 0.9,
    "isc": 0.9,
    "zlib": 0.9,
    "apache": 0.9,
    "cc-by": 0.8,
    "mpl": 0.6,
    "epl": 0.6,
    "lgpl": 0.6,
    "cc-by-sa": 0.5,
    "gfdl": 0.5,
    "gpl": 0.4,
    "agpl": 0.3,
    "cc-by-nd": 0.2,
    "cc-by-nc": 0.1,
    "all-rights-reserved": 0.0,
    OTHER: 0.0,
}

# Identifiers that do not start with their family name.
_ALIASES = {"0bsd": "bsd", "cc0": "public-domain", "unlicense": "public-domain"}
_FAMILIES = {**{family: family for family in PERMISSIVENESS}, **_ALIASES}

# An exception waives some conditions of a copyleft licence, making it roughly equivalent to weak copyleft.
_COPYLEFT = {"gpl", "agpl"}
_PERMISSIVENESS_WITH_EXCEPTION = PERMISSIVENESS["lgpl"]

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(r"[ \t]*([()]|[A-Za-z0-9][A-Za-z0-9.:+-]*)")


class MalformedExpression(ValueError):
    """Raised when the text is not a valid licence expression."""


class LicenseTerms(NamedTuple):
    """The licence families in an expression, and the permissiveness score of the least restrictive option it allows."""

    families: frozenset[str]
    freedom: float


def get_license_family(identifier: str) -> str:
    """Return the identifier's family by longest prefix match, e.g. ``cc-by-nc`` for ``CC-BY-NC-SA-4.0``."""
    parts = identifier.lower().rstrip("+.").split("-", 3)
    prefixes = ("-".join(parts[:count]) for count in range(len(parts), 0, -1))
    return next(
        (_FAMILIES[prefix] for prefix in prefixes if prefix in _FAMILIES), OTHER
    )


def to_postfix(text: str, pos: int = 0) -> list[str]:
    """Convert the expression starting at ``pos`` to lowercase postfix tokens using the shunting-yard algorithm.

    Parsing stops at the end of the line or at the first input that cannot continue the expression.
    """
    output: list[str] = []
    stack: list[str] = []
    depth, expect_operand = 0, True
    while match := _TOKEN.match(text, pos):
        token, pos = match[1].lower(), match.end()
        if expect_operand and token == "(":
            stack.append(token)
            depth += 1
        elif expect_operand and token != ")" and token not in _PRECEDENCE:
            output.append(token)
            expect_operand = False
        elif not expect_operand and token in _PRECEDENCE:
            while stack and _PRECEDENCE.get(stack[-1], 0) >= _PRECEDENCE[token]:
                output.append(stack.pop())
            stack.append(token)
            expect_operand = True
        elif not expect_operand and token == ")" and depth:
            while (operator := stack.pop()) != "(":
                output.append(operator)
            depth -= 1
        else:
            break
    if expect_operand or depth:
        raise MalformedExpression("A licence or a closing bracket is missing")
    return output + stack[::-1]


def _resolve_terms(operand: str | LicenseTerms) -> LicenseTerms:
    if isinstance(operand, LicenseTerms):
        return operand
    family = get_license_family(operand)
    return LicenseTerms(frozenset([family]), PERMISSIVENESS[family])


def _apply_operator(
    operator: str, left: str | LicenseTerms, right: str | LicenseTerms
) -> LicenseTerms:
    if operator != "with":
        left = _resolve_terms(left)
        right = _resolve_terms(right)
        combine = max if operator == "or" else min
        return LicenseTerms(
            left.families | right.families, combine(left.freedom, right.freedom)
        )
    if isinstance(left, LicenseTerms) or isinstance(right, LicenseTerms):
        raise MalformedExpression("WITH joins one licence and one exception")
    terms = _resolve_terms(left)
    return (
        terms._replace(freedom=_PERMISSIVENESS_WITH_EXCEPTION)
        if terms.families <= _COPYLEFT
        else terms
    )


def evaluate(text: str, pos: int = 0) -> LicenseTerms:
    """Evaluate an expression: OR takes the more permissive operand, AND the stricter one, and WITH relaxes copyleft."""
    operands: list[str | LicenseTerms] = []
    for token in to_postfix(text, pos):
        if token in _PRECEDENCE:
            operands[-2:] = [_apply_operator(token, *operands[-2:])]
        else:
            operands.append(token)
    return _resolve_terms(operands[0])
