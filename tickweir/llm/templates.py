"""Chat template compiler: parses source into a syntax tree, folds constants, and compiles it to nested closures.

The language is a small subset of Jinja. ``{{ value }}`` outputs a value; ``{% if %}``, ``{% for %}`` and
``{% set %}`` provide control flow and assignment; ``{% generation %}`` marks the text a model is trained to
produce; ``{# #}`` is a comment; and a dash just inside a tag strips the adjacent whitespace. A template must have
exactly one top-level loop over ``messages``. Its iterations share no state, so a long conversation can be
rendered in chunks.

Templates are sandboxed and cannot access Python: dot notation looks up keys, never attributes, only the filters
listed here can be called, and source text is never evaluated as code.
"""

import ast
import operator
import re
from collections import deque
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any, NamedTuple


class TemplateError(ValueError):
    """Raised when a template is invalid."""


class Node(NamedTuple):
    """A syntax tree node. ``value`` is a constant, a name or an operation, depending on ``kind``."""

    kind: str
    value: Any = None
    children: tuple["Node", ...] = ()


def _to_text(value: Any) -> str:
    return "" if value is None else str(value)


def _item(container: Any, key: Any) -> Any:
    try:
        return container[key]
    except (LookupError, TypeError):
        return None


_FILTERS = {
    "trim": lambda value: _to_text(value).strip(),
    "lower": lambda value: _to_text(value).lower(),
    "upper": lambda value: _to_text(value).upper(),
    "capitalize": lambda value: _to_text(value).capitalize(),
    "replace": lambda value, old, new: _to_text(value).replace(old, new),
    "default": lambda value, fallback: fallback if value is None else value,
    "length": len,
}
_COMPARISONS = {
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "in": lambda item, container: item in container,
}
_ADDITIVE_OPERATORS = {
    "+": operator.add,
    "-": operator.sub,
    "~": lambda a, b: _to_text(a) + _to_text(b),
}
_OPERATIONS = {
    **_FILTERS,
    **_COMPARISONS,
    **_ADDITIVE_OPERATORS,
    "%": lambda a, b: operator.index(a) % b,
    "not": operator.not_,
    "item": _item,
    "list": lambda *items: items,
}
# Infix operators, from lowest to highest precedence.
_PRECEDENCE_LEVELS = (
    ("or",),
    ("and",),
    tuple(_COMPARISONS),
    tuple(_ADDITIVE_OPERATORS),
    ("%",),
)
_LITERALS = {"true": True, "false": False, "none": None}

_STRING = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""
_TAG = re.compile(
    rf"""(\{{#.*?#\}}|\{{\{{(?:{_STRING}|[^'"])*?\}}\}}|\{{%(?:{_STRING}|[^'"])*?%\}})""",
    re.DOTALL,
)
_TOKEN = re.compile(rf"{_STRING}|\w+|[=!<>]=|\S", re.DOTALL)


def parse(source: str) -> Node:
    """Parse a template into a syntax tree."""
    return _Parser(source).block()[0]


def fold(node: Node, constants: Mapping[str, Any]) -> Node:
    """Fold constant expressions using ``constants``, eliminate dead branches, and merge adjacent text nodes."""
    children = tuple(fold(child, constants) for child in node.children)
    constant_args = [child.value for child in children if child.kind == "constant"]
    match node.kind, children:
        case "name", _ if node.value in constants:
            return Node("constant", constants[node.value])
        case "for" | "set", _ if node.value in constants:
            raise TemplateError(f"{node.value} is a constant")
        case "apply", _ if len(constant_args) == len(children):
            try:
                return Node("constant", _OPERATIONS[node.value](*constant_args))
            except (TypeError, ArithmeticError) as error:
                raise TemplateError(
                    f"Cannot apply {node.value} to {constant_args}"
                ) from error
        case "and" | "or", (Node("constant", left_value) as left, right):
            return right if bool(left_value) == (node.kind == "and") else left
        case "if", (Node("constant", condition), then_branch, else_branch):
            return then_branch if condition else else_branch
        case "write", (Node("constant", value),):
            return Node("text", _to_text(value))
        case "block", _:
            return Node("block", children=_merge_adjacent_text(children))
    return node._replace(children=children)


class RenderBuffer:
    """Accumulates rendered text and the ``(start, end)`` spans marked as generated, in code points."""

    def __init__(self):
        self.pieces: list[str] = []
        self.length = 0
        self.spans: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        """Append text to the buffer."""
        self.pieces.append(text)
        self.length += len(text)

    def mark_from(self, start: int) -> None:
        """Record a generated span from ``start`` to the current position, replacing any nested spans."""
        while self.spans and self.spans[-1][0] >= start:
            self.spans.pop()
        if start < self.length:
            self.spans.append((start, self.length))


Closure = Callable[[dict, RenderBuffer], Any]


class Template:
    """A compiled template. Keyword arguments define constants it can reference, such as ``bos_token``."""

    def __init__(self, source: str, **constants: str | int | bool | None):
        statements = fold(parse(source), {**_LITERALS, **constants}).children
        loop_indices = [
            i
            for i, node in enumerate(statements)
            if node.kind == "for" and node.children[0] == Node("name", "messages")
        ]
        if len(loop_indices) != 1:
            raise TemplateError(
                "A template needs exactly one outermost loop over messages"
            )
        names, loop = set(), statements[loop_indices[0]]
        self._opening = _compile_node(
            Node("block", children=statements[: loop_indices[0]]), names
        )
        self._variable = loop.value
        self._turn = _compile_node(loop.children[1], names | {loop.value, "loop"})
        self._closing = _compile_node(
            Node("block", children=statements[loop_indices[0] + 1 :]), names
        )

    def render(
        self, messages: Sequence[dict], start_index: int = 0, total: int | None = None
    ) -> tuple[str, list[tuple[int, int]]]:
        """Render a conversation and return its text and generated spans.

        To render one chunk, pass its first message's ``start_index`` and the conversation's ``total`` message count.
        """
        total = len(messages) if total is None else total
        scope, out = {}, RenderBuffer()
        self._opening(scope, RenderBuffer() if start_index else out)
        for loop_scope in _loop_scopes(
            scope, self._variable, messages, start_index, total
        ):
            self._turn(loop_scope, out)
        if start_index + len(messages) == total:
            self._closing(scope, out)
        return "".join(out.pieces), out.spans


class _Parser:
    """Recursive descent parser over a template's text segments and tags, and the tokens of the current tag."""

    def __init__(self, source: str):
        segments = _TAG.split(source)
        for i in range(1, len(segments), 2):
            if segments[i][2] == "-":
                segments[i - 1] = segments[i - 1].rstrip()
            if segments[i][-3] == "-":
                segments[i + 1] = segments[i + 1].lstrip()
        self._pieces = deque(segments)
        self._tokens = deque()

    def block(self, *end_tags: str) -> tuple[Node, str | None]:
        """Parse statements up to one of ``end_tags``, and return the block and the tag that ended it."""
        statements = []
        while True:
            if self._tokens:
                raise TemplateError(f"Unexpected {self._tokens[0]}")
            if re.search(r"\{[{%#]", self._pieces[0]):
                raise TemplateError(f"Unclosed tag in {self._pieces[0]!r}")
            statements.append(Node("text", self._pieces.popleft()))
            if not self._pieces:
                if end_tags:
                    raise TemplateError(f"Missing {end_tags[-1]}")
                return Node("block", children=tuple(statements)), None
            tag = self._pieces.popleft()
            if tag.startswith("{#"):
                continue
            self._tokens.extend(
                _TOKEN.findall(tag[2:-2].removeprefix("-").removesuffix("-"))
            )
            if tag.startswith("{{"):
                statements.append(Node("write", children=(self._expression(),)))
            elif end_tag := self._accept(*end_tags):
                return Node("block", children=tuple(statements)), end_tag
            else:
                statements.append(
                    self._statement(self._expect("if", "for", "set", "generation"))
                )

    def _statement(self, keyword: str) -> Node:
        if keyword == "generation":
            return Node("generation", children=(self.block("endgeneration")[0],))
        if keyword == "if":
            condition = self._expression()
            body, end_tag = self.block("elif", "else", "endif")
            if end_tag == "elif":
                return Node("if", children=(condition, body, self._statement("if")))
            return Node(
                "if",
                children=(
                    condition,
                    body,
                    self.block("endif")[0] if end_tag == "else" else Node("block"),
                ),
            )
        name = self._name()
        self._expect("=" if keyword == "set" else "in")
        value = self._expression()
        return Node(
            keyword,
            name,
            (value,) if keyword == "set" else (value, self.block("endfor")[0]),
        )

    def _expression(self) -> Node:
        value = self._infix(0)
        if not self._accept("if"):
            return value
        condition = self._infix(0)
        return Node(
            "if",
            children=(
                condition,
                value,
                self._expression() if self._accept("else") else Node("constant"),
            ),
        )

    def _infix(self, level: int) -> Node:
        if level == len(_PRECEDENCE_LEVELS):
            return self._suffixed(self._atom())
        if "==" in _PRECEDENCE_LEVELS[level] and self._accept("not"):
            return Node("apply", "not", (self._infix(level),))
        value = self._infix(level + 1)
        while op := self._accept(*_PRECEDENCE_LEVELS[level]):
            value = Node(
                "apply" if op in _OPERATIONS else op,
                op,
                (value, self._infix(level + 1)),
            )
        return value

    def _suffixed(self, value: Node) -> Node:
        while op := self._accept(".", "[", "|"):
            if op == ".":
                value = Node("apply", "item", (value, Node("constant", self._name())))
            elif op == "[":
                value = Node("apply", "item", (value, self._expression()))
                self._expect("]")
            else:
                name = self._expect(*_FILTERS)
                value = Node(
                    "apply",
                    name,
                    (value, *(self._list(")") if self._accept("(") else ())),
                )
        return value

    def _atom(self) -> Node:
        if self._accept("["):
            return Node("apply", "list", self._list("]"))
        if self._accept("("):
            value = self._expression()
            self._expect(")")
            return value
        if self._tokens and re.fullmatch(
            f"{_STRING}|0|[1-9][0-9]*", self._tokens[0], re.DOTALL
        ):
            return Node(
                "constant",
                ast.literal_eval(self._tokens.popleft().replace("\n", r"\n")),
            )
        return Node("name", self._name())

    def _list(self, end_token: str) -> tuple[Node, ...]:
        items = []
        while not self._accept(end_token):
            if items:
                self._expect(",")
            items.append(self._expression())
        return tuple(items)

    def _name(self) -> str:
        if not self._tokens or not self._tokens[0].isidentifier():
            raise TemplateError(f"Expected a name before {' '.join(self._tokens)!r}")
        return self._tokens.popleft()

    def _accept(self, *choices: str) -> str | None:
        return (
            self._tokens.popleft()
            if self._tokens and self._tokens[0] in choices
            else None
        )

    def _expect(self, *choices: str) -> str:
        if not (token := self._accept(*choices)):
            raise TemplateError(
                f"Expected one of {choices} before {' '.join(self._tokens)!r}"
            )
        return token


def _merge_adjacent_text(statements: Sequence[Node]) -> tuple[Node, ...]:
    merged = []
    for statement in statements:
        for node in statement.children if statement.kind == "block" else [statement]:
            if merged and merged[-1].kind == node.kind == "text":
                merged[-1] = Node("text", merged[-1].value + node.value)
            elif node != Node("text", ""):
                merged.append(node)
    return tuple(merged)


def _compile_node(node: Node, names: set[str]) -> Closure:
    """Compile a node to a closure. ``names`` holds the variables in scope; a ``set`` statement adds to it in place."""
    kind, value, children = node
    if kind == "for":
        child_fns = [
            _compile_node(children[0], names),
            _compile_node(children[1], names | {value, "loop"}),
        ]
    else:
        child_fns = [_compile_node(child, names) for child in children]

    def run_block(scope: dict, out: RenderBuffer) -> None:
        for child_fn in child_fns:
            child_fn(scope, out)

    def run_loop(scope: dict, out: RenderBuffer) -> None:
        items = child_fns[0](scope, out) or ()
        for loop_scope in _loop_scopes(scope, value, items, 0, len(items)):
            child_fns[1](loop_scope, out)

    def run_generation(scope: dict, out: RenderBuffer) -> None:
        start = out.length
        child_fns[0](scope, out)
        out.mark_from(start)

    match kind, child_fns:
        case "constant", _:
            return lambda scope, out: value
        case "name", _:
            if value not in names:
                raise TemplateError(f"{value} is not available here")
            return lambda scope, out: scope.get(value)
        case "apply", _:
            operation = _OPERATIONS[value]
            return lambda scope, out: operation(
                *[child_fn(scope, out) for child_fn in child_fns]
            )
        case "and", (left, right):
            return lambda scope, out: left(scope, out) and right(scope, out)
        case "or", (left, right):
            return lambda scope, out: left(scope, out) or right(scope, out)
        case "if", (condition, then_branch, else_branch):
            return lambda scope, out: (
                then_branch if condition(scope, out) else else_branch
            )(scope, out)
        case "text", _:
            return lambda scope, out: out.write(value)
        case "write", (expression,):
            return lambda scope, out: out.write(_to_text(expression(scope, out)))
        case "set", (expression,):
            names.add(value)
            return lambda scope, out: scope.update({value: expression(scope, out)})
    return {"block": run_block, "for": run_loop, "generation": run_generation}[kind]


def _loop_scopes(
    scope: dict, name: str, items: Sequence, start_index: int, total: int
) -> Iterator[dict]:
    for index, item in enumerate(items, start_index):
        loop = {
            "index0": index,
            "index": index + 1,
            "first": index == 0,
            "last": index == total - 1,
            "length": total,
        }
        yield {**scope, name: item, "loop": loop}
