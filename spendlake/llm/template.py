"""A small template language for chat formats, compiled to Python closures.

    {{ value }}                              a value as text
    {% for name in values %} ... {% endfor %}
    {% if test %} ... {% elif test %} ... {% else %} ... {% endif %}
    {% generation %} ... {% endgeneration %}  text that a model is trained to write

Values are names, ``a.b`` (a key of a mapping), 'text' or "text", joined by
``~``; tests are values, ``==``, ``!=``, ``not``, ``and``, ``or`` and brackets.
``value | filter`` applies a function that the caller supplies. Nothing else is
reachable from a template: no attributes, calls or modules.

A template is parsed into a syntax tree, parts that don't depend on data are
folded into plain text, and the tree becomes closures that yield the rendered
text piece by piece, each with a flag that says whether it is generated.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import Any

Scope = Mapping[str, Any]
Piece = tuple[str, bool]
Filters = Mapping[str, Callable[[str], str]]


class TemplateError(ValueError):
    """A template that isn't in the language, or a value that isn't there."""


@dataclass(frozen=True)
class Text:
    text: str


@dataclass(frozen=True)
class Name:
    path: tuple[str, ...]


@dataclass(frozen=True)
class Apply:
    """A filter or an operator with its operands."""

    what: str
    parts: tuple[Any, ...]


@dataclass(frozen=True)
class Show:
    value: Any


@dataclass(frozen=True)
class Loop:
    name: str
    values: Any
    body: tuple[Any, ...]


@dataclass(frozen=True)
class Choice:
    test: Any
    then: tuple[Any, ...]
    otherwise: tuple[Any, ...]


@dataclass(frozen=True)
class Generation:
    body: tuple[Any, ...]


_PART = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
_WORD = re.compile(r"""\s*(?:([A-Za-z_]\w*(?:\.[A-Za-z_]\w*)*)|'([^']*)'|"([^"]*)"|(==|!=|[~|()]))""")
_OPERATORS = ("or", "and", "not", "==", "!=", "~", "|")


class _Expression:
    """Recursive-descent parser of one expression, loosest operator first."""

    def __init__(self, source: str):
        self.words, at = [], 0
        source = source.strip()
        while at < len(source):
            m = _WORD.match(source, at)
            if not m:
                raise TemplateError(f"can't read {source[at:]!r}")
            text = m[2] if m[2] is not None else m[3]
            self.words.append(Text(text) if text is not None else m[1] or m[4])
            at = m.end()

    def parse(self) -> Any:
        value = self.either()
        if self.words:
            raise TemplateError(f"unexpected {self.words[0]!r}")
        return value

    def takes(self, *words: str) -> str | None:
        return self.words.pop(0) if self.words and self.words[0] in words else None

    def _chain(self, below: Callable[[], Any], *operators: str) -> Any:
        value = below()
        while operator := self.takes(*operators):
            value = Apply(operator, (value, below()))
        return value

    def either(self) -> Any:
        return self._chain(self.both, "or")

    def both(self) -> Any:
        return self._chain(self.negated, "and")

    def negated(self) -> Any:
        return Apply("not", (self.negated(),)) if self.takes("not") else self._chain(self.joined, "==", "!=")

    def joined(self) -> Any:
        return self._chain(self.filtered, "~")

    def filtered(self) -> Any:
        value = self.single()
        while self.takes("|"):
            if not self.words or not isinstance(self.words[0], str) or not self.words[0].isidentifier():
                raise TemplateError("a filter's name must follow |")
            value = Apply("|" + self.words.pop(0), (value,))
        return value

    def single(self) -> Any:
        if self.takes("("):
            value = self.either()
            if not self.takes(")"):
                raise TemplateError("a bracket is left open")
            return value
        if not self.words:
            raise TemplateError("a value is missing")
        word = self.words.pop(0)
        if isinstance(word, Text):
            return word
        if word in _OPERATORS or word == ")":
            raise TemplateError(f"unexpected {word!r}")
        return Name(tuple(word.split(".")))


def parse(source: str) -> tuple[Any, ...]:
    """The syntax tree of a template."""
    parts: list[Any] = []
    at = 0
    for m in _PART.finditer(source):
        if m.start() > at:
            parts.append(Text(source[at : m.start()]))
        parts.append(Show(_Expression(m[1]).parse()) if m[1] is not None else m[2].strip())
        at = m.end()
    if at < len(source):
        parts.append(Text(source[at:]))
    body, rest = _body(parts, ())
    if rest:
        raise TemplateError(f"unexpected {rest[0]!r}")
    return body


def _body(parts: list[Any], ends: tuple[str, ...]) -> tuple[tuple[Any, ...], list[Any]]:
    """Nodes up to a tag of ``ends``, and what follows, that tag included."""
    nodes: list[Any] = []
    while parts:
        part = parts[0]
        if not isinstance(part, str):
            nodes.append(part)
            parts = parts[1:]
            continue
        word, _, more = part.partition(" ")
        if word in ends:
            return tuple(nodes), parts
        if word == "for" and (m := re.fullmatch(r"([A-Za-z_]\w*)\s+in\s+(.+)", more.strip(), re.S)):
            inner, parts = _body(parts[1:], ("endfor",))
            nodes.append(Loop(m[1], _Expression(m[2]).parse(), inner))
        elif word == "generation":
            inner, parts = _body(parts[1:], ("endgeneration",))
            nodes.append(Generation(inner))
        elif word == "if":
            node, parts = _choice(parts)
            nodes.append(node)
        else:
            raise TemplateError(f"unexpected tag {part!r}")
        parts = parts[1:]
    if ends:
        raise TemplateError(f"{ends[-1]} is missing")
    return tuple(nodes), []


def _choice(parts: list[Any]) -> tuple[Choice, list[Any]]:
    test = _Expression(parts[0].partition(" ")[2]).parse()
    then, parts = _body(parts[1:], ("elif", "else", "endif"))
    otherwise: tuple[Any, ...] = ()
    if parts[0].startswith("elif"):
        node, parts = _choice(parts)
        otherwise = (node,)
    elif parts[0] == "else":
        otherwise, parts = _body(parts[1:], ("endif",))
    return Choice(test, then, otherwise), parts


def _apply(what: str, parts: list[Any], filters: Filters) -> Any:
    if what == "~":
        return _shown(parts[0]) + _shown(parts[1])
    if what == "not":
        return not parts[0]
    if what in ("==", "!="):
        return (parts[0] == parts[1]) == (what == "==")
    if what in ("and", "or"):
        return parts[1] if bool(parts[0]) == (what == "and") else parts[0]
    return filters[what[1:]](_shown(parts[0]))


def _shown(value: Any) -> str:
    return "" if value is None else str(value)


@dataclass(frozen=True)
class _Constant:
    value: Any


def _fold_value(node: Any, filters: Filters) -> Any:
    if isinstance(node, Text):
        return _Constant(node.text)
    if isinstance(node, Apply):
        if node.what[0] == "|" and node.what[1:] not in filters:
            raise TemplateError(f"there is no filter {node.what[1:]}")
        parts = tuple(_fold_value(p, filters) for p in node.parts)
        if all(isinstance(p, _Constant) for p in parts):
            return _Constant(_apply(node.what, [p.value for p in parts], filters))
        return Apply(node.what, parts)
    return node


def fold(nodes: tuple[Any, ...], filters: Filters) -> tuple[Any, ...]:
    """The tree with constant values computed, decided choices resolved and neighbouring texts joined."""
    out: list[Any] = []
    for node in nodes:
        made: tuple[Any, ...] = (node,)
        if isinstance(node, Show):
            value = _fold_value(node.value, filters)
            made = (Text(_shown(value.value)),) if isinstance(value, _Constant) else (Show(value),)
        elif isinstance(node, Choice):
            test = _fold_value(node.test, filters)
            then, otherwise = fold(node.then, filters), fold(node.otherwise, filters)
            made = (then if test.value else otherwise) if isinstance(test, _Constant) else (Choice(test, then, otherwise),)
        elif isinstance(node, Loop):
            made = (Loop(node.name, _fold_value(node.values, filters), fold(node.body, filters)),)
        elif isinstance(node, Generation):
            made = (Generation(fold(node.body, filters)),)
        for new in made:
            if isinstance(new, Text) and out and isinstance(out[-1], Text):
                out[-1] = Text(out[-1].text + new.text)
            elif new != Text(""):
                out.append(new)
    return tuple(out)


def _value_closure(node: Any, filters: Filters) -> Callable[[Scope], Any]:
    if isinstance(node, _Constant):
        return lambda scope: node.value
    if isinstance(node, Name):

        def look_up(scope: Scope) -> Any:
            value: Any = scope
            for key in node.path:
                if not isinstance(value, Mapping) or key not in value:
                    raise TemplateError(f"there is no {'.'.join(node.path)}")
                value = value[key]
            return value

        return look_up
    parts = [_value_closure(p, filters) for p in node.parts]
    if node.what in ("and", "or"):
        # The second value is looked at only if the first doesn't decide.
        return lambda scope: parts[1](scope) if bool(first := parts[0](scope)) == (node.what == "and") else first
    return lambda scope: _apply(node.what, [p(scope) for p in parts], filters)


def _closure(nodes: tuple[Any, ...], filters: Filters, generated: bool) -> Callable[[Scope], Iterator[Piece]]:
    steps = [_node_closure(n, filters, generated) for n in nodes]

    def render(scope: Scope) -> Iterator[Piece]:
        for step in steps:
            yield from step(scope)

    return render


def _node_closure(node: Any, filters: Filters, generated: bool) -> Callable[[Scope], Iterable[Piece]]:
    if isinstance(node, Text):
        piece = ((node.text, generated),)
        return lambda scope: piece
    if isinstance(node, Show):
        value = _value_closure(node.value, filters)
        return lambda scope: ((_shown(value(scope)), generated),)
    if isinstance(node, Generation):
        return _closure(node.body, filters, True)
    if isinstance(node, Choice):
        test = _value_closure(node.test, filters)
        then, otherwise = _closure(node.then, filters, generated), _closure(node.otherwise, filters, generated)
        return lambda scope: then(scope) if test(scope) else otherwise(scope)
    values, body = _value_closure(node.values, filters), _closure(node.body, filters, generated)

    def loop(scope: Scope) -> Iterator[Piece]:
        for value in values(scope):
            yield from body({**scope, node.name: value})

    return loop


def compile_template(source: str, filters: Filters | None = None) -> Callable[[Scope], Iterator[Piece]]:
    """A function that renders ``source`` for the names in a mapping, as pieces
    (text, generated) in order. Loops take any iterable and read it as they go."""
    filters = filters or {}
    return _closure(fold(parse(source), filters), filters, False)
