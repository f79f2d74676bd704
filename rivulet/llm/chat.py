"""Chat formatting with a small sandboxed template language.

A template is text with ``{{ expression }}``, ``{% for x in list %}``,
``{% if %}``, ``{% elif %}``, ``{% else %}`` and ``{% generation %}``, which
marks what a model should learn to write. Expressions may use names, fields,
constants, comparisons, ``and``/``or``/``not``, ``+`` and the functions in
``FUNCTIONS``; nothing else can be reached. A template is parsed into a tree,
its constant parts are folded, and the rest becomes Python closures.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

CHATML = ("{% for message in messages %}<|im_start|>{{ line(message.role) }}\n"
          "{% if message.role == 'assistant' %}{% generation %}{{ escape(message.text) }}{% endgeneration %}"
          "{% else %}{{ escape(message.text) }}{% endif %}<|im_end|>\n{% endfor %}")


def escape(text: str) -> str:
    """Break up control strings: ``<|`` becomes ``<\\|``, and so on for what already looks escaped."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def line(text: str) -> str:
    """``escape``, and keep the text on one line."""
    return escape(text).replace("\\", "\\\\").replace("\n", "\\n")


def unline(text: str) -> str:
    """Undo ``line``."""
    return unescape(re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text))


FUNCTIONS: dict[str, Callable[[str], str]] = {"escape": escape, "line": line, "trim": str.strip}
OPERATORS = {ast.Eq: operator.eq, ast.NotEq: operator.ne}


class Text(NamedTuple):
    value: str


class Output(NamedTuple):
    value: Any  # an expression's closure, or Constant


class Branch(NamedTuple):
    test: Any
    body: list
    other: list


class Loop(NamedTuple):
    name: str
    items: Any
    body: list


class Generation(NamedTuple):
    body: list


class Constant(NamedTuple):
    value: Any

    def __call__(self, names: dict) -> Any:
        return self.value


def compile_expression(source: str) -> Callable[[dict], Any]:
    """A closure from the names in scope to the value; a ``Constant`` if it depends on none."""
    try:
        return _expression(ast.parse(source.strip(), mode="eval").body)
    except SyntaxError as e:
        raise ValueError(f"not an expression: {source.strip()}") from e


def _folded(function: Callable, *parts: Callable) -> Callable[[dict], Any]:
    if all(isinstance(p, Constant) for p in parts):
        return Constant(function(*(p.value for p in parts)))
    return lambda names: function(*(p(names) for p in parts))


def _expression(node: ast.expr) -> Callable[[dict], Any]:
    match node:
        case ast.Constant(value=str() | int() | bool() | None as value):
            return Constant(value)
        case ast.Name(id=name):
            return lambda names: names[name]
        case ast.Attribute(value=inner, attr=field):
            return _folded(lambda record: record[field], _expression(inner))
        case ast.Subscript(value=inner, slice=ast.Constant(value=str() as field)):
            return _folded(lambda record: record[field], _expression(inner))
        case ast.Compare(left=left, ops=[op], comparators=[right]) if type(op) in OPERATORS:
            return _folded(OPERATORS[type(op)], _expression(left), _expression(right))
        case ast.UnaryOp(op=ast.Not(), operand=inner):
            return _folded(operator.not_, _expression(inner))
        case ast.BinOp(left=left, op=ast.Add(), right=right):
            return _folded(operator.add, _expression(left), _expression(right))
        case ast.BoolOp(op=op, values=values):
            parts = [_expression(v) for v in values]
            return _folded(all if isinstance(op, ast.And) else any, _folded(lambda *x: x, *parts))
        case ast.Call(func=ast.Name(id=name), args=[argument], keywords=[]) if name in FUNCTIONS:
            return _folded(FUNCTIONS[name], _expression(argument))
    raise ValueError(f"not allowed in a template: {ast.unparse(node)}")


def parse(template: str) -> list:
    """The template's syntax tree."""
    tokens = [t for t in re.split(r"(\{\{.*?\}\}|\{%.*?%\})", template, flags=re.S) if t]
    body, end = _body(tokens)
    if end:
        raise ValueError(f"unexpected {{% {end} %}}")
    return body


def _body(tokens: list[str]) -> tuple[list, str]:
    """Nodes up to a tag that ends or divides the enclosing block, and that tag."""
    nodes: list = []
    while tokens:
        token = tokens.pop(0)
        if token.startswith("{{"):
            nodes.append(Output(compile_expression(token[2:-2])))
        elif not token.startswith("{%"):
            nodes.append(Text(token))
        else:
            tag = token[2:-2].strip()
            if tag == "else" or tag.startswith(("elif ", "end")):
                return nodes, tag
            nodes.append(_block(tag, tokens))
    return nodes, ""


def _block(tag: str, tokens: list[str]) -> NamedTuple:
    body, end = _body(tokens)
    if tag.startswith("if "):
        other: list = []
        if end.startswith("elif "):
            return Branch(compile_expression(tag[3:]), body, [_block(end[2:], tokens)])
        if end == "else":
            other, end = _body(tokens)
        node, closing = Branch(compile_expression(tag[3:]), body, other), "endif"
    elif m := re.fullmatch(r"for (\w+) in (.+)", tag, re.S):
        node, closing = Loop(m[1], compile_expression(m[2]), body), "endfor"
    elif tag == "generation":
        node, closing = Generation(body), "endgeneration"
    else:
        raise ValueError(f"unknown tag {{% {tag} %}}")
    if end != closing:
        raise ValueError(f"{{% {tag} %}} needs {{% {closing} %}}")
    return node


def fold(nodes: list) -> list:
    """Turn constant outputs into text, choose constant branches and join neighbouring texts."""
    done: list = []
    for node in nodes:
        match node:
            case Output(Constant(value)):
                new: list = [Text(str(value))]
            case Branch(Constant(value), body, other):
                new = fold(body if value else other)
            case Branch(test, body, other):
                new = [Branch(test, fold(body), fold(other))]
            case Loop(name, items, body):
                new = [Loop(name, items, fold(body))]
            case Generation(body):
                new = [Generation(fold(body))]
            case _:
                new = [node]
        for n in new:
            if isinstance(n, Text) and done and isinstance(done[-1], Text):
                done[-1] = Text(done[-1].value + n.value)
            else:
                done.append(n)
    return done


Chunk = tuple[str, bool]  # text, and whether a model should learn it
STEP: Chunk = ("", False)  # comes after each turn of a loop: a place where output may be cut


def compile_template(template: str) -> Callable[[dict], Iterator[Chunk]]:
    """A function that renders names to chunks, reading lists one item at a time."""
    return _sequence(fold(parse(template)))


def _sequence(nodes: list) -> Callable[[dict], Iterator[Chunk]]:
    parts = [_renderer(n) for n in nodes]

    def render(names: dict) -> Iterator[Chunk]:
        for part in parts:
            yield from part(names)
    return render


def _renderer(node: NamedTuple) -> Callable[[dict], Iterable[Chunk]]:
    match node:
        case Text(value):
            chunk = [(value, False)]
            return lambda names: chunk
        case Output(value):
            return lambda names: [(str(value(names)), False)]
        case Branch(test, body, other):
            yes, no = _sequence(body), _sequence(other)
            return lambda names: (yes if test(names) else no)(names)
        case Generation(body):
            inner = _sequence(body)
            return lambda names: ((text, True) for text, _ in inner(names))
        case Loop(name, items, body):
            inner = _sequence(body)

            def loop(names: dict) -> Iterator[Chunk]:
                for item in items(names):
                    yield from inner({**names, name: item})
                    yield STEP
            return loop
    raise TypeError(node)


class Piece(NamedTuple):
    """Part of a formatted conversation; ``learn`` has the (start, stop) characters under the loss mask."""

    text: str
    learn: list[tuple[int, int]]


def pieces(chunks: Iterable[Chunk], max_chars: int) -> Iterator[Piece]:
    """Join chunks into pieces that end after a loop's turn once they have ``max_chars`` characters."""
    texts: list[str] = []
    learn: list[tuple[int, int]] = []
    size = 0
    for chunk in chunks:
        text, learned = chunk
        if chunk is STEP:
            if size >= max_chars:
                yield Piece("".join(texts), learn)
                texts, learn, size = [], [], 0
            continue
        if learned:
            learn.append((size, size + len(text)))
        texts.append(text)
        size += len(text)
    if texts:
        yield Piece("".join(texts), learn)


def format_conversations(turns: DataFrame, template: str = CHATML, id_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text", max_piece_chars: int = 1_000_000) -> DataFrame:
    """Render each conversation: one row per piece (``conversation``, ``piece``, ``text``, ``learn``).

    Turns are taken in order of turn number, then role and text, so ties and
    repeated rows have a fixed order and all stay. Null roles and texts are
    empty; turns with a null id form one conversation. Most conversations are
    one piece. Longer ones continue in further pieces, cut between turns, so
    that a conversation of any length streams through in bounded memory. The
    pieces of a conversation lie in one partition, in order.
    """
    narrow = turns.select(turns[id_col].alias("id"), turns[turn_col].alias("turn"), turns[role_col].alias("role"),
                          turns[text_col].alias("text"))
    ordered = narrow.repartition("id").sortWithinPartitions("id", "turn", "role", "text")
    kind = StructType([StructField("conversation", narrow.schema["id"].dataType), *StructType.fromDDL(
        "piece long, text string, learn array<struct<start:long,stop:long>>").fields])

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = compile_template(template)
        rows = ((i, {"role": role or "", "text": text or ""}) for batch in batches for i, role, text in zip(
            *(batch.column(c).to_pylist() for c in ("id", "role", "text"))))
        out: list[tuple] = []
        size = 0
        for key, group in groupby(rows, key=lambda r: r[0]):
            for n, piece in enumerate(pieces(run({"messages": (m for _, m in group)}), max_piece_chars)):
                out.append((key, n, piece.text, [{"start": a, "stop": b} for a, b in piece.learn]))
                size += len(piece.text)
                if size > max_piece_chars:
                    yield as_batch(out)
                    out, size = [], 0
        if out:
            yield as_batch(out)

    arrow = to_arrow_schema(kind)

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow)

    return ordered.mapInArrow(render, kind)


class Turn(NamedTuple):
    role: str
    text: str
    learned: list[str]


def read_turns(text: str, learn: list[tuple[int, int]]) -> Iterator[Turn]:
    """The turns of a piece in the default template, unescaped, with what each has under the loss mask."""
    spans = iter(learn)
    span = next(spans, None)
    for m in re.finditer(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", text, re.S):
        learned = []
        while span and span[0] < m.end():
            learned.append(unescape(text[span[0]:span[1]]))
            span = next(spans, None)
        yield Turn(unline(m[1]), unescape(m[2]), learned)
