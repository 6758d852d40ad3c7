"""A small, sandboxed language for chat templates, compiled to Python closures.

A template is text with the following tags. A ``-`` just inside a tag strips adjacent whitespace.

* ``{{ expression }}`` outputs a value, and ``{# ... #}`` is a comment.
* ``{% for message in messages %}`` ... ``{% endfor %}`` must appear exactly once, at the top level.
  Its body can use ``message.role``, ``message.text``, ``loop.index0``, ``loop.length``,
  ``loop.first`` and ``loop.last``.
* ``{% if ... %}``, ``{% elif ... %}``, ``{% else %}`` and ``{% endif %}`` define conditionals.
* ``{% set name = ... %}`` binds a variable for the rest of its block.
* ``{% generation %}`` ... ``{% endgeneration %}`` marks what a model is trained to produce.

Expressions are a subset of Python's: literals, tuples, comparisons, ``in``, ``and``, ``or``,
``not``, ``+``, ``-``, ``%``, ``a if b else c``, and the functions ``trim``, ``upper``, ``lower``
and ``length``. Nothing else is accessible, and no template is ever passed to ``eval``. Since turns
are rendered independently, a long conversation can be rendered in chunks by separate tasks.
"""

import ast
import operator
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any, Self


class TemplateError(ValueError):
    """Raised when a template is malformed or violates the sandbox restrictions."""


@dataclass(frozen=True)
class Constant:
    """A compile-time constant."""

    value: Any


@dataclass(frozen=True)
class Variable:
    """A variable reference, such as ``message.text``."""

    name: str


@dataclass(frozen=True)
class Call:
    """A call to an allowlisted function or operator."""

    function: Callable
    arguments: tuple["Node", ...]


@dataclass(frozen=True)
class Conditional:
    """An if/else expression or statement."""

    test: "Node"
    then: "Node"
    otherwise: "Node"


@dataclass(frozen=True)
class Output:
    """A statement that writes the value of an expression."""

    value: "Node"


@dataclass(frozen=True)
class Block:
    """A sequence of statements. A ``generated`` block's output is included in the loss mask."""

    statements: tuple["Node", ...]
    generated: bool = False


@dataclass(frozen=True)
class Binding:
    """A variable binding scoped to ``body``."""

    name: str
    value: "Node"
    body: "Node"


type Node = Constant | Variable | Call | Conditional | Output | Block | Binding

_MAX_VALUE_CHARS = 1 << 28


def _add(left: Any, right: Any) -> Any:
    if isinstance(left, str | tuple) and len(left) + len(right) > _MAX_VALUE_CHARS:
        raise TemplateError("A value grew too long")
    return left + right


_FUNCTIONS = {"trim": str.strip, "upper": str.upper, "lower": str.lower, "length": len}
_OPERATORS = {
    ast.Add: _add,
    ast.Sub: operator.sub,
    ast.Mod: lambda left, right: operator.index(left) % right,
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.In: lambda left, right: left in right,
    ast.NotIn: lambda left, right: left not in right,
}
_LOOP_VARIABLES = ("loop.index0", "loop.length", "loop.first", "loop.last")
_TAG_PATTERN = re.compile(r"(\{\{.*?\}\}|\{%.*?%\}|\{#.*?#\})", re.DOTALL)


@dataclass
class RenderBuffer:
    """Accumulates rendered text and its loss mask ``spans``, given as code point offsets."""

    pieces: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    @property
    def text(self) -> str:
        """The text rendered so far."""
        return "".join(self.pieces)

    def write(self, text: str) -> None:
        """Append ``text``."""
        self.pieces.append(text)
        self.length += len(text)


Renderer = Callable[[Sequence[tuple[str, str]], int, int], RenderBuffer]


@dataclass(frozen=True)
class Template:
    """Constant-folded ASTs for the sections before, inside and after the message loop.

    ``item`` is the name of the loop variable.
    """

    opening: Node
    turn: Node
    closing: Node
    item: str

    @classmethod
    def parse(cls, source: str, constants: Mapping[str, str | int | bool]) -> Self:
        """Parse ``source`` and apply constant folding with the given ``constants``."""
        tokens = _tokenize(source)
        opening, _, header = _parse_block(tokens, "for")
        if not (loop := re.fullmatch(r"(\w+)\s+in\s+messages", header)):
            raise TemplateError(f"A template loops over its messages, not {header!r}")
        turn = _parse_block(tokens, "endfor")[0]
        closing = _parse_block(tokens, "the end")[0]

        scope = {name: Constant(value) for name, value in constants.items()}
        loop_vars = (f"{loop[1]}.role", f"{loop[1]}.text", *_LOOP_VARIABLES)
        loop_scope = scope | {name: Variable(name) for name in loop_vars}
        return cls(
            _fold(opening, scope),
            _fold(turn, loop_scope),
            _fold(closing, scope),
            loop[1],
        )

    def compile(self) -> Renderer:
        """Return a renderer taking (role, text) turns, their start index and the total turn count.

        Concatenating the output of consecutive chunks equals rendering the full conversation.
        """
        opening, turn, closing = map(
            _compile_node, (self.opening, self.turn, self.closing)
        )
        loop_vars = (f"{self.item}.role", f"{self.item}.text", *_LOOP_VARIABLES)

        def render(
            turns: Sequence[tuple[str, str]], start_index: int, total: int
        ) -> RenderBuffer:
            out = RenderBuffer()
            if start_index == 0:
                opening({}, out)
            for i, message in enumerate(turns, start_index):
                turn(
                    dict(zip(loop_vars, (*message, i, total, i == 0, i == total - 1))),
                    out,
                )
            if start_index + len(turns) == total:
                closing({}, out)
            return out

        return render


def _tokenize(source: str) -> Iterator[tuple[str, str]]:
    """Yield (kind, content) tokens for plain text, expressions, and keywords with arguments."""
    parts = ["", *_TAG_PATTERN.split(source), ""]
    for prev_tag, text, tag in zip(parts[0::2], parts[1::2], parts[2::2]):
        if re.search(r"\{[{%#]", text):
            raise TemplateError(f"A tag is not closed in {text!r}")
        text = text.lstrip() if prev_tag[-3:-2] == "-" else text
        yield "plain text", text.rstrip() if tag[2:3] == "-" else text
        content = tag[2:-2].removeprefix("-").removesuffix("-").strip()
        if tag.startswith("{{"):
            yield "an expression", content
        elif tag.startswith("{%"):
            yield re.match(r"(\w*)\s*(.*)", content, re.DOTALL).groups()
    yield "the end", ""


def _parse_block(
    tokens: Iterator[tuple[str, str]], *terminators: str
) -> tuple[Block, str, str]:
    """Parse up to one of ``terminators``; return the block and that token's kind and content."""
    statements = []
    for kind, content in tokens:
        match kind:
            case _ if kind in terminators:
                return Block(tuple(statements)), kind, content
            case "plain text":
                statements.append(Output(Constant(content)))
            case "an expression":
                statements.append(Output(_parse_expression(content)))
            case "if":
                statements.append(_parse_conditional(tokens, content))
            case "generation":
                statements.append(
                    replace(_parse_block(tokens, "endgeneration")[0], generated=True)
                )
            case "set" if assignment := re.fullmatch(
                r"(\w+)\s*=(.+)", content, re.DOTALL
            ):
                body, *end_token = _parse_block(tokens, *terminators)
                binding = Binding(assignment[1], _parse_expression(assignment[2]), body)
                return Block((*statements, binding)), *end_token
            case _:
                break
    raise TemplateError(
        f"Expected {' or '.join(terminators)}, but found {kind} {content}".rstrip()
    )


def _parse_conditional(tokens: Iterator[tuple[str, str]], test: str) -> Conditional:
    then, kind, content = _parse_block(tokens, "elif", "else", "endif")
    if kind == "elif":
        otherwise = _parse_conditional(tokens, content)
    else:
        otherwise = _parse_block(tokens, "endif")[0] if kind == "else" else Block(())
    return Conditional(_parse_expression(test), then, otherwise)


def _parse_expression(source: str) -> Node:
    try:
        return _convert_allowed_ast(ast.parse(f"({source})", mode="eval").body)
    except SyntaxError as error:
        raise TemplateError(f"Not an expression: {source!r}") from error


def _convert_allowed_ast(node: ast.expr) -> Node:
    """Convert allowlisted Python AST nodes, enforcing the sandbox by rejecting all others."""
    match node:
        case ast.Constant(str() | int() as value):
            return Constant(value)
        case ast.Name(name):
            return Variable(name)
        case ast.Attribute(ast.Name(owner), name):
            return Variable(f"{owner}.{name}")
        case ast.Tuple([_, *_] as items):
            return Call(lambda *values: values, tuple(map(_convert_allowed_ast, items)))
        case ast.Call(ast.Name(name), [argument], []) if name in _FUNCTIONS:
            return Call(_FUNCTIONS[name], (_convert_allowed_ast(argument),))
        case ast.BinOp(a, op, b) | ast.Compare(a, [op], [b]) if type(op) in _OPERATORS:
            return Call(
                _OPERATORS[type(op)], (_convert_allowed_ast(a), _convert_allowed_ast(b))
            )
        case ast.UnaryOp(ast.Not(), operand):
            return Call(operator.not_, (_convert_allowed_ast(operand),))
        case ast.IfExp(test, then, otherwise):
            return Conditional(*map(_convert_allowed_ast, (test, then, otherwise)))
        case ast.BoolOp(op, [first, *rest]):
            a = _convert_allowed_ast(first)
            b = _convert_allowed_ast(ast.BoolOp(op, rest) if rest[1:] else rest[0])
            return (
                Conditional(a, b, a)
                if isinstance(op, ast.And)
                else Conditional(a, a, b)
            )
    raise TemplateError(f"Not allowed in a template: {ast.unparse(node)}")


def _fold(node: Node, scope: Mapping[str, Node]) -> Node:
    """Fold constants, eliminate dead branches and merge adjacent text."""
    match node:
        case Variable(name) if name not in scope:
            raise TemplateError(f"Unknown name: {name}")
        case Variable(name):
            return scope[name]
        case Call(function, arguments):
            arguments = tuple(_fold(argument, scope) for argument in arguments)
            if all(isinstance(argument, Constant) for argument in arguments):
                return Constant(function(*(argument.value for argument in arguments)))
            return Call(function, arguments)
        case Conditional(test, then, otherwise):
            if isinstance(test := _fold(test, scope), Constant):
                return _fold(then if test.value else otherwise, scope)
            return Conditional(test, _fold(then, scope), _fold(otherwise, scope))
        case Output(value):
            return Output(_fold(value, scope))
        case Binding(name, value, body):
            if isinstance(value := _fold(value, scope), Constant):
                return _fold(body, {**scope, name: value})
            return Binding(name, value, _fold(body, {**scope, name: Variable(name)}))
        case Block(statements, generated):
            return Block(
                _flatten_statements(
                    [_fold(statement, scope) for statement in statements]
                ),
                generated,
            )
    return node


def _flatten_statements(statements: list[Node]) -> tuple[Node, ...]:
    """Inline blocks not marked ``generated`` and merge consecutive constant outputs."""
    flattened: list[Node] = []
    for statement in statements:
        can_inline = isinstance(statement, Block) and not statement.generated
        for node in statement.statements if can_inline else [statement]:
            match flattened[-1:], node:
                case [Output(Constant(prev_value))], Output(Constant(value)):
                    flattened[-1] = Output(Constant(f"{prev_value}{value}"))
                case _ if node != Output(Constant("")):
                    flattened.append(node)
    return tuple(flattened)


def _compile_node(node: Node) -> Callable[[dict, RenderBuffer], Any]:
    """Compile ``node`` to a closure that takes the variable scope and the output buffer."""
    match node:
        case Constant(value):
            return lambda scope, out: value
        case Variable(name):
            return lambda scope, out: scope[name]
        case Call(function, arguments):
            closures = list(map(_compile_node, arguments))
            return lambda scope, out: function(
                *[closure(scope, out) for closure in closures]
            )
        case Conditional():
            test, then, otherwise = map(
                _compile_node, (node.test, node.then, node.otherwise)
            )
            return lambda scope, out: (then if test(scope, out) else otherwise)(
                scope, out
            )
        case Output():
            output_fn = _compile_node(node.value)
            return lambda scope, out: out.write(str(output_fn(scope, out)))
        case Binding(name):
            value_fn = _compile_node(node.value)
            body_fn = _compile_node(node.body)
            return lambda scope, out: body_fn(
                {**scope, name: value_fn(scope, out)}, out
            )
    statement_fns = list(map(_compile_node, node.statements))

    def render_block(scope: dict, out: RenderBuffer) -> None:
        start = out.length
        num_prior_spans = len(out.spans)
        for statement_fn in statement_fns:
            statement_fn(scope, out)
        if node.generated:
            out.spans[num_prior_spans:] = [(start, out.length)]

    return render_block
