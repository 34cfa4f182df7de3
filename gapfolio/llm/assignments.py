"""Lexer that extracts assignments (names and their literal values) from source code and configuration files.

A single lexer handles Python, JavaScript, C, Go, Java, Ruby, PHP, shell, Dockerfiles, JSON, YAML, TOML, INI, XML,
HTTP headers and connection strings, because documents mix code with prose and rarely declare their language. It
only reads a value after matching an assignment target, so an apostrophe in prose never opens a string.

The cursor never backtracks over a value. Strings can contain assignments too, so each is lexed recursively within
its own bounds. Nesting depth is limited by the few available quote types, so runtime is linear in the text length.
"""

import re
from dataclasses import dataclass, field

TARGET = re.compile(
    r"""
      <(?P<element>[A-Za-z_][\w.-]*)>(?=[^<>\s]+</)
    | (?:\#define|\b(?:ENV|ARG|setenv))[ \t]+(?P<macro>\w+)[ \t]+(?![ \t=])
    | (?<![\w-])--(?P<option>[A-Za-z][\w-]*)[ \t](?!-)
    | \b(?:define|put|set[A-Za-z]*|getenv)\([ ]?["'](?P<argument>[\w.-]+)["'],
    | \b(?P<scheme>Bearer)[ ]
    | (?<![\w.-])[.-]*(?P<name>[A-Za-z_][\w.-]*)(?:\[\w*\]|["']?\]?)
      (?:[ \t]*:[ \t]*&?(?:str|string|String|bytes|Final|Optional)(?:\[\w+\])?|[ \t]+string)?
      [ \t]*(?P<operator>:=|:-|=>|[+.?]=|=(?!=)|:(?!:|//))
    """,
    re.VERBOSE | re.ASCII,
)
# Syntax that can appear between a target and its value.
NEXT_LINE = re.compile(
    r"""[ \t]*\r?\n[ \t]*(?=["'])(?!["'][\w.-]*["'][ \t]*:)""", re.ASCII
)
AUTH_SCHEME = re.compile(r"[ \t]*(?:Bearer|Basic|Token)[ \t]+")
BLOCK_SCALAR = re.compile(r"[ \t]+[|>][+-]?[ \t]*\r?\n(?=([ ]+)\S)")
LOOKUP = re.compile(
    r"""[ \t]*(?:\w+(?:\.|::))*(?:[gG]et\w*|env|fetch|config)\(\s*["']([\w.-]+)["']\s*
        (?:,\s*(?:default[ ]?=)?|\)[ \t]*(?:or\b|\|\||\?[?:]))""",
    re.VERBOSE | re.ASCII,
)
TERM = re.compile(
    r"""[ \t]*(?:\(\s*)?
    (?: [rRbBfFuU@]{0,2}(?P<quote>"{3}|'{3}|["'`])
      | (?P<bare>(?:\$\{[\w.]+\}|(?!\$\{)[^\s"'`,;&?<>(){}\[\]])+)(?P<call>[(\[])?
      | \$\{(?P<variable>\w+):[-=]?(?P<fallback>[^\s{}]+)\} )""",
    re.VERBOSE | re.ASCII,
)
STRING_BODIES = {
    **{
        quote: re.compile(rf"[^{quote}\\\n]*(?:\\.[^{quote}\\\n]*)*") for quote in "\"'"
    },
    **{quote: re.compile(f"[^{quote[0]}]*") for quote in ('"""', "'''", "`")},
}
CONCAT_OPERATOR = re.compile(
    r"""[ \t]*(?:\+|\|\||\?\?|\.\.?(?=[ \t]*["'$]))\s*|[ \t]*(?:\\\n[ \t]*)?(?=["'])"""
)
PLACEHOLDER = re.compile(
    r"[$#]?\{\{?[ ]?([\w.]+)[ ]?\}\}?|\$\(?([A-Za-z_]\w*)\)?|%\((\w+)\)s|^\*(\w+)$",
    re.ASCII,
)
URL_PASSWORD = re.compile(r"""://[^\s/:@"'<>]*:([^\s/@"'<>]+)@""")
INDENT = re.compile("[ -]*")
MEMBER = re.compile(r"[A-Za-z_]+(?:\.[A-Za-z_]+)+")
RECEIVER = re.compile(r"^(?:self|this|cls)\.")


@dataclass
class Assignment:
    """An assignment's target names, literal spans, and the indices of the earlier assignments it references.

    ``quoted`` is set if the value is syntactically a string, and ``credential`` if it can only be a credential.
    """

    names: list[str]
    literals: list[tuple[int, int]] = field(default_factory=list)
    sources: list[int] = field(default_factory=list)
    quoted: bool = False
    credential: bool = False


def lex_assignments(text: str) -> list[Assignment]:
    """Return all assignments in ``text``. Variable references resolve to the most recent preceding assignment."""
    lexer = _Lexer(text)
    lexer.lex(0, len(text))
    for url_match in URL_PASSWORD.finditer(text):
        password = Assignment(["url.password"], credential=True)
        lexer.read_literal(*url_match.span(1), password)
        lexer.assignments.append(password)
    return lexer.assignments


class _Lexer:
    def __init__(self, text: str):
        self.text = text
        self.assignments: list[Assignment] = []
        self.latest: dict[str, int] = {}

    def lex(self, position: int, end: int) -> None:
        """Record the assignments in ``text[position:end]``."""
        unclosed_quotes: dict[str, int] = {}
        while target := TARGET.search(self.text, position, end):
            name = RECEIVER.sub("", target["name"] or target[target.lastgroup])
            assignment = Assignment([name, *self._paired_name(name)])
            if target["operator"] in ("+=", ".=") and name in self.latest:
                assignment.sources.append(self.latest[name])
            position, string_spans = self._read_value(
                target.end(), end, assignment, unclosed_quotes
            )
            self.latest[name] = len(self.assignments)
            self.assignments.append(assignment)
            for span in string_spans:
                self.lex(*span)

    def read_literal(self, start: int, end: int, assignment: Assignment) -> None:
        """Record the spans of a literal, excluding interpolated variables."""
        literal, boundaries = self.text[start:end], [0]
        for placeholder in PLACEHOLDER.finditer(literal):
            name = RECEIVER.sub("", placeholder[placeholder.lastindex])
            if name in self.latest:
                assignment.sources.append(self.latest[name])
            # An unknown $word in the middle of a literal is more likely part of a password than a variable.
            if (
                name in self.latest
                or "{" in placeholder[0]
                or placeholder[0] == literal
            ):
                boundaries += placeholder.span()
        boundaries.append(len(literal))
        spans = zip(boundaries[::2], boundaries[1::2])
        assignment.literals += [
            (start + left, start + right) for left, right in spans if left < right
        ]

    def _paired_name(self, name: str) -> list[str]:
        """Return the name for a ``value`` entry from a preceding entry such as ``name: DB_PASSWORD``, if any."""
        entries = [
            entry
            for entry in self.assignments[-1:]
            if entry.names[0].lower() in ("name", "key")
        ]
        if name.lower() != "value" or not entries:
            return []
        return [self.text[start:end] for start, end in entries[0].literals[:1]]

    def _read_value(
        self,
        position: int,
        end: int,
        assignment: Assignment,
        unclosed_quotes: dict[str, int],
    ) -> tuple[int, list[tuple[int, int]]]:
        """Read concatenated terms into ``assignment`` and return the end offset and the spans of quoted strings."""
        text, string_spans = self.text, []
        if block := BLOCK_SCALAR.match(text, position, end):
            self._read_block(block, end, assignment)
            return block.end(), string_spans
        if scheme := AUTH_SCHEME.match(text, position, end):
            position, assignment.credential = (
                scheme.end(),
                "auth" in assignment.names[0].lower(),
            )
        elif line_break := NEXT_LINE.match(text, position, end):
            position = line_break.end()
        while lookup := LOOKUP.match(text, position, end):
            position = lookup.end()
            assignment.names.append(lookup[1])

        while term := TERM.match(text, position, end):
            if term["call"]:
                return term.end(), string_spans
            if term["quote"]:
                if (
                    close_pos := self._closing_quote(
                        term["quote"], term.end(), end, unclosed_quotes
                    )
                ) is None:
                    return term.end(), string_spans
                position, assignment.quoted = close_pos + len(term["quote"]), True
                string_spans.append((term.end(), close_pos))
                self.read_literal(term.end(), close_pos, assignment)
            else:
                position = term.end()
                self._read_unquoted(term, assignment)
            if not (concat_operator := CONCAT_OPERATOR.match(text, position, end)):
                break
            position = concat_operator.end()
        return position, string_spans

    def _closing_quote(
        self, quote: str, start: int, end: int, unclosed_quotes: dict[str, int]
    ) -> int | None:
        """Return the closing quote's offset, or None. ``unclosed_quotes`` caches where failed scans ended."""
        if start <= unclosed_quotes.get(quote, -1):
            return None
        close_pos = STRING_BODIES[quote].match(self.text, start, end).end()
        next_pos = close_pos + len(quote)
        # A quote directly followed by a word opens the next string, so the first one was an apostrophe.
        if (
            self.text.startswith(quote, close_pos, end)
            and not self.text[next_pos : next_pos + 1].isalnum()
        ):
            return close_pos
        unclosed_quotes[quote] = close_pos
        return None

    def _read_unquoted(self, term: re.Match, assignment: Assignment) -> None:
        if term["variable"]:
            assignment.names.append(term["variable"])
            self.read_literal(*term.span("fallback"), assignment)
        elif (identifier := RECEIVER.sub("", term["bare"])) in self.latest:
            assignment.sources.append(self.latest[identifier])
        elif not MEMBER.fullmatch(term["bare"]):
            self.read_literal(*term.span("bare"), assignment)

    def _read_block(self, header: re.Match, end: int, assignment: Assignment) -> None:
        """Read the lines of a YAML block scalar at its first line's indentation, which must exceed the key's."""
        line_start = self.text.rfind("\n", 0, header.start()) + 1
        position = header.end()
        indent = header[1]
        if len(indent) > len(INDENT.match(self.text, line_start)[0]):
            line_pattern = re.compile(rf"{indent}(\S[^\r\n]*)\r?\n?")
            while line_match := line_pattern.match(self.text, position, end):
                position, assignment.quoted = line_match.end(), True
                self.read_literal(*line_match.span(1), assignment)
