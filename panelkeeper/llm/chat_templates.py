"""Render black-box chat templates and locate each conversation turn in the output."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from os.path import commonprefix
from typing import NamedTuple

from xxhash import xxh3_128_intdigest


class Turn(NamedTuple):
    """A single message in a conversation."""

    role: str
    text: str


class TurnSpan(NamedTuple):
    """Code point offsets of a turn, with and without its markup. End offsets are exclusive."""

    start: int
    text_start: int
    text_end: int
    end: int


class RenderResult(NamedTuple):
    """Rendered text, each turn's span (None if omitted), and whether it rewrote earlier output."""

    text: str
    spans: list[TurnSpan | None]
    rewrites: list[bool]


RenderFn = Callable[[Sequence[Turn]], str]

_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)


@dataclass(frozen=True)
class ChatTemplate:
    """A chat template defined by a render function and its control strings.

    ``render`` must be deterministic and accept every non-empty prefix of a conversation.
    ``control_strings`` are the model's special tokens, which are escaped to prevent injection.
    """

    render: RenderFn
    control_strings: Sequence[str] = ()

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.control_strings):
            raise ValueError(
                "a control string needs at least two characters and no backslash"
            )

    def escape(self, text: str) -> str:
        """Insert a backslash after each backslash and each control string's first character."""
        return self._to_escape.sub(r"\g<0>\\", text) if self.control_strings else text

    def unescape(self, text: str) -> str:
        """Reverse :meth:`escape`."""
        return _ESCAPE_PATTERN.sub(r"\1", text) if self.control_strings else text

    @cached_property
    def _to_escape(self) -> re.Pattern[str]:
        patterns = (
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in self.control_strings
        )
        return re.compile("|".join([r"\\", *patterns]))


def render_incrementally(render: RenderFn, turns: Sequence[Turn]) -> RenderResult:
    """Render each prefix of ``turns`` and infer the turn spans from the outputs.

    A turn's span is the range it appends to the previous output. If the previous output changes,
    the template rewrites history, e.g. by dropping earlier reasoning or moving an end token. That
    invalidates the intermediate offsets, so all texts are located again in the final output.
    """
    final = render(turns)
    previous = ""
    spans = []
    suffixes = []
    rewrites = []
    # Use the output's hash as the placeholder, since a text will not contain its own hash.
    placeholder = str(xxh3_128_intdigest(final.encode()))
    for index in range(len(turns)):
        prefix = turns[: index + 1]
        current = render(prefix)
        text_span = _locate_text(render, prefix, index, current, placeholder)
        spans.append(text_span and TurnSpan(len(previous), *text_span, len(current)))
        suffixes.append(current[text_span[1] :] if text_span else "")
        rewrites.append(not current.startswith(previous))
        previous = current
    if any(rewrites) or not all(spans):
        text_spans = [
            _locate_text(render, turns, i, final, placeholder)
            for i in range(len(turns))
        ]
        spans = _assign_turn_spans(final, text_spans, suffixes)
    return RenderResult(final, spans, rewrites)


def _locate_text(
    render: RenderFn, turns: Sequence[Turn], index: int, output: str, placeholder: str
) -> tuple[int, int] | None:
    """Locate a turn's text in ``output`` by substituting a placeholder. Return None if absent."""
    substituted = [
        *turns[:index],
        turns[index]._replace(text=placeholder),
        *turns[index + 1 :],
    ]
    before, found, after = render(substituted).partition(placeholder)
    if not found:
        return None
    if output.startswith(before) and output.endswith(after, len(before)):
        return len(before), len(output) - len(after)
    # The markup depends on the text, so fall back to searching for the text itself.
    start = output.find(turns[index].text, len(commonprefix([before, output])))
    return (
        (start, start + len(turns[index].text))
        if start >= 0 and turns[index].text
        else None
    )


def _assign_turn_spans(
    output: str, text_spans: Sequence[tuple[int, int] | None], suffixes: Sequence[str]
) -> list[TurnSpan | None]:
    """Split ``output`` into turn spans, each ending after what remains of its closing markup."""
    located = sorted(
        (text_span, i) for i, text_span in enumerate(text_spans) if text_span
    )
    limits = [text_span[0] for text_span, _ in located[1:]]
    spans, start = [None] * len(text_spans), 0
    for (text_span, i), limit in zip(located, [*limits, None]):
        suffix = commonprefix([suffixes[i], output[text_span[1] : limit]])
        spans[i] = TurnSpan(
            start,
            *text_span,
            len(output) if limit is None else text_span[1] + len(suffix),
        )
        start = spans[i].end
    return spans


# Special tokens of the default template: BOS, standard role delimiters and custom role delimiters.
_BOS_TOKEN = "<s>"
_ROLE_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}
_ROLE = "[ROLE]"
_TEXT = "[TEXT]"
_END_OF_ROLE = "[/ROLE]"
_CONTROL_STRINGS = (
    _BOS_TOKEN,
    *sum(_ROLE_DELIMITERS.values(), ()),
    _ROLE,
    _TEXT,
    _END_OF_ROLE,
)
_CONTROL_PATTERN = re.compile(f"({'|'.join(map(re.escape, _CONTROL_STRINGS))})")


def _render_instruct_template(turns: Sequence[Turn]) -> str:
    segments = [_BOS_TOKEN]
    for role, text in turns:
        prefix, suffix = _ROLE_DELIMITERS.get(role) or (
            _ROLE + role + _TEXT,
            _END_OF_ROLE,
        )
        segments += prefix, text, suffix
    return "".join(segments)


INSTRUCT_TEMPLATE = ChatTemplate(_render_instruct_template, _CONTROL_STRINGS)


def parse_instruct_output(output: str) -> list[Turn]:
    """Parse complete or partial :data:`INSTRUCT_TEMPLATE` output into unescaped turns."""
    role_by_token = {prefix: role for role, (prefix, _) in _ROLE_DELIMITERS.items()}
    _, *segments = _CONTROL_PATTERN.split(output)
    turns = []
    for token, content in zip(
        segments[::2], map(INSTRUCT_TEMPLATE.unescape, segments[1::2]), strict=True
    ):
        if token == _ROLE:
            role_by_token[_TEXT] = content
        elif token in role_by_token:
            turns.append(Turn(role_by_token[token], content))
    return turns
