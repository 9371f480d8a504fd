"""Wrapper induction: infer a union-free regular expression that matches all of a site's layouts.

Each layout starts as its own wrapper, and wrappers are aligned pairwise. A pattern present on only
one side is a mismatch. If it resembles an adjacent pattern, the two collapse into a repeated group;
otherwise it becomes optional. Aligned text nodes share a slot, which combines their statistics:
text that is constant across pages belongs to the template, and text that varies is data.

Unclosed tags can produce arbitrarily deep nesting, so pattern trees are traversed iteratively.
"""

import re
from collections.abc import Callable, Generator, Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from difflib import SequenceMatcher
from functools import cached_property, reduce
from hashlib import blake2b
from itertools import product
from typing import NamedTuple

TEXT, GROUP = "#", ""

_BRACKETS = {TEXT: (TEXT, ""), GROUP: ("(", ")")}
_MAX_GROUP_LENGTH = 4
_CODE_BITS = 64
_LAYOUT_TOKEN = re.compile(r"<[^>]*>|[#+?*()]")


class Filling(NamedTuple):
    """Text statistics for one slot across a layout's pages. `constant` is None if text varies."""

    layout: int
    slot: int
    pages: int
    characters: int
    linked: int
    constant: int | None


@dataclass(frozen=True, eq=False)
class Pattern:
    """A wrapper tree node: an element with its children, a text slot, or an untagged group.

    A slot's `sources` are either a single `Filling` or the slots it was merged from. `constant` is
    the hash of its text if the text never varies. `structure` hashes the pattern's tags, ignoring
    quantifiers, and `content` hashes its tags and constant text.
    """

    label: str
    children: tuple["Pattern", ...] = ()
    optional: bool = False
    repeated: bool = False
    sources: tuple["Filling | Pattern", ...] = ()
    constant: int | None = None
    structure: bytes = field(init=False)
    content: bytes = field(init=False)

    def __post_init__(self) -> None:
        structure = _digest(self.label, [child.structure for child in self.children])
        content = _digest(
            f"{self.label} {self.constant}", [child.content for child in self.children]
        )
        object.__setattr__(self, "structure", structure)
        object.__setattr__(self, "content", content)

    def __str__(self) -> str:
        tokens, stack = [], [self]
        while stack:
            if isinstance(node := stack.pop(), str):
                tokens.append(node)
                continue
            start, end = _BRACKETS.get(node.label, (f"<{node.label}>", "</>"))
            quantifier = ("", "?", "+", "*")[node.optional + 2 * node.repeated]
            stack += [end + quantifier, *reversed(node.children), start]
        return "".join(tokens)

    def walk(self) -> Iterator["Pattern"]:
        """Yield this pattern and its descendants in document order."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += reversed(node.children)

    def slots(self) -> Iterator["Pattern"]:
        """Yield the text slots in document order."""
        return (node for node in self.walk() if node.label == TEXT)

    def fillings(self) -> Iterator[Filling]:
        """Yield the `Filling` records of every slot."""
        stack = list(self.slots())
        while stack:
            if isinstance(source := stack.pop(), Filling):
                yield source
            else:
                stack += source.sources

    @cached_property
    def opening(self) -> tuple[str, ...]:
        """The labels of this pattern and its first child, used to detect repeats."""
        return self.label, *(child.label for child in self.children[:1])


def _digest(prefix: str, parts: Sequence[bytes]) -> bytes:
    return blake2b(b"".join([prefix.encode(), b">", *parts]), digest_size=16).digest()


# Key functions for aligning siblings, in order. Each applies to what the previous left unmatched.
_ANCHORS: Sequence[Callable[[Pattern], Hashable]] = (
    lambda pattern: pattern.content,
    lambda pattern: pattern.structure,
    lambda pattern: pattern.opening,
    lambda pattern: pattern.label,
)


def parse_layout_pattern(layout: str, fillings: Iterable[Filling]) -> Pattern:
    """Parse a layout or serialised wrapper into a pattern. `fillings` must be in slot order."""
    fillings, stack = iter(fillings), [(GROUP, [])]
    for token in _LAYOUT_TOKEN.findall(layout):
        siblings = stack[-1][1]
        if token == TEXT:
            filling = next(fillings)
            siblings.append(
                Pattern(TEXT, sources=(filling,), constant=filling.constant)
            )
        elif token in ("?", "+", "*"):
            siblings[-1] = replace(
                siblings[-1], optional=token != "+", repeated=token != "?"
            )
        elif token in ("</>", ")"):
            label, children = stack.pop()
            stack[-1][1].append(Pattern(label, tuple(children)))
        else:
            stack.append((GROUP if token == "(" else token[1:-1], []))
    return Pattern(GROUP, tuple(stack[0][1]))


def infer_wrapper(patterns: Iterable[Pattern]) -> Pattern:
    """Merge the patterns into one that matches everything any of them matches."""
    return reduce(_generalise, patterns)


def merge_by_code(
    coded_patterns: Sequence[tuple[int, Pattern]], bit: int = 0
) -> Pattern:
    """Infer a wrapper by merging along a binary trie of the patterns' codes, lowest bit first.

    Alignment depends on merge order, which the trie makes deterministic. Patterns whose codes share
    their low bits can therefore be pre-merged separately without changing the result.
    """
    if len(coded_patterns) == 1 or bit == _CODE_BITS:
        return infer_wrapper(pattern for _, pattern in coded_patterns)
    branches = (
        [entry for entry in coded_patterns if entry[0] >> bit & 1 == bit_value]
        for bit_value in (0, 1)
    )
    return infer_wrapper(
        [merge_by_code(branch, bit + 1) for branch in branches if branch]
    )


def _generalise(ours: Pattern, theirs: Pattern) -> Pattern:
    """Merge two patterns, using an explicit stack of `_merge` generators to avoid recursion."""
    stack, merged = [_merge(ours, theirs)], None
    while stack:
        try:
            stack.append(_merge(*stack[-1].send(merged)))
            merged = None
        except StopIteration as stop:
            stack.pop()
            merged = stop.value
    return merged


class _AlignmentStep(NamedTuple):
    """A pattern in an alignment, and whether it was matched on both sides."""

    pattern: Pattern
    matched: bool


def _merge(ours: Pattern, theirs: Pattern) -> Generator[tuple, Pattern, Pattern]:
    """Merge two patterns, making mismatches repeated groups where possible and optional otherwise.

    Yields each pair of nested patterns to merge; the caller sends back the merged result.
    """
    steps = []
    for child, counterpart in _align(ours.children, theirs.children, _ANCHORS):
        steps.append(
            _AlignmentStep((yield child, counterpart), True)
            if counterpart
            else _AlignmentStep(child, False)
        )
        while (yield from _fold_repeat(steps)):
            pass
    return Pattern(
        ours.label,
        tuple(
            child if matched else replace(child, optional=True)
            for child, matched in steps
        ),
        optional=ours.optional or theirs.optional,
        repeated=ours.repeated or theirs.repeated,
        sources=(ours, theirs) if ours.label == TEXT else (),
        constant=ours.constant if ours.constant == theirs.constant else None,
    )


def _align(
    ours: Sequence[Pattern], theirs: Sequence[Pattern], anchors: Sequence[Callable]
) -> Iterator[tuple[Pattern, Pattern | None]]:
    """Yield aligned pairs of patterns in order. Unmatched patterns are paired with None."""
    if not (ours and theirs and anchors):
        yield from ((pattern, None) for pattern in (*ours, *theirs))
        return
    if len(ours) == len(theirs) == 1 and ours[0].label == theirs[0].label:
        yield ours[0], theirs[0]
        return
    matcher = SequenceMatcher(
        None, list(map(anchors[0], ours)), list(map(anchors[0], theirs))
    )
    for opcode, our_start, our_end, their_start, their_end in matcher.get_opcodes():
        segments = ours[our_start:our_end], theirs[their_start:their_end]
        yield from (
            zip(*segments) if opcode == "equal" else _align(*segments, anchors[1:])
        )


def _fold_repeat(steps: list[_AlignmentStep]) -> Generator[tuple, Pattern, bool]:
    """Collapse the last two runs of steps into a repeat if they're similar and one is unmatched."""
    if all(step.matched for step in steps[-2 * _MAX_GROUP_LENGTH :]):
        return False
    for first_len, second_len in product(range(1, _MAX_GROUP_LENGTH + 1), repeat=2):
        if first_len + second_len > len(steps):
            continue
        runs = steps[-first_len - second_len : -second_len], steps[-second_len:]
        matched = [[step.pattern for step in run if step.matched] for run in runs]
        first, second = map(_unwrap_group, runs)
        if all(matched) or [node.opening for node in first] != [
            node.opening for node in second
        ]:
            continue
        # Constant text on both sides is part of the template, not the first item of a list.
        shared_slots = [
            slot for node in (*matched[0], *matched[1]) for slot in node.slots()
        ]
        if shared_slots and all(slot.constant is not None for slot in shared_slots):
            continue
        required = any(all(step.matched for step in run) for run in runs)
        optional = any(len(run) == 1 and run[0].pattern.optional for run in runs)
        members = []
        for pair in zip(first, second):
            members.append((yield pair))
        if len(members) > 1:
            # Make members optional, since either side may contain only some of them.
            members = (
                Pattern(GROUP, tuple(replace(node, optional=True) for node in members)),
            )
        steps[-first_len - second_len :] = [
            _AlignmentStep(
                replace(members[0], optional=optional, repeated=True), required
            )
        ]
        return True
    return False


def _unwrap_group(run: Sequence[_AlignmentStep]) -> Sequence[Pattern]:
    """Return the run's patterns, or the group's children if the run is a single group."""
    patterns = [step.pattern for step in run]
    return (
        patterns[0].children
        if len(run) == 1 and patterns[0].label == GROUP
        else patterns
    )
