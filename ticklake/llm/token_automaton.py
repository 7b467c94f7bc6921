"""A deterministic finite automaton (DFA) that accepts exactly the token sequences BPE produces.

Follows "Constructing a BPE Tokenization DFA" (Berglund, Martens and van der Merwe, 2024).
Construction starts from one state with a self-loop for each byte. Each merge ``(u, v)`` then adds
a gadget: a transition on ``uv`` alongside every transition on ``u``, going to the target of ``v``.
Transitions on ``u`` are redirected to a copy of their old target that has no transition on ``v``.

A dense transition table would have billions of entries. Two properties keep it compact: all
transitions on a token share a target state, and tokens can be numbered so that each gadget removes
one interval of columns, covering ``v`` and every token that later merges form by appending to it.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Sequence

_START_STATE = 0
_NONE = -1


class TokenAutomaton:
    """BPE tokenization DFA. Tokens below 256 are bytes; token ``256 + n`` comes from merge ``n``."""

    def __init__(self, merges: Sequence[tuple[bytes, bytes]]):
        self.labels = [bytes([byte]) for byte in range(256)] + [
            u + v for u, v in merges
        ]
        operands = _resolve_merge_operands(self.labels, merges)
        self._column, removed_intervals = _assign_token_columns(operands)

        # Per state, the sorted start and end boundaries of column intervals with no transitions.
        self._gaps = [array("i")]
        self._target = [_START_STATE] * 256
        for (left, right), interval in zip(operands, removed_intervals, strict=True):
            self._add_gadget(left, right, interval)
        reachable = {_START_STATE, *self._target}
        self._gaps = [
            gaps if state in reachable else None
            for state, gaps in enumerate(self._gaps)
        ]
        self._index_labels()

    def _add_gadget(self, left: int, right: int, removed_interval: range) -> None:
        left_target = self._target[left]
        right_target = self._target[right]
        if (
            _NONE in (left_target, right_target)
            or self.step(left_target, right) is None
        ):
            self._target.append(_NONE)
            return
        self._target.append(right_target)
        self._target[left] = len(self._gaps)
        self._gaps.append(_merge_interval(self._gaps[left_target], removed_interval))

    def _index_labels(self) -> None:
        """Index the longest match for each label prefix and the next shorter one for each token."""
        reachable = {
            label: token
            for token, label in enumerate(self.labels)
            if self._target[token] != _NONE
        }
        self._longest = {b"": _NONE}
        for label in reachable:
            for end in range(1, len(label) + 1):
                self._longest[label[:end]] = reachable.get(
                    label[:end], self._longest[label[: end - 1]]
                )
        self._shorter = [self._longest.get(label[:-1], _NONE) for label in self.labels]
        self._size = [len(label) for label in self.labels]

    def step(self, state: int, token: int) -> int | None:
        """Return the next state, or None if ``state`` has no transition on ``token``."""
        in_gap = bisect_right(self._gaps[state], self._column[token]) % 2
        return None if in_gap or self._target[token] == _NONE else self._target[token]

    def accepts(self, tokens: Sequence[int]) -> bool:
        state = _START_STATE
        return all((state := self.step(state, token)) is not None for token in tokens)

    def encode(self, word: bytes) -> list[int]:
        """Return the unique accepted token sequence whose labels concatenate to ``word``.

        Uses longest-match search with backtracking. Only one path ends at each position, so no
        position is entered twice and the running time is linear in the word's length.
        """
        gaps = self._gaps
        column = self._column
        target = self._target
        longest = self._longest
        shorter = self._shorter
        size = self._size
        path = []
        state = _START_STATE
        position = 0
        length = len(word)
        while position < length:
            token = word[position]
            for end in range(position + 2, length + 1):
                if (candidate := longest.get(word[position:end])) is None:
                    break
                token = candidate
            while bisect_right(gaps[state], column[token]) % 2:
                while shorter[token] == _NONE:
                    token = path.pop()
                    position -= size[token]
                    state = target[path[-1]] if path else _START_STATE
                token = shorter[token]
            path.append(token)
            position += size[token]
            state = target[token]
        return path


def _resolve_merge_operands(
    labels: Sequence[bytes], merges: Sequence[tuple[bytes, bytes]]
) -> list[tuple[int, int]]:
    token_ids = {label: token for token, label in enumerate(labels)}
    operands = [
        (token_ids.get(u, len(labels)), token_ids.get(v, len(labels)))
        for u, v in merges
    ]
    is_ordered = all(max(pair) < token for token, pair in enumerate(operands, 256))
    if len(token_ids) < len(labels) or not is_ordered:
        raise ValueError(
            "Each merge must make a new token from two that exist before it."
        )
    return operands


def _assign_token_columns(
    operands: Sequence[tuple[int, int]],
) -> tuple[list[int], list[range]]:
    """Return each token's column and the column interval that each merge's gadget removes.

    Tokens form a forest in which a merged token is a child of its left operand. Columns are
    assigned in preorder, newest child first, so each subtree occupies a contiguous interval.
    """
    merges = list(enumerate(operands, 256))
    subtree_size = [1] * (256 + len(merges))
    offset, width = {}, {}
    for token, (left, right) in reversed(merges):
        offset[token] = subtree_size[left]
        subtree_size[left] += subtree_size[token]
        # With equal operands this includes the new token, since the leftmost pair merges first.
        width[token] = subtree_size[right]

    column = [sum(subtree_size[:byte]) for byte in range(256)]
    for token, (left, _) in merges:
        column.append(column[left] + offset[token])
    return column, [
        range(column[v], column[v] + width[token]) for token, (_, v) in merges
    ]


def _merge_interval(gaps: array, gap: range) -> array:
    """Merge ``gap`` into sorted disjoint intervals stored as alternating starts and ends."""
    first = bisect_left(gaps, gap.start)
    last = bisect_right(gaps, gap.stop)
    bounds = [
        bound for bound, i in ((gap.start, first), (gap.stop, last)) if i % 2 == 0
    ]
    return gaps[:first] + array("i", bounds) + gaps[last:]
