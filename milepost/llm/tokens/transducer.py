"""A SentencePiece model as a weighted transducer over the tropical semiring.

Three transducers are lazily composed with the input:

- the normaliser rewrites characters and spaces;
- the lexicon has an arc for every piece, and a fallback arc for out-of-vocabulary characters;
- the grammar weights each piece given the previous piece.

A unigram model puts its costs on the lexicon and needs no grammar. A BPE model has no additive
costs, but a piece sequence is a valid encoding if and only if every adjacent pair, encoded in
isolation, yields the same pair. Its grammar gives such pairs weight 0 and all others infinity.

User-defined pieces, such as chat markers, bypass normalisation. In a unigram model they are
low-cost arcs. A BPE model uses leftmost-longest matching for them and never merges them.
"""

import re
from collections.abc import Iterable
from itertools import pairwise
from math import inf

import ahocorasick
import numpy as np

from milepost.llm.batches import BoundedCache
from milepost.llm.tokens.vocabularies import SPACE_MARK, PieceModel

# Unigram penalty for an unknown character, added to the cost of the model's rarest piece.
_UNKNOWN_PENALTY = 10.0
_NO_MATCH = r"[^\s\S]"


class Normaliser:
    """Applies the model's normalisation rules (longest match first) and whitespace handling."""

    def __init__(self, model: PieceModel):
        self.squeezes = model.squeezes_spaces
        self.prefix = " " if model.adds_space else ""
        protected = tuple(
            piece.replace(" ", SPACE_MARK) for piece in model.user_defined
        )
        rules = {
            old: new
            for old, new in model.rules.items()
            if not old.startswith(protected)
        }
        self.rules = rules and rules | {piece: piece for piece in protected}
        self.reach = max(map(len, self.rules), default=0)
        single_char = _char_class_pattern(
            source for source in rules if len(source) == 1
        )
        continuation = _char_class_pattern(
            {char for source in rules for char in source[1:]}
        )
        patterns = (
            _longest_match_pattern(protected),
            f".(?={continuation})",
            continuation,
            single_char,
        )
        self.affected = re.compile(f"(?s)(?:{'|'.join(patterns)})++")

    def __call__(self, text: str) -> str:
        """Return the normalised text, with plain spaces in place of ``SPACE_MARK``."""
        rewritten = self.affected.sub(self._rewrite, text) if self.rules else text
        if self.squeezes:
            rewritten = (
                re.sub(" {2,}", " ", rewritten).lstrip(" ").rstrip(" " + SPACE_MARK)
            )
        is_empty = not (rewritten if self.squeezes else text)
        return "" if is_empty else self.prefix + rewritten.replace(SPACE_MARK, " ")

    def _rewrite(self, match: re.Match) -> str:
        text, pos, parts = match[0], 0, []
        while pos < len(text):
            prefixes = (text[pos : pos + length] for length in range(self.reach, 1, -1))
            source = next(
                (prefix for prefix in prefixes if prefix in self.rules), text[pos]
            )
            parts.append(self.rules.get(source, source))
            pos += len(source)
        return "".join(parts)


class MergeGrammar:
    """Determines which pieces can be adjacent in a BPE encoding."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.histories = BoundedCache(self._history)

    def weight(self, pair: tuple[str, str]) -> float:
        """Replay both pieces' merges to check whether a cross-boundary merge takes priority."""
        left, right = pair
        if self.histories[right][-1][1] != right:
            return inf
        if not left:
            return 0.0
        left_merges = iter(self.histories[left])
        right_merges = iter(self.histories[right])
        (left_score, _, last), (right_score, first, _) = next(left_merges), next(
            right_merges
        )
        while True:
            boundary_score = self.scores.get(last + first, -inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return inf
            if left_score == right_score == -inf:
                return 0.0
            if left_score >= right_score:
                left_score, _, last = next(left_merges)
            else:
                right_score, first, _ = next(right_merges)

    def _history(self, piece: str) -> list[tuple[float, str, str]]:
        """Return the score of each merge in a piece, with the pre-merge first and last symbols."""
        symbols, steps = list(piece), []
        while True:
            scores = [self.scores.get(a + b, -inf) for a, b in pairwise(symbols)]
            best_score = max(scores, default=-inf)
            steps.append((best_score, symbols[0], symbols[-1]))
            if best_score == -inf:
                return steps
            i = scores.index(best_score)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]


class Transducer:
    """The compiled normaliser, lexicon and grammar of a BPE or unigram model."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.normalise = Normaliser(model)
        self.grammar = BoundedCache(
            MergeGrammar(model.scores).weight if model.is_bpe else lambda _: 0.0
        )
        self.fallback_cost = (
            0.0 if model.is_bpe else _UNKNOWN_PENALTY - min(model.scores.values())
        )
        self.unmerged = re.compile(
            f"({_longest_match_pattern(model.user_defined if model.is_bpe else [])})"
        )
        self.alphabet = frozenset(piece for piece in model.ids if len(piece) == 1)
        self.lexicon = ahocorasick.Automaton()
        for piece, score in model.scores.items():
            self.lexicon.add_word(
                piece, (piece, len(piece), 0.0 if model.is_bpe else -score)
            )
        self.lexicon.make_automaton()

        # Text can be split safely between two bytes that are never adjacent within a piece.
        self.spanned = np.zeros((256, 256), bool)
        self.spanned[:, 0x80:0xC0] = True
        for pair in {pair for piece in model.ids for pair in pairwise(piece.encode())}:
            self.spanned[pair] = True

    def shortest_path(self, segment: str) -> list[int]:
        """Return the piece ids on the lowest-cost path through a segment of normalised text."""
        if not self.model.user_defined:
            return self._search(segment)
        ids = []
        for i, part in enumerate(self.unmerged.split(segment)):
            ids += [self.model.ids[part]] if i % 2 else self._search(part)
        return ids

    def _search(self, segment: str) -> list[int]:
        """Run Viterbi search. One state per position suffices, as BPE encodes prefixes uniquely."""
        arcs = self.lexicon.iter(segment)
        if not self.alphabet.issuperset(segment):
            fallbacks = (
                (pos, (char, 1, self.fallback_cost))
                for pos, char in enumerate(segment)
                if char not in self.alphabet
            )
            arcs = sorted([*arcs, *fallbacks], key=lambda arc: arc[0])

        costs = [0.0] + [inf] * len(segment)
        best_pieces = [""] * (len(segment) + 1)
        for last_pos, (piece, length, weight) in arcs:
            end = last_pos + 1
            cost = costs[end - length] + weight
            if cost < costs[end]:
                cost += self.grammar[best_pieces[end - length], piece]
                if cost < costs[end]:
                    costs[end], best_pieces[end] = cost, piece

        model, ids, end = self.model, [], len(segment)
        while piece := best_pieces[end]:
            if piece in model.ids or not model.byte_ids:
                ids.append(model.ids.get(piece, model.unknown_id))
            else:
                ids += [model.byte_ids[byte] for byte in reversed(piece.encode())]
            end -= len(piece)
        return ids[::-1]


def _char_class_pattern(chars: Iterable[str]) -> str:
    escaped = "".join(map(re.escape, sorted(chars)))
    return f"[{escaped}]" if escaped else _NO_MATCH


def _longest_match_pattern(pieces: Iterable[str]) -> str:
    return "|".join(map(re.escape, sorted(pieces, key=len, reverse=True))) or _NO_MATCH
