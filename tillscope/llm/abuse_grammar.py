"""A pattern grammar for detecting abusive clauses, composed from weighted finite-state transducers.

Each token in a clause maps to a symbol. Five small transducers rewrite the symbols in sequence: the first two
detect insults and threats, and the other three reweight each match for targeting, negation and reported
speech. They are composed into a single transition table, so matching takes one transition per token.
"""

from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import dataclass
from enum import IntEnum, auto
from functools import reduce

# Number of tokens for which a cue stays in scope.
CUE_WINDOW = 4
# Weight multipliers for consecutive insults, no stated intent, targeting, negation and reported speech.
PILED_UP = 1.25
UNDECLARED = 0.5
AIMED = 4.0
DENIED = 0.05
REPORTED = 0.1


class Symbol(IntEnum):
    """Token classes. The last three are only emitted by transducers and are never assigned to input tokens."""

    WORD = 0
    PAUSE = auto()
    CONTRAST = auto()
    SPEAKER = auto()
    TARGET = auto()
    NEGATION = auto()
    REPORT = auto()
    INTENT = auto()
    VIOLENCE = auto()
    HARM = auto()
    INSULT = auto()
    ILL_WISH = auto()
    ABUSE = auto()
    THREAT = auto()


MATCH_SYMBOLS = (Symbol.ABUSE, Symbol.THREAT)
BOUNDARY_SYMBOLS = (Symbol.PAUSE, Symbol.CONTRAST)
# A transition as (next state, output symbol, weight).
Arc = tuple[Hashable, Symbol, float]


@dataclass(frozen=True)
class Transducer:
    """A deterministic transducer with ``arcs`` indexed by state and input symbol. The initial state is 0."""

    arcs: list[list[Arc]]

    @classmethod
    def tabulate(
        cls, transition: Callable[[Hashable, Symbol], Arc], initial_state: Hashable
    ) -> "Transducer":
        """Build a transition table by evaluating ``transition`` on all states reachable from ``initial_state``."""
        states = [initial_state]
        state_ids = {initial_state: 0}
        arcs = []
        for state in states:
            arcs.append([])
            for symbol in Symbol:
                next_state, output_symbol, weight = transition(state, symbol)
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                arcs[-1].append((state_ids[next_state], output_symbol, weight))
        return cls(arcs)

    def compose(self, other: "Transducer") -> "Transducer":
        """Return a transducer that feeds this one's output into ``other`` and multiplies their weights."""

        def transition(states: tuple[int, int], symbol: Symbol) -> Arc:
            first_state, intermediate_symbol, first_weight = self.arcs[states[0]][
                symbol
            ]
            second_state, output_symbol, second_weight = other.arcs[states[1]][
                intermediate_symbol
            ]
            return (
                (first_state, second_state),
                output_symbol,
                first_weight * second_weight,
            )

        return self.tabulate(transition, (0, 0))

    def finds(self, symbols: Iterable[Symbol]) -> Iterator[tuple[int, Symbol, float]]:
        """Yield the position, output symbol and weight of each abuse or threat match in a clause."""
        state = 0
        for position, symbol in enumerate(symbols):
            state, output_symbol, weight = self.arcs[state][symbol]
            if output_symbol in MATCH_SYMBOLS:
                yield position, output_symbol, weight


def build_stages() -> list[Transducer]:
    """Build the insult, threat, target, negation and reported-speech transducers, in application order."""
    initial_states = {
        _insult_transition: False,
        _threat_transition: (0, 0, False),
        _target_transition: 0,
        _negation_transition: 0,
        _reported_speech_transition: (0, False),
    }
    return [
        Transducer.tabulate(transition, initial_state)
        for transition, initial_state in initial_states.items()
    ]


def build_abuse_grammar() -> Transducer:
    """Compose all stages into a single transducer."""
    return reduce(Transducer.compose, build_stages())


def _advance_cue_window(left: int, reset: bool) -> int:
    """Return the number of tokens remaining in the cue window after the current token."""
    return CUE_WINDOW if reset else max(left - 1, 0)


def _insult_transition(after_insult: bool, symbol: Symbol) -> Arc:
    """Tag every insult as abuse, upweighting one that directly follows another ("stupid clown")."""
    if symbol == Symbol.INSULT:
        return True, Symbol.ABUSE, PILED_UP if after_insult else 1.0
    return False, symbol, 1.0


def _threat_transition(state: tuple[int, int, bool], symbol: Symbol) -> Arc:
    """Tag targeted violence as a threat ("(will) hurt you") and intended harm as ``ILL_WISH`` ("should die")."""
    intent_window, violence_window, has_intent = state
    if symbol == Symbol.VIOLENCE:
        return (0, 2, intent_window > 0), symbol, 1.0
    if symbol == Symbol.TARGET and violence_window:
        return (0, 0, False), Symbol.THREAT, AIMED if has_intent else AIMED * UNDECLARED
    if symbol == Symbol.HARM and intent_window:
        return (0, 0, False), Symbol.ILL_WISH, 1.0
    if symbol in BOUNDARY_SYMBOLS:
        return (0, 0, False), symbol, 1.0
    return (
        (
            _advance_cue_window(intent_window, symbol == Symbol.INTENT),
            _advance_cue_window(violence_window, False),
            has_intent and violence_window > 1,
        ),
        symbol,
        1.0,
    )


def _target_transition(left: int, symbol: Symbol) -> Arc:
    """Upweight abuse within a target's cue window ("you are a clown"). ``ILL_WISH`` matches only when targeted."""
    if left and symbol in (Symbol.ABUSE, Symbol.ILL_WISH):
        return left, Symbol.ABUSE if symbol == Symbol.ABUSE else Symbol.THREAT, AIMED
    return (
        _advance_cue_window(left, symbol in (Symbol.TARGET, Symbol.THREAT)),
        symbol,
        1.0,
    )


def _negation_transition(left: int, symbol: Symbol) -> Arc:
    """Downweight matches in negation scope ("not a clown"). A boundary symbol ends the scope ("no, you clown")."""
    weight = DENIED if left and symbol in MATCH_SYMBOLS else 1.0
    return (
        (
            0
            if symbol in BOUNDARY_SYMBOLS
            else _advance_cue_window(left, symbol == Symbol.NEGATION)
        ),
        symbol,
        weight,
    )


def _reported_speech_transition(state: tuple[int, bool], symbol: Symbol) -> Arc:
    """Downweight reported speech ("they said") up to any "but", unless it is first person ("I (already) said")."""
    speaker_window, in_reported_speech = state
    if in_reported_speech:
        return (
            (0, symbol != Symbol.CONTRAST),
            symbol,
            REPORTED if symbol in MATCH_SYMBOLS else 1.0,
        )
    if symbol == Symbol.REPORT:
        return (0, not speaker_window), symbol, 1.0
    if symbol == Symbol.WORD:
        return (_advance_cue_window(speaker_window, False), False), symbol, 1.0
    return (2 if symbol == Symbol.SPEAKER else 0, False), symbol, 1.0
