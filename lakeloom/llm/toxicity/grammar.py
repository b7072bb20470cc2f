"""Finite-state transducers for insults, threats, targets, negation and reported speech, composed over word classes.

Each transducer reads a symbol, emits a symbol for the next transducer, and assigns a weight to the transition. Weights
are stored as sets of named terms so that a coefficient can be learned for each term: a clause's log-odds of being
toxic is the sum of the coefficients of the terms on its path.
"""

from __future__ import annotations

import enum
import functools
from collections.abc import Callable, Hashable
from itertools import accumulate
from typing import Any, NamedTuple

import numpy as np


class Symbol(enum.IntEnum):
    """Word and punctuation classes, followed by the symbols that transducers rewrite them to. 0 means no symbol."""

    WORD = enum.auto()
    INSULT = enum.auto()
    DOUBTFUL_INSULT = enum.auto()
    HARM = enum.auto()
    INTENT = enum.auto()
    TARGET = enum.auto()
    NEGATION = enum.auto()
    REPORT = enum.auto()
    QUOTE = enum.auto()
    PAUSE = enum.auto()
    CLAUSE_END = enum.auto()
    LINE_END = enum.auto()
    TEXT_END = enum.auto()
    ABUSE = enum.auto()
    DENIED_ABUSE = enum.auto()
    CITED_ABUSE = enum.auto()


class Term(enum.IntFlag):
    INSULT = enum.auto()
    DOUBTFUL_INSULT = enum.auto()
    INSULTS_AGAIN = enum.auto()
    HARM = enum.auto()
    THREAT = enum.auto()
    TARGETED = enum.auto()
    NEGATED = enum.auto()
    REPORTED = enum.auto()


NO_TERMS = Term(0)
ABUSE_CUES = (Symbol.INSULT, Symbol.DOUBTFUL_INSULT, Symbol.HARM)
LINE_ENDS = (Symbol.LINE_END, Symbol.TEXT_END)
CLAUSE_ENDS = (Symbol.CLAUSE_END, *LINE_ENDS)
INPUT_SYMBOLS = [symbol for symbol in Symbol if symbol <= Symbol.TEXT_END]

# Scope of each cue: the number of subsequent symbols it applies to.
INTENT_REACH = 3
TARGET_REACH = 5
OBJECT_REACH = 2
NEGATION_REACH = 4

Transition = tuple[Hashable, Symbol, Term]


class Transducer(NamedTuple):
    """A deterministic transducer. ``step(state, symbol)`` returns the next state, output symbol and weight."""

    start: Hashable
    step: Callable[[Any, Symbol], Transition]


class CompiledTransducer(NamedTuple):
    """Transition and weight tables indexed by state and input symbol. The initial state is 0."""

    next_states: list[list[int]]
    weights: np.ndarray

    def run(self, symbols: np.ndarray) -> np.ndarray:
        """Run the transducer over ``symbols`` and return the weight of each transition."""
        transitions = self.next_states
        states = accumulate(
            symbols.tolist(),
            lambda state, symbol: transitions[state][symbol],
            initial=0,
        )
        return self.weights[np.fromiter(states, np.int64, len(symbols)), symbols]


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Compose two transducers, feeding the output of ``first`` into ``second``."""

    def step(state: tuple[Hashable, Hashable], symbol: Symbol) -> Transition:
        first_state, intermediate_symbol, first_weight = first.step(state[0], symbol)
        second_state, output_symbol, second_weight = second.step(
            state[1], intermediate_symbol
        )
        return (first_state, second_state), output_symbol, first_weight | second_weight

    return Transducer((first.start, second.start), step)


def compile_transducer(transducer: Transducer) -> CompiledTransducer:
    """Enumerate the reachable states and build their transition and weight tables."""
    states = [transducer.start]
    state_ids = {transducer.start: 0}
    next_states, weights = [], []
    for state in states:
        transitions = [
            (state, None, NO_TERMS),
            *(transducer.step(state, symbol) for symbol in INPUT_SYMBOLS),
        ]
        for next_state, _, _ in transitions:
            if state_ids.setdefault(next_state, len(states)) == len(states):
                states.append(next_state)
        next_states.append([state_ids[next_state] for next_state, _, _ in transitions])
        weights.append([weight for _, _, weight in transitions])
    return CompiledTransducer(next_states, np.array(weights, np.int32))


@functools.cache
def clause_machine() -> CompiledTransducer:
    """Compile the full grammar into one transducer, which resets to its initial state after each text."""
    return compile_transducer(
        functools.reduce(
            compose, [INSULTS, THREATS, TARGETS, NEGATIONS, REPORTED_SPEECH, CLAUSES]
        )
    )


def _decay_scope(reach: int, symbol: Symbol) -> int:
    return 0 if symbol in CLAUSE_ENDS else max(reach - 1, 0)


def _insult_step(seen: bool, symbol: Symbol) -> Transition:
    """Mark insults as abuse and flag any after the first in a text. Doubtful insults also have a benign meaning."""
    if term := {
        Symbol.INSULT: Term.INSULT,
        Symbol.DOUBTFUL_INSULT: Term.DOUBTFUL_INSULT,
    }.get(symbol):
        return True, Symbol.ABUSE, term | Term.INSULTS_AGAIN if seen else term
    return seen and symbol != Symbol.TEXT_END, symbol, NO_TERMS


def _threat_step(intent: int, symbol: Symbol) -> Transition:
    """Mark a harm verb as a threat if it closely follows an intent word: "will hurt", but not "it hurt"."""
    if symbol == Symbol.HARM:
        return 0, Symbol.ABUSE, Term.THREAT if intent else Term.HARM
    return (
        INTENT_REACH if symbol == Symbol.INTENT else _decay_scope(intent, symbol),
        symbol,
        NO_TERMS,
    )


def _target_step(state: tuple[int, int], symbol: Symbol) -> Transition:
    """Mark abuse as targeted if a target appears shortly before it ("you are a ...") or right after it ("hurt you")."""
    target_scope, abuse_scope = state
    if symbol == Symbol.TARGET:
        return (TARGET_REACH, 0), symbol, Term.TARGETED if abuse_scope else NO_TERMS
    if symbol == Symbol.ABUSE:
        return (0, OBJECT_REACH), symbol, Term.TARGETED if target_scope else NO_TERMS
    return (
        (_decay_scope(target_scope, symbol), _decay_scope(abuse_scope, symbol)),
        symbol,
        NO_TERMS,
    )


def _negation_step(reach: int, symbol: Symbol) -> Transition:
    """Mark abuse as negated if it closely follows a negation with no comma in between."""
    if symbol in (Symbol.NEGATION, Symbol.PAUSE):
        return NEGATION_REACH if symbol == Symbol.NEGATION else 0, symbol, NO_TERMS
    return (
        _decay_scope(reach, symbol),
        Symbol.DENIED_ABUSE if reach and symbol == Symbol.ABUSE else symbol,
        NO_TERMS,
    )


def _reported_speech_step(state: tuple[bool, bool], symbol: Symbol) -> Transition:
    """Mark abuse as reported speech if it follows a reporting verb in its clause or is quoted within its line."""
    in_report, in_quote = state
    output_symbol = (
        Symbol.CITED_ABUSE
        if symbol == Symbol.ABUSE and (in_report or in_quote)
        else symbol
    )
    in_report = symbol == Symbol.REPORT or (in_report and symbol not in CLAUSE_ENDS)
    in_quote = in_quote != (symbol == Symbol.QUOTE) and symbol not in LINE_ENDS
    return (in_report, in_quote), output_symbol, NO_TERMS


def _clause_step(excuse: Term | None, symbol: Symbol) -> Transition:
    """Emit a mitigating term at the end of a clause only if all of its abuse was negated or reported."""
    if symbol in CLAUSE_ENDS:
        return None, symbol, excuse or NO_TERMS
    if symbol == Symbol.ABUSE or excuse == NO_TERMS:
        return NO_TERMS, symbol, NO_TERMS
    return (
        {Symbol.DENIED_ABUSE: Term.NEGATED, Symbol.CITED_ABUSE: Term.REPORTED}.get(
            symbol, excuse
        ),
        symbol,
        NO_TERMS,
    )


INSULTS = Transducer(False, _insult_step)
THREATS = Transducer(0, _threat_step)
TARGETS = Transducer((0, 0), _target_step)
NEGATIONS = Transducer(0, _negation_step)
REPORTED_SPEECH = Transducer((False, False), _reported_speech_step)
CLAUSES = Transducer(None, _clause_step)
