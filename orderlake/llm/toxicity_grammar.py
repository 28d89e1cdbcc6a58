"""A weighted finite-state grammar for detecting insults and threats.

A lexicon maps words to symbols. Five small transducers each map an input symbol to an output symbol
and a weight factor. They are composed into one transition table, so a text is scanned in a single
pass. A match's weight is its word's weight times all five factors, and a clause's weight is the sum
over its matches. For example, "you are an idiot" scores higher than an untargeted "idiot", while
"you are not an idiot" and "they called me an idiot" score close to zero.
"""

import re
from collections.abc import Callable, Hashable, Mapping
from enum import IntEnum
from functools import cache, lru_cache, reduce
from typing import NamedTuple

import ahocorasick

Symbol = IntEnum(
    "Symbol",
    "WORD STOP QUOTE SPEAKER TARGET NEGATION REPORT INTENSIFIER HARM INSULT ABUSE THREAT",
    start=0,
)
MATCH_SYMBOLS = (Symbol.ABUSE, Symbol.THREAT)

# Maps (state, input symbol) to (next state, output symbol, factor). The initial state is None.
Transducer = Callable[[Hashable, Symbol], tuple[Hashable, Symbol, float]]

# Cue words that determine clause structure, in English, German, French and Spanish.
FUNCTION_WORDS = {
    Symbol.STOP: "but however aber sondern mais pero sino",
    Symbol.SPEAKER: "i i'll i'm i'd we we'll we're ich wir je nous yo voy vamos",
    Symbol.TARGET: "you you're your yourself yourselves dich dir euch tu toi vous eres usted",
    Symbol.NEGATION: (
        "not never nobody isn't aren't wasn't weren't don't doesn't didn't won't wouldn't "
        "nicht kein keine niemals pas jamais no nunca"
    ),
    Symbol.REPORT: (
        "said says called calls wrote writes claimed shouted told quoted "
        "sagte nannte schrieb disait traité écrit dijo llamó escribió"
    ),
    Symbol.INTENSIFIER: "absolute complete total utter damn bloody fucking verdammter maldito",
    Symbol.HARM: (
        "kill murder stab shoot strangle hurt destroy töte erschieße tuer frapper matar golpear"
    ),
}

# Initial insult lexicon, available without any labels, in the same four languages.
SEED_INSULTS = (
    "asshole bastard disgusting dumbass idiot idiots imbecile loser losers moron morons pathetic "
    "scum stupid worthless arschloch dummkopf trottel abruti connard crétin imbécile estúpido "
    "gilipollas idiota imbécil"
).split()

_STOP_MARKS = ".!?;\n"
_QUOTE_MARKS = '"“”„«»'
_TOKEN_PATTERN = re.compile(
    rf"(?i)\w+(?:['’](?:t|re|ll|m|d)\b)?|[{_STOP_MARKS}{_QUOTE_MARKS}]"
)

# Prefix length used for stemming, so that one lexicon entry covers the inflections of a word.
_STEM_LENGTH = 5

# Window size of each cue: the number of following tokens it applies to.
_INTENT_REACH = 4
_HARM_REACH = 3
_TARGET_REACH = 5
_NEGATION_REACH = 4

_INTENDED = 3.0
_IMPERSONAL = 0.1
_INTENSIFIED = 1.25
_TARGETED = 2.0
_DISOWNED = 0.05


class Clause(NamedTuple):
    """A span of code points with at least one match. Its kind is threat if any match is a threat."""

    start: int
    end: int
    kind: str
    weight: float


def threats(state: Hashable, symbol: Symbol) -> tuple[Hashable, Symbol, float]:
    """Emit THREAT for harm to a target, downweighted unless it is first-person or imperative."""
    intent_reach, harm_reach, factor = state or (1, 0, 1.0)
    if symbol == Symbol.STOP:
        return None, symbol, 1.0
    if symbol == Symbol.SPEAKER:
        return (_INTENT_REACH, 0, 1.0), symbol, 1.0
    if symbol == Symbol.HARM:
        return (0, _HARM_REACH, _INTENDED if intent_reach else _IMPERSONAL), symbol, 1.0
    if symbol == Symbol.TARGET and harm_reach:
        return (0, 0, 1.0), Symbol.THREAT, factor
    return (
        (
            max(intent_reach - 1, 0),
            max(harm_reach - 1, 0),
            factor if harm_reach > 1 else 1.0,
        ),
        symbol,
        1.0,
    )


def insults(intensified: Hashable, symbol: Symbol) -> tuple[Hashable, Symbol, float]:
    """Emit ABUSE for an insult, upweighted after an intensifier or another insult."""
    if symbol == Symbol.INSULT:
        return True, Symbol.ABUSE, _INTENSIFIED if intensified else 1.0
    return symbol == Symbol.INTENSIFIER or None, symbol, 1.0


def targets(reach: Hashable, symbol: Symbol) -> tuple[Hashable, Symbol, float]:
    """Upweight abuse that closely follows a second-person word."""
    if symbol == Symbol.TARGET:
        return _TARGET_REACH, symbol, 1.0
    is_targeted = reach and symbol == Symbol.ABUSE
    return _decrement_window(reach, symbol), symbol, _TARGETED if is_targeted else 1.0


def negations(reach: Hashable, symbol: Symbol) -> tuple[Hashable, Symbol, float]:
    """Downweight matches that closely follow a negation. A second negation cancels the first."""
    if symbol == Symbol.NEGATION:
        return None if reach else _NEGATION_REACH, symbol, 1.0
    return (
        _decrement_window(reach, symbol),
        symbol,
        _DISOWNED if reach and symbol in MATCH_SYMBOLS else 1.0,
    )


def reported_speech(state: Hashable, symbol: Symbol) -> tuple[Hashable, Symbol, float]:
    """Downweight matches inside quotes or after a reporting verb that is not first-person.

    Both states reset at the end of the clause, so an unbalanced quote cannot mask the whole text.
    """
    if symbol == Symbol.STOP:
        return None, symbol, 1.0
    if symbol == Symbol.QUOTE:
        return None if state == "quoted" else "quoted", symbol, 1.0
    if state in ("quoted", "reported"):
        return state, symbol, _DISOWNED if symbol in MATCH_SYMBOLS else 1.0
    if symbol == Symbol.REPORT and state != "speaker":
        return "reported", symbol, 1.0
    return "speaker" if symbol == Symbol.SPEAKER else None, symbol, 1.0


def _decrement_window(reach: int | None, symbol: Symbol) -> int | None:
    return None if not reach or symbol == Symbol.STOP else reach - 1 or None


CASCADE = (threats, insults, targets, negations, reported_speech)


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Return a transducer that feeds ``first`` into ``second`` and multiplies their factors."""

    def composed(state: Hashable, symbol: Symbol) -> tuple[Hashable, Symbol, float]:
        state_a, state_b = state or (None, None)
        state_a, intermediate, factor_a = first(state_a, symbol)
        state_b, output, factor_b = second(state_b, intermediate)
        return (
            (state_a, state_b) if state_a or state_b else None,
            output,
            factor_a * factor_b,
        )

    return composed


@cache
def arc_table() -> list[list[tuple[int, Symbol, float]]]:
    """Build the cascade's transition table by reachable state and symbol. State 0 is the start."""
    grammar = reduce(compose, CASCADE)
    states, state_ids, table = [None], {None: 0}, []
    while len(table) < len(states):
        arcs = [grammar(states[len(table)], symbol) for symbol in Symbol]
        for next_state, _, _ in arcs:
            if next_state not in state_ids:
                state_ids[next_state] = len(states)
                states.append(next_state)
        table.append(
            [
                (state_ids[next_state], output, factor)
                for next_state, output, factor in arcs
            ]
        )
    return table


def lexicon_entries(text: str) -> list[str]:
    """Return a text's candidate lexicon entries: each distinct word and its ``*``-suffixed stem."""
    words = set(map(_normalize_token, set(_TOKEN_PATTERN.findall(text))))
    return [*words, *(get_stem(word) for word in words if len(word) >= _STEM_LENGTH)]


def get_stem(word: str) -> str:
    return f"{word[:_STEM_LENGTH]}*"


def _normalize_token(token: str) -> str:
    return token.lower().replace("’", "'")


class Matcher:
    """Finds toxic clauses in text, given a weight for each insult word or stem."""

    def __init__(self, insult_weights: Mapping[str, float]):
        self._lexicon = {
            entry: (Symbol.INSULT, weight) for entry, weight in insult_weights.items()
        }
        for symbol, words in FUNCTION_WORDS.items():
            self._lexicon |= dict.fromkeys(words.split(), (symbol, 1.0))
        self._lexicon |= dict.fromkeys(_STOP_MARKS, (Symbol.STOP, 1.0))
        self._lexicon |= dict.fromkeys(_QUOTE_MARKS, (Symbol.QUOTE, 1.0))
        self._read = lru_cache(maxsize=100_000)(self._look_up)
        self._triggers = ahocorasick.Automaton()
        for entry, (symbol, _) in self._lexicon.items():
            if symbol in (Symbol.INSULT, Symbol.HARM):
                self._triggers.add_word(re.split("['*]", entry)[0].casefold(), entry)
        self._triggers.make_automaton()

    def match(self, text: str) -> tuple[int, list[Clause]]:
        """Return the number of tokens scanned and the clauses that contain a match.

        Texts with no insult or harm word, even as a substring, are skipped without tokenizing.
        """
        if not any(self._triggers.iter(text.casefold())):
            return 0, []
        table, clauses = arc_table(), []
        state = 0
        start = None
        clause_weight = 0.0
        kind = "insult"
        for n_tokens, token in enumerate(_TOKEN_PATTERN.finditer(text + "\n")):
            symbol, weight = self._read(token[0])
            state, output, factor = table[state][symbol]
            if symbol == Symbol.STOP:
                if clause_weight:
                    clauses.append(Clause(start, token.start(), kind, clause_weight))
                start, clause_weight, kind = None, 0.0, "insult"
            elif start is None:
                start = token.start()
            if output in MATCH_SYMBOLS:
                clause_weight += weight * factor
                kind = "threat" if output == Symbol.THREAT else kind
        return n_tokens, clauses

    def _look_up(self, token: str) -> tuple[Symbol, float]:
        word = _normalize_token(token)
        entry = self._lexicon.get(word) or self._lexicon.get(get_stem(word))
        return entry or (Symbol.WORD, 1.0)
