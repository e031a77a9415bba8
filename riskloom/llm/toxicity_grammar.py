"""A weighted finite-state grammar for detecting abusive clauses.

Five small transducers, composed into one, process the word classes of a clause. The first two recognize insults
and threats. The others weight those matches by negation, reported speech and the presence of a target.
Arcs store weight names instead of values, so the weights can be fitted without recomposing the transducers.
"""

from collections.abc import Iterable
from functools import reduce
from typing import NamedTuple

# Input symbols (word classes), the two output symbols, and the end-of-clause marker.
INSULT = "insult"
HARM = "harm"
PERISH = "perish"
INTENT = "intent"
TARGET = "target"
NEGATION = "negation"
REPORT = "report"
INTENSIFIER = "intensifier"
QUOTE = "quote"
PAUSE = "pause"
WORD = "word"
ABUSE, THREAT, END = "abuse", "threat", "end"

# English lexicon by word class.
WORD_CLASSES = {
    HARM: "kill murder hurt beat stab shoot strangle punch destroy torture",
    PERISH: "die rot burn suffer",
    INTENT: "will shall should must gonna going want hope go i'll we'll",
    TARGET: "you your you're yours yourself yourselves he's she's they're him her them",
    NEGATION: "not no never nobody isn't aren't wasn't weren't don't doesn't didn't won't wouldn't can't cannot",
    REPORT: "said says wrote writes called calls shouted yelled claimed reported quoted told",
    INTENSIFIER: "such total complete utter absolute damn",
    QUOTE: '" “ ” « »',
    PAUSE: ", but",
}
# English insults by weight. The mild ones also have harmless meanings.
INSULT_WEIGHTS = {
    1.0: "idiot idiots moron morons imbecile cretin loser losers scum bastard jerk stupid pathetic worthless",
    0.6: "dumb fool clown trash garbage disgusting useless ugly pig creep freak",
}
# Default match multiplier for each named weight, before fitting.
DEFAULT_WEIGHTS = {
    "threat": 2.0,
    "intensified": 1.5,
    "untargeted": 0.3,
    "reported": 0.2,
    "negated": 0.1,
}

START = "start"
ANY = SAME = None
_SYMBOLS = (*WORD_CLASSES, INSULT, WORD, ABUSE, THREAT, END)


class Rule(NamedTuple):
    """A transition from any of ``states`` to ``then`` on any of ``reads``; emits ``writes`` and applies ``weight``."""

    states: tuple[str, ...] | None
    reads: tuple[str, ...] | None
    then: str | None
    writes: str | None = SAME
    weight: str | None = None


class Transducer(NamedTuple):
    """A deterministic transducer that maps (state, input symbol) to (next state, output symbol, weight names)."""

    start: object
    arcs: dict[tuple[object, str], tuple[object, str, frozenset[str]]]


def build_transducer(*rules: Rule) -> Transducer:
    """Build a transducer that applies the first matching rule; unmatched symbols pass through with no state change."""
    arcs = {}
    for state in {START, *(rule.then for rule in rules if rule.then)}:
        state_rules = [
            rule
            for rule in (*rules, Rule(ANY, ANY, SAME))
            if rule.states is ANY or state in rule.states
        ]
        for symbol in _SYMBOLS:
            rule = next(
                rule
                for rule in state_rules
                if rule.reads is ANY or symbol in rule.reads
            )
            arcs[state, symbol] = (
                rule.then or state,
                rule.writes or symbol,
                frozenset(filter(None, [rule.weight])),
            )
    return Transducer(START, arcs)


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Return a transducer that feeds the output of ``first`` into ``second`` and applies the weights of both."""
    state_pairs = [(first.start, second.start)]
    arcs = {}
    for state, (first_state, second_state) in enumerate(state_pairs):
        for symbol in _SYMBOLS:
            next_first, intermediate, first_weights = first.arcs[first_state, symbol]
            next_second, output, second_weights = second.arcs[
                second_state, intermediate
            ]
            if (next_first, next_second) not in state_pairs:
                state_pairs.append((next_first, next_second))
            arcs[state, symbol] = (
                state_pairs.index((next_first, next_second)),
                output,
                first_weights | second_weights,
            )
    return Transducer(0, arcs)


INSULTS = build_transducer(
    Rule(ANY, (INTENSIFIER,), "intensified"),
    Rule(("intensified",), (INSULT,), START, ABUSE, "intensified"),
    Rule(ANY, (INSULT,), START, ABUSE),
    Rule(ANY, ANY, START),
)
# "I will hurt you" and "Kill them" need a target after the verb; in "you should die" the target comes first.
THREATS = build_transducer(
    Rule(("harm", "harm soon"), (TARGET,), "idle", THREAT, "threat"),
    Rule(("harm",), (WORD,), "harm soon"),
    Rule((START, "intent", "intent soon", "urged"), (HARM,), "harm"),
    Rule(("urged",), (PERISH,), "idle", THREAT, "threat"),
    Rule(("addressed", "urged"), (INTENT,), "urged"),
    Rule(("intent",), (TARGET,), "urged"),
    Rule(("intent", "urged"), (NEGATION,), SAME),
    Rule(("intent",), (WORD,), "intent soon"),
    Rule(ANY, (TARGET,), "addressed"),
    Rule(ANY, (INTENT,), "intent"),
    Rule(ANY, (PAUSE, QUOTE), START),
    Rule(ANY, ANY, "idle"),
)
# Negation scope spans up to two intervening words and ends at a pause.
NEGATIONS = build_transducer(
    Rule(ANY, (NEGATION,), "three left"),
    Rule(ANY, (PAUSE,), START),
    Rule(
        ("three left", "two left", "one left"), (ABUSE, THREAT), SAME, weight="negated"
    ),
    Rule(ANY, (INTENT, HARM, INTENSIFIER), SAME),
    Rule(("three left",), ANY, "two left"),
    Rule(("two left",), ANY, "one left"),
    Rule(ANY, ANY, START),
)
REPORTED_SPEECH = build_transducer(
    Rule(("quoted",), (QUOTE,), START),
    Rule(ANY, (QUOTE,), "quoted"),
    Rule((START,), (REPORT,), "reporting"),
    Rule(("quoted", "reporting"), (ABUSE, THREAT), SAME, weight="reported"),
)
TARGETS = build_transducer(
    Rule(ANY, (TARGET, THREAT), "aimed"),
    Rule((START,), (END,), SAME, weight="untargeted"),
)

GRAMMAR = reduce(compose, (INSULTS, THREATS, NEGATIONS, REPORTED_SPEECH, TARGETS))


def match_clause(
    words: Iterable[tuple[str, float]],
) -> list[tuple[float, frozenset[str]]]:
    """Return the word weight and grammar weight names for each insult or threat in a clause of classified words."""
    state, matches = GRAMMAR.start, []
    for symbol, word_weight in words:
        state, output, weight_names = GRAMMAR.arcs[state, symbol]
        if output in (ABUSE, THREAT):
            matches.append((word_weight, weight_names))
    clause_weight_names = GRAMMAR.arcs[state, END][2]
    return [
        (word_weight, weight_names | clause_weight_names)
        for word_weight, weight_names in matches
    ]
